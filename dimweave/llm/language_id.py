"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, character trigrams and lexicon membership. The CRF also learns
transition weights between languages, so a word shared by several languages is assigned the language
of its neighbours. Only document-level labels are needed: code-switched training text is generated
by splicing word spans from documents in different languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, length, when

from dimweave.llm import arrays
from dimweave.llm.corpus import doc_id
from dimweave.llm.markov import Posteriors, first_token_mask, forward_backward
from dimweave.llm.spelling import FEATURE_BITS, Spellings
from dimweave.llm.tasks import map_texts, encode_utf8
from dimweave.llm.training import EXAMPLE_BYTES, Adam, sample_per_label
from dimweave.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

UNDETERMINED = "und"
SAMPLE_BYTES = 4 << 20

_LETTER_PATTERN = r"\p{L}"
_MAX_AFFIX_LENGTH = 4
_LEXICON_COUNT = 3
_STEPS = 60
_RUNS_PER_STEP = 256
_MEAN_RUN = 24
_RUNS_PER_SEQUENCE = 4
_FEATURE_RATE, _DENSE_RATE = 0.15, 0.1
_PREDICTION_SCHEMA = (
    "struct<lang: string, share: double,"
    " spans: array<struct<start: long, length: long, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageCRF:
    """A trained CRF. Each weight matrix has one column per entry in ``languages``."""

    languages: pa.Array
    lexicon: pa.Array
    # Lexicon membership by (word, language), plus a final zero row for out-of-vocabulary words.
    listed: np.ndarray
    spelling_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> pa.Array:
        """Predict each text's dominant language, its expected share of the words, and the spans."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        lexicon_features = self.listed_in(words.vocabulary)
        spellings = Spellings.of(words.vocabulary, _MAX_AFFIX_LENGTH)
        probs = self.posteriors(
            spellings, lexicon_features, words.ids, first_token_mask(words.offsets)
        ).states

        text_ids = arrays.lengths_to_run_ids(words.counts)
        shares = arrays.sum_by_group(text_ids, probs, len(texts)) / np.maximum(
            words.counts, 1
        )
        lang_ids = probs.argmax(axis=0)
        run_starts = arrays.find_run_starts(text_ids, lang_ids)
        starts = run_starts - words.offsets[text_ids[run_starts]]
        lengths = np.diff(run_starts, append=len(text_ids))
        spans = pa.StructArray.from_arrays(
            [starts, lengths, self.languages.take(lang_ids[run_starts])],
            ["start", "length", "lang"],
        )
        top_lang = self.languages.take(shares.argmax(axis=0))
        share = shares.max(axis=0).clip(0, 1)
        spans = arrays.list_array(spans, text_ids[run_starts], len(texts))
        return pa.StructArray.from_arrays(
            [top_lang, share, spans], ["lang", "share", "spans"]
        )

    def listed_in(self, vocabulary: pa.Array) -> np.ndarray:
        return self.listed[
            pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        ]

    def posteriors(
        self,
        spellings: Spellings,
        lexicon_features: np.ndarray,
        word_ids: np.ndarray,
        is_first: np.ndarray,
    ) -> Posteriors:
        """Run forward-backward over ``word_ids``, which index the given vocabulary features."""
        scores = (
            spellings.embed(self.spelling_weights)
            + (lexicon_features @ self.lexicon_weights).T
        )
        potentials = np.exp(np.maximum(scores - scores.max(axis=0), -30))
        start = np.ones(len(self.languages))
        transition = np.exp(self.transitions)
        return forward_backward(
            potentials.take(word_ids, axis=1), is_first, start, transition
        )


def identify_languages(docs: DataFrame, model: LanguageCRF) -> DataFrame:
    """Predict the language of every word in each document.

    Returns one row per input row with ``doc_id``, the dominant language ``lang_pred``, its expected
    share of the words as ``score``, and ``spans``: runs of same-language words with ``start``,
    ``length`` and ``lang``. Ties go to the language that sorts first. Null texts and texts without
    letters get ``und``, score 0 and no spans. Duplicate rows get the same labels, empty input gives
    empty output, and other columns are ignored.
    """
    predictions_df = docs.select(
        doc_id(),
        col("text").rlike(_LETTER_PATTERN).alias("has_letter"),
        map_texts(model.label, col("text"), _PREDICTION_SCHEMA).alias("found"),
    )
    is_identified = col("has_letter") & (col("found.lang") != UNDETERMINED)
    return predictions_df.select(
        "doc_id",
        when(is_identified, col("found.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(is_identified, col("found.share")).otherwise(0.0).alias("score"),
        when(is_identified, col("found.spans")).otherwise(array()).alias("spans"),
    )


def train_language_crf(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> LanguageCRF:
    """Train a CRF on about ``sample_bytes`` of whole documents, sampled evenly across ``lang``.

    Rows with a null ``lang`` or no letters are excluded. If no rows remain, the model predicts
    ``und`` for every text.
    """
    labelled_df = docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    label = col("lang").cast("string")
    text = encode_utf8(col("text"))
    labelled_df = labelled_df.select(doc_id(), label.alias("label"), text.alias("text"))
    sample_df = sample_per_label(
        labelled_df, length("text") + EXAMPLE_BYTES, sample_bytes
    )
    table = sample_df.toArrow().sort_by("draw")
    return fit_crf(table["text"].combine_chunks(), table["label"].to_pylist())


def fit_crf(texts: pa.Array, labels: list[str]) -> LanguageCRF:
    """Maximise the conditional likelihood of spliced text with stochastic gradient updates."""
    languages = sorted(set(labels)) or [UNDETERMINED]
    n_langs = len(languages)
    words = split_words(texts, NOT_ALPHANUMERIC)
    token_labels = np.repeat(
        np.array([languages.index(label) for label in labels], int), words.counts
    )
    word_lang_counts = np.bincount(
        words.ids * n_langs + token_labels, minlength=len(words.vocabulary) * n_langs
    )
    lexicon_features = word_lang_counts.reshape(-1, n_langs) >= _LEXICON_COUNT
    in_lexicon = lexicon_features.any(axis=1)
    model = LanguageCRF(
        pa.array(languages),
        words.vocabulary.filter(in_lexicon),
        np.vstack([lexicon_features[in_lexicon], np.zeros(n_langs, bool)]),
        np.zeros((1 << FEATURE_BITS, n_langs), np.float32),
        np.zeros((n_langs, n_langs), np.float32),
        np.zeros((n_langs, n_langs)),
    )

    all_spellings = Spellings.of(words.vocabulary, _MAX_AFFIX_LENGTH)
    squared_grad_sums = np.ones(1 << FEATURE_BITS)
    optimiser = Adam([model.lexicon_weights, model.transitions])
    for token_indices, is_first in _spliced_sequences(words):
        batch_vocab, word_ids = np.unique(words.ids[token_indices], return_inverse=True)
        spellings = all_spellings.take(batch_vocab)
        targets = token_labels[token_indices]
        d_token_scores, d_transitions, _ = model.posteriors(
            spellings, lexicon_features[batch_vocab], word_ids, is_first
        )
        d_token_scores[targets, np.arange(len(word_ids))] -= 1
        np.subtract.at(d_transitions, (targets[:-1], targets[1:]), ~is_first[1:])
        d_word_scores = arrays.sum_by_group(word_ids, d_token_scores, len(batch_vocab))
        optimiser.step(
            [(d_word_scores @ lexicon_features[batch_vocab]).T, d_transitions],
            _DENSE_RATE,
        )
        rows, gradient = spellings.table_gradient(d_word_scores)
        squared_grad_sums[rows] += np.square(gradient).sum(axis=1)
        model.spelling_weights[rows] -= (
            _FEATURE_RATE * gradient / np.sqrt(squared_grad_sums[rows, None])
        )
    return model


def _spliced_sequences(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token indices and sequence-start mask for each training step."""
    rng = np.random.default_rng(0)
    for _ in range(_STEPS if len(words.ids) else 0):
        starts = rng.integers(len(words.ids), size=_RUNS_PER_STEP)
        max_lengths = (
            words.offsets[np.searchsorted(words.offsets, starts, "right")] - starts
        )
        lengths = np.minimum(rng.geometric(1 / _MEAN_RUN, _RUNS_PER_STEP), max_lengths)
        sequence_offsets = arrays.lengths_to_offsets(lengths)[::_RUNS_PER_SEQUENCE]
        yield arrays.concat_ranges(starts, lengths), first_token_mask(sequence_offsets)
