"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
Each state emits the end token, one of the most frequent words, or a catch-all symbol for rare words.
That symbol's probability is divided among the rare words by their counts, which stay in a DataFrame
because the vocabulary grows with the corpus. Every training word therefore has its own probability,
and unseen words share a single one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from dimweave.llm import arrays
from dimweave.llm.corpus import doc_id, store
from dimweave.llm.markov import first_token_mask, forward, forward_backward
from dimweave.llm.tasks import (
    Batches,
    chunk_batches,
    map_batches,
    sum_over_partitions,
    encode_utf8,
)
from dimweave.llm.words import TokenizedTexts, split_words
from dimweave.plans.scratch import scratch_scope

STATES = 8
ITERATIONS = 5
FREQUENT_WORDS = 1 << 16
# Additive smoothing pseudocount, added to every token count and used as the count of unseen tokens.
SMOOTHING = 0.5

_END, _OTHER, _FIRST_WORD = 0, 1, 2
_CHUNKS_PER_COUNT = 16


@dataclass(frozen=True)
class Chain:
    """The start, transition and emission probabilities of a hidden Markov model."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def guess(cls, symbol_counts: np.ndarray, n_states: int, seed: int) -> "Chain":
        """Initialise with strong self-transitions and randomly perturbed counts for each state."""
        noise = np.random.default_rng(seed).lognormal(
            0, 1.5, (n_states, len(symbol_counts))
        )
        transition_counts = np.eye(n_states) * 10 + 1 / n_states
        return cls.from_counts(
            np.ones(n_states), transition_counts, symbol_counts * noise
        )

    @classmethod
    def from_counts(
        cls, start: np.ndarray, transition: np.ndarray, emission: np.ndarray
    ) -> "Chain":
        smoothed = (
            counts + SMOOTHING / len(start) for counts in (start, transition, emission)
        )
        return cls(
            *(counts / counts.sum(axis=-1, keepdims=True) for counts in smoothed)
        )

    def improved(self, encoded_df: DataFrame) -> tuple["Chain", float]:
        """Run one Baum-Welch iteration; return the new chain and the pre-update log-likelihood."""
        size = 1 + self.start.size + self.transition.size + self.emission.size
        log_likelihood, *counts = self._parts(
            sum_over_partitions(encoded_df, self._add_expected, size)
        )
        return Chain.from_counts(*counts), float(log_likelihood[0])

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each symbol sequence's log10 probability, marginalised over all state paths."""
        emissions = self.emission.take(symbols, axis=1)
        _, scales = forward(
            emissions, first_token_mask(offsets), self.start, self.transition
        )
        return np.add.reduceat(np.log10(scales), offsets[:-1])

    def _add_expected(self, batches: Batches, totals: np.ndarray) -> None:
        log_likelihood, start_counts, transition_counts, emission_counts = self._parts(
            totals
        )
        emission = self.emission.astype(np.float32)
        for batch in chunk_batches(batches, "symbols"):
            data, offsets = arrays.get_binary_buffers(batch["symbols"])
            symbols = data.view(np.int32).astype(np.intp)
            is_first = first_token_mask(offsets // 4)
            posteriors = forward_backward(
                emission.take(symbols, 1), is_first, self.start, self.transition
            )
            log_likelihood += posteriors.log_likelihood
            start_counts += posteriors.states[:, is_first].sum(axis=1)
            transition_counts += posteriors.moves
            emission_counts += arrays.sum_by_group(
                symbols, posteriors.states, emission.shape[1]
            )

    def _parts(self, totals: np.ndarray) -> list[np.ndarray]:
        """Split ``totals`` into views: log-likelihood and start, transition and emission counts."""
        n_states = len(self.start)
        log_likelihood, start, *tables = np.split(
            totals, np.cumsum([1, n_states, n_states * n_states])
        )
        return [
            log_likelihood,
            start,
            *(table.reshape(n_states, -1) for table in tables),
        ]


@dataclass(frozen=True)
class LanguageModel:
    # One row per training ``word``, with its count in ``uses``.
    counts: DataFrame
    frequent: pa.Array
    # Counts of the end token, all rare words combined, and each frequent word.
    symbol_counts: np.ndarray
    distinct_words: int
    chain: Chain
    # The natural log-likelihood of the training symbols before each iteration.
    history: tuple[float, ...]

    @property
    def train_tokens(self) -> int:
        return int(self.symbol_counts.sum())


def train_language_model(
    docs: DataFrame,
    n_states: int = STATES,
    iterations: int = ITERATIONS,
    frequent_words: int = FREQUENT_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Compute word counts, then run Baum-Welch over the full corpus.

    Tasks hold only the top ``frequent_words`` words by count, with ties broken by sort order. A null
    text counts as a single end token, and duplicate rows are counted each time. Empty input gives a
    model that treats every word as unseen.
    """
    texts_df = docs.select(encode_utf8(col("text")).alias("text"))
    counts_df = map_batches(texts_df, _count_words, "word binary, uses long")
    counts_df = store(
        counts_df.groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts"
    )
    top_words = counts_df.orderBy(desc("uses"), "word").limit(frequent_words).toArrow()
    frequent = top_words["word"].combine_chunks()
    top_counts = top_words["uses"].to_numpy()
    distinct_words, total_words = counts_df.agg(count("*"), F.sum("uses")).first()
    symbol_counts = np.concatenate(
        [[docs.count(), (total_words or 0) - top_counts.sum()], top_counts]
    )

    chain = Chain.guess(symbol_counts, n_states, seed)
    history = []
    with scratch_scope():
        encoded_df = map_batches(
            texts_df, partial(_encode_batches, frequent=frequent), "symbols binary"
        )
        encoded_df = store(encoded_df, "symbols")
        for _ in range(iterations):
            chain, log_likelihood = chain.improved(encoded_df)
            history.append(log_likelihood)
    return LanguageModel(
        counts_df, frequent, symbol_counts, distinct_words, chain, tuple(history)
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the likelihood of each full text with the scaled forward algorithm.

    Returns one row per input row with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``score`` (log10 probability), ``perplexity`` and the baseline ``unigram_score``
    (log10 probability under the smoothed counts alone). A null or empty text counts as a single end
    token. Duplicate rows get the same scores, empty input gives empty output, and other columns are
    ignored.
    """
    schema = (
        "doc_id long, n_tokens long, n_known long, log_counts double, chain_score double,"
        " others array<binary>"
    )
    score_batches = partial(
        _score,
        frequent=model.frequent,
        symbol_counts=model.symbol_counts,
        chain=model.chain,
    )
    scored_df = map_batches(
        docs.select(doc_id(), encode_utf8(col("text")).alias("text")),
        score_batches,
        schema,
    )
    scored_df = store(
        scored_df.withColumn("row", monotonically_increasing_id()), "scored"
    )

    rare_df = scored_df.select("row", explode("others").alias("word"))
    rare_df = rare_df.join(model.counts, "word", "left").groupBy("row")
    rare_df = rare_df.agg(
        count("uses").alias("others_known"),
        F.sum(log10(coalesce("uses", lit(0)) + SMOOTHING)).alias("others_log_counts"),
        count("*").alias("n_others"),
    )
    joined_df = (
        scored_df.drop("others").join(rare_df, "row", "left").fillna(0, rare_df.columns)
    )

    distinct_tokens = model.distinct_words + bool(model.symbol_counts[_END])
    total_mass = model.train_tokens + SMOOTHING * (distinct_tokens + 1)
    distinct_rare_words = model.distinct_words - len(model.frequent)
    rare_mass = model.symbol_counts[_OTHER] + SMOOTHING * (distinct_rare_words + 1)
    rare_log_counts = col("others_log_counts")
    n_tokens = col("n_tokens")
    score = (
        col("chain_score") + rare_log_counts - col("n_others") * math.log10(rare_mass)
    )
    unigram_score = (
        col("log_counts") + rare_log_counts - n_tokens * math.log10(total_mass)
    )
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("others_known")).alias("n_known"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
        unigram_score.alias("unigram_score"),
    )


def _count_words(batches: Batches) -> Iterator[list]:
    """Pre-aggregate word counts across several chunks to reduce the rows sent to the JVM."""
    for chunks in batched(chunk_batches(batches), _CHUNKS_PER_COUNT):
        chunk_counts = [
            split_words(batch["text"]).spellings.value_counts() for batch in chunks
        ]
        table = pa.Table.from_struct_array(pa.chunked_array(chunk_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield from (
            batch.columns
            for batch in sums.select(["values", "counts_sum"]).to_batches()
        )


def _words_to_symbols(
    words: TokenizedTexts, vocab_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert frequent-word indices to symbols, and return them with the per-text offsets."""
    symbols = np.insert(vocab_indices + _FIRST_WORD, words.offsets[1:], _END)
    return symbols, arrays.lengths_to_offsets(words.counts + 1)


def _encode_batches(batches: Batches, frequent: pa.Array) -> Iterator[list]:
    for batch in chunk_batches(batches):
        words = split_words(batch["text"])
        yield [
            arrays.binary_array(*_words_to_symbols(words, words.places_in(frequent)))
        ]


def _score(
    batches: Batches, frequent: pa.Array, symbol_counts: np.ndarray, chain: Chain
) -> Iterator[list]:
    """Yield task-local partial scores and the rare words to look up in the word counts table."""
    is_local = np.arange(len(symbol_counts)) != _OTHER
    is_known = (symbol_counts > 0) & is_local
    log_counts = np.log10(symbol_counts + SMOOTHING) * is_local
    for batch in chunk_batches(batches):
        words = split_words(batch["text"])
        vocab_indices = words.places_in(frequent)
        symbols, offsets = _words_to_symbols(words, vocab_indices)
        is_rare = vocab_indices < 0
        text_ids = arrays.lengths_to_run_ids(words.counts)[is_rare]
        yield [
            batch["doc_id"],
            np.diff(offsets),
            np.add.reduceat(is_known[symbols], offsets[:-1], dtype=np.int64),
            np.add.reduceat(log_counts[symbols], offsets[:-1]),
            chain.log10_probabilities(symbols, offsets),
            arrays.list_array(words.spellings.filter(is_rare), text_ids, len(batch)),
        ]
