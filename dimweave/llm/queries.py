"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    get,
    greatest,
    length,
    lit,
    row_number,
    sha2,
    size,
)

from dimweave.llm import licenses, quality_rules, toxicity
from dimweave.llm.corpus import doc_id, in_fold
from dimweave.llm.decontamination import find_contamination
from dimweave.llm.language_id import identify_languages, train_language_crf
from dimweave.llm.language_model import score_texts, train_language_model
from dimweave.llm.mixing import place_documents
from dimweave.llm.near_duplicates import find_near_duplicates
from dimweave.llm.quality_classifier import train_quality
from dimweave.llm.repeated_substrings import PASSAGE_WORDS, find_repeats

QUALITY_THRESHOLD = 0.3
# Source weights at the start, middle and end of training. The curves average 1, 2 and 3: low-weight
# sources decay, medium-weight sources peak halfway, and high-weight sources ramp up towards the end.
CURRICULUM = ((1.5, 1.0, 0.5), (1.5, 2.5, 1.5), (2.0, 2.5, 5.0))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def round_robin_schedule(docs: DataFrame) -> DataFrame:
    """Assign ``CURRICULUM`` curves to sources round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    curves = array(*(lit(list(curve)) for curve in CURRICULUM))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", curves[source_index % len(CURRICULUM)])
    )


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``column`` from ``labels`` as ``label``, excluding the 20% held out for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_label_held_out())
    return labels.select("doc_id", col(column).alias("label"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    docs = read_table(spark, data_dir, "documents")
    return toxicity.train_toxicity(docs, training_labels(spark, data_dir, "toxic"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, training_labels(spark, data_dir, "quality"))
    scores = docs.select(doc_id(), model.score(col("text")).alias("score"))
    return _select_predictions(scores, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the start of its most toxic window."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return _select_predictions(scores, toxicity.THRESHOLD, "n_windows", "worst_window")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language switch count, with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, train_language_crf(docs.filter(~held_out)))
    n_switches = greatest(size("spans") - 1, lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram baseline and model log10 probabilities, with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining text.

    ``n_passage_bytes`` counts the bytes in repeated 50-word passages, which are often shorter.
    """
    repeats = find_repeats(
        read_table(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    )
    passage_bytes = aggregate(
        "passages", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and its results under the base and standard policies."""
    rule_results = quality_rules.materialize_rule_results(
        read_table(spark, data_dir, "documents")
    )
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed",
        "policy_version",
        "reasons",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    placements = place_documents(docs, round_robin_schedule(docs))
    first_position = get("positions", 0).alias("first_position")
    report = placements.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base notice positions, license labels and restriction score."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice.phrase.isin(*licenses.BASE_NOTICES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(licenses.distinct_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def _is_label_held_out() -> Column:
    return in_fold(5, 0)


def _select_predictions(
    scores: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    held_out = _is_label_held_out().alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, *extra_cols)
