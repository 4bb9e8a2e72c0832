"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with
the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the
columns of ``docs``, including any extra ones. Texts are never truncated, duplicate rows are treated
as separate documents, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from dimweave.llm.corpus import WORD_PATTERN, materialize_result
from dimweave.llm.decontamination import drop_contaminated
from dimweave.llm.mixing import mix_documents
from dimweave.llm.near_duplicates import drop_near_duplicates
from dimweave.llm.queries import read_table, round_robin_schedule, toxicity_model
from dimweave.llm.repeated_substrings import remove_repeats
from dimweave.llm.toxicity import drop_toxic

# Minimum word count for removing a repeated passage. Nearly all such passages fill the byte window.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 240


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    A score equal to the threshold counts as toxic. Null and empty texts are kept, and duplicates
    get the same result.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Identical rows are reduced to one, and null ids sort last. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` and drop documents with no words left.

    Null and empty texts are dropped too. Every occurrence of a passage is removed, so no
    tiebreaker is needed.
    """
    deduped_df = remove_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS).filter(
        col("text").rlike(WORD_PATTERN)
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per use of a document, with its ``epoch``, sorted by training ``position``.

    A null source counts as a separate source, texts with no words are excluded, and ties are
    broken by ``doc_id``.
    """
    return mix_documents(docs, round_robin_schedule(docs))


STAGES = [
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing
    an executor requires recomputing at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
