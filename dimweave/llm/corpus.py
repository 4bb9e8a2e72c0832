"""Shared helpers for document columns and for materializing intermediate tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, crc32, lit, struct, transform

from dimweave.plans.scratch import scratch_folder, scratch_scope
from dimweave.session import settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as text, modulo ``num_folds``, is ``fold``. False if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key``, for joining back to rows that may be skewed on that key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Grouping by an additional derived column forces Spark to reshuffle this small side.
    """
    return df.groupBy(key, F.hash(key).alias("_hash")).agg(*aggregates).drop("_hash")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared checkpoint folder."""
    return _write(df, scratch_folder(df.sparkSession, label))


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, and delete its intermediate tables."""
    folder = scratch_folder(spark, label)
    with scratch_scope():
        return _write(compute(), folder)


def _write(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` and read it back. This truncates lineage, so shuffle files are freed immediately."""
    spark = df.sparkSession
    with settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")
