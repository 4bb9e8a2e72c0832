"""Select one row per group, with a map-side reduction so a hot key cannot overload one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row in each group according to ``order``; nulls rank lowest.

    Spark plans this as a window group limit on both sides of the shuffle.
    """
    descending_order = ", ".join(f"{column} DESC" for column in order)
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {descending_order})"
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate(df: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Remove duplicates, assuming that rows with the same ``keys`` are identical."""
    return get_latest_records(df, keys, keys[:1])
