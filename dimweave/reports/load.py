"""Sync workload metrics from the change log: changed keys, hot keys and replication lag."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimweave.functions import utc
from dimweave.operators.changes import parse_headers, row_changes

# 2**14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 5000


def estimate_changed_keys(mutations: DataFrame) -> DataFrame:
    """Count mutations and estimate daily and rolling 7-day distinct keys per target table and day.

    The weekly estimate merges the daily HyperLogLog sketches to avoid double-counting keys.
    """
    week_window = (
        "PARTITION BY sink_table ORDER BY unix_date(arrived_on) RANGE 6 PRECEDING"
    )
    return (
        mutations.withColumn("arrived_on", utc.to_utc_date("arrived_at"))
        .selectExpr("seq", "sink_table", "arrived_on", "xxhash64(row_key) AS key_hash")
        .distinct()
        .groupBy("sink_table", "arrived_on")
        .agg(
            expr("count(*) AS mutations"),
            expr(f"hll_sketch_agg(key_hash, {_SKETCH_BITS}) AS keys"),
        )
        .selectExpr(
            "sink_table",
            "arrived_on",
            "mutations",
            "hll_sketch_estimate(keys) AS day_keys",
            f"hll_sketch_estimate(hll_union_agg(keys) OVER ({week_window})) AS week_keys",
        )
    )


def find_hot_keys(change_log: DataFrame, min_share: Fraction) -> DataFrame:
    """Return exact counts for message keys with at least ``min_share`` of all keyed records."""
    key_counts = (
        change_log.filter("msg_key IS NOT NULL")
        .groupBy("msg_key")
        .agg(expr("count(DISTINCT seq) AS records"))
    )
    return key_counts.withColumn(
        "total_records", key_counts.selectExpr("sum(records)").scalar()
    ).filter(
        f"records * {min_share.denominator} >= total_records * {min_share.numerator}"
    )


def with_lag(changes: DataFrame) -> DataFrame:
    """Add ``lag_ms``, the delay from a change's source time to its arrival in whole milliseconds."""
    return changes.selectExpr(
        "*", "unix_millis(arrived_at) - unix_millis(source_time) AS lag_ms"
    )


def compute_lag_quantiles(change_log: DataFrame) -> DataFrame:
    """Compute approximate replication lag quantiles and maximum lag per source table and day."""
    timestamped_changes = row_changes(parse_headers(change_log)).filter(
        "source_table IS NOT NULL AND source_time IS NOT NULL"
    )
    quantiles_expr = (
        f"percentile_approx(lag_ms, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        with_lag(timestamped_changes)
        .withColumn("arrived_on", utc.to_utc_date("arrived_at"))
        .selectExpr("seq", "source_table", "arrived_on", "lag_ms")
        .distinct()
        .groupBy("source_table", "arrived_on")
        .agg(
            expr("count(*) AS changes"),
            expr(f"{quantiles_expr} AS lags"),
            expr("max(lag_ms) AS max_ms"),
        )
        .selectExpr(
            "source_table",
            "arrived_on",
            "changes",
            "lags[0] AS p50_ms",
            "lags[1] AS p95_ms",
            "lags[2] AS p99_ms",
            "max_ms",
        )
    )
