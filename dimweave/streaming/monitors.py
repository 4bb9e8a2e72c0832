"""Streams that monitor the change log for volume, late arrivals and inactive tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from dimweave.functions import utc
from dimweave.operators.changes import parse_headers, row_changes
from dimweave.operators.routing import route
from dimweave.operators.rules import get_usable_rules
from dimweave.plans.sizing import single_partition_if_small
from dimweave.sinks.tables import Table, TableSet, Version
from dimweave.streaming.runner import Runner


def _sum_rates(rates: DataFrame) -> DataFrame:
    return rates.groupBy("source_table", "hour_start").agg(
        *(expr(f"sum({metric}) AS {metric}") for metric in ("puts", "deletes", "late")),
        expr("max(last_arrival) AS last_arrival"),
    )


def _merge_activity_intervals(activity: DataFrame) -> DataFrame:
    return activity.groupBy("source_table", "slot").agg(
        expr("min(first_us) AS first_us"), expr("max(last_us) AS last_us")
    )


CHANGE_RATES = Table(
    "change_rates",
    "source_table string, hour_start timestamp, puts bigint, deletes bigint, late bigint, "
    "last_arrival timestamp",
    fold=_sum_rates,
)
SILENCES = Table(
    "silences",
    "source_table string, silent_from timestamp, silent_until timestamp, seconds bigint, "
    "ongoing boolean",
)
# First and last arrival per monitored table and time slot; a null table covers all other records.
_ACTIVITY = Table(
    "activity",
    "source_table string, slot bigint, first_us bigint, last_us bigint",
    fold=_merge_activity_intervals,
)


def start_change_rates(
    change_log: DataFrame, out: TableSet, runner: Runner, late_threshold: timedelta
) -> StreamingQuery:
    """Maintain ``CHANGE_RATES``: change counts per source table and hour of source time.

    There is no watermark: a change updates its hour however late it arrives, and counts as ``late``
    if it arrives more than ``late_threshold`` after its source time.
    """
    threshold_us = late_threshold // timedelta(microseconds=1)

    def write_batch(version: Version, batch_df: DataFrame) -> None:
        changes_df = row_changes(parse_headers(batch_df)).filter(
            "source_table IS NOT NULL AND source_time IS NOT NULL"
        )
        metrics_df = (
            changes_df.withColumn("hour", utc.hours_since_epoch("source_time"))
            .withColumn("hour_start", utc.hour_start("hour"))
            .selectExpr(
                "seq",
                "source_table",
                "hour_start",
                "int(kind = 'put') AS puts",
                "int(kind = 'delete') AS deletes",
                f"int(unix_micros(arrived_at) - unix_micros(source_time) > {threshold_us}) AS late",
                "arrived_at AS last_arrival",
            )
        )
        version.append(CHANGE_RATES, _sum_rates(metrics_df.distinct()))

    return runner.follow_log("change_rates", change_log, out, write_batch)


def start_silence_alerts(
    change_log: DataFrame,
    rule_table: DataFrame,
    out: TableSet,
    runner: Runner,
    gap_threshold: timedelta,
) -> StreamingQuery:
    """Maintain ``SILENCES``: the gaps in which a table with a rule sent no row changes.

    Gaps are bounded by the log's first and last arrival, so a gap is ``ongoing`` while other
    records keep arriving. A gap longer than ``gap_threshold`` cannot fit in a time slot of that
    length, so the state only needs the first and last arrival per table and slot.
    """
    threshold_us = gap_threshold // timedelta(microseconds=1)
    rules_df = get_usable_rules(rule_table)

    def write_batch(version: Version, batch_df: DataFrame) -> None:
        arrivals_df = route(parse_headers(batch_df), rules_df, "left").selectExpr(
            "IF(kind IN ('put', 'delete') AND sink_table IS NOT NULL, source_table, NULL)"
            " AS source_table",
            f"(unix_micros(arrived_at) - pmod(unix_micros(arrived_at), {threshold_us})) AS slot",
            "unix_micros(arrived_at) AS first_us",
            "unix_micros(arrived_at) AS last_us",
        )
        version.append(_ACTIVITY, _merge_activity_intervals(arrivals_df))
        version.replace(
            SILENCES,
            _find_silences(version.read_appends(_ACTIVITY), rules_df, threshold_us),
        )

    return runner.start_writing("silence_alerts", change_log, out, write_batch)


def _find_silences(
    activity: DataFrame, rules_df: DataFrame, threshold_us: int
) -> DataFrame:
    activity = single_partition_if_small(activity)
    [bounds] = activity.selectExpr("min(first_us)", "max(last_us)").collect()
    boundaries_df = rules_df.select(
        "source_table",
        explode(lit(list(bounds)).cast("array<bigint>")).alias("first_us"),
    ).withColumn("last_us", col("first_us"))
    intervals_df = _merge_activity_intervals(
        activity.filter("source_table IS NOT NULL")
    )
    previous_arrival_sql = """max(last_us) OVER (
        PARTITION BY source_table ORDER BY first_us, slot NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        single_partition_if_small(
            intervals_df.unionByName(boundaries_df, allowMissingColumns=True)
        )
        .withColumn("since_us", expr(previous_arrival_sql))
        .filter(f"first_us - since_us > {threshold_us}")
        .selectExpr(
            "source_table",
            "timestamp_micros(since_us) AS silent_from",
            "timestamp_micros(first_us) AS silent_until",
            "(first_us - since_us) div 1000000 AS seconds",
            "slot IS NULL AS ongoing",
        )
    )
