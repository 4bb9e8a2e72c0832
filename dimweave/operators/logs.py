"""Compact and inspect the change log without applying its changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimweave.functions import utc
from dimweave.operators.changes import parse_headers, row_changes
from dimweave.operators.routing import route
from dimweave.plans.latest import get_latest_records, deduplicate


def compact_log(change_log: DataFrame) -> DataFrame:
    """Return the latest record for each message key, without parsing payloads.

    Keys whose latest payload is null (a tombstone) are removed. All records without a key are kept.
    """
    latest = get_latest_records(
        _with_key_hash(change_log), ["slot", "msg_key"], ["seq"]
    )
    return latest.filter("payload IS NOT NULL").drop("slot")


def with_superseded_count(compacted: DataFrame, change_log: DataFrame) -> DataFrame:
    """Add ``superseded``, the number of other records in the full log with the same key."""
    counts = (
        _with_key_hash(change_log.filter("msg_key IS NOT NULL"))
        .groupBy("slot", "msg_key")
        .agg(expr("count(DISTINCT seq) - 1 AS superseded"))
    )
    return (
        _with_key_hash(compacted)
        .join(counts, ["slot", "msg_key"], "left")
        .selectExpr(*compacted.columns, "coalesce(superseded, 0) AS superseded")
    )


def get_unrouted_changes(change_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Return deduplicated row changes that match no rule (mostly facts), with their payloads."""
    unrouted = route(row_changes(parse_headers(change_log)), rules, "left_anti")
    return deduplicate(
        unrouted.withColumn("arrived_on", utc.to_utc_date("arrived_at")).selectExpr(
            "seq", "source_table", "source_db", "change_type", "arrived_on", "payload"
        )
    )


def _with_key_hash(records: DataFrame) -> DataFrame:
    """Add ``slot``, a hash that sorts faster than long keys; null keys use ``seq`` to avoid skew."""
    return records.withColumn("slot", expr("nvl2(msg_key, xxhash64(msg_key), seq)"))
