"""Offset and partitioning checks for captured broker records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimweave.functions.text import decode_utf8
from dimweave.plans.ordered import last_before, apply_window_functions

_PARTITION_KEY = ("topic", "partition_id")


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each partition."""
    offsets = records.select(*_PARTITION_KEY, "msg_offset", "sent_at").distinct()
    previous_record = last_before("struct(msg_offset, sent_at)")
    return (
        apply_window_functions(
            offsets, ["partition_id", "topic"], ["msg_offset"], lower=previous_record
        )
        .filter("msg_offset > lower.msg_offset + 1")
        .selectExpr(
            *_PARTITION_KEY,
            "lower.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - lower.msg_offset - 1 AS missing",
            "lower.sent_at AS sent_before",
            "sent_at AS sent_after",
        )
    )


def find_keys_across_partitions(records: DataFrame) -> DataFrame:
    """Find message keys in multiple partitions, where offsets cannot identify the latest write.

    ``overlapping`` is false if the key's per-partition time ranges are disjoint.
    """
    time_ranges = (
        records.filter("msg_key IS NOT NULL")
        .withColumn("msg_key", decode_utf8("msg_key"))
        .groupBy(*_PARTITION_KEY, "msg_key")
        .agg(
            expr("count(DISTINCT msg_offset) AS records"),
            expr(
                "struct(min(sent_at) AS first, max(sent_at) AS last, partition_id) AS span"
            ),
        )
    )
    # The ranges are sorted by start time, so comparing adjacent pairs is enough to detect overlap.
    has_overlap = """exists(sequence(1, size(spans) - 1),
        place -> spans[place].first <= spans[place - 1].last)"""
    return (
        time_ranges.groupBy("topic", "msg_key")
        .agg(
            expr("sort_array(collect_list(span)) AS spans"),
            expr("sum(records) AS records"),
        )
        .filter("size(spans) > 1")
        .selectExpr(
            "topic",
            "msg_key",
            "sort_array(spans.partition_id) AS partition_ids",
            "records",
            f"{has_overlap} AS overlapping",
        )
    )
