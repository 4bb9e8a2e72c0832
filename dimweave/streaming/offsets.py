"""Start offsets and progress tracking for file-backed topics.

Each consumer group has its own store and checkpoint, and therefore its own offsets. The Kafka
reader resolves its start offsets itself; see :class:`dimweave.sources.kafka.KafkaTopic`.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    map_from_arrays,
    when,
)

from dimweave.functions import utc
from dimweave.plans.constants import create_literal_df
from dimweave.sinks.store import StoreVersion
from dimweave.sinks.tables import TableSet
from dimweave.sources.kafka import EARLIEST, LATEST, StartPosition


def seek(tables: TableSet, topic_df: DataFrame, start: StartPosition) -> None:
    """Initialize a job's offsets so that its first run skips the records before ``start``.

    ``topic_df`` is the topic's current contents; partitions that appear later are read in full.
    Subsequent calls are no-ops, as committed offsets take precedence.
    """
    version = tables.checkout()
    if "partitions" in version.state:
        return
    start_offsets = topic_df.groupBy("partition_id").agg(
        F.min(when(_is_at_or_after(start), col("msg_offset"))).alias("first_offset")
    )
    start_offsets = create_literal_df(
        tables.spark, start_offsets.collect(), start_offsets.schema
    )
    skipped_offsets = (
        topic_df.join(start_offsets, "partition_id")
        .filter("first_offset IS NULL OR msg_offset < first_offset")
        .groupBy("partition_id")
        .agg(expr("max(msg_offset)"), expr("max(unix_micros(sent_at))"))
    )
    version.state["partitions"] = {
        str(partition): {"offset": offset, "clock": max_sent_at}
        for partition, offset, max_sent_at in skipped_offsets.collect()
    }
    version.commit()


def get_partition_progress(
    topic_df: DataFrame, before: StoreVersion, after: StoreVersion
) -> DataFrame:
    """Return a sync's progress between two store versions for each partition in ``topic_df``.

    Reports the number of ``records`` consumed, their ``first_offset``, the committed
    ``next_offset``, and the number of stored ``cells`` last written from the partition.
    """
    offset = col("msg_offset")
    is_new = coalesce(offset >= _next_offset(before), lit(True))
    consumed_offset = when(is_new & (offset < _next_offset(after)), offset)
    consumed_stats = topic_df.groupBy("partition_id").agg(
        count_distinct(consumed_offset).alias("records"),
        F.min(consumed_offset).alias("first_offset"),
    )
    cell_partitions = after.cells().selectExpr("stamp.lane AS partition_id")
    cell_counts = cell_partitions.groupBy("partition_id").agg(expr("count(*) AS cells"))
    progress = consumed_stats.withColumn("next_offset", _next_offset(after))
    return progress.join(cell_counts, "partition_id", "left").fillna({"cells": 0})


def _next_offset(version: StoreVersion) -> Column:
    committed = version.state.get("partitions", {})
    return _lookup_partition_offset(
        {int(partition): state["offset"] + 1 for partition, state in committed.items()}
    )


def _lookup_partition_offset(offsets: Mapping[int, int]) -> Column:
    partitions, values = (
        lit(list(c)).cast("array<bigint>") for c in (offsets, offsets.values())
    )
    return map_from_arrays(partitions, values)[col("partition_id")]


def _is_at_or_after(start: StartPosition) -> Column:
    if isinstance(start, datetime):
        return col("sent_at") >= utc.timestamp_literal(start)
    if start in (EARLIEST, LATEST):
        return lit(start == EARLIEST)
    return coalesce(col("msg_offset") >= _lookup_partition_offset(start), lit(True))
