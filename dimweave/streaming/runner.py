"""Run streaming jobs and filter out redelivered records.

Feeds deliver in order, so one position per log or partition detects any redelivery, however late.
The position is committed with the job's output, and state does not grow with the feed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from dimweave.functions import utc
from dimweave.plans.constants import create_literal_df
from dimweave.plans.scratch import scratch_scope
from dimweave.plans.sizing import broadcast_if_small
from dimweave.sinks.tables import TableSet, Version


@dataclass(frozen=True)
class Runner:
    """Runs streaming jobs, checkpointing each one to ``<checkpoint_root>/<job_name>``.

    ``interval`` is the trigger interval; if None, a job processes all available data and stops.
    ``after_batch`` is called with the batch ID after the batch is written but before it is
    checkpointed. ``guards`` run before each batch and can raise to stop the job.
    """

    checkpoint_root: str
    interval: str | None = "10 seconds"
    after_batch: Callable[[int], None] | None = None
    guards: Sequence[Callable[[], None]] = ()

    def start(
        self,
        job_name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Pass each micro-batch of ``stream`` to ``process_batch``, which must be idempotent."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            for guard in self.guards:
                guard()
            with scratch_scope():
                process_batch(batch)
            if self.after_batch:
                self.after_batch(batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(on_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.checkpoint_root}/{job_name}")
            .trigger(**trigger)
            .start()
        )

    def start_writing(
        self,
        job_name: str,
        stream: DataFrame,
        tables: TableSet,
        write_batch: Callable[[Version, DataFrame], None],
    ) -> StreamingQuery:
        """For each batch, apply ``write_batch`` to the latest version of ``tables`` and commit."""

        def process_batch(batch: DataFrame) -> None:
            version = tables.checkout()
            write_batch(version, batch)
            version.commit()

        return self.start(job_name, stream, process_batch)

    def follow_log(
        self,
        job_name: str,
        log: DataFrame,
        tables: TableSet,
        write_batch: Callable[[Version, DataFrame], None],
    ) -> StreamingQuery:
        """Like :meth:`start_writing`, but filter batches with :func:`consume_new_log_records`."""

        def write_new_records(version: Version, batch: DataFrame) -> None:
            if (new_records := consume_new_log_records(version, batch)) is not None:
                write_batch(version, new_records)

        return self.start_writing(job_name, log, tables, write_new_records)


def consume_new_log_records(
    version: Version, batch: DataFrame, max_seq: int | None = None
) -> DataFrame | None:
    """Return the records after the version's position and advance the position past them.

    Returns None if there are no new records. Pass ``max_seq``, if known, to avoid scanning the
    batch for it.
    """
    if (position := version.state.get("position")) is not None:
        batch = batch.filter(f"seq > {position}")
    if max_seq is None:
        [[max_seq]] = batch.selectExpr("max(seq)").collect()
    if max_seq is None or (position is not None and max_seq <= position):
        return None
    version.state["position"] = max_seq
    return batch


def consume_new_topic_records(
    version: Version, batch: DataFrame, start: datetime | None = None
) -> DataFrame | None:
    """Like :func:`consume_new_log_records`, but for one topic, tracking an offset per partition.

    If ``start`` is given, each partition begins at the first offset sent at or after that time.
    The added ``earlier_clock`` column is the partition's maximum ``sent_at`` in previous batches.
    """
    committed = version.state.get("partitions", {})
    is_eligible = col("sent_at") >= utc.timestamp_literal(start) if start else lit(True)
    offset_ranges = batch.groupBy("partition_id").agg(
        F.min(when(is_eligible, col("msg_offset"))),
        expr("max(msg_offset)"),
        expr("max(unix_micros(sent_at))"),
    )

    start_offsets, state_updates = [], {}
    for (
        partition,
        first_offset,
        last_offset,
        batch_max_sent_at,
    ) in offset_ranges.collect():
        previous_state = committed.get(str(partition), {})
        first_offset = previous_state["offset"] + 1 if previous_state else first_offset
        if first_offset is not None and first_offset <= last_offset:
            start_offsets.append((partition, first_offset, previous_state.get("clock")))
            max_sent_at = max(
                batch_max_sent_at, previous_state.get("clock", batch_max_sent_at)
            )
            state_updates[str(partition)] = {
                "offset": last_offset,
                "clock": max_sent_at,
            }
    if not start_offsets:
        return None

    version.state["partitions"] = committed | state_updates
    schema = "partition_id bigint, first_offset bigint, earlier_clock bigint"
    start_offsets_df = create_literal_df(version.spark, start_offsets, schema)
    return (
        batch.join(broadcast_if_small(start_offsets_df), "partition_id")
        .filter("msg_offset >= first_offset")
        .withColumn("earlier_clock", expr("timestamp_micros(earlier_clock)"))
        .drop("first_offset")
    )
