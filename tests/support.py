"""Test helpers for comparing results and inspecting query plans."""

import tracemalloc
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Low thresholds make small inputs use the plans intended for very large, skewed data. Session
# defaults are also overridden, since the library must not depend on them.
LARGE_DATA_CONF = {
    "spark.dimweave.broadcastBytes": "0",
    "spark.dimweave.pinnedRows": "2",
    "spark.dimweave.singleTaskBytes": "0",
    "spark.dimweave.sliceRows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}


def comparable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def to_row_multiset(result) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(
        map(comparable, result.collect() if isinstance(result, DataFrame) else result)
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = to_row_multiset(actual), to_row_multiset(expected)
    unexpected, missing = (
        sorted(rows, key=repr) for rows in (actual - expected, expected - actual)
    )
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected, such as {unexpected[:3]}\n"
            f"{len(missing)} missing, such as {missing[:3]}"
        )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(collected_df._jdf.queryExecution().executedPlan())


def count_scanned_rows(spark: SparkSession, query: StreamingQuery) -> int:
    """Count the rows a terminated streaming query read from files, including its scratch tables."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def measure_peak_bytes(func) -> int:
    """Return the peak bytes allocated by Python and NumPy in this process while ``func()`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
