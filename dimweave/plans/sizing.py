"""Size-based query plan optimizations, each with a fallback for inputs above its threshold."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from dimweave.plans.scratch import materialize


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden by ``key`` in the session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum input size to broadcast or coalesce into a single partition.
BROADCAST_BYTES = Setting("spark.dimweave.broadcastBytes", 10 << 20)
# Maximum number of computed rows to inline in the query plan.
MAX_INLINE_ROWS = Setting("spark.dimweave.pinnedRows", 20_000)
# Maximum input size that a single task can handle, regardless of skew.
SINGLE_TASK_BYTES = Setting("spark.dimweave.singleTaskBytes", 32 << 20)
# Target number of rows per slice of a hot key.
SLICE_ROWS = Setting("spark.dimweave.sliceRows", 50_000)

_MIN_SCAN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_WRITE_TASKS = 32


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df`` without running a job.

    Sources of unknown size are treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )
    return sum(int(str(size)) for size in sizes)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, assuming it is no larger than its input.

    Files are measured by compressed size, so use this only for rules, names and numbers. Row
    values can be arbitrarily larger once decompressed.
    """
    return estimate_input_bytes(df) <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`is_small`; otherwise defer to adaptive query execution."""
    return broadcast(df) if is_small(df) else df


def single_partition_if_small(df: DataFrame) -> DataFrame:
    """Put a small table in one partition, so that its windows and groups need no shuffle."""
    return df.coalesce(1) if is_small(df) else df


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is small enough that skew does not matter."""
    return estimate_input_bytes(df) <= SINGLE_TASK_BYTES.of(df.sparkSession)


def inline_or_materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once to get its actual size and avoid recomputation.

    Small results from small inputs are inlined in the plan; others are written to a scratch table.
    """
    spark = df.sparkSession
    if fits_one_task(df):
        limit = MAX_INLINE_ROWS.of(spark)
        head = df.limit(limit + 1).toArrow()
        if 0 < head.num_rows <= limit:
            return spark.createDataFrame(head, df.schema)
    return materialize(df, "pinned")


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan that is too small to use every core, before expensive per-row work."""
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_BYTES_PER_TASK,
    )
    if num_partitions > 1 and input_bytes < num_partitions * _MIN_SCAN_SPLIT_BYTES:
        return df.repartition(num_partitions, *columns)
    return df


def repartition_for_explode(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` before a step that explodes each row into many.

    Large inputs keep the session's full shuffle partition count. Adaptive query execution would
    otherwise coalesce partitions based on their pre-explode size and overload the tasks.
    """
    if fits_one_task(df):
        return df.repartition(*columns)
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), *columns
    )


def repartition_for_write(
    df: DataFrame, partition_columns: Sequence[str], range_columns: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows by output partition, splitting large partitions across tasks.

    Splits use ``range_columns`` if given, which also enables file skipping, and adaptive query
    execution otherwise. For small inputs, opening files dominates, so it is spread across cores.
    """
    if fits_one_task(df):
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(min(parallelism, _MAX_WRITE_TASKS), *partition_columns)
    if range_columns:
        return df.repartitionByRange(*partition_columns, *range_columns)
    return df.hint("rebalance", *partition_columns)
