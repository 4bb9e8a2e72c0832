"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dimweave.plans.files import TemporaryFolder

_SCOPE: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder below ``spark.checkpoint.dir``.

    It lasts until the end of the enclosing :func:`scratch_scope`, or else of the application.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    temp_dir = TemporaryFolder(spark, root, f"dimweave-{label}")
    if (scope := _SCOPE.get()) is not None:
        scope.append(temp_dir)
    return temp_dir.url


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so they do not accumulate."""
    temp_dirs: list[TemporaryFolder] = []
    token = _SCOPE.set(temp_dirs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Materialize ``df`` as a scratch table to truncate lineage and get accurate size statistics."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
