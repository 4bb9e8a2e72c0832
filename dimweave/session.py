"""Local SparkSession setup and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = f"{_STATE_PACKAGE}.RocksDBStateStoreProvider"


def get_local_session(
    cores: int | str = "*", memory: str = "8g", **overrides: str
) -> SparkSession:
    """Get or create a local session. None of these settings is required for correctness."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("dimweave")
    defaults = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Every batch runs the same few plans, so their generated code should be compiled once.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # On small data, rendering query plans and capturing call sites add significant overhead.
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Avoid the overhead of writing a checksum file for every local file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # RocksDB requires those checksum files, so use the on-heap streaming state store instead.
        STATE_PROVIDER_KEY: f"{_STATE_PACKAGE}.HDFSBackedStateStoreProvider",
    }
    return builder.config(map=defaults | overrides).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
