"""Parquet-backed feeds that support both batch and streaming reads."""

import re
from collections.abc import Sequence, Set
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from dimweave import schemas
from dimweave.plans.constants import create_literal_df
from dimweave.plans.files import HadoopFileSystem
from dimweave.sources.rule_table import bind_rule_columns


@dataclass(frozen=True)
class Feed:
    """A Parquet file, or a folder to which files are added in the order of their records.

    ``files_per_batch`` limits the size of a stream's batches. Files are then taken in the order of
    their modification times. A stream that needs this to be the order of their records checks so
    when it starts, and an :class:`OrderGuard` does while it runs.
    """

    spark: SparkSession
    path: str
    schema: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read the feed's current contents as a batch."""
        return self.spark.read.schema(self.schema).parquet(_escape_glob(self.path))

    def read_files(self, urls: Sequence[str]) -> DataFrame:
        """The records of some of the feed's files, named as in Spark's ``_metadata.file_path``."""
        if not urls:
            return create_literal_df(self.spark, [], self.schema)
        paths = (_escape_glob(unquote(url)) for url in urls)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def stream(self, *, in_any_order: bool = False) -> DataFrame:
        """Stream the feed from the beginning. See :meth:`require_ordered_files`."""
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
            if not in_any_order:
                self.require_ordered_files()
        path = _escape_glob(self.path)
        if HadoopFileSystem(self.spark, self.path).is_file():
            # The streaming file source only accepts a single file as a glob pattern.
            parent, separator, file_name = path.rpartition("/")
            path = f"{parent}{separator}{{{file_name}}}"
        return reader.parquet(path)

    def require_ordered_files(self, known_files: Set[str] = frozenset()) -> set[str]:
        """Raise ``ValueError`` if a record first appears after a file with a higher seq or offset.

        Rate-limited batches would drop that record as a duplicate. New files are ordered after
        ``known_files`` even if they are older, as a file moved into the folder may be. Only
        positions from their earliest record onward are scanned. Return the updated known files.
        """
        df = self.read()
        files = set(df.inputFiles())
        if not (new_files := sorted(files - known_files)):
            return files
        is_log = "seq" in df.columns
        position_col = "seq" if is_log else "msg_offset"
        file_name = col("_metadata.file_name")
        is_new = lit(True)
        if known_files:
            [[min_position]] = (
                self.read_files(new_files).agg(F.min(position_col)).collect()
            )
            df = df.filter(col(position_col) >= min_position)
            is_new = file_name.isin([url.rpartition("/")[2] for url in new_files])
        positions_df = df.select(
            expr("0 AS lane" if is_log else "struct(topic, partition_id) AS lane"),
            col(position_col).alias("place"),
            struct(
                is_new, "_metadata.file_modification_time", file_name.alias("name")
            ).alias("file"),
        )
        preceding_window = "PARTITION BY lane ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        violation = (
            positions_df.groupBy("lane", "place")
            .agg(expr("min(file) AS file"))
            .groupBy("lane", "file")
            .agg(expr("min(place) AS first"), expr("max(place) AS last"))
            .withColumn("reached", expr(f"max(last) OVER ({preceding_window})"))
            .filter("first < reached")
            .first()
        )
        if violation:
            raise ValueError(
                f"the files of {self.path} are not in the order of their records: "
                f"{violation.file.name} brings {violation.first} after {violation.reached}; "
                "stream them without files_per_batch, from a new checkpoint"
            )
        return files


class FileOrderValidator:
    """Validates the order of new files in a rate-limited feed. Create it before the feed's stream.

    As one of a runner's ``guards``, it fails the job before a batch can skip out-of-order records.
    """

    def __init__(self, feed: Feed):
        self._feed = feed
        self._known = set(feed.read().inputFiles()) if feed.files_per_batch else set()

    def __call__(self) -> None:
        if self._feed.files_per_batch:
            self._known = self._feed.require_ordered_files(self._known)


@dataclass(frozen=True)
class SyncFeeds:
    """The inputs of a sync: row changes, rule changes and the rule table's startup snapshot.

    Only events whose source is ``rule_database`` and ``rule_table`` count as rule changes.
    """

    changes: Feed
    rule_changes: Feed
    startup_rules: DataFrame
    rule_database: str = schemas.RULE_DATABASE
    rule_table: str = schemas.RULE_TABLE


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each input as ``<name>.parquet``, either a file or a folder of files."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    @property
    def change_log(self) -> Feed:
        return self._feed("change_log", schemas.CHANGE_LOG_SCHEMA)

    @property
    def rule_log(self) -> Feed:
        return self._feed("rule_log", schemas.RULE_LOG_SCHEMA)

    @property
    def broker_records(self) -> Feed:
        return self._feed("broker_records", schemas.BROKER_RECORD_SCHEMA)

    def startup_rules(self) -> DataFrame:
        return bind_rule_columns(
            self.spark.read.parquet(f"{self.path}/startup_rules.parquet")
        )

    def catalog(self) -> DataFrame:
        return self._feed("dim_catalog", schemas.CATALOG_SCHEMA).read()

    def cells(self) -> DataFrame:
        return self._feed("dim_cells", schemas.CELL_SCHEMA).read()

    def source_dump(self) -> DataFrame:
        return self._feed("source_dump", schemas.SOURCE_DUMP_SCHEMA).read()

    def sync_feeds(self) -> SyncFeeds:
        return SyncFeeds(self.change_log, self.rule_log, self.startup_rules())

    def _feed(self, name: str, schema: str) -> Feed:
        return Feed(
            self.spark, f"{self.path}/{name}.parquet", schema, self.files_per_batch
        )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, because Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
