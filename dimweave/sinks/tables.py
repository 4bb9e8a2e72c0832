"""Versioned Parquet tables, committed atomically with a job's progress.

Spark writes every batch to a new folder. A numbered JSON manifest then records each table's
folders and the job's state. Changes are invisible until the manifest exists, so a job can fail at
any point and be retried. Files are never overwritten. Only one job may write at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from copy import copy, deepcopy
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from pathlib import PurePosixPath
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimweave.plans.constants import create_literal_df
from dimweave.plans.files import HadoopFileSystem
from dimweave.plans.sizing import Setting, repartition_for_write

# Once a table has this many folders, the newest are compacted before another is added.
MAX_FOLDERS = Setting("spark.dimweave.maxFolders", 16)
_PARALLEL_LISTING_THRESHOLD = 32


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partitioning.

    Setting ``fold`` makes the table keyed: appended rows may supersede stored ones, and ``fold``
    reduces any sequence of appends to its net effect, both on read and during compaction.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, *partition_by: str) -> "Table":
        """Define a table with the columns of ``df``."""
        return cls(name, df.schema.toNullable().toDDL(), partition_by)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class Version:
    """A snapshot of the tables at one commit. Changes take effect on :meth:`commit`."""

    def __init__(
        self, spark: SparkSession, fs: HadoopFileSystem, number: int, head: int
    ):
        self.spark = spark
        self.number = number
        self._files = fs
        self._head = head
        manifest = json.loads(fs.read_text(_commit_file(number))) if number else {}
        self.parent: int = manifest.get("parent", 0)
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.state: dict = manifest.get("state", {})
        self._committed = self._as_json()

    def fork(self) -> Self:
        """Return a copy that can be modified without affecting this version."""
        clone = copy(self)
        clone.folders, clone.state = deepcopy(self.folders), deepcopy(self.state)
        return clone

    def read(self, table: Table) -> DataFrame:
        df = self.read_appends(table)
        return table.fold(df) if table.fold else df

    def read_appends(self, table: Table) -> DataFrame:
        """Read a table without applying its ``fold``, so callers can filter by key first."""
        return self._scan_table(table, self.folders.get(table.name, []))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as read back from storage.

        Only partitions that receive new rows are compacted, so inactive partitions are never
        rewritten.
        """
        new_folders = self._write_table(table, df)
        self.merge_crowded(table, set(map(_get_partition_path, new_folders)))
        self.folders.setdefault(table.name, []).extend(new_folders)
        return self._scan_table(table, new_folders)

    def merge_crowded(self, table: Table, partitions: Iterable[str] = ("",)) -> None:
        """Compact the newest folders of partitions at the folder limit, preserving their data."""
        folders = self.folders.get(table.name, [])
        partition_groups = (
            [f for f in folders if f.endswith(partition)] for partition in partitions
        )
        if input_folders := [
            folder for group in partition_groups for folder in self._crowded(group)
        ]:
            df = self._scan_table(table, input_folders)
            compacted_folders = self._write_table(
                table, table.fold(df) if table.fold else df
            )
            folders[:] = [
                folder for folder in folders if folder not in input_folders
            ] + compacted_folders

    def replace(self, table: Table, df: DataFrame) -> None:
        self.folders[table.name] = self._write_table(table, df)

    def retract(self, table: Table, base_version: "Version", condition: Column) -> None:
        """Delete rows matching ``condition``. All must have been appended after ``base_version``."""
        folders = self.folders.get(table.name, [])
        base_folders = base_version.folders.get(table.name, [])
        if new_folders := [folder for folder in folders if folder not in base_folders]:
            retained_df = self._scan_table(table, new_folders).filter(
                ~condition.eqNullSafe(True)
            )
            folders[:] = [f for f in folders if f in base_folders] + self._write_table(
                table, retained_df
            )

    def commit(self) -> None:
        """Commit as the latest version. Raise ``FileExistsError`` if another job committed first."""
        if self.number == self._head and self._as_json() == self._committed:
            return
        self.parent = self.number
        self._files.publish(_commit_file(self._head + 1), self._as_json().encode())
        self.number = self._head = self._head + 1
        self._committed = self._as_json()

    def _as_json(self) -> str:
        return json.dumps(
            {"parent": self.parent, "folders": self.folders, "state": self.state}
        )

    def _write_table(self, table: Table, df: DataFrame) -> list[str]:
        """Write rows to a new folder. Return its path, or its partition paths if partitioned."""
        df = df.selectExpr(*table.columns)
        if not table.partition_by:
            return [self._write(table.name, df)]
        clustered_df = repartition_for_write(df, table.partition_by)
        folder = self._write(table.name, clustered_df, table.partition_by)
        return self._files.glob(folder + "/*=*" * len(table.partition_by))

    def _write(
        self, prefix: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = self._new_folder(prefix)
        df.write.parquet(f"{self._files.root}/{folder}", partitionBy=list(partition_by))
        return folder

    def _new_folder(self, prefix: str) -> str:
        folder = f"{prefix}/write=v{self._head + 1}-{uuid.uuid4().hex[:12]}"
        self._files.claim(folder)
        return folder

    def _scan_table(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not table.partition_by:
            return self._scan(folders, table.schema)
        base_path = f"{self._files.root}/{table.name}"
        return self._scan(folders, table.schema, basePath=base_path).selectExpr(
            *table.columns
        )

    def _scan(self, folders: Sequence[str], schema: str, **options: str) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = [f"{self._files.root}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema).options(**options)
        # Above the threshold Spark starts a listing job, which only pays off for very many paths.
        chunk_size = (
            _PARALLEL_LISTING_THRESHOLD
            if len(paths) <= 4 * _PARALLEL_LISTING_THRESHOLD
            else len(paths)
        )
        dfs = [reader.parquet(*chunk) for chunk in batched(paths, chunk_size)]
        return reduce(lambda acc, df: acc.union(df), dfs)

    def _crowded(self, folders: list[str]) -> list[str]:
        """Select the newest folders for compaction once the folder limit is reached.

        Selection stops at a folder more than twice the size of all newer ones combined, so large
        old folders are rarely rewritten, however many small batches follow.
        """
        if len(folders) < max(2, MAX_FOLDERS.of(self.spark)):
            return []
        sizes = [self._files.size(folder) for folder in folders]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return folders[start:]


class TableSet:
    """The tables under one root folder. Version 0 is the empty state before the first commit."""

    version_type = Version

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)

    def checkout(self, number: int | None = None) -> Version:
        """Load a version, by default the latest. Committing an earlier version rolls back to it."""
        head = self._head()
        return self.version_type(
            self.spark, self._files, head if number is None else number, head
        )

    def read(self, table: Table) -> DataFrame:
        return self.checkout().read(table)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, commit, and return the stored table."""
        version = self.checkout()
        version.replace(table, df)
        version.commit()
        return version.read(table)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders that no retained version references, down to target and partition level."""
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        head = self._head()
        referenced = {
            folder
            for number in range(max(0, head - keep_versions) + 1, head + 1)
            for folders in self.checkout(number).folders.values()
            for folder in folders
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }
        in_progress_marker = f"/write=v{head + 1}-"
        unused, folders = [], self._files.glob("*/write=*")
        while folders:
            folder = folders.pop()
            if folder in ancestors:
                folders += self._files.glob(f"{folder}/*=*")
            elif folder not in referenced and in_progress_marker not in folder:
                unused.append(f"{self._files.root}/{folder}")
        return sorted(unused)

    def vacuum(self, keep_versions: int = 1) -> list[str]:
        """Delete the :meth:`unused_folders` that were written through this instance.

        Return the remaining ones, which come from earlier runs and are left to a retention job.
        """
        skipped_urls = []
        for url in self.unused_folders(keep_versions):
            folder = url.removeprefix(f"{self._files.root}/")
            if self._files.owns(folder):
                self._files.remove(folder)
            else:
                skipped_urls.append(url)
        return skipped_urls

    def _head(self) -> int:
        """Find the latest commit number by binary search, as long-running streams commit often."""
        low, high = 0, 1
        while self._files.exists(_commit_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(_commit_file(mid)):
                low = mid
            else:
                high = mid
        return low


def _commit_file(number: int) -> str:
    return f"_commits/{number:012d}.json"


def _get_partition_path(folder: str) -> str:
    """Return the partition suffix that follows ``<table>/write=...`` in a folder path."""
    return "".join(f"/{part}" for part in folder.split("/")[2:])
