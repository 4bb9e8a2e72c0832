"""Publish each target's current rows as a plain Parquet table, for tools that only read Parquet.

Each target gets a directory named after it, with ``row_key`` and one string column for every
``family:qualifier`` pair it contains. Null means an absent cell, as distinct from a stored ``''``.
"""

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from dimweave.functions.text import folder_name, is_identifier
from dimweave.plans.constants import create_literal_df
from dimweave.plans.files import HadoopFileSystem
from dimweave.plans.scratch import materialize
from dimweave.session import settings
from dimweave.sinks.store import DimensionStore, StoreVersion

# Qualifiers may differ only in case, which Spark would otherwise reject as duplicate columns.
_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}
_COLUMN_NAME_EXPR = "concat(family, ':', qualifier)"
_MAX_CONCURRENT_TABLES = 8
_RECORD_SCHEMA = "sink_table string, row_key string, column_names array<string>, cell_values array<string>"


class Publisher:
    """Keeps the tables under ``root`` in sync with a store's targets.

    It only replaces or removes tables that it wrote itself. If any other table occupies an output
    path, such as one from an earlier run, it raises ``FileExistsError`` before changing anything.
    """

    def __init__(self, store: DimensionStore, root: str):
        self._store = store
        self._files = HadoopFileSystem(store.spark, root)
        self._published: dict[str, list[str]] = {}

    def refresh(self) -> None:
        """Write the targets that changed since the last call, and remove those that were dropped.

        Each table is written to a staging directory, which then replaces the previous version.
        """
        version = self._store.checkout()
        current_folders = {
            target: version.folders_of(target) for target in version.families
        }
        changed_targets = [
            target
            for target in current_folders
            if current_folders[target] != self._published.get(target)
        ]
        for table_dir in map(_table_folder, changed_targets):
            if self._files.exists(table_dir) and not self._files.owns(table_dir):
                raise FileExistsError(
                    f"{self._files.root}/{table_dir} is not this run's to replace"
                )

        columns_by_target = _collect_column_names(version.cells(changed_targets))
        with settings(version.spark, _CASE_SENSITIVE_CONF), ThreadPoolExecutor(
            _MAX_CONCURRENT_TABLES
        ) as pool:
            staging_dirs = list(
                pool.map(
                    lambda t: self._draft(version, t, columns_by_target[t]),
                    changed_targets,
                )
            )
        for target in self._published.keys() - current_folders.keys():
            self._withdraw(target)
        for target, staging_dir in zip(changed_targets, staging_dirs, strict=True):
            self._withdraw(target)
            self._files.move(staging_dir, _table_folder(target))
            self._published[target] = current_folders[target]

    def _draft(
        self, version: StoreVersion, target: str, column_names: list[str]
    ) -> str:
        cell_map = expr(
            f"map_from_entries(collect_list(struct({_COLUMN_NAME_EXPR}, cell_value)))"
        )
        rows = version.cells([target]).groupBy("row_key").agg(cell_map.alias("cells"))
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        pivoted = rows.select(
            "row_key", *(rows.cells[name].alias(name) for name in column_names)
        )
        pivoted.write.parquet(self._files.claim(staging_dir))
        return staging_dir

    def _withdraw(self, target: str) -> None:
        if self._published.pop(target, None) is not None:
            self._files.remove(_table_folder(target))


def read_published_records(spark: SparkSession, root: str) -> DataFrame:
    """Read all records from the tables under ``root``, each with its table's sorted column names.

    An empty table is represented by one record with the key ``''`` and no columns.
    """
    record_dfs = [create_literal_df(spark, [], _RECORD_SCHEMA)]
    with settings(spark, _CASE_SENSITIVE_CONF):
        for table_name in HadoopFileSystem(spark, root).glob("*"):
            table = spark.read.parquet(f"{root}/{table_name}")
            column_names = table.columns[1:]
            if not column_names:
                record_dfs.append(
                    create_literal_df(spark, [(table_name, "", [], [])], _RECORD_SCHEMA)
                )
                continue
            value_columns = [f"value_{index}" for index in range(len(column_names))]
            table = table.toDF("row_key", *value_columns)
            record_dfs.append(
                table.select(
                    lit(table_name), "row_key", lit(column_names), array(value_columns)
                )
            )
        return materialize(reduce(DataFrame.union, record_dfs), "published")


def _collect_column_names(cells: DataFrame) -> dict[str, list[str]]:
    columns_by_target = defaultdict(list)
    for target, name in sorted(
        cells.selectExpr("sink_table", _COLUMN_NAME_EXPR).distinct().collect()
    ):
        columns_by_target[target].append(name)
    return columns_by_target


def _table_folder(target: str) -> str:
    return target if is_identifier(target) else folder_name(target)
