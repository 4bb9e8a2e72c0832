"""The dimension store: a namespace of wide-column target tables plus a quarantine table.

The store is merge-on-read. A merge appends each target's net writes as a new Parquet folder, so
its cost scales with the batch size rather than the table size. Reads merge these deltas into the
affected rows until :meth:`DimensionStore.settle` compacts them. Dropping a target only removes its
folder references and leaves the files to :meth:`DimensionStore.vacuum`, so a name taken from a
rule is never used to delete a path.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, current_timestamp, expr, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimweave.functions.text import folder_column, folder_name, require_identifier
from dimweave.operators import cells as cell_ops
from dimweave.operators.lifecycle import ACTION_ORDER
from dimweave.operators.routing import IS_REJECTED
from dimweave.plans.sizing import repartition_for_write
from dimweave.schemas import CELL_KEY
from dimweave.sinks.tables import Table, TableSet, Version

_STORED_WRITE_SCHEMA = f"{cell_ops.WRITE_SCHEMA}, written_at timestamp"
_REJECT_SCHEMA = (
    "feed string, seq bigint, partition_id bigint, msg_offset bigint, reject_reason string, "
    "source_db string, source_table string, sink_table string, payload string"
)
QUARANTINE = Table(
    "quarantine", f"reject struct<{_REJECT_SCHEMA}>", fold=lambda df: df.distinct()
)
_QUARANTINE_FOLDER = "x-quarantine"

# Settled (compacted) folders hold at most one write per cell; merged (delta) folders may hold more.
_SETTLED, _MERGED = "settled", "merged"

# Maps each target's folder name to the staged folder that holds its part of a batch.
StagedFolders = Mapping[str, str]


class StoreVersion(Version):
    """A snapshot of the targets at one commit, plus any uncommitted changes."""

    @property
    def families(self) -> dict[str, list[str]]:
        """The catalog, mapping each existing target to its column families."""
        return self.state.setdefault("families", {})

    def create(self, target: str, families: Sequence[str]) -> bool:
        """Create an empty target if it does not exist. Return whether it was created."""
        require_identifier(target)
        if not families:
            raise ValueError(f"target {target} needs a column family")
        if target in self.families:
            return False
        self.families[target] = list(families)
        self.state.setdefault("created_in", {})[target] = self._head + 1
        return True

    def drop(self, target: str) -> bool:
        """Drop a target and all its cells. Return whether it existed."""
        if target not in self.families:
            require_identifier(target)
            return False
        del self.families[target]
        self.state.get("created_in", {}).pop(target, None)
        self.folders.pop(_table_name(target), None)
        return True

    def carry_out(self, actions: Iterable[Row]) -> list[Row]:
        """Apply actions from :func:`collect_sorted_actions` and return those that took effect."""
        applied_actions = []
        for action in actions:
            if action.action == "create":
                was_applied = self.create(action.sink_table, action.families)
            else:
                was_applied = self.drop(action.sink_table)
            if was_applied:
                applied_actions.append(action)
        return applied_actions

    def adopt(self, catalog_df: DataFrame, cells_df: DataFrame) -> None:
        """Import the targets in ``catalog_df`` unchanged, with their cells from ``cells_df``."""
        families_by_target = {
            row.sink_table: row.families for row in catalog_df.collect()
        }
        self.families.update(families_by_target)
        imported_df = cells_df.where(col("sink_table").isin(list(families_by_target)))
        self.rewrite(families_by_target, cell_ops.existing_cells_to_writes(imported_df))

    def merge(
        self, df: DataFrame, feed: str, tiebreakers: Sequence[str] = ()
    ) -> dict[int, StagedFolders]:
        """Upsert and delete rows in their targets. Return the folders written by :meth:`stage`."""
        self.compact()
        staged = self.stage(df, feed, tiebreakers)
        self.attach(staged.get(0, {}))
        return staged

    def stage(
        self, df: DataFrame, feed: str, tiebreakers: Sequence[str] = ()
    ) -> dict[int, StagedFolders]:
        """Write the net effect of stamped mutations without attaching it to the targets.

        Records with a rejecting ``outcome`` are quarantined in the same pass, so the input is
        parsed once and never cached. ``tiebreakers`` orders mutations with equal stamps. The output
        is partitioned by the ``period`` column, which defaults to 0 if missing.
        """
        if "period" not in df.columns:
            df = df.withColumn("period", lit(0))
        net_df = cell_ops.compact_mutations(
            _with_reject(df, feed), ["period", "reject"], tiebreakers
        )
        target_col = when(expr("reject IS NULL"), folder_column("sink_table"))
        routed_df = net_df.withColumn(
            "target", target_col.otherwise(_QUARANTINE_FOLDER)
        )
        writes_df = cell_ops.to_writes(
            repartition_for_write(
                routed_df, ["period", "target"], ["row_key", "stamp"]
            ),
            "current_timestamp() AS written_at",
            "reject",
            "period",
            "target",
        )
        staged = defaultdict(dict)
        for folder in self._files.glob(
            f"{self._write(_MERGED, writes_df, ['period', 'target'])}/*/*"
        ):
            period, name = (part.partition("=")[2] for part in folder.split("/")[-2:])
            staged[int(period)][name] = folder
        return dict(staged)

    def staged_writes(self, staged: Mapping[int, StagedFolders]) -> DataFrame:
        """Read the writes from one :meth:`stage` call, including their ``period``."""
        root_folders = {
            folder.rsplit("/", 2)[0]
            for part in staged.values()
            for folder in part.values()
        }
        writes_df = self._scan(
            sorted(root_folders), f"{_STORED_WRITE_SCHEMA}, period int, target string"
        )
        return writes_df.where(f"target != '{_QUARANTINE_FOLDER}'").drop("target")

    def attach(self, staged: StagedFolders) -> None:
        """Add staged writes to existing targets and staged rejects to the quarantine."""
        table_names = {
            folder_name(target): _table_name(target) for target in self.families
        }
        table_names[_QUARANTINE_FOLDER] = QUARANTINE.name
        for name, folder in staged.items():
            if name in table_names:
                self.folders.setdefault(table_names[name], []).append(folder)

    def add_cells(self, writes_df: DataFrame) -> None:
        """Append individual writes, at most one per cell, to existing targets."""
        self.attach(
            self._write_settled(writes_df.withColumn("written_at", current_timestamp()))
        )

    def rewrite(self, targets: Iterable[str], writes_df: DataFrame) -> None:
        """Overwrite ``targets`` with ``writes_df``, which must already be compacted."""
        staged = self._write_settled(writes_df)
        for target in targets:
            self.folders[_table_name(target)] = _get_staged_folders(target, staged)

    def settle(self, targets: Iterable[str]) -> None:
        """Compact each of ``targets``, if necessary, into one folder that needs no merge on read."""
        uncompacted = [
            target
            for target in targets
            if [folder.split("/")[0] for folder in self.folders_of(target)]
            not in ([], [_SETTLED])
        ]
        if uncompacted:
            self.rewrite(uncompacted, self.writes(uncompacted))

    def write_empty_targets(self) -> None:
        """Write an empty Parquet file for each target that has never been written to."""
        buffer = pa.BufferOutputStream()
        pq.write_table(
            to_arrow_schema(StructType.fromDDL(_STORED_WRITE_SCHEMA)).empty_table(),
            buffer,
        )
        empty_parquet = buffer.getvalue().to_pybytes()
        output_folder = self._new_folder(_SETTLED)
        for target in self.families:
            if not self.folders_of(target):
                folder = f"{output_folder}/target={folder_name(target)}"
                self._files.publish(f"{folder}/empty.parquet", empty_parquet)
                self.folders[_table_name(target)] = [folder]

    def take_back(
        self, targets: Iterable[str], lineage: Sequence[Self], retain_condition: str
    ) -> None:
        """Roll back ``targets`` to the last version in ``lineage``.

        Later writes that match ``retain_condition`` are preserved. ``lineage`` lists this version's
        ancestors, newest first. A recreated target retains nothing from before its recreation.
        """
        added_folders = set()
        for target in set(targets) & set(self.families):
            created_in = self.state.get("created_in", {}).get(target, 0)
            folder_history = [
                v.folders_of(target) if v.number >= created_in else [] for v in lineage
            ]
            self.folders[_table_name(target)] = list(folder_history[-1])
            added_folders |= set().union(*folder_history) - set(folder_history[-1])
        self._add_again(sorted(added_folders), retain_condition)

    def keep_backfills(self, reverted: Sequence[Self]) -> None:
        """Reapply backfills from the ``reverted`` versions before rolling back to this one."""
        later_folders = {
            folder
            for v in reverted
            for name in self.families
            for folder in v.folders_of(name)
        }
        current_folders = {
            folder for name in self.families for folder in self.folders_of(name)
        }
        self._add_again(sorted(later_folders - current_folders), cell_ops.IS_BACKFILLED)

    def compact(self) -> None:
        """Compact the newest folders of all targets that reached the folder limit, in one job."""
        self.merge_crowded(QUARANTINE)
        candidates = {
            target: self._crowded(self.folders_of(target)) for target in self.families
        }
        input_folders = [
            folder for folders in candidates.values() for folder in folders
        ]
        if not input_folders:
            return
        staged = self._write_settled(
            cell_ops.settle(self._scan(input_folders, _STORED_WRITE_SCHEMA))
        )
        for target, folders in candidates.items():
            if folders:
                self.folders_of(target)[-len(folders) :] = _get_staged_folders(
                    target, staged
                )

    def writes(self, targets: Iterable[str] | None = None) -> DataFrame:
        """Return the stored cells and tombstones of ``targets`` (all targets by default)."""
        compacted_folders = []
        base_folders = []
        delta_folders = []
        for target in self.families if targets is None else targets:
            folders = self.folders_of(target)
            if folders and folders[0].startswith(_SETTLED):
                (base_folders if folders[1:] else compacted_folders).append(folders[0])
                folders = folders[1:]
            delta_folders += folders
        compacted_df = self._scan(compacted_folders, _STORED_WRITE_SCHEMA)
        if not delta_folders:
            return compacted_df
        base_df = self._scan(base_folders, _STORED_WRITE_SCHEMA)
        delta_df = self._scan(delta_folders, _STORED_WRITE_SCHEMA)
        return compacted_df.union(cell_ops.merge_writes(base_df, delta_df))

    def cells(self, targets: Iterable[str] | None = None) -> DataFrame:
        """Return one row per stored cell, with the ``seq`` of its last put (null if imported)."""
        puts_df = self.writes(targets).where("family IS NOT NULL")
        return puts_df.selectExpr("*", "stamp.position AS seq")

    def rejects(self) -> DataFrame:
        """Return the distinct rejected changes and dump rows, with their rejection reasons."""
        return self.read(QUARANTINE).select("reject.*")

    def folders_of(self, target: str) -> list[str]:
        """Return a target's data folders. Identical folders imply identical cells."""
        return self.folders.get(_table_name(target), [])

    def _add_again(self, folders: Sequence[str], condition: str) -> None:
        if folders:
            writes_df = self._scan(folders, _STORED_WRITE_SCHEMA).where(condition)
            self.attach(self._write_settled(cell_ops.settle(writes_df)))

    def _write_settled(self, writes_df: DataFrame) -> StagedFolders:
        routed_df = writes_df.withColumn("target", folder_column("sink_table"))
        clustered_df = repartition_for_write(
            routed_df, ["target"], ["row_key", "qualifier"]
        )
        output_folder = self._write(_SETTLED, clustered_df, ["target"])
        return {
            folder.rpartition("=")[2]: folder
            for folder in self._files.glob(f"{output_folder}/t*")
        }


class DimensionStore(TableSet):
    """The target tables of one sync, stored under a root folder that acts as their namespace."""

    version_type = StoreVersion

    def checkout(self, number: int | None = None) -> StoreVersion:
        return super().checkout(number)

    def adopt(self, catalog_df: DataFrame, cells_df: DataFrame) -> None:
        """Bootstrap a new store from existing targets. Do nothing if it already has a commit."""
        version = self.checkout()
        if version.number == 0:
            version.adopt(catalog_df, cells_df)
            version.commit()

    def settle(self) -> None:
        """Compact all deltas into their targets. Run regularly, while no other job is writing."""
        version = self.checkout()
        version.settle(version.families)
        version.commit()

    def cells(self) -> DataFrame:
        return self.checkout().cells()

    def table(
        self, target: str, columns: Mapping[str, tuple[str, str]] | None = None
    ) -> DataFrame:
        """Pivot a target to wide format, with one column per named ``(family, qualifier)``.

        By default, every stored pair is included and named ``family:qualifier``.
        """
        version = self.checkout()
        if target not in version.families:
            raise KeyError(f"no such target: {target}")
        cells_df = version.cells([target])
        if columns:
            return cell_ops.pivot_cells(cells_df, columns)
        named_cells_df = cells_df.withColumn(
            "name", concat_ws(":", "family", "qualifier")
        )
        return named_cells_df.groupBy("row_key").pivot("name").agg(F.max("cell_value"))


def diff_versions(before: StoreVersion, after: StoreVersion) -> DataFrame:
    """Return the cells whose ``old_value`` and ``new_value`` differ between two versions.

    Null means the cell is absent. Targets with the same folders in both versions are not read.
    """
    targets = {*before.families, *after.families}
    changed_targets = sorted(
        name for name in targets if before.folders_of(name) != after.folders_of(name)
    )
    old_df = before.cells(changed_targets).selectExpr(
        *CELL_KEY, "cell_value AS old_value"
    )
    new_df = after.cells(changed_targets).selectExpr(
        *CELL_KEY, "cell_value AS new_value"
    )
    return old_df.join(new_df, list(CELL_KEY), "full").where(
        "NOT old_value <=> new_value"
    )


def collect_sorted_actions(actions_df: DataFrame) -> list[Row]:
    """Collect table actions in execution order. Like any DDL, they are issued one at a time."""
    return actions_df.orderBy(*ACTION_ORDER).collect()


def infer_catalog(cells_df: DataFrame) -> DataFrame:
    """Infer the targets and their column families from a table of cells."""
    return cells_df.groupBy("sink_table").agg(
        expr("sort_array(collect_set(family)) AS families")
    )


def _table_name(target: str) -> str:
    return f"target:{target}"


def _get_staged_folders(target: str, staged: StagedFolders) -> list[str]:
    folder = staged.get(folder_name(target))
    return [folder] if folder else []


def _with_reject(df: DataFrame, feed: str) -> DataFrame:
    """Add the ``reject`` struct to rejected records and set their ``cell_values`` to null."""
    if "outcome" not in df.columns:
        return df.withColumn("reject", expr(f"CAST(NULL AS struct<{_REJECT_SCHEMA}>)"))
    position_sql = ", ".join(
        name if name in df.columns else f"bigint(NULL) AS {name}"
        for name in ("seq", "partition_id", "msg_offset")
    )
    reject_sql = f"""struct('{require_identifier(feed)}' AS feed, {position_sql}, outcome AS reject_reason,
        source_db, source_table, sink_table, payload)"""
    return df.withColumns(
        {
            "reject": expr(f"IF({IS_REJECTED}, {reject_sql}, NULL)"),
            "cell_values": expr(f"IF({IS_REJECTED}, NULL, cell_values)"),
        }
    )
