"""Backfill target tables from a source dump or the retained change log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dimweave.jobs import sync
from dimweave.operators import cells as cell_ops
from dimweave.operators import routing, rules
from dimweave.operators.dumps import DUMP_TIEBREAKERS, parse_dump
from dimweave.schemas import CELL_KEY
from dimweave.sinks.store import DimensionStore, StoreVersion
from dimweave.sinks.tables import Table

SOURCE_DUMP = "source_dump"
_RECOVERED_TABLE = Table("recovered", cell_ops.WRITE_SCHEMA)


def initial_load(
    store: DimensionStore, dump_df: DataFrame, startup_rules_df: DataFrame
) -> None:
    """Create the target tables for the startup rules and bulk-load them from a dump."""
    sync.initialize_store(store, startup_rules_df)
    backfill_from_dump(store, dump_df)


def backfill_from_dump(store: DimensionStore, dump_df: DataFrame) -> None:
    """Upsert each dump row at the sequence number at which it was read.

    The dump overrides earlier changes, deletes and drops, while later ones take precedence, so the
    backfill is idempotent. The store must already have processed the rule events up to the dump.
    Rows that match a rule but cannot be applied are quarantined.
    """
    version = store.checkout()
    sync.require_log_order(version)
    routed_df = sync.classify_changes(version, parse_dump(dump_df)).filter(
        "sink_table IS NOT NULL"
    )
    upserts_df = cell_ops.with_write_stamp(
        sync.filter_storable_changes(routed_df), lane=cell_ops.DUMP_LANE
    )
    version.merge(upserts_df, SOURCE_DUMP, DUMP_TIEBREAKERS)
    version.commit()


@dataclass(frozen=True)
class BackfillRowSink(sync.RowSink):
    """Sink for a store that loaded ``dump`` while its rule feed may have been lagging.

    When a rule event arrives late, the dump rows for the affected targets are also reprocessed.
    """

    dump: DataFrame

    def repair(self, version: StoreVersion, impact: sync.Lateness) -> None:
        if impact.targets:
            sync.reprocess_targets(
                version, impact, kept=f"stamp.lane = {cell_ops.RECOVERY_LANE}"
            )
            reclassified_df = sync.reclassify(
                version, impact, SOURCE_DUMP, parse_dump(self.dump)
            )
            version.merge(
                cell_ops.with_write_stamp(reclassified_df, lane=cell_ops.DUMP_LANE),
                SOURCE_DUMP,
                DUMP_TIEBREAKERS,
            )


def cells_with_origin(store: DimensionStore) -> DataFrame:
    """Return stored cells with their ``origin``: 'dump', 'log', or 'stored' if never rewritten."""
    return store.cells().selectExpr(
        *CELL_KEY,
        "cell_value",
        f"""CASE WHEN stamp IS NULL THEN 'stored'
                 WHEN stamp.lane = {cell_ops.DUMP_LANE} THEN 'dump'
                 ELSE 'log' END AS origin""",
        "seq",
    )


def backfill_from_log(store: DimensionStore, change_log_df: DataFrame) -> DataFrame:
    """Insert missing cells by replaying the log as if the current rules had always applied.

    This recovers changes that arrived before their rule, were rejected by a faulty rule, or were
    removed by a rebuild. Existing cells are never modified. Returns the recovered cells.
    """
    version = store.checkout()
    position = sync.positions(version).get(sync.CHANGE_LOG)
    current_rules_df = rules.get_current_rules(sync.read_rule_history(version))
    for rule in (
        current_rules_df.orderBy("source_table")
        .select("sink_table", "families")
        .collect()
    ):
        sync.ensure_target_exists(version, rule.sink_table, rule.families)

    unbounded_rules_df = current_rules_df.drop("from_seq", "to_seq")
    mutations_df = routing.mutations(
        change_log_df.filter(sync.up_to_position(position)), unbounded_rules_df
    )
    compacted_df = cell_ops.compact_mutations(cell_ops.with_write_stamp(mutations_df))
    missing_df = cell_ops.get_visible_cells(cell_ops.to_writes(compacted_df)).join(
        version.cells(), list(CELL_KEY), "left_anti"
    )
    # The new write stamp sorts after all existing tombstones and before all future changes.
    restamped_df = cell_ops.with_write_stamp(
        missing_df, position or 0, cell_ops.RECOVERY_LANE, "stamp.position"
    )
    recovered_df = version.append(_RECOVERED_TABLE, restamped_df)
    version.add_cells(recovered_df)
    version.commit()
    return recovered_df.selectExpr(
        *CELL_KEY, "cell_value", "stamp.position AS seq", "source_table"
    )
