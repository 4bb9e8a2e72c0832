"""Standalone store operations: table actions, upserts, deletes, and purging orphan cells."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dimweave.jobs.sync import CHANGE_LOG, require_log_order
from dimweave.operators import rules
from dimweave.operators.cells import with_write_stamp
from dimweave.operators.lifecycle import plan_table_actions
from dimweave.operators.routing import mutations
from dimweave.plans.constants import create_literal_df
from dimweave.plans.scratch import materialize
from dimweave.plans.sizing import broadcast_if_small, single_partition_if_small
from dimweave.plans.touched import split_by_keys
from dimweave.schemas import CELL_KEY, CELL_SCHEMA, STORED_ROW_KEY
from dimweave.sinks.store import DimensionStore, collect_sorted_actions
from dimweave.sinks.tables import Table

PURGED_CELLS = Table("purged_cells", f"{CELL_SCHEMA}, reason string")


def apply_table_actions(store: DimensionStore, actions: DataFrame) -> DataFrame:
    """Create and drop targets, and return a summary of every target that existed at any point.

    ``creates`` and ``drops`` count the actions that took effect.
    """
    version = store.checkout()
    initial_targets = set(version.families)
    action_counts = Counter(
        (row.sink_table, row.action)
        for row in version.carry_out(collect_sorted_actions(actions))
    )
    version.commit()

    targets = create_literal_df(
        store.spark,
        [
            (
                name,
                version.families.get(name),
                action_counts[name, "create"],
                action_counts[name, "drop"],
            )
            for name in sorted(initial_targets | {name for name, _ in action_counts})
        ],
        "sink_table string, families array<string>, creates bigint, drops bigint",
    )
    target_sizes = (
        version.cells()
        .groupBy("sink_table")
        .agg(expr("count(DISTINCT row_key) AS stored_rows"), expr("count(*) AS cells"))
    )
    return targets.join(target_sizes, "sink_table", "left").selectExpr(
        "sink_table",
        "families IS NOT NULL AS present",
        "families",
        "creates",
        "drops",
        "coalesce(stored_rows, 0) AS stored_rows",
        "coalesce(cells, 0) AS cells",
    )


def upsert_rows(
    store: DimensionStore, change_log: DataFrame, rule_table: DataFrame
) -> DataFrame:
    """Upsert the change log's puts, ignoring deletes and creating any missing targets.

    Returns every stored cell with its ``outcome``: 'untouched' if the log has no put for it, else
    'inserted', 'unchanged' or 'updated'. Only the rows that have a put are compared.
    """
    version = store.checkout()
    require_log_order(version)
    cells_before = version.cells()
    snapshot = rules.filter_usable_events(rules.to_snapshot_records(rule_table))
    version.carry_out(collect_sorted_actions(plan_table_actions(snapshot)))
    puts = mutations(change_log, rules.get_usable_rules(rule_table)).filter(
        "kind = 'put'"
    )
    staged_writes = version.staged_writes(
        version.merge(with_write_stamp(puts), CHANGE_LOG)
    )
    version.commit()

    affected_before, _ = split_by_keys(cells_before, staged_writes, STORED_ROW_KEY)
    affected_after, unaffected = split_by_keys(
        version.cells(), staged_writes, STORED_ROW_KEY
    )
    put_cells = (
        staged_writes.select(*CELL_KEY)
        .distinct()
        .join(
            affected_before.selectExpr(*CELL_KEY, "cell_value AS old_value"),
            list(CELL_KEY),
            "left",
        )
        .withColumn("has_put", lit(True))
    )
    outcome_expr = """CASE
        WHEN has_put IS NULL THEN 'untouched'
        WHEN old_value IS NULL THEN 'inserted'
        WHEN cell_value = old_value THEN 'unchanged'
        ELSE 'updated' END AS outcome"""
    all_cells = affected_after.join(put_cells, list(CELL_KEY), "left").unionByName(
        unaffected, True
    )
    return all_cells.selectExpr(
        *CELL_KEY, "cell_value", "IF(has_put, seq, NULL) AS seq", outcome_expr
    )


def delete_rows(
    store: DimensionStore, change_log: DataFrame, rule_table: DataFrame
) -> DataFrame:
    """Delete, across all column families, each row whose latest mutation in the log is a delete.

    Returns one row per key that is stored or marked for deletion, with its ``outcome``: 'deleted',
    'kept', or 'unknown' if the key to delete was not stored.
    """
    keys_to_delete = materialize(
        mutations(change_log, rules.get_usable_rules(rule_table))
        .groupBy(*STORED_ROW_KEY)
        .agg(
            expr("max(seq) AS seq"),
            expr("max(IF(kind = 'delete', seq, NULL)) AS delete_seq"),
        )
        .filter("seq = delete_seq"),
        "doomed",
    )
    version = store.checkout()
    require_log_order(version)
    cells_before, _ = split_by_keys(version.cells(), keys_to_delete, STORED_ROW_KEY)
    cells_before = cells_before.selectExpr(*STORED_ROW_KEY, "true AS held")
    null_columns = ("family", "qualifier", "cell_value", "source_table")
    tombstones = with_write_stamp(keys_to_delete).selectExpr(
        *STORED_ROW_KEY, "stamp", *(f"string(NULL) AS {name}" for name in null_columns)
    )
    version.add_cells(tombstones)
    version.commit()

    cells_after = version.cells().selectExpr(*STORED_ROW_KEY, "true AS remains")
    counts = (
        cells_before.unionByName(cells_after, allowMissingColumns=True)
        .unionByName(keys_to_delete, allowMissingColumns=True)
        .groupBy(*STORED_ROW_KEY)
        .agg(
            expr("max(delete_seq) AS delete_seq"),
            expr("count(held) AS cells_held"),
            expr("count(remains) AS cells_left"),
        )
    )
    return counts.selectExpr(
        *STORED_ROW_KEY,
        """CASE WHEN delete_seq IS NULL THEN 'kept' WHEN cells_held > 0 THEN 'deleted'
                ELSE 'unknown' END AS outcome""",
        "delete_seq",
        "IF(delete_seq IS NULL, 0, cells_held - cells_left) AS cells_removed",
        "cells_left",
    )


def with_orphan_reason(cells: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Add ``reason``: 'no_rule', 'no_family', 'unlisted', or null if a usable rule covers the cell."""
    maintained_columns = (
        single_partition_if_small(rules.get_usable_rules(rule_table))
        .selectExpr("sink_table", "family", "explode(qualifiers) AS qualifier")
        .groupBy("sink_table")
        .agg(expr("collect_set(struct(family, qualifier)) AS maintained"))
    )
    reason_expr = """CASE
        WHEN maintained IS NULL THEN 'no_rule'
        WHEN array_contains(maintained, struct(family, qualifier)) THEN NULL
        WHEN array_contains(maintained.family, family) THEN 'unlisted'
        ELSE 'no_family' END"""
    joined = cells.join(broadcast_if_small(maintained_columns), "sink_table", "left")
    return joined.withColumn("reason", expr(reason_expr)).drop("maintained")


def purge_orphan_cells(store: DimensionStore, rule_table: DataFrame) -> DataFrame:
    """Move the cells that no rule maintains to the archive, and return them.

    Targets without a rule are dropped, and only targets that lose cells are rewritten.
    """
    version = store.checkout()
    orphans = with_orphan_reason(version.cells(), rule_table).filter(
        "reason IS NOT NULL"
    )
    purged = version.append(PURGED_CELLS, orphans)

    def collect_targets(df: DataFrame) -> set[str]:
        return {row.sink_table for row in df.select("sink_table").distinct().collect()}

    targets_with_rules = collect_targets(
        single_partition_if_small(rules.get_usable_rules(rule_table))
    )
    for target in set(version.families) - targets_with_rules:
        version.drop(target)
    if targets_to_rewrite := collect_targets(purged) & targets_with_rules:
        classified = with_orphan_reason(version.writes(targets_to_rewrite), rule_table)
        version.rewrite(
            targets_to_rewrite,
            classified.filter("reason IS NULL OR family IS NULL").drop("reason"),
        )
    version.commit()
    return purged
