"""Changes to the stored dimensions between two points in time, derived from the sync's inputs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from dimweave.jobs.sync import positions_at, up_to_position
from dimweave.operators import cells as cell_ops
from dimweave.operators import dumps, routing, timeline
from dimweave.operators.lifecycle import plan_table_actions, get_target_lifetimes
from dimweave.operators.rules import build_rule_versions
from dimweave.plans.latest import get_latest_records
from dimweave.plans.sizing import (
    broadcast_if_small,
    repartition_for_explode,
    single_partition_if_small,
    inline_or_materialize,
)
from dimweave.schemas import BY_SOURCE_ROW, CELL_KEY, SOURCE_ROW_KEY


@dataclass(frozen=True)
class SyncInputs:
    """The change log, the rule history, and the store's initial catalog and cells."""

    change_log: DataFrame
    history: DataFrame
    catalog: DataFrame
    cells: DataFrame

    def mutations(self, predicate: str = "true") -> DataFrame:
        return timeline.get_applied_mutations(
            self.change_log.filter(predicate), self.history, self.catalog
        )

    def initial_writes(self) -> DataFrame:
        return timeline.initial_writes(self.cells, self.history, self.catalog)


def compute_rebuild_losses(inputs: SyncInputs) -> DataFrame:
    """Count the rows and cells lost, and the rows restored, per rule event that drops a target.

    A row counts as restored if, in the final state, its key exists in the event's successor target
    or, after a rule deletion, in a target with the same name as the dropped one.
    """
    drop_seqs = get_target_lifetimes(inputs.history, inputs.catalog).selectExpr(
        "dropped_seq AS seq"
    )
    drops = (
        plan_table_actions(inputs.history)
        .filter("action = 'drop'")
        .join(broadcast_if_small(drop_seqs), "seq", "left_semi")
        .selectExpr("seq AS dropped_seq", "sink_table", "successor")
    )
    compacted = cell_ops.compact_mutations(inputs.mutations(), ["dropped_seq"])
    writes = cell_ops.to_writes(compacted, "dropped_seq").unionByName(
        inputs.initial_writes()
    )
    successor_window = "PARTITION BY row_key, coalesce(successor, sink_table)"
    losses = (
        cell_ops.get_visible_cells(writes, ["dropped_seq"])
        .groupBy("row_key", "sink_table", "dropped_seq")
        .count()
        .join(broadcast_if_small(drops), ["dropped_seq", "sink_table"], "left")
        .withColumn(
            "is_back", expr(f"bool_or(dropped_seq IS NULL) OVER ({successor_window})")
        )
        .groupBy("dropped_seq")
        .agg(
            expr("count(*) AS rows_lost"),
            expr("sum(count) AS cells_lost"),
            expr("count_if(is_back) AS rows_back"),
        )
    )
    return drops.join(losses, "dropped_seq", "left").selectExpr(
        "dropped_seq AS seq",
        "sink_table",
        "nvl2(successor, 'rule_update', 'rule_delete') AS cause",
        "successor",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("rows_lost", "cells_lost", "rows_back")
        ),
    )


def compute_net_changes(
    inputs: SyncInputs, since: datetime, until: datetime
) -> DataFrame:
    """Return the minimal cell-level diff between the store at ``since`` and at ``until``."""
    if since > until:
        raise ValueError("the first moment must not be after the second")
    period_ends = positions_at(inputs.change_log, since, until)
    mutations = inputs.mutations(up_to_position(period_ends[-1])).withColumn(
        "period", timeline.assign_period("seq", period_ends)
    )
    writes = (
        cell_ops.to_writes(
            cell_ops.compact_mutations(mutations, ["period"]), "period", "dropped_seq"
        )
        .unionByName(inputs.initial_writes().withColumn("period", lit(1)))
        .withColumn(
            "dropped_period", timeline.assign_period("dropped_seq", period_ends)
        )
    )
    change_expr = """CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete'
        ELSE 'update' END AS change"""
    cell_diffs = timeline.diff_cells_by_period(writes).filter("period = 2")
    return cell_diffs.selectExpr(*CELL_KEY, change_expr, "old_value", "new_value")


def reconcile_with_source(inputs: SyncInputs, dump: DataFrame) -> DataFrame:
    """Return rows that differ between each table's first snapshot and the store as of its seq.

    ``finding`` is 'missing' from the store, 'extra' in it, or 'different' in the ``differing``
    columns. A stored row counts for a table only if it has all the cells that its rule lists.
    """
    # Join each snapshot to the rule in effect at its seq, so the result also works as a rule table.
    snapshots = inline_or_materialize(
        routing.route(dumps.first_reads(dump), build_rule_versions(inputs.history))
    )
    dump_mutations = routing.to_mutations(
        dumps.parse_dump(dumps.filter_by_snapshots(dump, snapshots)), snapshots
    )
    expected = get_latest_records(
        dump_mutations, BY_SOURCE_ROW, dumps.DUMP_TIEBREAKERS
    ).selectExpr(*SOURCE_ROW_KEY, "cell_values AS expected")
    diff_columns_expr = (
        "filter(qualifiers, (name, place) -> expected[place] != actual[place])"
    )
    return (
        expected.join(
            _get_stored_rows_as_of(inputs, snapshots), list(BY_SOURCE_ROW), "full"
        )
        .filter("NOT expected <=> actual")
        .join(broadcast_if_small(snapshots), "source_table")
        .selectExpr(
            *SOURCE_ROW_KEY,
            "sink_table",
            """CASE WHEN actual IS NULL THEN 'missing' WHEN expected IS NULL THEN 'extra'
                ELSE 'different' END AS finding""",
            f"sort_array({diff_columns_expr}) AS differing",
        )
    )


def _get_stored_rows_as_of(inputs: SyncInputs, snapshots: DataFrame) -> DataFrame:
    """Return the stored values of the rule's columns at each snapshot's seq, for complete rows."""
    checks = broadcast_if_small(
        snapshots.selectExpr(
            "sink_table",
            "source_table AS checked_table",
            "seq AS read_seq",
            "family AS checked_family",
            "qualifiers AS checked_columns",
        )
    )
    not_dropped_expr = "coalesce(read_seq < dropped_seq, true)"
    [[max_snapshot_seq]] = (
        single_partition_if_small(snapshots).selectExpr("max(seq)").collect()
    )
    mutations = inputs.mutations(up_to_position(max_snapshot_seq))
    visible_mutations = mutations.join(checks, "sink_table").filter(
        f"seq <= read_seq AND {not_dropped_expr}"
    )
    compacted = cell_ops.compact_mutations(
        _project_checked_columns(visible_mutations), ["checked_table"]
    )
    initial_writes = (
        inputs.initial_writes().join(checks, "sink_table").filter(not_dropped_expr)
    )
    initial_puts = initial_writes.selectExpr(
        "*",
        "'put' AS kind",
        "array(qualifier) AS qualifiers",
        "array(cell_value) AS cell_values",
    )
    combined = compacted.unionByName(
        _project_checked_columns(initial_puts), allowMissingColumns=True
    )
    # Explode puts into cells after the shuffle, to avoid shuffling the row key once per cell.
    key_columns = ("row_key", "sink_table", "checked_table")
    writes = cell_ops.to_writes(
        repartition_for_explode(combined, *key_columns), "checked_table", "width"
    )
    return (
        cell_ops.get_visible_cells(
            writes.filter("family IS NULL OR qualifier > 0"), ["checked_table"]
        )
        .groupBy(*key_columns, "width")
        .agg(expr("sort_array(collect_list(struct(qualifier, cell_value))) AS cells"))
        .filter("size(cells) = width")
        .selectExpr(
            "checked_table AS source_table", "row_key", "cells.cell_value AS actual"
        )
    )


def _project_checked_columns(mutations: DataFrame) -> DataFrame:
    """Return all deletes and the puts that write a checked column, encoded to reduce shuffle size.

    Each qualifier becomes its 1-based index among the ``width`` checked columns, or 0 if it is not
    checked. ``stamp`` is reduced to its position, which is enough to order changes within one log.
    """
    is_checked_expr = (
        "family = checked_family AND arrays_overlap(qualifiers, checked_columns)"
    )
    indexes_expr = (
        "transform(qualifiers, name -> int(array_position(checked_columns, name)))"
    )
    return mutations.filter(f"kind = 'delete' OR {is_checked_expr}").withColumns(
        {
            "qualifiers": expr(indexes_expr),
            "width": expr("size(checked_columns)"),
            "stamp": col("stamp.position"),
        }
    )
