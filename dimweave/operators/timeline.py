"""Build a timeline of sync writes for point-in-time queries without replaying to each point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from dimweave.operators import cells as cell_ops
from dimweave.operators.lifecycle import get_target_lifetimes
from dimweave.operators.routing import mutations, with_lifetime
from dimweave.operators.rules import build_rule_versions
from dimweave.plans.sizing import broadcast_if_small
from dimweave.schemas import CELL_KEY


def get_applied_mutations(
    change_log: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return mutations whose target exists, with a write stamp and the target's ``dropped_seq``."""
    routed = mutations(change_log, build_rule_versions(history))
    return cell_ops.with_write_stamp(
        with_lifetime(routed, get_target_lifetimes(history, catalog))
    )


def initial_writes(
    cells: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Convert existing cells of catalog targets to writes, with the target's ``dropped_seq``."""
    initial_lifetimes = get_target_lifetimes(history, catalog).filter("in_catalog")
    lookup = broadcast_if_small(initial_lifetimes.select("sink_table", "dropped_seq"))
    return cell_ops.existing_cells_to_writes(
        cells.select(*CELL_KEY, "cell_value").join(lookup, "sink_table")
    )


def assign_period(seq: str, period_ends: Sequence[int | None]) -> Column:
    """Return the 1-based index of the first period that ends at or after ``seq``.

    ``period_ends`` must be non-decreasing; None marks a period that ends before all records.
    The result is null after the last period.
    """
    cases = [
        f"WHEN {seq} <= {'NULL' if end is None else end} THEN {period}"
        for period, end in enumerate(period_ends, 1)
    ]
    return expr(f"CASE {' '.join(cases)} END")


def diff_cells_by_period(writes: DataFrame) -> DataFrame:
    """Compare each cell's value at the end of a period with the end of the previous period.

    ``writes`` must include ``period`` and the target's nullable ``dropped_period``, and must be
    reduced to net writes per period, which bounds the writes per row. Returns ``old_value`` and
    ``new_value`` for each cell and period where they differ; null means the cell is absent.
    """
    # All windows share this partitioning and ordering, so the writes are shuffled and sorted once.
    row_window = (
        "PARTITION BY row_key, sink_table ORDER BY family, qualifier, period, stamp"
    )
    unbounded_window = (
        f"{row_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )

    def build_cell_offset_expr(offset_func: str, column: str) -> str:
        same_cell_conditions = (
            f"{offset_func}({name}) OVER ({row_window}) <=> {name}"
            for name in ("family", "qualifier")
        )
        return f"IF({' AND '.join(same_cell_conditions)}, {offset_func}({column}) OVER ({row_window}), NULL)"

    write_version = "struct(period, stamp)"
    deleted_period = (
        f"array_min(filter(deletes, delete -> delete >= {write_version})).period"
    )
    intervals = (
        writes.selectExpr(
            *(*CELL_KEY, "cell_value", "period", "stamp", "dropped_period"),
            f"collect_list(IF(family IS NULL, {write_version}, NULL)) OVER ({unbounded_window}) AS deletes",
            f"{build_cell_offset_expr('lead', 'period')} AS replaced_period",
        )
        .withColumn(
            "until", expr(f"least(replaced_period, {deleted_period}, dropped_period)")
        )
        .filter("family IS NOT NULL AND coalesce(until > period, true)")
        .selectExpr(
            *(*CELL_KEY, "cell_value", "period", "until"),
            f"{build_cell_offset_expr('lag', 'until')} <=> period AS replaces",
            f"{build_cell_offset_expr('lag', 'cell_value')} AS last_value",
            f"{build_cell_offset_expr('lead', 'period')} <=> until AS is_replaced",
        )
    )
    transitions_expr = """stack(2,
        period, IF(replaces, last_value, NULL), cell_value,
        IF(is_replaced, NULL, until), cell_value, NULL
    ) AS (period, old_value, new_value)"""
    has_changed = "period IS NOT NULL AND NOT old_value <=> new_value"
    return intervals.selectExpr(*CELL_KEY, transitions_expr).filter(has_changed)
