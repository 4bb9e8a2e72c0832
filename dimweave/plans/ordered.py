"""Ordered window functions for skewed partition keys.

A standard window processes each key in one task. Here, hot keys are split into slices by ranges
of the order column. Each slice is windowed independently and aggregated into one summary row.
The same window over those summaries computes the contribution of the other slices, which is then
joined back. Results match a standard window; keys that are not hot are not split.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx, xxhash64

from dimweave.plans import sizing
from dimweave.plans.scratch import materialize

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SAMPLES_PER_SLICE = 500
_DENSITY_STEPS = 64


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for evaluating a window function per slice and merging the results."""

    value: str
    windowed: str
    summary: str
    combined: str


def last_before(value: str) -> WindowFunction:
    """Build a window function for the last non-null value in the preceding rows."""
    return WindowFunction(
        value,
        windowed=f"last({{value}}, true) OVER ({{window}} {_PRECEDING_FRAME})",
        summary="max_by({value}, IF({value} IS NULL, NULL, {order}))",
        combined="coalesce({near}, {far})",
    )


def max_before(value: str) -> WindowFunction:
    """Build a window function for the maximum value in the preceding rows."""
    return WindowFunction(
        value,
        windowed=f"max({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        summary="max({value})",
        combined="greatest({near}, {far})",
    )


def sum_before(value: str) -> WindowFunction:
    """Build a window function for the sum over the preceding rows, or 0 if there are none."""
    return WindowFunction(
        value,
        windowed=f"coalesce(sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME}), 0)",
        summary="sum({value})",
        combined="{near} + coalesce({far}, 0)",
    )


def next_after(value: str) -> WindowFunction:
    """Build a window function for the next row's value. ``value`` must never be null."""
    return WindowFunction(
        value,
        windowed="lead({value}) OVER ({window})",
        summary="min_by({value}, {order})",
        combined="coalesce({near}, {far})",
    )


def apply_window_functions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **looks: WindowFunction
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` in ascending ``order``.

    The first order column must be a non-null integer; the rest break ties. Null keys are treated
    like any other key. Large inputs are materialized once, so pass only the required columns.
    """
    if sizing.fits_one_task(rows):
        return _windowed(rows, keys, order, looks)

    rows = materialize(rows, "ordered")
    slice_widths = _estimate_slice_widths(rows, keys, order[0])
    if slice_widths.isEmpty():
        return _windowed(rows, keys, order, looks)

    sliced = (
        rows.withColumn("_hash", xxhash64(*keys))
        .join(sizing.broadcast_if_small(slice_widths), "_hash", "left")
        .selectExpr(
            *rows.columns,
            f"struct({', '.join(keys)}) AS _key",
            f"{order[0]} div _width AS _slice",
        )
    )
    cross_slice_results = _aggregate_across_slices(
        sliced.filter("_slice IS NOT NULL"), order, looks
    )
    combined_exprs = [
        f"{func.combined.format(near=name, far=f'_far_{name}')} AS {name}"
        for name, func in looks.items()
    ]
    return (
        _windowed(sliced, [*keys, "_slice"], order, looks)
        .join(
            sizing.broadcast_if_small(cross_slice_results), ["_key", "_slice"], "left"
        )
        .selectExpr(*rows.columns, *combined_exprs)
    )


def _windowed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    looks: dict[str, WindowFunction],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return rows.withColumns(
        {
            name: expr(func.windowed.format(value=f"({func.value})", window=window))
            for name, func in looks.items()
        }
    )


def _estimate_slice_widths(
    rows: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Estimate, per hot key hash, the ``position`` range that holds one slice at peak density.

    Sampling is sufficient because the width does not affect correctness.
    """
    rows_per_slice = sizing.SLICE_ROWS.of(rows.sparkSession)
    samples_per_slice = min(rows_per_slice, _SAMPLES_PER_SLICE)
    quantiles = [step / _DENSITY_STEPS for step in range(_DENSITY_STEPS + 1)]
    min_quantile_gap = f"array_min(zip_with(slice(steps, 2, {_DENSITY_STEPS}), steps, (b, a) -> nullif(b - a, 0)))"
    width_expr = f"{min_quantile_gap} * least(sampled, {_DENSITY_STEPS}) * {samples_per_slice} / sampled"
    return sizing.inline_or_materialize(
        rows.select(
            xxhash64(*keys).alias("_hash"), expr(f"double({position}) AS position")
        )
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .groupBy("_hash")
        .agg(
            expr("count(*) AS sampled"),
            percentile_approx("position", quantiles, 1000).alias("steps"),
        )
        .filter(f"sampled > {2 * samples_per_slice}")
        .selectExpr("_hash", f"greatest(2, try_cast({width_expr} AS bigint)) AS _width")
    )


def _aggregate_across_slices(
    hot_key_rows: DataFrame, order: Sequence[str], looks: dict[str, WindowFunction]
) -> DataFrame:
    """Return one row per slice with each window function's result over the key's other slices.

    Keys with too many slices are sliced again recursively.
    """
    sort_key = f"struct({', '.join(order)})"
    summaries = hot_key_rows.groupBy("_key", "_slice").agg(
        *(
            expr(
                f"{func.summary.format(value=f'({func.value})', order=sort_key)} AS {name}"
            )
            for name, func in looks.items()
        )
    )
    cross_slice_funcs = {
        f"_far_{name}": replace(func, value=name) for name, func in looks.items()
    }
    column_renames = {"_key": "sliced_key", "_slice": "slice"}
    slices = materialize(summaries.withColumnsRenamed(column_renames), "slices")
    cross_slice_results = apply_window_functions(
        slices, ["sliced_key"], ["slice"], **cross_slice_funcs
    )
    return cross_slice_results.selectExpr(
        *(f"{new} AS {old}" for old, new in column_renames.items()), *cross_slice_funcs
    )
