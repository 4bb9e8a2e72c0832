"""Enrich facts from the change log with current or point-in-time dimension rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    when,
)

from dimweave.operators.cells import pivot_cells
from dimweave.plans.latest import deduplicate
from dimweave.plans.ordered import last_before, apply_window_functions
from dimweave.plans.scratch import materialize
from dimweave.plans.sizing import BROADCAST_BYTES
from dimweave.schemas import BY_STORED_ROW

_MIN_SEQ = -(2**62)
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Lookup:
    """A lookup that adds a cell of ``target`` as column ``name``, using ``via`` as the join key."""

    name: str
    via: str
    target: str
    family: str
    qualifier: str


def with_fields(changes: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Extract row image fields as string columns. ``fields`` maps column names to field names."""
    return changes.withColumns(
        {name: col("image")[field] for name, field in fields.items()}
    )


def apply_lookups(
    facts: DataFrame, cells: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    """Left-join lookups onto facts in order, so one lookup's result can be another's join key.

    The required cells are read once and pivoted into a scratch table, whose measured size decides
    whether to broadcast. Lookups of the same row share one join. Its dimension side is a plain
    scan, which lets adaptive query execution split skewed partitions caused by hot keys.
    """
    cell_key = array("sink_table", "family", "qualifier")
    conditions = {
        lookup.name: cell_key
        == array(*map(lit, (lookup.target, lookup.family, lookup.qualifier)))
        for lookup in lookups
    }
    agg_exprs = [
        F.max(when(condition, col("cell_value"))).alias(name)
        for name, condition in conditions.items()
    ]
    row_bytes = (
        octet_length(concat_ws("", "row_key", *conditions)) + _ROW_OVERHEAD_BYTES
    )
    dimensions = materialize(
        cells.filter(col("qualifier").isin([lookup.qualifier for lookup in lookups]))
        .filter(col("sink_table").isin([lookup.target for lookup in lookups]))
        .groupBy(*BY_STORED_ROW)
        .agg(*agg_exprs),
        "dimensions",
    )
    [[total_bytes]] = dimensions.agg(F.sum(row_bytes)).collect()
    should_broadcast = (total_bytes or 0) <= BROADCAST_BYTES.of(cells.sparkSession)

    for join_key, target in dict.fromkeys(
        (lookup.via, lookup.target) for lookup in lookups
    ):
        names = [
            lookup.name
            for lookup in lookups
            if (lookup.via, lookup.target) == (join_key, target)
        ]
        dim_df = dimensions.filter(col("sink_table") == target)
        dim_df = dim_df.selectExpr(f"row_key AS {join_key}", *names)
        facts = facts.join(
            dim_df.hint("broadcast" if should_broadcast else "merge"), join_key, "left"
        )
    return facts


def lookup_as_of(
    facts: DataFrame,
    join_key: str,
    stored_cells: DataFrame,
    mutations: DataFrame,
    columns: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Enrich each fact with the named ``(family, qualifier)`` cells as of the fact's seq.

    ``join_key`` identifies a row of the target, whose state is ``stored_cells`` plus ``mutations``;
    ``found`` indicates whether the row existed. Facts and writes are unioned and sorted per key
    instead of joined, which avoids a Cartesian product of facts and writes for hot keys.
    """
    is_delete = expr("kind = 'delete'")
    values = expr("map_from_arrays(qualifiers, cell_values)")

    # Wrap each value in an array to distinguish a cell set to null from one left unchanged.
    def wrap_cell_value(family: str, qualifier: str):
        sets_cell = (col("family") == family) & array_contains("qualifiers", qualifier)
        return when(is_delete | sets_cell, array(values[qualifier]))

    changes = mutations.select(
        expr(f"row_key AS {join_key}"),
        "seq",
        (~is_delete).alias("_found"),
        *(
            wrap_cell_value(*cell_key).alias(f"_{name}")
            for name, cell_key in columns.items()
        ),
    )
    initial_state = pivot_cells(stored_cells, columns).selectExpr(
        f"row_key AS {join_key}",
        f"{_MIN_SEQ} AS seq",
        "true AS _found",
        *(f"array({name}) AS _{name}" for name in columns),
    )
    events = facts.withColumn("_is_fact", lit(True)).unionByName(
        deduplicate(changes).unionByName(initial_state), allowMissingColumns=True
    )
    window_functions = {name: last_before(f"_{name}") for name in ("found", *columns)}
    return (
        apply_window_functions(
            events, [join_key], ["seq", "_is_fact"], **window_functions
        )
        .filter("_is_fact")
        .selectExpr(
            *facts.columns,
            "coalesce(found, false) AS found",
            *(f"{name}[0] AS {name}" for name in columns),
        )
    )
