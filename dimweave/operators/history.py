"""Derive each source row's current state, version history and column changes from mutations.

Rows are identified by source table and key, so rows from different databases are merged, while
tables that share a target stay separate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimweave.plans.latest import deduplicate
from dimweave.plans.ordered import (
    last_before,
    apply_window_functions,
    next_after,
    sum_before,
)
from dimweave.schemas import BY_SOURCE_ROW, SOURCE_ROW_KEY


def get_current_rows(mutations: DataFrame) -> DataFrame:
    """Return rows whose latest mutation is a put, with its values and the row's mutation count."""
    value_cols = ("sink_table", "qualifiers", "cell_values", "seq")
    return (
        deduplicate(mutations.select(*SOURCE_ROW_KEY, *value_cols))
        .groupBy(*BY_SOURCE_ROW)
        .agg(
            expr(f"max_by(struct({', '.join(value_cols)}), seq) AS last"),
            expr("count(*) AS mutations"),
        )
        .filter("last.cell_values IS NOT NULL")
        .selectExpr(*SOURCE_ROW_KEY, "last.*", "mutations")
    )


def get_effective_changes(mutations: DataFrame) -> DataFrame:
    """Drop duplicate and no-op mutations, and add ``effect`` and the row's ``old_values``.

    ``effect`` is 'insert', 'update' or 'delete' based on the row's state transition, not on the
    declared change type. Null ``cell_values`` mean the row does not exist.
    """
    effect_expr = """CASE WHEN cell_values IS NULL THEN 'delete' WHEN old_values IS NULL THEN 'insert'
        ELSE 'update' END"""
    previous = last_before("struct(cell_values)")
    return (
        apply_window_functions(mutations, BY_SOURCE_ROW, ["seq"], old_values=previous)
        .withColumn("old_values", expr("old_values.cell_values"))
        .filter("NOT cell_values <=> old_values")
        .withColumn("effect", expr(effect_expr))
    )


def build_scd2_history(mutations: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, each version valid from its put until the next effective change."""
    deduplicated = deduplicate(
        mutations.select(*SOURCE_ROW_KEY, "seq", "arrived_at", "cell_values")
    )
    changes = apply_window_functions(
        get_effective_changes(deduplicated).drop("old_values"),
        BY_SOURCE_ROW,
        ["seq"],
        earlier=sum_before("int(effect != 'delete')"),
        ending=next_after(
            "struct(seq, arrived_at, IF(effect = 'delete', effect, 'put') AS kind)"
        ),
    )
    return changes.filter("effect != 'delete'").selectExpr(
        *SOURCE_ROW_KEY,
        "earlier + 1 AS version",
        "cell_values",
        "seq AS from_seq",
        "ending.seq AS to_seq",
        "arrived_at AS valid_from",
        "ending.arrived_at AS valid_to",
        "ending.kind AS ended_by",
    )


def get_column_changes(mutations: DataFrame) -> DataFrame:
    """Return one row per update and field, listed or not, that differs in ``old`` and ``data``."""
    changed_fields_expr = """transform(
        filter(map_entries(old), was -> map_contains_key(data, was.key)
                                        AND NOT data[was.key] <=> was.value),
        was -> struct(was.key AS field, was.value AS old_value, data[was.key] AS new_value,
                      array_contains(qualifiers, was.key) AS listed))"""
    updates = mutations.filter("change_type = 'update'").selectExpr(
        "seq", *SOURCE_ROW_KEY, "source_time", f"{changed_fields_expr} AS differing"
    )
    return (
        deduplicate(updates)
        .selectExpr("*", "inline(differing)")
        .selectExpr(
            "seq",
            "field",
            *SOURCE_ROW_KEY,
            "old_value",
            "new_value",
            "listed",
            "source_time",
        )
    )
