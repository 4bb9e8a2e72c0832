"""Derive target table create/drop actions and table lifetimes from rule events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimweave.functions.text import split_comma_list
from dimweave.operators.rules import ENDS_RULE, SETS_RULE
from dimweave.plans.sizing import single_partition_if_small

# Startup rules have a null seq, so they sort first, ordered by source table.
ACTION_ORDER = ("seq", "step", "source_table")


def plan_table_actions(history: DataFrame) -> DataFrame:
    """Return one row per table ``action`` ('drop' or 'create') required by a rule history.

    Every rule update drops and recreates its target, so the target loses all its rows even if
    the update only added a column. ``step`` orders the actions within an event, ``families`` is
    null for a drop, and ``successor`` is the target created by the same event.
    """
    return (
        history.withColumn("listed", split_comma_list("after.sink_family"))
        .selectExpr(
            "seq",
            "op",
            "after.source_table",
            f"IF({SETS_RULE}, after.sink_table, NULL) AS successor",
            f"""inline(array(
                IF({ENDS_RULE},
                   struct(1 AS step, 'drop' AS action, before.sink_table, NULL AS families), NULL),
                IF({SETS_RULE},
                   struct(IF({ENDS_RULE}, 2, 1) AS step, 'create' AS action, after.sink_table,
                          listed AS families), NULL)))""",
        )
        .filter("action IS NOT NULL")
    )


def get_target_lifetimes(
    history: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Return one row per interval ``created_seq <= seq < dropped_seq`` in which a target exists.

    A null bound is unbounded. ``catalog`` lists the targets that exist before any rule, or from
    their ``created_seq`` if it has that column; ``in_catalog`` flags those intervals. Creating an
    existing target or dropping a missing one is a no-op.
    """
    actions = plan_table_actions(history).select(*ACTION_ORDER, "action", "sink_table")
    if catalog is not None:
        seq_expr = "created_seq" if "created_seq" in catalog.columns else "bigint(NULL)"
        catalog_actions = catalog.selectExpr(
            f"{seq_expr} AS seq", "0 AS step", "'create' AS action", "sink_table"
        )
        actions = single_partition_if_small(
            actions.unionByName(catalog_actions, allowMissingColumns=True)
        )
    over_clause = f"OVER (PARTITION BY sink_table ORDER BY {', '.join(ACTION_ORDER)})"
    return (
        actions.withColumn("previous", expr(f"lag(action, 1, 'drop') {over_clause}"))
        .filter("action != previous")
        .withColumn("dropped_seq", expr(f"lead(seq) {over_clause}"))
        .filter("action = 'create'")
        .selectExpr(
            "sink_table", "seq AS created_seq", "dropped_seq", "step = 0 AS in_catalog"
        )
    )
