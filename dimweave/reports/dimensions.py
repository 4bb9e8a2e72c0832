"""Data quality and structure reports for stored dimensions, given as a DataFrame of cells."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dimweave.operators.cells import pivot_cells
from dimweave.plans.chains import follow_chains
from dimweave.plans.constants import create_literal_df
from dimweave.plans.scratch import materialize
from dimweave.plans.sizing import broadcast_if_small
from dimweave.schemas import STORED_ROW_KEY

_COLUMN_KEY = ("sink_table", "family", "qualifier")
_RUNS_PER_SHARD = 400


@dataclass(frozen=True)
class ForeignKey:
    """A target table column whose values are row keys of ``referenced_table``."""

    sink_table: str
    family: str
    qualifier: str
    referenced_table: str


def profile_columns(cells: DataFrame) -> DataFrame:
    """Profile each target column's completeness, cardinality, length and most frequent value."""
    value_counts = cells.groupBy(*_COLUMN_KEY, "cell_value").count()
    column_stats = value_counts.groupBy(*_COLUMN_KEY).agg(
        expr("sum(count) AS cells"),
        expr("sum(IF(cell_value = '', count, 0)) AS empty_cells"),
        expr("count_if(cell_value != '') AS distinct_values"),
        expr("max(length(cell_value)) AS max_length"),
        expr(
            "min(IF(cell_value = '', NULL, struct(-count AS rarity, cell_value))) AS top"
        ),
    )
    row_counts = cells.groupBy("sink_table").agg(
        expr("count(DISTINCT row_key) AS table_rows")
    )
    return column_stats.join(row_counts, "sink_table").selectExpr(
        *_COLUMN_KEY,
        "table_rows",
        "cells",
        "empty_cells",
        "distinct_values",
        "max_length",
        "top.cell_value AS top_value",
        "coalesce(-top.rarity, 0) AS top_count",
    )


def find_dangling_references(
    cells: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Find non-empty foreign key values with no matching row key in the referenced table."""
    foreign_keys_df = create_literal_df(
        cells.sparkSession,
        map(astuple, foreign_keys),
        "sink_table string, family string, qualifier string, referenced_table string",
    )

    def matches_any_foreign_key(column: str, field: str):
        return col(column).isin(sorted({getattr(fk, field) for fk in foreign_keys}))

    reference_counts = (
        cells.filter(
            matches_any_foreign_key("sink_table", "sink_table")
            & matches_any_foreign_key("qualifier", "qualifier")
        )
        .filter("cell_value != ''")
        .join(broadcast_if_small(foreign_keys_df), list(_COLUMN_KEY))
        .groupBy(
            expr("cell_value AS missing_key"),
            "sink_table",
            "qualifier",
            "referenced_table",
        )
        .agg(expr("count(*) AS referring_rows"), expr("min(row_key) AS first_row_key"))
    )
    existing_keys = (
        cells.filter(matches_any_foreign_key("sink_table", "referenced_table"))
        .selectExpr("row_key AS missing_key", "sink_table AS referenced_table")
        .distinct()
    )
    return reference_counts.join(
        existing_keys, ["missing_key", "referenced_table"], "left_anti"
    ).selectExpr(
        "sink_table",
        "qualifier",
        "missing_key",
        "referenced_table",
        "referring_rows",
        "first_row_key",
    )


def flatten_hierarchy(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Compute paths and subtree sizes for one target table with parent keys in the given column.

    ``status`` is 'rooted', 'dangling' if the topmost row's parent does not exist, or 'cyclic' if
    the row is in or descends from a cycle. Cyclic rows have no path.
    """
    nodes = materialize(
        pivot_cells(cells, {"parent": (family, qualifier)}).selectExpr(
            "row_key AS node", "nullif(parent, '') AS parent"
        ),
        "nodes",
    )
    node_keys = broadcast_if_small(nodes.selectExpr("node AS next"))
    edges = nodes.join(node_keys, expr("parent = next"), "left").selectExpr(
        "node", "next", "nvl2(parent, 'dangling', 'rooted') AS label"
    )
    paths = follow_chains(edges, keep_trail=True)
    subtree_sizes = paths.selectExpr("explode(trail) AS node").groupBy("node").count()
    return paths.join(subtree_sizes, "node", "left").selectExpr(
        "node AS row_key",
        "coalesce(last_label, 'cyclic') AS status",
        "trail[0] AS top_key",
        "int(steps) AS depth",
        "trail AS path",
        "count - 1 AS descendants",
    )


def compute_split_points(cells: DataFrame, num_ranges: int) -> DataFrame:
    """Compute keys that split each target into ``num_ranges`` roughly equal lexicographic ranges.

    To avoid sorting a whole table in one task, keys are hashed into shards, each shard is split
    into equal-sized sorted runs, and only each run's maximum key and size are ranked. Regardless of
    key distribution, each split is within 0.5% of the table's rows, plus one, of its ideal rank.
    """
    num_shards = 4 * cells.sparkSession.sparkContext.defaultParallelism
    run_expr = f"ntile({_RUNS_PER_SHARD}) OVER (PARTITION BY shard, sink_table ORDER BY row_key)"
    run_stats = (
        cells.select(*STORED_ROW_KEY)
        .distinct()
        .withColumn("shard", expr(f"pmod(xxhash64(row_key), {num_shards})"))
        .withColumn("run", expr(run_expr))
        .groupBy("shard", "sink_table", "run")
        .agg(expr("max(row_key) AS split_key"), expr("count(*) AS keys"))
    )
    cumulative_counts = run_stats.withColumns(
        {
            "reached": expr(
                "sum(keys) OVER (PARTITION BY sink_table ORDER BY split_key)"
            ),
            "table_rows": expr("sum(keys) OVER (PARTITION BY sink_table)"),
        }
    ).filter(f"table_rows >= {num_ranges}")
    splits_in_run = f"""filter(sequence(1, {num_ranges - 1}), split ->
        split * table_rows div {num_ranges} BETWEEN reached - keys AND reached - 1)"""
    return cumulative_counts.selectExpr(
        "sink_table", f"explode({splits_in_run}) AS split_no", "split_key", "table_rows"
    )
