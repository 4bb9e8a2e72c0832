"""Wide-column cells, and the last-write-wins merge that turns writes into stored state.

A *write* either sets one cell or, if its family is null, is a tombstone that deletes the whole row.
Writes are ordered by ``stamp`` rather than by arrival, so the merge is commutative, associative and
idempotent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from dimweave.plans.latest import get_latest_records
from dimweave.plans.touched import split_by_keys
from dimweave.schemas import STORED_ROW_KEY

WRITE_SCHEMA = (
    "sink_table string, row_key string, family string, qualifier string, cell_value string, "
    "stamp struct<tick:bigint,lane:bigint,position:bigint>, source_table string"
)

# Order within a seq: log changes first, then dump rows, then cells recovered from the log.
LOG_LANE, DUMP_LANE, RECOVERY_LANE = 0, 1, 2
IS_BACKFILLED = f"stamp.lane != {LOG_LANE}"


def with_write_stamp(
    df: DataFrame,
    tick: str | int = "seq",
    lane: str | int = LOG_LANE,
    position: str = "seq",
) -> DataFrame:
    """Add the ``stamp`` that orders writes: by tick, then lane, then position within the lane."""
    fields = f"bigint({tick}) AS tick, bigint({lane}) AS lane, bigint({position}) AS position"
    return df.withColumn("stamp", expr(f"struct({fields})"))


def existing_cells_to_writes(cells: DataFrame) -> DataFrame:
    """Convert cells stored before the feeds began into writes with the lowest precedence."""
    return cells.withColumns(
        {
            "stamp": expr(
                "CAST(NULL AS struct<tick:bigint,lane:bigint,position:bigint>)"
            ),
            "source_table": expr("string(NULL)"),
        }
    )


def compact_mutations(
    mutations: DataFrame,
    group_cols: Sequence[str] = (),
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Keep only the latest put and the latest delete per row, rule version and ``group_cols``.

    This mitigates skew from hot keys: each row is left with at most a few mutations.
    """
    version_cols = ["from_seq"] if "from_seq" in mutations.columns else []
    return get_latest_records(
        mutations,
        ["row_key", "source_table", *version_cols, "kind", *group_cols],
        ["stamp", *tiebreakers],
    )


def to_writes(mutations: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each put into one write per listed column, and convert each delete to a tombstone."""
    return mutations.selectExpr(
        "sink_table",
        "row_key",
        "IF(kind = 'put', family, NULL) AS family",
        "inline_outer(arrays_zip(qualifiers, cell_values)) AS (qualifier, cell_value)",
        "stamp",
        "source_table",
        *extra_cols,
    )


def settle(writes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compact writes to each row's latest tombstone and each cell's latest put after it."""
    # Tombstones sort first in a row and the latest write first in a cell, so one sort is enough.
    row_window = f"""PARTITION BY {", ".join(["row_key", "sink_table", *group_cols])}
        ORDER BY family, qualifier, stamp DESC, source_table DESC"""
    helper_cols = {
        "_before": expr(f"lag(struct(family, qualifier)) OVER ({row_window})"),
        "_deleted": expr(
            f"first(IF(family IS NULL, stamp, NULL)) OVER ({row_window} ROWS UNBOUNDED PRECEDING)"
        ),
    }
    is_latest = "NOT _before <=> struct(family, qualifier)"
    is_live = "_deleted IS NULL OR family IS NULL OR stamp > _deleted"
    return (
        writes.withColumns(helper_cols)
        .filter(f"{is_latest} AND ({is_live})")
        .drop(*helper_cols)
    )


def merge_writes(compacted: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge new writes into the output of :func:`settle`. Unaffected rows are not shuffled."""
    affected, unaffected = split_by_keys(compacted, writes, STORED_ROW_KEY)
    return unaffected.union(settle(affected.union(writes)))


def get_visible_cells(writes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the cells stored after applying all ``writes``, separately per ``group_cols``."""
    return settle(writes, group_cols).filter("family IS NOT NULL")


def pivot_cells(cells: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Pivot cells to one row per row key, with a column for each named ``(family, qualifier)``."""
    family = col("family")
    qualifier = col("qualifier")
    value = col("cell_value")
    return cells.groupBy("row_key").agg(
        *(
            F.max(
                when((family == cell_key[0]) & (qualifier == cell_key[1]), value)
            ).alias(name)
            for name, cell_key in columns.items()
        )
    )
