"""Streams that track state per source row, in keyed tables committed with their output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from dimweave.functions.text import folder_column
from dimweave.operators.history import get_effective_changes
from dimweave.operators.routing import mutations
from dimweave.operators.rules import get_usable_rules
from dimweave.plans.latest import get_latest_records, deduplicate
from dimweave.plans.scratch import materialize
from dimweave.plans.touched import split_by_keys
from dimweave.schemas import BY_SOURCE_ROW, SOURCE_ROW_KEY
from dimweave.sinks.tables import Table, TableSet, Version
from dimweave.streaming.runner import Runner

EFFECTIVE_CHANGES = Table(
    "effective_changes",
    "seq bigint, source_table string, row_key string, effect string, changed array<string>, "
    "cell_values array<string>",
)
_NUM_BUCKETS = 32
# In both keyed tables, a row with null cell_values is a tombstone.
_LAST_VALUES = Table(
    "last_values",
    "source_table string, row_key string, seq bigint, cell_values array<string>, bucket int",
    partition_by=("bucket",),
    fold=lambda df: get_latest_records(df, BY_SOURCE_ROW, ["seq"]),
)
_LATEST_ROWS = Table(
    "rows",
    "source_table string, row_key string, cell_values array<string>, effective_at timestamp, "
    "seq bigint, table_folder string",
    partition_by=("table_folder",),
    fold=lambda df: get_latest_records(df, BY_SOURCE_ROW, ["effective_at", "seq"]),
)


def start_effective_changes(
    change_log: DataFrame, rule_table: DataFrame, out: TableSet, runner: Runner
) -> StreamingQuery:
    """Append to ``EFFECTIVE_CHANGES`` only the mutations that change a row's configured columns.

    Row state is hash-bucketed by key, and each batch reads only the buckets it affects.
    """
    rules_df = get_usable_rules(rule_table)
    bucket_col = pmod(F.hash(*SOURCE_ROW_KEY), lit(_NUM_BUCKETS))
    changed_qualifiers = expr("""filter(qualifiers, (name, place) ->
            effect != 'update' OR cell_values[place] != old_values[place])""")

    def write_batch(version: Version, batch_df: DataFrame) -> None:
        mutations_df = mutations(batch_df, rules_df).withColumn("bucket", bucket_col)
        mutations_df = deduplicate(
            mutations_df.select(*_LAST_VALUES.columns, "qualifiers")
        )
        if _LAST_VALUES.name in version.folders:
            mutations_df = materialize(mutations_df, "mutations")
            [[buckets]] = mutations_df.agg(collect_set("bucket")).collect()
            state_df = version.read_appends(_LAST_VALUES).filter(
                col("bucket").isin(buckets)
            )
            state_df, _ = split_by_keys(state_df, mutations_df, SOURCE_ROW_KEY)
            mutations_df = mutations_df.unionByName(
                _LAST_VALUES.fold(state_df), allowMissingColumns=True
            )
        # State rows sort before their keys' mutations and are identified by null qualifiers.
        effective_df = get_effective_changes(mutations_df).filter(
            "qualifiers IS NOT NULL"
        )
        written_df = version.append(
            EFFECTIVE_CHANGES, effective_df.withColumn("changed", changed_qualifiers)
        )
        version.append(
            _LAST_VALUES, _LAST_VALUES.fold(written_df).withColumn("bucket", bucket_col)
        )

    return runner.follow_log("effective_changes", change_log, out, write_batch)


def start_late_safe_merge(
    change_log: DataFrame, rule_table: DataFrame, out: TableSet, runner: Runner
) -> StreamingQuery:
    """Maintain one table per source, keeping each row's latest change by source time.

    Tombstones never expire, so changes can arrive arbitrarily late and in any order. A change with
    no source time falls back to its arrival time; ties are broken by the highest seq.
    """
    rules_df = get_usable_rules(rule_table)
    derived_cols = {
        "effective_at": expr("coalesce(source_time, arrived_at)"),
        "table_folder": folder_column("source_table"),
    }

    def write_batch(version: Version, batch_df: DataFrame) -> None:
        version.append(
            _LATEST_ROWS,
            _LATEST_ROWS.fold(mutations(batch_df, rules_df).withColumns(derived_cols)),
        )

    return runner.start_writing("late_safe_merge", change_log, out, write_batch)


def read_late_safe_rows(out: TableSet) -> DataFrame:
    """Read the rows maintained by :func:`start_late_safe_merge`, excluding tombstones."""
    return out.read(_LATEST_ROWS).filter("cell_values IS NOT NULL").drop("table_folder")
