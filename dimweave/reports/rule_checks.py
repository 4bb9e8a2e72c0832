"""Reports that validate the sync rules and check them against the source data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimweave.operators import dumps, rules
from dimweave.operators.changes import parse_changes, parse_headers, row_changes
from dimweave.operators.routing import prefilter_by_rules, route
from dimweave.plans.latest import deduplicate
from dimweave.plans.sizing import (
    broadcast_if_small,
    single_partition_if_small,
    inline_or_materialize,
)


def validate_rule_table(rule_table: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each rule with its parsed lists and the results of its usability and target checks."""
    existing_targets = broadcast_if_small(
        catalog.selectExpr("sink_table", "true AS target_exists")
    )
    parsed_rules = rules.with_parsed_lists(
        single_partition_if_small(rule_table)
    ).withColumn("usable", rules.is_usable())
    other_rule_count_expr = (
        "count_if(usable) OVER (PARTITION BY sink_table) - int(usable)"
    )
    return parsed_rules.join(existing_targets, "sink_table", "left").selectExpr(
        "source_table",
        "sink_table",
        "families",
        "qualifiers AS listed_columns",
        "sink_row_key",
        "usable",
        "coalesce(array_contains(qualifiers, sink_row_key), false) AS key_listed",
        "coalesce(target_exists, false) AS target_exists",
        f"{other_rule_count_expr} > 0 AS shares_target",
    )


def count_changes_by_rule_version(
    change_log: DataFrame, rule_versions: DataFrame
) -> DataFrame:
    """Number the rule versions per source table and count the puts and deletes each one routed."""
    routed = route(row_changes(parse_headers(change_log)), rule_versions)
    change_counts = (
        routed.selectExpr(
            "seq", "source_table AS routed_table", "from_seq AS routed_from", "kind"
        )
        .distinct()
        .groupBy("routed_table", "routed_from")
        .agg(
            expr("count_if(kind = 'put') AS puts"),
            expr("count_if(kind = 'delete') AS deletes"),
        )
    )
    numbered_versions = rule_versions.withColumn(
        "version",
        expr("row_number() OVER (PARTITION BY source_table ORDER BY from_seq)"),
    )
    join_condition = expr("source_table = routed_table AND from_seq <=> routed_from")
    return numbered_versions.join(change_counts, join_condition, "left").selectExpr(
        "source_table",
        "version",
        "from_seq",
        "to_seq",
        "sink_table",
        "sink_columns",
        "coalesce(puts, 0) AS puts",
        "coalesce(deletes, 0) AS deletes",
    )


def compute_rule_coverage(change_log: DataFrame, rule_versions: DataFrame) -> DataFrame:
    """Count, per source table, the puts in which each field was kept, null, missing or discarded.

    A column that is always ``missing`` is probably misspelt. Puts are aggregated by shape (listed,
    present and null fields) before being exploded into fields, since a table has few shapes.
    """
    changes = parse_changes(prefilter_by_rules(change_log, rule_versions))
    puts = route(changes.filter("kind = 'put' AND image IS NOT NULL"), rule_versions)
    record_shapes = puts.selectExpr(
        "seq",
        "source_table",
        "qualifiers",
        "map_keys(image) AS present",
        "map_keys(map_filter(image, (name, value) -> value IS NULL)) AS nulled",
    )
    field_status_expr = """CASE
        WHEN NOT array_contains(qualifiers, field) THEN 'discarded'
        WHEN NOT array_contains(present, field) THEN 'missing'
        WHEN array_contains(nulled, field) THEN 'nulls'
        ELSE 'kept' END"""
    return (
        deduplicate(record_shapes)
        .groupBy("source_table", "qualifiers", "present", "nulled")
        .count()
        .withColumn("field", expr("explode(array_union(qualifiers, present))"))
        .withColumn("fate", expr(field_status_expr))
        .groupBy("source_table", "field")
        .agg(
            *(
                expr(f"sum(IF(fate = '{status}', count, 0)) AS {status}")
                for status in ("kept", "nulls", "missing", "discarded")
            )
        )
    )


def rank_row_key_candidates(dump: DataFrame) -> DataFrame:
    """Rank each table's fields by their count of distinct non-empty values in its first snapshot."""
    snapshot_rows = dumps.filter_by_snapshots(
        dump, inline_or_materialize(dumps.first_reads(dump))
    ).distinct()
    # Append a null sentinel field to every row; its count gives the table's row count.
    fields = (
        dumps.parse_dump(snapshot_rows)
        .filter("image IS NOT NULL")
        .selectExpr(
            "*", "inline(array_append(map_entries(image), NULL)) AS (field, text)"
        )
    )
    field_counts = fields.groupBy("source_table", "field").agg(
        expr("count(*) AS showing"),
        expr("count(nullif(text, '')) AS keyed_rows"),
        expr("count(DISTINCT nullif(text, '')) AS distinct_keys"),
    )
    window_exprs = {
        "total_rows": expr("max(showing) OVER (PARTITION BY source_table)"),
        "key_rank": expr(
            "rank() OVER (PARTITION BY source_table ORDER BY distinct_keys DESC)"
        ),
    }
    return (
        field_counts.withColumns(window_exprs)
        .filter("field IS NOT NULL")
        .selectExpr(
            "source_table",
            "field",
            "total_rows",
            "total_rows - keyed_rows AS keyless_rows",
            "distinct_keys",
            "keyed_rows - distinct_keys AS overwritten_rows",
            "key_rank",
        )
    )
