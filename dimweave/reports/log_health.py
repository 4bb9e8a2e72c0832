"""Change log health reports: record outcomes, schema drift and bootstrap completion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dimweave.functions import utc
from dimweave.operators import changes as change_ops
from dimweave.operators.routing import in_range
from dimweave.plans.sizing import broadcast_if_small, inline_or_materialize


def summarize_record_outcomes(classified: DataFrame) -> DataFrame:
    """Count rows and bytes per arrival date, source table and outcome, covering the entire log.

    Each record counts once under its own outcome; its duplicates count under 'repeat'.
    """
    record_counts = (
        classified.withColumns(
            {
                "arrived_on": utc.to_utc_date("arrived_at"),
                "bytes": expr("coalesce(octet_length(payload), 0)"),
            }
        )
        .groupBy("seq", "arrived_on", "source_table", "outcome", "bytes")
        .count()
    )
    outcome_counts = record_counts.selectExpr(
        "arrived_on",
        "bytes",
        """stack(2, source_table, outcome, 1L, NULL, 'repeat', count - 1)
            AS (source_table, outcome, copies)""",
    )
    return (
        outcome_counts.filter("copies > 0")
        .groupBy("arrived_on", "source_table", "outcome")
        .agg(
            expr("sum(copies) AS log_rows"),
            expr("sum(copies * bytes) AS payload_bytes"),
        )
    )


def detect_schema_drift(change_log: DataFrame) -> DataFrame:
    """Report the put count and first and last occurrence per source table, field and JSON type."""
    range_aggs = [
        expr("min(first_seq) AS first_seq"),
        expr("max(last_seq) AS last_seq"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    ]
    range_columns = ("first_seq", "last_seq", "first_seen", "last_seen")
    schema_stats = (
        change_ops.parse_field_types(change_log)
        .filter("kind = 'put' AND field_types IS NOT NULL AND source_table IS NOT NULL")
        .selectExpr(
            "seq", "arrived_at", "source_table", "map_entries(field_types) AS shape"
        )
        .distinct()
        .selectExpr(
            "source_table",
            "shape",
            "seq AS first_seq",
            "seq AS last_seq",
            "arrived_at AS first_seen",
            "arrived_at AS last_seen",
        )
        .groupBy("source_table", "shape")
        .agg(expr("count(*) AS puts"), *range_aggs)
    )
    # Append a null sentinel field to every schema; its count is the table's total number of puts.
    fields = schema_stats.selectExpr(
        "*", "inline(array_append(shape, NULL)) AS (field, json_type)"
    )
    return (
        fields.groupBy("source_table", "field", "json_type")
        .agg(expr("sum(puts) AS puts"), *range_aggs)
        .withColumn("table_puts", expr("max(puts) OVER (PARTITION BY source_table)"))
        .filter("field IS NOT NULL")
        .selectExpr(
            "source_table", "field", "json_type", "puts", "table_puts", *range_columns
        )
    )


def audit_bootstraps(change_log: DataFrame) -> DataFrame:
    """Return one row per bootstrap with its status and counts of loaded rows and live changes.

    ``status`` is 'complete', 'restarted' if another start marker preceded completion, or 'open'.
    """
    start_type = change_ops.BOOTSTRAP_START
    complete_type = change_ops.BOOTSTRAP_COMPLETE
    source_columns = ("source_db", "source_table")
    # A marker's type appears verbatim in its payload unless the JSON uses Unicode escapes.
    contains_marker = (
        f"contains(payload, '{start_type}') OR contains(payload, '{complete_type}')"
    )
    candidates = change_ops.parse_headers(
        change_log.filter(rf"{contains_marker} OR contains(payload, r'\u')")
    )
    markers = (
        candidates.filter("kind = 'marker'")
        .select("seq", *source_columns, "change_type")
        .distinct()
    )
    over_clause = f"OVER (PARTITION BY {', '.join(source_columns)} ORDER BY seq)"
    bootstraps = markers.selectExpr(
        "seq AS start_seq",
        *source_columns,
        f"lead(seq) {over_clause} AS end_seq",
        f"""CASE lead(change_type) {over_clause}
            WHEN '{complete_type}' THEN 'complete' WHEN '{start_type}' THEN 'restarted'
            ELSE 'open' END AS status""",
        "change_type",
    )
    bootstraps = inline_or_materialize(
        bootstraps.filter(f"change_type = '{start_type}'").drop("change_type")
    )

    seq_ranges = bootstraps.selectExpr(
        f"struct({', '.join(source_columns)}) AS source", "start_seq", "end_seq"
    )
    join_condition = expr(f"struct({', '.join(source_columns)}) = source") & in_range(
        "start_seq", "end_seq"
    )
    change_counts = (
        change_ops.row_changes(change_ops.parse_headers(change_log))
        .join(broadcast_if_small(seq_ranges), join_condition)
        .withColumn(
            "is_loaded", col("change_type").eqNullSafe(change_ops.BOOTSTRAP_INSERT)
        )
        .select("seq", "start_seq", "is_loaded")
        .distinct()
        .groupBy("start_seq")
        .agg(
            expr("count_if(is_loaded) loaded"),
            expr("count_if(NOT is_loaded) live_changes"),
        )
    )
    return bootstraps.join(change_counts, "start_seq", "left").fillna(
        0, ["loaded", "live_changes"]
    )
