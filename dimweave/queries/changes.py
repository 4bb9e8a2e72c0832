"""Queries for each stage from raw records to keyed puts and deletes, and for log-derived tables."""

from pyspark.sql import DataFrame, SparkSession

from dimweave import schemas
from dimweave.functions.json_text import sorted_pairs
from dimweave.functions.text import folder_column
from dimweave.operators import cells, changes, history, logs, routing, rules, topics
from dimweave.operators.lifecycle import get_target_lifetimes
from dimweave.plans.latest import deduplicate
from dimweave.plans.sizing import spread
from dimweave.queries.support import (
    load_startup_rule_mutations,
    load_rule_history,
    load_mutations_with_images,
    create_table_set,
    load_rule_versions,
)
from dimweave.reports import log_health
from dimweave.sinks.tables import Table
from dimweave.sources.feeds import DataFolder

_HEADER_COLUMNS = ("source_db", "source_table", "change_type")


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode non-empty broker records from all topics to text, repairing invalid UTF-8."""
    decoded = topics.decode_payloads(DataFolder(spark, data_dir).broker_records.read())
    return deduplicate(decoded, [*topics.TOPIC_RECORD, "topic"])


def parse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-empty log record's header and both row images, preserving the exact text."""
    records = DataFolder(spark, data_dir).change_log.read().filter("payload != ''")
    # Deduplicate before parsing, since a raw payload is cheaper to shuffle than its parsed fields.
    # The same shuffle repartitions a small log across the available cores.
    deduplicated = deduplicate(spread(records, "seq"))
    return changes.parse_both_images(deduplicated).selectExpr(
        "seq",
        "kind = 'bad_json' AS bad_json",
        *_HEADER_COLUMNS,
        "source_time",
        f"{sorted_pairs('data')} AS data_fields",
        f"{sorted_pairs('old')} AS old_fields",
    )


def drop_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row changes, filtering out bootstrap markers, empty records and malformed JSON."""
    parsed = changes.parse_headers(DataFolder(spark, data_dir).change_log.read())
    return deduplicate(
        changes.row_changes(parsed).selectExpr("seq", *_HEADER_COLUMNS, "kind")
    )


def select_row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row change with its applicable row image, or null if it has none."""
    parsed = changes.parse_changes(DataFolder(spark, data_dir).change_log.read())
    return deduplicate(changes.row_changes(parsed)).selectExpr(
        "seq", "source_table", "kind", f"{sorted_pairs('image')} AS fields"
    )


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route dimension changes using the startup rules and project the configured columns."""
    projected = routing.project_columns(
        _route_with_startup_rules(DataFolder(spark, data_dir))
    )
    return deduplicate(projected).selectExpr(
        "seq",
        "source_db",
        "change_type",
        "source_table",
        "sink_table",
        "sink_row_key",
        f"{sorted_pairs('fields')} AS fields",
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that each routed change's startup rule keeps and discards."""
    projected = routing.project_columns(
        _route_with_startup_rules(DataFolder(spark, data_dir))
    )
    return deduplicate(
        projected.selectExpr(
            "seq",
            "source_table",
            "sort_array(map_keys(fields)) AS kept",
            "sort_array(array_except(map_keys(image), map_keys(fields))) AS discarded",
        )
    )


def extract_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each routed change's row key using its startup rule, or null if it has none."""
    keyed = routing.extract_row_key(
        _route_with_startup_rules(DataFolder(spark, data_dir))
    )
    return deduplicate(
        keyed.selectExpr("seq", "source_table", "sink_row_key", "row_key")
    )


def align_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routed put's values in the column order of its startup rule."""
    puts = _route_with_startup_rules(DataFolder(spark, data_dir)).filter("kind = 'put'")
    aligned = routing.align_values(puts)
    return deduplicate(
        aligned.selectExpr("seq", "source_table", "qualifiers", "cell_values")
    )


def route_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row change with the target and seq of the rule in effect at the time, if any."""
    data = DataFolder(spark, data_dir)
    parsed = changes.row_changes(changes.parse_headers(data.change_log.read()))
    routed = routing.route(parsed, load_rule_versions(data), "left")
    return deduplicate(
        routed.selectExpr("seq", "source_table", "sink_table", "from_seq AS rule_seq")
    )


def route_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row changes that fell back to a startup rule before their table's first rule event."""
    routed = route_as_of(spark, data_dir).filter("sink_table IS NOT NULL")
    return routed.filter("rule_seq IS NULL").drop("rule_seq")


def classify_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert changes to keyed wide-column puts and deletes, using the rule in effect for each."""
    data = DataFolder(spark, data_dir)
    mutations = routing.mutations(data.change_log.read(), load_rule_versions(data))
    return deduplicate(mutations).selectExpr(
        "seq",
        *schemas.STORED_ROW_KEY,
        "kind AS action",
        "IF(kind = 'put', family, NULL) AS family",
        "IF(kind = 'put', qualifiers, NULL) AS qualifiers",
        "cell_values",
    )


def rejected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write changes the sync cannot apply to a quarantine table, with reason and payload."""
    data = DataFolder(spark, data_dir)
    rejected = (
        _classify_change_log(data)
        .filter(routing.IS_REJECTED)
        .selectExpr(
            "seq", "outcome AS reject_reason", "source_table", "sink_table", "payload"
        )
    )
    return create_table_set(spark).publish(
        Table.like("quarantine", rejected), deduplicate(rejected)
    )


def record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the processing outcomes of all log records per day and source table."""
    return log_health.summarize_record_outcomes(
        _classify_change_log(DataFolder(spark, data_dir))
    )


def dimension_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive current source rows from the log alone, using last-write-wins and applying deletes."""
    return history.get_current_rows(
        load_startup_rule_mutations(DataFolder(spark, data_dir))
    )


def dimension_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state in wide-column layout, merging shared targets cell by cell."""
    compacted = cells.compact_mutations(
        cells.with_write_stamp(load_startup_rule_mutations(DataFolder(spark, data_dir)))
    )
    return cells.get_visible_cells(cells.to_writes(compacted)).selectExpr(
        *schemas.CELL_KEY, "cell_value", "stamp.position AS seq", "source_table"
    )


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table with every version of each source row and its validity interval."""
    versions = history.build_scd2_history(
        load_startup_rule_mutations(DataFolder(spark, data_dir))
    )
    return create_table_set(spark).publish(Table.like("history", versions), versions)


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field changed by an update to a dimension source."""
    return history.get_column_changes(
        load_mutations_with_images(DataFolder(spark, data_dir))
    )


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest record per message key and count the superseded records."""
    change_log = DataFolder(spark, data_dir).change_log.read()
    table = Table("change_log", schemas.CHANGE_LOG_SCHEMA)
    compacted = create_table_set(spark).publish(table, logs.compact_log(change_log))
    return logs.with_superseded_count(compacted, change_log)


def split_unrouted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write changes that match no rule, partitioned by source table and day."""
    data = DataFolder(spark, data_dir)
    unrouted = logs.get_unrouted_changes(
        data.change_log.read(), load_rule_versions(data)
    )
    with_folder = unrouted.withColumn("table_folder", folder_column("source_table"))
    table = Table.like("unrouted", with_folder, "table_folder", "arrived_on")
    return create_table_set(spark).publish(table, with_folder).drop("table_folder")


def _route_with_startup_rules(data: DataFolder) -> DataFrame:
    usable_rules = rules.get_usable_rules(data.startup_rules())
    parsed = changes.parse_changes(
        routing.prefilter_by_rules(data.change_log.read(), usable_rules)
    )
    return routing.route(
        changes.row_changes(parsed).filter("image IS NOT NULL"), usable_rules
    )


def _classify_change_log(data: DataFolder) -> DataFrame:
    rule_history = load_rule_history(data)
    return routing.classify(
        changes.parse_changes(data.change_log.read()),
        rules.build_rule_versions(rule_history),
        get_target_lifetimes(rule_history, data.catalog()),
    )
