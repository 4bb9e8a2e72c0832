"""Export, enrichment and data quality queries on the stored dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimweave.operators import changes, enrichment, routing, rules, typed
from dimweave.plans.latest import deduplicate
from dimweave.queries import settings
from dimweave.queries.support import create_table_set
from dimweave.reports import dimensions
from dimweave.sinks.tables import Table
from dimweave.sources.feeds import DataFolder


def typed_dimension_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the partner dimension as a wide, typed table, flagging values that fail to cast."""
    cells = _filter_by_target(
        DataFolder(spark, data_dir).cells(), settings.PARTNER_TABLE
    )
    table = Table(
        settings.PARTNER_TABLE, typed.build_typed_schema(settings.PARTNER_COLUMNS)
    )
    return create_table_set(spark).publish(
        table, typed.to_typed_rows(cells, settings.PARTNER_COLUMNS)
    )


def enrich_facts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new payment with its partner's attributes as of the payment's arrival."""
    data = DataFolder(spark, data_dir)
    change_log = data.change_log.read()
    inserts = changes.parse_table_changes(change_log, settings.PAYMENT_TABLE).filter(
        "change_type = 'insert' AND image IS NOT NULL"
    )
    fields = settings.PAYMENT_FIELDS
    partner_rules = _filter_by_target(
        rules.get_usable_rules(data.startup_rules()), settings.PARTNER_TABLE
    )
    return enrichment.lookup_as_of(
        deduplicate(enrichment.with_fields(inserts, fields).selectExpr("seq", *fields)),
        "partner_id",
        _filter_by_target(data.cells(), settings.PARTNER_TABLE),
        routing.mutations(change_log, partner_rules),
        settings.PAYMENT_PARTNER_CELLS,
    )


def dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column's completeness, cardinality, length and most frequent value."""
    return dimensions.profile_columns(DataFolder(spark, data_dir).cells())


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching row in the referenced dimension."""
    return dimensions.find_dangling_references(
        DataFolder(spark, data_dir).cells(), settings.REFERENCES
    )


def department_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the department tree into paths and subtree sizes, flagging orphans and cycles."""
    cells = _filter_by_target(
        DataFolder(spark, data_dir).cells(), settings.DEPARTMENT_TABLE
    )
    return dimensions.flatten_hierarchy(cells, *settings.DEPARTMENT_PARENT)


def row_key_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row keys that split each stored dimension into ranges of roughly equal size."""
    return dimensions.compute_split_points(
        DataFolder(spark, data_dir).cells(), settings.NUM_KEY_RANGES
    )


def _filter_by_target(df: DataFrame, target: str) -> DataFrame:
    return df.filter(col("sink_table") == target)
