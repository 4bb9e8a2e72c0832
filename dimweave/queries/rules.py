"""Queries on routing rules, their history and their effect on the target table catalog."""

from pyspark.sql import DataFrame, SparkSession

from dimweave.jobs import maintenance
from dimweave.operators import lifecycle, rules
from dimweave.plans.latest import deduplicate
from dimweave.plans.sizing import single_partition_if_small
from dimweave.queries.support import (
    create_store_from_catalog,
    load_rule_history,
    load_rule_versions,
)
from dimweave.reports import rule_checks
from dimweave.schemas import RULE_FIELDS
from dimweave.sources.feeds import DataFolder


def rule_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each startup rule, both on its own and against the stored target tables."""
    data = DataFolder(spark, data_dir)
    return rule_checks.validate_rule_table(data.startup_rules(), data.catalog())


def parse_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-empty rule feed record into its status, operation and affected rule."""
    records = rules.parse_rule_records(DataFolder(spark, data_dir).rule_log.read())
    is_event = "status IN ('usable', 'unusable')"
    return (
        deduplicate(single_partition_if_small(records))
        .selectExpr(
            "seq",
            "status",
            f"IF({is_event}, op, NULL) AS op",
            f"IF({is_event}, IF({rules.SETS_RULE}, after, before), NULL) AS rule",
        )
        .selectExpr("seq", "status", "op", "rule.*")
    )


def current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules in effect after all rule changes, with the event that set each one."""
    return rules.get_current_rules(
        load_rule_history(DataFolder(spark, data_dir))
    ).selectExpr(*RULE_FIELDS, "from_seq AS rule_seq", "nvl2(from_seq, op, NULL) AS op")


def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule version with its validity interval and the number of changes it routed."""
    data = DataFolder(spark, data_dir)
    return rule_checks.count_changes_by_rule_version(
        data.change_log.read(), load_rule_versions(data)
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the columns configured in rules with the fields present in changes."""
    data = DataFolder(spark, data_dir)
    return rule_checks.compute_rule_coverage(
        data.change_log.read(), load_rule_versions(data)
    )


def row_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source table's fields by their suitability as a row key."""
    return rule_checks.rank_row_key_candidates(
        DataFolder(spark, data_dir).source_dump()
    )


def table_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the create and drop actions required by the rule feed, without executing them."""
    records = rules.parse_rule_records(DataFolder(spark, data_dir).rule_log.read())
    return lifecycle.plan_table_actions(
        rules.filter_usable_events(records).distinct()
    ).selectExpr("seq", "step", "action", "sink_table", "families")


def apply_table_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after applying all create and drop actions to the stored target tables."""
    return _build_catalog_after_actions(DataFolder(spark, data_dir), "true")


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after creates only, retaining every target ever named and all cells."""
    return _build_catalog_after_actions(
        DataFolder(spark, data_dir), "action = 'create'"
    )


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after applying only the drops triggered by rule deletions."""
    return _build_catalog_after_actions(DataFolder(spark, data_dir), "op = 'd'")


def rebuild_on_rule_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after rule updates only, each of which truncates or renames its target."""
    return _build_catalog_after_actions(
        DataFolder(spark, data_dir), f"{rules.ENDS_RULE} AND {rules.SETS_RULE}"
    )


def _build_catalog_after_actions(data: DataFolder, predicate: str) -> DataFrame:
    actions = lifecycle.plan_table_actions(load_rule_history(data)).filter(predicate)
    return maintenance.apply_table_actions(create_store_from_catalog(data), actions)
