"""Data quality audits and metrics for the input feeds."""

from pyspark.sql import DataFrame, SparkSession

from dimweave.operators.routing import mutations
from dimweave.operators.rules import get_usable_rules
from dimweave.queries import settings
from dimweave.queries.support import (
    load_startup_rule_mutations,
    load_mutations_with_images,
)
from dimweave.reports import broker_health, load, log_health, ordering, volume
from dimweave.sources.feeds import DataFolder


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each source table's fields are added, are removed or change type."""
    return log_health.detect_schema_drift(DataFolder(spark, data_dir).change_log.read())


def bootstrap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bootstrap completed and how many live changes overlapped it."""
    return log_health.audit_bootstraps(DataFolder(spark, data_dir).change_log.read())


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving changes that overwrote newer data."""
    return ordering.find_stale_overwrites(
        load_startup_rule_mutations(DataFolder(spark, data_dir))
    )


def lost_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same row."""
    return ordering.detect_lost_changes(
        load_mutations_with_images(DataFolder(spark, data_dir))
    )


def database_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows where multiple source databases overwrite each other."""
    return ordering.find_database_collisions(
        load_startup_rule_mutations(DataFolder(spark, data_dir))
    )


def shared_target_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where rules sharing a target table overwrite or delete each other's cells."""
    data = DataFolder(spark, data_dir)
    shared_target_rules = ordering.find_rules_sharing_targets(
        get_usable_rules(data.startup_rules())
    )
    return ordering.find_shared_target_conflicts(
        mutations(data.change_log.read(), shared_target_rules), shared_target_rules
    )


def rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every primary key change along with the row's final key."""
    return ordering.find_rekeyed_rows(
        load_mutations_with_images(DataFolder(spark, data_dir))
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the captured broker records."""
    return broker_health.find_offset_gaps(
        DataFolder(spark, data_dir).broker_records.read()
    )


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that appear in more than one partition."""
    return broker_health.find_keys_across_partitions(
        DataFolder(spark, data_dir).broker_records.read()
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rows changed in each target table per day and per week."""
    return load.estimate_changed_keys(
        load_startup_rule_mutations(DataFolder(spark, data_dir))
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that account for a disproportionate share of the change log."""
    return load.find_hot_keys(
        DataFolder(spark, data_dir).change_log.read(), settings.HOT_KEY_MIN_SHARE
    )


def lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute replication lag quantiles and maximum lag per source table and day."""
    return load.compute_lag_quantiles(DataFolder(spark, data_dir).change_log.read())


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's hourly change volume per dimension source, alongside the actuals."""
    data = DataFolder(spark, data_dir)
    return volume.forecast_volume(
        data.change_log.read(),
        get_usable_rules(data.startup_rules()),
        *settings.TRAINING_SPAN,
        settings.FORECAST_HORIZON,
    )


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose volume suggests an outage, a backlog or a runaway bulk change."""
    return volume.detect_volume_anomalies(DataFolder(spark, data_dir).change_log.read())
