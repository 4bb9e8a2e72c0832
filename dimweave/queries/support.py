"""Temporary sinks and shared inputs for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from dimweave.operators import changes, routing, rules
from dimweave.plans.scratch import scratch_folder
from dimweave.sinks.store import DimensionStore, infer_catalog
from dimweave.sinks.tables import TableSet
from dimweave.sources.feeds import DataFolder
from dimweave.streaming.runner import Runner


def create_table_set(spark: SparkSession) -> TableSet:
    return TableSet(spark, scratch_folder(spark, "tables"))


def create_store(spark: SparkSession) -> DimensionStore:
    return DimensionStore(spark, scratch_folder(spark, "store"))


def create_store_from_catalog(data: DataFolder) -> DimensionStore:
    """Create a store seeded with the catalog's target tables and their cells."""
    store = create_store(data.spark)
    store.adopt(data.catalog(), data.cells())
    return store


def create_store_from_cells(data: DataFolder) -> DimensionStore:
    """Create a store seeded with all stored cells, including those of tables not in the catalog."""
    store = create_store(data.spark)
    store.adopt(infer_catalog(data.cells()), data.cells())
    return store


def create_available_now_runner(spark: SparkSession) -> Runner:
    """Create a stream runner that processes all currently available data and then stops."""
    return Runner(scratch_folder(spark, "progress"), interval=None)


def load_rule_history(data: DataFolder) -> DataFrame:
    return rules.build_rule_history(data.startup_rules(), data.rule_log.read())


def load_rule_versions(data: DataFolder) -> DataFrame:
    return rules.build_rule_versions(load_rule_history(data))


def load_startup_rule_mutations(data: DataFolder) -> DataFrame:
    """Load mutations from the change log using only the startup rules."""
    return routing.mutations(
        data.change_log.read(), rules.get_usable_rules(data.startup_rules())
    )


def load_mutations_with_images(data: DataFolder) -> DataFrame:
    """Like :func:`load_startup_rule_mutations`, but include both row images."""
    usable_rules = rules.get_usable_rules(data.startup_rules())
    parsed = changes.parse_both_images(
        routing.prefilter_by_rules(data.change_log.read(), usable_rules)
    )
    return routing.to_mutations(parsed, usable_rules)
