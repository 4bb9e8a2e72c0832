"""Batch jobs on the dimension store and reports on how the sync changes it."""

from pyspark.sql import DataFrame, SparkSession

from dimweave.jobs import backfill, daily, maintenance, rebuild, sync
from dimweave.plans.scratch import scratch_folder
from dimweave.queries import settings
from dimweave.queries.support import (
    create_store_from_catalog,
    create_store_from_cells,
    load_rule_history,
    create_store,
)
from dimweave.reports import store_changes
from dimweave.schemas import CELL_KEY
from dimweave.sinks.published import Publisher, read_published_records
from dimweave.sinks.store import DimensionStore
from dimweave.sources.feeds import DataFolder


def dimension_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store by replaying the full logs in one batch and return all dimension rows."""
    store = create_store(spark)
    rebuild.replay(DataFolder(spark, data_dir).sync_feeds(), store)
    return rebuild.get_replayed_rows(store)


def dimension_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time restore of the store and return all cells."""
    data = DataFolder(spark, data_dir)
    store = create_store(spark)
    rebuild.restore(
        data.sync_feeds(),
        data.catalog(),
        data.cells(),
        settings.RESTORE_TIMESTAMP,
        store,
    )
    return store.cells().selectExpr(*CELL_KEY, "cell_value", "seq")


def daily_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync in daily batches and report the net effect on each target table."""
    data = DataFolder(spark, data_dir)
    store = create_store_from_catalog(data)
    daily.run_daily_merges(data.sync_feeds(), store)
    return daily.daily_report(store.checkout())


def publish_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plain tables partway through the logs, then refresh them and return their records."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "published")
    feeds = data.sync_feeds()
    store = create_store_from_catalog(data)
    publisher = Publisher(store, output_dir)
    [first_publish_position] = sync.positions_at(
        data.change_log.read(), settings.FIRST_PUBLICATION
    )
    sync.initialize_store(store, feeds.startup_rules)
    for predicate in (sync.up_to_position(first_publish_position), "true"):
        sync.commit_new_records(
            store, feeds, sync.read_retained_logs(feeds).filter(predicate)
        )
        publisher.refresh()
    return read_published_records(spark, output_dir)


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's puts into the stored target tables and return each cell with its outcome."""
    data = DataFolder(spark, data_dir)
    return maintenance.upsert_rows(
        create_store_from_cells(data), data.change_log.read(), data.startup_rules()
    )


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply permanent source deletes and report every row stored or marked for deletion."""
    data = DataFolder(spark, data_dir)
    return maintenance.delete_rows(
        create_store_from_cells(data), data.change_log.read(), data.startup_rules()
    )


def purge_orphan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move cells that no rule maintains from the store to its archive and return them."""
    data = DataFolder(spark, data_dir)
    return maintenance.purge_orphan_cells(
        create_store_from_cells(data), data.startup_rules()
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load a new store from the source dump and return all cells."""
    data = DataFolder(spark, data_dir)
    store = create_store(spark)
    backfill.initial_load(store, data.source_dump(), data.startup_rules())
    return store.cells().selectExpr(*CELL_KEY, "cell_value", "source_table", "seq")


def backfill_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source dump into the synced store and return each cell with its origin."""
    data = DataFolder(spark, data_dir)
    store = _build_synced_store(data)
    backfill.backfill_from_dump(store, data.source_dump())
    return backfill.cells_with_origin(store)


def backfill_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells backfilled into the synced store from the retained log using the final rules."""
    data = DataFolder(spark, data_dir)
    return backfill.backfill_from_log(_build_synced_store(data), data.change_log.read())


def rebuild_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows lost to each rule update or deletion and how many later changes restore."""
    return store_changes.compute_rebuild_losses(
        _load_sync_inputs(DataFolder(spark, data_dir))
    )


def net_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimal cell-level diff of the dimensions between two points in time."""
    inputs = _load_sync_inputs(DataFolder(spark, data_dir))
    return store_changes.compute_net_changes(inputs, *settings.NET_CHANGE_SPAN)


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the source dump, reporting missing, extra and mismatched rows."""
    data = DataFolder(spark, data_dir)
    return store_changes.reconcile_with_source(
        _load_sync_inputs(data), data.source_dump()
    )


def _build_synced_store(data: DataFolder) -> DimensionStore:
    store = create_store_from_catalog(data)
    sync.catch_up(store, data.sync_feeds())
    return store


def _load_sync_inputs(data: DataFolder) -> store_changes.SyncInputs:
    return store_changes.SyncInputs(
        data.change_log.read(), load_rule_history(data), data.catalog(), data.cells()
    )
