"""Batch jobs can be run incrementally, rerun, and followed by the sync job."""

from datetime import date

import pytest

from dimweave.jobs import backfill, daily, maintenance, rebuild, sync
from dimweave.operators.logs import compact_log
from dimweave.schemas import CELL_KEY
from dimweave.sinks.store import DimensionStore, StoreVersion, infer_catalog
from dimweave.sources.feeds import DataFolder
from tests import made_up
from tests.brute_force import sync_results
from tests.made_up import change, make_rule_event
from tests.support import assert_same_rows, to_row_multiset


@pytest.fixture
def data(spark, odd) -> DataFolder:
    return DataFolder(spark, odd.folder)


@pytest.fixture
def empty_store(spark, tmp_path) -> DimensionStore:
    return DimensionStore(spark, str(tmp_path / "store"))


@pytest.fixture
def store(data, empty_store) -> DimensionStore:
    empty_store.adopt(data.catalog(), data.cells())
    return empty_store


def read_cells(store: DimensionStore):
    return store.cells().select(*CELL_KEY, "cell_value", "seq")


def build_daily_report(store: DimensionStore):
    return daily.daily_report(store.checkout())


def test_daily_merges_run_incrementally_and_resume_after_failure(
    data, store, odd, monkeypatch
):
    feeds = data.sync_feeds()
    daily.run_daily_merges(feeds, store, date(2025, 3, 9))
    first_run_version = store.checkout()
    assert daily.get_last_finished_date(first_run_version) == date(2025, 3, 9)
    daily.run_daily_merges(feeds, store, date(2025, 3, 9))
    assert store.checkout().number == first_run_version.number

    def fail_commit_after_cutoff(version: StoreVersion) -> None:
        if daily.get_last_finished_date(version) > date(2025, 3, 15):
            raise OSError("a failure made up for the test")
        original_commit(version)

    original_commit = StoreVersion.commit
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoreVersion, "commit", fail_commit_after_cutoff)
        daily.run_daily_merges(feeds, store)
    assert max(row.run_date for row in build_daily_report(store).collect()) == date(
        2025, 3, 15
    )

    daily.run_daily_merges(feeds, store)
    assert_same_rows(
        build_daily_report(store), sync_results.daily_incremental_merge(odd)
    )
    assert_same_rows(read_cells(store), sync_results.dimension_sync(odd))
    assert store.checkout().rejects().count() == len(
        list(sync_results.rejected_changes(odd))
    )


def test_daily_report_omits_target_created_and_dropped_in_same_run(
    spark, empty_store, tmp_path
):
    active_rule, deleted_rule = (
        (name, f"dim_{name}", "info", "id", "id") for name in "ab"
    )
    folder = made_up.write_data_folder(
        tmp_path / "data",
        startup_rules=[active_rule, deleted_rule],
        rule_log=[make_rule_event(2, "d", deleted_rule)],
        change_log=[
            change(1, "b", "insert", {"id": 1}),
            change(3, "a", "insert", {"id": 1}),
        ],
    )
    daily.run_daily_merges(DataFolder(spark, folder).sync_feeds(), empty_store)
    assert_same_rows(
        build_daily_report(empty_store), [(date(2025, 3, 3), "dim_a", 1, 0, 0, 1)]
    )


def test_daily_totals_include_rows_backfilled_between_runs(
    spark, empty_store, tmp_path
):
    folder = made_up.write_data_folder(
        tmp_path / "data",
        startup_rules=[("a", "dim_a", "info", "id", "id")],
        change_log=[change(seq, "a", "insert", {"id": seq}) for seq in (1, 2000)],
        source_dump=[(1, "east", "a", '{"id":"dumped"}')],
    )
    data = DataFolder(spark, folder)
    daily.run_daily_merges(data.sync_feeds(), empty_store, date(2025, 3, 3))
    backfill.backfill_from_dump(empty_store, data.source_dump())
    daily.run_daily_merges(data.sync_feeds(), empty_store)
    assert_same_rows(
        build_daily_report(empty_store).select("rows_added", "rows_total"),
        [(1, 1), (1, 3)],
    )


def test_replay_overwrites_existing_store_contents(data, store, odd):
    for _ in range(2):
        rebuild.replay(data.sync_feeds(), store)
    assert_same_rows(
        rebuild.get_replayed_rows(store), sync_results.dimension_replay(odd)
    )
    version = store.checkout()
    assert version.families == odd.store(from_catalog=False).run(odd.events).families
    assert all(map(version.folders_of, version.families))


def test_backfills_are_idempotent(data, store, odd):
    sync.catch_up(store, data.sync_feeds())
    backfill.backfill_from_dump(store, data.source_dump())
    rejects = to_row_multiset(store.checkout().rejects().filter("feed = 'source_dump'"))
    assert {row[4] for row in rejects} >= {"bad_json", "missing_key"}

    backfill.backfill_from_dump(store, data.source_dump())
    assert_same_rows(
        backfill.cells_with_origin(store), sync_results.backfill_from_dump(odd)
    )
    assert (
        to_row_multiset(store.checkout().rejects().filter("feed = 'source_dump'"))
        == rejects
    )

    cells_before = to_row_multiset(read_cells(store))
    recovered_df = backfill.backfill_from_log(store, data.change_log.read()).drop(
        "source_table"
    )
    assert (
        to_row_multiset(read_cells(store))
        == cells_before + to_row_multiset(recovered_df)
        != cells_before
    )
    assert backfill.backfill_from_log(store, data.change_log.read()).isEmpty()


def test_sync_writes_to_target_recreated_by_backfill(spark, empty_store, tmp_path):
    customer_rule, tier_rule = (
        (source, "dim_a", "info", "id,name", "id") for source in ("customer", "tier")
    )
    log = [
        change(seq, "customer", "insert", {"id": seq, "name": "old"}) for seq in (1, 3)
    ]
    rule_tables = {
        "startup_rules": [customer_rule, tier_rule],
        "rule_log": [make_rule_event(2, "d", tier_rule)],
    }
    initial_data = DataFolder(
        spark,
        made_up.write_data_folder(tmp_path / "first", change_log=log, **rule_tables),
    )
    sync.catch_up(empty_store, initial_data.sync_feeds())
    assert empty_store.checkout().families == {}
    backfill.backfill_from_log(empty_store, initial_data.change_log.read())

    log.append(change(4, "customer", "update", {"id": 3, "name": "new"}))
    updated_data = DataFolder(
        spark,
        made_up.write_data_folder(tmp_path / "later", change_log=log, **rule_tables),
    )
    sync.catch_up(empty_store, updated_data.sync_feeds())
    names_df = empty_store.table("dim_a", {"name": ("info", "name")})
    assert_same_rows(names_df, [("1", "old"), ("3", "new")])


def test_repeated_upsert_leaves_cells_unchanged(data, store):
    first_result, second_result = (
        maintenance.upsert_rows(
            store, data.change_log.read(), data.startup_rules()
        ).collect()
        for _ in range(2)
    )
    expected = [
        (*row[:-1], "untouched" if row.seq is None else "unchanged")
        for row in first_result
    ]
    assert_same_rows(second_result, expected)


def test_purged_and_remaining_cells_add_up_to_original_cells(data, empty_store):
    empty_store.adopt(infer_catalog(data.cells()), data.cells())
    purged_df = maintenance.purge_orphan_cells(empty_store, data.startup_rules())
    remaining_df = empty_store.cells().select(data.cells().columns)
    assert_same_rows(purged_df, empty_store.read(maintenance.PURGED_CELLS))
    assert_same_rows(purged_df.drop("reason").union(remaining_df), data.cells())
    assert set(empty_store.checkout().families) == {
        "dim_partner",
        "dim_asset",
        "dim_sector",
    }


def test_log_compaction_is_idempotent(data):
    compacted_df = compact_log(data.change_log.read())
    assert_same_rows(compact_log(compacted_df), compacted_df)
