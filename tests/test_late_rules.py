"""Late-arriving rule events reprocess only the affected targets and preserve backfilled data."""

from datetime import date

import pytest

from dimweave.jobs import backfill, daily, maintenance, sync
from dimweave.sinks.store import DimensionStore
from dimweave.sources.feeds import DataFolder
from dimweave.streaming import offsets
from tests import made_up
from tests.made_up import change, make_rule_event
from tests.support import assert_same_rows

CUSTOMER_RULE = ("customer", "dim_customer", "info", "id,name", "id")
OTHER_RULE = ("other", "dim_other", "info", "id,name", "id")
CHANGE_LOG_ROWS = [
    change(1, "customer", "insert", {"id": 1, "name": "first"}),
    change(5, "other", "insert", {"id": 1, "name": "other"}),
    change(6, "customer", "update", {"id": 1, "name": "second"}),
    change(7, "customer", "update", {"id": 2, "name": "over the dump"}),
]
DUMP_ROWS = [
    (2, "east", "customer", f'{{"id":{key},"name":"dumped"}}') for key in (2, 3)
]
EXPECTED_AFTER_SYNC = [
    ("dim_customer", *row) for row in zip("123", ["second", "over the dump", "dumped"])
]
EXPECTED_AFTER_ROLLBACK = [
    ("dim_customer", *row) for row in zip("123", ["first", "dumped", "dumped"])
]


@pytest.fixture
def store(spark, tmp_path) -> DimensionStore:
    return DimensionStore(spark, str(tmp_path / "store"))


@pytest.fixture
def delivered(spark, tmp_path_factory):
    def create_data_folder(*rule_log, log=CHANGE_LOG_ROWS) -> DataFolder:
        tables = {"change_log": log, "rule_log": rule_log, "source_dump": DUMP_ROWS}
        path = tmp_path_factory.mktemp("data")
        return DataFolder(
            spark,
            made_up.write_data_folder(path, startup_rules=[CUSTOMER_RULE], **tables),
        )

    return create_data_folder


@pytest.fixture
def backfilled(store, delivered) -> DimensionStore:
    sync.catch_up(store, delivered().sync_feeds())
    backfill.backfill_from_dump(store, delivered().source_dump())
    store.settle()
    return store


def names(store: DimensionStore):
    return (
        store.cells()
        .filter("qualifier = 'name'")
        .select("sink_table", "row_key", "cell_value")
    )


def test_unrelated_and_no_op_rule_events_do_not_rewrite_target(backfilled, delivered):
    folders_before = backfilled.checkout().folders_of("dim_customer")
    late_data = delivered(
        make_rule_event(3, "r", None, CUSTOMER_RULE),
        make_rule_event(4, "c", None, OTHER_RULE),
    )
    sync.catch_up(backfilled, late_data.sync_feeds())
    assert_same_rows(
        names(backfilled), [*EXPECTED_AFTER_SYNC, ("dim_other", "1", "other")]
    )
    assert backfilled.checkout().folders_of("dim_customer") == folders_before


def test_rollback_restores_overwritten_values(backfilled, delivered):
    reroute_event = make_rule_event(4, "c", None, ("customer", *OTHER_RULE[1:]))
    sync.catch_up(backfilled, delivered(reroute_event).sync_feeds())
    assert_same_rows(
        names(backfilled),
        EXPECTED_AFTER_ROLLBACK
        + [("dim_other", *row[1:]) for row in EXPECTED_AFTER_SYNC[:2]],
    )


def test_second_repair_preserves_results_of_first_repair(store, delivered):
    events = [
        make_rule_event(4, "c", None, OTHER_RULE),
        make_rule_event(7, "c", None, ("third", *OTHER_RULE[1:])),
    ]
    for data in (
        delivered(log=CHANGE_LOG_ROWS[:2]),
        delivered(),
        delivered(events[0]),
        delivered(*events),
    ):
        sync.catch_up(store, data.sync_feeds())
    assert_same_rows(
        names(store), [*EXPECTED_AFTER_SYNC[:2], ("dim_other", "1", "other")]
    )


def test_rollback_on_halt_preserves_backfill(backfilled, delivered):
    with pytest.raises(sync.SyncHalted):
        sync.catch_up(
            backfilled, delivered(make_rule_event(4, "d")).sync_feeds(), strict=True
        )
    assert_same_rows(names(backfilled), EXPECTED_AFTER_ROLLBACK)


def test_daily_merge_applies_late_rule_event_for_finished_day(store, delivered):
    daily.run_daily_merges(delivered().sync_feeds(), store, date(2025, 3, 3))
    next_day_change = change(2000, "other", "insert", {"id": 2, "name": "later"})
    late_data = delivered(
        make_rule_event(4, "c", None, OTHER_RULE),
        log=[*CHANGE_LOG_ROWS, next_day_change],
    )
    daily.run_daily_merges(late_data.sync_feeds(), store)
    assert_same_rows(
        names(store),
        [
            *EXPECTED_AFTER_SYNC[:2],
            ("dim_other", "1", "other"),
            ("dim_other", "2", "later"),
        ],
    )
    report_df = daily.daily_report(store.checkout()).filter("sink_table = 'dim_other'")
    assert_same_rows(report_df, [(date(2025, 3, 4), "dim_other", 1, 0, 0, 2)])


def test_seq_ordered_jobs_reject_store_synced_from_topic(store, delivered):
    data = delivered()
    offsets.seek(store, data.broker_records.read(), "latest")
    for job in (
        lambda: sync.catch_up(store, data.sync_feeds()),
        lambda: backfill.backfill_from_dump(store, data.source_dump()),
        lambda: backfill.backfill_from_log(store, data.change_log.read()),
        lambda: maintenance.upsert_rows(
            store, data.change_log.read(), data.startup_rules()
        ),
    ):
        with pytest.raises(ValueError, match="ordered by a topic's clock"):
            job()
