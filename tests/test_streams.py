"""Streaming results are consistent across batch boundaries, duplicate delivery and restarts."""

import os
import random
from dataclasses import replace
from hashlib import sha256
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dimweave import schemas
from dimweave.jobs.sync import InvalidRecord, SyncHalted, get_quarantined_records
from dimweave.plans.scratch import scratch_folder
from dimweave.queries import settings as chosen
from dimweave.session import settings
from dimweave.sinks.store import DimensionStore
from dimweave.sinks.tables import Table, TableSet, Version
from dimweave.sources.feeds import DataFolder, Feed, FileOrderValidator, SyncFeeds
from dimweave.streaming import enrichment, merges, monitors, sync, taps
from dimweave.streaming.runner import Runner
from tests import made_up
from tests.brute_force import (
    dimension_results,
    log_results,
    row_results,
    rule_results,
    sync_results,
)
from tests.made_up import change, make_rule_event
from tests.support import assert_same_rows, get_executed_plan, count_scanned_rows

CUSTOMER_RULE = ("customer", "dim_customer", "info", "id,name", "id")
_SCHEMAS = {
    "change_log": schemas.CHANGE_LOG_SCHEMA,
    "rule_log": schemas.RULE_LOG_SCHEMA,
    "broker_records": schemas.BROKER_RECORD_SCHEMA,
}


class StreamHarness:
    """File-based test feeds (one file per micro-batch) and an output dimension store."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self._numbers = count(1)
        self.store = DimensionStore(spark, str(base_dir / "store"))
        for feed_name in _SCHEMAS:
            (base_dir / feed_name).mkdir()

    def feed(self, feed_name: str) -> Feed:
        return Feed(
            self.spark,
            str(self.folder / feed_name),
            _SCHEMAS[feed_name],
            files_per_batch=1,
        )

    def feeds(self, startup_rules) -> SyncFeeds:
        return SyncFeeds(self.feed("change_log"), self.feed("rule_log"), startup_rules)

    def rules(self, *rules):
        data_dir = made_up.write_data_folder(self.folder / "data", startup_rules=rules)
        return DataFolder(self.spark, data_dir).startup_rules()

    def deliver(self, feed_name: str, *batches) -> None:
        for rows in batches:
            file_number = next(self._numbers)
            path = self.folder / feed_name / f"{file_number}.parquet"
            made_up.write_table(path, feed_name, rows)
            os.utime(path, (file_number, file_number))

    def runner(self, fail_after: int | None = None) -> Runner:
        def inject_failure(batch_id: int) -> None:
            if batch_id == fail_after:
                raise RuntimeError("a failure made up for the test")

        return Runner(str(self.folder / "progress"), None, inject_failure)

    def run_with_a_failure(self, start_query) -> None:
        """Fail after writing the second batch but before checkpointing it, then restart."""
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            start_query(self.runner(fail_after=1)).awaitTermination()
        start_query(self.runner()).awaitTermination()

    def cells(self):
        return self.store.cells().select(*schemas.CELL_KEY, "cell_value", "seq")

    def names(self) -> dict[str, str]:
        return dict(
            self.store.table("dim_customer", {"name": ("info", "name")}).collect()
        )


@pytest.fixture
def rig(spark, tmp_path):
    with settings(spark, {"spark.dimweave.maxFolders": "2"}):
        yield StreamHarness(spark, tmp_path)


@pytest.fixture
def data(spark, odd) -> DataFolder:
    return DataFolder(spark, odd.folder)


def split_into_batches(rows, *split_fractions: float) -> list[list]:
    """Split rows in order at cumulative fractions, adding duplicates of rows seen so far."""
    rng = random.Random(0)
    bounds = [int(len(rows) * frac) for frac in (0, *split_fractions, 1)]
    return [
        rows[lo:hi] + rng.choices(rows[:hi], k=hi // 10)
        for lo, hi in zip(bounds, bounds[1:])
    ]


def split_log_into_batches(rows, *split_fractions: float) -> list[list]:
    return split_into_batches(sorted(rows, key=lambda row: row[0]), *split_fractions)


def split_topics_into_batches(rows) -> list[list]:
    """Split broker records into three batches, with some partitions lagging far behind others."""
    return split_into_batches(
        sorted(rows, key=lambda row: row[2] + 60 * row[1]), 0.3, 0.7
    )


def expected_quarantine(world):
    rejected_rules = [
        ("startup_rules", None, "unusable_rule")
        for rule in world.rule_table
        if not rule.usable
    ]
    reasons = {"bad_json": "bad_json", "unusable": "unusable_rule"}
    rejected_events = [
        ("rule_log", r.seq, reasons[r.status])
        for r in world.rule_records
        if r.status in reasons
    ]
    rejected_changes = [
        ("change_log", *row[:2]) for row in sync_results.rejected_changes(world)
    ]
    return rejected_rules + rejected_events + rejected_changes


@pytest.mark.parametrize(
    "rule_cuts", [(0.8, 0.9), (0.1, 0.5)], ids=["rules_ahead", "rules_late"]
)
def test_sync(rig, data, odd, odd_tables, rule_cuts):
    rig.deliver(
        "change_log", *split_log_into_batches(odd_tables["change_log"], 0.4, 0.9)
    )
    rig.deliver("rule_log", *split_log_into_batches(odd_tables["rule_log"], *rule_cuts))
    rig.store.adopt(data.catalog(), data.cells())
    rig.run_with_a_failure(
        lambda runner: sync.start_sync(
            rig.feeds(data.startup_rules()), rig.store, runner
        )
    )

    version = rig.store.checkout()
    assert_same_rows(rig.cells(), sync_results.dimension_sync(odd))
    assert version.families == odd.store().run(odd.events).families
    assert_same_rows(
        get_quarantined_records(version).select("feed", "seq", "reject_reason"),
        expected_quarantine(odd),
    )


def test_route_only_manages_targets_and_writes_no_rows(rig, data, odd, odd_tables):
    rig.deliver(
        "change_log", *split_log_into_batches(odd_tables["change_log"], 0.3, 0.8)
    )
    rig.deliver("rule_log", *split_log_into_batches(odd_tables["rule_log"], 0.5, 0.6))
    feeds = rig.feeds(data.startup_rules())
    rig.run_with_a_failure(
        lambda runner: sync.start_route_only(feeds, rig.store, runner, "dim>>>>")
    )

    assert_same_rows(rig.store.read(sync.ROUTED_CHANGES), sync_results.route_only(odd))
    assert (
        rig.store.checkout().families
        == odd.store(from_catalog=False).run(odd.events).families
    )
    assert rig.cells().isEmpty()


def test_duplicate_rebuild_is_idempotent_and_rerun_without_new_data_does_not_commit(
    rig,
):
    feeds = rig.feeds(rig.rules(CUSTOMER_RULE))
    stale_insert = change(4, "customer", "insert", {"id": 3, "name": "gone"})
    rebuild_event = make_rule_event(2, "u", CUSTOMER_RULE, CUSTOMER_RULE)
    rig.deliver(
        "change_log",
        [change(1, "customer", "insert", {"id": 1, "name": "wiped"})],
        [
            change(2, "customer", "insert", {"id": 2, "name": "kept"}),
            stale_insert,
            change(5, "customer", "delete", {"id": 3}),
        ],
        [stale_insert],
    )
    rig.deliver("rule_log", [], [rebuild_event], [rebuild_event])
    rig.run_with_a_failure(lambda runner: sync.start_sync(feeds, rig.store, runner))
    assert rig.names() == {"2": "kept"}
    assert rig.store.checkout().number == 3

    sync.start_sync(feeds, rig.store, rig.runner()).awaitTermination()
    fresh_checkpoint_runner = Runner(str(rig.folder / "elsewhere"), None)
    sync.start_sync(feeds, rig.store, fresh_checkpoint_runner).awaitTermination()
    assert rig.store.checkout().number == 3


def test_out_of_order_files_sync_without_data_loss_but_are_rejected_by_other_streams(
    rig,
):
    changes = [
        change(seq, "customer", "insert", {"id": seq, "name": "a"}) for seq in range(9)
    ]
    rig.deliver("change_log", changes[1::3], changes[2::3], changes[::3])
    sync.start_sync(
        rig.feeds(rig.rules(CUSTOMER_RULE)), rig.store, rig.runner()
    ).awaitTermination()
    assert rig.names() == {str(seq): "a" for seq in range(9)}
    with pytest.raises(ValueError, match="not in the order of their records"):
        rig.feed("change_log").stream()


def test_out_of_order_files_fail_running_stream_before_data_loss(rig):
    changes = [change(seq, "customer", "insert", {"id": seq}) for seq in range(9)]
    pending_deliveries = [
        [[changes[0], *changes[2:4]]],
        [[]],
        [changes[4::2], changes[5::2]],
    ]
    rig.deliver("change_log", changes[:2])
    feed = rig.feed("change_log")
    sink = Table("seen", "seq bigint")

    def start_copy(feed: Feed, runner: Runner):
        return runner.follow_log(
            "copy", feed.stream(), rig.store, lambda v, df: v.append(sink, df)
        )

    def deliver_next(_: int) -> None:
        if pending_deliveries:
            rig.deliver("change_log", *pending_deliveries.pop(0))

    runner = Runner(
        str(rig.folder / "first"),
        "100 milliseconds",
        deliver_next,
        [FileOrderValidator(feed)],
    )
    query = start_copy(feed, runner)
    try:
        with pytest.raises(StreamingQueryException, match="brings 5 after 8"):
            query.awaitTermination(60)
    finally:
        query.stop()
    assert_same_rows(rig.store.read(sink), [(seq,) for seq in range(4)])

    start_copy(replace(feed, files_per_batch=None), rig.runner()).awaitTermination()
    assert_same_rows(rig.store.read(sink), [(seq,) for seq in range(9)])


def test_order_validator_rejects_late_file_with_old_modification_time(rig):
    changes = [change(seq, "customer", "insert", {"id": seq}) for seq in range(6)]
    rig.deliver("change_log", changes[2:4])
    validator = FileOrderValidator(rig.feed("change_log"))

    def write_backdated_file(file_name: str, records) -> None:
        path = rig.folder / "change_log" / file_name
        made_up.write_table(path, "change_log", records)
        os.utime(path, (0, 0))

    write_backdated_file("sent again.parquet", changes[2:4])
    validator()
    write_backdated_file("held up ä 100%.parquet", changes[:2])
    with pytest.raises(ValueError, match="brings 0 after 3"):
        validator()


def test_running_sync_picks_up_new_files(rig):
    runner = Runner(str(rig.folder / "progress"), "100 milliseconds")
    query = sync.start_sync(rig.feeds(rig.rules(CUSTOMER_RULE)), rig.store, runner)
    try:
        for seq, name in enumerate(["first", "second"]):
            staging_path = rig.folder / "draft.parquet"
            made_up.write_table(
                staging_path,
                "change_log",
                [change(seq, "customer", "update", {"id": 1, "name": name})],
            )
            staging_path.rename(rig.folder / "change_log" / f"{seq}.parquet")
            query.processAllAvailable()
            assert rig.names() == {"1": name}
    finally:
        query.stop()
    assert Runner("anywhere").interval == "10 seconds"


def test_strict_sync_rolls_back_drop_sequenced_after_invalid_record(rig):
    feeds = rig.feeds(rig.rules(CUSTOMER_RULE))
    rig.deliver("rule_log", [make_rule_event(9, "d", CUSTOMER_RULE)])
    rig.deliver(
        "change_log",
        [change(1, "customer", "insert", {"id": 1, "name": "a"})],
        [
            change(2, "customer", "insert", {"id": 2, "name": "b"}),
            change(3, "customer", "insert", {"name": "keyless"}),
            change(4, "customer", "delete", {"id": 1}),
        ],
    )
    for _ in range(2):
        with pytest.raises(SyncHalted) as exc_info:
            sync.await_sync(
                sync.start_sync(feeds, rig.store, rig.runner(), strict=True), rig.store
            )
        assert exc_info.value.offence == InvalidRecord("change_log", 3, "missing_key")
        assert rig.names() == {"1": "a", "2": "b"}


def test_strict_sync_validates_rule_before_drop_and_can_resume_in_lenient_mode(rig):
    feeds = rig.feeds(rig.rules(CUSTOMER_RULE))
    client_rule = ("client", "dim_client", "info", "id", "id")
    rig.deliver(
        "rule_log",
        [
            make_rule_event(
                2, "u", CUSTOMER_RULE, (*CUSTOMER_RULE[:2], None, "id", "id")
            ),
            make_rule_event(3, "c", None, client_rule),
        ],
    )
    rig.deliver(
        "change_log",
        [change(seq, "customer", "insert", {"id": seq, "name": "a"}) for seq in (1, 2)],
    )
    with pytest.raises(SyncHalted, match="rule_log seq 2: unusable_rule"):
        sync.await_sync(
            sync.start_sync(feeds, rig.store, rig.runner(), strict=True), rig.store
        )
    assert rig.names() == {"1": "a"}

    sync.await_sync(sync.start_sync(feeds, rig.store, rig.runner()), rig.store)
    assert rig.names() == {"1": "a", "2": "a"}
    assert "dim_client" in rig.store.checkout().families


def test_resume_after_halt_reapplies_rolled_back_rule_events(rig):
    feeds = rig.feeds(rig.rules(CUSTOMER_RULE))
    rig.deliver("rule_log", [make_rule_event(9, "d", CUSTOMER_RULE)])
    rig.deliver(
        "change_log",
        [change(1, "customer", "insert", {"id": 1})],
        [change(2, "customer", "insert")],
    )
    with pytest.raises(SyncHalted, match="missing_row"):
        sync.await_sync(
            sync.start_sync(feeds, rig.store, rig.runner(), strict=True), rig.store
        )

    sync.start_sync(feeds, rig.store, rig.runner()).awaitTermination()
    assert rig.store.checkout().families == {}


def test_strict_sync_applies_preceding_changes_when_invalid_rule_arrives_early(rig):
    rig.deliver("rule_log", [make_rule_event(9, "d")])
    rig.deliver(
        "change_log",
        *(
            [change(seq, "customer", "insert", {"id": seq, "name": "a"})]
            for seq in (1, 8, 9)
        ),
    )
    query = sync.start_sync(
        rig.feeds(rig.rules(CUSTOMER_RULE)), rig.store, rig.runner(), strict=True
    )
    with pytest.raises(SyncHalted, match="rule_log seq 9"):
        sync.await_sync(query, rig.store)
    assert rig.names() == {"1": "a", "8": "a"}


def test_strict_sync_accepts_change_made_valid_by_late_rule(rig):
    rekeyed_rule = (*CUSTOMER_RULE[:4], "name")
    rig.deliver("rule_log", [], [make_rule_event(1, "u", CUSTOMER_RULE, rekeyed_rule)])
    rig.deliver("change_log", [change(2, "customer", "insert", {"name": "a"})])
    query = sync.start_sync(
        rig.feeds(rig.rules(CUSTOMER_RULE)), rig.store, rig.runner(), strict=True
    )
    sync.await_sync(query, rig.store)
    assert rig.names() == {"a": "a"}


def test_late_rule_fails_sync_if_change_log_was_truncated(rig):
    feeds = rig.feeds(rig.rules(CUSTOMER_RULE))
    rig.deliver("change_log", [change(5, "customer", "insert", {"id": 1, "name": "a"})])
    sync.start_sync(feeds, rig.store, rig.runner()).awaitTermination()

    made_up.write_table(rig.folder / "change_log" / "1.parquet", "change_log", [])
    rig.deliver("rule_log", [make_rule_event(4, "r", None, CUSTOMER_RULE)])
    with pytest.raises(
        StreamingQueryException, match="no longer reaches back to seq 5"
    ):
        sync.start_sync(feeds, rig.store, rig.runner()).awaitTermination()
    assert rig.names() == {"1": "a"}


def test_batches_use_adaptive_execution_and_clean_up_scratch_dirs(rig):
    captured = []

    def process_batch(batch_df) -> None:
        scratch_dir = Path(scratch_folder(rig.spark, "test").removeprefix("file:"))
        captured.append(
            (get_executed_plan(batch_df.groupBy("seq").count()), scratch_dir)
        )

    rig.deliver("change_log", [change(1, "customer", "insert")])
    rig.runner().start(
        "probe", rig.feed("change_log").stream(), process_batch
    ).awaitTermination()
    [(plan, scratch_dir)] = captured
    assert plan.startswith("AdaptiveSparkPlan") and not scratch_dir.exists()
    assert (rig.folder / "progress" / "probe").is_dir()


def test_topic_tap(rig, odd, odd_tables):
    rig.deliver(
        "broker_records", *split_topics_into_batches(odd_tables["broker_records"])
    )
    records_df = rig.feed("broker_records").stream()
    rig.run_with_a_failure(
        lambda runner: taps.start_topic_tap(
            records_df, "erp_changes", "changes>>>", rig.store, runner
        )
    )
    assert_same_rows(rig.store.read(taps.TAPPED), log_results.stream_tap(odd))


def test_archive(rig, odd, odd_tables):
    rows_by_offset = sorted(odd_tables["broker_records"], key=lambda row: row[2])
    rig.deliver("broker_records", *split_into_batches(rows_by_offset, 0.02, 0.1, 0.5))
    records_df = rig.feed("broker_records").stream()
    rig.run_with_a_failure(
        lambda runner: taps.start_archive(
            records_df, "erp_changes", rig.store, runner, chosen.ARCHIVE_START
        )
    )
    assert_same_rows(rig.store.read(taps.ARCHIVE), log_results.changelog_source(odd))
    assert list((rig.folder / "store" / "archive").glob("*/sent_on=2025-03-20"))


def test_rule_feed(rig, data, odd, odd_tables):
    rig.deliver("rule_log", *split_log_into_batches(odd_tables["rule_log"], 0.3, 0.6))
    inputs = (
        data.startup_rules(),
        rig.feed("rule_log").stream(),
        "sync_config",
        "sync_rules",
    )
    rig.run_with_a_failure(
        lambda runner: taps.start_rule_feed(*inputs, "rules>>>", rig.store, runner)
    )
    assert_same_rows(rig.store.read(taps.RULE_FEED), rule_results.rule_feed(odd))


@pytest.fixture
def log(rig, odd_tables):
    rig.deliver(
        "change_log", *split_log_into_batches(odd_tables["change_log"], 0.3, 0.7)
    )
    return rig.feed("change_log").stream()


def test_retry_deduplication(rig, log, odd):
    rig.run_with_a_failure(
        lambda runner: taps.start_retry_deduplication(log, rig.store, runner)
    )
    assert_same_rows(
        rig.store.read(taps.CLEAN_LOG).drop("fingerprint"),
        log_results.stream_drop_retries(odd),
    )


def test_retry_deduplication_tracks_position_without_extra_scan(rig):
    rig.deliver(
        "change_log",
        [made_up.make_log_record(seq, f"change {seq}") for seq in range(100)],
    )
    log_df = rig.feed("change_log").stream()
    query = taps.start_retry_deduplication(log_df, rig.store, rig.runner())
    query.awaitTermination()

    assert rig.store.checkout().state["position"] == 99
    # Allow four scans: the records and their earliest seqs are each read once from the feed
    # and once from the stored batch.
    assert 100 <= count_scanned_rows(rig.spark, query) <= 400


def test_retry_deduplication_handles_edge_cases_and_batches_without_new_records(rig):
    def make_record(seq, key, payload):
        return seq, made_up.START_TIME, key, payload

    # Synthetic records; none of the payloads is valid JSON.
    originals = [
        make_record(-2, None, "a"),
        make_record(-1, "", "a"),
        make_record(0, "k", "a"),
    ]
    empty_records = [make_record(1, "k", None), make_record(2, None, "")]
    late = make_record(3, "k", " a")
    retries = [make_record(4, None, "a"), make_record(5, "k", " a")]
    rig.deliver(
        "change_log",
        [],
        originals * 2,
        empty_records,
        [*retries, late, late],
        originals,
    )
    log_df = rig.feed("change_log").stream()
    positions = []
    runner = replace(
        rig.runner(),
        after_batch=lambda _: positions.append(
            rig.store.checkout().state.get("position")
        ),
    )
    taps.start_retry_deduplication(log_df, rig.store, runner).awaitTermination()

    assert positions == [None, 0, 0, 5, 5]
    hash_inputs = zip([*originals, late], [b"-a", b"0:a", b"1:ka", b"1:k a"])
    assert_same_rows(
        rig.store.read(taps.CLEAN_LOG),
        [(*row, sha256(text).digest()) for row, text in hash_inputs],
    )


def test_small_batches_avoid_full_state_scan(rig, monkeypatch):
    inserts = [
        change(seq, "customer", "insert", {"id": seq, "name": "a"})
        for seq in range(400)
    ]
    retries = ([made_up.make_log_record(400 + n, inserts[n][3])] for n in range(10))
    rig.deliver("change_log", inserts, *retries)
    log_df = rig.feed("change_log").stream()
    rows_read = []
    split_by_keys = merges.split_by_keys

    def split_by_keys_spy(state_df, *args):
        rows_read.append(state_df.count())
        return split_by_keys(state_df, *args)

    sink = TableSet(rig.spark, str(rig.folder / "effective"))
    rules = rig.rules(CUSTOMER_RULE)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "1",
        "spark.dimweave.maxFolders": "16",
    }
    with settings(rig.spark, conf_overrides):
        with monkeypatch.context() as patch:
            patch.delattr(Version, "read_appends")
            taps.start_retry_deduplication(
                log_df, rig.store, rig.runner()
            ).awaitTermination()
        monkeypatch.setattr(merges, "split_by_keys", split_by_keys_spy)
        merges.start_effective_changes(
            log_df, rules, sink, rig.runner()
        ).awaitTermination()

    assert rig.store.read(taps.CLEAN_LOG).count() == 400
    assert sink.read(merges.EFFECTIVE_CHANGES).count() == 400
    assert len(rows_read) == 10 and max(rows_read) < 40


def test_fact_enrichment(rig, log, data, odd):
    fact_spec = chosen.WIDE_AGREEMENTS
    rig.run_with_a_failure(
        lambda runner: enrichment.start_fact_enrichment(
            log, fact_spec, data.cells, rig.store, runner
        )
    )
    dim_columns = ("partner_name", "sector_name", "asset_model", "employee_name")
    facts_df = rig.store.read(fact_spec.table).select(
        "seq", "agreement_id", "amount", *dim_columns
    )
    assert_same_rows(facts_df, dimension_results.stream_enrich_facts(odd))


def test_effective_changes(rig, log, data, odd):
    rules = data.startup_rules()
    rig.run_with_a_failure(
        lambda runner: merges.start_effective_changes(log, rules, rig.store, runner)
    )
    assert_same_rows(
        rig.store.read(merges.EFFECTIVE_CHANGES),
        row_results.stream_effective_changes(odd),
    )


def test_late_safe_merge_handles_out_of_order_records(rig, data, odd, odd_tables):
    rig.deliver(
        "change_log", *split_into_batches(odd_tables["change_log"], 0.3, 0.7), []
    )
    log_df = rig.feed("change_log").stream(in_any_order=True)
    rules = data.startup_rules()
    rig.run_with_a_failure(
        lambda runner: merges.start_late_safe_merge(log_df, rules, rig.store, runner)
    )
    assert_same_rows(
        merges.read_late_safe_rows(rig.store), row_results.stream_late_safe_merge(odd)
    )


def test_change_rates(rig, log, odd):
    rig.run_with_a_failure(
        lambda runner: monitors.start_change_rates(
            log, rig.store, runner, chosen.LATENESS_THRESHOLD
        )
    )
    assert_same_rows(
        rig.store.read(monitors.CHANGE_RATES), log_results.stream_change_rates(odd)
    )


def test_silence_alerts(rig, log, data, odd):
    rules = data.startup_rules()
    rig.run_with_a_failure(
        lambda runner: monitors.start_silence_alerts(
            log, rules, rig.store, runner, chosen.SILENCE_THRESHOLD
        )
    )
    assert_same_rows(
        rig.store.read(monitors.SILENCES), log_results.stream_silent_sources(odd)
    )
