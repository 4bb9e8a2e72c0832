"""One step of the dimension sync, shared by the streaming and the batch jobs.

A store persists its processed rule records and its position in both logs in the same commit as its
cells. Each step processes only records past those positions, which makes it idempotent: redelivered
records and batches retried after a failure change nothing, and no rebuild runs twice.
"""

import logging
from collections.abc import Set
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from dimweave.functions import utc
from dimweave.operators import routing, rules
from dimweave.operators.cells import IS_BACKFILLED, with_write_stamp
from dimweave.operators.changes import parse_changes
from dimweave.operators.lifecycle import plan_table_actions, get_target_lifetimes
from dimweave.plans.constants import create_literal_df
from dimweave.schemas import RULE_FIELDS
from dimweave.sinks.store import (
    QUARANTINE,
    DimensionStore,
    StoreVersion,
    collect_sorted_actions,
)
from dimweave.sinks.tables import Table
from dimweave.sources.feeds import SyncFeeds

_LOG = logging.getLogger(__name__)

CHANGE_LOG, RULE_LOG = "change_log", "rule_log"
RULE_RECORDS = Table("rule_records", rules.RULE_RECORD_SCHEMA)


@dataclass(frozen=True)
class InvalidRecord:
    """A record that cannot be applied."""

    feed: str
    seq: int
    reason: str

    @property
    def preceding(self) -> str:
        """SQL predicate for records before this one. At equal seq, the rule record comes first."""
        if self.feed == RULE_LOG:
            return f"seq < {self.seq}"
        return f"seq < {self.seq} OR seq = {self.seq} AND feed = '{RULE_LOG}'"


class SyncHalted(Exception):
    """Raised when a strict sync hits an invalid record. Exactly the records before it are applied."""

    def __init__(self, invalid_record: InvalidRecord):
        super().__init__(
            f"halted at {invalid_record.feed} seq {invalid_record.seq}: {invalid_record.reason}"
        )
        self.offence = invalid_record


@dataclass(frozen=True)
class Batch:
    """A version's unprocessed records from both logs, with each log's first and last seq."""

    records: DataFrame
    first: dict[str, int]
    last: dict[str, int]

    @classmethod
    def unseen(cls, records: DataFrame, version: StoreVersion) -> Self:
        for feed, position in positions(version).items():
            records = records.filter(f"feed != '{feed}' OR seq > {position}")
        seq_ranges = (
            records.groupBy("feed").agg(expr("min(seq)"), expr("max(seq)")).collect()
        )
        return cls(
            records,
            first={feed: first for feed, first, _ in seq_ranges},
            last={feed: last for feed, _, last in seq_ranges},
        )

    def of(self, feed: str) -> DataFrame:
        return self.records.filter(f"feed = '{feed}'").drop("feed")


@dataclass(frozen=True)
class Lateness:
    """The data affected by rule events that arrived after later changes were already applied."""

    # The seq of the first late event, and the affected source tables and targets.
    seq: int
    sources: set[str]
    targets: set[str]
    # The version history back to the latest version with no change applied at or after ``seq``.
    lineage: list[StoreVersion]
    # The change log records applied since that version.
    changes: DataFrame


class RowSink:
    """Sink that applies changes to the rows of their targets as upserts and deletes."""

    def apply(self, version: StoreVersion, records: DataFrame) -> None:
        """Apply change log records to a version that already contains their rule events."""
        version.merge(
            with_write_stamp(
                filter_storable_changes(
                    classify_changes(version, parse_changes(records))
                )
            ),
            CHANGE_LOG,
        )

    def repair(self, version: StoreVersion, late_impact: Lateness) -> None:
        """Reprocess the targets affected by late events, preserving backfills and other targets."""
        if late_impact.targets:
            reprocess_targets(version, late_impact, kept=IS_BACKFILLED)


def reprocess_targets(version: StoreVersion, late_impact: Lateness, kept: str) -> None:
    """Roll back the affected writes, except those matching ``kept``, and reapply the changes."""
    version.take_back(late_impact.targets, late_impact.lineage, kept)
    rule_versions = rules.build_rule_versions(read_rule_history(version))
    target_rules = rule_versions.filter(col("sink_table").isin(late_impact.targets))
    changes = parse_changes(
        routing.prefilter_by_rules(late_impact.changes, target_rules)
    )
    version.merge(
        with_write_stamp(reclassify(version, late_impact, CHANGE_LOG, changes)),
        CHANGE_LOG,
    )


def reclassify(
    version: StoreVersion, late_impact: Lateness, feed: str, changes: DataFrame
) -> DataFrame:
    """Retract a feed's affected rejects, and reclassify its ``changes`` for the affected targets."""
    is_affected = expr(f"reject.feed = '{feed}' AND reject.seq >= {late_impact.seq}")
    is_affected &= col("reject.sink_table").isin(late_impact.targets)
    version.retract(QUARANTINE, late_impact.lineage[-1], is_affected)
    return filter_storable_changes(classify_changes(version, changes)).filter(
        col("sink_table").isin(late_impact.targets)
    )


def both_logs(change_log: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Union the two logs into one table or stream, with ``feed`` identifying the source."""
    columns = ("seq", "arrived_at", "payload")
    return change_log.selectExpr(f"'{CHANGE_LOG}' AS feed", *columns).union(
        rule_log.selectExpr(f"'{RULE_LOG}' AS feed", *columns)
    )


def read_retained_logs(feeds: SyncFeeds) -> DataFrame:
    """Read all records that the feeds currently retain, combined by :func:`both_logs`."""
    return both_logs(feeds.changes.read(), feeds.rule_changes.read())


def positions(version: StoreVersion) -> dict[str, int]:
    """Return the last applied seq of each log that has delivered any records."""
    require_log_order(version)
    return dict(version.state.get("positions", {}))


def require_log_order(version: StoreVersion) -> None:
    """Raise if the store is fed by a topic, whose time-ordered writes no seq can supersede."""
    if "partitions" in version.state:
        raise ValueError("this store is ordered by a topic's clock, not by seq")


def positions_at(change_log: DataFrame, *timestamps: datetime) -> list[int | None]:
    """Return the highest seq that arrived before each timestamp, or None if there is none."""
    arrived_at = col("arrived_at")
    seq = col("seq")
    max_seqs = [
        F.max(when(arrived_at < utc.timestamp_literal(timestamp), seq))
        for timestamp in timestamps
    ]
    return list(change_log.agg(*max_seqs).first())


def up_to_position(position: int | None) -> str:
    """Return a SQL predicate for records at or before a position from :func:`positions_at`."""
    return "false" if position is None else f"seq <= {position}"


def load_startup_rules(version: StoreVersion, startup_rules: DataFrame) -> None:
    """Validate and save the startup rules and create their targets, on the first start only.

    After a restart the saved rules take precedence, so a removed rule is not reinstated.
    """
    if RULE_RECORDS.name not in version.folders:
        apply_rule_records(version, rules.to_snapshot_records(startup_rules))
        version.state["given_targets"] = [
            [name, None] for name in sorted(version.families)
        ]


def ensure_target_exists(
    version: StoreVersion, target: str, families: list[str]
) -> None:
    """Create a missing target without a rule event, so that later changes can be written to it."""
    if version.create(target, families):
        applied_seqs = positions(version).values()
        version.state["given_targets"].append(
            [target, max(applied_seqs) + 1 if applied_seqs else None]
        )


def apply_rule_records(version: StoreVersion, records: DataFrame) -> None:
    """Save rule records, and create and drop targets according to the usable ones."""
    events = rules.filter_usable_events(version.append(RULE_RECORDS, records))
    version.carry_out(collect_sorted_actions(plan_table_actions(events)))


def read_rule_history(version: StoreVersion) -> DataFrame:
    """Return the usable startup rules and rule events saved in a version."""
    if RULE_RECORDS.name not in version.folders:
        raise LookupError(
            "this store has no rules yet; start a sync or a load on it first"
        )
    return rules.filter_usable_events(version.read(RULE_RECORDS))


def classify_changes(version: StoreVersion, changes: DataFrame) -> DataFrame:
    """Classify each parsed change against the rule and targets in effect at its seq."""
    history = read_rule_history(version)
    catalog = create_literal_df(
        version.spark,
        version.state["given_targets"],
        "sink_table string, created_seq bigint",
    )
    return routing.classify(
        changes,
        rules.build_rule_versions(history),
        get_target_lifetimes(history, catalog),
    )


def filter_storable_changes(classified: DataFrame) -> DataFrame:
    """Keep rejected changes, and mutations whose target has not since been dropped."""
    return classified.filter(
        f"{routing.IS_REJECTED} OR {routing.IS_APPLIED} AND dropped_seq IS NULL"
    )


def commit_new_records(
    store: DimensionStore,
    feeds: SyncFeeds,
    records: DataFrame,
    *,
    strict: bool = False,
    sink: RowSink = RowSink(),
) -> None:
    """Apply the unprocessed rows of ``records``, a :func:`both_logs` table, in one commit.

    Either log may lag behind the other. If rule events are ahead, each change is still matched to
    the correct rule in the saved history. If a rule event arrives after later changes were applied,
    the affected targets are reprocessed from the retained change log.
    """
    version, rolled_back = store.checkout(), []
    if get_halting_record(version):
        # A halt leaves unapplied records that the stream will not redeliver.
        records = read_retained_logs(feeds)

    invalid_record = (
        _find_first_invalid_record(store, feeds, version, records) if strict else None
    )
    if invalid_record:
        # One feed may lag behind the other, so validate against all retained records.
        delivered = records
        records = read_retained_logs(feeds)
        if Batch.unseen(records, version).last != Batch.unseen(delivered, version).last:
            invalid_record = _find_first_invalid_record(store, feeds, version, records)
    if invalid_record:
        *rolled_back, version = _get_version_lineage(
            store, feeds, version, invalid_record.seq, (CHANGE_LOG, RULE_LOG)
        )
        load_startup_rules(version, feeds.startup_rules)
        records = records.filter(invalid_record.preceding)

    batch = Batch.unseen(records, version)
    apply_batch(
        version,
        feeds,
        batch,
        sink,
        _detect_late_rule_events(store, feeds, version, batch),
    )
    version.keep_backfills(rolled_back)
    version.state.pop("halt", None)
    if invalid_record:
        version.state["halt"] = asdict(invalid_record)
    version.commit()
    if invalid_record:
        raise SyncHalted(invalid_record)


def apply_batch(
    version: StoreVersion,
    feeds: SyncFeeds,
    batch: Batch,
    sink: RowSink = RowSink(),
    late_impact: Lateness | None = None,
) -> None:
    """Apply a batch's rule events and changes to a version, without committing it."""
    if RULE_LOG in batch.last:
        apply_rule_records(version, parse_batch_rule_records(feeds, batch))
    if late_impact:
        _LOG.warning(
            "rule event %d came late; redoing %s",
            late_impact.seq,
            sorted(late_impact.targets),
        )
        sink.repair(version, late_impact)
        version.state["last_repair"] = {
            "seq": late_impact.seq,
            "targets": sorted(late_impact.targets),
        }
    if CHANGE_LOG in batch.last:
        sink.apply(version, batch.of(CHANGE_LOG))
        version.state["first_change"] = batch.first[CHANGE_LOG]
    if batch.last:
        version.state["positions"] = positions(version) | batch.last


def catch_up(store: DimensionStore, feeds: SyncFeeds, *, strict: bool = False) -> None:
    """Sync a store to the end of both logs in one batch job.

    With ``strict``, raise :class:`SyncHalted` at the first record that cannot be applied.
    """
    initialize_store(store, feeds.startup_rules)
    commit_new_records(store, feeds, read_retained_logs(feeds), strict=strict)


def initialize_store(store: DimensionStore, startup_rules: DataFrame) -> None:
    """Run :func:`load_startup_rules` and commit the result."""
    version = store.checkout()
    load_startup_rules(version, startup_rules)
    version.commit()


def get_halting_record(version: StoreVersion) -> InvalidRecord | None:
    """Return the invalid record that halted a strict sync at this version, if any."""
    halt = version.state.get("halt")
    return InvalidRecord(**halt) if halt else None


def get_quarantined_records(version: StoreVersion) -> DataFrame:
    """Return each rejected change, dump row, rule record and startup rule once, with its reason."""
    rejected_rules = _get_rejected_rule_records(version.read(RULE_RECORDS)).distinct()
    return version.rejects().unionByName(rejected_rules, allowMissingColumns=True)


def parse_batch_rule_records(feeds: SyncFeeds, batch: Batch) -> DataFrame:
    """Parse the rule log records in a batch."""
    return rules.parse_rule_records(
        batch.of(RULE_LOG), feeds.rule_database, feeds.rule_table
    )


def _detect_late_rule_events(
    store: DimensionStore, feeds: SyncFeeds, version: StoreVersion, batch: Batch
) -> Lateness | None:
    """Return the impact of a batch's late rule events, if any. No-op events affect no target."""
    applied_seq = positions(version).get(CHANGE_LOG)
    if applied_seq is None or batch.first.get(RULE_LOG, applied_seq + 1) > applied_seq:
        return None
    late_events = (
        rules.filter_usable_events(parse_batch_rule_records(feeds, batch))
        .filter(f"seq <= {applied_seq}")
        .collect()
    )
    if not late_events:
        return None
    current_rules = (
        rules.get_current_rules(read_rule_history(version))
        .select(*RULE_FIELDS)
        .collect()
    )
    rules_by_source = {rule.source_table: rule for rule in current_rules}

    sources, targets = set(), set()
    for _, op, before, after in late_events:
        images = {"r": [after], "c": [after], "d": [before]}.get(op, [before, after])
        sources |= {image.source_table for image in images}
        is_unchanged = op in ("r", "c") and after == rules_by_source.get(
            after.source_table
        )
        if not (is_unchanged and after.sink_table in version.families):
            replaced_rules = [
                rules_by_source.get(image.source_table, image) for image in images
            ]
            targets |= {rule.sink_table for rule in images + replaced_rules}

    seq = min(event.seq for event in late_events)
    lineage = _get_version_lineage(store, feeds, version, seq, (CHANGE_LOG,), targets)
    replay_filter = f"NOT ({up_to_position(positions(lineage[-1]).get(CHANGE_LOG))}) AND seq <= {applied_seq}"
    return Lateness(
        seq, sources, targets, lineage, feeds.changes.read().filter(replay_filter)
    )


def _get_version_lineage(
    store: DimensionStore,
    feeds: SyncFeeds,
    version: StoreVersion,
    seq: int,
    logs: tuple[str, ...],
    targets: Set[str] = frozenset(),
) -> list[StoreVersion]:
    """Return a version and its ancestors, back to one with no ``logs`` records at or after ``seq``.

    Versions that predate a repair of ``targets`` still contain the incorrect data, so the lineage
    extends past those too.
    """
    lineage, required_seq = [version.fork()], None
    while any(positions(lineage[-1]).get(log, seq - 1) >= seq for log in logs):
        child, parent = lineage[-1], store.checkout(lineage[-1].parent)
        state_diff = {
            key: value
            for key, value in child.state.items()
            if value != parent.state.get(key)
        }
        required_seq = state_diff.get("first_change", required_seq)
        if (repair := state_diff.get("last_repair")) and not targets.isdisjoint(
            repair["targets"]
        ):
            seq = min(seq, repair["seq"])
        lineage.append(parent)
    if (
        required_seq is not None
        and feeds.changes.read().filter(f"seq = {required_seq}").isEmpty()
    ):
        raise LookupError(
            f"the change log no longer reaches back to seq {required_seq}"
        )
    return lineage


def _get_rejected_rule_records(records: DataFrame) -> DataFrame:
    return records.filter("status IN ('bad_json', 'unusable')").selectExpr(
        f"IF(seq IS NULL, 'startup_rules', '{RULE_LOG}') AS feed",
        "seq",
        "IF(status = 'unusable', 'unusable_rule', status) AS reject_reason",
        "coalesce(after.source_table, before.source_table) AS source_table",
        "coalesce(after.sink_table, before.sink_table) AS sink_table",
        "payload",
    )


def _find_first_invalid_record(
    store: DimensionStore, feeds: SyncFeeds, version: StoreVersion, records: DataFrame
) -> InvalidRecord | None:
    """Dry-run the new ``records`` on an uncommitted fork and return the first invalid one, if any."""
    dry_run_version = version.fork()
    batch = Batch.unseen(records, version)
    changes = batch.of(CHANGE_LOG)
    if late_impact := _detect_late_rule_events(store, feeds, version, batch):
        changes = changes.union(
            late_impact.changes.filter(f"seq >= {late_impact.seq}").select(
                changes.columns
            )
        )
    new_rules = dry_run_version.append(
        RULE_RECORDS, parse_batch_rule_records(feeds, batch)
    )
    rejected = classify_changes(dry_run_version, parse_changes(changes)).filter(
        routing.IS_REJECTED
    )
    invalid_records = rejected.selectExpr(
        f"'{CHANGE_LOG}' AS feed", "seq", "outcome"
    ).union(
        _get_rejected_rule_records(new_rules).selectExpr("feed", "seq", "reject_reason")
    )
    first_invalid = invalid_records.orderBy(
        "seq", expr(f"feed = '{CHANGE_LOG}'")
    ).first()
    return InvalidRecord(*first_invalid) if first_invalid else None
