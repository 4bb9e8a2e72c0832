"""Streaming dimension sync for a change log and a rule log that share one seq ordering."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dimweave.jobs import sync
from dimweave.operators.routing import format_routed_changes
from dimweave.operators.rules import build_rule_versions
from dimweave.plans.latest import deduplicate
from dimweave.sinks.console import print_labelled
from dimweave.sinks.store import DimensionStore, StoreVersion
from dimweave.sinks.tables import Table
from dimweave.sources.feeds import Feed, SyncFeeds
from dimweave.streaming.runner import Runner

ROUTED_CHANGES = Table(
    "routed_changes",
    "seq bigint, label string, change_type string, source_table string, sink_table string, "
    "rule_seq bigint, fields array<struct<name:string,value:string>>",
)


def start_sync(
    feeds: SyncFeeds, store: DimensionStore, runner: Runner, *, strict: bool = False
) -> StreamingQuery:
    """Keep the target tables in ``store`` up to date, applying rule changes as the job runs.

    Regardless of batch boundaries, the result is the same as applying each record exactly once in
    seq order, with rule events first on ties. Records that cannot be applied are quarantined;
    with ``strict``, the first such record fails the job instead (see :func:`await_sync`).
    """
    return _start_file_stream("dimension_sync", feeds, store, runner, strict=strict)


def await_sync(query: StreamingQuery, store: DimensionStore) -> None:
    """Wait for a sync to terminate, raising ``SyncHalted`` if strict mode hit an invalid record."""
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        halting_record = sync.get_halting_record(store.checkout())
        if halting_record and sync.SyncHalted.__name__ in str(exc):
            raise sync.SyncHalted(halting_record) from None
        raise


def start_route_only(
    feeds: SyncFeeds,
    store: DimensionStore,
    runner: Runner,
    label: str,
    *,
    echo: bool = False,
) -> StreamingQuery:
    """Route changes to ``ROUTED_CHANGES`` instead of their targets; ``echo`` also prints them.

    This is not a dry run: target tables in ``store`` are still created and dropped per the rules.
    """
    return _start_file_stream(
        "route_only", feeds, store, runner, sink=_RoutedSink(label, echo)
    )


@dataclass(frozen=True)
class _RoutedSink(sync.RowSink):
    label: str
    echo: bool

    def apply(self, version: StoreVersion, records: DataFrame) -> None:
        self._emit(
            version, records, build_rule_versions(sync.read_rule_history(version))
        )

    def repair(self, version: StoreVersion, impact: sync.Lateness) -> None:
        is_affected = col("source_table").isin(impact.sources)
        in_replay_range = col("seq") >= impact.seq
        version.retract(
            ROUTED_CHANGES, impact.lineage[-1], is_affected & in_replay_range
        )
        rules = build_rule_versions(sync.read_rule_history(version)).filter(is_affected)
        self._emit(version, impact.changes.filter(in_replay_range), rules)

    def _emit(
        self, version: StoreVersion, records: DataFrame, rules: DataFrame
    ) -> None:
        routed_df = deduplicate(format_routed_changes(records, rules, self.label))
        written_df = version.append(ROUTED_CHANGES, routed_df)
        if self.echo:
            print_labelled(written_df)


def _start_file_stream(
    job_name: str, feeds: SyncFeeds, store: DimensionStore, runner: Runner, **options
) -> StreamingQuery:
    """Use the stream only to discover new files, then load them with batch reads.

    A micro-batch cannot be pruned, so every query on its positions would also read all payloads.
    """
    logs = {sync.CHANGE_LOG: feeds.changes, sync.RULE_LOG: feeds.rule_changes}

    def process_batch(batch: DataFrame) -> None:
        files = batch.groupBy("feed", "url").agg(F.max("seq").alias("last")).collect()
        log_batches = (
            _read_batch_records(log, [f for f in files if f.feed == name])
            for name, log in logs.items()
        )
        sync.commit_new_records(store, feeds, sync.both_logs(*log_batches), **options)

    sync.initialize_store(store, feeds.startup_rules)
    changes, rule_changes = (
        log.stream(in_any_order=True).selectExpr(
            f"'{name}' feed", "_metadata.file_path url", "seq"
        )
        for name, log in logs.items()
    )
    return runner.start(job_name, changes.union(rule_changes), process_batch)


def _read_batch_records(log: Feed, files: list[Row]) -> DataFrame:
    """Read the batch's files or, if the feed is rate-limited, all records up to the batch's max seq.

    A rate-limited batch may miss earlier records that are stored in later files. Those would be
    dropped as redeliveries once the position had advanced past them.
    """
    if log.files_per_batch and files:
        return log.read().filter(sync.up_to_position(max(file.last for file in files)))
    return log.read_files([file.url for file in files])
