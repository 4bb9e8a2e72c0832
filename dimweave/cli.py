"""Run a job from the command line: ``python -m dimweave <job> --data FOLDER ...``."""

import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dimweave import queries
from dimweave.functions.text import folder_name
from dimweave.jobs import backfill, daily, maintenance, rebuild, sync
from dimweave.operators.rules import get_current_rules
from dimweave.operators.topics import of_topic
from dimweave.queries import settings
from dimweave.schemas import RULE_DATABASE, RULE_TABLE
from dimweave.sinks.published import Publisher
from dimweave.sinks.store import DimensionStore
from dimweave.sinks.tables import TableSet
from dimweave.sources.feeds import DataFolder, Feed, FileOrderValidator, SyncFeeds
from dimweave.sources.kafka import EARLIEST, KafkaTopic, to_rule_log, parse_start
from dimweave.sources.rule_table import read_jdbc_rules
from dimweave.streaming import broker, offsets, taps
from dimweave.streaming.runner import Runner
from dimweave.streaming.sync import await_sync, start_route_only, start_sync

_OPTIONS = {
    "data": {
        "required": True,
        "help": "folder with change_log.parquet and the other inputs",
    },
    "store": {"required": True, "help": "folder of the dimension store"},
    "out": {"required": True, "help": "folder for the job's output"},
    "checkpoint": {
        "required": True,
        "help": "folder below which streams save their progress",
    },
    "interval": {
        "default": Runner.interval,
        "help": "time between batches (%(default)s)",
    },
    "drain": {"action": "store_true", "help": "stop once the feeds hold nothing new"},
    "files-per-batch": {
        "type": int,
        "help": "most files that a batch takes from each feed",
    },
    "strict": {
        "action": "store_true",
        "help": "halt at the first record that cannot be applied",
    },
    "topic": {
        "default": settings.CHANGE_TOPIC,
        "help": "topic of the row changes (%(default)s)",
    },
    "kafka": {"help": "bootstrap servers, to read instead of broker_records.parquet"},
    "rule-topic": {
        "help": "with --kafka, the topic to read instead of rule_log.parquet"
    },
    "rule-jdbc": {
        "help": "JDBC URL of the rule table, to read instead of startup_rules.parquet"
    },
    "rule-database": {
        "default": RULE_DATABASE,
        "help": "database of the rule table (%(default)s)",
    },
    "rule-table": {
        "default": RULE_TABLE,
        "help": "name of the rule table (%(default)s)",
    },
    "label": {"help": "text in front of each printed record"},
    "start": {
        "type": parse_start,
        "default": EARLIEST,
        "help": "where a new job starts: earliest, latest, a time, or offsets like 0=120,1=95",
    },
    "group": {
        "help": "consumer group; its progress is saved apart from that of other groups"
    },
    "keep-versions": {
        "type": int,
        "help": "versions of the store whose files are still needed",
    },
    "refresh-seconds": {
        "type": float,
        "help": "keep running, and refresh the tables this often",
    },
    "moment": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "time to restore (UTC)",
    },
    "through": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last date to run",
    },
    "name": {"required": True, "choices": sorted(queries.by_name()), "metavar": "NAME"},
}
_RULE_OPTIONS = ("rule-jdbc", "rule-database", "rule-table")
_STREAM_OPTIONS = ("checkpoint", "interval", "drain", "files-per-batch")
_TOPIC_OPTIONS = ("topic", "kafka", "group", "start")


class _RunContext:
    """Build a job's sources and sinks from its command-line options."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark, self.options = spark, options
        self._guards: list[FileOrderValidator] = []

    @property
    def data(self) -> DataFolder:
        files_per_batch = getattr(self.options, "files_per_batch", None)
        return DataFolder(self.spark, self.options.data, files_per_batch)

    def store(self) -> DimensionStore:
        return DimensionStore(self.spark, self.options.store)

    def out(self) -> TableSet:
        return TableSet(self.spark, self.options.out)

    def runner(self, store: DimensionStore | None = None) -> Runner:
        """Create a stream runner. With ``--keep-versions N``, vacuum ``store`` every N batches."""
        keep_versions, group = (
            getattr(self.options, name, None) for name in ("keep_versions", "group")
        )

        def vacuum(batch_id: int) -> None:
            if keep_versions and (batch_id + 1) % keep_versions == 0:
                store.vacuum(keep_versions)

        checkpoint_root = self.options.checkpoint + (
            f"/group={folder_name(group)}" if group else ""
        )
        interval = None if self.options.drain else self.options.interval
        return Runner(checkpoint_root, interval, vacuum, self._guards)

    def follow(self, feed: Feed) -> DataFrame:
        """Read the feed as a stream and register a file order validator for the runner."""
        self._guards.append(FileOrderValidator(feed))
        return feed.stream()

    def rule_source(self) -> tuple[str, str]:
        return self.options.rule_database, self.options.rule_table

    def startup_rules(self) -> DataFrame:
        if self.options.rule_jdbc:
            return read_jdbc_rules(
                self.spark, self.options.rule_jdbc, ".".join(self.rule_source())
            )
        return self.data.startup_rules()

    def feeds(self) -> SyncFeeds:
        logs = (self.data.change_log, self.data.rule_log)
        return SyncFeeds(*logs, self.startup_rules(), *self.rule_source())

    def topic(self, destination: TableSet) -> tuple[DataFrame, str]:
        servers = self.options.kafka
        topic = self.options.topic
        start = self.options.start
        if servers:
            return (
                KafkaTopic(
                    self.spark, servers, topic, start, self.options.group
                ).stream(),
                topic,
            )
        broker_feed = self.data.broker_records
        if start != EARLIEST:
            offsets.seek(destination, of_topic(broker_feed.read(), topic), start)
        return self.follow(broker_feed), topic

    def rule_stream(self) -> DataFrame:
        servers = self.options.kafka
        topic = self.options.rule_topic
        if servers and topic:
            return to_rule_log(KafkaTopic(self.spark, servers, topic).stream())
        return self.follow(self.data.rule_log)


_COMMANDS: dict[str, tuple[Callable[[_RunContext], None], Sequence[str]]] = {}


def _register_command(name: str, *option_names: str, reads_data: bool = True):
    def register(handler: Callable[[_RunContext], None]):
        _COMMANDS[name] = (
            handler,
            ("data", *option_names) if reads_data else option_names,
        )
        return handler

    return register


@_register_command("adopt", "store")
def _import_targets(run: _RunContext) -> None:
    """Fill a new store with the targets in dim_catalog and dim_cells."""
    run.store().adopt(run.data.catalog(), run.data.cells())


@_register_command(
    "sync", "store", *_STREAM_OPTIONS, "strict", "keep-versions", *_RULE_OPTIONS
)
def _sync(run: _RunContext) -> None:
    """Stream the change log and the rule log into the store."""
    store = run.store()
    await_sync(
        start_sync(run.feeds(), store, run.runner(store), strict=run.options.strict),
        store,
    )


@_register_command(
    "sync-topic",
    "store",
    *_STREAM_OPTIONS,
    *_TOPIC_OPTIONS,
    "rule-topic",
    "keep-versions",
    *_RULE_OPTIONS,
)
def _sync_topic(run: _RunContext) -> None:
    """Stream a partitioned topic into the store, under rules that change."""
    store = run.store()
    rules = (run.rule_stream(), run.startup_rules())
    broker.start_unordered_sync(
        *run.topic(store), *rules, store, run.runner(store), *run.rule_source()
    ).awaitTermination()


@_register_command(
    "route-topic",
    "store",
    *_STREAM_OPTIONS,
    *_TOPIC_OPTIONS,
    "rule-topic",
    "label",
    *_RULE_OPTIONS,
)
def _route_topic(run: _RunContext) -> None:
    """Print the routed changes of a topic. Targets are created and dropped, but stay empty."""
    store = run.store()
    rules = (run.rule_stream(), run.startup_rules())
    label = run.options.label or settings.ROUTED_LABEL
    broker.start_topic_route_only(
        *run.topic(store),
        *rules,
        store,
        run.runner(),
        label,
        *run.rule_source(),
        echo=True,
    ).awaitTermination()


@_register_command("route-only", "store", *_STREAM_OPTIONS, "label", *_RULE_OPTIONS)
def _route_only(run: _RunContext) -> None:
    """Print the routed changes. Targets are created and dropped, but no row is written."""
    label = run.options.label or settings.ROUTED_LABEL
    start_route_only(
        run.feeds(), run.store(), run.runner(), label, echo=True
    ).awaitTermination()


@_register_command("tap", "out", *_STREAM_OPTIONS, *_TOPIC_OPTIONS, "label")
def _print_topic(run: _RunContext) -> None:
    """Print every payload of a topic."""
    out = run.out()
    label = run.options.label or settings.TOPIC_LABEL
    taps.start_topic_tap(
        *run.topic(out), label, out, run.runner(), echo=True
    ).awaitTermination()


@_register_command(
    "tap-rules", "out", *_STREAM_OPTIONS, "kafka", "rule-topic", "label", *_RULE_OPTIONS
)
def _print_rules(run: _RunContext) -> None:
    """Print the rule table and then its changes."""
    label = run.options.label or settings.RULES_LABEL
    rules = (run.startup_rules(), run.rule_stream(), *run.rule_source())
    taps.start_rule_feed(
        *rules, label, run.out(), run.runner(), echo=True
    ).awaitTermination()


@_register_command("archive", "out", *_STREAM_OPTIONS, *_TOPIC_OPTIONS)
def _archive(run: _RunContext) -> None:
    """Land a topic as a text archive, divided by day."""
    out = run.out()
    taps.start_archive(*run.topic(out), out, run.runner()).awaitTermination()


@_register_command("daily", "store", "through", *_RULE_OPTIONS)
def _daily(run: _RunContext) -> None:
    """Merge the days since the last finished one into the store."""
    daily.run_daily_merges(run.feeds(), run.store(), run.options.through)


@_register_command("replay", "store", *_RULE_OPTIONS)
def _replay(run: _RunContext) -> None:
    """Replace the store with one built from the full logs."""
    rebuild.replay(run.feeds(), run.store())


@_register_command("restore", "store", "moment", *_RULE_OPTIONS)
def _restore(run: _RunContext) -> None:
    """Replace the store with the targets as they stood at a past moment."""
    existing = (run.data.catalog(), run.data.cells())
    rebuild.restore(run.feeds(), *existing, run.options.moment, run.store())


@_register_command("load-dump", "store", *_RULE_OPTIONS)
def _load_dump(run: _RunContext) -> None:
    """Load or backfill the store from the source dump."""
    backfill.initial_load(run.store(), run.data.source_dump(), run.startup_rules())


@_register_command("recover", "store")
def _recover(run: _RunContext) -> None:
    """Add from the retained log the cells that the present rules would have stored."""
    backfill.backfill_from_log(run.store(), run.data.change_log.read())


@_register_command("purge", "store")
def _purge(run: _RunContext) -> None:
    """Archive and remove the cells that none of the store's present rules maintains."""
    store = run.store()
    maintenance.purge_orphan_cells(
        store, get_current_rules(sync.read_rule_history(store.checkout()))
    )


@_register_command("settle", "store", reads_data=False)
def _compact(run: _RunContext) -> None:
    """Fold each target's additions into one folder, which is then read without a shuffle."""
    run.store().settle()


@_register_command("publish", "store", "out", "refresh-seconds", reads_data=False)
def _publish(run: _RunContext) -> None:
    """Write each target as a plain Parquet table of its current rows, to a new folder."""
    publisher = Publisher(run.store(), run.options.out)
    publisher.refresh()
    while run.options.refresh_seconds:
        time.sleep(run.options.refresh_seconds)
        publisher.refresh()


@_register_command("list-unused", "store", "keep-versions", reads_data=False)
def _list_unused(run: _RunContext) -> None:
    """Print the folders that the latest versions do not need, for a retention job to remove."""
    for folder in run.store().unused_folders(run.options.keep_versions or 1):
        print(folder)


@_register_command("query", "name", "out")
def _query(run: _RunContext) -> None:
    """Write the result of a ready-made query to a new Parquet folder."""
    queries.by_name()[run.options.name](run.spark, run.options.data).write.parquet(
        run.options.out
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a strict sync halted."""
    parser = ArgumentParser(
        prog="dimweave", description="Keep dimension tables up to date."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    options = parser.parse_args(argv)
    try:
        options.function(
            _RunContext(SparkSession.builder.appName("dimweave").getOrCreate(), options)
        )
    except sync.SyncHalted as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
