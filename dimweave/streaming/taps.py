"""Pass-through streaming jobs that label, archive or deduplicate a feed."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, expr, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from dimweave import schemas
from dimweave.functions import utc
from dimweave.operators import rules
from dimweave.operators.topics import TOPIC_RECORD, decode_payloads, of_topic
from dimweave.plans.latest import deduplicate
from dimweave.plans.scratch import materialize
from dimweave.session import ROCKSDB_PROVIDER, STATE_PROVIDER_KEY, settings
from dimweave.sinks.console import print_labelled
from dimweave.sinks.tables import Table, TableSet, Version
from dimweave.streaming.runner import (
    Runner,
    consume_new_log_records,
    consume_new_topic_records,
)

TAPPED = Table(
    "tapped",
    "partition_id bigint, msg_offset bigint, label string, payload string, repaired boolean",
)
RULE_FEED = Table(
    "rule_feed",
    "label string, seq bigint, op string, before_rule array<string>, after_rule array<string>",
)
ARCHIVE = Table(
    "archive",
    "partition_id bigint, msg_offset bigint, sent_on date, msg_key string, payload string",
    partition_by=("sent_on",),
)
CLEAN_LOG = Table("clean_log", f"{schemas.CHANGE_LOG_SCHEMA}, fingerprint binary")


def start_topic_tap(
    records: DataFrame,
    topic: str,
    label: str,
    tables: TableSet,
    runner: Runner,
    *,
    echo: bool = False,
) -> StreamingQuery:
    """Write a topic's non-empty payloads to ``TAPPED`` as text; ``echo`` also prints them."""

    def write_batch(version: Version, batch: DataFrame) -> None:
        if (new_records := consume_new_topic_records(version, batch)) is not None:
            decoded_df = deduplicate(decode_payloads(new_records), TOPIC_RECORD)
            _emit(version, TAPPED, decoded_df, label, echo)

    return runner.start_writing(
        "topic_tap", of_topic(records, topic), tables, write_batch
    )


def start_rule_feed(
    startup_rules: DataFrame,
    rule_log: DataFrame,
    database: str,
    table: str,
    label: str,
    tables: TableSet,
    runner: Runner,
    *,
    echo: bool = False,
) -> StreamingQuery:
    """Write a one-time snapshot of a rule table to ``RULE_FEED``, followed by its change events."""

    def emit_rules(version: Version, records: DataFrame) -> None:
        for image in ("before", "after"):
            rule_values = array(*(f"{image}.{name}" for name in schemas.RULE_FIELDS))
            records = records.withColumn(
                f"{image}_rule", when(isnotnull(image), rule_values)
            )
        _emit(version, RULE_FEED, records, label, echo)

    def write_batch(version: Version, batch: DataFrame) -> None:
        records = rules.parse_rule_records(batch, database, table)
        emit_rules(
            version, deduplicate(records.filter("status IN ('usable', 'unusable')"))
        )

    initial_version = tables.checkout()
    if RULE_FEED.name not in initial_version.folders:
        emit_rules(initial_version, rules.to_snapshot_records(startup_rules))
        initial_version.commit()
    return runner.follow_log("rule_feed", rule_log, tables, write_batch)


def start_archive(
    records: DataFrame,
    topic: str,
    tables: TableSet,
    runner: Runner,
    start: datetime | None = None,
) -> StreamingQuery:
    """Write a topic to ``ARCHIVE`` as text, partitioned by day.

    Reads from ``start`` if given, otherwise from the earliest offsets. Payloads are not parsed, so
    malformed ones are kept. Restarting the job does not create duplicates.
    """

    def write_batch(version: Version, batch: DataFrame) -> None:
        if (
            new_records := consume_new_topic_records(version, batch, start)
        ) is not None:
            decoded_df = deduplicate(decode_payloads(new_records), TOPIC_RECORD)
            version.append(
                ARCHIVE, decoded_df.withColumn("sent_on", utc.to_utc_date("sent_at"))
            )

    return runner.start_writing(
        "topic_archive", of_topic(records, topic), tables, write_batch
    )


def start_retry_deduplication(
    change_log: DataFrame, tables: TableSet, runner: Runner
) -> StreamingQuery:
    """Deduplicate by message key and payload, appending each first occurrence to ``CLEAN_LOG``.

    A producer retry gets a new seq, so it would reapply an old change. Spark's state store keeps
    the first seq per SHA-256 fingerprint with no watermark, so duplicates are detected however far
    apart they are, and each batch looks up only its own fingerprints. The state is kept off-heap
    in RocksDB unless the session configures another provider. It is part of the checkpoint: if
    that is lost, the job can only deduplicate against records the log still retains.
    """
    dedup_key_sql = (
        "concat(coalesce(concat(length(msg_key), ':', msg_key), '-'), payload)"
    )
    fingerprint = expr(f"unhex(sha2({dedup_key_sql}, 256))").alias("fingerprint")
    records = change_log.filter("payload != ''")
    first_seqs = records.groupBy(fingerprint).agg(expr("min(seq) AS seq")).select("seq")

    def write_batch(version: Version, batch: DataFrame) -> None:
        # Each batch must be evaluated exactly once to update the state store.
        observation = Observation()
        materialized_df = materialize(
            batch.observe(observation, expr("max(seq) AS last")), "batch"
        )
        if (
            new_records := consume_new_log_records(
                version, materialized_df, observation.get["last"]
            )
        ) is not None:
            batch_first_seqs = new_records.filter("payload IS NULL").select("seq")
            deduped_df = deduplicate(new_records.filter("payload IS NOT NULL")).join(
                batch_first_seqs, "seq", "left_semi"
            )
            version.append(CLEAN_LOG, deduped_df.withColumn("fingerprint", fingerprint))

    spark = change_log.sparkSession
    with settings(
        spark,
        {STATE_PROVIDER_KEY: spark.conf.get(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)},
    ):
        combined_stream = records.unionByName(first_seqs, allowMissingColumns=True)
        return runner.start_writing(
            "drop_retries", combined_stream, tables, write_batch
        )


def _emit(
    version: Version, table: Table, df: DataFrame, label: str, echo: bool
) -> None:
    written_df = version.append(table, df.withColumn("label", lit(label)))
    if echo:
        print_labelled(written_df)
