"""Read Kafka topics into the jobs' input schemas. Requires the ``spark-sql-kafka`` package."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dimweave.functions import utc
from dimweave.functions.text import decode_utf8

EARLIEST, LATEST = "earliest", "latest"
# EARLIEST, LATEST, a timestamp, or a starting offset for each partition.
StartPosition = str | datetime | Mapping[int, int]


def parse_start(text: str) -> StartPosition:
    """Parse 'earliest', 'latest', an ISO timestamp, or partition offsets such as '0=120,1=95'."""
    if text in (EARLIEST, LATEST):
        return text
    if "=" in text:
        return dict(map(int, pair.split("=")) for pair in text.split(","))
    return datetime.fromisoformat(text)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from ``start`` unless the job's checkpoint already contains offsets."""

    spark: SparkSession
    servers: str
    topic: str
    start: StartPosition = EARLIEST
    group_id: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        group_options = {"kafka.group.id": self.group_id} if self.group_id else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            **self._start_options(),
            **group_options,
            **self.options,
        }

    def stream(self) -> DataFrame:
        """Read the topic as a stream of broker records."""
        reader = self.spark.readStream.format("kafka").options(**self.reader_options())
        return to_broker_records(reader.load())

    def _start_options(self) -> dict[str, str]:
        if isinstance(self.start, datetime):
            return {
                "startingTimestamp": str(
                    utc.time_since_epoch(self.start) // timedelta(milliseconds=1)
                ),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        if isinstance(self.start, str):
            return {"startingOffsets": self.start}
        return {"startingOffsets": json.dumps({self.topic: dict(self.start)})}


def to_broker_records(kafka_df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match ``schemas.BROKER_RECORD_SCHEMA``."""
    return kafka_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS sent_at",
        "key AS msg_key",
        "value AS payload",
    )


def to_rule_log(records_df: DataFrame) -> DataFrame:
    """Broker records of a rule topic as a rule log. Offsets order it, so it has one partition."""
    return records_df.withColumn("payload", decode_utf8("payload")).selectExpr(
        "IF(partition_id = 0, msg_offset, raise_error('a rule topic must have one partition'))"
        " AS seq",
        "sent_at AS arrived_at",
        "payload",
    )
