"""Source readers map inputs as documented. Server addresses are fake and never contacted."""

from datetime import UTC, datetime
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException

from dimweave import schemas
from dimweave.plans.constants import create_literal_df
from dimweave.sources import kafka
from dimweave.sources.feeds import Feed
from dimweave.sources.rule_table import bind_rule_columns, read_jdbc_rules
from tests import made_up
from tests.support import assert_same_rows

SENT_AT = datetime(2025, 3, 3, tzinfo=UTC)


def create_kafka_df(spark, partition: int):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    return create_literal_df(
        spark, [(b"k", b"{}", "changes", partition, 7, SENT_AT)], schema
    )


def test_rule_columns_bind_by_position(spark):
    source_df = spark.sql(
        "SELECT 'a' AS sink_table, 'b' AS `x.y`, 'c' AS z, 4 AS z, 'e' AS k, 'f' AS more"
    )
    mock_spark = MagicMock()
    mock_spark.read.jdbc.return_value = source_df
    rules_df = read_jdbc_rules(
        mock_spark, "jdbc:mysql://db.example/config", "rules", fetchsize="10"
    )

    mock_spark.read.jdbc.assert_called_once_with(
        "jdbc:mysql://db.example/config", "rules", properties={"fetchsize": "10"}
    )
    assert rules_df.first().asDict() == dict(zip(schemas.RULE_FIELDS, "abc4e"))
    with pytest.raises(ValueError, match="5 columns"):
        bind_rule_columns(source_df.select("k"))


def test_kafka_stream_matches_broker_record_schema(spark):
    mock_spark = MagicMock()
    reader = mock_spark.readStream.format.return_value
    reader.options.return_value.load.return_value = create_kafka_df(spark, 3)
    records_df = kafka.KafkaTopic(
        mock_spark, "broker.example:9092", "changes", group_id="sync"
    ).stream()

    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "changes",
        "startingOffsets": "earliest",
        "kafka.group.id": "sync",
    }
    assert (
        records_df.dtypes
        == create_literal_df(spark, [], schemas.BROKER_RECORD_SCHEMA).dtypes
    )
    assert_same_rows(records_df, [("changes", 3, 7, SENT_AT, b"k", b"{}")])


@pytest.mark.parametrize(
    ("start", "option", "value"),
    [
        ("latest", "startingOffsets", "latest"),
        ("0=120,1=95", "startingOffsets", '{"changes": {"0": 120, "1": 95}}'),
        ("1970-01-01T00:01", "startingTimestamp", "60000"),
    ],
)
def test_start_position_sets_reader_option(start, option, value):
    topic = kafka.KafkaTopic(
        None, "broker.example:9092", "changes", kafka.parse_start(start)
    )
    assert topic.reader_options()[option] == value


def test_rule_topic_requires_single_partition(spark):
    partition_0_df, partition_1_df = (
        kafka.to_broker_records(create_kafka_df(spark, partition))
        for partition in (0, 1)
    )
    assert_same_rows(kafka.to_rule_log(partition_0_df), [(7, SENT_AT, "{}")])
    with pytest.raises(PySparkException, match="one partition"):
        kafka.to_rule_log(partition_1_df).collect()


def test_feed_path_is_not_expanded_as_glob(spark, tmp_path):
    for name in ("log[1],{a}.parquet", "log1.parquet"):
        made_up.write_table(
            tmp_path / name, "change_log", [made_up.make_log_record(1, name)]
        )
    feed = Feed(spark, str(tmp_path / "log[1],{a}.parquet"), schemas.CHANGE_LOG_SCHEMA)
    assert [row.payload for row in feed.read().collect()] == ["log[1],{a}.parquet"]
    [[url]] = feed.read().select("_metadata.file_path").collect()
    assert_same_rows(feed.read_files([url]), feed.read())
