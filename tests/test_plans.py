"""Large and skewed inputs get the expected physical plans without changing query results."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from dimweave.operators.enrichment import Lookup, apply_lookups
from dimweave.operators.timeline import diff_cells_by_period
from dimweave.plans import ordered, sizing
from dimweave.plans.chains import follow_chains
from dimweave.plans.constants import create_literal_df
from dimweave.plans.latest import get_latest_records
from dimweave.plans.scratch import materialize, scratch_folder, scratch_scope
from dimweave.session import settings
from tests.support import LARGE_DATA_CONF, assert_same_rows, get_executed_plan

WINDOW_AGGREGATES = {
    "last": ordered.last_before("rare"),
    "most": ordered.max_before("value"),
    "total": ordered.sum_before("value"),
    "following": ordered.next_after("struct(seq, value)"),
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third with a hot key, a third null-keyed, half in a dense seq range."""
    return materialize(
        spark.range(30_000).selectExpr(
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 700) END AS key",
            "IF(id < 15000, (id - 15000) * 1000000, id) AS seq",
            "nullif(abs(hash(id)) % 1000, 0) AS value",
            "IF(id % 2999 = 0, id, NULL) AS rare",
        )
    )


def test_sliced_windows_match_unsliced_results_with_bounded_partitions(
    spark, skewed, monkeypatch
):
    expected_df = ordered.apply_window_functions(
        skewed, ["key"], ["seq"], **WINDOW_AGGREGATES
    )
    max_partition_sizes = []
    original_windowed = ordered._windowed

    def record_max_partition_size(df, keys, *args):
        max_partition_sizes.append(
            df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return original_windowed(df, keys, *args)

    monkeypatch.setattr(ordered, "_windowed", record_max_partition_size)
    with settings(spark, LARGE_DATA_CONF | {"spark.dimweave.sliceRows": "200"}):
        assert_same_rows(
            ordered.apply_window_functions(
                skewed, ["key"], ["seq"], **WINDOW_AGGREGATES
            ),
            expected_df,
        )
    assert max(max_partition_sizes) <= 500


def test_latest_records_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(get_latest_records(skewed, ["key"], ["seq"]))
    assert re.search(r"Final.*Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


@pytest.mark.parametrize("keep_trail", [False, True])
def test_follow_chains_handles_long_chains_and_cycles(spark, keep_trail):
    chain = [
        (node, node - 1 if node else None, "root" if node == 0 else "")
        for node in range(70)
    ]
    cycles = [
        (100, 100, ""),
        (101, 102, ""),
        (102, 103, ""),
        (103, 101, ""),
        (104, 101, ""),
    ]
    edges_df = create_literal_df(
        spark, chain + cycles, "node int, next int, label string"
    )
    results_by_node = {
        row.node: row
        for row in follow_chains(edges_df, keep_trail=keep_trail).collect()
    }

    assert [results_by_node[node][1:3] for node in range(70)] == [
        ("root", node) for node in range(70)
    ]
    assert {results_by_node[node].steps for node, *_ in cycles} == {None}
    assert not keep_trail or results_by_node[69].trail == list(range(70))


def test_lookups_too_large_to_broadcast_use_skew_join_for_hot_key(spark, skewed):
    cells_df = materialize(
        spark.range(700).selectExpr(
            "'dim' AS sink_table",
            "IF(id = 0, 'hot', string(id)) AS row_key",
            "'info' AS family",
            "'name' AS qualifier",
            "'x' AS cell_value",
        )
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        enriched_df = apply_lookups(
            skewed, cells_df, [Lookup("name", "key", "dim", "info", "name")]
        )
        assert len(enriched_df.collect()) == 30_000
        assert "skew=true" in get_executed_plan(enriched_df)


def test_dimension_is_joined_once_and_broadcast_only_if_small_uncompressed(
    spark, skewed
):
    def get_lookup_plan(value_bytes: int) -> str:
        cells_df = spark.range(200).selectExpr(
            "'dim' AS sink_table",
            "string(id div 2) AS row_key",
            "'info' AS family",
            "IF(id % 2 = 0, 'name', 'note') AS qualifier",
            f"repeat('x', {value_bytes}) AS cell_value",
        )
        lookups = [
            Lookup(name, "key", "dim", "info", name) for name in ("name", "note")
        ]
        assert sizing.is_small(compressed_df := materialize(cells_df))
        return get_executed_plan(apply_lookups(skewed, compressed_df, lookups))

    assert get_lookup_plan(10).count("BroadcastHashJoin") == 1
    assert "Broadcast" not in get_lookup_plan(100_000)


def test_broadcasts_only_inputs_known_to_be_small(spark, skewed):
    unknown_size_df = spark.createDataFrame([("hot",)], "key string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_executed_plan(
            skewed.join(sizing.broadcast_if_small(skewed), "seq")
        )
        assert "Broadcast" not in get_executed_plan(
            skewed.join(sizing.broadcast_if_small(unknown_size_df), "key")
        )
    with settings(spark, LARGE_DATA_CONF):
        assert "Broadcast" not in get_executed_plan(
            skewed.join(sizing.broadcast_if_small(skewed), "seq")
        )
        assert sizing.single_partition_if_small(skewed) is skewed


def test_repartition_for_explode_coalesces_only_small_input(spark, skewed):
    def count_partitions() -> int:
        return sizing.repartition_for_explode(skewed, "seq").rdd.getNumPartitions()

    assert count_partitions() == 1
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "5"}):
        assert count_partitions() == 5
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "9"}
        ):
            assert count_partitions() == 9


def test_inline_or_materialize_keeps_all_rows_above_inline_limit(skewed):
    assert sizing.inline_or_materialize(skewed).count() == 30_000


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_scratch_folder() -> Path:
        return Path(scratch_folder(spark, "test").removeprefix("file:"))

    outer_folder = create_scratch_folder()
    with scratch_scope():
        scoped_folder = create_scratch_folder()
        assert scoped_folder.is_dir()
    assert outer_folder.is_dir() and not scoped_folder.exists()


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "test")


def test_diff_cells_by_period_uses_one_shuffle_and_one_sort(spark):
    # Writes to a single row as (period, qualifier, value). A null qualifier marks a delete.
    history = [
        *((0, "a", "1"), (0, "b", "1"), (1, "a", "1"), (2, None, None), (2, "a", "2")),
        *((3, "a", "3"), (3, None, None), (5, "b", "4")),
    ]
    writes_df = create_literal_df(
        spark,
        [
            ("t", "k", write[1] and "f", stamp, 7, *write)
            for stamp, write in enumerate(history)
        ],
        "sink_table string, row_key string, family string, stamp int, dropped_period int, "
        "period int, qualifier string, cell_value string",
    )
    changes_df = diff_cells_by_period(materialize(writes_df))
    assert re.findall(r"Sort \[|Exchange", get_executed_plan(changes_df)) == [
        "Sort [",
        "Exchange",
    ]
    assert_same_rows(
        changes_df.select("period", "qualifier", "old_value", "new_value"),
        [
            *((0, "a", None, "1"), (0, "b", None, "1")),
            *((2, "a", "1", "2"), (2, "b", "1", None), (3, "a", "2", None)),
            *((5, "b", None, "4"), (7, "b", "4", None)),
        ],
    )
