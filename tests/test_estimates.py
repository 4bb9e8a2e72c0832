"""Approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from dimweave.queries import audits, dimensions
from dimweave.reports.dimensions import compute_split_points
from dimweave.reports.load import estimate_changed_keys
from tests.brute_force.world import group_by


@pytest.fixture(params=["sample", "odd"])
def world(request):
    return request.getfixturevalue(request.param)


def test_changed_key_estimates_are_within_five_percent(spark, world):
    daily_mutations = group_by(
        world.mutations, lambda m: (m.rule.target, m.change.arrived_at.date())
    )
    rows = audits.approx_changed_keys(spark, world.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(daily_mutations)
    for target, day, mutation_count, day_keys, week_keys in rows:
        week_mutations = [
            m
            for days_ago in range(7)
            for m in daily_mutations.get((target, day - timedelta(days_ago)), [])
        ]
        assert mutation_count == len(daily_mutations[target, day])
        assert day_keys == pytest.approx(
            len({m.key for m in daily_mutations[target, day]}), rel=0.05, abs=2
        )
        assert week_keys == pytest.approx(
            len({m.key for m in week_mutations}), rel=0.05, abs=2
        )


def test_changed_key_estimates_beyond_sketch_exact_range(spark):
    mutations_df = spark.range(800_000).selectExpr(
        "id AS seq",
        "'t' AS sink_table",
        "timestamp_seconds(id div 100000 * 86400) AS arrived_at",
        "string(id % 100000 + id div 100000 * 50000) AS row_key",
    )
    rows = sorted(estimate_changed_keys(mutations_df).collect())
    assert [row.day_keys for row in rows] == pytest.approx([100_000] * 8, rel=0.05)
    expected_week_keys = [100_000 + 50_000 * min(day, 6) for day in range(8)]
    assert [row.week_keys for row in rows] == pytest.approx(
        expected_week_keys, rel=0.05
    )


def test_lag_quantiles_are_within_rank_tolerance(spark, world):
    timestamped_changes = (
        change
        for change in world.row_changes
        if change.table is not None and change.time
    )
    daily_changes = group_by(
        timestamped_changes, lambda change: (change.table, change.arrived_at.date())
    )
    rows = audits.lag_quantiles(spark, world.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(daily_changes)
    for table, day, count, *quantiles, max_lag in rows:
        lags = sorted(
            (c.arrived_at - c.time) // timedelta(milliseconds=1)
            for c in daily_changes[table, day]
        )
        assert (count, max_lag) == (len(lags), lags[-1])
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            tolerance = 0.005 * count + 1
            assert lag in lags
            lowest_rank = bisect_left(lags, lag) + 1
            highest_rank = bisect_right(lags, lag)
            assert (
                lowest_rank - tolerance
                <= probability * count
                <= highest_rank + tolerance
            )


def assert_even_ranges(rows, keys_by_target):
    splittable_targets = {
        target: sorted(keys)
        for target, keys in keys_by_target.items()
        if len(keys) >= 16
    }
    splits_by_target = group_by(sorted(rows), lambda row: row.sink_table)
    assert splits_by_target.keys() == splittable_targets.keys()
    for target, keys in splittable_targets.items():
        assert [row.split_no for row in splits_by_target[target]] == list(range(1, 16))
        assert {row.table_rows for row in splits_by_target[target]} == {len(keys)}
        ranks = [keys.index(row.split_key) for row in splits_by_target[target]]
        expected_ranks = [len(keys) * split / 16 for split in range(1, 16)]
        assert ranks == sorted(ranks)
        assert ranks == pytest.approx(expected_ranks, abs=0.005 * len(keys) + 1)


def test_split_points_produce_even_key_ranges(spark, world):
    cell_keys_by_target = group_by(world.stored, lambda cell_key: cell_key[0])
    row_keys = {
        target: {cell_key[1] for cell_key in cell_keys}
        for target, cell_keys in cell_keys_by_target.items()
    }
    assert_even_ranges(
        dimensions.row_key_split_points(spark, world.folder).collect(), row_keys
    )


def test_split_points_for_tiny_targets_and_large_approximated_target(spark):
    target = expr(
        "CASE WHEN id < 15 THEN 'few' WHEN id < 31 THEN 'just' ELSE 'many' END"
    )
    cells_df = spark.range(200_000).select(
        target.alias("sink_table"), expr("string(id) AS row_key")
    )
    id_ranges = {"few": range(15), "just": range(15, 31), "many": range(31, 200_000)}
    row_keys = {name: list(map(str, id_range)) for name, id_range in id_ranges.items()}
    assert_even_ranges(compute_split_points(cells_df, 16).collect(), row_keys)
