"""Tests for volume forecast accuracy on held-out hours and anomaly detection on a synthetic log."""

import json
import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from dimweave.queries import audits
from tests import made_up
from tests.brute_force.world import World, group_by, march_datetime
from tests.support import comparable

HOUR = timedelta(hours=1)
OUTAGE = range(250, 256)
BULK = 300
PURGE = 348
SLOW = 420
WEEKLY_JOB = 51


def _hour_index(timestamp) -> int:
    return (comparable(timestamp) - march_datetime(3)) // HOUR


def _count_hourly_changes(world) -> Counter:
    eligible_changes = (
        c
        for c in world.row_changes
        if c.table in world.rules and c.type != "bootstrap-insert"
    )
    return Counter(
        (change.table, _hour_index(change.arrived_at)) for change in eligible_changes
    )


def test_forecast_beats_mean_baseline_on_held_out_week(spark, samples):
    rows = audits.change_volume_forecast(spark, str(samples / "sf0.1")).collect()
    # Each table's mean over the held-out week is the constant with the lowest squared error.
    table_groups = group_by(rows, lambda row: row.source_table).values()
    baseline_sse = sum(
        np.var([row.actual for row in group]) * len(group) for group in table_groups
    )
    assert sum((row.actual - row.predicted) ** 2 for row in rows) < 0.15 * baseline_sse


def test_forecast_covers_every_hour_without_data_leakage(
    spark, odd, odd_tables, tmp_path
):
    train_rows = [
        row for row in odd_tables["change_log"] if row[1] < march_datetime(24)
    ]
    train_only_dir = made_up.write_data_folder(
        tmp_path, **odd_tables | {"change_log": train_rows}
    )
    forecast, train_only_forecast = (
        sorted(audits.change_volume_forecast(spark, data_dir).collect())
        for data_dir in (odd.folder, train_only_dir)
    )
    volumes = _count_hourly_changes(odd)
    assert [
        (row.source_table, _hour_index(row.hour_start), row.actual) for row in forecast
    ] == [
        (table, hour, volumes[table, hour])
        for table in odd.rules
        for hour in range(504, 672)
    ]
    assert all(math.isfinite(row.predicted) and row.predicted >= 0 for row in forecast)
    assert [row.predicted for row in forecast] == [
        row.predicted for row in train_only_forecast
    ]


@pytest.fixture(scope="module")
def troubled(tmp_path_factory) -> str:
    """Write four weeks of changes for a high-volume and a low-volume table.

    The log includes a weekly job and one injected anomaly of each type.
    """
    rng, rows = np.random.default_rng(3), []
    for hour in range(672):
        base_rate = 25 if 8 <= hour % 24 < 18 and hour // 24 % 7 < 5 else 6
        busy_rate = base_rate + 150 * (hour % 168 == WEEKLY_JOB) + 400 * (hour == BULK)
        for table, rate in (("busy", busy_rate), ("quiet", 4)):
            for _ in range(0 if hour in OUTAGE else rng.poisson(rate)):
                arrived_at = march_datetime(3) + (hour + rng.random()) * HOUR
                delete_probability = 0.9 if (table, hour) == ("busy", PURGE) else 0.03
                change = {
                    "table": table,
                    "type": "delete" if rng.random() < delete_probability else "update",
                    "ts": int(arrived_at.timestamp())
                    - (900 if (table, hour) == ("busy", SLOW) else 1),
                }
                rows.append((len(rows), arrived_at, None, json.dumps(change)))
    rules = [("busy", "dim_busy", "info", "id", "id")]
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("log"), change_log=rows, startup_rules=rules
    )


def test_flags_only_injected_anomalies(spark, troubled):
    rows = audits.change_volume_anomalies(spark, troubled).collect()
    actual = {
        (row.source_table, _hour_index(row.hour_start)): row.findings for row in rows
    }
    expected = {
        (table, hour): ["outage"] for table in ("busy", "quiet") for hour in OUTAGE
    }
    expected |= {
        ("busy", BULK): ["bulk_change"],
        ("busy", PURGE): ["mass_delete"],
        ("busy", SLOW): ["high_lag"],
    }
    # A low-volume hour adjacent to the outage is indistinguishable from the outage itself.
    boundaries = {("quiet", OUTAGE.start - 1), ("quiet", OUTAGE.stop)}
    assert {
        key: findings for key, findings in actual.items() if key not in boundaries
    } == expected


def test_outlier_timestamp_adds_one_finding(spark, troubled, tmp_path):
    log_rows = [
        tuple(vars(row).values()) for row in World(troubled).table("change_log")
    ]
    outlier = (len(log_rows), march_datetime(31) + 3600 * HOUR, None, log_rows[0][3])
    outlier_dir = made_up.write_data_folder(tmp_path, change_log=[*log_rows, outlier])
    baseline, actual = (
        {
            (row.source_table, _hour_index(row.hour_start), *row.findings, row.hours)
            for row in audits.change_volume_anomalies(spark, data_dir).collect()
        }
        for data_dir in (troubled, outlier_dir)
    )
    assert actual == baseline | {(None, 672, "log_silent", 3600)}


def test_forecast_captures_weekly_seasonality_and_ignores_one_off_anomalies(
    spark, troubled
):
    rows = audits.change_volume_forecast(spark, troubled).collect()
    predicted = {_hour_index(row.hour_start) % 168: row.predicted for row in rows}
    assert predicted[WEEKLY_JOB] == pytest.approx(156, rel=0.2)
    assert predicted[BULK % 168] == pytest.approx(6, abs=4)
    assert predicted[OUTAGE.start % 168] == pytest.approx(25, abs=6)
