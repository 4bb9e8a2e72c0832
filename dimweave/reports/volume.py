"""Forecasting and anomaly detection for each source table's hourly change volume.

The log is first aggregated to one row per table and hour. The model is a few window functions over
those rows, so all tables are fitted at once, at a cost independent of the number of changes.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from dimweave.functions import utc
from dimweave.operators.changes import BOOTSTRAP_INSERT, parse_headers, row_changes
from dimweave.plans.scratch import materialize
from dimweave.reports.load import with_lag

# Pseudo-count of changes that shrinks the weekday factors and the trend towards no effect.
_PRIOR_CHANGES = 200
# A volume anomaly must exceed this z-score as well as a ratio threshold against the baseline.
_Z_SCORE_THRESHOLD = 4.5
_MIN_BULK_CHANGES = 10
_MIN_LAG_SAMPLES = 5
_LAG_TOLERANCE_MS = 60_000
# A longer gap across the whole log is reported as one finding and excluded from the baseline.
_MAX_IDLE_HOURS = 72


def with_expected(hourly_counts: DataFrame, observed_expr: str) -> DataFrame:
    """Add an ``expected`` count to a gapless time series keyed by ``source_table`` and ``hour``.

    The model is fitted on the rows where the count ``observed_expr`` is not null. It multiplies an
    hour-of-day level (separate for workdays and weekends) by a day-of-week factor and a weekly
    trend. Counts are first clipped around their median, so that outages and bulk loads do not skew
    the fit. An hour of the week that deviates in most weeks, for example due to a weekly job, uses
    its own median instead.
    """

    def over(*columns: str) -> str:
        # A fixed order makes the floating-point sums deterministic.
        return f"""OVER (PARTITION BY {", ".join(["source_table", *columns])} ORDER BY hour
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

    def tolerance(count: str) -> str:
        return f"(3 * sqrt({count} + 1) + {count} / 4)"

    training_level_expr = "nvl2(clipped, level, NULL)"
    steps = [
        {
            "known": f"double({observed_expr})",
            "weekday": "pmod(floor(hour / 24) + 3, 7)",
            "hour_of_day": "pmod(hour, 24)",
            "week": f"(hour - min(hour) {over()}) div 168",
        },
        {
            "usual": "median(known) OVER (PARTITION BY source_table, weekday >= 5, hour_of_day)",
            "weekly": "median(known) OVER (PARTITION BY source_table, weekday, hour_of_day)",
            "weeks": "count(known) OVER (PARTITION BY source_table, weekday, hour_of_day)",
            "week": f"week - avg(nvl2(known, week, NULL)) {over()}",
        },
        {
            "clipped": f"""nvl2(known,
                least(greatest(known, usual - {tolerance("usual")}), usual + {tolerance("usual")}), NULL)"""
        },
        {"level": f"avg(clipped) {over('weekday >= 5', 'hour_of_day')}"},
        {
            "factor": f"""(coalesce(sum(clipped) {over("weekday")}, 0) + {_PRIOR_CHANGES})
                / (coalesce(sum({training_level_expr}) {over("weekday")}, 0) + {_PRIOR_CHANGES})""",
            "growth": f"""sum((clipped - level) * week) {over()}
                / (sum({training_level_expr} * week * week) {over()} + {_PRIOR_CHANGES})""",
            "level": f"coalesce(level, avg(clipped) {over()})",
        },
        {"smooth": "greatest(0D, level * factor * (1 + growth * week))"},
        {
            "expected": f"IF(weeks > 2 AND abs(weekly - smooth) > {tolerance('smooth')}, weekly, smooth)"
        },
    ]
    fitted = hourly_counts
    for step in steps:
        fitted = fitted.withColumns({name: expr(sql) for name, sql in step.items()})
    return fitted.selectExpr(*hourly_counts.columns, "expected")


def forecast_volume(
    change_log: DataFrame,
    rules: DataFrame,
    since: datetime,
    until: datetime,
    horizon: timedelta,
) -> DataFrame:
    """Forecast hourly volume after ``until`` from the preceding hours, for each table with a rule.

    Full loads are excluded from the volume. ``actual`` is the observed count for a forecast hour;
    it never affects ``predicted``.
    """
    start_hour, split_hour, end_hour = (
        utc.time_since_epoch(timestamp) // timedelta(hours=1)
        for timestamp in (since, until, until + horizon)
    )
    arrived_at = col("arrived_at")
    in_range = (arrived_at >= utc.timestamp_literal(since)) & (
        arrived_at < utc.timestamp_literal(until + horizon)
    )
    volumes = (
        row_changes(parse_headers(change_log.filter(in_range)))
        .filter(f"NOT change_type <=> '{BOOTSTRAP_INSERT}'")
        .withColumn("hour", utc.hours_since_epoch("arrived_at"))
        .groupBy("source_table", "hour")
        .agg(expr("count(DISTINCT seq) AS actual"))
    )
    calendar = rules.selectExpr(
        "source_table", f"explode(sequence({start_hour}L, {end_hour - 1}L)) AS hour"
    )
    hourly_counts = calendar.join(volumes, ["source_table", "hour"], "left").fillna(
        {"actual": 0}
    )
    return (
        with_expected(hourly_counts, f"IF(hour < {split_hour}, actual, NULL)")
        .filter(f"hour >= {split_hour}")
        .withColumn("hour_start", utc.hour_start("hour"))
        .selectExpr("source_table", "hour_start", "actual", "expected AS predicted")
    )


def detect_volume_anomalies(change_log: DataFrame) -> DataFrame:
    """Return each source table's anomalous arrival hours, with the anomaly types in ``findings``.

    'outage' is a run of hours with at most a quarter of the expected changes, scored as a whole so
    that it is detected on low-volume tables too. 'bulk_change' is over twice the expected changes,
    reported as 'backlog' instead if lag is also high. 'mass_delete' is over twice the baseline
    share of deletes, and 'high_lag' is a median lag of over ten times the baseline.

    A gap of more than three days across all tables, which an outlier timestamp can cause, produces
    a single row with a null table, the finding 'log_silent' and the gap length in ``hours``.
    """
    activity = _aggregate_hourly_activity(change_log)
    gaps = (
        activity.select("hour")
        .distinct()
        .selectExpr(
            "hour + 1 AS hour", "lead(hour) OVER (ORDER BY hour) - hour - 1 AS hours"
        )
    )
    # The last gap is open-ended and marks the end of the log.
    long_gaps = gaps.filter(f"hours IS NULL OR hours > {_MAX_IDLE_HOURS}")
    gap_findings = long_gaps.filter("hours IS NOT NULL").select(
        utc.hour_start("hour").alias("hour_start"),
        lit(["log_silent"]).alias("findings"),
        "hours",
    )
    hourly_stats = _with_baselines(
        _fill_missing_hours(activity, sorted(long_gaps.collect()))
    )
    running_window = "OVER (PARTITION BY source_table ORDER BY hour)"
    low_volume_window = "OVER (PARTITION BY source_table, lull, is_low)"
    high_lag_expr = f"""changes >= {_MIN_LAG_SAMPLES}
        AND lag_ms > greatest(10 * normal_lag_ms, normal_lag_ms + {_LAG_TOLERANCE_MS})"""

    def is_spike(count: str, baseline: str) -> str:
        return f"""{count} >= {_MIN_BULK_CHANGES} AND {count} > 2 * {baseline}
            AND {_poisson_z_score(count, baseline)} > {_Z_SCORE_THRESHOLD}"""

    outage_z_score_expr = _poisson_z_score(
        f"sum(changes) {low_volume_window}", f"sum(expected) {low_volume_window}"
    )
    findings_expr = f"""array_compact(array(
        IF(is_low AND {outage_z_score_expr} > {_Z_SCORE_THRESHOLD}, 'outage', NULL),
        IF({is_spike("changes", "expected")}, IF({high_lag_expr}, 'backlog', 'bulk_change'), NULL),
        IF({is_spike("deletes", "changes * normal_delete_share")}, 'mass_delete', NULL),
        IF({high_lag_expr}, 'high_lag', NULL)))"""
    return (
        hourly_stats.withColumn("is_low", expr("changes <= expected / 4"))
        .withColumn("lull", expr(f"count_if(NOT is_low) {running_window}"))
        .withColumns(
            {"findings": expr(findings_expr), "hour_start": utc.hour_start("hour")}
        )
        .filter("size(findings) > 0")
        .selectExpr(
            "source_table",
            "hour_start",
            "findings",
            "changes",
            "expected AS expected_changes",
            "try_divide(deletes, changes) AS delete_share",
            "normal_delete_share",
            "lag_ms",
            "normal_lag_ms",
            "1L AS hours",
        )
        .unionByName(gap_findings, allowMissingColumns=True)
    )


def _aggregate_hourly_activity(change_log: DataFrame) -> DataFrame:
    """Compute the change count, delete count and median lag for each table and hour with changes."""
    changes = with_lag(
        row_changes(parse_headers(change_log)).filter("source_table IS NOT NULL")
    )
    return materialize(
        changes.withColumn("hour", utc.hours_since_epoch("arrived_at"))
        .selectExpr("seq", "source_table", "hour", "kind", "lag_ms")
        .distinct()
        .groupBy("source_table", "hour")
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(kind = 'delete') AS deletes"),
            expr("percentile_approx(lag_ms, 0.5, 1000) AS lag_ms"),
        ),
        "activity",
    )


def _fill_missing_hours(activity: DataFrame, long_gaps: list[Row]) -> DataFrame:
    """Zero-fill missing hours from each table's first hour onwards, except within ``long_gaps``."""
    span_starts = [
        "first_hour",
        *(f"{hour + length}L" for hour, length in long_gaps[:-1]),
    ]
    spans = [
        f"struct(greatest(first_hour, {start}) AS first, {next_gap.hour - 1}L AS last)"
        for start, next_gap in zip(span_starts, long_gaps)
    ]
    calendar = (
        activity.groupBy("source_table")
        .agg(expr("min(hour) AS first_hour"))
        .selectExpr(
            "source_table",
            f"inline(array({', '.join(spans) or '(0L first, 0L last)'}))",
        )
        .filter("first <= last")
        .selectExpr("source_table", "explode(sequence(first, last)) AS hour")
    )
    hourly_stats = calendar.join(activity, ["source_table", "hour"], "left")
    return hourly_stats.fillna(0, ["changes", "deletes"])


def _with_baselines(hourly_stats: DataFrame) -> DataFrame:
    # Cap each hour's weight near its expected volume, so a mass delete does not skew the baseline.
    weight_expr = "least(changes, expected + 1)"
    table_window = "OVER (PARTITION BY source_table)"
    return with_expected(hourly_stats, "changes").withColumns(
        {
            "normal_delete_share": expr(
                f"""round((sum({weight_expr} * try_divide(deletes, changes)) {table_window} + 0.5)
                          / (sum({weight_expr}) {table_window} + 1), 6)"""
            ),
            "normal_lag_ms": expr(f"bigint(median(lag_ms) {table_window})"),
        }
    )


def _poisson_z_score(count: str, mean: str) -> str:
    """Build SQL for the absolute z-score of a Poisson count, using the Anscombe transform."""
    return f"2 * abs(sqrt({count} + 0.375) - sqrt({mean} + 0.375))"
