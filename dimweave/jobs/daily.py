"""Scheduled batch sync: one run per arrival date, each reporting its net row changes."""

from bisect import bisect_left
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit

from dimweave.functions import utc
from dimweave.jobs import sync
from dimweave.operators import routing, rules
from dimweave.operators.cells import with_write_stamp
from dimweave.operators.changes import parse_changes
from dimweave.operators.lifecycle import plan_table_actions
from dimweave.operators.timeline import diff_cells_by_period, assign_period
from dimweave.plans.constants import create_literal_df
from dimweave.plans.scratch import scratch_scope
from dimweave.plans.sizing import broadcast_if_small, single_partition_if_small
from dimweave.plans.touched import split_by_keys
from dimweave.schemas import BY_STORED_ROW, STORED_ROW_KEY
from dimweave.sinks.store import (
    DimensionStore,
    StagedFolders,
    StoreVersion,
    collect_sorted_actions,
)
from dimweave.sinks.tables import Table
from dimweave.sources.feeds import SyncFeeds

# A run that fails between reporting and committing appends duplicate report rows when retried.
_REPORT_TABLE = Table(
    "daily_report",
    "run_date date, sink_table string, rows_added bigint, rows_removed bigint, "
    "rows_changed bigint, rows_total bigint",
    fold=lambda df: df.distinct(),
)


@dataclass
class _PendingRun:
    """A pending daily run with its 1-based period number, end position and table actions."""

    period: int
    day: date
    end: int
    actions: list[Row] = field(default_factory=list)


@scratch_scope()
def run_daily_merges(
    feeds: SyncFeeds, store: DimensionStore, through: date | None = None
) -> None:
    """Run every daily merge after the last completed one, up to and including ``through``.

    Each run processes both logs up to the last change that arrived on its date and commits
    separately. Pending runs share one pass over the new records. A completed date is never rerun,
    so ``through`` should be a day that has ended; it defaults to the last date in the log.

    Late rule events for completed dates are applied first. As with a backfill, their effects appear
    in later totals but not in any day's added or removed counts.
    """
    if (
        committed_position := sync.positions(store.checkout()).get(sync.CHANGE_LOG)
    ) is not None:
        past_rule_events_filter = (
            f"feed = '{sync.RULE_LOG}' AND {sync.up_to_position(committed_position)}"
        )
        sync.commit_new_records(
            store, feeds, sync.read_retained_logs(feeds).filter(past_rule_events_filter)
        )
    base_version = store.checkout()
    runs = _get_pending_runs(feeds.changes.read(), base_version, through)
    if not runs:
        return
    end_positions = [run.end for run in runs]
    version = base_version.fork()
    sync.load_startup_rules(version, feeds.startup_rules)
    batch = sync.Batch.unseen(
        sync.read_retained_logs(feeds).filter(sync.up_to_position(end_positions[-1])),
        version,
    )

    new_rules_df = version.append(
        sync.RULE_RECORDS, sync.parse_batch_rule_records(feeds, batch)
    )
    for action in collect_sorted_actions(
        plan_table_actions(rules.filter_usable_events(new_rules_df))
    ):
        runs[bisect_left(end_positions, action.seq)].actions.append(action)
    staged = _stage_by_run(version, batch.of(sync.CHANGE_LOG), end_positions)
    targets = _targets_by_run(set(base_version.families), version.fork(), runs)
    version.append(
        _REPORT_TABLE,
        _compute_net_changes(base_version, version.staged_writes(staged), targets),
    )

    if sync.CHANGE_LOG in batch.first:
        version.state["first_change"] = batch.first[sync.CHANGE_LOG]
    rule_end_positions = dict(
        batch.of(sync.RULE_LOG)
        .groupBy(assign_period("seq", end_positions))
        .max("seq")
        .collect()
    )
    version.compact()
    for run in runs:
        version.carry_out(run.actions)
        version.attach(staged.get(run.period, {}))
        version.state["positions"] = sync.positions(version) | {
            sync.CHANGE_LOG: run.end
        }
        if run.period in rule_end_positions:
            version.state["positions"][sync.RULE_LOG] = rule_end_positions[run.period]
        version.state["last_run"] = {
            "date": run.day.isoformat(),
            "after_version": version.number,
        }
        version.commit()


def daily_report(version: StoreVersion) -> DataFrame:
    """Return added, removed, changed and total row counts per completed run and target."""
    return version.read(_REPORT_TABLE).filter(
        col("run_date") <= get_last_finished_date(version)
    )


def get_last_finished_date(version: StoreVersion) -> date | None:
    """Return the date of the last completed run, if any."""
    last_run = version.state.get("last_run")
    return date.fromisoformat(last_run["date"]) if last_run else None


def _get_pending_runs(
    change_log_df: DataFrame, version: StoreVersion, through: date | None
) -> list[_PendingRun]:
    def get_next_midnight(day: date) -> Column:
        return utc.timestamp_literal(datetime.combine(day + timedelta(days=1), time()))

    if last_run_date := get_last_finished_date(version):
        change_log_df = change_log_df.filter(
            col("arrived_at") >= get_next_midnight(last_run_date)
        )
    if through:
        change_log_df = change_log_df.filter(
            col("arrived_at") < get_next_midnight(through)
        )
    daily_max_seqs = (
        change_log_df.groupBy(utc.to_utc_date("arrived_at")).agg(F.max("seq")).collect()
    )

    runs = []
    positions = list(sync.positions(version).values())
    for period, (day, last_seq) in enumerate(sorted(daily_max_seqs), 1):
        positions.append(last_seq)
        runs.append(_PendingRun(period, day, max(positions)))
    return runs


def _stage_by_run(
    version: StoreVersion, records_df: DataFrame, end_positions: list[int]
) -> dict[int, StagedFolders]:
    """Stage each run's rejected records and the mutations not discarded by a drop in that run."""
    classified_df = sync.classify_changes(
        version, parse_changes(records_df)
    ).withColumns(
        {
            "period": assign_period("seq", end_positions),
            "dropped_period": assign_period("dropped_seq", end_positions),
        }
    )
    staging_filter = f"{routing.IS_REJECTED} OR {routing.IS_APPLIED} AND NOT period <=> dropped_period"
    return version.stage(
        with_write_stamp(classified_df.filter(staging_filter)), sync.CHANGE_LOG
    )


def _targets_by_run(
    existing_tables: set[str], dry_run_version: StoreVersion, runs: list[_PendingRun]
) -> list[Row]:
    """Return the targets that exist at each run's start or end, flagging those the run drops."""
    targets = []
    for run in runs:
        applied_actions = dry_run_version.carry_out(run.actions)
        dropped_tables = {
            action.sink_table for action in applied_actions if action.action == "drop"
        }
        targets += [
            Row(
                period=run.period,
                run_date=run.day,
                sink_table=name,
                dropped=name in dropped_tables,
            )
            for name in existing_tables | set(dry_run_version.families)
        ]
        existing_tables = set(dry_run_version.families)
    return targets


def _compute_net_changes(
    base_version: StoreVersion, writes_df: DataFrame, targets: list[Row]
) -> DataFrame:
    """Compute the report rows for ``writes_df``. Period 0 represents the previously stored data.

    If the store is unchanged since the last run, that run's totals are still valid, so only the
    stored rows that the new runs write or drop need to be compared.
    """
    schema = "period int, run_date date, sink_table string, dropped boolean"
    runs_df = single_partition_if_small(
        create_literal_df(base_version.spark, targets, schema)
    )
    if (
        base_version.state.get("last_run", {}).get("after_version")
        == base_version.parent
    ):
        dropped_tables = {target.sink_table for target in targets if target.dropped}
        retained_df = base_version.writes(set(base_version.families) - dropped_tables)
        affected_df, _ = split_by_keys(retained_df, writes_df, STORED_ROW_KEY)
        totals_df = daily_report(base_version).filter(
            col("run_date") == get_last_finished_date(base_version)
        )
        counts_df = (
            _count_row_changes(
                affected_df.unionByName(base_version.writes(dropped_tables)),
                writes_df,
                runs_df,
            )
            .filter("period > 0")
            .union(
                totals_df.selectExpr(
                    "sink_table", "0 AS period", "rows_total", "0", "0"
                )
            )
        )
    else:
        counts_df = _count_row_changes(base_version.writes(), writes_df, runs_df)

    running_total = expr(
        "sum(rows_added - rows_removed) OVER (PARTITION BY sink_table ORDER BY period)"
    )
    all_runs_df = counts_df.join(runs_df, ["sink_table", "period"], "full").fillna(0)
    return all_runs_df.withColumn("rows_total", running_total).filter("period > 0")


def _count_row_changes(
    stored_df: DataFrame, writes_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Count rows added, removed or changed since the previous period, per target and period."""
    drops_df = (
        runs_df.filter("dropped")
        .groupBy("sink_table")
        .agg(collect_list("period").alias("drops"))
    )
    timeline_df = (
        stored_df.withColumn("period", lit(0))
        .unionByName(writes_df)
        .join(broadcast_if_small(drops_df), "sink_table", "left")
        .withColumn(
            "dropped_period", expr("array_min(filter(drops, drop -> drop > period))")
        )
    )
    running_cell_count = expr(
        "sum(gained) OVER (PARTITION BY row_key, sink_table ORDER BY period)"
    )
    return (
        diff_cells_by_period(timeline_df)
        .groupBy(*BY_STORED_ROW, "period")
        .agg(expr("count(new_value) - count(old_value) AS gained"))
        .withColumn("held", running_cell_count)
        .groupBy("sink_table", "period")
        .agg(
            expr("count_if(held = gained) AS rows_added"),
            expr("count_if(held = 0) AS rows_removed"),
            expr("count_if(held != gained AND held != 0) AS rows_changed"),
        )
    )
