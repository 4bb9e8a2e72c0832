"""Rebuild a store from the retained logs, either in full or up to a point in time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimweave.jobs import sync
from dimweave.operators import routing
from dimweave.operators.cells import with_write_stamp
from dimweave.operators.changes import parse_changes
from dimweave.plans.scratch import materialize, scratch_scope
from dimweave.schemas import STORED_ROW_KEY
from dimweave.sinks.store import DimensionStore, StoreVersion
from dimweave.sinks.tables import Table
from dimweave.sources.feeds import SyncFeeds

ROW_FIRST_PUTS = Table(
    "row_births", "sink_table string, row_key string, first_seq bigint"
)


@scratch_scope()
def replay(feeds: SyncFeeds, store: DimensionStore) -> None:
    """Rebuild every target from the full logs, for example to recover a lost store.

    The contents of ``store`` are replaced in one commit, and a sync can resume from the result.
    """
    version = store.checkout(0)
    sync.load_startup_rules(version, feeds.startup_rules)
    batch = sync.Batch.unseen(sync.read_retained_logs(feeds), version)
    sync.apply_batch(version, feeds, batch, _FirstPutTrackingSink())
    version.write_empty_targets()
    version.commit()


def get_replayed_rows(store: DimensionStore) -> DataFrame:
    """Return each row of a freshly replayed store with its sorted cells and first and last put seq."""
    version = store.checkout()
    cells = version.cells().selectExpr(
        *STORED_ROW_KEY, "struct(family, qualifier, cell_value AS value) AS cell", "seq"
    )
    return (
        cells.unionByName(version.read(ROW_FIRST_PUTS), allowMissingColumns=True)
        .groupBy(*STORED_ROW_KEY)
        .agg(
            expr("sort_array(collect_list(cell)) AS cells"),
            expr("max(first_seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
        )
        .filter("last_seq IS NOT NULL")
    )


def restore(
    feeds: SyncFeeds,
    catalog: DataFrame,
    cells: DataFrame,
    as_of: datetime,
    store: DimensionStore,
) -> None:
    """Restore the targets in ``store`` to their state at ``as_of``, based on arrival time.

    ``catalog`` and ``cells`` are the initial snapshot from before the logs began.
    """
    [position] = sync.positions_at(feeds.changes.read(), as_of)
    version = store.checkout(0)
    version.adopt(catalog, cells)
    sync.load_startup_rules(version, feeds.startup_rules)
    version.commit()
    sync.commit_new_records(
        store,
        feeds,
        sync.read_retained_logs(feeds).filter(sync.up_to_position(position)),
    )


class _FirstPutTrackingSink(sync.RowSink):
    def apply(self, version: StoreVersion, records: DataFrame) -> None:
        """Merge the changes, and record each row's first put since its last delete."""
        classified = sync.filter_storable_changes(
            sync.classify_changes(version, parse_changes(records))
        )
        storable_changes = materialize(
            classified.selectExpr(
                *(
                    "seq",
                    "kind",
                    "outcome",
                    "source_db",
                    "source_table",
                    "from_seq",
                    *STORED_ROW_KEY,
                ),
                *("family", "qualifiers", "cell_values"),
                f"IF({routing.IS_REJECTED}, payload, NULL) AS payload",
            ),
            "replay",
        )
        staged = version.stage(with_write_stamp(storable_changes), sync.CHANGE_LOG)
        version.attach(staged.get(0, {}))

        # Staged tombstones are few per row and read by a plain scan, so a skewed join can be split.
        tombstones = version.staged_writes(staged).filter("family IS NULL")
        deletes = tombstones.selectExpr(
            "sink_table AS t", "row_key AS k", "stamp.position AS at"
        )
        puts = storable_changes.filter("outcome = 'put'").select(*STORED_ROW_KEY, "seq")
        live_puts = puts.join(
            deletes, expr("sink_table = t AND row_key = k AND seq < at"), "anti"
        )
        version.replace(
            ROW_FIRST_PUTS,
            live_puts.groupBy(*STORED_ROW_KEY).agg(expr("min(seq) first_seq")),
        )
