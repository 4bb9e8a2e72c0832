"""Reports on where last-write-wins fails: late, lost, conflicting and re-keyed changes.

Each report takes a mutations DataFrame, which may still contain duplicate records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimweave.plans.chains import follow_chains
from dimweave.plans.latest import deduplicate
from dimweave.plans.ordered import (
    last_before,
    apply_window_functions,
    max_before,
    next_after,
)
from dimweave.plans.scratch import materialize
from dimweave.plans.sizing import broadcast_if_small, single_partition_if_small
from dimweave.schemas import (
    BY_SOURCE_ROW,
    BY_STORED_ROW,
    SOURCE_ROW_KEY,
    STORED_ROW_KEY,
)


def find_stale_overwrites(mutations: DataFrame) -> DataFrame:
    """Return mutations that arrived after one with a later source time for the same row.

    ``still_last`` flags those that were never overwritten, leaving the stored row stale.
    """
    events = mutations.selectExpr(
        "seq", *SOURCE_ROW_KEY, "kind", "unix_seconds(source_time) AS second"
    )
    window_exprs = {"newest": max_before("second"), "later": next_after("seq")}
    return (
        apply_window_functions(
            events.distinct(), BY_SOURCE_ROW, ["seq"], **window_exprs
        )
        .filter("newest > second")
        .selectExpr(
            "seq",
            *SOURCE_ROW_KEY,
            "kind AS action",
            "newest - second AS seconds_behind",
            "later IS NULL AS still_last",
        )
    )


def detect_lost_changes(mutations: DataFrame) -> DataFrame:
    """Return mutations that are inconsistent with the previous one for the same database and row.

    An insert of an existing row, a change to a deleted row, or an update whose ``old`` contradicts
    the previous row image all indicate a lost or out-of-order change.
    """
    key_columns = ("source_db", *SOURCE_ROW_KEY)
    deduplicated = deduplicate(
        mutations.select("seq", *key_columns, "kind", "change_type", "data", "old")
    )
    mismatches_expr = """coalesce(IF(change_type = 'update' AND previous.kind = 'put',
        sort_array(map_keys(map_filter(old, (name, was) ->
            map_contains_key(previous.data, name) AND NOT previous.data[name] <=> was))),
        NULL), array())"""
    finding_expr = """CASE
        WHEN change_type = 'insert' AND previous.kind = 'put' THEN 'insert_of_live_row'
        WHEN change_type IN ('update', 'delete') AND previous.kind = 'delete'
            THEN 'change_of_deleted_row'
        WHEN size(fields) > 0 THEN 'old_mismatch' END"""
    previous = last_before("struct(seq, kind, data)")
    return (
        apply_window_functions(
            deduplicated, [*BY_SOURCE_ROW, "source_db"], ["seq"], previous=previous
        )
        .withColumn("fields", expr(mismatches_expr))
        .withColumn("finding", expr(finding_expr))
        .filter("finding IS NOT NULL")
        .selectExpr(
            "seq", *key_columns, "previous.seq AS previous_seq", "finding", "fields"
        )
    )


def find_database_collisions(mutations: DataFrame) -> DataFrame:
    """Return rows written by multiple databases, which collide as routing ignores the database."""
    db_mutations = mutations.filter("source_db IS NOT NULL").select(
        "seq", *SOURCE_ROW_KEY, "source_db"
    )
    per_database = (
        apply_window_functions(
            db_mutations.distinct(),
            BY_SOURCE_ROW,
            ["seq"],
            previous_db=last_before("source_db"),
        )
        .groupBy(*BY_SOURCE_ROW, "source_db")
        .agg(
            expr("count(*) AS mutations"),
            expr("count_if(source_db != previous_db) AS switches"),
            expr("max(seq) AS seq"),
        )
    )
    return (
        per_database.groupBy(*BY_SOURCE_ROW)
        .agg(
            expr("sort_array(collect_list(source_db)) AS source_dbs"),
            expr("sum(mutations) AS mutations"),
            expr("sum(switches) AS switches"),
            expr("max_by(source_db, seq) AS last_db"),
            expr("max(seq) AS last_seq"),
        )
        .filter("size(source_dbs) > 1")
        .selectExpr(
            *SOURCE_ROW_KEY,
            "source_dbs",
            "mutations",
            "switches",
            "last_db",
            "last_seq",
        )
    )


def find_rules_sharing_targets(rules: DataFrame) -> DataFrame:
    """Return rules that write to the same target table as another rule."""
    shares_target = expr("count(*) OVER (PARTITION BY sink_table) > 1")
    return (
        single_partition_if_small(rules)
        .withColumn("shares", shares_target)
        .filter("shares")
        .drop("shares")
    )


def find_shared_target_conflicts(mutations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return rows in which one source table overwrote or deleted cells written by another.

    Cells with the same set of writers are always overwritten together, so they are tracked as one
    group (``lane``) instead of individually.
    """
    cell_groups = (
        single_partition_if_small(rules)
        .selectExpr(
            "sink_table", "source_table", "family", "explode(qualifiers) AS qualifier"
        )
        .groupBy("sink_table", "family", "qualifier")
        .agg(expr("sort_array(collect_list(source_table)) AS writers"))
        .groupBy("sink_table", "writers")
        .agg(expr("sort_array(collect_list(qualifier)) AS lane_cells"))
        .withColumn(
            "lane", expr("row_number() OVER (PARTITION BY sink_table ORDER BY writers)")
        )
    )
    group_values_expr = (
        "transform(lane_cells, name -> map_from_arrays(qualifiers, cell_values)[name])"
    )
    group_mutations = (
        mutations.join(broadcast_if_small(cell_groups), "sink_table")
        .filter("kind = 'delete' OR array_contains(writers, source_table)")
        .selectExpr(
            "seq",
            *STORED_ROW_KEY,
            "lane",
            "source_table",
            "kind",
            "size(lane_cells) AS cells",
            f"IF(kind = 'put' AND size(writers) > 1, {group_values_expr}, array()) AS texts",
        )
        .distinct()
    )
    diff_count_expr = "size(filter(zip_with(texts, previous.texts, (new, old) -> new != old), it -> it))"
    return (
        apply_window_functions(
            group_mutations,
            [*BY_STORED_ROW, "lane"],
            ["seq"],
            previous=last_before("struct(source_table, kind, texts)"),
        )
        .filter("previous.kind = 'put' AND previous.source_table != source_table")
        .withColumn("harmed", expr(f"IF(kind = 'put', {diff_count_expr}, cells)"))
        .filter("harmed > 0")
        .groupBy(*STORED_ROW_KEY)
        .agg(
            expr("sum(IF(kind = 'put', harmed, 0)) AS overwrites"),
            expr("sum(IF(kind = 'delete', harmed, 0)) AS cells_wiped"),
            expr("max(seq) AS last_seq"),
        )
    )


def find_rekeyed_rows(mutations: DataFrame) -> DataFrame:
    """Return each update that changed a row key, with the final key after any later key changes.

    The sync writes the new key without deleting the old one; ``left_behind`` flags orphaned old
    keys that have no later mutation.
    """
    old_key_expr = "IF(change_type = 'update', nullif(nullif(old[sink_row_key], ''), row_key), NULL)"
    # Keep every key change, but only the latest of each key's other mutations.
    compacted = (
        mutations.selectExpr("seq", *SOURCE_ROW_KEY, f"{old_key_expr} AS old_key")
        .groupBy(*SOURCE_ROW_KEY, "old_key", expr("nvl2(old_key, seq, NULL)"))
        .agg(expr("max(seq) AS seq"))
    )
    key_events = compacted.selectExpr(
        "source_table",
        "seq",
        "-seq AS age",
        "old_key IS NOT NULL AS is_move",
        "stack(2, row_key, false, old_key, true) AS (visited, leaves)",
    ).filter("visited IS NOT NULL")
    key_changes = materialize(
        apply_window_functions(
            key_events,
            ["visited", "source_table"],
            ["age"],
            next_departure=last_before("IF(leaves, seq, NULL)"),
            next_touch=last_before("IF(leaves, NULL, seq)"),
        )
        .filter("is_move")
        .groupBy("seq", "source_table")
        .agg(
            expr("max(IF(leaves, visited, NULL)) AS old_key"),
            expr("max(IF(leaves, NULL, visited)) AS new_key"),
            expr("max(IF(leaves, NULL, next_departure)) AS successor"),
            expr("bool_or(leaves AND next_touch IS NULL) AS left_behind"),
        ),
        "moves",
    )
    chain_ends = follow_chains(
        key_changes.selectExpr("seq AS node", "successor AS next", "new_key AS label")
    )
    return key_changes.join(chain_ends, expr("seq = node")).selectExpr(
        "seq",
        "source_table",
        "old_key",
        "new_key",
        "last_label AS final_key",
        "steps + 1 AS hops",
        "left_behind",
    )
