"""Resolve chains of linked rows by pointer jumping, using a logarithmic number of joins."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from dimweave.plans.scratch import materialize
from dimweave.plans.sizing import broadcast_if_small

# Path arrays can be far larger than their compressed files, so only short ones may be broadcast.
_MAX_BROADCAST_PATH_LENGTH = 64


def follow_chains(edges: DataFrame, *, keep_trail: bool = False) -> DataFrame:
    """Traverse ``edges(node, next, label)`` from every node until ``next`` is null.

    Nodes must be unique, and each ``next`` must be a node or null. Returns ``node``, the terminal
    node's label as ``last_label`` and the number of ``steps`` to reach it. ``keep_trail`` adds
    ``trail``, the path from the terminal node back to ``node``. All but ``node`` are null for a
    path that enters a cycle.
    """
    initial_paths = edges.selectExpr(
        "node", "next", "label AS last_label", "0L AS steps"
    )
    completed, cyclic_nodes = _traverse(initial_paths)
    if keep_trail:
        # Build trails in a second traversal so they do not grow needlessly on cyclic paths.
        acyclic_paths = initial_paths.join(
            broadcast_if_small(cyclic_nodes), "node", "left_anti"
        )
        completed, _ = _traverse(acyclic_paths.selectExpr("*", "array(node) AS trail"))
    return completed.unionByName(cyclic_nodes, allowMissingColumns=True)


def _traverse(initial_paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the completed paths and the start nodes of paths that enter a cycle.

    Each iteration doubles the length of the active paths and materializes only those.
    """
    completed, active, active_count = _store(initial_paths)
    path_length, previous_count = 1, None
    # Finite path lengths have no gaps, so if an iteration completes no path, only cycles remain.
    while active_count and active_count != previous_count:
        doubled = _double_paths(active, completed.union(active), path_length)
        path_length = 2 * path_length
        previous_count = active_count
        newly_completed, active, active_count = _store(doubled)
        completed = completed.union(newly_completed)
    return completed.drop("next"), active.select("node")


def _store(paths: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Materialize paths and return the completed paths, the active paths and the active count."""
    observation = Observation()
    materialized = materialize(
        paths.observe(observation, expr("count(next) AS walking")), "chains"
    )
    active = materialized.filter("next IS NOT NULL")
    return (
        materialized.filter("next IS NULL"),
        active,
        observation.get.get("walking", 0),
    )


def _double_paths(
    active: DataFrame, all_paths: DataFrame, path_length: int
) -> DataFrame:
    """Extend each active path of ``path_length`` nodes with the path starting at its next node.

    The result is written directly, so adaptive query execution is free to split skewed join
    partitions when many paths reach the same node.
    """
    columns = [
        "node",
        "ahead.next",
        "ahead.last_label",
        "steps + 1 + ahead.steps AS steps",
    ]
    has_trails = "trail" in active.columns
    if has_trails:
        columns.append("concat(ahead.trail, trail) AS trail")
    next_paths = all_paths.selectExpr("node AS next", "struct(*) AS ahead")
    exceeds_broadcast_limit = has_trails and path_length > _MAX_BROADCAST_PATH_LENGTH
    next_paths = (
        next_paths.hint("merge")
        if exceeds_broadcast_limit
        else broadcast_if_small(next_paths)
    )
    return active.join(next_paths, "next").selectExpr(*columns)
