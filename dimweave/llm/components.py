"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Every step is an aggregation and a join, so a node's neighbours are never collected in one place,
and the number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from dimweave.llm.corpus import aggregate_by_key, store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``root``.

    ``pairs`` holds undirected edges in columns ``one`` and ``other``. Roots get no row of their own.
    """
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        edges = store(edges.filter("node != root").distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("inner")
    )
    return not node_flags.agg(bool_or("inner")).first()[0]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    root_min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(root_min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")
