"""Connected components of a large undirected graph with DataFrame joins.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) repeatedly re-points every
node at the least node of its neighbourhood until the edge set is a forest of
stars, each centred on its component's least node. It needs O(log^2 n) rounds
whatever the diameter, where label propagation needs as many rounds as the
longest path. Each round is a few aggregations and joins; the edge set is
written once to the shared work folder after every round, so lineage stays
one round long and a lost executor recomputes one round, not the whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.session import materialize


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    return (
        df.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    least_nbr = both.groupBy("x").agg(F.min("y").alias("_mn")).select(
        "x", F.least("x", "_mn").alias("m")
    )
    emitted = both.join(least_nbr, "x").where(F.col("y") > F.col("x"))
    return _canonical(emitted, "y", "m")


def _small_star(e: DataFrame) -> DataFrame:
    least_lower = e.groupBy("u").agg(F.min("v").alias("m"))
    joined = e.join(least_lower, "u")
    emitted = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        joined.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return _canonical(emitted, "a", "b")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, root) for every node with an edge; root is the least node of its component.

    The rounds stop when a round leaves the edge set unchanged: same number of
    edges and no edge that was not there before.
    """
    e = materialize(_canonical(edges, src, dst), "components-edges")
    size = e.count()
    while True:
        new = materialize(_small_star(_large_star(e)), "components-edges")
        new_size = new.count()
        if new_size == size and new.exceptAll(e).isEmpty():
            break
        e, size = new, new_size
    nodes = e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("root"))
    )
    return nodes.distinct()
