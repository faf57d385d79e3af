"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.store import saved


def _hang(edges: DataFrame, below: bool) -> DataFrame:
    """Hang neighbours onto the smallest node around each node.

    With ``below`` a node passes on its smaller neighbours and itself, else its
    larger ones. Both keep the graph connected as it was.
    """
    sides = edges if below else edges.unionByName(edges.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst")))
    least = sides.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
    hung = sides.join(least, "src")
    if below:
        hung = hung.select(F.col("dst").alias("src"), "root").unionByName(
            least.select("src", "root"))
    else:
        hung = hung.filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), "root")
    return hung.filter(F.col("src") != F.col("root")).select(
        "src", F.col("root").alias("dst")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge to another node.

    ``edges`` has columns src and dst, in any direction; loops, repeats and
    nulls don't matter. Returns node and component, without the nodes that are
    their component's smallest. Larger and smaller neighbours are hung onto
    local minima in turn, which needs a number of passes that grows with the
    logarithm of the longest chain, until the edges no longer change.
    """
    current = saved(
        edges.filter(F.col("src") != F.col("dst")).select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "edges")
    mark = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        mark = now
        current = saved(_hang(_hang(current, below=False), below=True), "edges")
