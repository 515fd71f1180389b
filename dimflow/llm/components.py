"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.session import ensure_checkpoint_dir

# Edges that one task can work on; small graphs run in few tasks however finely Spark deals its shuffles.
EDGES_PER_TASK = 100_000


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets; only numbers reach the Spark driver."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it is connected with.

    Nodes without an edge to another node, and edges with a null end, do not
    appear. Alternates two star operations that hang every node's neighbours
    on the smallest one; both are a minimum per node and a join, so a node
    with very many neighbours is pre-aggregated and can be split, and the
    number of rounds grows with the logarithm of the longest path.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    stars = ends.where("u > v").distinct().checkpoint()
    seen = _fingerprint(stars)
    while True:
        tasks = max(1, -(-seen[0] // EDGES_PER_TASK))
        stars = stars.coalesce(tasks)
        # Every larger neighbour moves to the smallest node around.
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").coalesce(tasks).distinct().coalesce(tasks)
        # Every smaller neighbour, and the node itself, moves to the smallest.
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = moved.unionByName(smallest.select("u", F.col("m").alias("v"))).where("u > v")
        stars = stars.coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
