"""Connected components of a large graph, by contraction towards the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Rows of a task, for tables that are small next to the shuffle's number of partitions.
TASK_ROWS = 50_000
#: Rows of three numbers that a broadcast may hold.
BROADCAST_ROWS = 500_000


def compact(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` written to the checkpoint folder, in as many partitions as its rows need, and the number of rows."""
    seen = Observation()
    written = cut_lineage(df.observe(seen, F.count(F.lit(1)).alias("n")))
    n_rows = seen.get["n"]
    return written.coalesce(n_rows // TASK_ROWS + 1), n_rows


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node with a link; a component is named after its smallest node.

    Every node points to smaller ones. In each turn a link is first moved up to what its target points
    to, then all targets of a node are hung below the smallest, until only stars remain; the number of
    turns grows with the logarithm of the longest path. Minima are combined before the shuffle.
    """
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v")
    (links, n_links), before = compact(ends.distinct()), None
    while True:
        small = F.broadcast if n_links <= BROADCAST_ROWS else lambda df: df
        moved = links.join(small(_smallest(links).withColumnRenamed("u", "v")), "v", "left") \
            .select("u", F.coalesce("least", "v").alias("v"))
        hung = moved.join(small(_smallest(moved)), "u")
        pair = lambda u, v: F.struct(F.col(u).alias("u"), F.col(v).alias("v"))
        links, n_links = compact(hung.select(F.explode(F.when(F.col("v") == F.col("least"), F.array(pair("u", "least")))
                                                       .otherwise(F.array(pair("u", "least"), pair("v", "least")))).alias("l"))
                                 .select("l.*").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("least"))
