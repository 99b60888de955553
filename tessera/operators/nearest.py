"""Nearest points of intervals, however far away, without comparing every interval with every point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.guards import broadcast_if_small
from tessera.operators.rank import ordinals, prefix_sums
from tessera.session import cut_lineage

#: Rows of the table of points that may be broadcast.
MAX_BROADCAST_POINTS = 1_000_000


def nearest_points(intervals: DataFrame, points: DataFrame, group: str = "contig", at: str = "anchor") -> DataFrame:
    """``intervals`` with ``at`` and ``distance`` of each one's nearest points in its group; ties all stay.

    Intervals are half-open, ``start`` before ``end``; a point is the single base at its position. The distance is 0 inside
    and 1 next to an interval. Repeated points count once. An interval whose group is null or has no points keeps one row
    with nulls.

    Points are numbered along their group. How many lie before an interval's start and before its end comes from running
    sums over all positions, and names the points inside, or else the two on either side. So the result is found by
    equal keys, and grows only with the links.
    """
    sites = cut_lineage(ordinals(points.select(group, at).where(f"`{group}` IS NOT NULL AND `{at}` IS NOT NULL").distinct(),
                                 [group], at, out_col="_number"))
    ends = intervals.where(F.col(group).isNotNull()) \
        .select(group, F.explode(F.array("start", "end")).alias("_at"), F.lit(0).alias("_points"))
    steps = ends.unionByName(sites.select(group, F.col(at).alias("_at"), F.lit(1).alias("_points"))) \
        .groupBy(group, "_at").agg(F.sum("_points").alias("_points"))
    before = cut_lineage(prefix_sums(steps, [group], "_at", True, ["_points"])
                         .select(group, "_at", (F.col("cum__points") - F.col("_points")).alias("_before")))
    placed = intervals.join(before.select(group, F.col("_at").alias("start"), F.col("_before").alias("_gap")), [group, "start"], "left") \
        .join(before.select(group, F.col("_at").alias("end"), F.col("_before").alias("_last")), [group, "end"], "left")

    # gap n lies between the points n and n + 1
    gaps = sites.select(group, F.col("_number").alias("_gap"), F.col(at).alias("_left")).join(
        sites.select(group, (F.col("_number") - 1).alias("_gap"), F.col(at).alias("_right")), [group, "_gap"], "full")
    to_left, to_right = F.col("start") - F.col("_left"), F.col("_right") - F.col("end") + 1
    inside = F.col("_last") > F.col("_gap")
    distance = F.when(inside, F.lit(0)).otherwise(F.least(to_left, to_right)).cast("long")
    beside = F.filter(F.array(F.when(to_left == F.col("distance"), F.col("_gap")),
                              F.when(to_right == F.col("distance"), F.col("_gap") + 1)), lambda n: n.isNotNull())
    numbers = F.when(inside, F.sequence(F.col("_gap") + 1, F.greatest("_last", F.col("_gap") + 1))).otherwise(beside)
    linked = placed.join(broadcast_if_small(gaps, MAX_BROADCAST_POINTS), [group, "_gap"], "left") \
        .withColumn("distance", distance).select(*intervals.columns, "distance", F.explode_outer(numbers).alias("_number"))
    return linked.join(broadcast_if_small(sites, MAX_BROADCAST_POINTS), [group, "_number"], "left") \
        .select(*intervals.columns, at, "distance")
