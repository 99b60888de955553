"""Checks of incoming coverage before modelling: an intake that sets unusable runs aside, and replicate agreement."""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.guards import broadcast_if_small
from tessera.operators.joins import look_up
from tessera.operators.rangejoin import TASK_ROWS
from tessera.operators.rank import prefix_extremes, prefix_sums
from tessera.plans.signal import TILE_KEYS, coverage_tile_means_job
from tessera.plans.signal_sql import COVERAGE_TILE_MEANS_SQL
from tessera.session import cut_lineage, output_dir
from tessera.sources.tables import read_table

RUN_COLUMNS = ["sample", "contig", "start", "end", "value"]
#: A zone of the genome has 2 to this power bases.
ZONE_BITS = 17
#: More zones of samples than these are shuffled to their runs.
MAX_BROADCAST_ZONES = 500_000
#: Signal values that differ by less than this share are equal but for rounding.
ROUNDING = 1e-9


def judged_runs(runs: DataFrame, sheet: DataFrame) -> DataFrame:
    """Every distinct run with its ``status``, and ``copies``: how many rows of ``runs`` it stands for.

    A run takes the first status that applies: unknown_sample, empty_interval, bad_value (null, NaN,
    infinite or negative), repeat, overlap, usable. Of equal sound rows one is judged further and the
    others are repeats. Null bounds make an empty interval.
    """
    known = sheet.select(F.col("sample_id").alias("sample"), F.lit(True).alias("known")).distinct()
    value = F.col("value")
    fault = F.when(F.col("known").isNull(), "unknown_sample") \
        .when(F.coalesce(F.col("end") <= F.col("start"), F.lit(True)), "empty_interval") \
        .when(value.isNull() | F.isnan(value) | (F.abs(value) == float("inf")) | (value < 0), "bad_value")
    rows = runs.join(F.broadcast(known), "sample", "left") \
        .select(*RUN_COLUMNS, fault.alias("fault"), F.shiftright("start", ZONE_BITS).alias("zone"))
    # runs are shuffled once, by zones of the genome; a small table adds how far earlier zones reach and where later ones start
    place = ["sample", "contig", "zone"]
    zones = rows.where("fault IS NULL").groupBy(*place).agg(F.max("end").alias("reached"), F.min("start").alias("next"))
    along = Window.partitionBy("sample", "contig").orderBy("zone")
    around = zones.select(*place, F.max("reached").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("reached"),
                          F.lead("next").over(along).alias("next"))
    inside = Window.partitionBy(*place, "fault").orderBy("start", "end", "value")
    reached = F.greatest("reached", F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    overlaps = F.coalesce(reached > F.col("start"), F.lit(False)) \
        | F.coalesce(F.coalesce(F.lead("start").over(inside), F.col("next")) < F.col("end"), F.lit(False))
    judged = rows.repartition(runs.count() // TASK_ROWS + 1, *place).groupBy(*place, "start", "end", "value", "fault") \
        .agg(F.count("*").alias("copies")).join(broadcast_if_small(around, MAX_BROADCAST_ZONES), place, "left") \
        .select(*RUN_COLUMNS, "fault", "copies", F.when(overlaps, "overlap").otherwise("usable").alias("status"))
    entry = lambda copies, status: F.struct(copies.cast("long").alias("copies"), status.alias("status"))
    first, others = entry(F.lit(1), F.col("status")), entry(F.col("copies") - 1, F.lit("repeat"))
    entries = F.when(F.col("fault").isNotNull(), F.array(entry(F.col("copies"), F.col("fault")))) \
        .when(F.col("copies") > 1, F.array(first, others)).otherwise(F.array(first))
    return judged.select(*RUN_COLUMNS, F.explode(entries).alias("entry")).select(*RUN_COLUMNS, "entry.*")


def coverage_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and bases per sample and status; the runs are written to one folder per status.

    The folder ``status=usable`` feeds modelling, the others are the quarantine.
    """
    runs, sheet = read_table(spark, data_dir, "coverage_runs"), read_table(spark, data_dir, "sample_sheet")
    path = os.path.join(output_dir(spark, "coverage_intake"), "runs")
    judged_runs(runs, sheet).write.partitionBy("status").parquet(path)
    bases = F.when(F.col("status") == "empty_interval", 0).otherwise((F.col("end") - F.col("start")) * F.col("copies"))
    written = spark.read.schema("sample string, contig string, start long, end long, value double, copies long, status string") \
        .parquet(path)
    counted = written.groupBy("sample", "status").agg(F.sum("copies").alias("runs"), F.sum(bases).alias("bases"))
    absent = sheet.select(F.col("sample_id").alias("sample")).where("sample IS NOT NULL").distinct() \
        .join(counted.select("sample").distinct(), "sample", "left_anti")
    return counted.unionByName(absent.select("sample", F.lit("no_coverage").alias("status"), F.lit(0).cast("long").alias("runs"),
                                             F.lit(0).cast("long").alias("bases")))


def near_tie_ranks(signal: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """``rank`` of every distinct value within its group, and its rows ``n``; values equal but for rounding share their mean position."""
    counts = signal.groupBy(group_col, value_col).agg(F.count("*").alias("n"))
    stepped = prefix_extremes(counts, [group_col], value_col, True, {"lower": (value_col, "max")}, inclusive=False)
    gap = F.col(value_col) - F.col("lower") > ROUNDING * F.greatest(F.abs(value_col), F.abs("lower"))
    placed = cut_lineage(prefix_sums(stepped.withColumn("step", F.coalesce(gap, F.lit(True)).cast("long")), [group_col],
                                     value_col, True, ["n", "step"]))
    ties = placed.groupBy(group_col, "cum_step").agg((F.max("cum_n") - (F.sum("n") - 1) / 2).alias("rank"))
    return placed.join(ties, [group_col, "cum_step"]).select(group_col, value_col, "rank", "n")


def sample_signal_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of every two samples' tile means around gene starts.

    Ranks are gathered to one vector per tile, with an entry per sample; Spark's correlation then
    adds up products per task, so only a samples x samples matrix reaches the driver.
    """
    means = cut_lineage(coverage_tile_means_job(spark, data_dir))
    ranks = cut_lineage(near_tie_ranks(means, "sample", "mean"))
    spread = {r["sample"]: r["low"] < r["high"] for r in
              ranks.groupBy("sample").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).collect()}
    samples = sorted(spread)
    tiles = cut_lineage(look_up(means, ranks, ["sample", "mean"], "rank", "n").groupBy(*TILE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("sample", "rank"))).alias("ranks"))
        .select(array_to_vector(F.transform("ranks", lambda r: r["rank"])).alias("ranks")))
    n = tiles.count()
    rho = Correlation.corr(tiles, "ranks").first()[0].toArray() if n > 1 else None
    pairs = [(a, b, n, max(-1.0, min(1.0, float(rho[i, j]))) if n > 1 and spread[a] and spread[b] else None)
             for i, a in enumerate(samples) for j, b in enumerate(samples) if i < j]
    return spark.createDataFrame(pairs, "sample_a string, sample_b string, n long, rho double")


COVERAGE_INTAKE_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN sample NOT IN (SELECT sample_id FROM sample_sheet WHERE sample_id IS NOT NULL) THEN 'unknown_sample'
                 WHEN "end" <= start THEN 'empty_interval'
                 WHEN isnan(value) OR isinf(value) OR value < 0 THEN 'bad_value' END AS fault,
         row_number() OVER (PARTITION BY sample, contig, start, "end", value) AS copy
  FROM coverage_runs),
single AS (
  SELECT *, max("end") OVER (PARTITION BY sample, contig ORDER BY start, "end", value
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached,
         min(start) OVER (PARTITION BY sample, contig ORDER BY start, "end", value
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next
  FROM marked WHERE fault IS NULL AND copy = 1),
judged AS (
  SELECT sample, start, "end", fault AS status FROM marked WHERE fault IS NOT NULL
  UNION ALL SELECT sample, start, "end", 'repeat' FROM marked WHERE fault IS NULL AND copy > 1
  UNION ALL SELECT sample, start, "end",
    CASE WHEN coalesce(reached > start, false) OR coalesce(next < "end", false) THEN 'overlap' ELSE 'usable' END FROM single)
SELECT sample, status, count(*) AS runs,
       CAST(sum(CASE WHEN status = 'empty_interval' THEN 0 ELSE "end" - start END) AS BIGINT) AS bases
FROM judged GROUP BY sample, status
UNION ALL
SELECT DISTINCT sample_id, 'no_coverage', 0, 0 FROM sample_sheet
WHERE sample_id IS NOT NULL AND sample_id NOT IN (SELECT sample FROM coverage_runs)
"""

SAMPLE_SIGNAL_CORRELATION_SQL = f"""
WITH means AS ({COVERAGE_TILE_MEANS_SQL}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY sample ORDER BY round(mean, 9))
            + (count(*) OVER (PARTITION BY sample, round(mean, 9)) - 1) / 2.0 AS position FROM means)
SELECT a.sample AS sample_a, b.sample AS sample_b, count(*) AS n,
       CASE WHEN stddev_pop(a.position) > 0 AND stddev_pop(b.position) > 0 THEN corr(a.position, b.position) END AS rho
FROM ranked a JOIN ranked b USING (contig, anchor, name, "offset") WHERE a.sample < b.sample
GROUP BY a.sample, b.sample
"""
