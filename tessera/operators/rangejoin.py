"""Interval-overlap reduction of coverage runs onto tiles (a binned range join).

Spark has no interval join; a bare inequality join plans a nested-loop join.
Both sides are expanded to fixed-width genome bins and equi-joined on
(contig, bin), so Spark can use a hash join (broadcast when the tile side is
provably small, shuffled otherwise). A pair of intervals that shares several
bins is kept only in its first shared bin, ``max(first_bin_tile, first_bin_run)``,
so every overlap is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.guards import broadcast_if_small

# Tile tables above this many rows are shuffle-joined instead of broadcast.
BROADCAST_TILE_ROWS = 2_000_000
#: Rows for each task that removes copies, joins or adds up: the number of tasks follows the data, so a task's memory does not.
TASK_ROWS = 150_000
#: Sums for each task that gathers them by tile.
TASK_SUMS = 100_000
#: Genome bins in a zone. A sample's runs in a zone meet in one task, so few tasks see the same tile and sample.
ZONE_BINS = 16


def _bin(col: Column, width: int) -> Column:
    # floor division that stays correct for negative coordinates
    return ((col - F.pmod(col, F.lit(width))) / F.lit(width)).cast("long")


def _with_bins(df: DataFrame, width: int, prefix: str) -> DataFrame:
    first = _bin(F.col(f"{prefix}start"), width)
    last = _bin(F.col(f"{prefix}end") - 1, width)
    return (df.withColumn(f"{prefix}bin0", first)
            .withColumn("bin", F.explode(F.sequence(first, last))))


def overlap_pairs(tiles: DataFrame, runs: DataFrame, bin_width: int = 1000,
                  broadcast_rows: int = BROADCAST_TILE_ROWS, keep: tuple[str, ...] = (), n_tasks: int = 0) -> DataFrame:
    """Overlapping (tile, run) pairs with the overlapping base count.

    ``tiles`` needs contig, start, end (0-based half-open); ``runs`` needs contig,
    start, end, sample, value. Output: every tile column, plus sample, run_start,
    value, ``overlap`` (> 0) and the columns of ``runs`` named in ``keep``. With ``n_tasks``, both sides are
    dealt to so many tasks by contig and genome bin, and the output has that ``bin``.
    """
    t = tiles.select(*[F.col(c) for c in tiles.columns],
                     F.col("start").alias("t_start"), F.col("end").alias("t_end"))
    t = _with_bins(t.where(F.col("t_end") > F.col("t_start")), bin_width, "t_")
    r = runs.select(F.col("contig").alias("r_contig"), F.col("sample"), F.col("start").alias("r_start"),
                    F.col("end").alias("r_end"), F.col("value"), *keep)
    r = _with_bins(r.where(F.col("r_end") > F.col("r_start")), bin_width, "r_").withColumnRenamed("bin", "r_bin")
    if n_tasks:
        t, r = t.repartition(n_tasks, "contig", "bin"), r.repartition(n_tasks, "r_contig", "r_bin")
    else:
        t = broadcast_if_small(t, broadcast_rows)
    joined = r.join(t, (F.col("r_contig") == F.col("contig")) & (F.col("r_bin") == F.col("bin")))
    overlap = F.least("t_end", "r_end") - F.greatest("t_start", "r_start")
    first_shared = F.greatest(F.col("t_bin0"), F.col("r_bin0"))
    return (joined.where((overlap > 0) & (F.col("r_bin") == first_shared))
            .select(*tiles.columns, "sample", F.col("r_start").alias("run_start"),
                    "value", overlap.alias("overlap"), *keep, *(["bin"] if n_tasks else [])))


def near_tiles(runs: DataFrame, tiles: DataFrame, bin_width: int, broadcast_rows: int, n_tasks: int) -> DataFrame:
    """Runs that share a genome bin with a tile, once per shared bin. ``n_tasks`` look them up if the bins are too many to broadcast."""
    touched = _with_bins(tiles.where(F.col("end") > F.col("start")).select("contig", "start", "end"), bin_width, "") \
        .select("contig", "bin").distinct()
    binned = _with_bins(runs, bin_width, "")
    if touched.limit(broadcast_rows + 1).count() <= broadcast_rows:
        touched = F.broadcast(touched)
    else:
        binned, touched = (df.repartition(n_tasks, "contig", "bin") for df in (binned, touched))
    return binned.join(touched, ["contig", "bin"], "left_semi").select(*runs.columns)


def tile_sample_grid(tiles: DataFrame, samples: list[str]) -> DataFrame:
    """Every tile paired with every sample of a small, collected sample list."""
    return tiles.withColumn("sample", F.explode(F.array(*[F.lit(s) for s in samples])))


def tile_means(tiles: DataFrame, runs: DataFrame, samples: list[str], tile_keys: list[str],
               bin_width: int = 1000, broadcast_rows: int = BROADCAST_TILE_ROWS) -> DataFrame:
    """Mean per-base coverage of each sample over each tile.

    ``sum(value * overlap) / tile length`` over the sample's runs; uncovered bases
    count 0 and a run repeated exactly (same sample, contig, start) counts once.
    NaN values count 0. Every (tile, sample) of the grid is returned, 0 without overlap.
    Output: tile_keys, sample, mean.
    """
    clean = runs.select("sample", "contig", "start", "end",
                        F.nanvl(F.col("value"), F.lit(0.0)).alias("value"))
    clean = clean.where(F.col("sample").isin(samples) & (F.col("value") != 0) & (F.col("end") > F.col("start")))
    # runs far from every tile go first; runs of one sample and contig that share a start are exact
    # copies, of which one is kept before the join, so (tile, run) pairs need no dedup
    zone = F.xxhash64("contig", _bin(F.col("start"), bin_width * ZONE_BINS), "sample").alias("_zone")
    run_tasks = runs.count() // TASK_ROWS + 1
    clean = near_tiles(clean, tiles, bin_width, broadcast_rows, run_tasks).select("*", zone) \
        .repartition(run_tasks, "_zone").dropDuplicates(["_zone", "sample", "contig", "start"])
    keyed = tiles.select(*tile_keys, "start", "end", (F.col("end") - F.col("start")).alias("_len"))
    bins = F.when(F.col("end") > F.col("start"), _bin(F.col("end") - 1, bin_width) - _bin(F.col("start"), bin_width) + 1)
    n_tiles, n_binned = tiles.agg(F.count("*"), F.coalesce(F.sum(bins), F.lit(0))).first()
    # tiles go to where the runs are, or if they are too many, both meet by genome bin; the sums of a task need no other shuffle
    if n_binned <= broadcast_rows:
        place, pairs = "_zone", overlap_pairs(keyed, clean, bin_width, broadcast_rows, ("_zone",))
    else:
        place, pairs = "bin", overlap_pairs(keyed, clean, bin_width, broadcast_rows, (), run_tasks)
    contribution = F.col("value") * F.col("overlap") / F.col("_len")
    parts = pairs.groupBy(place, *tile_keys, "sample").agg(F.sum(contribution).alias("mean")).drop(place)
    # a tile gathers its sums in one row and meets the samples last, so no task holds or moves the whole grid
    sum_tasks = n_tiles * len(samples) // TASK_SUMS + 1
    sums = keyed.select(*tile_keys, F.lit(None).cast("string").alias("sample"), F.lit(None).cast("double").alias("mean")) \
        .unionByName(parts).repartition(sum_tasks, *tile_keys).groupBy(*tile_keys, "sample").agg(F.sum("mean").alias("mean"))
    found = F.when(F.col("sample").isNotNull(), F.struct("sample", "mean"))
    tile_rows = sums.groupBy(*tile_keys).agg(F.map_from_entries(F.collect_list(found)).alias("found"))
    return tile_sample_grid(tile_rows, samples).select(
        *tile_keys, "sample", F.coalesce(F.element_at("found", F.col("sample")), F.lit(0.0)).alias("mean"))
