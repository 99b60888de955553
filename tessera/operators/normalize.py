"""Per-sample normalisation of tile signal and per-column scaling of region tables.

Per-sample (or per-feature) quantiles are exact and distributed
(``rank.group_quantiles``), and the statistics are joined back with a broadcast:
the statistics table has one row per sample, which is bounded by the sample
sheet, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.guards import collect_bounded
from tessera.operators.rank import group_quantiles

RPKM_SCALE = 1e9
UPPER_QUARTILE = 0.75
CLIP_QUANTILE = 0.995


class MissingLibrarySize(ValueError):
    """A selected sample has no library size (read total)."""


def covered_base_totals(runs: DataFrame) -> DataFrame:
    """Per-sample covered-base total and run count over distinct runs (NaN counts 0).

    A stand-in library size for samples without a read total. Copies share
    (sample, contig, start), so they are removed on that key first.
    """
    distinct = runs.dropDuplicates(["sample", "contig", "start"])
    value = F.nanvl(F.col("value"), F.lit(0.0))
    return distinct.groupBy("sample").agg(
        F.sum(value * (F.col("end") - F.col("start"))).alias("covered"),
        F.count(F.lit(1)).alias("runs"))


def library_sizes(sample_sheet: DataFrame, runs: DataFrame, samples: list[str], max_samples: int = 100_000) -> DataFrame:
    """``sample_id, total_reads`` of ``samples``; a sample without a read total gets its covered-base total.

    Only the runs of those samples are summed. Fails when a size is missing or not above 0 after that.
    """
    sheet = sample_sheet.where(F.col("sample_id").isin(samples)).select("sample_id", "total_reads").distinct()
    totals = {r.sample_id: r.total_reads for r in collect_bounded(sheet, max_samples, "sample sheet")}
    without = [s for s in samples if totals.get(s) is None]
    if without:
        stand_in = covered_base_totals(runs.where(F.col("sample").isin(without)))
        totals |= {r["sample"]: r.covered for r in collect_bounded(stand_in, max_samples, "covered totals")}
    missing = sorted(s for s in samples if not (totals.get(s) or 0) > 0)
    if missing:
        raise MissingLibrarySize(f"no library size (total_reads or coverage) for: {', '.join(missing)}")
    return sample_sheet.sparkSession.createDataFrame([(s, float(totals[s])) for s in samples],
                                                     "sample_id string, total_reads double")


def rpkm(means: DataFrame, sample_sheet: DataFrame, value_col: str = "mean", out_col: str = "rpkm") -> DataFrame:
    """Reads per kilobase per million: ``mean * 1e9 / total_reads`` (sample sheet broadcast)."""
    lib = F.broadcast(sample_sheet.select(F.col("sample_id").alias("sample"),
                                          F.col("total_reads").cast("double").alias("_lib")))
    scaled = means.join(lib, "sample").withColumn("_r", F.col(value_col) * F.lit(RPKM_SCALE) / F.col("_lib"))
    return scaled.drop("_lib", value_col).withColumnRenamed("_r", out_col)


def upper_quartile_factors(signal: DataFrame, value_col: str, group_col: str = "sample") -> DataFrame:
    """Exact 75th percentile (linear interpolation) of each group's values > 0; 1 when none."""
    stats = group_quantiles(signal, [group_col], value_col, {"uq": (UPPER_QUARTILE, True)})
    return stats.withColumn("uq", F.coalesce(F.col("uq"), F.lit(1.0)))


def approx_upper_quartile_factors(signal: DataFrame, value_col: str, group_col: str = "sample",
                                  rank_error: float = 0.001) -> DataFrame:
    """Upper-quartile factors from a quantile sketch: bounded memory for very large groups.

    The returned value is a value of the group whose rank is within
    ``rank_error * n`` of the exact 0.75 rank.
    """
    accuracy = int(2.0 / rank_error)
    positive = F.when(F.col(value_col) > 0, F.col(value_col))
    return signal.groupBy(group_col).agg(
        F.coalesce(F.percentile_approx(positive, UPPER_QUARTILE, accuracy), F.lit(1.0)).alias("uq"))


def _profile_stats(signal: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Per group: upper quartile of positives (1 when none), 99.5th percentile and minimum.

    Exact quantiles from ``rank.group_quantiles``: no group is held in one task,
    so a sample with a large share of all tiles does not bound executor memory.
    """
    stats = group_quantiles(signal, [group_col], value_col,
                            {"_uq": (UPPER_QUARTILE, True), "_p": (CLIP_QUANTILE, False), "_m": (0.0, False)})
    return stats.withColumn("_uq", F.coalesce(F.col("_uq"), F.lit(1.0)))


def outlier_clip(signal: DataFrame, value_col: str, group_col: str = "sample", out_col: str = "capped") -> DataFrame:
    """Scale by the group's upper quartile and cap at the 99.5th percentile of the scaled values.

    Percentiles commute with a positive per-group scale, so the cap of ``v/uq`` is
    ``p995(v)/uq`` and both come from a single aggregation pass. Nulls stay null.
    """
    stats = F.broadcast(_profile_stats(signal, value_col, group_col))
    out = signal.join(stats, group_col)
    capped = F.least(F.col(value_col) / F.col("_uq"), F.col("_p") / F.col("_uq"))
    return out.withColumn(out_col, F.when(F.col(value_col).isNotNull(), capped)).drop("_uq", "_p", "_m")


def _bounded(v: Column, uq: Column, p: Column, m: Column) -> Column:
    """(log1p(min(v/uq, p/uq)) - log1p(m/uq)) / (log1p(p/uq) - log1p(m/uq)); 0 when flat.

    Equal to upper-quartile scaling, capping at the 99.5th percentile, log1p and
    min-max in sequence, because each step is monotone per group.
    """
    lo = F.log1p(m / uq)
    hi = F.log1p(p / uq)
    x = F.log1p(F.least(v / uq, p / uq))
    return F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(F.lit(0.0))


def bounded_profile(signal: DataFrame, value_col: str, group_col: str = "sample", out_col: str = "value") -> DataFrame:
    """Upper quartile -> cap at 99.5 % -> log1p -> min-max to [0, 1], per group; nulls -> 0."""
    stats = F.broadcast(_profile_stats(signal, value_col, group_col))
    out = signal.join(stats, group_col)
    v = _bounded(F.col(value_col), F.col("_uq"), F.col("_p"), F.col("_m"))
    scaled = out.withColumn("_v", F.coalesce(v, F.lit(0.0))).drop("_uq", "_p", "_m", value_col)
    return scaled.withColumnRenamed("_v", out_col)


def log_profile(signal: DataFrame, value_col: str, out_col: str = "value") -> DataFrame:
    """ln(1 + v) and nothing else; nulls -> 0."""
    return signal.withColumn(out_col, F.coalesce(F.log1p(F.col(value_col)), F.lit(0.0)))


# ---------------------------------------------------------------- region tables (long form)

def scale_long_features(long: DataFrame, group_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Scale long (key..., feature, value) rows per feature, choosing the path from the global range.

    NaN counts as null. If every non-null value lies in [0, 1] the values are
    returned unchanged (nulls kept). Otherwise nulls become 0; with any negative
    value only per-feature min-max applies; else upper quartile, 99.5 % cap,
    log1p and min-max, per feature. A constant feature scales to 0.
    """
    v = F.nanvl(F.col(value_col), F.lit(None).cast("double"))
    long = long.withColumn(value_col, v)
    bounds = long.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or (lo >= 0.0 and hi <= 1.0):
        return long
    filled = long.withColumn(value_col, F.coalesce(F.col(value_col), F.lit(0.0)))
    if lo < 0.0:
        stats = F.broadcast(filled.groupBy(group_col).agg(F.min(value_col).alias("_mn"),
                                                          F.max(value_col).alias("_mx")))
        x = F.col(value_col)
        scaled = F.when(F.col("_mx") > F.col("_mn"), (x - F.col("_mn")) / (F.col("_mx") - F.col("_mn"))) \
            .otherwise(F.lit(0.0))
        return filled.join(stats, group_col).withColumn(value_col, scaled).drop("_mn", "_mx")
    stats = F.broadcast(_profile_stats(filled, value_col, group_col))
    scaled = _bounded(F.col(value_col), F.col("_uq"), F.col("_p"), F.col("_m"))
    return filled.join(stats, group_col).withColumn(value_col, scaled).drop("_uq", "_p", "_m")


def repair_features(long: DataFrame, value_col: str = "value", clip: bool = True) -> DataFrame:
    """Nulls and NaN -> 0, then clip to [0, 1] (when ``clip``)."""
    filled = F.coalesce(F.nanvl(F.col(value_col), F.lit(None).cast("double")), F.lit(0.0))
    if clip:
        filled = F.greatest(F.lit(0.0), F.least(F.lit(1.0), filled))
    return long.withColumn(value_col, filled)


def feature_check(long: DataFrame, split_col: str = "split", value_col: str = "value") -> DataFrame:
    """Per split: nulls over all features, min/max of the 0-filled values, values outside [0, 1]."""
    raw = F.nanvl(F.col(value_col), F.lit(None).cast("double"))
    filled = F.coalesce(raw, F.lit(0.0))
    return long.groupBy(split_col).agg(
        F.sum(F.when(raw.isNull(), 1).otherwise(0)).cast("long").alias("null_count"),
        F.min(filled).alias("min_value"), F.max(filled).alias("max_value"),
        F.sum(F.when((filled < 0) | (filled > 1), 1).otherwise(0)).cast("long").alias("clipped"))
