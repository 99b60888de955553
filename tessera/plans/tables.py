"""Table path: region tables (wide) and long per-sample region reductions to split feature tables.

Wide tables are unpivoted once to ``(region, feature, value)`` rows so the
schema stays fixed however many feature columns a table has; per-feature
statistics are then a ``groupBy(feature)`` and the global range decision one
small aggregate.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.names import region_key
from tessera.operators import normalize, rank, tables
from tessera.operators.reshape import pivot_long_mean
from tessera.operators.split import contig_holdout, single_split
from tessera.session import output_dir
from tessera.sources.tables import path_exists, read_table, write_table, written

log = logging.getLogger(__name__)

TARGET = "kx1_signal"
LABEL = "state"
EVAL_CONTIG, TEST_CONTIG = "chr8", "chr9"


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """region_table with exact copies removed (copies share their region key)."""
    return read_table(spark, data_dir, "region_table").dropDuplicates(["region"])


def region_features_long(df: DataFrame, target: str | None = TARGET) -> DataFrame:
    feats = tables.feature_columns(df, target)
    ids = [c for c in ("region", "contig", target) if c and c in df.columns]
    return tables.to_long(df, ids, feats)


# ------------------------------------------------------------------ jobs

def pivot_long_reduction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long region reduction to one averaged value per (region, sample) over the full grid."""
    long = read_table(spark, data_dir, "region_signal")
    value = tables.long_value_column(long)
    grid = pivot_long_mean(long, ["contig", "start", "end", "name"], "sample", value)
    return grid.select(region_key("contig", "start", "end").alias("region_key"), "name", "sample",
                       F.col(value).alias("value"))


def region_contig_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region key and contig of both region tables, from whichever coordinate columns exist."""
    wide = tables.with_region_and_contig(read_table(spark, data_dir, "region_table"))
    long = tables.with_region_and_contig(read_table(spark, data_dir, "region_signal"))
    return (wide.select(F.lit("region_table").alias("source"), "region", "contig")
            .unionByName(long.select(F.lit("region_signal").alias("source"), "region", "contig"))
            .distinct())


def scale_table_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature values of the region table, path chosen from the global value range."""
    long = region_features_long(distinct_regions(spark, data_dir))
    return normalize.scale_long_features(long, "feature", "value").select("region", "feature", "value")


def validate_split_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-split feature report (nulls, range, out-of-range count); repaired rows are written."""
    long = region_features_long(distinct_regions(spark, data_dir))
    long = long.withColumn("split", single_split(F.col("contig"), EVAL_CONTIG, TEST_CONTIG))
    report = normalize.feature_check(long, "split", "value")
    out = output_dir(spark, "validate_split_features")
    write_table(normalize.repair_features(long, "value", clip=True), os.path.join(out, "features"), ["split"])
    return report


def contig_holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions assigned to train/eval/test by contig; one table written per split."""
    rows = contig_holdout(distinct_regions(spark, data_dir), [EVAL_CONTIG], [TEST_CONTIG])
    out = output_dir(spark, "contig_holdout_split")
    write_table(rows, out, ["split"])
    return spark.read.parquet(out).select("split", "region", "contig")


def long_table_model_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long reduction -> per-region sample features (scaled) with the region class as label, split by contig."""
    long = read_table(spark, data_dir, "region_signal")
    if not tables.is_long_layout(long):
        raise ValueError("region_signal is not in the long layout")
    value = tables.long_value_column(long)
    grid = pivot_long_mean(long, ["contig", "start", "end", "name"], "sample", value).withColumnRenamed(value, "value")
    scaled = normalize.scale_long_features(grid, "sample", "value")
    rows = scaled.select(single_split(F.col("contig"), EVAL_CONTIG, TEST_CONTIG).alias("split"),
                         region_key("contig", "start", "end").alias("region_key"),
                         F.col("name").alias("label"), "sample", "value")
    out = output_dir(spark, "long_table_model_splits")
    write_table(rows, out, ["split"])
    return spark.read.parquet(out).select("split", "region_key", "label", "sample", "value")


def wide_table_model_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide region table with target kx1_signal: infer features, scale, split by contig."""
    wide = read_table(spark, data_dir, "region_table")
    tables.require_target(wide, TARGET)
    long = region_features_long(wide.dropDuplicates(["region"]), TARGET)
    scaled = normalize.scale_long_features(long, "feature", "value")
    rows = scaled.select(single_split(F.col("contig"), EVAL_CONTIG, TEST_CONTIG).alias("split"),
                         "region", "feature", "value", TARGET)
    out = output_dir(spark, "wide_table_model_splits")
    write_table(rows, out, ["split"])
    return spark.read.parquet(out).select("split", "region", "feature", "value", TARGET)


def _move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Put ``src`` in place of ``dst``; only for folders written earlier in the same job."""
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(dst).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(jvm.org.apache.hadoop.fs.Path(dst), True)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not move {src} to {dst}")


def reload_splits(spark: SparkSession, folder: str, source: DataFrame, target: str, out: str) -> DataFrame:
    """Reload written split tables from ``folder``, repair feature nulls/NaN to 0, and write the
    repaired tables under ``out`` (a new folder of this run; ``folder`` is left as it is).

    A split table that is missing or lacks the target column is rebuilt from
    ``source`` (which carries a ``split`` column).
    """
    repaired = {}
    for s in ("train", "eval", "test"):
        path = os.path.join(folder, f"split={s}")
        # a partitioned write marks success at its root; separately written splits mark their own
        finished = (written(spark, folder) or written(spark, path)) and path_exists(spark, path)
        usable = finished and target in spark.read.parquet(path).columns
        if usable:
            df = spark.read.parquet(path)
        else:
            log.info("split %s missing or without target: rebuilding", s)
            df = source.where(F.col("split") == s).drop("split")
        feats = tables.feature_columns(df, target)
        fixed = df.select(*[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                       F.lit(0.0)).alias(c) if c in feats else F.col(c) for c in df.columns])
        write_table(fixed, os.path.join(out, f"split={s}"))
        repaired[s] = spark.read.parquet(os.path.join(out, f"split={s}")).withColumn("split", F.lit(s))
    return repaired["train"].unionByName(repaired["eval"]).unionByName(repaired["test"])


def reload_cached_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region table as split tables, then reload, repair and rewrite them (restart path)."""
    source = read_table(spark, data_dir, "region_table").withColumn(
        "split", single_split(F.col("contig"), EVAL_CONTIG, TEST_CONTIG))
    folder = output_dir(spark, "reload_cached_splits")
    written_splits, repaired = os.path.join(folder, "written"), os.path.join(folder, "repaired")
    write_table(source, written_splits, ["split"])
    # a restart may find a split written without its target column: it is rebuilt
    reload_splits(spark, written_splits, source, TARGET, repaired)
    # the repaired tables take the place of the splits this run wrote (both folders are its own)
    for s in ("train", "eval", "test"):
        _move_folder(spark, os.path.join(repaired, f"split={s}"), os.path.join(written_splits, f"split={s}"))
    reloaded = spark.read.parquet(written_splits)
    feats = tables.feature_columns(reloaded.drop("split"), TARGET)
    return tables.to_long(reloaded, ["split", "region"], feats).select("split", "region", "feature", "value")


def target_distribution_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, min, quartiles, max and mean of kx1_signal per split."""
    rows = contig_holdout(distinct_regions(spark, data_dir).where(F.col(TARGET).isNotNull()),
                          [EVAL_CONTIG], [TEST_CONTIG])
    v = F.col(TARGET)
    # each split holds a large share of all regions: exact quartiles without one task per split
    quartiles = rank.group_quantiles(rows, ["split"], TARGET,
                                     {"p25": (0.25, False), "p50": (0.5, False), "p75": (0.75, False)})
    simple = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
                                       F.avg(v).alias("mean"))
    return simple.join(quartiles, "split").select("split", "n", "min", "p25", "p50", "p75", "max", "mean")


def quantile_bin_edges(df: DataFrame, value_col: str, max_bins: int = 10) -> list[float]:
    """De-duplicated edges at 0, 1/q, ..., 1 with q = min(max_bins, n)."""
    n = df.where(F.col(value_col).isNotNull()).count()
    q = min(max_bins, n)
    if q == 0:
        return []
    edges = rank.exact_quantiles(df, value_col, [i / q for i in range(q + 1)])
    return sorted(set(edges))


def with_quantile_bins(df: DataFrame, value_col: str, max_bins: int = 10, out_col: str = "bin") -> DataFrame:
    """Bin = number of inner edges strictly below the value (right-closed bins, lowest in bin 0)."""
    edges = quantile_bin_edges(df, value_col, max_bins)
    inner = edges[1:-1]
    if not inner:
        return df.withColumn(out_col, F.lit(0))
    arr = F.array(*[F.lit(float(e)) for e in inner])
    count = F.aggregate(arr, F.lit(0), lambda acc, e: acc + F.when(e < F.col(value_col), 1).otherwise(0))
    return df.withColumn(out_col, count.cast("int"))


def target_decile_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile bin (up to ten, tied edges merged) of each region's kx1_signal."""
    rows = distinct_regions(spark, data_dir).where(F.col(TARGET).isNotNull()).select("region", TARGET)
    return with_quantile_bins(rows, TARGET).select("region", TARGET, "bin")
