"""Interval path: annotation and coverage runs to normalised tile signal and split feature tables.

Stage order: annotation lines -> protein-coding genes -> start-site anchors ->
sliding tiles -> coverage reduced onto tiles (binned range join) -> RPKM ->
per-sample normalisation -> region rows -> contig hold-out split.

Every ``*_job(spark, data_dir)`` reads the tables it needs from ``data_dir``,
writes its stage outputs under a fresh folder of the shared work folder, and
returns its result as a DataFrame.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.guards import broadcast_if_small, collect_bounded
from tessera.functions.names import feature_column_name
from tessera.operators import normalize, reshape, samples, tiling
from tessera.operators.rangejoin import tile_means
from tessera.operators.split import single_split
from tessera.session import cut_lineage, output_dir
from tessera.sources.annotation import protein_coding_genes
from tessera.sources.bed import read_bed, write_tiles_bed
from tessera.sources.stages import reuse_or_build
from tessera.sources.tables import read_table, table_path, table_paths, write_table

log = logging.getLogger(__name__)

TILE_KEYS = ["contig", "anchor", "name", "offset"]
REGION_KEYS = ["contig", "anchor", "name"]
#: Read with its types: names made of digits would else come back as numbers.
SPLIT_SCHEMA = "contig string, anchor long, name string, column string, value double, is_target boolean, split string"
TARGET_MARK = "KX1"
EXCLUDED_MARKS = ("XB7C", "YM2N")
ASSAYS = ("CAT", "ChIP", "CM")
EVAL_CONTIG, TEST_CONTIG = "chr8", "chr9"
MAX_SAMPLES = 100_000
#: Feature columns that a region is filled up with at once.
BLOCK_COLUMNS = 1000
#: Feature rows that one task fills in and writes.
TASK_FEATURES = 5_000_000
#: More blocks than these are many enough to be shuffled on.
MAX_BROADCAST_BLOCKS = 1000


# ------------------------------------------------------------------ building blocks

def genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return protein_coding_genes(read_table(spark, data_dir, "gene_models"))


def gene_tiles(spark: SparkSession, data_dir: str, window: int = 2000, step: int = 250, tile: int = 1000) -> DataFrame:
    return tiling.gene_start_tiles(genes(spark, data_dir), window, step, tile)


def coverage_samples(runs: DataFrame) -> list[str]:
    rows = collect_bounded(runs.select("sample").distinct(), MAX_SAMPLES, "coverage samples")
    return sorted(r.sample for r in rows)


def selected_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet = read_table(spark, data_dir, "sample_sheet")
    return samples.eligible_samples(sheet, TARGET_MARK, ASSAYS, EXCLUDED_MARKS, min_target=1, min_features=3)


def samples_with_library_size(spark: SparkSession, data_dir: str, runs: DataFrame) -> list[str]:
    """Samples present in the coverage runs and in the sheet with a read total."""
    sheet = read_table(spark, data_dir, "sample_sheet").where(F.col("total_reads").isNotNull())
    present = set(coverage_samples(runs))
    rows = collect_bounded(sheet.select("sample_id").distinct(), MAX_SAMPLES, "sample sheet")
    return sorted(r.sample_id for r in rows if r.sample_id in present)


def rpkm_tiles(spark: SparkSession, data_dir: str, sample_list: list[str], tiles: DataFrame | None = None,
               keys: list[str] | None = None) -> DataFrame:
    """RPKM of every (tile, sample) for ``sample_list``; fails if one has no library size."""
    runs = read_table(spark, data_dir, "coverage_runs")
    sizes = normalize.library_sizes(read_table(spark, data_dir, "sample_sheet"), runs, sample_list)
    tiles = gene_tiles(spark, data_dir) if tiles is None else tiles
    means = tile_means(tiles, runs, sample_list, keys or TILE_KEYS)
    return normalize.rpkm(means, sizes, "mean", "rpkm")


def selected_sample_list(spark: SparkSession, data_dir: str) -> tuple[list[str], list[str]]:
    """(all selected samples, target samples) of the eligible cell types."""
    rows = collect_bounded(selected_samples(spark, data_dir), MAX_SAMPLES, "selected samples")
    return sorted(r.sample_id for r in rows), sorted(r.sample_id for r in rows if r.role == "target")


def normalised_signal(rpkm: DataFrame) -> DataFrame:
    return normalize.bounded_profile(rpkm, "rpkm", "sample", "value")


# ------------------------------------------------------------------ jobs

def parse_gene_annotation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protein-coding gene intervals, 0-based half-open, with parsed name and type."""
    return genes(spark, data_dir)


def tss_anchors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One start-site anchor per (contig, anchor, gene name); logs how many repeats were dropped."""
    g = genes(spark, data_dir)
    anchors = tiling.start_site_anchors(g)
    tiling.dropped_anchor_repeats(g, anchors)
    return anchors.select("contig", "anchor", "gene_name", "strand")


def tss_tile_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight 1 kb tiles every 250 bp around each start site; also written as BED6 (score = offset)."""
    tiles = gene_tiles(spark, data_dir)
    out = output_dir(spark, "tss_tile_windows")
    write_tiles_bed(tiles, os.path.join(out, "tiles.bed"))
    return tiles


def sliding_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty 100 bp tiles every 100 bp around each distinct peak start."""
    anchors = (read_table(spark, data_dir, "peaks").select("contig", F.col("start").alias("anchor")).distinct())
    return tiling.sliding_tiles(anchors, window=3000, step=100, tile=100).select(
        "contig", "anchor", "offset", "start", "end")


def peak_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak lines as single tiles (offset = score, anchor = start - score)."""
    return tiling.peak_tiles(read_table(spark, data_dir, "peaks"))


def coverage_tile_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coverage of every sample in the runs over every gene-start tile."""
    runs = read_table(spark, data_dir, "coverage_runs")
    return tile_means(gene_tiles(spark, data_dir), runs, coverage_samples(runs), TILE_KEYS)


PEAK_KEYS = ["contig", "anchor", "name", "offset", "strand", "peak_end"]


def peak_tile_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coverage of every sample in the runs over every distinct peak interval.

    Peaks stand in for gene-start tiles (one tile per peak line, offset = score);
    this is the peak path's range-join reduction, which needs no library size.
    """
    runs = read_table(spark, data_dir, "coverage_runs")
    tiles = tiling.peak_tiles(read_table(spark, data_dir, "peaks")).withColumn("peak_end", F.col("end"))
    means = tile_means(tiles, runs, coverage_samples(runs), PEAK_KEYS)
    return means.select("contig", (F.col("anchor") + F.col("offset")).alias("start"), F.col("peak_end").alias("end"),
                        "name", F.col("offset").alias("score"), "strand", "sample", "mean")


def library_size_proxy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered-base totals per sample: a stand-in library size."""
    return normalize.covered_base_totals(read_table(spark, data_dir, "coverage_runs"))


def rpkm_signal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RPKM per tile for samples in both the runs and the sheet; fails if one has no read total."""
    runs = read_table(spark, data_dir, "coverage_runs")
    sheet_rows = collect_bounded(read_table(spark, data_dir, "sample_sheet").select("sample_id"),
                                 MAX_SAMPLES, "sample sheet")
    present = set(coverage_samples(runs))
    both = sorted(r.sample_id for r in sheet_rows if r.sample_id in present)
    return rpkm_tiles(spark, data_dir, both).select(*TILE_KEYS, "sample", "rpkm")


def _rpkm_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "coverage_runs")
    return rpkm_tiles(spark, data_dir, samples_with_library_size(spark, data_dir, runs))


def upper_quartile_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-sample upper-quartile factor of non-zero RPKM (1 when none)."""
    return normalize.upper_quartile_factors(cut_lineage(_rpkm_with_totals(spark, data_dir)), "rpkm")


def approx_upper_quartile_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based upper-quartile factors, within 0.001 n of the exact rank."""
    return normalize.approx_upper_quartile_factors(_rpkm_with_totals(spark, data_dir), "rpkm")


def bounded_signal_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded [0, 1] profile of every sample with a read total.

    The RPKM matrix feeds both the per-sample statistics and the final
    projection, so it is cut from the range join's lineage once.
    """
    rpkm = cut_lineage(_rpkm_with_totals(spark, data_dir))
    return normalised_signal(rpkm).select(*TILE_KEYS, "sample", "value")


def log_signal_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + RPKM) of every sample with a read total."""
    return normalize.log_profile(_rpkm_with_totals(spark, data_dir), "rpkm").select(*TILE_KEYS, "sample", "value")


def _selected_rpkm(spark: SparkSession, data_dir: str, out: str | None = None,
                   tiles: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    selected, targets = selected_sample_list(spark, data_dir)
    raw = rpkm_tiles(spark, data_dir, selected, tiles)
    if out is not None:
        # the raw matrix is a stage output and cuts the lineage of the range join
        path = os.path.join(out, "rpkm")
        write_table(raw, path)
        raw = spark.read.parquet(path)
    return raw, targets


def sample_tile_outlier_clip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-quartile-scaled tile signal capped at each sample's 99.5th percentile."""
    raw, _ = _selected_rpkm(spark, data_dir)
    return normalize.outlier_clip(cut_lineage(raw), "rpkm", "sample", "capped").select(
        *TILE_KEYS, "sample", "capped")


def tile_signal_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected samples reduced onto gene-start tiles and normalised to [0, 1]; raw and scaled written."""
    out = output_dir(spark, "tile_signal_matrix")
    raw, _ = _selected_rpkm(spark, data_dir, out)
    scaled = normalised_signal(raw).select(*TILE_KEYS, "sample", "value")
    path = os.path.join(out, "signal")
    write_table(scaled, path, ["contig"])
    return spark.read.schema(scaled.schema).parquet(path).select(*TILE_KEYS, "sample", "value")


def regions_by_tile_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per region, ordered by sample then offset."""
    raw, _ = _selected_rpkm(spark, data_dir)
    return reshape.regions_by_offset(cut_lineage(normalised_signal(cut_lineage(raw))), REGION_KEYS)


def target_tile_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and target sample: mean of its tile values."""
    raw, targets = _selected_rpkm(spark, data_dir)
    signal = normalised_signal(cut_lineage(raw)).where(F.col("sample").isin(targets))
    return reshape.tile_means_per_region(signal, REGION_KEYS, "target")


def model_rows(signal: DataFrame, targets: list[str], region_keys: list[str]) -> DataFrame:
    """Long model rows: one per feature column '{sample}_{offset}' and one per target sample (tile mean)."""
    features = (signal.where(~F.col("sample").isin(targets))
                .select(*region_keys, feature_column_name("sample", "offset").alias("column"),
                        "value", F.lit(False).alias("is_target")))
    target_rows = (reshape.tile_means_per_region(signal.where(F.col("sample").isin(targets)), region_keys, "value")
                   .select(*region_keys, F.col("sample").alias("column"), "value", F.lit(True).alias("is_target")))
    return features.unionByName(target_rows)


def split_and_repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contig split, feature null fill and [0, 1] clip; returns (rows, per-split feature report)."""
    rows = rows.withColumn("split", single_split(F.col("contig"), EVAL_CONTIG, TEST_CONTIG))
    report = normalize.feature_check(rows.where(~F.col("is_target")), "split", "value")
    repaired = rows.withColumn("value", F.when(F.col("is_target"), F.col("value")).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.col("value"), F.lit(0.0))))))
    return repaired, report


def _write_splits(rows: DataFrame, folder: str) -> None:
    # regions repeat the same long list of columns, which zstd finds and the default codec does not
    rows.write.option("compression", "zstd").partitionBy("split").parquet(folder)


def tss_model_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full interval data stage: gene-start tiles, features and targets per region, split by contig.

    Written splits are reused on a rerun with the same inputs and parameters.
    """
    return model_splits(spark, data_dir).select("split", *REGION_KEYS, "column", "value")


def model_splits(spark: SparkSession, data_dir: str, tiles_bed: str | None = None) -> DataFrame:
    """Long rows of the interval data stage: split, region, column, value and ``is_target``.

    ``tiles_bed`` names a BED file whose lines (offset in the score) serve as tiles instead of those around gene starts.
    """
    def build(folder: str) -> None:
        tiles = tiling.peak_tiles(read_bed(spark, tiles_bed)) if tiles_bed else None
        # selection first: fails early when no sample matches the assay list
        raw, targets = _selected_rpkm(spark, data_dir, os.path.join(folder, "stage"), tiles)
        rows, report = split_and_repair(model_rows(normalised_signal(raw), targets, REGION_KEYS))
        for r in report.collect():
            log.info("split %s: %d null features, %d outside [0, 1]", r.split, r.null_count, r.clipped)
        _write_splits(rows, os.path.join(folder, "splits"))

    params = {"window": 2000, "step": 250, "tile": 1000, "target": TARGET_MARK, "excluded": EXCLUDED_MARKS, "assays": ASSAYS,
              "eval": EVAL_CONTIG, "test": TEST_CONTIG}
    inputs = [tiles_bed or table_path(data_dir, "gene_models"), *table_paths(data_dir, "coverage_runs", "sample_sheet")]
    folder = reuse_or_build(spark, "tss_model_splits", inputs, params, build)
    return spark.read.schema(SPLIT_SCHEMA).parquet(os.path.join(folder, "splits"))


def peak_model_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data stage with peak intervals as tiles: one tile per distinct peak line, features per sample."""
    tiles = tiling.peak_tiles(read_table(spark, data_dir, "peaks"))
    reshape.assert_unique(tiles, REGION_KEYS + ["offset"], "peak tiles")
    _, targets = selected_sample_list(spark, data_dir)
    out = output_dir(spark, "peak_model_splits")
    raw, targets = _selected_rpkm(spark, data_dir, os.path.join(out, "stage"), tiles)
    rows, report = split_and_repair(cut_lineage(model_rows(normalised_signal(raw), targets, REGION_KEYS)))
    for r in report.collect():
        log.info("split %s: %d null features, %d outside [0, 1]", r.split, r.null_count, r.clipped)
    _write_splits(filled_features(rows).unionByName(rows.where("is_target")), os.path.join(out, "splits"))
    return spark.read.schema(SPLIT_SCHEMA).parquet(os.path.join(out, "splits")).select("split", *REGION_KEYS, "column", "value")


def filled_features(rows: DataFrame) -> DataFrame:
    """Feature rows of every region for every feature column of ``rows``: 0 for an offset that only other regions have.

    Offsets of peaks differ, so nearly all of these rows are filled in. Only what a region has is shuffled; it meets the
    columns in blocks, so that no task or driver holds all of them.
    """
    columns = rows.where("NOT is_target").select("column").distinct()
    n_columns = columns.count()
    n_blocks = n_columns // BLOCK_COLUMNS + 1
    blocks = columns.groupBy(F.pmod(F.xxhash64("column"), F.lit(n_blocks)).alias("block")).agg(F.collect_list("column").alias("columns"))
    n_tasks = rows.select(*REGION_KEYS).distinct().count() * n_columns // TASK_FEATURES + 1
    held = F.map_from_entries(F.collect_list(F.when(~F.col("is_target"), F.struct("column", "value"))))
    return rows.repartition(n_tasks, *REGION_KEYS).groupBy(*REGION_KEYS, "split").agg(held.alias("held")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))) \
        .join(broadcast_if_small(blocks, MAX_BROADCAST_BLOCKS), "block") \
        .select(*REGION_KEYS, "held", "split", F.explode("columns").alias("column")) \
        .select(*REGION_KEYS, "column", F.coalesce(F.element_at("held", F.col("column")), F.lit(0.0)).alias("value"),
                F.lit(False).alias("is_target"), "split")
