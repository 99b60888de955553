"""Anchors and tiles: start sites of genes, sliding tiles around them, peaks as tiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def start_site_anchors(genes: DataFrame) -> DataFrame:
    """One anchor per (contig, anchor, gene_name) from gene intervals.

    The anchor of a '+' strand gene is its 0-based start; any other strand
    ('-', '.', ...) anchors at the half-open end. Lines agreeing on contig,
    anchor and name (nulls equal) collapse to one anchor.
    """
    anchored = genes.select(
        "contig",
        F.when(F.col("strand") == "+", F.col("start0")).otherwise(F.col("end0")).alias("anchor"),
        "gene_name", "strand")
    return anchored.groupBy("contig", "anchor", "gene_name").agg(F.min("strand").alias("strand"))


def dropped_anchor_repeats(genes: DataFrame, anchors: DataFrame) -> int:
    """Number of gene rows that collapsed into an existing anchor (logged)."""
    dropped = genes.count() - anchors.count()
    log.info("dropped %d repeated start-site anchors", dropped)
    return dropped


def sliding_tiles(anchors: DataFrame, window: int, step: int, tile: int,
                  anchor_col: str = "anchor") -> DataFrame:
    """Expand each anchor into ``window // step`` tiles of length ``tile``.

    Tile i starts at ``anchor - window // 2 + i * step``; offset is start - anchor.
    Nothing is clipped, so starts may be negative and tiles overlap when tile > step.
    The expansion is a narrow explode: no shuffle.
    """
    n = window // step if step > 0 else 0
    if n <= 0:
        return (anchors.where(F.lit(False))
                .withColumn("offset", F.lit(0).cast("long"))
                .withColumn("start", F.lit(0).cast("long")).withColumn("end", F.lit(0).cast("long")))
    i = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_i")
    exploded = anchors.select("*", i)
    start = F.col(anchor_col) - F.lit(window // 2) + F.col("_i") * F.lit(step)
    return (exploded.withColumn("start", start.cast("long"))
            .withColumn("end", (F.col("start") + F.lit(tile)).cast("long"))
            .withColumn("offset", (F.col("start") - F.col(anchor_col)).cast("long"))
            .drop("_i"))


def gene_start_tiles(genes: DataFrame, window: int = 2000, step: int = 250, tile: int = 1000) -> DataFrame:
    """Tiles around every start-site anchor: contig, anchor, name, offset, start, end, strand."""
    anchors = start_site_anchors(genes).withColumnRenamed("gene_name", "name")
    return sliding_tiles(anchors, window, step, tile).select(
        "contig", "anchor", "name", "offset", "start", "end", "strand")


def peak_tiles(peaks: DataFrame) -> DataFrame:
    """Each distinct peak line becomes one tile: offset = score, anchor = start - score."""
    lines = peaks.select("contig", "start", "end", "name", "score", "strand").distinct()
    return lines.select("contig", "start", "end", "name", F.col("score").cast("long").alias("offset"),
                        (F.col("start") - F.col("score")).cast("long").alias("anchor"), "strand")
