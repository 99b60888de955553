"""Genes that peaks may regulate: the nearest start sites of protein-coding genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.guards import broadcast_if_small
from tessera.operators.nearest import MAX_BROADCAST_POINTS, nearest_points
from tessera.operators.tiling import start_site_anchors
from tessera.plans.signal import genes
from tessera.plans.signal_sql import _ANCHORS
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

PEAK_COLUMNS = ["contig", "start", "end", "name", "score", "strand"]

#: Every peak against every start site of its contig.
PEAK_GENE_LINKS_SQL = "WITH " + _ANCHORS.strip() + """,
peak_lines AS (SELECT DISTINCT contig, start, "end", name, score, strand FROM peaks),
pairs AS (
  SELECT l.*, a.anchor, a.gene_name, greatest(0, l.start - a.anchor, a.anchor - l."end" + 1) AS distance
  FROM peak_lines l LEFT JOIN anchors a ON a.contig = l.contig
)
SELECT contig, start, "end", name, score, strand, anchor, gene_name, CASE WHEN anchor IS NOT NULL THEN distance END AS distance
FROM pairs
QUALIFY anchor IS NULL OR distance = min(distance) OVER (PARTITION BY contig, start, "end", name, score, strand)
"""


def peak_gene_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct peak line with the gene starts nearest to it on its contig, and their distance.

    Genes at the same smallest distance all stay. A peak on a contig without gene starts keeps one row with nulls.
    """
    starts = cut_lineage(start_site_anchors(genes(spark, data_dir)).select("contig", "anchor", "gene_name"))
    peaks = cut_lineage(read_table(spark, data_dir, "peaks").select(*PEAK_COLUMNS).distinct())
    # peaks of the same place share their links
    places = nearest_points(peaks.select("contig", "start", "end").distinct(), starts)
    named = places.join(broadcast_if_small(starts, MAX_BROADCAST_POINTS), ["contig", "anchor"], "left")
    return peaks.join(named, ["contig", "start", "end"]).select(*PEAK_COLUMNS, "anchor", "gene_name", F.col("distance"))
