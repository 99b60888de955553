"""Region files as job input: annotation and BED text whose malformed lines are set aside with a reason."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.tiling import gene_start_tiles, peak_tiles
from tessera.sources.annotation import ANNOTATION_SCHEMA, protein_coding_genes
from tessera.sources.bed import BED6_SCHEMA
from tessera.sources.tables import path_exists, write_table

LAYOUTS = {"annotation": ANNOTATION_SCHEMA, "bed": BED6_SCHEMA}
TILE_COLUMNS = ["contig", "anchor", "name", "offset", "start", "end", "strand"]


def checked_lines(lines: DataFrame, layout: str) -> DataFrame:
    """The fields of tab-separated lines (column ``value``), with the line and its ``status``.

    A line gets the first that applies: ``fields`` (wrong number of fields), ``number`` (a coordinate or score that is
    no whole number), ``interval`` (an end before the start, for BED also an empty interval), ``strand`` (none of
    + - .), else ``usable``. Only usable lines are sure to have all their fields. Comment lines (#) are no lines.
    """
    schema = LAYOUTS[layout]
    cells = F.split("value", "\t", -1)

    def read(i: int, field: T.StructField) -> Column:
        text = F.get(cells, F.lit(i))
        whole = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("long"))
        return (whole if field.dataType == T.LongType() else text).alias(field.name)

    fields = lines.where(~F.col("value").startswith("#")).select("value", F.size(cells).alias("_n"), *[read(i, f) for i, f in enumerate(schema)])
    numbers = [F.col(f.name).isNull() for f in schema if f.dataType == T.LongType()]
    no_number = numbers[0]
    for missing in numbers[1:]:
        no_number = no_number | missing
    backwards = F.col("end") < F.col("start") if layout == "annotation" else F.col("end") <= F.col("start")
    status = F.when(F.col("_n") != len(schema), "fields").when(no_number, "number").when(backwards, "interval") \
        .when(~F.col("strand").isin("+", "-", "."), "strand").otherwise("usable")
    return fields.withColumn("status", status).drop("_n")


def tiles_of(usable: DataFrame, layout: str) -> DataFrame:
    """Distinct tiles: around the start sites of protein-coding genes, or one for each BED line."""
    tiles = gene_start_tiles(protein_coding_genes(usable)) if layout == "annotation" else peak_tiles(usable)
    return tiles.select(*TILE_COLUMNS)


def take_in(spark: SparkSession, files: dict[str, str], out: str) -> DataFrame:
    """Check region files, given as ``{layout: path}``, and write their tiles and malformed lines under ``out``.

    Returns ``file, status, lines, tiles``: how many lines have each status, and how many tiles the usable ones make.
    """
    counts, tiles = [], []
    for layout, path in files.items():
        lines = checked_lines(spark.read.text(path), layout)
        write_table(lines.where("status <> 'usable'").select("value", "status"), os.path.join(out, layout, "malformed"))
        write_table(tiles_of(lines.where("status = 'usable'"), layout), os.path.join(out, layout, "tiles"))
        counts.append(lines.groupBy("status").agg(F.count("*").alias("lines")).withColumn("file", F.lit(layout)))
        tiles.append((layout, "usable", spark.read.parquet(os.path.join(out, layout, "tiles")).count()))
    table = counts[0]
    for more in counts[1:]:
        table = table.unionByName(more)
    made = spark.createDataFrame(tiles, "file string, status string, tiles long")
    return table.join(F.broadcast(made), ["file", "status"], "left") \
        .select("file", "status", "lines", F.coalesce("tiles", F.lit(0).cast("long")).alias("tiles"))


def tiles_from_files(spark: SparkSession, annotation: str, tiles_bed: str | None = None) -> DataFrame:
    """Tiles of the usable lines of a BED file if there is one, else those of the annotation."""
    layout, path = ("bed", tiles_bed) if tiles_bed and path_exists(spark, tiles_bed) else ("annotation", annotation)
    return tiles_of(checked_lines(spark.read.text(path), layout).where("status = 'usable'"), layout)
