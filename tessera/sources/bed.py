"""BED6 interval files: contig, start, end, name, score, strand (0-based, half-open)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BED6_SCHEMA = T.StructType([
    T.StructField("contig", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("strand", T.StringType()),
])


def read_bed(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("sep", "\t").option("comment", "#").option("header", "false")
            .schema(BED6_SCHEMA).csv(path))


def write_tiles_bed(tiles: DataFrame, path: str) -> None:
    """Write tiles as BED6 text with the tile offset in the score column."""
    (tiles.select("contig", "start", "end", F.coalesce("name", F.lit(".")).alias("name"),
                  F.col("offset").alias("score"), "strand")
     .write.mode("overwrite").option("sep", "\t").option("header", "false").csv(path))
