"""Gene annotation lines (GTF-style) and their parsed gene intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a GTF line, in file order.
ANNOTATION_SCHEMA = T.StructType([
    T.StructField("contig", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("score", T.StringType()),
    T.StructField("strand", T.StringType()),
    T.StructField("frame", T.StringType()),
    T.StructField("attributes", T.StringType()),
])


def read_annotation_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated annotation file (``#`` comments, no header, no quoting)."""
    return (spark.read.option("sep", "\t").option("comment", "#").option("quote", "")
            .option("header", "false").schema(ANNOTATION_SCHEMA).csv(path))


def attribute(attributes: Column | str, key: str) -> Column:
    """Double-quoted value of the first ``key "value"`` pair, null when the key is absent."""
    col = F.col(attributes) if isinstance(attributes, str) else attributes
    pattern = rf'(^|;)\s*{key} "([^"]*)"'
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 2))


def protein_coding_genes(lines: DataFrame, feature: str = "gene",
                         gene_type: str = "protein_coding") -> DataFrame:
    """Gene lines of one type as 0-based half-open intervals.

    Annotation coordinates are 1-based and end-inclusive, so ``start0 = start - 1``
    and ``end0 = end``. Repeated identical lines collapse to one row.
    """
    genes = (lines.where(F.col("feature") == feature)
             .select("contig", "start", "end", "strand",
                     attribute("attributes", "gene_name").alias("gene_name"),
                     attribute("attributes", "gene_type").alias("gene_type"))
             .where(F.col("gene_type") == gene_type))
    return (genes.select("contig", (F.col("start") - 1).alias("start0"), F.col("end").alias("end0"),
                         "strand", "gene_name", "gene_type")
            .distinct())
