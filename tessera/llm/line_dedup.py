"""Removal of lines that spread over many sites.

Each line's sites are gathered in a HyperLogLog sketch, and sketches merge on the way to one row
per line. Where an estimate lies near the threshold, the line's sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: log2 of a sketch's registers: a standard error of about 3 %.
SKETCH_LOG2 = 10
#: Estimates within this share of the threshold are replaced by exact counts.
DOUBT = 0.15
#: Every character that counts as white space around a line, such as the carriage return of "\r\n".
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def line_key(line: Column) -> Column:
    """Hash of a line without the white space around it; null for an empty line."""
    trimmed = F.trim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, owner`` of the lines found on at least ``min_sites`` sites; ``lines`` has ``line, site, owner``.

    The owner is the smallest one: the document that keeps the line.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2))).alias("sites"), F.min("owner").alias("owner"))
    likely = spread.where(F.col("sites") >= min_sites * (1 - DOUBT))
    doubtful = F.col("sites") < min_sites * (1 + DOUBT)
    exact = lines.join(likely.where(doubtful).select("line"), "line", "left_semi") \
        .groupBy("line").agg(F.count_distinct("site").alias("exact_sites"))
    return likely.join(exact, "line", "left") \
        .where(F.coalesce("exact_sites", "sites") >= min_sites).select("line", "owner")


def remove_widespread_lines(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text",
                            site_col: str = "source") -> DataFrame:
    """``docs`` without cross-site boilerplate, plus ``removed_lines`` (their number).

    A line on ``min_sites`` sites or more stays in one document (the one whose hash is smallest) and
    goes from all others, be it a sentence or a single word. Empty lines stay, null texts stay null, a
    null site counts as one site, and equal rows are treated alike.
    """
    owner = F.xxhash64(F.col(id_col), F.col(text_col))
    lines = docs.select(owner.alias("owner"), F.xxhash64(site_col).alias("site"),
                        F.explode(F.split(text_col, "\n")).alias("line")) \
        .select("owner", "site", line_key(F.col("line")).alias("line")).where("line IS NOT NULL")
    spread = cut_lineage(widespread_lines(lines, min_sites))
    drops = lines.join(spread.withColumnRenamed("owner", "keeper"), "line").where("owner <> keeper") \
        .groupBy("owner").agg(F.collect_set("line").alias("__drops"))
    kept = F.filter(F.split(text_col, "\n"),
                    lambda line: ~F.coalesce(F.array_contains("__drops", line_key(line)), F.lit(False)))
    n_lines = F.size(F.split(text_col, "\n"))
    return docs.withColumn("__owner", owner).join(drops.withColumnRenamed("owner", "__owner"), "__owner", "left") \
        .withColumn("__kept", F.when(F.col("__drops").isNotNull(), kept)) \
        .withColumn("removed_lines", F.coalesce(n_lines - F.size("__kept"), F.lit(0)).cast("long")) \
        .withColumn(text_col, F.when(F.col("__kept").isNull(), F.col(text_col)).otherwise(F.array_join("__kept", "\n"))) \
        .select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines")
