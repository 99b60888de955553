"""Region tables: layout detection, feature inference, long form and region keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.names import contig_of_region, region_key

LONG_REQUIRED = ("sample", "contig", "start", "end", "name")
LONG_VALUE_COLUMNS = ("mean", "value")
METADATA_COLUMNS = ("contig", "start", "end", "region", "name", "strand")


class MissingTarget(ValueError):
    """The target column is not in the table."""


class NoRegionContig(ValueError):
    """No row carries a 'contig:start-end' region text to take the contig from."""


def is_long_layout(df: DataFrame) -> bool:
    """Long per-sample reduction when the key columns and a value column are present."""
    cols = set(df.columns)
    return set(LONG_REQUIRED) <= cols and any(c in cols for c in LONG_VALUE_COLUMNS)


def long_value_column(df: DataFrame) -> str:
    """'mean' whenever it exists, else 'value'."""
    return "mean" if "mean" in df.columns else "value"


def feature_columns(df: DataFrame, target: str | None, exclude: tuple[str, ...] = METADATA_COLUMNS) -> list[str]:
    """Numeric (or boolean) columns other than the target and the metadata names, in table order."""
    out = []
    for f in df.schema.fields:
        numeric = isinstance(f.dataType, (T.NumericType, T.BooleanType))
        if numeric and f.name != target and f.name not in exclude:
            out.append(f.name)
    if not out:
        raise ValueError("no numeric feature columns")
    return out


def require_target(df: DataFrame, target: str) -> None:
    if target not in df.columns:
        raise MissingTarget(f"target column {target!r} is not in the table")


def to_long(df: DataFrame, ids: list[str], features: list[str], name_col: str = "feature",
            value_col: str = "value") -> DataFrame:
    """Unpivot feature columns to (ids..., feature, value) rows as doubles (narrow, no shuffle)."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features])
    return cast.unpivot(ids, features, name_col, value_col)


def with_region_and_contig(df: DataFrame) -> DataFrame:
    """Add ``region`` and ``contig`` from whichever coordinate columns exist.

    A 'region' column is kept as given; otherwise it is built from contig, start
    and end. A missing contig is the text of the region before the first ':'; if
    no row has a ':' the job fails.
    """
    cols = set(df.columns)
    if "region" not in cols:
        if not {"contig", "start", "end"} <= cols:
            raise ValueError("need a region column or contig, start and end")
        df = df.withColumn("region", region_key("contig", "start", "end"))
    if "contig" not in cols:
        if "Chromosome" in cols:
            return df.withColumn("contig", F.col("Chromosome"))
        if df.where(F.col("region").contains(":")).isEmpty():
            raise NoRegionContig("no region text contains ':'")
        df = df.withColumn("contig", contig_of_region("region"))
    return df
