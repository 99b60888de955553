"""Identifier parsing: cell types, feature names, region keys and contigs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feature column name is '{sample}_{offset}' when the text after the last '_' is an integer.
FEATURE_NAME_PATTERN = r"^(.*)_(-?[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_type(sample_id: Column | str) -> Column:
    """Cell type of a sample id such as 'ChIP-TOV9-3_H3K4me3_1' -> 'TOV9'.

    Take the id up to its first '_', drop the first '-' piece (the assay), join the
    rest with '-', then strip one trailing '-<digit>'. No '-' gives ''.
    """
    head = F.split(F.substring_index(_col(sample_id), "_", 1), "-")
    rest = F.array_join(F.slice(head, 2, F.greatest(F.size(head), F.lit(1))), "-")
    return F.regexp_replace(rest, "-[0-9]$", "")


def feature_cofactor(feature: Column | str) -> Column:
    """Feature name without a final '_<integer>' (the sample, or cofactor); else the name."""
    f = _col(feature)
    return F.when(f.rlike(FEATURE_NAME_PATTERN), F.regexp_extract(f, FEATURE_NAME_PATTERN, 1)).otherwise(f)


def feature_offset(feature: Column | str) -> Column:
    """Integer tile offset at the end of a feature name, null for non-spatial names."""
    f = _col(feature)
    return F.when(f.rlike(FEATURE_NAME_PATTERN),
                  F.regexp_extract(f, FEATURE_NAME_PATTERN, 2).cast("long"))


def region_key(contig: Column | str, start: Column | str, end: Column | str) -> Column:
    """'contig:start-end' text key of a region."""
    return F.concat(_col(contig), F.lit(":"), _col(start).cast("string"), F.lit("-"),
                    _col(end).cast("string"))


def contig_of_region(region: Column | str) -> Column:
    """Text before the first ':' of a region key."""
    return F.substring_index(_col(region), ":", 1)


def feature_column_name(sample: Column | str, offset: Column | str) -> Column:
    return F.concat(_col(sample), F.lit("_"), _col(offset).cast("string"))
