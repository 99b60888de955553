"""Sample-sheet jobs: cell types, per-cell-type role counts and the modelling sample set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import samples
from tessera.sources.tables import read_table

TARGET_MARK = "KX1"
EXCLUDED_MARKS = ("XB7C", "YM2N")
ASSAYS = ("CAT", "ChIP", "CM")

SAMPLE_CELL_TYPES_SQL = r"""
SELECT sample_id,
  regexp_replace(array_to_string(list_slice(string_split(split_part(sample_id, '_', 1), '-'), 2, 1000000), '-'),
                 '-[0-9]$', '') AS cell_type
FROM sample_sheet
"""

_KEPT = r"""
kept AS (
  SELECT *, regexp_replace(array_to_string(list_slice(string_split(split_part(sample_id, '_', 1), '-'), 2, 1000000), '-'),
                           '-[0-9]$', '') AS cell_type
  FROM sample_sheet
  WHERE assay IN ('CAT', 'CHIP', 'CM') AND (ip IS NULL OR ip NOT IN ('XB7C', 'YM2N'))
),
counts AS (
  SELECT cell_type,
         count(*) FILTER (WHERE ip = 'KX1') AS n_target,
         count(*) FILTER (WHERE ip <> 'KX1') AS n_features,
         count(DISTINCT ip) FILTER (WHERE ip <> 'KX1') AS n_feature_ips
  FROM kept WHERE ip IS NOT NULL GROUP BY cell_type
)"""

CELL_TYPE_ROLE_COUNTS_SQL = "WITH " + _KEPT + "\nSELECT cell_type, n_target, n_features, n_feature_ips FROM counts"

ELIGIBLE_SAMPLES_SQL = "WITH " + _KEPT + r"""
SELECT sample_id, cell_type, CASE WHEN contains(sample_id, 'KX1') THEN 'target' ELSE 'feature' END AS role
FROM kept WHERE cell_type IN (SELECT cell_type FROM counts WHERE n_target >= 1 AND n_feature_ips >= 3)
"""


def sample_cell_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell type of every sample in the sheet."""
    return samples.with_cell_type(read_table(spark, data_dir, "sample_sheet")).select("sample_id", "cell_type")


def cell_type_role_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target samples, feature samples and distinct feature marks per cell type."""
    kept = samples.kept_samples(read_table(spark, data_dir, "sample_sheet"), ASSAYS, EXCLUDED_MARKS)
    return samples.role_counts(kept, TARGET_MARK)


def eligible_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of eligible cell types tagged 'target' or 'feature'; fails when no assay matches."""
    return samples.eligible_samples(read_table(spark, data_dir, "sample_sheet"), TARGET_MARK, ASSAYS,
                                    EXCLUDED_MARKS, min_target=1, min_features=3)
