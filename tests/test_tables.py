"""Table path jobs against SQL, plus the restart repair and bin rules."""

from __future__ import annotations

import os

import pytest

from tessera.operators import normalize, tables as tops
from tessera.plans import tables as job
from tessera.plans import tables_sql as sql
from tests.conftest import compare_with_sql, data_root

CASES = [
    (job.pivot_long_reduction_job, sql.PIVOT_LONG_MEAN_SQL),
    (job.region_contig_keys_job, sql.REGION_CONTIG_KEYS_SQL),
    (job.scale_table_features_job, sql.SCALED_TABLE_FEATURES_SQL),
    (job.validate_split_features_job, sql.SPLIT_FEATURE_CHECK_SQL),
    (job.contig_holdout_split_job, sql.CONTIG_HOLDOUT_SQL),
    (job.long_table_model_splits_job, sql.LONG_TABLE_SPLITS_SQL),
    (job.wide_table_model_splits_job, sql.WIDE_TABLE_SPLITS_SQL),
    (job.reload_cached_splits_job, sql.REPAIRED_SPLITS_SQL),
    (job.target_distribution_summary_job, sql.TARGET_SUMMARY_SQL),
    (job.target_decile_bins_job, sql.TARGET_DECILE_BINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,q", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, q):
    d = os.path.join(data_root(), folder)
    compare_with_sql(fn(spark, d), q, d)


def _long(spark, rows):
    return spark.createDataFrame(rows, "region string, feature string, value double")


def test_scaling_keeps_unit_range_untouched(spark):
    df = _long(spark, [("a", "f", 0.5), ("b", "f", None), ("a", "g", 1.0)])
    out = {(r.region, r.feature): r.value for r in normalize.scale_long_features(df).collect()}
    assert out == {("a", "f"): 0.5, ("b", "f"): None, ("a", "g"): 1.0}


def test_scaling_negative_only_minmax_and_constant_zero(spark):
    df = _long(spark, [("a", "f", -1.0), ("b", "f", 3.0), ("c", "f", None), ("a", "g", 2.0), ("b", "g", 2.0)])
    out = {(r.region, r.feature): r.value for r in normalize.scale_long_features(df).collect()}
    assert out[("a", "f")] == 0.0 and out[("b", "f")] == 1.0 and out[("c", "f")] == 0.25
    assert out[("a", "g")] == 0.0 and out[("b", "g")] == 0.0


def test_missing_target_fails(spark):
    df = spark.createDataFrame([("r", 1.0)], "region string, x_0 double")
    with pytest.raises(tops.MissingTarget):
        tops.require_target(df, "kx1_signal")


def test_region_without_colon_fails(spark):
    df = spark.createDataFrame([("nocolon", 1.0)], "region string, x_0 double")
    with pytest.raises(tops.NoRegionContig):
        tops.with_region_and_contig(df)


def test_bins_merge_tied_edges(spark):
    # 11 values with many ties: edges de-duplicate, lowest value in bin 0
    vals = [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(vals)], "region string, y double")
    out = sorted((r.y, r.bin) for r in job.with_quantile_bins(df, "y").collect())
    assert out[0] == (1.0, 0)
    assert all(b <= 9 for _, b in out)
    bins_of_one = {b for y, b in out if y == 1.0}
    assert bins_of_one == {0}
