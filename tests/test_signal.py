"""Interval path: annotation parsing, tiles, the range-join reduction and normalisation."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import normalize, rangejoin
from tessera.operators.rangejoin import tile_means
from tessera.plans import signal, signal_sql
from tests.conftest import compare_with_sql, duck

CASES = [
    (signal.parse_gene_annotation_job, signal_sql.PROTEIN_CODING_GENES_SQL),
    (signal.tss_anchors_job, signal_sql.START_SITE_ANCHORS_SQL),
    (signal.tss_tile_windows_job, signal_sql.GENE_START_TILES_SQL),
    (signal.sliding_tiles_job, signal_sql.PEAK_SLIDING_TILES_SQL),
    (signal.peak_tiles_job, signal_sql.PEAK_TILES_SQL),
    (signal.coverage_tile_means_job, signal_sql.COVERAGE_TILE_MEANS_SQL),
    (signal.peak_tile_means_job, signal_sql.PEAK_TILE_MEANS_SQL),
    (signal.library_size_proxy_job, signal_sql.COVERED_BASE_TOTALS_SQL),
    (signal.upper_quartile_factors_job, signal_sql.UPPER_QUARTILE_FACTORS_SQL),
    (signal.log_signal_profile_job, signal_sql.LOG_SIGNAL_PROFILE_SQL),
    (signal.bounded_signal_profile_job, signal_sql.BOUNDED_SIGNAL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, job, sql):
    import os
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    compare_with_sql(job(spark, odd), sql, odd)


def test_approx_upper_quartile_within_rank_error(spark, sf001):
    approx = {r.sample: r.uq for r in signal.approx_upper_quartile_factors_job(spark, sf001).collect()}
    con = duck(sf001)
    exact_rows = con.execute(signal_sql._RPKM + " SELECT sample, list(rpkm) FROM rpkm WHERE rpkm > 0 GROUP BY 1").fetchall()
    assert exact_rows
    for sample, values in exact_rows:
        values = sorted(values)
        n = len(values)
        target = 0.75 * (n - 1)
        ranks = [i for i, v in enumerate(values) if abs(v - approx[sample]) <= 1e-9 * abs(v)]
        assert ranks, sample
        assert min(abs(i - target) for i in ranks) <= 0.001 * n + 1


def test_covered_total_stands_in_for_a_missing_read_total(spark):
    sheet = spark.createDataFrame([("a", 500), ("b", None), ("c", None), ("d", 0)], "sample_id string, total_reads long")
    runs = spark.createDataFrame([("a", "chr1", 0, 10, 2.0), ("b", "chr1", 0, 10, 2.0), ("b", "chr1", 0, 10, 2.0),
                                  ("b", "chr2", 5, 6, 4.0)], "sample string, contig string, start long, end long, value double")
    sizes = normalize.library_sizes(sheet, runs, ["a", "b"]).collect()
    assert {tuple(r) for r in sizes} == {("a", 500.0), ("b", 24.0)}
    for sample in ("c", "d"):  # neither reads nor coverage; a total of 0
        with pytest.raises(normalize.MissingLibrarySize):
            normalize.library_sizes(sheet, runs, ["a", sample])


def test_jobs_that_need_library_sizes_run(spark, sf001):
    assert signal.rpkm_signal_job(spark, sf001).where("rpkm IS NULL OR rpkm < 0").isEmpty()
    matrix = signal.tile_signal_matrix_job(spark, sf001)
    assert not matrix.isEmpty() and matrix.where("value IS NULL OR value < 0 OR value > 1").isEmpty()


def test_bounded_profile_laws(spark, sf001):
    df = signal.bounded_signal_profile_job(spark, sf001)
    agg = df.agg(F.min("value"), F.max("value")).first()
    assert 0.0 <= agg[0] and agg[1] <= 1.0


def test_range_join_plan_has_no_nested_loop(spark, sf001):
    df = signal.coverage_tile_means_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_range_join_without_broadcast_matches_sql(spark, sf001):
    # the path a tile table above every broadcast bound takes: a shuffled equi-join on (contig, bin)
    from tessera.operators.rangejoin import tile_means
    from tessera.sources.tables import read_table
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        runs = read_table(spark, sf001, "coverage_runs")
        df = tile_means(signal.gene_tiles(spark, sf001), runs, signal.coverage_samples(runs), signal.TILE_KEYS,
                        broadcast_rows=0).select(*signal.TILE_KEYS, "sample", "mean")
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "NestedLoop" not in plan
        compare_with_sql(df, signal_sql.COVERAGE_TILE_MEANS_SQL, sf001)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_tasks_that_join_many_tiles_follow_the_runs(spark, monkeypatch):
    monkeypatch.setattr(rangejoin, "TASK_ROWS", 10)
    tiles = spark.createDataFrame([("c", 0, 1500, "a"), ("c", 2000, 2100, "b")], "contig string, start long, end long, name string")
    runs = spark.createDataFrame([("c", at, at + 30, s, 1.0) for s in ("s1", "s2") for at in range(0, 3000, 60)],
                                 "contig string, start long, end long, sample string, value double")
    means = tile_means(tiles, runs, ["s1", "s2"], ["contig", "name"], broadcast_rows=1)
    plan = means._jdf.queryExecution().executedPlan().toString()
    # 100 runs, 10 to a task and one task more: both sides of both joins
    assert len(re.findall(r"hashpartitioning\(\w*contig#\d+, \w*bin#\d+L, 11\)", plan)) == 4
    assert {(r["name"], r["sample"], round(r["mean"], 9)) for r in means.collect()} == \
        {(name, s, mean) for s in ("s1", "s2") for name, mean in (("a", 0.5), ("b", 0.4))}


def test_tiles_meet_the_samples_after_the_last_aggregation(spark):
    tiles = spark.createDataFrame([("c", 0, 10, "a"), ("c", 20, 30, "b")], "contig string, start long, end long, name string")
    runs = spark.createDataFrame([("c", 5, 25, "s1", 2.0)], "contig string, start long, end long, sample string, value double")
    means = tile_means(tiles, runs, ["s1", "s2"], ["contig", "name"]).drop("contig")
    assert {tuple(r) for r in means.collect()} == {("a", "s1", 1.0), ("b", "s1", 1.0), ("a", "s2", 0.0), ("b", "s2", 0.0)}
    plan = means._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate")


def test_missing_offsets_are_filled_in_without_shuffling_them(spark):
    rows = spark.createDataFrame([("c", 1, "a", "s_0", 0.5, False, "train"), ("c", 2, None, "s_7", 0.25, False, "test"),
                                  ("c", 2, None, "t", 0.75, True, "test")],
                                 "contig string, anchor long, name string, column string, value double, is_target boolean, split string")
    full = signal.filled_features(rows)
    assert {(r.anchor, r.column, r.value, r.split) for r in full.collect()} == {
        (1, "s_0", 0.5, "train"), (1, "s_7", 0.0, "train"), (2, "s_0", 0.0, "test"), (2, "s_7", 0.25, "test")}
    plan = full._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(columns") < plan.index("RepartitionByExpression")


def test_sums_of_a_tile_meet_in_few_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr("tessera.operators.rangejoin.TASK_ROWS", 10_000)
    # the runs of a zone meet in one task, which adds them up there without another shuffle
    plan = signal.coverage_tile_means_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_zone") == 1


def test_samples_of_one_stretch_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(rangejoin, "TASK_ROWS", 100)
    dealt, join = [], rangejoin.overlap_pairs
    monkeypatch.setattr(rangejoin, "overlap_pairs", lambda tiles, runs, *rest: dealt.append(runs) or join(tiles, runs, *rest))
    tiles = spark.createDataFrame([("c", 0, 100, "a")], "contig string, start long, end long, name string")
    samples = [f"s{i}" for i in range(40)]
    runs = spark.createDataFrame([("c", at, at + 2, s, 1.0) for s in samples for at in range(0, 100, 4)],
                                 "contig string, start long, end long, sample string, value double")
    means = tile_means(tiles, runs, samples, ["contig", "name"]).collect()
    assert {(r["sample"], round(r["mean"], 9)) for r in means} == {(s, 0.5) for s in samples}
    assert dealt[0].select(F.spark_partition_id()).distinct().count() > 5
