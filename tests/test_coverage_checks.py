"""Coverage intake and replicate agreement against SQL and small tables."""

from __future__ import annotations

import pytest

from tessera.plans import coverage_checks
from tests.conftest import compare_with_sql


def test_intake_matches_sql(spark, sf0001):
    compare_with_sql(coverage_checks.coverage_intake_job(spark, sf0001), coverage_checks.COVERAGE_INTAKE_SQL, sf0001)


def test_each_fault_takes_the_first_status(spark):
    # rows made up for the test
    rows = [("a", "c", 0, 10, 1.0), ("a", "c", 10, 20, 1.0), ("a", "c", 10, 20, 1.0),  # touching, and a copy
            ("a", "d", 0, 100, 1.0), ("a", "d", 5, 6, 2.0), ("a", "d", 50, 51, 2.0), ("a", "d", 100, 101, 1.0),
            ("a", "e", 0, 5, 1.0), ("a", "e", 0, 5, 2.0), ("a", "e", 3, 3, 1.0), ("a", "e", 1, 2, float("nan")),
            ("a", "e", 7, 9, -1.0), ("A", "e", 7, 9, -1.0), ("a", "f", 1, 2, None), ("a", "f", None, 2, 1.0)]
    runs = spark.createDataFrame(rows, "sample string, contig string, start long, end long, value double")
    sheet = spark.createDataFrame([("a",), ("a",), (None,)], "sample_id string")
    got = {}
    for r in coverage_checks.judged_runs(runs, sheet).collect():
        got[r.status] = got.get(r.status, 0) + r.copies
    assert got == {"usable": 3, "repeat": 1, "overlap": 5, "empty_interval": 2, "bad_value": 3, "unknown_sample": 1}


def test_signal_correlation_matches_sql(spark, sf0001):
    compare_with_sql(coverage_checks.sample_signal_correlation_job(spark, sf0001),
                     coverage_checks.SAMPLE_SIGNAL_CORRELATION_SQL, sf0001)


def test_values_equal_but_for_rounding_share_a_rank(spark):
    df = spark.createDataFrame([("s", 0.0), ("s", 0.1 + 0.2), ("s", 0.3), ("s", 0.4)], "g string, v double")
    ranks = {r.v: r["rank"] for r in coverage_checks.near_tie_ranks(df, "g", "v").collect()}
    assert ranks == pytest.approx({0.0: 1, 0.3: 2.5, 0.1 + 0.2: 2.5, 0.4: 4})


def test_intake_shuffles_runs_once_and_sees_overlaps_across_zones(spark):
    zone = 1 << coverage_checks.ZONE_BITS
    # rows made up for the test: one run reaches over two zones into a third
    rows = [("a", "c", 5, 2 * zone + 9, 1.0), ("a", "c", zone + 1, zone + 2, 1.0), ("a", "c", 2 * zone + 8, 2 * zone + 20, 1.0),
            ("a", "c", 2 * zone + 20, 3 * zone, 1.0), ("a", "c", 3 * zone, 3 * zone + 1, 1.0)]
    runs = spark.createDataFrame(rows, "sample string, contig string, start long, end long, value double")
    judged = coverage_checks.judged_runs(runs, spark.createDataFrame([("a",)], "sample_id string"))
    assert [r.status for r in judged.orderBy("start").collect()] == ["overlap"] * 3 + ["usable"] * 2
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "LogicalRDD" in plan and "_slice" not in plan
