"""Exact per-group quantiles against numpy, with few and with very many shuffle partitions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.rank import group_quantiles

WANTED = {"uq": (0.75, True), "p995": (0.995, False), "low": (0.0, False), "median": (0.5, False)}


def _rows():
    rng = random.Random(11)
    rows = []
    # odd groups: one value, only nulls, only zeros and negatives, many ties, a large group
    for group, n in [("one", 1), ("nulls", 3), ("nonpositive", 6), ("ties", 40), ("big", 1500), ("small", 4)]:
        for _ in range(n):
            if group == "nulls":
                x = None
            elif group == "nonpositive":
                x = rng.choice([0.0, -1.5, -3.0])
            elif group == "ties":
                x = rng.choice([0.0, 1.0, 2.0])
            else:
                x = rng.choice([None, 0.0, rng.uniform(0, 100), rng.uniform(-5, 5), 7.0])
            rows.append((group, x))
    return rows


def _expected(values, prob, positive_only):
    vals = np.array([v for v in values if v is not None])
    if positive_only:
        vals = vals[vals > 0]
    return float(np.quantile(vals, prob)) if len(vals) else None


@pytest.fixture(params=["1", "2000"])
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_group_quantiles_match_numpy(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in group_quantiles(df, ["g"], "v", WANTED).collect()}
    assert set(got) == {g for g, _ in rows}
    for group in got:
        values = [v for g, v in rows if g == group]
        for name, (prob, positive_only) in WANTED.items():
            want = _expected(values, prob, positive_only)
            have = got[group][name]
            if want is None:
                assert have is None, (group, name)
            else:
                assert have == pytest.approx(want, rel=1e-12, abs=1e-12), (group, name)


def test_large_groups_match_numpy(spark):
    """More values than the sketch keeps, so brackets are narrow: a skewed group, one of ties, and a single value."""
    rng = np.random.default_rng(3)
    groups = {"skewed": np.exp(rng.normal(size=150_000) * 4) - 1, "ties": np.floor(rng.exponential(size=60_000) * 3), "flat": np.full(30_000, 2.5)}
    frames = [spark.createDataFrame([(g, v.tolist())], "g string, vs array<double>") for g, v in groups.items()]
    df = frames[0].union(frames[1]).union(frames[2]).select("g", F.explode("vs").alias("v")).repartition(6)
    wanted = WANTED | {f"d{i}": (i / 10, False) for i in range(11)}
    found = group_quantiles(df, ["g"], "v", wanted)
    for r in found.collect():
        values = groups[r.g]
        for name, (prob, positive) in wanted.items():
            assert r[name] == pytest.approx(np.quantile(values[values > 0] if positive else values, prob), rel=1e-12), (r.g, name)
    assert "rangepartitioning" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("ascending", [True, False])
def test_prefix_extremes_match_brute_force(spark, inclusive, ascending):
    from tessera.operators.rank import prefix_extremes
    rng = random.Random(5)
    # made-up rows: unique order key per group, values with nulls, one group much larger than the others
    rows = [(g, float(i), rng.choice([None, rng.uniform(-10, 10)]))
            for g, n in [("hot", 400), ("a", 3), ("b", 1)] for i in rng.sample(range(10_000), n)]
    df = spark.createDataFrame(rows, "g string, k double, v double")
    got = prefix_extremes(df, ["g"], "k", ascending, {"hi": ("v", "max"), "lo": ("v", "min")},
                          inclusive=inclusive, n_slices=7)
    result = {(r.g, r.k): (r.hi, r.lo) for r in got.collect()}
    assert len(result) == len(rows)
    for g, k, _ in rows:
        before = [v for gg, kk, v in rows if gg == g and v is not None
                  and ((kk < k if ascending else kk > k) or (inclusive and kk == k))]
        want = (max(before), min(before)) if before else (None, None)
        assert result[(g, k)] == want, (g, k)


@pytest.mark.parametrize("n_slices", [None, 7])
def test_prefix_sums_match_brute_force(spark, n_slices):
    from tessera.operators.rank import prefix_sums
    rng = random.Random(6)
    # made-up rows with tied order keys, one group much larger than the others
    rows = [(g, float(rng.randrange(20)), i, rng.randrange(5)) for g, n in [("hot", 400), ("a", 3), ("b", 1)] for i in range(n)]
    df = spark.createDataFrame(rows, "g string, k double, t int, v int")
    got = {(r.g, r.k, r.t): r.cum_v for r in prefix_sums(df, ["g"], "k", False, ["v"], ["t"], n_slices).collect()}
    for g, k, t, _ in rows:
        assert got[(g, k, t)] == sum(v for gg, kk, tt, v in rows if gg == g and (-kk, tt) <= (-k, t))


def test_macro_curve_matches_sql(spark, sf0001, partitions):
    from tessera.plans import evaluation, evaluation_sql
    from tests.conftest import compare_with_sql
    compare_with_sql(evaluation.roc_macro_job(spark, sf0001), evaluation_sql.ROC_MACRO_SQL, sf0001)
