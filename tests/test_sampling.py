"""Sampling, balancing and folds: counts against SQL, seeded picks against SQL, and row laws."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.operators import sampling
from tessera.operators.split import grouped_fold_table


def _labelled(spark, sizes):
    rows = []
    for label, n in sizes.items():
        for i in range(n):
            rows.append((f"{label}{i}", label, [float(i), float(i * i % 7)]))
    return spark.createDataFrame(rows, "key string, label string, f array<double>")


def test_rounding_goldens(spark):
    df = _labelled(spark, {"a": 3, "b": 5, "c": 1})
    kept = {r.label: r["count"] for r in sampling.sample_by_class(df, "label", ["key"], 0.5, 1)
            .groupBy("label").count().collect()}
    assert kept == {"a": 2, "b": 2, "c": 1}


def test_undersample_rows_are_distinct_input_rows(spark):
    df = _labelled(spark, {"a": 9, "b": 4})
    out = sampling.undersample(df, "label", ["key"], 7)
    keys = [r.key for r in out.collect()]
    assert len(keys) == len(set(keys)) == 8
    assert set(keys) <= {r.key for r in df.collect()}


def test_oversample_keeps_originals_and_copies_own_class(spark):
    df = _labelled(spark, {"a": 9, "b": 4})
    out = sampling.oversample(df, "label", ["key"], 7).collect()
    assert sum(1 for r in out if not r.is_synthetic) == 13
    assert all(r.key.startswith(r.label) for r in out)
    assert {r.label: 0 for r in out} and sum(1 for r in out if r.label == "b") == 9


def test_smote_rows_lie_on_neighbour_segments(spark):
    # small made-up feature rows; class b is the minority
    rng = np.random.default_rng(3)
    rows = [(f"a{i}", "a", rng.random(3).tolist()) for i in range(12)]
    rows += [(f"b{i}", "b", (rng.random(3) + 2).tolist()) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, label string, f array<double>")
    out = sampling.smote(df, "label", "f", ["key"], seed=11, block_rows=2).collect()
    synth = [np.array(r.f) for r in out if r.is_synthetic]
    assert len(synth) == 7 and all(r.label == "b" for r in out if r.is_synthetic)
    pts = [np.array(f) for _, lab, f in rows if lab == "b"]
    k = 4
    ok = 0
    for s in synth:
        found = False
        for i, x in enumerate(pts):
            d = [np.sum((x - y) ** 2) if j != i else np.inf for j, y in enumerate(pts)]
            for j in np.argsort(d, kind="stable")[:k]:
                y = pts[j]
                u = np.dot(s - x, y - x) / np.dot(y - x, y - x)
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * (y - x), s, atol=1e-9):
                    found = True
        ok += found
    assert ok == len(synth)


def test_neighbours_of_clustered_rows(spark, monkeypatch):
    """Made-up clusters, copies and a far row: neighbours equal a full comparison, which most pairs of cells are spared."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 5)) * 100
    x = np.concatenate([centres[rng.integers(0, 20, 900)] + rng.normal(size=(900, 5)), np.tile(centres[0], (6, 1)), np.full((1, 5), 1e4)])
    rows = [("a", i + 1, v.tolist()) for i, v in enumerate(x)] + [("b", i, [float(i)] * 5) for i in (1, 2, 3)]
    numbered = spark.createDataFrame(rows, "label string, _ord long, _f array<double>").repartition(4)
    compared, choose = [], sampling.cells_to_compare
    monkeypatch.setattr(sampling, "cells_to_compare", lambda p, size, *more: compared.append((size, choose(p, size, *more))) or compared[-1][1])
    found = sampling._neighbour_table(numbered, numbered.where("_ord % 3 = 0"), "label", 4, 16).collect()
    distance = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    np.fill_diagonal(distance, np.inf)
    near = {}
    for r in found:
        near.setdefault((r.label, r._ord), []).append((r._rank, r._nb))
    assert {o for label, o in near if label == "a"} == set(range(3, len(x) + 1, 3))
    for (label, o), neighbours in near.items():
        if label == "a":
            assert np.allclose([distance[o - 1, n - 1] for _, n in sorted(neighbours)], np.sort(distance[o - 1])[:4], atol=1e-6)
    assert sorted(n for _, n in near["b", 3]) == [1, 2]
    size, (i, j) = max(compared, key=lambda c: c[0].sum())
    assert (size[i] * size[j]).sum() < 0.2 * len(x) ** 2


def test_holdout_needs_four_rows(spark):
    with pytest.raises(sampling.TooFewRows):
        sampling.stratified_holdout(_labelled(spark, {"a": 2, "b": 1}), "label", ["key"])


def test_single_class_holdout_is_plain(spark):
    df = _labelled(spark, {"a": 20})
    parts = sampling.stratified_holdout(df, "label", ["key"], 0.2, 1).groupBy("part").count().collect()
    assert {r.part: r["count"] for r in parts} == {"fit": 16, "holdout": 4}


def test_grouped_folds_greedy(spark):
    rows = [("c1", i) for i in range(5)] + [("c2", i) for i in range(4)] + [("c3", i) for i in range(3)] + \
           [("c4", i) for i in range(3)] + [("c5", 0)]
    df = spark.createDataFrame(rows, "contig string, i int")
    got = {r.contig: r.fold for r in grouped_fold_table(df).collect()}
    assert got == {"c1": 0, "c2": 1, "c3": 2, "c4": 2, "c5": 1}


def test_smote_fails_for_a_class_of_one_row(spark):
    df = spark.createDataFrame([(i, "a" if i else "b", [float(i)]) for i in range(5)], "key int, label string, f array<double>")
    with pytest.raises(sampling.TooFewRows, match="'b'"):
        sampling.smote(df, "label", "f", ["key"])


def test_unknown_mode_fails(spark):
    with pytest.raises(ValueError):
        sampling.balance(_labelled(spark, {"a": 2}), "sideways", "label", ["key"])
