"""Whole model runs on interval splits and long tables: laws of their results, and values against numpy."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import experiments, signal, tables
from tessera.sources.bed import write_tiles_bed

from .test_models import _average_ranks, _latest_output


@pytest.fixture(scope="module")
def regression(spark, sf001):
    rows = experiments.interval_regression_experiment_job(spark, sf001).collect()
    return rows, _latest_output(spark, "interval_regression_experiment")


def test_every_region_and_target_is_predicted(spark, sf001, regression):
    rows, _ = regression
    splits = signal.tss_model_splits_job(spark, sf001)
    targets = [r.sample_id for r in signal.selected_samples(spark, sf001).where("role = 'target'").collect()]
    truth = {(r.split, r.contig, r.anchor, r.name, r.column): r.value for r in splits.where(F.col("column").isin(targets)).collect()}
    assert len(rows) == len(truth) and {(r.split, r.contig, r.anchor, r.name, r.target): r.truth for r in rows} == truth
    assert all(np.isfinite(r.prediction) for r in rows)
    features = defaultdict(dict)
    for r in splits.where(~F.col("column").isin(targets)).collect():
        features[r.contig, r.anchor, r.name][r.column] = r.value
    alike = defaultdict(set)
    for r in rows:
        alike[r.target, tuple(sorted(features[r.contig, r.anchor, r.name].items()))].add(r.prediction)
    assert all(len(v) == 1 for v in alike.values())
    for t in targets:
        y, p = np.array([(r.truth, r.prediction) for r in rows if r.target == t and r.split == "train"]).T
        assert np.mean((y - p) ** 2) <= 1.2 * y.var() + 1e-6


def test_metrics_per_target_equal_numpy(spark, regression):
    rows, out = regression
    found = json.loads("".join(r.value for r in spark.read.text(os.path.join(out, "test_metrics.json")).collect()))
    expected = {}
    for t in {r.target for r in rows}:
        y, p = np.array([(r.truth, r.prediction) for r in rows if r.target == t and r.split == "test"]).T
        flat = y.std() == 0 or p.std() == 0
        expected[t] = {"mse": np.mean((y - p) ** 2), "mae": np.mean(np.abs(y - p)),
                       "r2": 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2) if y.std() else 0.0,
                       "spearman": None if flat else np.corrcoef(_average_ranks(y), _average_ranks(p))[0, 1]}
    for metric in ("mse", "mae", "r2", "spearman"):
        known = [m[metric] for m in expected.values() if m[metric] is not None]
        for t, m in expected.items():
            assert found[t][metric] == (None if m[metric] is None else pytest.approx(m[metric], rel=1e-9, abs=1e-12))
        assert found["macro"][metric] == (pytest.approx(np.mean(known), rel=1e-9) if known else None)


def test_summaries_and_projection_are_written(spark, regression):
    rows, out = regression
    for r in spark.read.parquet(os.path.join(out, "train_targets")).collect():
        y = np.array([x.truth for x in rows if x.target == r.target and x.split == "train"])
        assert (r.n, r.min, r.max) == (len(y), y.min(), y.max())
        assert np.allclose([r.p25, r.p50, r.p75, r["mean"]], [*np.quantile(y, [0.25, 0.5, 0.75]), y.mean()])
    projected = spark.read.parquet(os.path.join(out, "test_projection")).collect()
    means = defaultdict(list)
    for r in rows:
        if r.split == "test":
            means[r.contig, r.anchor, r.name].append(r.truth)
    assert {(r.contig, r.anchor, r.name): pytest.approx(r.mean_truth) for r in projected} == {k: np.mean(v) for k, v in means.items()}


def test_tiles_from_a_bed_file(spark, sf0001, tmp_path):
    """The same tiles as text give the same regions as the annotation."""
    path = str(tmp_path / "tiles.bed")
    write_tiles_bed(signal.gene_tiles(spark, sf0001).where("name IS NOT NULL"), path)
    keys = ["split", "contig", "anchor", "name", "column"]
    from_text = {tuple(r[k] for k in keys) for r in signal.model_splits(spark, sf0001, path).collect()}
    from_genes = {tuple(r[k] for k in keys) for r in signal.model_splits(spark, sf0001).where("name IS NOT NULL").collect()}
    assert from_text == from_genes


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_region_classes(spark, sf001, scale):
    """The larger table has rows enough for a search."""
    data = os.path.join(os.path.dirname(sf001), scale)
    rows = experiments.region_class_experiment_job(spark, data).collect()
    regions = {(r.split, r.region_key, r.label) for r in tables.long_table_model_splits_job(spark, data).collect()}
    classes = {label for split, _, label in regions if split != "test"}
    by_region = defaultdict(dict)
    for r in rows:
        by_region[r.split, r.region_key, r.label][r["class"]] = (r.probability, r.predicted)
    assert set(by_region) == regions and len(rows) == len(regions) * len(classes)
    right = []
    for (split, _, label), found in by_region.items():
        assert set(found) == classes
        assert sum(p for p, _ in found.values()) == pytest.approx(1, abs=1e-6)
        chosen, = [c for c, (_, predicted) in found.items() if predicted]
        assert chosen == min(found, key=lambda c: (-found[c][0], c))
        if split == "train":
            right.append((chosen == label, label))
    labels = [label for _, label in right]
    assert np.mean([r for r, _ in right]) >= max(labels.count(c) for c in classes) / len(labels) - 0.1
    out = _latest_output(spark, "region_class_experiment")
    assert {"search", "model", "predictions", "test_metrics.json", "classification_report", "confusion_matrix", "roc_auc"} <= set(os.listdir(out))
