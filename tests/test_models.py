"""Model stage: boosted-tree fit/predict laws, search table, 2-D projection and exact tree attributions."""

from __future__ import annotations

import itertools
from dataclasses import replace
import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import models

from .conftest import compare_with_sql


def test_encode_labels_matches_sql(spark, sf001):
    compare_with_sql(models.encode_labels_job(spark, sf001), models.ENCODED_LABELS_SQL, sf001)


def test_encode_labels_matches_sql_on_odd_rows(spark):
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    compare_with_sql(models.encode_labels_job(spark, odd), models.ENCODED_LABELS_SQL, odd)


def test_encode_labels_needs_two_classes(spark):
    from tessera.operators.metrics import TooFewClasses, encode_labels
    one = spark.createDataFrame([("a",), ("a",), (None,)], "state string")
    with pytest.raises(TooFewClasses):
        encode_labels(one, "state").collect()
    # trailing spaces and case make labels differ; code-point order puts upper case first
    odd = spark.createDataFrame([("b",), ("a ",), ("a",), ("B",)], "state string")
    rows = encode_labels(odd, "state").orderBy("code").collect()
    assert [(r.label, r.code, r.binary) for r in rows] == [("B", 0, False), ("a", 1, False), ("a ", 2, False),
                                                           ("b", 3, False)]


def test_state_classifier_laws(spark, sf001):
    df = models.fit_state_classifier_job(spark, sf001)
    rows = df.collect()
    assert rows and df.columns == ["region", "prediction", "p_active", "p_poised", "p_silent"]
    assert len({r.region for r in rows}) == len(rows)
    classes = ["active", "poised", "silent"]
    for r in rows:
        ps = [r[f"p_{c}"] for c in classes]
        assert all(0 <= p <= 1 for p in ps) and abs(sum(ps) - 1) < 1e-6
        assert r.prediction == classes[int(np.argmax(ps))]
    truth = dict(models.model_frame(spark, sf001)[0].where("split = 'eval' AND state IS NOT NULL")
                 .select("region", "state").collect())
    assert set(truth) == {r.region for r in rows}
    acc = np.mean([truth[r.region] == r.prediction for r in rows])
    counts = np.unique(list(truth.values()), return_counts=True)[1]
    assert acc >= counts.max() / counts.sum() - 0.05


def test_predict_held_out_laws(spark, sf001):
    df = models.predict_held_out_job(spark, sf001)
    assert df.columns == ["region", "state_true", "state", "state_active_probability", "state_poised_probability",
                          "state_silent_probability"]
    truth = dict(models.model_frame(spark, sf001)[0].where("split = 'test' AND state IS NOT NULL")
                 .select("region", "state").collect())
    rows = df.collect()
    assert {r.region: r.state_true for r in rows} == truth
    for r in rows:
        ps = [r.state_active_probability, r.state_poised_probability, r.state_silent_probability]
        assert abs(sum(ps) - 1) < 1e-6
        assert r.state == ["active", "poised", "silent"][int(np.argmax(ps))]


def test_signal_regressor_laws(spark, sf001):
    df = models.fit_signal_regressor_job(spark, sf001)
    rows = df.collect()
    assert df.columns == ["region", "prediction"] and rows
    assert all(math.isfinite(r.prediction) for r in rows)
    frame = models.model_frame(spark, sf001)[0].where("split = 'eval' AND kx1_signal IS NOT NULL")
    truth = {r.region: (r.kx1_signal, tuple(r.features.toArray())) for r in frame.collect()}
    y = np.array([truth[r.region][0] for r in rows])
    p = np.array([r.prediction for r in rows])
    r2 = 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2)
    assert r2 >= 0
    by_features: dict = {}
    for r in rows:
        by_features.setdefault(truth[r.region][1], set()).add(round(r.prediction, 12))
    assert all(len(v) == 1 for v in by_features.values())


def _check_trials(trials):
    assert sum(t["best"] for t in trials) == 1
    best = max(trials, key=lambda t: (t["score"], -t["trial"]))
    assert best["best"]
    for t in trials:
        assert 0 <= t["score"] <= 1
        assert 0.01 <= t["learning_rate"] <= 0.2


def test_one_contig_gets_folds_of_single_rows(spark):
    rows = spark.createDataFrame([(f"r{i}", "chr1") for i in range(60)], "region string, contig string")
    folded, n_folds = models.with_folds(rows)
    sizes = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert n_folds == 3 and set(sizes) == {0, 1, 2} and sum(sizes.values()) == 60
    whole, n_folds = models.with_folds(rows.withColumn("contig", F.concat(F.lit("chr"), F.length("region"))))
    assert n_folds == 2 and whole.select("contig", "fold").distinct().count() == 2


def test_draws_lie_in_space():
    for t in range(50):
        s = models.draw_settings(t)
        assert s.max_depth in models.SPACE["max_depth"] and s.n_trees in models.SPACE["n_trees"]
        assert s.min_leaf_rows in models.SPACE["min_leaf_rows"] and s.row_share in models.SPACE["row_share"]
        assert s.column_share in models.SPACE["column_share"] and 0.01 <= s.learning_rate <= 0.2


def test_embedding_matches_numpy_pca(spark, sf001):
    frame, _ = models.model_frame(spark, sf001)
    test = frame.where("split = 'test'")
    got = {r.region: r for r in models.embed_2d(test, "state").collect()}
    rows = test.select("region", "state", "features").collect()
    x = np.array([r.features.toArray() for r in rows])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] *= -1
    scores = xc @ top
    labels = sorted({r.state for r in rows if r.state is not None})
    for r, (a, b) in zip(rows, scores):
        g = got[r.region]
        assert math.isclose(g.x1, a, abs_tol=1e-6) and math.isclose(g.x2, b, abs_tol=1e-6)
        assert g.true_label == r.state and g.true_label_code == labels.index(r.state)


def _conditional(e, node, x, subset):
    """E[f(x) | x_S] by the tree's cover: follow x on features in S, else average both children."""
    child = e.child[node]
    if child < 0:
        return e.value[node]
    if e.feature[node] in subset:
        return _conditional(e, child if x[e.feature[node]] <= e.threshold[node] else child + 1, x, subset)
    return sum(e.cover[c] * _conditional(e, c, x, subset) for c in (child, child + 1)) / (e.cover[child] + e.cover[child + 1])


def _brute_force_shapley(e, x, d):
    def v(subset):
        return e.base + sum(_conditional(e, root, x, subset) for root in e.root)
    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for k in range(d):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi, v(set())


def test_signal_regressor_evaluation_matches_numpy(spark, sf001):
    table = {(r.scope, r.metric): r.value for r in models.signal_regressor_evaluation_job(spark, sf001).collect()}
    preds = spark.read.parquet(os.path.join(_latest_output(spark, "signal_regressor_evaluation"), "predictions"))
    rows = preds.collect()
    for scope in ("eval", "test", "all"):
        sel = [r for r in rows if scope == "all" or r.split == scope]
        y = np.array([r.kx1_signal_true for r in sel])
        p = np.array([r.kx1_signal for r in sel])
        assert table[(scope, "mse")] == pytest.approx(np.mean((y - p) ** 2), rel=1e-9)
        assert table[(scope, "mae")] == pytest.approx(np.mean(np.abs(y - p)), rel=1e-9)
        assert table[(scope, "r2")] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-9)
        ry = _average_ranks(y)
        rp = _average_ranks(p)
        assert table[(scope, "spearman")] == pytest.approx(np.corrcoef(ry, rp)[0, 1], rel=1e-9)


def _average_ranks(x):
    order = np.argsort(x, kind="stable")
    ranks = np.empty(len(x))
    ranks[order] = np.arange(1, len(x) + 1)
    for v in np.unique(x):
        ranks[x == v] = ranks[x == v].mean()
    return ranks


def _latest_output(spark, job):
    from tessera.session import work_dir
    root = spark.conf.get("tessera.output.dir", None) or os.path.join(work_dir(spark), "outputs")
    runs = [os.path.join(root, d) for d in os.listdir(root) if d.startswith(job + "-")]
    return max(runs, key=os.path.getmtime)


def test_ensure_eval_carves_from_train(spark):
    from tessera.operators.sampling import ensure_eval
    rows = [(f"r{i}", "train", "a" if i % 2 else "b") for i in range(20)] + [("t0", "test", "a")]
    df = spark.createDataFrame(rows, "region string, split string, label string")
    out = ensure_eval(df, "split", "label", ["region"]).collect()
    counts = {s: sum(1 for r in out if r.split == s) for s in ("train", "eval", "test")}
    assert counts == {"train": 16, "eval": 4, "test": 1}
    assert {r.label for r in out if r.split == "eval"} == {"a", "b"}
    kept = spark.createDataFrame(rows + [("e0", "eval", "b")], "region string, split string, label string")
    assert ensure_eval(kept, "split", "label", ["region"]).where("split = 'eval'").count() == 1


def test_end_to_end_regression_branch(spark, sf0001):
    def few_trees(trial, seed):
        return replace(models.draw_settings(trial, seed), n_trees=4)
    rows = models.end_to_end_experiment_job(spark, sf0001, n_trials=1, target="kx1_signal", draw=few_trees).collect()
    got = {(r.stage, r.artefact): r.rows for r in rows}
    assert got[("fit", "model")] == 1
    assert got[("evaluate", "metrics_table")] == 8  # mse, mae, r2, spearman for test and all
    assert got[("attribution", "phi")] == got[("data", "splits")] * 24
    assert got[("attribution", "mean_abs")] == 24
    phi = spark.read.parquet(next(r.path for r in rows if r.artefact == "phi"))
    assert {r.output for r in phi.select("output").distinct().collect()} == {"kx1_signal"}


def test_search_over_the_whole_space(spark, sf001):
    """As the job runs it: up to 1,000 trees per model, and nothing cut short."""
    rows = models.hyperparameter_search_job(spark, sf001).collect()
    _check_trials([r.asDict() for r in rows])
    assert [tuple(r[k] for k in models.SETTING_NAMES) for r in rows] == \
        [tuple(getattr(models.draw_settings(t), k) for k in models.SETTING_NAMES) for t in range(2)]


def test_end_to_end_classification_branch(spark, sf001):
    def few_trees(trial, seed):
        return replace(models.draw_settings(trial, seed), n_trees=4)
    rows = models.end_to_end_experiment_job(spark, sf001, n_trials=1, draw=few_trees).collect()
    got = {(r.stage, r.artefact): r for r in rows}
    assert got[("fit", "model")].rows == 3  # one set of trees per class
    assert got[("attribution", "phi")].rows == got[("data", "splits")].rows * 24 * 3
    assert got[("attribution", "mean_abs")].rows == 24 * 3
    preds = spark.read.parquet(got[("evaluate", "predictions")].path).collect()
    for r in preds:
        ps = [r.state_active_probability, r.state_poised_probability, r.state_silent_probability]
        assert abs(sum(ps) - 1) < 1e-6
    # one attribution set per class model, named by output
    phi = spark.read.parquet(got[("attribution", "phi")].path)
    assert {r.output for r in phi.select("output").distinct().collect()} == {"state_active", "state_poised",
                                                                            "state_silent"}


@pytest.mark.parametrize("mode", ["under", "smote"])
def test_end_to_end_with_class_balance(spark, sf001, mode):
    def few_trees(trial, seed):
        return replace(models.draw_settings(trial, seed), n_trees=4)
    rows = models.end_to_end_experiment_job(spark, sf001, n_trials=1, draw=few_trees, class_balance=mode).collect()
    got = {(r.stage, r.artefact): r for r in rows}
    counts = spark.read.parquet(got[("balance", "class_counts")].path).collect()
    outs = {r.n_output for r in counts}
    assert len(outs) == 1  # every class at the same count
    want = min(r.n_input for r in counts) if mode == "under" else max(r.n_input for r in counts)
    assert outs == {want}
    balanced = spark.read.parquet(got[("balance", "train_rows")].path)
    assert balanced.where("contig IS NULL OR split <> 'train' OR features IS NULL").count() == 0
    # attribution stays on the original rows
    assert got[("attribution", "phi")].rows == got[("data", "splits")].rows * 24 * 3


def test_rows_go_through_searched_models_once(spark, sf0001, monkeypatch):
    plans, scores = [], models.metrics.classification_scores
    monkeypatch.setattr(models.metrics, "classification_scores", lambda confusion, *rest: plans.append(
        confusion._jdf.queryExecution().executedPlan().toString()) or scores(confusion, *rest))
    frame, _ = models.model_frame(spark, sf0001)
    rows = frame.where("split = 'train' AND state IS NOT NULL")
    models.search_trials(rows, 1, draw=lambda trial, seed: replace(models.draw_settings(trial, seed), n_trees=3))
    assert len(plans) == 1 and "EvalPython" not in plans[0]
