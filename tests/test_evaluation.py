"""Evaluation jobs against SQL, plus hand-worked goldens on tiny frames."""

from __future__ import annotations

import math
import os

import pytest

from tessera.operators import metrics
from tessera.plans import evaluation as job
from tessera.plans import evaluation_sql as sql
from tests.conftest import compare_with_sql, data_root

CASES = [
    (job.regression_metrics_job, sql.REGRESSION_METRICS_SQL),
    (job.spearman_per_target_job, sql.SPEARMAN_SQL),
    (job.regressor_evaluation_job, sql.REGRESSOR_EVALUATION_SQL),
    (job.confusion_matrix_job, sql.CONFUSION_MATRIX_SQL),
    (job.classification_report_job, sql.CLASSIFICATION_REPORT_SQL),
    (job.classification_scores_job, sql.CLASSIFICATION_SCORES_SQL),
    (job.multiclass_log_loss_job, sql.MULTICLASS_LOG_LOSS_SQL),
    (job.roc_binary_job, sql.ROC_BINARY_SQL),
    (job.roc_one_vs_rest_job, sql.ROC_ONE_VS_REST_SQL),
    (job.roc_micro_job, sql.ROC_MICRO_SQL),
    (job.roc_macro_job, sql.ROC_MACRO_SQL),
    (job.auc_table_job, sql.AUC_TABLE_SQL),
    (job.capped_label_categories_job, sql.CAPPED_LABEL_CATEGORIES_SQL),
    (job.classifier_evaluation_job, sql.CLASSIFIER_EVALUATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,q", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, q):
    d = os.path.join(data_root(), folder)
    compare_with_sql(fn(spark, d), q, d)


def test_f1_golden(spark):
    df = spark.createDataFrame(list(zip("aabbcc", "abbbca")), "t string, p string")
    conf = metrics.confusion_counts(df, "t", "p")
    scores = {r.metric: r.value for r in metrics.classification_scores(conf, ["a", "b", "c"]).collect()}
    assert math.isclose(scores["per_class_f1/a"], 0.5)
    assert math.isclose(scores["per_class_f1/b"], 0.8)
    assert math.isclose(scores["per_class_f1/c"], 2 / 3)
    assert math.isclose(scores["accuracy"], 2 / 3) and math.isclose(scores["balanced_accuracy"], 2 / 3)
    assert math.isclose(scores["macro_f1"], 0.655556, rel_tol=1e-5)
    assert math.isclose(scores["weighted_f1"], 0.655556, rel_tol=1e-5)


def test_log_loss_golden(spark):
    df = spark.createDataFrame([("a", 0.9, 0.1), ("a", 0.4, 0.6), ("b", 0.2, 0.8), ("b", 0.6, 0.4)],
                               "t string, pa double, pb double")
    r = metrics.log_loss(df, "t", {"a": "pa", "b": "pb"}).first()
    assert math.isclose(r.log_loss, 0.540271, rel_tol=1e-5) and r.n == 4


def test_capped_labels_golden(spark):
    labels = "a" * 5 + "b" * 4 + "c" * 3 + "d" * 2 + "e"
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    out = {r.label: r.category for r in metrics.capped_categories(df, "l", 4).collect()}
    assert out == {"a": "a", "b": "b", "c": "c", "d": "Other", "e": "Other"}


def test_encode_labels(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "l string")
    out = sorted((r.label, r.code, r.binary) for r in metrics.encode_labels(df, "l").collect())
    assert out == [("a", 0, True), ("b", 1, True)]
    with pytest.raises(metrics.TooFewClasses):
        metrics.encode_labels(spark.createDataFrame([("a",)], "l string"), "l")


def test_constant_predictions_have_no_rank_correlation(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 2.0), ("b", 1.0, 3.0), ("b", 2.0, 5.0), ("c", 1.0, 1.0)],
                               "scope string, y double, p double")
    assert {r.scope: r.rho for r in metrics.spearman(df, "y", "p").collect()} == {"a": None, "b": pytest.approx(1), "c": None}
