"""Evaluation stage over held-out predictions (``scored_regions``): metrics, reports and ROC tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics, roc
from tessera.session import cut_lineage, output_dir
from tessera.sources.tables import read_table, write_table

CLASSES = ("active", "poised", "silent")
PROB_COLS = {c: f"state_{c}_probability" for c in CLASSES}
POSITIVE = "active"


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with a true state; labels compared as exact text."""
    return read_table(spark, data_dir, "scored_regions").where(F.col("state_true").isNotNull())


def regression_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_scopes(read_table(spark, data_dir, "scored_regions")
                               .select("split", "kx1_signal_true", "kx1_signal"))


# ------------------------------------------------------------------ regression jobs

def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, MAE and R2 per split and overall."""
    return metrics.regression_scores(regression_pairs(spark, data_dir), "kx1_signal_true", "kx1_signal")


def spearman_per_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation per split and overall."""
    return metrics.spearman(regression_pairs(spark, data_dir), "kx1_signal_true", "kx1_signal")


def regressor_evaluation_table(pairs: DataFrame, y: str = "kx1_signal_true", p: str = "kx1_signal") -> DataFrame:
    """(scope, metric, value) rows for mse, mae, r2 and spearman of truth ``y`` and prediction ``p``."""
    scores = metrics.regression_scores(pairs, y, p)
    both = scores.join(metrics.spearman(pairs, y, p), "scope", "left")
    named = {"mse": "mse", "mae": "mae", "r2": "r2", "spearman": "rho"}
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
                      for m, c in named.items()])
    return both.select("scope", F.explode(cells).alias("m")).select("scope", "m.metric", "m.value")


def nest_metrics(rows: list[tuple[str, str, float | None]]) -> dict:
    """{scope: {metric: value}}, with 'a/b' metric names nested as {a: {b: value}}."""
    nested: dict = {}
    for scope, metric, value in rows:
        node = nested.setdefault(scope, {})
        parts = metric.split("/")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = value
    return nested


def write_json_document(spark: SparkSession, document: dict, path: str) -> None:
    """Write one small JSON document through Spark, so any shared file system works."""
    text = json.dumps(document, indent=2, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def regressor_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2, MSE, MAE and Spearman per scope; the metrics are written as JSON."""
    table = regressor_evaluation_table(regression_pairs(spark, data_dir))
    out = output_dir(spark, "regressor_evaluation")
    write_table(table, os.path.join(out, "metrics_table"))
    result = spark.read.parquet(os.path.join(out, "metrics_table"))
    write_json_document(spark, nest_metrics([(r.scope, r.metric, r.value) for r in result.collect()]),
                        os.path.join(out, "metrics.json"))
    return result


# ------------------------------------------------------------------ classification jobs

def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by true and predicted label over the full sorted label grid."""
    return metrics.confusion_counts(labelled(spark, data_dir), "state_true", "state")


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support plus accuracy and averages."""
    conf = metrics.confusion_counts(labelled(spark, data_dir), "state_true", "state")
    return metrics.classification_report(conf)


def classification_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, balanced accuracy, macro/weighted F1 and per-class F1."""
    conf = metrics.confusion_counts(labelled(spark, data_dir), "state_true", "state")
    return metrics.classification_scores(conf, CLASSES)


def multiclass_log_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean -ln p(true class); no row when a true label is outside the class list."""
    return metrics.log_loss(labelled(spark, data_dir), "state_true", PROB_COLS)


def roc_binary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of 'active' against the rest with its AUC on every point."""
    df = labelled(spark, data_dir).select((F.col("state_true") == POSITIVE).alias("positive"),
                                          F.col(PROB_COLS[POSITIVE]).alias("score"))
    pts = roc.roc_points(df, "positive", "score").withColumn("_g", F.lit(0))
    total = roc.auc(pts, ["_g"])
    return pts.join(F.broadcast(total), "_g").select("threshold", "fpr", "tpr", "auc")


def _ovr_points(df: DataFrame) -> DataFrame:
    return roc.roc_points(roc.one_vs_rest_long(df, "state_true", PROB_COLS), "positive", "score", ["class"])


def roc_one_vs_rest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per class with at least one positive and one negative row."""
    return roc.auc(_ovr_points(labelled(spark, data_dir)), ["class"])


def roc_micro_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of all (row, class) pairs pooled."""
    pooled = roc.one_vs_rest_long(labelled(spark, data_dir), "state_true", PROB_COLS)
    return roc.auc(roc.roc_points(pooled, "positive", "score"))


def roc_macro_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro-averaged ROC curve on the union of per-class FPR values, with its AUC."""
    # the points (one per class and distinct score) feed several actions: write them once
    return roc.macro_curve(cut_lineage(_ovr_points(labelled(spark, data_dir))))


def auc_table(df: DataFrame, true_col: str = "state_true", prob_cols: dict[str, str] | None = None) -> DataFrame:
    """Per-class AUC rows (only the positive class when there are two) plus 'micro' and 'macro'.

    ``prob_cols`` maps each class to its probability column (default: the
    state classes of the scored-region table). The per-class curves and the
    pooled (micro) curve come from one grouped ROC pass: every (row, class)
    pair appears once under its class and once under the pooled group. The
    points (one per group and distinct score) are written to the checkpoint
    folder once and the three AUC kinds read them from there.
    """
    prob_cols = prob_cols or PROB_COLS
    pairs = roc.one_vs_rest_long(df, true_col, prob_cols)
    pooled = F.explode(F.array(F.lit(False), F.lit(True)))
    both = pairs.select(pooled.alias("_pooled"), "class", "positive", "score") \
        .withColumn("class", F.when(F.col("_pooled"), F.lit("")).otherwise(F.col("class")))
    pts = cut_lineage(roc.roc_points(both, "positive", "score", ["_pooled", "class"]))
    areas = roc.auc(pts, ["_pooled", "class"])
    per_class = areas.where(~F.col("_pooled")).select("class", "auc")
    if len(prob_cols) == 2:
        return per_class.where(F.col("class") == max(prob_cols))
    micro = areas.where(F.col("_pooled")).select(F.lit("micro").alias("class"), "auc")
    # every point of the macro curve carries the same area; keep it once
    macro = roc.macro_curve(pts.where(~F.col("_pooled")).drop("_pooled")) \
        .agg(F.max("auc").alias("auc")).select(F.lit("macro").alias("class"), "auc")
    return per_class.unionByName(micro).unionByName(macro)


def auc_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class, micro and macro AUC; written as CSV."""
    out = output_dir(spark, "auc_table")
    auc_table(labelled(spark, data_dir)).coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return spark.read.option("header", True).schema("class string, auc double").csv(out)


def capped_label_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """True labels with their plotting category (at most four; the rest folded into 'Other')."""
    return metrics.capped_categories(read_table(spark, data_dir, "scored_regions"), "state_true", 4)


def classifier_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope (eval, test, all): accuracy, balanced accuracy, F1 scores and log-loss.

    Also writes the nested metrics JSON, the classification report, the
    confusion matrix, the ROC/AUC tables and the predictions with truth.
    """
    rows = metrics.with_scopes(labelled(spark, data_dir))
    # one row per (scope, true, predicted): tiny, and read by the scores, report and matrix
    conf = cut_lineage(metrics.confusion_counts(rows, "state_true", "state", ["scope"]))
    scores = metrics.classification_scores(conf, CLASSES, ["scope"])
    loss = metrics.log_loss(rows, "state_true", PROB_COLS, ["scope"]).select(
        "scope", F.lit("log_loss").alias("metric"), F.col("log_loss").alias("value"))
    table = scores.unionByName(loss)
    out = output_dir(spark, "classifier_evaluation")
    write_table(table, os.path.join(out, "metrics_table"))
    result = spark.read.parquet(os.path.join(out, "metrics_table"))
    write_json_document(spark, nest_metrics([(r.scope, r.metric, r.value) for r in result.collect()]),
                        os.path.join(out, "metrics.json"))
    csv = lambda df, name: df.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(out, name))
    csv(metrics.classification_report(conf, ["scope"]), "classification_report")
    csv(conf, "confusion_matrix")
    csv(auc_table(labelled(spark, data_dir)), "roc_auc")
    write_table(read_table(spark, data_dir, "scored_regions"), os.path.join(out, "predictions"))
    return result
