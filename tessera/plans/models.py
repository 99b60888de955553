"""Model stage on the region table: fit, predict, search, project and explain boosted trees.

Train rows are contigs other than chr8 and chr9, the eval split is chr8 (used
for early stopping) and the test split chr9. Features are the region table's
'{sample}_{offset}' columns with nulls as 0.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import reduce

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.draws import uniform
from tessera.functions.guards import collect_bounded
from tessera.operators import attribution as attr
from tessera.operators import metrics, model, sampling, tables, treeshap
from tessera.operators.boosting import Fit, TreeSettings
from tessera.operators.sampling import ensure_eval
from tessera.operators.split import grouped_fold_table
from tessera.plans import evaluation
from tessera.plans.attribution import TILE_SIZE, TOP_K
from tessera.plans.evaluation import nest_metrics, write_json_document
from tessera.plans.tables import TARGET, distinct_regions
from tessera.session import cut_lineage, output_dir
from tessera.sources.stages import reuse_or_build
from tessera.sources.tables import read_table, table_paths, write_table

log = logging.getLogger(__name__)

LABEL = "state"
EVAL_CONTIG, TEST_CONTIG = "chr8", "chr9"
SEED = 42
DEFAULT = TreeSettings(max_depth=4, learning_rate=0.1, n_trees=60, min_leaf_rows=1)


def model_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Distinct region rows with a ``features`` vector and ``split``; returns the feature names too."""
    regions = distinct_regions(spark, data_dir)
    feats = tables.feature_columns(regions, TARGET)
    split = (F.when(F.col("contig") == TEST_CONTIG, "test").when(F.col("contig") == EVAL_CONTIG, "eval")
             .otherwise("train"))
    return model.assemble(regions.withColumn("split", split), feats), feats


def class_list(frame: DataFrame) -> list[str]:
    labels = frame.where(F.col("split").isin("train", "eval") & F.col(LABEL).isNotNull())
    return [r.label for r in metrics.encode_labels(labels, LABEL).orderBy("code").collect()]


def fit_state_model(spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT):
    """(classifier, labelled rows with their splits, all rows, feature names).

    The fitted model is kept with the stage outputs, so the jobs and sessions that
    need the same classifier (fit, predict, attribution) fit it once.

    The eval split (early stopping, scoring) is chr8, or a seeded stratified 20 %
    of the train rows when chr8 has no labelled row.
    """
    frame, feats = model_frame(spark, data_dir)
    labelled = ensure_eval(frame.where(F.col(LABEL).isNotNull()), "split", LABEL, ["region"])

    def build(folder: str) -> None:
        fit_rows = labelled.where(F.col("split").isin("train", "eval")).withColumn("_is_eval", F.col("split") == "eval")
        model.fit_classifier(fit_rows, LABEL, class_list(labelled), settings, "_is_eval").save(os.path.join(folder, "model"))

    folder = reuse_or_build(spark, "state_classifier", table_paths(data_dir, "region_table"), asdict(settings), build)
    return model.BoostedTrees.load(os.path.join(folder, "model")), labelled, frame, feats


def class_ensembles(clf: model.BoostedTrees, target: str = LABEL) -> dict[str, model.Ensemble]:
    """The trees of each class, keyed by output name ('state_<class>')."""
    return {f"{target}_{c}": e for c, e in zip(clf.outputs, clf.ensembles)}


def fit_state_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree state classifier with early stopping on chr8; saves the model and eval metrics."""
    clf, frame, _, _ = fit_state_model(spark, data_dir)
    out = output_dir(spark, "fit_state_classifier")
    clf.save(os.path.join(out, "model"))
    scored = clf.probabilities(frame.where((F.col("split") == "eval") & F.col(LABEL).isNotNull()))
    conf = metrics.confusion_counts(scored, LABEL, "prediction")
    rows = [("eval", r.metric, r.value) for r in metrics.classification_scores(conf, clf.outputs).collect()]
    write_json_document(spark, nest_metrics(rows), os.path.join(out, "eval_metrics.json"))
    return scored.select("region", "prediction", *[F.col(f"`p_{c}`").alias(f"p_{c}") for c in clf.outputs])


def predict_held_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split (chr9) predictions beside the true state; written with the truth."""
    clf, frame, _, _ = fit_state_model(spark, data_dir)
    scored = clf.probabilities(frame.where((F.col("split") == "test") & F.col(LABEL).isNotNull()))
    result = scored.select("region", F.col(LABEL).alias("state_true"), F.col("prediction").alias("state"),
                           *[F.col(f"`p_{c}`").alias(f"state_{c}_probability") for c in clf.outputs])
    out = output_dir(spark, "predict_held_out")
    write_table(result, out)
    return spark.read.parquet(out)


def fit_signal_regressor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree regressor of kx1_signal with early stopping on chr8; saves the model and eval R2/MSE."""
    frame, _ = model_frame(spark, data_dir)
    rows = ensure_eval(frame.where(F.col(TARGET).isNotNull()), "split", None, ["region"]) \
        .where(F.col("split").isin("train", "eval")).withColumn("_is_eval", F.col("split") == "eval")
    reg = model.fit_regressors(rows, [TARGET], DEFAULT, "_is_eval")
    out = output_dir(spark, "fit_signal_regressor")
    reg.save(os.path.join(out, "model"))
    scored = reg.predict(rows.where(F.col("_is_eval")))
    scores = metrics.regression_scores(scored.withColumn("scope", F.lit("eval")), TARGET, "prediction").first()
    write_json_document(spark, {"eval": {"r2": scores.r2, "mse": scores.mse}}, os.path.join(out, "eval_metrics.json"))
    return scored.select("region", "prediction")


def signal_regressor_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression path end to end: fit the kx1_signal regressor (early stopping on chr8), predict the
    eval and test splits, and report R2, MSE, MAE and Spearman per split and over both.

    Writes the predictions beside the truth and the metrics as JSON. Output rows:
    (scope, metric, value) with scope eval, test or all.
    """
    frame, _ = model_frame(spark, data_dir)
    rows = ensure_eval(frame.where(F.col(TARGET).isNotNull()), "split", None, ["region"])
    fit_rows = rows.where(F.col("split").isin("train", "eval")).withColumn("_is_eval", F.col("split") == "eval")
    reg = model.fit_regressors(fit_rows, [TARGET], DEFAULT, "_is_eval")
    out = output_dir(spark, "signal_regressor_evaluation")
    reg.save(os.path.join(out, "model"))
    scored = reg.predict(rows.where(F.col("split").isin("eval", "test")))
    preds_path = os.path.join(out, "predictions")
    write_table(scored.select("region", "split", F.col(TARGET).alias(f"{TARGET}_true"),
                              F.col("prediction").alias(TARGET)), preds_path)
    pairs = metrics.with_scopes(spark.read.parquet(preds_path))
    table_path = os.path.join(out, "metrics_table")
    write_table(evaluation.regressor_evaluation_table(pairs), table_path)
    result = spark.read.parquet(table_path)
    write_json_document(spark, nest_metrics([(r.scope, r.metric, r.value) for r in result.collect()]),
                        os.path.join(out, "metrics.json"))
    return result


# ------------------------------------------------------------------ search

# boosted-tree search space: tree depth, number of trees, minimum rows per leaf, row and column
# sampling shares (choices), and the learning-rate range (drawn log-uniformly)
SPACE = {"max_depth": [3, 4, 5, 6, 8], "n_trees": [300, 600, 1000], "min_leaf_rows": [1, 3, 5, 10],
         "row_share": [0.6, 0.8, 1.0], "column_share": [0.6, 0.8, 1.0], "learning_rate": (0.01, 0.2)}


def draw_settings(trial: int, seed: int = SEED) -> TreeSettings:
    """A seeded point of the search space (learning rate log-uniform)."""
    rng = np.random.default_rng([seed, trial])
    lo, hi = SPACE["learning_rate"]
    return TreeSettings(
        max_depth=int(rng.choice(SPACE["max_depth"])),
        learning_rate=float(np.exp(rng.uniform(np.log(lo), np.log(hi)))),
        n_trees=int(rng.choice(SPACE["n_trees"])),
        min_leaf_rows=int(rng.choice(SPACE["min_leaf_rows"])),
        row_share=float(rng.choice(SPACE["row_share"])),
        column_share=float(rng.choice(SPACE["column_share"])), seed=seed)


SETTING_NAMES = ("max_depth", "learning_rate", "n_trees", "min_leaf_rows", "row_share", "column_share")
TRIAL_SCHEMA = ("trial int, max_depth int, learning_rate double, n_trees int, min_leaf_rows int, row_share double, "
                "column_share double, score double, best boolean")


def search(keyed: DataFrame, n_folds: int, classes: list[str] | None, n_trials: int, seed: int = SEED,
           draw: Callable[[int, int], TreeSettings] = draw_settings, target: str | Sequence[str] = LABEL,
           key_cols: Sequence[str] = ("region",)) -> list[dict]:
    """Settings and mean held-out score of every trial.

    ``keyed`` has a ``fold`` from 0 to ``n_folds`` - 1. ``draw(trial, seed)`` gives a trial's settings (default: a
    seeded point of ``SPACE``). With ``classes`` the score is macro F1, else R2, averaged over folds and, where
    ``target`` names several columns, over these. All trials, folds and targets are fitted together; a
    seeded fifth of the training folds decides when to stop, so a scored fold is never seen by its model.
    """
    targets = [target] if isinstance(target, str) else list(target)
    drawn = [draw(t, seed) for t in range(n_trials)]
    runs = [(t, f, i) for t in range(n_trials) for f in range(n_folds) for i in range(len(targets))]
    truth = keyed
    if classes is not None:
        truth = keyed.withColumn("_truth_0", model.class_code(targets[0], classes))
    else:
        truth = keyed.withColumns({f"_truth_{i}": F.col(f"`{c}`") for i, c in enumerate(targets)})
    fits = [Fit(drawn[t], target=i, n_classes=len(classes or []), fold=f) for t, f, i in runs]
    fitted = dict(zip(runs, model.fit_models(truth, fits, [f"_truth_{i}" for i in range(len(targets))], key_cols, fold_col="fold",
                                             classes=classes)))
    n_outputs = len(classes or [0])
    scored = []
    for f in range(n_folds):  # each fold's rows go through the models that did not see them
        mine = [(t, i) for t in range(n_trials) for i in range(len(targets))]
        rows = model.with_margins(truth.where(F.col("fold") == f), [e for t, i in mine for e in fitted[t, f, i].ensembles],
                                  "features", "_m")
        cells = [F.struct(F.lit(t).alias("trial"), F.lit(i).alias("target"), F.col(f"_truth_{i}").cast("double").alias("truth"),
                          F.slice("_m", j * n_outputs + 1, n_outputs).alias("margins")) for j, (t, i) in enumerate(mine)]
        scored.append(rows.select("fold", F.explode(F.array(*cells)).alias("c")).select("fold", "c.*").where(F.col("truth").isNotNull()))
    scored, groups = reduce(DataFrame.unionByName, scored), ["trial", "fold", "target"]
    if classes is None:
        found = metrics.regression_scores(scored.withColumn("predicted", F.col("margins")[0]), "truth", "predicted", groups) \
            .select(*groups, F.col("r2").alias("score"))
    else:
        name = lambda code: F.element_at(F.array(*map(F.lit, classes)), code.cast("int"))
        named = scored.select(*groups, name(F.col("truth") + 1).alias("label"),
                              name(F.array_position("margins", F.array_max("margins"))).alias("predicted"))
        # the scores read these few counts several times: the rows go through the models once
        confusion = cut_lineage(metrics.confusion_counts(named, "label", "predicted", groups))
        found = metrics.classification_scores(confusion, classes, groups).where("metric = 'macro_f1'") \
            .select(*groups, F.col("value").alias("score"))
    means = {r.trial: r.score for r in found.groupBy("trial").agg(F.avg("score").alias("score")).collect()}
    return [{"trial": t, **{k: getattr(s, k) for k in SETTING_NAMES}, "score": float(means.get(t) or 0.0)}
            for t, s in enumerate(drawn)]


def with_folds(rows: DataFrame, max_folds: int = 3, seed: int = SEED, key_cols: Sequence[str] = ("region",)) -> tuple[DataFrame, int]:
    """``rows`` with a ``fold``, and the number of folds: whole contigs, or single rows by a seeded draw
    where there is one contig."""
    folds = grouped_fold_table(rows, "contig", max_folds)
    n_contigs = folds.count()  # one row per contig
    if n_contigs > 1:
        return rows.join(F.broadcast(folds.select("contig", "fold")), "contig"), min(max_folds, n_contigs)
    return rows.withColumn("fold", F.floor(uniform(seed, *key_cols, salt="fold") * max_folds).cast("int")), max_folds


def search_trials(rows: DataFrame, n_trials: int = 2, seed: int = SEED,
                  draw: Callable[[int, int], TreeSettings] = draw_settings, target: str | Sequence[str] = LABEL,
                  task: str = "classification", key_cols: Sequence[str] = ("region",)) -> list[dict]:
    """Trial dicts with ``best`` set; falls back to the default settings when rows or classes are too
    few. Classification scores macro F1, regression R2."""
    keyed, n_folds = with_folds(rows, key_cols=key_cols)
    if task == "classification":
        sizes = collect_bounded(rows.groupBy(target).count(), 10_000, "classes")
        n_rows = sum(r["count"] for r in sizes)
        too_few_classes = len(sizes) < 2 or min(r["count"] for r in sizes) < 2
        classes = sorted(r[target] for r in sizes)
    else:
        n_rows, too_few_classes, classes = rows.count(), False, None
    too_few = n_trials <= 0 or too_few_classes or n_rows < max(10, 4 * n_folds)
    if too_few:
        log.warning("search skipped (too few rows or classes); using default settings")
        trials = [{"trial": 0, **{k: getattr(DEFAULT, k) for k in SETTING_NAMES}, "score": 0.0}]
    else:
        trials = search(keyed, n_folds, classes, n_trials, seed, draw, target, key_cols)
    best = max(trials, key=lambda r: (r["score"], -r["trial"]))
    for r in trials:
        r["best"] = r is best
    return trials


def best_settings(trials: list[dict], seed: int = SEED) -> TreeSettings:
    best = next(r for r in trials if r["best"])
    return TreeSettings(**{k: best[k] for k in SETTING_NAMES}, seed=seed)


def write_trials(spark: SparkSession, trials: list[dict], out: str) -> DataFrame:
    """Trial table (CSV) and best settings (JSON) under ``out``; returns the trial table."""
    table = spark.createDataFrame([tuple(r[c.split()[0]] for c in TRIAL_SCHEMA.split(", ")) for r in trials],
                                  TRIAL_SCHEMA)
    table.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(out, "trials"))
    best = next(r for r in trials if r["best"])
    write_json_document(spark, {k: best[k] for k in SETTING_NAMES}, os.path.join(out, "best_hyperparameters.json"))
    return table


def hyperparameter_search_job(spark: SparkSession, data_dir: str, n_trials: int = 2) -> DataFrame:
    """Seeded two-trial search with contig-grouped folds; writes the trial table and best settings."""
    frame, _ = model_frame(spark, data_dir)
    # folds, fits and scores read these rows: write them once
    rows = cut_lineage(frame.where((F.col("split") == "train") & F.col(LABEL).isNotNull()))
    return write_trials(spark, search_trials(rows, n_trials), output_dir(spark, "hyperparameter_search"))


# ------------------------------------------------------------------ projection

def with_principal_axes(frame: DataFrame, key_cols: Sequence[str] = ("region",)) -> DataFrame:
    """``frame`` with ``x1, x2``: scores on the first two principal components of the centred ``features`` vector.

    Each component's sign makes its largest-magnitude loading positive. The
    covariance is a d x d aggregate; the projection is a per-row product.
    Fewer than 3 rows: row i (by key) gets (i, 0).
    """
    if frame.count() < 3:
        return frame.withColumns({"x1": (F.row_number().over(Window.orderBy(*key_cols)) - 1).cast("double"), "x2": F.lit(0.0)})
    centred = StandardScaler(withMean=True, withStd=False, inputCol="features", outputCol="_c").fit(frame).transform(frame)
    pca = PCA(k=2, inputCol="_c", outputCol="_pc").fit(centred)
    loadings = pca.pc.toArray()
    signs = [1.0 if loadings[np.argmax(np.abs(loadings[:, j])), j] >= 0 else -1.0 for j in range(2)]
    arr = vector_to_array("_pc")
    return pca.transform(centred).withColumns({"x1": arr[0] * signs[0], "x2": arr[1] * signs[1]}).drop("_c", "_pc")


def embed_2d(frame: DataFrame, label_col: str, key_col: str = "region") -> DataFrame:
    """Projection of the rows on two axes, with their true label and its code in sorted order."""
    labels = (frame.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("string").alias("_l"))
              .distinct().withColumn("_code", (F.row_number().over(Window.orderBy("_l")) - 1).cast("int")))
    projected = with_principal_axes(frame, [key_col])
    return projected.join(F.broadcast(labels), F.col(label_col) == F.col("_l"), "left") \
        .select(key_col, "x1", "x2", F.col(label_col).alias("true_label"), F.col("_code").alias("true_label_code"))


def embed_held_out_2d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D projection of the test-split (chr9) regions with their state; written for plotting."""
    frame, _ = model_frame(spark, data_dir)
    result = embed_2d(frame.where(F.col("split") == "test"), LABEL)
    out = output_dir(spark, "embed_held_out_2d")
    write_table(result, out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ attribution

def tree_attributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Tree SHAP attributions of the state classifier's per-class margins, for every region row."""
    clf, _, frame, feats = fit_state_model(spark, data_dir)
    rows = frame.select("region", vector_to_array("features").alias("features"))
    return treeshap.tree_attributions(rows, "region", "features", feats, class_ensembles(clf))


# ------------------------------------------------------------------ labels

ENCODED_LABELS_SQL = r"""
WITH labels AS (
  SELECT DISTINCT CAST(state AS VARCHAR) AS label FROM region_table
  WHERE contig <> 'chr9' AND state IS NOT NULL)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code, count(*) OVER () = 2 AS binary
FROM labels
"""


def encode_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class codes from the sorted state labels of the train and eval splits (all contigs but chr9)."""
    rows = read_table(spark, data_dir, "region_table").where(F.col("contig") != TEST_CONTIG)
    return metrics.encode_labels(rows, LABEL)


# ------------------------------------------------------------------ whole experiment

def balanced_train_rows(train: DataFrame, mode: str, label_col: str, seed: int = SEED) -> DataFrame:
    """Train rows balanced by ``mode`` (none, under, over, smote) with the ``features`` vector kept.

    SMOTE rows copy the contig and split of their seed row (so grouped folds can
    place them) and get a content-derived key in place of the region; copies
    made by oversampling keep their region, so a copy never lands on the other
    side of a seeded split from its original.
    """
    rows = train.withColumn("_fa", vector_to_array("features")).drop("features")
    out = sampling.balance(rows, mode, label_col, ["region"], "_fa" if mode == "smote" else None, seed,
                           carry=["contig", "split"])
    key = F.coalesce(F.col("region"), F.concat(F.lit("synthetic-"),
                                               F.xxhash64("_fa", label_col, "contig").cast("string")))
    return (out.withColumn("region", key).withColumn("features", array_to_vector("_fa"))
            .drop("_fa", "is_synthetic"))


def end_to_end_experiment_job(spark: SparkSession, data_dir: str, n_trials: int = 2, target: str = LABEL,
                              draw: Callable[[int, int], TreeSettings] = draw_settings,
                              class_balance: str = "none") -> DataFrame:
    """One experiment on the region table, every stage written under one output folder.

    The task follows the target's type: the text label 'state'
    is classification, a numeric target such as 'kx1_signal' regression.
    data: distinct regions, feature vector, contig hold-out split -> ``data/splits``;
    search: seeded trials over grouped contig folds (macro F1 or R2) -> ``search``;
    fit: boosted trees with the best settings, early stopping on eval (carved from
    train when chr8 is empty) -> ``fit/model``;
    evaluate: test-split predictions with truth and metrics -> ``evaluate``;
    attribution: Tree SHAP for every region, mean |phi| tables -> ``attribution``.
    ``class_balance`` (none, under, over, smote) rebalances the train split before
    search and fit (classification only) -> ``balance``; attribution uses the
    original rows. Each stage reads the previous stage's written output, so a lost executor
    costs at most one stage. Returns one row per written artefact.
    """
    out = output_dir(spark, "end_to_end_experiment")
    artefacts: list[tuple[str, str, str, int]] = []

    def parquet(stage: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = os.path.join(out, stage, name)
        write_table(df, path, partition_by)
        written_rows = spark.read.parquet(path)
        artefacts.append((stage, name, path, written_rows.count()))
        return written_rows

    def csv(stage: str, name: str, df: DataFrame) -> None:
        path = os.path.join(out, stage, name)
        df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        artefacts.append((stage, name, path, spark.read.option("header", True).csv(path).count()))

    frame, feats = model_frame(spark, data_dir)
    classification = isinstance(frame.schema[target].dataType, (T.StringType, T.BooleanType))
    frame = parquet("data", "splits", frame.select("region", "contig", "split", *dict.fromkeys([LABEL, TARGET, target]),
                                                   "features"), ["split"])

    if class_balance != "none" and not classification:
        raise ValueError("class balancing applies to classification targets only")
    labelled = ensure_eval(frame.where(F.col(target).isNotNull()), "split", target if classification else None,
                           ["region"])
    train = labelled.where(F.col("split") == "train")
    if class_balance != "none":
        before = train.groupBy(target).agg(F.count(F.lit(1)).alias("n_input"))
        train = parquet("balance", "train_rows", balanced_train_rows(train, class_balance, target))
        parquet("balance", "class_counts", before.join(
            train.groupBy(target).agg(F.count(F.lit(1)).alias("n_output")), target, "left"))
    trials = search_trials(train, n_trials, draw=draw, target=target,
                           task="classification" if classification else "regression")
    write_trials(spark, trials, os.path.join(out, "search"))
    artefacts.append(("search", "trials", os.path.join(out, "search", "trials"), len(trials)))

    fit_rows = train.unionByName(labelled.where(F.col("split") == "eval")) \
        .withColumn("_is_eval", F.col("split") == "eval")
    test_rows = labelled.where(F.col("split") == "test")
    if classification:
        classes = [r.label for r in metrics.encode_labels(fit_rows, target).orderBy("code").collect()]
        clf = model.fit_classifier(fit_rows, target, classes, best_settings(trials), "_is_eval")
        clf.save(os.path.join(out, "fit", "model"))
        artefacts.append(("fit", "model", os.path.join(out, "fit", "model"), len(clf.ensembles)))
        prob_cols = {c: f"{target}_{c}_probability" for c in classes}
        preds = parquet("evaluate", "predictions", clf.probabilities(test_rows).select(
            "region", F.col(target).alias(f"{target}_true"), F.col("prediction").alias(target),
            *[F.col(f"`p_{c}`").alias(prob_cols[c]) for c in classes]))
        conf = metrics.confusion_counts(preds, f"{target}_true", target)
        loss = metrics.log_loss(preds, f"{target}_true", prob_cols).select(F.lit("log_loss").alias("metric"),
                                                                           F.col("log_loss").alias("value"))
        table = metrics.classification_scores(conf, classes).select("metric", "value").unionByName(loss)
        write_json_document(spark, nest_metrics([("test", r.metric, r.value) for r in table.collect()]),
                            os.path.join(out, "evaluate", "metrics.json"))
        csv("evaluate", "classification_report", metrics.classification_report(conf))
        csv("evaluate", "confusion_matrix", conf)
        csv("evaluate", "roc_auc", evaluation.auc_table(preds, f"{target}_true", prob_cols))
        ensembles = class_ensembles(clf, target)
    else:
        reg = model.fit_regressors(fit_rows, [target], best_settings(trials), "_is_eval")
        reg.save(os.path.join(out, "fit", "model"))
        artefacts.append(("fit", "model", os.path.join(out, "fit", "model"), 1))
        preds = parquet("evaluate", "predictions", reg.predict(test_rows).select(
            "region", "split", F.col(target).alias(f"{target}_true"), F.col("prediction").alias(target)))
        table = evaluation.regressor_evaluation_table(metrics.with_scopes(preds), f"{target}_true", target)
        table = parquet("evaluate", "metrics_table", table)
        write_json_document(spark, nest_metrics([(r.scope, r.metric, r.value) for r in table.collect()]),
                            os.path.join(out, "evaluate", "metrics.json"))
        ensembles = {target: reg.ensembles[0]}

    rows = frame.select("region", vector_to_array("features").alias("features"))
    phi = parquet("attribution", "phi", treeshap.tree_attributions(rows, "region", "features", feats, ensembles))
    per_feature = parquet("attribution", "mean_abs", attr.feature_mean_abs(phi))
    parquet("attribution", "stacked_top", attr.top_with_other(attr.cofactor_mean_abs(per_feature), TOP_K))
    parquet("attribution", "offset_grids", attr.cofactor_offset_grid(phi, TILE_SIZE), ["output"])
    return spark.createDataFrame(artefacts, "stage string, artefact string, path string, rows long")


def balanced_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole state experiment with the train split rebalanced by SMOTE before search and fit."""
    return end_to_end_experiment_job(spark, data_dir, class_balance="smote")
