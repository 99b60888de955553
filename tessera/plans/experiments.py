"""Whole model runs on the interval path and on long region tables.

Each run takes the split tables of its data stage, searches settings over folds of whole contigs, fits with
early stopping, scores every region and evaluates on held-out contigs. Its outputs lie in one folder per input,
so the jobs that need the same models share them, also across sessions.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.guards import collect_bounded
from tessera.functions.names import contig_of_region, feature_cofactor, feature_offset
from tessera.operators import attribution, metrics, model, rank, treeshap
from tessera.operators.sampling import ensure_eval
from tessera.plans import evaluation, signal
from tessera.plans.attribution import TILE_SIZE, TOP_K
from tessera.plans.models import DEFAULT, SEED, best_settings, draw_settings, search_trials, with_principal_axes, write_trials
from tessera.plans.tables import long_table_model_splits_job
from tessera.session import output_dir
from tessera.sources.stages import reuse_or_build
from tessera.sources.tables import table_path, table_paths, write_table

N_TRIALS = 2
MAX_COLUMNS = 1_000_000
REGION_KEYS = signal.REGION_KEYS


def _in_order(names: Sequence[str], column: str, value: str, where: Column) -> Column:
    """Values of the named columns of a group, in order; 0 where one is missing or null."""
    held = F.map_from_entries(F.collect_list(F.when(where, F.struct(column, value))))
    return F.transform(F.array(*map(F.lit, names)), lambda n: F.coalesce(F.element_at(held, n), F.lit(0.0)))


def region_rows(long: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """One row per region with its ``features`` and ``truths``, and the names of both (a bounded list of columns)."""
    columns = collect_bounded(long.select("column", "is_target").distinct(), MAX_COLUMNS, "model columns")
    features = sorted(r.column for r in columns if not r.is_target)
    targets = sorted(r.column for r in columns if r.is_target)
    is_target = F.col("is_target")
    return long.groupBy("split", *keys).agg(_in_order(features, "column", "value", ~is_target).alias("features"),
                                            _in_order(targets, "column", "value", is_target).alias("truths")), features, targets


# ------------------------------------------------------------------ regression on tile signal

def _fit_interval_models(spark: SparkSession, data_dir: str, tiles_bed: str | None, folder: str) -> None:
    frame, features, targets = region_rows(signal.model_splits(spark, data_dir, tiles_bed), REGION_KEYS)
    write_table(frame, os.path.join(folder, "regions"))
    truth_cols = [f"truth_{i}" for i in range(len(targets))]
    frame = spark.read.parquet(os.path.join(folder, "regions")) \
        .select("*", *[F.col("truths")[i].alias(c) for i, c in enumerate(truth_cols)])
    seen = ensure_eval(frame.where("split <> 'test'"), "split", None, REGION_KEYS)
    trials = search_trials(seen.where("split = 'train'"), N_TRIALS, target=truth_cols, task="regression", key_cols=REGION_KEYS)
    write_trials(spark, trials, os.path.join(folder, "search"))
    fitted = model.fit_regressors(seen.withColumn("_is_eval", F.col("split") == "eval"), truth_cols, best_settings(trials), "_is_eval",
                                  key_cols=REGION_KEYS)
    model.BoostedTrees(fitted.ensembles, targets).save(os.path.join(folder, "model"))
    evaluation.write_json_document(spark, {"features": features, "targets": targets}, os.path.join(folder, "columns.json"))


def interval_models(spark: SparkSession, data_dir: str, tiles_bed: str | None = None) -> tuple[DataFrame, list[str], model.BoostedTrees]:
    """(regions with ``features`` and ``truths``, feature names, one regressor per target sample)."""
    inputs = [tiles_bed or table_path(data_dir, "gene_models"), *table_paths(data_dir, "coverage_runs", "sample_sheet")]
    settings = {"trials": [asdict(draw_settings(t)) for t in range(N_TRIALS)], "default": asdict(DEFAULT), "seed": SEED}
    folder = reuse_or_build(spark, "interval_models", inputs, settings, lambda f: _fit_interval_models(spark, data_dir, tiles_bed, f))
    names = spark.read.option("multiLine", True).json(os.path.join(folder, "columns.json")).first()
    return (spark.read.parquet(os.path.join(folder, "regions")), list(names.features),
            model.BoostedTrees.load(os.path.join(folder, "model")))


def target_metrics(predictions: DataFrame) -> DataFrame:
    """(target, metric, value) for every target, and as target 'macro' the unweighted means over targets."""
    scores = metrics.regression_scores(predictions, "truth", "prediction", ["target"]) \
        .join(metrics.spearman(predictions, "truth", "prediction", ["target"]), "target", "left")
    names = {"r2": "r2", "mse": "mse", "mae": "mae", "spearman": "rho"}
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in names.items()]))
    single = scores.select("target", cells.alias("m")).select("target", "m.*")
    return single.unionByName(single.groupBy("metric").agg(F.avg("value").alias("value")).withColumn("target", F.lit("macro")))


def interval_regression_experiment_job(spark: SparkSession, data_dir: str, tiles_bed: str | None = None) -> DataFrame:
    """Predict every target sample's mean signal around gene starts from the other samples' tiles.

    Builds the splits (from a BED file of tiles, if one is given), searches settings, fits one regressor per target sample
    and returns truth and prediction of every region and target. Writes test predictions, test metrics per
    target with their macro means, a summary of each target over train, and a 2-D projection of the test regions.
    """
    regions, _, fitted = interval_models(spark, data_dir, tiles_bed)
    out = output_dir(spark, "interval_regression_experiment")
    cells = F.explode(F.arrays_zip(F.array(*map(F.lit, fitted.outputs)).alias("target"), F.col("truths").alias("truth"),
                                   F.col("margins").alias("prediction")))
    scored = fitted.margins(regions).select("split", *REGION_KEYS, cells.alias("c")) \
        .select("split", *REGION_KEYS, *[F.col("c")[k].alias(n) for k, n in (("target", "target"), ("truth", "truth"), ("prediction", "prediction"))])
    write_table(scored, os.path.join(out, "predictions"), ["split"])
    result = spark.read.schema(scored.schema).parquet(os.path.join(out, "predictions")).select(scored.columns)

    table = target_metrics(result.where("split = 'test'"))
    write_table(table, os.path.join(out, "test_metrics"))
    rows = spark.read.parquet(os.path.join(out, "test_metrics")).collect()
    evaluation.write_json_document(spark, evaluation.nest_metrics([(r.target, r.metric, r.value) for r in rows]),
                                   os.path.join(out, "test_metrics.json"))
    train = result.where("split = 'train'")
    quartiles = rank.group_quantiles(train, ["target"], "truth", {"p25": (0.25, False), "p50": (0.5, False), "p75": (0.75, False)})
    write_table(train.groupBy("target").agg(F.count("*").alias("n"), F.min("truth").alias("min"), F.max("truth").alias("max"),
                                            F.avg("truth").alias("mean")).join(quartiles, "target"), os.path.join(out, "train_targets"))
    mean_truth = F.aggregate("truths", F.lit(0.0), lambda a, b: a + b) / F.size("truths")
    test = regions.where("split = 'test'").select(*REGION_KEYS, array_to_vector("features").alias("features"), mean_truth.alias("mean_truth"))
    write_table(with_principal_axes(test, REGION_KEYS).drop("features"), os.path.join(out, "test_projection"))
    return result


def target_driver_grids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each sample's tiles, by distance from the gene start, move the prediction of each target sample.

    Means of absolute Shapley values over all regions. Also written: the means per feature, the table of the
    strongest cofactors, and one grid per target.
    """
    regions, features, fitted = interval_models(spark, data_dir)
    out = output_dir(spark, "target_driver_grids")
    write_table(treeshap.mean_abs_attributions(regions, "features", features, dict(zip(fitted.outputs, fitted.ensembles))),
                os.path.join(out, "mean_abs"))
    per_feature = spark.read.parquet(os.path.join(out, "mean_abs"))
    write_table(attribution.top_with_other(attribution.cofactor_mean_abs(per_feature), TOP_K), os.path.join(out, "stacked_top"))
    # every region has all features, so the grid is full
    grid = per_feature.select(F.col("output").alias("target"), feature_cofactor("feature").alias("cofactor"),
                              (feature_offset("feature") + TILE_SIZE // 2).alias("centre"), F.col("mean_abs_phi").alias("value"))
    write_table(grid, os.path.join(out, "grids"), ["target"])
    return spark.read.schema(grid.schema).parquet(os.path.join(out, "grids")).select(grid.columns)


# ------------------------------------------------------------------ classification of a long table's regions

CLASS_KEYS = ["region_key", "label"]


def region_class_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of regions from their samples' signal, given as a long reduction.

    Classes are the labels of train and eval, as exact text. Returns every region's probability for each class.
    Writes the trials, the model, test predictions, and the usual tables of test metrics.
    """
    out = output_dir(spark, "region_class_experiment")
    long = long_table_model_splits_job(spark, data_dir).withColumnRenamed("sample", "column").withColumn("is_target", F.lit(False))
    frame, _, _ = region_rows(long, CLASS_KEYS)
    write_table(frame.withColumn("contig", contig_of_region("region_key")), os.path.join(out, "regions"))
    frame = spark.read.parquet(os.path.join(out, "regions"))
    known = frame.where((F.col("split") != "test") & F.col("label").isNotNull())
    classes = [r.label for r in metrics.encode_labels(known, "label").orderBy("code").collect()]
    seen = ensure_eval(known, "split", "label", CLASS_KEYS)
    trials = search_trials(seen.where("split = 'train'"), N_TRIALS, target="label", key_cols=CLASS_KEYS)
    write_trials(spark, trials, os.path.join(out, "search"))
    fitted = model.fit_classifier(seen.withColumn("_is_eval", F.col("split") == "eval"), "label", classes, best_settings(trials),
                                  "_is_eval", key_cols=CLASS_KEYS)
    fitted.save(os.path.join(out, "model"))

    chances = {c: f"chance_{i}" for i, c in enumerate(classes)}
    scored = fitted.probabilities(frame).select("split", *CLASS_KEYS, "prediction", *[F.col(f"`p_{c}`").alias(n) for c, n in chances.items()])
    write_table(scored, os.path.join(out, "predictions"), ["split"])
    scored = spark.read.schema(scored.schema).parquet(os.path.join(out, "predictions"))
    _write_test_tables(spark, scored.where("split = 'test' AND label IS NOT NULL"), classes, chances, out)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("class"), F.col(n).alias("probability")) for c, n in chances.items()]))
    return scored.select("split", *CLASS_KEYS, "prediction", cells.alias("c")).select(
        "split", *CLASS_KEYS, "c.class", "c.probability", (F.col("c.class") == F.col("prediction")).alias("predicted"))


def _write_test_tables(spark: SparkSession, test: DataFrame, classes: list[str], chances: dict[str, str], out: str) -> None:
    confusion = metrics.confusion_counts(test, "label", "prediction")
    table = metrics.classification_scores(confusion, classes).select("metric", "value").unionByName(
        metrics.log_loss(test, "label", chances).select(F.lit("log_loss").alias("metric"), F.col("log_loss").alias("value")))
    evaluation.write_json_document(spark, evaluation.nest_metrics([("test", r.metric, r.value) for r in table.collect()]),
                                   os.path.join(out, "test_metrics.json"))
    for name, part in (("classification_report", metrics.classification_report(confusion)), ("confusion_matrix", confusion),
                       ("roc_auc", evaluation.auc_table(test, "label", chances))):
        part.coalesce(1).write.option("header", True).csv(os.path.join(out, name))
