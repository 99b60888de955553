"""Which samples are worth sequencing: the smallest panels of cofactors that explain a target's signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.guards import collect_bounded
from tessera.functions.names import feature_cofactor
from tessera.operators.forward_selection import MAX_COLUMNS, explained, products, select_forward
from tessera.plans.experiments import region_rows
from tessera.plans.signal import REGION_KEYS, model_splits
from tessera.session import cut_lineage

PANEL_SCHEMA = "target string, step int, cofactor string, train_r2 double, test_r2 double"


def cofactor_panels(spark: SparkSession, rows: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Cofactors of every target in order of choice, with R² on train and on test regions.

    ``rows`` are long model rows (split, region, column, value, ``is_target``). A cofactor's signal in a region is the mean over its tiles.
    A target that is constant on train regions has no panel; ``test_r2`` is null if it is constant on test regions
    or these are fewer than two.
    """
    name = F.when(F.col("is_target"), F.col("column")).otherwise(feature_cofactor("column"))
    signals = cut_lineage(rows.where("split IN ('train', 'test')").groupBy("split", *REGION_KEYS, name.alias("column"), "is_target")
                          .agg(F.avg("value").alias("value")))
    spread = collect_bounded(signals.groupBy("split", "column", "is_target").agg(
        F.avg("value").alias("mean"), (F.min("value") < F.max("value")).alias("varies")), 2 * MAX_COLUMNS, "cofactors and targets")
    varies = {(r.split, r.column, r.is_target) for r in spread if r.varies}
    means = {(r.column, r.is_target): r.mean for r in spread if r.split == "train"}
    frame, cofactors, targets = region_rows(signals, REGION_KEYS)
    columns = [(c, False) for c in cofactors] + [(t, True) for t in targets]
    tables = products(frame.select("split", F.concat("features", "truths").alias("values")), "values",
                      [means.get(c, 0.0) for c in columns], "split") if columns else {}
    found = []
    candidates = [i for i, c in enumerate(cofactors, 1) if ("train", c, False) in varies]
    for i, target in enumerate(targets, len(cofactors) + 1):
        if ("train", target, True) not in varies:
            continue
        for step, (best, r2, weights) in enumerate(select_forward(tables["train"], i, candidates, min_gain), 1):
            test = explained(tables["test"], i, weights) if ("test", target, True) in varies else None
            found.append((target, step, cofactors[best - 1], r2, test))
    return spark.createDataFrame(found, PANEL_SCHEMA)


def cofactor_panel_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target sample, the cofactors that together explain its signal around gene starts, best first."""
    return cofactor_panels(spark, model_splits(spark, data_dir))
