"""Held-out evaluation: regression errors, rank correlation, confusion counts and class scores.

Classification metrics are derived from the confusion counts, a table with at
most labels x labels rows per scope, so every metric after the first
aggregation runs on a tiny table whatever the number of scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import look_up
from tessera.operators.rank import value_ranks
from tessera.session import cut_lineage

EPS = 2.220446049250313e-16


def with_scopes(df: DataFrame, split_col: str = "split", overall: str = "all") -> DataFrame:
    """Duplicate each row into its split's scope and the overall scope (narrow explode)."""
    return df.withColumn("scope", F.explode(F.array(F.col(split_col), F.lit(overall))))


# ------------------------------------------------------------------ regression

def regression_scores(pairs: DataFrame, y: str, p: str, group_cols: Sequence[str] = ("scope",)) -> DataFrame:
    """n, MSE, MAE and R2 per group over rows where both y and p are non-null.

    R2 = 1 - SSE/SST; with SST = 0 it is 1 when SSE = 0, else 0. Sums come from
    one aggregation pass.
    """
    ok = pairs.where(F.col(y).isNotNull() & F.col(p).isNotNull())
    err = F.col(y) - F.col(p)
    agg = ok.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"), (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"))
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(*group_cols, "n", "mse", "mae", r2.alias("r2"))


def spearman(pairs: DataFrame, y: str, p: str, group_cols: Sequence[str] = ("scope",)) -> DataFrame:
    """Pearson correlation of average ranks per group; null when a side is constant or n < 2.

    Ranks come from the distributed prefix sums in ``rank``, not from a single
    ordered window.
    """
    ok = cut_lineage(pairs.where(F.col(y).isNotNull() & F.col(p).isNotNull()).select(*group_cols, y, p))
    # ranks are looked up by (group, value), so no row identifier is needed; tied values make frequent keys
    both = ok
    for column, rank in ((y, "_ry"), (p, "_rp")):
        ranks = cut_lineage(value_ranks(ok, group_cols, column).withColumnRenamed("rank", rank))
        both = look_up(both, ranks, [*group_cols, column], rank, "n")
    # F.corr would divide by 0 where a side is constant
    rho = F.try_divide(F.covar_pop("_ry", "_rp"), F.stddev_pop("_ry") * F.stddev_pop("_rp"))
    return both.groupBy(*group_cols).agg(rho.alias("rho"))


# ------------------------------------------------------------------ classification

def confusion_counts(df: DataFrame, true_col: str, pred_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Counts per (group, true, pred) over the full label grid of each group, 0-filled.

    Labels of a group are the distinct values of true and pred together.
    """
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, F.col(true_col).alias("true_label"), F.col(pred_col).alias("pred_label")) \
        .agg(F.count(F.lit(1)).alias("count"))
    labels = (counts.select(*group_cols, F.col("true_label").alias("label"))
              .unionByName(counts.select(*group_cols, F.col("pred_label").alias("label")))
              .groupBy(*group_cols).agg(F.array_sort(F.collect_set("label")).alias("labels")))
    grid = (labels.select(*group_cols, F.explode("labels").alias("true_label"), "labels")
            .select(*group_cols, "true_label", F.explode("labels").alias("pred_label")))
    return (grid.join(counts, [*group_cols, "true_label", "pred_label"], "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")))


def per_label_counts(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """tp, predicted count, support (true count) per (group, label)."""
    group_cols = list(group_cols)
    tp = confusion.where(F.col("true_label") == F.col("pred_label")).select(
        *group_cols, F.col("true_label").alias("label"), F.col("count").alias("tp"))
    support = confusion.groupBy(*group_cols, F.col("true_label").alias("label")).agg(F.sum("count").alias("support"))
    predicted = confusion.groupBy(*group_cols, F.col("pred_label").alias("label")).agg(
        F.sum("count").alias("predicted"))
    return tp.join(support, [*group_cols, "label"]).join(predicted, [*group_cols, "label"])


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_label_scores(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """precision, recall, f1, support per label; any 0/0 is 0."""
    c = per_label_counts(confusion, group_cols)
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("support"))
    out = c.select(*group_cols, "label", "tp", precision.alias("precision"), recall.alias("recall"),
                   F.col("support").cast("long").alias("support"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def classification_report(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per-label rows plus 'accuracy', 'macro avg' and 'weighted avg' rows (item, precision, recall, f1, support)."""
    group_cols = list(group_cols)
    per = per_label_scores(confusion, group_cols)
    totals = confusion.groupBy(*group_cols).agg(
        F.sum("count").alias("_n"), F.sum(F.when(F.col("true_label") == F.col("pred_label"), F.col("count"))
                                          .otherwise(0)).alias("_ok"))
    acc = _ratio(F.col("_ok"), F.col("_n"))
    accuracy = totals.select(*group_cols, F.lit("accuracy").alias("item"), acc.alias("precision"),
                             acc.alias("recall"), acc.alias("f1"), F.col("_n").cast("long").alias("support"))
    macro = per.groupBy(*group_cols).agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        F.sum("support").cast("long").alias("support")).withColumn("item", F.lit("macro avg"))
    s = F.col("support")
    weighted = per.groupBy(*group_cols).agg(
        _ratio(F.sum(F.col("precision") * s), F.sum(s)).alias("precision"),
        _ratio(F.sum(F.col("recall") * s), F.sum(s)).alias("recall"),
        _ratio(F.sum(F.col("f1") * s), F.sum(s)).alias("f1"),
        F.sum(s).cast("long").alias("support")).withColumn("item", F.lit("weighted avg"))
    cols = [*group_cols, "item", "precision", "recall", "f1", "support"]
    per = per.drop("tp")
    return (per.withColumnRenamed("label", "item").select(*cols)
            .unionByName(accuracy.select(*cols)).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols)))


def classification_scores(confusion: DataFrame, classes: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """accuracy, balanced_accuracy, macro_f1, weighted_f1 and per_class_f1/<c> as (metric, value) rows.

    balanced accuracy averages recall over labels that occur in the truth; macro
    and weighted F1 run over labels in truth or prediction.
    """
    group_cols = list(group_cols)
    per = per_label_scores(confusion, group_cols)
    s = F.col("support")
    wide = per.groupBy(*group_cols).agg(
        _ratio(F.sum("tp"), F.sum(s)).alias("accuracy"),
        F.avg(F.when(s > 0, F.col("recall"))).alias("balanced_accuracy"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("f1") * s), F.sum(s)).alias("weighted_f1"),
        *[F.coalesce(F.max(F.when(F.col("label") == c, F.col("f1"))), F.lit(0.0)).alias(f"per_class_f1/{c}")
          for c in classes])
    metrics = ["accuracy", "balanced_accuracy", "macro_f1", "weighted_f1"] + [f"per_class_f1/{c}" for c in classes]
    return wide.select(*group_cols, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("double").alias("value")) for m in metrics])).alias("m")) \
        .select(*group_cols, "m.metric", "m.value")


def log_loss(df: DataFrame, true_col: str, prob_cols: dict[str, str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean -ln p(true) with p clipped to [eps, 1-eps]; a group whose truth has a label
    outside ``prob_cols`` gets no row. Probabilities are used as given."""
    group_cols = list(group_cols)
    p_true = F.lit(None).cast("double")
    for label, col in prob_cols.items():
        p_true = F.when(F.col(true_col) == label, F.col(col)).otherwise(p_true)
    clipped = F.greatest(F.lit(EPS), F.least(F.lit(1 - EPS), p_true))
    known = F.col(true_col).isin(list(prob_cols))
    agg = df.groupBy(*group_cols).agg(
        F.avg(-F.log(clipped)).alias("log_loss"), F.count(F.lit(1)).alias("n"),
        F.min(known.cast("int")).alias("_all_known"))
    return agg.where(F.col("_all_known") == 1).select(*group_cols, "log_loss", "n")


# ------------------------------------------------------------------ labels

class TooFewClasses(ValueError):
    """Fewer than two distinct class labels."""


def encode_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Classes = sorted distinct non-null labels (code-point order) with 0-based codes; >= 2 required."""
    distinct = labels.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("string").alias("label")) \
        .distinct()
    n = distinct.count()
    if n < 2:
        raise TooFewClasses(f"need at least 2 classes, found {n}")
    w = Window.orderBy("label")
    return distinct.select("label", (F.row_number().over(w) - 1).cast("int").alias("code"),
                           F.lit(n == 2).alias("binary"))


def capped_categories(labels: DataFrame, label_col: str, max_labels: int = 4, other: str = "Other") -> DataFrame:
    """Keep all labels when there are at most ``max_labels``; else the ``max_labels - 1`` most
    frequent (ties: label ascending) and fold the rest into ``other``."""
    counts = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(label_col).alias("label")) \
        .agg(F.count(F.lit(1)).alias("count"))
    n_labels = counts.count()
    # the label table has one row per distinct label: a small, global ranking
    w = Window.orderBy(F.col("count").desc(), F.col("label").asc())
    ranked = counts.withColumn("_rank", F.row_number().over(w))
    keep = F.lit(n_labels <= max_labels) | (F.col("_rank") <= max_labels - 1)
    category = F.when(keep, F.col("label")).otherwise(F.lit(other))
    return ranked.select("label", category.alias("category"), F.col("count").cast("long"))
