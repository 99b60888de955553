"""Hold-out splits by contig lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_labels(contig: Column, eval_contigs: Sequence[str], test_contigs: Sequence[str]) -> Column:
    """Array of split names for a contig: 'test' and/or 'eval' for held-out contigs, else 'train'.

    A contig in both lists belongs to both held-out splits.
    """
    in_test = contig.isin(list(test_contigs)) if test_contigs else F.lit(False)
    in_eval = contig.isin(list(eval_contigs)) if eval_contigs else F.lit(False)
    labels = F.array(F.when(in_test, F.lit("test")), F.when(in_eval, F.lit("eval")),
                     F.when(~in_test & ~in_eval, F.lit("train")))
    return F.filter(labels, lambda x: x.isNotNull())


def contig_holdout(df: DataFrame, eval_contigs: Sequence[str] = ("chr8",), test_contigs: Sequence[str] = ("chr9",),
                   contig_col: str = "contig") -> DataFrame:
    """Add ``split``; rows of a contig in both lists appear once per held-out split (narrow explode)."""
    return df.withColumn("split", F.explode(split_labels(F.col(contig_col), eval_contigs, test_contigs)))


def single_split(contig: Column, eval_contig: str = "chr8", test_contig: str = "chr9") -> Column:
    """'test', 'eval' or 'train' for one test and one eval contig."""
    return (F.when(contig == test_contig, F.lit("test")).when(contig == eval_contig, F.lit("eval"))
            .otherwise(F.lit("train")))


def grouped_fold_table(rows: DataFrame, group_col: str = "contig", max_folds: int = 3,
                       max_groups: int = 100_000) -> DataFrame:
    """Whole groups (contigs) to up to ``max_folds`` folds, balancing row counts.

    Groups are taken by row count descending (name ascending on ties) and each
    goes to the fold with the fewest rows so far (lowest fold on ties). Only the
    per-group counts, one row per contig, reach the driver.
    """
    from tessera.functions.guards import collect_bounded

    counts = collect_bounded(rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_rows")), max_groups, "groups")
    ordered = sorted(((r[group_col], r["n_rows"]) for r in counts), key=lambda t: (-t[1], t[0]))
    k = min(max_folds, len(ordered))
    loads = [0] * k
    assigned = []
    for name, n in ordered:
        fold = min(range(k), key=lambda i: (loads[i], i))
        loads[fold] += n
        assigned.append((name, int(n), fold))
    schema = f"{group_col} string, n_rows long, fold int"
    return rows.sparkSession.createDataFrame(assigned, schema)


def stratified_folds(rows: DataFrame, label_col: str, key_cols: list[str], seed: int = 42,
                     max_folds: int = 3) -> tuple[DataFrame, int]:
    """Fold number per row, spread within each class so fold counts differ by at most one.

    k = min(max_folds, smallest class count); k < 2 gives no folds (empty result).
    """
    from tessera.functions.guards import collect_bounded
    from tessera.operators.sampling import draw_order

    sizes = collect_bounded(rows.groupBy(label_col).count(), 10_000, "classes")
    k = min([max_folds] + [r["count"] for r in sizes]) if sizes else 0
    if k < 2:
        return rows.where(F.lit(False)).withColumn("fold", F.lit(0)), k
    numbered = draw_order(rows, [label_col], key_cols, seed, "_ord", salt="fold")
    return numbered.withColumn("fold", F.pmod(F.col("_ord") - 1, F.lit(k)).cast("int")).drop("_ord"), k
