"""Seeded, exact-count sampling and class balancing.

Every draw is a pure function of (seed, row key), so results repeat across
runs and survive recomputation. "Keep the first k rows of each class in draw
order" uses the sliced prefix sums of ``rank.ordinals``: a majority class is
spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.draws import index_below, uniform
from tessera.functions.guards import collect_bounded
from tessera.operators.rank import ordinals
from tessera.session import cut_lineage, ship_package

MAX_CLASSES = 10_000
#: Cells of a class in the search for neighbours; larger classes have larger cells.
MAX_PIVOTS = 1024


class TooFewRows(ValueError):
    """Not enough rows to split or to find neighbours among."""


def draw_order(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], seed: int,
               out_col: str = "ordinal", salt: str = "") -> DataFrame:
    """1-based position of each row in its group's seeded draw order (ties broken by key)."""
    drawn = df.withColumn("_u", uniform(seed, *key_cols, salt=salt))
    return ordinals(drawn, group_cols, "_u", list(key_cols), out_col).drop("_u")


def keep_per_group(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], seed: int,
                   k_of_n) -> DataFrame:
    """Keep ``k_of_n(n)`` rows of each group (a Column function of the group size ``n``) by seeded draw."""
    group_cols = list(group_cols)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_k", k_of_n(F.col("_n")))
    ranked = draw_order(df, group_cols, key_cols, seed, "_ord")
    return (ranked.join(F.broadcast(sizes), group_cols).where(F.col("_ord") <= F.col("_k"))
            .drop("_ord", "_n", "_k"))


def round_half_even_count(fraction: float) -> callable:
    frac = min(max(fraction, 0.0), 1.0)
    return lambda n: F.greatest(F.lit(1), F.bround(n * F.lit(frac), 0).cast("long"))


def ceil_count(fraction: float) -> callable:
    if fraction >= 1:
        return lambda n: n
    return lambda n: F.greatest(F.lit(1), F.ceil(n * F.lit(fraction)).cast("long"))


def sample_by_class(df: DataFrame, label_col: str, key_cols: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Per class keep max(1, round-half-even(fraction * n)) rows (fraction clamped to [0, 1])."""
    return keep_per_group(df, [label_col], key_cols, seed, round_half_even_count(fraction))


def sample_fraction(df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep exactly max(1, round-half-even(fraction * n)) rows overall."""
    g = df.withColumn("_all", F.lit(0))
    return keep_per_group(g, ["_all"], key_cols, seed, round_half_even_count(fraction)).drop("_all")


def sample_by_bin(df: DataFrame, bin_col: str, key_cols: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """From each bin keep max(1, ceil(fraction * n)) rows; fraction >= 1 keeps everything."""
    if fraction >= 1:
        return df
    return keep_per_group(df, [bin_col], key_cols, seed, ceil_count(fraction))


def stratified_holdout(df: DataFrame, label_col: str, key_cols: Sequence[str], fraction: float = 0.2,
                       seed: int = 42) -> DataFrame:
    """Add ``part`` = 'fit' or 'holdout'.

    Stratified (each class holds out round-half-even(fraction * n_class)) when at
    least two classes have two or more rows; otherwise one plain split of
    round-half-even(fraction * n) rows. Fewer than 4 rows fail.
    """
    sizes = collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes")
    n = sum(r["count"] for r in sizes)
    if n < 4:
        raise TooFewRows(f"need at least 4 rows to split, found {n}")
    stratified = sum(1 for r in sizes if r["count"] >= 2) >= 2
    group = [label_col] if stratified else ["_all"]
    g = df.withColumn("_all", F.lit(0))
    counts = g.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.bround(F.col("_n") * F.lit(fraction), 0).cast("long"))
    ranked = draw_order(g, group, key_cols, seed, "_ord", salt="holdout").join(F.broadcast(counts), group)
    part = F.when(F.col("_ord") <= F.col("_k"), F.lit("holdout")).otherwise(F.lit("fit"))
    return ranked.withColumn("part", part).drop("_ord", "_n", "_k", "_all")


# ------------------------------------------------------------------ balancing

BALANCE_MODES = ("none", "under", "over", "smote")


def _class_sizes(df: DataFrame, label_col: str) -> list[tuple[str, int]]:
    rows = collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes")
    return sorted((r[label_col], r["count"]) for r in rows)


def undersample(df: DataFrame, label_col: str, key_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Every class reduced to the minority count, without replacement."""
    k = min(n for _, n in _class_sizes(df, label_col))
    return keep_per_group(df, [label_col], key_cols, seed, lambda n: F.least(n, F.lit(k)))


def _extra_draws(df: DataFrame, label_col: str, sizes: list[tuple[str, int]], target: int, seed: int) -> DataFrame:
    """One row per extra draw: (label, draw id, n of the class), generated in parallel by ``range``."""
    need = [(c, n, target - n) for c, n in sizes if target > n]
    spark = df.sparkSession
    if not need:
        return spark.createDataFrame([], f"{label_col} string, draw long, _n long")
    ends = np.cumsum([m for _, _, m in need]).tolist()
    ids = spark.range(0, int(ends[-1])).withColumnRenamed("id", "draw")
    bounds = F.array(*[F.lit(int(e)) for e in ends])
    idx = F.aggregate(bounds, F.lit(0), lambda acc, e: acc + F.when(e <= F.col("draw"), 1).otherwise(0)) + 1
    labels = F.array(*[F.lit(c) for c, _, _ in need])
    counts = F.array(*[F.lit(int(n)) for _, n, _ in need])
    return ids.select(F.element_at(labels, idx).alias(label_col), "draw", F.element_at(counts, idx).alias("_n"))


def oversample(df: DataFrame, label_col: str, key_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Originals kept; each class gets (majority - n) extra copies of its own rows, drawn with replacement.

    Adds ``is_synthetic``. Copies are picked by joining seeded indexes onto the
    rows' draw-order numbers, so no group is gathered into one task.
    """
    sizes = _class_sizes(df, label_col)
    target = max(n for _, n in sizes)
    numbered = draw_order(df, [label_col], key_cols, seed, "_ord", salt="number")
    draws = _extra_draws(df, label_col, sizes, target, seed)
    picks = draws.select(label_col, (index_below(seed, F.col("_n"), "draw", label_col, salt="over") + 1).alias("_ord"))
    copies = picks.join(numbered, [label_col, "_ord"]).drop("_ord").withColumn("is_synthetic", F.lit(True))
    originals = df.withColumn("is_synthetic", F.lit(False))
    return originals.unionByName(copies.select(*originals.columns))


def smote_k(sizes: list[tuple[str, int]], k_max: int = 5) -> int:
    return max(1, min(k_max, min(n for _, n in sizes) - 1))


def _knn_block(k: int):
    def run(key, seeds: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        if seeds.empty or cands.empty:
            return pd.DataFrame({"_ord": [], "_nb": [], "_d": []})
        xs = np.stack(seeds["_sf"].to_numpy())
        cs = np.stack(cands["_cf"].to_numpy())
        # squared distances via the Gram matrix: memory is seeds x candidates, not x features
        d = (xs * xs).sum(axis=1)[:, None] + (cs * cs).sum(axis=1)[None, :] - 2.0 * (xs @ cs.T)
        d = np.maximum(d, 0.0)
        so = seeds["_so"].to_numpy()
        co = cands["_co"].to_numpy()
        d[so[:, None] == co[None, :]] = np.inf
        take = min(k, len(co))
        # order by (distance, neighbour number) so ties resolve the same way everywhere
        order = np.lexsort((np.broadcast_to(co, d.shape), d), axis=1)[:, :take]
        rows = np.repeat(np.arange(len(so)), take)
        cols = order.ravel()
        dist = d[rows, cols]
        keep = np.isfinite(dist)
        return pd.DataFrame({"_ord": so[rows][keep], "_nb": co[cols][keep], "_d": dist[keep]})
    return run


def smote(df: DataFrame, label_col: str, feature_col: str, key_cols: Sequence[str], seed: int = 42,
          k_max: int = 5, block_rows: int = 2048, carry: Sequence[str] = ()) -> DataFrame:
    """Originals kept; each class gains (majority - n) rows x + u (y - x), with x a drawn row of the
    class, y one of x's k nearest other rows of that class and u in [0, 1).

    ``feature_col`` is an array of doubles. Adds ``is_synthetic``; synthetic rows
    carry null keys, and the ``carry`` columns (e.g. a grouping column such as the
    contig) of their seed row x. k = max(1, min(k_max, smallest class - 1)).
    A class of one row has no neighbour to move towards, so it fails the job if it has to grow.
    """
    sizes = _class_sizes(df, label_col)
    target = max(n for _, n in sizes)
    alone = [label for label, n in sizes if n == 1 < target]
    if alone:
        raise TooFewRows(f"one row only, so no neighbours to synthesise rows from: {alone}")
    k = smote_k(sizes, k_max)
    numbered = draw_order(df, [label_col], key_cols, seed, "_ord", salt="number").withColumn("_f", F.col(feature_col))
    draws = _extra_draws(df, label_col, sizes, target, seed)
    picks = draws.select(label_col, "draw", "_n",
                         (index_below(seed, F.col("_n"), "draw", label_col, salt="seed") + 1).alias("_ord"))
    seeds = picks.select(label_col, "_ord").distinct().join(numbered.select(label_col, "_ord", "_f"),
                                                            [label_col, "_ord"])
    neighbours = _neighbour_table(numbered.select(label_col, "_ord", "_f"), seeds, label_col, k, block_rows)
    k_eff = F.least(F.lit(k), F.col("_n") - 1)
    chosen = picks.withColumn("_rank", index_below(seed, k_eff, "draw", label_col, salt="nn") + 1)
    with_nb = chosen.join(neighbours, [label_col, "_ord", "_rank"])
    xf = numbered.select(label_col, "_ord", F.col("_f").alias("_x"), *carry)
    yf = numbered.select(label_col, F.col("_ord").alias("_nb"), F.col("_f").alias("_y"))
    u = uniform(seed, "draw", label_col, salt="gap")
    synth = (with_nb.join(xf, [label_col, "_ord"]).join(yf, [label_col, "_nb"])
             .withColumn("_u", u)
             .select(label_col, F.zip_with("_x", "_y", lambda a, b: a + F.col("_u") * (b - a)).alias(feature_col),
                     *carry))
    originals = df.withColumn("is_synthetic", F.lit(False))
    synthetic = synth.withColumn("is_synthetic", F.lit(True))
    for c in originals.columns:
        if c not in synthetic.columns:
            synthetic = synthetic.withColumn(c, F.lit(None).cast(originals.schema[c].dataType))
    return originals.unionByName(synthetic.select(*originals.columns))


def cells_to_compare(pivots: np.ndarray, size: np.ndarray, radius: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of cells such that a row of cell j may be one of the k nearest of a row of cell i.

    A cell holds ``size`` rows, none farther than ``radius`` from its pivot. By the triangle inequality the cells
    nearest to a row's own pivot bound the distance of its k-th neighbour, and cells that begin beyond it are left out.
    """
    apart = np.sqrt(np.maximum(((pivots[:, None] - pivots[None]) ** 2).sum(axis=2), 0))
    reach = apart + radius
    order = np.argsort(reach, axis=1)
    enough = np.argmax(np.cumsum(size[order], axis=1) > min(k, size.sum() - 1), axis=1)  # the row itself does not count
    farthest = radius + np.take_along_axis(reach, order, 1)[np.arange(len(pivots)), enough]
    return np.nonzero(apart - radius - radius[:, None] <= farthest[:, None] * (1 + 1e-9) + 1e-12)


def _neighbour_table(numbered: DataFrame, seeds: DataFrame, label_col: str, k: int, block_rows: int) -> DataFrame:
    """Exact k nearest same-class rows (Euclidean, self excluded) of every seed row.

    Each row belongs to the cell of its nearest pivot; the first rows of the seeded order, one for each
    ``block_rows`` of a class, are the pivots. Only cells that can hold neighbours are compared (``cells_to_compare``).
    A pair of cells is cut into blocks of about ``block_rows``, and each pair of blocks is one cogrouped task that
    keeps a local top k, so memory is bounded by the block sizes, never by a class or a cell. A final ranking per
    seed over at most k rows per block gives the global top k.
    Output: (label, seed number, rank 1..k, neighbour number).
    """
    spark = numbered.sparkSession
    ship_package(spark)
    wanted = numbered.groupBy(label_col).agg(F.least(F.lit(MAX_PIVOTS), F.ceil(F.max("_ord") / block_rows)).alias("_pivots"))
    found = collect_bounded(numbered.join(F.broadcast(wanted), label_col).where("_ord <= _pivots").select(label_col, "_f"),
                            MAX_PIVOTS * 1000, "pivots")
    pivots: dict[str, list] = {}
    for r in found:
        pivots.setdefault(r[label_col], []).append(r._f)
    shared = spark.sparkContext.broadcast({label: np.array(rows) for label, rows in pivots.items()})

    def place(batches):
        for rows in batches:
            cell, away = np.zeros(len(rows), np.int32), np.zeros(len(rows))
            for label, at in rows.groupby(label_col).indices.items():
                x, p = np.stack(rows["_f"].to_numpy()[at]), shared.value[label]
                square = (x ** 2).sum(axis=1)[:, None] + (p ** 2).sum(axis=1) - 2 * x @ p.T
                cell[at] = square.argmin(axis=1)
                away[at] = np.sqrt(((x - p[cell[at]]) ** 2).sum(axis=1))
            yield rows.assign(_cell=cell, _away=away)

    schema = f"`{label_col}` string, _ord long, _f array<double>, _cell int, _away double"
    placed = cut_lineage(numbered.select(label_col, "_ord", "_f").mapInPandas(place, schema))
    cells = placed.groupBy(label_col, "_cell").agg(F.count("*").alias("n"), F.max("_away").alias("radius"))
    by_label: dict[str, list] = {}
    for r in collect_bounded(cells, MAX_PIVOTS * 1000, "cells"):
        by_label.setdefault(r[label_col], []).append((r._cell, r.n, r.radius))
    pairs = []
    for label, held in by_label.items():
        cell, size, radius = map(np.array, zip(*held))
        blocks = -(-size // block_rows)
        pairs += [(label, int(cell[i]), int(cell[j]), int(blocks[i]), int(blocks[j]))
                  for i, j in zip(*cells_to_compare(shared.value[label][cell], size, radius, k))]
    pairs = F.broadcast(spark.createDataFrame(pairs, f"`{label_col}` string, _i int, _j int, _ni int, _nj int"))

    def dealt(rows: DataFrame, own: str, n_own: str, block: str, n_other: str, other: str) -> DataFrame:
        """Rows of a cell for every block of each cell that they meet."""
        return rows.withColumnRenamed("_cell", own).join(pairs, [label_col, own]) \
            .withColumn(block, F.pmod("_ord", F.col(n_own)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1)))

    keys = [label_col, "_i", "_j", "_sb", "_cb"]
    s = dealt(placed.join(seeds.select(label_col, "_ord"), [label_col, "_ord"], "left_semi"), "_i", "_ni", "_sb", "_nj", "_cb")
    c = dealt(placed, "_j", "_nj", "_cb", "_ni", "_sb")
    local = (s.select(*keys, F.col("_ord").alias("_so"), F.col("_f").alias("_sf")).groupBy(*keys)
             .cogroup(c.select(*[F.col(x).alias(x) for x in keys], F.col("_ord").alias("_co"), F.col("_f").alias("_cf")).groupBy(*keys))
             .applyInPandas(_knn_block_keyed(k, label_col), f"{label_col} string, _ord long, _nb long, _d double"))
    w = Window.partitionBy(label_col, "_ord").orderBy("_d", "_nb")
    return (local.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
            .select(label_col, "_ord", "_rank", "_nb"))


def _knn_block_keyed(k: int, label_col: str):
    inner = _knn_block(k)

    def run(key, seeds: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        out = inner(key, seeds, cands)
        out.insert(0, label_col, key[0] if len(out) else pd.Series([], dtype=object))
        return out[[label_col, "_ord", "_nb", "_d"]]
    return run


def balance(df: DataFrame, mode: str, label_col: str, key_cols: Sequence[str], feature_col: str | None = None,
            seed: int = 42, carry: Sequence[str] = ()) -> DataFrame:
    """Dispatch to a balancing mode: none, under, over or smote; anything else fails.

    ``carry`` names columns that SMOTE rows copy from their seed row."""
    if mode not in BALANCE_MODES:
        raise ValueError(f"unknown balancing mode {mode!r}; expected one of {BALANCE_MODES}")
    labelled = df.withColumn(label_col, F.col(label_col).cast("string"))
    if mode == "none":
        return labelled.withColumn("is_synthetic", F.lit(False))
    if mode == "under":
        return undersample(labelled, label_col, key_cols, seed).withColumn("is_synthetic", F.lit(False))
    if mode == "over":
        return oversample(labelled, label_col, key_cols, seed)
    if feature_col is None:
        raise ValueError("smote needs a feature array column")
    return smote(labelled, label_col, feature_col, key_cols, seed, carry=carry)



def ensure_eval(df: DataFrame, split_col: str, label_col: str | None, key_cols: Sequence[str],
                fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows with split 'train' / 'eval' / others; when there is no 'eval' row, a seeded share of the
    train rows (stratified by ``label_col`` when possible; plain when it is None) becomes the eval split."""
    if not df.where(F.col(split_col) == "eval").isEmpty():
        return df
    train = df.where(F.col(split_col) == "train")
    rest = df.where(F.col(split_col) != "train")
    if label_col is None:
        carved = stratified_holdout(train.withColumn("_one", F.lit("all")), "_one", key_cols, fraction, seed) \
            .drop("_one")
    else:
        carved = stratified_holdout(train, label_col, key_cols, fraction, seed)
    carved = carved.withColumn(split_col, F.when(F.col("part") == "holdout", F.lit("eval")).otherwise(F.lit("train")))
    return carved.drop("part").unionByName(rest)
