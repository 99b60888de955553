"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are taken in fixed point, so sums over all rows are exact and do not depend on how Spark deals the
rows. Eigenvectors of the covariance are first found in single precision. Matrix products in extended precision
then correct all of them at once, each turn doubling the right digits; eigenvectors of nearly equal eigenvalues,
which single precision mixes up, are first told apart by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ship_package

#: Components whose share of the variance is below this are rounding errors of a smaller space.
LEAST_SHARE = 1e-13
MAX_TURNS = 40
#: Eigenvalues closer than this, relative to the matrix, are told apart by a problem of their own in every turn:
#: rounding errors over such a gap would turn their vectors visibly.
LEAST_GAP = 1e-8


def fixed_point(vector: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * entry) + offset`` of every entry, in doubles; null for a vector with entries that are no numbers."""
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.when(~F.exists(vector, odd) & (F.size(vector) > 0),
                  F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def refine_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values, vectors`` (columns) of a symmetric matrix in extended precision, largest value first.

    Each turn measures how far the vectors are from orthonormal and the matrix from diagonal in their basis, and
    takes both out to first order.
    """
    a = matrix.astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    size = np.abs(a).max() or 1
    x = np.linalg.eigh((a / size).astype(np.float32))[1].astype(np.longdouble)

    def measure(x):
        lack, inside = one - x.T @ x, x.T @ a @ x
        inside = (inside + inside.T) / 2
        values = np.diag(inside) / (1 - np.diag(lack))
        return lack, inside, values, 2 * (np.linalg.norm((inside - np.diag(values)).astype(float))
                                          + np.linalg.norm(a.astype(float)) * np.linalg.norm(lack.astype(float)))

    for _ in range(MAX_TURNS):
        _, inside, values, blur = measure(x)
        order = np.argsort(-values)
        ends = -np.diff(values[order]) > max(blur, LEAST_GAP * size)
        cluster = np.empty(len(a), int)
        cluster[order] = np.concatenate(([0], np.cumsum(ends)))
        for number in np.flatnonzero(np.bincount(cluster) > 1):
            part = x[:, cluster == number]
            # without their common part the small differences keep all their digits
            apart = part.T @ (a @ part - values[cluster == number].mean() * part)
            x[:, cluster == number] = part @ np.linalg.eigh((apart + apart.T).astype(float) / 2)[1]
        lack, inside, values, _ = measure(x)
        together = cluster == cluster[:, None]
        change = np.where(together, lack / 2, (inside + values * lack) / np.where(together, 1, values - values[:, None]))
        x = x + x @ change
        if np.abs(change).max() < 1e-16:
            break
    values = measure(x)[2]
    order = np.argsort(-values)
    return values[order], x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))


def _summed(vectors: DataFrame, add, kind: str) -> dict[int, list]:
    """Sums over all rows of the matrices that ``add`` makes of each batch, as rows by number.

    Each task adds up its own first, so what is shuffled and collected follows the vectors' length, not their number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = add(_matrix(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], names=["i", "v"])

    parts = vectors.select("x").mapInArrow(run, f"i int, v array<{kind}>")
    # whole numbers are added as decimals, which do not overflow
    value = F.col("v").cast("decimal(38,0)") if kind == "bigint" else F.col("v")
    sums = parts.select("i", F.posexplode("v").alias("j", "v")).groupBy("i", "j").agg(F.sum(value).alias("v")) \
        .groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "v")))["v"].alias("v"))
    return {r.i: r.v for r in sums.collect()}


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _products(y: np.ndarray) -> np.ndarray:
    """Exact ``y.T @ y`` of whole numbers: no more rows at once than doubles can add up exactly."""
    most = int(np.abs(y).max()) or 1
    step = max(1, 2 ** 53 // most ** 2)
    real = y.astype(np.float64)
    return sum((real[i:i + step].T @ real[i:i + step]).astype(np.int64) for i in range(0, len(y), step))


def whiten(rows: DataFrame, id_col: str, vector_col: str, n_components: int = 32) -> DataFrame:
    """Whitened components of fixed-point vectors (arrays of long), one row per vector and component.

    Columns: id, ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation`` (exact sum over dimensions
    of (n * x - sum)^2; the job fails where that is no long), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (largest absolute entry of the whitened components' covariance minus the identity).

    All vectors are fitted on. Null vectors are left out, and so are vectors whose length is not the most
    frequent one (of equally frequent ones, the largest). Repeated rows count each time and stay, as do null ids. Components without variance have
    no rows, so an empty table, a single vector or equal vectors give an empty result. Other columns are ignored.
    """
    ship_package(rows.sparkSession)
    given = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where("x IS NOT NULL AND size(x) > 0")
    schema = T.StructType([
        T.StructField(id_col, rows.schema[id_col].dataType), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()), T.StructField("explained", T.DoubleType()),
        T.StructField("identity_error", T.DoubleType())])
    usual = given.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, given = usual["count"], given.where(F.size("x") == usual.d)

    total = [int(v) for v in _summed(given, lambda x: x.sum(axis=0)[None], "bigint")[0]]
    # centred on the whole number next to the mean, products are small and exact; the rest of the mean follows
    centre = np.array([round(v / n) for v in total])
    rest = np.array([v - n * int(c) for v, c in zip(total, centre)], object)
    products = _summed(given, lambda x: _products(x - centre), "bigint")
    products = np.array([[int(v) for v in products[i]] for i in range(usual.d)], object)
    covariance = (n * products - np.outer(rest, rest)).astype(np.longdouble) / np.longdouble(n) ** 2
    values, vectors = refine_eigenvectors(covariance)
    variance = np.trace(covariance)
    kept = min(n_components, int((values > LEAST_SHARE * variance).sum()))
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    loadings = (vectors[:, :kept] / np.sqrt(values[:kept])).astype(np.float64)
    mean = np.array([float(v) / n for v in rest])
    white = lambda x: (x - centre - mean) @ loadings

    def moments(x):
        z = white(x)
        return np.vstack([z.T @ z, z.sum(axis=0)])

    found = _summed(given, moments, "double")
    found = np.array([found[i] for i in range(kept + 1)]) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(kept)).max())
    explained, whole_rest = (values[:kept] / variance).astype(np.float64), rest.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.names
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"])
                apart = x - centre
                if (((n * apart.astype(np.float64) - whole_rest) ** 2).sum(axis=1) > 2.0 ** 62).any():
                    raise OverflowError("the deviation of a vector does not fit a long")
                deviation = ((n * apart - whole_rest) ** 2).sum(axis=1)
                at = np.repeat(np.arange(len(x)), kept)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(at)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(at), n)), pa.array(deviation[at]), pa.array(white(x).ravel()),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(at), error))], names=names)

    return given.mapInArrow(run, schema)
