"""Forward selection of columns for linear models, from one pass over the rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns whose table of products the driver takes (a column per sample, so it does not grow with the rows).
MAX_COLUMNS = 5000
#: A column keeps less than this share of its variance once the chosen ones explain it in full.
DEPENDENT = 1e-10


def products(rows: DataFrame, values: str, centre: Sequence[float], group: str) -> dict[str, np.ndarray]:
    """Per group, the sums of products of every two entries of ``values`` less ``centre``, after a leading 1.

    Every task adds up its own rows; only its sums are shuffled.
    """
    size = len(centre) + 1
    if size > MAX_COLUMNS:
        raise ValueError(f"{size} columns; at most {MAX_COLUMNS} are compared")
    middle = np.array(centre, float)

    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            groups = np.array(batch.column(group).to_pylist(), object)
            matrix = batch.column(values).flatten().to_numpy(zero_copy_only=False).reshape(-1, size - 1) - middle
            matrix = np.hstack([np.ones((len(matrix), 1)), matrix])
            for name in set(groups):
                part = matrix[groups == name]
                sums[name] = sums.get(name, 0) + part.T @ part
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * size), pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                names=["name", "row", "sums"])

    parts = rows.select(F.col(group), F.col(values)).mapInArrow(add_up, "name string, row int, sums array<double>")
    entries = parts.select("name", "row", F.posexplode("sums").alias("column", "value")) \
        .groupBy("name", "row", "column").agg(F.sum("value").alias("value"))
    lines = entries.groupBy("name", "row").agg(F.transform(F.array_sort(F.collect_list(F.struct("column", "value"))),
                                                           lambda x: x["value"]).alias("sums")).toArrow()
    found: dict[str, np.ndarray] = {}
    for name, row, sums in zip(*(lines.column(c).to_pylist() for c in ("name", "row", "sums"))):
        found.setdefault(name, np.zeros((size, size)))[row] = sums
    return found


def select_forward(train: np.ndarray, target: int, candidates: Sequence[int], min_gain: float = 0.001,
                   tie: float = 1e-9) -> Iterator[tuple[int, float, np.ndarray]]:
    """Columns in order of choice, each with R² on the fitted rows and the model's weights over all columns.

    ``train`` is a table of products with the constant first. Each turn takes the column with which a
    least-squares fit explains most; among those within ``tie`` the first of ``candidates``. It ends when none adds ``min_gain``.
    """
    # what the constant and the chosen columns leave of all products
    left = train - np.outer(train[:, 0], train[0]) / train[0, 0]
    variance = left.diagonal().copy()
    chosen: list[int] = []
    while True:
        free = [c for c in candidates if c not in chosen and left[c, c] > DEPENDENT * variance[c] and variance[c] > 0]
        if not free:
            return
        gains = np.array([left[c, target] ** 2 / left[c, c] for c in free]) / variance[target]
        if gains.max() < min_gain:
            return
        best = free[int(np.argmax(gains >= gains.max() - tie))]
        chosen.append(best)
        left = left - np.outer(left[:, best], left[best]) / left[best, best]
        used = [0, *chosen]
        weights = np.zeros(len(train))
        weights[used] = np.linalg.solve(train[np.ix_(used, used)], train[used, target])
        yield best, float(1 - max(left[target, target], 0.0) / variance[target]), weights


def explained(held_out: np.ndarray, target: int, weights: np.ndarray) -> float:
    """R² of a linear model on other rows, from their table of products."""
    error = weights.copy()
    error[target] -= 1
    total = held_out[target, target] - held_out[0, target] ** 2 / held_out[0, 0]
    return float(1 - error @ held_out @ error / total)
