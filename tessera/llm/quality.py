"""Quality scores from a factorisation machine.

Features are hashed words, statistics of the text's structure and numeric metadata. Every pair of
features interacts through low-rank factors; the sum over all pairs is half the difference between
the square of the sum and the sum of squares, so a score takes time linear in the document.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.texts import map_texts, score_texts

WORD_BUCKETS = 4096
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
STATISTICS = 10


def features(text: str, metadata: tuple = ()) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a document's features: word buckets (of norm 1), structure, metadata."""
    raw = text.encode()
    words = raw.lower().split()
    n_bytes, n_words = max(len(raw), 1), max(len(words), 1)
    share = lambda characters: (n_bytes - len(raw.translate(None, characters))) / n_bytes if raw else 0.0
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    buckets, counts = np.unique(hashes % WORD_BUCKETS, return_counts=True)
    weights = np.sqrt(counts)
    weights /= max(np.sqrt((weights ** 2).sum()), 1.0)
    repeats = float((hashes[1:] == hashes[:-1]).mean()) if len(words) > 1 else 0.0
    size = np.log1p(len(words)) / 10
    structure = [4 * share(SYMBOLS), 2 * share(UPPER), 4 * share(DIGITS), 4 * share(b"\n"),
                 min(n_bytes / n_words / 20, 2.0), len(set(words)) / n_words, repeats, size,
                 len(set(words)) / n_words * size, float(not words)]
    numbers = [0.0 if v is None or v != v else float(np.log1p(abs(v)) / 10) for v in metadata]
    return (np.concatenate([buckets, WORD_BUCKETS + np.arange(STATISTICS + len(numbers))]),
            np.concatenate([weights, structure, numbers]))


@dataclass
class FactorisationMachine:
    """Weights of a fitted machine; their size depends on the feature space only."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Probability of label 1."""
        parts = value[:, None] * self.factors[index]
        pairs = 0.5 * float((parts.sum(axis=0) ** 2 - (parts ** 2).sum(axis=0)).sum())
        margin = self.bias + float(value @ self.weights[index]) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_machine(examples: list[tuple[int, np.ndarray, np.ndarray]], width: int, rank: int = 8, epochs: int = 30,
                batch: int = 256, rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Minimise log loss by Adam over mini-batches. One label only (or none) gives that label's constant."""
    labels = np.array([y for y, _, _ in examples], float)
    if not 0 < labels.sum() < len(labels):
        return FactorisationMachine(4.0 if len(labels) == 0 or labels[0] else -4.0, np.zeros(width),
                                    np.zeros((width, rank)))
    random = np.random.default_rng(seed)
    theta = np.concatenate([np.zeros((width + 1, 1)), random.normal(0, 0.05, (width + 1, rank))], axis=1)
    theta[-1, 0] = np.log(labels.mean() / (1 - labels.mean()))  # the last row holds the bias
    first, second, step = np.zeros_like(theta), np.zeros_like(theta), 0
    for epoch in range(epochs):
        order = random.permutation(len(examples))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            x = np.zeros((len(chosen), width))
            for row, i in enumerate(chosen):
                x[row, examples[i][1]] = examples[i][2]
            w, v = theta[:-1, 0], theta[:-1, 1:]
            sums = x @ v
            margin = theta[-1, 0] + x @ w + 0.5 * (sums ** 2 - x ** 2 @ v ** 2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            gradient = np.zeros_like(theta)
            gradient[:-1, 0] = error @ x
            gradient[-1, 0] = error.sum()
            gradient[:-1, 1:] = x.T @ (error[:, None] * sums) - v * (error @ x ** 2)[:, None]
            gradient[:-1] += decay * theta[:-1]
            step += 1
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient ** 2
            pace = rate * (1 - epoch / epochs)
            theta -= pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return FactorisationMachine(float(theta[-1, 0]), theta[:-1, 0].copy(), theta[:-1, 1:].copy())


def learn_quality(sample: DataFrame, numbers: list[str] | None = None) -> FactorisationMachine:
    """Fit on a bounded sample of ``id, label, text, *numbers``; only its features come to the driver."""
    numbers = numbers or []

    def prepare():
        def work(keys, texts):
            for key, text in zip(keys, texts):
                index, value = features(text, key[2:])
                yield *key, index.tolist(), value.tolist()
        return work

    rows = map_texts(sample, "id", "text", [
        T.StructField("index", T.ArrayType(T.IntegerType())), T.StructField("value", T.ArrayType(T.DoubleType()))],
        prepare, carry=["label", *numbers]).orderBy("id", "label").select("label", "index", "value").toArrow()
    examples = zip(rows["label"].to_pylist(), *(map(lambda v: v.values.to_numpy(), rows[c]) for c in ("index", "value")))
    return fit_machine(list(examples),
                       WORD_BUCKETS + STATISTICS + len(numbers))


def score_quality(docs: DataFrame, machine: FactorisationMachine, numbers: list[str] | None = None,
                  text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1, higher is better) of every whole text.

    ``numbers`` are the metadata columns the machine was fitted with. Null and empty texts get the
    score of a text without words, null numbers count as 0, and repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def prepare():
        model = shared.value
        return lambda text, metadata: model.score(*features(text, metadata))

    return score_texts(docs, text_col, numbers or [], score_col, prepare)
