"""Forward selection of cofactors against least squares by numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.plans.cofactor_panel import cofactor_panel_selection_job, cofactor_panels
from tessera.plans.signal import model_splits

SCHEMA = "split string, contig string, anchor long, name string, column string, value double, is_target boolean"


def panels_by_least_squares(rows):
    """``(target, step) -> (cofactor, train R², test R²)``, every candidate fitted anew in every step."""
    cells = {}
    for split, contig, anchor, name, column, value, is_target in rows:
        key = column if is_target else column.rpartition("_")[0]
        cells.setdefault((split, contig, anchor, name), {}).setdefault((key, is_target), []).append(value)
    columns = sorted({c for region in cells.values() for c in region})
    table = {s: {c: np.array([np.mean(r.get(c, [0.0])) for k, r in cells.items() if k[0] == s]) for c in columns}
             for s in ("train", "test")}
    cofactors, result = [c for c in columns if not c[1]], {}

    def fit(chosen, target, on):
        design = lambda s: np.column_stack([np.ones(len(table[s][target])), *(table[s][c] for c in chosen)])
        weights = np.linalg.lstsq(design("train"), table["train"][target], rcond=1e-10)[0]
        truth = table[on][target]
        if len(truth) < 2 or np.ptp(truth) == 0:
            return None
        return 1 - ((truth - design(on) @ weights) ** 2).sum() / ((truth - truth.mean()) ** 2).sum()

    for target in (c for c in columns if c[1] and np.ptp(table["train"][c]) > 0):
        chosen, r2 = [], 0.0
        while len(chosen) < len(cofactors):
            scores = {c: fit([*chosen, c], target, "train") for c in cofactors if c not in chosen}
            if max(scores.values()) - r2 < 0.001:
                break
            best = min(c for c, s in scores.items() if s >= max(scores.values()) - 1e-9)
            chosen, r2 = [*chosen, best], scores[best]
            result[target[0], len(chosen)] = (best[0], r2, fit(chosen, target, "test"))
    return result


def assert_same_panels(found, expected):
    assert {(r.target, r.step): r.cofactor for r in found} == {k: v[0] for k, v in expected.items()}
    for r in found:
        _, train, test = expected[r.target, r.step]
        assert r.train_r2 == pytest.approx(train, abs=1e-9)
        assert r.test_r2 == (None if test is None else pytest.approx(test, abs=1e-7))


def test_panels_of_made_up_signal(spark):
    """A copied, a summed and a constant cofactor; one target is constant on train, one on test."""
    draw, rows = np.random.default_rng(6), []
    for i in range(120):
        split = "test" if i % 4 == 0 else "train"
        a, b, c = draw.random(3)
        for name, value in {"A_1": a, "A_2": a, "B_1": b, "C_1": c, "D_1": (a + b) / 2, "E_1": 0.3}.items():
            rows += [(split, "chr1", i, None, f"{name}_{offset}", float(value + shift), False) for offset, shift in ((-250, 0.1), (0, -0.1))]
        truths = {"T_1": 0.6 * a + 0.3 * b + 0.05 * draw.random(), "flat": 0.5 if split == "train" else b,
                  "late": c if split == "train" else 0.25}
        rows += [(split, "chr1", i, None, name, float(value), True) for name, value in truths.items()]
    found = cofactor_panels(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert_same_panels(found, panels_by_least_squares(rows))
    assert {r.target for r in found} == {"T_1", "late"}


def test_panels_of_nothing(spark):
    assert cofactor_panels(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_job_equals_least_squares(spark, sf001):
    rows = [tuple(r) for r in model_splits(spark, sf001).select(*(c.split()[0] for c in SCHEMA.split(", "))).collect()]
    assert_same_panels(cofactor_panel_selection_job(spark, sf001).collect(), panels_by_least_squares(rows))
