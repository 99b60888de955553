"""Nearest gene starts of peaks."""

from __future__ import annotations

import os
import random

import pytest

from tessera.operators.nearest import nearest_points
from tessera.plans.gene_links import PEAK_GENE_LINKS_SQL, peak_gene_links_job
from tests.conftest import compare_with_sql, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_match_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    compare_with_sql(peak_gene_links_job(spark, path), PEAK_GENE_LINKS_SQL, path)


def test_nearest_points_equal_brute_force(spark):
    """Dense points, so intervals hold several, touch some and lie midway between others."""
    draw = random.Random(4)
    points = [(c, draw.randrange(300)) for c in "ab" for _ in range(40)] + [("a", 5), ("a", 5), ("a", None), (None, 7)]
    intervals = list({(c, s, s + draw.randrange(1, 12)) for c in "abc" for s in [draw.randrange(-5, 320) for _ in range(150)]})
    expected = set()
    for c, start, end in intervals:
        near = {p: max(0, start - p, p - end + 1) for d, p in points if d == c and p is not None}
        expected |= {(c, start, end, p, n) for p, n in near.items() if n == min(near.values())} or {(c, start, end, None, None)}
    found = nearest_points(spark.createDataFrame(intervals + [(None, 1, 2)], "contig string, start long, end long"),
                           spark.createDataFrame(points, "contig string, anchor long")).collect()
    assert len(found) == len(expected) + 1
    assert {tuple(r) for r in found} == expected | {(None, 1, 2, None, None)}
