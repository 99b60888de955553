"""The store of tile signal over several deliveries, made up for the test."""

from __future__ import annotations

import pytest

from tessera.operators.rangejoin import tile_means
from tessera.plans import signal_store
from tessera.plans.signal import TILE_KEYS
from tessera.plans.signal_store import latest_version, stored_means, update_store

RUNS = "sample string, contig string, start long, end long, value double"
TILES = "contig string, anchor long, name string, offset long, start long, end long"


def test_only_changed_samples_are_computed(spark, tmp_path):
    store, nan = str(tmp_path / "store"), float("nan")
    tile_rows = [("chr1", 100, "g", 0, 100, 200), ("chr1", 100, None, 0, 100, 200), ("2", 500, "h", -50, 450, 550)]
    tiles = spark.createDataFrame(tile_rows, TILES)
    first = [("same", "chr1", 90, 150, 2.0), ("same", "2", 460, 470, nan), ("gone", "chr1", 100, 110, 1.0), ("7", "2", 500, 540, 3.0)]
    second = [first[1], first[0], first[0], ("7", "2", 500, 540, 4.0), ("fresh", "chr1", 0, 1000, 1.0), ("far", "chr9", 0, 9, 1.0)]

    def deliver(rows, tiles=tiles):
        runs = spark.createDataFrame(rows, RUNS)
        report = {r.sample: (r.status, r.changed_tiles, round(r.signal, 9)) for r in update_store(spark, store, tiles, runs).collect()}
        whole = tile_means(tiles, runs, sorted({r[0] for r in rows}), TILE_KEYS)
        key = lambda row: tuple(map(str, row))
        assert sorted(map(tuple, stored_means(spark, store).collect()), key=key) == sorted(map(tuple, whole.collect()), key=key)
        return report, latest_version(spark, store)

    report, (number, version) = deliver(first)
    assert number == 1 and report == {"same": ("new", 2, 2.0), "gone": ("new", 2, 0.2), "7": ("new", 1, 1.2)}
    report, (number, updated) = deliver(second)
    assert report == {"same": ("unchanged", 0, 2.0), "gone": ("removed", 2, 0.0), "7": ("changed", 1, 1.6),
                      "fresh": ("new", 2, 2.0), "far": ("new", 0, 0.0)}
    assert updated["samples"]["same"] == version["samples"]["same"]  # read from the part that the first delivery wrote
    report, again = deliver(second)
    assert again == (number, updated) and {r[:2] for r in report.values()} == {("unchanged", 0)}
    # other tiles: everything is computed anew, though no run changed
    report, (_, rebuilt) = deliver(second, spark.createDataFrame(tile_rows[:1], TILES))
    assert {r[0] for r in report.values()} == {"unchanged"} and report["fresh"][1:] == (1, pytest.approx(1.0))
    assert not {s["part"] for s in rebuilt["samples"].values()} & {s["part"] for s in updated["samples"].values()}


def test_tasks_that_drop_repeated_runs_follow_the_data(spark, monkeypatch):
    monkeypatch.setattr(signal_store, "TASK_ROWS", 3)
    plans, collect = [], signal_store.collect_bounded
    monkeypatch.setattr(signal_store, "collect_bounded", lambda df, *rest: plans.append(df._jdf.queryExecution().executedPlan().toString()) or collect(df, *rest))
    rows = [("a", "c", i, i + 1, 1.0) for i in range(20)]
    digests = [signal_store.run_digests(spark.createDataFrame(r, RUNS)) for r in (rows, rows + rows)]
    assert digests[0] == digests[1] and "hashpartitioning(h1" in plans[0] and ", 7)" in plans[0]
