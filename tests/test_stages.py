"""Stage outputs that other sessions reuse, and that a change of their input or parameters replaces."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from tessera.sources.stages import MANIFEST, reuse_or_build

SECOND_SESSION = """
import sys
from tessera.session import build_session
from tessera.sources.stages import reuse_or_build
spark = build_session("local[1]", extra={"spark.checkpoint.dir": sys.argv[1]})
def build(folder):
    spark.range(7).write.parquet(folder + "/rows")
print("folder", reuse_or_build(spark, "numbers", [sys.argv[2]], {"a": 1}, build))
"""


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "input.parquet")
    spark.range(3).write.parquet(path)
    return path


def test_another_session_finds_the_output(tmp_path, table):
    run = lambda: subprocess.run([sys.executable, "-c", SECOND_SESSION, str(tmp_path / "shared"), table], check=True, text=True,
                                 capture_output=True).stdout.splitlines()[-1]
    first = run()
    assert first.startswith("folder") and run() == first


def test_changes_lead_to_a_new_output(spark, table, monkeypatch, tmp_path):
    monkeypatch.setattr("tessera.sources.stages.store_dir", lambda spark: str(tmp_path / "store"))
    built = []

    def build(folder):
        built.append(folder)
        spark.read.parquet(table).write.parquet(os.path.join(folder, "rows"))

    reuse = lambda **params: reuse_or_build(spark, "numbers", [table], params, build)
    first = reuse(a=1)
    assert reuse(a=1) == first and reuse(a=2) != first and len(built) == 2
    spark.range(5).write.mode("overwrite").parquet(table)  # rewritten in place
    again = reuse(a=1)
    assert again != first and spark.read.parquet(os.path.join(again, "rows")).count() == 5
    monkeypatch.setattr("tessera.sources.stages.code_digest", lambda: "another version")
    assert reuse(a=1) not in (first, again)
    monkeypatch.undo()
    monkeypatch.setattr("tessera.sources.stages.store_dir", lambda spark: str(tmp_path / "store"))
    os.remove(os.path.join(again, MANIFEST))  # as if the attempt had stopped early
    assert reuse(a=1) not in (first, again)
