"""Interval path end to end on tables where every selected sample has a read total.

The given tables always hold selected samples without a read total, so these
jobs fail on them (as they must). Here the sf0.01 tables are copied with the
missing totals filled in, to exercise the jobs' normal path.
"""

from __future__ import annotations

import os
import re
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tessera.plans import signal, signal_sql
from tests.conftest import compare_with_sql, data_root

TABLES = ["sample_sheet", "gene_models", "coverage_runs", "peaks"]


@pytest.fixture(scope="module")
def with_totals(tmp_path_factory):
    folder = tmp_path_factory.mktemp("with-totals")
    src = os.path.join(data_root(), "sf0.01")
    for t in TABLES:
        if t == "sample_sheet":
            sheet = pq.read_table(os.path.join(src, f"{t}.parquet"))
            # made-up read totals for the samples that lack one
            totals = pc.fill_null(sheet["total_reads"], pa.scalar(12_345_678, pa.int64()))
            sheet = sheet.set_column(sheet.schema.get_field_index("total_reads"), "total_reads", totals)
            pq.write_table(sheet, os.path.join(folder, f"{t}.parquet"))
        else:
            shutil.copytree(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet")) \
                if os.path.isdir(os.path.join(src, f"{t}.parquet")) \
                else shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def matrix(spark, with_totals):
    return {(r.contig, r.anchor, r.name, r.offset, r.sample): r.value
            for r in signal.tile_signal_matrix_job(spark, with_totals).collect()}


@pytest.fixture(scope="module")
def selected(spark, with_totals):
    return signal.selected_sample_list(spark, with_totals)


def test_rpkm_matches_sql(spark, with_totals):
    sql = signal_sql._RPKM + '\nSELECT contig, anchor, name, "offset", sample, rpkm FROM rpkm'
    compare_with_sql(signal.rpkm_signal_job(spark, with_totals), sql, with_totals)


def test_tile_signal_matrix_is_the_profile_of_the_selected_samples(spark, with_totals, matrix, selected):
    chosen, _ = selected
    n_tiles = signal.gene_tiles(spark, with_totals).count()
    assert len(matrix) == n_tiles * len(chosen)
    assert all(0.0 <= v <= 1.0 for v in matrix.values())
    profile = {(r.contig, r.anchor, r.name, r.offset, r.sample): r.value
               for r in signal.bounded_signal_profile_job(spark, with_totals).collect()}
    covered = {k[4] for k in profile}
    for key, value in matrix.items():
        if key[4] in covered:
            assert value == pytest.approx(profile[key], abs=1e-12)
        else:
            assert value == 0.0


def test_regions_by_tile_offset(spark, with_totals, matrix, selected):
    chosen, _ = selected
    rows = signal.regions_by_tile_offset_job(spark, with_totals).collect()
    assert rows
    for r in rows:
        names = list(r.feature_names)
        parsed = [re.match(r"^(.*)_(-?\d+)$", n).groups() for n in names]
        assert parsed == sorted(parsed, key=lambda t: (t[0], int(t[1])))
        assert len(names) == len(chosen) * 8
        for (sample, offset), value in zip(parsed, r.features):
            assert value == pytest.approx(matrix.get((r.contig, r.anchor, r.name, int(offset), sample), 0.0))


def test_target_tile_means(spark, with_totals, matrix, selected):
    _, targets = selected
    assert targets and all("KX1" in t for t in targets)
    got = signal.target_tile_means_job(spark, with_totals).collect()
    assert {r.sample for r in got} == set(targets)
    for r in got:
        values = [v for k, v in matrix.items() if k[:3] == (r.contig, r.anchor, r.name) and k[4] == r.sample]
        assert len(values) == 8
        assert r.target == pytest.approx(sum(values) / 8)


def test_tss_model_splits_and_rerun(spark, with_totals, selected):
    chosen, targets = selected
    first = signal.tss_model_splits_job(spark, with_totals)
    rows = first.collect()
    split_of = {"chr9": "test", "chr8": "eval"}
    per_region: dict = {}
    for r in rows:
        assert r.split == split_of.get(r.contig, "train")
        per_region.setdefault((r.contig, r.anchor, r.name), set()).add(r.column)
        if r.column not in targets:
            assert 0.0 <= r.value <= 1.0
    assert all(len(cols) == 8 * (len(chosen) - len(targets)) + len(targets) for cols in per_region.values())
    again = signal.tss_model_splits_job(spark, with_totals)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)


def test_peak_model_splits(spark, with_totals, selected):
    chosen, targets = selected
    rows = signal.peak_model_splits_job(spark, with_totals).collect()
    assert {r.split for r in rows} <= {"train", "eval", "test"}
    features = [r for r in rows if r.column not in targets]
    assert features and all(0.0 <= r.value <= 1.0 for r in features)
    assert all(re.match(r"^.+_-?\d+$", r.column) for r in features)
    # every region has every feature column once
    regions = {(r.contig, r.anchor, r.name) for r in rows}
    cells = {(r.contig, r.anchor, r.name, r.column) for r in features}
    assert len(cells) == len(features) == len(regions) * len({r.column for r in features})


def test_outlier_clip_matches_numpy(spark, with_totals):
    rpkm: dict = {}
    for r in signal.rpkm_signal_job(spark, with_totals).collect():
        rpkm.setdefault(r.sample, {})[(r.contig, r.anchor, r.name, r.offset)] = r.rpkm
    by_sample: dict = {}
    for r in signal.sample_tile_outlier_clip_job(spark, with_totals).collect():
        by_sample.setdefault(r.sample, {})[(r.contig, r.anchor, r.name, r.offset)] = r.capped
    assert by_sample
    for sample, capped in by_sample.items():
        raw = rpkm.get(sample, {key: 0.0 for key in capped})
        assert set(raw) == set(capped)
        values = np.array([raw[k] for k in capped])
        positive = values[values > 0]
        uq = np.quantile(positive, 0.75) if len(positive) else 1.0
        cap = np.quantile(values / uq, 0.995)
        for key, got in capped.items():
            assert got == pytest.approx(min(raw[key] / uq, cap), rel=1e-9, abs=1e-12)
