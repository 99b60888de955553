"""Sample selection against SQL and hand-worked identifiers."""

from __future__ import annotations

import os

import pytest

from tessera.functions.names import cell_type
from tessera.plans import sample_sheet as job
from tests.conftest import compare_with_sql, data_root

CASES = [
    (job.sample_cell_types_job, job.SAMPLE_CELL_TYPES_SQL),
    (job.cell_type_role_counts_job, job.CELL_TYPE_ROLE_COUNTS_SQL),
    (job.eligible_samples_job, job.ELIGIBLE_SAMPLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql):
    d = os.path.join(data_root(), folder)
    compare_with_sql(fn(spark, d), sql, d)


def test_cell_type_examples(spark):
    ids = ["ChIP-TOV9-3_H3K4me3_1", "ChIP-hMB-R2_KX1_1", "ChIP-NCP-2D_CTCF_1", "ChIP-K562_MLLN_1",
           "CAT-hESC-BMP4_H3K27ac_2", "CM-THP1_CEBPD_3", "ChIP-K562-2_X", "NODASH_X_1", "A-B-12_X"]
    df = spark.createDataFrame([(i,) for i in ids], "sample_id string")
    got = {r.sample_id: r.ct for r in df.select("sample_id", cell_type("sample_id").alias("ct")).collect()}
    assert got == {"ChIP-TOV9-3_H3K4me3_1": "TOV9", "ChIP-hMB-R2_KX1_1": "hMB-R2", "ChIP-NCP-2D_CTCF_1": "NCP-2D",
                   "ChIP-K562_MLLN_1": "K562", "CAT-hESC-BMP4_H3K27ac_2": "hESC-BMP4", "CM-THP1_CEBPD_3": "THP1",
                   "ChIP-K562-2_X": "K562", "NODASH_X_1": "", "A-B-12_X": "B-12"}
