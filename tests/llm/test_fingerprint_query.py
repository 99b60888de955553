"""Fingerprints of documents and their edited copies against plain Python."""

from __future__ import annotations

import hashlib

from tessera.llm.queries import document_fingerprints

SCHEMA = "doc_id long, text string, fingerprint string"


def test_edited_copies_and_repeated_rows(spark, tmp_path):
    """The texts are made up for the test; rows repeat, one is null, one empty, one has letters beyond 16 bits."""
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(7, "one two three four five six seven", "x"), (9, None, "x"), (4, "", None), (12, long, "x"), (3, "\U0001f600é b" * 5, "x"),
            (5, long, "x"), (7, "one two three four five six seven", "x"), (12, long, "x")]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, *_ in rows)
    texts = {i: t or "" for i, t, _ in rows}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    prints = {r.doc_id: r.fingerprint for r in found}
    for r in found:
        text, half = texts[r.doc_id], len(texts[r.doc_id]) // 2
        edited = text[:len(text) - half] + texts[following[r.doc_id]][:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert r.near_edited == 1 or r.fingerprint != r.edited_fingerprint
        assert (r.near_next == 1) == (prints[r.doc_id] == prints[following[r.doc_id]])
    assert prints[12] == prints[5] != prints[7] and prints[9] == prints[4]


def test_no_documents_and_a_single_one(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_fingerprints(spark, f"{tmp_path}/none").collect() == []
    spark.createDataFrame([(1, "a b c d", "x")], SCHEMA).write.parquet(f"{tmp_path}/one/documents.parquet")
    row, = document_fingerprints(spark, f"{tmp_path}/one").collect()
    assert row.near_next == 1 and row.edited_sha256 == hashlib.sha256(b"a b a b").hexdigest()
