"""Ranked search against a plain scan of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import lexical_search
from tessera.llm.lexical_search import blocks, search, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return TERM.findall((text or "").translate(SMALL))


def plain_search(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, length, df = len(counts), sum(n for *_, n in counts), Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        ranked = []
        for doc, c, n in counts:
            m = 100 - 25 + (25 * n * n_docs) // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                        for t in plain_terms(text) if c[t])
            if score > 0 and doc is not None:
                ranked.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(out)


def rows(found):
    return sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()))


def test_terms_follow_the_pattern():
    text = "It's ÉCOLE_No.7\x00a\x7fb\tÀ-x 中文,12a É\x85y İstanbul"
    assert terms(text) == [t.encode() for t in plain_terms(text)]


def test_blocks_are_bounded():
    items = [(i, "x" * n) for i, n in enumerate([3, 3, 9, 0, 2, 4])]
    assert [[i for i, _ in b] for b in blocks(items, 6)] == [[0, 1], [2], [3, 4, 5]]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_CHARS": 300, "CHUNK_POSTINGS": 2000, "FIRST_DOCUMENTS": 5}])
def test_ranks_equal_a_plain_scan(spark, monkeypatch, limits):
    """Small limits make many blocks, chunks and visits. The words are made up."""
    monkeypatch.setattr(lexical_search, "blocks", lambda items: blocks(items, limits.get("BLOCK_CHARS", 10**6)))
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50 if limits else 10_000)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(150)] + ["É", "Foo"]
    text = lambda n: " ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 3, 20, 60, 61, 400]))) for i in range(700)]
    docs += [(i + 700, t) for i, t in docs[:60]]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "w1 w2"), (5, docs[5][1])]
    items = [(i, text(rng.choice([1, 5, 40]))) for i in range(25)] + [(90, None), (91, "unheardof"), (92, "w0 w0 w0"), (92, "foo")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, terms int, n int").repartition(3)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, rank int")
    try:
        assert rows(search(frame, asked, 20)) == plain_search(docs, items, 20)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rows(search(docs.limit(0), items)) == rows(search(docs, items.limit(0))) == []
    assert rows(search(docs, items)) == [(1, 1, 1, 287 * (10**9 // (1000 + 12 * 100)))]
