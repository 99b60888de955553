"""Backtracking encoder against the tiktoken library."""

from __future__ import annotations

import base64
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.bpe_backtracking import PATTERN, MergeTable, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
with open(PATH, encoding="ascii") as file:
    LINES = file.read()
TABLE = MergeTable(LINES)


def library(lines: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, lines.splitlines())}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


LIBRARY = library(LINES)
#: The last but one is in newer Unicode tables only.
ODD_TEXTS = ["", " ", "\x00", "it's we'll 'still", "<|endoftext|>", "ab" * 3000, "a" * 20_000, " " * 500 + "x", "\t\x1c\x85 　x",
             "1234567890" * 90, "\U0001F600é ß" * 60, "x\r\n\r\ny " * 80, "a\U000323b0b 1\U00012550", "abc " * 5000]


@pytest.mark.parametrize("text", ODD_TEXTS, ids=range(len(ODD_TEXTS)))
def test_odd_texts_encode_as_the_library_does(text):
    ids = TABLE.encode(text).tolist()
    assert ids == LIBRARY.encode_ordinary(text)
    assert TABLE.decode(ids) == text.encode()


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("aehinst '", max_size=80), st.text("аеинтко中文の é", max_size=80)))
def test_any_text_encodes_as_the_library_does(text):
    assert TABLE.encode(text).tolist() == LIBRARY.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=12), st.text("abc", max_size=60))
def test_any_vocabulary(merges, text):
    """Some tokens of a vocabulary made up at random are never merged; they stand for whole words only."""
    tokens = [b"a", b"b", b"c"]
    for i, j in merges:
        token = tokens[i % len(tokens)] + tokens[j % len(tokens)]
        if token not in tokens:
            tokens.append(token)
    names = [bytes([b]) for b in range(256)] + tokens[3:]
    lines = "\n".join(f"{base64.b64encode(t).decode()} {i}" for i, t in enumerate(names))
    assert MergeTable(lines).encode(text).tolist() == library(lines).encode_ordinary(text)


def test_table_of_documents(spark):
    rows = [(i, t, "x", 7) for i, t in enumerate([*ODD_TEXTS, None])] + [(3, ODD_TEXTS[3], "x", 7), (None, "a b", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded int")
    found = encode_documents(docs, PATH).collect()
    assert sorted((r.doc_id is None, r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in found if r.doc_id is not None) == \
        sorted((False, i, tuple(LIBRARY.encode_ordinary(t or "")), (t or "").encode()) for i, t, *_ in rows if i is not None)
    assert [r.ids for r in found if r.doc_id is None] == [LIBRARY.encode_ordinary("a b")]
    assert encode_documents(docs.limit(0), PATH).count() == 0
