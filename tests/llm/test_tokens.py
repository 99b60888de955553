"""Encoding, packing and counting against the tokenizers library."""

from __future__ import annotations

import os
from array import array
from types import SimpleNamespace

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm import queries
from tessera.llm.bpe import ByteBpe, codec, encode_documents
from tessera.llm.packing import pack_documents, piece_lengths
from tessera.llm.token_counts import PieceCounter, load_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as file:
    SMALL_LEAVES = ByteBpe(file.read(), leaf_chars=64)
ODD_TEXTS = ["", " ", "a", "   \n\n  x  ", "it's we'll 'still", "<|endoftext|> a<|endoftext|>", "ab" * 3000, " " * 500 + "x",
             "1234567890" * 90, "\U0001F600é ß" * 60, "x\r\n\r\ny " * 80, "?!" * 400, "abc " * 5000]
pieces = st.sampled_from(["'s", "'", "s", "till", " ", "  ", "\n", "é", "12", "a", "hello", "ing", "?", "!!", " ", "日本"])


def check(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert SMALL_LEAVES.encode(text) == ids
    assert SMALL_LEAVES.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_odd_texts_encode_as_the_library_does():
    for text in ODD_TEXTS:
        check(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, min_size=40, max_size=250))
def test_joined_halves_encode_as_the_whole(parts):
    check("".join(parts))


def test_leaves_share_the_cores_of_the_task(monkeypatch):
    asked, batch = [], tiktoken.Encoding.encode_ordinary_batch
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(cpus=lambda: 3))
    monkeypatch.setattr(tiktoken.Encoding, "encode_ordinary_batch",
                        lambda self, texts, num_threads: asked.append(num_threads) or batch(self, texts, num_threads=num_threads))
    with open(PATH, encoding="utf-8") as file:
        coder = codec(file.read())
    text = "some words, 12 numbers " * 2000
    assert coder.encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids
    assert asked == [3]


def test_packed_pieces_give_back_every_id(spark):
    rows = [(i, t, 1) for i, t in enumerate([*ODD_TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = {}
    packed = pack_documents(docs, PATH).collect()
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        ids = array("I", bytes(r.tokens))
        assert len(ids) == r.length and r.length & (r.length - 1) == 0 and r.length <= 1024
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += ids
    assert found == {i: LIBRARY.encode(t or "", add_special_tokens=False).ids + [0] for i, t, _ in rows}
    assert len({r.sequence_id for r in packed}) == len(packed)
    assert piece_lengths(2048 + 5, 1024) == [1024, 1024, 4, 1]


def test_encoded_table(spark):
    docs = spark.createDataFrame([(1, None), (None, "a b"), (2, "a b"), (2, "a b")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_tokens, r.decoded) for r in encode_documents(docs, PATH).collect())
    assert found == [(0, 2, "a b"), (1, 0, ""), (2, 2, "a b"), (2, 2, "a b")]


def test_counts_equal_the_unigram_tokenizer():
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    worst = min(score for _, score in vocabulary)
    library = Tokenizer(models.Unigram([("<unk>", worst), *vocabulary], unk_id=0, byte_fallback=False))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = PieceCounter(vocabulary)
    for text in ["", "hello world", " a  b", "The quick brown fox\njumps over it", "internationalisation of tokenizers",
                 "aaaaaaaaaaaaaaaaaaaa", "wordswithoutspaces" * 5]:
        assert counter.count(text)[0] == len(library.encode(text).ids), text
