"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is cut into leaves, the leaves are encoded side by side, and neighbours are joined
pairwise up a tree. A cut may fall inside a token or inside a word, so each join encodes a window
around the cut again and widens it until its tokens agree with both sides. Two tokens that follow
each other in two encodings of the same place are a pair that BPE leaves alone in either context,
so splicing there gives exactly the encoding of the whole.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.texts import map_texts

#: How byte-level BPE splits text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
#: Of several white-space characters before a word, the last one belongs to the word.
SPACE_RUNS = r"|\s+(?!\S)|\s+"
SINGLE_SPACES = r"|\s+"
LEAF_CHARS = 8192
FIRST_REACH = 48


def _letters_of_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for a tokenizer definition (the JSON text of a byte-level BPE tokenizer)."""

    def __init__(self, definition: str, leaf_chars: int = LEAF_CHARS, threads: int = 1):
        spec = json.loads(definition)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _letters_of_bytes()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._leaf_chars, self._threads = leaf_chars, threads
        self._special = special
        self._special_at = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") \
            if special else None
        self._runs = tiktoken.Encoding("runs", pat_str=WORDS + SPACE_RUNS, mergeable_ranks=ranks, special_tokens={})
        self._singles = tiktoken.Encoding("singles", pat_str=WORDS + SINGLE_SPACES, mergeable_ranks=ranks,
                                          special_tokens={})
        self._two_spaces = re.compile(r"\s\s")
        self._bytes = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in special.items()}

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; special tokens written out in it count as themselves."""
        if self._special_at is None or not self._special_at.search(text):
            return self._tree(text)
        ids: list[int] = []
        for part in self._special_at.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                ids += self._tree(part)
        return ids

    def decode(self, ids) -> str:
        """Text of ``ids``, special tokens included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _tree(self, text: str) -> list[int]:
        size = self._leaf_chars
        # without white-space runs a simpler pattern splits alike, and faster
        coder = self._runs if self._two_spaces.search(text) else self._singles
        if len(text) <= size:
            return coder.encode_ordinary(text)
        leaves = [text[i:i + size] for i in range(0, len(text), size)]
        level = coder.encode_ordinary_batch(leaves, num_threads=self._threads)
        while len(level) > 1:
            joined = [self._join(text, i * size, (i + 1) * size, min((i + 2) * size, len(text)),
                                 level[i], level[i + 1]) for i in range(0, len(level) - 1, 2)]
            level = joined + level[len(joined) * 2:]
            size *= 2
        return level[0]

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        reach = FIRST_REACH
        while True:
            first, last = max(start, cut - reach), min(end, cut + reach)
            window = self._runs.encode_ordinary(text[first:last])
            before = len(text[first:cut].encode())
            at, places = -before, {}
            for i, token in enumerate(window):
                places[at] = i
                at += len(self._bytes[token])
            head = (0, 0) if first == start else self._agree_left(left, window, places, before)
            tail = (len(right), len(window)) if last == end else self._agree_right(right, window, places, at)
            if head and tail and head[1] <= tail[1]:
                return left[:head[0]] + window[head[1]:tail[1]] + right[tail[0]:]
            reach *= 2

    def _agree_left(self, left: list[int], window: list[int], places: dict[int, int], before: int):
        """The cut farthest from the join at which ``left`` and ``window`` share the tokens on both sides."""
        at, found = 0, None
        for i in range(len(left) - 1, 0, -1):
            at -= len(self._bytes[left[i]])
            if at <= -before:
                break
            j = places.get(at, 0)
            if j and left[i - 1] == window[j - 1] and left[i] == window[j]:
                found = (i, j)
        return found

    def _agree_right(self, right: list[int], window: list[int], places: dict[int, int], end: int):
        at, found = 0, None
        for i in range(1, len(right)):
            at += len(self._bytes[right[i - 1]])
            if at >= end:
                break
            j = places.get(at, 0)
            if j and right[i - 1] == window[j - 1] and right[i] == window[j]:
                found = (i, j)
        return found


@lru_cache(maxsize=2)
def _codec(definition: str, threads: int) -> ByteBpe:
    return ByteBpe(definition, threads=threads)


def codec(definition: str) -> ByteBpe:
    """The encoder for the running task; leaves of a long text share the cores it has (``spark.task.cpus``)."""
    task = TaskContext.get()
    return _codec(definition, task.cpus() if task else 1)


def share_definition(docs: DataFrame, tokenizer_path: str):
    """The tokenizer file's text as a broadcast variable, so that executors need no copy of the file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``id, n_tokens, ids, decoded``: ids as little-endian unsigned 32-bit integers in one binary
    value. A null text counts as empty (no tokens); repeated rows stay repeated; other columns are ignored.
    """
    definition = share_definition(docs, tokenizer_path)

    def prepare():
        bpe = codec(definition.value)

        def work(keys, texts):
            for key, text in zip(keys, texts):
                ids = bpe.encode(text)
                yield *key, len(ids), array("I", ids).tobytes(), bpe.decode(ids)
        return work

    return map_texts(docs, id_col, text_col, [
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("decoded", T.StringType())], prepare)
