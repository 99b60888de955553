"""Byte-level BPE by longest matches and backtracking, in linear time.

Tokens are a BPE encoding exactly when every two neighbours are one: merging their bytes alone must give
the same two tokens. So no merge is carried out. An Aho-Corasick automaton (over bytes written as Latin-1
characters) names the longest token at each place; the encoder takes it if it goes with the token before,
else a shorter one, and steps back from places that no token can leave. Which neighbours go together is
remembered, and so are whole words.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.texts import Memo, map_texts

#: Splits a text into the parts that are encoded each by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def unknown_letters(pattern: str) -> str:
    """Letters and numbers that tiktoken does not know as such, as its Unicode tables are older than ours.

    Only characters that Python's own, still older tables lack are in doubt. Each is put behind a letter and
    behind a digit, with ranks that join it to them if the pattern leaves both in one part.
    """
    unassigned = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {bytes([first, lead]): len(ranks) + i * 256 + lead for i, first in enumerate(b"a1") for lead in range(256)}
    probe = tiktoken.Encoding("probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return "".join(c for c in regex.findall(r"[\p{L}\p{N}]", unassigned)
                   if all(len(probe.encode_ordinary(first + c)) > len(c.encode()) for first in "a1"))


class MergeTable:
    """Encoder and decoder for the lines of a rank file: a token in base64, a space, its rank.

    As in every vocabulary that BPE has learned, a token consists of two of lower rank.
    """

    def __init__(self, lines: str, pattern: str = PATTERN):
        pairs = (line.split() for line in lines.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bytes = {rank: token for token, rank in self._ranks.items()}
        self._split = regex.compile(pattern).findall
        newer = unknown_letters(pattern)
        self._lacks_newer = frozenset(newer).isdisjoint
        exact = pattern.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{newer}])")
        for kind in (r"\p{L}", r"\p{N}"):
            exact = exact.replace(f" ?{kind}+", f" ?(?:(?![{newer}]){kind})+")
        self._split_newer = regex.compile(exact).findall if newer else self._split
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._automaton = ahocorasick.Automaton()
        for token, rank in sorted(self._ranks.items(), key=lambda item: item[1]):
            if len(token) == 1 or self._learn_merge(token, rank):
                self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._goes = Memo(lambda pair: self._compatible(*pair), 2_000_000)
        self._shorter = Memo(self._longest_prefix)
        self._words = Memo(self.encode_word)

    def _learn_merge(self, token: bytes, rank: int) -> bool:
        """Find the two tokens whose merge gives this one. A token without them only stands for a whole word."""
        for cut in range(1, len(token)):
            pair = self._ranks.get(token[:cut]), self._ranks.get(token[cut:])
            if None not in pair and max(pair) < rank and self._compatible(*pair):
                self._parts[rank] = pair
                self._merged[pair] = rank
                return True
        return False

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: undo their merges, latest first, and look for an earlier one across."""
        before = float("inf")
        while True:
            if self._merged.get((left, right), before) < before:
                return False
            of_left, of_right = self._parts.get(left), self._parts.get(right)
            if of_left and (left > right or not of_right):
                before, left = left, of_left[1]
            elif of_right:
                # of two equal merges the left one comes first, so one across the border wins a tie
                before, right = right + 1, of_right[0]
            else:
                return True

    def _longest_prefix(self, token: int) -> int:
        """The longest token that this one starts with, or -1."""
        text = self._bytes[token]
        for size in range(len(text) - 1, 0, -1):
            rank = self._ranks.get(text[:size])
            if rank is not None and (size == 1 or rank in self._parts):
                return rank
        return -1

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one part of a text."""
        data = word.encode()
        whole = self._ranks.get(data)
        if whole is not None:
            return (whole,)
        longest = [0] * len(data)
        for end, (before, token) in self._automaton.iter(data.decode("latin-1")):
            longest[end - before] = token  # ends only grow, so the longest token comes last
        size_of, goes, shorter = self._bytes, self._goes, self._shorter
        ids: list[int] = []
        dead = bytearray(len(data) + 1)
        at, token = 0, longest[0]
        while at < len(data):
            end = at + len(size_of[token])
            if not dead[end] and (not ids or goes[ids[-1], token]):
                ids.append(token)
                at = end
                token = longest[at] if at < len(data) else -1
                continue
            token = shorter[token]
            while token < 0:  # nothing leads on from here: shorten the token before
                dead[at] = 1
                last = ids.pop()
                at -= len(size_of[last])
                token = shorter[last]
        return tuple(ids)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        split = self._split if text.isascii() or self._lacks_newer(text) else self._split_newer
        return np.fromiter(chain.from_iterable(map(self._words.__getitem__, split(text))), np.int32)

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def merge_table(lines: str) -> MergeTable:
    return MergeTable(lines)


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, decoded`` of every whole text: its token ids, and the bytes that they decode to.

    A null text counts as empty (no ids); repeated rows stay repeated, a null id stays null, and other
    columns are ignored, whatever their names. An empty table gives an empty result. Special tokens are
    ordinary text. The file of ranks is read where the job starts and reaches the executors as a broadcast.
    """
    with open(ranks_path, encoding="ascii") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def prepare():
        table = merge_table(lines.value)

        def work(keys, texts):
            for key, text in zip(keys, texts):
                ids = table.encode(text)
                yield *key, ids, table.decode(ids.tolist())
        return work

    return map_texts(docs, id_col, text_col, [T.StructField("ids", T.ArrayType(T.IntegerType())),
                                              T.StructField("decoded", T.BinaryType())], prepare)
