"""Counting unigram tokens without building them.

An Aho-Corasick automaton over the vocabulary finds every piece that ends at each character of a
word; dynamic programming over the ends carries only the best score and its number of pieces.
Ties go to the piece that starts first, as the tokenizer itself decides them.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.texts import Memo, map_texts

SPACE = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


def load_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter:
    """Counts the pieces of the best unigram segmentation; an unknown character counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._words = Memo(self._word)

    def count(self, text: str) -> tuple[int, float]:
        """Number of pieces and total score. Each space starts a new word; a first word gets a space too."""
        if not text:
            return 0, 0.0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]
        found = list(map(self._words.__getitem__, words))
        return sum(n for n, _ in found), sum(s for _, s in found)

    def _word(self, word: str) -> tuple[int, float]:
        word = SPACE + word
        ends = [[] for _ in word]
        for last, piece in self._pieces.iter(word):
            ends[last].append(piece)
        scores, counts = [0.0], [0]
        for last, pieces in enumerate(ends):
            best, count = None, 0
            for length, score in pieces:  # the longest, which starts first, comes first
                score += scores[last + 1 - length]
                if best is None or score > best:
                    best, count = score, counts[last + 1 - length] + 1
            if not pieces or pieces[-1][0] > 1:  # the character alone is no piece
                score = scores[last] + self._unknown
                if best is None or score > best:
                    best, count = score, counts[last] + len(word[last].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1], scores[-1]


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple) -> PieceCounter:
    return PieceCounter(list(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id, n_tokens, score`` for every whole text.

    An empty or null text has no tokens and score 0; repeated rows stay repeated; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def prepare():
        counter = _counter(shared.value)

        def work(keys, texts):
            for key, text in zip(keys, texts):
                yield *key, *counter.count(text)
        return work

    return map_texts(docs, id_col, text_col, [
        T.StructField("n_tokens", T.LongType()), T.StructField("score", T.DoubleType())], prepare)
