"""Toxicity scores from a lexicon that tolerates misspelling and a look at the words around.

The lexicon is learned from labelled documents: whole terms, and stems that take many endings. Its
trie is walked together with a Levenshtein automaton, whose states are made as words need them, so
a word is checked against every term at once. Hits inside quotation marks, or beside a reporting
verb, count apart from the others: quoting an insult is not insulting.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import Memo, map_texts, score_texts

LETTERS = r"[^\W\d_]+"
STEM_LENGTHS = range(3, 13)
WINDOW = 8
OPENING, CLOSING = "\"“„«‘‹", "\"”“»’›"
REPORTING = {"said", "says", "wrote", "called", "quoted", "quote", "dit", "écrit", "sagte", "schrieb", "dijo", "escribió"}
#: Weights before any label is seen: bias, plain hits, quoted hits, misspelled hits, quoted misspelled hits.
PRIOR = np.array([-4.0, 7.0, 2.0, 6.0, 1.0])


def mine_lexicon(toxic: list[set[str]], clean: dict[str, int], n_clean: int, min_docs: int = 5, min_share: float = 0.03,
                 lift: float = 15.0) -> dict[str, bool]:
    """Terms of toxic documents that clean ones lack, each with whether it is an open-ended stem.

    ``toxic`` holds the words of each toxic document, ``clean`` how many of the ``n_clean`` others hold a word.

    A stem grows as long as one longer form keeps nine tenths of its documents. ``min_share`` of the toxic
    documents must hold a term, which leaves out words that only a group of copies repeats.
    """
    whole = Counter(w for words in toxic for w in words)
    stems = Counter(s for words in toxic for s in {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
    against = Counter()
    for word, n in clean.items():
        for size in STEM_LENGTHS:
            if len(word) >= size and word[:size] in stems:
                against[word[:size]] += n
    least = max(min_docs, min_share * len(toxic))
    odds = lambda s: (stems[s] + 0.5) / (len(toxic) + 1) / ((against[s] + 0.5) / (n_clean + 1))
    longer: dict[str, list[str]] = {}
    for stem, n in stems.items():
        if n >= least:
            longer.setdefault(stem[:-1], []).append(stem)
    lexicon: dict[str, bool] = {}
    open_ends = [s for s, n in stems.items() if len(s) == STEM_LENGTHS[0] and n >= least]
    while open_ends:
        stem = open_ends.pop()
        grown = [s for s in longer.get(stem, []) if stems[s] >= 0.9 * stems[stem]]
        if grown:
            open_ends.append(max(grown, key=lambda s: stems[s]))
        elif odds(stem) >= lift:
            lexicon[stem] = whole[stem] < 0.9 * stems[stem]
        else:
            open_ends += longer.get(stem, [])
    return lexicon


class FuzzyLexicon:
    """Finds the lexicon's terms within an edit or two: whole terms as the word, stems as its beginning.

    A state of the automaton is the set of (trie node, edits so far) that the letters read can reach.
    """

    def __init__(self, lexicon: dict[str, bool]):
        self._children: list[dict[str, int]] = [{}]
        self._ends: dict[int, tuple[int, bool]] = {}
        self._allowed = [0]
        for term, stem in sorted(lexicon.items()):
            edits = 0 if len(term) < 5 else 1 if len(term) < 9 else 2
            node = 0
            self._allowed[0] = max(self._allowed[0], edits)
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._allowed.append(0)
                node = self._children[node][letter]
                self._allowed[node] = max(self._allowed[node], edits)
            self._ends[node] = (edits, stem)
        self._states = [self._close({(0, 0)})]
        self._number = {self._states[0]: 0}
        self._moves: list[dict[str, int]] = [{}]
        self._verdicts = [self._verdict(self._states[0])]

    def _close(self, reached: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out letters of the term."""
        queue = list(reached)
        while queue:
            node, edits = queue.pop()
            for child in self._children[node].values():
                if edits < self._allowed[child] and (child, edits + 1) not in reached:
                    reached.add((child, edits + 1))
                    queue.append((child, edits + 1))
        return frozenset(reached)

    def _verdict(self, state: frozenset) -> tuple[int | None, int | None]:
        """Fewest edits of a term that ends here, and of a stem, which counts whatever letters follow."""
        ends = [(edits, self._ends[node][1]) for node, edits in state
                if node in self._ends and edits <= self._ends[node][0]]
        return min((edits for edits, _ in ends), default=None), min((edits for edits, stem in ends if stem), default=None)

    def _move(self, number: int, letter: str) -> int:
        reached = set()
        for node, edits in self._states[number]:
            if letter in self._children[node]:
                reached.add((self._children[node][letter], edits))
            if edits < self._allowed[node]:
                reached.add((node, edits + 1))  # a letter too many
            reached.update((child, edits + 1) for child in self._children[node].values()
                           if edits < self._allowed[child])  # another letter
        state = self._close(reached)
        if state not in self._number:
            self._number[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            self._verdicts.append(self._verdict(state))
        target = self._moves[number][letter] = self._number[state]
        return target

    def edits(self, word: str) -> int | None:
        """Edits between ``word`` and the nearest term, or its beginning and the nearest stem; None without a hit."""
        state, begun = 0, None
        for letter in word:
            state = self._moves[state].get(letter) or self._move(state, letter)
            stem = self._verdicts[state][1]
            if stem is not None and (begun is None or stem < begun):
                begun = stem
                if not stem:
                    return 0
            if not self._states[state]:
                return begun
        whole = self._verdicts[state][0]
        return begun if whole is None else whole if begun is None else min(whole, begun)


@dataclass
class ToxicityModel:
    """A learned lexicon (term -> open-ended stem) and the weights of the kinds of hits."""

    lexicon: dict[str, bool]
    weights: np.ndarray


class HitCounter:
    """Counts the hits of a text by kind: plain, quoted, misspelled, quoted and misspelled."""

    def __init__(self, lexicon: dict[str, bool]):
        self._lexicon = FuzzyLexicon(lexicon)
        self._words = Memo(self._token)

    def _token(self, token: str) -> int | None:
        found = [e for e in map(self._lexicon.edits, re.findall(LETTERS, token)) if e is not None]
        return min(found) if found else None

    def kinds(self, text: str) -> list[int]:
        tokens = text.lower().split()
        counts = [0, 0, 0, 0]
        for at, edits in enumerate(map(self._words.__getitem__, tokens)):
            if edits is not None:
                counts[2 * (edits > 0) + self._quoted(tokens, at)] += 1
        return counts

    @staticmethod
    def _quoted(tokens: list[str], at: int) -> bool:
        before, after = tokens[max(0, at - WINDOW):at + 1], tokens[at:at + WINDOW + 1]
        opened = any(t[0] in OPENING for t in before) and any(t.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for t in after)
        return opened or any(t.strip(".,;:!?") in REPORTING for t in before[-4:])


def _evidence(kinds: list[int]) -> np.ndarray:
    return np.array([1.0, *np.log2(1.0 + np.array(kinds))])


def learn_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn lexicon and weights from a bounded sample of ``id, label, text``.

    The driver gets the words of the sample's toxic documents, and counts of the other words and of hits.
    """
    words = sample.select("label", F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")).alias("words"))
    toxic = [set(r.words) - {""} for r in words.where("label = 1").collect()]
    clean = words.where("label = 0")
    counts = clean.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).toArrow()
    lexicon = mine_lexicon(toxic, dict(zip(counts["word"].to_pylist(), counts["n"].to_pylist())), clean.count())
    shared = sample.sparkSession.sparkContext.broadcast(lexicon)

    def prepare():
        hits = HitCounter(shared.value)
        return lambda keys, texts: ((*key, hits.kinds(text)) for key, text in zip(keys, texts))

    rows = map_texts(sample, "id", "text", [T.StructField("kinds", T.ArrayType(T.LongType()))], prepare,
                     carry=["label"]).groupBy("label", "kinds").count().collect()
    return ToxicityModel(lexicon, fit_weights([(r.label, r["kinds"], r["count"]) for r in rows]))


def fit_weights(rows: list[tuple[int, list[int], int]], pull: float = 2.0) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards the prior weights where labels are few."""
    weights = PRIOR.copy()
    if not rows:
        return weights
    x = np.array([_evidence(kinds) for _, kinds, _ in rows])
    y, n = np.array([r[0] for r in rows], float), np.array([r[2] for r in rows], float)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + pull * (weights - PRIOR)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights))
        weights = weights - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity (0 to 1) of every whole text.

    Null and empty texts score as texts without hits; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        hits, weights = HitCounter(shared.value.lexicon), shared.value.weights

        def score(text: str, _) -> float:
            return float(1 / (1 + np.exp(-np.clip(_evidence(hits.kinds(text)) @ weights, -30, 30))))
        return score

    return score_texts(docs, text_col, [], score_col, prepare)
