"""Ranked search for words, over an index of documents grouped by length.

All lengths enter a score through one whole number m, so documents of equal m form a stratum. A stratum's
postings lie together by term, highest frequency first, and what an occurrence adds is worked out once per
frequency, not per document. The first posting of a term bounds what it can add within a stratum. The sum of
these bounds gives the order in which strata are visited, and those that cannot reach the ranks are left out.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import map_texts
from tessera.session import output_dir

#: Bytes that end a term become spaces, and capital letters small ones.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Characters of the searched texts that are looked up in one pass over the documents.
BLOCK_CHARS = 4_000_000
#: Postings that a task holds at once.
CHUNK_POSTINGS = 4_000_000
#: Documents to look at before strata are ruled out.
FIRST_DOCUMENTS = 1000


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z change case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def blocks(rows: Iterable, size: int = BLOCK_CHARS) -> Iterator[list]:
    """Rows ``(id, text)`` in lists of bounded text size."""
    block, held = [], 0
    for row in rows:
        length = len(row[1] or "")
        if block and held + length > size:
            yield block
            block, held = [], 0
        block.append(row)
        held += length
    if block:
        yield block


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id, n, terms, counts`` of every document with a term: its length, and how often it holds each known one."""
    numbers = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        number = numbers.value.get

        def work(keys, texts):
            for key, text in zip(keys, texts):
                found = terms(text)
                if found:
                    counts = Counter(map(number, found))
                    counts.pop(None, None)
                    yield *key, len(found), list(counts), list(counts.values())
        return work

    whole = T.ArrayType(T.IntegerType())
    return map_texts(docs.withColumnRenamed(id_col, "id"), "id", text_col, [
        T.StructField("n", T.LongType()), T.StructField("terms", whole), T.StructField("counts", whole)], prepare)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Strata:
    """Some documents, indexed by stratum. ``postings`` are rows of (document, term, count)."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, document: np.ndarray, term: np.ndarray, count: np.ndarray, n_terms: int):
        self.ids = ids
        strata, stratum_of = np.unique(m, return_inverse=True)
        self.n_documents = np.bincount(stratum_of, minlength=len(strata))
        stratum = stratum_of[document]
        order = np.lexsort((-count, stratum, term))
        document, term, count, stratum = document[order], term[order], count[order], stratum[order]
        # runs of one term, stratum and frequency share what they add
        changes = lambda *columns: np.flatnonzero(np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0))))
        same = changes(term, stratum, count)
        tf = count[same].astype(np.int64)
        adds = 1_000_000_000 * tf // (1000 * tf + 12 * strata[stratum[same]])
        self.document, self.adds = document, np.repeat(adds, np.diff(np.append(same, len(document)))).astype(np.float64)
        self.start = changes(term, stratum)
        self.size = np.diff(np.append(self.start, len(document)))
        self.stratum, self.most = stratum[self.start], self.adds[self.start]
        self.of_term = np.searchsorted(term[self.start], np.arange(n_terms + 1))

    def best(self, wanted: np.ndarray, weights: np.ndarray, k: int, at_least: float,
             n_first: int = FIRST_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
        """``ids, scores`` of the k best documents for weighted terms; those below ``at_least`` may be missing.

        Sums of whole numbers below 2**53 are exact in doubles.
        """
        n_runs = self.of_term[wanted + 1] - self.of_term[wanted]
        runs = _ranges(self.of_term[wanted], n_runs)
        weight, stratum = np.repeat(weights, n_runs), self.stratum[runs]
        bound = np.bincount(stratum, self.most[runs] * weight, len(self.n_documents))
        visits = np.argsort(-bound, kind="stable")
        first = visits[:np.searchsorted(np.cumsum(self.n_documents[visits]), max(k, n_first)) + 1]
        scores = np.zeros(len(self.ids))
        open_strata = np.zeros(len(bound), bool)
        open_strata[first] = True
        for last in (False, True):
            chosen = open_strata[stratum]
            sizes = self.size[runs[chosen]]
            places = _ranges(self.start[runs[chosen]], sizes)
            scores += np.bincount(self.document[places], self.adds[places] * np.repeat(weight[chosen], sizes), len(scores))
            if not last:
                if len(scores) > k:
                    at_least = max(at_least, np.partition(scores, -k)[-k])
                open_strata = (bound >= at_least) & (bound > 0)
                open_strata[first] = False
        return top(self.ids, scores, k)


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above 0, equal ones by ascending id."""
    least = max(1, np.partition(scores, -k)[-k]) if len(scores) > k else 1
    keep = np.flatnonzero(scores >= least)
    keep = keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return ids[keep], scores[keep]


def _search_index(index: DataFrame, searches: list[Counter], k: int, out: T.StructType) -> DataFrame:
    """``item, id, score``: the best documents of each task for every search."""
    n_docs, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weigh = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holding.items()}
    n_terms = max(holding, default=0) + 1
    searched = []
    for search in searches:
        known = sorted(t for t in search if weigh.get(t))
        searched.append((np.array(known, np.int64), np.array([search[t] * weigh[t] for t in known], np.float64)))
    shared = index.sparkSession.sparkContext.broadcast(searched)
    most_postings, n_first = CHUNK_POSTINGS, FIRST_DOCUMENTS  # the caller's values, also in Python workers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(None, np.zeros(0))] * len(shared.value)

        def look_up(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            n, lists = table["n"].to_numpy(), table["terms"].combine_chunks()
            document = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
            if not len(document):
                return
            strata = Strata(table["id"].to_numpy(), 75 + 25 * n * n_docs // length, document, lists.flatten().to_numpy(),
                            table["counts"].combine_chunks().flatten().to_numpy(), n_terms)
            for i, (wanted, weights) in enumerate(shared.value):
                ids, scores = best[i]
                found = strata.best(wanted, weights, k, scores[-1] if len(scores) == k else 0, n_first)
                best[i] = found if ids is None else top(*map(np.concatenate, zip(best[i], found)), k)

        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= most_postings:
                look_up(held)
                held, postings = [], 0
        if held:
            look_up(held)
        for i, (ids, scores) in enumerate(best):
            if ids is not None and len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i, np.int32)), pa.array(ids),
                                                  pa.array(scores.astype(np.int64))], names=["item", "id", "score"])

    return index.where("id IS NOT NULL").mapInArrow(run, out)


def search(docs: DataFrame, items: DataFrame, k: int = 20, item_col: str = "item_id", item_text_col: str = "text",
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k documents that match each item's text best: item id, ``rank`` from 1, document id, ``score``.

    A term's weight w grows with its rarity, and its tf occurrences in a document add w * tf / (tf + a share of
    the document's length over the mean length), in whole numbers. Terms that an item repeats count as often.
    Equal scores are ranked by ascending id; a document that shares no term has no rank. Null and empty texts
    have no terms. Repeated rows are ranked one by one, on both sides; documents without an id are counted
    in the statistics but not ranked. Empty tables give an empty result; other columns are ignored.

    Searched texts are taken in blocks of bounded size. For each, one pass over the documents writes an index
    of the block's terms, and a second one searches it.
    """
    spark = docs.sparkSession
    id_type, folder = docs.schema[id_col].dataType, output_dir(spark, "search")
    found = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("id", id_type), T.StructField("score", T.LongType())])
    result = T.StructType([T.StructField(item_col, items.schema[item_col].dataType), T.StructField("rank", T.IntegerType()),
                           T.StructField(id_col, id_type), T.StructField("score", T.LongType())])
    ranked = os.path.join(folder, "ranked")
    spark.createDataFrame([], result).write.parquet(ranked)
    for number, block in enumerate(blocks(items.select(item_col, item_text_col).toLocalIterator())):
        searched = [terms(text) for _, text in block]
        vocabulary = {term: i for i, term in enumerate(sorted({t for ts in searched for t in ts}))}
        path = os.path.join(folder, f"index-{number}")
        index_terms(docs, vocabulary, id_col, text_col).write.parquet(path)
        best = _search_index(spark.read.parquet(path), [Counter(map(vocabulary.get, ts)) for ts in searched], k, found)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)],
                                      T.StructType([T.StructField("item", T.IntegerType()), result[item_col]]))
        best.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item") \
            .select(item_col, "rank", F.col("id").alias(id_col), "score").write.mode("append").parquet(ranked)
    return spark.read.schema(result).parquet(ranked)
