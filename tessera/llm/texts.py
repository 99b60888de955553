"""Running Python text functions over a table of documents, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ship_package

SLICE_ROWS = 256


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: list[T.StructField],
              prepare: Callable[[], Callable[[list, list[str]], Iterable[tuple]]],
              carry: list[str] | None = None) -> DataFrame:
    """Rows ``(id, *carry, *fields)`` made from every document by the function that ``prepare`` returns.

    Each task calls ``prepare()`` once. Its ``work(keys, texts)`` gets parallel lists, a slice of at most ``SLICE_ROWS`` rows; a key is the
    tuple of the document's id and carried columns. It yields tuples, a key's values first. Null
    texts arrive as empty ones. Columns of ``docs`` that are not named are not read.
    """
    ship_package(docs.sparkSession)
    keys = [id_col, *(carry or [])]
    schema = T.StructType([docs.schema[k] for k in keys] + fields)
    narrow = docs.select(*keys, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, work = _arrow_schema(schema), prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                columns = [c.to_pylist() for c in part.columns]
                out = list(work(list(zip(*columns[:-1])), columns[-1]))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return narrow.mapInArrow(run, schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def score_texts(docs: DataFrame, text_col: str, numbers: list[str], score_col: str,
                prepare: Callable[[], Callable[..., float]]) -> DataFrame:
    """``docs`` with ``score_col`` added (or replaced): the score of each whole text and its numeric columns.

    Each task calls ``prepare()`` once; its function gets a text (null as empty) and a tuple of numbers.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        score = prepare()
        for batch in batches:
            text, *values = batch if isinstance(batch, tuple) else (batch,)
            rows = zip(*values) if values else iter(tuple, None)
            yield pd.Series([score(t or "", row) for t, row in zip(text, rows)], dtype="float64")

    udf = F.pandas_udf(run, T.DoubleType())
    inputs: list[Column] = [F.coalesce(F.col(text_col).cast("string"), F.lit("")),
                            *(F.col(c).cast("double") for c in numbers)]
    return docs.withColumn(score_col, udf(*inputs))


class Memo(dict):
    """Remembers ``function(word)`` for up to ``limit`` words, then starts afresh, so memory stays bounded."""

    def __init__(self, function: Callable, limit: int = 400_000):
        super().__init__()
        self._function, self._limit = function, limit

    def __missing__(self, word):
        if len(self) >= self._limit:
            self.clear()
        value = self[word] = self._function(word)
        return value
