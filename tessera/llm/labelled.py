"""Labelled rows for fitting the document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column, rows: int,
                    numbers: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """About ``rows`` documents with a label, ``id, label, text, *numbers``, written once.

    ``learn_from`` says which rows of ``labels`` may be used. Rows are picked by a hash of their id, so
    every run and every retry picks the same ones; with fewer rows than ``rows`` all are taken.
    """
    usable = labels.where(learn_from & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    share = rows / max(usable.count(), 1)
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                        *(numbers or []))
    return cut_lineage(texts.join(F.broadcast(usable), "id"))
