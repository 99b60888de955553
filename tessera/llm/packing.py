"""Packing by power-of-two decomposition.

Each document is cut into pieces whose lengths are powers of two, longest first. A piece is a
training sequence of its own: nothing is padded, no sequence crosses documents, and batches are
drawn from buckets of equal length.
"""

from __future__ import annotations

from array import array

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bpe import codec, share_definition
from tessera.llm.texts import map_texts


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full pieces of ``longest`` (a power of two) and the binary digits of the rest."""
    return [longest] * (n // longest) + [1 << b for b in reversed(range(longest.bit_length() - 1)) if n >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per sequence: ``id, start, length, tokens, doc_tokens, sequence_id``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers; ``start`` counts the document's
    ids before the piece. Every document ends with ``end_id``, so an empty or null text gives one
    sequence of one id. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    definition = share_definition(docs, tokenizer_path)

    def prepare():
        bpe = codec(definition.value)

        def work(keys, texts):
            for key, text in zip(keys, texts):
                ids = array("I", bpe.encode(text))
                ids.append(end_id)
                start = 0
                for length in piece_lengths(len(ids), longest):
                    yield *key, start, length, ids[start:start + length].tobytes(), len(ids)
                    start += length
        return work

    pieces = map_texts(docs, id_col, text_col, [
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType())], prepare)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_length_buckets(pieces: DataFrame, path: str) -> DataFrame:
    """Write sequences to one folder per length below ``path``, and return them as read from there.

    A batch of equal length is drawn from ``where(length = ...)``, which reads that length's folder only.
    """
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(*pieces.columns)
