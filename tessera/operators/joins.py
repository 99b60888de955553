"""Joins that a few frequent keys do not hold up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.guards import broadcast_if_small

#: A key is frequent if it holds more than one in so many rows, so there are never more frequent keys than this.
FREQUENT = 1000
#: Bits of a bitmap for each key in it: one in so many other keys passes as well.
BITS_PER_KEY = 16


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str], value: str, count: str, small: int = 500_000) -> DataFrame:
    """``rows`` with the column ``value`` of the table's row of the same keys; rows without one are left out.

    ``table`` has one row for each key, with the number of rows that hold it in ``count``. A small table is broadcast
    whole. Of a larger one only the frequent keys are, at most ``FREQUENT``; their rows stay where they are, and the
    others are shuffled on their keys. Keys must not be null.
    """
    table = table.select(*keys, value, count)
    whole = broadcast_if_small(table, small)
    if whole is not table:
        return rows.join(whole.drop(count), list(keys))
    total = table.agg(F.sum(count)).first()[0]
    frequent = F.col(count) > total / FREQUENT
    marked = rows.join(F.broadcast(table.where(frequent).select(*keys, F.col(value).alias("_known"))), list(keys), "left")
    here = marked.where("_known IS NOT NULL").withColumnRenamed("_known", value)
    moved = marked.where("_known IS NULL").drop("_known").join(table.where(~frequent).drop(count), list(keys))
    return here.unionByName(moved)


def likely_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``wanted``, and about one in ``BITS_PER_KEY`` of the others.

    Rows stay where they are, however many keys are wanted: only a bitmap of hashed keys is broadcast, two bytes a key.
    """
    n_bits = BITS_PER_KEY * max(wanted.count(), 1000)
    hashed = F.pmod(F.xxhash64(key), F.lit(n_bits))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(hashed).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(hashed)).alias("_bits"))
    at = F.bitmap_bit_position(hashed)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_part", F.bitmap_bucket_number(hashed)).join(F.broadcast(bitmaps), "_part") \
        .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)
