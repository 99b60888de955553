"""One-permutation MinHash fingerprints, with DataFrame functions only.

Every shingle is hashed once. The hash's top seven bits choose a bin and the rest compete to be the
bin's minimum. An empty bin borrows from the first filled bin of a sequence of its own, the same in
every document; should that sequence meet none, a hash of both bins ranks the filled ones. Of each minimum the low-order bits are stored as hex;
the share of equal bins, corrected for chance matches, estimates the Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, shuffle_partitions

BINS = 128
#: Stored bits of each minimum; two hex digits.
BITS = 8
#: Bins that an empty one tries in turn.
PROBES = 10
SHINGLE_WORDS = 5
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for all its uses."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text's distinct five-word shingles, ``BINS`` times two hex digits.

    Case of letters and kind of white space don't count. A text with fewer words is one shingle of
    all of them; null, empty and blank texts share the fingerprint of no words.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE_SPACE), lambda w: w != "")

    def shingles(h: Column) -> Column:
        return F.when(F.size(h) < SHINGLE_WORDS, F.array(F.xxhash64(h))).otherwise(F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(0))),
            lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, SHINGLE_WORDS)))))

    # sorted by bin, then value: a bin's minimum is its first entry
    ordered = F.sort_array(_let(F.transform(words, lambda w: F.xxhash64(w)), shingles))
    bin_of = lambda x: F.shiftrightunsigned(x, 57).cast("int")

    def minima(s: Column) -> Column:
        return F.filter(s, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(s, i - 1))))

    def digits(filled: Column) -> Column:
        def dense(known: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.element_at(known, b))

        def all_bins(bins: Column) -> Column:
            ranked = lambda b: F.array_min(F.transform(
                filled, lambda x: F.struct(F.xxhash64(b, bin_of(x)).alias("rank"), x.alias("value"))))["value"]
            probes = lambda b: [F.get(bins, (b * (2 * t + 3) + 37 * t) % BINS) for t in range(1, PROBES + 1)]
            low = lambda x, b: F.lpad(F.hex(F.coalesce(x, *probes(b), ranked(b)).bitwiseAND(
                F.lit((1 << BITS) - 1))), BITS // 4, "0")
            return F.array_join(F.transform(bins, low), "")

        return _let(_let(F.map_from_arrays(F.transform(filled, bin_of), filled), dense), all_bins)

    return F.lower(_let(_let(ordered, minima), digits))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, between 0 and 1."""
    width = BITS // 4
    same = F.aggregate(F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0), lambda n, i: n + (
        F.substring(a, i * width + 1, F.lit(width)) == F.substring(b, i * width + 1, F.lit(width))).cast("int"))
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (same / F.lit(float(BINS)) - chance) / (1 - chance))


def following(ids: DataFrame, id_col: str) -> DataFrame:
    """``id, next_id`` in descending order of distinct ids; the last is followed by the first.

    Ids are dealt into ranges. Only a range's first id is needed to link it to the one before.
    """
    ranges = cut_lineage(ids.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct()
                         .repartitionByRange(shuffle_partitions(ids.sparkSession), F.col("id").desc())
                         .withColumn("range", F.spark_partition_id()))
    heads = ranges.groupBy("range").agg(F.max("id").alias("head"))
    by_range = Window.orderBy("range")  # one row per range
    heads = heads.select("range", F.coalesce(F.lead("head").over(by_range),
                                             F.first("head").over(by_range)).alias("next_head"))
    inside = F.lead("id").over(Window.partitionBy("range").orderBy(F.col("id").desc()))
    return ranges.withColumn("inside", inside).join(F.broadcast(heads), "range") \
        .select("id", F.coalesce("inside", "next_head").alias("next_id"))
