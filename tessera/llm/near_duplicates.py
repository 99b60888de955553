"""Jaccard similarity join of word shingles by prefixes.

If all sets are ordered alike, similar sets must share shingles among their first ones: a quarter of a set is
enough, and each shingle more that is taken is one more that they share. So documents are joined on the first
shingles of their sets, the smallest hashes. The few taken beyond the quarter let each document leave out its most
frequent ones, so a passage that many documents share joins none of them. Parity bits (a shingle flips one bit) bound
the difference before the shingles themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tessera.functions.guards import broadcast_if_small
from tessera.llm.components import compact, connected_components
from tessera.llm.texts import map_texts
from tessera.operators.joins import likely_matches
from tessera.operators.rank import prefix_sums
from tessera.session import cut_lineage, output_dir
from tessera.sources.tables import delete_folder

SHINGLE_WORDS = 5
#: Two sets link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: Shingles taken beyond those that similar sets must share; as many frequent ones can be left out.
SPARE_CODES = 16
#: Buckets up to this size compare all their pairs, larger ones compare with changing centres.
SMALL_BUCKET = 24
#: Turns end when one links less than one in so many documents of large buckets.
FEW_LINKS = 20
#: Rough bounds of a tile, the unit in which sets travel to be compared, and the sets of it compared at once.
TILE_SETS, TILE_SHINGLES = 4096, 1_000_000
BLOCK_SETS = 512
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                              0x27D4EB2F165667C5)]


def shingle_hashes(text: str) -> np.ndarray:
    """Distinct hashes of the text's five-word shingles; fewer words make one shingle, no words none."""
    words = text.encode().lower().split()  # bytes: only A-Z change case, only ASCII white space splits
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    size = min(len(words), SHINGLE_WORDS)
    mixed = sum(hashes[i:len(words) - size + 1 + i] * MIX[i] for i in range(size))
    mixed ^= mixed >> np.uint64(31)
    mixed *= MIX[0]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def join_codes(shingles: np.ndarray) -> tuple[list[int], int]:
    """The smallest shingles to join on, and how many of them may be left out: linked sets share more."""
    shared = (SIMILARITY * len(shingles) + 99) // 100  # at least so many with every set that links
    spare = min(SPARE_CODES, shared - 1)
    return shingles[:len(shingles) - shared + 1 + spare].view(np.int64).tolist(), spare


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bit sketch with at least two bits per shingle; every shingle flips one."""
    size = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """Lower bound of the symmetric difference of two sketched sets; a longer sketch is folded."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) > len(y):
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def may_link(n_a: int, n_b: int, difference: int) -> bool:
    """Whether sets of these sizes that differ in ``difference`` shingles reach the similarity."""
    union = (n_a + n_b + difference) / 2
    return 100 * (union - difference) >= SIMILARITY * union


def _keep_pairs(pairs: DataFrame, facts: DataFrame, test) -> DataFrame:
    """Pairs ``a, b`` whose facts (``id, n, value``) pass ``test(n_a, value_a, n_b, value_b)``."""
    side = lambda x: facts.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("value").alias(f"value_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(
        F.greatest("n_a", "n_b") * SIMILARITY <= F.least("n_a", "n_b") * 100)

    def run(batches):
        for batch in batches:
            columns = [batch.column(c) for c in ("n_a", "value_a", "n_b", "value_b")]
            keep = [test(*(v.as_py() for v in row)) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]) \
                .filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "n_a", "value_a", "n_b", "value_b").mapInArrow(run, pairs.select("a", "b").schema)


def _shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, n, value`` of the documents whose id is in ``wanted``, and of a few others; the value holds their shingles."""
    def prepare():
        def work(keys, texts):
            for key, text in zip(keys, texts):
                shingles = shingle_hashes(text)
                yield *key, len(shingles), shingles.tobytes()
        return work

    return map_texts(likely_matches(docs, wanted, "id"), "id", "text", [
        T.StructField("n", T.LongType()), T.StructField("value", T.BinaryType())], prepare)


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that link: first by parity bits, then by the shingles of the documents left."""
    likely, _ = compact(_keep_pairs(pairs, sketches.select("id", "n", F.col("bits").alias("value")),
                                     lambda n, x, m, y: may_link(n, m, differing_bits(x, y))))
    shingles = _shingles(docs, likely.select(F.col("a").alias("id")).union(likely.select(F.col("b").alias("id"))).distinct())

    def link(n, x, m, y):
        common = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
        return 100 * common >= SIMILARITY * (n + m - common)

    return compact(_keep_pairs(likely, shingles, link))[0]


def _rare_codes(sketches: DataFrame) -> DataFrame:
    """``id, code, size`` of the codes that documents share, without each document's most frequent spare ones."""
    # counted in a window, so that the codes are shuffled once
    shared = lambda codes: codes.withColumn("size", F.count("*").over(Window.partitionBy("code"))).where("size > 1")
    by_size = F.sort_array(F.collect_list(F.struct("size", "code")), asc=False)
    rare = shared(sketches.select("id", "spare", F.explode("codes").alias("code"))).groupBy("id", "spare").agg(by_size.alias("codes")) \
        .select("id", F.explode(F.slice("codes", F.col("spare") + 1, F.size("codes") + 1)).alias("c")).select("id", "c.code")
    return compact(shared(compact(rare)[0]))[0]


def _with_centres(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of a large bucket's documents with its centre, where their components differ.

    The centre is first the document that meets most others, then the first in an order drawn anew each turn. Buckets
    of one group mostly share it, so a document meets few centres.
    """
    large = members.select("id", "component", "meets", F.explode("codes").alias("code"))
    rank = -F.col("meets") if turn == 0 else F.xxhash64("id", F.lit(turn))
    centres = large.groupBy("code").agg(F.min(F.struct(rank.alias("rank"), "id", "component")).alias("c")) \
        .select("code", F.col("c.id").alias("centre"), F.col("c.component").alias("of"))
    return large.join(centres, "code").where("component <> of") \
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))


def common_shingles(a: list[np.ndarray], b: list[np.ndarray], cells: int = 4_000_000) -> np.ndarray:
    """Intersection sizes of every set of ``a`` with every set of ``b``.

    A shingle that one set of either side holds adds to one pair; the others go through products of
    incidence matrices with at most ``cells`` entries.
    """
    def entries(sets):
        flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        order = np.argsort(flat, kind="stable")
        return flat[order], row[order]

    (flat_a, row_a), (flat_b, row_b) = entries(a), entries(b)
    values_a, first_a, n_a = np.unique(flat_a, return_index=True, return_counts=True)
    values_b, first_b, n_b = np.unique(flat_b, return_index=True, return_counts=True)
    _, at_a, at_b = np.intersect1d(values_a, values_b, assume_unique=True, return_indices=True)
    single = (n_a[at_a] == 1) & (n_b[at_b] == 1)
    pairs = row_a[first_a[at_a[single]]] * len(b) + row_b[first_b[at_b[single]]]
    common = np.bincount(pairs, minlength=len(a) * len(b)).reshape(len(a), len(b)).astype(np.float32)

    def incidence(row, first, n, n_sets):
        part = np.zeros((n_sets, len(n)), np.float32)
        column = np.repeat(np.arange(len(n)), n)
        part[row[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(len(column))], column] = 1
        return part

    at_a, at_b = at_a[~single], at_b[~single]
    width = max(1, cells // max(len(a), len(b)))
    for start in range(0, len(at_a), width):
        i, j = at_a[start:start + width], at_b[start:start + width]
        common += incidence(row_a, first_a[i], n_a[i], len(a)) @ incidence(row_b, first_b[j], n_b[j], len(b)).T
    return common


def links_of_tiles(a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` (both sorted by size) of the sets that link, block by block."""
    for i in range(0, len(a), BLOCK_SETS):
        for j in range(0, len(b), BLOCK_SETS):
            x, y = a[i:i + BLOCK_SETS], b[j:j + BLOCK_SETS]
            if len(x[0]) * SIMILARITY <= len(y[-1]) * 100 and len(y[0]) * SIMILARITY <= len(x[-1]) * 100:
                common = common_shingles(x, y)
                union = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y]) - common
                of_x, of_y = np.nonzero(100 * common >= SIMILARITY * union)
                yield of_x + i, of_y + j


def _tiles(rows: DataFrame, side: str) -> DataFrame:
    """``rows`` (``id, component, n, value``) in tiles of similar set size, each of bounded size.

    Tiles are cut by running totals over all rows, so their number follows the data, not the partitions.
    """
    weighed = rows.select("id", "n", (F.col("n") + TILE_SHINGLES // TILE_SETS).alias("weight"))
    placed = prefix_sums(weighed, [], "n", True, ["weight"], ["id"]) \
        .select("id", F.floor(F.col("cum_weight") / TILE_SHINGLES).alias("tile"))
    members = F.sort_array(F.collect_list(F.struct("n", "id", "component", "value")))
    return cut_lineage(rows.join(placed, "id").groupBy("tile").agg(members.alias("m")).select(*(
        column.alias(f"{name}_{side}") for name, column in [
            ("tile", F.col("tile")), ("low", F.col("m")[0]["n"]), ("high", F.element_at("m", -1)["n"]),
            ("ids", F.col("m.id")), ("components", F.col("m.component")), ("values", F.col("m.value"))])))


def _stray_links(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links of documents outside a large bucket's main component to other components, one per component and tile.

    Those documents are compared with all members of large buckets, tile by tile, so no pair is written
    unless it links.
    """
    large = members.select("id", "component", F.explode("codes").alias("code"))
    main = large.groupBy("code", "component").count().groupBy("code") \
        .agg(F.max(F.struct("count", "component"))["component"].alias("main"))
    strays = large.join(main, "code").where("component <> main").select("id").distinct()
    sets = cut_lineage(_shingles(docs, members.select("id")).dropDuplicates(["id"])
                       .join(members.select("id", "component"), "id").select("id", "component", "n", "value"))
    tiles_a, tiles_b = _tiles(sets.join(strays, "id", "left_semi"), "a"), _tiles(sets, "b")
    # sizes alone decide which tiles meet; their sets follow by tile number
    meeting = tiles_b.select("tile_b", "low_b", "high_b").join(
        broadcast_if_small(tiles_a.select("tile_a", "low_a", "high_a"), 100_000),
        (F.col("low_a") * SIMILARITY <= F.col("high_b") * 100) & (F.col("low_b") * SIMILARITY <= F.col("high_a") * 100))
    pairs = meeting.select("tile_a", "tile_b").join(tiles_a, "tile_a").join(tiles_b, "tile_b")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                a, b = ([np.frombuffer(v, np.uint64) for v in row[f"values_{x}"]] for x in "ab")
                of_a, of_b = np.array(row["components_a"]), np.array(row["components_b"])
                found = {}
                for x, y in links_of_tiles(a, b):
                    apart = of_a[x] != of_b[y]
                    found.update(((i, of_b[j]), j) for i, j in zip(x[apart], y[apart]))
                ends = [(row["ids_a"][i], row["ids_b"][j]) for (i, _), j in found.items()]
                if ends:
                    yield pa.RecordBatch.from_arrays([pa.array(map(min, ends)), pa.array(map(max, ends))], names=["a", "b"])

    id_type = docs.schema["id"].dataType
    return cut_lineage(pairs.mapInArrow(run, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable by links. Equal sets are joined once. A null, empty
    or blank text has no shingles and links with nothing; rows that share an id count as one document.
    Buckets of very many documents are compared with their centres, turn after turn, until a turn links
    few; documents still outside a bucket's main component then meet all others there.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def prepare():
        def work(keys, texts):
            for key, text in zip(keys, texts):
                shingles = shingle_hashes(text)
                if len(shingles):
                    yield (*key, len(shingles), xxh3_128_digest(shingles.tobytes()),
                           *join_codes(shingles), parity_bits(shingles))
                else:
                    yield *key, 0, None, [], 0, b""
        return work

    spark, folder = docs.sparkSession, output_dir(docs.sparkSession, "sketches")
    map_texts(docs, "id", "text", [
        T.StructField("n", T.LongType()), T.StructField("content", T.BinaryType()),
        T.StructField("codes", T.ArrayType(T.LongType())), T.StructField("spare", T.IntegerType()),
        T.StructField("bits", T.BinaryType())], prepare).write.parquet(folder)
    sketched = spark.read.parquet(folder)
    # copies of a set hang below its first document, which alone takes part in the join
    sketches = cut_lineage(sketched.where("n > 0 AND id IS NOT NULL").groupBy("content").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "codes", "spare", "bits"))))
    sketched = cut_lineage(sketched.select("id", "n", "content"))
    delete_folder(spark, folder)  # made above; the sketches of distinct texts go on

    buckets = _rare_codes(sketches)
    in_buckets = lambda rows: compact(rows.groupBy("id").agg(F.sum("size").alias("meets"), F.collect_list("code").alias("codes")))
    named = lambda links: connected_components(links, "a", "b").withColumnRenamed("node", "id")
    place = lambda rows: rows.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # every bucket is first compared with its centre; pairs that this puts into one component need no sets any more
    near = _verified(_with_centres(in_buckets(buckets)[0].withColumn("component", F.col("id")), 0).distinct(), sketches, docs)
    components = named(near)
    small = compact(place(buckets.where(F.col("size") <= SMALL_BUCKET).select("code", "id")))[0]
    side = lambda x: small.select("code", F.col("id").alias(x), F.col("component").alias(f"of_{x}"))
    pairs = side("a").join(side("b"), "code").where("a < b AND of_a <> of_b").select("a", "b").distinct()
    near = near.union(_verified(pairs, sketches, docs))

    members, n_members = in_buckets(buckets.where(F.col("size") > SMALL_BUCKET))
    components, turn, linked = named(near), 0, n_members
    while linked > n_members / FEW_LINKS:
        turn += 1
        found = _verified(_with_centres(place(members), turn).distinct(), sketches, docs)
        linked, near = found.count(), near.union(found)
        components = named(near)
    if n_members:
        components = named(near.union(_stray_links(place(members), docs)))
    return sketched.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "content") \
        .join(sketches.select("content", "id"), "content", "left").join(components, "id", "left") \
        .select(id_col, "n_shingles", F.coalesce("component", "id", id_col).alias("component_id"))
