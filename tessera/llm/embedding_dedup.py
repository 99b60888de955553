"""Near-duplicate embeddings by a tiled comparison in principal-component order.

Vectors are turned so that their leading components carry most of their length, ordered by the cell
of space that these put them in, and cut into tiles. Two tiles are compared on leading components first; the norms of what
is left bound the rest of each product, and a comparison stops when no cosine can reach the threshold.
Tiles whose boxes lie too far apart on the leading components never meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.operators.rank import ordinals
from tessera.session import cut_lineage, ship_package

#: Vectors of a tile, which travels once to each tile that it may have links with.
TILE_ROWS = 4096
#: Vectors of either side that are multiplied at once.
BLOCK_ROWS = 1024
#: Leading components that a tile's box is kept for.
BOX_SIZE = 8
#: Vectors that the turn of the axes is fitted on; it changes the work, never the result.
PCA_ROWS = 20_000
#: Cosines this close to the threshold are taken again from the vectors as given.
DOUBT = 1e-9


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes of unit vectors, those with most of their squared length first."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    return axes[:, ::-1].copy()


def turned(given: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors along the rows of a matrix, in terms of ``axes`` if these have their size."""
    unit = given / np.abs(given).max(axis=1, keepdims=True)  # very large or small components would overflow when squared
    unit /= np.sqrt((unit ** 2).sum(axis=1, keepdims=True))
    return unit @ axes if given.shape[1] == len(axes) else unit


def link_matrix(a: np.ndarray, b: np.ndarray, given_a: np.ndarray, given_b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two tiles have a cosine of ``threshold`` or more."""
    size = a.shape[1]
    products, start, stop = np.zeros((len(a), len(b))), 0, min(8, size)
    while True:
        products += a[:, start:stop] @ b[:, start:stop].T
        if stop == size:
            break
        rest = np.outer(np.sqrt((a[:, stop:] ** 2).sum(axis=1)), np.sqrt((b[:, stop:] ** 2).sum(axis=1)))
        if not (products + rest >= threshold - DOUBT).any():
            return np.zeros(products.shape, bool)
        start, stop = stop, min(2 * stop, size)
    links = products >= threshold
    for i, j in zip(*np.nonzero(np.abs(products - threshold) < DOUBT)):
        x, y = given_a[i].astype(float), given_b[j].astype(float)
        links[i, j] = x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold
    return links


def links_by_blocks(given_a: np.ndarray, given_b: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """``link_matrix`` of two tiles, a block of rows and columns at a time."""
    a, b = turned(given_a, axes), turned(given_b, axes)
    links = np.zeros((len(a), len(b)), bool)
    for i in range(0, len(a), BLOCK_ROWS):
        for j in range(0, len(b), BLOCK_ROWS):
            rows, columns = slice(i, i + BLOCK_ROWS), slice(j, j + BLOCK_ROWS)
            links[rows, columns] = link_matrix(a[rows], b[columns], given_a[rows], given_b[columns], threshold)
    return links


def smallest_linked(rows: np.ndarray, columns: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a link matrix, given by its true cells, the smallest number their component holds."""
    while True:
        new_a, new_b = a.copy(), b.copy()
        np.minimum.at(new_b, columns, a[rows])
        np.minimum.at(new_a, rows, new_b[columns])
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _reach(threshold: float) -> float:
    """Unit vectors further apart than this have a lower cosine."""
    return float(np.sqrt(max(0.0, 2 - 2 * threshold))) + DOUBT


def _tiles(distinct: DataFrame, axes, threshold: float) -> DataFrame:
    """Rows of up to ``TILE_ROWS`` vectors of one label and size that lie close together.

    Tiles are cut by position within their label, so they follow the data and not its partitions.
    """
    cell = max(_reach(threshold), 0.1)

    def place(batches):
        for batch in batches:
            vectors, sizes = batch.column("vector"), batch.column("size").to_numpy()
            places = np.zeros((batch.num_rows, 3))
            for size in np.unique(sizes):
                of_size = sizes == size
                given = vectors.filter(pa.array(of_size)).flatten().to_numpy().reshape(-1, size)
                leading = turned(given, axes.value)[:, :3]
                places[of_size, :leading.shape[1]] = leading
            places[:, :2] = np.floor(places[:, :2] / cell)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(places), pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "place"])

    def gather(rows: pa.Table) -> pa.Table:
        size = rows.column("size")[0].as_py()
        given = np.concatenate([c.flatten().to_numpy() for c in rows.column("vector").chunks]).reshape(-1, size)
        leading = turned(given, axes.value)[:, :BOX_SIZE]
        return pa.table({"label": rows.column("label")[:1], "size": rows.column("size")[:1], "number": rows.column("number")[:1],
                         "low": [leading.min(axis=0).tolist()], "high": [leading.max(axis=0).tolist()],
                         "firsts": [rows.column("first").to_pylist()], "copies": [rows.column("copies").to_pylist()],
                         "given": pa.array([given.tobytes()], pa.binary())})

    schema = distinct.schema.simpleString().removeprefix("struct<").removesuffix(">")
    placed = distinct.mapInArrow(place, f"{schema},place:array<double>")
    numbered = ordinals(placed, ["label", "size"], "place", ["first"]) \
        .select("label", "size", F.floor((F.col("ordinal") - 1) / TILE_ROWS).alias("number"), "first", "copies", "vector")
    tiles = numbered.groupBy("label", "size", "number").applyInArrow(
        gather, "label string, size int, number long, low array<double>, high array<double>, firsts array<long>, "
                "copies array<long>, given binary")
    return cut_lineage(tiles)


def _compare(tiles: DataFrame, axes, threshold: float) -> DataFrame:
    """``first, links, root``: links of each vector by pair of tiles, and a smaller vector it is connected to."""
    key = ["label", "size"]
    narrow = lambda x: tiles.select(*key, *(F.col(c).alias(f"{c}_{x}") for c in ("number", "low", "high")))
    gaps = F.zip_with(F.zip_with("low_b", "high_a", lambda x, y: x - y), F.zip_with("low_a", "high_b", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = narrow("a").join(narrow("b"), key).where(
        (F.col("number_a") <= F.col("number_b")) & (apart <= _reach(threshold) ** 2)).select(*key, "number_a", "number_b")
    matrix = lambda x: tiles.select(*key, *(F.col(c).alias(f"{c}_{x}") for c in ("number", "firsts", "copies", "given")))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                (first_a, copies_a, a), (first_b, copies_b, b) = (
                    (np.array(row[f"firsts_{x}"]), np.array(row[f"copies_{x}"]),
                     np.frombuffer(row[f"given_{x}"]).reshape(-1, row["size"])) for x in "ab")
                links = links_by_blocks(a, b, axes.value, threshold)
                same = row["number_a"] == row["number_b"]
                if same:
                    np.fill_diagonal(links, False)
                rows, columns = np.nonzero(links)
                if not len(rows):
                    continue
                root_a, root_b = smallest_linked(rows, columns, first_a, first_b)
                n_a, n_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                np.add.at(n_a, rows, copies_b[columns])
                np.add.at(n_b, columns, copies_a[rows])
                found = [(first_a, n_a, root_a)] + ([] if same else [(first_b, n_b, root_b)])
                first, n, root = (np.concatenate(c) for c in zip(*found))
                some = n > 0
                yield pa.RecordBatch.from_arrays([pa.array(c[some], pa.int64()) for c in (first, n, root)],
                                                 names=["first", "links", "root"])

    return pairs.join(matrix("a"), [*key, "number_a"]).join(matrix("b"), [*key, "number_b"]) \
        .mapInArrow(run, "first long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id, n_links, component_id, kept`` for every vector, ids being integers.

    Vectors link when their labels are equal and their cosine is at least ``threshold``. A vector without
    label, null, empty, zero or with null or non-finite components links with nothing, and neither do
    vectors of different size. Equal vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("id").isNotNull()
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    usable = rows.where(F.col("vector").isNotNull())
    distinct = cut_lineage(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                           .withColumn("size", F.size("vector")))
    share = PCA_ROWS / max(distinct.count(), 1)
    sample = distinct.where(F.pmod(F.xxhash64("first"), F.lit(1_000_000)) < min(int(share * 1_000_000), 1_000_000)) \
        .select("vector").toPandas()["vector"]
    size = len(sample.iloc[0]) if len(sample) else 1
    unit = np.array([v for v in sample if len(v) == size], float).reshape(-1, size)
    unit /= np.maximum(np.abs(unit).max(axis=1, keepdims=True), 1e-300)
    unit /= np.maximum(np.sqrt((unit ** 2).sum(axis=1, keepdims=True)), 1e-300)
    axes = spark.sparkContext.broadcast(principal_axes(unit))

    found = cut_lineage(_compare(_tiles(distinct, axes, threshold), axes, threshold))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    components = connected_components(found, "first", "root").withColumnRenamed("node", "first")
    placed = distinct.join(links, "first", "left").join(components, "first", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return rows.join(placed, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
