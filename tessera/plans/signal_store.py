"""A store of tile signal that follows deliveries of coverage without computing everything again.

The store is a folder. ``parts`` holds tile means, one part per update with the samples that it computed;
``versions`` holds numbered lists of the part that each sample is read from, with a digest of the runs that it
came from. A version is written after its part, under a name of its own, so readers see the version before
until an update is complete, and an update that stopped early is simply done again.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.guards import collect_bounded
from tessera.operators.rangejoin import TASK_ROWS, tile_means
from tessera.plans.signal import MAX_SAMPLES, TILE_KEYS
from tessera.session import cut_lineage
from tessera.sources.stages import file_system, read_text, write_text
from tessera.sources.tables import write_table

STORE_SCHEMA = "contig string, anchor long, name string, offset long, sample string, mean double, part string"
#: Tile means that differ by less than this share are equal but for the order of their sums.
ROUNDING = 1e-9


def _digest(*columns: str) -> list[Column]:
    """Two hashes of a row, to tell sets of rows apart by the XOR of their hashes."""
    return [F.xxhash64(*columns).alias("h1"), F.xxhash64(F.lit(1), *reversed(columns)).alias("h2")]


def _of_set() -> Column:
    return F.concat_ws(":", F.count("h1"), F.bit_xor("h1"), F.bit_xor("h2"))


def run_digests(runs: DataFrame) -> dict[str, str]:
    """Per sample, a digest of its distinct runs; neither their order nor repeats count, and all NaN are equal."""
    hashed = runs.select("sample", *_digest("contig", "start", "end", "value"))
    # the number of tasks that drop repeats follows the data, so a task's memory does not
    rows = hashed.repartition(runs.count() // TASK_ROWS + 1, "h1").distinct().groupBy("sample").agg(_of_set().alias("digest"))
    return {r.sample: r.digest for r in collect_bounded(rows.where("sample IS NOT NULL"), MAX_SAMPLES, "coverage samples")}


def latest_version(spark: SparkSession, store: str) -> tuple[int, dict]:
    """Number and content of the store's last complete version; 0 and an empty one for a new store."""
    fs, at = file_system(spark, os.path.join(store, "versions"))
    names = [s.getPath().getName() for s in fs.listStatus(at)] if fs.exists(at) else []
    number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
    empty = {"tiles": None, "samples": {}}
    return number, json.loads(read_text(spark, os.path.join(store, "versions", f"{number}.json"))) if number else empty


def stored_means(spark: SparkSession, store: str, version: dict | None = None) -> DataFrame:
    """Tile means of a version of the store, by default its last."""
    samples = (latest_version(spark, store)[1] if version is None else version)["samples"]
    live = spark.createDataFrame([(name, s["part"]) for name, s in samples.items()], "sample string, part string")
    if not samples:
        return spark.createDataFrame([], STORE_SCHEMA).drop("part")
    parts = sorted({s["part"] for s in samples.values()})
    return spark.read.schema(STORE_SCHEMA).parquet(os.path.join(store, "parts")).where(F.col("part").isin(parts)) \
        .join(F.broadcast(live), ["sample", "part"], "left_semi").select(*TILE_KEYS, "sample", "mean")


def update_store(spark: SparkSession, store: str, tiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Bring ``store`` up to date with a delivery and report ``sample, status, changed_tiles, signal``.

    Only samples that are new or whose runs changed are computed, or all if the tiles changed. Samples that the delivery lacks leave the store.
    ``changed_tiles`` counts tiles whose mean differs, a missing one being 0; ``signal`` is the sum of a sample's means in the
    updated store. The same delivery again changes nothing and adds no version.
    """
    number, before = latest_version(spark, store)
    tiles = cut_lineage(tiles)
    tile_digest = tiles.select(*_digest(*TILE_KEYS, "start", "end")).agg(_of_set()).first()[0]
    digests, old = run_digests(runs), before["samples"]
    status = {s: "new" if s not in old else "removed" if s not in digests
              else "unchanged" if digests[s] == old[s]["digest"] else "changed" for s in old.keys() | digests.keys()}
    same_tiles = tile_digest == before["tiles"]
    stale = sorted(s for s in digests if status[s] != "unchanged" or not same_tiles)
    after = {"tiles": tile_digest, "samples": {s: old[s] for s in digests if s not in stale}}
    if stale:
        part = uuid.uuid4().hex[:12]
        write_table(tile_means(tiles, runs, stale, TILE_KEYS), os.path.join(store, "parts", f"part={part}"))
        after["samples"] |= {s: {"digest": digests[s], "part": part} for s in stale}
    if after != before:
        write_text(spark, os.path.join(store, "versions", f"{number + 1}.json"), json.dumps(after, sort_keys=True))

    touched = [*stale, *(s for s in old if s not in digests)]
    side = lambda version, a, b: stored_means(spark, store, version).select(*TILE_KEYS, "sample", F.col("mean").alias(a), F.lit(0.0).alias(b))
    both = side(before, "old", "new").where(F.col("sample").isin(touched)).unionByName(side(after, "new", "old")) \
        .groupBy(*TILE_KEYS, "sample").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    differs = F.col("sample").isin(touched) & (F.abs(F.col("new") - F.col("old")) > ROUNDING * F.greatest(F.abs("new"), F.abs("old")))
    found = both.groupBy("sample").agg(F.count_if(differs).alias("changed_tiles"), F.sum("new").alias("signal"))
    return spark.createDataFrame(sorted(status.items()), "sample string, status string").join(found, "sample", "left") \
        .select("sample", "status", F.coalesce("changed_tiles", F.lit(0)).cast("long").alias("changed_tiles"),
                F.coalesce("signal", F.lit(0.0)).alias("signal"))
