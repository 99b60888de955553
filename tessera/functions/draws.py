"""Seeded, reproducible pseudo-random draws computed from row content.

A draw is a pure function of (seed, salt, key), so reruns, retried tasks and
recomputed partitions always pick the same rows, on any number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, *keys: Column | str, salt: str = "") -> Column:
    """Uniform double in [0, 1) from the md5 of 'seed:salt:key...'."""
    parts = [F.lit(f"{seed}:{salt}")] + [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"),
                                                     F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / float(16 ** 13)


def index_below(seed: int, n: Column, *keys: Column | str, salt: str = "") -> Column:
    """Integer in [0, n) from a seeded draw (n > 0)."""
    return F.floor(uniform(seed, *keys, salt=salt) * n).cast("long")
