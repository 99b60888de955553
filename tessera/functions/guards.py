"""Checked collection of small, provably bounded tables to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BoundExceeded(RuntimeError):
    """A table that must stay small (samples, classes, contigs) grew past its bound."""


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect at most ``limit`` rows; fail instead of pulling an unbounded table."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise BoundExceeded(f"{what}: more than {limit} rows; refusing to collect to the driver")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
