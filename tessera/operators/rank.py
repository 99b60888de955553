"""Ordered statistics without funnelling a large group through one task.

A window ``ORDER BY`` over a whole table (or over a hot group such as a
majority class) runs in a single task. Here the rows are first dealt into
slices by a range shuffle on (group, order key) and written once. The window
runs inside each (group, slice) in parallel, and what earlier slices of the
same group add comes from a table with one row per group and slice. Slices
follow the size of the data, so a small table has one, and a large group has
many.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.guards import broadcast_if_small
from tessera.session import cut_lineage

#: A quantile sketch is off by at most this share of the ranks (1 / accuracy).
SKETCH_ACCURACY = 10_000
RUNNING = {"sum": (F.sum, lambda a, b: a + F.coalesce(b, F.lit(0))), "max": (F.max, F.greatest), "min": (F.min, F.least)}


def _running(df: DataFrame, group_cols: Sequence[str], order: list[Column], specs: dict[str, tuple[str, str]],
             inclusive: bool, n_slices: int | None) -> DataFrame:
    """``df`` with the running value of each spec ``output: (input, 'sum' | 'max' | 'min')``."""
    groups = list(group_cols)
    keys = [*map(F.col, groups), *order]
    # without a number of its own, adaptive execution merges slices up to the advised partition size
    dealt = df.repartitionByRange(n_slices, *keys) if n_slices else df.repartitionByRange(*keys)
    sliced = cut_lineage(dealt.withColumn("_slice", F.spark_partition_id()))
    inside = Window.partitionBy(*groups, "_slice").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local = sliced.select("*", *[RUNNING[fn][0](c).over(inside).alias(f"_in_{o}") for o, (c, fn) in specs.items()])
    totals = sliced.groupBy(*groups, "_slice").agg(*[RUNNING[fn][0](c).alias(f"_all_{o}")
                                                     for o, (c, fn) in specs.items()])
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*groups, "_slice", *[RUNNING[fn][0](f"_all_{o}").over(earlier).alias(f"_before_{o}")
                                                for o, (c, fn) in specs.items()])
    return local.join(before, [*groups, "_slice"]).select(*df.columns, *[
        RUNNING[fn][1](F.col(f"_in_{o}"), F.col(f"_before_{o}")).alias(o) for o, (c, fn) in specs.items()])


def _order(order_col: str, ascending: bool) -> Column:
    return F.col(order_col).asc() if ascending else F.col(order_col).desc()


def prefix_sums(df: DataFrame, group_cols: Sequence[str], order_col: str, ascending: bool,
                sum_cols: Sequence[str], tie_cols: Sequence[str] = (), n_slices: int | None = None,
                prefix: str = "cum_") -> DataFrame:
    """Running sums of ``sum_cols`` within ``group_cols`` in ``order_col`` order (rows up to and
    including the current one). Group values must be non-null. Adds ``{prefix}{c}`` per summed column.
    """
    order = [_order(order_col, ascending), *[F.col(t).asc() for t in tie_cols]]
    return _running(df, group_cols, order, {f"{prefix}{c}": (c, "sum") for c in sum_cols}, True, n_slices)


def prefix_extremes(df: DataFrame, group_cols: Sequence[str], order_col: str, ascending: bool,
                    specs: dict[str, tuple[str, str]], inclusive: bool = True,
                    n_slices: int | None = None) -> DataFrame:
    """Running max or min within ``group_cols`` in ``order_col`` order.

    ``specs`` maps an output column to ``(input column, 'max' | 'min')``; nulls
    are skipped. ``inclusive=False`` covers only rows strictly before the current
    one, which needs ``order_col`` to be unique within a group.
    """
    return _running(df, group_cols, [_order(order_col, ascending)], specs, inclusive, n_slices)


def ordinals(df: DataFrame, group_cols: Sequence[str], order_col: str, tie_cols: Sequence[str] = (),
             out_col: str = "ordinal") -> DataFrame:
    """1-based position of each row within its group, ordered by ``order_col`` then ``tie_cols``."""
    counted = df.withColumn("_one", F.lit(1))
    ranked = prefix_sums(counted, group_cols, order_col, True, ["_one"], tie_cols, prefix="_pos")
    return ranked.withColumn(out_col, F.col("_pos_one").cast("long")).drop("_one", "_pos_one")


def value_counts_with_positions(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Distinct values per group with their count and cumulative count (ascending)."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n"))
    return prefix_sums(counts, group_cols, value_col, True, ["n"], prefix="cum_")


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """``rank`` of every distinct value within its group (the mean of its rows' 1-based positions), and its rows ``n``."""
    return value_counts_with_positions(df, group_cols, value_col) \
        .select(*group_cols, value_col, (F.col("cum_n") - (F.col("n") - 1) / 2.0).alias("rank"), "n")


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float]) -> list[float | None]:
    """Linearly interpolated quantiles (position (n-1)p over sorted non-null values) of a whole column."""
    names = {f"q{i}": (p, False) for i, p in enumerate(probs)}
    row = group_quantiles(df.select(value_col, F.lit(0).alias("_whole")), ["_whole"], value_col, names).first()
    return [row[n] if row else None for n in names]


def group_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    wanted: dict[str, tuple[float, bool]], max_groups: int = 1_000_000) -> DataFrame:
    """Exact, linearly interpolated quantiles per group without sorting the values.

    ``wanted`` maps an output column to ``(prob, positive_only)``; a positive-only
    quantile is taken over the group's values > 0. Position ``h = (n - 1) * prob`` over the n
    sorted values gives ``v[floor h] + (h - floor h) * (v[ceil h] - v[floor h])``;
    null when the group has no (positive) value. Every group of ``df`` gets a row.

    A mergeable sketch brackets each wanted position within a few ten-thousandths of the ranks. A second pass counts
    the values between brackets and keeps apart only those inside, where the position must lie. So
    ``df`` is read twice: cut its lineage first if it is costly. Of a group, one task sees about
    ``4 * len(wanted) / SKETCH_ACCURACY`` of the distinct values.
    """
    g, v = list(group_cols), F.col(value_col)
    margin = 2 / SKETCH_ACCURACY
    aggs = [F.count(v).alias("_all"), F.count(F.when(v > 0, v)).alias("_pos")]
    for i, (prob, positive_only) in enumerate(wanted.values()):
        values = F.when(v > 0, v) if positive_only else v
        ends = F.percentile_approx(values, [max(0.0, prob - margin), min(1.0, prob + margin)], SKETCH_ACCURACY)
        aggs.append(ends.alias(f"_ends{i}"))
    brackets = cut_lineage(df.groupBy(*g).agg(*aggs))

    ends = [(F.col(f"_ends{i}")[0], F.col(f"_ends{i}")[1]) for i in range(len(wanted))]
    inside = reduce(or_, [(v >= low) & (v <= high) for low, high in ends])
    gap = sum((F.when(v > high, 1).otherwise(0) for _, high in ends), F.lit(0))
    runs = df.where(v.isNotNull()).join(broadcast_if_small(brackets, max_groups), g) \
        .groupBy(*g, F.when(inside, v).alias("_value"), F.when(~F.coalesce(inside, F.lit(False)), gap).alias("_gap")) \
        .agg(F.count(F.lit(1)).alias("_n"), F.min(v).alias("_low"), F.max(v).alias("_high"))
    before = Window.partitionBy(*g).orderBy("_low").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .join(broadcast_if_small(brackets.select(*g, "_all", "_pos"), max_groups), g)

    def value_at(position: Column) -> Column:
        """The value at a position of the sorted group. Next to a bracket it is an end of the run between two."""
        last = F.col("_first") + F.col("_n") - 1
        exact = F.when(position == F.col("_first"), F.col("_low")).when((position == last) | (F.col("_low") == F.col("_high")), F.col("_high"))
        found = F.coalesce(exact, F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
        return F.max(F.when((position >= F.col("_first")) & (position <= last), found))

    picks = []
    for i, (name, (prob, positive_only)) in enumerate(wanted.items()):
        n = F.col("_pos") if positive_only else F.col("_all")
        h = (n - 1) * F.lit(float(prob))
        start = F.col("_all") - n
        picks += [value_at(start + F.floor(h)).alias(f"_lo{i}"), value_at(start + F.ceil(h)).alias(f"_hi{i}"),
                  F.first(F.when(n > 0, h - F.floor(h))).alias(f"_part{i}")]
    found = brackets.select(*g).join(runs.groupBy(*g).agg(*picks), g, "left")
    return found.select(*g, *[F.when(F.col(f"_part{i}").isNotNull(), F.col(f"_lo{i}") + F.col(f"_part{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
                              .alias(name) for i, name in enumerate(wanted)])
