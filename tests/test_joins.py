"""Rows of a frequent key are spread over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import likely_matches, look_up


@pytest.mark.parametrize("small", [0, 500_000])
def test_half_the_rows_share_a_key(spark, small):
    n = 40_000
    rows = spark.range(0, n, 1, 16).select("id", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 5000).alias("k"))
    table = rows.groupBy("k").agg(F.count("*").alias("n")).withColumn("v", F.col("k") * 3).unionByName(
        spark.createDataFrame([(7777, 0, 0)], "k long, n long, v long"))
    found = look_up(rows.where("k <> 1"), table.where("k <> 3"), ["k"], "v", "n", small)
    expected = rows.where("k NOT IN (1, 3)")
    assert found.where("v = 3 * k").count() == found.count() == expected.count()
    sizes = sorted(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect())
    assert sizes[-1] <= 4 * sizes[len(sizes) // 2]


def test_tables_without_rows(spark):
    rows = spark.range(3).withColumnRenamed("id", "k")
    table = spark.createDataFrame([], "k long, v long, n long")
    assert look_up(rows, table, ["k"], "v", "n", 0).count() == look_up(rows.limit(0), table, ["k"], "v", "n").count() == 0


def test_likely_matches_keep_all_wanted_rows_in_place(spark):
    rows = spark.range(0, 60_000, 1, 4).selectExpr("id", "concat('t', id) AS text")
    wanted = spark.range(0, 60_000, 3)
    kept = likely_matches(rows, wanted, "id")
    assert "Exchange hashpartitioning(id" not in kept._jdf.queryExecution().toString()
    found = {r.id: r.text for r in kept.collect()}
    assert {i: f"t{i}" for i in range(0, 60_000, 3)}.items() <= found.items()
    assert len(found) < 20_000 + 40_000 / 10
    assert likely_matches(rows, wanted.where("id < 0"), "id").count() == 0
