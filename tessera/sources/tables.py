"""Parquet tables in a data folder, one file or folder per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_paths(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly distributed) file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def written(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` completed (its success marker exists)."""
    return path_exists(spark, os.path.join(folder, "_SUCCESS"))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
