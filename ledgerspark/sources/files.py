"""Reading landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """Read a Parquet table; with ``spread``, deal its rows to that many partitions first.

    A table that is one small file scans in one task, and every typed column is
    parsed in there.  Spreading it costs a shuffle of the whole table, so it is
    off unless the caller knows that the table is small and narrow.
    """
    df = spark.read.parquet(path)
    # By the leading column, a row key: unlike a round-robin split this needs no sort to be repeatable.
    return df.repartition(spread, df.columns[0]) if spread else df


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lies."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
