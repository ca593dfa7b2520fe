"""A distributed global row number over a total order.

``row_number()`` over an unpartitioned window moves every row into one task.
This version keeps the work spread out:

1. range-partition the rows on the order columns into a fixed number of
   partitions and sort each partition (one shuffle);
2. read each row's position inside its partition from
   ``monotonically_increasing_id`` (partition id in the high bits, position
   in the low 33 bits), and write the rows once to the shared work folder;
3. count rows per partition, turn the counts into start offsets (one row per
   partition, broadcast), and add the offset to the local position.

Step 2 writes because the range bounds come from a random sample: two
evaluations of the same plan can draw different bounds, and the counts and
the positions must come from the same partitioning.

Rows equal in every order column are interchangeable and may be numbered in
either order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.sources.tables import scratch_folder

_LOW_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A number of its own for each row lets equal values go to several partitions.
    order = [*order, F.col("_tie")]
    ranged = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(n, *order).sortWithinPartitions(*order)
    ided = ranged.drop("_tie").withColumn("_mid", F.monotonically_increasing_id())
    ided = ided.withColumn("_pid", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    )
    path = scratch_folder(spark, "row_numbers")
    ided.write.parquet(path)
    ided = spark.read.parquet(path)
    counts = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a tiny, bounded side
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ided.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")).drop(
        "_mid", "_pid", "_pos", "_offset"
    )


def group_medians(df: DataFrame, keys: list[str], value: Column, name: str = "median",
                  count_name: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group, without gathering a group in one task.

    Rows are numbered in (group, value) order with :func:`global_row_number`;
    range partitioning splits a large group across many tasks because its
    values differ.  Each group's first position and size give the positions
    of its middle value(s), which are fetched by an equi-join on the (unique,
    evenly spread) position and averaged, so an even count yields the mean of
    the two middle values.  NULL values are ignored; NULL keys are a group.
    With ``count_name`` the group's number of non-NULL values is returned too.
    """
    v = df.select(*keys, value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc()]
    numbered = global_row_number(v, order, "_rank")
    bounds = numbered.groupBy(*keys).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lo = (F.col("_first") + F.floor((F.col("_n") - 1) / 2)).cast("bigint")
    hi = (F.col("_first") + F.floor(F.col("_n") / 2)).cast("bigint")
    picks = bounds.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "_n",
                          F.explode(F.array_distinct(F.array(lo, hi))).alias("_pick"))
    middle = picks.join(numbered.select("_rank", "_v"), picks["_pick"] == numbered["_rank"])
    aggs = [F.avg("_v").alias(name)] + ([F.first("_n").alias(count_name)] if count_name else [])
    return middle.groupBy(*[F.col(f"_g_{k}").alias(k) for k in keys]).agg(*aggs)
