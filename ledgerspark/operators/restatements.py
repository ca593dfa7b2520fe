"""What restatements do to totals: as known after each load, and first against latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators import cleaning
from ledgerspark.plans.specs import ORDER_COLUMN, FeedSpec


def totals_as_of_load(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every fiscal year's total as known after each load, and the change that load made.

    A record's loads are first reduced to one row each, so that a record
    repeated very often is small before it meets its window.  Wherever its latest
    row changes, the difference counts from that load on; summed up along the
    loads, the differences give the totals.
    """
    keys, value = list(spec.history_keys), F.struct(ORDER_COLUMN, spec.amount_column)
    per_load = cleaning.complete_rows(raw, spec).groupBy(*keys, "_ingested_at").agg(F.max(value).alias("v"))
    along = Window.partitionBy(*keys).orderBy("_ingested_at")
    known = per_load.withColumn("now", F.max("v").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    moved = known.withColumn("was", F.lag("now").over(along)).select(
        "fiscal_year", "_ingested_at", F.when(F.col("was").isNull(), 1).otherwise(0).alias("records"),
        (F.col(f"now.{spec.amount_column}") - F.coalesce(f"was.{spec.amount_column}", F.lit(0))).cast("decimal(19,4)").alias("change"))
    changes = moved.groupBy("fiscal_year", "_ingested_at").agg(F.sum("change").alias("change"), F.sum("records").alias("records"))
    # A year has a row for every load from its first one on, whether or not that load changed it.
    loads = raw.agg(F.collect_set("_ingested_at")).scalar()
    first = changes.groupBy("fiscal_year").agg(F.min("_ingested_at").alias("first"))
    grid = first.select("*", F.explode(loads).alias("_ingested_at")).where(F.col("_ingested_at") >= F.col("first")).select(
        "fiscal_year", "_ingested_at", F.lit(0).alias("change"), F.lit(0).alias("records"))
    full = changes.unionByName(grid).groupBy("fiscal_year", "_ingested_at").agg(
        F.sum("change").alias("change"), F.sum("records").alias("records"))
    so_far = Window.partitionBy("fiscal_year").orderBy("_ingested_at").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(
        F.lit(spec.name).alias("feed"), "_ingested_at", "fiscal_year",
        F.sum("change").over(so_far).cast("decimal(38,4)").alias("total"),
        F.sum("records").over(so_far).cast("bigint").alias("records"), F.col("change").cast("decimal(38,4)").alias("change"))


def restatement_impact(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per fiscal year and name, the total of first reported values against that of the latest ones."""
    name, value = spec.name_columns[0], F.struct(ORDER_COLUMN, F.col(spec.amount_column).alias("amount"))
    records = cleaning.complete_rows(raw, spec).groupBy(*spec.history_keys).agg(
        F.min(value)["amount"].alias("first"), F.max(value)["amount"].alias("latest"))
    totals = records.groupBy("fiscal_year", name).agg(
        F.sum("first").cast("decimal(38,4)").alias("first_total"), F.sum("latest").cast("decimal(38,4)").alias("latest_total"),
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("first") != F.col("latest")).alias("restated_records"))
    difference = (F.col("latest_total") - F.col("first_total")).cast("decimal(38,4)").alias("difference")
    return totals.select("fiscal_year", name, "first_total", "latest_total", difference, "records", "restated_records")


def conformed_costs(raw: DataFrame, spec: FeedSpec, fold) -> DataFrame:
    """Yearly totals per name, with spellings that differ only in case, spacing or composition made one.

    ``fold`` maps a name to what its spellings share.  It runs once per distinct
    name.  The spelling found most often stands for all of them, in every year;
    ties go to the first in text order.  Of the rows that are one record once the
    names are one, the first landed counts.
    """
    name, value = spec.name_columns[0], F.struct(ORDER_COLUMN, F.col(spec.amount_column).alias("amount"))
    records = cleaning.complete_rows(raw, spec).groupBy(*spec.history_keys).agg(F.min(value).alias("v"), F.count(F.lit(1)).alias("n"))
    spellings = records.groupBy(name).agg(F.sum("n").alias("n")).withColumn("fold", fold(F.col(name)))
    chosen = spellings.groupBy("fold").agg(
        F.min(F.struct((-F.col("n")).alias("n"), name))[name].alias("department"), F.count(F.lit(1)).alias("spellings"))
    dictionary = spellings.join(chosen, "fold").select(F.col(name).alias("_name"), "department", "spellings")
    named = records.join(dictionary, records[name] == dictionary["_name"])
    other_keys = [k for k in spec.history_keys if k != name]
    kept = named.groupBy(*other_keys, "department", "spellings").agg(F.min("v")["amount"].alias("amount"))
    return kept.groupBy("fiscal_year", "department", "spellings").agg(
        F.sum("amount").cast("decimal(38,4)").alias("net_cost"), F.count(F.lit(1)).alias("records")
    ).select("fiscal_year", "department", "spellings", "net_cost", "records")
