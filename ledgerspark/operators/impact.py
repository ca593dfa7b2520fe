"""Reports on what rejected, ignored, repaired and refreshed rows do to the figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import month_start, parse_date, strip_text
from ledgerspark.operators import cleaning
from ledgerspark.plans.specs import ORDER_COLUMN, REVENUES, FeedSpec


def quarantine_summary(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rejected rows per load and reason, and how many the history cleaning rejects as well.

    A load's duplicates are its complete rows less the ones kept, so no row has
    to meet the one that was kept instead.  Rows that history rejects repeat a
    whole record, hence also a name, so they are among the duplicates here.
    """
    loads = cleaning.conform(raw, spec).groupBy("_ingested_at").agg(
        F.count(F.lit(1)).alias("load_rows"), F.count_if(cleaning.COMPLETE).alias("complete"),
        F.lit(0).cast("bigint").alias("kept"), F.lit(0).cast("bigint").alias("kept_in_history"))
    both = loads
    for name, keys in (("kept", spec.parity_keys), ("kept_in_history", spec.history_keys)):
        first = cleaning.complete_rows(raw, spec).groupBy(*keys).agg(F.min(F.struct(ORDER_COLUMN, "_ingested_at")).alias("f"))
        counts = first.groupBy(F.col("f._ingested_at").alias("_ingested_at")).agg(F.count(F.lit(1)).alias(name))
        both = both.unionByName(counts, allowMissingColumns=True)
    total = both.groupBy("_ingested_at").agg(*[F.sum(c).alias(c) for c in loads.columns[1:]])
    incomplete = F.col("load_rows") - F.col("complete")

    def reason(name: str, rejected: Column, in_history: Column) -> Column:
        return F.struct(F.lit(name).alias("reason"), rejected.alias("rejected_rows"), in_history.alias("rejected_in_history"))

    reasons = F.array(reason("incomplete", incomplete, incomplete),
                      reason("duplicate", F.col("complete") - F.col("kept"), F.col("complete") - F.col("kept_in_history")))
    return total.select("_ingested_at", "load_rows", F.explode(reasons).alias("r")).select(
        F.lit(spec.name).alias("feed"), "_ingested_at", "r.reason", "load_rows", "r.rejected_rows", "r.rejected_in_history")


def _figure(spec: FeedSpec) -> list[Column]:
    """The columns that name a monthly figure, alike for all feeds."""
    line_item = F.lit(None).cast("string") if spec is REVENUES else F.col("line_item")
    return [F.lit(spec.name).alias("feed"), month_start("date").alias("period_start_date"), F.col("fiscal_year"),
            F.col(spec.name_columns[0]).alias("name"), line_item.alias("line_item")]


def figure_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every complete row with the figure it belongs to, and whether it counts or repeats one that does."""
    rows = cleaning.complete_rows(raw, spec)
    first = rows.groupBy(*spec.history_keys).agg(F.min(ORDER_COLUMN).alias("_first")).select("_first")
    # Load positions are unique, so this join spreads evenly however often a record repeats.
    return rows.join(first, rows[ORDER_COLUMN] == first["_first"], "left").select(
        ORDER_COLUMN, *_figure(spec), "_ingested_at", "_source", F.col(spec.amount_column).alias("amount"),
        F.col("_first").isNotNull().alias("counts"))


def figure_lineage(links: DataFrame) -> DataFrame:
    """Per figure, load and source: the rows that count, their amount, and the ones ignored."""
    return links.groupBy("feed", "period_start_date", "fiscal_year", "name", "line_item", "_ingested_at", "_source").agg(
        F.count_if("counts").alias("counted_rows"),
        F.coalesce(F.sum(F.when(F.col("counts"), F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias("amount"),
        F.count_if(~F.col("counts")).alias("ignored_rows"))


def calendar_date() -> Column:
    """The date that a raw row's calendar fields name, or NULL."""
    year, month, day = (strip_text(f"record_calendar_{part}") for part in ("year", "month", "day"))
    named = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year.rlike("^[0-9]{4}$") & month.rlike("^[0-9]{1,2}$") & day.rlike("^[0-9]{1,2}$"), named.try_cast("date"))


def repaired_rows(raw: DataFrame) -> DataFrame:
    """Rows whose ``record_date`` doesn't parse but whose calendar fields name a date, as ``repaired_date``."""
    return raw.where(parse_date("record_date").isNull()).withColumn("repaired_date", calendar_date()).where("repaired_date is not null")


def repaired_months(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Monthly totals that differ once dates are repaired, which is before rows are compared for repeats."""
    date = F.coalesce(parse_date("record_date"), calendar_date()).cast("string")
    both = None
    for side, rows in (("before", raw), ("after", raw.withColumn("record_date", date))):
        kept = cleaning.clean_feed(rows, spec, "history").groupBy(month_start("date").alias("period_start_date"), "fiscal_year").agg(
            F.sum(spec.amount_column).alias(f"total_{side}"), F.count(F.lit(1)).alias(f"records_{side}"))
        both = kept if both is None else both.unionByName(kept, allowMissingColumns=True)
    totals = [F.coalesce(F.sum(f"total_{s}"), F.lit(0)).cast("decimal(38,4)").alias(f"total_{s}") for s in ("before", "after")]
    records = [F.coalesce(F.sum(f"records_{s}"), F.lit(0)).alias(f"records_{s}") for s in ("before", "after")]
    return both.groupBy("period_start_date", "fiscal_year").agg(*totals, *records).where(
        "total_before <> total_after or records_before <> records_after").select(F.lit(spec.name).alias("feed"), "*")


def compared_records(before: DataFrame, after: DataFrame, spec: FeedSpec) -> DataFrame:
    """Records of two versions of a Silver table, with both amounts and what became of each."""
    keys, amount = list(spec.history_keys), spec.amount_column
    # Each version has a record once at most, so a maximum only brings the two amounts together.
    both = before.select(*keys, F.col(amount).alias("amount_before")).unionByName(
        after.select(*keys, F.col(amount).alias("amount_after")), allowMissingColumns=True)
    status = F.when(F.col("amount_before").isNull(), "added").when(F.col("amount_after").isNull(), "removed").when(
        F.col("amount_before") != F.col("amount_after"), "changed").otherwise("unchanged")
    return both.groupBy(*keys).agg(F.max("amount_before").alias("amount_before"), F.max("amount_after").alias("amount_after")).withColumn(
        "status", status)


def changes_by_year(compared: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per fiscal year, how many records were added, removed, changed and left, and both totals."""
    return compared.groupBy("fiscal_year").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("added", "removed", "changed", "unchanged")],
        *[F.coalesce(F.sum(f"amount_{s}"), F.lit(0)).cast("decimal(38,4)").alias(f"total_{s}") for s in ("before", "after")],
    ).select(F.lit(spec.name).alias("feed"), "*")
