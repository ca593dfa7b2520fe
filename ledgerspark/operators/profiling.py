"""Profiles of the raw feeds: repeats, restatements, late loads and parse failures.

These run on the raw (Bronze) tables to explain what the cleaning drops or
keeps.  Each is a grouped aggregate with map-side combining; per-group lists
are only collected where their size is bounded by a small domain (distinct
name variants, accounts, amount versions).
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerspark.functions.parsing import implied_fiscal_year, parse_amount, parse_date, parse_year
from ledgerspark.operators import cleaning
from ledgerspark.plans.specs import FeedSpec

LINEAGE_AND_ORDER = ("_ingest_order", "_ingested_at", "_source")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _name_or_null(df: DataFrame, col: str) -> Column:
    return F.col(col) if col in df.columns else F.lit(None).cast("string")


def _feed_fields(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in LINEAGE_AND_ORDER]


def repeated_hashes(raw: DataFrame) -> DataFrame:
    """Hashes (``_hash``) of the feed fields that two or more raw rows share; rarely, such rows differ."""
    hashes = raw.select(F.xxhash64(*_feed_fields(raw)).alias("_hash"))
    return hashes.groupBy("_hash").count().where("count > 1").select("_hash")


def repeated_records(raw: DataFrame, spec: FeedSpec, hashes: DataFrame | None = None) -> DataFrame:
    """Groups of two or more raw rows equal in every feed field (NULL equals NULL).

    Only rows whose hash repeats are compared field by field.  ``hashes`` takes
    the :func:`repeated_hashes` where they are stored: their size is then known,
    and if it is small the other rows are left out without a shuffle.
    """
    fields = _feed_fields(raw)
    hashes = repeated_hashes(raw) if hashes is None else hashes
    account_col = "agency_nm" if "agency_nm" in raw.columns else "account_desc"
    rows = raw.withColumn("_hash", F.xxhash64(*fields)).join(hashes, "_hash", "left_semi")
    g = rows.groupBy("_hash", *fields).agg(
        F.min("_ingest_order").alias("first_order"),
        F.max("_ingest_order").alias("last_order"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct("_ingested_at").cast("bigint").alias("loads"),
    ).where(F.col("copies") >= 2)
    return g.select(
        F.lit(spec.name).alias("feed"), "first_order", "last_order", "copies", "loads", "record_date",
        F.col(account_col).alias("agency_or_account"),
        _name_or_null(raw, "line_item_desc").alias("line_item_desc"),
        F.col(spec.raw_amount).alias("amount"),
    )


def _key_names(spec: FeedSpec) -> tuple[Column, Column]:
    if spec.name == "revenues":
        return F.col("agency_name"), F.lit(None).cast("string")
    return F.col("account"), F.col("line_item")


def restated_amounts(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Records whose complete rows carry two or more distinct amounts, first and latest."""
    keys = list(spec.history_keys)
    amt = spec.amount_column
    rows = cleaning.complete_rows(raw, spec)
    g = rows.groupBy(*keys).agg(
        F.count_distinct(amt).cast("bigint").alias("versions"),
        F.min_by(F.struct(F.col(amt).alias("a"), F.col("_ingested_at").alias("t")), "_ingest_order").alias("_first"),
        F.max_by(F.struct(F.col(amt).alias("a"), F.col("_ingested_at").alias("t")), "_ingest_order").alias("_latest"),
    ).where(F.col("versions") >= 2)
    who, item = _key_names(spec)
    return g.select(
        F.lit(spec.name).alias("feed"), "date", "fiscal_year", who.alias("agency_or_account"), item.alias("line_item"),
        F.col("_first.a").alias("first_amount"), F.col("_latest.a").alias("latest_amount"), "versions",
        F.col("_first.t").alias("first_loaded"), F.col("_latest.t").alias("latest_loaded"),
    )


def late_arrivals(raw: DataFrame, feed: str, date_source: str = "record_date") -> DataFrame:
    """Per load, rows dated before the month preceding the load month (in UTC)."""
    d = parse_date(date_source)
    load_month = F.trunc(utc_date(F.col("_ingested_at")), "month")
    cutoff = F.add_months(load_month, -1)
    lag = (F.year(load_month) * 12 + F.month(load_month)) - (F.year(d) * 12 + F.month(d))
    is_late = d < cutoff
    return raw.groupBy("_ingested_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(d >= cutoff).cast("bigint").alias("on_time"),
        F.count_if(is_late).cast("bigint").alias("late"),
        F.max(F.when(is_late, lag)).cast("int").alias("max_lag_months"),
    ).select(F.lit(feed).alias("feed"), "_ingested_at", "rows", "on_time", "late", "max_lag_months")


def fiscal_year_mismatch(raw: DataFrame, feed: str, start_month: int = 10) -> DataFrame:
    """Raw rows whose statement fiscal year differs from the year implied by the date."""
    d = parse_date("record_date")
    y = parse_year("stmt_fiscal_year")
    rows = raw.select("_ingest_order", d.alias("date"), y.alias("stmt_year"))
    implied = implied_fiscal_year(F.col("date"), start_month)
    return rows.where(F.col("date").isNotNull() & F.col("stmt_year").isNotNull()).select(
        F.lit(feed).alias("feed"), "_ingest_order", "date", "stmt_year", implied.alias("implied_year"),
        (F.col("stmt_year") - implied).alias("difference"),
    ).where(F.col("difference") != 0)


def fold_name(value: str) -> str:
    """NFC, whitespace runs to one space, stripped, Unicode case-folded."""
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", value)).strip().casefold()


def fold_names_udf():
    """A vectorised :func:`fold_name` (Spark has no Unicode normalisation function).

    Built in a closure so Spark ships the function by value and executors
    need no copy of this package.
    """

    @pandas_udf("string")
    def fold_names(values: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        space = _re.compile(r"\s+")

        def fold(v):
            if v is None:
                return None
            return space.sub(" ", _ud.normalize("NFC", v)).strip().casefold()

        return values.map(fold)

    return fold_names


def name_variant_groups(columns: list[tuple[str, DataFrame]]) -> DataFrame:
    """Names that differ only in case, spacing or Unicode composition.

    ``columns`` pairs a column name with a DataFrame holding that column
    (one entry per feed that carries it).  Rows are first reduced to
    distinct raw values with counts, so the Python fold runs once per
    distinct name, not once per row.
    """
    parts = [df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(col).alias("column_name"), "raw", "n") for col, df in columns]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.groupBy("column_name", "raw").agg(F.sum("n").alias("n"))
    folded = values.withColumn("fold", fold_names_udf()("raw"))
    g = folded.groupBy("column_name", "fold").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.array_sort(F.collect_list("raw")).alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return g.where(F.col("_variants") >= 2).select("column_name", "fold", "variants", "rows")


def amount_parse_failures(raw: DataFrame, feed: str) -> DataFrame:
    """Amount texts that do not parse, per column, with counts and share of non-NULL values."""
    cols = [c for c in raw.columns if c.endswith("_bil_amt")]
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols
    ])).alias("v")).select("v.*").where(F.col("raw_value").isNotNull())
    totals = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("_non_null"))
    fails = long.where(parse_amount("raw_value").isNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    # one row per amount column: a fixed, tiny side
    j = fails.join(F.broadcast(totals), "column_name")
    return j.select(
        F.lit(feed).alias("feed"), "column_name", "raw_value", "rows",
        (F.col("rows") / F.col("_non_null")).cast("double").alias("share"),
    )


def load_lineage_summary(raw: DataFrame, feed: str) -> DataFrame:
    """Per load and source: rows, load-order range, parsed date range, restated rows."""
    d = parse_date("record_date")
    return raw.groupBy("_ingested_at", "_source").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("_ingest_order").alias("min_order"),
        F.max("_ingest_order").alias("max_order"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.count_if(F.col("restmt_flag") == "Y").cast("bigint").alias("restated"),
    ).select(F.lit(feed).alias("feed"), "_ingested_at", "_source", "rows", "min_order", "max_order",
             "min_date", "max_date", "restated")


def line_item_account_conflicts(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Line items reported under two or more accounts, and the account parity keeps.

    The account list per line item is bounded by the (fixed) set of accounts.
    """
    rows = cleaning.complete_rows(raw, spec).where(F.col("line_item").isNotNull())
    g = rows.groupBy("line_item").agg(
        F.array_sort(F.collect_set("account")).alias("accounts"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min_by("account", "_ingest_order").alias("kept_account"),
    )
    return g.where(F.size("accounts") >= 2).select(
        F.lit(spec.name).alias("feed"), "line_item", "accounts", "rows", "kept_account"
    )
