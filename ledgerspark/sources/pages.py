"""Saved API pages: decoding, fetch selection and flattening into raw records.

A saved page is one fetch attempt of ``(endpoint, fiscal_year, page_number)``
with its HTTP status and body.  Pages can be fetched several times (failed
attempts, truncated bodies, plain repeats), so every consumer first selects
one fetch per page.  Bodies are decoded with ``from_json`` against a declared
schema: records become ``map<string,string>`` so every key a record carries
survives, strings unchanged and numbers as JSON text.

All of this is columnar Spark work on the executors; the only thing that
reaches the driver is the (small) list of distinct record keys when a raw
table needs one column per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Declared page body schema: a data array of flat records and the page count.
PAGE_BODY_SCHEMA = "page struct<data:array<map<string,string>>, meta:struct<`total-pages`:string>>, complete boolean"

# What comes before the next bare number (strings are skipped whole), and that number.
_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Raw record columns every Bronze row carries, in output order.
RECORD_COLUMNS = (
    "record_date",
    "record_fiscal_year",
    "stmt_fiscal_year",
    "agency_nm",
    "account_desc",
    "line_item_desc",
)
TRAILING_COLUMNS = ("src_line_nbr", "restmt_flag")

def decode(pages: DataFrame) -> DataFrame:
    """Add ``page`` (the parsed body) and ``decodable`` (a JSON object with a data array, and nothing behind it).

    Bare numbers are quoted before parsing, so that they land digit by digit as
    sent.  The body is parsed inside an object with a last field of its own,
    which is reached only if the body ends where its object ends.
    """
    exact = F.regexp_replace("body", _NUMBER, r'$1"$2"')
    parsed = F.from_json(F.concat(F.lit('{"page":'), exact, F.lit(',"complete":true}')), PAGE_BODY_SCHEMA)
    decodable = F.col("_parsed.page.data").isNotNull() & F.coalesce("_parsed.complete", F.lit(False))
    return (
        pages.withColumn("_parsed", parsed).withColumn("page", F.col("_parsed.page"))
        .withColumn("decodable", decodable).drop("_parsed")
    )


def configured_pages(api_pages: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Saved pages of configured endpoints and fiscal years, tagged with their feed.

    ``feed_config`` has one row per feed and never grows, so it is broadcast.
    ``year_index`` is the fiscal year's position in the configured request
    order, used to rebuild the load order.
    """
    years = feed_config.select(
        "feed", "endpoint", "amount_field", F.posexplode("fiscal_years").alias("year_index", "fiscal_year")
    )
    return api_pages.join(F.broadcast(years), ["endpoint", "fiscal_year"], "inner")


def latest_fetch(pages: DataFrame, good_only: bool) -> DataFrame:
    """One fetch per page: the latest status-200 fetch, ties to the larger fetch_id.

    With ``good_only`` the body must also decode; otherwise the latest 200
    fetch is chosen whatever its body, and callers decide what an
    undecodable body means.
    """
    ok = F.col("http_status") == 200
    if good_only:
        ok = ok & F.col("decodable")
    w = Window.partitionBy("endpoint", "fiscal_year", "page_number").orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc()
    )
    return pages.where(ok).withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def fail_on_undecodable(pages: DataFrame) -> DataFrame:
    """Make an undecodable selected page fail the job when its records are read.

    The check is part of the record expression itself, so it costs no extra
    pass and cannot be pruned away.
    """
    msg = F.concat(
        F.lit("undecodable page body: endpoint="), F.col("endpoint"), F.lit(" fiscal_year="), F.col("fiscal_year"),
        F.lit(" page="), F.col("page_number").cast("string"), F.lit(" fetch_id="), F.col("fetch_id").cast("string"),
    )
    checked = F.when(F.col("decodable"), F.col("page.data")).otherwise(F.raise_error(msg))
    return pages.withColumn("records", checked)


def load_order(year_index: Column, page_number: Column, record_pos: Column) -> Column:
    """Load position from (year position, page, record position), each of which may be any int.

    A decimal holds all three side by side; a bigint would set limits to pages and records.
    """
    side = F.lit(1 << 31).cast("decimal(10,0)")
    page = year_index.cast("decimal(10,0)") * side + page_number.cast("decimal(10,0)")
    return (page.cast("decimal(21,0)") * side + record_pos.cast("decimal(10,0)")).cast("decimal(31,0)")


def records(selected: DataFrame, records_col: str = "records") -> DataFrame:
    """One row per element of each selected page's data array, with its position."""
    return selected.select(
        "feed", "endpoint", "fiscal_year", "year_index", "page_number", "fetch_id", "fetched_at", "amount_field",
        F.posexplode(records_col).alias("record_pos", "rec"),
    )


def bronze_rows(recs: DataFrame, ingested_at: Column, source: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project raw records to the Bronze layout: every value as text, nothing parsed."""
    return recs.select(
        "feed",
        F.col("fiscal_year").alias("fiscal_year_requested"),
        F.col("page_number").cast("int").alias("page_number"),
        F.col("record_pos").cast("int").alias("record_pos"),
        *[F.col("rec")[c].alias(c) for c in RECORD_COLUMNS],
        F.element_at(F.col("rec"), F.col("amount_field")).alias("amount"),
        *[F.col("rec")[c].alias(c) for c in TRAILING_COLUMNS],
        ingested_at.cast("timestamp").alias("_ingested_at"),
        source.cast("string").alias("_source"),
        *extra,
    )


def landed_records(api_pages: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Records of the selected fetch of every configured page; fails on an undecodable one."""
    selected = latest_fetch(decode(configured_pages(api_pages, feed_config)), good_only=False)
    return records(fail_on_undecodable(selected))


def record_keys(recs: DataFrame) -> dict[str, list[str]]:
    """Distinct record keys per feed (a handful of names, collected to the driver)."""
    keys = recs.select("feed", F.explode(F.map_keys("rec")).alias("key")).distinct().collect()
    out: dict[str, list[str]] = {}
    for r in keys:
        out.setdefault(r["feed"], []).append(r["key"])
    return {feed: sorted(v) for feed, v in out.items()}


def feed_table(recs: DataFrame, feed: str, keys: list[str], ingested_at: Column, source: Column) -> DataFrame:
    """One feed's raw table: load order, a text column per record key, lineage.

    Keys that differ only in case get columns of their own: the first in text
    order keeps its name, the next ones end in ``_2``, ``_3`` and so on.
    """
    taken = {"_ingest_order", "_ingested_at", "_source"}
    names = {}
    for k in sorted(keys):
        n = 1
        while (name := k if n == 1 else f"{k}_{n}").lower() in taken:
            n += 1
        taken.add(name.lower())
        names[k] = name
    return recs.where(F.col("feed") == feed).select(
        load_order(F.col("year_index"), F.col("page_number"), F.col("record_pos")).alias("_ingest_order"),
        *[F.col("rec")[k].alias(names[k]) for k in keys],
        ingested_at.cast("timestamp").alias("_ingested_at"),
        source.cast("string").alias("_source"),
    )


def page_audit(api_pages: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Completeness of the saved pages per configured feed and fiscal year.

    Everything is aggregated per (feed, fiscal year) in two grouped passes
    over the pages table (which has one row per fetch, not per record).  The
    missing-page count compares the page range with the distinct good pages;
    both are bounded by ``total-pages``, a per-slice number.
    """
    slices = feed_config.select("feed", "endpoint", F.explode("fiscal_years").alias("fiscal_year"))
    pages = decode(api_pages.join(F.broadcast(slices), ["endpoint", "fiscal_year"], "inner"))
    good = (F.col("http_status") == 200) & F.col("decodable")
    per_slice = pages.groupBy("feed", "fiscal_year").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("http_status") != 200).alias("failed_fetches"),
        F.count_if((F.col("http_status") == 200) & ~F.col("decodable")).alias("bad_bodies"),
        F.count_distinct(F.when(good, F.col("page_number"))).alias("pages_present"),
        F.max(F.when(good, F.col("page.meta.`total-pages`").try_cast("bigint"))).alias("total_pages"),
    )
    # Good pages inside 1..total_pages; the bound is only known per slice.
    good_pages = pages.where(good).select("feed", "fiscal_year", "page_number").distinct()
    tp = per_slice.select("feed", "fiscal_year", "total_pages")
    in_range = (
        good_pages.join(tp, ["feed", "fiscal_year"])
        .where((F.col("page_number") >= 1) & (F.col("page_number") <= F.col("total_pages")))
        .groupBy("feed", "fiscal_year").agg(F.count(F.lit(1)).alias("good_in_range"))
    )
    selected = latest_fetch(pages, good_only=True).groupBy("feed", "fiscal_year").agg(
        F.sum(F.size("page.data")).alias("records"),
        F.count_if(F.size("page.data") == 0).alias("empty_pages"),
    )
    out = (
        slices.select("feed", "fiscal_year")
        .join(per_slice, ["feed", "fiscal_year"], "left")
        .join(in_range, ["feed", "fiscal_year"], "left")
        .join(selected, ["feed", "fiscal_year"], "left")
    )
    return out.select(
        "feed",
        "fiscal_year",
        F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
        F.coalesce("failed_fetches", F.lit(0)).cast("bigint").alias("failed_fetches"),
        F.coalesce("bad_bodies", F.lit(0)).cast("bigint").alias("bad_bodies"),
        F.coalesce("pages_present", F.lit(0)).cast("bigint").alias("pages_present"),
        F.col("total_pages").cast("bigint").alias("total_pages"),
        F.when(F.col("total_pages").isNull(), F.lit(0))
        .otherwise(F.greatest(F.col("total_pages") - F.coalesce("good_in_range", F.lit(0)), F.lit(0)))
        .cast("bigint").alias("missing_pages"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("empty_pages", F.lit(0)).cast("bigint").alias("empty_pages"),
    )


def key_discovery(api_pages: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Which record keys each feed sends, how often, how filled, and from where.

    Uses the latest status-200 fetch of each configured page; an undecodable
    selected body is skipped here.  Values are classified on the raw JSON:
    each record is decoded a second time as ``map<string,variant>`` so JSON
    null, text and other value kinds can be told apart.
    """
    sel = latest_fetch(decode(configured_pages(api_pages, feed_config)), good_only=False).where("decodable")
    typed = F.from_json(F.col("body"), "data array<map<string,variant>>")
    recs = sel.select("feed", "fiscal_year", "page_number", F.explode(typed["data"]).alias("rec"))
    total = recs.groupBy("feed").agg(F.count(F.lit(1)).alias("total_records"))
    entries = recs.select("feed", "fiscal_year", "page_number", F.explode("rec").alias("key", "value"))
    kind = F.schema_of_variant(F.col("value"))
    per_key = entries.groupBy("feed", "key").agg(
        F.count(F.lit(1)).alias("records_with_key"),
        F.count_if(F.is_variant_null("value")).alias("null_values"),
        F.count_if(~F.is_variant_null("value") & (kind != F.lit("STRING"))).alias("non_text_values"),
        F.min(F.struct("fiscal_year", "page_number")).alias("_first"),
    )
    return per_key.join(total, "feed").select(
        "feed",
        F.col("key").alias("record_key"),
        F.col("records_with_key").cast("bigint"),
        F.col("null_values").cast("bigint"),
        F.col("non_text_values").cast("bigint"),
        F.col("_first.fiscal_year").alias("first_fiscal_year"),
        F.col("_first.page_number").cast("int").alias("first_page"),
        F.col("total_records").cast("bigint"),
    )
