"""Which page requests a full ingest needs, which are answered, and finishing an ingest that was cut off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.plans import refresh
from ledgerspark.sources import pages as pg
from ledgerspark.sources.remote import FETCH_SCHEMA, REQUEST_PARAMETERS, fetch_pages
from ledgerspark.sources.tables import TableStore, new_run_id

SAVED, ANSWERS = "saved_pages", "answers"
PAGE = ["endpoint", "fiscal_year", "page_number"]


def _slices(feed_config: DataFrame) -> DataFrame:
    return feed_config.select("feed", "endpoint", "page_size", F.explode(F.array_distinct("fiscal_years")).alias("fiscal_year"))


def _good(pages: DataFrame) -> DataFrame:
    """Decoded fetches with ``good``: answered with status 200 and a readable page."""
    return pg.decode(pages).withColumn("good", (F.col("http_status") == 200) & F.coalesce("decodable", F.lit(False)))


def _needed(api_pages: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Every page of every configured feed and year, with the saved attempts at it and its status."""
    total = F.col("page.meta.`total-pages`")
    fetched = _good(api_pages).groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or("good").alias("saved"),
        F.max(F.when(F.col("good") & total.rlike("^[0-9]+$"), total.try_cast("bigint"))).alias("pages"))
    last = fetched.groupBy("endpoint", "fiscal_year").agg(F.max("pages").alias("pages"))
    pages = F.sequence(F.lit(1), F.greatest(F.coalesce("pages", F.lit(1)), F.lit(1)).cast("int"))
    needed = _slices(feed_config).join(last, ["endpoint", "fiscal_year"], "left").withColumn("page_number", F.explode(pages))
    status = F.when(F.col("saved"), "saved").when(F.col("attempts") > 0, "failed").otherwise("missing")
    return needed.join(fetched.drop("pages"), PAGE, "left").withColumns(
        {"status": status, "attempts": F.coalesce("attempts", F.lit(0))})


def page_requests(api_pages: DataFrame, feed_config: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Every request of a full ingest, with its parameters and whether a saved page answers it.

    How many pages there are is what the good fetches of a year say; the first
    page is always needed.  ``names`` replaces parameter names of the service.
    """
    name = {**REQUEST_PARAMETERS, **(names or {})}
    values = {"filter": F.concat(F.lit("record_fiscal_year:eq:"), "fiscal_year"), "page_size": F.col("page_size").cast("string"),
              "page_number": F.col("page_number").cast("string"), "sort": F.lit("record_date")}
    parameters = F.array(*[F.concat(F.lit(f"{name[k]}="), v) for k, v in values.items()]).alias("parameters")
    return _needed(api_pages, feed_config).select(
        "feed", "fiscal_year", "page_number", "endpoint", parameters, "attempts", "status")


class ResumedIngest:
    """An ingest that keeps every good page it has and asks only for the others.

    Good pages are saved as they arrive, one fetch per page.  The raw tables are
    replaced from the saved pages, and only once no asked page has failed.
    """

    def __init__(self, store: TableStore, feed_config: DataFrame):
        self.store, self.feed_config = store, feed_config

    def saved(self) -> DataFrame | None:
        """All saved pages, or None before the first."""
        parts = [self.store.read(SAVED, run) for run in self.store.runs(SAVED)]
        out = parts[0] if parts else None
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def save(self, fetches: DataFrame) -> None:
        """Save the first good fetch of every page that has none yet."""
        order = F.struct("fetched_at", "fetch_id")
        good = _good(fetches).where("good").join(_slices(self.feed_config), ["endpoint", "fiscal_year"], "left_semi")
        first = good.groupBy(*PAGE).agg(F.min(order)["fetch_id"].alias("fetch_id"))
        new = fetches.join(first.select("fetch_id"), "fetch_id", "left_semi").select(*fetches.columns)
        known = self.saved()
        self.store.write(new if known is None else new.join(known.select(*PAGE), PAGE, "left_anti").select(*fetches.columns),
                         SAVED, new_run_id())

    def open_requests(self) -> DataFrame:
        """Requests that no saved page answers."""
        saved = self.saved()
        if saved is None:
            saved = self.store.spark.createDataFrame([], FETCH_SCHEMA)
        return _needed(saved, self.feed_config).where("status <> 'saved'").select(*PAGE, "page_size").distinct()

    def fetch(self, **options: str) -> DataFrame:
        """Ask the service for all open pages; returns those that it still does not answer.

        A year's first page tells how many there are, so asking goes on until a round brings nothing new.
        """
        before = None
        while True:
            left = self.open_requests()
            still = {tuple(r) for r in left.groupBy("endpoint", "fiscal_year").count().collect()}
            if not still or still == before:
                return left
            run = new_run_id()
            self.store.write(fetch_pages(left, **options), ANSWERS, run)
            self.save(self.store.read(ANSWERS, run))
            before = still

    def land(self, failed: DataFrame) -> bool:
        """Replace the raw tables by the records of all saved pages, unless there are ``failed`` ones."""
        if not failed.isEmpty():
            return False
        refresh.ingest(self.store, self.saved(), self.feed_config, new_run_id())
        return True


def middle_of(fetches: DataFrame) -> Column:
    """The moment halfway between the first and the last fetch."""
    first, last = F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))
    return fetches.agg(F.timestamp_micros(first + F.floor((last - first) / 2))).scalar()


def resume_outcomes(api_pages: DataFrame, feed_config: DataFrame, stop: Column | None = None) -> DataFrame:
    """What became of each page whose ingest was cut off at ``stop``, by default halfway.

    Fetches until then are the first run's; the later ones answer what the resumed
    run still had to ask.  A page's fetches are taken in order of time until one is good.
    """
    fetches = _good(api_pages.join(_slices(feed_config).select("feed", "endpoint", "fiscal_year"), ["endpoint", "fiscal_year"]))
    early = F.col("fetched_at") <= (stop if stop is not None else middle_of(fetches))
    order = F.struct("fetched_at", "fetch_id", F.size("page.data").cast("bigint").alias("records"))
    timed = fetches.select("feed", "fiscal_year", "page_number", "good", early.alias("early"), order.alias("o"))
    page = ["feed", "fiscal_year", "page_number"]
    first = timed.groupBy(*page).agg(F.min(F.when(F.col("good"), F.col("o"))).alias("first"),
                                     F.bool_or(F.col("good") & F.col("early")).alias("kept"))
    asked = (~F.col("early") & ~F.col("kept") & (F.col("first").isNull() | (F.col("o") <= F.col("first"))))
    return timed.join(first, page).groupBy(*page, "first", "kept").agg(F.count_if(asked).alias("requests")).select(
        *page, F.when(F.col("kept"), "kept").when(F.col("first").isNotNull(), "fetched").otherwise("failed").alias("outcome"),
        "requests", F.col("first.fetch_id").alias("fetch_id"), F.col("first.records").alias("records"))
