"""A parallel, throttled reader for the paged statements API.

``PagedStatementsSource`` is a PySpark Python data source (format name
``statements_api``).  It fetches every page of every configured (endpoint,
fiscal year) slice:

1. On the driver, page 1 of each slice is requested once to read
   ``meta.total-pages`` (one small request per slice; no records are kept).
2. The (slice, page) requests are spread round-robin over at most
   ``max_partitions`` input partitions, so the fetch runs on the executors
   in parallel while each task throttles itself (``pause_seconds`` between
   its requests).  ``max_partitions`` therefore caps the request rate.
3. Each request becomes one row shaped like the saved-pages table
   (``fetch_id, endpoint, fiscal_year, page_number, page_size, fetched_at,
   http_status, body``), so the landing code treats live and saved pages
   the same way.  A page that still fails after ``retries`` further attempts
   (none unless asked) fails the read, so that no page is lost unseen.  With
   ``failed_pages=keep`` it becomes a row with its status and a NULL body.

``transport`` selects how requests are answered: ``http`` (the default,
``base_url`` + endpoint with query parameters) or ``replay:<parquet path>``,
which answers from a saved-pages table; replay makes the source usable
offline and in tests.  Task retries re-request pages, so land the result in
a table before using it more than once.
"""

from __future__ import annotations

import datetime as _dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = (
    "fetch_id bigint, endpoint string, fiscal_year string, page_number int, page_size int, "
    "fetched_at timestamp, http_status int, body string"
)


# What the service calls the parts of a request, in the order in which they are sent.
REQUEST_PARAMETERS = {"filter": "filters", "page_size": "page[size]", "page_number": "page_number", "sort": "sort"}


class PageRequests(InputPartition):
    """The (slice, page) requests one task makes, in order."""

    def __init__(self, requests: list[tuple[int, str, str, int, int]]):
        self.requests = requests


def _saved_answers(path: str, requests: list[tuple]) -> Iterator[tuple[tuple, int, str | None]]:
    """Answer all ``requests`` from a table of saved pages, in the table's order; those it has no page for come last.

    The table is read once for the latest good fetch of each page and once for
    the bodies, a few at a time, whatever the number of requests.
    """
    import pyarrow.compute as pc
    import pyarrow.dataset as ds

    saved, good = ds.dataset(path, format="parquet", partitioning="hive"), pc.field("http_status") == 200
    page = ["endpoint", "fiscal_year", "page_number"]
    fetches = saved.to_table(columns=[*page, "fetched_at", "fetch_id"], filter=good)
    latest_first = pc.sort_indices(fetches, sort_keys=[("fetched_at", "descending"), ("fetch_id", "descending")])
    pages = list(zip(*(fetches.column(c).to_pylist() for c in page)))
    asked: dict[tuple, list[tuple]] = {}
    for request in requests:
        asked.setdefault(request[1:4], []).append(request)
    answered = {row: asked.pop(pages[row]) for row in latest_first.to_pylist() if pages[row] in asked}
    row = 0
    for batch in saved.to_batches(columns=["body"], filter=good, batch_size=64, batch_readahead=1, fragment_readahead=1):
        for body in batch.column("body"):
            for request in answered.get(row, ()):
                yield request, 200, body.as_py()
            row += 1
    for missing in asked.values():
        for request in missing:
            yield request, 404, None


def _paced(items: Iterable, pause: float) -> Iterator:
    for i, item in enumerate(items):
        if i and pause > 0:
            time.sleep(pause)
        yield item


class _Client:
    def __init__(self, options: dict):
        self.base_url = options.get("base_url", "").rstrip("/")
        self.transport = options.get("transport", "http")
        self.timeout = float(options.get("timeout_seconds", "30"))
        self.retries = int(options.get("retries", "0"))
        self.keep_failed = options.get("failed_pages", "stop") == "keep"
        self.year_filter = options.get("year_filter", "record_fiscal_year:eq:{year}")
        self.sort = options.get("sort", "record_date")
        self.names = {k: options.get(f"{k}_param", name) for k, name in REQUEST_PARAMETERS.items()}

    def answers(self, requests: list[tuple], pause: float = 0) -> Iterator[tuple[tuple, int, str | None]]:
        """Each request (``fetch_id, endpoint, fiscal_year, page_number, page_size``) with its status and body."""
        if self.transport.startswith("replay:"):
            yield from _paced(_saved_answers(self.transport[len("replay:"):], requests), pause)
        else:
            for request in _paced(requests, pause):
                yield request, *self.get(*request[1:])

    def get(self, endpoint: str, fiscal_year: str, page: int, page_size: int) -> tuple[int, str | None]:
        params = {self.names["filter"]: self.year_filter.format(year=fiscal_year), self.names["page_size"]: str(page_size),
                  self.names["page_number"]: str(page), self.names["sort"]: self.sort}
        url = f"{self.base_url}/{endpoint}?{urllib.parse.urlencode(params)}"
        attempt = 0
        while True:
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                status = err.code
            except (urllib.error.URLError, TimeoutError):
                status = 599
            attempt += 1
            if attempt > self.retries:
                return status, None


class PagedStatementsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.slices = json.loads(self.options["slices"])
        self.max_partitions = int(self.options.get("max_partitions", "16"))
        self.pause = float(self.options.get("pause_seconds", "0.5"))
        self.run_base = int(self.options.get("run_base", str(int(time.time() * 1000)))) * 1_000_000

    def partitions(self) -> list[InputPartition]:
        first_pages = [(i, s["endpoint"], s["fiscal_year"], 1, int(s["page_size"])) for i, s in enumerate(self.slices)]
        totals = {}
        for (i, endpoint, year, *_), status, body in _Client(self.options).answers(first_pages):
            try:
                if status != 200:
                    raise ValueError(f"status {status}")
                totals[i] = max(1, int(json.loads(body)["meta"]["total-pages"]))
            except (ValueError, KeyError, TypeError) as err:
                # Without it the number of pages is unknown, and guessing would lose pages silently.
                raise RuntimeError(f"no page count from page 1 of {endpoint} for {year}: {err}") from err
        requests = [(endpoint, year, page, size) for i, endpoint, year, _, size in first_pages for page in range(1, totals[i] + 1)]
        n = max(1, min(self.max_partitions, len(requests)))
        buckets: list[list] = [[] for _ in range(n)]
        for i, (endpoint, year, page, size) in enumerate(requests):
            buckets[i % n].append((self.run_base + i, endpoint, year, page, size))
        return [PageRequests(b) for b in buckets if b]

    def read(self, partition: PageRequests):
        client = _Client(self.options)
        for (fetch_id, endpoint, year, page, size), status, body in client.answers(partition.requests, self.pause):
            if status != 200 and not client.keep_failed:
                raise RuntimeError(f"page {page} of {endpoint} for {year} failed with status {status}")
            yield (fetch_id, endpoint, year, page, size, _dt.datetime.now(_dt.timezone.utc), status, body)


class PagedStatementsSource(DataSource):
    """Spark data source ``statements_api``: every page of every configured slice."""

    @classmethod
    def name(cls) -> str:
        return "statements_api"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedStatementsReader(self.options)


def slices_option(feed_config: DataFrame) -> str:
    """The ``slices`` option from a feed configuration table (a handful of rows)."""
    rows = feed_config.select("endpoint", "fiscal_years", "page_size").collect()
    return json.dumps([
        {"endpoint": r["endpoint"], "fiscal_year": y, "page_size": int(r["page_size"])}
        for r in rows for y in r["fiscal_years"]
    ])


def read_pages(spark: SparkSession, feed_config: DataFrame, **options: str) -> DataFrame:
    """Fetch all configured pages through the ``statements_api`` source.

    The source's classes are shipped to the executors by value, so workers
    need no installed copy of this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedStatementsSource)
    reader = spark.read.format("statements_api").option("slices", slices_option(feed_config))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def fetch_pages(requests: DataFrame, max_partitions: int = 16, **options: str) -> DataFrame:
    """Fetch given pages (``endpoint, fiscal_year, page_number, page_size``), a failed one with a NULL body.

    Takes the options of the ``statements_api`` source.  The requests stay
    distributed: each of at most ``max_partitions`` tasks asks for its own, in turn.
    """
    import pandas as pd
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pause, base = float(options.get("pause_seconds", "0.5")), int(time.time() * 1000) * 1_000_000

    def run(frames):
        client, begun = _Client(options), False
        for frame in frames:
            if begun and pause > 0:
                time.sleep(pause)
            begun = True
            asked = [(i, endpoint, year, int(page), int(size)) for i, endpoint, year, page, size in frame.itertuples(index=False)]
            rows = [(*request, pd.Timestamp.now("UTC"), status, body) for request, status, body in client.answers(asked, pause)]
            yield pd.DataFrame(rows, columns=["fetch_id", "endpoint", "fiscal_year", "page_number", "page_size", "fetched_at",
                                              "http_status", "body"])

    numbered = requests.select("endpoint", "fiscal_year", "page_number", "page_size").repartition(max_partitions).select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("fetch_id"), "*")
    return numbered.mapInPandas(run, FETCH_SCHEMA)
