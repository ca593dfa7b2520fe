"""Requests of the paged reader and what happens to pages that fail."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

import pyarrow.dataset
import pytest

from ledgerspark.sources import remote
from ledgerspark.sources.requests import ResumedIngest
from ledgerspark.sources.tables import TableStore


class _Answer:
    status = 200

    def __init__(self, body: str):
        self.body = body

    def __enter__(self):
        return self

    def __exit__(self, *args):
        return None

    def read(self) -> bytes:
        return self.body.encode()


def test_request_names_match_the_service_and_can_be_changed(monkeypatch):
    asked = []

    def answer(url, timeout):
        asked.append((url, timeout))
        return _Answer("{}")

    monkeypatch.setattr(remote.urllib.request, "urlopen", answer)
    options = {"base_url": "https://statements.example/api/"}
    assert remote._Client(options).get("costs", "2023", 4, 50) == (200, "{}")
    remote._Client({**options, "page_number_param": "page", "sort": "agency"}).get("costs", "2023", 4, 50)
    (first, timeout), (second, _) = asked
    assert first.startswith("https://statements.example/api/costs?") and timeout == 30
    assert urllib.parse.parse_qsl(first.split("?")[1]) == [
        ("filters", "record_fiscal_year:eq:2023"), ("page[size]", "50"), ("page_number", "4"), ("sort", "record_date")]
    assert urllib.parse.parse_qsl(second.split("?")[1])[2:] == [("page", "4"), ("sort", "agency")]


@pytest.fixture
def saved_pages(spark, tmp_path):
    """Made-up answers: the second of three pages was never saved."""
    when = dt.datetime(2024, 1, 1)
    body = json.dumps({"data": [], "meta": {"total-pages": 3}})
    rows = [(i, "costs", "2023", i, 50, when, 200, body) for i in (1, 3)]
    path = str(tmp_path / "pages")
    spark.createDataFrame(rows, remote.FETCH_SCHEMA).coalesce(1).write.parquet(path)
    config = spark.createDataFrame([("costs", ["2023"], 50)], "endpoint string, fiscal_years array<string>, page_size int")
    return config, {"transport": f"replay:{path}", "pause_seconds": "0"}


def test_saved_pages_are_read_once_for_all_requests(spark, tmp_path, monkeypatch):
    when = [dt.datetime(2024, 1, day) for day in (1, 2)]
    fetches = [(1, 1, when[0], 200, "old"), (2, 1, when[1], 200, "tie"), (3, 1, when[1], 200, "new"), (4, 1, when[1], 500, None),
               (5, 2, when[0], 200, "two"), (6, 3, when[0], 500, None)]  # made up: page 1 was fetched again, page 3 failed
    rows = [(i, "costs", "2023", page, 50, at, status, body) for i, page, at, status, body in fetches]
    spark.createDataFrame(rows, remote.FETCH_SCHEMA).repartition(3).write.parquet(str(tmp_path / "pages"))
    opened, dataset = [], pyarrow.dataset.dataset
    monkeypatch.setattr(pyarrow.dataset, "dataset", lambda path, **options: opened.append(path) or dataset(path, **options))
    requests = [(i, "costs", "2023", page, 50) for i, page in enumerate((3, 2, 1, 2))]
    answers = remote._Client({"transport": f"replay:{tmp_path / 'pages'}"}).answers(requests)
    assert sorted((request[0], status, body) for request, status, body in answers) == [
        (0, 404, None), (1, 200, "two"), (2, 200, "new"), (3, 200, "two")]
    assert len(opened) == 1


def test_a_failed_page_stops_the_read(spark, saved_pages):
    config, options = saved_pages
    with pytest.raises(Exception, match="page 2 of costs for 2023 failed with status 404"):
        remote.read_pages(spark, config, **options).count()
    kept = remote.read_pages(spark, config, failed_pages="keep", **options).orderBy("page_number").collect()
    assert [(r["page_number"], r["http_status"], r["body"] is None) for r in kept] == [(1, 200, False), (2, 404, True), (3, 200, False)]


def test_an_empty_partitioned_table_keeps_its_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([("2023-01", 1, 2.5)], "month string, n int, x double")
    store.write(df.limit(0), "t", "1", partition_by=["month"])
    assert store.read("t").collect() == [] and store.read("t").schema == df.schema
    store.write(df, "t", "2", partition_by=["month"])
    assert store.read("t").collect() == df.collect()


def test_an_interrupted_fetch_resumes_and_loses_no_page(spark, tmp_path):
    when = dt.datetime(2024, 1, 1)

    def page(i):  # made up: one record per page
        return json.dumps({"data": [{"record_date": f"2023-01-0{i}", "agency_nm": "A"}], "meta": {"total-pages": 4}})

    def service(name, pages):
        rows = [(i, "costs", "2023", i, 50, when, 200, page(i)) for i in pages]
        spark.createDataFrame(rows, remote.FETCH_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name))
        return {"transport": f"replay:{tmp_path / name}", "pause_seconds": "0", "max_partitions": 2}

    config = spark.createDataFrame([("revenues", "costs", "net_cost_bil_amt", ["2023"], 50)],
                                   "feed string, endpoint string, amount_field string, fiscal_years array<string>, page_size int")
    ingest = ResumedIngest(TableStore(spark, str(tmp_path / "store")), config)
    failed = ingest.fetch(**service("first", [1, 3]))
    assert sorted(r["page_number"] for r in failed.collect()) == [2, 4]
    assert not ingest.land(failed) and not ingest.store.exists("bronze_revenues")
    again = ResumedIngest(ingest.store, config)
    failed = again.fetch(**service("second", [2, 4]))  # would not answer pages 1 and 3, so they are not asked for
    assert failed.isEmpty() and again.land(failed)
    assert sorted(r["record_date"] for r in again.store.read("bronze_revenues").collect()) == [f"2023-01-0{i}" for i in (1, 2, 3, 4)]
