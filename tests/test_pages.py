"""Saved-page decoding, fetch selection, landing, page audit and key discovery.

Every page body here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerspark.sources import pages as pg
from ledgerspark.sources.tables import TableStore, new_run_id
from ledgerspark.plans import refresh

PAGES_SCHEMA = (
    "fetch_id bigint, endpoint string, fiscal_year string, page_number int, page_size int, "
    "fetched_at timestamp, http_status int, body string"
)
CONFIG_SCHEMA = "feed string, endpoint string, target_table string, amount_field string, fiscal_years array<string>, page_size int"


def _body(records, total_pages):
    return json.dumps({"data": records, "meta": {"count": len(records), "total-pages": total_pages}, "links": {}})


def _t(minute):
    return dt.datetime(2024, 1, 1, 0, minute)


REC_A = {"record_date": "2023-01-31", "record_fiscal_year": "2023", "stmt_fiscal_year": 2023,
         "agency_nm": "Agency A", "net_cost_bil_amt": "1,5", "src_line_nbr": "1"}
REC_B = {"record_date": "2023-02-28", "record_fiscal_year": "2023", "stmt_fiscal_year": "2023",
         "agency_nm": None, "net_cost_bil_amt": 2.25, "src_line_nbr": "2"}
REC_C = {"record_date": "2023-03-31", "record_fiscal_year": "2023", "stmt_fiscal_year": "2023",
         "agency_nm": "Agency C", "net_cost_bil_amt": "3", "src_line_nbr": "3", "restmt_flag": "Y"}


def _pages(spark, last_page1_body=None):
    good1 = _body([REC_A, REC_B], 3)
    rows = [
        (1, "e/rev", "2023", 1, 50, _t(1), 200, '{"data":[{"record_date":'),  # truncated, later refetched
        (2, "e/rev", "2023", 1, 50, _t(2), 429, None),
        (3, "e/rev", "2023", 1, 50, _t(3), 200, last_page1_body or good1),
        (4, "e/rev", "2023", 2, 50, _t(4), 200, _body([REC_C], 3)),
        (5, "e/rev", "2023", 2, 50, _t(4), 200, _body([REC_C], 3)),  # same time: larger fetch_id wins
        (6, "e/rev", "2024", 1, 50, _t(5), 200, _body([], 1)),
        (7, "e/other", "2023", 1, 50, _t(6), 200, _body([REC_A], 1)),  # endpoint not configured
        (8, "e/rev", "2019", 1, 50, _t(7), 200, _body([REC_A], 1)),  # fiscal year not configured
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def _config(spark):
    return spark.createDataFrame([("revenues", "e/rev", "revenues", "net_cost_bil_amt", ["2023", "2024", "2025"], 50)],
                                 CONFIG_SCHEMA)


def test_landed_records_select_latest_good_fetch(spark):
    recs = pg.landed_records(_pages(spark), _config(spark))
    rows = pg.bronze_rows(recs, F.lit(dt.datetime(2024, 2, 1)), F.lit("api")).orderBy("page_number", "record_pos").collect()
    got = [(r["page_number"], r["record_pos"], r["agency_nm"], r["amount"], r["stmt_fiscal_year"], r["restmt_flag"])
           for r in rows]
    assert got == [
        (1, 0, "Agency A", "1,5", "2023", None),
        (1, 1, None, "2.25", "2023", None),
        (2, 0, "Agency C", "3", "2023", "Y"),
    ]
    assert {r["_source"] for r in rows} == {"api"}


def test_undecodable_selected_page_fails(spark):
    recs = pg.landed_records(_pages(spark, last_page1_body="not json"), _config(spark))
    with pytest.raises(Exception, match="undecodable page body"):
        recs.count()


def test_load_order_follows_year_page_position(spark):
    recs = pg.landed_records(_pages(spark), _config(spark))
    keys = pg.record_keys(recs)
    table = pg.feed_table(recs, "revenues", keys["revenues"], F.lit(dt.datetime(2024, 2, 1)), F.lit("api"))
    orders = [r["_ingest_order"] for r in table.orderBy("_ingest_order").collect()]
    assert len(orders) == 3 and len(set(orders)) == 3
    assert "restmt_flag" in table.columns and "net_cost_bil_amt" in table.columns


def test_load_order_has_no_limits(spark):
    largest = 2**31 - 1
    rows = [(0, 1, 0), (0, 1, largest), (0, 2, 0), (0, largest, largest), (1, 1, 0), (largest, largest, largest)]
    df = spark.createDataFrame(rows, "y int, p int, r int").orderBy(F.rand(3))
    ordered = df.withColumn("o", pg.load_order(F.col("y"), F.col("p"), F.col("r"))).orderBy("o").collect()
    assert [tuple(r)[:3] for r in ordered] == rows and len({r["o"] for r in ordered}) == len(rows)


def test_page_audit(spark):
    rows = {r["fiscal_year"]: r.asDict() for r in pg.page_audit(_pages(spark), _config(spark)).collect()}
    assert set(rows) == {"2023", "2024", "2025"}
    y23 = rows["2023"]
    assert (y23["fetches"], y23["failed_fetches"], y23["bad_bodies"], y23["pages_present"]) == (5, 1, 1, 2)
    assert (y23["total_pages"], y23["missing_pages"], y23["records"], y23["empty_pages"]) == (3, 1, 3, 0)
    y24 = rows["2024"]
    assert (y24["pages_present"], y24["total_pages"], y24["missing_pages"], y24["records"], y24["empty_pages"]) == (1, 1, 0, 0, 1)
    y25 = rows["2025"]
    assert (y25["fetches"], y25["total_pages"], y25["missing_pages"], y25["records"]) == (0, None, 0, 0)


def test_key_discovery(spark):
    rows = {r["record_key"]: r.asDict() for r in pg.key_discovery(_pages(spark), _config(spark)).collect()}
    assert rows["restmt_flag"]["records_with_key"] == 1
    assert (rows["restmt_flag"]["first_fiscal_year"], rows["restmt_flag"]["first_page"]) == ("2023", 2)
    assert rows["agency_nm"]["null_values"] == 1
    assert rows["stmt_fiscal_year"]["non_text_values"] == 1
    assert rows["net_cost_bil_amt"]["non_text_values"] == 1
    assert {r["total_records"] for r in rows.values()} == {3}


def test_ingest_writes_one_table_per_feed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    run = new_run_id()
    res = refresh.ingest(store, _pages(spark), _config(spark), run, F.lit(dt.datetime(2024, 2, 1)), "api")
    assert res.counts == {"bronze_revenues": 3}
    assert store.read("bronze_revenues").count() == 3
    assert refresh.landed_bronze_rows(store, run).count() == 3
