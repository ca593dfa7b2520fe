"""Values and fetches that must survive landing exactly as sent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import parsing
from ledgerspark.sources import pages, remote


def test_numbers_keep_their_text_and_bodies_must_end(spark):
    # Made-up bodies: unusual numbers, digits inside strings, text behind the object.
    good = r'{"data":[{"a":1.50,"b":1E5,"c":12345678901234.1234,"d":"x: 5, \" 6","e":null}],"meta":{"total-pages":3}}'
    bodies = spark.createDataFrame([(1, good), (2, good + " trailing"), (3, '{"data":[]}'), (4, '{"data":5}'), (5, None)], "i int, body string")
    got = {r.i: r for r in pages.decode(bodies).collect()}
    assert [got[i].decodable for i in range(1, 6)] == [True, False, True, False, False]
    assert got[1].page.data[0] == {"a": "1.50", "b": "1E5", "c": "12345678901234.1234", "d": 'x: 5, " 6', "e": None}


def test_keys_that_differ_in_case_land_side_by_side(spark):
    recs = spark.sql("select 'f' feed, 0 year_index, 1 page_number, 0 record_pos, map('agency_nm', 'x', 'AGENCY_NM', 'y') rec")
    stamp = spark.sql("select timestamp'2024-01-01' t, 's' s").first()
    table = pages.feed_table(recs, "f", ["agency_nm", "AGENCY_NM"], F.lit(stamp.t), F.lit("s"))
    row = table.first()
    assert (row["AGENCY_NM"], row["agency_nm_2"]) == ("y", "x")


def test_years_have_no_cap_and_amounts_round_once(spark):
    rows = [("1000000000000000",), ("2023.00000000001",), ("0.0000499999999999999999",), ("0e100",)]
    got = spark.createDataFrame(rows, "v string").select(parsing.parse_year("v"), parsing.parse_amount("v")).collect()
    assert [r[0] for r in got] == [10**15, None, None, 0]
    assert [r[1] for r in got][2:] == [Decimal("0.0000"), Decimal("0.0000")]


def test_a_failed_first_page_fails_the_read(monkeypatch):
    options = {"slices": '[{"endpoint": "e", "fiscal_year": "2024", "page_size": 5}]'}
    for answer in ((503, None), (200, "{"), (200, '{"data": []}')):
        monkeypatch.setattr(remote._Client, "get", lambda *_, answer=answer: answer)
        with pytest.raises(RuntimeError, match="page 1"):
            remote.PagedStatementsReader(options).partitions()


def test_an_empty_fetch_clears_its_page(spark, tmp_path):
    from ledgerspark.sources.tables import TableStore
    from ledgerspark.streaming import landing, rollups

    config = spark.createDataFrame([("f", "e", "amt", ["2024"])], "feed string, endpoint string, amount_field string, fiscal_years array<string>")
    schema = "fetch_id bigint, endpoint string, fiscal_year string, page_number int, fetched_at timestamp, http_status int, body string"
    fetches = [(1, "e", "2024", 1, dt.datetime(2024, 1, 1), 200, '{"data":[{"amt":1}]}'), (2, "e", "2024", 1, dt.datetime(2024, 1, 2), 200, '{"data":[]}')]
    store = TableStore(spark, f"{tmp_path}/tables")
    for n, left in ((1, 1), (2, 0)):
        spark.createDataFrame(fetches[n - 1:n], schema).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        rollups.run_to_end(landing.page_landing_stream(stream, config, store, "s"), f"{tmp_path}/checkpoint")
        assert landing.current_records(store).count() == left
