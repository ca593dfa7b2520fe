"""Run-folder table store and the end-to-end refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerspark.plans import jobs, refresh
from ledgerspark.plans.specs import HISTORY, PARITY
from ledgerspark.sources.tables import TableStore, new_run_id


def test_half_written_run_is_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    first = new_run_id()
    store.write(spark.range(3), "nums", first)
    # a later run without a commit marker, as a failed write leaves it
    broken = tmp_path / "t" / "nums" / f"run={new_run_id()}"
    os.makedirs(broken)
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert store.latest_run("nums") == first
    assert store.read("nums").count() == 3


def test_failed_write_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    store.write(spark.range(5), "nums", new_run_id())
    bad = spark.range(10).withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="boom"):
        store.write(bad, "nums", new_run_id())
    assert store.read("nums").count() == 5


def test_schema_change_replaces_schema(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    store.write(spark.range(2), "nums", new_run_id())
    store.write(spark.range(2).withColumn("extra", F.lit("x")), "nums", new_run_id())
    assert store.read("nums").columns == ["id", "extra"]


def _refresh(spark, tiny_dir, root, profile=PARITY, rules=None):
    return refresh.full_refresh(
        spark, root, jobs.read_landed(spark, tiny_dir, "api_pages"), jobs.read_landed(spark, tiny_dir, "feed_config"),
        profile=profile, rules=rules,
    )


@pytest.mark.parametrize("profile", [PARITY, HISTORY])
def test_rerun_gives_same_gold(spark, tiny_dir, tmp_path, profile):
    root = str(tmp_path / "wh")
    first = {r["table_name"]: r["row_count"] for r in _refresh(spark, tiny_dir, root, profile).collect()}
    assert set(first) == {
        "bronze_revenues", "bronze_outlays", "bronze_cash_balance", "silver_revenues", "silver_outlays",
        "silver_cash_balance", "dim_fiscal_period", "fct_revenue", "fct_outlays",
    }
    store = TableStore(spark, root)
    runs = store.runs("fct_revenue")
    gold_first = sorted(map(tuple, store.read("fct_revenue", runs[-1]).collect()), key=repr)
    second = {r["table_name"]: r["row_count"] for r in _refresh(spark, tiny_dir, root, profile).collect()}
    assert first == second
    gold_second = sorted(map(tuple, store.read("fct_revenue").collect()), key=repr)
    assert gold_first == gold_second
    assert refresh.latest_gold_run(store) == store.latest_run("fct_revenue")
    assert spark.sql("select count(*) from fct_revenue").collect()[0][0] == first["fct_revenue"]
    assert spark.sql("select count(*) from stg_revenues").collect()[0][0] == first["silver_revenues"]


def test_bronze_ingest_job_columns(spark, tiny_dir):
    df = jobs.bronze_ingest(spark, tiny_dir)
    assert df.columns == [
        "feed", "fiscal_year_requested", "page_number", "record_pos", "record_date", "record_fiscal_year",
        "stmt_fiscal_year", "agency_nm", "account_desc", "line_item_desc", "amount", "src_line_nbr", "restmt_flag",
        "_ingested_at", "_source",
    ]
    rows = df.collect()
    assert len({(r["feed"], r["fiscal_year_requested"], r["page_number"], r["record_pos"]) for r in rows}) == len(rows)
    assert {r["_ingested_at"] for r in rows} == {max(r["fetched_at"] for r in jobs.read_landed(
        spark, tiny_dir, "api_pages").select("fetched_at").collect())}


def test_snapshot_scan_reads_latest_committed(spark, tiny_dir):
    df = jobs.snapshot_scan(spark, tiny_dir)
    assert df.count() == jobs.read_landed(spark, tiny_dir, "revenues").count()


def test_load_time_default_is_stable(spark, tiny_dir):
    pages = jobs.read_landed(spark, tiny_dir, "api_pages")
    t = pages.select(refresh.default_load_time(pages).alias("t")).limit(1).collect()[0]["t"]
    assert isinstance(t, dt.datetime)


def test_silver_job_writes_and_counts(spark, tiny_dir, tmp_path):
    from ledgerspark.operators import cleaning
    from ledgerspark.plans.specs import OUTLAYS

    store = TableStore(spark, str(tmp_path / "wh"))
    raw = jobs.read_landed(spark, tiny_dir, "outlays")
    counts = refresh.clean_and_store(store, raw, OUTLAYS, PARITY, new_run_id())
    audit = cleaning.row_audit(raw, OUTLAYS, PARITY).collect()[0]
    assert (counts.rows_in, counts.rows_incomplete, counts.rows_duplicate, counts.rows_out) == (
        audit["rows_in"], audit["rows_incomplete"], audit["rows_duplicate"], audit["rows_out"])
    assert store.read("silver_outlays").count() == counts.rows_out
    first = jobs.silver_outlays(spark, tiny_dir).count()
    assert first == counts.rows_out


def test_clean_feeds_have_no_rejected_rows(spark, tmp_path):
    # Made-up feeds in which every row is complete and has a name of its own.
    from ledgerspark.plans.specs import FEEDS

    for name, spec in FEEDS.items():
        columns = ["record_date", "stmt_fiscal_year", *(source for _, source in spec.names), spec.raw_amount]
        rows = [(i, "2023-01-31", "2023", *[f"name {i}"] * len(spec.names), "1.0") for i in range(3)]
        spark.createDataFrame(rows, ["_ingest_order", *columns]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.rejected_rows(spark, str(tmp_path)).collect() == []


def test_a_stream_without_good_pages_lands_nothing(spark, tmp_path):
    import datetime as dt

    schema = ("fetch_id bigint, endpoint string, fiscal_year string, page_number int, page_size int, fetched_at timestamp, "
              "http_status int, body string")
    # Made-up fetches: one failed, one cut off.
    rows = [(1, "e", "2023", 1, 50, dt.datetime(2024, 1, 1), 500, None), (2, "e", "2023", 1, 50, dt.datetime(2024, 1, 2), 200, '{"da')]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "api_pages.parquet"))
    spark.createDataFrame([("revenues", "e", "net_cost_bil_amt", ["2023"])],
                          "feed string, endpoint string, amount_field string, fiscal_years array<string>").write.parquet(
        str(tmp_path / "feed_config.parquet"))
    landed = jobs.streaming_page_landing(spark, str(tmp_path))
    assert landed.collect() == [] and landed.columns[0] == "feed"
