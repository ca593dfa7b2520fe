"""Reports on loads, restatements and published models against their reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerspark.plans import jobs, load_sql
from ledgerspark.sources import remote
from tests.conftest import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

CASES = {
    "publish_models": load_sql.PUBLISH_MODELS,
    "monthly_load_publish": load_sql.MONTHLY_LOAD_PUBLISH,
    "withdraw_load": load_sql.WITHDRAW_LOAD,
    "totals_as_of_load": load_sql.TOTALS_AS_OF_LOAD,
    "restatement_impact": load_sql.RESTATEMENT_IMPACT,
    "upsert_touched_months": load_sql.UPSERT_TOUCHED_MONTHS,
    "streaming_backfill_facts": load_sql.STREAMING_BACKFILL_FACTS,
    "quarantine_summary": load_sql.QUARANTINE_SUMMARY,
    "cash_position_changes": load_sql.CASH_POSITION_CHANGES,
    "figure_lineage": load_sql.FIGURE_LINEAGE,
    "recover_undated_records": load_sql.RECOVER_UNDATED_RECORDS,
    "page_request_plan": load_sql.PAGE_REQUEST_PLAN,
    "resume_ingest": load_sql.RESUME_INGEST,
}


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb_over(data_dir, ["revenues", "outlays", "cash_balance", "api_pages", "feed_config"])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, con, name):
    expected = rows_of_duckdb(con, CASES[name])
    assert expected
    assert_same_rows(rows_of_spark(getattr(jobs, name)(spark, data_dir)), expected)


def test_refreshing_from_the_same_records_changes_nothing(spark, tmp_path):
    """Pages made up to hold a feed's own records, but for one amount, one new record and one that is missing."""
    rows = [{"record_date": "2023-10-31", "stmt_fiscal_year": "2024", "agency_nm": a, "account_desc": a, "line_item_desc": a,
             "net_cost_bil_amt": "1", "consolidated_bil_amt": "1", "position_bil_amt": "1"} for a in "ABC"]
    landed = [{**rows[0]}, {**rows[1], "net_cost_bil_amt": "5"}, {**rows[0], "agency_nm": "D"}]
    when = dt.datetime(2024, 1, 1)
    fields = list(rows[0])
    for name in ("revenues", "outlays", "cash_balance"):
        own = landed if name == "revenues" else rows
        spark.createDataFrame([(i, *r.values(), when, "x") for i, r in enumerate(own)],
                              ["_ingest_order", *fields, "_ingested_at", "_source"]).write.parquet(str(tmp_path / f"{name}.parquet"))
    body = json.dumps({"data": rows, "meta": {"total-pages": 1}})
    amounts = {"revenues": "net_cost_bil_amt", "outlays": "consolidated_bil_amt", "cash_balance": "position_bil_amt"}
    spark.createDataFrame([(i, f, "2024", 1, 50, when, 200, body) for i, f in enumerate(amounts)], remote.FETCH_SCHEMA).write.parquet(
        str(tmp_path / "api_pages.parquet"))
    spark.createDataFrame([(f, f, a, ["2024"]) for f, a in amounts.items()],
                          "feed string, endpoint string, amount_field string, fiscal_years array<string>").write.parquet(
        str(tmp_path / "feed_config.parquet"))
    assert {tuple(r) for r in jobs.refresh_impact(spark, str(tmp_path)).collect()} == {
        ("revenues", 2024, 1, 1, 1, 1, 7, 3), ("outlays", 2024, 0, 0, 0, 3, 3, 3), ("cash_balance", 2024, 0, 0, 0, 3, 3, 3)}
