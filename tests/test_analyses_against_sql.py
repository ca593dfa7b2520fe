"""Analyses, cash positions and raw-feed profiles against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from ledgerspark.plans import jobs, sql
from tests.conftest import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

CASES = {
    "rejected_rows": sql.REJECTED_ROWS,
    "history_reconciliation": sql.HISTORY_RECONCILIATION,
    "category_trend": sql.CATEGORY_TREND,
    "top_yoy_variance": sql.TOP_YOY_VARIANCE,
    "share_of_total": sql.SHARE_OF_TOTAL,
    "quarterly_department_summary": sql.QUARTERLY_DEPARTMENT_SUMMARY,
    "department_fiscal_ytd": sql.DEPARTMENT_FISCAL_YTD,
    "department_rank_by_year": sql.DEPARTMENT_RANK_BY_YEAR,
    "net_cost_moving_average": sql.NET_COST_MOVING_AVERAGE,
    "department_yoy_monthly": sql.DEPARTMENT_YOY_MONTHLY,
    "monthly_net_position": sql.MONTHLY_NET_POSITION,
    "department_month_pivot": sql.DEPARTMENT_MONTH_PIVOT,
    "account_line_item_rollup": sql.ACCOUNT_LINE_ITEM_ROLLUP,
    "period_coverage_gaps": sql.PERIOD_COVERAGE_GAPS,
    "net_cost_trend_forecast": sql.NET_COST_TREND_FORECAST,
    "cash_position_latest": sql.CASH_POSITION_LATEST,
    "cash_month_end_asof": sql.CASH_MONTH_END_ASOF,
    "cash_balance_monthly": sql.CASH_BALANCE_MONTHLY,
    "repeated_records": sql.REPEATED_RECORDS,
    "restated_amounts": sql.RESTATED_AMOUNTS,
    "late_arrivals": sql.LATE_ARRIVALS,
    "fiscal_year_mismatch": sql.FISCAL_YEAR_MISMATCH,
    "amount_parse_failures": sql.AMOUNT_PARSE_FAILURES,
    "load_lineage_summary": sql.LOAD_LINEAGE_SUMMARY,
    "line_item_account_conflicts": sql.LINE_ITEM_ACCOUNT_CONFLICTS,
    "amount_outliers": sql.AMOUNT_OUTLIERS,
}


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb_over(data_dir, ["revenues", "outlays", "cash_balance"])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, con, name):
    job = getattr(jobs, name)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duckdb(con, CASES[name]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_page_audit_matches_sql(spark, scale):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), scale)
    con = duckdb_over(folder, ["api_pages", "feed_config"])
    got = rows_of_spark(jobs.landed_page_audit(spark, folder))
    assert_same_rows(got, rows_of_duckdb(con, sql.LANDED_PAGE_AUDIT))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_bronze_ingest_matches_sql(spark, scale):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), scale)
    con = duckdb_over(folder, ["api_pages", "feed_config"])
    assert_same_rows(rows_of_spark(jobs.bronze_ingest(spark, folder)), rows_of_duckdb(con, sql.BRONZE_INGEST))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_key_discovery_matches_sql(spark, scale):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), scale)
    con = duckdb_over(folder, ["api_pages", "feed_config"])
    assert_same_rows(rows_of_spark(jobs.record_key_discovery(spark, folder)), rows_of_duckdb(con, sql.RECORD_KEY_DISCOVERY))


MORE = {
    "incremental_silver_merge": sql.INCREMENTAL_SILVER_MERGE,
    "latest_restated_revenues": sql.LATEST_RESTATED_REVENUES,
    "restatement_versions": sql.RESTATEMENT_VERSIONS,
    "streaming_outlays_rollup": sql.STREAMING_OUTLAYS_ROLLUP,
    "streaming_monthly_net_cost": sql.STREAMING_MONTHLY_NET_COST,
    "approx_top_line_items": sql.APPROX_TOP_LINE_ITEMS,
    "model_checks": sql.MODEL_CHECKS,
}


@pytest.mark.parametrize("name", sorted(MORE))
def test_final_state_matches_sql(spark, data_dir, con, name):
    assert_same_rows(rows_of_spark(getattr(jobs, name)(spark, data_dir)), rows_of_duckdb(con, MORE[name]))


def test_page_landing_stream_matches_sql(spark, data_dir):
    con = duckdb_over(data_dir, ["api_pages", "feed_config"])
    got = rows_of_spark(jobs.streaming_page_landing(spark, data_dir))
    assert_same_rows(got, rows_of_duckdb(con, sql.STREAMING_PAGE_LANDING))


@pytest.mark.parametrize("name", ["full_refresh", "full_refresh_history"])
def test_refresh_counts_match_sql(spark, data_dir, name):
    con = duckdb_over(data_dir, ["api_pages", "feed_config"])
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    assert_same_rows(got, rows_of_duckdb(con, getattr(sql, name.upper())))
