"""Each cleaning and Gold job against its reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ledgerspark.plans import jobs, sql
from tests.conftest import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

CASES = {
    "silver_revenues": sql.SILVER_REVENUES,
    "silver_outlays": sql.SILVER_OUTLAYS,
    "silver_cash_balance": sql.SILVER_CASH_BALANCE,
    "silver_revenues_history": sql.SILVER_REVENUES_HISTORY,
    "silver_outlays_history": sql.SILVER_OUTLAYS_HISTORY,
    "silver_cash_balance_history": sql.SILVER_CASH_BALANCE_HISTORY,
    "stg_revenues": sql.STG_REVENUES,
    "stg_outlays": sql.STG_OUTLAYS,
    "stg_cash_balance": sql.STG_CASH_BALANCE,
    "int_revenues_monthly": sql.INT_REVENUES_MONTHLY,
    "int_outlays_by_category": sql.INT_OUTLAYS_BY_CATEGORY,
    "dim_fiscal_period": sql.DIM_FISCAL_PERIOD,
    "fct_revenue": sql.FCT_REVENUE,
    "fct_outlays": sql.FCT_OUTLAYS,
    "int_revenues_monthly_history": sql.INT_REVENUES_MONTHLY_HISTORY,
    "int_outlays_by_category_history": sql.INT_OUTLAYS_BY_CATEGORY_HISTORY,
    "dim_fiscal_period_history": sql.DIM_FISCAL_PERIOD_HISTORY,
    "fct_revenue_history": sql.FCT_REVENUE_HISTORY,
    "fct_outlays_history": sql.FCT_OUTLAYS_HISTORY,
    "row_audit": sql.ROW_AUDIT,
    "validation_report": sql.VALIDATION_REPORT,
    "quality_gate": sql.QUALITY_GATE,
}

TABLES = ["revenues", "outlays", "cash_balance"]


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb_over(data_dir, TABLES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, con, name):
    job = getattr(jobs, name)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duckdb(con, CASES[name]))


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    con = duckdb_over(odd_dir, TABLES)
    assert_same_rows(rows_of_spark(getattr(jobs, name)(spark, odd_dir)), rows_of_duckdb(con, CASES[name]))
