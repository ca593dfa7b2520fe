"""Cleaning, dimension, facts and checks on the hand-built edge feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import cleaning
from ledgerspark.plans import models
from ledgerspark.plans.specs import CASH_BALANCE, HISTORY, OUTLAYS, PARITY, REVENUES
from tests import edge_tables


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "revenues": edge_tables.revenues(spark),
        "outlays": edge_tables.outlays(spark),
        "cash_balance": edge_tables.cash_balance(spark),
    }


@pytest.fixture(scope="module")
def silver(raw):
    return {
        "revenues": cleaning.clean_feed(raw["revenues"], REVENUES, PARITY),
        "outlays": cleaning.clean_feed(raw["outlays"], OUTLAYS, PARITY),
        "cash_balance": cleaning.clean_feed(raw["cash_balance"], CASH_BALANCE, PARITY),
    }


@pytest.fixture(scope="module")
def gold(silver):
    return models.build_models(silver["revenues"], silver["outlays"], silver["cash_balance"], PARITY)


def test_row_audit_counts(raw):
    got = {}
    for spec in (REVENUES, OUTLAYS, CASH_BALANCE):
        r = cleaning.row_audit(raw[spec.name], spec, PARITY).collect()[0]
        got[r["table_name"]] = (r["rows_in"], r["rows_incomplete"], r["rows_duplicate"], r["rows_out"])
    assert got == {"revenues": (9, 4, 1, 4), "outlays": (8, 1, 2, 5), "cash_balance": (4, 1, 1, 2)}


def test_kept_revenue_rows(silver):
    rows = sorted((r["agency_name"], r["net_cost"], r["fiscal_year"], r["date"]) for r in silver["revenues"].collect())
    assert rows == [
        ("", Decimal("3.0000"), 2023, dt.date(2023, 9, 30)),
        ("Agency A", Decimal("1234.5000"), 2022, dt.date(2022, 9, 30)),
        ("Agency B", Decimal("-20.0000"), 2021, dt.date(2022, 9, 30)),
        ("Agency C", Decimal("7.5000"), 2023, dt.date(2023, 3, 31)),
    ]


def test_rejected_rows_reasons(raw):
    got = {
        (r["table_name"], r["_ingest_order"]): (r["reason"], tuple(r["missing_fields"]), r["kept_order"])
        for spec in (REVENUES, OUTLAYS, CASH_BALANCE)
        for r in cleaning.rejected_rows(raw[spec.name], spec, PARITY).collect()
    }
    assert got == {
        ("revenues", 3): ("incomplete", ("net_cost",), None),
        ("revenues", 4): ("incomplete", ("date",), None),
        ("revenues", 6): ("duplicate", (), 1),
        ("revenues", 7): ("incomplete", ("fiscal_year",), None),
        ("revenues", 8): ("incomplete", ("agency_name",), None),
        ("outlays", 3): ("duplicate", (), 1),
        ("outlays", 5): ("duplicate", (), 4),
        ("outlays", 6): ("incomplete", ("account",), None),
        ("cash_balance", 3): ("duplicate", (), 2),
        ("cash_balance", 4): ("incomplete", ("position_amt",), None),
    }


def test_quarantine_keeps_raw_columns(raw):
    q = cleaning.rejected_rows(raw["revenues"], REVENUES, PARITY, raw_columns=True)
    assert {"agency_nm", "record_date", "net_cost_bil_amt", "_ingested_at"} <= set(q.columns)
    assert q.count() == 5


def test_dimension(gold):
    rows = [tuple(r) for r in gold.dim_fiscal_period.orderBy("period_id").collect()]
    assert rows == [
        (1, dt.date(2022, 9, 1), 2021, "FY2021", "FY2021-Q1", "September 2022"),
        (2, dt.date(2022, 9, 1), 2022, "FY2022", "FY2022-Q1", "September 2022"),
        (3, dt.date(2023, 3, 1), 2023, "FY2023", "FY2023-Q1", "March 2023"),
        (4, dt.date(2023, 9, 1), 2023, "FY2023", "FY2023-Q1", "September 2023"),
        (5, dt.date(2023, 9, 1), None, None, None, "September 2023"),
        (6, None, 2023, "FY2023", "FY2023-Q1", None),
    ]


def _summary(df, amount):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("t"), F.count_if(F.col("period_id").isNull()).alias("z")).collect()[0]
    return r["n"], r["t"], r["z"]


def test_facts_year_join(gold):
    assert _summary(gold.fct_revenue, "net_cost_current_month") == (8, Decimal("1246.0000"), 0)
    assert _summary(gold.fct_outlays, "consol_cost_current_month") == (9, Decimal("132.0000"), 1)


def test_facts_year_and_month_join(gold):
    rev = models.revenue_fact(gold.int_revenues_monthly, gold.dim_fiscal_period, HISTORY)
    out = models.outlays_fact(gold.int_outlays_by_category, gold.dim_fiscal_period, HISTORY)
    assert _summary(rev, "net_cost_current_month") == (4, Decimal("1225.0000"), 0)
    assert _summary(out, "consol_cost_current_month") == (5, Decimal("120.0000"), 2)


def test_history_dedup_keeps_restated_first_value(spark):
    # made-up restatement: the same record twice with different amounts
    rows = [(1, "2023-01-31", "2023", "Agency A", "1.0"), (2, "2023-01-31", "2023", "Agency A", "2.0"),
            (3, "2023-02-28", "2023", "Agency A", "5.0")]
    raw = spark.createDataFrame([r + (edge_tables.LOADED, "t") for r in rows], edge_tables.REVENUES_SCHEMA)
    got = sorted((r["date"], r["net_cost"]) for r in cleaning.clean_feed(raw, REVENUES, HISTORY).collect())
    assert got == [(dt.date(2023, 1, 31), Decimal("1.0000")), (dt.date(2023, 2, 28), Decimal("5.0000"))]


def test_history_fact_keeps_totals(spark, raw):
    s = {spec.name: cleaning.clean_feed(raw[spec.name], spec, HISTORY) for spec in (REVENUES, OUTLAYS, CASH_BALANCE)}
    g = models.build_models(s["revenues"], s["outlays"], s["cash_balance"], HISTORY)
    silver_total = s["revenues"].agg(F.sum("net_cost")).collect()[0][0]
    fact_total = g.fct_revenue.agg(F.sum("net_cost_current_month")).collect()[0][0]
    assert silver_total == fact_total
    labels = {r["fiscal_quarter_label"] for r in g.dim_fiscal_period.collect()}
    assert "FY2022-Q4" in labels and "FY2023-Q2" in labels
