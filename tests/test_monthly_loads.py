"""Loads that are published, held, interrupted or withdrawn, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.operators import profiling, restatements
from ledgerspark.plans import monthly, publishing, refresh
from ledgerspark.plans.specs import FEEDS, REVENUES
from ledgerspark.sources.tables import TableStore
from tests.conftest import assert_same_rows, rows_of_spark

T = [dt.datetime(2024, m, 1) for m in range(1, 6)]


def feed(spark, name, rows):
    """Raw rows from (load, position, date, fiscal year, name, amount); line items are all alike."""
    spec = FEEDS[name]
    names = [source for _, source in spec.names]
    data = [(o, d, y, *[n, "item"][:len(names)], a, T[t], "made up") for t, o, d, y, n, a in rows]
    columns = ["record_date", "stmt_fiscal_year", *names, spec.raw_amount]
    return spark.createDataFrame(
        data, "_ingest_order bigint, " + ", ".join(f"{c} string" for c in columns) + ", _ingested_at timestamp, _source string")


@pytest.fixture(scope="module")
def feeds(spark):
    return {
        "revenues": feed(spark, "revenues", [
            (0, 1, "2023-10-31", "2024", "A", "1"), (0, 2, "2023-10-31", "2024", "B", "2"),
            # This load's year is out of bounds in one row, so all three feeds are held for it.
            (1, 3, "2023-11-30", "2019", "A", "3"), (1, 4, "2023-11-30", "2024", "B", "4"),
            (2, 5, "2023-11-30", "2024", "B", "5"), (2, 6, "2023-10-31", "2024", "A", "60"),
            (3, 7, "2023-10-31", "2024", "B", "x"),
        ]),
        "outlays": feed(spark, "outlays", [
            (0, 1, "2023-10-31", "2024", "A", "10"), (1, 2, "2023-10-31", "2024", "N", "20"), (2, 3, None, None, "A", "30"),
        ]),
        "cash_balance": feed(spark, "cash_balance", [(1, 1, "2023-10-31", "2018", "A", "1"), (2, 2, "2023-10-31", "2024", "A", "2")]),
    }


OUTCOMES = [
    (T[0], True, [], 2, 1, 0, 1), (T[1], False, ["cash_balance", "revenues"], 0, 0, 0, 0),
    (T[2], True, [], 1, 1, 1, 2), (T[3], True, [], 0, 0, 0, 0),
]


def outcomes(publisher):
    return [tuple(r) for r in publisher.outcomes().orderBy("_ingested_at").collect()]


@pytest.mark.parametrize("loads_per_step", [None, 1])
def test_bad_loads_are_held_and_good_ones_enter(spark, feeds, tmp_path, loads_per_step):
    publisher = monthly.LoadPublisher(TableStore(spark, str(tmp_path)))
    publisher.publish(feeds, loads_per_step)
    assert outcomes(publisher) == OUTCOMES
    assert publisher.held_rows("revenues").count() == 2 and publisher.held_rows("outlays").count() == 1
    fact = {(r["us_department_name"], r["period_start_date"].month): r["net_cost_current_month"]
            for r in publisher.store.read("fct_revenue").collect()}
    assert fact == {("A", 10): 1, ("B", 10): 2, ("B", 11): 5}
    assert publisher.publish(feeds) == []


def test_a_held_load_changes_no_mart(spark, feeds, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = {n: df.where(df["_ingested_at"] == T[0]) for n, df in feeds.items()}
    monthly.LoadPublisher(store).publish(first)
    before = store.runs("fct_revenue")
    monthly.LoadPublisher(store).publish({n: df.where(df["_ingested_at"] <= T[1]) for n, df in feeds.items()})
    assert store.runs("fct_revenue") == before and len(store.read(monthly.OUTCOMES).collect()) == 2


def test_a_stop_before_the_outcome_resumes_with_that_load(spark, feeds, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    real, calls = refresh.store_marts, []

    def stops(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(refresh, "store_marts", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        monthly.LoadPublisher(store).publish(feeds, 1)
    resumed = monthly.LoadPublisher(store)
    assert len(outcomes(resumed)) == 2  # the third load's rows had entered, but not its outcome
    assert resumed.publish(feeds, 1) == [[T[2]], [T[3]]]
    assert outcomes(resumed) == OUTCOMES


def test_withdrawing_a_load_lets_the_next_row_take_over(spark, feeds, tmp_path):
    store = TableStore(spark, str(tmp_path))
    got = monthly.withdraw_load(store, feeds["revenues"], feeds["outlays"], T[0])
    october = dt.date(2023, 10, 1)
    assert {tuple(r) for r in got.collect()} == {
        ("revenues", october, 2024, "A", None, Decimal(1), Decimal(60), 1, 1),
        ("revenues", october, 2024, "B", None, Decimal(2), None, 1, 0),
        ("outlays", october, 2024, "A", "item", Decimal(10), None, 1, 0),
    }
    before, after = store.runs("fct_revenue")
    totals = [sum(r[0] for r in store.read("fct_revenue", run).select("net_cost_current_month").collect()) for run in (before, after)]
    assert totals == [1 + 2 + 3 + 4, 60 + 3 + 4]


def test_published_names_outlast_the_session_and_a_failed_build(spark, feeds, tmp_path, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS reports")
    spark.catalog.setCurrentDatabase("reports")
    try:
        store = TableStore(spark, str(tmp_path))
        listed = publishing.publish_models(store, feeds).collect()
        again = publishing.publish_models(store, feeds).collect()
        assert len(listed) == 8 and sorted(listed) == sorted(again)
        other = spark.newSession()
        expected = {r["model"]: rows_of_spark(other.table(f"reports.{r['model']}")) for r in listed}
        assert {m: sum(rows.values()) for m, rows in expected.items()} == {r["model"]: r["row_count"] for r in listed}

        def fails(*args):
            raise RuntimeError("no room left")

        monkeypatch.setattr(refresh.models, "outlays_fact", fails)
        fewer = {n: df.where(df["_ingest_order"] < 0) for n, df in feeds.items()}
        with pytest.raises(RuntimeError, match="no room left"):
            publishing.publish_models(store, fewer)
        for model, rows in expected.items():
            assert_same_rows(rows_of_spark(spark.newSession().table(f"reports.{model}")), rows)
        monkeypatch.undo()
        assert {(r["model"], r["row_count"]) for r in publishing.publish_models(store, fewer).collect()} == {(m, 0) for m in expected}
        assert other.table("reports.fct_revenue").count() == 0
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_spelling_variants_are_one_department(spark):
    rows = [
        (0, 1, "2023-10-31", "2024", "Dept  of É", "1"), (0, 2, "2023-10-31", "2024", "DEPT of É", "2"),
        (0, 3, "2023-11-30", "2024", "dept of é", "4"), (1, 4, "2023-11-30", "2024", "dept of é", "8"),
        (1, 5, "2024-10-31", "2025", "DEPT of É", "16"), (1, 6, "2024-10-31", "2025", " ", "32"),
    ]
    got = restatements.conformed_costs(feed(spark, "revenues", rows), REVENUES, profiling.fold_names_udf())
    assert {tuple(r) for r in got.collect()} == {
        (2024, "dept of é", 4, Decimal(5), 2), (2025, "dept of é", 4, Decimal(16), 1), (2025, "", 1, Decimal(32), 1)}


def test_totals_follow_restatements(spark):
    # Made-up restatements, one of them of a record that a later load repeats unchanged.
    rows = [(0, 1, "2023-10-31", "2024", "A", "1"), (1, 2, "2023-10-31", "2024", "A", "5"), (1, 3, "2024-10-31", "2025", "A", "7"),
            (2, 4, "2023-10-31", "2024", "A", "5"), (3, 5, "2023-10-31", "2024", "A", "2"), (3, 6, "2023-10-31", "2024", "B", "1")]
    got = restatements.totals_as_of_load(feed(spark, "revenues", rows), REVENUES).orderBy("fiscal_year", "_ingested_at").collect()
    assert [tuple(r)[1:] for r in got] == [
        (T[0], 2024, 1, 1, 1), (T[1], 2024, 5, 1, 4), (T[2], 2024, 5, 1, 0), (T[3], 2024, 3, 2, -2),
        (T[1], 2025, 7, 1, 7), (T[2], 2025, 7, 1, 0), (T[3], 2025, 7, 1, 0)]
    impact = restatements.restatement_impact(feed(spark, "revenues", rows), REVENUES).orderBy("fiscal_year", "agency_name").collect()
    assert [tuple(r) for r in impact] == [(2024, "A", 1, 2, 1, 1, 1), (2024, "B", 1, 1, 0, 1, 0), (2025, "A", 7, 7, 0, 1, 0)]
