"""Tables of which only touched months are rewritten, and figures corrected by late first rows."""

from __future__ import annotations

import os
from decimal import Decimal

from ledgerspark.operators import merges
from ledgerspark.plans.specs import OUTLAYS, REVENUES
from ledgerspark.sources.months import MonthTable
from ledgerspark.sources.tables import TableStore
from ledgerspark.streaming import backfill, rollups
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_monthly_loads import T, feed

# Made-up loads: the second touches November only, the third repeats October unchanged and restates November.
ROWS = [
    (0, 1, "2023-10-31", "2024", "A", "1"), (0, 2, "2023-11-30", "2024", "A", "2"), (1, 3, "2023-11-30", "2024", "B", "3"),
    (2, 4, "2023-10-31", "2024", "A", "1"), (2, 5, "2023-11-30", "2024", "A", "7"), (2, 6, "2023-11-30", "2024", "A", "9"),
]


def files(table: MonthTable, run: str) -> dict[str, set[str]]:
    return {m: set(os.listdir(f"{table.store.table_path(table.name)}/run={r}/_month={m}")) for m, r in table.places(run).items()}


def test_untouched_months_keep_their_files(spark, tmp_path):
    raw, store = feed(spark, "revenues", ROWS), TableStore(spark, str(tmp_path))
    keys = list(REVENUES.history_keys)
    for table in (merges.UpsertMerge(store, "latest", REVENUES, keys), merges.VersionHistory(store, "versions", REVENUES, keys)):
        table.apply(raw.where(raw["_ingested_at"] == T[0]))
        before = files(table.months, table.log.latest())
        table.apply(raw.where(raw["_ingested_at"] == T[1]))
        after = files(table.months, table.log.latest())
        assert after["2023-10"] == before["2023-10"] and after["2023-11"] != before["2023-11"]


def test_upserts_report_what_each_load_changed(spark, tmp_path):
    expected = [(T[0], 10, 1, 0, 1), (T[0], 11, 1, 0, 2), (T[1], 11, 1, 0, 3), (T[2], 11, 0, 1, 7)]
    for step in (None, 1):
        upsert = merges.MonthlyUpsert(TableStore(spark, str(tmp_path / str(step))), REVENUES)
        upsert.apply(feed(spark, "revenues", ROWS), step)
        report = sorted((r[0], r[1].month, *r[2:]) for r in upsert.report().collect())
        assert report == expected
        assert {(r["agency_name"], r["date"].month, r["net_cost"], r["_ingested_at"]) for r in upsert.table().collect()} == {
            ("A", 10, Decimal(1), T[0]), ("A", 11, Decimal(9), T[2]), ("B", 11, Decimal(3), T[1])}
        assert [(r["net_cost"], r["_ingested_at"], r["replaced_at"]) for r in upsert.replaced().collect()] == [(Decimal(2), T[0], T[2])]
        assert upsert.apply(feed(spark, "revenues", ROWS), step) == []
    assert "2023-10" in upsert.months.places(upsert.log.latest())


def test_any_order_of_arrival_gives_the_same_figures(spark, tmp_path):
    rows = [(0, 1, "2023-10-31", "2024", "A", "1"), (0, 2, None, None, "A", "4"), (1, 3, "2023-10-31", "2024", "A", "10"),
            (1, 4, None, None, "A", "40"), (2, 5, "2023-11-30", "2024", "A", "100"), (2, 1, "2023-10-31", "2024", "A", "1")]
    raw = feed(spark, "outlays", rows)
    seen = []
    for newest_first in (True, False):
        store = TableStore(spark, str(tmp_path / str(newest_first)))
        for _ in backfill.deliver_loads(raw, store, "arrivals", 3, newest_first):
            stream = rollups.file_stream(spark, store.table_path("arrivals"), raw.schema)
            rollups.run_to_end(backfill.figures_stream(stream, OUTLAYS, store), str(tmp_path / f"checkpoint-{newest_first}"))
            seen.append({r["amount"] for r in backfill.monthly_figures(OUTLAYS, store).latest().collect()})
        figures = rows_of_spark(backfill.monthly_figures(OUTLAYS, store).latest())
        if newest_first:
            expected = figures
            assert sorted((r[4], r[5]) for r in figures) == [(1, 1), (4, 1), (100, 1)]
    assert_same_rows(figures, expected)
    # The newest load repeats the very first row, so 10 never counts; 40 does until the first load brings 4.
    assert seen[:3] == [{1, 100}, {1, 40, 100}, {1, 4, 100}]
