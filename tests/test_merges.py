"""Incremental merges: load-by-load results equal a full rebuild; replays are no-ops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import cleaning, merges
from ledgerspark.plans import jobs
from ledgerspark.plans.specs import HISTORY, REVENUES
from ledgerspark.sources.tables import TableStore
from tests.conftest import assert_same_rows, rows_of_spark

KEYS = list(REVENUES.history_keys)


@pytest.fixture(scope="module")
def raw(spark, tiny_dir):
    return jobs.read_landed(spark, tiny_dir, "revenues")


@pytest.fixture(scope="module")
def loads(raw):
    return sorted(r[0] for r in raw.select("_ingested_at").distinct().collect())


def _arrivals(raw, loads):
    """The feed as it grows: after a few loads, after more, then complete."""
    cuts = [loads[2], loads[len(loads) // 2], loads[-1]]
    return [raw.where(F.col("_ingested_at") <= c) for c in cuts]


def test_insert_only_merge_equals_rebuild(spark, raw, loads, tmp_path):
    store = TableStore(spark, str(tmp_path / "m"))
    for i, part in enumerate(_arrivals(raw, loads)):
        # a fresh object each time, as after a restart
        m = merges.InsertOnlyMerge(store, "silver", REVENUES, KEYS)
        m.apply(part, loads_per_step=1 if i == 0 else 25)
    expected = cleaning.clean_feed(raw, REVENUES, HISTORY)
    m = merges.InsertOnlyMerge(store, "silver", REVENUES, KEYS)
    assert_same_rows(rows_of_spark(m.table()), rows_of_spark(expected))
    assert m.apply(raw) == []
    assert_same_rows(rows_of_spark(m.table()), rows_of_spark(expected))


def test_upsert_merge_latest_value_wins(spark, raw, loads, tmp_path):
    store = TableStore(spark, str(tmp_path / "u"))
    for part in _arrivals(raw, loads):
        merges.UpsertMerge(store, "latest", REVENUES, KEYS).apply(part, loads_per_step=10)
    m = merges.UpsertMerge(store, "latest", REVENUES, KEYS)
    rows = cleaning.complete_rows(raw, REVENUES)
    expected = cleaning.keep_last(rows, KEYS).join(
        rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("versions")), KEYS
    ).select(*REVENUES.silver_columns, "versions")
    assert_same_rows(rows_of_spark(m.table()), rows_of_spark(expected))
    assert m.apply(raw) == []


def test_version_history_equals_rebuild(spark, raw, loads, tmp_path):
    store = TableStore(spark, str(tmp_path / "v"))
    for part in _arrivals(raw, loads):
        merges.VersionHistory(store, "versions", REVENUES, KEYS).apply(part, loads_per_step=15)
    h = merges.VersionHistory(store, "versions", REVENUES, KEYS)
    rows = cleaning.complete_rows(raw, REVENUES).select(*KEYS, "net_cost", "_ingest_order", "_ingested_at")
    expected = merges.amount_versions(rows, KEYS, "net_cost").drop("_start_order")
    assert_same_rows(rows_of_spark(h.table()), rows_of_spark(expected))
    current = h.table().groupBy(*KEYS).agg(F.count_if("is_current").alias("c")).where("c <> 1").count()
    assert current == 0


def test_versions_close_on_change(spark, tmp_path):
    schema = ("_ingest_order bigint, record_date string, stmt_fiscal_year string, agency_nm string, "
              "net_cost_bil_amt string, _ingested_at timestamp, _source string")
    t = [dt.datetime(2024, m, 1) for m in (1, 2, 3, 4)]
    # made-up restatements of one record: 1.0, 1.0 again, 2.0, back to 1.0
    data = [(1, "2023-01-31", "2023", "A", "1.0", t[0], "s"), (2, "2023-01-31", "2023", "A", "1.0", t[1], "s"),
            (3, "2023-01-31", "2023", "A", "2.0", t[2], "s"), (4, "2023-01-31", "2023", "A", "1.0", t[3], "s")]
    raw = spark.createDataFrame(data, schema)
    store = TableStore(spark, str(tmp_path / "v"))
    h = merges.VersionHistory(store, "v", REVENUES, KEYS)
    h.apply(raw, loads_per_step=1)
    got = sorted((r["version"], str(r["net_cost"]), r["valid_from"], r["valid_to"], r["is_current"]) for r in h.table().collect())
    assert got == [(1, "1.0000", t[0], t[2], False), (2, "2.0000", t[2], t[3], False), (3, "1.0000", t[3], None, True)]


def test_unfinished_step_stays_invisible(spark, raw, loads, tmp_path):
    store = TableStore(spark, str(tmp_path / "m"))
    m = merges.InsertOnlyMerge(store, "silver", REVENUES, KEYS)
    m.apply(raw.where(F.col("_ingested_at") <= loads[1]))
    # a step that wrote its rows but stopped before committing its load log
    real_commit = m.log.commit
    m.log.commit = lambda run_id, batch: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        m.apply(raw.where(F.col("_ingested_at") <= loads[3]))
    m.log.commit = real_commit
    resumed = merges.InsertOnlyMerge(store, "silver", REVENUES, KEYS)
    resumed.apply(raw)
    expected = cleaning.clean_feed(raw, REVENUES, HISTORY)
    assert_same_rows(rows_of_spark(resumed.table()), rows_of_spark(expected))
