"""Streaming jobs: results do not depend on batching and survive a restart."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import month_start
from ledgerspark.operators import cleaning
from ledgerspark.plans import jobs, models
from ledgerspark.plans.specs import HISTORY, OUTLAYS, REVENUES
from ledgerspark.sources import pages as pg
from ledgerspark.sources.tables import TableStore
from ledgerspark.streaming import landing
from ledgerspark.streaming import rollups as sr
from tests.conftest import assert_same_rows, rows_of_spark


def _split(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one file per arrival."""
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)], 10000)).collect()[0][0]
    edges = [None] + list(bounds) + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _run_in_two_sessions(spark, tmp_path, raw, order_col, wire):
    """Stream the first arrivals, stop, then restart on the same checkpoint with all arrivals."""
    src = tmp_path / "src"
    _split(raw, order_col, str(tmp_path / "all"), 4)
    files = sorted((tmp_path / "all").glob("part-*/*.parquet"))
    src.mkdir()
    store = TableStore(spark, str(tmp_path / "tables"))
    checkpoint = str(tmp_path / "checkpoint")
    arrival = time.time() - 3600
    for stage in (files[:2], files[2:]):
        for f in stage:
            target = src / f"{f.parent.name}.parquet"
            target.write_bytes(f.read_bytes())
            # files are picked up in modification-time order: make arrivals distinct
            arrival += 10
            os.utime(target, (arrival, arrival))
        stream = sr.file_stream(spark, str(src), raw.schema, files_per_batch=1)
        writer, result = wire(stream, store)
        sr.run_to_end(writer, checkpoint)
    return result


def test_monthly_net_cost_stream(spark, tiny_dir, tmp_path):
    raw = jobs.read_landed(spark, tiny_dir, "revenues")

    def wire(stream, store):
        writer, sink = sr.monthly_net_cost_stream(stream, REVENUES, store)
        return writer, sink

    sink = _run_in_two_sessions(spark, tmp_path, raw, "_ingest_order", wire)
    got = sr.monthly_net_cost_result(sink)
    kept = cleaning.clean_feed(raw, REVENUES, HISTORY).withColumn("_late", sr.is_late())
    expected = kept.groupBy(month_start("date").alias("period_start_date"), "agency_name").agg(
        F.sum(F.when(~F.col("_late"), F.col("net_cost"))).cast("decimal(28,4)").alias("net_cost"),
        F.count_if(~F.col("_late")).alias("rows"), F.count_if("_late").alias("late_rows"),
    )
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert got.agg(F.sum("late_rows")).collect()[0][0] > 0


def test_outlays_rollup_stream(spark, tiny_dir, tmp_path):
    raw = jobs.read_landed(spark, tiny_dir, "outlays")

    def wire(stream, store):
        return sr.outlays_rollup_stream(stream, OUTLAYS, store)

    sink = _run_in_two_sessions(spark, tmp_path, raw, "_ingest_order", wire)
    expected = models.outlays_by_category(models.stg_outlays(cleaning.clean_feed(raw, OUTLAYS, HISTORY)))
    assert_same_rows(rows_of_spark(sr.outlays_rollup_result(sink)), rows_of_spark(expected))


def test_page_landing_stream(spark, tiny_dir, tmp_path):
    pages = jobs.read_landed(spark, tiny_dir, "api_pages")
    config = jobs.read_landed(spark, tiny_dir, "feed_config")
    holder = {}

    def wire(stream, store):
        holder["store"] = store
        return landing.page_landing_stream(stream, config, store, "api"), store

    _run_in_two_sessions(spark, tmp_path, pages, "fetched_at", wire)
    got = landing.current_records(holder["store"])
    sel = pg.latest_fetch(pg.decode(pg.configured_pages(pages, config)), good_only=True)
    recs = pg.records(sel.withColumn("records", F.col("page.data")))
    expected = pg.bronze_rows(recs, F.col("fetched_at"), F.lit("api"))
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


@pytest.mark.parametrize("job", ["streaming_monthly_net_cost", "streaming_outlays_rollup"])
def test_stream_jobs_run_on_landed_tables(spark, tiny_dir, job):
    assert getattr(jobs, job)(spark, tiny_dir).count() > 0


def test_page_landing_quarantines_bad_bodies(spark, tmp_path):
    from tests.test_pages import PAGES_SCHEMA, _body, _config, _t, REC_A, REC_B, REC_C

    # made-up fetches: a good page, then a newer truncated fetch of it, a failed fetch and a second page
    rows = [
        (1, "e/rev", "2023", 1, 50, _t(1), 200, _body([REC_A, REC_B], 2)),
        (2, "e/rev", "2023", 1, 50, _t(2), 200, '{"data":[{"record_date":'),
        (3, "e/rev", "2023", 2, 50, _t(3), 503, None),
        (4, "e/rev", "2023", 2, 50, _t(4), 200, _body([REC_C], 2)),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    src = tmp_path / "src"
    src.mkdir()
    for i, r in enumerate(rows):
        staged = tmp_path / "staged" / f"fetch-{i}"
        spark.createDataFrame([r], PAGES_SCHEMA).coalesce(1).write.parquet(str(staged))
        path = src / f"fetch-{i}.parquet"
        path.write_bytes(next(staged.glob("*.parquet")).read_bytes())
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    store = TableStore(spark, str(tmp_path / "tables"))
    stream = sr.file_stream(spark, str(src), pages.schema, files_per_batch=1)
    sr.run_to_end(landing.page_landing_stream(stream, _config(spark), store, "api"), str(tmp_path / "checkpoint"))
    got = sorted((r["page_number"], r["record_pos"], r["agency_nm"]) for r in landing.current_records(store).collect())
    assert got == [(1, 0, "Agency A"), (1, 1, None), (2, 0, "Agency C")]
    quarantined = spark.read.parquet(store.table_path(landing.QUARANTINE)).select("fetch_id").collect()
    assert [r["fetch_id"] for r in quarantined] == [2]
