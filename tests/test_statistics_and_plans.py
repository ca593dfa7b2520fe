"""Sketch accuracy, name folding, global numbering, the paged source and plan shapes."""

from __future__ import annotations

import json
import unicodedata

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import strip_text
from ledgerspark.operators import cleaning, profiling, statistics
from ledgerspark.operators.ordering import global_row_number
from ledgerspark.plans import jobs
from ledgerspark.plans.specs import HISTORY, OUTLAYS, PARITY
from ledgerspark.sources import remote


@pytest.fixture(scope="module")
def silver_outlays_history(spark, data_dir):
    return cleaning.clean_feed(jobs.read_landed(spark, data_dir, "outlays"), OUTLAYS, HISTORY).cache()


def test_approx_distinct_within_tolerance(silver_outlays_history):
    approx = {r["fiscal_year"]: (r["rows"], r["approx_line_items"])
              for r in statistics.approx_distinct_line_items(silver_outlays_history).collect()}
    exact = {r["fiscal_year"]: (r["rows"], r["n"]) for r in silver_outlays_history.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("line_item").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for year, (rows, n) in exact.items():
        assert approx[year][0] == rows
        assert abs(approx[year][1] - n) <= max(2, 0.05 * n)


def test_approx_quantiles_hit_a_valid_rank(silver_outlays_history):
    got = {r["account"]: r for r in statistics.approx_amount_quantiles(silver_outlays_history).collect()}
    values = {}
    for r in silver_outlays_history.select("account", "consol_cost").collect():
        values.setdefault(r["account"], []).append(float(r["consol_cost"]))
    for account, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[account]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[account][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (account, col)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (account, col, v)


def test_top_line_items_exact_counts(spark, data_dir):
    raw = jobs.read_landed(spark, data_dir, "outlays")
    got = [(r["rank"], r["line_item"], r["approx_rows"]) for r in statistics.top_line_items(raw).orderBy("rank").collect()]
    counts = {}
    for r in raw.select(strip_text("line_item_desc").alias("l")).where("l is not null").collect():
        counts[r["l"]] = counts.get(r["l"], 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    assert got == [(i + 1, k, v) for i, (k, v) in enumerate(expected)]


def test_name_folding_groups_variants(spark):
    # made-up name variants of two agencies
    names = ["Café Board", "café board", "CAFÉ  BOARD", " Café Board\t", "Other", "OTHER", "Unique"]
    df = spark.createDataFrame([(n,) for n in names], "agency_nm string")
    rows = {r["fold"]: (r["variants"], r["rows"]) for r in profiling.name_variant_groups([("agency_nm", df)]).collect()}
    assert set(rows) == {"café board", "other"}
    assert rows["café board"][1] == 4
    assert rows["café board"][0] == sorted(rows["café board"][0], key=lambda s: [ord(c) for c in s])
    assert profiling.fold_name("STRASSE") == profiling.fold_name("straße")
    assert unicodedata.is_normalized("NFC", profiling.fold_name("café"))


def test_global_row_number_matches_single_task_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"), "id")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = global_row_number(df, order, "n", partitions=7).select("id", "n")
    expected = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_paged_source_replays_saved_pages(spark, tiny_dir):
    config = jobs.read_landed(spark, tiny_dir, "feed_config")
    fetched = remote.read_pages(spark, config, transport=f"replay:{tiny_dir}/api_pages.parquet", pause_seconds="0",
                                max_partitions="4")
    rows = fetched.collect()
    slices = json.loads(remote.slices_option(config))
    assert {(r["endpoint"], r["fiscal_year"]) for r in rows} == {(s["endpoint"], s["fiscal_year"]) for s in slices}
    assert len({r["fetch_id"] for r in rows}) == len(rows)
    assert all(r["http_status"] == 200 and r["body"].startswith("{") for r in rows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_row_dedup_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(cleaning.clean_feed(jobs.read_landed(spark, data_dir, "outlays"), OUTLAYS, PARITY))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_in_cleaning_and_gold(spark, data_dir):
    frames = {
        "row_audit": jobs.row_audit(spark, data_dir),
        "fct_revenue": jobs.gold(spark, data_dir, PARITY).fct_revenue,
        "fct_outlays_history": jobs.gold(spark, data_dir, HISTORY).fct_outlays,
        "model_checks": jobs.model_checks(spark, data_dir),
    }
    for name, df in frames.items():
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.silver(spark, data_dir, "revenues")
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "gross_cost_bil_amt" not in scan and "footnote" not in scan


def test_dimension_is_broadcast_when_its_size_is_known(spark, data_dir):
    from ledgerspark.plans import models

    g = jobs.gold(spark, data_dir, PARITY)
    fact = models.revenue_fact(g.int_revenues_monthly, g.dim_fiscal_period, PARITY, dimension_rows=200)
    assert "BroadcastHashJoin" in _plan(fact) or "BroadcastExchange" in _plan(fact)


def test_group_medians_exact_with_a_hot_group(spark):
    from statistics import median

    from ledgerspark.operators.ordering import group_medians

    # made-up values: one group holds most rows, groups of odd and even size, NULL key and NULL values
    rows = [("hot", float(i % 977) / 7) for i in range(6000)]
    rows += [("odd", v) for v in (5.0, 1.0, 3.0)] + [("even", v) for v in (4.0, 1.0, 3.0, 2.0)]
    rows += [(None, 2.0), (None, 8.0), ("odd", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in group_medians(df, ["g"], F.col("v")).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got.keys() == groups.keys()
    for g, vals in groups.items():
        assert got[g] == pytest.approx(median(vals))


def test_command_line_lists_jobs(capsys):
    from ledgerspark.__main__ import job_names, main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "fct_revenue" in listed and "gold" not in listed
