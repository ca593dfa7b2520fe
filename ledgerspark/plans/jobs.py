"""Job entry points: one function per published query, each ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``
(``api_pages``, ``feed_config``, ``revenues``, ``outlays``, ``cash_balance``).
Each job reads what it needs and returns a lazy DataFrame; jobs that must
store tables write them under the session's shared work folder (see
:func:`ledgerspark.sources.tables.work_dir`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import analysis, cash, cleaning, impact, merges, profiling, quality, restatements, statistics
from ledgerspark.plans import models, monthly, publishing, refresh
from ledgerspark.plans.specs import CASH_BALANCE, FEEDS, HISTORY, OUTLAYS, PARITY, REVENUES, FeedSpec
from ledgerspark.sources import files
from ledgerspark.sources import pages as pg
from ledgerspark.sources import remote, requests, tables
from ledgerspark.streaming import backfill, landing
from ledgerspark.streaming import rollups as srollups


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet``."""
    return files.read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def silver(spark: SparkSession, data_dir: str, feed: str, profile: str = PARITY) -> DataFrame:
    spec = FEEDS[feed]
    return cleaning.clean_feed(read_landed(spark, data_dir, feed), spec, profile)


def gold(spark: SparkSession, data_dir: str, profile: str = PARITY) -> models.GoldModels:
    return models.build_models(
        silver(spark, data_dir, "revenues", profile),
        silver(spark, data_dir, "outlays", profile),
        silver(spark, data_dir, "cash_balance", profile),
        profile,
    )


def stored_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new run of table ``name`` in the session warehouse and read it back."""
    store = tables.TableStore(spark, f"{tables.work_dir(spark)}/warehouse")
    run = tables.new_run_id()
    store.write(df, name, run)
    return store.read(name, run)


def scratch_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own for this job run and read it back."""
    store, run = tables.TableStore(spark, tables.scratch_folder(spark, "scratch")), tables.new_run_id()
    store.write(df, name, run)
    return store.read(name, run)


def gold_run(spark: SparkSession, data_dir: str, profile: str = PARITY) -> tuple[tables.TableStore, str]:
    """Clean the feeds that the marts read into stored Silver, then build the dimension and both facts in one run."""
    suffix = "" if profile == PARITY else f"_{profile}"
    store = tables.TableStore(spark, f"{tables.work_dir(spark)}/warehouse/gold{suffix}")
    run = tables.new_run_id()
    for spec in (REVENUES, OUTLAYS):
        refresh.clean_and_store(store, read_landed(spark, data_dir, spec.name), spec, profile, run)
    refresh.build_gold(store, run, profile)
    return store, run


# -- Silver -----------------------------------------------------------------

def stored_silver(spark: SparkSession, data_dir: str, feed: str, profile: str = PARITY) -> DataFrame:
    """Clean a landed feed, write it as a new Silver run with row counts, and read it back.

    The table lives in the session warehouse under ``silver_<feed>`` (parity)
    or ``silver_<feed>_history``; each call replaces it with a new committed run.
    """
    store = tables.TableStore(spark, _warehouse(spark))
    name = f"silver_{feed}" + ("" if profile == PARITY else f"_{profile}")
    run = tables.new_run_id()
    refresh.clean_and_store(store, read_landed(spark, data_dir, feed), FEEDS[feed], profile, run, table=name)
    return store.read(name, run)


def silver_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed net cost rows, first valid row per agency name (written and counted)."""
    return stored_silver(spark, data_dir, "revenues", PARITY)


def silver_outlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed operations rows, first valid row per line item (written and counted)."""
    return stored_silver(spark, data_dir, "outlays", PARITY)


def silver_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cash positions, first valid row per line item (written and counted)."""
    return stored_silver(spark, data_dir, "cash_balance", PARITY)


def silver_revenues_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed net cost rows, first valid row per date, fiscal year and agency (written)."""
    return stored_silver(spark, data_dir, "revenues", HISTORY)


def silver_outlays_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed operations rows, first valid row per date, year, account and line item (written)."""
    return stored_silver(spark, data_dir, "outlays", HISTORY)


def silver_cash_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cash positions, first valid row per date, year, account and line item (written)."""
    return stored_silver(spark, data_dir, "cash_balance", HISTORY)


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, incomplete, duplicate and kept for each parity cleaning."""
    parts = [cleaning.row_audit(read_landed(spark, data_dir, s.name), s, PARITY) for s in (REVENUES, OUTLAYS, CASH_BALANCE)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the parity cleanings drop, with the reason.

    The quarantined rows, with all their raw columns, are written to the
    ``rejected_rows`` table in the session warehouse, partitioned by feed (so
    each feed's rows form their own folder); the result is read back from it.
    """
    store = tables.TableStore(spark, f"{_warehouse(spark)}/quarantine")
    run = tables.new_run_id()
    parts = []
    for s in (REVENUES, OUTLAYS, CASH_BALANCE):
        raw = read_landed(spark, data_dir, s.name)
        kept = scratch_table(spark, cleaning.first_rows(raw, s, PARITY), f"first_rows_{s.name}")
        parts.append(cleaning.rejected_rows(raw, s, PARITY, raw_columns=True, kept=kept))
    quarantined = parts[0]
    for p in parts[1:]:
        quarantined = quarantined.unionByName(p, allowMissingColumns=True)
    # A task's rows go to a file per feed as they come, instead of being sorted by feed first.
    with tables.settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(parts))}):
        store.write(quarantined, "rejected_rows", run, partition_by=["table_name"])
    return store.read("rejected_rows", run).select(*REJECTED_COLUMNS)


REJECTED_COLUMNS = ["table_name", "_ingest_order", "reason", "missing_fields", "kept_order", "raw_amount"]


# -- Gold, parity -----------------------------------------------------------

def stg_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parity ``stg_revenues`` model, published as a view of that name."""
    return tables.publish_view(gold(spark, data_dir).stg_revenues, "stg_revenues")


def stg_outlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parity ``stg_outlays`` model, published as a view of that name."""
    return tables.publish_view(gold(spark, data_dir).stg_outlays, "stg_outlays")


def stg_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parity ``stg_cash_balance`` model, published as a view of that name."""
    return tables.publish_view(gold(spark, data_dir).stg_cash_balance, "stg_cash_balance")


def int_revenues_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parity ``int_revenues_monthly`` model, published as a view of that name."""
    return tables.publish_view(gold(spark, data_dir).int_revenues_monthly, "int_revenues_monthly")


def int_outlays_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parity ``int_outlays_by_category`` model, published as a view of that name."""
    return tables.publish_view(gold(spark, data_dir).int_outlays_by_category, "int_outlays_by_category")


def dim_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parity dimension, stored and rebuilt together with both facts in one run."""
    store, run = gold_run(spark, data_dir, PARITY)
    return store.read("dim_fiscal_period", run)


def fct_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parity revenue fact, stored as a table (never sum it across periods)."""
    return stored_table(spark, gold(spark, data_dir).fct_revenue, "fct_revenue")


def fct_outlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parity operations fact, stored as a table; a multiset, never deduplicated."""
    return stored_table(spark, gold(spark, data_dir).fct_outlays, "fct_outlays")


# -- Gold, history ----------------------------------------------------------

def int_revenues_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold(spark, data_dir, HISTORY).int_revenues_monthly


def int_outlays_by_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold(spark, data_dir, HISTORY).int_outlays_by_category


def dim_fiscal_period_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history dimension, stored and rebuilt together with both history facts in one run."""
    store, run = gold_run(spark, data_dir, HISTORY)
    return store.read("dim_fiscal_period", run)


def fct_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history revenue fact (joined on year and month), stored as a table."""
    return stored_table(spark, gold(spark, data_dir, HISTORY).fct_revenue, "fct_revenue_history")


def fct_outlays_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history operations fact, stored as a table."""
    return stored_table(spark, gold(spark, data_dir, HISTORY).fct_outlays, "fct_outlays_history")


# -- Quality ----------------------------------------------------------------

def _silver_tables(spark: SparkSession, data_dir: str, profile: str = PARITY) -> dict[str, DataFrame]:
    return {name: silver(spark, data_dir, name, profile) for name in ("revenues", "outlays", "cash_balance")}


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal-year range rule on each parity Silver table."""
    return quality.validation_report(_silver_tables(spark, data_dir), quality.fiscal_year_rules())


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-table gate verdicts; raises :class:`~ledgerspark.operators.quality.QualityGateError`
    naming the failed tables after logging the verdicts."""
    rows = quality.enforce_gate(quality.gate_verdicts(validation_report(spark, data_dir)))
    return spark.createDataFrame(rows, "table_name string, passed boolean, failed_rules bigint")


def stored_gold(spark: SparkSession, data_dir: str, profile: str = PARITY) -> models.GoldModels:
    """The model graph built on Silver tables that are cleaned once and stored.

    Jobs that read many models (the checks, reconciliations) would otherwise
    re-parse the raw feeds once per model; the stored Silver tables cut that
    lineage and are read back by every model.
    """
    store = tables.TableStore(spark, tables.scratch_folder(spark, f"silver_{profile}"))
    run = tables.new_run_id()
    silver_tables = {}
    for name in ("revenues", "outlays", "cash_balance"):
        store.write(silver(spark, data_dir, name, profile), name, run)
        silver_tables[name] = store.read(name, run)
    return models.build_models(silver_tables["revenues"], silver_tables["outlays"], silver_tables["cash_balance"], profile)


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 declared not-null and unique checks on the parity Gold models."""
    g = stored_gold(spark, data_dir)
    return quality.model_checks({
        "stg_revenues": g.stg_revenues,
        "stg_outlays": g.stg_outlays,
        "stg_cash_balance": g.stg_cash_balance,
        "int_revenues_monthly": g.int_revenues_monthly,
        "int_outlays_by_category": g.int_outlays_by_category,
        "dim_fiscal_period": g.dim_fiscal_period,
        "fct_revenue": g.fct_revenue,
        "fct_outlays": g.fct_outlays,
    })


# -- Landing and the end-to-end refresh --------------------------------------

def _warehouse(spark: SparkSession) -> str:
    return f"{tables.work_dir(spark)}/warehouse"


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all configured feeds from the saved pages; returns the landed records.

    Writes one raw table per feed (and the landing table) as a new run in
    the session's warehouse folder.
    """
    store = tables.TableStore(spark, _warehouse(spark))
    run = tables.new_run_id()
    refresh.ingest(store, read_landed(spark, data_dir, "api_pages"), read_landed(spark, data_dir, "feed_config"), run)
    return refresh.landed_bronze_rows(store, run)


def landed_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of the saved pages per configured feed and fiscal year."""
    return pg.page_audit(read_landed(spark, data_dir, "api_pages"), read_landed(spark, data_dir, "feed_config"))


def record_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys each configured feed sends, with counts and first appearance."""
    return pg.key_discovery(read_landed(spark, data_dir, "api_pages"), read_landed(spark, data_dir, "feed_config"))


def _full_refresh(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    return refresh.full_refresh(
        spark,
        _warehouse(spark) + f"/{profile}",
        read_landed(spark, data_dir, "api_pages"),
        read_landed(spark, data_dir, "feed_config"),
        profile=profile,
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean (parity), gate and build Gold; row counts of written tables."""
    return _full_refresh(spark, data_dir, PARITY)


def full_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same end-to-end run with the history cleanings and models."""
    return _full_refresh(spark, data_dir, HISTORY)


# -- Analyses over the history models ----------------------------------------

def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net cost of the most reported department across all fiscal years."""
    fact = gold(spark, data_dir, HISTORY).fct_revenue
    return analysis.category_trend(fact, analysis.busiest_department(fact), None)


def top_yoy_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department with the largest change in the latest fiscal quarter against a year earlier."""
    fact = gold(spark, data_dir, HISTORY).fct_revenue
    year, quarter = analysis.latest_quarter(fact)
    return analysis.top_yoy_variance(fact, year, quarter, k=1)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.share_of_total(gold(spark, data_dir, HISTORY).fct_revenue)


def quarterly_department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.quarterly_department_summary(gold(spark, data_dir, HISTORY).fct_revenue)


def _monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.revenues_monthly(models.stg_revenues(silver(spark, data_dir, "revenues", HISTORY)))


def department_fiscal_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.department_fiscal_ytd(_monthly_history(spark, data_dir))


def department_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.department_rank_by_year(_monthly_history(spark, data_dir))


def net_cost_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.net_cost_moving_average(_monthly_history(spark, data_dir))


def department_yoy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.department_yoy_monthly(_monthly_history(spark, data_dir))


def department_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.department_month_pivot(_monthly_history(spark, data_dir))


def net_cost_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.net_cost_trend_forecast(_monthly_history(spark, data_dir))


def monthly_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    out = models.outlays_by_category(models.stg_outlays(silver(spark, data_dir, "outlays", HISTORY)))
    return analysis.monthly_net_position(_monthly_history(spark, data_dir), out)


def account_line_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.account_line_item_rollup(silver(spark, data_dir, "outlays", HISTORY))


def period_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.period_coverage_gaps(silver(spark, data_dir, "revenues", HISTORY))


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """History fact totals against history Silver totals per feed and fiscal year."""
    store, run = gold_run(spark, data_dir, HISTORY)
    return reconcile_stored(store, run)


def reconcile_stored(store: tables.TableStore, run: str) -> DataFrame:
    """Compare the facts of a run as they were stored, so that a join that lost or doubled rows shows."""
    return analysis.history_reconciliation(
        {
            "revenues": (store.read("silver_revenues", run), "net_cost"),
            "outlays": (store.read("silver_outlays", run), "consol_cost"),
        },
        {
            "revenues": (store.read("fct_revenue", run), "department_count", "net_cost_current_month"),
            "outlays": (store.read("fct_outlays", run), "account_name_count", "consol_cost_current_month"),
        },
    )


# -- Cash positions ----------------------------------------------------------

def _cash_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_feed(read_landed(spark, data_dir, "cash_balance"), CASH_BALANCE, HISTORY, keep_order=True)


def cash_position_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return cash.cash_position_latest(_cash_history(spark, data_dir))


def cash_month_end_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return cash.cash_month_end_asof(_cash_history(spark, data_dir))


def cash_balance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cash.cash_balance_monthly(silver(spark, data_dir, "cash_balance", HISTORY))


# -- Raw feed profiles -------------------------------------------------------

def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _each_feed(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    return _union([fn(read_landed(spark, data_dir, s.name), s) for s in (REVENUES, OUTLAYS, CASH_BALANCE)])


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    def repeated(raw: DataFrame, spec: FeedSpec) -> DataFrame:
        hashes = scratch_table(spark, profiling.repeated_hashes(raw), f"repeated_hashes_{spec.name}")
        return profiling.repeated_records(raw, spec, hashes)

    return _each_feed(spark, data_dir, repeated)


def restated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_feed(spark, data_dir, profiling.restated_amounts)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_feed(spark, data_dir, lambda raw, s: profiling.late_arrivals(raw, s.name))


def fiscal_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_feed(spark, data_dir, lambda raw, s: profiling.fiscal_year_mismatch(raw, s.name))


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_feed(spark, data_dir, lambda raw, s: profiling.amount_parse_failures(raw, s.name))


def load_lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_feed(spark, data_dir, lambda raw, s: profiling.load_lineage_summary(raw, s.name))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    rev = read_landed(spark, data_dir, "revenues")
    out = read_landed(spark, data_dir, "outlays")
    cb = read_landed(spark, data_dir, "cash_balance")
    return profiling.name_variant_groups([
        ("agency_nm", rev),
        ("account_desc", out), ("account_desc", cb),
        ("line_item_desc", out), ("line_item_desc", cb),
    ])


def line_item_account_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([
        profiling.line_item_account_conflicts(read_landed(spark, data_dir, s.name), s) for s in (OUTLAYS, CASH_BALANCE)
    ])


# -- Sketches and robust statistics ------------------------------------------

def approx_distinct_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.approx_distinct_line_items(silver(spark, data_dir, "outlays", HISTORY))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.approx_amount_quantiles(silver(spark, data_dir, "outlays", HISTORY))


def approx_top_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.top_line_items(read_landed(spark, data_dir, "outlays"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    # Several jobs go over the cleaned rows, so they are cleaned once and read back.
    return statistics.amount_outliers(stored_silver(spark, data_dir, "outlays", HISTORY))


# -- Incremental maintenance -------------------------------------------------

def state_folder(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """Where a job keeps what it has applied of one source, from call to call."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{tables.work_dir(spark)}/state/{purpose}/{source}"


def _merge_store(spark: SparkSession, purpose: str, data_dir: str) -> tables.TableStore:
    return tables.TableStore(spark, state_folder(spark, purpose, data_dir))


def incremental_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """History Silver revenues kept current by inserting each load's new records, a year of loads per committed step."""
    m = merges.InsertOnlyMerge(_merge_store(spark, "incremental_silver_merge", data_dir), "silver_revenues_history",
                               REVENUES, list(REVENUES.history_keys))
    m.apply(read_landed(spark, data_dir, "revenues"), loads_per_step=12)
    return m.table()


def latest_restated_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver revenues upserted by key: the latest restatement wins."""
    m = merges.UpsertMerge(_merge_store(spark, "latest_restated_revenues", data_dir), "revenues_latest",
                           REVENUES, list(REVENUES.history_keys))
    m.apply(read_landed(spark, data_dir, "revenues"))
    return m.table()


def restatement_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount version of each net-cost record, with validity intervals."""
    h = merges.VersionHistory(_merge_store(spark, "restatement_versions", data_dir), "revenue_versions",
                              REVENUES, list(REVENUES.history_keys))
    h.apply(read_landed(spark, data_dir, "revenues"))
    return h.table()


# -- Streaming ----------------------------------------------------------------

def _stream_of(spark: SparkSession, data_dir: str, name: str):
    schema = read_landed(spark, data_dir, name).schema
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if files.is_folder(spark, path):
        return srollups.file_stream(spark, path, schema)
    return srollups.file_stream(spark, data_dir, schema, file_glob=f"{name}.parquet")


def streaming_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land saved pages as a stream; returns the current records of every page."""
    root = state_folder(spark, "streaming_page_landing", data_dir)
    store = tables.TableStore(spark, f"{root}/tables")
    writer = landing.page_landing_stream(_stream_of(spark, data_dir, "api_pages"),
                                         read_landed(spark, data_dir, "feed_config"), store, refresh.DEFAULT_SOURCE)
    srollups.run_to_end(writer, f"{root}/checkpoint")
    return landing.current_records(store)


def streaming_monthly_net_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net cost per agency maintained from the raw feed as a stream."""
    root = state_folder(spark, "streaming_monthly_net_cost", data_dir)
    store = tables.TableStore(spark, f"{root}/tables")
    writer, sink = srollups.monthly_net_cost_stream(_stream_of(spark, data_dir, "revenues"), REVENUES, store)
    srollups.run_to_end(writer, f"{root}/checkpoint")
    return srollups.monthly_net_cost_result(sink)


def streaming_outlays_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly operations rollup maintained from the raw feed as a stream."""
    root = state_folder(spark, "streaming_outlays_rollup", data_dir)
    store = tables.TableStore(spark, f"{root}/tables")
    writer, sink = srollups.outlays_rollup_stream(_stream_of(spark, data_dir, "outlays"), OUTLAYS, store)
    srollups.run_to_end(writer, f"{root}/checkpoint")
    return srollups.outlays_rollup_result(sink)


# -- Sources and table snapshots ---------------------------------------------

def api_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every configured page through the paged-API source.

    There is no live service next to the landed tables, so requests are
    answered from the saved pages (``transport=replay:...``); pointing
    ``base_url`` at the real service and dropping ``transport`` fetches live.
    """
    return remote.read_pages(
        spark,
        read_landed(spark, data_dir, "feed_config"),
        transport=f"replay:{data_dir.rstrip('/')}/api_pages.parquet",
        pause_seconds="0",
        max_partitions="8",
        failed_pages="keep",  # some pages were never saved
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw feeds as Bronze runs, then read the latest committed run of each.

    Returns the revenues Bronze snapshot; half-written runs (no commit marker)
    are never read.
    """
    store = tables.TableStore(spark, f"{_warehouse(spark)}/snapshots")
    run = tables.new_run_id()
    for name in ("revenues", "outlays", "cash_balance"):
        store.write(read_landed(spark, data_dir, name), f"bronze_{name}", run)
    return store.read("bronze_revenues")


# -- Loads and published models -----------------------------------------------

def _landed_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_landed(spark, data_dir, name) for name in FEEDS}


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight models and publish them under names that outlast the session; lists what they hold."""
    store = tables.TableStore(spark, f"{_warehouse(spark)}/models")
    return publishing.publish_models(store, _landed_feeds(spark, data_dir))


def monthly_load_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every monthly load: published with its row counts, or held by the quality gate.

    Loads that wait together are applied in one step, which makes a first backfill one pass over the feeds.
    """
    publisher = monthly.LoadPublisher(_merge_store(spark, "monthly_load_publish", data_dir))
    publisher.publish(_landed_feeds(spark, data_dir))
    return publisher.outcomes()


def withdraw_load(spark: SparkSession, data_dir: str, load: dt.datetime | None = None) -> DataFrame:
    """Monthly figures that change if one load, by default the latest, is taken out of Silver and Gold."""
    store = tables.TableStore(spark, f"{_warehouse(spark)}/withdrawals")
    return monthly.withdraw_load(store, read_landed(spark, data_dir, "revenues"), read_landed(spark, data_dir, "outlays"), load)


def totals_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fiscal year's net-cost and operations total as it was known after each load."""
    return _union([restatements.totals_as_of_load(read_landed(spark, data_dir, s.name), s) for s in (REVENUES, OUTLAYS)])


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far restatements moved each department's yearly net cost."""
    return restatements.restatement_impact(read_landed(spark, data_dir, "revenues"), REVENUES)


def conformed_department_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net cost per department, spelling variants of its name merged."""
    return restatements.conformed_costs(read_landed(spark, data_dir, "revenues"), REVENUES, profiling.fold_names_udf())


def page_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page request of a full ingest, and whether saved pages already answer it."""
    return requests.page_requests(read_landed(spark, data_dir, "api_pages"), read_landed(spark, data_dir, "feed_config"))


def resume_ingest(spark: SparkSession, data_dir: str, stop: dt.datetime | None = None) -> DataFrame:
    """Finish an ingest that was cut off at ``stop``, asking only for pages that were not saved.

    There is no live service next to the landed tables, so the fetches saved later answer the requests.
    """
    api_pages, config = read_landed(spark, data_dir, "api_pages"), read_landed(spark, data_dir, "feed_config")
    until = F.lit(stop) if stop else requests.middle_of(pg.configured_pages(api_pages, config))
    ingest = requests.ResumedIngest(_merge_store(spark, "resume_ingest", data_dir), config)
    ingest.save(api_pages.where(F.col("fetched_at") <= until))
    ingest.save(api_pages.where(F.col("fetched_at") > until))  # pages saved before are left as they are
    outcomes = requests.resume_outcomes(api_pages, config, until)
    ingest.land(outcomes.where("outcome = 'failed'"))
    return outcomes


def upsert_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every record's latest amount by month, and report what each load inserted, updated and changed."""
    store = _merge_store(spark, "upsert_touched_months", data_dir)
    reports = []
    for spec in FEEDS.values():
        upsert = merges.MonthlyUpsert(store, spec)
        upsert.apply(read_landed(spark, data_dir, spec.name))
        report = upsert.report()
        if report is not None:
            reports.append(report.select(F.lit(spec.name).alias("feed"), "*"))
    if reports:
        return _union(reports)
    return spark.createDataFrame([], "feed string, _ingested_at timestamp, period_start_date date, inserted bigint, "
                                     "updated bigint, amount_change decimal(38,4)")


def streaming_backfill_facts(spark: SparkSession, data_dir: str, newest_first: bool = True, deliveries: int = 3) -> DataFrame:
    """Monthly figures from raw feeds that arrive as a stream with, by default, the newest loads first."""
    root = state_folder(spark, "streaming_backfill_facts", data_dir)
    store, parts = tables.TableStore(spark, f"{root}/tables"), []
    for spec in (REVENUES, OUTLAYS):
        raw, arrivals = read_landed(spark, data_dir, spec.name), f"arrivals_{spec.name}"
        for _ in backfill.deliver_loads(raw, store, arrivals, deliveries, newest_first):
            stream = srollups.file_stream(spark, store.table_path(arrivals), raw.schema)
            srollups.run_to_end(backfill.figures_stream(stream, spec, store), f"{root}/checkpoint_{spec.name}")
        figures = backfill.monthly_figures(spec, store).latest()
        if figures is not None:
            parts.append(figures.select(F.lit(spec.name).alias("feed"), *backfill.FIGURE, "amount", "records"))
    if parts:
        return _union(parts)
    return spark.createDataFrame([], "feed string, period_start_date date, fiscal_year bigint, name string, line_item string, "
                                     "amount decimal(28,4), records bigint")


# -- What rejections, restatements and repairs change ---------------------------

def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per feed, load and reason."""
    return _each_feed(spark, data_dir, impact.quarantine_summary)


def cash_position_changes(spark: SparkSession, data_dir: str, threshold: str = "0.10") -> DataFrame:
    """Month-over-month change of each account's cash position; changes beyond the threshold are flagged."""
    return cash.cash_position_changes(cash.cash_month_end_asof(_cash_history(spark, data_dir)), Decimal(threshold))


def figure_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loads and sources behind every monthly figure; the row-by-row links are stored as ``figure_rows_<feed>``."""
    parts = []
    for spec in (REVENUES, OUTLAYS):
        links = stored_table(spark, impact.figure_rows(read_landed(spark, data_dir, spec.name), spec), f"figure_rows_{spec.name}")
        parts.append(impact.figure_lineage(links))
    return _union(parts)


def recover_undated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals that change when dates are taken from the calendar fields where ``record_date`` doesn't parse.

    The repaired rows are stored as ``repaired_<feed>``.
    """
    parts = []
    for spec in (REVENUES, OUTLAYS):
        raw = read_landed(spark, data_dir, spec.name)
        stored_table(spark, impact.repaired_rows(raw), f"repaired_{spec.name}")
        parts.append(impact.repaired_months(raw, spec))
    return _union(parts)


def refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a full refresh from the saved pages would add, remove and change; stores the records concerned.

    The pages are landed in a folder of their own, so the stored tables stay as they are.
    """
    store, run, parts = tables.TableStore(spark, tables.scratch_folder(spark, "refresh_impact")), tables.new_run_id(), []
    refresh.ingest(store, read_landed(spark, data_dir, "api_pages"), read_landed(spark, data_dir, "feed_config"), run)
    for name, spec in FEEDS.items():
        compared = impact.compared_records(silver(spark, data_dir, name, HISTORY),
                                           cleaning.clean_feed(store.read(f"bronze_{name}", run), spec, HISTORY), spec)
        store.write(compared, f"compared_{name}", run)
        compared = store.read(f"compared_{name}", run)
        stored_table(spark, compared.where("status <> 'unchanged'"), f"refresh_changes_{name}")
        parts.append(impact.changes_by_year(compared, spec))
    return _union(parts)
