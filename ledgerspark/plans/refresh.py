"""End-to-end refresh: land pages, clean, gate, build and publish Gold.

Every stage writes its output as a new run of a table in a
:class:`~ledgerspark.sources.tables.TableStore` and the next stage reads that
run back.  Written tables cut the lineage (a lost executor recomputes from
the last written table, not from the API pages) and make every step
restartable.  Row counts come from ``Observation`` metrics filled by the
writes themselves, so no extra pass is spent on counting.

The quality gate runs on the stored Silver tables before any Gold write; a
failure raises :class:`~ledgerspark.operators.quality.QualityGateError` and
leaves the previous Gold runs as the newest committed ones.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import cleaning, quality
from ledgerspark.operators.quality import Rule
from ledgerspark.plans import models
from ledgerspark.plans.specs import FEEDS, PARITY
from ledgerspark.sources import pages as pg
from ledgerspark.sources.tables import TableStore, new_run_id, publish_view

log = logging.getLogger(__name__)

DEFAULT_SOURCE = "statements_api"
LANDING = "bronze_landing"
GOLD_COMMITS = "_gold_commits"


def default_load_time(api_pages: DataFrame) -> Column:
    """The latest fetch time of the saved pages, so reruns stamp the same time."""
    return api_pages.agg(F.max("fetched_at")).scalar()


@dataclass
class IngestResult:
    run_id: str
    counts: dict[str, int]
    keys: dict[str, list[str]]


def ingest(store: TableStore, api_pages: DataFrame, feed_config: DataFrame, run_id: str,
           ingested_at: Column | None = None, source: str = DEFAULT_SOURCE) -> IngestResult:
    """Land every configured feed and fiscal year into one raw table per feed.

    The selected records are written once to a landing table (one pass over
    the pages; an undecodable selected page fails the job before anything is
    committed), then each feed table is written from it with one text column
    per record key seen in that feed.
    """
    stamp = ingested_at if ingested_at is not None else default_load_time(api_pages)
    recs = pg.landed_records(api_pages, feed_config)
    landing = recs.select(
        *[c for c in recs.columns if c not in ("fetched_at",)],
        stamp.cast("timestamp").alias("_ingested_at"),
        F.lit(source).alias("_source"),
    )
    store.write(landing, LANDING, run_id)
    landed = store.read(LANDING, run_id)
    keys = pg.record_keys(landed)
    counts: dict[str, int] = {}
    amounts = {r["feed"]: r["amount_field"] for r in feed_config.select("feed", "amount_field").collect()}
    for feed in sorted(amounts):
        # A feed without records gets an empty table with the declared columns.
        feed_keys = keys.get(feed) or [*pg.RECORD_COLUMNS, amounts[feed], *pg.TRAILING_COLUMNS]
        table = pg.feed_table(landed, feed, feed_keys, F.col("_ingested_at"), F.col("_source"))
        obs = Observation(f"bronze_{feed}")
        store.write(table.observe(obs, F.count(F.lit(1)).alias("rows")), f"bronze_{feed}", run_id)
        counts[f"bronze_{feed}"] = int(obs.get["rows"])
    return IngestResult(run_id, counts, keys)


def landed_bronze_rows(store: TableStore, run_id: str) -> DataFrame:
    """The landing table of a run in the Bronze record layout."""
    landed = store.read(LANDING, run_id)
    return pg.bronze_rows(landed, F.col("_ingested_at"), F.col("_source"))


@dataclass
class CleanCounts:
    """Row counts of one cleaning, filled by the write of its Silver table."""

    table_name: str
    rows_in: int
    rows_incomplete: int
    rows_duplicate: int
    rows_out: int


def clean_and_store(store: TableStore, raw: DataFrame, spec, profile: str, run_id: str,
                    table: str | None = None) -> CleanCounts:
    """Clean one raw feed and write it as a new Silver run, counting as it writes.

    One pass: the observations on the conformed rows (rows in, incomplete)
    and on the kept rows (rows out) are filled by the write itself.
    """
    obs_in = Observation(f"in_{spec.name}_{run_id}")
    obs_out = Observation(f"out_{spec.name}_{run_id}")
    conformed = cleaning.conform(raw, spec).observe(
        obs_in,
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col(cleaning.COMPLETE)).alias("rows_incomplete"),
    )
    kept = cleaning.keep_first(conformed.where(F.col(cleaning.COMPLETE)), spec.dedup_keys(profile))
    silver = kept.select(*spec.silver_columns).observe(obs_out, F.count(F.lit(1)).alias("rows_out"))
    store.write(silver, table or f"silver_{spec.name}", run_id)
    rows_in = int(obs_in.get["rows_in"])
    incomplete = int(obs_in.get["rows_incomplete"])
    out = int(obs_out.get["rows_out"])
    counts = CleanCounts(spec.name, rows_in, incomplete, rows_in - incomplete - out, out)
    log.info("cleaned %s: in=%d incomplete=%d duplicate=%d out=%d", spec.name, rows_in, incomplete,
             counts.rows_duplicate, out)
    return counts


def clean_and_audit(store: TableStore, run_id: str, profile: str = PARITY,
                    bronze_prefix: str = "bronze_") -> tuple[dict[str, int], DataFrame]:
    """Clean each stored Bronze table into Silver; return row counts and the audit."""
    counts: dict[str, int] = {}
    audit_rows = []
    for name, spec in FEEDS.items():
        c = clean_and_store(store, store.read(f"{bronze_prefix}{name}", run_id), spec, profile, run_id)
        counts[f"silver_{name}"] = c.rows_out
        audit_rows.append((c.table_name, c.rows_in, c.rows_incomplete, c.rows_duplicate, c.rows_out))
    audit = store.spark.createDataFrame(
        audit_rows, "table_name string, rows_in bigint, rows_incomplete bigint, rows_duplicate bigint, rows_out bigint"
    )
    store.write(audit, "row_audit", run_id)
    return counts, audit


def gate(store: TableStore, run_id: str, rules: list[Rule] | None = None) -> DataFrame:
    """Validate the stored Silver tables of a run and raise if any fails."""
    tables = {name: store.read(f"silver_{name}", run_id) for name in FEEDS}
    verdicts = quality.gate_verdicts(quality.validation_report(tables, rules or quality.fiscal_year_rules()))
    quality.enforce_gate(verdicts)
    return verdicts


def store_marts(store: TableStore, run_id: str, profile: str, revenues: DataFrame, outlays: DataFrame) -> dict[str, int]:
    """Write the dimension and both facts over stored Silver tables as one run; returns their row counts.

    The dimension is written first and read back, so both facts reuse the
    stored copy and the broadcast decision uses its exact row count.
    """
    staged = models.stg_revenues(revenues), models.stg_outlays(outlays)
    counts: dict[str, int] = {}

    def write(df: DataFrame, name: str) -> None:
        obs = Observation(name)
        store.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), name, run_id)
        counts[name] = int(obs.get["rows"])

    write(models.fiscal_periods(*staged, profile), "dim_fiscal_period")
    dim = store.read("dim_fiscal_period", run_id)
    write(models.revenue_fact(models.revenues_monthly(staged[0]), dim, profile, counts["dim_fiscal_period"]), "fct_revenue")
    write(models.outlays_fact(models.outlays_by_category(staged[1]), dim, profile, counts["dim_fiscal_period"]), "fct_outlays")
    return counts


def build_gold(store: TableStore, run_id: str, profile: str = PARITY) -> dict[str, int]:
    """Build, store and publish the Gold models of a run.

    Staging and intermediate models are published as views of this session.
    Cash positions feed no mart; their view is left out if the run has none.
    """
    silver = {name: store.read(f"silver_{name}", run_id) for name in FEEDS if run_id in store.runs(f"silver_{name}")}
    counts = store_marts(store, run_id, profile, silver["revenues"], silver["outlays"])
    store.write_marker(GOLD_COMMITS, run_id, profile)
    # Only now, so that views never mix a new run with the marts of an old one.
    staged = {f"stg_{name}": models.stage(df, FEEDS[name]) for name, df in silver.items()}
    monthly = {"int_revenues_monthly": models.revenues_monthly(staged["stg_revenues"]),
               "int_outlays_by_category": models.outlays_by_category(staged["stg_outlays"])}
    for name, df in {**staged, **monthly}.items():
        publish_view(df, name)
    for name in counts:
        publish_view(store.read(name, run_id), name)
    return counts


def latest_gold_run(store: TableStore) -> str | None:
    """Newest run whose three marts were all written."""
    commits = store.markers(GOLD_COMMITS)
    return commits[-1] if commits else None


def full_refresh(spark: SparkSession, root: str, api_pages: DataFrame, feed_config: DataFrame,
                 profile: str = PARITY, ingested_at: Column | None = None, source: str = DEFAULT_SOURCE,
                 rules: list[Rule] | None = None, run_id: str | None = None) -> DataFrame:
    """Run ingest, clean, gate and Gold; return ``table_name, row_count`` of written tables."""
    store = TableStore(spark, root)
    run = run_id or new_run_id()
    ingested = ingest(store, api_pages, feed_config, run, ingested_at, source)
    silver_counts, _ = clean_and_audit(store, run, profile)
    gate(store, run, rules)
    gold_counts = build_gold(store, run, profile)
    rows = [(n, c) for n, c in {**ingested.counts, **silver_counts, **gold_counts}.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")

