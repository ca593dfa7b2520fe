"""Monthly loads: each passes its own quality gate, and a bad one can be taken out again.

``LoadPublisher`` lets good loads into Silver and Gold and keeps bad ones aside.
``withdraw_load`` shows, and stores, what would be left had a load never landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import month_start
from ledgerspark.operators import cleaning
from ledgerspark.operators.merges import InsertOnlyMerge
from ledgerspark.plans import refresh
from ledgerspark.plans.specs import FEEDS, FISCAL_YEAR_MAX, FISCAL_YEAR_MIN, HISTORY, ORDER_COLUMN, OUTLAYS, REVENUES, FeedSpec
from ledgerspark.sources.tables import TableStore, new_run_id

OUTCOMES = "load_outcomes"
OUTCOME_COLUMNS = ["_ingested_at", "published", "failed_tables", *(f"{name}_rows" for name in FEEDS), "periods_touched"]
_OUTCOME_SCHEMA = ("_ingested_at timestamp, published boolean, failed_tables array<string>, "
                   + ", ".join(f"{name}_rows bigint" for name in FEEDS) + ", periods_touched bigint, run string")


def _loads(column: str, loads: list[dt.datetime]) -> Column:
    return F.col(column).isin(loads) if loads else F.lit(False)


class LoadPublisher:
    """Applies loads in order of time, each with a verdict of its own.

    A load is all raw rows of the three feeds with one ``_ingested_at``.  It is
    held if a complete row of it has a fiscal year out of bounds: then none of
    its rows enters, and they are kept in ``held_<feed>``.  The rows of other
    loads enter the feeds' Silver tables unless their key is already there.

    The outcome of a step's loads is written last.  A restart after a stop begins
    with the first load without an outcome; rows that had already entered stay
    and are counted from their lineage, so nothing enters or counts twice.
    """

    def __init__(self, store: TableStore, low: int = FISCAL_YEAR_MIN, high: int = FISCAL_YEAR_MAX):
        self.store, self.low, self.high = store, low, high
        self.merges = {n: InsertOnlyMerge(store, f"silver_{n}", s, list(s.history_keys)) for n, s in FEEDS.items()}

    def _outcomes(self) -> DataFrame:
        if self.store.exists(OUTCOMES):
            return self.store.read(OUTCOMES)
        return self.store.spark.createDataFrame([], _OUTCOME_SCHEMA)

    def outcomes(self) -> DataFrame:
        return self._outcomes().select(*OUTCOME_COLUMNS)

    def held_rows(self, feed: str) -> DataFrame | None:
        """Raw rows of the held loads of a feed, or None if no load was held."""
        runs = [r[0] for r in self._outcomes().where("not published").select("run").distinct().collect()]
        parts = [self.store.read(f"held_{feed}", run) for run in sorted(runs)]
        held = parts[0] if parts else None
        for part in parts[1:]:
            held = held.unionByName(part, allowMissingColumns=True)
        return held

    def publish(self, raw: dict[str, DataFrame], loads_per_step: int | None = None) -> list[list[dt.datetime]]:
        """Apply all loads without an outcome, together or ``loads_per_step`` at a time; the result is the same."""
        landed = None
        for df in raw.values():
            part = df.select("_ingested_at").distinct()
            landed = part if landed is None else landed.union(part)
        done = {r[0] for r in self._outcomes().select("_ingested_at").collect()}
        pending = sorted({r[0] for r in landed.distinct().collect()} - done)
        size = loads_per_step or max(1, len(pending))
        steps = [pending[i:i + size] for i in range(0, len(pending), size)]
        for loads in steps:
            self._step(raw, loads)
        return steps

    def _failures(self, raw: dict[str, DataFrame], loads: list[dt.datetime]) -> dict[dt.datetime, list[str]]:
        out_of_bounds = None
        for name, spec in FEEDS.items():
            rows = cleaning.complete_rows(raw[name].where(_loads("_ingested_at", loads)), spec)
            bad = rows.where(~F.col("fiscal_year").between(self.low, self.high)).select("_ingested_at", F.lit(name).alias("feed"))
            out_of_bounds = bad if out_of_bounds is None else out_of_bounds.union(bad)
        failed: dict[dt.datetime, list[str]] = {}
        for load, feed in sorted(map(tuple, out_of_bounds.distinct().collect())):
            failed.setdefault(load, []).append(feed)
        return failed

    def _step(self, raw: dict[str, DataFrame], loads: list[dt.datetime]) -> None:
        run, failed = new_run_id(), self._failures(raw, loads)
        if failed:
            for name, df in raw.items():
                self.store.write(df.where(_loads("_ingested_at", list(failed))), f"held_{name}", run)
        good = [t for t in loads if t not in failed]
        entered = {}
        if good:
            for name, merge in self.merges.items():
                merge.apply(raw[name].where(_loads("_ingested_at", good)))
            entered = {r["_ingested_at"]: r for r in self._entered(good).collect()}
        if entered:
            refresh.store_marts(self.store, run, HISTORY, self.merges["revenues"].table(), self.merges["outlays"].table())
        rows = [tuple(r) for r in self._outcomes().collect()]
        for t in loads:
            counts = [entered[t][c] if t in entered else 0 for c in OUTCOME_COLUMNS[3:]]
            rows.append((t, t not in failed, failed.get(t, []), *counts, run))
        self.store.write(self.store.spark.createDataFrame(rows, _OUTCOME_SCHEMA).coalesce(1), OUTCOMES, run)

    def _entered(self, loads: list[dt.datetime]) -> DataFrame:
        """Rows that came in with each load, by feed, and the periods of its revenues and outlays."""
        parts = None
        for name, merge in self.merges.items():
            period = F.struct(month_start("date").alias("month"), "fiscal_year")
            part = merge.table().where(_loads("_ingested_at", loads)).select(
                "_ingested_at", F.lit(name).alias("feed"), F.when(F.lit(name != "cash_balance"), period).alias("period"))
            parts = part if parts is None else parts.unionByName(part)
        return parts.groupBy("_ingested_at").agg(
            *[F.count_if(F.col("feed") == name).alias(f"{name}_rows") for name in FEEDS],
            F.count_distinct("period").alias("periods_touched"))


def _first_rows(raw: DataFrame, spec: FeedSpec, withdrawn: Column) -> DataFrame:
    """Per record, the row that counts now and the one that counts without the withdrawn load (else NULL).

    Both are minima by load position, which combine before the shuffle however often a record repeats.
    """
    row = F.struct(ORDER_COLUMN, *[c for c in spec.silver_columns if c not in spec.history_keys])
    return cleaning.complete_rows(raw, spec).groupBy(*spec.history_keys).agg(
        F.min(row).alias("before"), F.min(F.when(~withdrawn, row)).alias("after"))


def withdraw_load(store: TableStore, revenues: DataFrame, outlays: DataFrame, load: dt.datetime | None = None) -> DataFrame:
    """Every monthly figure that changes if ``load`` (by default the latest) is taken out.

    A record that this load brought first falls to its next row, if another load
    repeats or restates it.  Silver, the dimension and both facts are stored as
    two runs, before and after the withdrawal; the newer one is without the load.
    """
    feeds = {REVENUES: revenues, OUTLAYS: outlays}
    if load is None:
        latest = revenues.select("_ingested_at").union(outlays.select("_ingested_at")).agg(F.max("_ingested_at"))
        withdrawn = F.col("_ingested_at") == latest.scalar()
    else:
        withdrawn = F.col("_ingested_at") == F.lit(load)
    runs = {"before": new_run_id()}
    runs["after"] = new_run_id()
    records = {}
    for spec, raw in feeds.items():
        store.write(_first_rows(raw, spec, withdrawn), f"records_{spec.name}", runs["after"])
        records[spec] = store.read(f"records_{spec.name}", runs["after"])
    for side, run in runs.items():
        for spec, df in records.items():
            kept = df.where(F.col(side).isNotNull()).select(
                *[F.col(c) if c in spec.history_keys else F.col(f"{side}.{c}") for c in spec.silver_columns])
            store.write(kept, f"silver_{spec.name}", run)
        refresh.store_marts(store, run, HISTORY, store.read("silver_revenues", run), store.read("silver_outlays", run))
    changes = None
    for spec, df in records.items():
        names = [F.col(c).alias(n) for c, n in zip(spec.name_columns, ("name", "line_item"))]
        group = [month_start("date").alias("period_start_date"), F.col("fiscal_year"), *names]
        groups = df.groupBy(*group).agg(
            *[F.sum(f"{side}.{spec.amount_column}").cast("decimal(28,4)").alias(f"amount_{side}") for side in runs],
            *[F.count(side).alias(f"rows_{side}") for side in runs])
        part = groups.where(~F.col("amount_before").eqNullSafe(F.col("amount_after")) | (F.col("rows_before") != F.col("rows_after")))
        if spec is REVENUES:
            part = part.withColumn("line_item", F.lit(None).cast("string"))
        part = part.select(F.lit(spec.name).alias("feed"), "period_start_date", "fiscal_year", "name", "line_item",
                           "amount_before", "amount_after", "rows_before", "rows_after")
        changes = part if changes is None else changes.unionByName(part)
    return changes
