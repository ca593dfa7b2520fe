"""Incremental maintenance of stored tables, one load (or batch of loads) at a time.

A *load* is the set of raw rows sharing one ``_ingested_at``.  Each table
below keeps, next to its rows, the list of loads already applied, written in
the same run of a :class:`~ledgerspark.sources.tables.TableStore`:

* the rows are written first, the applied-load list last, and a run counts
  only once its applied-load list is committed;
* a restart reads the newest committed run and continues with the first
  load not in its list;
* applying a load that is already listed is a no-op.

Pending loads can be applied one at a time or several per step; the
operators are written so that one step over loads ``L1..Ln`` gives the same
table as ``n`` single-load steps.  The list of loads is the only thing that
reaches the driver; it is bounded by the number of loads, not by rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.operators import cleaning
from ledgerspark.plans.specs import ORDER_COLUMN, FeedSpec
from ledgerspark.sources.months import MONTH, MonthTable, month_of, months_in
from ledgerspark.sources.tables import TableStore, new_run_id

APPLIED = "applied_loads"


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"{prefix}{k}"])
    return cond


def _renamed_keys(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys])


@dataclass
class LoadLog:
    """Applied loads of an incrementally maintained table."""

    store: TableStore
    name: str

    def latest(self) -> str | None:
        return self.store.latest_run(f"{self.name}__{APPLIED}")

    def _entries(self) -> list[tuple]:
        run = self.latest()
        if run is None:
            return []
        return [(r["_ingested_at"], r["run"]) for r in self.store.read(f"{self.name}__{APPLIED}", run).collect()]

    def applied(self) -> list:
        return [t for t, _ in self._entries()]

    def committed_runs(self) -> list[str]:
        """Runs whose step finished: their loads are in the applied list."""
        return sorted({r for _, r in self._entries()})

    def pending(self, raw: DataFrame) -> list:
        """Loads present in ``raw`` and not yet applied, oldest first."""
        done = set(self.applied())
        loads = [r["_ingested_at"] for r in raw.select("_ingested_at").distinct().collect()]
        return sorted(t for t in loads if t not in done)

    def commit(self, run_id: str, loads: list) -> None:
        """Record ``loads`` as applied by ``run_id``; written last, it commits the step."""
        spark = self.store.spark
        rows = sorted(set(self._entries()) | {(t, run_id) for t in loads})
        self.store.write(spark.createDataFrame(rows, "_ingested_at timestamp, run string").coalesce(1),
                         f"{self.name}__{APPLIED}", run_id)


def _batches(loads: list, loads_per_step: int | None) -> list[list]:
    if not loads:
        return []
    step = loads_per_step or len(loads)
    return [loads[i:i + step] for i in range(0, len(loads), step)]


class InsertOnlyMerge:
    """Insert cleaned rows whose key is absent; never update (first value wins).

    Rows are appended per step under ``<name>/_month=<m>/run=<id>/`` (statement
    month first), so a step lists and reads only the months its batch touches
    and costs the batch plus a key lookup there, not a rewrite or a full read.
    A step's rows count once the applied-load list naming its run is
    committed; rows of an unfinished step are never read, and the retry
    writes under a new run.
    """

    def __init__(self, store: TableStore, name: str, spec: FeedSpec, keys: list[str]):
        self.store, self.name, self.spec, self.keys = store, name, spec, keys
        self.log = LoadLog(store, name)

    @property
    def path(self) -> str:
        return self.store.table_path(self.name)

    def _read(self, folders: list[str]) -> DataFrame | None:
        last = self.log.latest()
        if last is None:
            return None
        spark = self.store.spark
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        found = [f for f in folders if jvm.org.apache.hadoop.fs.Path(f).getFileSystem(conf).exists(
            jvm.org.apache.hadoop.fs.Path(f))]
        if not found:
            return None
        df = spark.read.option("basePath", self.path).parquet(*found)
        return df.where(F.col("run").cast("string").isin(self.log.committed_runs()))

    def _months(self) -> list[str]:
        spark = self.store.spark
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        return [st.getPath().getName()[len("_month="):] for st in fs.listStatus(p)
                if st.isDirectory() and st.getPath().getName().startswith("_month=")]

    def table(self) -> DataFrame:
        stored = self._read([f"{self.path}/_month={m}" for m in self._months()])
        if stored is None:
            return self.store.spark.createDataFrame([], cleaning_schema(self.spec))
        return stored.select(*self.spec.silver_columns)

    def apply(self, raw: DataFrame, loads_per_step: int | None = None) -> list[list]:
        """Apply all pending loads of ``raw``; returns the load batches applied."""
        done = []
        for batch in _batches(self.log.pending(raw), loads_per_step):
            rows = cleaning.complete_rows(raw.where(F.col("_ingested_at").isin(batch)), self.spec)
            # earliest load wins, then the smallest load position within it
            w = Window.partitionBy(*self.keys).orderBy(F.col("_ingested_at"), F.col(ORDER_COLUMN))
            first = rows.withColumn("_k", F.row_number().over(w)).where("_k = 1").drop("_k")
            first = first.withColumn("_month", month_of("date"))
            months = [r["_month"] for r in first.select("_month").distinct().collect()]
            stored = self._read([f"{self.path}/_month={m}" for m in months])
            new = first
            if stored is not None:
                existing = _renamed_keys(stored, self.keys, "_e_")
                new = first.join(existing, _null_safe_on(first, existing, self.keys, "_e_"), "left_anti")
            run = new_run_id()
            (new.select(*self.spec.silver_columns, "_month").withColumn("run", F.lit(run))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_month", "run").parquet(self.path))
            self.log.commit(run, batch)
            done.append(batch)
        return done


def cleaning_schema(spec: FeedSpec) -> str:
    types = {"date": "date", "fiscal_year": "bigint", spec.amount_column: "decimal(18,4)"}
    cols = [("_ingested_at", "timestamp"), ("_source", "string")] + [(c, types.get(c, "string")) for c in spec.columns]
    return ", ".join(f"{n} {t}" for n, t in cols)


def latest_values(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per key, the payload of the row with the largest load position, and the row count."""
    g = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload], F.col(ORDER_COLUMN)), F.col(ORDER_COLUMN)).alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )
    return g.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload + [ORDER_COLUMN]], "versions")


class UpsertMerge:
    """Update or insert by key: a later row (larger load position) replaces the value.

    Each step rewrites the months it touches: their stored rows and the
    batch's per-key latest rows are unioned and reduced per key with ``max_by``
    on the load position, counts summed.  That reduction is associative, which
    is why one step over many loads equals many steps.  ``keys`` holds ``date``.
    """

    def __init__(self, store: TableStore, name: str, spec: FeedSpec, keys: list[str]):
        self.store, self.name, self.spec, self.keys = store, name, spec, keys
        self.log, self.months = LoadLog(store, name), MonthTable(store, name)
        self.payload = [c for c in spec.silver_columns if c not in keys]
        self.schema = StructType.fromDDL(f"{cleaning_schema(spec)}, {ORDER_COLUMN} bigint, versions bigint")

    def table(self) -> DataFrame:
        return self.months.read(self.log.latest(), self.schema).drop(ORDER_COLUMN)

    def apply(self, raw: DataFrame, loads_per_step: int | None = None) -> list[list]:
        done = []
        for batch in _batches(self.log.pending(raw), loads_per_step):
            rows = cleaning.complete_rows(raw.where(F.col("_ingested_at").isin(batch)), self.spec)
            fresh, previous = latest_values(rows, self.keys, self.payload), self.log.latest()
            touched = months_in(rows)
            merged = self.months.read(previous, self.schema, touched).unionByName(fresh)
            out = merged.groupBy(*self.keys).agg(
                F.max_by(F.struct(*[F.col(c) for c in self.payload], F.col(ORDER_COLUMN)), F.col(ORDER_COLUMN)).alias("_l"),
                F.sum("versions").cast("bigint").alias("versions"),
            ).select(*self.keys, *[F.col(f"_l.{c}").alias(c) for c in self.payload + [ORDER_COLUMN]], "versions")
            run = new_run_id()
            self.months.replace(out, run, previous, touched)
            self.log.commit(run, batch)
            done.append(batch)
        return done


class MonthlyUpsert:
    """Latest amount per record, stored by month, with every replaced row and a report per load.

    A load's last row of a record is inserted if the record is new, and replaces
    the stored row if the amount differs; else the stored row stays, lineage
    included.  A step lines up a record's stored row and its rows of the pending
    loads, so many loads at once leave the same rows and reports as one by one.
    Only months with an insertion or replacement are written anew.
    """

    def __init__(self, store: TableStore, spec: FeedSpec):
        self.store, self.spec, self.keys = store, spec, list(spec.history_keys)
        self.name = f"latest_{spec.name}"
        self.log, self.months = LoadLog(store, self.name), MonthTable(store, self.name)
        self.schema = StructType.fromDDL(cleaning_schema(spec))

    def table(self) -> DataFrame:
        return self.months.read(self.log.latest(), self.schema)

    def _runs(self, name: str) -> DataFrame | None:
        parts = [self.store.read(name, run) for run in self.log.committed_runs()]
        out = parts[0] if parts else None
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def replaced(self) -> DataFrame | None:
        """Rows that a later load replaced, with that load as ``replaced_at``; None before the first step."""
        return self._runs(f"{self.name}__replaced")

    def report(self) -> DataFrame | None:
        """Per load and month: records inserted and updated, and by how much the month's total changed."""
        return self._runs(f"{self.name}__report")

    def apply(self, raw: DataFrame, loads_per_step: int | None = None) -> list[list]:
        steps = _batches(self.log.pending(raw), loads_per_step)
        for loads in steps:
            self._step(cleaning.complete_rows(raw.where(F.col("_ingested_at").isin(loads)), self.spec), loads)
        return steps

    def _step(self, rows: DataFrame, loads: list) -> None:
        columns, amount, previous, run = self.spec.silver_columns, self.spec.amount_column, self.log.latest(), new_run_id()
        payload = F.struct(ORDER_COLUMN, *[c for c in columns if c not in (*self.keys, "_ingested_at")])
        fresh = rows.groupBy(*self.keys, "_ingested_at").agg(F.max(payload).alias("_r")).select(
            *[c if c in (*self.keys, "_ingested_at") else F.col(f"_r.{c}") for c in columns], F.lit(False).alias("_stored"))
        stored = self.months.read(previous, self.schema, months_in(rows)).withColumn("_stored", F.lit(True))
        along = Window.partitionBy(*self.keys).orderBy(F.desc("_stored"), "_ingested_at")
        lined_up = stored.unionByName(fresh).withColumn("_was", F.lag(amount).over(along))
        valid = lined_up.where("_stored or _was is null or _was <> " + amount).withColumn("replaced_at", F.lead("_ingested_at").over(along))
        self.store.write(valid, f"{self.name}__step", run)
        valid = self.store.read(f"{self.name}__step", run)
        changes = valid.where("not _stored")
        changed = months_in(changes)
        current = valid.where(F.col("replaced_at").isNull() & month_of("date").isin(changed)).select(*columns)
        self.months.replace(current, run, previous, changed)
        self.store.write(valid.where("replaced_at is not null").select(*columns, "replaced_at", month_of("date").alias(MONTH)),
                         f"{self.name}__replaced", run, partition_by=[MONTH])
        report = changes.groupBy("_ingested_at", F.trunc("date", "month").alias("period_start_date")).agg(
            F.count_if(F.col("_was").isNull()).alias("inserted"), F.count("_was").alias("updated"),
            F.sum(F.col(amount) - F.coalesce("_was", F.lit(0))).cast("decimal(38,4)").alias("amount_change"))
        self.store.write(report.coalesce(1), f"{self.name}__report", run)
        self.log.commit(run, loads)


# -- Versioned history (slowly changing, type 2) ----------------------------

VERSION_COLUMNS = ["version", "net_cost", "valid_from", "valid_to", "is_current"]
VERSION_TYPES = (", version int, net_cost decimal(18,4), valid_from timestamp, valid_to timestamp, is_current boolean, "
                 "_start_order bigint")


def amount_versions(rows: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """Versions of each key's amount: a new version at the first row and at each change.

    Rows are ordered by load position within a key; windows are partitioned
    by the record key, whose rows are the few restatements of one record.
    """
    w = Window.partitionBy(*keys).orderBy(ORDER_COLUMN)
    prev = F.lag(amount).over(w)
    flagged = rows.select(*keys, amount, ORDER_COLUMN, "_ingested_at",
                          F.when(prev.isNull() | (prev != F.col(amount)), 1).otherwise(0).alias("_start"))
    numbered = flagged.withColumn("version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = numbered.where(F.col("_start") == 1)
    wv = Window.partitionBy(*keys).orderBy("version")
    return starts.select(
        *keys,
        F.col("version").cast("int").alias("version"),
        F.col(amount).alias("net_cost"),
        F.col("_ingested_at").alias("valid_from"),
        F.lead("_ingested_at").over(wv).alias("valid_to"),
        F.lead("version").over(wv).isNull().alias("is_current"),
        F.col(ORDER_COLUMN).alias("_start_order"),
    )


class VersionHistory:
    """A stored type-2 history: closes the current version when a change arrives.

    Each step touches only the keys present in the batch: their open version
    is used as the seed for change detection, new versions are numbered on
    from it, and the open version gets its ``valid_to``.  Untouched keys are
    carried over unchanged.  The step rewrites the months of its rows only, so
    ``keys`` must hold ``date``.
    """

    def __init__(self, store: TableStore, name: str, spec: FeedSpec, keys: list[str]):
        self.store, self.name, self.spec, self.keys = store, name, spec, keys
        self.log, self.months = LoadLog(store, name), MonthTable(store, name)
        self.amount = spec.amount_column
        types = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(cleaning_schema(spec)).fields}
        self.schema = StructType.fromDDL(", ".join(f"{k} {types[k]}" for k in keys) + VERSION_TYPES)

    def table(self) -> DataFrame:
        return self.months.read(self.log.latest(), self.schema).select(*self.keys, *VERSION_COLUMNS)

    def apply(self, raw: DataFrame, loads_per_step: int | None = None) -> list[list]:
        done = []
        for batch in _batches(self.log.pending(raw), loads_per_step):
            rows = cleaning.complete_rows(raw.where(F.col("_ingested_at").isin(batch)), self.spec).select(
                *self.keys, self.amount, ORDER_COLUMN, "_ingested_at"
            )
            previous, touched = self.log.latest(), months_in(rows)
            if previous is None:
                out = amount_versions(rows, self.keys, self.amount)
            else:
                out = self._merge(self.months.read(previous, self.schema, touched), rows)
            run = new_run_id()
            self.months.replace(out, run, previous, touched)
            self.log.commit(run, batch)
            done.append(batch)
        return done

    def _merge(self, hist: DataFrame, rows: DataFrame) -> DataFrame:
        keys = self.keys
        touched = _renamed_keys(rows.select(*keys).distinct(), keys, "_t_")
        on = _null_safe_on(hist, touched, keys, "_t_")
        untouched = hist.join(touched, on, "left_anti")
        hist_touched = hist.join(touched, on, "left_semi")
        closed = hist_touched.where(~F.col("is_current"))
        current = hist_touched.where(F.col("is_current"))
        # The open version re-enters change detection as a seed row that sorts first.
        seed = current.select(*keys, F.col("net_cost").alias(self.amount), F.col("_start_order").alias(ORDER_COLUMN),
                              F.col("valid_from").alias("_ingested_at"), F.col("version").alias("_base"))
        fresh = rows.withColumn("_base", F.lit(None).cast("int"))
        both = seed.unionByName(fresh)
        w = Window.partitionBy(*keys).orderBy(ORDER_COLUMN)
        prev = F.lag(self.amount).over(w)
        flagged = both.withColumn("_start", F.when(prev.isNull() | (prev != F.col(self.amount)), 1).otherwise(0))
        # A key with an open version numbers on from it; a new key starts at 1.
        offset = F.coalesce(F.max("_base").over(Window.partitionBy(*keys)) - 1, F.lit(0))
        numbered = flagged.withColumn(
            "version", (offset + F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("int")
        )
        starts = numbered.where(F.col("_start") == 1)
        wv = Window.partitionBy(*keys).orderBy("version")
        reopened = starts.select(
            *keys, "version", F.col(self.amount).alias("net_cost"), F.col("_ingested_at").alias("valid_from"),
            F.lead("_ingested_at").over(wv).alias("valid_to"), F.lead("version").over(wv).isNull().alias("is_current"),
            F.col(ORDER_COLUMN).alias("_start_order"),
        )
        return untouched.unionByName(closed).unionByName(reopened)

