"""Streaming monthly rollups over the raw feeds.

``revenues`` and ``outlays`` are read as file streams (new Parquet files in
the landing folder become micro-batches) and handed to ``foreachBatch``:

* the batch is cleaned and reduced to keys never seen before
  (:class:`~ledgerspark.streaming.dedup.SeenKeys`, all in the JVM);
* the batch's partial sums are unioned with the stored rollup and reduced
  per group, then written as a new run named after the batch id;
* a batch whose run already exists is skipped, so a batch replayed after a
  crash (same id, same rows) is not counted twice.

Checkpoints live in a folder under the session's shared work folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.functions.parsing import month_start
from ledgerspark.operators import cleaning
from ledgerspark.plans.specs import ORDER_COLUMN, FeedSpec
from ledgerspark.sources.tables import TableStore
from ledgerspark.streaming.dedup import SeenKeys

# A kept row is late when it lands more than this many days after the end of
# its statement month.
LATE_AFTER_DAYS = 92
_DAY_MICROS = 86_400_000_000


def batch_run_id(batch_id: int) -> str:
    """Run names that sort in batch order."""
    return f"batch-{batch_id:012d}"


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` as a stream, in file order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def is_late(date_col: str = "date", loaded_col: str = "_ingested_at", days: int = LATE_AFTER_DAYS):
    """Whether a row landed more than ``days`` after 00:00 UTC on the first day after its month."""
    next_month = F.add_months(month_start(date_col), 1)
    limit = F.unix_date(next_month).cast("bigint") * F.lit(_DAY_MICROS) + F.lit(days * _DAY_MICROS)
    return F.unix_micros(F.col(loaded_col)) > limit


@dataclass
class RollupSink:
    """Folds micro-batches of partial aggregates into a stored rollup table."""

    store: TableStore
    name: str
    keys: list[str]
    sums: dict[str, str]
    counts: list[str]

    def latest(self) -> DataFrame | None:
        run = self.store.latest_run(self.name)
        return None if run is None else self.store.read(self.name, run)

    def fold(self, partial: DataFrame, batch_id: int) -> None:
        run = batch_run_id(batch_id)
        if run in self.store.runs(self.name):
            return
        current = self.latest()
        both = partial if current is None else current.unionByName(partial)
        aggs = [F.sum(c).cast(t).alias(c) for c, t in self.sums.items()]
        aggs += [F.sum(c).cast("bigint").alias(c) for c in self.counts]
        self.store.write(both.groupBy(*self.keys).agg(*aggs), self.name, run)


def monthly_net_cost_stream(stream: DataFrame, spec: FeedSpec, store: TableStore) -> tuple[DataFrame, RollupSink]:
    """Wire the net-cost stream: clean, dedup, split late rows, fold per month and agency."""
    seen = SeenKeys(store, list(spec.history_keys), ORDER_COLUMN)
    sink = RollupSink(store, "monthly_net_cost", ["period_start_date", "agency_name"],
                      {"net_cost": "decimal(28,4)"}, ["rows", "late_rows"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = cleaning.complete_rows(batch, spec).select(*spec.silver_columns, ORDER_COLUMN)
        kept = seen.first_seen(rows, batch_id)
        flagged = kept.withColumn("_late", is_late()).withColumn("period_start_date", month_start("date"))
        late_path = f"{store.table_path('late_rows')}/{batch_run_id(batch_id)}"
        flagged.where("_late").drop("_late").write.mode("overwrite").parquet(late_path)
        partial = flagged.groupBy("period_start_date", "agency_name").agg(
            F.sum(F.when(~F.col("_late"), F.col("net_cost"))).alias("net_cost"),
            F.count_if(~F.col("_late")).alias("rows"),
            F.count_if(F.col("_late")).alias("late_rows"),
        )
        sink.fold(partial, batch_id)

    return stream.writeStream.foreachBatch(handle), sink


def outlays_rollup_stream(stream: DataFrame, spec: FeedSpec, store: TableStore) -> tuple[DataFrame, RollupSink]:
    """Wire the operations stream: clean, dedup, fold per month, year, account and line item."""
    seen = SeenKeys(store, list(spec.history_keys), ORDER_COLUMN)
    group = ["period_start_date", "fiscal_year", "account_name", "line_item"]
    sink = RollupSink(store, "outlays_rollup", group, {"consol_cost_amount": "decimal(28,4)"}, ["account_name_count"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = cleaning.complete_rows(batch, spec).select(*spec.silver_columns, ORDER_COLUMN)
        kept = seen.first_seen(rows, batch_id)
        partial = kept.select(
            month_start("date").alias("period_start_date"), "fiscal_year", F.col("account").alias("account_name"),
            "line_item", "consol_cost",
        ).groupBy(*group).agg(
            F.sum("consol_cost").alias("consol_cost_amount"), F.count(F.lit(1)).alias("account_name_count")
        )
        sink.fold(partial, batch_id)

    return stream.writeStream.foreachBatch(handle), sink


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def monthly_net_cost_result(sink: RollupSink) -> DataFrame:
    latest = sink.latest()
    return latest.select(
        "period_start_date", "agency_name",
        F.when(F.col("rows") > 0, F.col("net_cost")).cast("decimal(28,4)").alias("net_cost"),
        "rows", "late_rows",
    )


def outlays_rollup_result(sink: RollupSink) -> DataFrame:
    return sink.latest().select(
        "period_start_date", "fiscal_year", "account_name", "line_item", "consol_cost_amount", "account_name_count"
    )
