"""Monthly figures kept right while raw rows arrive in any order, the newest first if need be.

Of a record's rows the one landed first counts, even if it is delivered last.
Each batch compares its first row per record with the one counted so far.  An
earlier row takes its place: the figure changes by the difference.  A row that
is delivered again, or is later than the counted one, changes nothing.

Counted rows are stored as ``_month=<m>/batch_id=<n>``.  A batch reads only the
months it touches, and one that is replayed after a stop replaces exactly its own
folders and sees only those of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.functions.parsing import month_start
from ledgerspark.operators import cleaning
from ledgerspark.operators.merges import LoadLog
from ledgerspark.plans.specs import ORDER_COLUMN, REVENUES, FeedSpec
from ledgerspark.sources.files import is_folder
from ledgerspark.sources.months import MONTH, month_of, months_in
from ledgerspark.sources.tables import TableStore, new_run_id
from ledgerspark.streaming.rollups import RollupSink

FIGURE = ["period_start_date", "fiscal_year", "name", "line_item"]


class CountedRows:
    """The row that counts for every record so far."""

    def __init__(self, store: TableStore, spec: FeedSpec):
        self.store, self.spec, self.keys = store, spec, list(spec.history_keys)
        self.path = store.table_path(f"counted_{spec.name}")

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        found, spark = [f for f in folders if is_folder(self.store.spark, f)], self.store.spark
        if not found:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*found)

    def corrections(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Records whose counted row changes with this batch: its amount, and the one it replaces (or NULL)."""
        first = cleaning.complete_rows(batch, self.spec).groupBy(*self.keys).agg(
            F.min(F.struct(F.col(ORDER_COLUMN).alias("position"), F.col(self.spec.amount_column).alias("amount"))).alias("v")
        ).select(*self.keys, "v.*")
        made = first.withColumns({"replaced": F.lit(None).cast("decimal(18,4)"), "batch_id": F.lit(batch_id).cast("bigint"),
                                  MONTH: month_of("date")})
        months = months_in(first)
        counted = self._read([f"{self.path}/{MONTH}={m}" for m in months], made.schema).where(F.col("batch_id") < batch_id)
        counted = counted.groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(
            F.min(F.struct("position", "amount")).alias("was"))
        same = F.lit(True)
        for k in self.keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        changed = made.join(counted, same, "left").where("was is null or position < was.position")
        changed = changed.withColumn("replaced", F.col("was.amount")).select(*made.columns)
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH, "batch_id").parquet(self.path)
        return self._read([f"{self.path}/{MONTH}={m}/batch_id={batch_id}" for m in months], made.schema)


def monthly_figures(spec: FeedSpec, store: TableStore) -> RollupSink:
    """Where a feed's monthly figures are kept."""
    return RollupSink(store, f"figures_{spec.name}", FIGURE, {"amount": "decimal(28,4)"}, ["records"])


def figures_stream(stream: DataFrame, spec: FeedSpec, store: TableStore):
    """The writer that keeps a feed's monthly figures current from its raw rows."""
    counted, sink = CountedRows(store, spec), monthly_figures(spec, store)
    line_item = F.lit(None).cast("string") if spec is REVENUES else F.col("line_item")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = counted.corrections(batch, batch_id).withColumns(
            {"period_start_date": month_start("date"), "name": F.col(spec.name_columns[0]), "line_item": line_item})
        sink.fold(changed.groupBy(*FIGURE).agg(
            F.sum(F.col("amount") - F.coalesce("replaced", F.lit(0))).alias("amount"),
            F.count_if(F.col("replaced").isNull()).alias("records")), batch_id)

    return stream.writeStream.foreachBatch(handle)


def deliver_loads(raw: DataFrame, store: TableStore, name: str, deliveries: int, newest_first: bool = True):
    """Put a table's loads into the folder of a stream, a few at a time; yields after each delivery.

    Loads delivered before are left out, but the stream gets a turn at them first, in case it was stopped.  A
    delivery that was cut off is made again, which does no harm.
    """
    log = LoadLog(store, name)
    if log.latest():
        yield []
    loads = log.pending(raw)[::-1 if newest_first else 1]
    size = max(1, -(-len(loads) // deliveries))
    for i in range(0, len(loads), size):
        part = loads[i:i + size]
        raw.where(F.col("_ingested_at").isin(part)).write.mode("append").parquet(store.table_path(name))
        log.commit(new_run_id(), part)
        yield part
