"""Streaming first-seen deduplication across micro-batches, in the JVM.

Spark's built-in streaming ``dropDuplicates`` keeps an arbitrary row when one
micro-batch holds several rows of a key, but here the earliest row (smallest
load position) must win.  Inside ``foreachBatch`` each batch is a static
DataFrame, so:

1. the batch keeps its first row per key (``row_number() = 1``, limited
   before the shuffle);
2. keys already seen in earlier batches are removed with an anti-join
   against the stored seen-keys table.  That table is partitioned by the
   statement month of the key, and only the months present in the batch are
   read (partition pruning), so the lookup costs the touched months, not the
   whole history;
3. the new keys are written to ``seen/_month=<m>/batch_id=<n>/`` with
   dynamic partition overwrite.  A replayed batch (same id after a crash)
   ignores its own earlier output and overwrites exactly its partitions, so
   no key is lost or counted twice, and a batch lists only its months.

Rows must arrive in load order across batches, which a stream read in load
order guarantees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.sources.tables import TableStore

SEEN = "seen_keys"
_NO_MONTH = "none"


def _month_key(date_col: str) -> F.Column:
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit(_NO_MONTH))


@dataclass
class SeenKeys:
    """The keys already emitted by a stream, stored as ``_month=<m>/batch_id=<n>``."""

    store: TableStore
    keys: list[str]
    order: str
    date_col: str = "date"

    @property
    def path(self) -> str:
        return self.store.table_path(SEEN)

    def _existing(self, folders: list[str]) -> list[str]:
        spark = self.store.spark
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        out = []
        for f in folders:
            p = jvm.org.apache.hadoop.fs.Path(f)
            if p.getFileSystem(conf).exists(p):
                out.append(f)
        return out

    def _read(self, folders: list[str]) -> DataFrame | None:
        found = self._existing(folders)
        if not found:
            return None
        return self.store.spark.read.option("basePath", self.path).parquet(*found)

    def first_seen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose key has not been seen before, first row per key.

        The returned DataFrame is written as the batch's seen keys before it
        is returned, and read back, so callers get a stable, stored result.
        Only the month folders the batch touches are listed and read.
        """
        w = Window.partitionBy(*self.keys).orderBy(F.col(self.order))
        first = batch.withColumn("_k", F.row_number().over(w)).where("_k = 1").drop("_k")
        first = first.withColumn("_month", _month_key(self.date_col))
        months = [r["_month"] for r in first.select("_month").distinct().collect()]
        earlier = self._read([f"{self.path}/_month={m}" for m in months])
        if earlier is not None:
            e = earlier.where(F.col("batch_id") < batch_id).select(*[F.col(k).alias(f"_e_{k}") for k in self.keys])
            cond = F.lit(True)
            for k in self.keys:
                cond = cond & first[k].eqNullSafe(e[f"_e_{k}"])
            first = first.join(e, cond, "left_anti")
        # dynamic overwrite replaces exactly this batch's partitions, so a replay is idempotent
        (first.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_month", "batch_id").parquet(self.path))
        mine = self._read([f"{self.path}/_month={m}/batch_id={batch_id}" for m in months])
        if mine is None:
            return batch.sparkSession.createDataFrame([], batch.schema)
        return mine.drop("_month", "batch_id")
