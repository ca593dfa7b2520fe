"""Continuous landing of saved API pages.

Saved fetches arrive as Parquet files; each micro-batch is decoded and split:

* status-200 fetches whose body decodes are exploded into records and
  appended to the record log, partitioned by feed (one raw table per feed);
* status-200 fetches with an undecodable body go to a quarantine table with
  their ``fetch_id``; other statuses are skipped.

Batch output folders are named after the batch id and overwritten on replay,
so a restart from the checkpoint neither loses nor repeats a fetch.  The log
keeps the records of every good fetch, and a second log the fetches themselves,
empty ones included.  The current records of a page are those of its latest good
fetch (ties to the larger ``fetch_id``), which is how a newer fetch replaces a
page's records, or removes them, without rewriting the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.sources import pages as pg
from ledgerspark.sources.files import is_folder
from ledgerspark.sources.tables import TableStore

RECORDS = "page_records"
FETCHES = "good_fetches"
QUARANTINE = "quarantined_pages"
FETCH_SCHEMA = "endpoint string, fiscal_year string, page_number int, fetch_id bigint, fetched_at timestamp"
RECORD_SCHEMA = ", ".join([
    "fiscal_year_requested string, page_number int, record_pos int",
    *[f"{c} string" for c in (*pg.RECORD_COLUMNS, "amount", *pg.TRAILING_COLUMNS)],
    "_ingested_at timestamp, _source string, fetch_id bigint, endpoint string, feed string, batch_id bigint",
])


def page_landing_stream(stream: DataFrame, feed_config: DataFrame, store: TableStore, source: str):
    """Wire the landing stream into ``foreachBatch``; returns the stream writer."""
    cfg = feed_config.select("feed", "endpoint", "amount_field",
                             F.posexplode("fiscal_years").alias("year_index", "fiscal_year"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = pg.decode(batch.join(F.broadcast(cfg), ["endpoint", "fiscal_year"], "inner")).where(
            F.col("http_status") == 200
        )
        part = f"batch_id={batch_id}"
        bad = pages.where(~F.col("decodable")).select(
            "fetch_id", "endpoint", "fiscal_year", "page_number", "fetched_at", "http_status", "body"
        )
        bad.write.mode("overwrite").parquet(f"{store.table_path(QUARANTINE)}/{part}")
        good = pages.where(F.col("decodable")).withColumn("records", F.col("page.data"))
        good.select("endpoint", "fiscal_year", "page_number", "fetch_id", "fetched_at").write.mode("overwrite").parquet(
            f"{store.table_path(FETCHES)}/{part}")
        recs = pg.records(good)
        rows = pg.bronze_rows(recs, F.col("fetched_at"), F.lit(source), extra=("fetch_id", "endpoint"))
        rows.write.mode("overwrite").partitionBy("feed").parquet(f"{store.table_path(RECORDS)}/{part}")

    return stream.writeStream.foreachBatch(handle)


def current_records(store: TableStore) -> DataFrame:
    """Records of the latest good fetch of every landed page."""
    spark = store.spark

    def written(name: str, schema: str) -> DataFrame:
        # Declared, because a stream without a single good record has written no file to infer it from.
        path = store.table_path(name)
        return spark.read.schema(schema).parquet(path) if is_folder(spark, path) else spark.createDataFrame([], schema)

    log, fetches = written(RECORDS, RECORD_SCHEMA), written(FETCHES, FETCH_SCHEMA)
    w = Window.partitionBy("endpoint", "fiscal_year", "page_number").orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc()
    )
    latest = fetches.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        F.col("fetch_id").alias("_latest_fetch")
    )
    cur = log.join(latest, log["fetch_id"] == latest["_latest_fetch"], "left_semi")
    return cur.select(
        "feed", "fiscal_year_requested", "page_number", "record_pos", *pg.RECORD_COLUMNS, "amount",
        *pg.TRAILING_COLUMNS, "_ingested_at", "_source",
    )
