"""Reading, staging and extending tables for the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerspark.sources.tables import new_run_id, scratch_folder

PART_BYTES = 2 << 20  # of a batch, handled and handed back at a time


def batch_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PART_BYTES`` at most; a task holds several copies of what it hands back at once."""
    for batch in batches:
        rows = max(1, batch.num_rows * PART_BYTES // max(PART_BYTES, batch.nbytes))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, purpose: str, folder: str | None = None, **options: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then read fixed rows: a lost executor or a second use does not
    repeat the work, and row numbers given before the write stay the same.
    With ``folder`` it is written in there.  ``options`` are those of the Parquet writer.
    """
    path = f"{folder}/{purpose}/{new_run_id()}" if folder else scratch_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder under the work folder; it and what was staged in it are removed at the end of the block."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Append the columns of ``schema``, computed batch by batch, to ``df``.

    ``function`` gets an Arrow batch and returns a list or array per new
    column.  An input column that has the name of a new one is replaced.
    """
    new = StructType.fromDDL(schema)
    kept = df.drop(*new.names)
    out = StructType([*kept.schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(new)
        for batch in batch_parts(batches):
            made = function(batch)
            columns = [pa.array(made[f.name], type=f.type) for f in types]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i, c in enumerate(batch.schema.names) if c in names), *columns],
                names=[*(c for c in batch.schema.names if c in names), *types.names],
            )

    names = set(kept.columns)
    # The function may still read replaced columns, so the full input is passed in.
    return df.mapInArrow(run, out)
