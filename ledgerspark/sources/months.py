"""Tables stored by month, of which a step rewrites only the months it changes.

A step writes the new contents of its months as a run of its own and then a list
that names, for every month, the run that holds it.  Months that a step leaves
out keep their files.  Which list is valid is up to the caller, who passes its
run; so a step counts only once the caller has committed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.sources.tables import TableStore

MONTH = "_month"


def month_of(date: Column | str) -> Column:
    """The month a row is stored under: ``yyyy-MM``, or ``none`` without a date."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


def months_in(df: DataFrame) -> list[str]:
    """The months of a table's rows; their number is bounded by its time span."""
    return sorted(r[0] for r in df.select(month_of("date")).distinct().collect())


class MonthTable:
    """One table under a :class:`TableStore`; its rows have a ``date``."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name
        self.list_name = f"{name}__months"

    def places(self, run: str | None) -> dict[str, str]:
        """The run that holds each month, as of ``run``."""
        return {} if run is None else {r["month"]: r["run"] for r in self.store.read(self.list_name, run).collect()}

    def read(self, run: str | None, schema: StructType, months: list[str] | None = None) -> DataFrame:
        """The table as of ``run``, or only some of its months."""
        held = self.places(run)
        path = self.store.table_path(self.name)
        found = [f"{path}/run={r}/{MONTH}={m}" for m, r in sorted(held.items()) if months is None or m in months]
        spark = self.store.spark
        if not found:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", path).parquet(*found).select(*schema.names)

    def replace(self, df: DataFrame, run: str, previous: str | None, months: list[str]) -> None:
        """Write ``df`` as the new contents of ``months``; all others stay as of ``previous``."""
        places = self.places(previous)
        if months:
            self.store.write(df.withColumn(MONTH, month_of("date")), self.name, run, partition_by=[MONTH])
        rows = sorted({**places, **{m: run for m in months}}.items())
        self.store.write(self.store.spark.createDataFrame(rows, "month string, run string").coalesce(1), self.list_name, run)
