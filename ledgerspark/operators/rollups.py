"""Monthly rollups, the fiscal-period dimension and the period lookup join.

Rollups aggregate before anything is joined: ``groupBy`` plans a partial
(map-side) and a final hash aggregate, so only one row per group and map task
crosses the shuffle, whatever the key skew.  The dimension holds one row per
observed (fiscal year, month); its size is bounded by the calendar span, not
by the data volume, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import (
    calendar_month_label,
    constant_quarter_label,
    fiscal_quarter_label,
    fiscal_year_label,
    month_start,
)
from ledgerspark.plans.specs import FISCAL_START_MONTH

# The dimension is broadcast to the fact joins only below this many rows.
# One row per fiscal year and month keeps it far below the limit; beyond it
# the join falls back to a shuffle join that AQE can still re-plan.
DIMENSION_BROADCAST_ROWS = 1_000_000


def monthly_rollup(
    df: DataFrame,
    date_col: str,
    dims: list[str],
    amount_col: str,
    sum_name: str,
    count_name: str,
) -> DataFrame:
    """Sum an amount and count rows per month start, fiscal year and ``dims``.

    NULL keys form their own groups.  The decimal sum is exact (Spark widens
    ``decimal(18,4)`` to ``decimal(28,4)``).
    """
    return (
        df.withColumn("period_start_date", month_start(date_col))
        .groupBy("period_start_date", "fiscal_year", *dims)
        .agg(F.sum(amount_col).alias(sum_name), F.count(F.lit(1)).alias(count_name))
    )


def distinct_periods(df: DataFrame, date_col: str) -> DataFrame:
    """The (fiscal year, month start) pairs of a table; NULL is a value."""
    return df.select(F.col("fiscal_year"), month_start(date_col).alias("period_start_date"))


def period_dimension(
    period_sources: list[DataFrame],
    quarter: str = "constant",
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Number and label the distinct periods of several inputs.

    The inputs are unioned first and deduplicated once (one shuffle instead
    of one per input).  ``period_id`` numbers rows by month, then fiscal
    year, NULLs last.  That numbering is a global window, so it runs in one
    task; it only ever sees the few hundred distinct periods.

    ``quarter="constant"`` labels every period ``FY<year>-Q1``;
    ``quarter="fiscal"`` computes the real quarter of a year starting in
    ``start_month``.
    """
    periods = period_sources[0]
    for other in period_sources[1:]:
        periods = periods.unionByName(other)
    periods = periods.distinct()
    order = Window.orderBy(F.asc_nulls_last("period_start_date"), F.asc_nulls_last("fiscal_year"))
    year_label = fiscal_year_label("fiscal_year")
    if quarter == "constant":
        quarter_label = constant_quarter_label("fiscal_year")
    elif quarter == "fiscal":
        quarter_label = fiscal_quarter_label("fiscal_year", "period_start_date", start_month)
    else:
        raise ValueError("quarter must be 'constant' or 'fiscal'")
    return periods.select(
        F.row_number().over(order).cast("bigint").alias("period_id"),
        F.col("period_start_date"),
        F.col("fiscal_year"),
        year_label.alias("fiscal_year_label"),
        quarter_label.alias("fiscal_quarter_label"),
        calendar_month_label("period_start_date").alias("calendar_month_label"),
    )


def bounded_broadcast(df: DataFrame, known_rows: int | None, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the side's row count is known to be small.

    With no known count the plain DataFrame is returned and AQE decides at
    run time from the measured shuffle size.
    """
    if known_rows is not None and known_rows <= max_rows:
        return F.broadcast(df)
    return df


def period_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    dimension_rows: int | None = None,
) -> DataFrame:
    """Left-join facts to the dimension on ``keys`` by plain equality.

    A NULL key matches nothing and keeps its row with NULL period columns.
    Joining on ``fiscal_year`` alone repeats each fact once per period of its
    year; joining on year and month start attaches exactly one period.
    """
    dim_cols = ["period_id", "fiscal_year_label", "fiscal_quarter_label", "calendar_month_label"]
    d = dimension.select(*[F.col(k).alias(f"_d_{k}") for k in keys], *dim_cols)
    d = bounded_broadcast(d, dimension_rows)
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & (facts[k] == d[f"_d_{k}"])
    return facts.join(d, cond, "left").drop(*[f"_d_{k}" for k in keys])
