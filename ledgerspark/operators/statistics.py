"""Sketches and robust statistics over cleaned operations amounts.

The approximate operators use Spark's mergeable sketches
(HyperLogLog++ for distinct counts, the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles): each map task builds a small summary
and only summaries are shuffled, so cost stays flat however skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import strip_text
from ledgerspark.operators.ordering import group_medians

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
# Robust z-score: MAD scaled to a normal standard deviation, and the cut-off.
MAD_SCALE = 1.4826
OUTLIER_Z = 3.5


def approx_distinct_line_items(silver_outlays: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct line items per fiscal year."""
    return silver_outlays.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("line_item", rsd).cast("bigint").alias("approx_line_items"),
    )


def approx_amount_quantiles(silver_outlays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amounts per account (values from the data)."""
    q = F.percentile_approx("consol_cost", [0.5, 0.9, 0.99], accuracy)
    g = silver_outlays.groupBy("account").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q"))
    return g.select(
        "account", "rows",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def top_line_items(raw_outlays: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most reported (stripped) line items of the raw feed.

    A grouped count combines map-side, so even a line item holding a third of
    all rows costs one partial count per task; the counts are exact, which
    meets any approximate-count tolerance.  The top ``k`` is a take-ordered.
    """
    items = raw_outlays.select(strip_text("line_item_desc").alias("line_item")).where(F.col("line_item").isNotNull())
    counts = items.groupBy("line_item").agg(F.count(F.lit(1)).cast("bigint").alias("approx_rows"))
    top = counts.orderBy(F.col("approx_rows").desc(), F.col("line_item").asc()).limit(k)
    w = Window.orderBy(F.col("approx_rows").desc(), F.col("line_item").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line_item", "approx_rows")


def amount_outliers(silver_outlays: DataFrame, min_rows: int = 5, threshold: float = OUTLIER_Z) -> DataFrame:
    """Rows whose amount is extreme for their (account, line item) by robust z-score.

    Medians are exact and distributed (:func:`group_medians`), so a line item
    holding a large share of the rows is ranked across many tasks instead of
    being held in one.  Group statistics are joined back on the group key
    with NULL-safe equality; AQE splits a skewed key's partition in the join.
    """
    keys = ["account", "line_item"]
    rows = silver_outlays.select(*keys, "date", "fiscal_year", "consol_cost")
    medians = group_medians(rows, keys, F.col("consol_cost"), "median", count_name="_n")
    with_median = _attach(rows, medians.where(F.col("_n") >= min_rows).drop("_n"), keys)
    dev = F.abs(F.col("consol_cost").cast("double") - F.col("median"))
    mads = group_medians(with_median.withColumn("_dev", dev), keys, F.col("_dev"), "mad")
    scored = _attach(with_median, mads, keys).withColumn(
        "z",
        F.when(F.col("mad") != 0,
               (F.col("consol_cost").cast("double") - F.col("median")) / (F.lit(MAD_SCALE) * F.col("mad"))),
    )
    return scored.where(F.abs("z") > threshold).select(*keys, "date", "fiscal_year", "consol_cost", "median", "mad", "z")


def _attach(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Inner-join per-group statistics to rows on NULL-safe key equality."""
    s = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & rows[k].eqNullSafe(s[f"_s_{k}"])
    return rows.join(s, cond).drop(*[f"_s_{k}" for k in keys])
