"""Analyses over the Gold models: trends, year-over-year change, shares and ranks.

All of them start from aggregated inputs (monthly facts, one row per
department and month), aggregate once more, and only then use windows, so
every window partition is bounded by the calendar span or the number of
departments, never by raw row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import fiscal_month
from ledgerspark.plans.specs import FISCAL_START_MONTH

SUM_TYPE = "decimal(38,4)"


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is NULL or zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def month_index(date: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)


def department_months(monthly: DataFrame) -> DataFrame:
    """Monthly department amounts summed over fiscal years: one value per (department, month)."""
    return monthly.groupBy("us_department_name", "period_start_date").agg(
        F.sum("net_cost_month").cast(SUM_TYPE).alias("net_cost_month")
    )


def category_trend(fact: DataFrame, department: str | Column, years: list[int] | None) -> DataFrame:
    """One department's net cost per fiscal year and month (``years=None`` keeps all)."""
    dept = department if isinstance(department, Column) else F.lit(department)
    cond = F.col("us_department_name") == dept
    if years is not None:
        cond = cond & F.col("fiscal_year").isin(list(years))
    return fact.where(cond).groupBy("fiscal_year", "period_start_date").agg(
        F.sum("net_cost_current_month").cast(SUM_TYPE).alias("net_cost"),
        F.sum("department_count").cast("bigint").alias("rows"),
    )


def busiest_department(fact: DataFrame) -> Column:
    """The department with the most fact rows (ties by name), as a scalar subquery."""
    counts = fact.where(F.col("us_department_name").isNotNull()).groupBy("us_department_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.orderBy(F.col("n").desc(), F.col("us_department_name")).limit(1).select("us_department_name").scalar()


def quarter_of_label(label: Column) -> Column:
    """The quarter number of a ``FY2023-Q2`` label."""
    return F.regexp_extract(label, r"-Q([0-9]+)$", 1).cast("int")


def top_yoy_variance(fact: DataFrame, year: int | Column, quarter: int | Column, k: int = 1) -> DataFrame:
    """Departments with the largest absolute change against the same quarter a year earlier.

    Quarters come from the dimension's labels.  A missing side counts 0;
    departments with rows on neither side are absent.  The top ``k`` is a
    distributed ``orderBy(...).limit(k)`` (take-ordered), ties by name.
    """
    y = year if isinstance(year, Column) else F.lit(year)
    q = quarter if isinstance(quarter, Column) else F.lit(quarter)
    fq = quarter_of_label(F.col("fiscal_quarter_label"))
    is_cur = (F.col("fiscal_year") == y) & (fq == q)
    is_prior = (F.col("fiscal_year") == y - 1) & (fq == q)
    sides = fact.where(is_cur | is_prior).groupBy("us_department_name").agg(
        F.sum(F.when(is_cur, F.col("net_cost_current_month"))).alias("cur"),
        F.sum(F.when(is_prior, F.col("net_cost_current_month"))).alias("prior"),
    )
    scored = sides.select(
        "us_department_name",
        F.coalesce("cur", F.lit(0)).cast(SUM_TYPE).alias("current_net_cost"),
        F.coalesce("prior", F.lit(0)).cast(SUM_TYPE).alias("prior_net_cost"),
    ).withColumn("change", (F.col("current_net_cost") - F.col("prior_net_cost")).cast(SUM_TYPE))
    top = scored.orderBy(F.abs("change").desc(), F.col("us_department_name").asc()).limit(k)
    w = Window.orderBy(F.abs("change").desc(), F.col("us_department_name").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "us_department_name", "current_net_cost", "prior_net_cost", "change",
    )


def latest_quarter(fact: DataFrame) -> tuple[Column, Column]:
    """The latest (fiscal year, quarter) present in the fact, as scalar subqueries."""
    labelled = fact.where(F.col("fiscal_quarter_label").isNotNull()).select(
        "fiscal_year", quarter_of_label(F.col("fiscal_quarter_label")).alias("q")
    )
    best = labelled.orderBy(F.col("fiscal_year").desc(), F.col("q").desc()).limit(1)
    return best.select("fiscal_year").scalar(), best.select("q").scalar()


def share_of_total(fact: DataFrame, year: int | None = None) -> DataFrame:
    """Each department's share of its fiscal year's total net cost."""
    src = fact if year is None else fact.where(F.col("fiscal_year") == year)
    per_dept = src.groupBy("fiscal_year", "us_department_name").agg(
        F.sum("net_cost_current_month").cast(SUM_TYPE).alias("net_cost")
    )
    # One row per fiscal year: bounded by the calendar span, safe to broadcast.
    totals = per_dept.groupBy(F.col("fiscal_year").alias("_y")).agg(F.sum("net_cost").cast(SUM_TYPE).alias("year_total"))
    joined = per_dept.join(F.broadcast(totals), per_dept["fiscal_year"].eqNullSafe(totals["_y"])).drop("_y")
    return joined.select("fiscal_year", "us_department_name", "net_cost", "year_total",
                         _ratio(F.col("net_cost"), F.col("year_total")).alias("share"))


def quarterly_department_summary(fact: DataFrame) -> DataFrame:
    """Net cost per department and fiscal quarter, with the quarter's share of the year."""
    q = fact.where(F.col("period_id").isNotNull()).groupBy(
        "fiscal_year", "fiscal_quarter_label", "us_department_name"
    ).agg(
        F.sum("net_cost_current_month").cast(SUM_TYPE).alias("net_cost"),
        F.count_distinct("period_start_date").cast("bigint").alias("months"),
    )
    year_sum = F.sum("net_cost").over(Window.partitionBy("fiscal_year", "us_department_name"))
    return q.withColumn("year_share", _ratio(F.col("net_cost"), year_sum))


def department_fiscal_ytd(monthly: DataFrame, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Fiscal year-to-date cumulative net cost per department and month."""
    w = Window.partitionBy("fiscal_year", "us_department_name").orderBy("period_start_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "fiscal_year",
        "us_department_name",
        "period_start_date",
        fiscal_month("period_start_date", start_month).alias("fiscal_month"),
        "net_cost_month",
        F.sum("net_cost_month").over(w).cast(SUM_TYPE).alias("ytd_net_cost"),
    )


def department_rank_by_year(monthly: DataFrame) -> DataFrame:
    """Departments ranked by total net cost within each fiscal year (ties share a rank)."""
    totals = monthly.groupBy("fiscal_year", "us_department_name").agg(
        F.sum("net_cost_month").cast(SUM_TYPE).alias("net_cost"),
        F.count_distinct("period_start_date").cast("bigint").alias("months"),
    )
    w = Window.partitionBy("fiscal_year").orderBy(F.col("net_cost").desc())
    return totals.select(
        "fiscal_year", "us_department_name", "net_cost", F.rank().over(w).cast("int").alias("cost_rank"), "months"
    )


def net_cost_moving_average(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Trailing ``months``-month average per department; months without data count as zero."""
    dm = department_months(monthly).withColumn("_m", month_index(F.col("period_start_date")))
    w = Window.partitionBy("us_department_name").orderBy("_m").rangeBetween(-(months - 1), 0)
    return dm.select(
        "us_department_name",
        "period_start_date",
        "net_cost_month",
        (F.sum("net_cost_month").over(w).cast("double") / months).alias(f"avg_{months}m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )


def department_yoy_monthly(monthly: DataFrame) -> DataFrame:
    """Each department's monthly net cost against the same month a year earlier.

    The prior value comes from a range frame exactly twelve months back, so a
    missing month gives NULL instead of the nearest month, with no self-join.
    """
    dm = department_months(monthly).withColumn("_m", month_index(F.col("period_start_date")))
    w = Window.partitionBy("us_department_name").orderBy("_m").rangeBetween(-12, -12)
    prior = F.sum("net_cost_month").over(w).cast(SUM_TYPE)
    out = dm.select("us_department_name", "period_start_date", F.col("net_cost_month").alias("net_cost"),
                    prior.alias("prior_net_cost"))
    change = (F.col("net_cost") - F.col("prior_net_cost")).cast(SUM_TYPE)
    return out.withColumn("change", change).withColumn(
        "change_ratio", _ratio(F.col("change"), F.col("prior_net_cost"))
    )


def monthly_net_position(revenues_monthly: DataFrame, outlays_monthly: DataFrame) -> DataFrame:
    """Net cost against operations cost per month and fiscal year.

    Both sides are tagged and unioned, then grouped once: NULL keys group
    together and a side without rows sums to NULL, with no outer join.
    """
    rev = revenues_monthly.select("period_start_date", "fiscal_year",
                                  F.col("net_cost_month").alias("r"), F.lit(None).cast("decimal(28,4)").alias("o"))
    out = outlays_monthly.select("period_start_date", "fiscal_year",
                                 F.lit(None).cast("decimal(28,4)").alias("r"), F.col("consol_cost_amount").alias("o"))
    g = rev.unionByName(out).groupBy("period_start_date", "fiscal_year").agg(
        F.sum("r").cast(SUM_TYPE).alias("net_cost"), F.sum("o").cast(SUM_TYPE).alias("operations_cost")
    )
    diff = (F.coalesce("net_cost", F.lit(0)) - F.coalesce("operations_cost", F.lit(0))).cast(SUM_TYPE)
    return g.withColumn("difference", diff)


def department_month_pivot(monthly: DataFrame, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """One row per department and fiscal year with the twelve fiscal months as columns."""
    fm = fiscal_month("period_start_date", start_month)
    p = monthly.withColumn("_fm", fm).groupBy("fiscal_year", "us_department_name").pivot(
        "_fm", list(range(1, 13))
    ).agg(F.sum("net_cost_month"))
    cols = [F.col(str(i)).cast(SUM_TYPE).alias(f"m{i:02d}") for i in range(1, 13)]
    total = F.aggregate(
        F.array(*[F.col(str(i)) for i in range(1, 13)]),
        F.lit(None).cast(SUM_TYPE),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast(SUM_TYPE)) + x),
    )
    return p.select("fiscal_year", "us_department_name", *cols, total.cast(SUM_TYPE).alias("total"))


def account_line_item_rollup(silver_outlays: DataFrame) -> DataFrame:
    """Cost subtotals by (year, account, line item), (year, account), (year) and overall.

    ``level`` is 3 for the finest grouping down to 0 for the grand total;
    a NULL inside a grouped column is a value, told apart by the level.
    """
    g = silver_outlays.rollup("fiscal_year", "account", "line_item").agg(
        F.grouping_id().alias("_gid"),
        F.sum("consol_cost").cast(SUM_TYPE).alias("amount"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "fiscal_year", "account", "line_item", "amount", "rows")


def period_coverage_gaps(silver_revenues: DataFrame) -> DataFrame:
    """Per agency, the calendar months missing between its first and last reported month.

    Months are collected per agency as a set, which is bounded by the
    calendar span of the data, not by its row count.
    """
    per = silver_revenues.where(F.col("date").isNotNull()).groupBy("agency_name").agg(
        F.collect_set(F.trunc("date", "month")).alias("_months")
    )
    first = F.array_min("_months")
    last = F.array_max("_months")
    span = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    missing = F.array_sort(F.array_except(span, F.col("_months")))
    return per.select(
        "agency_name",
        first.alias("first_month"),
        last.alias("last_month"),
        F.size("_months").cast("bigint").alias("months_present"),
        F.size(missing).cast("bigint").alias("months_missing"),
        missing.alias("missing_months"),
    )


def net_cost_trend_forecast(monthly: DataFrame, min_months: int = 3, base_year: int = 2019,
                            start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Least-squares line through each department's monthly net cost, and next month's value.

    ``x`` counts months from the first month of fiscal year ``base_year + 1``.
    Uses Spark's ``regr_slope``/``regr_intercept`` aggregates, which merge
    partial sums, so no department's months are gathered in one place.
    """
    dm = department_months(monthly)

    def x(d: Column) -> Column:
        return (F.lit(12) * (F.year(d) - base_year) + F.month(d) - start_month).cast("double")

    pts = dm.select("us_department_name", "period_start_date", x(F.col("period_start_date")).alias("x"),
                    F.col("net_cost_month").cast("double").alias("y"))
    fit = pts.groupBy("us_department_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max("period_start_date").alias("_last"),
    ).where(F.col("months") >= min_months)
    nxt = F.add_months(F.col("_last"), 1)
    return fit.select(
        "us_department_name", "months", "slope", "intercept", nxt.alias("next_month"),
        (F.col("intercept") + F.col("slope") * x(nxt)).alias("forecast"),
    )


def history_reconciliation(silver_by_feed: dict[str, tuple[DataFrame, str]],
                           fact_by_feed: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Compare Silver and fact row counts and totals per feed and fiscal year.

    ``silver_by_feed`` maps a feed to (Silver table, amount column);
    ``fact_by_feed`` to (fact table, count column, amount column).  Both
    sides are tagged, unioned and grouped once; NULL years group together.
    """
    parts = []
    for feed, (s, amount) in silver_by_feed.items():
        parts.append(s.select(F.lit(feed).alias("feed"), "fiscal_year", F.lit(1).cast("bigint").alias("sr"),
                              F.col(amount).cast(SUM_TYPE).alias("st"), F.lit(None).cast("bigint").alias("fr"),
                              F.lit(None).cast(SUM_TYPE).alias("ft")))
    for feed, (f, count_col, amount) in fact_by_feed.items():
        parts.append(f.select(F.lit(feed).alias("feed"), "fiscal_year", F.lit(None).cast("bigint").alias("sr"),
                              F.lit(None).cast(SUM_TYPE).alias("st"), F.col(count_col).cast("bigint").alias("fr"),
                              F.col(amount).cast(SUM_TYPE).alias("ft")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("feed", "fiscal_year").agg(
        F.coalesce(F.sum("sr"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce(F.sum("st"), F.lit(0)).cast(SUM_TYPE).alias("silver_total"),
        F.coalesce(F.sum("fr"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("ft"), F.lit(0)).cast(SUM_TYPE).alias("fact_total"),
    )
    return g.withColumn(
        "matches", (F.col("silver_rows") == F.col("fact_rows")) & (F.col("silver_total") == F.col("fact_total"))
    )
