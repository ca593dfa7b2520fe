"""The Gold model graph: staging views, monthly models, the dimension and facts.

Every model is a function of DataFrames, so the same code builds the
``parity`` and ``history`` variants and can run on freshly cleaned frames
or on tables read back from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.rollups import distinct_periods, monthly_rollup, period_dimension, period_lookup_join
from ledgerspark.plans.specs import CASH_BALANCE, FISCAL_START_MONTH, OUTLAYS, PARITY, REVENUES, FeedSpec


def stage(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rename and reorder a Silver table into its staging model; rows unchanged."""
    cols = [F.col(source).alias(target) for target, source in spec.staging]
    return silver.select(*cols, "_ingested_at", "_source")


def stg_revenues(silver: DataFrame) -> DataFrame:
    return stage(silver, REVENUES)


def stg_outlays(silver: DataFrame) -> DataFrame:
    return stage(silver, OUTLAYS)


def stg_cash_balance(silver: DataFrame) -> DataFrame:
    return stage(silver, CASH_BALANCE)


def revenues_monthly(stg: DataFrame) -> DataFrame:
    """Net cost and row count per month, fiscal year and department."""
    return monthly_rollup(
        stg, "cost_date", ["us_department_name"], "net_department_cost", "net_cost_month", "department_count"
    )


def outlays_by_category(stg: DataFrame) -> DataFrame:
    """Operations cost and row count per month, fiscal year, account and line item."""
    return monthly_rollup(
        stg,
        "operations_date",
        ["account_name", "line_item"],
        "consolidated_ops_cost",
        "consol_cost_amount",
        "account_name_count",
    )


def fiscal_periods(stg_rev: DataFrame, stg_out: DataFrame, profile: str = PARITY,
                   start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """The period dimension over staged revenues and outlays (cash is not used)."""
    return period_dimension(
        [distinct_periods(stg_rev, "cost_date"), distinct_periods(stg_out, "operations_date")],
        quarter="constant" if profile == PARITY else "fiscal",
        start_month=start_month,
    )


def _fact_keys(profile: str) -> list[str]:
    return ["fiscal_year"] if profile == PARITY else ["fiscal_year", "period_start_date"]


def revenue_fact(monthly: DataFrame, dim: DataFrame, profile: str = PARITY,
                 dimension_rows: int | None = None) -> DataFrame:
    """Monthly department net cost with the period key and labels.

    Under ``parity`` the join is on fiscal year only, so each monthly amount
    repeats once per period of its year: never sum this table across periods.
    Under ``history`` the join also matches the month, so each amount appears once.
    """
    j = period_lookup_join(monthly, dim, _fact_keys(profile), dimension_rows)
    return j.select(
        "period_id",
        "period_start_date",
        "fiscal_year_label",
        "fiscal_quarter_label",
        "calendar_month_label",
        "fiscal_year",
        "us_department_name",
        F.col("net_cost_month").alias("net_cost_current_month"),
        "department_count",
    )


def outlays_fact(monthly: DataFrame, dim: DataFrame, profile: str = PARITY,
                 dimension_rows: int | None = None) -> DataFrame:
    """Monthly account cost with the period key and labels.

    ``line_item`` is dropped without regrouping, so equal rows may repeat;
    the table is a multiset and must never be deduplicated.
    """
    j = period_lookup_join(monthly, dim, _fact_keys(profile), dimension_rows)
    return j.select(
        "period_id",
        "period_start_date",
        "fiscal_year_label",
        "fiscal_quarter_label",
        "calendar_month_label",
        "fiscal_year",
        "account_name",
        F.col("consol_cost_amount").alias("consol_cost_current_month"),
        "account_name_count",
    )


@dataclass
class GoldModels:
    """All models of one build, as lazy DataFrames."""

    stg_revenues: DataFrame
    stg_outlays: DataFrame
    stg_cash_balance: DataFrame
    int_revenues_monthly: DataFrame
    int_outlays_by_category: DataFrame
    dim_fiscal_period: DataFrame
    fct_revenue: DataFrame
    fct_outlays: DataFrame

    def views(self) -> dict[str, DataFrame]:
        return {
            "stg_revenues": self.stg_revenues,
            "stg_outlays": self.stg_outlays,
            "stg_cash_balance": self.stg_cash_balance,
            "int_revenues_monthly": self.int_revenues_monthly,
            "int_outlays_by_category": self.int_outlays_by_category,
        }


def build_models(silver_revenues: DataFrame, silver_outlays: DataFrame, silver_cash: DataFrame,
                 profile: str = PARITY, dim: DataFrame | None = None,
                 dimension_rows: int | None = None) -> GoldModels:
    """Wire the whole model graph.  Pass a stored ``dim`` to reuse it in both facts."""
    s_rev, s_out, s_cash = stg_revenues(silver_revenues), stg_outlays(silver_outlays), stg_cash_balance(silver_cash)
    m_rev, m_out = revenues_monthly(s_rev), outlays_by_category(s_out)
    d = dim if dim is not None else fiscal_periods(s_rev, s_out, profile)
    return GoldModels(
        stg_revenues=s_rev,
        stg_outlays=s_out,
        stg_cash_balance=s_cash,
        int_revenues_monthly=m_rev,
        int_outlays_by_category=m_out,
        dim_fiscal_period=d,
        fct_revenue=revenue_fact(m_rev, d, profile, dimension_rows),
        fct_outlays=outlays_fact(m_out, d, profile, dimension_rows),
    )
