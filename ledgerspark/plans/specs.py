"""Declarative description of the three statement feeds and the two profiles.

A :class:`FeedSpec` says how one raw feed becomes a typed Silver table: which
raw text column feeds which typed column, which fields are required, which
keys identify a duplicate, and how the staging model renames the result.
All cleaning code is generic over a spec, so adding a feed means adding a
spec, not code.

Two profiles choose the deduplication keys:

* ``parity`` keeps the first valid row per *name* only (one row per agency or
  line item across all years), the behaviour existing consumers rely on.
* ``history`` keeps the first valid row per *record*: date, fiscal year and
  every name column, which is the monthly grain the models describe.
"""

from __future__ import annotations

from dataclasses import dataclass

PARITY = "parity"
HISTORY = "history"
PROFILES = (PARITY, HISTORY)

LINEAGE = ("_ingested_at", "_source")
ORDER_COLUMN = "_ingest_order"


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed is cleaned and staged."""

    name: str
    names: tuple[tuple[str, str], ...]
    amount: tuple[str, str]
    columns: tuple[str, ...]
    required: tuple[str, ...]
    parity_keys: tuple[str, ...]
    history_keys: tuple[str, ...]
    staging_name: str
    staging: tuple[tuple[str, str], ...]
    date_source: str = "record_date"
    year_source: str = "stmt_fiscal_year"

    @property
    def amount_column(self) -> str:
        return self.amount[0]

    @property
    def raw_amount(self) -> str:
        return self.amount[1]

    @property
    def name_columns(self) -> tuple[str, ...]:
        return tuple(target for target, _ in self.names)

    def dedup_keys(self, profile: str) -> tuple[str, ...]:
        if profile == PARITY:
            return self.parity_keys
        if profile == HISTORY:
            return self.history_keys
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return LINEAGE + self.columns

    @property
    def staging_columns(self) -> tuple[str, ...]:
        return tuple(target for target, _ in self.staging) + LINEAGE


REVENUES = FeedSpec(
    name="revenues",
    names=(("agency_name", "agency_nm"),),
    amount=("net_cost", "net_cost_bil_amt"),
    columns=("date", "fiscal_year", "agency_name", "net_cost"),
    required=("date", "fiscal_year", "agency_name", "net_cost"),
    parity_keys=("agency_name",),
    history_keys=("date", "fiscal_year", "agency_name"),
    staging_name="stg_revenues",
    staging=(
        ("cost_date", "date"),
        ("us_department_name", "agency_name"),
        ("net_department_cost", "net_cost"),
        ("fiscal_year", "fiscal_year"),
    ),
)

OUTLAYS = FeedSpec(
    name="outlays",
    names=(("account", "account_desc"), ("line_item", "line_item_desc")),
    amount=("consol_cost", "consolidated_bil_amt"),
    columns=("date", "account", "line_item", "consol_cost", "fiscal_year"),
    required=("consol_cost", "account"),
    parity_keys=("line_item",),
    history_keys=("date", "fiscal_year", "account", "line_item"),
    staging_name="stg_outlays",
    staging=(
        ("operations_date", "date"),
        ("account_name", "account"),
        ("line_item", "line_item"),
        ("consolidated_ops_cost", "consol_cost"),
        ("fiscal_year", "fiscal_year"),
    ),
)

CASH_BALANCE = FeedSpec(
    name="cash_balance",
    names=(("account", "account_desc"), ("line_item", "line_item_desc")),
    amount=("position_amt", "position_bil_amt"),
    columns=("date", "account", "line_item", "position_amt", "fiscal_year"),
    required=("position_amt", "account"),
    parity_keys=("line_item",),
    history_keys=("date", "fiscal_year", "account", "line_item"),
    staging_name="stg_cash_balance",
    staging=(
        ("cash_balance_date", "date"),
        ("account_name", "account"),
        ("line_item", "line_item"),
        ("position_amount", "position_amt"),
        ("fiscal_year", "fiscal_year"),
    ),
)

FEEDS: dict[str, FeedSpec] = {s.name: s for s in (REVENUES, OUTLAYS, CASH_BALANCE)}

# Quality rule defaults: statement fiscal years must lie in this range.
FISCAL_YEAR_MIN = 2020
FISCAL_YEAR_MAX = 2030

# Fiscal years start in October.
FISCAL_START_MONTH = 10
