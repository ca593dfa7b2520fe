"""Small hand-built raw feeds whose cleaning outcome is known row by row.

The rows are made up for the tests.  ``#`` in the comments is the load order.
"""

from __future__ import annotations

import datetime as dt

LOADED = dt.datetime(2024, 1, 5, 6, 0, 0)
SOURCE = "test"

REVENUES_SCHEMA = (
    "_ingest_order bigint, record_date string, stmt_fiscal_year string, agency_nm string, "
    "net_cost_bil_amt string, _ingested_at timestamp, _source string"
)
REVENUES_ROWS = [
    (1, "2022-09-30", "2022", " Agency A ", "1,234.5"),  # kept
    (2, "2022-09-30", "2021", "Agency B", "-20.0"),  # kept; a second year in the same month
    (3, "2022-09-30", "2022", "Agency C", "null"),  # incomplete: amount
    (4, "2023-02-30", "2023", "Agency D", "5.0"),  # incomplete: date
    (5, "2023-03-31", "2023", "Agency C", " 7.5 "),  # kept: first valid row for C
    (6, "2023-09-30", "2023", "Agency A", "1,300.0"),  # duplicate of 1
    (7, "2023-09-30", "FY23", "Agency E", "1.0"),  # incomplete: year
    (8, "2023-09-30", "2023", None, "2.0"),  # incomplete: name
    (9, "2023-09-30", "2023", "   ", "3.0"),  # kept with an empty name
]

ITEMS_SCHEMA = (
    "_ingest_order bigint, record_date string, stmt_fiscal_year string, account_desc string, "
    "line_item_desc string, {amount} string, _ingested_at timestamp, _source string"
)
OUTLAYS_ROWS = [
    (1, "2022-09-30", "2022", "Revenue", "Taxes", "100.0"),  # kept
    (2, "2022-09-30", "2022", "Revenue", "Duties", "10.0"),  # kept
    (3, "2022-09-30", "2022", "Cost", " Taxes ", "40.0"),  # duplicate of 1
    (4, "2023-09-30", "2023", "Cost", None, "1.0"),  # kept
    (5, "2023-09-30", "2023", "Cost", None, "2.0"),  # duplicate of 4
    (6, "2023-09-30", "2023", None, "Fees", "3.0"),  # incomplete: account
    (7, "2023-09-30", "", "Cost", "Interest", "4.0"),  # kept with a NULL year
    (8, "n/a", "2023", "Cost", "Grants", "5.0"),  # kept with a NULL date
]
CASH_ROWS = [
    (1, "2019-09-30", "2019", "Liabilities", "Debt", "16,861.0"),  # kept; fails the year rule
    (2, "2022-09-30", "2022", "Assets", "Cash", "877.8"),  # kept
    (3, "2023-09-30", "2023", "Assets", "Cash", "922.2"),  # duplicate of 2
    (4, "2023-09-30", "2023", "Assets", "Loans", ""),  # incomplete: amount
]


def _with_lineage(rows):
    return [r + (LOADED, SOURCE) for r in rows]


def revenues(spark):
    return spark.createDataFrame(_with_lineage(REVENUES_ROWS), REVENUES_SCHEMA)


def outlays(spark):
    return spark.createDataFrame(_with_lineage(OUTLAYS_ROWS), ITEMS_SCHEMA.format(amount="consolidated_bil_amt"))


def cash_balance(spark):
    return spark.createDataFrame(_with_lineage(CASH_ROWS), ITEMS_SCHEMA.format(amount="position_bil_amt"))
