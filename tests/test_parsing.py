"""Scalar parsers and labels, including malformed text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import parsing as P


def _apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


AMOUNTS = [
    ("1,234,567.89", Decimal("1234567.89")), (" 12.5 ", Decimal("12.5")), ("-3.2", Decimal("-3.2")),
    ("+4", Decimal("4")), (".5", Decimal("0.5")), ("1e3", Decimal("1000")), ("1,2,3", Decimal("123")),
    ("1.234,56", Decimal("1.2346")), ("5.", Decimal("5")), (" 12\t", Decimal("12")),
    ("1.23455", Decimal("1.2346")), ("-1.23455", Decimal("-1.2346")), ("99999999999999.9999", Decimal("99999999999999.9999")),
    ("", None), ("null", None), ("NaN", None), ("inf", None), ("(5.0)", None), ("$5", None), ("$5.00", None),
    ("5d", None), ("5.0d", None), ("0x1p3", None), ("1 000", None), ("100000000000000", None),
    ("99999999999999.99995", None), ("1E20", None), (None, None),
    ("0.00004999999999999999999e0", Decimal(0)), ("-4.9999999999999999999999e-5", Decimal(0)), ("5e-5", Decimal("0.0001")),
    ("0.000000000000000000000012345e25", Decimal("123.45")), ("0e999", Decimal(0)),
    ("1e-99999999999999999999", Decimal(0)), ("1e99999999999999999999", None), ("0." + "0" * 60 + "1", Decimal(0)),
    ("12345678901234567890e-6", Decimal("12345678901234.5679")), ("-99999999999999.9999e0", Decimal("-99999999999999.9999")),
]


def test_parse_amount(spark):
    got = _apply(spark, P.parse_amount, [a for a, _ in AMOUNTS])
    assert got == [e for _, e in AMOUNTS]


DATES = [
    ("2023-09-30", dt.date(2023, 9, 30)), (" 2023-09-30", dt.date(2023, 9, 30)), ("2024-02-29", dt.date(2024, 2, 29)),
    ("", None), ("2023-02-30", None), ("2023-02-29", None), ("2023-04-31", None), ("2023-01-32", None),
    ("2023", None), ("2023-9-3", None), ("09/30/2023", None), ("2023-09-30T00:00:00", None), ("n/a", None), (None, None),
]


def test_parse_date(spark):
    assert _apply(spark, P.parse_date, [d for d, _ in DATES]) == [e for _, e in DATES]


YEARS = [("2023", 2023), (" 2023 ", 2023), ("2023.0", 2023), ("", None), ("FY23", None), ("2,023", None),
         ("2023.5", None), (None, None), ("1e-11", None), ("2023.00000000001e0", None), ("2.023e3", 2023), ("20230e-1", 2023),
         ("-2023.000e0", -2023), ("0e5", 0), (".0", 0), ("1e30", None), ("1e18", 10**18), ("20235e-1", None), ("2e999999999999", None)]


def test_parse_year(spark):
    assert _apply(spark, P.parse_year, [y for y, _ in YEARS]) == [e for _, e in YEARS]


def test_strip_text_removes_all_unicode_space(spark):
    values = ["\t a b \n", " x　", "\u001cy\u001f", "   ", None, " z "]
    assert _apply(spark, P.strip_text, values) == ["a b", "x", "y", "", None, "z"]


def test_strip_matches_python_strip(spark):
    every_space = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    values = [every_space + "a" + every_space]
    assert _apply(spark, P.strip_text, values) == [values[0].strip()]


@pytest.mark.parametrize("month,q,fm", [(10, 1, 1), (12, 1, 3), (1, 2, 4), (6, 3, 9), (9, 4, 12)])
def test_fiscal_quarter_and_month(spark, month, q, fm):
    d = dt.date(2023, month, 15)
    row = spark.createDataFrame([(d,)], "d date").select(
        P.fiscal_quarter("d").alias("q"), P.fiscal_month("d").alias("m"),
        P.fiscal_quarter_label(F.lit(2024), "d").alias("l"), P.implied_fiscal_year("d").alias("y"),
    ).collect()[0]
    assert (row["q"], row["m"], row["l"]) == (q, fm, f"FY2024-Q{q}")
    assert row["y"] == (2024 if month >= 10 else 2023)


def test_labels_with_nulls(spark):
    df = spark.createDataFrame([(2023, dt.date(2023, 9, 1)), (None, dt.date(2023, 9, 1)), (2023, None)], "y bigint, d date")
    got = [tuple(r) for r in df.select(
        P.fiscal_year_label("y"), P.constant_quarter_label("y"), P.calendar_month_label("d"), P.month_start("d")
    ).collect()]
    assert got == [
        ("FY2023", "FY2023-Q1", "September 2023", dt.date(2023, 9, 1)),
        (None, None, "September 2023", dt.date(2023, 9, 1)),
        ("FY2023", "FY2023-Q1", None, None),
    ]
