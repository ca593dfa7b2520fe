"""Property tests: parsers against plain-Python rules, and cleaning invariants.

Inputs are generated text, made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.functions import parsing as P
from ledgerspark.operators import cleaning
from ledgerspark.plans.specs import OUTLAYS, PARITY, REVENUES

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_strip(s):
    return None if s is None else s.strip(P.STRIP_CHARACTERS)


def py_amount(s):
    s = py_strip(s)
    if s is None:
        return None
    s = s.replace(",", "")
    if not NUMBER.fullmatch(s):
        return None
    try:
        v = Decimal(s)
    except InvalidOperation:
        return None
    if abs(v) >= Decimal("1e30"):
        return None
    q = v.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal("1e14") else None


def py_date(s):
    s = py_strip(s)
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


def py_year(s):
    s = py_strip(s)
    if s is None or not NUMBER.fullmatch(s):
        return None
    v = Decimal(s)
    if abs(v) >= 2**63 or v != v.to_integral_value():
        return None
    return int(v)


SPACES = st.sampled_from([" ", "\t", "\n", " ", "　", " ", "\u001f", ""])
DIGITS = st.text(alphabet="0123456789", min_size=0, max_size=8)
AMOUNT_TEXT = st.one_of(
    st.builds(lambda a, b, c, sign, exp, sp1, sp2: f"{sp1}{sign}{a}{',' if c else ''}{b}{exp}{sp2}",
              DIGITS, st.one_of(st.just(""), DIGITS.map(lambda d: "." + d)), st.booleans(),
              st.sampled_from(["", "-", "+"]), st.sampled_from(["", "e3", "E-2", "e+1", "d"]), SPACES, SPACES),
    st.sampled_from(["null", "NaN", "inf", "(5.0)", "$5.00", "1 000", "100000000000000", "", "5.0d", "0x1p3"]),
    st.text(max_size=6),
    st.none(),
)
DATE_TEXT = st.one_of(
    st.builds(lambda y, m, d, sp: f"{sp}{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100), st.integers(0, 13),
              st.integers(0, 32), SPACES),
    st.sampled_from(["2023-9-3", "09/30/2023", "2023-09-30T00:00:00", "n/a", ""]),
    st.none(),
)
YEAR_TEXT = st.one_of(
    st.builds(lambda y, f, sp: f"{sp}{y}{f}{sp}", st.integers(1990, 2030), st.sampled_from(["", ".0", ".5", ".00"]), SPACES),
    st.sampled_from(["FY23", "2,023", "", "2023e0"]),
    st.none(),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@SETTINGS
@given(values=st.lists(AMOUNT_TEXT, min_size=1, max_size=60))
def test_amount_matches_python_rule(spark, values):
    assert _column(spark, values, P.parse_amount) == [py_amount(v) for v in values]


@SETTINGS
@given(values=st.lists(DATE_TEXT, min_size=1, max_size=60))
def test_date_matches_python_rule(spark, values):
    assert _column(spark, values, P.parse_date) == [py_date(v) for v in values]


@SETTINGS
@given(values=st.lists(YEAR_TEXT, min_size=1, max_size=60))
def test_year_matches_python_rule(spark, values):
    assert _column(spark, values, P.parse_year) == [py_year(v) for v in values]


NAMES = st.sampled_from(["A", " A ", "a", "B", "   ", None, "C\t"])
RAW_ROW = st.tuples(DATE_TEXT, YEAR_TEXT, NAMES, NAMES, AMOUNT_TEXT)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(RAW_ROW, min_size=1, max_size=80))
def test_cleaning_invariants(spark, rows):
    loaded = dt.datetime(2024, 1, 1)
    data = [(i + 1, d, y, a, li, amt, loaded, "t") for i, (d, y, a, li, amt) in enumerate(rows)]
    raw = spark.createDataFrame(data, "_ingest_order bigint, record_date string, stmt_fiscal_year string, "
                                      "account_desc string, line_item_desc string, consolidated_bil_amt string, "
                                      "_ingested_at timestamp, _source string")
    audit = cleaning.row_audit(raw, OUTLAYS, PARITY).collect()[0]
    assert audit["rows_in"] == audit["rows_incomplete"] + audit["rows_duplicate"] + audit["rows_out"]
    one = sorted(map(tuple, cleaning.clean_feed(raw.repartition(1), OUTLAYS, PARITY, keep_order=True).collect()), key=repr)
    many = sorted(map(tuple, cleaning.clean_feed(raw.repartition(7), OUTLAYS, PARITY, keep_order=True).collect()), key=repr)
    assert one == many and len(one) == audit["rows_out"]
    kept = cleaning.clean_feed(raw, OUTLAYS, PARITY, keep_order=True)
    again = cleaning.keep_first(kept, list(OUTLAYS.parity_keys))
    assert sorted(map(tuple, again.collect()), key=repr) == one
    rejected = cleaning.rejected_rows(raw, OUTLAYS, PARITY).count()
    assert rejected == audit["rows_incomplete"] + audit["rows_duplicate"]


def test_revenue_spec_requires_all_four_fields():
    assert REVENUES.required == ("date", "fiscal_year", "agency_name", "net_cost")
