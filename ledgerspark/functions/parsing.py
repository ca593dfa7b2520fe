"""Column expressions that turn raw feed text into typed values.

Every function here maps ``Column -> Column`` and stays inside Spark's
built-in expressions, so parsing runs in whole-stage generated code on the
executors.  Bad input never raises: it becomes NULL, which the cleaners then
treat as a missing field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of a text field: every character that
# Unicode treats as white space, plus the four information separators
# U+001C to U+001F that many text tools also count as white space.
STRIP_CHARACTERS = (
    "\t\n\u000b\u000c\r"
    "\u001c\u001d\u001e\u001f"
    " \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.  Nothing else is accepted, so NaN, inf,
# currency signs, parentheses, suffixes and inner spaces fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Common shapes that a plain cast parses exactly: an amount with at most 14
# integer and 4 fractional digits (no rounding, always below the limit), and a
# whole number with an optional all-zero fraction.
PLAIN_AMOUNT_PATTERN = r"^[+-]?[0-9]{1,14}(\.[0-9]{0,4})?$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"

AMOUNT_TYPE = "decimal(18,4)"
AMOUNT_DIGITS = 14  # before the point


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL.

    ``btrim`` with a character set works on code points and runs in linear
    time; an anchored regular expression would rescan long names.
    """
    return F.btrim(_col(c), F.lit(STRIP_CHARACTERS))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits_and_point(number: Column) -> Column:
    """The ``digits`` of a decimal number without leading zeros, and how many of them stand before the ``point``.

    The exponent only moves the point, so nothing is rounded, however long the
    number is.  An exponent past a billion counts as a billion.
    """
    def read(parts: Column) -> Column:
        mantissa, exponent = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
        far = F.when(F.startswith(exponent, F.lit("-")), -(10**9)).otherwise(10**9)
        power = F.greatest(F.least(F.coalesce(exponent.try_cast("bigint"), far), F.lit(10**9)), F.lit(-(10**9)))
        written = F.replace(mantissa, F.lit("."), F.lit(""))
        digits = F.ltrim(written, F.lit("0"))
        before = F.length(F.substring_index(mantissa, ".", 1)) - F.length(written) + F.length(digits)
        return F.struct(digits.alias("digits"), (before + F.when(exponent.isNull(), 0).otherwise(power)).alias("point"))

    return _let(F.split(F.lower(F.regexp_replace(number, "^[+-]", "")), "e"), read)


def _sign(number: Column) -> Column:
    return F.when(F.startswith(number, F.lit("-")), "-").otherwise("")


def parse_amount(c: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse an amount text into a decimal with four places.

    The text is stripped and every comma removed.  Only a plain decimal
    number (sign, point and exponent allowed) is read; it is rounded half-up
    to four places and becomes NULL from 1e14 in absolute value.
    """
    s = F.replace(strip_text(c), F.lit(","), F.lit(""))

    def cut(n: Column) -> Column:
        """The number up to its fifth place, which is all that rounding looks at."""
        digits, point = n["digits"], n["point"]
        filled = F.rpad(F.concat(F.repeat(F.lit("0"), F.greatest(F.lit(1) - point, F.lit(0)).cast("int")), digits), 40, "0")
        before = F.greatest(point, F.lit(1)).cast("int")
        size = F.concat(F.substring(filled, F.lit(1), before), F.lit("."), F.substring(filled, before + 1, F.lit(5)))
        return F.when((digits == "") | (point < -4), "0").when(point <= AMOUNT_DIGITS, size)

    exact = F.concat(_sign(s), _let(_digits_and_point(s), cut)).try_cast("decimal(20,5)")
    return F.when(s.rlike(PLAIN_AMOUNT_PATTERN), s.try_cast(data_type)).when(
        s.rlike(NUMBER_PATTERN), F.round(exact, 4).try_cast(data_type)  # 1e14, if rounded up to, does not fit
    )


def parse_date(c: Column | str) -> Column:
    """Parse an ISO ``yyyy-MM-dd`` date naming a real day; anything else is NULL."""
    s = strip_text(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))


def parse_year(c: Column | str) -> Column:
    """Parse a whole number written as a decimal (``2023``, ``2023.0``); else NULL.

    Commas are not removed, so ``2,023`` is NULL, as is a fractional year.
    """
    s = strip_text(c)

    def whole(n: Column) -> Column:
        digits, point = n["digits"], n["point"]
        fits = (F.length(F.rtrim(digits, F.lit("0"))) <= point) & (point <= 19)
        return F.when(digits == "", "0").when(fits, F.rpad(digits, point.cast("int"), "0"))

    return F.when(s.rlike(WHOLE_NUMBER_PATTERN), F.substring_index(s, ".", 1).try_cast("bigint")).when(
        s.rlike(NUMBER_PATTERN) & s.rlike(r"[eE]|^[+-]?\.0+$"),
        F.concat(_sign(s), _let(_digits_and_point(s), whole)).try_cast("bigint"),
    )


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def fiscal_year_label(year: Column | str) -> Column:
    """``FY2023``; NULL for a NULL year."""
    return F.concat(F.lit("FY"), _col(year).cast("string"))


def constant_quarter_label(year: Column | str) -> Column:
    """The quarter label of the parity profile: always ``FY<year>-Q1``."""
    return F.concat(fiscal_year_label(year), F.lit("-Q1"))


def fiscal_month(date: Column | str, start_month: int = 10) -> Column:
    """Month number within the fiscal year, 1 for ``start_month``."""
    return (F.pmod(F.month(_col(date)) - F.lit(start_month), F.lit(12)) + 1).cast("int")


def fiscal_quarter(date: Column | str, start_month: int = 10) -> Column:
    """Quarter 1..4 within a fiscal year that starts in ``start_month``."""
    return (F.floor((fiscal_month(date, start_month) - 1) / 3) + 1).cast("int")


def fiscal_quarter_label(year: Column | str, date: Column | str, start_month: int = 10) -> Column:
    """``FY2023-Q2``; NULL when the year or the date is NULL."""
    q = fiscal_quarter(date, start_month)
    return F.concat(fiscal_year_label(year), F.lit("-Q"), q.cast("string"))


def calendar_month_label(date: Column | str) -> Column:
    """English month name and four-digit year, e.g. ``September 2023``."""
    return F.date_format(_col(date), "MMMM yyyy")


def implied_fiscal_year(date: Column | str, start_month: int = 10) -> Column:
    """Fiscal year a date falls in: its calendar year, plus one from ``start_month``."""
    d = _col(date)
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("bigint")
