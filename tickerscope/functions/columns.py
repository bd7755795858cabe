"""Scalar column expressions.

Spark runs in ANSI mode, where ``/`` throws on a zero divisor; every ratio here
goes through ``try_divide`` and then :func:`finite`, so a zero or missing divisor
gives NULL and no result is NaN or infinite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerscope.config import EXCHANGE_SUFFIX

_PERIOD_UNITS = {"M": "month", "Q": "quarter", "Y": "year"}
# Plain or exponent notation of a finite decimal number.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def finite(c: Column | str) -> Column:
    """NULL for NaN and +-infinity, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def number_text(trimmed: Column) -> Column:
    """Double from trimmed text in plain or exponent notation, NULL for other text (may overflow to inf)."""
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def whole_number(d: Column) -> Column:
    """Bigint of a double holding a finite whole number in the bigint range, NULL otherwise."""
    return F.when((F.abs(d) < F.lit(9.2e18)) & (d == F.floor(d)), d.cast("bigint"))


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL for a zero or missing divisor and for non-finite results."""
    return finite(F.try_divide(num.cast("double"), den.cast("double")))


def parse_number(text: Column) -> Column:
    """Double from text holding a finite number; anything else gives NULL."""
    return finite(number_text(F.trim(text)))


def parse_whole_number(text: Column) -> Column:
    """Bigint from text holding a whole number; anything else gives NULL."""
    return whole_number(parse_number(text))


def qualify_symbol(symbol: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Exchange ticker of a bare symbol."""
    return F.concat(symbol, F.lit(suffix))


def period_start(date: Column, periodicity: str) -> Column:
    """First day of the date's calendar month, quarter or year."""
    return F.trunc(date, _PERIOD_UNITS[periodicity])


def prediction_date(period: Column, months: int) -> Column:
    """The forecast date: the latest period moved forward by some months."""
    return F.add_months(period, months)


def period_label(period: Column) -> Column:
    """Year-month text of a period, such as 2024-07."""
    return F.date_format(period, "yyyy-MM")


def round9(c: Column) -> Column:
    """Value rounded to 9 places, the tie-break precision of all rankings."""
    return F.round(c, 9)
