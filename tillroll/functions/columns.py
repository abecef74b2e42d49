"""Column expressions shared by the jobs: number and date parsing, finiteness,
rounding and text helpers.  Everything here is a built-in Spark expression, so
it stays inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")

# Plain decimal number text: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite number words accepted in any case, optionally signed.
NON_FINITE_WORD = r"^[+-]?(inf|infinity|nan)$"


def is_finite(c: Column) -> Column:
    """True only for a non-null, finite double (NaN and infinities are not)."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def parse_number(text: Column) -> Column:
    """Number text to double; anything that is not a number becomes null.

    Surrounding spaces are trimmed.  Overflow gives an infinity, and the words
    inf, infinity and nan (any case, optional sign) give infinity or NaN.
    Thousands separators, trailing letters, empty text and NA are null.
    """
    t = F.trim(text)
    low = F.lower(t)
    word = F.regexp_replace(low, r"^[+-]", "")
    negative = t.startswith("-")
    return (
        F.when(t.rlike(DECIMAL_NUMBER), t.cast("double"))
        .when(
            low.rlike(NON_FINITE_WORD),
            F.when(word == "nan", F.lit(float("nan")))
            .when(negative, F.lit(-INF))
            .otherwise(F.lit(INF)),
        )
        .otherwise(F.lit(None).cast("double"))
    )


# Accepted invoice-date layouts, after trimming white space: year first, month
# first, and day first, which only a first number over 12 can mean.
_TIME = r"[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"
_YEAR_FIRST = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{_TIME})?$"
_REST = rf"([/-])([0-9]{{1,2}})\2([0-9]{{4}})((?: {_TIME})?)$"
_MONTH_FIRST = rf"^(0?[0-9]|1[0-2]){_REST}"
_DAY_FIRST = rf"^(1[3-9]|[2-9][0-9]){_REST}"


def parse_mixed_date(text: Column) -> Column:
    """Invoice-date text in one of several layouts to timestamp without zone.

    Layouts: ``YYYY-MM-DD``; that date, a space or ``T`` and ``H:MM`` or
    ``H:MM:SS``; ``A/B/YYYY`` or ``A-B-YYYY`` with an optional ``H:MM[:SS]``,
    where A is the month when it is at most 12 and the day otherwise.  Text in
    no layout, or naming an impossible date or time (month 13, 30 February,
    hour 24, minute 60), gives null.

    A date with the year last is put in order by one replacement; the cast reads
    the numbers and rejects impossible ones.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    ordered = (
        F.when(t.rlike(_YEAR_FIRST), t)
        .when(t.rlike(_MONTH_FIRST), F.regexp_replace(t, _MONTH_FIRST, "$4-$1-$3$5"))
        .when(t.rlike(_DAY_FIRST), F.regexp_replace(t, _DAY_FIRST, "$4-$3-$1$5"))
    )
    return ordered.try_cast("timestamp_ntz")


def with_parsed_date(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``, the parsed invoice date of text column ``source``."""
    return df.withColumn(target, parse_mixed_date(F.col(source)))


def integer_text(value: Column) -> Column:
    """A number truncated toward zero, written as plain decimal digits."""
    truncated = value - (value % F.lit(1.0)) + F.lit(0.0)
    return (
        F.when(is_finite(value) & (F.abs(value) < F.lit(9.0e18)), value.cast("bigint").cast("string"))
        .when(is_finite(value), F.format_string("%.0f", truncated))
    )


def trim_unicode(c: Column) -> Column:
    """Trim Unicode white space (spaces, tabs, no-break spaces) at both ends."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def round_half_even(c: Column, digits: int) -> Column:
    return F.bround(c, digits)


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed days between two timestamps (24-hour periods, floored),
    so 23:00 to 01:00 the next day is 0 days."""
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.floor(seconds / F.lit(86_400)).cast("bigint")
