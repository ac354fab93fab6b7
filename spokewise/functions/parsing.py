"""Typed reads of raw text: NULL for anything that does not parse."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The longest leading number after leading whitespace, as a JavaScript
# parseFloat reads it: sign, digits with an optional fraction, exponent.
LEADING_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
# Wall-clock timestamp: date, space or T, time, optional fraction up to six
# digits, optional offset that is ignored.
TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)([+-][0-9]{2}:[0-9]{2})?\z"
# Accepted date layouts, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "dd-MMM-yyyy")
# Text read as true; NULL stays NULL and anything else is false.
TRUE_WORDS = ("Y", "YES", "TRUE", "1")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Trimmed plain decimal text rounded half away from zero to ``scale``.

    Exponents, thousands separators, junk and values too wide for the type
    give NULL.
    """
    s = F.trim(col_of(c))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(f"decimal({precision},{scale})"))


def plain_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Plain decimal text rounded half away from zero to a whole number."""
    return plain_decimal(c, 38, 0).try_cast(type_name)


def leading_number(c: Column | str) -> Column:
    """The longest leading number of the text as a double; NULL if none."""
    found = F.regexp_extract(col_of(c), LEADING_NUMBER, 1)
    return F.when(found != "", found.try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """A real calendar day in one of the accepted layouts, else NULL."""
    s = F.trim(col_of(c))
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in DATE_FORMATS])


def parse_timestamp(c: Column | str) -> Column:
    """Zone-free wall-clock time; a trailing offset is dropped, not applied.

    One regex pass extracts the time of day (with fraction) of a matching
    text, empty otherwise; the date is then the text's first ten characters.
    """
    s = F.trim(col_of(c))
    time_of_day = F.regexp_extract(s, TIMESTAMP_TEXT, 2)
    text = F.concat(F.substring(s, 1, 10), F.lit(" "), time_of_day)
    return F.when(time_of_day != "", text.try_cast("timestamp_ntz"))


def yes_no(c: Column | str) -> Column:
    s = F.upper(F.trim(col_of(c)))
    return F.when(s.isNull(), F.lit(None).cast("boolean")).otherwise(s.isin(*TRUE_WORDS))


def blank_to_null(c: Column | str) -> Column:
    s = F.trim(col_of(c))
    return F.when(s != "", s)


def hour_index(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of the time truncated to the hour."""
    t = col_of(ts)
    return (F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 24
            + F.hour(t))


def ntz(moment) -> Column:
    """A zone-free timestamp literal for a Python datetime (or a Column as is)."""
    if isinstance(moment, Column):
        return moment
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
