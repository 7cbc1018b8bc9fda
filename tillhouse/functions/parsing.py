"""Strict parsers for the string columns of the raw order feed. Invalid input yields null.

Spark's casts alone are too lenient: they accept ``2026`` as a date and ``NaN`` or ``1d`` as
numbers. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
# Checks only for allowed characters; the cast rejects malformed sequences of them.
DECIMAL_CHARS_PATTERN = r"^ *+[0-9.eE+-]++ *+\z"
_YEAR_FIRST_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def is_day_first(text: Column) -> Column:
    """Check whether a date string should be parsed as day/month/year."""
    return text.contains("/")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits ``data_type``, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, ignoring surrounding spaces."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(DECIMAL_CHARS_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_mixed_date(text: Column) -> Column:
    """Parse day/month/year, or year-month-day from the first ten characters.

    A string containing a slash must be day/month/year, with no fallback and no trailing time.
    """
    year_first = F.when(
        is_day_first(text), F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    )
    year_first = year_first.otherwise(F.substring(text, 1, 10))
    return F.when(year_first.rlike(_YEAR_FIRST_PATTERN), year_first.try_cast("date"))


def safe_cast(text: Column, data_type: str) -> Column:
    """Parse a string as ``int``, ``bigint``, ``double`` or ``date``."""
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type == "double":
        return parse_decimal(text)
    if data_type == "date":
        return parse_mixed_date(text)
    raise ValueError(f"no reader for type {data_type!r}")
