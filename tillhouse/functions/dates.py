"""Integer date keys. They sort chronologically, so range filters need no date dimension join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return month_key(day) * 100 + F.dayofmonth(day)


def month_key(day: Column) -> Column:
    """Convert a date to a yyyymm integer key."""
    return F.year(day) * 100 + F.month(day)


def month_of_key(date_id: Column) -> Column:
    """Extract the yyyymm month key from a yyyymmdd date key."""
    return (date_id / 100).cast("int")


def date_from_key(date_id: Column) -> Column:
    """Convert a yyyymmdd key to a date."""
    return F.make_date(
        (date_id / 10000).cast("int"), month_of_key(date_id) % 100, date_id % 100
    )


def month_index(month_id: Column) -> Column:
    """Convert a yyyymm key to a sequential index, so subtraction gives a difference in months."""
    return (month_id / 100).cast("int") * 12 + month_id % 100


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension columns for a date. Month names are always in English."""
    return {
        "date_id": date_key(day),
        "full_date": day,
        "year": F.year(day),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "day": F.dayofmonth(day),
        "quarter": F.quarter(day),
    }
