"""Calendar expressions: integer day keys and the attributes of a day.

A day key is the date written as the integer yyyyMMdd (20200229 for
29 February 2020). Keys have gaps at month and year ends, so day arithmetic
always goes through real dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lateness bands of an arrival against its sale day, as (label, highest day count).
LATENESS_BANDS: list[tuple[str, int | None]] = [
    ("0-1", 1),
    ("2-7", 7),
    ("8-30", 30),
    ("31-90", 90),
    ("over 90", None),
]


def date_key(date: Column) -> Column:
    """The integer yyyyMMdd key of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def date_from_key(key: Column) -> Column:
    """The date a yyyyMMdd key names; null when the key is null or not a real date."""
    text = F.lpad(key.cast("string"), 8, "0")
    parsed = F.try_to_date(text, "yyyyMMdd")
    in_range = (key >= F.lit(10000101)) & (key <= F.lit(99991231))
    return F.when(in_range, parsed)


def month_name(date: Column) -> Column:
    """Full English month name: 'January' to 'December'."""
    return F.date_format(date, "MMMM")


def quarter_label(date: Column) -> Column:
    """'Q1' for January to March, up to 'Q4' for October to December."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def iso_weekday(date: Column) -> Column:
    """Day of the week numbered 1 for Monday to 7 for Sunday."""
    return (F.weekday(date) + 1).cast("int")


def weekday_name(date: Column) -> Column:
    """English day name: 'Monday' to 'Sunday'."""
    return F.date_format(date, "EEEE")


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive quarter number (year * 4 + quarter - 1) from a year and a 'Qn' label."""
    return year * 4 + F.substring(quarter, 2, 1).cast("int") - 1


def month_index(year: Column, month: Column) -> Column:
    """Consecutive month number (year * 12 + month - 1)."""
    return year * 12 + month - 1


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def calendar_attributes(date: Column) -> dict[str, Column]:
    """The date dimension's attributes of a date, by column name."""
    return {
        "DateID": date_key(date),
        "Date": date,
        "Day": F.dayofmonth(date).cast("int"),
        "Month": month_name(date),
        "Year": F.year(date).cast("int"),
        "Quarter": quarter_label(date),
    }


def lateness_band(days: Column) -> Column:
    """Band label of a lateness in days; 'unknown' when the lateness is null."""
    expr = F.when(days.isNull(), F.lit("unknown"))
    for label, upper in LATENESS_BANDS:
        expr = expr.when(days <= upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr
