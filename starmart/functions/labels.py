"""Canonical labels of the star's descriptive columns, and matching raw labels to them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product categories, in the source's order.
CATEGORIES: tuple[str, ...] = ("Electronics", "Stationery", "Clothing", "Groceries")
# Customer regions: countries where customers live, in the source's order.
REGIONS: tuple[str, ...] = ("USA", "UK", "Germany", "France", "Canada", "Australia")
# Store cities, in the source's order.
CITIES: tuple[str, ...] = ("New York", "Berlin", "London", "Paris", "Toronto", "Sydney")
# Store countries, in the source's order.
COUNTRIES: tuple[str, ...] = ("USA", "Germany", "UK", "France", "Canada", "Australia")

# Which canonical list each (table, column) label column uses.
LABEL_COLUMNS: list[tuple[str, str, tuple[str, ...]]] = [
    ("product_dim", "Category", CATEGORIES),
    ("customer_dim", "Region", REGIONS),
    ("store_dim", "Country", COUNTRIES),
    ("store_dim", "City", CITIES),
]


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def canonical(text: Column, values: tuple[str, ...]) -> Column:
    """The value of ``values`` that ``text`` spells, ignoring case and outer white space.

    Null when ``text`` is null or matches none.
    """
    key = F.upper(strip_space(text))
    expr = None
    for value in values:
        cond = key == F.lit(value.upper())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def normalized(text: Column) -> Column:
    """Trimmed, upper-case form of a label for comparisons across tables; null stays null."""
    return F.upper(F.trim(text))
