"""Repeatable random draws computed from a row's identity.

``F.rand(seed)`` depends on how rows are split into partitions, so a
generator built on it changes with the cluster layout. Here every draw is a
64-bit hash of (seed, label, row id): the same inputs give the same value on
any layout, and each column gets its own label so its draws are independent
of the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, label: str, row_id: Column) -> Column:
    """A 64-bit hash of (seed, label, row id); uniform over longs."""
    return F.xxhash64(F.lit(int(seed)), F.lit(label), row_id)


def uniform_index(seed: int, label: str, row_id: Column, n: int | Column) -> Column:
    """A uniform integer in 0 .. n-1 (a long)."""
    size = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(draw(seed, label, row_id), size.cast("long"))


def uniform_int(seed: int, label: str, row_id: Column, low: int, high: int) -> Column:
    """A uniform integer from ``low`` to ``high``, both included."""
    return (F.lit(int(low)) + uniform_index(seed, label, row_id, high - low + 1)).cast("int")


def uniform_cents(seed: int, label: str, row_id: Column, low: float, high: float) -> Column:
    """A uniform amount with two decimals from ``low`` to ``high``, both included, as decimal(18,2)."""
    low_c, high_c = round(low * 100), round(high * 100)
    cents = F.lit(low_c) + uniform_index(seed, label, row_id, high_c - low_c + 1)
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)")


def pick(seed: int, label: str, row_id: Column, values: list[str] | tuple[str, ...]) -> Column:
    """One of ``values``, each equally likely."""
    index = (uniform_index(seed, label, row_id, len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def unit_interval(seed: int, label: str, row_id: Column) -> Column:
    """A uniform double in [0, 1) with 53 bits of resolution."""
    bits = F.shiftrightunsigned(draw(seed, label, row_id), 11)
    return bits.cast("double") / F.lit(float(1 << 53))
