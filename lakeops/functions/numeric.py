"""Exact decimal arithmetic and rounding (half-up), ratios that are null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c, scale: int, type_name: str) -> Column:
    """Round half-up to ``scale`` decimals and cast to the output decimal type."""
    return F.round(_col(c), scale).cast(type_name)


def try_ratio(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_col(num), _col(den))


def pct(num, den, scale: int = 2, type_name: str = "decimal(5,2)") -> Column:
    """100 * num / den, rounded half-up once; null when den is 0 or null.

    Whole numbers keep the division exact: operands count with four decimals."""
    n, d = ((_col(c).cast("decimal(20,4)") * F.lit(10_000)).cast("decimal(24,0)") for c in (num, den))
    twice = F.abs(n) * F.lit(2 * 100 * 10**scale).cast("decimal(9,0)") + F.abs(d)
    whole = F.nullif(F.abs(d) * F.lit(2).cast("decimal(1,0)"), F.lit(0).cast("decimal(1,0)"))
    steps = F.round((twice - twice % whole) / whole, 0)
    return (F.signum(n) * F.signum(d) * steps / F.lit(10**scale)).cast("decimal(38,6)").cast(type_name)


def clamp(c, lo, hi) -> Column:
    return F.least(F.greatest(_col(c), F.lit(lo)), F.lit(hi))


def cents(c) -> Column:
    """Money as whole cents (bigint); exact for values with at most two decimals."""
    return (_col(c).cast("decimal(20,2)") * F.lit(100)).cast("bigint")


def from_cents(c, type_name: str = "decimal(18,2)") -> Column:
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast(type_name)
