"""Exact decimal arithmetic and rounding.

Measures are stored as doubles, but every figure we report is defined on the
exact decimal value of the stored numbers, rounded half away from zero.  We
therefore convert to decimals once, add decimals (so the order of a distributed
sum cannot change the result), and divide with integer arithmetic so a ratio
is rounded exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used when a stored double must be held exactly: every stored measure
# has far fewer decimals than this.
EXACT_SCALE = 6


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dec(x, scale: int = EXACT_SCALE, precision: int = 24) -> Column:
    """Exact decimal of a stored double (its shortest decimal form)."""
    return _c(x).cast(f"decimal({precision},{scale})")


def exact(value) -> Column:
    """Decimal literal, so comparisons against it are exact."""
    return F.lit(Decimal(str(value)))


def round_half_away(x, places: int) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_c(x), places).cast(f"decimal(38,{places})")


def round_ratio(num, den, places: int, scale: int = 9) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    Both operands are decimals with at most ``scale`` decimals.  They are
    scaled to integers A and B, and the rounded magnitude is the integer
    quotient ``(2*A*10^places + B) // (2*B)``, taken through an exact
    remainder.  No intermediate rounding can push a value across a half-way
    point.  NULL when either side is NULL or the denominator is zero.
    """
    num, den = _c(num), _c(den)
    factor = F.lit(Decimal(10) ** scale)
    a = (F.abs(num) * factor).cast("decimal(38,0)")
    b = (F.abs(den) * factor).cast("decimal(38,0)")
    top = ((a * F.lit(Decimal(2) * Decimal(10) ** places)).cast("decimal(38,0)") + b) \
        .cast("decimal(38,0)")
    bottom = (b * F.lit(Decimal(2))).cast("decimal(38,0)")
    whole = F.when(b != 0, ((top - top % bottom) / bottom).cast("decimal(38,0)"))
    magnitude = whole * F.lit(Decimal(1).scaleb(-places))
    negative = (num < 0) != (den < 0)
    return F.when(negative, -magnitude).otherwise(magnitude).cast(f"decimal(38,{places})")


def to_double(x) -> Column:
    """Final cast of a decimal result to the double the reports expose."""
    return _c(x).cast("double")
