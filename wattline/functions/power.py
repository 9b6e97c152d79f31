"""Effective power of a reading.

Devices sometimes omit power.  The effective power is the stored power, or
current times voltage where power is missing (NULL if either is missing).  A
stored power that differs from current x voltage is kept as reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def effective_power_exact(power="power_w", current="current_a", voltage="voltage_v") -> Column:
    """Effective power as a ``decimal(18,4)`` (exact to 0.1 mW, 8 bytes wide).

    Stored values are read at their exact decimal form.  A value too large for
    the type (junk beyond 10^14 W) becomes NULL instead of failing the job.
    """
    p = _c(power).try_cast("decimal(18,4)")
    product = _c(current).try_cast("decimal(12,4)") * _c(voltage).try_cast("decimal(10,4)")
    return F.coalesce(p, product.try_cast("decimal(18,4)"))


def effective_power(power="power_w", current="current_a", voltage="voltage_v") -> Column:
    """Effective power as a double: the stored value untouched, or the exact product."""
    return F.coalesce(_c(power), effective_power_exact(power, current, voltage).cast("double"))
