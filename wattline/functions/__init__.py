"""Column expressions shared by batch and streaming operators."""

from wattline.functions.codes import (
    ALERT_OFF_HOURS,
    ALERT_OVERCURRENT,
    ALERT_SUDDEN_DROP,
    SEVERITY_CRITICAL,
    SEVERITY_INFO,
    SEVERITY_WARNING,
    STATUS_LATE,
    STATUS_OFFLINE,
    STATUS_ONLINE,
    severity_rank,
    status_at,
)
from wattline.functions.numeric import dec, exact, round_half_away, round_ratio, to_double
from wattline.functions.power import effective_power, effective_power_exact
from wattline.functions.timefn import (
    date_period,
    elapsed_micros,
    epoch_micros,
    is_off_hours,
    micros_to_minutes,
    month_start,
    ts_period,
    weekday_sunday0,
)

__all__ = [
    "ALERT_OFF_HOURS", "ALERT_OVERCURRENT", "ALERT_SUDDEN_DROP", "SEVERITY_CRITICAL",
    "SEVERITY_INFO", "SEVERITY_WARNING", "STATUS_LATE", "STATUS_OFFLINE", "STATUS_ONLINE",
    "severity_rank", "status_at", "dec", "exact", "round_half_away", "round_ratio", "to_double",
    "effective_power", "effective_power_exact", "date_period", "elapsed_micros", "epoch_micros",
    "is_off_hours",
    "micros_to_minutes", "month_start", "ts_period", "weekday_sunday0",
]
