"""Stored codes and the expressions that rank or derive them.

The codes keep the spelling the metering backend stores, so its data loads
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.timefn import ts_literal

# Alert types: overcurrent, consumption out of hours, sudden drop.
ALERT_OVERCURRENT = "sobrecorrente"
ALERT_OFF_HOURS = "consumo_fora_horario"
ALERT_SUDDEN_DROP = "queda_brusca"

# Severities: critical, warning, info.
SEVERITY_CRITICAL = "critico"
SEVERITY_WARNING = "aviso"
SEVERITY_INFO = "info"

# Device status codes: online, late, offline.
STATUS_ONLINE = "ONLINE"
STATUS_LATE = "ATRASO"
STATUS_OFFLINE = "OFFLINE"


def severity_rank(severity="severity") -> Column:
    """1 for exactly 'critico', 2 for exactly 'aviso', 3 for anything else."""
    s = F.col(severity) if isinstance(severity, str) else severity
    return (F.when(s == SEVERITY_CRITICAL, 1).when(s == SEVERITY_WARNING, 2).otherwise(3))


def status_at(last_ts, as_of, late_minutes: int = 10, offline_minutes: int = 60) -> Column:
    """OFFLINE, ATRASO or ONLINE by strict comparison on unrounded time.

    Silence of exactly ``late_minutes`` is still online; exactly
    ``offline_minutes`` is late.  No reading at all is offline.
    """
    last = F.col(last_ts) if isinstance(last_ts, str) else last_ts
    now = ts_literal(as_of)
    return (
        F.when(last.isNull(), STATUS_OFFLINE)
        .when(last < now - F.make_dt_interval(mins=F.lit(offline_minutes)), STATUS_OFFLINE)
        .when(last < now - F.make_dt_interval(mins=F.lit(late_minutes)), STATUS_LATE)
        .otherwise(STATUS_ONLINE)
    )
