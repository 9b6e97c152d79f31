"""Fixed schemas of the metering tables, with keys, defaults and domains.

Times are wall-clock ``timestamp_ntz`` values; ids are ``bigint``.  Stored codes
keep the spelling the metering backend writes (Portuguese), so existing data
loads unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, B, I = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sites": _schema(("site_id", L), ("site", S), ("floor", I), ("description", S)),
    "areas": _schema(("area_id", L), ("area", S), ("site_id", L), ("description", S)),
    "panels": _schema(
        ("panel_id", L), ("panel", S), ("site_id", L), ("area_id", L),
        ("parent_panel_id", L), ("description", S),
    ),
    "devices": _schema(
        ("device_id", L), ("device", S), ("panel_id", L), ("active", B),
        ("installed_at", TS), ("notes", S),
    ),
    "channels": _schema(
        ("channel_id", L), ("device_id", L), ("phase", S), ("kind", S), ("channel", S),
    ),
    "readings": _schema(
        ("reading_id", L), ("ts", TS), ("channel_id", L), ("current_a", D),
        ("voltage_v", D), ("power_w", D), ("valid", B), ("created_at", TS),
    ),
    "alerts": _schema(
        ("alert_id", L), ("channel_id", L), ("alert_type", S), ("severity", S),
        ("message", S), ("value", D), ("threshold", D), ("ts", TS), ("resolved", B),
        ("created_at", TS),
    ),
    "invoices": _schema(
        ("invoice_id", L), ("site_id", L), ("month", DT), ("total_amount", T.DecimalType(18, 2)),
        ("billed_kwh", D), ("description", S), ("created_at", TS),
    ),
    "tariffs": _schema(
        ("tariff_id", L), ("site_id", L), ("price_per_kwh", T.DecimalType(12, 6)),
        ("valid_from", DT), ("description", S), ("created_at", TS),
    ),
    "goals": _schema(
        ("goal_id", L), ("site_id", L), ("panel_id", L), ("description", S),
        ("baseline_kwh", D), ("target_kwh", D), ("start_date", DT), ("end_date", DT),
        ("created_at", TS),
    ),
    "daily_energy": _schema(("channel_id", L), ("day", DT), ("kwh", D)),
    "daily_energy_history": _schema(
        ("channel_id", L), ("day", DT), ("first_kwh", D), ("created_at", TS), ("kwh", D),
        ("revised_at", TS), ("revisions", L),
    ),
    "readings_archive": _schema(
        ("channel_id", L), ("slot_start", TS), ("readings", L), ("current_count", L), ("sum_a", D),
        ("max_a", D), ("power_count", L), ("sum_w", D), ("max_w", D), ("kwh", D),
    ),
    "allocations": _schema(
        ("invoice_id", L), ("area_id", L), ("kwh", D), ("share_pct", D), ("amount", D),
    ),
    "device_status": _schema(
        ("device_id", L), ("status", S), ("last_ts", TS), ("power_w", D), ("updated_at", TS),
    ),
}

# Alert rows raised by the rules carry the reading they came from.
ALERT_EVENT_SCHEMA = _schema(
    ("reading_id", L), ("channel_id", L), ("ts", TS), ("alert_type", S), ("severity", S),
    ("value", D), ("threshold", D), ("message", S), ("resolved", B),
)

# First column of every table is its row id.
PRIMARY_KEYS: dict[str, list[str]] = {
    name: [schema.fieldNames()[0]] for name, schema in SCHEMAS.items()
}
PRIMARY_KEYS["daily_energy"] = ["channel_id", "day"]
PRIMARY_KEYS["daily_energy_history"] = ["channel_id", "day"]
PRIMARY_KEYS["readings_archive"] = ["channel_id", "slot_start"]
PRIMARY_KEYS["allocations"] = ["invoice_id", "area_id"]
PRIMARY_KEYS["device_status"] = ["device_id"]

# Unique keys besides the row id.
UNIQUE_KEYS: dict[str, list[str]] = {
    "invoices": ["site_id", "month"],
    "tariffs": ["site_id", "valid_from"],
    "daily_energy": ["channel_id", "day"],
    "allocations": ["invoice_id", "area_id"],
    "device_status": ["device_id"],
}

# Columns that must hold a value, besides each table's first column.
REQUIRED: dict[str, list[str]] = {
    "sites": ["site"],
    "areas": ["area"],
    "panels": ["panel"],
    "devices": ["device"],
    "channels": [],
    "readings": ["ts"],
    "alerts": ["ts"],
    "invoices": ["month", "total_amount"],
    "tariffs": ["price_per_kwh", "valid_from"],
    "goals": ["baseline_kwh", "target_kwh", "start_date"],
    "daily_energy": ["day", "kwh"],
    "allocations": ["kwh", "share_pct", "amount"],
    "device_status": ["status"],
}

# Values an omitted column takes on load.  "now" means the load time.
DEFAULTS: dict[str, dict[str, object]] = {
    "devices": {"active": True},
    "readings": {"valid": True, "created_at": "now"},
    "alerts": {"resolved": False, "created_at": "now"},
    "invoices": {"created_at": "now"},
    "tariffs": {"created_at": "now"},
    "goals": {"created_at": "now"},
    "device_status": {"updated_at": "now"},
}

# References child(column) -> parent(column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("areas", "site_id", "sites", "site_id"),
    ("panels", "site_id", "sites", "site_id"),
    ("invoices", "site_id", "sites", "site_id"),
    ("tariffs", "site_id", "sites", "site_id"),
    ("goals", "site_id", "sites", "site_id"),
    ("panels", "area_id", "areas", "area_id"),
    ("panels", "parent_panel_id", "panels", "panel_id"),
    ("devices", "panel_id", "panels", "panel_id"),
    ("goals", "panel_id", "panels", "panel_id"),
    ("channels", "device_id", "devices", "device_id"),
    ("readings", "channel_id", "channels", "channel_id"),
    ("alerts", "channel_id", "channels", "channel_id"),
    ("daily_energy", "channel_id", "channels", "channel_id"),
    ("allocations", "invoice_id", "invoices", "invoice_id"),
    ("allocations", "area_id", "areas", "area_id"),
    ("device_status", "device_id", "devices", "device_id"),
]

# Allowed values of checked text columns (compared exactly).
PHASES = ("A", "B", "C")
STATUS_CODES = ("ONLINE", "ATRASO", "OFFLINE")
# Alert types (overcurrent, out-of-hours consumption, sudden drop) and
# severities (info, warning, critical) as the alert log stores them.
ALERT_TYPES = ("sobrecorrente", "consumo_fora_horario", "queda_brusca")
SEVERITIES = ("info", "aviso", "critico")

DIMENSIONS = ("sites", "areas", "panels", "devices", "channels")
