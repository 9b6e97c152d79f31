"""Table integrity checks that report violations instead of aborting.

Each check returns the offending rows as a DataFrame; the caller decides
whether to fail the job or quarantine them.  NULL references and keys with a
NULL part never count as violations, as in SQL constraints.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.schemas import (
    ALERT_TYPES,
    FOREIGN_KEYS,
    PHASES,
    PRIMARY_KEYS,
    REQUIRED,
    SEVERITIES,
    STATUS_CODES,
    UNIQUE_KEYS,
)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_id, column_name`` for each required value that is NULL.

    Required: each table's first column and the columns in ``REQUIRED``.
    ``row_id`` is the first column's value (NULL when that is what is missing).
    """
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        required = [first] + [c for c in REQUIRED.get(name, []) if c in df.columns]
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                           lambda x: x.isNotNull())
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.col(first).cast("bigint").alias("row_id"),
                               F.explode(missing).alias("column_name")))
    return _union(parts)


def wrong_codes(df: DataFrame, table: str, column: str, codes: Sequence[str]) -> DataFrame:
    """Rows of a table whose text is non-NULL and not exactly one of ``codes``.

    Returns ``table_name, row_id, column_name, value``; ``row_id`` is the first column.
    """
    bad = F.col(column).isNotNull() & ~F.col(column).isin(*codes)
    return df.where(bad).select(F.lit(table).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("row_id"),
                                F.lit(column).alias("column_name"), F.col(column).alias("value"))


def check_domain(channels: DataFrame, device_status: DataFrame) -> DataFrame:
    """Phases other than A, B and C, and device statuses outside the three codes.

    Case and blanks count, NULL passes.  One row per stored value, as :func:`wrong_codes` returns it.
    """
    return wrong_codes(channels, "channels", "phase", PHASES).unionByName(
        wrong_codes(device_status, "device_status", "status", STATUS_CODES))


def check_alert_codes(alerts: DataFrame) -> DataFrame:
    """Alerts whose type or severity is not exactly one of the stored codes.

    Reports group alerts by these codes, so a variant spelling (other case,
    stray spaces) splits a group and a filter on the code misses the row.
    NULL passes, as in the other domain checks; missing values are
    :func:`check_not_null`'s business.  Returns ``alert_id, alert_type,
    severity``.
    """
    bad_type = F.col("alert_type").isNotNull() & ~F.col("alert_type").isin(*ALERT_TYPES)
    bad_severity = F.col("severity").isNotNull() & ~F.col("severity").isin(*SEVERITIES)
    return alerts.where(bad_type | bad_severity).select("alert_id", "alert_type", "severity")


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Channel times held by more than one reading.

    A repeated reading counts twice in mean-based figures (the integral rule
    gives it a zero-length interval instead).  Per (channel, ts) shared by
    several readings: how many, the lowest and highest reading id, and
    ``conflicting`` when their current, voltage or power differ (a NULL
    differs from a value).  Readings of no channel are left out.  A hash
    aggregate per key; ids are not listed, so a flood of copies stays one
    small row.
    """
    n = F.count(F.lit(1))
    differs = [(F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < n))
               for c in ("current_a", "voltage_v", "power_w")]
    conflicting = F.coalesce(differs[0], F.lit(False))
    for d in differs[1:]:
        conflicting = conflicting | F.coalesce(d, F.lit(False))
    return (readings.where(F.col("channel_id").isNotNull())
            .groupBy("channel_id", "ts")
            .agg(n.alias("readings"), F.min("reading_id").alias("first_reading_id"),
                 F.max("reading_id").alias("last_reading_id"), conflicting.alias("conflicting"))
            .where(F.col("readings") > 1))


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unique (site, date) keys of invoices and tariffs held by more than one row.

    Returns ``table_name, site_id, key_date, rows``.
    """
    parts = []
    for name, df in tables.items():
        keys = UNIQUE_KEYS[name]
        site, day = keys
        parts.append(df.where(F.col(site).isNotNull() & F.col(day).isNotNull())
                     .groupBy(site, day).agg(F.count(F.lit(1)).alias("rows"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(name).alias("table_name"), F.col(site).alias("site_id"),
                             F.col(day).alias("key_date"), "rows"))
    return _union(parts)


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys held by more than one row: ``table_name, row_id, rows``.

    ``row_id`` is the key's first column; stored daily energy and allocations
    have a second one.
    """
    parts = []
    for name, df in tables.items():
        keys = PRIMARY_KEYS[name]
        parts.append(df.where(F.col(keys[0]).isNotNull()).groupBy(keys)
                     .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                     .select(F.lit(name).alias("table_name"),
                             F.col(keys[0]).cast("bigint").alias("row_id"), "rows"))
    return _union(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row.

    Returns ``table_name, column_name, row_id, missing_id``.  Each child is read
    once and joined straight to the parent's ids.  Spark knows the size of that
    side from its files, so it broadcasts it while it is small and splits busy
    keys when it is not.
    """
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        c = tables[child]
        refs = c.select(F.col(c.columns[0]).cast("bigint").alias("row_id"),
                        F.col(col).alias("_ref")).where(F.col("_ref").isNotNull())
        orphans = refs.join(tables[parent].select(F.col(pcol).alias("_ref")), "_ref", "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.lit(col).alias("column_name"), "row_id",
                                    F.col("_ref").cast("bigint").alias("missing_id")))
    return _union(parts)


def check_stored_results(stored: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Faults in stored daily energy, allocations and device status.

    ``rule`` is ``not_null`` (a required value is missing), ``unique`` (a whole key is held by
    several rows; given once) or ``foreign_key`` (a reference names no row of ``parents``).  Returns
    ``table_name, rule, column_name, owner_id, day, area_id``, where the last three name the
    row: its channel, invoice or device, the day of daily energy and the area of an allocation.
    """
    parts = []
    for name, df in stored.items():
        keys = PRIMARY_KEYS[name]

        def fault(rows: DataFrame, rule: str, column: Column, name: str = name, keys: list[str] = keys) -> DataFrame:
            place = [F.col(c) if c in keys else F.lit(None) for c in ("day", "area_id")]
            return rows.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), column.alias("column_name"),
                               F.col(keys[0]).alias("owner_id"), place[0].cast("date").alias("day"),
                               place[1].cast("bigint").alias("area_id"))
        # A device without any status yet is no fault.
        for c in [] if name == "device_status" else REQUIRED[name]:
            parts.append(fault(df.where(F.col(c).isNull()), "not_null", F.lit(c)))
        whole = df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        parts.append(fault(whole, "unique", F.lit(None).cast("string")))
        for child, c, parent, parent_id in FOREIGN_KEYS:
            if child == name:
                known = parents[parent].select(F.col(parent_id).alias(c))
                parts.append(fault(df.where(F.col(c).isNotNull()).join(known, c, "left_anti"), "foreign_key", F.lit(c)))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
