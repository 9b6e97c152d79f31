"""Independent SQL statements of what the queries return, for DuckDB.

Each constant is a self-contained DuckDB query over views named after the
tables (readings, channels, devices, panels, areas, sites, alerts, invoices,
tariffs, goals).  The tests run them next to the Spark operators and compare.

They use exact integer arithmetic instead of decimals: power in milliwatts
(current has 2 decimals, voltage 1, stored power 1), time in microseconds,
energy in Wh/1000 units, money in cents.  ``_rnd`` rounds an integer quotient
half away from zero, so no figure passes through a binary double before its
final value.
"""

from __future__ import annotations

AS_OF_DEFAULT = "2026-04-01 00:00:00"


def _rnd(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (SQL text)."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE SIGN({num}) * SIGN({den}) * "
            f"((2 * ABS({num}) + ABS({den})) // (2 * ABS({den}))) END)")


# Effective power of every reading in milliwatts.
_READINGS_MW = """
rmw AS (
  SELECT *, COALESCE(CAST(round(power_w * 1000) AS HUGEINT),
                     CAST(round(current_a * 100) AS HUGEINT)
                     * CAST(round(voltage_v * 10) AS HUGEINT)) AS p_mw
  FROM readings
)"""

# Time-weighted daily energy per channel, in thousandths of a kWh.
_DAILY_MILLI = _READINGS_MW + """,
seq AS (
  SELECT channel_id, ts, p_mw,
         LEAD(ts) OVER (PARTITION BY channel_id ORDER BY ts, reading_id) AS nts
  FROM rmw WHERE channel_id IS NOT NULL
),
dsum AS (
  SELECT channel_id, CAST(ts AS DATE) AS day,
         SUM(COALESCE(p_mw * (epoch_us(nts) - epoch_us(ts)), 0)) AS e
  FROM seq GROUP BY 1, 2
),
daily AS (
  SELECT channel_id, day, """ + _rnd("e", "CAST(3600000000000 AS HUGEINT)") + """ AS km
  FROM dsum
)"""

# Channel -> device -> panel links.
_LINKS = """,
links AS (
  SELECT c.channel_id, c.channel, c.phase, d.device_id, d.device, p.panel_id, p.panel,
         p.site_id, p.area_id
  FROM channels c JOIN devices d ON c.device_id = d.device_id
  JOIN panels p ON d.panel_id = p.panel_id
)"""

DERIVE_POWER = "WITH " + _READINGS_MW + """
SELECT reading_id, channel_id, ts, current_a, voltage_v,
       CASE WHEN power_w IS NOT NULL THEN power_w ELSE p_mw / 1000.0 END AS power_w
FROM rmw"""

DAILY_ENERGY_MEAN = "WITH " + _READINGS_MW + """,
g AS (
  SELECT channel_id, CAST(ts AS DATE) AS day, SUM(p_mw) AS s, COUNT(p_mw) AS n
  FROM rmw WHERE channel_id IS NOT NULL GROUP BY 1, 2
)
SELECT channel_id, day,
       """ + _rnd("s * 24", "CAST(n AS HUGEINT) * 1000") + """ / 1000.0 AS kwh
FROM g"""

DAILY_ENERGY_INTEGRAL = "WITH " + _DAILY_MILLI + """
SELECT channel_id, day, km / 1000.0 AS kwh FROM daily"""

_ALLOCATIONS = "WITH " + _DAILY_MILLI + _LINKS + """,
area_month AS (
  SELECT l.site_id, CAST(date_trunc('month', d.day) AS DATE) AS month, l.area_id,
         SUM(d.km) AS a
  FROM daily d JOIN links l ON d.channel_id = l.channel_id
  WHERE l.site_id IS NOT NULL GROUP BY 1, 2, 3
),
per_area AS (
  SELECT i.invoice_id, i.month, i.site_id, m.area_id, m.a,
         CAST(round(i.total_amount * 100) AS HUGEINT) AS cents,
         SUM(m.a) OVER (PARTITION BY i.invoice_id) AS t
  FROM invoices i JOIN area_month m ON i.site_id = m.site_id AND i.month = m.month
  WHERE i.month = CAST(date_trunc('month', i.month) AS DATE)
),
alloc AS (
  SELECT invoice_id, month, site_id, area_id,
         """ + _rnd("a", "10") + """ / 100.0 AS kwh,
         """ + _rnd("a * 10000", "t") + """ / 100.0 AS share_pct,
         """ + _rnd("a * cents", "t") + """ / 100.0 AS amount
  FROM per_area WHERE t <> 0
)"""

ALLOCATE_INVOICES = _ALLOCATIONS + """
SELECT invoice_id, area_id, kwh, share_pct, amount FROM alloc"""

ALLOCATION_REPORT = _ALLOCATIONS + """
SELECT a.month, s.site, ar.area, a.kwh, a.share_pct, a.amount
FROM alloc a JOIN areas ar ON a.area_id = ar.area_id JOIN sites s ON a.site_id = s.site_id
ORDER BY a.month ASC NULLS LAST, a.amount DESC NULLS FIRST"""

_SITE_DAYS = """,
site_day AS (
  SELECT l.site_id, d.day, SUM(d.km) AS k
  FROM daily d JOIN links l ON d.channel_id = l.channel_id
  WHERE l.site_id IS NOT NULL GROUP BY 1, 2
),
priced AS (
  SELECT sd.site_id, sd.day, sd.k, t.price_per_kwh,
         CAST(round(t.price_per_kwh * 1000000) AS HUGEINT) AS pu,
         ROW_NUMBER() OVER (PARTITION BY sd.site_id, sd.day
                            ORDER BY t.valid_from DESC, t.tariff_id DESC) AS rn
  FROM site_day sd LEFT JOIN tariffs t ON t.site_id = sd.site_id AND t.valid_from <= sd.day
),
cost AS (SELECT * FROM priced WHERE rn = 1)"""

ESTIMATE_COST = "WITH " + _DAILY_MILLI + _LINKS + _SITE_DAYS + """
SELECT site_id, day, k / 1000.0 AS kwh, CAST(price_per_kwh AS DOUBLE) AS price_per_kwh,
       """ + _rnd("k * pu", "10000000") + """ / 100.0 AS cost
FROM cost"""

COST_VS_INVOICE = "WITH " + _DAILY_MILLI + _LINKS + _SITE_DAYS + """,
monthly AS (
  SELECT site_id, CAST(date_trunc('month', day) AS DATE) AS month, SUM(k * pu) AS s,
         COUNT(*) AS days, COUNT(pu) AS priced_days
  FROM cost GROUP BY 1, 2
),
est AS (
  SELECT i.invoice_id, CAST(round(i.total_amount * 100) AS HUGEINT) AS cents,
         CASE WHEN m.days = m.priced_days THEN """ + _rnd("m.s", "10000000") + """ END AS ec
  FROM invoices i LEFT JOIN monthly m ON i.site_id = m.site_id AND i.month = m.month
  WHERE i.month = CAST(date_trunc('month', i.month) AS DATE)
)
SELECT invoice_id, cents / 100.0 AS total_amount, ec / 100.0 AS estimated_cost,
       (cents - ec) / 100.0 AS diff
FROM est"""

INVOICE_RECONCILIATION = "WITH " + _DAILY_MILLI + _LINKS + """,
metered AS (
  SELECT l.site_id, CAST(date_trunc('month', d.day) AS DATE) AS month, SUM(d.km) AS m
  FROM daily d JOIN links l ON d.channel_id = l.channel_id GROUP BY 1, 2
),
r AS (
  SELECT s.site, i.month, i.billed_kwh, m.m,
         CAST(round(i.billed_kwh * 1000) AS HUGEINT) AS b
  FROM invoices i JOIN sites s ON i.site_id = s.site_id
  JOIN metered m ON i.site_id = m.site_id AND i.month = m.month
)
SELECT site, strftime(month, '%m/%Y') AS month, billed_kwh,
       """ + _rnd("m", "10") + """ / 100.0 AS metered_kwh,
       """ + _rnd("m - b", "10") + """ / 100.0 AS diff_kwh,
       CASE WHEN b IS NULL OR b = 0 THEN NULL
            ELSE """ + _rnd("(m - b) * 1000", "b") + """ / 10.0 END AS deviation_pct
FROM r ORDER BY r.month"""

GOAL_PROGRESS = "WITH " + _DAILY_MILLI + _LINKS + """,
panel_day AS (
  SELECT l.panel_id, d.day, SUM(d.km) AS k FROM daily d JOIN links l USING (channel_id)
  GROUP BY 1, 2
),
site_day AS (
  SELECT l.site_id, d.day, SUM(d.km) AS k FROM daily d JOIN links l USING (channel_id)
  WHERE l.site_id IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT goal_id, site_id, panel_id, start_date,
         COALESCE(end_date, CAST(TIMESTAMP '__AS_OF__' AS DATE)) AS end_d,
         CAST(round(baseline_kwh * 1000) AS HUGEINT) AS bm,
         CAST(round(target_kwh * 1000) AS HUGEINT) AS tm
  FROM goals
),
actual AS (
  SELECT g.goal_id, SUM(e.k) AS a FROM g JOIN panel_day e
    ON g.panel_id = e.panel_id AND e.day BETWEEN g.start_date AND g.end_d
  GROUP BY 1
  UNION ALL
  SELECT g.goal_id, SUM(e.k) FROM g JOIN site_day e
    ON g.panel_id IS NULL AND g.site_id = e.site_id AND e.day BETWEEN g.start_date AND g.end_d
  GROUP BY 1
)
SELECT g.goal_id, a.a / 1000.0 AS actual_kwh, (g.bm - a.a) / 1000.0 AS saved_kwh,
       CASE WHEN g.bm <> g.tm THEN """ + _rnd("(g.bm - a.a) * 1000", "g.bm - g.tm") + """ / 10.0
       END AS progress_pct,
       CASE WHEN a.a IS NOT NULL THEN a.a <= g.tm END AS met
FROM g LEFT JOIN actual a ON g.goal_id = a.goal_id"""

_ALERT_COLS = "reading_id, channel_id, ts"

DETECT_OVERCURRENT = f"""
SELECT {_ALERT_COLS}, 'sobrecorrente' AS alert_type, 'critico' AS severity,
       current_a AS value, 40.0 AS threshold,
       printf('Current %.2f A above the %.2f A limit', current_a, 40.0) AS message,
       false AS resolved
FROM readings WHERE channel_id IS NOT NULL AND round(current_a * 100) > 4000"""

DETECT_OFF_HOURS = f"""
SELECT {_ALERT_COLS}, 'consumo_fora_horario' AS alert_type, 'aviso' AS severity,
       current_a AS value, 10.0 AS threshold,
       printf('Current %.2f A out of hours, above the %.2f A night limit', current_a, 10.0)
         AS message,
       false AS resolved
FROM readings
WHERE channel_id IS NOT NULL AND round(current_a * 100) > 1000
  AND (hour(ts) >= 22 OR hour(ts) < 6)"""

DETECT_SUDDEN_DROP = f"""
WITH s AS (
  SELECT *, LAG(current_a) OVER (PARTITION BY channel_id ORDER BY ts, reading_id) AS prev
  FROM readings WHERE channel_id IS NOT NULL
)
SELECT {_ALERT_COLS}, 'queda_brusca' AS alert_type, 'aviso' AS severity,
       current_a AS value, prev AS threshold,
       printf('Current fell from %.2f A to %.2f A', prev, current_a) AS message,
       false AS resolved
FROM s WHERE round(current_a * 100) * 10 < 3 * round(prev * 100)"""

GENERATE_ALERTS = (DETECT_OVERCURRENT + "\nUNION ALL\n" + DETECT_OFF_HOURS
                   + "\nUNION ALL\n" + DETECT_SUDDEN_DROP.replace("WITH s AS", "(WITH s AS", 1)
                   + ")")

DEVICE_STATUS_SNAPSHOT = "WITH " + _READINGS_MW + """,
latest AS (
  SELECT r.channel_id, r.ts, r.p_mw,
         ROW_NUMBER() OVER (PARTITION BY r.channel_id ORDER BY r.ts DESC, r.reading_id DESC) AS rn
  FROM rmw r WHERE r.channel_id IS NOT NULL
),
per_device AS (
  SELECT c.device_id, MAX(l.ts) AS last_ts, SUM(CASE WHEN l.rn = 1 THEN l.p_mw END) AS p
  FROM latest l JOIN channels c ON l.channel_id = c.channel_id GROUP BY 1
)
SELECT d.device_id,
       CASE WHEN p.last_ts IS NULL THEN 'OFFLINE'
            WHEN p.last_ts < TIMESTAMP '__AS_OF__' - INTERVAL 60 MINUTE THEN 'OFFLINE'
            WHEN p.last_ts < TIMESTAMP '__AS_OF__' - INTERVAL 10 MINUTE THEN 'ATRASO'
            ELSE 'ONLINE' END AS status,
       p.last_ts, p.p / 1000.0 AS power_w
FROM devices d LEFT JOIN per_device p ON d.device_id = p.device_id"""

_AREA_LINKS = """
area_links AS (
  SELECT c.channel_id, c.channel, c.phase, d.device, p.panel, a.area
  FROM channels c JOIN devices d ON c.device_id = d.device_id
  JOIN panels p ON d.panel_id = p.panel_id JOIN areas a ON p.area_id = a.area_id
)"""

DAILY_ENERGY_BY_AREA = "WITH " + _DAILY_MILLI + "," + _AREA_LINKS + """
SELECT d.day, l.area, """ + _rnd("SUM(d.km)", "10") + """ / 100.0 AS kwh
FROM daily d JOIN area_links l ON d.channel_id = l.channel_id
GROUP BY 1, 2 ORDER BY 1, 2"""

WEEKLY_ENERGY_BY_SITE = "WITH " + _DAILY_MILLI + _LINKS + """
SELECT s.site, CAST(date_trunc('week', d.day) AS DATE) AS week,
       """ + _rnd("SUM(d.km)", "10") + """ / 100.0 AS kwh
FROM daily d JOIN links l ON d.channel_id = l.channel_id JOIN sites s ON l.site_id = s.site_id
GROUP BY 1, 2 ORDER BY 1, 2"""

PEAK_POWER_BY_CHANNEL = "WITH " + _READINGS_MW + "," + _AREA_LINKS + """
SELECT l.channel, l.area, """ + _rnd("MAX(r.p_mw)", "100") + """ / 10.0 AS peak_w,
       """ + _rnd("SUM(r.p_mw)", "CAST(COUNT(r.p_mw) AS HUGEINT) * 100") + """ / 10.0 AS avg_w,
       CAST(COUNT(*) AS BIGINT) AS readings
FROM rmw r JOIN area_links l ON r.channel_id = l.channel_id
GROUP BY 1, 2 ORDER BY peak_w DESC NULLS FIRST"""

_CURRENT = "CAST(round(r.current_a * 100) AS HUGEINT)"

CURRENT_BY_AREA_PHASE = "WITH " + _AREA_LINKS + """
SELECT l.area, l.phase,
       """ + _rnd(f"SUM({_CURRENT})", f"CAST(COUNT({_CURRENT}) AS HUGEINT)") + """ / 100.0 AS avg_a,
       MAX(""" + _CURRENT + """) / 100.0 AS peak_a
FROM readings r JOIN area_links l ON r.channel_id = l.channel_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

OFF_HOURS_ENERGY = "WITH " + _READINGS_MW + "," + _AREA_LINKS + """
SELECT l.area, CAST(COUNT(*) AS BIGINT) AS readings,
       """ + _rnd(f"SUM({_CURRENT})", f"CAST(COUNT({_CURRENT}) AS HUGEINT)") + """ / 100.0 AS avg_a,
       """ + _rnd("SUM(r.p_mw)", "2000") + """ / 1000.0 AS kwh
FROM rmw r JOIN area_links l ON r.channel_id = l.channel_id
WHERE hour(r.ts) NOT BETWEEN 6 AND 21
GROUP BY 1 ORDER BY kwh DESC NULLS FIRST"""

LOAD_HEATMAP = "WITH " + _READINGS_MW + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) AS INTEGER) AS dow,
       """ + _rnd("SUM(p_mw)", "CAST(COUNT(p_mw) AS HUGEINT) * 100") + """ / 10.0 AS avg_w
FROM rmw GROUP BY 1, 2
ORDER BY avg_w DESC NULLS LAST, hour, dow LIMIT 20"""

PEAK_CURRENT_BY_CHANNEL = """
SELECT channel_id, MAX(current_a) AS peak_a FROM readings
GROUP BY 1 ORDER BY peak_a DESC NULLS FIRST"""

AVG_CURRENT_BY_PANEL = """
SELECT p.panel,
       """ + _rnd(f"SUM({_CURRENT})", f"CAST(COUNT({_CURRENT}) AS HUGEINT)") + """ / 100.0 AS avg_a
FROM readings r JOIN channels c ON r.channel_id = c.channel_id
JOIN devices d ON c.device_id = d.device_id JOIN panels p ON d.panel_id = p.panel_id
GROUP BY 1 ORDER BY avg_a DESC NULLS FIRST"""

_RANK = "CASE severity WHEN 'critico' THEN 1 WHEN 'aviso' THEN 2 ELSE 3 END"

OPEN_ALERTS = f"""
SELECT ts, alert_type, severity, channel_id, message FROM alerts
WHERE resolved = false ORDER BY {_RANK}, ts DESC"""

OPEN_ALERTS_BY_AREA = "WITH " + _AREA_LINKS + f"""
SELECT a.ts, a.alert_type, a.severity, l.channel, l.area, a.value, a.threshold, a.message
FROM alerts a JOIN area_links l ON a.channel_id = l.channel_id
WHERE a.resolved = false ORDER BY {_RANK}, a.ts DESC"""

ALERT_SUMMARY = "WITH " + _AREA_LINKS + """
SELECT l.area, a.alert_type, a.severity, CAST(COUNT(*) AS BIGINT) AS occurrences,
       CAST(COUNT(*) FILTER (WHERE a.resolved = false) AS BIGINT) AS pending
FROM alerts a JOIN area_links l ON a.channel_id = l.channel_id
GROUP BY 1, 2, 3 ORDER BY occurrences DESC"""

DEVICE_LIVENESS = "WITH " + _AREA_LINKS + """,
g AS (
  SELECT l.device, l.panel, l.area, MAX(r.ts) AS last_ts
  FROM readings r JOIN area_links l ON r.channel_id = l.channel_id GROUP BY 1, 2, 3
)
SELECT device, panel, area, last_ts,
       CAST(""" + _rnd("CAST(epoch_us(TIMESTAMP '__AS_OF__') - epoch_us(last_ts) AS HUGEINT)",
                       "60000000") + """ AS BIGINT) AS silent_minutes,
       CASE WHEN last_ts < TIMESTAMP '__AS_OF__' - INTERVAL 60 MINUTE THEN 'OFFLINE'
            WHEN last_ts < TIMESTAMP '__AS_OF__' - INTERVAL 10 MINUTE THEN 'ATRASO'
            ELSE 'ONLINE' END AS status
FROM g ORDER BY silent_minutes DESC"""

STALE_DEVICES = """
SELECT d.device, MAX(r.ts) AS last_ts
FROM readings r JOIN channels c ON r.channel_id = c.channel_id
JOIN devices d ON c.device_id = d.device_id
GROUP BY 1 HAVING MAX(r.ts) < TIMESTAMP '__AS_OF__' - INTERVAL 60 MINUTE
ORDER BY last_ts"""

# Outages: silence after a reading (to the device's next reading, or to the
# given time after its last) strictly longer than 10 minutes; OFFLINE when
# strictly longer than 60.
DEVICE_OUTAGES = """
WITH r AS (
  SELECT c.device_id, r.ts, r.reading_id
  FROM readings r JOIN channels c ON r.channel_id = c.channel_id
  WHERE r.ts <= TIMESTAMP '__AS_OF__' AND c.device_id IS NOT NULL
),
s AS (
  SELECT device_id, ts,
         LEAD(ts) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS nxt
  FROM r
),
u AS (SELECT *, COALESCE(nxt, TIMESTAMP '__AS_OF__') AS till FROM s)
SELECT device_id, ts AS silent_from, nxt AS resumed_at,
       CAST(""" + _rnd("CAST(epoch_us(till) - epoch_us(ts) AS HUGEINT)",
                       "60000000") + """ AS BIGINT) AS silent_minutes,
       CASE WHEN till > ts + INTERVAL 60 MINUTE THEN 'OFFLINE' ELSE 'ATRASO' END AS worst_status
FROM u WHERE till > ts + INTERVAL 10 MINUTE"""

# Own daily energy per panel, less that of the panels naming it as parent.
PANEL_NET_ENERGY = "WITH " + _DAILY_MILLI + _LINKS + """,
own AS (
  SELECT l.panel_id, d.day, SUM(d.km) AS k
  FROM daily d JOIN links l ON d.channel_id = l.channel_id GROUP BY 1, 2
),
kids AS (
  SELECT p.parent_panel_id AS panel_id, o.day, SUM(o.k) AS k
  FROM own o JOIN panels p ON o.panel_id = p.panel_id
  WHERE p.parent_panel_id IS NOT NULL AND p.parent_panel_id <> p.panel_id GROUP BY 1, 2
)
SELECT o.panel_id, o.day, o.k / 1000.0 AS own_kwh, COALESCE(c.k, 0) / 1000.0 AS children_kwh,
       (o.k - COALESCE(c.k, 0)) / 1000.0 AS net_kwh
FROM own o LEFT JOIN kids c ON o.panel_id = c.panel_id AND o.day = c.day"""

# Per site and day, the highest 15-minute demand: the sum over the site's
# channels of each channel's mean power in the interval (units of 0.1 mW).
SITE_PEAK_DEMAND = "WITH " + _READINGS_MW + _LINKS + """,
cs AS (
  SELECT channel_id,
         CAST(CAST(ts AS DATE) AS TIMESTAMP)
           + to_minutes(CAST(((hour(ts) * 60 + minute(ts)) // 15) * 15 AS BIGINT)) AS slot,
         SUM(p_mw) AS s, COUNT(p_mw) AS n
  FROM rmw WHERE channel_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(p_mw) > 0
),
sd AS (
  SELECT l.site_id, cs.slot, SUM(""" + _rnd("cs.s * 10", "cs.n") + """) AS d
  FROM cs JOIN links l ON cs.channel_id = l.channel_id
  WHERE l.site_id IS NOT NULL GROUP BY 1, 2
),
mx AS (SELECT *, MAX(d) OVER (PARTITION BY site_id, CAST(slot AS DATE)) AS top FROM sd)
SELECT site_id, CAST(slot AS DATE) AS day, """ + _rnd("MAX(d)", "10000") + """ / 1000.0 AS peak_kw,
       MIN(slot) AS peak_start
FROM mx WHERE d = top GROUP BY 1, 2"""

# Phase means per device and day in units of 0.1 mA (from centi-amps), the
# largest deviation from their mean as a percentage of it, to one place.
PHASE_UNBALANCE = """
WITH pm AS (
  SELECT c.device_id, CAST(r.ts AS DATE) AS day, c.phase,
         SUM(""" + _CURRENT + """) AS s, COUNT(""" + _CURRENT + """) AS n
  FROM readings r JOIN channels c ON r.channel_id = c.channel_id
  WHERE c.phase IN ('A', 'B', 'C') AND c.device_id IS NOT NULL
  GROUP BY 1, 2, 3 HAVING COUNT(""" + _CURRENT + """) > 0
),
w AS (
  SELECT device_id, day,
         MAX(CASE WHEN phase = 'A' THEN s END) AS sa, MAX(CASE WHEN phase = 'A' THEN n END) AS na,
         MAX(CASE WHEN phase = 'B' THEN s END) AS sb, MAX(CASE WHEN phase = 'B' THEN n END) AS nb,
         MAX(CASE WHEN phase = 'C' THEN s END) AS sc, MAX(CASE WHEN phase = 'C' THEN n END) AS nc
  FROM pm GROUP BY 1, 2 HAVING COUNT(*) = 3
),
m AS (
  SELECT *, """ + _rnd("sa * 100", "na") + """ AS ma, """ + _rnd("sb * 100", "nb") + """ AS mb,
         """ + _rnd("sc * 100", "nc") + """ AS mc
  FROM w
)
SELECT device_id, day, """ + _rnd("sa", "na") + """ / 100.0 AS a_amps,
       """ + _rnd("sb", "nb") + """ / 100.0 AS b_amps,
       """ + _rnd("sc", "nc") + """ / 100.0 AS c_amps,
       """ + _rnd("1000 * greatest(abs(3 * ma - (ma + mb + mc)), abs(3 * mb - (ma + mb + mc)), "
                  "abs(3 * mc - (ma + mb + mc)))", "ma + mb + mc") + """ / 10.0 AS unbalance_pct
FROM m"""

# Stored power over current x voltage, both in milliwatts, per channel and day.
POWER_FACTOR_BY_CHANNEL = """
WITH m AS (
  SELECT channel_id, CAST(ts AS DATE) AS day, CAST(round(power_w * 1000) AS HUGEINT) AS p,
         CAST(round(current_a * 100) AS HUGEINT) * CAST(round(voltage_v * 10) AS HUGEINT) AS s
  FROM readings
  WHERE power_w IS NOT NULL AND current_a IS NOT NULL AND voltage_v IS NOT NULL
)
SELECT channel_id, day, """ + _rnd("1000 * SUM(p)", "SUM(s)") + """ / 1000.0 AS pf,
       CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(COUNT_IF(100 * p < 92 * s) AS BIGINT) AS low_pf_readings
FROM m GROUP BY 1, 2"""

CHECK_ALERT_CODES = """
SELECT alert_id, alert_type, severity FROM alerts
WHERE (alert_type IS NOT NULL
       AND alert_type NOT IN ('sobrecorrente', 'consumo_fora_horario', 'queda_brusca'))
   OR (severity IS NOT NULL AND severity NOT IN ('info', 'aviso', 'critico'))"""

DUPLICATE_READINGS = """
SELECT channel_id, ts, CAST(COUNT(*) AS BIGINT) AS readings, MIN(reading_id) AS first_reading_id,
       MAX(reading_id) AS last_reading_id,
       COUNT(DISTINCT (current_a, voltage_v, power_w)) > 1 AS conflicting
FROM readings WHERE channel_id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) > 1"""

# Area-days priced at the site's latest tariff starting on or before the day;
# cost in units of 1e-9 (milli-kWh times micro-price), rounded once per month.
AREA_COST_BY_MONTH = "WITH " + _DAILY_MILLI + _LINKS + """,
area_day AS (
  SELECT l.site_id, l.area_id, d.day, SUM(d.km) AS k
  FROM daily d JOIN links l ON d.channel_id = l.channel_id
  WHERE l.site_id IS NOT NULL AND l.area_id IS NOT NULL GROUP BY 1, 2, 3
),
priced AS (
  SELECT ad.*, CAST(round(t.price_per_kwh * 1000000) AS HUGEINT) AS pu,
         ROW_NUMBER() OVER (PARTITION BY ad.site_id, ad.area_id, ad.day
                            ORDER BY t.valid_from DESC, t.tariff_id DESC) AS rn
  FROM area_day ad LEFT JOIN tariffs t ON t.site_id = ad.site_id AND t.valid_from <= ad.day
),
m AS (
  SELECT area_id, CAST(date_trunc('month', day) AS DATE) AS month, SUM(k) AS k,
         SUM(k * pu) AS c, SUM(CASE WHEN pu IS NULL THEN k ELSE 0 END) AS u
  FROM priced WHERE rn = 1 GROUP BY 1, 2
)
SELECT m.month, m.area_id, a.area, m.k / 1000.0 AS kwh,
       """ + _rnd("m.c", "10000000") + """ / 100.0 AS cost, m.u / 1000.0 AS unpriced_kwh
FROM m JOIN areas a ON m.area_id = a.area_id
ORDER BY m.month, m.area_id"""

# Outages that have ended: silence between a device's consecutive readings
# strictly longer than 10 minutes; OFFLINE when strictly longer than 60.
ENDED_DEVICE_OUTAGES = """
WITH r AS (
  SELECT c.device_id, r.ts, r.reading_id
  FROM readings r JOIN channels c ON r.channel_id = c.channel_id
  WHERE c.device_id IS NOT NULL
),
s AS (
  SELECT device_id, ts,
         LEAD(ts) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS nxt
  FROM r
)
SELECT device_id, ts AS silent_from, nxt AS resumed_at,
       CAST(""" + _rnd("CAST(epoch_us(nxt) - epoch_us(ts) AS HUGEINT)",
                       "60000000") + """ AS BIGINT) AS silent_minutes,
       CASE WHEN nxt > ts + INTERVAL 60 MINUTE THEN 'OFFLINE' ELSE 'ATRASO' END AS worst_status
FROM s WHERE nxt IS NOT NULL AND nxt > ts + INTERVAL 10 MINUTE"""

CHECK_DOMAIN = """
SELECT 'channels' AS table_name, channel_id AS row_id, 'phase' AS column_name, phase AS value FROM channels
WHERE phase IS NOT NULL AND phase NOT IN ('A', 'B', 'C')
UNION ALL
SELECT 'device_status', device_id, 'status', status FROM (""" + DEVICE_STATUS_SNAPSHOT + """)
WHERE status IS NOT NULL AND status NOT IN ('ONLINE', 'ATRASO', 'OFFLINE')"""

CHECK_UNIQUE = """
SELECT 'invoices' AS table_name, site_id, month AS key_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM invoices WHERE site_id IS NOT NULL AND month IS NOT NULL GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'tariffs', site_id, valid_from, CAST(COUNT(*) AS BIGINT)
FROM tariffs WHERE site_id IS NOT NULL AND valid_from IS NOT NULL GROUP BY 2, 3
HAVING COUNT(*) > 1"""


def _fk(child: str, col: str, row_id: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}' AS table_name, '{col}' AS column_name, {row_id} AS row_id, "
            f"{col} AS missing_id FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")


CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join([
    _fk("areas", "site_id", "area_id", "sites", "site_id"),
    _fk("panels", "site_id", "panel_id", "sites", "site_id"),
    _fk("invoices", "site_id", "invoice_id", "sites", "site_id"),
    _fk("tariffs", "site_id", "tariff_id", "sites", "site_id"),
    _fk("goals", "site_id", "goal_id", "sites", "site_id"),
    _fk("panels", "area_id", "panel_id", "areas", "area_id"),
    _fk("panels", "parent_panel_id", "panel_id", "panels", "panel_id"),
    _fk("devices", "panel_id", "device_id", "panels", "panel_id"),
    _fk("goals", "panel_id", "goal_id", "panels", "panel_id"),
    _fk("channels", "device_id", "channel_id", "devices", "device_id"),
    _fk("readings", "channel_id", "reading_id", "channels", "channel_id"),
    _fk("alerts", "channel_id", "alert_id", "channels", "channel_id"),
])


def _nn(table: str, cols: list[str]) -> str:
    first = cols[0]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, {first} AS row_id, '{c}' AS column_name "
        f"FROM {table} WHERE {c} IS NULL" for c in cols)


CHECK_NOT_NULL = "\nUNION ALL\n".join([
    _nn("sites", ["site_id", "site"]),
    _nn("areas", ["area_id", "area"]),
    _nn("panels", ["panel_id", "panel"]),
    _nn("devices", ["device_id", "device"]),
    _nn("channels", ["channel_id"]),
    _nn("readings", ["reading_id", "ts"]),
    _nn("alerts", ["alert_id", "ts"]),
    _nn("invoices", ["invoice_id", "month", "total_amount"]),
    _nn("tariffs", ["tariff_id", "price_per_kwh", "valid_from"]),
    _nn("goals", ["goal_id", "baseline_kwh", "target_kwh", "start_date"]),
])

TIME_GRID = """
SELECT c.channel_id, t.tick FROM channels c,
  (SELECT unnest(generate_series(TIMESTAMP '2026-01-01 00:00:00',
                                 TIMESTAMP '2026-03-31 23:30:00', INTERVAL 30 MINUTE)) AS tick) t"""

READING_COVERAGE_BY_DAY = """
WITH seen AS (
  SELECT channel_id, CAST(ts AS DATE) AS day,
         COUNT(DISTINCT (hour(ts) * 60 + minute(ts)) // 30) AS c
  FROM readings WHERE channel_id IS NOT NULL GROUP BY 1, 2
),
spine AS (
  SELECT c.channel_id, CAST(d.day AS DATE) AS day FROM channels c,
    (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY))
       AS day) d
)
SELECT s.channel_id, s.day, 48 AS slots, CAST(COALESCE(seen.c, 0) AS INTEGER) AS covered,
       CAST(48 - COALESCE(seen.c, 0) AS INTEGER) AS missing
FROM spine s LEFT JOIN seen ON s.channel_id = seen.channel_id AND s.day = seen.day"""

PANEL_HIERARCHY = """
WITH RECURSIVE valid AS (
  SELECT p.panel_id, p.parent_panel_id FROM panels p
),
walk(panel_id, root_panel_id, depth, path) AS (
  SELECT panel_id, panel_id, 0, CAST(panel_id AS VARCHAR) FROM valid
  WHERE parent_panel_id IS NULL OR parent_panel_id NOT IN (SELECT panel_id FROM panels)
  UNION ALL
  SELECT v.panel_id, w.root_panel_id, w.depth + 1, w.path || '/' || CAST(v.panel_id AS VARCHAR)
  FROM valid v JOIN walk w ON v.parent_panel_id = w.panel_id
)
SELECT p.panel_id, w.root_panel_id, CAST(w.depth AS INTEGER) AS depth, w.path
FROM panels p LEFT JOIN walk w ON p.panel_id = w.panel_id"""


def with_as_of(sql: str, as_of: str = AS_OF_DEFAULT) -> str:
    """Bind the ``as_of`` time of the time-dependent statements."""
    return sql.replace("__AS_OF__", as_of)


def _pk(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, {col} AS row_id, CAST(COUNT(*) AS BIGINT) AS rows "
            f"FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1")


CHECK_PRIMARY_KEYS = "\nUNION ALL\n".join([
    _pk("sites", "site_id"), _pk("areas", "area_id"), _pk("panels", "panel_id"),
    _pk("devices", "device_id"), _pk("channels", "channel_id"), _pk("readings", "reading_id"),
    _pk("alerts", "alert_id"), _pk("invoices", "invoice_id"), _pk("tariffs", "tariff_id"),
    _pk("goals", "goal_id"),
])

TARIFF_COVERAGE_GAPS = "WITH " + _DAILY_MILLI + _LINKS + _SITE_DAYS + """
SELECT site_id, day, k / 1000.0 AS kwh FROM cost WHERE price_per_kwh IS NULL
ORDER BY site_id, day"""

RESOLVE_HANDLED_ALERTS = """
SELECT alert_id, channel_id, alert_type, severity, message, value, threshold, ts,
       CASE WHEN alert_id IN (SELECT alert_id FROM handled_alerts WHERE alert_id IS NOT NULL)
            THEN true ELSE resolved END AS resolved, created_at
FROM alerts"""
