"""DuckDB statements for trusted and archived readings, load files, incidents, unusual days, stored results and their revisions.

Those that depend on when readings arrived derive every version on its own: daily energy
once per midnight, and the split of a bill once per bill.
"""

from wattline.plans.expected_sql import (
    _DAILY_MILLI,
    _LINKS,
    _READINGS_MW,
    ALLOCATE_INVOICES,
    DAILY_ENERGY_INTEGRAL,
    DEVICE_STATUS_SNAPSHOT,
    GENERATE_ALERTS,
    _rnd,
)

_MICROS_PER_MILLI_KWH = "CAST(3600000000000 AS HUGEINT)"

DAILY_ENERGY_HISTORY = "WITH " + _READINGS_MW + """,
arrived AS (
  SELECT *, CAST(COALESCE(created_at, ts) AS DATE) + 1 AS run FROM rmw WHERE channel_id IS NOT NULL
),
runs AS (SELECT DISTINCT run AS night FROM arrived),
seen AS (
  SELECT r.night, a.channel_id, a.ts, a.p_mw,
         LEAD(a.ts) OVER (PARTITION BY r.night, a.channel_id ORDER BY a.ts, a.reading_id) AS nts
  FROM runs r JOIN arrived a ON a.run <= r.night
),
e AS (
  SELECT night, channel_id, CAST(ts AS DATE) AS day, SUM(COALESCE(p_mw * (epoch_us(nts) - epoch_us(ts)), 0)) AS e
  FROM seen GROUP BY 1, 2, 3
),
k AS (SELECT night, channel_id, day, """ + _rnd("e", _MICROS_PER_MILLI_KWH) + """ AS km FROM e),
c AS (
  SELECT *, km <> LAG(km) OVER (PARTITION BY channel_id, day ORDER BY night) AS revised FROM k
)
SELECT channel_id, day, arg_min(km, night) / 1000.0 AS first_kwh, CAST(MIN(night) AS TIMESTAMP) AS created_at,
       arg_max(km, night) / 1000.0 AS kwh, CAST(MAX(night) FILTER (revised) AS TIMESTAMP) AS revised_at,
       CAST(COUNT(*) FILTER (revised) AS BIGINT) AS revisions
FROM c GROUP BY 1, 2"""

ALLOCATION_REVISIONS = "WITH " + _READINGS_MW + _LINKS + """,
bills AS (
  SELECT * FROM invoices WHERE month = CAST(date_trunc('month', month) AS DATE)
),
counted AS (
  SELECT i.invoice_id, i.month, v.view, l.area_id, r.channel_id, r.ts, r.p_mw,
         LEAD(r.ts) OVER (PARTITION BY i.invoice_id, v.view, r.channel_id ORDER BY r.ts, r.reading_id) AS nts
  FROM bills i JOIN links l ON l.site_id = i.site_id JOIN rmw r ON r.channel_id = l.channel_id
  CROSS JOIN (VALUES ('then'), ('now')) v(view)
  WHERE v.view = 'now' OR r.created_at <= i.created_at
),
d AS (
  SELECT invoice_id, view, area_id, channel_id, CAST(ts AS DATE) AS day,
         SUM(COALESCE(p_mw * (epoch_us(nts) - epoch_us(ts)), 0)) AS e
  FROM counted WHERE date_trunc('month', ts) = month GROUP BY 1, 2, 3, 4, 5
),
a AS (
  SELECT invoice_id, view, area_id, SUM(""" + _rnd("e", _MICROS_PER_MILLI_KWH) + """) AS a FROM d GROUP BY 1, 2, 3
),
s AS (
  SELECT a.*, SUM(a) OVER (PARTITION BY a.invoice_id, view) AS t,
         CAST(round(i.total_amount * 100) AS HUGEINT) AS cents
  FROM a JOIN invoices i ON i.invoice_id = a.invoice_id
),
p AS (
  SELECT invoice_id, view, area_id, """ + _rnd("a", "10") + " AS kwh, " + _rnd("a * cents", "t") + """ AS amount
  FROM s WHERE t <> 0
)
SELECT invoice_id, area_id, MAX(kwh) FILTER (view = 'then') / 100.0 AS kwh_then,
       MAX(amount) FILTER (view = 'then') / 100.0 AS amount_then,
       MAX(kwh) FILTER (view = 'now') / 100.0 AS kwh_now, MAX(amount) FILTER (view = 'now') / 100.0 AS amount_now,
       (COALESCE(MAX(amount) FILTER (view = 'now'), 0) - COALESCE(MAX(amount) FILTER (view = 'then'), 0)) / 100.0
         AS amount_change
FROM p GROUP BY 1, 2"""

ALERT_INCIDENTS = """
WITH a AS (""" + GENERATE_ALERTS + """),
b AS (
  SELECT *, CASE WHEN ts <= LAG(ts) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS begins
  FROM a WINDOW w AS (PARTITION BY channel_id, alert_type ORDER BY ts)
),
c AS (
  SELECT *, SUM(begins) OVER (PARTITION BY channel_id, alert_type ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n FROM b
)
SELECT channel_id, alert_type, MIN(ts) AS start_ts, MAX(ts) AS end_ts, MIN(severity) AS severity,
       CAST(COUNT(*) AS BIGINT) AS alerts,
       CASE alert_type WHEN 'queda_brusca' THEN MIN(value) ELSE MAX(value) END AS worst_a
FROM c GROUP BY channel_id, alert_type, n"""

CURATE_READINGS = """
WITH u AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY channel_id, ts, current_a, voltage_v, power_w, valid
                               ORDER BY reading_id) AS n
  FROM readings
  WHERE valid IS DISTINCT FROM false AND (current_a IS NULL OR current_a BETWEEN 0 AND 1000)
)
SELECT reading_id, ts, channel_id, current_a, voltage_v, power_w, valid, created_at FROM u WHERE n = 1"""

UNUSUAL_ENERGY_DAYS = "WITH " + _DAILY_MILLI + _LINKS + """,
p AS (
  SELECT l.panel_id, d.day, CAST(SUM(d.km) AS HUGEINT) AS k FROM daily d JOIN links l ON d.channel_id = l.channel_id
  GROUP BY 1, 2
),
u AS (
  SELECT p.panel_id, p.day, p.k, list_sort([a.k, b.k, c.k, d.k]) AS w
  FROM p JOIN p a ON a.panel_id = p.panel_id AND a.day = p.day - 7 JOIN p b ON b.panel_id = p.panel_id AND b.day = p.day - 14
  JOIN p c ON c.panel_id = p.panel_id AND c.day = p.day - 21 JOIN p d ON d.panel_id = p.panel_id AND d.day = p.day - 28
),
m AS (SELECT panel_id, day, k, w[2] + w[3] AS twice FROM u)
SELECT panel_id, day, k / 1000.0 AS kwh, """ + _rnd("twice", "CAST(2 AS HUGEINT)") + """ / 1000.0 AS usual_kwh,
       """ + _rnd("(2 * k - twice) * 1000", "twice") + """ / 10.0 AS change_pct
FROM m WHERE 4 * k > 3 * twice OR 4 * k < twice"""

CHECK_STORED_RESULTS = """
SELECT 'daily_energy' AS table_name, 'foreign_key' AS rule, 'channel_id' AS column_name, channel_id AS owner_id, day,
       CAST(NULL AS BIGINT) AS area_id
FROM (""" + DAILY_ENERGY_INTEGRAL + """) WHERE channel_id NOT IN (SELECT channel_id FROM channels)
UNION ALL
SELECT 'allocations', 'foreign_key', 'area_id', invoice_id, NULL, area_id
FROM (""" + ALLOCATE_INVOICES + """) WHERE area_id NOT IN (SELECT area_id FROM areas)"""

ARCHIVED_READINGS = "WITH " + _READINGS_MW + """,
seq AS (
  SELECT *, LEAD(ts) OVER (PARTITION BY channel_id ORDER BY ts, reading_id) AS nts
  FROM rmw WHERE channel_id IS NOT NULL
)
SELECT channel_id, time_bucket(INTERVAL 30 MINUTE, ts) AS slot_start, COUNT(*) AS readings,
       COUNT(current_a) AS current_count, CAST(SUM(CAST(current_a AS DECIMAL(18, 2))) AS DOUBLE) AS sum_a,
       MAX(current_a) AS max_a, COUNT(p_mw) AS power_count, SUM(p_mw) / 1000.0 AS sum_w, MAX(p_mw) / 1000.0 AS max_w,
       SUM(COALESCE(p_mw * (epoch_us(nts) - epoch_us(ts)), 0)) / 3.6e15 AS kwh
FROM seq WHERE ts < TIMESTAMP '2026-03-01' GROUP BY 1, 2"""


STREAM_DELAY_LOSSES = """
WITH arrived AS (
  SELECT *, MAX(ts) OVER (ORDER BY COALESCE(created_at, ts), reading_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM readings
),
late AS (SELECT *, GREATEST(COALESCE(epoch_us(latest) - epoch_us(ts), 0), 0) / 1e6 AS s FROM arrived)
SELECT c.device_id, COUNT(*) AS readings, COUNT(*) FILTER (l.ts > l.created_at + INTERVAL 10 MINUTE) AS ahead,
       COUNT(*) FILTER (s > 600) AS late_10min, COUNT(*) FILTER (s > 3600) AS late_1h,
       COUNT(*) FILTER (s > 86400) AS late_1d, MAX(s) AS worst_s
FROM late l LEFT JOIN channels c ON c.channel_id = l.channel_id GROUP BY 1"""


def _line(table: str, rows: str, *columns: str) -> str:
    fields = ", ".join(f"COALESCE(CAST({c} AS VARCHAR), '\\N')" for c in columns)
    return f"SELECT '{table}' AS table_name, concat_ws(chr(9), {fields}) AS line FROM ({rows})"


def _plain(number: str) -> str:
    return f"rtrim(rtrim(CAST({number} AS VARCHAR), '0'), '.')"


DATABASE_LOAD_LINES = "\nUNION ALL\n".join([
    _line("consumo_diario", DAILY_ENERGY_INTEGRAL, "channel_id", "day", _plain("CAST(kwh AS DECIMAL(38, 6))"))
    + " WHERE channel_id IS NULL OR channel_id IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)",
    _line("rateio", ALLOCATE_INVOICES, "invoice_id", "area_id",
          *[_plain(f"CAST({c} AS DECIMAL(38, 6))") for c in ("kwh", "share_pct", "amount")])
    + " WHERE area_id IS NULL OR area_id IN (SELECT area_id FROM areas WHERE area_id IS NOT NULL)",
    _line("dispositivos_status", DEVICE_STATUS_SNAPSHOT, "device_id", "status", "last_ts",
          _plain("round(CAST(power_w AS DECIMAL(38, 6)), 4)")),
])
