"""Expected-result SQL (DuckDB dialect) stating what each table query returns.

The lake tables are registered as views under their own names. These
statements are independent restatements of the query semantics, used by the
tests to compare with the Spark plans. Timestamps are produced as UTC.
"""

from __future__ import annotations

# Logical day of a document: the YYYY/MM/DD folders of its bronze_key.
DOC_DAYS = r"""
doc_days AS (
  SELECT e.*,
         try_cast(regexp_extract(bronze_key, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' ||
                  regexp_extract(bronze_key, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' ||
                  regexp_extract(bronze_key, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3) AS DATE) AS logical_date
  FROM envelopes e
)"""

# The current document per network-day: latest fetched_at, ties to the larger id.
CURRENT_DOCS = r"""
current_docs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY network_id, logical_date ORDER BY fetched_at DESC, envelope_id DESC) AS rk
    FROM doc_days) WHERE rk = 1
)"""

# Parsed reading items: instants (UTC) and measures rounded half away from zero.
PARSED_ITEMS = r"""
parsed_items AS (
  SELECT i.*,
    CASE WHEN regexp_matches(i.timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(i.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN i.timestamp ELSE i.timestamp || 'Z' END AS TIMESTAMPTZ))
    END AS event_time,
    {measures}
  FROM reading_items i
)"""

NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
SPECIAL = r"^\s*(?i:[+-]?(nan|inf|infinity))\s*$"
MEASURES = {"temperature_f": 2, "humidity_pct": 2, "wind_speed_mph": 2, "pm25_ugm3": 2, "battery_pct": 1}


def _measure(c: str, n: int) -> str:
    return (
        f"CASE WHEN regexp_matches(i.{c}, '{NUMBER}') THEN coalesce(CAST(round(try_cast(trim(i.{c}) AS DECIMAL(38,18)), {n}) AS DOUBLE), round(try_cast(trim(i.{c}) AS DOUBLE), {n})) "
        f"WHEN regexp_matches(i.{c}, '{SPECIAL}') THEN try_cast(trim(i.{c}) AS DOUBLE) END AS {c}_v"
    )


PARSED = PARSED_ITEMS.replace("{measures}", ",\n    ".join(_measure(c, n) for c, n in MEASURES.items()))

SILVER = r"""
silver AS (
  SELECT d.network_id, d.logical_date, p.sensor_id, p.zone_id, p.zone_name, p.event_time AS timestamp,
         p.temperature_f_v AS temperature_f, p.humidity_pct_v AS humidity_pct, p.wind_speed_mph_v AS wind_speed_mph,
         p.pm25_ugm3_v AS pm25_ugm3, p.battery_pct_v AS battery_pct, p.latitude, p.longitude, p.wildfire_risk,
         p.wildfire_risk IN ('HIGH', 'CRITICAL') AS is_alert
  FROM parsed_items p JOIN current_docs d USING (envelope_id)
  WHERE CAST(p.event_time AS DATE) = d.logical_date
)"""

CALENDAR = r"""
period AS (SELECT min(logical_date) AS first_day, max(logical_date) AS last_day FROM doc_days),
calendar AS (
  SELECT n.network_id, n.expected_sensor_count, n.fetch_interval_seconds, CAST(g.d AS DATE) AS logical_date
  FROM networks n, period, generate_series(period.first_day, period.last_day, INTERVAL 1 DAY) AS g(d)
)"""


def _bad(c: str, lo, hi) -> str:
    parts = [f"isnan({c})", f"isinf({c})"]
    if lo is not None:
        parts.append(f"{c} < {lo}")
    if hi is not None:
        parts.append(f"{c} > {hi}")
    return f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({' OR '.join(parts)})) AS BIGINT) AS bad_{c}"


RANGES = {"temperature_f": (-60, 160), "humidity_pct": (0, 100), "wind_speed_mph": (0, 200), "pm25_ugm3": (0, None), "battery_pct": (0, 100)}
REQUIRED = ["sensor_id", "zone_id", "timestamp", "temperature_f", "humidity_pct", "wind_speed_mph", "pm25_ugm3", "battery_pct"]

PROFILE = (
    """
metrics AS (
  SELECT network_id, logical_date, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT sensor_id) AS BIGINT) AS sensor_count,
    """
    + ",\n    ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_{c}" for c in REQUIRED)
    + ",\n    "
    + ",\n    ".join(_bad(c, lo, hi) for c, (lo, hi) in RANGES.items())
    + """
  FROM silver GROUP BY network_id, logical_date
),
dups AS (
  SELECT network_id, logical_date, CAST(count(*) AS BIGINT) AS dup_keys FROM (
    SELECT network_id, logical_date, sensor_id, timestamp FROM silver
    GROUP BY network_id, logical_date, sensor_id, timestamp HAVING count(*) > 1)
  GROUP BY network_id, logical_date
),
profile AS (
  SELECT c.network_id, c.logical_date, c.expected_sensor_count, c.fetch_interval_seconds,
    coalesce(m.row_count, 0) AS row_count, coalesce(m.sensor_count, 0) AS sensor_count,
    """
    + ",\n    ".join(f"coalesce(m.null_{c}, 0) AS null_{c}" for c in REQUIRED)
    + ",\n    "
    + ",\n    ".join(f"coalesce(m.bad_{c}, 0) AS bad_{c}" for c in RANGES)
    + """,
    coalesce(x.dup_keys, 0) AS dup_keys
  FROM calendar c LEFT JOIN metrics m USING (network_id, logical_date) LEFT JOIN dups x USING (network_id, logical_date)
)"""
)

REPORT = (
    r"""
report AS (
  SELECT p.network_id, p.logical_date, CAST(r.position AS INTEGER) AS position, r.rule_kind AS check_name, r.subject,
    CAST(CASE r.rule_kind
      WHEN 'volume_min' THEN p.row_count WHEN 'volume_max' THEN p.row_count
      WHEN 'unique' THEN p.dup_keys WHEN 'coverage' THEN p.sensor_count
      WHEN 'required' THEN CASE r.subject """
    + " ".join(f"WHEN '{c}' THEN p.null_{c}" for c in REQUIRED)
    + r""" END
      WHEN 'range' THEN CASE r.subject """
    + " ".join(f"WHEN '{c}' THEN p.bad_{c}" for c in RANGES)
    + r""" END END AS BIGINT) AS observed,
    CAST(floor(CAST(p.expected_sensor_count * 86400 AS DOUBLE) / p.fetch_interval_seconds * coalesce(r.lo, 0.8)) AS BIGINT) AS vmin,
    CAST(floor(CAST(p.expected_sensor_count * 86400 AS DOUBLE) / p.fetch_interval_seconds * coalesce(r.hi, 1.2)) AS BIGINT) AS vmax,
    p.expected_sensor_count, r.violation
  FROM profile p, quality_rules r
),
scored AS (
  SELECT network_id, logical_date, position, check_name, subject, observed,
    CASE check_name WHEN 'volume_min' THEN observed >= vmin WHEN 'volume_max' THEN observed <= vmax
                    WHEN 'coverage' THEN observed >= expected_sensor_count ELSE observed = 0 END AS passed,
    subject || ': ' || CASE check_name WHEN 'required' THEN 'NULLs ' WHEN 'range' THEN 'rows with ' || violation || ' '
        WHEN 'unique' THEN 'repeated keys ' WHEN 'coverage' THEN 'distinct values ' ELSE 'rows ' END || observed || ', allowed ' ||
      CASE check_name WHEN 'volume_min' THEN 'at least ' || vmin WHEN 'volume_max' THEN 'at most ' || vmax
        WHEN 'coverage' THEN 'at least ' || expected_sensor_count ELSE 'at most 0' END AS message
  FROM report
),
gate AS (
  SELECT network_id, logical_date, bool_and(passed) AS passed, CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS issue_count,
    coalesce(list(message ORDER BY position) FILTER (WHERE NOT passed), []) AS failures
  FROM scored GROUP BY network_id, logical_date
),
gated AS (
  SELECT s.* FROM silver s JOIN gate g USING (network_id, logical_date) WHERE g.passed
)"""
)


def _mean(c: str, n: int = 2) -> str:
    s = f"sum(CAST(round({c} * {10**n}) AS BIGINT))"
    k = f"count({c})"
    return f"CASE WHEN {k} = 0 THEN NULL ELSE CAST(sign({s}) * ((2 * abs({s}) + {k}) // (2 * {k})) AS DOUBLE) / {10**n} END"


ALERT_COUNT = "CAST(sum(CAST(is_alert AS INTEGER)) AS BIGINT)"
ALERT_PCT = "CASE WHEN count(is_alert) = 0 THEN NULL ELSE CAST((2 * sum(CAST(is_alert AS BIGINT)) * 1000 + count(is_alert)) // (2 * count(is_alert)) AS DOUBLE) / 10 END"

ZONE = f"""
zone AS (
  SELECT zone_id, zone_name, CAST(timestamp AS DATE) AS date, CAST(count(*) AS BIGINT) AS reading_count,
    {_mean('temperature_f')} AS avg_temp_f, max(temperature_f) AS max_temp_f,
    min(humidity_pct) AS min_humidity_pct, {_mean('humidity_pct')} AS avg_humidity_pct,
    max(wind_speed_mph) AS max_wind_mph, {_mean('wind_speed_mph')} AS avg_wind_mph,
    max(pm25_ugm3) AS max_pm25, {_mean('pm25_ugm3')} AS avg_pm25,
    {ALERT_COUNT} AS alert_count, {ALERT_PCT} AS alert_pct
  FROM gated GROUP BY zone_id, zone_name, CAST(timestamp AS DATE)
)"""

SENSOR = f"""
sensor AS (
  SELECT sensor_id, zone_id, CAST(timestamp AS DATE) AS date, CAST(count(*) AS BIGINT) AS reading_count,
    {_mean('temperature_f')} AS avg_temp_f, max(temperature_f) AS max_temp_f,
    min(humidity_pct) AS min_humidity_pct, max(pm25_ugm3) AS max_pm25, min(battery_pct) AS min_battery_pct,
    {ALERT_COUNT} AS alert_count,
    round(arg_min(latitude, timestamp) FILTER (WHERE latitude IS NOT NULL), 6) AS latitude,
    round(arg_min(longitude, timestamp) FILTER (WHERE longitude IS NOT NULL), 6) AS longitude
  FROM gated GROUP BY sensor_id, zone_id, CAST(timestamp AS DATE)
)"""

GATE_AND_MARTS = "WITH " + ",".join([DOC_DAYS, CURRENT_DOCS, PARSED, SILVER, CALENDAR, PROFILE, REPORT, ZONE, SENSOR])

REQUEST_DAYS = r"""
request_days AS (
  SELECT r.run_id, r.network_id, r.run_kind, r.execution_date, r.interval_seconds, CAST(g.d AS DATE) AS logical_date
  FROM run_requests r, generate_series(try_cast(r.execution_date AS DATE), coalesce(try_cast(r.end_date AS DATE), try_cast(r.execution_date AS DATE)), INTERVAL 1 DAY) AS g(d)
  WHERE r.run_kind = 'backfill'
  UNION ALL
  SELECT r.run_id, r.network_id, r.run_kind, r.execution_date, r.interval_seconds,
    CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(r.execution_date, '(Z|[+-]\d{2}:\d{2})$') THEN r.execution_date ELSE r.execution_date || 'Z' END AS TIMESTAMPTZ)) AS DATE)
  FROM run_requests r
  WHERE r.run_kind <> 'backfill' AND regexp_matches(r.execution_date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
)"""

DAY_WINDOWS_SQL = (
    "WITH "
    + REQUEST_DAYS
    + r"""
SELECT d.run_id, d.network_id, d.logical_date,
  CAST(d.logical_date AS TIMESTAMP) AS window_start, CAST(d.logical_date + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
  CAST(CASE WHEN d.interval_seconds > 0 THEN d.interval_seconds ELSE n.fetch_interval_seconds END AS BIGINT) AS interval_seconds
FROM request_days d LEFT JOIN networks n USING (network_id)"""
)

LATEST_ENVELOPE_PER_DAY_SQL = (
    "WITH "
    + ",".join([DOC_DAYS, CURRENT_DOCS])
    + """
SELECT c.network_id, c.logical_date, c.envelope_id, c.bronze_key, c.fetched_at, a.documents, a.keys
FROM current_docs c JOIN (
  SELECT network_id, logical_date, CAST(count(*) AS BIGINT) AS documents, CAST(count(DISTINCT bronze_key) AS BIGINT) AS keys
  FROM doc_days GROUP BY network_id, logical_date) a USING (network_id, logical_date)"""
)

ENVELOPE_RECONCILIATION_SQL = """
WITH d AS (SELECT envelope_id, CAST(count(*) AS BIGINT) AS actual_readings, CAST(count(DISTINCT sensor_id) AS BIGINT) AS actual_sensors
           FROM reading_items GROUP BY envelope_id)
SELECT e.envelope_id, e.network_id, e.reading_count AS claimed_readings, coalesce(d.actual_readings, 0) AS actual_readings,
  e.reading_count = coalesce(d.actual_readings, 0) AS count_matches, e.sensor_count AS claimed_sensors,
  coalesce(d.actual_sensors, 0) AS actual_sensors, e.interval_seconds = n.fetch_interval_seconds AS interval_matches
FROM envelopes e LEFT JOIN d USING (envelope_id) LEFT JOIN networks n USING (network_id)"""

MISSING_DAYS_SQL = (
    "WITH "
    + ",".join([DOC_DAYS, CALENDAR, REQUEST_DAYS])
    + """
SELECT c.network_id, c.logical_date, EXISTS (SELECT 1 FROM request_days r WHERE r.network_id = c.network_id AND r.logical_date = c.logical_date) AS requested
FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM doc_days d WHERE d.network_id = c.network_id AND d.logical_date = c.logical_date)"""
)

FLAG_ALERTS_SQL = "SELECT envelope_id, wildfire_risk, wildfire_risk IN ('HIGH', 'CRITICAL') AS is_alert FROM reading_items"

NORMALIZE_MEASURES_SQL = (
    "WITH "
    + PARSED
    + "\nSELECT envelope_id, "
    + ", ".join(f"{c}_v AS {c}" for c in MEASURES)
    + " FROM parsed_items"
)

PARSE_EVENT_TIME_SQL = "WITH " + PARSED + "\nSELECT envelope_id, timestamp, event_time FROM parsed_items"

ITEM_COLS = "sensor_id, zone_id, zone_name, timestamp, temperature_f, humidity_pct, wind_speed_mph, pm25_ugm3, battery_pct, latitude, longitude, wildfire_risk, firmware"

FLATTEN_RECORD_SQL = f"SELECT envelope_id, {ITEM_COLS} FROM reading_items"

KEEP_IN_WINDOW_SQL = (
    "WITH "
    + ",".join([DOC_DAYS, PARSED])
    + f"""
SELECT p.envelope_id, d.logical_date, {', '.join('p.' + c for c in ITEM_COLS.split(', '))}
FROM parsed_items p JOIN doc_days d USING (envelope_id) WHERE CAST(p.event_time AS DATE) = d.logical_date"""
)

WINDOW_AUDIT_SQL = (
    "WITH "
    + ",".join([DOC_DAYS, PARSED])
    + """,
a AS (SELECT d.envelope_id, d.network_id, d.logical_date,
        CAST(count(p.envelope_id) AS BIGINT) AS received,
        CAST(count(*) FILTER (WHERE CAST(p.event_time AS DATE) = d.logical_date) AS BIGINT) AS kept,
        CAST(count(*) FILTER (WHERE p.envelope_id IS NOT NULL AND p.event_time IS NULL) AS BIGINT) AS unparseable
      FROM doc_days d LEFT JOIN parsed_items p USING (envelope_id) GROUP BY d.envelope_id, d.network_id, d.logical_date)
SELECT envelope_id, network_id, logical_date, received, kept, received - kept AS dropped, unparseable, received - kept - unparseable AS outside FROM a"""
)

MALFORMED_VALUE_COUNTS_SQL = (
    "WITH "
    + ",".join([DOC_DAYS, CURRENT_DOCS, PARSED])
    + """,
cells AS (
  SELECT d.network_id, d.logical_date, 'timestamp' AS column_name, p.timestamp IS NOT NULL AND p.event_time IS NULL AS bad
  FROM parsed_items p JOIN current_docs d USING (envelope_id)
  """
    + "\n  ".join(
        f"UNION ALL SELECT d.network_id, d.logical_date, '{c}', p.{c} IS NOT NULL AND NOT (regexp_matches(p.{c}, '{NUMBER}') OR regexp_matches(p.{c}, '{SPECIAL}')) FROM parsed_items p JOIN current_docs d USING (envelope_id)"
        for c in MEASURES
    )
    + """
)
SELECT network_id, logical_date, column_name, CAST(count(*) AS BIGINT) AS malformed FROM cells WHERE bad
GROUP BY network_id, logical_date, column_name"""
)

PROFILE_COLS = ["row_count", "sensor_count"] + [f"null_{c}" for c in REQUIRED] + [f"bad_{c}" for c in RANGES]
QUALITY_PROFILE_SQL = GATE_AND_MARTS + "\nSELECT network_id, logical_date, " + ", ".join(PROFILE_COLS) + " FROM profile"
QUALITY_REPORT_SQL = GATE_AND_MARTS + "\nSELECT network_id, logical_date, position, check_name, subject, observed, passed, message FROM scored"
QUALITY_GATE_SQL = GATE_AND_MARTS + "\nSELECT network_id, logical_date, passed, issue_count, failures FROM gate"


def _checks(*kinds: str) -> str:
    inlist = ", ".join(f"'{k}'" for k in kinds)
    return QUALITY_REPORT_SQL + f" WHERE check_name IN ({inlist})"


ZONE_RISK_DAILY_SQL = GATE_AND_MARTS + "\nSELECT * FROM zone"
SENSOR_OPS_DAILY_SQL = GATE_AND_MARTS + "\nSELECT * FROM sensor"
DUPLICATE_KEY_LISTING_SQL = (
    "WITH "
    + ",".join([DOC_DAYS, CURRENT_DOCS, PARSED, SILVER])
    + """
SELECT network_id, logical_date, sensor_id, timestamp, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT (temperature_f, humidity_pct, wind_speed_mph, pm25_ugm3, battery_pct, wildfire_risk, latitude, longitude)) AS BIGINT) AS variants
FROM silver GROUP BY network_id, logical_date, sensor_id, timestamp HAVING count(*) > 1"""
)
MART_RECONCILIATION_SQL = (
    GATE_AND_MARTS
    + """,
g AS (SELECT logical_date AS date, CAST(count(*) AS BIGINT) AS gated_rows FROM gated GROUP BY 1),
z AS (SELECT date, CAST(sum(reading_count) AS BIGINT) AS zone_rows FROM zone GROUP BY 1),
s AS (SELECT date, CAST(sum(reading_count) AS BIGINT) AS sensor_rows FROM sensor GROUP BY 1)
SELECT date, coalesce(gated_rows, 0) AS gated_rows, coalesce(zone_rows, 0) AS zone_rows, coalesce(sensor_rows, 0) AS sensor_rows,
  coalesce(gated_rows, 0) = coalesce(zone_rows, 0) AND coalesce(zone_rows, 0) = coalesce(sensor_rows, 0) AS consistent
FROM g FULL JOIN z USING (date) FULL JOIN s USING (date)"""
)
GATED_PUBLISH_SQL = (
    GATE_AND_MARTS
    + """
SELECT g.network_id, g.logical_date, p.row_count AS silver_rows, g.passed, g.issue_count
FROM gate g JOIN profile p USING (network_id, logical_date)"""
)
BACKFILL_RANGE_SQL = (
    GATE_AND_MARTS.replace("WITH ", "WITH " + REQUEST_DAYS + ",", 1)
    + """,
outcome AS (SELECT g.network_id, g.logical_date, p.row_count AS silver_rows, g.passed, g.issue_count
            FROM gate g JOIN profile p USING (network_id, logical_date)),
asked AS (SELECT run_id, network_id, logical_date FROM request_days WHERE run_kind = 'backfill'),
fallback AS (
  SELECT a.run_id, a.network_id, a.logical_date,
    coalesce(o.silver_rows, 0) AS silver_rows,
    coalesce(o.passed, n.expected_sensor_count <= 0 AND floor(n.expected_sensor_count * (86400.0 / n.fetch_interval_seconds) * 0.8) <= 0) AS passed,
    coalesce(o.issue_count, CAST((floor(n.expected_sensor_count * (86400.0 / n.fetch_interval_seconds) * 0.8) > 0) AS INTEGER) + CAST((n.expected_sensor_count > 0) AS INTEGER)) AS issue_count
  FROM asked a LEFT JOIN outcome o USING (network_id, logical_date) LEFT JOIN networks n USING (network_id)
)
SELECT run_id, network_id, logical_date, CAST(silver_rows AS BIGINT) AS silver_rows, passed, CAST(issue_count AS INTEGER) AS issue_count,
  CASE WHEN passed THEN 'published' WHEN silver_rows = 0 THEN 'empty' ELSE 'blocked' END AS status
FROM fallback"""
)
LAND_RAW_SQL = (
    "WITH "
    + DOC_DAYS
    + """,
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bronze_key ORDER BY fetched_at DESC, envelope_id DESC) AS rk FROM doc_days) WHERE rk = 1),
c AS (SELECT envelope_id, CAST(count(*) AS BIGINT) AS n FROM reading_items GROUP BY envelope_id)
SELECT w.bronze_key, w.envelope_id, w.network_id, w.logical_date, coalesce(c.n, 0) AS reading_count
FROM w LEFT JOIN c USING (envelope_id)"""
)
READ_ENVELOPES_SQL = (
    "WITH "
    + DOC_DAYS
    + """,
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bronze_key ORDER BY fetched_at DESC, envelope_id DESC) AS rk FROM doc_days) WHERE rk = 1),
c AS (SELECT envelope_id, CAST(count(*) AS BIGINT) AS n FROM reading_items GROUP BY envelope_id)
SELECT w.bronze_key, w.logical_date, w.sensor_count, w.reading_count, w.start, w."end", w.interval_seconds, coalesce(c.n, 0) AS n_readings
FROM w LEFT JOIN c USING (envelope_id)"""
)


SENSOR_SILENCE_SQL = (
    "WITH "
    + ",".join([DOC_DAYS, CURRENT_DOCS, PARSED, SILVER, CALENDAR])
    + """,
present AS (SELECT network_id, logical_date, sensor_id, max(timestamp) AS last_seen
            FROM silver WHERE sensor_id IS NOT NULL GROUP BY network_id, logical_date, sensor_id)
SELECT p.network_id, CAST(p.logical_date + INTERVAL 1 DAY AS DATE) AS logical_date, p.sensor_id, p.last_seen
FROM present p
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.network_id = p.network_id AND q.sensor_id = p.sensor_id AND q.logical_date = p.logical_date + INTERVAL 1 DAY)
  AND EXISTS (SELECT 1 FROM calendar c WHERE c.network_id = p.network_id AND c.logical_date = p.logical_date + INTERVAL 1 DAY)"""
)

_NULLS = " + ".join(f"null_{c}" for c in MEASURES)
_BAD = " + ".join(f"bad_{c}" for c in MEASURES)
QUALITY_TREND_SQL = (
    GATE_AND_MARTS
    + f""",
base AS (SELECT network_id, logical_date, row_count, row_count * 5 AS cells, {_NULLS} AS nulls, {_BAD} AS bad FROM profile),
trail AS (
  SELECT b.network_id, b.logical_date, sum(p.nulls) AS t_nulls, sum(p.bad) AS t_bad, sum(p.cells) AS t_cells
  FROM base b LEFT JOIN base p ON p.network_id = b.network_id AND p.logical_date >= b.logical_date - INTERVAL 7 DAY AND p.logical_date < b.logical_date
  GROUP BY b.network_id, b.logical_date)
SELECT b.network_id, b.logical_date, b.row_count,
  CASE WHEN b.cells > 0 THEN b.nulls / b.cells END AS null_share,
  CASE WHEN b.cells > 0 THEN b.bad / b.cells END AS bad_share,
  CASE WHEN t.t_cells > 0 THEN t.t_nulls / t.t_cells END AS trailing_null_share,
  CASE WHEN t.t_cells > 0 THEN t.t_bad / t.t_cells END AS trailing_bad_share
FROM base b JOIN trail t USING (network_id, logical_date)"""
)


ZONE_ALERT_STREAKS_SQL = (
    GATE_AND_MARTS
    + """,
hot AS (SELECT zone_id, zone_name, date, alert_pct,
          CAST(date - DATE '1970-01-01' AS BIGINT) - row_number() OVER (PARTITION BY zone_id, zone_name ORDER BY date) AS island
        FROM zone WHERE alert_pct >= 10.0)
SELECT zone_id, zone_name, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS days, max(alert_pct) AS peak_alert_pct
FROM hot GROUP BY zone_id, zone_name, island"""
)


PLAN_BACKFILLS_SQL = (
    GATE_AND_MARTS
    + """,
short AS (
  SELECT s.network_id, s.logical_date, s.observed, s.logical_date - CAST(row_number() OVER (PARTITION BY s.network_id ORDER BY s.logical_date) AS INTEGER) AS island,
    NOT EXISTS (SELECT 1 FROM doc_days d WHERE d.network_id = s.network_id AND d.logical_date = s.logical_date) AS undelivered
  FROM scored s WHERE s.check_name = 'volume_min' AND NOT s.passed)
SELECT network_id, min(logical_date) AS first_day, max(logical_date) AS last_day, CAST(count(*) AS BIGINT) AS days,
  CAST(count(*) FILTER (WHERE undelivered) AS BIGINT) AS undelivered_days, CAST(sum(observed) AS BIGINT) AS silver_rows
FROM short GROUP BY network_id, island"""
)

# Each document's readings as a sorted list of distinct rows, then an outer join of both documents.
RERUN_CHANGES_SQL = (
    "WITH "
    + ",".join([DOC_DAYS, PARSED])
    + """,
chain AS (SELECT *, lag(envelope_id) OVER (PARTITION BY network_id, logical_date ORDER BY fetched_at, envelope_id) AS replaced_id FROM doc_days),
readings AS (
  SELECT envelope_id, coalesce(sensor_id, '<none>') AS sensor, event_time,
    list_sort(list(DISTINCT concat_ws('|', coalesce(zone_id, '<none>'), coalesce(CAST(temperature_f_v AS VARCHAR), '-'), coalesce(CAST(humidity_pct_v AS VARCHAR), '-'),
      coalesce(CAST(wind_speed_mph_v AS VARCHAR), '-'), coalesce(CAST(pm25_ugm3_v AS VARCHAR), '-'), coalesce(CAST(battery_pct_v AS VARCHAR), '-'), coalesce(wildfire_risk, '<none>')))) AS content,
    coalesce(bool_or(wildfire_risk IN ('HIGH', 'CRITICAL')), false) AS alert
  FROM parsed_items JOIN doc_days USING (envelope_id) WHERE CAST(event_time AS DATE) = logical_date
  GROUP BY envelope_id, sensor, event_time),
new AS (SELECT c.envelope_id AS pair, r.* EXCLUDE (envelope_id) FROM chain c JOIN readings r USING (envelope_id) WHERE replaced_id IS NOT NULL),
old AS (SELECT c.envelope_id AS pair, r.* EXCLUDE (envelope_id) FROM chain c JOIN readings r ON r.envelope_id = c.replaced_id),
met AS (SELECT pair, new.content AS a, old.content AS b, new.alert AS alert_a, old.alert AS alert_b FROM new FULL JOIN old USING (pair, sensor, event_time))
SELECT c.envelope_id, c.replaced_id, c.network_id, c.logical_date,
  count(*) FILTER (WHERE a IS NOT NULL AND b IS NULL) AS added, count(*) FILTER (WHERE a IS NULL AND b IS NOT NULL) AS removed,
  count(*) FILTER (WHERE a <> b) AS changed, count(*) FILTER (WHERE a = b) AS unchanged,
  count(*) FILTER (WHERE alert_b) AS alerts_before, count(*) FILTER (WHERE alert_a) AS alerts_after
FROM chain c LEFT JOIN met ON met.pair = c.envelope_id WHERE c.replaced_id IS NOT NULL
GROUP BY c.envelope_id, c.replaced_id, c.network_id, c.logical_date"""
)


def _deviation(c: str, lo: float, hi: float) -> str:
    """Readings of one measure less the median of their zone's other sensors, by a plain self-join."""
    return f"""
SELECT r.sensor_id, r.zone_id, r.logical_date AS date, r.n, '{c}' AS measure, r.{c} - median(o.{c}) AS deviation
FROM (SELECT row_number() OVER () AS n, * FROM settled WHERE {c} BETWEEN {lo} AND {hi}) r
JOIN settled o ON o.zone_id = r.zone_id AND o.timestamp = r.timestamp AND o.sensor_id <> r.sensor_id AND o.{c} BETWEEN {lo} AND {hi}
GROUP BY r.sensor_id, r.zone_id, r.logical_date, r.n, r.{c}"""


SENSOR_DRIFT_SQL = (
    "WITH "
    + ",".join([DOC_DAYS, CURRENT_DOCS, PARSED, SILVER])
    + f""",
visits AS (SELECT sensor_id, service_kind, CAST(timezone('UTC', serviced_at) AS DATE) AS visited FROM sensor_service WHERE sensor_id IS NOT NULL AND serviced_at IS NOT NULL),
settled AS (
  SELECT * FROM silver s WHERE sensor_id IS NOT NULL AND zone_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM visits v WHERE v.service_kind = 'install' AND v.sensor_id = s.sensor_id AND s.logical_date BETWEEN v.visited AND v.visited + 6)),
deviations AS ({_deviation('temperature_f', -60, 160)} UNION ALL {_deviation('humidity_pct', 0, 100)}),
drifts AS (
  SELECT sensor_id, zone_id, date, round(median(deviation) FILTER (WHERE measure = 'temperature_f'), 4) AS temp_drift_f,
    round(median(deviation) FILTER (WHERE measure = 'humidity_pct'), 4) AS humidity_drift_pct
  FROM deviations GROUP BY sensor_id, zone_id, date)
SELECT *, coalesce(abs(temp_drift_f) >= 5, false) OR coalesce(abs(humidity_drift_pct) >= 10, false) AS drifting,
  (SELECT max(visited) FROM visits v WHERE v.service_kind = 'calibration' AND v.sensor_id = d.sensor_id AND v.visited <= d.date) AS last_calibrated
FROM drifts d"""
)

BATTERY_FORECAST_SQL = (
    GATE_AND_MARTS
    + """,
changed AS (SELECT sensor_id, max(CAST(timezone('UTC', serviced_at) AS DATE)) AS changed FROM sensor_service WHERE service_kind = 'battery' AND sensor_id IS NOT NULL GROUP BY sensor_id),
lows AS (
  SELECT sensor_id, date, min(min_battery_pct) AS low FROM sensor LEFT JOIN changed USING (sensor_id)
  WHERE sensor_id IS NOT NULL AND (changed IS NULL OR date > changed) GROUP BY sensor_id, date),
lines AS (
  SELECT sensor_id, CAST(count(*) AS BIGINT) AS days, max(date) AS last_date, arg_max(low, date) AS battery_pct, -regr_slope(low, date - DATE '2020-01-01') AS slope
  FROM lows GROUP BY sensor_id HAVING count(*) >= 2)
SELECT sensor_id, days, last_date, battery_pct, CASE WHEN abs(slope) < 0.000001 THEN 0 ELSE slope END AS daily_drop,
  CASE WHEN slope >= 0.000001 THEN battery_pct / slope END AS days_left
FROM lines"""
)

_BREAKS = " OR ".join([f"{c} IS NULL" for c in REQUIRED] + [f"isnan({c}) OR isinf({c}) OR {c} < {lo}" + (f" OR {c} > {hi}" if hi is not None else "") for c, (lo, hi) in RANGES.items()])
_CLAIMS = ", ".join(["zone_id", *MEASURES])
# Blocked days: rows that break a rule or disagree with others of their key go, and one of each other key is checked anew.
SALVAGE_DAYS_SQL = (
    GATE_AND_MARTS
    + f""",
blocked AS (SELECT c.* FROM calendar c JOIN gate g USING (network_id, logical_date) WHERE NOT g.passed),
treated AS (SELECT s.*, coalesce({_BREAKS}, false) AS breaks FROM silver s JOIN blocked USING (network_id, logical_date)),
settled AS (
  SELECT network_id, logical_date, sensor_id, timestamp, count(*) AS n, count(DISTINCT ({_CLAIMS})) AS claims, {", ".join(f"min({c}) AS {c}" for c in _CLAIMS.split(", "))}
  FROM treated WHERE NOT breaks GROUP BY network_id, logical_date, sensor_id, timestamp),
rest AS (SELECT * FROM settled WHERE claims = 1),
outcome AS (
  WITH silver AS (SELECT * FROM rest), calendar AS (SELECT * FROM blocked),"""
    + ",".join([PROFILE, REPORT])
    + """
  SELECT network_id, logical_date, passed, issue_count FROM gate)
SELECT network_id, logical_date, coalesce(a.n, 0) AS silver_rows, coalesce(a.n, 0) - coalesce(k.n, 0) AS quarantined,
  coalesce(k.n, 0) - coalesce(k.kept, 0) AS repeats, coalesce(k.kept, 0) AS kept, o.issue_count, o.passed
FROM outcome o
LEFT JOIN (SELECT network_id, logical_date, count(*) AS n FROM treated GROUP BY ALL) a USING (network_id, logical_date)
LEFT JOIN (SELECT network_id, logical_date, CAST(sum(n) AS BIGINT) AS n, count(*) AS kept FROM rest GROUP BY ALL) k USING (network_id, logical_date)"""
)


def sql_by_query() -> dict[str, str]:
    """Query name -> DuckDB SQL, for the queries whose result the SQL states exactly."""
    return {
        "day_windows": DAY_WINDOWS_SQL,
        "latest_envelope_per_day": LATEST_ENVELOPE_PER_DAY_SQL,
        "envelope_reconciliation": ENVELOPE_RECONCILIATION_SQL,
        "missing_days": MISSING_DAYS_SQL,
        "flag_alerts": FLAG_ALERTS_SQL,
        "normalize_measures": NORMALIZE_MEASURES_SQL,
        "parse_event_time": PARSE_EVENT_TIME_SQL,
        "flatten_record": FLATTEN_RECORD_SQL,
        "keep_in_window": KEEP_IN_WINDOW_SQL,
        "window_audit": WINDOW_AUDIT_SQL,
        "malformed_value_counts": MALFORMED_VALUE_COUNTS_SQL,
        "quality_profile": QUALITY_PROFILE_SQL,
        "quality_report": QUALITY_REPORT_SQL,
        "quality_gate": QUALITY_GATE_SQL,
        "check_volume": _checks("volume_min", "volume_max"),
        "check_required": _checks("required"),
        "check_ranges": _checks("range"),
        "check_unique": _checks("unique"),
        "check_coverage": _checks("coverage"),
        "duplicate_key_listing": DUPLICATE_KEY_LISTING_SQL,
        "zone_risk_daily": ZONE_RISK_DAILY_SQL,
        "sensor_ops_daily": SENSOR_OPS_DAILY_SQL,
        "mart_reconciliation": MART_RECONCILIATION_SQL,
        "gated_publish": GATED_PUBLISH_SQL,
        "backfill_range": BACKFILL_RANGE_SQL,
        "land_raw": LAND_RAW_SQL,
        "read_envelopes": READ_ENVELOPES_SQL,
        "sensor_silence": SENSOR_SILENCE_SQL,
        "quality_trend": QUALITY_TREND_SQL,
        "zone_alert_streaks": ZONE_ALERT_STREAKS_SQL,
        "plan_backfills": PLAN_BACKFILLS_SQL,
        "rerun_changes": RERUN_CHANGES_SQL,
        "sensor_drift": SENSOR_DRIFT_SQL,
        "battery_forecast": BATTERY_FORECAST_SQL,
        "salvage_days": SALVAGE_DAYS_SQL,
    }
