"""Reference SQL (DuckDB dialect) for the jobs in :mod:`rigwatch.plans.jobs`.

Each constant is one complete statement over the landing tables registered as views
under their own names (``telemetry_readings``, ``work_orders``, ``failure_events``,
``kpi_upload``).  The statements restate the rules independently of the Spark code:
window dedup instead of Spark's map-side limited window, decimal and integer
arithmetic for exact totals and half-even rounding.  Tests run both and compare.

``REFERENCE_SQL`` maps job names to their statement.
"""

from __future__ import annotations

# Reading-time rule: trimmed ISO-8601 date, 'T' or space, time, optional 1-6 digit
# fraction, optional Z or +hh:mm / -hh:mm zone (none means UTC); the date must exist.
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_PREFIX = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
_AS_OF_LOW = "TIMESTAMP '2025-03-02 00:00:00'"
_AS_OF_HIGH = "TIMESTAMP '2026-03-03 00:00:00'"


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def _instant(expr: str) -> str:
    s = _trim(expr)

    def g(i: int) -> str:
        return f"regexp_extract({s}, '{_ISO}', {i})"

    zone = f"CASE WHEN {g(5)} IN ('', 'Z') THEN '+00:00' ELSE {g(5)} END"
    text = f"{g(1)} || ' ' || {g(2)} || '.' || rpad({g(4)}, 6, '0') || {zone}"
    return (
        f"CASE WHEN regexp_full_match({s}, '{_ISO}') "
        f"THEN timezone('UTC', try_strptime({text}, '%Y-%m-%d %H:%M:%S.%f%z')) END"
    )


def _no_nan(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def _r2(expr: str) -> str:
    return f"(round_even(({expr}) * 100.0, 0) / 100.0)"


def _half_even_mean(expr: str) -> str:
    """Mean of two-decimal values rounded half-even to two decimals, on integer cents."""
    cents = f"sum(CAST(round(({expr}) * 100) AS HUGEINT))"
    n = f"count({expr})"
    q = f"({cents} // {n})"
    rest2 = f"(2 * ({cents} - {q} * {n}))"
    rounded = f"(CASE WHEN {rest2} > {n} OR ({rest2} = {n} AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"
    return f"COALESCE(CAST({rounded} AS DOUBLE) / 100.0, 0.0)"


def _exact_sum(expr: str, scale: int = 2) -> str:
    return f"COALESCE(CAST(sum(CAST({expr} AS DECIMAL(38,{scale}))) AS DOUBLE), 0.0)"


def _exact_mean(expr: str) -> str:
    return f"(CAST(sum(CAST({expr} AS DECIMAL(38,2))) AS DOUBLE) / count({expr}))"


CLEAN_LINES_CTE = f"""clean AS (
  SELECT
    line_no,
    asset_id,
    {_instant('event_ts')} AS event_ts,
    COALESCE({_no_nan('temperature_c')}, 0.0) AS temperature_c,
    {_no_nan('vibration_mm_s')} AS vibration_mm_s,
    CASE WHEN pressure_kpa >= 0 AND NOT isnan(pressure_kpa) THEN pressure_kpa END AS pressure_kpa,
    {_no_nan('production_rate_bbl_hr')} AS production_rate_bbl_hr,
    status,
    unit_temperature,
    unit_pressure
  FROM telemetry_readings
)"""

SILVER_CTE = f"""{CLEAN_LINES_CTE},
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id, event_ts ORDER BY line_no) AS rn FROM clean
  ) WHERE rn = 1
)"""

WORK_ORDERS_CTE = f"""wo AS (
  SELECT
    work_order_id,
    asset_id,
    {_instant('start_ts')} AS start_ts,
    {_instant('end_ts')} AS end_ts,
    issue_code,
    {_no_nan('downtime_minutes')} AS downtime_minutes
  FROM work_orders
)"""

FAILURES_CTE = f"""fail AS (
  SELECT asset_id, {_instant('failure_ts')} AS failure_ts, failure_type FROM failure_events
)"""

DAILY_CTES = f"""{SILVER_CTE},
{WORK_ORDERS_CTE},
{FAILURES_CTE},
tele_daily AS (
  SELECT asset_id, CAST(event_ts AS DATE) AS event_date,
         count(*) AS total_events,
         count(*) FILTER (WHERE status = 'DOWN') AS down_events,
         CAST(sum(CAST(production_rate_bbl_hr AS DECIMAL(38,10))) AS DOUBLE)
           / count(production_rate_bbl_hr) AS avg_prod_rate
  FROM silver WHERE asset_id IS NOT NULL AND event_ts IS NOT NULL
  GROUP BY 1, 2
),
wo_daily AS (
  SELECT asset_id, CAST(start_ts AS DATE) AS event_date,
         {_exact_sum('downtime_minutes', 10)} AS downtime_minutes,
         count(work_order_id) AS repair_count
  FROM wo WHERE asset_id IS NOT NULL AND start_ts IS NOT NULL
  GROUP BY 1, 2
),
fail_daily AS (
  SELECT asset_id, CAST(failure_ts AS DATE) AS event_date, count(*) AS failure_count
  FROM fail WHERE asset_id IS NOT NULL AND failure_ts IS NOT NULL
  GROUP BY 1, 2
)"""

GOLD_CTES = f"""{DAILY_CTES},
joined AS (
  SELECT t.asset_id, t.event_date, t.total_events, t.avg_prod_rate,
         COALESCE(w.downtime_minutes, 0.0) AS d,
         COALESCE(w.repair_count, 0) AS r,
         COALESCE(f.failure_count, 0) AS f
  FROM tele_daily t
  LEFT JOIN wo_daily w ON t.asset_id = w.asset_id AND t.event_date = w.event_date
  LEFT JOIN fail_daily f ON t.asset_id = f.asset_id AND t.event_date = f.event_date
),
gold AS (
  SELECT
    asset_id,
    event_date,
    {_r2('CASE WHEN f = 0 THEN 0.0 ELSE (1440.0 - d) / f END')} AS mtbf_minutes,
    {_r2('CASE WHEN r = 0 THEN 0.0 ELSE d / r END')} AS mttr_minutes,
    d AS downtime_minutes,
    {_r2('least(greatest(1.0 - d / 1440.0, 0.0), 1.0) * 100.0')} AS availability_pct,
    {_r2('d / 60.0 * COALESCE(avg_prod_rate, 0.0)')} AS production_loss_bbl,
    CAST(r AS BIGINT) AS repair_count,
    CAST(f AS BIGINT) AS failure_count,
    CAST(total_events AS BIGINT) AS total_events
  FROM joined
)"""

SERVING_CTE = f"""upload AS (
  SELECT
    asset_id,
    CASE WHEN regexp_full_match({_trim('event_date')}, '{_DATE_PREFIX}')
         THEN CAST(try_strptime(regexp_extract({_trim('event_date')}, '{_DATE_PREFIX}', 1), '%Y-%m-%d') AS DATE) END
      AS event_date,
    {', '.join(
        f"CASE WHEN regexp_full_match({_trim(c)}, '{_NUMBER}') THEN TRY_CAST({_trim(c)} AS DOUBLE) END AS {c}"
        for c in ['mtbf_minutes', 'mttr_minutes', 'downtime_minutes', 'availability_pct', 'production_loss_bbl']
    )},
    {', '.join(
        f"COALESCE(TRY_CAST(trunc(CASE WHEN regexp_full_match({_trim(c)}, '{_NUMBER}') "
        f"THEN TRY_CAST({_trim(c)} AS DOUBLE) END) AS BIGINT), 0) AS {c}"
        for c in ['repair_count', 'failure_count', 'total_events']
    )}
  FROM kpi_upload
)"""

PARSE_EVENT_TIME = f"SELECT line_no, {_instant('event_ts')} AS event_ts FROM telemetry_readings"

EVENT_EPOCH_SECONDS = (
    f"SELECT line_no, CAST(floor(epoch({_instant('event_ts')})) AS BIGINT) AS event_ts_epoch FROM telemetry_readings"
)

CLEAN_READINGS = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

SILVER_BATCH = f"WITH {SILVER_CTE} SELECT * FROM silver"

SCAN_TELEMETRY_JSONL = "SELECT * FROM telemetry_readings"

SCAN_WORK_ORDERS_CSV = f"WITH {WORK_ORDERS_CTE} SELECT * FROM wo"

SCAN_FAILURES_JSON = f"WITH {FAILURES_CTE} SELECT * FROM fail"

AGG_TELEMETRY_DAILY = f"WITH {DAILY_CTES} SELECT * FROM tele_daily"

AGG_WORK_ORDERS_DAILY = f"WITH {DAILY_CTES} SELECT * FROM wo_daily"

AGG_FAILURES_DAILY = f"WITH {DAILY_CTES} SELECT * FROM fail_daily"

GOLD_KPIS = f"WITH {GOLD_CTES} SELECT * FROM gold"

ACTIVITY_DAYS_WITHOUT_TELEMETRY = f"""WITH {DAILY_CTES}
SELECT COALESCE(w.asset_id, f.asset_id) AS asset_id,
       COALESCE(w.event_date, f.event_date) AS event_date,
       COALESCE(w.downtime_minutes, 0.0) AS downtime_minutes,
       CAST(COALESCE(w.repair_count, 0) AS BIGINT) AS repair_count,
       CAST(COALESCE(f.failure_count, 0) AS BIGINT) AS failure_count
FROM wo_daily w FULL OUTER JOIN fail_daily f ON w.asset_id = f.asset_id AND w.event_date = f.event_date
WHERE NOT EXISTS (
  SELECT 1 FROM tele_daily t
  WHERE t.asset_id = COALESCE(w.asset_id, f.asset_id) AND t.event_date = COALESCE(w.event_date, f.event_date)
)"""

GOLD_SAMPLE_CSV = f"WITH {GOLD_CTES} SELECT * FROM gold ORDER BY asset_id, event_date LIMIT 20"

KPI_VIEW = f"""WITH {GOLD_CTES}
SELECT asset_id, event_date, mtbf_minutes, mttr_minutes, downtime_minutes, availability_pct, production_loss_bbl
FROM gold ORDER BY event_date DESC, asset_id ASC"""

FILTER_KPIS = f"WITH {GOLD_CTES} SELECT * FROM gold"

KPI_PAGE = f"WITH {GOLD_CTES} SELECT * FROM gold ORDER BY event_date DESC, asset_id ASC LIMIT 100"

_SUMMARY = f"""{_exact_sum('production_loss_bbl')} AS total_production_loss_bbl,
  {_half_even_mean('availability_pct')} AS avg_availability_pct,
  round_even({_exact_sum('downtime_minutes', 10)}, 2) AS total_downtime_minutes"""

KPI_SUMMARY = f"WITH {GOLD_CTES} SELECT {_SUMMARY} FROM gold"

KPI_SUMMARY_FILTERED = KPI_SUMMARY

_ASSET_TOTALS = f"""SELECT asset_id,
  {_exact_sum('production_loss_bbl')} AS total_loss_bbl,
  {_exact_mean('availability_pct')} AS avg_availability_pct
FROM gold GROUP BY asset_id"""

AGG_ASSET_TOTALS = f"WITH {GOLD_CTES} {_ASSET_TOTALS}"

TOP_LOSS_ASSETS = f"WITH {GOLD_CTES} {_ASSET_TOTALS} ORDER BY total_loss_bbl DESC, asset_id ASC LIMIT 10"

TOP_LOSS_ASSETS_IN_RANGE = TOP_LOSS_ASSETS

FLEET_DAILY_SUMMARY = f"""WITH {GOLD_CTES}
SELECT event_date, count(*) AS asset_days,
  {_exact_sum('production_loss_bbl')} AS total_production_loss_bbl,
  {_half_even_mean('availability_pct')} AS avg_availability_pct,
  round_even({_exact_sum('downtime_minutes', 10)}, 2) AS total_downtime_minutes
FROM gold GROUP BY event_date"""

KPI_HEADLINE_METRICS = f"""WITH {GOLD_CTES},
newest AS (SELECT * FROM gold ORDER BY event_date DESC, asset_id ASC LIMIT 2000)
SELECT {_exact_sum('production_loss_bbl')} AS total_loss_bbl,
       {_half_even_mean('availability_pct')} AS avg_availability_pct
FROM newest"""


def _report(dataset: str, check: str, columns: str, violations: str, source: str) -> str:
    return (
        f"SELECT '{dataset}' AS dataset, '{check}' AS \"check\", {columns} AS columns, "
        f"CAST({violations} AS BIGINT) AS violations, CAST({violations} AS BIGINT) = 0 AS passed FROM {source}"
    )


_SILVER_NOT_NULL = _report("silver", "not_null", "['asset_id']", "count(*) FILTER (WHERE asset_id IS NULL)", "silver")
_SILVER_TIME = _report(
    "silver",
    "timestamp_range",
    "['event_ts']",
    f"count(*) FILTER (WHERE event_ts IS NULL OR event_ts < {_AS_OF_LOW} OR event_ts > {_AS_OF_HIGH})",
    "silver",
)
_SILVER_UNIQUE = _report(
    "silver",
    "unique",
    "['asset_id', 'event_ts']",
    "COALESCE(sum(n - 1), 0)",
    "(SELECT count(*) AS n FROM silver GROUP BY asset_id, event_ts)",
)

DQ_NOT_NULL = f"WITH {SILVER_CTE} {_SILVER_NOT_NULL}"

DQ_TIMESTAMP_RANGE = f"WITH {SILVER_CTE} {_SILVER_TIME}"

DQ_UNIQUE_KEY = f"WITH {CLEAN_LINES_CTE} " + _report(
    "parsed_telemetry",
    "unique",
    "['asset_id', 'event_ts']",
    "COALESCE(sum(n - 1), 0)",
    "(SELECT count(*) AS n FROM clean GROUP BY asset_id, event_ts)",
)

DQ_VALIDATE_SILVER = f"WITH {SILVER_CTE} {_SILVER_NOT_NULL} UNION ALL {_SILVER_TIME} UNION ALL {_SILVER_UNIQUE}"

DQ_VALIDATE_GOLD = (
    f"WITH {GOLD_CTES} "
    + _report("gold", "not_null", "['asset_id']", "count(*) FILTER (WHERE asset_id IS NULL)", "gold")
    + " UNION ALL "
    + _report(
        "gold",
        "between",
        "['availability_pct']",
        "count(*) FILTER (WHERE availability_pct IS NULL OR availability_pct < 0 OR availability_pct > 100)",
        "gold",
    )
)

NORMALIZE_SERVING_TYPES = f"WITH {SERVING_CTE} SELECT * FROM upload"

LOAD_SERVING_TABLE = NORMALIZE_SERVING_TYPES

SCAN_SERVING_TABLE = NORMALIZE_SERVING_TYPES

DQ_VALUE_RANGE = f"WITH {SERVING_CTE} " + _report(
    "serving_upload",
    "between",
    "['availability_pct']",
    "count(*) FILTER (WHERE availability_pct IS NULL OR availability_pct < 0 OR availability_pct > 100)",
    "upload",
)

LOAD_SERVING_TABLE_CHECKED = (
    f"WITH {SERVING_CTE} "
    + _report("serving_upload", "not_null", "['asset_id']", "count(*) FILTER (WHERE asset_id IS NULL)", "upload")
    + " UNION ALL "
    + _report(
        "serving_upload",
        "between",
        "['availability_pct']",
        "count(*) FILTER (WHERE availability_pct IS NULL OR availability_pct < 0 OR availability_pct > 100)",
        "upload",
    )
)

READINGS_LEFT_OUT_OF_GOLD = f"""WITH {SILVER_CTE}
SELECT 'null_asset' AS reason, count(*) FILTER (WHERE asset_id IS NULL) AS readings FROM silver
UNION ALL
SELECT 'unreadable_time', count(*) FILTER (WHERE asset_id IS NOT NULL AND event_ts IS NULL) FROM silver"""

UNCONVERTED_UNIT_READINGS = f"""WITH {SILVER_CTE}
SELECT asset_id, CAST(event_ts AS DATE) AS event_date, count(*) AS readings,
       count(*) FILTER (WHERE unit_temperature <> 'C') AS temperature_unit_mismatches,
       count(*) FILTER (WHERE unit_pressure <> 'kPa') AS pressure_unit_mismatches
FROM silver WHERE asset_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE unit_temperature <> 'C') > 0
    OR count(*) FILTER (WHERE unit_pressure <> 'kPa') > 0"""

DOWNTIME_BY_ISSUE = f"""WITH {WORK_ORDERS_CTE}
SELECT asset_id, issue_code,
       count(DISTINCT CAST(start_ts AS DATE)) AS days,
       count(*) AS orders,
       count(work_order_id) AS repair_count,
       {_exact_sum('downtime_minutes', 10)} AS downtime_minutes
FROM wo WHERE asset_id IS NOT NULL AND start_ts IS NOT NULL
GROUP BY asset_id, issue_code"""

REFERENCE_SQL = {
    "parse_event_time": PARSE_EVENT_TIME,
    "event_epoch_seconds": EVENT_EPOCH_SECONDS,
    "clean_readings": CLEAN_READINGS,
    "silver_batch": SILVER_BATCH,
    "scan_telemetry_jsonl": SCAN_TELEMETRY_JSONL,
    "scan_work_orders_csv": SCAN_WORK_ORDERS_CSV,
    "scan_failures_json": SCAN_FAILURES_JSON,
    "agg_telemetry_daily": AGG_TELEMETRY_DAILY,
    "agg_work_orders_daily": AGG_WORK_ORDERS_DAILY,
    "agg_failures_daily": AGG_FAILURES_DAILY,
    "gold_kpis": GOLD_KPIS,
    "activity_days_without_telemetry": ACTIVITY_DAYS_WITHOUT_TELEMETRY,
    "gold_sample_csv": GOLD_SAMPLE_CSV,
    "kpi_view": KPI_VIEW,
    "filter_kpis": FILTER_KPIS,
    "kpi_page": KPI_PAGE,
    "kpi_summary": KPI_SUMMARY,
    "kpi_summary_filtered": KPI_SUMMARY_FILTERED,
    "agg_asset_totals": AGG_ASSET_TOTALS,
    "top_loss_assets": TOP_LOSS_ASSETS,
    "top_loss_assets_in_range": TOP_LOSS_ASSETS_IN_RANGE,
    "fleet_daily_summary": FLEET_DAILY_SUMMARY,
    "kpi_headline_metrics": KPI_HEADLINE_METRICS,
    "dq_not_null": DQ_NOT_NULL,
    "dq_timestamp_range": DQ_TIMESTAMP_RANGE,
    "dq_unique_key": DQ_UNIQUE_KEY,
    "dq_validate_silver": DQ_VALIDATE_SILVER,
    "dq_validate_gold": DQ_VALIDATE_GOLD,
    "dq_value_range": DQ_VALUE_RANGE,
    "normalize_serving_types": NORMALIZE_SERVING_TYPES,
    "load_serving_table": LOAD_SERVING_TABLE,
    "scan_serving_table": SCAN_SERVING_TABLE,
    "load_serving_table_checked": LOAD_SERVING_TABLE_CHECKED,
    "readings_left_out_of_gold": READINGS_LEFT_OUT_OF_GOLD,
    "unconverted_unit_readings": UNCONVERTED_UNIT_READINGS,
    "downtime_by_issue": DOWNTIME_BY_ISSUE,
}
