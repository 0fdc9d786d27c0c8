"""Model jobs: cleaning hand-made inputs, building curves and series, LTV and MAU models.

Hand-made inputs are ``cohort_curves`` (daily LTV curves, one per
``curve_id``) and ``monthly_stats`` (monthly series, one per ``series_id``),
both loaded as text. Model inputs built from raw data come from
``event_log``, ``user_reg``, ``user_active`` and ``daily_user_info``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators import cleaning, cohorts, forecast, ltv, retention_fit
from cohortlab.session import materialize, new_output_dir
from cohortlab.sinks.files import export_result, read_csv_report
from cohortlab.sources.tables import load_table

# Default cost per new user and share of revenue kept, for break-even LTV targets.
ECPNU = 50.0
NET_RATE = 0.35
# Cost per new user of the documented LTV example.
REPORT_ECPNU = 55.0
FORECAST_MONTHS = 12
# Growth factor of the documented MAU example.
REPORT_GROWTH = 1.2
# Cohort curves from raw data: registrations from 2024-07-01 to the as-of day, days 1-90.
CURVE_AS_OF = "2025-12-31"
CURVE_MAX_DAY = 90
CURVE_FIRST_REG_DAY = 20240701


# --- cleaning -----------------------------------------------------------------

def clean_ltv_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily LTV curves, junk values as 0."""
    return cleaning.clean_ltv_input(load_table(spark, tables_dir, "cohort_curves"), "zero")


def clean_ltv_input_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily LTV curves, junk values unknown (NULL)."""
    return cleaning.clean_ltv_input(load_table(spark, tables_dir, "cohort_curves"), "null")


def clean_mau_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed monthly MAU series, bad dates dropped, junk numbers as 0."""
    return cleaning.clean_mau_input(load_table(spark, tables_dir, "monthly_stats"))


# --- model inputs from raw activity ------------------------------------------

def classify_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player-day of activity labelled new, returning after 30 idle days, or old."""
    return cohorts.classify_users(load_table(spark, tables_dir, "user_active"), 30)


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly class counts and next-month retention shares per app."""
    return cohorts.monthly_series(load_table(spark, tables_dir, "daily_user_info"))


def cohort_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily retention and ARPU curve per registration country from raw events."""
    return cohorts.cohort_curve(
        load_table(spark, tables_dir, "event_log"),
        load_table(spark, tables_dir, "user_reg"),
        CURVE_AS_OF,
        CURVE_MAX_DAY,
        CURVE_FIRST_REG_DAY,
    )


def activity_retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily retention curve per registration country from registration and activity days."""
    return cohorts.activity_retention_curve(
        load_table(spark, tables_dir, "user_reg"),
        load_table(spark, tables_dir, "user_active"),
        int(CURVE_AS_OF.replace("-", "")),
        CURVE_MAX_DAY,
        CURVE_FIRST_REG_DAY,
    )


# --- retention fit and LTV -----------------------------------------------------

def fit_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention power-curve fit per hand-made curve (blanks as 0)."""
    return retention_fit.fit_retention(clean_ltv_input(spark, tables_dir), ["curve_id"])


def fit_retention_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention power-curve fit per hand-made curve, known values only."""
    return retention_fit.fit_retention(clean_ltv_input_missing(spark, tables_dir), ["curve_id"])


def activity_retention_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention power-curve fit per registration country from activity days."""
    curve = materialize(activity_retention_curve(spark, tables_dir))
    return retention_fit.fit_retention(curve, ["country_name"])


def project_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LTV projection of every hand-made curve (blanks as 0)."""
    return ltv.project_ltv(clean_ltv_input(spark, tables_dir), ["curve_id"], ECPNU, NET_RATE)


def project_ltv_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LTV projection of every hand-made curve, blanks unknown."""
    return ltv.project_ltv(clean_ltv_input_missing(spark, tables_dir), ["curve_id"], ECPNU, NET_RATE)


def ltv_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestone rows (days 1, 3, 7, 14, 30, 60, 90) of every curve's projection."""
    projection = ltv.project_ltv(clean_ltv_input(spark, tables_dir), ["curve_id"], ECPNU, NET_RATE, keep_row_order=True)
    return ltv.ltv_milestones(projection, ["curve_id"])


def ltv_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projections from the first 7, 14 and 30 days of every hand-made curve against what followed."""
    return ltv.projection_errors(clean_ltv_input_missing(spark, tables_dir), (7, 14, 30), ["curve_id"])


def ltv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole LTV job at the documented cost per user; writes the report and milestones.

    The projection is computed once; it and its milestone summary are written
    as CSV under the shared folder, and the written projection is returned.
    """
    curves = cleaning.clean_ltv_input(load_table(spark, tables_dir, "cohort_curves"), "zero")
    ordered = ltv.project_ltv(curves, ["curve_id"], REPORT_ECPNU, NET_RATE, keep_row_order=True).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    projection = ordered.drop("row_in_curve")
    try:
        out_dir = new_output_dir(spark, "ltv_report")
        written = export_result(projection, out_dir, "ltv_report", ["csv"])
        export_result(ltv.ltv_milestones(ordered, ["curve_id"]), out_dir, "ltv_milestones", ["csv"])
    finally:
        ordered.unpersist()
    return read_csv_report(spark, written[0].path, schema=projection.schema)


def country_ltv_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LTV projection per registration country from raw events."""
    curve = materialize(cohort_curve(spark, tables_dir).select("country_name", "num_day", "actual_rr", "actual_arpu"))
    return ltv.project_ltv(curve, ["country_name"], ECPNU, NET_RATE)


def install_month_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LTV projection per registration country and install month from raw events."""
    by = ["country_name", "reg_month"]
    curve = cohorts.cohort_curve(
        load_table(spark, tables_dir, "event_log"),
        load_table(spark, tables_dir, "user_reg"),
        CURVE_AS_OF,
        CURVE_MAX_DAY,
        CURVE_FIRST_REG_DAY,
        by=by,
    )
    curve = materialize(curve.select(*by, "num_day", "actual_rr", "actual_arpu"))
    return ltv.project_ltv(curve, by, ECPNU, NET_RATE)


def country_ltv_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestone rows of the per-country LTV projection from raw events."""
    curve = materialize(cohort_curve(spark, tables_dir).select("country_name", "num_day", "actual_rr", "actual_arpu"))
    projection = ltv.project_ltv(curve, ["country_name"], ECPNU, NET_RATE, keep_row_order=True)
    out = ltv.ltv_milestones(projection, ["country_name"])
    return out.select("country_name", "target_day", "num_day", "predicted_rr", "predicted_ltv", "required_ltv")


# --- MAU forecast --------------------------------------------------------------

def forecast_mau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month MAU forecast of every hand-made series."""
    series = clean_mau_input(spark, tables_dir)
    return forecast.forecast_mau(series, ["series_id"], FORECAST_MONTHS, 1.0)


def mau_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the forecasts that every past month of every series would have given."""
    return forecast.forecast_errors(clean_mau_input(spark, tables_dir), ["series_id"], FORECAST_MONTHS, 1.0)


def mau_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole MAU job at the documented growth factor; writes the report.

    History and forecast are computed once and written as CSV under the
    shared folder, with the last 15 rows of each series as a display extract;
    the written report is returned.
    """
    series = cleaning.clean_mau_input(load_table(spark, tables_dir, "monthly_stats"))
    result = forecast.forecast_mau(series, ["series_id"], FORECAST_MONTHS, REPORT_GROWTH).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        out_dir = new_output_dir(spark, "mau_report")
        written = export_result(result, out_dir, "mau_report", ["csv"])
        export_result(forecast_tail(result, 15), out_dir, "mau_report_tail", ["csv"])
    finally:
        result.unpersist()
    return read_csv_report(spark, written[0].path, schema=result.schema)


def forecast_tail(result: DataFrame, rows: int = 15) -> DataFrame:
    """The last ``rows`` rows of each series of a forecast, by date."""
    w = Window.partitionBy("series_id").orderBy(F.col("data_date").desc(), F.col("is_predicted").desc())
    return result.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= rows).drop("_pos")


def app_mau_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month MAU forecast per app from raw daily player rows."""
    series = materialize(cohorts.monthly_series(load_table(spark, tables_dir, "daily_user_info")))
    return forecast.forecast_mau(series, ["app_id"], FORECAST_MONTHS, 1.0)


def activity_mau_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month MAU forecast of the whole activity table."""
    series = materialize(cohorts.activity_monthly_series(load_table(spark, tables_dir, "user_active"), 30))
    return forecast.forecast_mau(series, [], FORECAST_MONTHS, 1.0)


# --- DuckDB statements of what the jobs return (tables as views under their names) ---

# Plain decimal text: optional sign, digits, optional fraction, surrounding white space.
_PLAIN = r"^\s*[+-]?\d+(\.\d+)?\s*$"

# Typed daily curves, junk values as 0.
CLEAN_LTV_INPUT_SQL = rf"""
SELECT curve_id,
       CAST(regexp_extract(num_day, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS num_day,
       CASE WHEN regexp_matches(actual_rr, '{_PLAIN}')
            THEN CAST(regexp_extract(actual_rr, '^\s*(\S+)\s*$', 1) AS DOUBLE) ELSE 0 END AS actual_rr,
       CASE WHEN regexp_matches(actual_arpu, '{_PLAIN}')
            THEN CAST(regexp_extract(actual_arpu, '^\s*(\S+)\s*$', 1) AS DOUBLE) ELSE 0 END AS actual_arpu,
       source_file
FROM cohort_curves
WHERE regexp_matches(num_day, '{_PLAIN}')
  AND TRY_CAST(regexp_extract(num_day, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) >= 1
"""

# Typed daily curves, junk values unknown.
CLEAN_LTV_INPUT_MISSING_SQL = rf"""
SELECT curve_id,
       CAST(regexp_extract(num_day, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) AS num_day,
       CASE WHEN regexp_matches(actual_rr, '{_PLAIN}')
            THEN CAST(regexp_extract(actual_rr, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS actual_rr,
       CASE WHEN regexp_matches(actual_arpu, '{_PLAIN}')
            THEN CAST(regexp_extract(actual_arpu, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS actual_arpu,
       source_file
FROM cohort_curves
WHERE regexp_matches(num_day, '{_PLAIN}')
  AND TRY_CAST(regexp_extract(num_day, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1) AS INTEGER) >= 1
"""


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{_PLAIN}') "
        f"THEN CAST(regexp_extract({c}, '^\\s*(\\S+)\\s*$', 1) AS DOUBLE) ELSE 0 END AS {c}"
    )


# Typed monthly series: real dates in the accepted spellings, junk numbers as 0.
CLEAN_MAU_INPUT_SQL = rf"""
WITH t AS (SELECT *, trim(data_date) AS d FROM monthly_stats),
p AS (
  SELECT *, CAST(CASE
      WHEN regexp_matches(d, '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN try_strptime(d, '%Y-%m-%d')
      WHEN regexp_matches(d, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') THEN try_strptime(substr(d, 1, 10), '%Y-%m-%d')
      WHEN regexp_matches(d, '^\d{{8}}$') THEN try_strptime(d, '%Y%m%d')
      WHEN regexp_matches(d, '^\d{{4}}/\d{{1,2}}/\d{{1,2}}$') THEN try_strptime(d, '%Y/%m/%d')
      WHEN regexp_matches(d, '^\d{{6}}$') THEN try_strptime(d || '01', '%Y%m%d')
    END AS DATE) AS parsed
  FROM t)
SELECT series_id, parsed AS data_date, {_num('nuu')}, {_num('ouu')}, {_num('ruu')},
       {_num('nuu_retention_rate')}, {_num('ouu_retention_rate')}, {_num('ruu_retention_rate')}
FROM p WHERE parsed IS NOT NULL
"""

# Player-days labelled new, returning after more than 30 idle days, or old.
CLASSIFY_USERS_SQL = """
WITH p AS (SELECT DISTINCT lcm_id, day FROM user_active WHERE lcm_id IS NOT NULL),
l AS (
  SELECT lcm_id, day, LAG(day) OVER (PARTITION BY lcm_id ORDER BY day) AS prev FROM p),
g AS (
  SELECT lcm_id, day, prev,
         CAST(date_diff('day', CAST(strptime(CAST(prev AS VARCHAR), '%Y%m%d') AS DATE),
                               CAST(strptime(CAST(day AS VARCHAR), '%Y%m%d') AS DATE)) AS INTEGER) AS gap
  FROM l)
SELECT lcm_id, day,
       CASE WHEN prev IS NULL THEN 'nuu' WHEN gap > 30 THEN 'ruu' ELSE 'ouu' END AS user_type,
       gap AS days_since_last
FROM g
"""

# Monthly class counts per app and each class's share active the next month.
MONTHLY_SERIES_SQL = """
WITH s AS (
  SELECT app_id, lcm_id,
         CAST(strptime(substr(CAST(day AS VARCHAR), 1, 6) || '01', '%Y%m%d') AS DATE) AS data_date,
         MIN(CASE user_type WHEN 'nuu' THEN 1 WHEN 'ruu' THEN 2 WHEN 'ouu' THEN 3 ELSE 4 END) AS s
  FROM daily_user_info WHERE is_water = '不是水' AND lcm_id IS NOT NULL
  GROUP BY 1, 2, 3),
cur AS (
  SELECT app_id, data_date,
         COUNT(*) FILTER (WHERE s = 1) AS nuu, COUNT(*) FILTER (WHERE s = 3) AS ouu,
         COUNT(*) FILTER (WHERE s = 2) AS ruu
  FROM s GROUP BY 1, 2),
prev AS (
  SELECT p.app_id, CAST(p.data_date + INTERVAL 1 MONTH AS DATE) AS data_date,
         CAST(COUNT(*) FILTER (WHERE p.s = 1 AND n.lcm_id IS NOT NULL) AS DOUBLE)
           / NULLIF(COUNT(*) FILTER (WHERE p.s = 1), 0) AS nuu_retention_rate,
         CAST(COUNT(*) FILTER (WHERE p.s = 3 AND n.lcm_id IS NOT NULL) AS DOUBLE)
           / NULLIF(COUNT(*) FILTER (WHERE p.s = 3), 0) AS ouu_retention_rate,
         CAST(COUNT(*) FILTER (WHERE p.s = 2 AND n.lcm_id IS NOT NULL) AS DOUBLE)
           / NULLIF(COUNT(*) FILTER (WHERE p.s = 2), 0) AS ruu_retention_rate
  FROM s p LEFT JOIN s n
    ON n.app_id = p.app_id AND n.lcm_id = p.lcm_id AND n.data_date = CAST(p.data_date + INTERVAL 1 MONTH AS DATE)
  GROUP BY 1, 2)
SELECT cur.app_id, cur.data_date, cur.nuu, cur.ouu, cur.ruu,
       prev.nuu_retention_rate, prev.ouu_retention_rate, prev.ruu_retention_rate
FROM cur LEFT JOIN prev ON prev.app_id = cur.app_id AND prev.data_date = cur.data_date
"""

_CURVE_PLAYERS = """
reg AS (
  SELECT lcm_id, day, country_name,
         ROW_NUMBER() OVER (PARTITION BY lcm_id ORDER BY day, country_name NULLS LAST) AS rn
  FROM user_reg WHERE day BETWEEN 20240701 AND 20251231 AND lcm_id IS NOT NULL),
p AS (SELECT lcm_id, CAST(strptime(CAST(day AS VARCHAR), '%Y%m%d') AS DATE) AS reg_date, country_name
      FROM reg WHERE rn = 1),
days AS (SELECT CAST(range AS INTEGER) AS num_day FROM range(1, 91)),
users AS (
  SELECT p.country_name, days.num_day, COUNT(*) AS users
  FROM p JOIN days ON date_diff('day', p.reg_date, DATE '2025-12-31') + 1 >= days.num_day
  GROUP BY 1, 2)
"""

# Daily retention and revenue per active player by registration country, from events.
COHORT_CURVE_SQL = "WITH " + _CURVE_PLAYERS + """,
d AS (SELECT DISTINCT account_id, CAST(event_time AS DATE) AS d FROM event_log WHERE account_id IS NOT NULL),
pay AS (
  SELECT account_id, CAST(event_time AS DATE) AS d, SUM(pay_amount) AS rev
  FROM (SELECT DISTINCT * FROM event_log WHERE event_name = 'pay' AND account_id IS NOT NULL)
  GROUP BY 1, 2),
act AS (
  SELECT p.country_name, CAST(date_diff('day', p.reg_date, d.d) + 1 AS INTEGER) AS num_day,
         COUNT(*) AS active_users, SUM(pay.rev) AS revenue
  FROM p JOIN d ON d.account_id = p.lcm_id
  LEFT JOIN pay ON pay.account_id = d.account_id AND pay.d = d.d
  WHERE d.d <= DATE '2025-12-31' AND date_diff('day', p.reg_date, d.d) BETWEEN 0 AND 89
  GROUP BY 1, 2)
SELECT u.country_name, u.num_day, u.users, COALESCE(a.active_users, 0) AS active_users,
       CAST(COALESCE(a.active_users, 0) AS DOUBLE) / u.users AS actual_rr,
       CASE WHEN COALESCE(a.active_users, 0) = 0 THEN NULL ELSE COALESCE(a.revenue, 0) / a.active_users END AS actual_arpu
FROM users u LEFT JOIN act a ON a.country_name IS NOT DISTINCT FROM u.country_name AND a.num_day = u.num_day
"""

# Daily retention by registration country from registration and activity days.
ACTIVITY_RETENTION_CURVE_SQL = "WITH " + _CURVE_PLAYERS + """,
d AS (SELECT DISTINCT lcm_id, CAST(strptime(CAST(day AS VARCHAR), '%Y%m%d') AS DATE) AS d
      FROM user_active WHERE lcm_id IS NOT NULL),
act AS (
  SELECT p.country_name, CAST(date_diff('day', p.reg_date, d.d) + 1 AS INTEGER) AS num_day, COUNT(*) AS active_users
  FROM p JOIN d ON d.lcm_id = p.lcm_id
  WHERE d.d <= DATE '2025-12-31' AND date_diff('day', p.reg_date, d.d) BETWEEN 0 AND 89
  GROUP BY 1, 2)
SELECT u.country_name, u.num_day, u.users, COALESCE(a.active_users, 0) AS active_users,
       CAST(COALESCE(a.active_users, 0) AS DOUBLE) / u.users AS actual_rr
FROM users u LEFT JOIN act a ON a.country_name IS NOT DISTINCT FROM u.country_name AND a.num_day = u.num_day
"""
