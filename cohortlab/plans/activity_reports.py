"""Active-player report jobs over ``daily_user_info``, ``user_active`` and ``user_reg``.

The parameters are those of the configured report tasks: the main app
71002001 from 2025-03-01, the second half of 2025 for country activity, and
Thailand, the Philippines and the United States for next-day retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import activity, movement
from cohortlab.sources.tables import load_table

MAIN_APP = 71002001
START_DAY = 20250301
COUNTRY_RANGE = (20250701, 20251231)
# Registration countries of the next-day retention check: Thailand, the Philippines, the United States.
RETENTION_COUNTRIES = ("泰国", "菲律宾", "美国")
RECENT_AS_OF = "2025-12-31"


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "daily_user_info")


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct real players per month of the main app since the start day."""
    return activity.monthly_active_users(_daily(spark, tables_dir), START_DAY, MAIN_APP)


def monthly_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly new / returning / old real players of the main app, one class per player."""
    return activity.monthly_composition(_daily(spark, tables_dir), START_DAY, MAIN_APP)


def monthly_composition_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly player composition of every app in one job."""
    return activity.monthly_composition_by_app(_daily(spark, tables_dir))


def monthly_users_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct real players per month and warehouse user type of the main app."""
    return activity.monthly_users_by_type(_daily(spark, tables_dir), START_DAY, MAIN_APP)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct real players per day and app."""
    return activity.daily_active_users(_daily(spark, tables_dir))


def user_month_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each real player's status and active days per app and month."""
    return activity.user_month_status(_daily(spark, tables_dir))


def mau_crosscheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-check of the three monthly player counts of the main app."""
    return activity.mau_crosscheck(_daily(spark, tables_dir), START_DAY, MAIN_APP)


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct real players per app and month."""
    return activity.approx_monthly_active_users(_daily(spark, tables_dir))


def active_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active players per month and registration country, second half of 2025."""
    return activity.active_users_by_country(
        load_table(spark, tables_dir, "user_active"),
        load_table(spark, tables_dir, "user_reg"),
        *COUNTRY_RANGE,
    )


def approx_active_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based active players per month and registration country, whole table."""
    return activity.approx_active_users_by_country(
        load_table(spark, tables_dir, "user_active"), load_table(spark, tables_dir, "user_reg")
    )


def next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrants per month and country with the percent active the next day."""
    return activity.next_day_retention(
        load_table(spark, tables_dir, "user_reg"),
        load_table(spark, tables_dir, "user_active"),
        START_DAY,
        RETENTION_COUNTRIES,
    )


def recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 latest events of the last eight partition dates."""
    return activity.recent_events(load_table(spark, tables_dir, "event_log"), RECENT_AS_OF, 7, 100)



def mau_decline_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players kept, new, returned and lost each month, per registration country."""
    return movement.monthly_movement(load_table(spark, tables_dir, "user_active"), load_table(spark, tables_dir, "user_reg"))


def final_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly headline KPIs: active players, new players and their next-day retention, payers and revenue."""
    return activity.monthly_kpi_report(
        _daily(spark, tables_dir),
        load_table(spark, tables_dir, "user_reg"),
        load_table(spark, tables_dir, "user_active"),
        load_table(spark, tables_dir, "event_log"),
    )



def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention matrix from registrations and activity days."""
    return activity.cohort_retention_matrix(
        load_table(spark, tables_dir, "user_reg"), load_table(spark, tables_dir, "user_active")
    )


def app_stickiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and month: MAU, mean DAU and their ratio."""
    return activity.app_stickiness(_daily(spark, tables_dir))


# --- DuckDB statements of what the jobs return (tables as views under their names) ---

# Distinct real players per month of the main app since 2025-03-01.
MONTHLY_ACTIVE_USERS_SQL = """
SELECT substr(CAST(day AS VARCHAR), 1, 6) AS month, COUNT(DISTINCT lcm_id) AS mau
FROM daily_user_info
WHERE day >= 20250301 AND app_id = 71002001 AND is_water = '不是水'
GROUP BY 1
"""

# One class per player and month (nuu > ruu > ouu > other), counted per month.
MONTHLY_COMPOSITION_SQL = """
WITH kept AS (
  SELECT substr(CAST(day AS VARCHAR), 1, 6) AS month, lcm_id, user_type
  FROM daily_user_info
  WHERE day >= 20250301 AND app_id = 71002001 AND is_water = '不是水'),
best AS (
  SELECT month, lcm_id,
         MIN(CASE user_type WHEN 'nuu' THEN 1 WHEN 'ruu' THEN 2 WHEN 'ouu' THEN 3 ELSE 4 END) AS s
  FROM kept WHERE lcm_id IS NOT NULL GROUP BY 1, 2),
months AS (SELECT DISTINCT month FROM kept)
SELECT m.month,
       COUNT(b.lcm_id) FILTER (WHERE b.s = 1) AS nuu,
       COUNT(b.lcm_id) FILTER (WHERE b.s = 2) AS ruu,
       COUNT(b.lcm_id) FILTER (WHERE b.s = 3) AS ouu,
       COUNT(b.lcm_id) AS mau
FROM months m LEFT JOIN best b ON b.month = m.month
GROUP BY m.month
"""

# The same composition for every app, with no start day.
MONTHLY_COMPOSITION_BY_APP_SQL = """
WITH kept AS (
  SELECT app_id, substr(CAST(day AS VARCHAR), 1, 6) AS month, lcm_id, user_type
  FROM daily_user_info WHERE is_water = '不是水'),
best AS (
  SELECT app_id, month, lcm_id,
         MIN(CASE user_type WHEN 'nuu' THEN 1 WHEN 'ruu' THEN 2 WHEN 'ouu' THEN 3 ELSE 4 END) AS s
  FROM kept WHERE lcm_id IS NOT NULL GROUP BY 1, 2, 3),
groups AS (SELECT DISTINCT app_id, month FROM kept)
SELECT g.app_id, g.month,
       COUNT(b.lcm_id) FILTER (WHERE b.s = 1) AS nuu,
       COUNT(b.lcm_id) FILTER (WHERE b.s = 2) AS ruu,
       COUNT(b.lcm_id) FILTER (WHERE b.s = 3) AS ouu,
       COUNT(b.lcm_id) AS mau
FROM groups g LEFT JOIN best b ON b.app_id = g.app_id AND b.month = g.month
GROUP BY g.app_id, g.month
"""

# Distinct real players per integer month and stored user type of the main app.
MONTHLY_USERS_BY_TYPE_SQL = """
SELECT CAST(day // 100 AS INTEGER) AS month, user_type, COUNT(DISTINCT lcm_id) AS users
FROM daily_user_info
WHERE day >= 20250301 AND app_id = 71002001 AND is_water = '不是水'
GROUP BY 1, 2
"""

# Distinct active players per month and registration country, second half of 2025.
ACTIVE_USERS_BY_COUNTRY_SQL = """
SELECT substr(CAST(a.day AS VARCHAR), 1, 6) AS month, r.country_name, COUNT(DISTINCT a.lcm_id) AS active_users
FROM user_active a LEFT JOIN user_reg r ON a.lcm_id = r.lcm_id
WHERE a.day BETWEEN 20250701 AND 20251231
GROUP BY 1, 2
"""

# Registrants per month and country, and the percent active on the next calendar day.
NEXT_DAY_RETENTION_SQL = """
WITH r AS (
  SELECT DISTINCT lcm_id, day, country_name FROM user_reg
  WHERE day >= 20250301 AND country_name IN ('泰国', '菲律宾', '美国')),
a AS (SELECT DISTINCT lcm_id, day FROM user_active WHERE day >= 20250301 AND lcm_id IS NOT NULL),
per_player AS (
  SELECT substr(CAST(r.day AS VARCHAR), 1, 6) AS reg_month, r.country_name, r.lcm_id,
         MAX(CASE WHEN a.lcm_id IS NULL THEN 0 ELSE 1 END) AS ret
  FROM r LEFT JOIN a
    ON a.lcm_id = r.lcm_id
   AND a.day = CAST(strftime(strptime(CAST(r.day AS VARCHAR), '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') AS INTEGER)
  GROUP BY 1, 2, 3)
SELECT reg_month, country_name, COUNT(*) AS nuu,
       CAST(ROUND(CAST(SUM(ret) AS DECIMAL(38, 0)) * 100 / CAST(COUNT(*) AS DECIMAL(38, 0)), 2) AS DOUBLE) AS d1_rr
FROM per_player GROUP BY 1, 2
"""

# The 100 latest events of partitions from 2025-12-24 on.
RECENT_EVENTS_SQL = """
SELECT user_id, event_name, event_time FROM event_log
WHERE part_date >= DATE '2025-12-31' - INTERVAL 7 DAY
ORDER BY event_time DESC, user_id ASC, event_name ASC
LIMIT 100
"""

# Distinct real players per day and app.
DAILY_ACTIVE_USERS_SQL = """
SELECT day, app_id, COUNT(DISTINCT lcm_id) AS dau
FROM daily_user_info WHERE is_water = '不是水' GROUP BY 1, 2
"""

# Each real player's best status and distinct active days per app and month.
USER_MONTH_STATUS_SQL = """
SELECT app_id, substr(CAST(day AS VARCHAR), 1, 6) AS month, lcm_id,
       CASE MIN(CASE user_type WHEN 'nuu' THEN 1 WHEN 'ruu' THEN 2 WHEN 'ouu' THEN 3 ELSE 4 END)
            WHEN 1 THEN 'nuu' WHEN 2 THEN 'ruu' WHEN 3 THEN 'ouu' ELSE 'other' END AS status,
       CAST(COUNT(DISTINCT day) AS INTEGER) AS active_days
FROM daily_user_info
WHERE is_water = '不是水' AND lcm_id IS NOT NULL
GROUP BY 1, 2, 3
"""

# The three monthly counts of the main app side by side.
MAU_CROSSCHECK_SQL = """
WITH kept AS (
  SELECT CAST(day // 100 AS INTEGER) AS month, lcm_id, user_type FROM daily_user_info
  WHERE day >= 20250301 AND app_id = 71002001 AND is_water = '不是水'),
mau AS (SELECT month, COUNT(DISTINCT lcm_id) AS mau FROM kept GROUP BY 1),
comp AS (
  SELECT month, COUNT(*) AS composition_mau FROM (
    SELECT month, lcm_id FROM kept WHERE lcm_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
typed AS (
  SELECT month, SUM(users) AS typed_users FROM (
    SELECT month, user_type, COUNT(DISTINCT lcm_id) AS users FROM kept GROUP BY 1, 2) GROUP BY 1),
multi AS (
  SELECT month, COUNT(*) FILTER (WHERE n > 1) AS multi_type_players FROM (
    SELECT month, lcm_id, COUNT(*) AS n FROM (
      SELECT DISTINCT month, lcm_id, user_type FROM kept WHERE lcm_id IS NOT NULL) GROUP BY 1, 2) GROUP BY 1)
SELECT m.month, m.mau,
       COALESCE(c.composition_mau, 0) AS composition_mau,
       CAST(COALESCE(t.typed_users, 0) AS BIGINT) AS typed_users,
       COALESCE(x.multi_type_players, 0) AS multi_type_players,
       m.mau = COALESCE(c.composition_mau, 0) AS agree
FROM mau m LEFT JOIN comp c USING (month) LEFT JOIN typed t USING (month) LEFT JOIN multi x USING (month)
"""

# Monthly headline KPIs.
FINAL_KPI_REPORT_SQL = """
WITH mau AS (
  SELECT substr(CAST(day AS VARCHAR), 1, 6) AS month, COUNT(DISTINCT lcm_id) AS mau
  FROM daily_user_info WHERE is_water = '不是水' AND lcm_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT lcm_id, day,
         ROW_NUMBER() OVER (PARTITION BY lcm_id ORDER BY day, country_name NULLS LAST) AS rn
  FROM user_reg WHERE lcm_id IS NOT NULL),
a AS (SELECT DISTINCT lcm_id, day FROM user_active WHERE lcm_id IS NOT NULL),
new AS (
  SELECT substr(CAST(r.day AS VARCHAR), 1, 6) AS month, COUNT(*) AS new_players,
         CAST(ROUND(CAST(COUNT(a.lcm_id) AS DECIMAL(38, 0)) * 100 / CAST(COUNT(*) AS DECIMAL(38, 0)), 2) AS DOUBLE) AS d1_rr
  FROM r LEFT JOIN a
    ON a.lcm_id = r.lcm_id
   AND a.day = CAST(strftime(strptime(CAST(r.day AS VARCHAR), '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') AS INTEGER)
  WHERE r.rn = 1 GROUP BY 1),
pays AS (
  SELECT strftime(event_time, '%Y%m') AS month, COUNT(DISTINCT account_id) AS paying_accounts,
         SUM(pay_amount) AS revenue
  FROM event_log WHERE event_name = 'pay' AND account_id IS NOT NULL GROUP BY 1),
months AS (SELECT month FROM mau UNION SELECT month FROM new UNION SELECT month FROM pays)
SELECT m.month, COALESCE(mau.mau, 0) AS mau, COALESCE(new.new_players, 0) AS new_players, new.d1_rr,
       COALESCE(pays.paying_accounts, 0) AS paying_accounts, pays.revenue,
       pays.revenue / NULLIF(pays.paying_accounts, 0) AS arppu
FROM months m LEFT JOIN mau USING (month) LEFT JOIN new USING (month) LEFT JOIN pays USING (month)
"""

# Monthly cohort retention: registration month x months since registration.
COHORT_RETENTION_MATRIX_SQL = """
WITH r AS (
  SELECT lcm_id, day,
         ROW_NUMBER() OVER (PARTITION BY lcm_id ORDER BY day, country_name NULLS LAST) AS rn
  FROM user_reg WHERE lcm_id IS NOT NULL),
f AS (SELECT lcm_id, CAST(day // 100 AS INTEGER) AS ym FROM r WHERE rn = 1),
sizes AS (SELECT ym, COUNT(*) AS cohort_size FROM f GROUP BY 1),
m AS (SELECT DISTINCT lcm_id, CAST(day // 100 AS INTEGER) AS ym FROM user_active WHERE lcm_id IS NOT NULL),
a AS (
  SELECT f.ym AS reg_ym, CAST((m.ym // 100 - f.ym // 100) * 12 + (m.ym % 100 - f.ym % 100) AS INTEGER) AS months_since,
         COUNT(*) AS active_players
  FROM m JOIN f USING (lcm_id)
  WHERE (m.ym // 100 - f.ym // 100) * 12 + (m.ym % 100 - f.ym % 100) >= 0
  GROUP BY 1, 2)
SELECT CAST(a.reg_ym AS VARCHAR) AS reg_month, a.months_since, s.cohort_size, a.active_players,
       CAST(a.active_players AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN sizes s ON s.ym = a.reg_ym
"""

# Per app and month: MAU, mean daily active players over days with rows, and their ratio.
APP_STICKINESS_SQL = """
WITH k AS (
  SELECT app_id, substr(CAST(day AS VARCHAR), 1, 6) AS month, day, lcm_id
  FROM daily_user_info WHERE is_water = '不是水'),
d AS (SELECT app_id, month, day, COUNT(DISTINCT lcm_id) AS dau FROM k GROUP BY 1, 2, 3),
a AS (SELECT app_id, month, AVG(dau) AS avg_dau FROM d GROUP BY 1, 2),
m AS (SELECT app_id, month, COUNT(DISTINCT lcm_id) AS mau FROM k GROUP BY 1, 2)
SELECT m.app_id, m.month, m.mau, a.avg_dau, a.avg_dau / NULLIF(m.mau, 0) AS stickiness
FROM m JOIN a USING (app_id, month)
"""

# Players kept, new, returned and lost per month and registration country.
MAU_DECLINE_ANALYSIS_SQL = """
WITH months AS (
  SELECT DISTINCT lcm_id, day // 10000 * 12 + day // 100 % 100 - 1 AS m FROM user_active WHERE lcm_id IS NOT NULL),
country AS (
  SELECT lcm_id, country_name FROM user_reg WHERE lcm_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lcm_id ORDER BY day, country_name NULLS LAST) = 1),
firsts AS (SELECT lcm_id, MIN(m) AS first FROM months GROUP BY 1),
pairs AS (
  SELECT COALESCE(a.lcm_id, b.lcm_id) AS lcm_id, COALESCE(a.m, b.m + 1) AS m, a.m IS NOT NULL AS now, b.m IS NOT NULL AS before
  FROM months a FULL JOIN months b ON a.lcm_id = b.lcm_id AND a.m = b.m + 1)
SELECT printf('%04d%02d', p.m // 12, p.m % 12 + 1) AS month, c.country_name,
       COUNT(*) FILTER (now) AS active, COUNT(*) FILTER (now AND before) AS kept,
       COUNT(*) FILTER (now AND p.m = first) AS new_players, COUNT(*) FILTER (now AND NOT before AND p.m > first) AS returned,
       COUNT(*) FILTER (NOT now) AS lost, COUNT(*) FILTER (now) - COUNT(*) FILTER (before) AS change
FROM pairs p JOIN firsts USING (lcm_id) LEFT JOIN country c USING (lcm_id)
WHERE p.m <= (SELECT MAX(m) FROM months)
GROUP BY p.m, c.country_name
"""
