"""Report jobs over the raw event log (``event_log``, with ``user_reg`` for countries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import daily_reports, players
from cohortlab.operators import events as ev
from cohortlab.session import materialize, new_output_dir
from cohortlab.sinks.files import export_result
from cohortlab.sources.tables import load_table


def event_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's first event date and event count, with its registration country."""
    return ev.event_registrations(load_table(spark, tables_dir, "event_log"), load_table(spark, tables_dir, "user_reg"))


def event_next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day return rate by first-event month and registration country."""
    return ev.event_next_day_retention(
        load_table(spark, tables_dir, "event_log"), load_table(spark, tables_dir, "user_reg")
    )


def event_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts and event rows per month of event time."""
    return ev.event_monthly_active_users(load_table(spark, tables_dir, "event_log"))


def daily_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue by registration country, also written as a CSV report under the shared folder."""
    report = materialize(daily_reports.daily_revenue(load_table(spark, tables_dir, "event_log"), load_table(spark, tables_dir, "user_reg")))
    export_result(report, new_output_dir(spark, "daily_revenue_report"), "daily_revenue", ["csv"])
    return report


def activity_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per day and combination of the three sources that record activity."""
    return daily_reports.reconcile_activity(*(load_table(spark, tables_dir, t) for t in ("event_log", "user_active", "daily_user_info")))


def event_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts, event rows and pay total per date of event time."""
    return ev.event_daily_active_users(load_table(spark, tables_dir, "event_log"))


def id_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player behind each pair of tracking id and game account."""
    return players.map_identities(load_table(spark, tables_dir, "event_log"))


def playtime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players, sessions and seconds played per date and registration country."""
    return players.playtime(load_table(spark, tables_dir, "event_log"), load_table(spark, tables_dir, "user_reg"))


def new_player_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new players finish the tutorial, gain a level and pay in their first week."""
    return players.new_player_funnel(load_table(spark, tables_dir, "event_log"), load_table(spark, tables_dir, "user_reg"))


# --- DuckDB statements of what the jobs return (tables as views under their names) ---

# Each account's first event date, event count and earliest registration.
EVENT_REGISTRATIONS_SQL = """
WITH e AS (
  SELECT account_id, MIN(CAST(event_time AS DATE)) AS first_day, COUNT(*) AS events
  FROM event_log WHERE account_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT lcm_id, day, country_name,
         ROW_NUMBER() OVER (PARTITION BY lcm_id ORDER BY day, country_name NULLS LAST) AS rn
  FROM user_reg)
SELECT e.account_id, e.first_day, r.country_name, r.day AS reg_day, e.events
FROM e LEFT JOIN r ON r.lcm_id = e.account_id AND r.rn = 1
"""

# Next-day return rate by first-event month and registration country.
EVENT_NEXT_DAY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT account_id, CAST(event_time AS DATE) AS d FROM event_log WHERE account_id IS NOT NULL),
f AS (SELECT account_id, MIN(d) AS first_day FROM d GROUP BY 1),
flag AS (
  SELECT f.account_id, f.first_day,
         EXISTS (SELECT 1 FROM d WHERE d.account_id = f.account_id AND d.d = f.first_day + INTERVAL 1 DAY) AS ret
  FROM f),
r AS (
  SELECT lcm_id, country_name,
         ROW_NUMBER() OVER (PARTITION BY lcm_id ORDER BY day, country_name NULLS LAST) AS rn
  FROM user_reg)
SELECT strftime(flag.first_day, '%Y%m') AS first_month, r.country_name, COUNT(*) AS nuu,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE ret) AS DECIMAL(38, 0)) * 100 / CAST(COUNT(*) AS DECIMAL(38, 0)), 2) AS DOUBLE) AS d1_rr
FROM flag LEFT JOIN r ON r.lcm_id = flag.account_id AND r.rn = 1
GROUP BY 1, 2
"""

# Distinct accounts and rows per month of event time.
EVENT_MONTHLY_ACTIVE_USERS_SQL = """
SELECT strftime(event_time, '%Y%m') AS month, COUNT(DISTINCT account_id) AS mau, COUNT(*) AS events
FROM event_log GROUP BY 1
"""

# Distinct accounts, rows and pay total per date of event time.
EVENT_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, COUNT(DISTINCT account_id) AS dau, COUNT(*) AS events,
       SUM(pay_amount) AS pay_total
FROM event_log GROUP BY 1
"""

# Revenue, payers and active accounts per date and registration country.
DAILY_REVENUE_REPORT_SQL = """
WITH e AS (
  SELECT account_id, CAST(event_time AS DATE) AS event_date, CASE WHEN NOT isnan(pay_amount) THEN pay_amount END AS amount
  FROM (SELECT DISTINCT * FROM event_log)),
firsts AS (SELECT account_id, MIN(event_date) AS first_paid FROM e WHERE amount > 0 AND account_id IS NOT NULL GROUP BY 1),
country AS (
  SELECT lcm_id, country_name FROM user_reg WHERE lcm_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lcm_id ORDER BY day, country_name NULLS LAST) = 1),
report AS (
  SELECT event_date, country_name, COUNT(DISTINCT e.account_id) AS active,
         ROUND(COALESCE(SUM(amount), 0), 2) AS revenue, ROUND(COALESCE(SUM(amount) FILTER (amount < 0), 0), 2) AS refunds,
         COUNT(DISTINCT e.account_id) FILTER (amount > 0) AS payers,
         COUNT(DISTINCT e.account_id) FILTER (amount > 0 AND event_date = first_paid) AS first_payers
  FROM e LEFT JOIN country ON lcm_id = e.account_id LEFT JOIN firsts ON firsts.account_id = e.account_id
  GROUP BY 1, 2)
SELECT *, CASE WHEN active > 0 THEN revenue / active END AS arpu FROM report
"""

# Players per day and combination of sources.
ACTIVITY_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT account_id AS player, CAST(strftime(event_time, '%Y%m%d') AS INTEGER) AS day FROM event_log WHERE account_id IS NOT NULL),
a AS (SELECT DISTINCT lcm_id AS player, day FROM user_active WHERE lcm_id IS NOT NULL),
d AS (SELECT DISTINCT lcm_id AS player, day FROM daily_user_info WHERE lcm_id IS NOT NULL),
every AS (SELECT * FROM e UNION SELECT * FROM a UNION SELECT * FROM d)
SELECT every.day, e.player IS NOT NULL AS in_event_log, a.player IS NOT NULL AS in_user_active, d.player IS NOT NULL AS in_daily_user_info, COUNT(*) AS players
FROM every LEFT JOIN e USING (player, day) LEFT JOIN a USING (player, day) LEFT JOIN d USING (player, day)
GROUP BY 1, 2, 3, 4
"""

# Sessions end where an account's next event comes more than half an hour later.
PLAYTIME_REPORT_SQL = """
WITH times AS (SELECT DISTINCT account_id, event_time FROM event_log WHERE account_id IS NOT NULL),
marked AS (
  SELECT account_id, event_time,
         event_time - LAG(event_time) OVER w <= INTERVAL 30 MINUTE AS goes_on
  FROM times
  WINDOW w AS (PARTITION BY account_id ORDER BY event_time)),
numbered AS (
  SELECT account_id, event_time,
         SUM(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY account_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS n
  FROM marked),
sessions AS (
  SELECT account_id, MIN(event_time) AS began, date_diff('microsecond', MIN(event_time), MAX(event_time)) / 1e6 AS seconds
  FROM numbered GROUP BY account_id, n),
r AS (
  SELECT lcm_id, country_name, ROW_NUMBER() OVER (PARTITION BY lcm_id ORDER BY day, country_name NULLS LAST) AS rn
  FROM user_reg)
SELECT CAST(began AS DATE) AS session_date, country_name, COUNT(DISTINCT account_id) AS players,
       COUNT(*) AS sessions, SUM(seconds) AS play_seconds, MAX(seconds) AS longest_seconds
FROM sessions LEFT JOIN r ON r.lcm_id = account_id AND rn = 1
GROUP BY 1, 2
"""

# Each step counts only players who took the one before, in their first seven days.
NEW_PLAYER_FUNNEL_SQL = """
WITH r AS (
  SELECT lcm_id, day, country_name, ROW_NUMBER() OVER (PARTITION BY lcm_id ORDER BY day, country_name NULLS LAST) AS rn
  FROM user_reg WHERE lcm_id IS NOT NULL),
p AS (SELECT lcm_id, strptime(CAST(day AS VARCHAR), '%Y%m%d') AS joined, country_name FROM r WHERE rn = 1 AND day >= 20240701),
e AS (
  SELECT lcm_id, lower(trim(event_name)) AS step, event_time
  FROM p JOIN event_log ON account_id = lcm_id AND event_time >= joined AND event_time < joined + INTERVAL 7 DAY),
t AS (SELECT lcm_id, MIN(event_time) AS at FROM e WHERE step = 'tutorial_step' GROUP BY 1),
l AS (SELECT lcm_id, MIN(event_time) AS at FROM e JOIN t USING (lcm_id) WHERE step = 'level_up' AND event_time >= t.at GROUP BY 1),
b AS (SELECT DISTINCT lcm_id FROM e JOIN l USING (lcm_id) WHERE step = 'pay' AND event_time >= l.at)
SELECT strftime(joined, '%Y%m') AS reg_month, country_name, COUNT(*) AS players,
       COUNT(t.lcm_id) AS tutorial, COUNT(l.lcm_id) AS levelled, COUNT(b.lcm_id) AS paid
FROM p LEFT JOIN t USING (lcm_id) LEFT JOIN l USING (lcm_id) LEFT JOIN b USING (lcm_id)
GROUP BY 1, 2
"""
