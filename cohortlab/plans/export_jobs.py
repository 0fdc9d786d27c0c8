"""SQL, report task and export jobs.

Report tasks (``fetch_tasks``) carry Spark SQL over the warehouse tables,
registered under their own names, and the formats to export. Exports go to a
new folder under the session's shared folder; the jobs return what was
written, or the written report read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import activity
from cohortlab.session import materialize, new_output_dir, run_stamp
from cohortlab.sinks.files import (
    export_report_frame,
    export_result,
    normalize_formats,
    read_csv_report,
    read_json_report,
    write_csv,
    write_json,
)
from cohortlab.sources import envelopes as env
from cohortlab.sources.sql import resolve_task_sql, run_query, run_script
from cohortlab.sources.tables import WAREHOUSE_TABLES, load_table, register_tables

# Monthly composition of the main app as a report task writes it.
COMPOSITION_SQL = """
SELECT month,
       count_if(is_new) AS nuu,
       count_if(is_back AND NOT is_new) AS ruu,
       count_if(is_old AND NOT is_back AND NOT is_new) AS ouu,
       count(lcm_id) AS mau
FROM (SELECT left(CAST(day AS STRING), 6) AS month, lcm_id,
             lcm_id IS NOT NULL AND bool_or(user_type <=> 'nuu') AS is_new,
             lcm_id IS NOT NULL AND bool_or(user_type <=> 'ruu') AS is_back,
             lcm_id IS NOT NULL AND bool_or(user_type <=> 'ouu') AS is_old
      FROM daily_user_info
      WHERE app_id = 71002001 AND is_water = '不是水' AND day >= 20250301
      GROUP BY ALL) AS player_months
GROUP BY month
ORDER BY month
"""

# Monthly distinct active players per registration country between two days.
# Players are reduced to one row a month before countries are looked up.
COUNTRY_ACTIVITY_SQL = """
WITH player_months AS (
  SELECT DISTINCT left(CAST(day AS STRING), 6) AS month, lcm_id
  FROM user_active WHERE day >= :start AND day <= :end),
countries AS (SELECT DISTINCT lcm_id, country_name FROM user_reg)
SELECT month, country_name, count(DISTINCT lcm_id) AS dau
FROM player_months LEFT JOIN countries USING (lcm_id)
GROUP BY ALL
"""

# New real players per app and first month, as a three-statement script.
NEW_PLAYERS_SCRIPT = """
CREATE OR REPLACE TEMPORARY VIEW real_player_days AS
  SELECT app_id, lcm_id, day FROM daily_user_info
  WHERE is_water = '不是水' AND lcm_id IS NOT NULL;
CREATE OR REPLACE TEMPORARY VIEW first_player_days AS
  SELECT app_id, lcm_id, MIN(day) AS first_day FROM real_player_days GROUP BY app_id, lcm_id;
SELECT app_id, substring(CAST(first_day AS STRING), 1, 6) AS first_month, COUNT(*) AS new_players
FROM first_player_days GROUP BY 1, 2
"""

TASK_STATUS_WRITTEN = "written"
TASK_STATUS_UNSUPPORTED = "unsupported"
TASK_STATUS_FAILED = "failed"


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameterised country-activity query for the second half of 2025."""
    register_tables(spark, tables_dir, ["user_active", "user_reg"])
    return run_query(spark, COUNTRY_ACTIVITY_SQL, {"start": 20250701, "end": 20251231})


def sql_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New real players per app and first month, from a multi-statement script."""
    register_tables(spark, tables_dir, ["daily_user_info"])
    return run_script(spark, NEW_PLAYERS_SCRIPT)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ten-row, ten-column preview of the event log."""
    df = load_table(spark, tables_dir, "event_log")
    return df.select(df.columns[:10]).limit(10)


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write registrations as CSV and read them back as text."""
    reg = load_table(spark, tables_dir, "user_reg")
    path = f"{new_output_dir(spark, 'export_csv')}/user_reg_{run_stamp()}.csv"
    write_csv(reg, path)
    return read_csv_report(spark, path, schema="lcm_id string, day string, country_name string")


def export_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hand-made curves as TSV and read them back as text."""
    curves = load_table(spark, tables_dir, "cohort_curves")
    path = f"{new_output_dir(spark, 'export_tsv')}/cohort_curves_{run_stamp()}.tsv"
    write_csv(curves, path, sep="\t")
    schema = ", ".join(f"`{c}` string" for c in curves.columns)
    return read_csv_report(spark, path, sep="\t", schema=schema)


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write chat events as JSON Lines and read them back with the log's schema."""
    events = load_table(spark, tables_dir, "event_log")
    chats = events.where(F.col("event_name") == "chat_send")
    path = f"{new_output_dir(spark, 'export_json')}/chat_events_{run_stamp()}.json"
    write_json(chats, path)
    return read_json_report(spark, path, events.schema)


def export_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write country activity in several requested formats and report each format."""
    result = activity.active_users_by_country(
        load_table(spark, tables_dir, "user_active"),
        load_table(spark, tables_dir, "user_reg"),
        20250701,
        20251231,
    )
    records = export_result(
        result, new_output_dir(spark, "export_multi"), "country_activity", ["csv", "tsv", "json", "xlsx", " TXT"]
    )
    return export_report_frame(spark, records).select("format", "status", "rows")


def export_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the composition query and write it as CSV, TSV and JSON."""
    register_tables(spark, tables_dir, ["daily_user_info"])
    result = run_query(spark, COMPOSITION_SQL)
    records = export_result(result, new_output_dir(spark, "export_query"), "composition", ["csv", "tsv", "json"])
    return export_report_frame(spark, records).select("format", "rows")


def run_fetch_tasks(spark: SparkSession, tables_dir: str, sql_dir: str | None = None) -> DataFrame:
    """Run every active report task and export its result in the task's formats.

    A task's SQL is its text, else the file it names under ``sql_dir``. A
    failing task (no SQL, a missing file, a query error) is reported as
    ``failed`` for each of its formats and does not stop the others. ``rows``
    is the result's row count whenever the query ran, also for formats that
    are not supported (``xlsx``, ``parquet``). Tasks
    are ordered by name; when two active tasks share a name and a format,
    the first one reported wins.
    """
    register_tables(spark, tables_dir, WAREHOUSE_TABLES)
    # The task list is configuration: a handful of rows, repeated rows run once.
    tasks = load_table(spark, tables_dir, "fetch_tasks").where(~F.col("paused")).distinct().collect()
    out_dir = new_output_dir(spark, "run_fetch_tasks")
    rows = []
    for task in sorted(tasks, key=lambda t: (t["name"], t["sql"] or "", t["file"] or "")):
        formats = normalize_formats(task["formats"] or [])
        try:
            result = run_query(spark, resolve_task_sql(task["sql"], task["file"], sql_dir))
            records = export_result(result, out_dir, task["name"], formats, raise_on_failure=False)
            # A result that no format could be written of is still run, to tell whether and with how many rows.
            n_rows = next((r.rows for r in records if r.rows is not None), None)
            if formats and n_rows is None:
                # Persisted, since counting alone would leave columns out.
                n_rows = result.persist().count()
                result.unpersist()
        except Exception as exc:  # one failing task must not stop the rest
            rows += [(task["name"], f, TASK_STATUS_FAILED, None, str(exc)) for f in formats]
            continue
        for r in records:
            status = {"written": TASK_STATUS_WRITTEN, "skipped": TASK_STATUS_UNSUPPORTED}.get(r.status, TASK_STATUS_FAILED)
            rows.append((task["name"], r.format, status, n_rows if status != TASK_STATUS_FAILED else None, r.error))
    seen: set[tuple[str, str]] = set()
    unique = []
    for row in rows:
        if (row[0], row[1]) not in seen:
            seen.add((row[0], row[1]))
            unique.append(row)
    report = spark.createDataFrame(unique, "name string, format string, status string, rows bigint, error string")
    report.write.json(f"{out_dir}/task_report")
    return report.select("name", "format", "status", "rows")


def flatten_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved query response as one long table of cells.

    Payloads that are not valid JSON are written aside (id, task and payload)
    as a quarantine table under the shared folder.
    """
    envelopes = load_table(spark, tables_dir, "result_envelopes")
    quarantine = f"{new_output_dir(spark, 'flatten_envelopes')}/quarantine"
    parsed = env.parse_envelopes(envelopes).withColumn("payload", F.when(~F.col("valid_json"), F.col("payload")))
    parsed = materialize(parsed)
    parsed.where(~F.col("valid_json")).select("envelope_id", "task_name", "payload").write.parquet(quarantine)
    return env.parsed_cells(parsed)


def envelope_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's latest usable saved response, written as a CSV table file."""
    envelopes = load_table(spark, tables_dir, "result_envelopes")
    chosen = materialize(env.latest_usable_envelopes(envelopes))  # one row per task
    env.write_envelope_tables(envelopes, chosen, new_output_dir(spark, "envelope_report_export"), run_stamp())
    return chosen


# --- DuckDB statements of what the jobs return (tables as views under their names) ---

# The country-activity query with its parameters filled in.
SQL_QUERY_SQL = """
SELECT substr(CAST(a.day AS VARCHAR), 1, 6) AS month, r.country_name, COUNT(DISTINCT a.lcm_id) AS dau
FROM user_active a LEFT JOIN user_reg r ON a.lcm_id = r.lcm_id
WHERE a.day BETWEEN 20250701 AND 20251231
GROUP BY 1, 2
"""

# New real players per app and first month.
SQL_SCRIPT_SQL = """
SELECT app_id, substr(CAST(first_day AS VARCHAR), 1, 6) AS first_month, COUNT(*) AS new_players
FROM (SELECT app_id, lcm_id, MIN(day) AS first_day FROM daily_user_info
      WHERE is_water = '不是水' AND lcm_id IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
"""

# Registrations as text, as the CSV round trip must give them back.
EXPORT_CSV_SQL = """
SELECT lcm_id, CAST(day AS VARCHAR) AS day, country_name FROM user_reg
"""

# Hand-made curves unchanged, as the TSV round trip must give them back.
EXPORT_TSV_SQL = """
SELECT curve_id, num_day, actual_rr, actual_arpu, source_file FROM cohort_curves
"""

# Chat events unchanged, as the JSON round trip must give them back.
EXPORT_JSON_SQL = """
SELECT user_id, account_id, event_name, event_time, part_date, pay_amount, props
FROM event_log WHERE event_name = 'chat_send'
"""
