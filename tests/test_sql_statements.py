"""Each job against the DuckDB statement of what it returns, on two table sets."""

from __future__ import annotations

import pytest

from cohortlab.plans import activity_reports as ar
from cohortlab.plans import event_reports as er
from cohortlab.plans import export_jobs as ej
from cohortlab.plans import log_jobs as lj
from cohortlab.plans import model_jobs as mj
from compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (ar.monthly_active_users, ar.MONTHLY_ACTIVE_USERS_SQL),
    (ar.monthly_composition, ar.MONTHLY_COMPOSITION_SQL),
    (ar.monthly_composition_by_app, ar.MONTHLY_COMPOSITION_BY_APP_SQL),
    (ar.monthly_users_by_type, ar.MONTHLY_USERS_BY_TYPE_SQL),
    (ar.active_users_by_country, ar.ACTIVE_USERS_BY_COUNTRY_SQL),
    (ar.next_day_retention, ar.NEXT_DAY_RETENTION_SQL),
    (ar.recent_events, ar.RECENT_EVENTS_SQL),
    (ar.daily_active_users, ar.DAILY_ACTIVE_USERS_SQL),
    (ar.user_month_status, ar.USER_MONTH_STATUS_SQL),
    (ar.mau_crosscheck, ar.MAU_CROSSCHECK_SQL),
    (ar.mau_decline_analysis, ar.MAU_DECLINE_ANALYSIS_SQL),
    (ar.final_kpi_report, ar.FINAL_KPI_REPORT_SQL),
    (ar.cohort_retention_matrix, ar.COHORT_RETENTION_MATRIX_SQL),
    (ar.app_stickiness, ar.APP_STICKINESS_SQL),
    (er.event_registrations, er.EVENT_REGISTRATIONS_SQL),
    (er.event_next_day_retention, er.EVENT_NEXT_DAY_RETENTION_SQL),
    (er.event_monthly_active_users, er.EVENT_MONTHLY_ACTIVE_USERS_SQL),
    (er.daily_revenue_report, er.DAILY_REVENUE_REPORT_SQL),
    (er.activity_reconciliation, er.ACTIVITY_RECONCILIATION_SQL),
    (er.event_daily_active_users, er.EVENT_DAILY_ACTIVE_USERS_SQL),
    (er.playtime_report, er.PLAYTIME_REPORT_SQL),
    (er.new_player_funnel, er.NEW_PLAYER_FUNNEL_SQL),
    (mj.clean_ltv_input, mj.CLEAN_LTV_INPUT_SQL),
    (mj.clean_ltv_input_missing, mj.CLEAN_LTV_INPUT_MISSING_SQL),
    (mj.clean_mau_input, mj.CLEAN_MAU_INPUT_SQL),
    (mj.classify_users, mj.CLASSIFY_USERS_SQL),
    (mj.monthly_series, mj.MONTHLY_SERIES_SQL),
    (mj.cohort_curve, mj.COHORT_CURVE_SQL),
    (mj.activity_retention_curve, mj.ACTIVITY_RETENTION_CURVE_SQL),
    (lj.find_ids_table, lj.FIND_IDS_TABLE_SQL),
    (lj.latest_log_file, lj.LATEST_LOG_FILE_SQL),
    (ej.sql_query, ej.SQL_QUERY_SQL),
    (ej.sql_script, ej.SQL_SCRIPT_SQL),
    (ej.export_csv, ej.EXPORT_CSV_SQL),
    (ej.export_tsv, ej.EXPORT_TSV_SQL),
    (ej.export_json, ej.EXPORT_JSON_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, data_root, which, job, sql):
    tables = f"{data_root}/{which}"
    df = job(spark, tables)
    cols, expected = duckdb_rows(tables, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, context=f"{job.__name__}@{which}")
