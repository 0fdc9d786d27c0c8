"""Small exact cases for the activity reports, properties, and plan checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import activity, cleaning, events, ltv
from cohortlab.plans import activity_reports, model_jobs

# Made-up daily rows: is_water carries the real-player flag values.
REAL, FAKE = activity.REAL_PLAYER, "是水"
DAILY = [
    (20250228, 1, "u1", "nuu", REAL),
    (20250301, 1, "u1", "ouu", REAL),
    (20250302, 1, "u2", "nuu", REAL),
    (20250303, 1, "u2", "ouu", REAL),
    (20250304, 1, "u3", "ruu", REAL),
    (20250305, 1, "u3", "ouu", REAL),
    (20250306, 1, "u4", None, REAL),
    (20250307, 1, "u5", "nuu", FAKE),
    (20250308, 2, "u6", "nuu", REAL),
    (20250309, 1, None, "nuu", REAL),
    (20250401, 1, "u2", "ouu", REAL),
    (20250402, 1, "u2", "ouu", REAL),
]
DAILY_SCHEMA = "day int, app_id bigint, lcm_id string, user_type string, is_water string"


@pytest.fixture()
def daily(spark):
    return spark.createDataFrame(DAILY, DAILY_SCHEMA)


def test_monthly_reports(daily):
    mau = {r.month: r.mau for r in activity.monthly_active_users(daily, 20250301, 1).collect()}
    assert mau == {"202503": 4, "202504": 1}
    comp = [tuple(r) for r in activity.monthly_composition(daily, 20250301, 1).collect()]
    assert comp == [("202503", 1, 1, 1, 4), ("202504", 0, 0, 1, 1)]
    by_type = {(r.month, r.user_type): r.users for r in activity.monthly_users_by_type(daily, 20250301, 1).collect()}
    assert by_type == {(202503, "nuu"): 1, (202503, "ruu"): 1, (202503, "ouu"): 3, (202503, None): 1, (202504, "ouu"): 1}
    check = [tuple(r) for r in activity.mau_crosscheck(daily, 20250301, 1).collect()]
    assert check == [(202503, 4, 4, 6, 2, True), (202504, 1, 1, 1, 0, True)]


def test_status_and_daily(daily):
    status = {(r.app_id, r.month, r.lcm_id): (r.status, r.active_days) for r in activity.user_month_status(daily).collect()}
    assert status[(1, "202503", "u2")] == ("nuu", 2)
    assert status[(1, "202503", "u4")] == ("other", 1)
    assert status[(1, "202504", "u2")] == ("ouu", 2)
    assert (1, "202503", "u5") not in status
    dau = {(r.day, r.app_id): r.dau for r in activity.daily_active_users(daily).collect()}
    assert dau[(20250309, 1)] == 0


REG = [("u1", 20250331, "泰国"), ("u2", 20250331, "泰国"), ("u3", 20250315, "泰国"), ("u4", 20250401, "美国"), ("u5", 20250401, "日本")]
ACT = [("u1", 20250401), ("u1", 20250401), ("u2", 20250402), ("u3", 20250315), ("u5", 20250402), ("u9", 20250401)]


def test_country_activity_and_next_day_retention(spark):
    reg = spark.createDataFrame(REG, "lcm_id string, day int, country_name string")
    act = spark.createDataFrame(ACT, "lcm_id string, day int")
    by_country = {(r.month, r.country_name): r.active_users for r in activity.active_users_by_country(act, reg, 20250301, 20250430).collect()}
    assert by_country == {("202503", "泰国"): 1, ("202504", "泰国"): 2, ("202504", "日本"): 1, ("202504", None): 1}
    d1 = [tuple(r) for r in activity.next_day_retention(reg, act, 20250301, ["泰国", "美国"]).collect()]
    assert d1 == [("202503", "泰国", 3, 33.33), ("202504", "美国", 1, 0.0)]


def test_earliest_registration_ties(spark):
    reg = spark.createDataFrame(
        [("a", 20250102, "泰国"), ("a", 20250101, None), ("a", 20250101, "美国"), ("b", 20250101, None)],
        "lcm_id string, day int, country_name string",
    )
    got = {r.lcm_id: (r.reg_day, r.country_name) for r in events.earliest_registration(reg).collect()}
    assert got == {"a": (20250101, "美国"), "b": (20250101, None)}


def test_cleaning_odd_values(spark):
    texts = [("c", t, " 0.2 ", "1,2") for t in ["3", "3.0", " 4 ", "-1", "0", "0.5", "x", "1e1", "", None, "+2", "1.9"]]
    df = spark.createDataFrame(texts, "curve_id string, num_day string, actual_rr string, actual_arpu string")
    zero = cleaning.clean_ltv_input(df, "zero").collect()
    assert sorted(r.num_day for r in zero) == [1, 2, 3, 3, 4]
    assert all(r.actual_rr == 0.2 and r.actual_arpu == 0.0 for r in zero)
    null = cleaning.clean_ltv_input(df, "null").collect()
    assert all(r.actual_arpu is None for r in null)
    junk = spark.createDataFrame([("c", "2", t, t) for t in ["35%", "NaN", "1d", "n/a", "-", "inf"]],
                                 "curve_id string, num_day string, actual_rr string, actual_arpu string")
    assert all(r.actual_rr is None for r in cleaning.clean_ltv_input(junk, "null").collect())


def test_monthly_reports_agree(spark, sf001):
    mau = {r.month: r.mau for r in activity_reports.monthly_active_users(spark, sf001).collect()}
    comp = {r.month: r.mau for r in activity_reports.monthly_composition(spark, sf001).collect()}
    assert mau == comp
    assert all(r.agree and r.typed_users >= r.mau for r in activity_reports.mau_crosscheck(spark, sf001).collect())


def test_results_ignore_partitioning(spark, sf001):
    daily = spark.read.parquet(f"{sf001}/daily_user_info.parquet")
    a = sorted(tuple(r) for r in activity.monthly_composition_by_app(daily).collect())
    b = sorted(tuple(r) for r in activity.monthly_composition_by_app(daily.repartition(13).orderBy(F.rand(7))).collect())
    assert a == b


def test_segmented_projection_equals_separate_runs(spark, sf001):
    curves = model_jobs.clean_ltv_input(spark, sf001)
    ids = [r.curve_id for r in curves.select("curve_id").distinct().orderBy("curve_id").limit(3).collect()]
    together = {}
    for r in ltv.project_ltv(curves).collect():
        together.setdefault(r.curve_id, []).append(r.predicted_ltv)
    for cid in ids:
        alone = ltv.project_ltv(curves.where(F.col("curve_id") == cid)).collect()
        assert sorted(r.predicted_ltv for r in alone) == pytest.approx(sorted(together[cid]), rel=1e-12)
        last = max(alone, key=lambda r: (r.num_day, r.actual_rr, r.actual_arpu))
        if last.required_ltv is not None:
            assert last.required_ltv == pytest.approx(50.0 / 0.35)


PLAN_JOBS = [
    activity_reports.monthly_composition_by_app,
    activity_reports.active_users_by_country,
    activity_reports.next_day_retention,
    model_jobs.classify_users,
    model_jobs.monthly_series,
    model_jobs.cohort_curve,
    model_jobs.project_ltv,
    model_jobs.forecast_mau,
    model_jobs.app_mau_forecast,
]


# The retention fit, once, and the two scans of the projection run in Python; everything else stays in the JVM.
PYTHON_STEPS = {model_jobs.project_ltv: {"ArrowEvalPython": 1, "MapInArrow": 2}}


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plans_stay_in_the_jvm_and_partitioned(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    allowed = PYTHON_STEPS.get(job, {})
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow", "CartesianProduct"):
        assert plan.count(node) == allowed.get(node, 0), node
    assert "Exchange SinglePartition" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = activity_reports.monthly_active_users(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<day:int,app_id:bigint,lcm_id:string,is_water:string>" in plan
    assert "GreaterThanOrEqual(day,20250301)" in plan
    plan = activity_reports.recent_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(part_date," in plan and "TakeOrderedAndProject" in plan


def test_forecast_dates_step_month_by_month(spark):
    df = spark.createDataFrame([("s", dt.date(2024, 1, 31), 1.0, 1.0, 1.0, None, 0.5, None)],
                               "series_id string, data_date date, nuu double, ouu double, ruu double, "
                               "nuu_retention_rate double, ouu_retention_rate double, ruu_retention_rate double")
    from cohortlab.operators import forecast

    dates = sorted(r.data_date for r in forecast.forecast_mau(df, months=3).where("is_predicted").collect())
    assert dates == [dt.date(2024, 2, 29), dt.date(2024, 3, 29), dt.date(2024, 4, 29)]
