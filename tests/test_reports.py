"""Report jobs: what they return, and the files they leave in the shared folder."""

from __future__ import annotations

import glob

import pytest

from cohortlab.plans import model_jobs
from cohortlab.session import shared_dir
from compare import assert_same_rows, spark_rows


def _files(spark, job: str, report: str) -> set[str]:
    return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/cohortlab/{job}/*/{report}_*.csv"))


def test_ltv_report_writes_projection_and_milestones(spark, odd):
    before = _files(spark, "ltv_report", "ltv_milestones")
    report = model_jobs.ltv_report(spark, odd)
    plain = model_jobs.project_ltv(spark, odd).select(report.columns)
    # The report's cost per user is 55 instead of 50; nothing else depends on it.
    expected = [(*r[:-1], None if r[-1] is None else r[-1] * 55 / 50) for r in spark_rows(plain)]
    assert_same_rows(spark_rows(report), expected, rel=1e-6)
    (written,) = _files(spark, "ltv_report", "ltv_milestones") - before
    milestones = spark.read.option("header", True).csv(written)
    assert milestones.count() == 7 * report.select("curve_id").distinct().count()


def test_mau_report_keeps_the_last_rows_of_each_series(spark, odd):
    before = _files(spark, "mau_report", "mau_report_tail")
    report = model_jobs.mau_report(spark, odd)
    sizes = {r.series_id: r["count"] for r in report.groupBy("series_id").count().collect()}
    (written,) = _files(spark, "mau_report", "mau_report_tail") - before
    tail = spark.read.option("header", True).csv(written).groupBy("series_id").count().collect()
    assert {r.series_id: r["count"] for r in tail} == {k: min(n, 15) for k, n in sizes.items()}


def test_forecasts_from_raw_activity_start_at_the_last_month(spark, odd):
    for job, keys in ((model_jobs.app_mau_forecast, 1), (model_jobs.activity_mau_forecast, 0)):
        series: dict = {}
        for r in job(spark, odd).collect():
            series.setdefault(r[:keys], []).append(r)
        for rows in series.values():
            rows.sort(key=lambda r: r.data_date)
            history = [r for r in rows if not r.is_predicted]
            first, *others = rows[len(history):]
            known = [r.ouu_retention_rate for r in history[-6:] if r.ouu_retention_rate is not None]
            kept = sum(known) / len(known) if known else 0.0
            new = sum(r.nuu for r in history[-6:]) / len(history[-6:])
            assert len(others) == 11
            assert first.mau == pytest.approx(history[-1].mau * kept + 1.1 * new)


def test_country_milestones_are_rows_of_the_projection(spark, odd):
    projected = {(r.country_name, r.num_day): r for r in model_jobs.country_ltv_from_events(spark, odd).collect()}
    days: dict = {}
    for country, day in projected:
        days.setdefault(country, []).append(day)
    found = model_jobs.country_ltv_milestones(spark, odd).collect()
    assert len(found) == 7 * len(days)
    for r in found:
        assert r.num_day == min(days[r.country_name], key=lambda d: (abs(d - r.target_day), d))
        assert r.predicted_ltv == pytest.approx(projected[r.country_name, r.num_day].predicted_ltv)
