"""Retention fit, LTV projection and milestones: small exact curves and brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlab.operators import cleaning, ltv
from cohortlab.plans import model_jobs

CURVE_SCHEMA = "curve_id string, num_day int, actual_rr double, actual_arpu double"


def _curve(spark, rows, cid="c"):
    return spark.createDataFrame([(cid, *r) for r in rows], CURVE_SCHEMA)


EXACT = [(1, 1.0, 2.0), (2, 0.4, 1.0), (5, 0.2, 3.0), (17, 0.1, 2.0), (65, 0.05, 4.0)]


def test_exact_curve_projection(spark):
    out = ltv.project_ltv(_curve(spark, EXACT)).orderBy("num_day").collect()
    assert [r.predicted_rr for r in out] == pytest.approx([1.0, 0.4, 0.2, 0.1, 0.05], rel=1e-6)
    assert [r.predicted_arpu for r in out] == pytest.approx([2.0, 2.0, 1.0, 2.333333, 2.166667], abs=1e-6)
    assert [r.predicted_ltv for r in out] == pytest.approx([2.0, 2.8, 3.0, 3.233333, 3.341667], abs=1e-6)
    assert [r.required_ltv for r in out] == pytest.approx(
        [85.500534, 119.700748, 128.250802, 138.225864, 142.857143], abs=1e-5
    )


def test_exact_curve_milestones(spark):
    proj = ltv.project_ltv(_curve(spark, EXACT))
    ms = ltv.ltv_milestones(proj).orderBy("target_day").collect()
    assert [r.target_day for r in ms] == [1, 3, 7, 14, 30, 60, 90]
    assert [r.num_day for r in ms] == [1, 2, 5, 17, 17, 65, 65]
    two = ltv.ltv_milestones(ltv.project_ltv(_curve(spark, [(1, 1.0, 1.0), (5, 0.3, 1.0)])))
    assert two.where("target_day = 3").first().num_day == 1


NOISY_RR = [0.45, 0.30, 0.28, 0.20, 0.21, 0.15]


def _noisy_text(spark):
    rows = [("n", "1", "1.0", "1")] + [("n", str(d), str(r), "1") for d, r in zip(range(2, 8), NOISY_RR)]
    rows += [("n", str(d), "", "") for d in range(8, 91)]
    return spark.createDataFrame(rows, "curve_id string, num_day string, actual_rr string, actual_arpu string")


def _blank_tail(spark, missing):
    rows = [("t", "1", "1", "2"), ("t", "2", "0.5", "1"), ("t", "3", "0.4", "3")]
    rows += [("t", str(d), "0.3", "") for d in range(4, 13)]
    df = spark.createDataFrame(rows, "curve_id string, num_day string, actual_rr string, actual_arpu string")
    return cleaning.clean_ltv_input(df, missing)


def test_blank_tail_arpu(spark):
    null = [r.predicted_arpu for r in ltv.project_ltv(_blank_tail(spark, "null")).orderBy("num_day").collect()]
    assert null == pytest.approx([2, 2, 1, 2, 2, 2, 2, 2, 2, 3, 0, 0], abs=1e-6)
    zero = [r.predicted_arpu for r in ltv.project_ltv(_blank_tail(spark, "zero")).orderBy("num_day").collect()]
    assert zero == pytest.approx(
        [2, 2, 1, 2.333333, 1.166667, 0.7, 0.466667, 0.333333, 0.190476, 0.129252, 0, 0], abs=1e-6
    )


def test_projection_shuffles_rows_once(spark, tmp_path):
    path = str(tmp_path / "curves")
    _curve(spark, EXACT).write.parquet(path)
    out = ltv.project_ltv(spark.read.parquet(path))
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Two small exchanges for the fit, one for the rows, and no join.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Join" not in plan


def test_cohort_curve_reads_only_events_that_can_count(spark, data_root):
    tables = f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plans = [f(spark, tables)._jdf.queryExecution().executedPlan().toString() for f in (model_jobs.cohort_curve, model_jobs.activity_retention_curve)]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for plan in plans:
        scans = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert scans and all("GreaterThanOrEqual(event_time," in s or "GreaterThanOrEqual(day," in s for s in scans)


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("c", "1")], "curve_id string, num_day string")
    with pytest.raises(cleaning.MissingColumnsError, match="actual_rr, actual_arpu"):
        cleaning.clean_ltv_input(df)


def test_net_rate_zero_is_rejected(spark):
    with pytest.raises(ValueError):
        ltv.project_ltv(_curve(spark, EXACT), net_rate=0)


def _by_curve(rows, key="curve_id"):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    return out


def test_country_projection_is_one_job_per_country(spark, data_root):
    out = model_jobs.country_ltv_from_events(spark, f"{data_root}/sf0.01")
    curve = model_jobs.cohort_curve(spark, f"{data_root}/sf0.01")
    assert out.count() == curve.count()
    last = out.groupBy("country_name").agg(F.max_by("required_ltv", "num_day").alias("r")).collect()
    for r in last:
        if r.r is not None:
            assert r.r == pytest.approx(50.0 / 0.35)
    # NULL is a country of its own.
    assert out.where(F.col("country_name").isNull()).count() > 0


def test_activity_fit_covers_every_country(spark, data_root):
    fits = model_jobs.activity_retention_fit(spark, f"{data_root}/sf0.01").collect()
    curve = model_jobs.activity_retention_curve(spark, f"{data_root}/sf0.01")
    assert len(fits) == curve.select("country_name").distinct().count()
    assert all(math.isfinite(r.b) for r in fits if r.fitted)
