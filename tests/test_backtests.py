"""Backtests against forecasts and projections made from cut-off inputs, and monthly movements."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import forecast, ltv, movement
from cohortlab.plans import model_jobs

SERIES = ("series_id string, data_date date, nuu double, ouu double, ruu double, "
          "nuu_retention_rate double, ouu_retention_rate double, ruu_retention_rate double")


def made_up_series():
    draw = random.Random(3)
    rows = []
    for name in "ab":
        for month in (m for m in range(16) if (name, m) != ("a", 9)):
            row = (name, dt.date(2024 + month // 12, month % 12 + 1, 28), *(float(draw.randrange(500)) for _ in range(3)), None, draw.choice([None, 0.5, 0.8]), None)
            rows += [row] * draw.choice([1, 1, 2])
    return [*rows, ("a", dt.date(2024, 5, 3), 1.0, 2.0, 3.0, None, 0.1, None), ("b", dt.date(2025, 6, 1), 0.0, 0.0, 0.0, None, None, None)]


def test_every_past_forecast_equals_one_made_from_the_rows_up_to_then(spark):
    rows = made_up_series()
    made = {(r.series_id, r.origin): r.forecasts for r in forecast.rolling_forecasts(spark.createDataFrame(rows, SERIES)).collect()}
    months = {(r[0], r[1].year * 12 + r[1].month - 1) for r in rows}
    assert set(made) == months
    for name, origin in [("a", 2024 * 12), ("a", 2024 * 12 + 4), ("a", 2024 * 12 + 10), ("b", 2025 * 12 + 3)]:
        earlier = [r for r in rows if r[0] == name and r[1].year * 12 + r[1].month - 1 <= origin]
        plain = forecast.forecast_mau(spark.createDataFrame(earlier, SERIES)).where("is_predicted").orderBy("data_date")
        assert made[name, origin] == pytest.approx([r.mau for r in plain.collect()])


def test_errors_compare_months_that_have_players(spark):
    rows = made_up_series()
    frame = spark.createDataFrame(rows, SERIES)
    made = {(r.series_id, r.origin): (r.mau, r.forecasts) for r in forecast.rolling_forecasts(frame).collect()}
    expected = defaultdict(list)
    for (name, origin), (_, ahead) in made.items():
        for horizon, value in enumerate(ahead, 1):
            actual = made.get((name, origin + horizon), (0, None))[0]
            if actual > 0:
                expected[name, horizon].append(value / actual)
    got = {(r.series_id, r.horizon): r for r in forecast.forecast_errors(frame).collect()}
    assert set(got) == set(expected)
    for key, ratios in expected.items():
        assert got[key].forecasts == len(ratios)
        assert got[key].mean_ratio == pytest.approx(sum(ratios) / len(ratios))
        assert got[key].mape == pytest.approx(sum(abs(r - 1) for r in ratios) / len(ratios))


def test_projection_errors_equal_separate_projections(spark, odd):
    curves = model_jobs.clean_ltv_input_missing(spark, odd)
    got = {(r.curve_id, r.known_days): r for r in ltv.projection_errors(curves).collect()}
    assert got
    for known in (7, 30):
        hidden = F.col("num_day") > known
        cut = curves.select("curve_id", "num_day", F.col("actual_rr").alias("rr"), F.col("actual_arpu").alias("arpu"),
                            F.when(~hidden, F.col("actual_rr")).alias("actual_rr"), F.when(~hidden, F.col("actual_arpu")).alias("actual_arpu"))
        sums = defaultdict(lambda: [0, 0.0, 0.0])
        for r in ltv.project_ltv(cut, order=("num_day", "rr", "arpu")).where(hidden).collect():
            if r.rr is not None and r.arpu is not None:
                total = sums[r.curve_id]
                total[0] += 1
                total[1] += r.rr * r.arpu
                total[2] += r.predicted_rr * r.predicted_arpu
        assert {k for k in got if k[1] == known} == {(c, known) for c in sums}
        for curve, (days, actual, predicted) in sums.items():
            r = got[curve, known]
            assert (r.days, r.actual_value, r.predicted_value) == (days, pytest.approx(actual), pytest.approx(predicted))
            assert r.ratio == (pytest.approx(predicted / actual) if actual else None)


def test_a_steady_curve_is_projected_for_as_long_as_its_revenue_is_remembered(spark):
    rows = [("c", day, 1.0 if day == 1 else 0.5 * (day - 1) ** -0.5, 2.0) for day in range(1, 61)]
    got = ltv.projection_errors(spark.createDataFrame(rows, "curve_id string, num_day int, actual_rr double, actual_arpu double")).collect()
    assert sorted((r.known_days, r.days) for r in got) == [(7, 53), (14, 46), (30, 30)]
    # ARPU is the mean of the known values among the last seven rows, so it ends a week after them.
    total = lambda first, last: sum(rows[day - 1][2] for day in range(first, last + 1))
    assert all(r.ratio == pytest.approx(total(r.known_days + 1, r.known_days + 7) / total(r.known_days + 1, 60), rel=1e-6) for r in got)


def test_movements_add_up_over_a_gap_of_a_year(spark):
    active = [("a", 20231105), ("a", 20231130), ("a", 20231201), ("a", 20250102), ("b", 20231210), ("c", 20250115), ("c", 20250115), (None, 20250301)]
    regs = [("a", 20231101, "x"), ("a", 20231101, None), ("b", 20231101, None)]
    frames = spark.createDataFrame(active, "lcm_id string, day int"), spark.createDataFrame(regs, "lcm_id string, day int, country_name string")
    got = [tuple(r) for r in movement.monthly_movement(*frames).collect()]
    assert sorted(got, key=str) == sorted([
        ("202311", "x", 1, 0, 1, 0, 0, 1), ("202312", "x", 1, 1, 0, 0, 0, 0), ("202401", "x", 0, 0, 0, 0, 1, -1), ("202501", "x", 1, 0, 0, 1, 0, 1),
        ("202312", None, 1, 0, 1, 0, 0, 1), ("202401", None, 0, 0, 0, 0, 1, -1), ("202501", None, 1, 0, 1, 0, 0, 1),
    ], key=str)
    assert sum(r[4] for r in got) == 3
    assert movement.monthly_movement(frames[0].limit(0), frames[1]).collect() == []
