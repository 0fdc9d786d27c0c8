"""MAU forecast and monthly series: the documented example and whole-table checks."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlab.operators import cleaning, forecast
from cohortlab.plans import model_jobs

TEXT_SCHEMA = ("series_id string, data_date string, nuu string, ouu string, ruu string, "
               "nuu_retention_rate string, ouu_retention_rate string, ruu_retention_rate string")

EXAMPLE = [
    ("2023-07-31", "999", "999", "999", "0.9", "0.9", "0.9"),
    ("2023-08-31", "80", "700", "50", "0.3", "0.4", "0.2"),
    ("2023-09-30", "120", "720", "60", "0.3", "0.6", "0.2"),
    ("2023-10-31", "90", "740", "70", "0.3", "0.5", "0.2"),
    ("2023-11-30", "110", "760", "80", "", "0.5", "0.2"),
    ("2023-12-31", "100", "780", "90", "0.3", "0.5", "0.2"),
    ("2024-01-31", "100", "800", "100", "0.3", "0.5", "0.2"),
    ("bad", "1", "1", "1", "0.1", "0.1", "0.1"),
]


def test_documented_example(spark):
    df = spark.createDataFrame([("s", *r) for r in EXAMPLE], TEXT_SCHEMA)
    out = forecast.forecast_mau(cleaning.clean_mau_input(df), months=3, growth=1.2).collect()
    hist = [r for r in out if not r.is_predicted]
    pred = sorted((r for r in out if r.is_predicted), key=lambda r: r.data_date)
    assert len(hist) == 7
    assert [r.data_date for r in pred] == [dt.date(2024, 2, 29), dt.date(2024, 3, 29), dt.date(2024, 4, 29)]
    assert [r.nuu for r in pred] == pytest.approx([120, 120, 120])
    assert [r.ouu for r in pred] == pytest.approx([500, 316, 224])
    assert [r.ruu for r in pred] == pytest.approx([12, 12, 12])
    assert [r.mau for r in pred] == pytest.approx([632, 448, 356])
    assert all(r.ouu_retention_rate is None for r in pred)


def test_zero_months_and_short_series(spark):
    df = spark.createDataFrame([("s", *r) for r in EXAMPLE[:2]], TEXT_SCHEMA)
    clean = cleaning.clean_mau_input(df)
    assert forecast.forecast_mau(clean, months=0).count() == 2
    out = forecast.forecast_mau(clean, months=2).collect()
    pred = [r for r in out if r.is_predicted]
    assert len(pred) == 2 and pred[0].nuu == pytest.approx((999 + 80) / 2)


def test_empty_input_gives_typed_empty_output(spark):
    df = spark.createDataFrame([], TEXT_SCHEMA)
    out = forecast.forecast_mau(cleaning.clean_mau_input(df))
    assert out.count() == 0
    assert "is_predicted" in out.columns


def test_missing_mau_columns_are_named(spark):
    df = spark.createDataFrame([("s", "2024-01-01")], "series_id string, data_date string")
    with pytest.raises(cleaning.MissingColumnsError, match="nuu, ouu, ruu"):
        cleaning.clean_mau_input(df)


def test_report_dates(spark):
    texts = ["2025-01-31", "2025-01-31 00:00:00", "20250131", "2025/1/31", "202501", " 2025-02-01 ",
             "2025-13-31", "2025-02-30", "bad", "", None, "2025/13/1", "20251"]
    df = spark.createDataFrame([("s", t, "1", "1", "1", "0", "0", "0") for t in texts], TEXT_SCHEMA)
    got = [r.data_date for r in cleaning.clean_mau_input(df).collect()]
    assert got == [dt.date(2025, 1, 31)] * 4 + [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]


def test_every_series_keeps_its_history_and_gets_twelve_months(spark, data_root):
    series = model_jobs.clean_mau_input(spark, f"{data_root}/odd")
    known = {r.series_id: r["count"] for r in series.groupBy("series_id").count().collect()}
    got = forecast.forecast_mau(series).groupBy("series_id").pivot("is_predicted", [False, True]).count().collect()
    assert {r.series_id: (r["false"], r["true"]) for r in got} == {k: (n, 12) for k, n in known.items()}
