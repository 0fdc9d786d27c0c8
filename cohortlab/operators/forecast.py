"""Monthly active user forecast for every series at once.

Per series, rows are ordered by ``data_date`` then the counts and rates. Over
the last ``baseline_months`` rows (all if fewer): ``n = mean(nuu) * growth``
and ``r = mean`` of the known ``ouu_retention_rate`` (0 if none). Starting
from ``M0 = nuu + ouu + ruu`` of the last row, each new month has
``nuu = n``, ``ouu = M(k-1) * r``, ``ruu = returning_ratio * n`` and
``mau = M(k)``, their sum. Dates step one month at a time, clamped to month
end (2024-01-31, 2024-02-29, 2024-03-29). Counts stay fractional and growth
does not compound. History rows are returned unchanged with
``mau = nuu + ouu + ruu`` and ``is_predicted = false``.

The baseline is a per-series top-k (a window over one series' rows); the
future months are a short fold per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATE_COLUMNS = ("nuu_retention_rate", "ouu_retention_rate", "ruu_retention_rate")
COUNT_COLUMNS = ("nuu", "ouu", "ruu")


def forecast_mau(
    monthly: DataFrame,
    by: Sequence[str] = ("series_id",),
    months: int = 12,
    growth: float = 1.0,
    baseline_months: int = 6,
    returning_ratio: float = 0.1,
) -> DataFrame:
    """History and ``months`` forecast rows per series, flagged ``is_predicted``.

    ``monthly`` has ``by``, ``data_date`` (DATE), the three counts and the three
    rates (doubles, NULL rates allowed). Only ``ouu_retention_rate`` drives
    the forecast.
    """
    if months < 0:
        raise ValueError("months must be >= 0")
    by = list(by)
    hist = monthly.select(
        *by,
        "data_date",
        *[F.col(c).cast("double").alias(c) for c in COUNT_COLUMNS],
        *[F.col(c).cast("double").alias(c) for c in RATE_COLUMNS],
    )
    history = hist.select(
        *by,
        "data_date",
        *COUNT_COLUMNS,
        (F.col("nuu") + F.col("ouu") + F.col("ruu")).alias("mau"),
        *RATE_COLUMNS,
        F.lit(False).alias("is_predicted"),
    )
    if months == 0:
        return history

    order = [F.col("data_date").desc_nulls_first()] + [
        F.col(c).desc_nulls_first() for c in (*COUNT_COLUMNS, *RATE_COLUMNS)
    ]
    w = Window.partitionBy(*by).orderBy(*order)
    recent = hist.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= baseline_months)
    base = recent.groupBy(*by).agg(
        (F.avg("nuu") * F.lit(float(growth))).alias("n"),
        F.coalesce(F.avg("ouu_retention_rate"), F.lit(0.0)).alias("r"),
        F.max_by(F.struct("data_date", (F.col("nuu") + F.col("ouu") + F.col("ruu")).alias("m0")), F.struct(-F.col("pos"))).alias("last"),
    )

    init = F.struct(
        F.col("last.data_date").alias("d"),
        F.col("last.m0").alias("m"),
        F.array().cast("array<struct<data_date:date,ouu:double,mau:double>>").alias("out"),
    )

    def step(acc, _k):
        d = F.add_months(acc["d"], 1)
        ouu = acc["m"] * F.col("r")
        mau = F.col("n") + ouu + F.col("n") * F.lit(float(returning_ratio))
        return F.struct(
            d.alias("d"),
            mau.alias("m"),
            F.array_append(acc["out"], F.struct(d.alias("data_date"), ouu.alias("ouu"), mau.alias("mau"))).alias("out"),
        )

    future = base.select(
        *by,
        "n",
        F.explode(F.aggregate(F.sequence(F.lit(1), F.lit(int(months))), init, step)["out"]).alias("f"),
    )
    forecast = future.select(
        *by,
        F.col("f.data_date").alias("data_date"),
        F.col("n").alias("nuu"),
        F.col("f.ouu").alias("ouu"),
        (F.col("n") * F.lit(float(returning_ratio))).alias("ruu"),
        F.col("f.mau").alias("mau"),
        *[F.lit(None).cast("double").alias(c) for c in RATE_COLUMNS],
        F.lit(True).alias("is_predicted"),
    )
    return history.unionByName(forecast)


def rolling_forecasts(
    monthly: DataFrame, by: Sequence[str] = ("series_id",), months: int = 12, growth: float = 1.0, baseline_months: int = 6, returning_ratio: float = 0.1
) -> DataFrame:
    """The forecast that :func:`forecast_mau` would have made at the end of each month of a series.

    One row per ``by`` and ``origin`` (months since year 0) with the month's
    last total as ``mau`` and ``forecasts``, the next ``months`` totals. One
    window over each series' rows gives the baselines of all its months; a row
    only ever sees rows before it.
    """
    rows = monthly.where(F.col("data_date").isNotNull()).select(
        *by, "data_date", *[F.col(c).cast("double").alias(c) for c in (*COUNT_COLUMNS, *RATE_COLUMNS)]
    )
    place = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_last() for c in ("data_date", *COUNT_COLUMNS, *RATE_COLUMNS)])
    recent = place.rowsBetween(1 - baseline_months, Window.currentRow)
    month = (F.year("data_date") * 12 + F.month("data_date") - 1).alias("origin")
    known = rows.select(
        *by,
        month,
        (F.col("nuu") + F.col("ouu") + F.col("ruu")).alias("mau"),
        (F.avg("nuu").over(recent) * F.lit(float(growth))).alias("new"),
        F.coalesce(F.avg("ouu_retention_rate").over(recent), F.lit(0.0)).alias("kept"),
        F.lead(month).over(place).alias("following"),
    ).where("following is null or following != origin")
    new = F.col("new") * (1 + float(returning_ratio))

    def step(totals: Column, _: Column) -> Column:
        last = F.coalesce(F.try_element_at(totals, F.lit(-1)), F.col("mau"))
        return F.array_append(totals, new + last * F.col("kept"))

    totals = F.aggregate(F.sequence(F.lit(1), F.lit(int(months))), F.array().cast("array<double>"), step)
    return known.select(*by, "origin", "mau", totals.alias("forecasts"))


def forecast_errors(monthly: DataFrame, by: Sequence[str] = ("series_id",), months: int = 12, growth: float = 1.0) -> DataFrame:
    """How far forecasts made at every past month missed the months that followed.

    One row per ``by`` and ``horizon`` (months ahead): the number of
    ``forecasts`` compared, their mean absolute error relative to the actual
    total (``mape``) and the mean of forecast / actual (``mean_ratio``). Months
    without a row or without players are not compared.
    """
    made = rolling_forecasts(monthly, by, months, growth)
    actual = made.where("mau > 0").select(*by, F.col("origin").alias("month"), F.col("mau").alias("actual"))
    ahead = made.select(*by, "origin", F.posexplode("forecasts").alias("place", "forecast"))
    ahead = ahead.select(*by, (F.col("place") + 1).alias("horizon"), (F.col("origin") + F.col("place") + 1).alias("month"), "forecast")
    ratio = F.col("forecast") / F.col("actual")
    return ahead.join(actual, [*by, "month"]).groupBy(*by, "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")).alias("mape"), F.avg(ratio).alias("mean_ratio")
    )
