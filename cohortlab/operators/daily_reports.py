"""Daily reports that join the event log with registrations and the warehouse's activity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.events import earliest_registration


def daily_revenue(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Revenue per calendar date of the event and country of the account's earliest registration.

    ``active`` accounts, ``revenue`` with refunds taken off, ``refunds`` alone,
    ``payers``, those who pay for the first time (``first_payers``) and
    ``arpu``, revenue per active account. Identical repeated events count once;
    payments without an account count under a null country. Only events with an
    amount are compared for repeats. Events become one row an account and day
    before anything is joined.
    """
    date = F.to_date("event_time").alias("event_date")
    amount = F.when(~F.isnan("pay_amount"), F.col("pay_amount"))
    columns = ["account_id", "event_time", "pay_amount"]
    payments = events.where(F.col("pay_amount").isNotNull()).distinct().select(columns)
    rows = payments.unionByName(events.where(F.col("pay_amount").isNull()).select(columns))
    days = rows.groupBy("account_id", date).agg(
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("refunds"),
        F.coalesce(F.bool_or(amount > 0), F.lit(False)).alias("paid"),
    )
    firsts = days.where(F.col("paid") & F.col("account_id").isNotNull()).groupBy("account_id").agg(F.min("event_date").alias("first_paid"))
    countries = earliest_registration(registrations).select(F.col("lcm_id").alias("account_id"), "country_name")
    joined = days.join(firsts, "account_id", "left").join(countries, "account_id", "left")
    report = joined.groupBy("event_date", "country_name").agg(
        F.count("account_id").alias("active"),
        F.round(F.sum("revenue"), 2).alias("revenue"),
        F.round(F.sum("refunds"), 2).alias("refunds"),
        F.count_if(F.col("paid") & F.col("account_id").isNotNull()).alias("payers"),
        F.count_if(F.col("event_date") == F.col("first_paid")).alias("first_payers"),
    )
    return report.withColumn("arpu", F.when(F.col("active") > 0, F.col("revenue") / F.col("active")))


def reconcile_activity(events: DataFrame, activity: DataFrame, daily: DataFrame) -> DataFrame:
    """Players per day and combination of sources that saw them: the event log, the activity table, the daily player table.

    Each source is reduced to its players and days first; all three then meet in
    one aggregation.
    """
    day = F.date_format("event_time", "yyyyMMdd").cast("int")
    sources = {
        "in_event_log": events.select(F.col("account_id").alias("player"), day.alias("day")),
        "in_user_active": activity.select(F.col("lcm_id").alias("player"), "day"),
        "in_daily_user_info": daily.select(F.col("lcm_id").alias("player"), "day"),
    }
    seen = None
    for name, rows in sources.items():
        marked = rows.where("player is not null").select("player", "day", *[F.lit(name == flag).alias(flag) for flag in sources])
        seen = marked if seen is None else seen.unionByName(marked)
    pairs = seen.groupBy("day", "player").agg(*[F.bool_or(flag).alias(flag) for flag in sources])
    return pairs.groupBy("day", *sources).agg(F.count(F.lit(1)).alias("players"))
