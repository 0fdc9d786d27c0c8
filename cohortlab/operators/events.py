"""Reports over the raw tracked-event log.

``events`` has ``user_id``, ``account_id`` (the game account, ``lcm_id``
elsewhere; NULL for guests), ``event_name``, ``event_time``
(TIMESTAMP_NTZ), ``part_date`` (ingestion partition, possibly days after the
event), ``pay_amount`` and ``props``. Days and months come from
``event_time``, so late partitions count on the day the event happened.

The log is the largest table and one load-test account can send a tenth of
its rows. Every plan therefore collapses events to one row per account and
day (map-side partial aggregation) before anything is joined or shuffled by
account alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.numbers import half_up_percent


def event_date() -> F.Column:
    """Calendar date of ``event_time``."""
    return F.to_date("event_time")


def earliest_registration(registrations: DataFrame) -> DataFrame:
    """Each player's earliest registration row: ``lcm_id, reg_day, country_name``.

    Ties on the day go to the smallest country name, NULL last.
    """
    best = registrations.where(F.col("lcm_id").isNotNull()).groupBy("lcm_id").agg(
        F.min(
            F.struct(
                F.col("day").alias("day"),
                F.col("country_name").isNull().alias("no_country"),
                F.col("country_name").alias("country_name"),
            )
        ).alias("r")
    )
    return best.select("lcm_id", F.col("r.day").alias("reg_day"), F.col("r.country_name").alias("country_name"))


def account_days(events: DataFrame) -> DataFrame:
    """Distinct (account_id, event_date) of events with an account."""
    return events.where(F.col("account_id").isNotNull()).select("account_id", event_date().alias("event_date")).distinct()


def event_registrations(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each account's first event date and event count, with its registration country.

    Columns: ``account_id, first_day, country_name, reg_day, events``.
    """
    firsts = (
        events.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min(event_date()).alias("first_day"), F.count(F.lit(1)).alias("events"))
    )
    regs = earliest_registration(registrations).withColumnRenamed("lcm_id", "account_id")
    return firsts.join(regs, "account_id", "left").select(
        "account_id", "first_day", "country_name", "reg_day", "events"
    )


def event_next_day_retention(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Next-day return rate of accounts by first-event month and country.

    An account returns when it has an event on the calendar day after its first
    event day. ``d1_rr`` is a percentage rounded half up to 2 decimals.
    """
    days = account_days(events)
    firsts = days.groupBy("account_id").agg(F.min("event_date").alias("first_day"))
    returns = days.select("account_id", F.date_sub("event_date", 1).alias("first_day")).withColumn(
        "returned", F.lit(1)
    )
    flagged = firsts.join(returns, ["account_id", "first_day"], "left")
    regs = earliest_registration(registrations).withColumnRenamed("lcm_id", "account_id")
    joined = flagged.join(regs, "account_id", "left")
    out = joined.groupBy(F.date_format("first_day", "yyyyMM").alias("first_month"), "country_name").agg(
        F.count(F.lit(1)).alias("nuu"), F.count("returned").alias("returned")
    )
    return out.select(
        "first_month", "country_name", "nuu", half_up_percent("returned", "nuu").alias("d1_rr")
    )


def event_monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct accounts (``mau``) and all rows (``events``) per month of event time."""
    return events.groupBy(F.date_format("event_time", "yyyyMM").alias("month")).agg(
        F.count_distinct("account_id").alias("mau"), F.count(F.lit(1)).alias("events")
    )


def event_daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct accounts, rows and pay total per calendar date of event time."""
    return events.groupBy(event_date().alias("event_date")).agg(
        F.count_distinct("account_id").alias("dau"),
        F.count(F.lit(1)).alias("events"),
        F.sum("pay_amount").alias("pay_total"),
    )
