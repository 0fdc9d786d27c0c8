"""Players in the raw event log: which ids belong together, how long they play, how far new ones get."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import day_key_to_date, month_text
from cohortlab.operators.components import connected_components
from cohortlab.operators.events import earliest_registration

# Longest time between two events of a session, in microseconds.
SESSION_GAP = 30 * 60_000_000


def map_identities(events: DataFrame) -> DataFrame:
    """Each pair of ``user_id`` and ``account_id`` with the player it belongs to.

    Ids used together, directly or over others, are one player, named by the
    smallest ``user_id``. A null account links nothing. Every account links its
    users to the smallest of them, so an account shared by very many users gives
    one link for each. ``player_accounts`` counts the player's accounts.
    """
    pairs = events.groupBy("user_id", "account_id").agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
    known = pairs.where("user_id is not null and account_id is not null")
    first = known.groupBy("account_id").agg(F.min("user_id").alias("a"))
    links = known.join(first, "account_id").select("a", F.col("user_id").alias("b"))
    groups = connected_components(links).select(F.col("id").alias("user_id"), F.col("component").alias("player_id"))
    placed = pairs.join(groups, "user_id", "left").withColumn("player_id", F.coalesce("player_id", "user_id"))
    owners = first.join(groups, first["a"] == groups["user_id"], "left").select("account_id", F.coalesce("player_id", "a").alias("player_id"))
    accounts = owners.groupBy("player_id").agg(F.count(F.lit(1)).alias("player_accounts"))
    return placed.join(accounts, "player_id", "left").select(
        "user_id", "account_id", "player_id", F.coalesce("player_accounts", F.lit(0)).cast("long").alias("player_accounts"), "first_seen", "last_seen"
    )


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * F.lit(1_000_000) + (F.extract(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("long")


def _sessions(stretches: DataFrame) -> DataFrame:
    """``stretches`` (``start``, ``end``) of an account with the end of the one before, ``last``, and the ``begin`` of their session."""
    order = Window.partitionBy("account_id").orderBy("start")
    after = stretches.withColumn("last", F.lag("end").over(order))
    first = F.when(F.col("last").isNull() | (F.col("start") - F.col("last") > SESSION_GAP), F.col("start"))
    return after.withColumn("begin", F.last(first, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))


def playtime(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Players, sessions and seconds played per date of the session's start and registration country.

    A session goes on while the account's next event comes within half an hour;
    it may pass midnight. An account's events in the same half hour of the clock
    always belong together, so these are merged before any row is shuffled: an
    account has 48 rows a day at most, however busy it is.
    """
    times = events.where("account_id is not null and event_time is not null").select("account_id", _micros("event_time").alias("time"))
    slot = F.col("time") - F.pmod("time", F.lit(SESSION_GAP))
    stretches = _sessions(times.groupBy("account_id", slot.alias("slot")).agg(F.min("time").alias("start"), F.max("time").alias("end")))
    new = F.col("start") == F.col("begin")
    daily = stretches.groupBy("account_id", F.date_from_unix_date(F.floor(F.col("begin") / 86_400_000_000).cast("int")).alias("session_date")).agg(
        F.count_if(new).alias("sessions"), F.sum(F.col("end") - F.when(new, F.col("start")).otherwise(F.col("last"))).alias("played"),
        F.max(F.col("end") - F.col("begin")).alias("longest"),
    )
    countries = earliest_registration(registrations.where("day is not null")).select(F.col("lcm_id").alias("account_id"), "country_name")
    return daily.join(countries, "account_id", "left").groupBy("session_date", "country_name").agg(
        F.count(F.lit(1)).alias("players"), F.sum("sessions").alias("sessions"),
        (F.sum("played") / 1e6).alias("play_seconds"), (F.max("longest") / 1e6).alias("longest_seconds"),
    )


def new_player_funnel(events: DataFrame, registrations: DataFrame, since: int = 20240701, days: int = 7) -> DataFrame:
    """New players per registration month and country, and how many of them took each step in their first ``days`` days.

    The steps are the tutorial, a level gained after it, and a payment after
    that; each counts only players who took the one before.
    """
    new = earliest_registration(registrations.where("day is not null")).where(F.col("reg_day") >= since)
    new = new.select(F.col("lcm_id").alias("account_id"), day_key_to_date("reg_day").alias("joined"), month_text("reg_day").alias("reg_month"), "country_name")
    name = F.lower(F.trim("event_name"))
    steps = events.where(name.isin("tutorial_step", "level_up", "pay") & F.col("account_id").isNotNull()).select("account_id", name.alias("step"), "event_time").distinct()
    week = steps.join(new.select("account_id", "joined"), "account_id").where(F.datediff(F.to_date("event_time"), "joined").between(0, days - 1))
    when = lambda step: F.when(F.col("step") == step, F.col("event_time"))
    ends = week.groupBy("account_id").agg(F.min(when("tutorial_step")).alias("started"), F.max(when("pay")).alias("last_paid")).where("started is not null")
    levels = week.where("step = 'level_up'").join(ends.select("account_id", "started"), "account_id").where("event_time >= started")
    levels = levels.groupBy("account_id").agg(F.min("event_time").alias("levelled_at"))
    players = new.join(ends, "account_id", "left").join(levels, "account_id", "left")
    return players.groupBy("reg_month", "country_name").agg(
        F.count(F.lit(1)).alias("players"), F.count("started").alias("tutorial"), F.count("levelled_at").alias("levelled"),
        F.count_if(F.col("last_paid") >= F.col("levelled_at")).alias("paid"),
    )
