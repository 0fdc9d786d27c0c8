"""Active-player reports over the warehouse's daily tables.

``daily`` is one row per active player, app and day (``day`` yyyymmdd,
``app_id``, ``lcm_id``, ``user_type``, ``is_water``). Real players are rows
whose ``is_water`` is exactly ``'不是水'`` ("not water"); NULL or any other
text is dropped. ``activity`` is (``lcm_id``, ``day``) activity days and
``registrations`` is (``lcm_id``, ``day``, ``country_name``).

Every report counts distinct players, so repeated rows change nothing. The
plans pre-aggregate to one row per player and period before any join or
second aggregation, which also bounds what a very active player (or a
load-test account) can put into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.dates import add_days_to_day_key, first_of_month, month_number, month_text
from cohortlab.functions.numbers import half_up_percent
from cohortlab.functions.status import status_name, status_rank
from cohortlab.operators.events import earliest_registration

# The is_water value of real players ("not water").
REAL_PLAYER = "不是水"

# Registers of the distinct-count sketches, as a power of two.
SKETCH_BITS = 14


def real_players(daily: DataFrame, flag: str = REAL_PLAYER) -> DataFrame:
    """Rows of real players: ``is_water`` exactly ``flag``."""
    return daily.where(F.col("is_water") == flag)


def app_rows(daily: DataFrame, app_id: int, start_day: int | None = None) -> DataFrame:
    """Real-player rows of one app, from ``start_day`` on when given."""
    cond = (F.col("app_id") == app_id) & (F.col("is_water") == REAL_PLAYER)
    if start_day is not None:
        cond = (F.col("day") >= start_day) & cond
    return daily.where(cond)


def monthly_active_users(daily: DataFrame, start_day: int, app_id: int) -> DataFrame:
    """Distinct real players per month (``month`` text yyyyMM, ``mau``) for one app."""
    kept = app_rows(daily, app_id, start_day)
    return kept.groupBy(month_text("day").alias("month")).agg(F.count_distinct("lcm_id").alias("mau"))


def _status_counts(players: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: players of each best status, and all non-null players."""
    return players.groupBy(*keys).agg(
        F.count_if(F.col("lcm_id").isNotNull() & (F.col("s") == 1)).alias("nuu"),
        F.count_if(F.col("lcm_id").isNotNull() & (F.col("s") == 2)).alias("ruu"),
        F.count_if(F.col("lcm_id").isNotNull() & (F.col("s") == 3)).alias("ouu"),
        F.count("lcm_id").alias("mau"),
    )


def composition(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New, returning and old players per ``keys``, each player in one class.

    A player's class is their best ``user_type`` in the group (nuu, ruu, ouu,
    then other); ``mau`` counts every distinct non-null player, ``other``
    included. Groups whose rows all lack a player show zeros.
    """
    per_player = rows.groupBy(*keys, "lcm_id").agg(F.min(status_rank("user_type")).alias("s"))
    return _status_counts(per_player, keys)


def monthly_composition(daily: DataFrame, start_day: int, app_id: int) -> DataFrame:
    """``month, nuu, ruu, ouu, mau`` of real players of one app, ordered by month."""
    kept = app_rows(daily, app_id, start_day).withColumn("month", month_text("day"))
    return composition(kept, ["month"]).select("month", "nuu", "ruu", "ouu", "mau").orderBy("month")


def monthly_composition_by_app(daily: DataFrame) -> DataFrame:
    """``app_id, month, nuu, ruu, ouu, mau`` for every app in one job."""
    kept = real_players(daily).withColumn("month", month_text("day"))
    return composition(kept, ["app_id", "month"]).select("app_id", "month", "nuu", "ruu", "ouu", "mau")


def monthly_users_by_type(daily: DataFrame, start_day: int, app_id: int) -> DataFrame:
    """Distinct real players per integer month and stored ``user_type`` (NULL is a type)."""
    kept = app_rows(daily, app_id, start_day)
    return kept.groupBy(month_number("day").alias("month"), F.col("user_type")).agg(
        F.count_distinct("lcm_id").alias("users")
    )


def daily_active_users(daily: DataFrame) -> DataFrame:
    """Distinct real players per ``day`` and ``app_id`` (``dau``)."""
    return real_players(daily).groupBy("day", "app_id").agg(F.count_distinct("lcm_id").alias("dau"))


def user_month_status(daily: DataFrame) -> DataFrame:
    """Each real player's status per app and month, with distinct ``active_days``."""
    kept = real_players(daily).where(F.col("lcm_id").isNotNull())
    per_player = kept.groupBy("app_id", month_text("day").alias("month"), "lcm_id").agg(
        F.min(status_rank("user_type")).alias("s"),
        F.count_distinct("day").cast("int").alias("active_days"),
    )
    return per_player.select("app_id", "month", "lcm_id", status_name("s").alias("status"), "active_days")


def mau_crosscheck(daily: DataFrame, start_day: int, app_id: int) -> DataFrame:
    """Compare the three overlapping monthly player counts of one app.

    ``mau`` is the distinct-player count, ``composition_mau`` the number of
    players given a composition class, ``typed_users`` the per-type counts
    summed over types (a player with two types counts twice) and
    ``multi_type_players`` the players seen under more than one ``user_type``
    (NULL counts as a value). ``agree`` flags months where the first two
    match; the composition is counted on its own, by ``monthly_composition``.
    """
    kept = app_rows(daily, app_id, start_day)
    triples = kept.select(month_number("day").alias("month"), "lcm_id", "user_type").distinct()
    per_player = triples.groupBy("month", "lcm_id").agg(F.count(F.lit(1)).alias("n_types"))
    counts = per_player.groupBy("month").agg(
        F.count("lcm_id").alias("mau"),
        F.sum(F.when(F.col("lcm_id").isNotNull(), F.col("n_types")).otherwise(0)).cast("long").alias("typed_users"),
        F.count_if(F.col("lcm_id").isNotNull() & (F.col("n_types") > 1)).alias("multi_type_players"),
    )
    classes = monthly_composition(daily, start_day, app_id)
    classes = classes.select(F.col("month").cast("int").alias("month"), F.col("mau").alias("composition_mau"))
    return counts.join(classes, "month", "left").select(
        "month",
        "mau",
        "composition_mau",
        "typed_users",
        "multi_type_players",
        F.col("mau").eqNullSafe(F.col("composition_mau")).alias("agree"),
    ).orderBy("month")


def approx_monthly_active_users(daily: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct real players per app and month.

    The sketch has 2^14 registers and counts small groups exactly; estimates stay well
    within 5% of the exact count, repeated rows never raise them, and groups
    without players give 0. Memory per group is fixed, whatever the data size.
    """
    return real_players(daily).groupBy("app_id", month_text("day").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("lcm_id", SKETCH_BITS)).cast("double").alias("mau_estimate")
    )


def _registration_countries(registrations: DataFrame) -> DataFrame:
    """Distinct (lcm_id, country_name) pairs; a player may have several."""
    return registrations.where(F.col("lcm_id").isNotNull()).select("lcm_id", "country_name").distinct()


def _player_months(activity: DataFrame) -> DataFrame:
    """Distinct (lcm_id, month) of activity, NULL players kept so their month still appears."""
    return activity.select("lcm_id", month_text("day").alias("month")).distinct()


def active_users_by_country(
    activity: DataFrame, registrations: DataFrame, start_day: int, end_day: int
) -> DataFrame:
    """Distinct active players per month and registration country over a day range.

    Unregistered players fall under a NULL country; a player registered in two
    countries counts under both. Ordered by month, then count descending.
    """
    acts = _player_months(activity.where(F.col("day").between(start_day, end_day)))
    joined = acts.join(_registration_countries(registrations), "lcm_id", "left")
    out = joined.groupBy("month", "country_name").agg(F.count("lcm_id").alias("active_users"))
    return out.orderBy(F.col("month"), F.col("active_users").desc())


def approx_active_users_by_country(activity: DataFrame, registrations: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct active players per month and country, whole table."""
    acts = activity.select("lcm_id", month_text("day").alias("month"))
    joined = acts.join(_registration_countries(registrations), "lcm_id", "left")
    return joined.groupBy("month", "country_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("lcm_id", SKETCH_BITS)).cast("double").alias("users_estimate")
    )


def next_day_retention(
    registrations: DataFrame, activity: DataFrame, start_day: int, countries: Sequence[str]
) -> DataFrame:
    """Registrants per month and country, and the percent active the next calendar day.

    ``d1_rr`` is 100 x returning / ``nuu`` rounded half up to 2 decimals.
    Registrants too recent to return still count. The next day is part of the
    join key, so each registration meets at most one activity row.
    """
    # Repeated registration rows need no separate de-duplication: the
    # per-player aggregation below collapses them.
    regs = registrations.where(
        (F.col("day") >= start_day) & F.col("country_name").isin(list(countries)) & F.col("lcm_id").isNotNull()
    ).select("lcm_id", "day", "country_name")
    returns = (
        activity.where((F.col("day") >= start_day) & F.col("lcm_id").isNotNull())
        .select("lcm_id", F.col("day").alias("return_day"))
        .distinct()
        .withColumn("returned", F.lit(1))
    )
    matched = regs.withColumn("return_day", add_days_to_day_key("day", 1)).join(
        returns, ["lcm_id", "return_day"], "left"
    )
    per_player = matched.groupBy(month_text("day").alias("reg_month"), "country_name", "lcm_id").agg(
        F.max("returned").alias("returned")
    )
    out = per_player.groupBy("reg_month", "country_name").agg(
        F.count(F.lit(1)).alias("nuu"), F.count("returned").alias("returned")
    )
    return out.select(
        "reg_month", "country_name", "nuu", half_up_percent("returned", "nuu").alias("d1_rr")
    ).orderBy("reg_month", "country_name")


def recent_events(events: DataFrame, as_of: str, days: int = 7, limit: int = 100) -> DataFrame:
    """The latest ``limit`` events from partitions on or after ``as_of - days``.

    The partition filter reaches the Parquet scan; the top-k runs per task
    before a single small merge. Ordered by event time descending, then user
    and event name ascending.
    """
    kept = events.where(F.col("part_date") >= F.date_sub(F.to_date(F.lit(as_of)), days))
    return (
        kept.select("user_id", "event_name", "event_time")
        .orderBy(F.col("event_time").desc(), F.col("user_id").asc(), F.col("event_name").asc())
        .limit(limit)
    )


def monthly_kpi_report(
    daily: DataFrame, registrations: DataFrame, activity: DataFrame, events: DataFrame
) -> DataFrame:
    """One row per calendar month of headline KPIs.

    * ``mau``: distinct real players (all apps) in ``daily``.
    * ``new_players``: players whose earliest registration falls in the month.
    * ``d1_rr``: percent of those new players active the calendar day after
      registering (half up, 2 decimals).
    * ``paying_accounts``, ``revenue``: distinct accounts with ``pay`` events and
      the sum of their ``pay_amount`` (refunds negative), by event month.
    * ``arppu``: revenue per paying account.

    Every part is an aggregate per month of a per-player pre-aggregation; the
    parts are joined on the month, so the result has a row for every month in
    which any part has data.
    """
    mau = (
        real_players(daily)
        .where(F.col("lcm_id").isNotNull())
        .select(month_text("day").alias("month"), "lcm_id")
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("mau"))
    )
    firsts = earliest_registration(registrations).select("lcm_id", "reg_day")
    returns = (
        activity.where(F.col("lcm_id").isNotNull())
        .select("lcm_id", F.col("day").alias("return_day"))
        .distinct()
        .withColumn("returned", F.lit(1))
    )
    new = (
        firsts.withColumn("return_day", add_days_to_day_key("reg_day", 1))
        .join(returns, ["lcm_id", "return_day"], "left")
        .groupBy(month_text("reg_day").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_players"), F.count("returned").alias("returned"))
        .select("month", "new_players", half_up_percent("returned", "new_players").alias("d1_rr"))
    )
    pays = (
        events.where((F.col("event_name") == "pay") & F.col("account_id").isNotNull())
        .groupBy(F.date_format("event_time", "yyyyMM").alias("month"), "account_id")
        .agg(F.sum("pay_amount").alias("paid"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("paying_accounts"), F.sum("paid").alias("revenue"))
    )
    out = mau.join(new, "month", "full").join(pays, "month", "full")
    return out.select(
        "month",
        F.coalesce("mau", F.lit(0)).alias("mau"),
        F.coalesce("new_players", F.lit(0)).alias("new_players"),
        "d1_rr",
        F.coalesce("paying_accounts", F.lit(0)).alias("paying_accounts"),
        "revenue",
        F.try_divide(F.col("revenue"), F.col("paying_accounts")).alias("arppu"),
    ).orderBy("month")


def cohort_retention_matrix(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    """Monthly cohort retention: registration month x months since registration.

    Players are grouped by the month of their earliest registration
    (``reg_month``, yyyyMM). For every later (or the same) calendar month with
    activity, ``active_players`` counts the cohort's players active that
    month and ``retention`` is their share of ``cohort_size``. One row per
    (reg_month, months_since) with at least one active player.
    """
    firsts = earliest_registration(registrations).select("lcm_id", first_of_month("reg_day").alias("reg_month_date"))
    sizes = firsts.groupBy("reg_month_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (
        activity.where(F.col("lcm_id").isNotNull())
        .select("lcm_id", first_of_month("day").alias("act_month_date"))
        .distinct()
    )
    active = (
        months.join(firsts, "lcm_id")
        .withColumn("months_since", F.months_between("act_month_date", "reg_month_date").cast("int"))
        .where(F.col("months_since") >= 0)
        .groupBy("reg_month_date", "months_since")
        .agg(F.count(F.lit(1)).alias("active_players"))
    )
    out = active.join(sizes, "reg_month_date")
    return out.select(
        F.date_format("reg_month_date", "yyyyMM").alias("reg_month"),
        "months_since",
        "cohort_size",
        "active_players",
        (F.col("active_players") / F.col("cohort_size")).alias("retention"),
    )


def app_stickiness(daily: DataFrame) -> DataFrame:
    """Per app and month: ``mau``, mean daily active players ``avg_dau`` and ``stickiness = avg_dau / mau``.

    Real players only; the mean runs over the days of the month that have
    real-player rows.
    """
    kept = real_players(daily).withColumn("month", month_text("day"))
    per_day = kept.groupBy("app_id", "month", "day").agg(F.count_distinct("lcm_id").alias("dau"))
    days = per_day.groupBy("app_id", "month").agg(F.avg("dau").alias("avg_dau"))
    mau = kept.groupBy("app_id", "month").agg(F.count_distinct("lcm_id").alias("mau"))
    out = mau.join(days, ["app_id", "month"])
    return out.select("app_id", "month", "mau", "avg_dau", F.try_divide(F.col("avg_dau"), F.col("mau")).alias("stickiness"))
