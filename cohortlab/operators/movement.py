"""Why active players rise or fall: players kept, new, returned and lost each month.

Each player becomes one bitmap of active months. Players of a country with the
same bitmap are counted together, and every month's movements follow from the
bitmap and the same bitmap a month later. So players are shuffled once, and what
is taken apart into months are the few different bitmaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.events import earliest_registration

# Months that one integer of a bitmap holds.
_BITS = 60


def _month(day: str):
    """Months since year 0 of a yyyymmdd day."""
    return F.floor(F.col(day) / 10000) * 12 + F.floor(F.col(day) / 100) % 100 - 1


def player_months(activity: DataFrame) -> DataFrame:
    """(``lcm_id``, ``months``): the active months of each player as (``block``, ``bits``), by block.

    Bit k of a block stands for month ``60 * block + k`` since year 0.
    """
    days = activity.where(F.col("lcm_id").isNotNull() & F.col("day").isNotNull()).withColumn("month", _month("day").cast("int"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("month") % _BITS)
    blocks = days.groupBy("lcm_id", F.floor(F.col("month") / _BITS).cast("int").alias("block")).agg(F.bit_or(bit).alias("bits"))
    return blocks.groupBy("lcm_id").agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("months"))


def monthly_movement(activity: DataFrame, registrations: DataFrame) -> DataFrame:
    """Player movements per ``month`` (yyyyMM) and ``country_name`` of the player's earliest registration.

    ``active`` = ``kept`` (also active the month before) + ``new_players``
    (never before) + ``returned``; ``lost`` were active the month before only;
    ``change`` is ``active`` minus that of the month before. Months run up to
    the last one with a player; null is a country.
    """
    countries = earliest_registration(registrations).select("lcm_id", "country_name")
    alike = player_months(activity).join(countries, "lcm_id", "left").groupBy("country_name", "months").agg(F.count(F.lit(1)).alias("players"))
    set_bits = F.flatten(F.transform("months", lambda b: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(_BITS - 1)), lambda k: F.getbit(b["bits"], k) == 1), lambda k: b["block"] * _BITS + k
    )))
    active = alike.select("country_name", "players", set_bits.alias("active"))
    # Each active month, and the month after it if the player was then lost.
    after = F.array_except(F.transform("active", lambda m: m + 1), F.col("active"))
    moves = active.select("country_name", "players", "active", F.explode(F.concat("active", after)).alias("month"))
    now, before = F.array_contains("active", F.col("month")), F.array_contains("active", F.col("month") - 1)
    first = F.col("month") == F.element_at("active", 1)
    count = lambda condition: F.sum(F.when(condition, F.col("players")).otherwise(0))
    by_month = moves.groupBy("month", "country_name").agg(
        count(now).alias("active"), count(now & before).alias("kept"), count(first).alias("new_players"),
        count(now & ~before & ~first).alias("returned"), count(~now).alias("lost"),
    )
    # One row a month and country is left here.
    latest = F.max(F.when(F.col("active") > 0, F.col("month"))).over(Window.partitionBy())
    kept = by_month.withColumn("latest", latest).where("month <= latest")
    text = F.format_string("%04d%02d", F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"))
    return kept.select(
        text.alias("month"), "country_name", "active", "kept", "new_players", "returned", "lost",
        (F.col("new_players") + F.col("returned") - F.col("lost")).alias("change"),
    )
