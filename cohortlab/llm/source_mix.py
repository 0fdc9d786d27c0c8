"""Mixing sources to target weights along a curriculum that changes over training.

Every source has a weight schedule: weights at some points of training time, 0
to 1, and straight lines between them. The schedule's integral is the source's
share of all tokens; its normalised running integral is the token demand up to
a time. A source's documents form one stream in hash order. A document that
begins at token offset ``x`` of the stream is trained on when the source's
demand reaches ``x``, so inverting the demand gives its position, and sorting
by position gives the training order.

Sizes are word counts, null texts have size 0. A null source is a source of
its own. Repeated rows are documents of their own. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.text import WORD_PATTERN
from cohortlab.session import materialize

# Running sums over a source go through this many hash slots, so that no task sorts a whole source.
SLOTS = 4096

# (time, weights of the sources in turn). Over all of training they come to 5, 2 and 1: the
# first half is steady, then the mix moves towards the sources of less weight.
SCHEDULE = ((0.0, (5.5, 1.75, 0.75)), (0.5, (5.5, 1.75, 0.75)), (1.0, (3.5, 2.75, 1.75)))


def document_sizes(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(``doc_id``, ``source``, ``size``): the number of words in each text."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), size.alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """Words to take from each source.

    Sources in code-point order (null last) get ``weights`` in turn and share
    ``total`` times all words by weight. A source gives at most ``most`` times
    its own words; what is above goes to the others by weight, until none is
    above. Returns ``source``, ``rank``, ``weight``, ``source_size``,
    ``target``.
    """
    spark = sizes.sparkSession
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = by_source.orderBy(F.col("source").asc_nulls_last())
    kind = sizes.schema["source"].dataType.simpleString()
    ranked = spark.createDataFrame(
        ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], x[0][1], x[1])), f"source {kind}, source_size long, rank long"
    )
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int"))
    table = materialize(ranked.select("*", weight.alias("weight"), (F.col("source_size") * float(most)).alias("cap")))
    wanted = (table.agg(F.sum("source_size")).first()[0] or 0) * float(total)
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("cap")
        capped, open_weight = table.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (wanted - (capped or 0.0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    target = F.least(F.col("weight") * level, F.col("cap")) if level else F.lit(0.0)
    return table.select("source", "rank", "weight", "source_size", target.alias("target"))


def mix_sources(
    sizes: DataFrame, *, schedule: Sequence[tuple[float, Sequence[float]]] = SCHEDULE, total: float = 1.5, most: float = 2.0
) -> DataFrame:
    """What the mix takes from each document, and when, in training order.

    ``sizes`` is (``doc_id``, ``source``, ``size``). A source's stream repeats
    until its target is met: ``taken`` counts a document's words in the part
    that is used, so targets are met to the word. ``schedule`` has the weights at
    times from 0 to 1, for the sources in turn.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``taken`` and ``positions`` (one in [0, 1] for each time the document is
    used), sorted by the first position; documents without one come last. The
    order depends on ids and sizes only, so reruns agree.
    """
    demands = [demand([time for time, _ in schedule], weights) for weights in zip(*(w for _, w in schedule), strict=True)]
    targets = source_targets(sizes, [stretches[-1].reached for stretches in demands], total, most)
    docs = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    draw = F.xxhash64(F.lit("stream"), F.col("doc_id"))
    docs = docs.withColumn("draw", draw).withColumn("slot", F.pmod(F.col("draw"), F.lit(SLOTS)))
    slots = docs.groupBy("rank", "slot").agg(F.sum("size").alias("slot_size"))
    before = Window.partitionBy("rank").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("rank", "slot", F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("slot_start"))
    within = Window.partitionBy("rank", "slot").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("slot_offset", F.coalesce(F.sum("size").over(within), F.lit(0))).join(slots, ["rank", "slot"])

    start, whole = F.col("slot_start") + F.col("slot_offset"), F.greatest(F.col("source_size"), F.lit(1))
    goal = F.round("target").cast("long")
    rounds, rest = F.floor(goal / whole), goal % whole
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest - start, F.col("size")))
    uses = F.when(F.col("size") > 0, rounds + (rest > start).cast("long")).otherwise(0)
    docs = docs.select("*", taken.cast("long").alias("taken"), uses.alias("uses"), start.alias("start"))
    positions = F.transform(
        F.when(F.col("uses") > 0, F.sequence(F.lit(0), (F.col("uses") - 1).cast("int"))).otherwise(F.array().cast("array<int>")),
        lambda use: position((use * F.col("source_size") + F.col("start")) / F.col("target"), F.col("rank"), demands),
    )
    mixed = docs.select("doc_id", "source", "size", "source_size", "target", "taken", positions.alias("positions"))
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


class Stretch(NamedTuple):
    """Part of a schedule in which the weight runs straight: from ``weight`` at ``begin``, by ``slope``.

    ``before`` and ``reached`` are the demand up to its begin and its end.
    """

    begin: float
    weight: float
    slope: float
    before: float
    reached: float


def demand(times: Sequence[float], weights: Sequence[float]) -> list[Stretch]:
    """Running integral of the weights of one source."""
    if times[0] != 0 or times[-1] != 1 or any(a >= b for a, b in pairwise(times)) or min(weights) < 0:
        raise ValueError("a schedule needs rising times from 0 to 1 and no negative weights")
    stretches, before = [], 0.0
    for (begin, first), (end, last) in pairwise(zip(times, weights, strict=True)):
        reached = before + (end - begin) * (first + last) / 2
        stretches.append(Stretch(float(begin), float(first), (last - first) / (end - begin), before, reached))
        before = reached
    return stretches


def position(share: Column, rank: Column, demands: Sequence[Sequence[Stretch]]) -> Column:
    """Time at which the source of this rank has met ``share`` of its demand."""

    def inverse(stretches: Sequence[Stretch]) -> Column:
        wanted = F.least(share, F.lit(1.0)) * F.lit(stretches[-1].reached)
        time = F.lit(1.0)
        for s in reversed(stretches):
            # weight * t + slope / 2 * t * t = wanted - before, solved so that a slope of 0 needs no case of its own.
            rest = F.greatest(wanted - s.before, F.lit(0.0))
            root = F.sqrt(F.greatest(F.lit(s.weight**2) + 2 * s.slope * rest, F.lit(0.0)))
            within = F.when(rest > 0, 2 * rest / (s.weight + root)).otherwise(0.0)
            time = F.when(wanted < s.reached, s.begin + within).otherwise(time)
        return F.least(time, F.lit(1.0))

    chosen = inverse(demands[0])
    for number, stretches in enumerate(demands[1:], 1):
        chosen = F.when(rank % len(demands) == number, inverse(stretches)).otherwise(chosen)
    return chosen


def training_order(docs: DataFrame, mixed: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` as the mix uses them, sorted by position; a document used twice comes twice."""
    uses = mixed.where(F.size("positions") > 0).groupBy("doc_id").agg(F.first("positions").alias("__positions"))
    chosen = docs.join(uses.withColumnRenamed("doc_id", "__key"), F.col(key).eqNullSafe(F.col("__key")))
    placed = chosen.select(*[docs[c] for c in docs.columns], F.explode("__positions").alias("__position"))
    return placed.orderBy("__position", key).drop("__position")
