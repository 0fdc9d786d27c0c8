"""Packing tokenized documents into training sequences of one length, with little padding.

Documents longer than a sequence give full sequences and a rest. The rests are
packed as a cutting-stock problem. Their lengths, rounded up to a few hundred
classes, form a histogram; a pattern says how many pieces of each class share a
sequence. A linear program chooses how often to use each pattern. It starts with
patterns filled to the brim one after another and takes in new ones as long as
they save sequences: the program's prices say what a piece of each class is
worth, and a knapsack program over the length finds the pattern worth most.
Frequencies are rounded down, and more filled patterns take what is left.

Only the histogram, whose size does not depend on the data, is solved on the
driver. On the cluster, the pieces of a class are numbered, and their number
says which pattern, sequence and place is theirs.

Sequences have ``capacity`` tokens or a power of two, which trains without
padding too. One that stays emptier than a 32nd, of which there are few, is
therefore cut into powers of two.

Null texts count as empty and consist of the end token. Rows with the same id
are packed one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm import byte_bpe
from cohortlab.llm.text import staged

# Classes of piece lengths, at most.
CLASSES = 512
# The linear program stops within this share of its lower bound.
GAP = 5e-4
ID_BYTES = 4


def token_pieces(docs: DataFrame, capacity: int, end: int, rank_file: str | None = None, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``doc_tokens``, ``start``, ``length``, ``ids``): each document's ids, cut after every ``capacity``."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), rank_file, key="key")
    ids = F.concat("token_ids", F.lit(end.to_bytes(ID_BYTES, "little")))
    n_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    whole = coded.select("key", ids.alias("ids")).withColumn("doc_tokens", n_tokens)
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(capacity).cast("long"))
    cut = F.substring("ids", (ID_BYTES * F.col("start") + 1).cast("int"), F.lit(ID_BYTES * capacity))
    parts = whole.select("key", "doc_tokens", "ids", F.explode(starts).alias("start"))
    return parts.select("key", "doc_tokens", "start", F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")).alias("length"), cut.alias("ids"))


def best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """How many pieces of each size make up the most valuable pattern that fits into ``room``."""
    best = np.zeros(room + 1)
    choice = np.full(room + 1, -1)
    for filled in range(1, room + 1):
        fit = np.searchsorted(sizes, filled, side="right")
        best[filled] = best[filled - 1]
        if fit:
            value = worth[:fit] + best[filled - sizes[:fit]]
            top = int(value.argmax())
            if value[top] > best[filled] + 1e-12:
                best[filled], choice[filled] = value[top], top
    pattern = np.zeros(len(sizes), np.int64)
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def fullest_pattern(sizes: np.ndarray, left: np.ndarray, room: int) -> np.ndarray:
    """The largest piece left and those that fill the rest of ``room`` best, larger ones first."""
    pattern = np.zeros(len(sizes), np.int64)
    first = int(np.flatnonzero(left)[-1])
    pattern[first] = 1
    room -= int(sizes[first])
    # Bit n says that some pieces looked at so far fill n.
    reached, steps = 1, []
    full = (1 << (room + 1)) - 1
    for k in np.flatnonzero(left)[::-1].tolist():
        size, count = int(sizes[k]), int(left[k] - pattern[k])
        for _ in range(min(count, room // size)):
            more = (reached | reached << size) & full
            if more == reached:
                break
            steps.append((k, size, reached))
            reached = more
        if reached >> room:
            break
    fill = reached.bit_length() - 1
    for k, size, before in reversed(steps):
        if not before >> fill & 1:
            pattern[k] += 1
            fill -= size
    return pattern


def filled_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> Iterator[tuple[np.ndarray, int]]:
    """Patterns that use up ``demand`` one after another, and how often each can follow."""
    left = demand.astype(np.int64)
    while left.any():
        pattern = fullest_pattern(sizes, left, room)
        needed = pattern > 0
        times = int((left[needed] // pattern[needed]).min())
        left -= pattern * times
        yield pattern, times


def pattern_program(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a row) and how often to use each, so that all ``demand`` is met by the fewest sequences."""
    known = np.array([pattern for pattern, _ in filled_patterns(sizes, demand, room)])
    patterns = np.diag(room // sizes)
    inverse = np.diag(1.0 / (room // sizes))
    used = inverse @ demand
    # No plan needs fewer sequences than the pieces fill.
    while used.sum() > (1 + GAP) * (sizes @ demand) / room:
        prices = inverse.sum(axis=0)
        worth = known @ prices
        pattern = known[worth.argmax()]
        if worth.max() <= 1 + GAP:
            pattern = best_pattern(prices, sizes, room)
            # Prices divided by the best value are a solution of the dual program, so they bound the result from below.
            if prices @ pattern <= 1 + GAP:
                break
        change = inverse @ pattern
        limits = np.full(len(used), np.inf)
        np.divide(used, change, out=limits, where=change > 1e-9)
        out = int(limits.argmin())
        used = used - limits[out] * change
        used[out] = limits[out]
        patterns[out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        np.maximum(used, 0, out=used)
    return patterns, used


@dataclass
class Plan:
    """Patterns in use: pieces of each class, and the number of sequences that follow each."""

    sizes: np.ndarray
    patterns: list[np.ndarray]
    times: list[int]


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> Plan:
    """Whole numbers of patterns that hold exactly ``demand`` pieces of each of the (ascending) ``sizes``."""
    left = demand.astype(np.int64)
    chosen: list[tuple[np.ndarray, int]] = []
    if len(sizes):
        for pattern, count in zip(*pattern_program(sizes, left, room), strict=True):
            # A pattern may hold more pieces of a class than are left.
            needed = pattern > 0
            times = min(int(count + 1e-6), int((left[needed] // pattern[needed]).min()))
            left -= pattern * times
            chosen.append((pattern, times))
        chosen.extend(filled_patterns(sizes, left, room))
    chosen = [(pattern, times) for pattern, times in chosen if times]
    return Plan(sizes, [p for p, _ in chosen], [t for _, t in chosen])


def _slots(plan: Plan) -> Iterator[tuple[int, int, int, int, int]]:
    """(class, first rank, pieces a sequence, sequences, first sequence): which pieces of a class each pattern takes."""
    taken, sequence = np.zeros(len(plan.sizes), np.int64), 0
    for pattern, times in zip(plan.patterns, plan.times, strict=True):
        for k in np.flatnonzero(pattern).tolist():
            yield int(plan.sizes[k]), int(taken[k]), int(pattern[k]), times, sequence
            taken[k] += pattern[k] * times
        sequence += times


def packed_sequences(docs: DataFrame, *, capacity: int = 2048, end: int = 1, rank_file: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``doc_tokens``, ``start``, ``length``, ``token_ids``, ``sequence_id``, ``offset``), one row a piece.

    ``start`` is a piece's place in its document, ``offset`` its place in the
    sequence; ``token_ids`` are little-endian unsigned 32-bit integers. Every
    document ends with the id ``end``.
    """
    spark = docs.sparkSession
    grain = -(-capacity // CLASSES)
    room = capacity // grain
    pieces = token_pieces(docs, capacity, end, rank_file, key=key, text=text).withColumn("piece", F.monotonically_increasing_id())
    pieces = staged(pieces, "token_pieces")
    # A piece that fills a sequence may be longer than the classes in it; all others are rounded up.
    size = F.least(F.ceil(F.col("length") / grain), F.lit(room)).cast("int")
    ranked = pieces.select("piece", "length", size.alias("size"), F.shiftright("piece", 33).alias("part"))
    counts = ranked.groupBy("size", "part").count()
    histogram = sorted(counts.groupBy("size").agg(F.sum("count")).collect())
    plan = plan_patterns(np.array([h[0] for h in histogram], np.int64), np.array([h[1] for h in histogram], np.int64), room)

    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    slots = spark.createDataFrame(list(_slots(plan)), "size int, first long, each long, times long, sequence long")
    slots = slots.groupBy("size").agg(F.collect_list(F.struct("first", "each", "times", "sequence")).alias("slots"))
    number = F.row_number().over(Window.partitionBy("size", "part").orderBy("piece")) - 1
    ranked = ranked.withColumn("number", number).join(parts, ["size", "part"]).join(slots, "size")
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("number"))
    slot = F.filter("slots", lambda s: (F.col("rank") >= s["first"]) & (F.col("rank") < s["first"] + s["each"] * s["times"]))[0]
    ranked = ranked.withColumn("slot", slot).withColumn("within", F.col("rank") - F.col("slot.first"))
    sequence = F.col("slot.sequence") + F.floor(F.col("within") / F.col("slot.each"))
    placed = ranked.select("piece", "length", "size", "within", sequence.alias("sequence"))

    whole = Window.partitionBy("sequence")
    ordered = whole.orderBy(F.desc("size"), "within").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("piece", "sequence", "length", F.coalesce(F.sum("length").over(ordered), F.lit(0)).alias("offset"), F.sum("length").over(whole).alias("filled"))
    placed = placed.select("piece", F.explode(_cuts(capacity)).alias("c")).select("piece", "c.*")
    joined = pieces.join(placed, "piece").withColumn("ids", F.substring("ids", (ID_BYTES * F.col("skip") + 1).cast("int"), (ID_BYTES * F.col("take")).cast("int")))
    return joined.select(
        F.col("key").alias(key), "doc_tokens", (F.col("start") + F.col("skip")).alias("start"), F.col("take").alias("length"),
        F.col("ids").alias("token_ids"), "sequence_id", F.col("at").alias("offset"),
    )


def _cuts(capacity: int):
    """What becomes of a piece: itself, or its shares of the powers of two into which an emptier sequence is cut."""
    powers = [1 << k for k in reversed(range(capacity.bit_length()))]
    names = len(powers) + 1
    one = F.struct(
        F.lit(0).cast("long").alias("skip"), F.col("length").alias("take"), (F.col("sequence") * names).alias("sequence_id"), F.col("offset").alias("at")
    )

    def share(number: int, power: int):
        begin = F.col("filled") - F.col("filled") % (2 * power)
        first = F.greatest(F.col("offset"), begin)
        take = F.least(F.col("offset") + F.col("length"), begin + power) - first
        part = F.struct((first - F.col("offset")).alias("skip"), take.alias("take"), (F.col("sequence") * names + number + 1).alias("sequence_id"), (first - begin).alias("at"))
        return F.when((F.col("filled") % (2 * power) >= power) & (take > 0), part)

    shares = F.array_compact(F.array(*[share(k, p) for k, p in enumerate(powers)]))
    return F.when((capacity - F.col("filled")) * 32 <= capacity, F.array(one)).otherwise(shares)
