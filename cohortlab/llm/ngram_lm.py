"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

Every training text is counted: words, an end token per text, and pairs of
neighbours (the end token also stands before a text's first word). Counts are
quantised into levels, exact for small counts and about a quarter apart for
large ones. A Bloom filter holds each n-gram once per level up to its own. The
bits of successive levels lie side by side, so that one look at each of an
n-gram's places gives back its count, however large. A false hit can only raise
it slightly.

What absolute discounting takes from the pairs that begin with a word is the
weight of the single-word model after that word. It follows from the number of
different words seen there, which the filter holds like a count, so that the
probabilities of all next words add up to one. The most frequent words have
their exact numbers in every task.

The filter grows with the corpus. It is built in regions on the cluster, and
sent to the tasks at most ``SHARD_BYTES`` at a time: each pass over the texts
looks up what the current shard holds, and the last one adds up the scores.

Null texts count as empty and consist of the end token alone. Rows without an
id are scored like others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import mix, pa_type, staged, word_hashes, words

END = np.uint64(0x5851F42D4C957F2C)
DISCOUNT = 0.6
# Bits of the filter for each bit that is set, so that about two in five are.
ROOM = 2
# Bits set for an n-gram at each level. A false hit, one in 250, raises the count.
PROBES = 6
STRIDE = np.uint64(0xD6E8FEB86659FD93)
# Tokens of the texts for each region of the filter, about.
REGION_ITEMS = 1 << 20
SHARD_BYTES = 256 << 20
# Words whose counts every task holds, at most; the counts of all others are joined.
FREQUENT = 200_000
# Tokens that a task looks up together, and that it counts together.
CHUNK = 1 << 18
COUNT_CHUNK = 1 << 20


def _levels() -> np.ndarray:
    """Smallest count of each level, from level 1 on."""
    steps = [1]
    while steps[-1] < 1 << 60:
        steps.append(max(steps[-1] + 1, steps[-1] * 5 // 4))
    return np.array(steps)


LEVELS = _levels()
# What a level stands for; level 0 for an absent n-gram.
VALUES = np.r_[0.0, np.sqrt(LEVELS[:-1] * (LEVELS[1:] - 1.0)), float(LEVELS[-1])]
# Bits after the last place of a region.
TAIL = len(LEVELS) // 64 * 64 + 128


@dataclass
class NgramModel:
    """``counts``: (``gram``, ``n``) of all tokens.

    ``followers``: (``gram``, ``n``, ``paired``), the number of different tokens
    after a token, whose hash is one less, and the sum of its pairs' counts as
    the filter gives them back; ``regions``: (``region``, ``bits``) of the filter,
    twice ``region_count``, as followers have regions of their own.
    """

    counts: DataFrame
    followers: DataFrame
    regions: DataFrame
    region_count: int
    filter_bytes: int
    tokens: int
    vocabulary: int


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, whose lowest two bits are 0, and the number of tokens of each text."""
    each = [np.r_[word_hashes(words(t)), END] for t in texts]
    return np.concatenate(each) & ~np.uint64(3), np.array([len(x) for x in each])


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbours, from the first and the upper half of the second; its second lowest bit is 1."""
    return mix(first * np.uint64(3) + second) | np.uint64(2)


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, pairs of each with the one before it, and the number of tokens of each text."""
    tokens, sizes = _tokens(texts)
    # The token before a text's first word is the end of the text before it, which is the same for all texts.
    return tokens, _pair(np.roll(tokens, 1), tokens >> np.uint64(32)), sizes


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    """Rows of ``batches`` in lists of about ``size`` tokens; the last column is the text."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            rows.append(tuple(v.as_py() for v in row))
            held += 1 + len(rows[-1][-1] or "") // 6
            if held >= size:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def train(docs: DataFrame, *, text: str = "text") -> NgramModel:
    """Count all texts of ``docs`` and build the filter.

    Each task counts its texts and sends what it found to the regions of the
    filter, packed by region. There the counts are added up and the region is
    filled, so that pairs are shuffled once and stored nowhere else.
    """
    length = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    region_count = 1 + length // (6 * REGION_ITEMS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in _chunks(batches, CHUNK):
            held.append(_tokens([r[-1] for r in rows])[0])
            size += len(held[-1])
            if size >= COUNT_CHUNK:
                yield _packed(np.concatenate(held), region_count)
                held, size = [], 0
        if held:
            yield _packed(np.concatenate(held), region_count)

    parts = docs.select(text).mapInArrow(count, "region int, first binary, n binary, second binary, times binary")
    filled = staged(parts.groupBy("region").applyInArrow(_counted, "region int, bits binary, gram long, n long, paired double"), "ngram_counts")
    counts = filled.where(F.col("gram").bitwiseAND(3) == 0).select("gram", "n")
    followers = filled.where(F.col("gram").bitwiseAND(3) == 1).groupBy("gram").agg(F.sum("n").alias("n"), F.sum("paired").alias("paired"))
    followers = staged(followers, "ngram_followers")
    place = (F.shiftrightunsigned(F.shiftrightunsigned("gram", 32) * region_count, 32) + region_count).cast("int")
    more = staged(followers.select("gram", "n", place.alias("region")).groupBy("region").applyInArrow(_followed, "region int, bits binary"), "ngram_filter")
    regions = filled.where("bits is not null").select("region", "bits").union(more)
    size = regions.agg(F.sum(F.octet_length("bits").cast("long"))).first()[0] or 0
    sums = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("vocabulary")).first()
    return NgramModel(counts, followers, regions, region_count, size, sums.tokens or 0, sums.vocabulary)


def _region(gram: np.ndarray, region_count: int) -> np.ndarray:
    """Region of the filter that holds each gram; the second half of them is for followers.

    Regions follow the order of the grams, so that looking up sorted grams reads one region after another.
    """
    return (((gram >> np.uint64(32)) * np.uint64(region_count)) >> np.uint64(32)).astype(np.int64) + region_count * (gram & np.uint64(3) == 1)


def _packed(tokens: np.ndarray, region_count: int) -> pa.RecordBatch:
    """Counts of tokens and pairs, two rows for each region.

    ``tokens`` are whole texts. A row of tokens has their hashes and counts in
    ``first`` and ``n``. A row of pairs has each first token once, the number of
    its pairs, and for each pair the upper half of the second token and a count.
    """
    word, place, n = np.unique(tokens, return_inverse=True, return_counts=True)
    pair, times = np.unique(np.roll(place, 1) * len(word) + place, return_counts=True)
    first, second = word[pair // len(word)], word[pair % len(word)] >> np.uint64(32)
    rows = []

    region = _region(word, region_count)
    order = np.argsort(region, kind="stable")
    region, word, n = region[order], word[order], n[order].astype(np.uint32)
    bounds = np.r_[np.flatnonzero(np.diff(region, prepend=-1)), len(region)]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        rows.append((region[a], word[a:b].tobytes(), n[a:b].tobytes(), None, None))

    region = _region(_pair(first, second), region_count)
    order = np.argsort(region, kind="stable")
    region, first, second, times = region[order], first[order], second[order].astype(np.uint32), times[order].astype(np.uint32)
    new = np.flatnonzero(np.r_[True, (region[1:] != region[:-1]) | (first[1:] != first[:-1])])
    first, n = first[new], np.diff(new, append=len(region)).astype(np.uint32)
    bounds = np.r_[np.flatnonzero(np.diff(region, prepend=-1)), len(region)]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        c, d = np.searchsorted(new, (a, b))
        rows.append((region[a], first[c:d].tobytes(), n[c:d].tobytes(), second[a:b].tobytes(), times[a:b].tobytes()))
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["region", "first", "n", "second", "times"])


def _counted(key: tuple, group: pa.Table) -> pa.Table:
    """One region of the filter, then the counts of its tokens, and what its pairs say about the followers of tokens."""
    single = group["second"].is_null()

    def joined(rows: pa.Table, column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(v.as_py() for v in rows[column]), kind)

    def added(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gram, at, place = np.unique(gram, return_index=True, return_inverse=True)
        return gram, np.bincount(place, n, len(gram)).astype(np.int64), at

    rows = group.filter(single)
    word, n, _ = added(joined(rows, "first", np.uint64), joined(rows, "n", np.uint32))
    rows = group.filter(pc.invert(single))
    first = np.repeat(joined(rows, "first", np.uint64), joined(rows, "n", np.uint32))
    pair, times, at = added(_pair(first, joined(rows, "second", np.uint32).astype(np.uint64)), joined(rows, "times", np.uint32))
    first, place, followers = np.unique(first[at], return_inverse=True, return_counts=True)
    paired = np.bincount(place, VALUES[np.searchsorted(LEVELS, times, side="right")], len(first))

    bits = _fill(np.r_[word, pair], np.r_[n, times])
    size = len(word) + len(first)
    return pa.table({
        "region": pa.array(np.full(1 + size, key[0].as_py()), pa.int32()),
        "bits": pa.array([bits] + [None] * size, pa.binary()),
        "gram": pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(np.r_[word, first + np.uint64(1)].view(np.int64))]),
        "n": pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(np.r_[n, followers])]),
        "paired": pa.concat_arrays([pa.nulls(1 + len(word), pa.float64()), pa.array(paired, pa.float64())]),
    })


def _followed(key: tuple, group: pa.Table) -> pa.Table:
    """One region of the filter that holds how many followers tokens have."""
    bits = _fill(np.asarray(group["gram"]).view(np.uint64), np.asarray(group["n"]))
    return pa.table({"region": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([bits], pa.binary())})


def _fill(gram: np.ndarray, n: np.ndarray) -> bytes:
    """Bits that hold each gram at every level up to its own.

    They end with room for the levels of grams placed last, and for the word read after those.
    """
    level = np.searchsorted(LEVELS, n, side="right")
    size = ROOM * PROBES * int(level.sum()) // 64 * 64 + 64
    bits = np.zeros(size + TAIL, bool)
    order = np.argsort(-level)
    # Number of grams at each level or above, which come first.
    held = np.cumsum(np.bincount(level)[::-1])[::-1]
    for place in _places(gram[order], np.uint64(size)):
        for step in range(1, len(held)):
            bits[place[: held[step]] + np.uint64(step - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _places(gram: np.ndarray, size: np.uint64 | np.ndarray) -> Iterator[np.ndarray]:
    """Bits of each gram at level 1, one probe after another; those of the next levels follow them."""
    hashed = mix(gram + np.uint64(0x9E3779B97F4A7C15))
    stride = hashed * STRIDE | np.uint64(1)
    for _ in range(PROBES):
        yield ((hashed >> np.uint64(32)) * size) >> np.uint64(32)
        hashed = hashed + stride


class Shard:
    """Some regions of the filter, laid end to end."""

    def __init__(self, regions: list[int], bits: Iterable[bytes], region_count: int):
        held, sizes = bytearray(), []
        for part in bits:
            held += part
            sizes.append(len(part))
        lengths = np.array(sizes, np.int64)
        self.region_count = region_count
        self.start = np.full(2 * region_count, -1, np.int64)
        self.size = np.zeros(2 * region_count, np.uint64)
        self.start[regions] = 8 * (np.cumsum(lengths) - lengths)
        self.size[regions] = 8 * lengths - TAIL
        self.bits = np.frombuffer(held, np.uint64)

    def look_up(self, gram: np.ndarray) -> np.ndarray:
        """Level of each gram in the filter; 0 for those that it, or this shard of it, does not hold."""
        level = np.zeros(len(gram), np.uint8)
        region = _region(gram, self.region_count)
        active = np.flatnonzero(self.start[region] >= 0)
        gram, start, size = gram[active], self.start[region[active]].astype(np.uint64), self.size[region[active]]
        for _ in range(0, len(LEVELS), 64):
            held = np.full(len(active), ~np.uint64(0))
            for place in _places(gram, size):
                held &= self._read(start + place)
            level[active] += np.bitwise_count(held & ~(held + np.uint64(1)))
            # The few whose levels fill a word have more in the next one.
            more = held == ~np.uint64(0)
            active, gram, start, size = active[more], gram[more], start[more] + np.uint64(64), size[more]
        return np.minimum(level, len(LEVELS)).astype(np.uint8)

    def _read(self, place: np.ndarray) -> np.ndarray:
        """The 64 bits from each place on."""
        word, skipped = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        return self.bits[word] >> skipped | self.bits[word + 1] << np.uint64(1) << (np.uint64(63) - skipped)


def score(docs: DataFrame, model: NgramModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_tokens``, ``n_known``, ``base_score``, ``score``): log10 probabilities of every text.

    ``base_score`` comes from the exact counts of single tokens, each half a
    count higher; ``score`` from the model.
    """
    spark = docs.sparkSession
    shards = 1 + model.filter_bytes // SHARD_BYTES
    shared = spark.sparkContext.broadcast((*_frequent(model), model.tokens, model.vocabulary))

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.lit(None).cast("binary").alias("levels"), F.col(text).alias("text"))
    for number in range(shards):
        shard = spark.sparkContext.broadcast(_fetched(model.regions.where(F.col("region") % shards == number), model.region_count))
        if number < shards - 1:
            rows = staged(rows.mapInArrow(_looked_up(shard, pa_type(kind)), f"key {kind}, levels binary, text string"), "ngram_levels")
            shard.destroy()
    schema = f"key {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>, times array<long>"
    scored = staged(rows.mapInArrow(_scored(shard, shared, pa_type(kind)), schema).withColumn("row", F.monotonically_increasing_id()), "ngram_scores")
    # The scores are written, so that executors need not keep the filter any longer.
    shard.destroy()
    shared.destroy()

    # Rare words: join their counts, whatever their number.
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("gram"), F.col("r.times").alias("times"))
    counted = rare.join(model.counts, "gram", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
    sums = counted.groupBy("row").agg(F.sum(F.col("times") * log).alias("rest"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"))
    return scored.join(sums, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score",
    )


def _fetched(regions: DataFrame, region_count: int) -> Shard:
    """A shard of these regions, fetched a few at a time, so that the driver never holds it twice."""
    found: list[int] = []

    def bits() -> Iterator[bytes]:
        for row in regions.coalesce(8).toLocalIterator():
            found.append(row.region)
            yield row.bits

    return Shard(found, bits(), region_count)


def _frequent(model: NgramModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes (sorted), counts, numbers of followers and sums of pairs of the most frequent tokens, ``FREQUENT`` at most."""
    single = model.counts
    step = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in single.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > FREQUENT:
            break
        least = row.step
    chosen = single.where(step >= least if least is not None else F.lit(False))
    followers = model.followers.select((F.col("gram") - 1).alias("gram"), F.col("n").alias("followers"), "paired")
    table = chosen.join(followers, "gram").toArrow()
    gram = np.asarray(table["gram"]).view(np.uint64)
    order = np.argsort(gram)
    return gram[order], *(np.asarray(table[c])[order] for c in ("n", "followers", "paired"))


def _distinct(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``x``, sorted, and the place of each value among them."""
    order = np.argsort(x)
    ordered = x[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    place = np.empty(len(x), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def _count_of(tokens: np.ndarray, names: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Number ``n`` of each distinct token among the frequent ones, 0 for others."""
    if not len(names):
        return np.zeros(len(tokens), n.dtype)
    place = np.minimum(np.searchsorted(names, tokens), len(names) - 1)
    return np.where(names[place] == tokens, n[place], 0)


def _levels_of(rows: list[tuple], shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, sizes of the texts, and the levels of all tokens, of pairs and of the tokens' followers, a row each."""
    tokens, pairs, sizes = grams([r[-1] for r in rows])
    (token, at), (pair, pair_at) = _distinct(tokens), _distinct(pairs)
    found = np.stack([shard.look_up(token)[at], shard.look_up(pair)[pair_at], shard.look_up(token + np.uint64(1))[at]])
    if rows[0][1] is not None:
        earlier = [np.frombuffer(r[1], np.uint8).reshape(3, -1) for r in rows]
        found = np.maximum(found, np.concatenate(earlier, axis=1))
    return tokens, sizes, found


def _looked_up(shard, keys: pa.DataType):
    def run(batches):
        # This process may have counted before, which leaves much free memory with Arrow.
        pa.default_memory_pool().release_unused()
        held = shard.value
        for rows in _chunks(batches, CHUNK):
            _, sizes, found = _levels_of(rows, held)
            parts = np.split(found, np.cumsum(sizes)[:-1], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], keys), pa.array([p.tobytes() for p in parts], pa.binary()), pa.array([r[2] for r in rows], pa.string())],
                ["key", "levels", "text"],
            )

    return run


def chances(sizes: np.ndarray, found: np.ndarray, count: np.ndarray, followers: np.ndarray, paired: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Probability of each token after the one before it.

    ``found`` are levels; the other arrays come from the table of frequent tokens and are 0 for others.
    Every token that was counted has followers. One without any is unseen, even
    if the filter seems to hold it, and says nothing about the next.
    """
    single, pair, after = VALUES[found]
    before, after = np.where(count > 0, paired, single), np.where(count > 0, followers, after)
    single = np.where(count > 0, count, single)
    # A text's first word follows an end token, of which there is one a text.
    place = np.arange(-1, len(single) - 1)
    place[np.cumsum(sizes) - sizes] = np.cumsum(sizes) - 1
    before, after = before[place], after[place]
    alone = (single + 0.5) / (total + 0.5 * (vocabulary + 1))
    return np.where((before > 0) & (after > 0), (np.maximum(pair - DISCOUNT, 0) + DISCOUNT * after * alone) / np.maximum(before, 1), alone)


def _scored(shard, shared, keys: pa.DataType):
    def run(batches):
        # This process may have counted before, which leaves much free memory with Arrow.
        pa.default_memory_pool().release_unused()
        held = shard.value
        names, *exact, total, vocabulary = shared.value
        below = total + 0.5 * (vocabulary + 1)
        for rows in _chunks(batches, CHUNK):
            tokens, sizes, found = _levels_of(rows, held)
            owner = np.repeat(np.arange(len(rows)), sizes)
            token, at = _distinct(tokens)
            count, after, paired = (_count_of(token, names, n)[at] for n in exact)
            chance = chances(sizes, found, count, after, paired, total, vocabulary)
            score = np.bincount(owner, np.log10(np.minimum(chance, 1.0)), len(rows))

            known = count > 0
            base = np.bincount(owner[known], np.log10((count[known] + 0.5) / below), len(rows))
            rest = tokens[~known]
            bounds = np.r_[0, np.cumsum(np.bincount(owner[~known], minlength=len(rows)))]
            rare = [np.unique(rest[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], keys), pa.array(sizes), pa.array(np.bincount(owner[known], minlength=len(rows))), pa.array(base), pa.array(score),
                    pa.array([g.view(np.int64) for g, _ in rare], pa.list_(pa.int64())), pa.array([t for _, t in rare], pa.list_(pa.int64())),
                ],
                ["key", "n_tokens", "n_known", "base_score", "score", "rare", "times"],
            )

    return run
