"""Words that repeat periodically: every run of a text, and the text with each run cut to one period.

A run is a stretch of words in which words ``period`` apart are identical, that
no neighbouring word continues, such as "buy now buy now buy now buy now". Its
period is the smallest such distance.

Runs are read off maximal pairs: two equal stretches with different words on
their left and on their right. A pair of length ``l`` at distance ``d`` spans a
run of period ``d`` and length ``l + d``, so nothing has to be extended. Equal
stretches are the intervals of the suffix order in which neighbours share at
least ``l`` words. These intervals form a tree, which is built from the longest
stretches up. Each interval lists its positions, every one in the class of the
word on its left. When intervals join, a position is compared with the nearest
ones of the other interval: the second period of a run is the next place where
the stretch of its first begins, so no pair further apart can be a run's.

A text costs about 100 bytes of memory a word. Null and blank texts have no
words and no runs. Rows are treated one by one, repeated or not, and ids may be
null.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import map_rows, mix, word_hashes


def shortest_stretch(least: int, times: int) -> int:
    """Fewest words that the stretches of a pair share, for runs of ``least`` words and ``times`` periods."""
    return min(max(least - period, (times - 1) * period) for period in range(1, least + 1))


def repeats(hashes: np.ndarray, width: int) -> bool:
    """Whether any ``width`` words in a row occur twice."""
    if len(hashes) <= width:
        return False
    runs = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        runs = mix(runs) + hashes[k : len(hashes) - width + 1 + k]
    runs.sort()
    return bool((runs[1:] == runs[:-1]).any())


def suffix_order(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers in the order of what follows them, and how many words each has in common with the next.

    Ranks by one word are refined to ranks by two, four and more, until all differ.
    """
    end = len(hashes)
    first = np.unique(hashes, return_inverse=True)[1].astype(np.int32)
    ranks = [np.r_[first + 1, np.int32(0)]]
    places = np.arange(end + 1)
    while ranks[-1].max() < end:
        ahead = ranks[-1][np.minimum(places + (1 << len(ranks) - 1), end)]
        ranks.append(np.unique(ranks[-1] * np.int64(end + 1) + ahead, return_inverse=True)[1].astype(np.int32))
    order = np.empty(end + 1, np.int64)
    order[ranks[-1]] = places
    one, other = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        same = (ranks[level][one] == ranks[level][other]).astype(np.int64) << level
        one += same
        other += same
    return order, np.r_[one - order[:-1], 0]


def find_runs(hashes: np.ndarray, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run with ``least`` words and ``times`` periods or more, by start, then period."""
    if times < 3:
        raise ValueError("runs need at least 3 periods")
    stretch = shortest_stretch(least, times)
    if not repeats(hashes, stretch):
        return []
    order, shared = suffix_order(hashes)
    shared[shared < stretch] = 0
    inside = (shared > 0) | np.r_[False, shared[:-1] > 0]
    left = [-1, *np.unique(hashes, return_inverse=True)[1].tolist()]
    found: dict[tuple[int, int], int] = {}

    def joined(one: list[int], other: list[int], length: int) -> list[int]:
        """Positions of two intervals that share ``length`` words and no more; notes the runs between them."""
        few, many = sorted((one, other), key=len)
        for x in few:
            place = bisect_left(many, x)
            for y in many[max(place - 1, 0) : place + 1]:
                distance = abs(x - y)
                if distance * (times - 1) <= length and length + distance >= least and left[x] != left[y]:
                    run = min(x, y), length + distance
                    found[run] = min(distance, found.get(run, distance))
        if few[0] > many[-1]:
            many.extend(few)
        else:
            for x in few:
                insort(many, x)
        return many

    open_intervals: list[tuple[int, list[int]]] = []
    for position, common in zip(order[inside].tolist(), shared[inside].tolist(), strict=True):
        held = [position]
        while open_intervals and open_intervals[-1][0] >= common:
            length, positions = open_intervals.pop()
            held = joined(positions, held, length)
        if common:
            open_intervals.append((common, held))
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(tokens: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, without those that a run holds after its first period."""
    if not runs:
        return b" ".join(tokens)
    change = np.zeros(len(tokens) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(compress(tokens, np.cumsum(change)[:-1] == 0))


def repeated_runs(docs: DataFrame, *, least: int = 6, times: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``runs``, ``collapsed``) of every text.

    ``runs`` is an array of (``start``, ``length``, ``period``) in words, by
    start and period; ``collapsed`` is the text with each run cut to its first
    period.
    """

    def scan(row_key, value: str | None) -> tuple:
        tokens = (value or "").encode().split()
        runs = find_runs(word_hashes(tokens), least, times)
        return row_key, *([r[k] for r in runs] for k in range(3)), without_repeats(tokens, runs).decode()

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = map_rows(rows, scan, f"key {kind}, start array<bigint>, length array<bigint>, period array<bigint>, collapsed string")
    return found.select(F.col("key").alias(key), F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")
