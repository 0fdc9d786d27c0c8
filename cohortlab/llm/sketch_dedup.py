"""Near-duplicate documents: fast similarity sketches, banding and exact confirmation.

A document's set is the distinct runs of ``width`` words. Its sketch has one
coordinate per bin. In each round every set element is hashed to a bin and a
value, and a bin keeps its smallest value from the earliest round; once every
bin is filled, later rounds can change nothing. After as many rounds as bins,
round ``i`` puts all elements into bin ``i``, so every bin is filled at the
latest then. Two sketches agree in a coordinate with a probability equal to
the Jaccard similarity of the sets, sharply concentrated because elements
fall into bins without replacement.

Documents with the same set are copies and stand behind the smallest id among
them. Sketches are cut into bands; documents that agree in a band are
candidates. Candidates are grouped, and in each group all full sets are
compared in tasks of bounded size, without listing pairs. 24 bands of 4 coordinates miss a
pair at similarity 0.8 about three times in a million.

Null and blank texts have an empty set and are linked with nothing. Rows that
repeat an id with one text are copies. A null id has no component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import candidate_groups, connected_components, in_parts, smallest_linked
from cohortlab.llm.text import map_rows, mix, shingles, staged, word_hashes, words

BANDS = 24
BAND_SIZE = 4
# Texts compared at a time, at most twice as many.
PART = 1024
# Elements in no more sets than this are counted pair by pair.
FEW = 6
# Texts whose similarities to all others are looked at together.
ROWS = 128


def sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """One coordinate per bin for a non-empty set of 64-bit hashes."""
    unfilled = np.uint64(np.iinfo(np.uint64).max)
    out = np.full(bins, unfilled)
    for turn in range(2 * bins):
        hashed = mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        value = (np.uint64(turn) << np.uint64(48)) | (hashed >> np.uint64(16))
        if turn < bins:
            np.minimum.at(out, (hashed & np.uint64(0xFFFF)) * np.uint64(bins) >> np.uint64(16), value)
        else:
            out[turn - bins] = min(out[turn - bins], value.min())
        if not (out == unfilled).any():
            break
    return out


def band_hashes(coordinates: np.ndarray, size: int) -> list[int]:
    """A signed 64-bit hash of each run of ``size`` coordinates and of its place."""
    rows = coordinates.reshape(-1, size)
    hashed = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for column in rows.T:
        hashed = mix(hashed + column)
    return hashed.view(np.int64).tolist()


def sketched(docs: DataFrame, width: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, ``n_shingles``, ``content``, ``bands``): set size, a 128-bit digest of the set, and band hashes."""

    def row(row_key, value: str | None) -> tuple:
        elements = shingles(word_hashes(words(value)), width)
        if not len(elements):
            return row_key, 0, None, []
        return row_key, len(elements), xxhash.xxh3_128_digest(elements.tobytes()), band_hashes(sketch(elements, BANDS * BAND_SIZE), BAND_SIZE)

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_rows(rows, row, "id bigint, n_shingles bigint, content binary, bands array<bigint>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets.

    Elements in few sets add up pair by pair; those in many sets form a 0/1
    matrix whose product with itself counts them all at once.
    """
    size = len(sets)
    owner = np.repeat(np.arange(size), [len(s) for s in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    owner = owner[order]
    starts = np.flatnonzero(np.r_[True, np.diff(elements[order]) != 0])
    counts = np.diff(np.r_[starts, len(owner)])
    common = np.zeros(size * size, np.float32)
    for count in range(2, FEW + 1):
        rows = owner[starts[counts == count][:, None] + np.arange(count)]
        for one in range(count):
            for other in range(one + 1, count):
                np.add.at(common, rows[:, one] * size + rows[:, other], 1)
    common = common.reshape(size, size)
    often = np.flatnonzero(counts > FEW)
    for start in range(0, len(often), 1024):
        chosen = often[start : start + 1024]
        present = np.zeros((size, len(chosen)), np.float32)
        for column, element in enumerate(chosen):
            present[owner[starts[element] : starts[element] + counts[element]], column] = 1
        common += present @ present.T
    return common


def first_linked(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first one it can reach over sets that share ``percent`` per cent of their union.

    With ``side``, only sets of different sides are linked. Links are found for
    a few sets at a time, and of each time only those that join something are
    kept, so a group in which all are alike takes no more memory than others.
    """
    common, sizes = overlaps(sets), np.array([len(s) for s in sets])
    one, other = [], []
    for start in range(0, len(sets), ROWS):
        shared = common[start : start + ROWS]
        union = sizes[start : start + ROWS, None] + sizes - shared
        i, j = np.nonzero(np.triu(100 * shared >= percent * union, start + 1))
        i += start
        if side is not None:
            apart = side[i] != side[j]
            i, j = i[apart], j[apart]
        label = smallest_linked(len(sets), i, j)
        linked = np.flatnonzero(label != np.arange(len(sets)))
        one.append(label[linked])
        other.append(linked)
    return smallest_linked(len(sets), np.concatenate(one), np.concatenate(other))


def confirm(width: int, percent: int):
    """Function for one group of texts: for each text that is similar to another, a link that keeps its component together."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, side = np.asarray(group["id"]), np.asarray(group["own"])
        sets = [shingles(word_hashes(words(text.as_py())), width) for text in group["text"]]
        label = first_linked(sets, percent, side if group["low"][0] != group["high"][0] else None)
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.Table.from_arrays([pa.array(ids[label[linked]]), pa.array(ids[linked])], schema=schema)

    return run


def similar_components(groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(``id``, ``component``) of texts whose sets share at least ``percent`` per cent of their union with another of their group.

    ``groups`` is (``id``, ``component``), ``texts`` (``id``, ``text``). Each
    text of a group is moved once, however many buckets it shares.
    """
    grouped = texts.join(groups.withColumnRenamed("component", "group"), "id")
    dealt = in_parts(staged(grouped, "candidate_texts"), ["group"], PART)
    links = dealt.groupBy("group", "low", "high").applyInArrow(confirm(width, percent), "a long, b long")
    return connected_components(links)


def near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between similar
    documents, ``kept`` marks the row that has it.
    """
    rows = staged(sketched(docs, width, key=key, text=text), "sketches")
    copies = rows.where("content is not null and id is not null").groupBy("content").agg(F.min("id").alias("id"), F.max_by("bands", "id").alias("bands"))
    heads = staged(copies, "distinct_sets")
    groups = candidate_groups(heads.select("id", F.explode("bands").alias("bucket")))
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = similar_components(groups, texts, width, percent)
    classes = heads.join(found, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    labelled = rows.join(classes, "content", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return labelled.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
