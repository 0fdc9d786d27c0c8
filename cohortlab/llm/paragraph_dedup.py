"""Passages that repeat across documents: paragraph banding, exact confirmation and removal.

Three kinds of repeats are found, each of ``least`` words or more:

* Whole texts. All but the first (by document id) with the same words are one passage.
* Paragraphs, that is lines. Each is sketched by the smallest hashes of its word
  runs; paragraphs that agree in a band are candidates, confirmed on their full
  sets and grouped into components. The first document of a component keeps its
  paragraph. The bands find 99 % of the pairs at similarity 0.8.
* Equal words anywhere, also in the middle of lines. Short pieces are chosen by
  the words alone, so that any ``least`` words hold one. Where another document
  has the same piece, all stretches of ``least`` words around it are compared by
  64-bit hashes, and the first document with a stretch keeps it.

Stretches that touch are joined if the same document keeps them, so a passage
is never put together from parts of several documents. Passages kept by
different documents may overlap. Repeats within one document are left alone.

Null and blank texts have no passages. Rows without an id take no part.
Repeated rows count once; different texts with one id are told apart by ``text_id``.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import candidate_groups
from cohortlab.llm.sketch_dedup import similar_components
from cohortlab.llm.text import likely_in, map_rows, mix, staged, word_hashes, words

WIDTH = 5
PERCENT = 80
BANDS = 5
BAND_SIZE = 2
# Words of a piece that is looked for in other documents.
PIECE = 14

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Odd factors, each of which puts the word runs in another order.
_SEEDS = mix(np.arange(1, BANDS * BAND_SIZE + 1, dtype=np.uint64)) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _slid(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        x = pick(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return pick(x[:-rest], x[rest:]) if rest else x


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, put together from runs of 1, 2, 4, ... words."""
    count = len(hashes) - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    out, done, span = np.zeros(count, np.uint64), 0, 1
    while True:
        factor = np.uint64(pow(_BASE, span, 1 << 64))
        if width & span:
            out = out * factor + hashes[done : done + count]
            done += span
        if done == width:
            return mix(out)
        hashes = hashes[:-span] * factor + hashes[span:]
        span *= 2


def pieces(hashes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the pieces: those with the smallest hash of all that some ``least`` words hold."""
    size = min(PIECE, least)
    runs = run_hashes(hashes, size)
    width = least - size + 1
    if len(runs) < width:
        return np.zeros(0, np.int64), runs[:0]
    edge = np.zeros(width - 1, np.uint64)
    starts = np.flatnonzero(_slid(np.r_[edge, _slid(runs, width, np.minimum), edge], width, np.maximum) == runs)
    return starts, runs[starts]


def stretches(hashes: np.ndarray, least: int, shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all stretches of ``least`` words that hold a piece whose hash is in ``shared``."""
    starts, found = pieces(hashes, least)
    starts = starts[np.isin(found.view(np.int64), shared)]
    count = len(hashes) - least + 1
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, np.maximum(starts + min(PIECE, least) - least, 0), 1)
    np.add.at(edges, np.minimum(starts + 1, count), -1)
    chosen = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    return chosen, run_hashes(hashes, least)[chosen]


def banded(text: str | None, least: int = WIDTH, hashes: np.ndarray | None = None) -> tuple[np.ndarray, list[int]]:
    """First word and end of each paragraph of ``least`` words or more, and their bands, ``BANDS`` each."""
    value = text or ""
    hashes = word_hashes(words(value)) if hashes is None else hashes
    ends = np.cumsum([len(line.encode().split()) for line in value.split("\n")])
    spans = np.stack([np.r_[0, ends[:-1]], ends], axis=1)
    spans = spans[spans[:, 1] - spans[:, 0] >= max(least, WIDTH)]
    if not len(spans):
        return spans, []
    runs = run_hashes(hashes, WIDTH)
    # Runs that reach into the next paragraph are left out by ending each slice early.
    edges = (spans - [0, WIDTH - 1]).ravel()
    smallest = np.stack([np.minimum.reduceat(np.r_[runs * seed, np.uint64(0)], edges)[::2] for seed in _SEEDS], axis=1)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(spans), axis=0)
    for k in range(BAND_SIZE):
        bands = mix(bands + smallest[:, k::BAND_SIZE])
    return spans, bands.ravel().view(np.int64).tolist()


def _marks(rows: DataFrame, least: int) -> DataFrame:
    """Per text its number of words, a hash of them all, its pieces, and its paragraphs with their bands."""

    def mark(row: int, doc: int, text: str) -> tuple:
        hashes = word_hashes(words(text))
        if len(hashes) < least:
            return row, doc, 0, 0, [], [], [], [], []
        spans, bands = banded(text, least, hashes)
        own = [int(run_hashes(hashes[a:b], b - a).view(np.int64)[0]) for a, b in spans.tolist()]
        whole = int(run_hashes(hashes, len(hashes)).view(np.int64)[0])
        found = np.unique(pieces(hashes, least)[1]).view(np.int64)
        return row, doc, len(hashes), whole, found, own, spans[:, 0].tolist(), spans[:, 1].tolist(), bands

    kinds = "row bigint, doc bigint, size int, whole bigint, pieces array<bigint>, own array<bigint>, first array<int>, last array<int>, bands array<bigint>"
    return staged(map_rows(rows.select("row", "doc", "text"), mark, kinds).where("size > 0"), "passage_marks")


def _paragraphs(marks: DataFrame) -> DataFrame:
    """(``own``, ``row``, ``doc``, ``first``, ``last``, ``bands``) per paragraph."""
    each = marks.select("row", "doc", "bands", F.posexplode(F.arrays_zip("own", "first", "last")).alias("place", "p"))
    return each.select("p.own", "row", "doc", "p.first", "p.last", F.slice("bands", F.col("place") * BANDS + 1, F.lit(BANDS)).alias("bands"))


def repeated_passages(docs: DataFrame, *, least: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``first_doc_ids``, ``starts``, ``ends``, ``text_id``): passages of each document that an earlier one has.

    ``starts`` and ``ends`` are word numbers (end exclusive); ``first_doc_ids``
    are the documents that keep the passages; ``text_id`` is ``text_id(key, text)``.
    Documents without repeated passages have no row.
    """
    rows = docs.select(text_id(key, text).alias("row"), F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    marks = _marks(rows, least)

    # Whole texts: only the first of each is looked at further.
    first = staged(marks.groupBy("whole").agg(F.min(F.struct("doc", "row")).alias("origin")), "distinct_texts")
    copies = marks.select("row", "doc", "size", "whole").join(first, "whole").where("doc > origin.doc")
    copies = copies.select("row", "doc", F.lit(0).alias("first"), F.col("size").alias("last"), F.col("origin.doc").alias("source"))
    marks = marks.join(first.select(F.col("origin.row").alias("row")), "row", "left_semi")

    # Similar paragraphs: equal ones stand behind the first of them.
    paragraphs = _paragraphs(marks)
    heads = staged(paragraphs.groupBy("own", "bands").agg(F.min(F.struct("doc", "row", "first", "last")).alias("at")), "distinct_paragraphs")
    groups = staged(candidate_groups(heads.select(F.explode("bands").alias("bucket"), F.col("own").alias("id"))), "paragraph_groups")
    compared = heads.join(groups, F.col("own") == F.col("id")).groupBy("at.row").agg(F.collect_list(F.struct("id", "at.first", "at.last")).alias("p"))

    # Pieces that several documents have.
    found = marks.select("row", "doc", F.explode("pieces").alias("piece"))
    several = found.groupBy("piece").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("piece")
    shared = found.join(several, "piece").groupBy("row").agg(F.collect_set("piece").alias("shared"))

    def look(row: int, doc: int, text: str, shared: list[int] | None, ids: list[int] | None, first: list[int] | None, last: list[int] | None) -> tuple:
        tokens = words(text)
        starts, hashes = stretches(word_hashes(tokens), least, shared or [])
        return row, doc, starts, hashes.view(np.int64), ids or [], [b" ".join(tokens[a:b]).decode() for a, b in zip(first or [], last or [], strict=True)]

    # Texts without a candidate stay where they are. The others are always moved, so that no task runs both functions at once.
    chosen = staged(shared.join(compared, "row", "full"), "shared_pieces")
    wanted = rows.where(likely_in(chosen.select("row"))("row")).join(chosen.hint("merge"), "row").select("row", "doc", "text", "shared", "p.id", "p.first", "p.last")
    looked = staged(map_rows(wanted, look, "row bigint, doc bigint, starts array<int>, hashes array<bigint>, ids array<bigint>, texts array<string>"), "passage_candidates")

    texts = looked.select(F.explode(F.arrays_zip("ids", "texts")).alias("p")).select(F.col("p.ids").alias("id"), F.col("p.texts").alias("text")).dropDuplicates(["id"])
    similar = similar_components(groups, texts, WIDTH, PERCENT).withColumnRenamed("id", "own")
    members = paragraphs.drop("bands").join(similar, "own")
    kept = members.groupBy("component").agg(F.min("doc").alias("source"))
    alike = members.join(kept, "component").where("doc > source").select("row", "doc", "first", "last", "source")

    each = looked.select("row", "doc", F.explode(F.arrays_zip("starts", "hashes")).alias("s")).select("row", "doc", F.col("s.starts").alias("first"), F.col("s.hashes").alias("hash"))
    sources = each.groupBy("hash").agg(F.min("doc").alias("source"), F.max("doc").alias("b")).where("source < b").drop("b")
    equal = each.join(sources, "hash").where("doc > source").select("row", "doc", "first", (F.col("first") + least).alias("last"), "source")

    spans = copies.union(alike).union(equal).groupBy("row", "doc").agg(F.collect_set(F.struct("source", "first", "last")).alias("m"))
    merged = map_rows(spans.select("row", "doc", "m.source", "m.first", "m.last"), _joined, "text_id bigint, doc_id bigint, first_doc_ids array<bigint>, starts array<int>, ends array<int>")
    return merged.select("doc_id", "first_doc_ids", "starts", "ends", "text_id")


def text_id(key: str, text: str) -> Column:
    """Number that tells texts with the same document id apart."""
    return F.xxhash64(F.col(key).cast("long"), F.col(text))


def _joined(row: int, doc: int, sources: list[int], firsts: list[int], lasts: list[int]) -> tuple:
    """Passages in order of their starts; those of one source that touch become one."""
    joined: list[list[int]] = []
    for source, first, last in sorted(zip(sources, firsts, lasts, strict=True)):
        if joined and joined[-1][2] == source and first <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last, source])
    joined.sort()
    return row, doc, [x[2] for x in joined], [x[0] for x in joined], [x[1] for x in joined]


def without_passages(text: str | None, starts: list[int] | None, ends: list[int] | None) -> str | None:
    """``text`` without the words from each start to before each end, given in order of the starts; the rest stays as it is."""
    if not text or starts is None:
        return text
    spans = [m.span() for m in _WORD.finditer(text)]
    kept, place = [], 0
    for start, end in zip(starts, ends, strict=True):
        kept.append(text[place : max(place, spans[start][0])])
        place = max(place, spans[end][0] if end < len(spans) else len(text))
    return "".join([*kept, text[place:]])
