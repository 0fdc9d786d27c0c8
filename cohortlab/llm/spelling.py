"""Spelling variants: words one letter apart, grouped under the frequent word they most likely stand for.

The words form two tries, one read forwards and one backwards. A node of the
first is a beginning, a node of the second an ending, and each has a number.
Leaving one letter out of a word gives a pair of numbers, and so does cutting
it in two between letters. Two words that leave out a letter and get the same
pair differ in that letter alone; a word cut into the same pair lacks it. So
words one letter apart are found by equal pairs of integers, exactly, and
without comparing words.

At most as many words share a pair as there are letters, plus one. Tries are
numbered along the sorted words: a word adds the nodes that it does not share
with the word before it. Tasks number their own stretch; how far the last word
of one reaches into the next is settled between two passes, from one row a task.

Null texts have no words. An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.text import values
from cohortlab.session import materialize

# Runs of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"

# How a word comes to a pair: cut in two, or with a letter left out. Of equal letters in a row,
# leaving out any gives the same rest, so only the first is matched with shorter words.
_CUT, _REPEATED_LETTER, _LETTER = 0, 1, 2
# Words whose pairs are handed to Spark at once.
_BATCH = 4096


def word_counts(docs: DataFrame, *, pattern: str = LETTERS, shortest: int = 7, least: int = 2, text: str = "text") -> DataFrame:
    """(``word``, ``n``): words of at least ``shortest`` letters, A-Z lower-cased, that occur ``least`` times or more."""
    lowered = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    found = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(pattern), 0)).alias("word"))
    counts = found.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least)


def trie_paths(words: Iterable[str], last: str = "", path: list[int] | None = None, node: int = 1) -> Iterator[list[int]]:
    """Node numbers of each sorted word's beginnings, from the empty one to the word itself.

    ``last`` and its ``path`` come before the first word; new nodes count from ``node``.
    """
    path = path or [0]
    for word in words:
        shared = len(commonprefix([last, word]))
        path = path[: shared + 1] + list(range(node, node + len(word) - shared))
        node += len(word) - shared
        last = word
        yield path


def _with_paths(words: DataFrame, read: str, name: str) -> DataFrame:
    """Add the trie path ``name`` of column ``read``, whose values are all different."""
    ordered = words.repartitionByRange(read).sortWithinPartitions(read).withColumn("part", F.spark_partition_id())
    ordered = materialize(ordered)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last, path, node = None, None, "", [0], 1
        for batch in batches:
            for word in values(batch.column(read)):
                if first is None:
                    part, first = batch.column("part")[0].as_py(), word
                path = next(trie_paths([word], last, path, node))
                node, last = max(node, path[-1] + 1), word
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": last, "path": path, "nodes": node}])

    starts, last, path, node = {}, "", [0], 1
    for row in sorted(ordered.select(read, "part").mapInArrow(ends, "part long, first string, last string, path array<long>, nodes long").collect()):
        starts[row.part] = last, path, node
        shared = len(commonprefix([last, row.first]))
        path = [path[x] if x <= shared else node + x - shared - 1 for x in row.path]
        last, node = row.last, node + row.nodes - 1 - shared
    starts = words.sparkSession.sparkContext.broadcast(starts)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path, node = "", [0], 1
        started = False
        for batch in batches:
            if batch.num_rows and not started:
                (last, path, node), started = starts.value[batch.column("part")[0].as_py()], True
            paths = []
            for word in values(batch.column(read)):
                path = next(trie_paths([word], last, path, node))
                node, last = max(node, path[-1] + 1), word
                paths.append(path)
            rest = batch.drop_columns(["part"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(paths, pa.list_(pa.int64()))], [*rest.schema.names, name])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return ordered.mapInArrow(number, f"{columns}, {name} array<long>")


def _pairs(words: DataFrame) -> DataFrame:
    """(``beginning``, ``ending``, ``kind``, ``id``, ``n``) for every cut and every left-out letter of each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                rows = [], [], [], [], []
                part = batch.slice(start, _BATCH)
                for word, n, forward, backward in zip(*(values(part.column(c)) for c in ("word", "n", "forward", "backward")), strict=True):
                    backward.reverse()
                    size = len(word)
                    kinds = [_REPEATED_LETTER if a == b else _LETTER for a, b in zip("\0" + word, word)]
                    new = forward + forward[:-1], backward + backward[1:], [_CUT] * (size + 1) + kinds, [forward[-1]] * (2 * size + 1), [n] * (2 * size + 1)
                    for column, more in zip(rows, new, strict=True):
                        column.extend(more)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(rows)], ["beginning", "ending", "kind", "id", "n"])

    return words.mapInArrow(run, "beginning long, ending long, kind int, id long, n long")


def spelling_variants(words: DataFrame, *, ratio: float = 10) -> DataFrame:
    """(``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``) of every word.

    ``words`` is (``word``, ``n``), each word once. Words are near if one
    inserted, deleted or replaced letter tells them apart; ``n_near`` counts
    them. A word's ``form`` is its most frequent near word (the first in order,
    if several), provided that it occurs ``ratio`` times as often or more; else
    null. ``root`` is where the forms of forms end, the word itself without one.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    forward = _with_paths(words.select("word", F.col("n").cast("long").alias("n")), "word", "forward")
    both = _with_paths(forward.withColumn("reversed", F.reverse("word")), "reversed", "backward")
    both = materialize(both.select("word", "n", "forward", "backward"))

    # Node numbers grow in the order of the words, so the largest (n, -id) is the first of the most frequent.
    same = Window.partitionBy("beginning", "ending")
    item = F.struct("n", (-F.col("id")).alias("id"))
    without, matched = F.col("kind") != _CUT, F.col("kind") == _LETTER
    pairs = _pairs(both).withColumn("item", item).select(
        "id", "kind", "item",
        F.max(F.when(without, F.col("item"))).over(same).alias("best"),
        F.max(F.when(matched, F.col("item"))).over(same).alias("longer"),
        F.max(F.when(~without, F.col("item"))).over(same).alias("shorter"),
        F.count(F.when(without, 1)).over(same).alias("alike"),
        F.count(F.when(matched, 1)).over(same).alias("n_longer"),
        F.col("beginning"), F.col("ending"),
    ).where("alike > 0 and (alike > 1 or shorter is not null)")
    second = F.max(F.when(without & (F.col("item") != F.col("best")), F.col("item"))).over(same)
    pairs = pairs.withColumn("second", second)
    replaced = F.when(F.col("item") == F.col("best"), F.col("second")).otherwise(F.col("best"))
    near = pairs.select(
        "id",
        F.when(without, F.col("alike") - 1 + (matched & F.col("shorter").isNotNull()).cast("long")).otherwise(F.col("n_longer")).alias("n_near"),
        F.when(without, F.greatest(replaced, F.when(matched, F.col("shorter")))).otherwise(F.col("longer")).alias("top"),
    )
    near = near.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("top").alias("top"))

    named = both.select(F.element_at("forward", -1).alias("id"), "word", "n")
    is_form = F.col("top.n") >= F.col("n") * ratio
    chosen = materialize(named.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("top.id")).alias("form_id"), F.when(is_form, F.col("top.n")).alias("form_n"),
    ))
    roots = _ends(chosen.where("form_id is not null").select("id", F.col("form_id").alias("root_id")))
    forms = chosen.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    last = roots.join(chosen.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "root")
    return chosen.join(forms, "form_id", "left").join(last, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _ends(links: DataFrame) -> DataFrame:
    """Follow ``id`` to ``root_id`` until it leads no further; each step doubles the distance covered."""
    while True:
        links = materialize(links)
        further = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        if links.join(further, "root_id", "left_semi").isEmpty():
            return links
        links = links.join(further, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id"))
