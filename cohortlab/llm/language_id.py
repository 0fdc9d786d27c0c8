"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a space. Runs of one
to three characters are hashed into a fixed number of buckets. Training counts
buckets per language; the log-probability matrix (languages x buckets, at most
``MATRIX_VALUES``) is sent to the tasks, which score whole texts with numpy. No
language is left out: the more there are, the fewer buckets each has.

A text without letters, an empty or a null text is ``und`` with score 0. Rows
without a language are not learned from. Equal scores go to the language that
comes first in code-point order. With nothing to learn from, every text is
``und``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import bounded_sample, map_rows

BUCKET_BITS = 16
ORDERS = 3
MATRIX_VALUES = 1 << 25
UNDETERMINED = "und"
# Characters looked at together; a longer text is scored in stretches that overlap by an n-gram.
STRETCH = 1 << 18


@dataclass
class LanguageModel:
    """Languages, and the log-probability of each bucket (rows) in each language (columns)."""

    languages: list[str]
    log_probability: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of ``text``, in arrays of bounded length; nothing if it has no letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return
    codes = np.where(letter, codes, 32).astype(np.uint64)
    for start in range(0, len(codes), STRETCH):
        part = codes[max(0, start - ORDERS + 1) : start + STRETCH]
        new = start - max(0, start - ORDERS + 1)
        gram = np.zeros(len(part), np.uint64)
        for order in range(1, ORDERS + 1):
            gram = gram[: len(part) - order + 1] * np.uint64(0x100000001B3) + part[order - 1 :] + np.uint64(order)
            # N-grams that end in the overlap belong to the stretch before.
            fresh = gram[max(0, new - order + 1) :]
            yield (fresh * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            if len(part) <= order:
                break


def train(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 20_000) -> LanguageModel:
    """Learn from about ``sample`` of the rows that have a language (all, if there are no more)."""
    rows = bounded_sample(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(subset=["lang"]), "key", sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1), strict=True):
                total = totals.setdefault(name.as_py(), np.zeros(1 << BUCKET_BITS, np.int64))
                for part in buckets(value.as_py()):
                    total += np.bincount(part.astype(np.int64), minlength=1 << BUCKET_BITS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])], ["lang", "bucket", "n"]
            )

    # As many languages as the sample has rows, at most.
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    bits = min(BUCKET_BITS, (MATRIX_VALUES // max(len(languages), 1)).bit_length() - 1)
    bucket = F.call_function("shiftright", "bucket", F.lit(BUCKET_BITS - bits)).alias("bucket")
    counts = rows.select("text", "lang").mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", bucket).agg(F.sum("n").alias("n"))
    table = np.full((1 << bits, len(languages)), 0.5)
    learned = counts.toArrow()
    column = np.searchsorted(np.array(languages, object), learned["lang"].to_numpy(zero_copy_only=False)) if languages else []
    table[learned["bucket"].to_numpy(), column] += learned["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``lang_pred``, ``score``): the likeliest language of each text and its posterior probability."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probability))

    def best(languages: list[str], matrix: np.ndarray, row_key, value: str | None) -> tuple:
        total = np.zeros(len(languages))
        found = False
        for part in buckets(value):
            found = True
            part = part >> np.uint64(BUCKET_BITS + 1 - len(matrix).bit_length())
            total += np.bincount(part.astype(np.int64), minlength=len(matrix)) @ matrix if len(part) > len(matrix) else matrix[part].sum(axis=0, dtype=np.float64)
        if not found or not languages:
            return row_key, UNDETERMINED, 0.0
        winner = int(total.argmax())
        return row_key, languages[winner], float(1 / np.exp(total - total[winner]).sum())

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return map_rows(rows, best, f"key {kind}, lang_pred string, score double", lambda: shared.value).withColumnRenamed("key", key)
