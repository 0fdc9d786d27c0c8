"""Words, hashes, folds and Arrow batches shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.session import new_output_dir

# Words are runs of anything but ASCII white space (space, \t \n \v \f \r).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows handed back to Spark at once, by the bytes of the texts behind them.
BATCH_BYTES = 8 << 20

# Size of the table that is sent to every task to tell likely keys, 8 MB.
MOST_BITS = 1 << 26


def words(text: str | None) -> list[bytes]:
    """Words of ``text`` with A-Z lower-cased; none for null or blank text."""
    return text.encode().lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run; no words, none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    runs = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        runs = mix(runs) + hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mix(runs + np.uint64(width)))


def fold(column: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of the value's text, modulo ``folds``; null values fall in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows chosen by the hash of ``key``, or all rows if there are no more."""
    total = rows.count()
    if total <= size:
        return rows
    share = size / total
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    Cuts lineage: later stages, and repeated ones after a lost executor, read
    the table instead of computing it again.
    """
    path = new_output_dir(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_in(keys: DataFrame) -> Callable[[str | Column], Column]:
    """A function from a column of 64-bit hashes to whether ``keys``, one column of them, may hold the value.

    It tells what a join can drop before its shuffle. The table behind it has 16
    bits a key, ``MOST_BITS`` at most: with more keys it lets more others through,
    and never drops one of its own.
    """
    spark, key = keys.sparkSession, F.col(keys.columns[0])
    bits = 1 << max(6, (min(16 * keys.count(), MOST_BITS) - 1).bit_length())
    place = F.pmod(key, F.lit(bits))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    filled = keys.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def likely(column: pa.Array) -> pa.Array:
        place = np.asarray(column.fill_null(0)) % bits
        return pa.array(shared.value[place >> 6] >> (place & 63) & 1 == 1)

    return likely


def map_rows(df: DataFrame, function: Callable[..., tuple], schema: str, setup: Callable[[], tuple] = tuple) -> DataFrame:
    """Apply ``function`` to every row's values and return its tuples as rows of ``schema``.

    ``setup`` runs once per task; its values come first in each call. Results
    go back in batches of bounded size, whatever the length of the texts.
    """
    target = df.sparkSession.createDataFrame([], schema).schema
    types = [pa_type(f.dataType.simpleString()) for f in target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = setup()

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], target.names)

        for incoming in batches:
            out: list[tuple] = []
            held = 0
            for row in zip(*map(values, incoming.columns), strict=True):
                out.append(function(*ready, *row))
                held += 64 + sum(len(v) for v in row if isinstance(v, (str, bytes, list, np.ndarray)))
                if held > BATCH_BYTES:
                    yield batch(out)
                    out, held = [], 0
            if out:
                yield batch(out)

    return df.mapInArrow(run, target)


def values(column: pa.Array) -> Iterator:
    """Python values of an Arrow column, one at a time."""
    return (v.as_py() for v in column)


def pa_type(name: str) -> pa.DataType:
    """Arrow type of a Spark type's simple name."""
    if name.startswith("array<"):
        return pa.list_(pa_type(name[6:-1]))
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
        "string": pa.string(), "binary": pa.binary(),
    }[name]
