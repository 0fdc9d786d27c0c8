"""A Bloom filter over identifiers, to tell which parts of a text can be one.

The filter has sixteen bits an identifier, up to a fixed size, so it can be sent
to every task however many identifiers there are: more of them let more false
candidates through, never fewer true ones. Texts are compared as UTF-8, in which
a text contains another exactly where its bytes do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ID = 16
MOST_BITS = 1 << 27

_FACTOR = 0x9E3779B97F4A7C15
_PROBES = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` bytes in a row of ``data``, from windows of doubled size."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    part, size = data.astype(np.uint64) + np.uint64(1), 1
    total, covered = np.zeros(count, np.uint64), 0
    while True:
        power = np.uint64(pow(_FACTOR, size, 1 << 64))
        if length & size:
            total = total * power + part[covered : covered + count]
            covered += size
        if covered == length:
            return total
        part = part[:-size] * power + part[size:]
        size *= 2


def _place(hashes: np.ndarray, factor: np.uint64, bits: int) -> np.ndarray:
    """Bit number of each hash in a filter of ``bits`` (a power of two)."""
    return (hashes ^ (hashes >> np.uint64(29))) * factor >> np.uint64(65 - bits.bit_length())


def candidate_finder(ids: DataFrame) -> Callable[[str | Column], Column]:
    """A function from a text column to the ARRAY of its parts that may be an identifier, each once.

    ``ids`` is one column of distinct non-empty texts.
    """
    spark, name = ids.sparkSession, ids.columns[0]
    bits = 1 << max(10, min(BITS_PER_ID * ids.count(), MOST_BITS) - 1).bit_length()

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.array([window_hashes(np.frombuffer(i.as_py().encode(), np.uint8), len(i.as_py().encode()))[0] for i in batch.column(0)], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([_place(hashes, factor, bits) for factor in _PROBES]).astype(np.int64))], ["place"])

    bit = F.call_function("shiftleft", F.lit(1), (F.col("place") % 8).cast("int"))
    filled = ids.mapInArrow(probe, "place long").groupBy(F.floor(F.col("place") / 8).alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(bits // 8, np.uint8)
    table[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    lengths = sorted(r[0] for r in ids.select(F.octet_length(name)).distinct().collect())
    shared = spark.sparkContext.broadcast((table, lengths))

    @F.arrow_udf("array<string>")
    def candidates(texts: pa.Array) -> pa.Array:
        table, lengths = shared.value
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        found: list[dict[str, None]] = [{} for _ in range(len(texts))]
        for length in lengths:
            hashes = window_hashes(data, length)
            starts = np.arange(len(hashes))
            for factor in _PROBES:
                place = _place(hashes[starts], factor, 8 * len(table))
                starts = starts[table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1]
            owner = np.searchsorted(bounds, starts, side="right") - 1
            whole = starts + length <= bounds[owner + 1]
            for start, text in zip(starts[whole].tolist(), owner[whole].tolist(), strict=True):
                # A window that cuts a character in two is no text.
                if part := data[start : start + length].tobytes().decode(errors="ignore"):
                    found[text][part] = None
        return pa.array([list(parts) for parts in found], pa.list_(pa.string()))

    return candidates
