"""Nearest vectors by inner product: randomly rotated one-bit codes and exact reranking.

The index keeps, beside each vector, the signs of its randomly rotated
coordinates as packed bits, its length, and the inner product ``fit`` of its
direction with its code. From these a search estimates the inner product with a
query, whose rotated coordinates are rounded to four bits so that bit counts
suffice, and bounds the error of the estimate. Only vectors whose upper bound
reaches the best exact scores found so far are scored exactly, in double
precision.

Vectors and queries are dealt into blocks of bounded size; a task searches one
block of vectors for one block of queries and returns its best few, of which
the overall best are kept. Every vector is indexed and every block searched.

Vectors that are null, zero, or hold null or non-finite components take no
part. Queries meet vectors of their own length only, and not the vector with
their own id. Equal scores go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.text import staged
from cohortlab.llm.vectors import matrix, rotation, usable_vectors

SEED = 29
VECTOR_BLOCK = 8192
QUERY_BLOCK = 4096
# Half-width of the error bound in standard deviations of the estimate.
CONFIDENCE = 2.5
LEVELS = 4


def index(rows: DataFrame, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``id``, ``vector``, ``dims``, ``code``, ``length``, ``fit``) of every vector that takes part."""
    vectors = usable_vectors(rows, key, vector)

    def run(batches):
        for batch in batches:
            dims = np.asarray(batch["dims"])
            codes, length, fit = np.empty(len(dims), object), np.zeros(len(dims)), np.zeros(len(dims))
            for size in np.unique(dims):
                chosen = np.flatnonzero(dims == size)
                turned = matrix(batch["vector"].take(pa.array(chosen))) @ rotation(int(size), SEED)
                length[chosen] = np.linalg.norm(turned, axis=1)
                fit[chosen] = np.abs(turned).sum(axis=1) / math.sqrt(size) / length[chosen]
                codes[chosen] = [bits.tobytes() for bits in packed(turned > 0)]
            columns = [*batch.columns, pa.array(codes, pa.binary()), pa.array(length), pa.array(fit)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "code", "length", "fit"])

    return vectors.mapInArrow(run, f"{', '.join(f'{n} {t}' for n, t in vectors.dtypes)}, code binary, length double, fit double")


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


def estimates(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries x vectors) and the half-widths of their error bounds."""
    dims = queries.shape[1]
    turned = queries @ rotation(dims, SEED)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**LEVELS - 1), 1e-300)
    level = np.rint((turned - low) / step).astype(np.uint8)
    rounding = np.linalg.norm(turned - (low + level * step), axis=1, keepdims=True)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int32)
    counts = np.zeros((len(queries), len(codes)), np.int32)
    for bit in range(LEVELS):
        plane = packed((level >> bit) & 1 == 1)
        for word in range(codes.shape[1]):
            counts += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(np.int32) << bit
    along = (2 * (low * ones + step * counts) - (low * dims + step * level.sum(axis=1, dtype=np.int32)[:, None])) / math.sqrt(dims)
    spread = np.sqrt(np.maximum(1 - fit**2, 0)) / fit * CONFIDENCE / math.sqrt(max(dims - 1, 1))
    return along * (length / fit), length * (np.linalg.norm(queries, axis=1, keepdims=True) * spread + rounding / fit)


def search_block(k: int):
    """Function for a block of queries and one of vectors: the ``k`` best vectors of the block for each query."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return schema.empty_table()
        vectors = vectors.sort_by("id")
        ids, length, fit = (np.asarray(vectors[c]) for c in ("id", "length", "fit"))
        exact, asked, names = matrix(vectors["vector"]), matrix(queries["vector"]), np.asarray(queries["id"])
        codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint64).reshape(len(ids), -1)
        found = []
        for start in range(0, len(names), 64):
            part = asked[start : start + 64]
            guess, error = estimates(part, codes, length, fit)
            guess[names[start : start + 64, None] == ids] = -np.inf
            upper = guess + error
            first = np.argpartition(-guess, min(k, len(ids)) - 1, axis=1)[:, :k]
            for row, query in enumerate(part):
                best = exact[first[row]] @ query
                best = best[guess[row, first[row]] > -np.inf]
                chosen = np.flatnonzero(upper[row] >= (best.min() if len(best) == k else -np.inf))
                chosen = chosen[ids[chosen] != names[start + row]]
                score = exact[chosen] @ query
                order = np.lexsort((ids[chosen], -score))[:k]
                found.append((np.full(len(order), names[start + row]), ids[chosen[order]], score[order]))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], schema=schema)

    return run


def nearest(indexed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` vectors with the largest inner product for each query.

    ``queries`` has the columns ``id``, ``vector`` and ``dims``.
    """
    vector_blocks = max(1, math.ceil(indexed.count() / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.select("id", "vector", "dims", own(query_blocks).alias("query_block")).withColumn("vector_block", every(vector_blocks))
    right = indexed.withColumn("vector_block", own(vector_blocks)).withColumn("query_block", every(query_blocks))
    blocks = ["dims", "query_block", "vector_block"]
    found = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(search_block(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(rows: DataFrame, *, every: int = 20, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Search all ``rows`` for the neighbours of those whose id is divisible by ``every``."""
    indexed = staged(index(rows, key=key, vector=vector), "vector_index")
    return nearest(indexed, indexed.where(F.col("id") % every == 0).select("id", "vector", "dims"), k)
