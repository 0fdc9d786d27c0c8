"""Near-duplicate vectors: random-hyperplane signatures, exact cosines, connected components.

Each of several tables hashes a vector by the signs of its products with a few
random hyperplanes. Vectors with the same signs in a table are compared
exactly, in double precision. The number of hyperplanes follows the number of
vectors, so buckets stay small; the number of tables follows from it, so that a
pair at the threshold is missed with probability ``MISSED`` at most.

Equal vectors are compared once and count as many times as they occur. Large
buckets are split into parts, and tasks compare two parts at a time. A pair
that meets in several tables counts in the first of them. Tasks return one row
per vector, with its number of links and one link that keeps its group
connected; pairs are never listed.

Vectors that are null, zero, or hold a null or non-finite component link with
nothing, nor do vectors of different length. A null id has no component.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components, in_parts, smallest_linked
from cohortlab.llm.text import staged
from cohortlab.llm.vectors import matrix, usable_vectors

MISSED = 1e-4
BUCKET = 256
PART = 2048


def table_sizes(vectors: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes per table, and tables."""
    planes = max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET)))
    agree = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(MISSED) / math.log(1 - agree))


def signed(heads: DataFrame, planes: int, tables: int) -> DataFrame:
    """Add ``codes``: the vector's bucket in each table."""

    def run(batches):
        for batch in batches:
            dims = np.asarray(batch["dims"])
            codes = np.zeros((len(dims), tables), np.int32)
            for length in np.unique(dims):
                chosen = np.flatnonzero(dims == length)
                directions = np.random.default_rng([17, int(length)]).standard_normal((int(length), planes * tables))
                bits = (matrix(batch["vector"].take(pa.array(chosen))) @ directions > 0).reshape(len(chosen), tables, planes)
                codes[chosen] = bits @ (1 << np.arange(planes))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(dims) + 1, dtype=np.int32) * tables), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    return heads.mapInArrow(run, f"{', '.join(f'{n} {t}' for n, t in heads.dtypes)}, codes array<int>")


def compare(threshold: float):
    """Function for one group of rows: links per vector, and a link towards the smallest vector of its component."""
    schema = pa.schema([("id", pa.int64()), ("other", pa.int64()), ("links", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, copies, side = (np.asarray(group[c]) for c in ("id", "n", "own"))
        table, low, high = (group[c][0].as_py() for c in ("table", "low", "high"))
        units = matrix(group["vector"])
        units = units / np.abs(units).max(axis=1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        codes = np.asarray(group["codes"].combine_chunks().flatten()).reshape(len(ids), -1)[:, :table]
        firsts, seconds = [], []
        for start in range(0, len(ids), 256):
            i, j = np.nonzero(units[start : start + 256] @ units.T >= threshold)
            i += start
            keep = (i < j) & ((low == high) | (side[i] != side[j]))
            i, j = i[keep], j[keep]
            for earlier in range(table):
                new = codes[i, earlier] != codes[j, earlier]
                i, j = i[new], j[new]
            firsts.append(i)
            seconds.append(j)
        i, j = np.concatenate(firsts), np.concatenate(seconds)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        label = smallest_linked(len(ids), i, j)
        linked = np.flatnonzero(links)
        return pa.Table.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(links[linked].astype(np.int64))], schema=schema)

    return run


def near_duplicate_vectors(rows: DataFrame, *, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) for every row.

    ``n_links`` counts the other vectors whose cosine reaches ``threshold``,
    ``component_id`` is the smallest id reachable over such links.
    """
    vectors = usable_vectors(rows, key, vector)
    heads = staged(vectors.groupBy("vector", "dims").agg(F.min("id").alias("id"), F.count("*").alias("n")), "distinct_vectors")
    planes, tables = table_sizes(heads.count(), threshold)
    dealt = signed(heads, planes, tables).select("*", F.posexplode("codes").alias("table", "code"))
    dealt = in_parts(dealt, ["dims", "table", "code"], PART)
    found = dealt.groupBy("dims", "table", "code", "low", "high").applyInArrow(compare(threshold), "id long, other long, links long")
    found = staged(found, "vector_links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = heads.join(links, "id", "left").join(components, "id", "left").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    named = rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    labelled = named.join(classes, (F.col("vector") == F.col("same")) & F.col("vec_id").isNotNull(), "left")
    component = F.coalesce("component", "vec_id")
    return labelled.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
