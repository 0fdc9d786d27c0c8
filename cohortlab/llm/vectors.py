"""Vectors held as arrays: which take part, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(``id``, ``vector``, ``dims``) of the rows whose vector takes part."""
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    return named.where(usable("vector") & F.col("id").isNotNull()).withColumn("dims", F.size("vector"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a double matrix."""
    flat = np.concatenate([np.asarray(part.flatten(), float) for part in getattr(column, "chunks", [column])] or [np.empty(0)])
    return flat.reshape(len(column), -1)


def rotation(dims: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same arguments."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dims]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))
