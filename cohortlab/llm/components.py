"""Groups of candidates, and their parts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.components import connected_components


def candidate_groups(members: DataFrame) -> DataFrame:
    """(``id``, ``component``) of ids that share a bucket, directly or over others.

    ``members`` is (``bucket``, ``id``). Ids alone in all their buckets are left out.
    """
    first = members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").drop("b")
    return connected_components(members.join(first, "bucket").select("a", F.col("id").alias("b")))


def in_parts(rows: DataFrame, keys: list[str], part: int) -> DataFrame:
    """Split groups so that a task sees about two parts of ``part`` rows, and every two rows of a group meet.

    Adds ``own`` (the row's part) and ``low`` and ``high``, to be grouped by
    beside ``keys``: a row comes once for each part of its group. Two rows of
    one part meet where ``low = high``, two of different parts where both differ.
    """
    sizes = rows.groupBy(*keys).count().where(F.col("count") > 2 * part)
    sizes = sizes.select(*keys, F.ceil(F.col("count") / part).cast("int").alias("parts"))
    rows = rows.join(sizes, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with")).drop("with", "parts")


def smallest_linked(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size - 1`` linked by pairs (``i``, ``j``), the smallest node each can reach."""
    label = np.arange(size)
    while True:
        lower = label.copy()
        np.minimum.at(lower, i, label[j])
        np.minimum.at(lower, j, label[i])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
