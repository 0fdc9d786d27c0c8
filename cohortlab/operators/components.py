"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``): each linked id with the smallest id it can reach.

    ``links`` is (``a``, ``b``). Alternates two steps until only stars are left:
    every id hands its smallest neighbour to its larger neighbours, then to its
    smaller ones. The number of steps grows with the logarithm of the graph's
    size. The smallest neighbour comes from an aggregation, so an id with very
    many links is pre-aggregated where its links lie.
    """
    edges = _oriented(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    edges = materialize(edges)
    while not _only_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = _oriented(larger)
        smaller = larger.join(_smallest(larger), "u")
        moved = smaller.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = materialize(_oriented(moved.select("e.*")))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every larger id has one link, to an id that has no smaller neighbour."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")), F.struct(F.col("v").alias("id"), F.lit(0).alias("up")))).alias("e"))
    return ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least")).where("up > 1 or up = 1 and least = 0").isEmpty()


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()


def _smallest(edges: DataFrame) -> DataFrame:
    """Smallest of each ``u`` and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
