"""Query results from an external PostgreSQL-protocol database.

The database runs the query; Spark reads its result in parallel. Spark's
JDBC reader cannot split a ``query`` option by ``partitionColumn``, so the
query is wrapped as a ``dbtable`` subquery and split into ``num_partitions``
ranges of a numeric column, one connection per range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read the result of ``query`` over JDBC, split by ``partition_column`` if given.

    ``properties`` carries the driver class and credentials (``driver``,
    ``user``, ``password``); they are passed through as reader options.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS jdbc_query")
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
