"""Loading the warehouse tables a job reads.

Tables are Parquet datasets named after the table, in one folder:
``<folder>/<name>.parquet``. Reads go through ``spark.read.parquet`` so
filters and column choices reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Tables the activity reports and report tasks read.
WAREHOUSE_TABLES = (
    "daily_user_info",
    "user_active",
    "user_reg",
    "event_log",
    "cohort_curves",
    "monthly_stats",
    "log_exports",
    "result_envelopes",
    "fetch_tasks",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str, names: Iterable[str] = WAREHOUSE_TABLES) -> list[str]:
    """Register each table as a temporary view under its own name; return the names."""
    done = []
    for name in names:
        load_table(spark, folder, name).createOrReplaceTempView(name)
        done.append(name)
    return done
