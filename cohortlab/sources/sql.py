"""SQL text as a source: one query, a query file, or a multi-statement script.

Report tasks carry Spark SQL over registered tables. A query runs through
``spark.sql`` with named parameters (``:start``), so Catalyst plans it like
any DataFrame job; nothing reaches the driver until a sink writes it.
A script is a ``BEGIN ... END`` compound statement (Spark SQL scripting)
whose last statement gives the result.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class TaskSqlError(ValueError):
    """The SQL of a task could not be resolved (no text and no readable file)."""


def run_query(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    double_quoted_identifiers: bool = False,
) -> DataFrame:
    """Run one SQL query, with optional named parameters, and return its result.

    With ``double_quoted_identifiers`` the text may quote names such as
    ``"#user_id"`` with double quotes (the ANSI way); otherwise Spark reads a
    double-quoted name as a string literal. The setting applies only while
    this query is parsed and analysed.
    """
    if not double_quoted_identifiers:
        return spark.sql(sql, args=dict(args) if args else None)
    key = "spark.sql.ansi.doubleQuotedIdentifiers"
    previous = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return spark.sql(sql, args=dict(args) if args else None)
    finally:
        spark.conf.set(key, previous)


def run_script(spark: SparkSession, script: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run a multi-statement script and return the result of its last statement.

    The statements are wrapped in ``BEGIN ... END`` unless the text already is a
    compound statement; temporary views made by the script stay in the session.
    """
    body = script.strip().rstrip(";").strip()
    if not body.upper().startswith("BEGIN"):
        body = f"BEGIN\n{body};\nEND"
    return spark.sql(body, args=dict(args) if args else None)


def resolve_task_sql(sql: str | None, file: str | None, sql_dir: str | None) -> str:
    """Inline SQL wins; otherwise read the named file from ``sql_dir``."""
    if sql is not None and sql.strip():
        return sql
    if file:
        candidates = [file] if os.path.isabs(file) else []
        if sql_dir:
            candidates.append(os.path.join(sql_dir, file))
        for path in candidates:
            if os.path.isfile(path):
                with open(path, encoding="utf-8-sig") as fh:
                    return fh.read()
        raise TaskSqlError(f"SQL file not found: {file}")
    raise TaskSqlError("task has neither SQL text nor a SQL file")
