"""Typing and filtering hand-made model inputs.

Daily LTV curves and monthly MAU series are typed by hand and loaded as
text. Cleaning checks the required columns (naming what is missing, before
any job starts), keeps rows with a usable day or date, and turns values into
numbers. Junk values become 0 (``missing="zero"``, what the command-line
models have always received) or stay unknown (``missing="null"``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.dates import parse_report_date
from cohortlab.functions.numbers import plain_decimal, plain_whole_day

LTV_REQUIRED = ("num_day", "actual_rr", "actual_arpu")
MAU_REQUIRED = ("data_date", "nuu", "ouu", "ruu")
MAU_RATES = ("nuu_retention_rate", "ouu_retention_rate", "ruu_retention_rate")


class MissingColumnsError(ValueError):
    """Input lacks required columns; the message names them."""


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> None:
    """Raise :class:`MissingColumnsError` naming every required column ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def _value(column: str, missing: str):
    if missing == "zero":
        return plain_decimal(column, 0.0)
    if missing == "null":
        return plain_decimal(column)
    raise ValueError(f"missing must be 'zero' or 'null', not {missing!r}")


def clean_ltv_input(curves: DataFrame, missing: str = "zero") -> DataFrame:
    """Typed daily curve rows: ``num_day`` int >= 1, ``actual_rr`` and ``actual_arpu`` doubles.

    Days must be plain decimals (``'3'``, ``'3.0'``); they are truncated toward
    zero and kept when at least 1. Other columns pass through unchanged;
    repeated day rows stay separate rows and values are not clamped.
    """
    require_columns(curves, LTV_REQUIRED, "LTV input")
    typed = curves.withColumns(
        {
            "num_day": plain_whole_day("num_day"),
            "actual_rr": _value("actual_rr", missing),
            "actual_arpu": _value("actual_arpu", missing),
        }
    )
    return typed.where(F.col("num_day") >= 1)


def clean_mau_input(series: DataFrame, missing: str = "zero") -> DataFrame:
    """Typed monthly series rows: real ``data_date``, numeric counts and rates.

    Rows whose date is not a real calendar date in an accepted spelling are
    dropped. Counts and rates that are not plain decimals become 0.
    """
    require_columns(series, MAU_REQUIRED, "MAU input")
    values = {c: _value(c, missing) for c in (*MAU_REQUIRED[1:], *MAU_RATES) if c in series.columns}
    typed = series.withColumn("data_date", parse_report_date("data_date")).withColumns(values)
    for rate in MAU_RATES:
        if rate not in typed.columns:
            typed = typed.withColumn(rate, F.lit(None).cast("double"))
    return typed.where(F.col("data_date").isNotNull())
