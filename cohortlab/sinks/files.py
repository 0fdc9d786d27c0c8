"""Writing reports as CSV, TSV and JSON, and reading them back.

Each report is a folder of part files written by the executors; nothing is
gathered on the driver. CSV and TSV are UTF-8 with a byte-order mark (each
part file starts with one), a header row, quotes doubled inside quoted
cells, NULL written as nothing and empty text as ``""``, and no trimming, so
text round-trips unchanged. JSON is one object per line with every column
present (NULL written as ``null``), non-ASCII text as UTF-8 and timestamps to
the microsecond.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.functions.csvtext import BYTE_ORDER_MARK
from cohortlab.session import observed_rows, run_stamp

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Formats the exporter writes, and the separator of each delimited one.
DELIMITED_FORMATS = {"csv": ",", "tsv": "\t", "txt": "\t"}
TEXT_FORMATS = (*DELIMITED_FORMATS, "json")

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", bom: bool = True, mode: str = "errorifexists") -> str:
    """Write ``df`` as delimited text under ``path``; returns ``path``."""
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    out.write.mode(mode).options(**_CSV_OPTIONS).option("sep", sep).csv(path)
    return path


def read_csv_report(
    spark: SparkSession, path: str, sep: str = ",", schema: str | StructType | None = None, infer_types: bool = False
) -> DataFrame:
    """Read a headed CSV report: cells as text, typed by ``schema``, or inferred with ``infer_types``.

    Prefer a known schema: inference reads the data an extra time.

    An unquoted empty cell is NULL and a quoted empty cell (``""``) is empty
    text: the reader's own NULL marker is set to a character reports never
    hold, so the two stay apart.
    """
    reader = (
        spark.read.options(**_CSV_OPTIONS)
        .option("sep", sep)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if df.columns and df.columns[0].startswith(BYTE_ORDER_MARK):
        df = df.withColumnRenamed(df.columns[0], df.columns[0][len(BYTE_ORDER_MARK):])
    return df


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as JSON Lines under ``path``; returns ``path``."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .json(path)
    )
    return path


def read_json_report(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a report written by :func:`write_json` with its schema."""
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


@dataclass(frozen=True)
class ExportRecord:
    """Outcome of one requested format."""

    format: str
    status: str  # written, skipped or failed
    rows: int | None
    path: str | None
    error: str | None = None
    columns: int | None = None


def normalize_formats(formats: Sequence[str]) -> list[str]:
    """Lower-cased, trimmed, de-duplicated formats in request order."""
    seen: dict[str, None] = {}
    for f in formats:
        if f is None:
            continue
        seen.setdefault(f.strip().lower(), None)
    return list(seen)


def export_result(
    df: DataFrame,
    out_dir: str,
    prefix: str,
    formats: Sequence[str] = ("csv",),
    stamp: str | None = None,
    raise_on_failure: bool = True,
) -> list[ExportRecord]:
    """Write one result in several formats under ``<out_dir>/<prefix>_<stamp>.<format>``.

    The result is computed once: persisted if it is written in several formats,
    with its rows counted while the first one is written. Unknown formats
    are skipped; every format is tried, and if any failed an error is raised
    afterwards (unless ``raise_on_failure`` is false).
    """
    stamp = stamp or run_stamp()
    wanted = normalize_formats(formats)
    records: list[ExportRecord] = []
    owned = not df.is_cached and sum(fmt in TEXT_FORMATS for fmt in wanted) > 1
    cached = df.persist(StorageLevel.MEMORY_AND_DISK) if owned else df
    try:
        rows = None
        for fmt in wanted:
            if fmt not in TEXT_FORMATS:
                records.append(ExportRecord(fmt, "skipped", None, None))
                continue
            path = f"{out_dir.rstrip('/')}/{prefix}_{stamp}.{fmt}"
            try:
                counted = Observation()
                out = cached.observe(counted, F.count(F.lit(1)).alias("rows")) if rows is None else cached
                if fmt == "json":
                    write_json(out, path)
                else:
                    write_csv(out, path, sep=DELIMITED_FORMATS[fmt])
                rows = observed_rows(counted, cached) if rows is None else rows
                records.append(ExportRecord(fmt, "written", rows, path, columns=len(cached.columns)))
            except Exception as exc:  # every format is tried before failing
                records.append(ExportRecord(fmt, "failed", None, path, str(exc)))
    finally:
        if owned:
            cached.unpersist()
    failed = [r for r in records if r.status == "failed"]
    if failed and raise_on_failure:
        raise RuntimeError(
            "export failed for " + ", ".join(f"{r.format}: {r.error}" for r in failed)
        )
    return records


def export_report_frame(spark: SparkSession, records: Sequence[ExportRecord]) -> DataFrame:
    """The export outcome as a small DataFrame: ``format, status, rows, columns, path``."""
    return spark.createDataFrame(
        [(r.format, r.status, r.rows, r.columns, r.path) for r in records],
        "format string, status string, rows bigint, columns int, path string",
    )
