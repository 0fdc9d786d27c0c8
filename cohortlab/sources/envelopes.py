"""Saved query responses: header-plus-rows JSON envelopes.

A response is a JSON object holding a header list and a row list, or such an
object under ``data`` (``{"return_code": 0, "data": {...}}``). Several key
spellings occur; the first non-empty one wins:

* header: ``header``, ``columns``, ``headers``
* rows: ``rows``, ``result``, ``results``, ``list``

Cells are kept as text: strings unchanged, numbers as written in the payload,
JSON null as NULL. Payloads that are not valid JSON, also those with text after
the object, and those nested more deeply than the reader can follow (some
thousand levels) are quarantined with their id. Of a repeated key the last value
counts. Payloads are read by Python's JSON reader, since Spark's own rewrites
numbers and refuses repeated keys and very large values.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.csvtext import BYTE_ORDER_MARK, csv_line

# Accepted key spellings, in the order they are tried.
HEADER_KEYS = ("header", "columns", "headers")
ROW_KEYS = ("rows", "result", "results", "list")

_PARSED = "struct<valid_json: boolean, header: array<string>, rows: array<array<string>>>"
_ARROW_PARSED = pa.struct([("valid_json", pa.bool_()), ("header", pa.list_(pa.string())), ("rows", pa.list_(pa.list_(pa.string())))])


class _Number(str):
    """A number as written."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _json_text(value) -> str:
    """``value`` as JSON with numbers as written, however deeply it is nested."""
    done: list[str] = []
    # What is still to be written, last first: values, and finished text in tuples.
    todo = [value]
    while todo:
        item = todo.pop()
        if isinstance(item, tuple):
            done.append(item[0])
        elif isinstance(item, _Number):
            done.append(str(item))
        elif isinstance(item, (list, dict)):
            named = isinstance(item, dict)
            parts: list = [("{" if named else "[",)]
            for number, inner in enumerate(item):
                parts.append((f"{', ' if number else ''}{json.dumps(inner) + ': ' if named else ''}",))
                parts.append(item[inner] if named else inner)
            todo.extend(reversed([*parts, ("}" if named else "]",)]))
        else:
            done.append(json.dumps(item))
    return "".join(done)


def _cell_text(value) -> str | None:
    """Text of a cell; lists and objects as JSON."""
    if isinstance(value, str):
        return value.encode("utf-8", "replace").decode()
    return None if value is None else _json_text(value)


def read_envelope(payload: str | None) -> dict:
    """Whether a payload is valid JSON, and its header and rows where it has them."""
    try:
        found = json.loads(payload or "", parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return {"valid_json": False}
    if not isinstance(found, dict):
        return {"valid_json": True}
    if isinstance(found.get("data"), dict):
        found = found["data"]
    header, rows = (next((found[k] for k in keys if isinstance(found.get(k), list) and found[k]), None) for keys in (HEADER_KEYS, ROW_KEYS))
    return {
        "valid_json": True,
        "header": header and [_cell_text(name) for name in header],
        "rows": rows and [[_cell_text(cell) for cell in row] if isinstance(row, list) else [] for row in rows],
    }


def parse_envelopes(envelopes: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``valid_json``, ``header`` and ``rows`` columns parsed from ``payload``.

    ``header`` or ``rows`` is NULL when the envelope lacks a non-empty one.
    """

    @F.arrow_udf(_PARSED)
    def parse(payloads: pa.Array) -> pa.Array:
        return pa.array((read_envelope(p.as_py()) for p in payloads), _ARROW_PARSED)

    # Declared nondeterministic so that filters on the result don't parse a second time.
    parsed = envelopes.withColumn("__parsed", parse.asNondeterministic()(payload))
    return parsed.select(*envelopes.columns, "__parsed.*")


def flatten_envelopes(envelopes: DataFrame, keys: tuple[str, ...] = ("envelope_id", "task_name")) -> DataFrame:
    """One row per data row and header position of every usable envelope.

    Columns: ``keys``, ``row_no`` and ``col_no`` (zero-based), ``column_name``
    and ``value``. Short rows give NULL cells; cells beyond the header are
    dropped.
    """
    return parsed_cells(parse_envelopes(envelopes), keys)


def parsed_cells(parsed: DataFrame, keys: tuple[str, ...] = ("envelope_id", "task_name")) -> DataFrame:
    """:func:`flatten_envelopes` of envelopes that are parsed already."""
    parsed = parsed.where(F.col("header").isNotNull() & F.col("rows").isNotNull())
    by_row = parsed.select(*keys, "header", F.posexplode("rows").alias("row_no", "row"))
    cells = by_row.select(
        *keys, "row_no", "row", F.posexplode("header").alias("col_no", "column_name")
    )
    return cells.select(
        *keys,
        F.col("row_no").cast("int").alias("row_no"),
        F.col("col_no").cast("int").alias("col_no"),
        "column_name",
        F.get(F.col("row"), F.col("col_no")).alias("value"),
    )


def quarantined_envelopes(
    envelopes: DataFrame, keys: tuple[str, ...] = ("envelope_id", "task_name"), keep_payload: bool = False
) -> DataFrame:
    """Envelopes whose payload is not valid JSON, kept by id (and payload) for inspection."""
    cols = [*keys, "payload"] if keep_payload else list(keys)
    return parse_envelopes(envelopes).where(~F.col("valid_json")).select(*cols)


def latest_usable_envelopes(envelopes: DataFrame) -> DataFrame:
    """Per task, the newest envelope with a header and at least one row.

    Newest by ``fetched_at``, ties to the largest ``envelope_id``. Columns:
    ``task_name, envelope_id, rows, header_columns``.
    """
    parsed = parse_envelopes(envelopes).where(F.col("header").isNotNull() & F.col("rows").isNotNull())
    chosen = parsed.groupBy("task_name").agg(
        F.max_by(
            F.struct(
                F.col("envelope_id"),
                F.size("rows").cast("long").alias("rows"),
                F.size("header").alias("header_columns"),
            ),
            F.struct("fetched_at", "envelope_id"),
        ).alias("e")
    )
    return chosen.select("task_name", "e.envelope_id", "e.rows", "e.header_columns")


def write_envelope_tables(envelopes: DataFrame, chosen: DataFrame, out_dir: str, stamp: str) -> str:
    """Write each chosen envelope's rows as a CSV file with its header.

    One folder per task, ``<out_dir>/table=<task_name>_<stamp>/``, holding one
    UTF-8 CSV file (byte-order mark, header line, then the rows in order;
    short rows padded with empty cells). Returns ``out_dir``.
    """
    picked = parse_envelopes(envelopes.join(chosen.select("envelope_id"), "envelope_id", "left_semi"))
    table = F.concat(F.col("task_name"), F.lit("_" + stamp))
    records = picked.select(
        table.alias("table"), F.size("header").alias("width"), F.posexplode(F.concat(F.array("header"), F.col("rows"))).alias("seq", "row")
    )
    line = csv_line(F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get(F.col("row"), i)))
    mark = F.when(F.col("seq") == 0, BYTE_ORDER_MARK).otherwise("")
    lines = records.select("table", "seq", F.concat(mark, line).alias("line"))
    (
        lines.repartition("table")
        .sortWithinPartitions("table", "seq")
        .select("table", "line")
        .write.partitionBy("table")
        .text(out_dir)
    )
    return out_dir
