"""Identifier search over CSV exports and the event log.

Every non-empty cell (event cells included) scores one hit per identifier it
contains as a case-sensitive substring, however often the identifier repeats
in it. Hits are counted by identifier, record event label and column name
(columns with the same name share a count); an identifier without hits is
reported as one ``('NOT FOUND', '-', 0)`` row.

The input is read once. A list of identifiers becomes one ``instr`` test per
identifier inside the scan stage, after a cheap per-record pre-filter; it suits
lists as people type them. Identifiers in a DataFrame, of any number, are put
into a filter of bounded size; only parts of cells that pass it are joined with
the identifiers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cohortlab.functions.csvtext import split_cells
from cohortlab.functions.idfilter import candidate_finder
from cohortlab.session import materialize, observed_rows
from cohortlab.sources.csv_exports import (
    export_cells,
    export_files,
    export_records,
    is_csv_path,
    with_cells,
)

NOT_FOUND_EVENT = "NOT FOUND"
NOT_FOUND_COLUMN = "-"
_NOT_BLANK = r"(?U)\S"


def clean_ids(ids: Sequence[str]) -> list[str]:
    """Distinct non-empty identifiers in first-seen order (an empty one would match everything)."""
    seen: dict[str, None] = {}
    for i in ids:
        if i is None or i == "":
            continue
        seen.setdefault(i, None)
    if not seen:
        raise ValueError("no identifiers to search for")
    return list(seen)


def _inline_matches(cell: Column, ids: Sequence[str]) -> Column:
    """ARRAY of the identifiers contained in ``cell``."""
    return F.array_compact(F.array(*[F.when(F.instr(cell, F.lit(i)) > 0, F.lit(i)) for i in ids]))


def _any_match(text: Column, ids: Sequence[str]) -> Column:
    cond = F.lit(False)
    for i in ids:
        cond = cond | (F.instr(text, F.lit(i)) > 0)
    return cond


def add_not_found(hits: DataFrame, ids: DataFrame) -> DataFrame:
    """Append a NOT FOUND row for each identifier without hits; ``hits`` is computed once."""
    empty = ids.select(
        "target_id",
        F.lit(NOT_FOUND_EVENT).alias("event_name"),
        F.lit(NOT_FOUND_COLUMN).alias("column_name"),
        F.lit(0).cast("long").alias("hits"),
    )
    total = F.sum("hits").over(Window.partitionBy("target_id"))
    return hits.unionByName(empty).withColumn("_total", total).where("hits > 0 or _total = 0").drop("_total")


def ids_frame(spark, ids: Sequence[str]) -> DataFrame:
    """A one-column ``target_id`` frame of a short identifier list."""
    return spark.createDataFrame([(i,) for i in ids], "target_id string")


def cell_hits_inline(cells: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Cells x identifiers for a short list: one row per (cell, contained identifier)."""
    return cells.withColumn("target_id", F.explode(_inline_matches(F.col("cell"), ids)))


def cell_hits_join(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """Cells x identifiers for an identifier table: one row per (cell, contained identifier), without the cell's text.

    A filter over the identifiers picks the parts of each cell that may be one;
    only these are joined with the identifiers.
    """
    candidates = candidate_finder(ids)
    return cells.withColumn("target_id", F.explode(candidates("cell"))).drop("cell").join(ids, "target_id")


def count_hits(matches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Hits per ``keys``, identifier, event label and column name."""
    return matches.groupBy(*keys, "target_id", "event_name", "column_name").agg(
        F.count(F.lit(1)).alias("hits")
    )


def _export_matches(exports: DataFrame, ids: Sequence[str] | DataFrame, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Matching cells of exports and the identifier frame."""
    keep = tuple(keep)
    records = export_records(exports, keep)
    if isinstance(ids, DataFrame):
        id_frame = ids.select(F.col(ids.columns[0]).cast("string").alias("target_id")).where("target_id != ''").distinct()
        return cell_hits_join(export_cells(with_cells(records), keep), id_frame), id_frame
    id_list = clean_ids(ids)
    if not any('"' in i for i in id_list):
        # A cell can only hold an identifier if its record, quotes removed, does.
        records = records.where(_any_match(F.replace(F.col("record"), F.lit('"'), F.lit("")), id_list))
    cells = export_cells(with_cells(records), keep)
    return cell_hits_inline(cells, id_list), ids_frame(exports.sparkSession, id_list)


def find_ids(exports: DataFrame, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Hits per identifier, event label and column over all export files, with NOT FOUND rows."""
    matches, id_frame = _export_matches(exports, ids, ("file_id",))
    hits = count_hits(matches)
    return add_not_found(hits, id_frame).orderBy(
        "target_id", F.col("hits").desc(), "event_name", "column_name"
    )


def _search_records(records: DataFrame, ids: Sequence[str]) -> tuple[DataFrame, int]:
    """Hits in the records of one log, with NOT FOUND rows, and the number of records, counted while they are searched."""
    id_list = clean_ids(ids)
    scanned = Observation()
    counted = records.observe(scanned, F.count(F.lit(1)).alias("rows"))
    if not any('"' in i for i in id_list):
        counted = counted.where(_any_match(F.replace(F.col("record"), F.lit('"'), F.lit("")), id_list))
    hits = materialize(count_hits(cell_hits_inline(export_cells(with_cells(counted), ()), id_list)))
    return add_not_found(hits, ids_frame(records.sparkSession, id_list)), observed_rows(scanned, records)


def find_ids_in_log(records: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Hits per identifier, event label and column over the records of one log, read once.

    ``records`` come from :func:`cohortlab.sources.csv_ranges.read_log_records`.
    ``records_scanned``, the same on every row, is their number.
    """
    found, scanned = _search_records(records, ids)
    return found.withColumn("records_scanned", F.lit(scanned).cast("long"))


def find_ids_by_file(exports: DataFrame, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Hits per file, identifier, event label and column (only combinations with hits)."""
    matches, _ = _export_matches(exports, ids, ("file_id",))
    return count_hits(matches, ["file_id"])


def _table_event_label(name: Column) -> Column:
    return F.when(name.rlike(_NOT_BLANK), name).otherwise(F.lit("Unknown"))


def find_ids_in_events(events: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Hits of identifiers in the event log's text cells, by event label and column.

    Cells are ``account_id``, ``event_name`` and ``props`` when non-empty, and
    ``user_id`` as decimal text.
    """
    id_list = clean_ids(ids)
    cells = {
        "user_id": F.col("user_id").cast("string"),
        "account_id": F.col("account_id"),
        "event_name": F.col("event_name"),
        "props": F.col("props"),
    }
    pairs = []
    for name, cell in cells.items():
        for i in id_list:
            pairs.append(F.when(F.instr(cell, F.lit(i)) > 0, F.struct(F.lit(i).alias("target_id"), F.lit(name).alias("column_name"))))
    matches = events.select(
        _table_event_label(F.col("event_name")).alias("event_name"),
        F.explode(F.array_compact(F.array(*pairs))).alias("m"),
    ).select("event_name", "m.target_id", "m.column_name")
    hits = count_hits(matches)
    return add_not_found(hits, ids_frame(events.sparkSession, id_list)).orderBy(
        "target_id", F.col("hits").desc(), "event_name", "column_name"
    )


def latest_csv_file(exports: DataFrame) -> DataFrame:
    """The newest CSV export (extension in any case); ties to the smallest path."""
    return (
        exports.where(is_csv_path("path"))
        .select("file_id", "path", "modified_at")
        .orderBy(F.col("modified_at").desc(), F.col("path").asc())
        .limit(1)
    )


def log_seek(exports: DataFrame, ids: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Search the newest CSV export for identifiers.

    Returns ``(scan, hits)``: ``scan`` is one row with the file's ``file_id``,
    ``path``, file name and data records scanned; ``hits`` lists hits per
    identifier by descending count, with NOT FOUND rows.
    """
    latest = latest_csv_file(exports).first()
    # Only the chosen file's text is read, and once.
    chosen = exports.where(F.col("path") == (latest.path if latest else None)).where(F.col("modified_at") == (latest.modified_at if latest else None))
    hits, records = _search_records(export_records(chosen.limit(1)), ids)
    found = [(latest.file_id, latest.path, latest.path.rpartition("/")[2], records)] if latest else []
    scan = exports.sparkSession.createDataFrame(found, "file_id long, path string, file_name string, records long")
    return scan, hits.orderBy("target_id", F.col("hits").desc(), "event_name", "column_name")


def log_scan_summary(exports: DataFrame) -> DataFrame:
    """Per export file: data records, header width, ragged records and event columns."""
    files = export_files(exports, ("file_id", "path"))
    width = F.size("header")
    ragged = F.aggregate(
        "records",
        F.lit(0).cast("long"),
        lambda acc, r: acc + F.when(F.size(split_cells(r)) > width, 1).otherwise(0).cast("long"),
    )
    return files.select(
        "file_id",
        "path",
        F.size("records").cast("long").alias("records"),
        width.cast("int").alias("header_columns"),
        ragged.alias("ragged_records"),
        F.filter(F.transform("event_idx", lambda i: F.get(F.col("header"), i)), lambda n: n.isNotNull()).alias(
            "event_columns"
        ),
    )


def log_cells(exports: DataFrame) -> DataFrame:
    """Every non-empty cell of every export with its record, column and event label."""
    cells = export_cells(with_cells(export_records(exports, ("file_id",))), ("file_id",))
    return cells.select("file_id", "record_no", "column_index", "column_name", "event_name", "cell")
