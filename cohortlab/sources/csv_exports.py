"""CSV event exports, whole files held as text.

Exports come as a table of files (``file_id``, ``path``, ``modified_at``,
``body``) or as a folder tree read with :func:`read_export_folder`. Each file
is parsed inside the task that holds it: records follow CSV rules, the first
record is the header, blank lines are skipped, and a leading byte-order mark
is ignored. Files with different headers are parsed in the same job.

The event label of a record is its first non-blank cell among the event
columns: header names equal, ignoring case, to ``#event_name``,
``$part_event``, ``event_name`` or ``a_typ``, in header order; with none,
the second column. It is ``'Unknown'`` when all are blank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.csvtext import split_cells, split_records, without_mark

# Header names of event columns, compared ignoring case.
EVENT_COLUMN_NAMES = ("#event_name", "$part_event", "event_name", "a_typ")
# A cell counts as a label when it has a character that is not white space.
_NOT_BLANK = r"(?U)\S"
UNKNOWN_EVENT = "Unknown"

# Glob for CSV files whatever the case of the extension.
CSV_GLOB = "*.[cC][sS][vV]"


def read_export_folder(spark: SparkSession, path: str, glob: str = CSV_GLOB) -> DataFrame:
    """Read every CSV export under ``path`` (recursively) as one row per file.

    Columns: ``file_id`` (hash of the path), ``path``, ``modified_at`` and
    ``body`` (UTF-8 text).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.decode("content", "UTF-8").alias("body"),
    )


def is_csv_path(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.lower(p).endswith(".csv")


def event_indexes(header: Column) -> Column:
    """Zero-based positions of the event columns of a header (or [1])."""
    names = F.array(*[F.lit(n) for n in EVENT_COLUMN_NAMES])
    positions = F.when(F.size(header) > 0, F.sequence(F.lit(0), F.size(header) - 1)).otherwise(
        F.array().cast("array<int>")
    )
    found = F.filter(positions, lambda i: F.array_contains(names, F.lower(F.get(header, i))))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(1)))


def export_files(exports: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per file with its parsed ``header``, ``event_idx`` and ``records``.

    ``records`` holds the raw text of the data records, header excluded.
    """
    recs = split_records(without_mark("body"))
    files = exports.select(*keep, recs.alias("_recs"))
    header = split_cells(F.get(F.col("_recs"), 0))
    return files.select(
        *keep,
        F.coalesce(header, F.array().cast("array<string>")).alias("header"),
        F.slice("_recs", 2, 2147483647).alias("records"),
    ).withColumn("event_idx", event_indexes(F.col("header")))


def export_records(exports: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per data record: ``keep``, ``header``, ``event_idx``, ``record_no`` (from 1), ``record``."""
    files = export_files(exports, keep)
    return files.select(
        *keep,
        "header",
        "event_idx",
        F.posexplode("records").alias("_pos", "record"),
    ).select(*keep, "header", "event_idx", (F.col("_pos") + 1).cast("long").alias("record_no"), "record")


def event_label(cells: Column, event_idx: Column) -> Column:
    """First non-blank event cell of a record, untrimmed, else ``'Unknown'``."""
    candidates = F.transform(event_idx, lambda i: F.get(cells, i))
    labels = F.filter(candidates, lambda c: c.rlike(_NOT_BLANK))
    return F.coalesce(F.get(labels, 0), F.lit(UNKNOWN_EVENT))


def column_label(header: Column, index: Column) -> Column:
    """Header name at ``index``, or ``Column_<index>`` beyond the header."""
    return F.when(index < F.size(header), F.get(header, index)).otherwise(
        F.concat(F.lit("Column_"), index.cast("string"))
    )


def with_cells(records: DataFrame) -> DataFrame:
    """Add ``cells`` (ARRAY of texts) and ``event_name`` to records."""
    cells = split_cells("record")
    return records.withColumn("cells", cells).withColumn(
        "event_name", event_label(F.col("cells"), F.col("event_idx"))
    )


def export_cells(records: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per non-empty cell of records that already carry ``cells``.

    Columns: ``keep``, ``record_no``, ``column_index``, ``column_name``,
    ``event_name``, ``cell``.
    """
    exploded = records.select(
        *keep,
        "record_no",
        "header",
        "event_name",
        F.posexplode("cells").alias("column_index", "cell"),
    ).where(F.col("cell") != "")
    return exploded.select(
        *keep,
        "record_no",
        F.col("column_index").cast("int").alias("column_index"),
        column_label(F.col("header"), F.col("column_index")).alias("column_name"),
        "event_name",
        "cell",
    )
