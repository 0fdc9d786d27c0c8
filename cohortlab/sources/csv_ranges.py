"""CSV logs of any size, read in byte ranges.

Spark reads a log in ranges of bytes and hands out its lines. Whether a line
break ends a record depends on whether it stands inside quotes, which a range
cannot tell by itself. So two passes are made:

1. Each range works out how it ends for both cases, beginning inside or outside
   a quoted cell. Put together in file order, these answers tell how every range
   really begins.
2. Each range cuts its lines into records. The one that is cut by the end of a
   range gets its missing lines from the first pass.

The driver gets one entry a file, and one for each range that begins inside a
quoted cell, with the lines that end this cell. A record with a quote that is
never closed reaches to the end of its file. Cells follow the same rules as in
whole files held as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.csvtext import BYTE_ORDER_MARK, split_cells
from cohortlab.session import materialize
from cohortlab.sources.csv_exports import event_indexes

# Whole cells from the start of a cell on, and the rest of a cell that began inside quotes.
_CELLS = re.compile(r'(?:"(?:[^"]|"")*+"[^,]*+(?:,|\Z)|[^",][^,]*+(?:,|\Z)|,)*+')
_REST = re.compile(r'(?:[^"]|"")*+"[^,]*+(?:,|\Z)')


def ends_open(line: str, opened: bool) -> bool:
    """Whether a quoted cell is still open after ``line``, given whether one was before it."""
    if '"' not in line:
        return opened
    start = 0
    if opened:
        rest = _REST.match(line)
        if not rest:
            return True
        start = rest.end()
    return _CELLS.match(line, start).end() < len(line)


class _Range:
    """What the first pass finds out about one range."""

    def __init__(self, path: str, start: int):
        self.path, self.start = path, start
        # Whether the range ends inside quotes if it begins outside, and if it begins inside them.
        self.outside, self.inside = False, True
        self.rest: list[str] = []
        self.rest_ends = False
        self.header: list[str] = []
        self.header_ends = start > 0

    def read(self, line: str) -> None:
        same = self.outside == self.inside
        self.outside = ends_open(line, self.outside)
        self.inside = self.outside if same else ends_open(line, self.inside)
        if not self.rest_ends:
            self.rest.append(line)
            self.rest_ends = not self.inside
        if not self.header_ends and (self.header or line.strip("\r" + BYTE_ORDER_MARK)):
            self.header.append(line)
            self.header_ends = not self.outside

    def row(self) -> dict:
        """``rest`` are the lines up to the end of a cell that began earlier; ``header`` the first record of a file."""
        return {
            "path": self.path, "start": self.start, "outside": self.outside, "inside": self.inside,
            "rest": "\n".join(self.rest), "rest_ends": self.rest_ends, "header": "\n".join(self.header), "header_ends": self.header_ends,
        }


def _record(lines: list[str]) -> str:
    return "\n".join(lines).removeprefix(BYTE_ORDER_MARK).removesuffix("\r")


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, list[str]]]:
    """Path, range start and lines, for each stretch of lines from one range."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("path", "start", "value")), strict=True)
        for (path, start), part in groupby(rows, key=itemgetter(0, 1)):
            yield path, start, [row[2] for row in part]


def _surveyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for path, start, lines in _lines(batches):
        if current is None or (current.path, current.start) != (path, start):
            if current is not None:
                yield pa.RecordBatch.from_pylist([current.row()], _SURVEY)
            current = _Range(path, start)
        for line in lines:
            current.read(line)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.row()], _SURVEY)


_SURVEY = pa.schema([
    ("path", pa.string()), ("start", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_()),
    ("rest", pa.string()), ("rest_ends", pa.bool_()), ("header", pa.string()), ("header_ends", pa.bool_()),
])


def _begins_inside(survey: DataFrame) -> DataFrame:
    """Ranges that begin inside quotes, with the start of the range before each.

    A range either ends the same way however it begins, or leaves the case as
    it is, or turns it round. So the case before a range follows from the last
    range of the first kind and the number of turns since.
    """
    place = Window.partitionBy("path").orderBy("start")
    so_far = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(so_far)
    fixed = F.when(F.col("outside") == F.col("inside"), (F.col("outside").cast("int") + F.col("turns")) % 2)
    ends = survey.withColumn("turns", turns).withColumn("fixed", fixed)
    after = (F.coalesce(F.last("fixed", ignorenulls=True).over(so_far), F.lit(0)) + F.col("turns")) % 2
    cases = ends.withColumn("after", after)
    cases = cases.withColumn("before", F.lag("after", 1, 0).over(place)).withColumn("previous", F.lag("start").over(place))
    return cases.where("before = 1").select("path", "start", "previous", "rest", "rest_ends")


def read_log_records(spark: SparkSession, path: str) -> DataFrame:
    """Data records of the CSV log at ``path``, a file or a folder of part files that each have a header.

    Columns: ``header`` (cells), ``event_idx``, ``record_no`` (a number of its
    own for each record, with gaps) and ``record`` (raw text). Blank lines and
    leading byte-order marks are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    )
    schema = "path string, start long, outside boolean, inside boolean, rest string, rest_ends boolean, header string, header_ends boolean"
    survey = materialize(lines.mapInArrow(_surveyed, schema))
    missing: dict[tuple[str, int], str] = {}
    inside: set[tuple[str, int]] = set()
    # From the last range on, since a cell may reach over several.
    for r in sorted(_begins_inside(survey).collect(), key=lambda r: (r.path, -r.start)):
        inside.add((r.path, r.start))
        more = missing.get((r.path, r.start)) if not r.rest_ends else None
        missing[r.path, r.previous] = r.rest if more is None else f"{r.rest}\n{more}"
    headers = {
        r.path: _record([r.header] if r.header_ends else [r.header, missing.get((r.path, 0), "")])
        for r in survey.where("start = 0").select("path", "header", "header_ends").collect()
    }
    different = {header: number for number, header in enumerate(sorted(set(headers.values())))}
    numbers = {name: different[header] for name, header in headers.items()}
    shared = spark.sparkContext.broadcast((numbers, inside, missing))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, inside, missing = shared.value
        current, opened, skip, skip_header, held = None, False, False, False, []

        def rest() -> list[str]:
            """The record that the end of the range cuts."""
            return [_record([*held, missing[current]] if current in missing else held)] if held and not skip_header else []

        def batch(records: list[str], name: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([numbers[name]] * len(records), pa.int32()), pa.array(records, pa.string())], ["number", "record"])

        for name, start, lines in _lines(batches):
            if current != (name, start):
                if current is not None:
                    yield batch(rest(), current[0])
                current, held = (name, start), []
                opened = skip = current in inside
                skip_header = start == 0
            records = []
            for line in lines:
                opened = ends_open(line, opened)
                if skip:
                    skip = opened
                    continue
                if not held and not opened and not line.strip("\r" if not skip_header else "\r" + BYTE_ORDER_MARK):
                    continue
                held.append(line)
                if not opened:
                    if not skip_header:
                        records.append(_record(held))
                    held, skip_header = [], False
            yield batch(records, name)
        if current is not None:
            yield batch(rest(), current[0])

    records = lines.mapInArrow(cut, "number int, record string")
    cells = spark.createDataFrame([(n, h) for h, n in different.items()], "number int, header string").withColumn("header", split_cells("header"))
    named = records.join(cells.withColumn("event_idx", event_indexes(F.col("header"))), "number")
    return named.select("header", "event_idx", F.monotonically_increasing_id().alias("record_no"), "record")
