"""CSV text held in a column: split a file body into records and cells.

Log exports arrive as whole files. These expressions read them with the
usual CSV rules - comma separator, double-quote quoting, doubled quotes as
an escaped quote, quoted line breaks, ``\\n`` or ``\\r\\n`` line ends - so a
file is parsed inside the task that holds it, with no Python in the loop.

A quote only opens a quoted section at the start of a cell; elsewhere it is
an ordinary character. After a closing quote the rest of the cell up to the
next comma is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted section: runs of non-quotes or doubled quotes between quotes.
_QUOTED = r'"(?:[^"]++|"")*+"'
# Text outside quotes: up to a comma or line end. A carriage return ends a line only before a line feed.
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
# One cell inside a record (line ends only appear inside quotes).
_CELL_IN_RECORD = _QUOTED + _PLAIN + "|" + _PLAIN
# One record: cells joined by commas. Blank lines give empty matches.
RECORD_PATTERN = "(?:" + _CELL_IN_RECORD + ")(?:,(?:" + _CELL_IN_RECORD + "))*+"
# One cell of a record with the comma before it; records get a leading comma
# so that every match is non-empty (an empty match would swallow the next comma).
CELL_PATTERN = r",(" + _QUOTED + r"[^,]*+|[^,]*+)"
# A cell that opens with a quoted section, and what follows the closing quote.
_QUOTED_CELL = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'

BYTE_ORDER_MARK = "﻿"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_mark(body: str | Column) -> Column:
    """``body`` without a leading byte-order mark."""
    return F.regexp_replace(_c(body), "^" + BYTE_ORDER_MARK, "")


def split_records(body: str | Column) -> Column:
    """ARRAY of the non-blank records of a file, in file order."""
    recs = F.regexp_extract_all(_c(body), F.lit(RECORD_PATTERN), 0)
    return F.filter(recs, lambda r: r != "")


def unquote_cell(raw: Column) -> Column:
    """Text of one raw cell: quotes removed and doubled quotes collapsed."""
    quoted = raw.startswith('"') & raw.rlike(_QUOTED_CELL)
    inner = F.regexp_replace(F.regexp_extract(raw, _QUOTED_CELL, 1), '""', '"')
    rest = F.regexp_extract(raw, _QUOTED_CELL, 2)
    return F.when(quoted, F.concat(inner, rest)).otherwise(raw)


def split_cells(record: str | Column) -> Column:
    """ARRAY of the cell texts of one record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _c(record)), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, unquote_cell)


def csv_line(cells: Column, sep: str = ",") -> Column:
    """One CSV line from an ARRAY of texts; NULL cells are written empty.

    Cells holding the separator, a quote or a line break are quoted, with
    quotes doubled, so any reader following CSV rules gets them back.
    """
    special = "[" + ("\\t" if sep == "\t" else sep) + '"\\r\\n]'

    def quote(c: Column) -> Column:
        return F.when(c.isNull(), F.lit("")).when(
            c.rlike(special), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        ).otherwise(c)

    return F.array_join(F.transform(cells, quote), sep)
