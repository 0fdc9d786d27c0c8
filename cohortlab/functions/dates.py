"""Day keys, months and report dates.

Warehouse tables key days as integers written yyyymmdd. Month reports use
either the text ``yyyyMM`` (first six characters of the key) or the integer
``yyyymm`` (integer division by 100; plain ``/`` would give 202503.15 and
silently group by day). Calendar arithmetic goes through real dates so that
month and year ends roll over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text(day: str | Column) -> Column:
    """``yyyyMM`` text of a yyyymmdd key: its first six characters."""
    return F.substring(_c(day).cast("string"), 1, 6)


def month_number(day: str | Column) -> Column:
    """Integer ``yyyymm`` of a yyyymmdd key (integer division, remainder dropped)."""
    return (_c(day) / 100).cast("int")


def day_key_to_date(day: str | Column) -> Column:
    """DATE of a yyyymmdd integer key."""
    d = _c(day)
    return F.make_date((d / 10000).cast("int"), ((d / 100).cast("int") % 100), d % 100)


def date_to_day_key(date: str | Column) -> Column:
    """yyyymmdd integer key of a DATE."""
    d = _c(date)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def add_days_to_day_key(day: str | Column, days: int) -> Column:
    """Key of the calendar day ``days`` after a yyyymmdd key (20250228 + 1 = 20250301)."""
    return date_to_day_key(F.date_add(day_key_to_date(day), days))


def first_of_month(day: str | Column) -> Column:
    """DATE of the first day of the month of a yyyymmdd key."""
    d = _c(day)
    return F.make_date((d / 10000).cast("int"), ((d / 100).cast("int") % 100), F.lit(1))


# Accepted report-date spellings, tried in this order after trimming.
_ISO_DAY = r"^(\d{4})-(\d{2})-(\d{2})$"
_ISO_DAY_TIME = r"^(\d{4})-(\d{2})-(\d{2}) \d{2}:\d{2}:\d{2}$"
_COMPACT_DAY = r"^(\d{4})(\d{2})(\d{2})$"
_SLASH_DAY = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
_COMPACT_MONTH = r"^(\d{4})(\d{2})$"


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    """DATE from parts, NULL unless the parts name a real calendar day."""
    month_ok = (m >= 1) & (m <= 12)
    first = F.make_date(y, F.when(month_ok, m).otherwise(F.lit(1)), F.lit(1))
    day_ok = (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
    return F.when(month_ok & day_ok, F.make_date(y, m, d))


def parse_report_date(text: str | Column) -> Column:
    """Parse a hand-typed report date; NULL for anything that is not a real date.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (time dropped), ``yyyyMMdd``,
    ``yyyy/M/d`` and ``yyyyMM`` (first of the month). ``2025-13-31`` and
    ``2025-02-30`` are rejected rather than rolled over.
    """
    t = F.trim(_c(text))

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx).cast("int")

    candidates = []
    for pattern in (_ISO_DAY, _ISO_DAY_TIME, _COMPACT_DAY, _SLASH_DAY):
        candidates.append(
            F.when(t.rlike(pattern), _valid_date(part(pattern, 1), part(pattern, 2), part(pattern, 3)))
        )
    candidates.append(
        F.when(
            t.rlike(_COMPACT_MONTH),
            _valid_date(part(_COMPACT_MONTH, 1), part(_COMPACT_MONTH, 2), F.lit(1)),
        )
    )
    return F.coalesce(*candidates)
