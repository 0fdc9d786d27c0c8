"""Numbers typed by hand, and exact percentages.

Hand-made model inputs hold text such as ``' 0.2 '``, ``'35%'``, ``'NaN'``,
``'1d'``, ``'1,2'`` or ``'-'``. Only plain decimals count as numbers: an
optional sign, digits and an optional fraction. A bare ``try_cast`` would
accept ``'NaN'``, ``'inf'`` and ``'1d'``, so the text is matched first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; surrounding white space is allowed.
PLAIN_DECIMAL = r"^\s*([+-]?\d+(?:\.\d+)?)\s*$"
# The integer part (with sign) of a plain decimal.
PLAIN_DECIMAL_INTEGER_PART = r"^\s*([+-]?\d+)(?:\.\d+)?\s*$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text: str | Column, otherwise: Column | float | None = None) -> Column:
    """DOUBLE of a plain decimal text, else ``otherwise`` (NULL by default)."""
    t = _c(text)
    value = F.when(t.rlike(PLAIN_DECIMAL), F.regexp_extract(t, PLAIN_DECIMAL, 1).cast("double"))
    if otherwise is None:
        return value
    fallback = otherwise if isinstance(otherwise, Column) else F.lit(float(otherwise))
    return F.coalesce(value, fallback)


def plain_whole_day(text: str | Column) -> Column:
    """Day number of a plain decimal text truncated toward zero, else NULL.

    ``'3.0'`` gives 3, ``'0.5'`` gives 0 and ``'-1'`` gives -1; callers keep
    days of at least 1. Values beyond INT range give NULL.
    """
    t = _c(text)
    return F.when(
        t.rlike(PLAIN_DECIMAL),
        F.regexp_extract(t, PLAIN_DECIMAL_INTEGER_PART, 1).try_cast("int"),
    )


def half_up_percent(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, computed exactly.

    Integer arithmetic avoids the binary rounding of doubles (33.335 would
    otherwise round down). NULL when ``whole`` is 0. Both inputs are
    non-negative counts.
    """
    p = _c(part).cast("long")
    w = _c(whole).cast("long")
    num = p * 20000 + w
    den = w * 2
    hundredths = (num - num % den) / den
    return F.when(w > 0, hundredths / 100.0)
