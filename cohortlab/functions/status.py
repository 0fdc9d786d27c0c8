"""Player status priority.

A player seen under several daily labels in a month gets the best one, by
priority new (``nuu``), returning (``ruu``), old (``ouu``), then anything
else (NULL, ``'unknown'``, ``'NUU'``...) as ``'other'``. Matching is exact
and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels in priority order; anything else ranks last as "other".
STATUS_PRIORITY = ("nuu", "ruu", "ouu")
OTHER_STATUS = "other"


def status_rank(user_type: str | Column) -> Column:
    """1 for nuu, 2 for ruu, 3 for ouu, 4 for any other value or NULL."""
    t = F.col(user_type) if isinstance(user_type, str) else user_type
    rank = F.when(t == STATUS_PRIORITY[0], 1)
    for i, name in enumerate(STATUS_PRIORITY[1:], start=2):
        rank = rank.when(t == name, i)
    return rank.otherwise(len(STATUS_PRIORITY) + 1)


def status_name(rank: str | Column) -> Column:
    """Label of a rank produced by :func:`status_rank`."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return F.element_at(F.array(*[F.lit(s) for s in (*STATUS_PRIORITY, OTHER_STATUS)]), r)
