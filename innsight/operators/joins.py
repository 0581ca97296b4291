"""Joins of the facts to their dimensions.

The calendar and the room list are fixed-domain dimensions (one row per day of the
calendar, one per room type). They are broadcast, but only behind a size check: the
optimizer's estimate of the side's size (from file sizes, no job) must stay under
``BROADCAST_LIMIT_BYTES``; a larger side is joined without a hint. The hotel list grows with
the business: only its needed columns are projected, and that projection goes through the
same size check, falling back to a shuffled sort-merge join (with adaptive skew splitting)
beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest estimated size of a dimension that is broadcast explicitly.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``, read from its plan statistics without a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its estimated size is at most ``limit_bytes``, else as is."""
    return F.broadcast(df) if estimated_size_bytes(df) <= limit_bytes else df


def attach_calendar(df: DataFrame, calendar: DataFrame, how: str = "inner",
                    keep_date: bool = False, on: str = "check_in_date") -> DataFrame:
    """Join the calendar on ``df[on] = calendar.date``."""
    cal = broadcast_if_small(calendar)
    out = df.join(cal, df[on] == cal["date"], how)
    return out if keep_date else out.drop(cal["date"])


def attach_rooms(df: DataFrame, rooms: DataFrame, how: str = "inner",
                 keep_id: bool = False, on: str = "room_category") -> DataFrame:
    """Join the room list on ``df[on] = rooms.room_id`` (both already right-trimmed)."""
    r = broadcast_if_small(rooms)
    out = df.join(r, df[on] == r["room_id"], how)
    return out if keep_id else out.drop(r["room_id"])


def attach_hotels(df: DataFrame, hotels: DataFrame, how: str = "inner",
                  columns: tuple[str, ...] = ("property_name", "category", "city")) -> DataFrame:
    """Join hotel attributes on property_id. A hotel listed twice yields two rows.

    Only the needed hotel columns are kept, and that projection is broadcast while its
    estimated size is under the limit, so the bookings (where one hotel can hold a large
    share of the rows) are not shuffled by hotel. Beyond the limit the join is left to
    adaptive execution, which splits a skewed hotel's partition in a sort-merge join.
    """
    h = broadcast_if_small(hotels.select("property_id", *columns))
    return df.join(h, "property_id", how)


def rejoin_dimension(df: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Repeat a lookup idempotently: columns the dimension brings replace same-named ones."""
    keys = [on] if isinstance(on, str) else list(on)
    clash = [c for c in dim.columns if c in df.columns and c not in keys]
    return df.drop(*clash).join(dim, keys, how)
