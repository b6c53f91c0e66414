"""Column expressions for review times.

Review dates arrive as epoch seconds in a double.  The analyses use whole
seconds, truncated toward zero, as an instant.  Calendar fields are taken on
the UTC clock unless a zone is named, whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_time(c: str | Column = "review_date") -> Column:
    """Epoch seconds (double) -> timestamp, truncated toward zero; null stays null."""
    return F.timestamp_seconds(_col(c).try_cast("long"))


def wall_clock(ts: Column, zone: str = "UTC") -> Column:
    """The local date and time that ``zone``'s clock shows at an instant, to the second.

    The result has no zone, so the session's own zone never comes in, not even at hours that its
    clock skips.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(ts).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def calendar_year(c: str | Column = "review_date", zone: str = "UTC") -> Column:
    """Calendar year of the truncated review time on ``zone``'s clock."""
    return F.year(wall_clock(review_time(c), zone))


def format_time(c: str | Column = "review_date", zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of the truncated review time in ``zone``."""
    return wall_clock(review_time(c), zone).cast("string")


def utc_fields(ts: Column) -> dict[str, Column]:
    """Year, month, ISO weekday (1 = Monday) and hour of an instant, in UTC."""
    w = wall_clock(ts, "UTC")
    return {
        "year": F.year(w),
        "month": F.month(w),
        "weekday": ((F.dayofweek(w) + 5) % 7) + 1,
        "hour": F.hour(w),
    }
