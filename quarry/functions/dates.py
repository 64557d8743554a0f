"""Date and time column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text timestamps that must match exactly, as in for-hire dispatch records.
EXACT_TIMESTAMP_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# 'Mon Jan 01 10:00:00 PDT 2024': English day, month, day of month, time, zone, year.
POST_DATE_REGEX = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"(\d{2}) \d{2}:\d{2}:\d{2} [A-Z]{2,5} (\d{4})\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_timestamp(c: Column | str, fmt: str | None = None) -> Column:
    """Text or timestamp -> wall-clock ``timestamp_ntz``; unparseable text gives null.

    With ``fmt`` the whole text must match the pattern ``yyyy-MM-dd HH:mm:ss``
    exactly (no padding, slashes or ``T``); without it a lenient cast is used.
    """
    col = _col(c)
    if fmt is None:
        return col.try_cast("timestamp_ntz")
    if fmt != "yyyy-MM-dd HH:mm:ss":
        return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")
    # The exact shape is checked first; the wall-clock text is then cast
    # without passing through any time zone, and impossible dates give null.
    return F.when(col.rlike(EXACT_TIMESTAMP_REGEX), col.try_cast("timestamp_ntz"))


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, month and calendar date of a timestamp."""
    col = _col(c)
    return {"year": F.year(col), "month": F.month(col), "date": F.to_date(col)}


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def in_month(c: Column | str, year: int, month: int) -> Column:
    """Half-open wall-clock range for one calendar month.

    Written as a range (not ``year() = y AND month() = m``) so the bounds reach
    the Parquet scan as pushed filters and row groups outside are skipped.
    """
    start, end = month_bounds(year, month)
    col = _col(c)
    return (col >= wall_clock(start)) & (col < wall_clock(end))


# English month abbreviations in calendar order, as written in post dates.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def post_date(c: Column | str) -> Column:
    """Calendar date written in 'Www Mmm dd HH:mm:ss ZZZ yyyy' text; zone ignored.

    The date is assembled as ``yyyy-MM-dd`` text and cast, so no time zone is
    involved; an impossible date gives null.
    """
    col = _col(c)
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, 1) for x in (F.lit(m), F.lit(f"{i:02d}"))])
    month = months[F.regexp_extract(col, POST_DATE_REGEX, 2)]
    day = F.regexp_extract(col, POST_DATE_REGEX, 3)
    year = F.regexp_extract(col, POST_DATE_REGEX, 4)
    text = F.concat_ws("-", year, month, day)
    return F.when(col.rlike(POST_DATE_REGEX), text.try_cast("date"))


def hour_start(c: Column | str) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in (minutes and seconds zeroed).

    Built from the date parts, so no time zone (and no daylight-saving gap)
    can move it; ``date_trunc`` returns a zoned timestamp instead.
    """
    col = _col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))
