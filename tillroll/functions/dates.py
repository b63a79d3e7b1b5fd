"""Date and time expressions: day-first text, integer-coded dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first layouts found in exported extracts: 10/8/2021 and 10-08-2021.
# Day and month may have one or two digits; the year has four.
DAY_FIRST_FORMATS = ("d/M/yyyy", "d-M-yyyy")


def parse_day_first(col: str | Column) -> Column:
    """Day-first text to a date; blank text or a day that does not exist gives null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    well_formed = c.rlike(r"^[0-9]{1,2}([/-])[0-9]{1,2}\1[0-9]{4}$")
    parsed = F.coalesce(*[F.try_to_date(c, fmt) for fmt in DAY_FIRST_FORMATS])
    return F.when(well_formed, parsed)


def parse_iso(col: str | Column) -> Column:
    """yyyy-mm-dd text to a date; other text or a day that does not exist gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def decode_date_time(date_col: str | Column, time_col: str | Column) -> Column:
    """yyyymmdd and hhmm integers to a timestamp without zone at zero seconds.

    A month outside 1-12, a day not in its month, an hour above 23 or a
    minute above 59 gives null, as does a null part.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    hour = F.floor(t / 100)
    minute = t % 100
    valid_time = (t >= 0) & (hour <= 23) & (minute <= 59)
    return F.when(
        valid_time,
        F.try_make_timestamp_ntz(
            years=F.floor(d / 10000).cast("int"),
            months=(F.floor(d / 100) % 100).cast("int"),
            days=(d % 100).cast("int"),
            hours=hour.cast("int"),
            mins=minute.cast("int"),
            secs=F.lit(0),
        ),
    )


def hhmm_minutes(col: str | Column) -> Column:
    """An hhmm integer to minutes after midnight; null unless hour 0-23 and minute 0-59."""
    t = F.col(col) if isinstance(col, str) else col
    hour = F.floor(t / 100)
    minute = t % 100
    return F.when((t >= 0) & (hour <= 23) & (minute <= 59), (hour * 60 + minute).cast("int"))


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed minutes from start to end, rounded down (59 seconds give 0)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MINUTE", s, e)
