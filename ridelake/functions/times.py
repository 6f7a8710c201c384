"""Time expressions on wall-clock timestamps.

Trip times are ``timestamp_ntz``: wall-clock readings without a zone.  All
expressions here stay in that type, so results never depend on the
session's time zone (a trip across a daylight-saving change keeps its
meter duration).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a trip time written as text, after trimming: date, a
# space or 'T', time of day, and an optional fraction of a second.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(c) -> Column:
    """Read trip time text as a wall-clock timestamp.

    The text is trimmed and must match ``TIME_TEXT_PATTERN`` and name a real
    calendar date and time of day; anything else, including null, gives null.
    Fractions beyond microseconds are cut off.
    """
    text = F.trim(_col(c))
    return F.when(has_time_shape(text), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def has_time_shape(text) -> Column:
    """Whether trimmed text has the shape of ``TIME_TEXT_PATTERN``.

    One regular-expression match reads the text once.  Spelling the check as
    fixed-position substrings reads it several times, which a filter pays
    in full (Spark shares subexpressions only within projections); on the
    legacy trips the match is faster in filters and projections alike.
    """
    return _col(text).rlike(TIME_TEXT_PATTERN)


def as_wall_clock(c, data_type: str) -> Column:
    """A pickup or drop-off column of any stored type as ``timestamp_ntz``."""
    if data_type == "timestamp_ntz":
        return _col(c)
    if data_type == "string":
        return parse_time_text(c)
    if data_type == "timestamp":
        # A zoned instant: keep the reading as the session's wall clock.
        return _col(c).cast("timestamp_ntz")
    if data_type in ("int", "void"):
        # Parquet stores a column without any value so; no time is a plain number.
        return F.lit(None).cast("timestamp_ntz")
    return _col(c).try_cast("timestamp_ntz")


def whole_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock time, whatever the session's zone.

    Days and time of day are read from the wall clock itself.  A difference of
    timestamps would pass through the session's zone and gain or lose an hour
    where clocks change.
    """
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60 + F.second(t)


def micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, whatever the session's zone."""
    t = _col(ts)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def next_minute(ts) -> Column:
    """Number of the first full minute, counted from 1970-01-01 00:00, that is not before a wall-clock time."""
    return F.ceil(micros(ts) / F.lit(60_000_000)).cast("long")


def minute_time(number) -> Column:
    """Wall-clock time of a full minute given by its number from 1970-01-01 00:00."""
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(F.floor(_col(number) / 1_440).cast("int"), F.lit(0), F.pmod(_col(number), F.lit(1_440)).cast("int")))


def duration_minutes(start, end) -> Column:
    """(whole seconds of end - whole seconds of start) / 60, as a double.

    Each end is cut down to its whole second first, so 00.9 s to 01.1 s is one
    second.  The result may be zero or negative; a null end gives null.
    """
    # Each end is read once, which matters inside filters: Spark does not
    # share subexpressions there, and a rule may test the duration twice.
    return (whole_seconds(end) - whole_seconds(start)).cast("double") / F.lit(60.0)


def pickup_date(ts) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def pickup_hour(ts) -> Column:
    """Hour of day 0-23 of a wall-clock time."""
    return F.hour(_col(ts))


def pickup_dow(ts) -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts))


def hour_slot(ts) -> Column:
    """A wall-clock time cut down to the start of its hour, still ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def month_start(ts) -> Column:
    """First day of the calendar month of a wall-clock time, as a date."""
    return F.trunc(F.to_date(_col(ts)), "MM")
