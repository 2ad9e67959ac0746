"""Column functions for report instants and local calendar parts.

Report times are exported as text such as ``2021-01-01T00:30:00+01:00``: a
wall clock followed by its UTC offset. Parsing keeps the instant the text
names, so two texts with different offsets for the same wall clock stay two
instants. Calendar parts are then read in a named local zone, independent of
the session time zone, so a result never depends on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a valid report time: date, 'T', time, then a +HH:MM or -HH:MM offset.
INSTANT_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"
INSTANT_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Zone whose wall clock the exports are written in (France, with summer time).
LOCAL_ZONE = "Europe/Paris"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Instant named by a report time text; NULL for any other form or an impossible time.

    The strict pattern rejects other layouts before parsing, and ``try_to_timestamp``
    turns calendar-impossible values (day 30 of February, hour 24) into NULL instead
    of failing under ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(INSTANT_TEXT_PATTERN), F.try_to_timestamp(t, F.lit(INSTANT_TEXT_FORMAT)))


def is_valid_instant_text(text: Column | str) -> Column:
    """True when the text is a well-formed, real report time; NULL stays NULL."""
    t = _col(text)
    return F.when(t.isNotNull(), parse_instant(t).isNotNull())


def local_wall_clock(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The wall clock of an instant in ``zone``, as ``timestamp_ntz``.

    The UTC wall clock is counted from the epoch, so the session's zone and its clock
    changes play no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_day(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Local calendar day of an instant."""
    return F.to_date(local_wall_clock(ts, zone))


def calendar_parts(ts: Column | str, zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and short weekday name, in ``zone``.

    The week is the ISO-8601 week while the year is the calendar year, so
    2021-01-01 is week 53 of year 2021.
    """
    w = local_wall_clock(ts, zone)
    return {
        "hour": F.hour(w),
        "day": F.dayofmonth(w),
        "week": F.weekofyear(w),
        "month": F.month(w),
        "year": F.year(w),
        "weekday": F.date_format(w, "E"),
    }


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double, from whole epoch seconds.

    Elapsed time counts offsets, so 01:30+01:00 to 03:30+02:00 is one hour. NULL when
    either end is NULL.
    """
    return (F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))) / F.lit(3600.0)


def text_day(text: Column | str) -> Column:
    """Calendar day written before the 'T' of a valid report time text; NULL otherwise."""
    t = _col(text)
    return F.when(parse_instant(t).isNotNull(), F.to_date(F.substring(t, 1, 10)))
