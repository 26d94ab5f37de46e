"""Event-time parsing and UTC calendar buckets.

Audit records carry their event time as text 'yyyy-MM-dd HH:mm:ss.SSS' in
UTC.  All helpers here work on instants and give the same answer whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Column names that may hold the event time, in order of preference.
EVENT_TIME_CANDIDATES = ["eventTime", "evtTime", "access_time", "event_time"]

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """Parse UTC event-time text to a timestamp; anything malformed gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(EVENT_TIME_FORMAT + "X"))


def utc_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def week_monday(day: Column) -> Column:
    """Monday of the ISO week holding ``day`` (a date)."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def utc_hour_of_day(ts: Column) -> Column:
    return (F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
