"""Strict parsing of play times.

Play times arrive as text in the form ``yyyy-MM-dd HH:mm:ss`` and carry no time zone.
A value counts as a time only when it has exactly that shape *and* names a real
calendar time (no 30 February, no hour 24, no second 60). Everything else is NULL.

The result is ``TIMESTAMP_NTZ`` (wall-clock time), so the parse never depends on the
session time zone and never raises under ANSI mode. It stays a JVM expression, so it is code-generated with the rest of the
stage and a filter on it sits right after the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Shape of a play time: four-digit year, two-digit month, day, hour, minute and second.
_PLAY_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_play_time(text: Column | str) -> Column:
    """Text in ``yyyy-MM-dd HH:mm:ss`` to TIMESTAMP_NTZ; NULL when absent or not a real time.

    The shape test admits exactly the form; the cast to TIMESTAMP_NTZ then rejects
    impossible dates and times (30 February, hour 24) by yielding NULL.
    """
    t = _as_col(text)
    return F.when(t.rlike(_PLAY_TIME_SHAPE), t.try_cast("timestamp_ntz"))


def text_since(text: Column | str, value: dt.datetime) -> Column:
    """A test on the raw text that every real time from ``value`` on passes.

    Times of this form sort as text, so the test reaches the Parquet scan and skips row
    groups; a test on the parsed time must follow.
    """
    return _as_col(text) >= F.lit(value.strftime("%Y-%m-%d %H:%M:%S"))


def play_time_is_valid(text: Column | str) -> Column:
    """True when the text reads as a real play time, False otherwise (never NULL)."""
    return parse_play_time(text).isNotNull()


def to_date_ntz(ts: Column | str) -> Column:
    """Calendar date of a TIMESTAMP_NTZ value (no zone conversion)."""
    return F.to_date(_as_col(ts))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock TIMESTAMP_NTZ constant, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour holding a TIMESTAMP_NTZ value."""
    return F.date_trunc("hour", _as_col(ts))
