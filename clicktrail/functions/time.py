"""Parsing of the raw timestamp text and the calendar parts derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 'yyyy-MM-dd HH:mm:ss' with every field zero-padded; nothing before or after.
_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_event_time(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text into a TIMESTAMP_NTZ wall-clock time.

    Any other text gives NULL, never an error, whatever the ANSI setting: NULL,
    leading or trailing spaces, a 'T' separator, fractions, a bare date,
    unpadded fields, other layouts, and impossible values such as 30 February,
    hour 24, minute 60 or month 13. No time zone is applied, so the result is
    the written time in every session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text

    # The layout check leaves the cast only impossible values to turn down.
    return F.when(c.rlike(_LAYOUT), c.try_cast("timestamp_ntz"))


def event_time_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar date, hour 0-23 and day of week (1 = Sunday ... 7 = Saturday)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "event_date": F.to_date(c),
        "event_hour": F.hour(c),
        "event_dayofweek": F.dayofweek(c),
    }
