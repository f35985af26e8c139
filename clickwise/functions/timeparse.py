"""Event-time parsing.

Three parsers exist because the system receives three time encodings:

* export text ``YYYY-MM-DD HH:MM:SS UTC`` (the trailing zone is optional) or
  ISO ``YYYY-MM-DDTHH:MM:SS[.fff]Z``; the warehouse accepts both and keeps
  whole seconds;
* the feature path, which accepts only the export text form;
* change-feed text in ISO form with a zone, or epoch microseconds.

Each parser first checks the text shape with a regular expression and then
lets ``try_to_timestamp`` reject impossible dates (day 31 of November, hour
25), so bad input becomes null instead of failing the job under ANSI mode.
The parsed value is an instant; the literal zone suffix makes the result
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of accepted time text.
PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?\z"
ISO_Z_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
ISO_ZONED_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                  r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z")
EPOCH_DIGITS = r"^[0-9]+\z"


def _seconds_utc(text: Column, pattern: str) -> Column:
    """Parse the first 19 characters with ``pattern`` as a UTC instant."""
    return F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z")),
                              F.lit(pattern + "X"))


def parse_event_time(text: Column) -> Column:
    """Warehouse parser: plain text with optional `` UTC`` or ISO with ``Z``.

    Fractions are dropped, so the result is whole seconds; anything else,
    including blank text and impossible dates, gives null.
    """
    return (F.when(text.rlike(PLAIN_TIME), _seconds_utc(text, "yyyy-MM-dd HH:mm:ss"))
            .when(text.rlike(ISO_Z_TIME), _seconds_utc(text, "yyyy-MM-dd'T'HH:mm:ss")))


def parse_feature_time(text: Column) -> Column:
    """Strict feature-path parser: ``YYYY-MM-DD HH:MM:SS`` with an optional
    trailing `` UTC``; ISO text, offsets and impossible dates give null."""
    return F.when(text.rlike(PLAIN_TIME), _seconds_utc(text, "yyyy-MM-dd HH:mm:ss"))


def parse_change_time(text: Column) -> Column:
    """Change-feed parser: ISO text with optional fraction and ``Z`` or an
    ``+HH:MM`` offset, or all digits read as epoch microseconds. Digits of a
    fraction beyond microseconds are dropped."""
    return (F.when(text.rlike(EPOCH_DIGITS), F.timestamp_micros(text.try_cast("bigint")))
            .when(text.rlike(ISO_ZONED_TIME), F.try_to_timestamp(F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1"))))


def day_name(ts: Column) -> Column:
    """English day name (Monday to Sunday) of a timestamp in the session zone."""
    return F.date_format(ts, "EEEE")


def weekday_sunday_zero(ts: Column) -> Column:
    """Weekday numbered Sunday 0 to Saturday 6."""
    return (F.dayofweek(ts) - F.lit(1)).cast("int")
