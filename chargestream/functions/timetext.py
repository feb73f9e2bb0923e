"""Event time text helpers.

Event times travel as ``yyyy-MM-dd HH:mm:ss`` text and are read as UTC.  All
conversions here are independent of ``spark.sql.session.timeZone``: the text
is given an explicit ``Z`` zone before parsing, and days come from the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(text: Column | str) -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss`` text read as UTC; NULL unless a real time in that exact form."""
    text = _col(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(text.rlike(EVENT_TIME_TEXT), parsed)


def is_event_time(text: Column | str) -> Column:
    """True when the text is a real ``yyyy-MM-dd HH:mm:ss`` time (never NULL)."""
    return F.coalesce(utc_timestamp(text).isNotNull(), F.lit(False))


def utc_epoch_seconds(text: Column | str) -> Column:
    """Epoch seconds of an event time text read as UTC."""
    return F.unix_seconds(utc_timestamp(text))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def day_text(text: Column | str) -> Column:
    """First 10 characters of a time text (the calendar day of ``yyyy-MM-dd ...``)."""
    return F.substring(_col(text), 1, 10)


def first_token(text: Column | str) -> Column:
    """Text before the first blank (the whole text when there is none)."""
    return F.substring_index(_col(text), " ", 1)


def text_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date, NULL when it is not a valid date in that form."""
    text = _col(text)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days between the dates of two time texts (first 10 characters); NULL when either is unreadable."""
    return F.datediff(text_date(day_text(later)), text_date(day_text(earlier)))


def epoch_deciseconds(text: Column | str, twelve_hour: bool = True) -> Column:
    """Epoch deciseconds (ms div 100) of a UTC time text.

    With ``twelve_hour`` the hour ``12`` reads as ``00``, as a 12-hour ``hh``
    pattern with a lenient parser does (12:30 -> 00:30); hours 13..23 stay.
    """
    text = _col(text)
    millis = F.unix_millis(utc_timestamp(text))
    if twelve_hour:
        hour = F.substring(text, 12, 2)
        millis = millis - F.when(hour == "12", F.lit(12 * 3600 * 1000)).otherwise(F.lit(0))
    return F.floor(millis / 100).cast("bigint")
