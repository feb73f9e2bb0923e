"""Strict integer parsing of text, as a JVM ``Integer.parseInt`` / ``Long.parseLong`` would.

Spark's ``cast`` trims blanks and accepts decimals in some modes; these refuse
anything but an optional sign followed by ASCII digits, and give NULL instead
of failing when the value is out of range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"  # ``$`` would also match before a final line break


def _strict(text: Column | str, type_name: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def strict_int(text: Column | str) -> Column:
    """32-bit integer of the text, NULL unless it is ``[+-]?digits`` within int range."""
    return _strict(text, "int")


def strict_long(text: Column | str) -> Column:
    """64-bit integer of the text, NULL unless it is ``[+-]?digits`` within long range."""
    return _strict(text, "bigint")
