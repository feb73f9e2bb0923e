"""Java ``String.hashCode`` as a native Spark expression.

Spark's ``hash()`` is Murmur3, so stored row keys that were salted with the
JVM string hash need their own expression.  The text is encoded as UTF-16BE,
so characters outside the basic plane count as two code units exactly as in
Java; ``h = 31*h + unit`` is folded with 32-bit wrap-around.  No Python runs
per row: this is a higher-order SQL function evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK32 = 0xFFFFFFFF
_MASK31 = 0x7FFFFFFF


def _unsigned_java_hash(text: Column) -> Column:
    hexed = F.hex(F.encode(text, "UTF-16BE"))
    n_units = (F.length(hexed) / 4).cast("int")
    units = F.sequence(F.lit(0), n_units - 1)

    def step(acc: Column, i: Column) -> Column:
        unit = F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint")
        return (acc * 31 + unit).bitwiseAND(F.lit(_MASK32))

    return F.when(text == "", F.lit(0).cast("bigint")).otherwise(
        F.aggregate(units, F.lit(0).cast("bigint"), step)
    )


def java_string_hash(text: Column | str) -> Column:
    """Signed 32-bit Java ``String.hashCode`` of the text, as ``int``; NULL for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    u = _unsigned_java_hash(text)
    return F.when(u >= 2**31, u - 2**32).otherwise(u).cast("int")


def masked_java_hash(text: Column | str) -> Column:
    """Non-negative Java string hash, ``hashCode & 0x7FFFFFFF``, as ``bigint``."""
    text = F.col(text) if isinstance(text, str) else text
    return _unsigned_java_hash(text).bitwiseAND(F.lit(_MASK31))
