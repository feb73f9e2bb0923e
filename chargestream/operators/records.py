"""Validation of raw event records.

A raw record is ``topic, partition, offset, kafka_ts, key, value``.  Records
equal in ``(topic, partition, offset)`` are redeliveries of one message and
count once.  Deduplication is done *after* the cheap filters and the
projection, so only the surviving, narrow rows are shuffled; because copies
are equal in every column, this gives the same result as deduplicating first.

Every filter here is a JVM expression; the message is parsed once into a map
(see :mod:`chargestream.functions.jsontext`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargestream.functions import (
    DEFAULT_ROUTES,
    field,
    has_field,
    is_event_time,
    is_object,
    parse_object,
    route,
    strict_int,
    utc_timestamp,
)
from chargestream.functions.timetext import day_text, text_date, utc_date

RECORD_ID = ["topic", "partition", "offset"]

# Text every usable event message carries, tested case-sensitively before parsing.
DEFAULT_MARKER = "Logtbl"

# Dead-letter reasons of the charge path, in the order they are tested.
NOT_JSON = "not_json"
NO_OPER = "no_oper"
BAD_KEY = "bad_key"
BAD_TIME = "bad_time"
BAD_CHARGE = "bad_charge"

CHARGE_OPER = "opcharge"

# Message fields kept on typed records, all as text.
TEXT_FIELDS = ("channelid", "account", "ip", "act", "deviceId")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies are equal so any one is kept."""
    return df.dropDuplicates(RECORD_ID)


def marked(lines: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Records whose value is non-empty and contains the marker (case-sensitive)."""
    v = F.col("value")
    return lines.where((F.length(v) > 0) & v.contains(marker))


def with_object(lines: DataFrame, name: str = "obj") -> DataFrame:
    """Add the parsed message map (NULL when the value is not a JSON object), parsed once per row.

    A plain ``withColumn`` followed by filters on the map lets Catalyst push
    the filters below the projection by inlining the parse into them, so
    each kept message would be parsed in the filter and again in the
    projection.  Filters on a generator's output are not inlined, so the
    parse is produced by exploding a one-element array: exactly one output
    row per input row (also when the parse is NULL), parsed exactly once.
    """
    return lines.select("*", F.explode(F.array(parse_object("value"))).alias(name))


def routed(lines: DataFrame, routes: Iterable[str] = DEFAULT_ROUTES) -> DataFrame:
    """Add the ``route`` column from the message's ``oper`` field."""
    return lines.withColumn("route", route(parse_object("value"), routes))


def may_hold_any(value: Column, texts: Iterable[str]) -> Column:
    """Cheap test, before any parse, that a message may carry one of ``texts`` as a field value.

    Without a backslash a JSON text has no escapes, so every string the
    parser returns is a verbatim slice of the raw text: a field equal to one
    of ``texts`` implies the raw text contains it.  Messages with escapes
    always pass, so no message that parses to a match is dropped.
    """
    cond = value.contains("\\")
    for t in texts:
        cond = cond | value.contains(t)
    return cond


def keys_present(obj: Column) -> Column:
    return field(obj, "gid").isNotNull() & field(obj, "sid").isNotNull() & field(obj, "usid").isNotNull()


def charge_reason(obj: Column) -> Column:
    """First reason a marked record cannot feed the charge job; NULL when it can or is not a charge."""
    oper = field(obj, "oper")
    return (
        F.when(~is_object(obj), F.lit(NOT_JSON))
        .when(~has_field(obj, "oper"), F.lit(NO_OPER))
        .when(F.coalesce(oper != CHARGE_OPER, F.lit(True)), F.lit(None).cast("string"))
        .when(~keys_present(obj), F.lit(BAD_KEY))
        .when(~is_event_time(field(obj, "optime")), F.lit(BAD_TIME))
        .when(strict_int(field(obj, "charge")).isNull(), F.lit(BAD_CHARGE))
    )


def dead_letters(lines: DataFrame, marker: str = DEFAULT_MARKER, dedup: bool = True) -> DataFrame:
    """Marked records the charge job refuses, with the first reason that applies.

    ``dedup=False`` skips the deduplicating shuffle for input already holding each record once.
    """
    out = (
        with_object(marked(lines, marker).select("topic", "partition", "offset", "value"))
        .select("topic", "partition", "offset", "value", charge_reason(F.col("obj")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return (distinct_records(out) if dedup else out).select("partition", "offset", "value", "reason")


def dead_letter_summary(lines: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Refused marked records per arrival day (UTC), route and reason, against that day's marked records.

    Columns: arrival_day, route (``error`` for not_json and no_oper,
    ``opcharge`` for the other reasons), reason, lines (distinct records),
    partitions (topic partitions they arrived on), first_arrival,
    last_arrival, marked_lines (distinct marked records that day) and share
    (lines / marked_lines).  Each record is reduced to its id, day and
    reason before the one deduplicating shuffle; the aggregate that follows
    is partial per task, so a day holding most records is not one task.
    """
    obj = F.col("obj")
    narrow = with_object(marked(lines, marker).select("topic", "partition", "offset", "kafka_ts", "value")).select(
        "topic",
        "partition",
        "offset",
        "kafka_ts",
        utc_date("kafka_ts").alias("arrival_day"),
        charge_reason(obj).alias("reason"),
    )
    per_reason = (
        distinct_records(narrow)
        .groupBy("arrival_day", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("partition").alias("partitions"),
            F.min("kafka_ts").alias("first_arrival"),
            F.max("kafka_ts").alias("last_arrival"),
        )
    )
    day = Window.partitionBy("arrival_day")
    route_of = F.when(F.col("reason").isin(NOT_JSON, NO_OPER), F.lit("error")).otherwise(F.lit(CHARGE_OPER))
    return (
        per_reason.withColumn("marked_lines", F.sum("lines").over(day))
        .where(F.col("reason").isNotNull())
        .select(
            "arrival_day",
            route_of.alias("route"),
            "reason",
            "lines",
            "partitions",
            "first_arrival",
            "last_arrival",
            "marked_lines",
            (F.col("lines") / F.col("marked_lines")).alias("share"),
        )
    )


def typed_events(
    lines: DataFrame,
    *,
    marker: str | None = DEFAULT_MARKER,
    opers: Iterable[str] | None = None,
    require_time: bool = True,
    dedup: bool = True,
) -> DataFrame:
    """Usable event records as typed rows.

    Keeps records whose value is a JSON object with non-null ``gid``, ``sid``,
    ``usid`` (and, with ``require_time``, a real ``yyyy-MM-dd HH:mm:ss``
    ``optime``), containing ``marker`` when one is given and, when ``opers``
    is given, whose ``oper`` is exactly one of them.

    Columns: topic, partition, offset, kafka_ts, key, oper, gid, sid, usid,
    optime (text), event_time (UTC timestamp), stat_date, charge (strict int),
    level_text, channelid, account, ip, act, deviceId.
    """
    df = lines
    if marker is not None:
        df = df.where(F.col("value").contains(marker))
    if opers is not None:
        df = df.where(may_hold_any(F.col("value"), opers))
    obj = F.col("obj")
    df = with_object(df)
    cond = is_object(obj) & keys_present(obj)
    if require_time:
        cond = cond & is_event_time(field(obj, "optime"))
    if opers is not None:
        cond = cond & field(obj, "oper").isin(list(opers))
    df = df.where(cond)
    optime = field(obj, "optime")
    out = df.select(
        "topic",
        "partition",
        "offset",
        "kafka_ts",
        "key",
        field(obj, "oper").alias("oper"),
        field(obj, "gid").alias("gid"),
        field(obj, "sid").alias("sid"),
        field(obj, "usid").alias("usid"),
        optime.alias("optime"),
        utc_timestamp(optime).alias("event_time"),
        text_date(day_text(optime)).alias("stat_date"),
        strict_int(field(obj, "charge")).alias("charge"),
        field(obj, "level").alias("level_text"),
        *[field(obj, f).alias(f) for f in TEXT_FIELDS],
    )
    return distinct_records(out) if dedup else out


def charge_records(lines: DataFrame, marker: str = DEFAULT_MARKER, dedup: bool = True) -> DataFrame:
    """Valid charge records: marked opcharge messages with keys, a real time and a 32-bit charge."""
    df = typed_events(lines, marker=marker, opers=[CHARGE_OPER], dedup=False).where(F.col("charge").isNotNull())
    return distinct_records(df) if dedup else df
