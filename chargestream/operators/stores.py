"""Activity and registration rows built from events, and their merges into the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargestream.functions import charge_key, salted_row_key, user_key
from chargestream.operators.charges import latest_order
from chargestream.schemas import ACTIVE_COLUMNS, REG_COLUMNS

ACTIVITY_ATTRS = ("level", "channelid", "deviceId", "account")
REG_ATTRS = ("channelid", "deviceId", "account", "ip")


def activity_daily(records: DataFrame) -> DataFrame:
    """One row per user and day from activity records: latest optime and its attributes, record count.

    ``records`` are :func:`records.typed_events` rows (``level_text`` is the raw level).
    """
    df = records.withColumn("level", F.col("level_text"))
    agg = df.groupBy(user_key("gid", "sid", "usid").alias("user"), "stat_date").agg(
        F.max_by(F.struct(*ACTIVITY_ATTRS, "optime"), latest_order()).alias("l"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return agg.select(
        salted_row_key("user", charge_key("user", F.date_format("stat_date", "yyyy-MM-dd"))).alias("ROW1"),
        *[F.col(f"l.{a}").alias(a) for a in ACTIVITY_ATTRS],
        F.col("l.optime").alias("optime"),
        "n_events",
    )


def reg_summary(records: DataFrame) -> DataFrame:
    """One row per user from registration records: first and latest time, attributes of the latest."""
    agg = records.groupBy(user_key("gid", "sid", "usid").alias("user")).agg(
        F.min("optime").alias("optime"),
        F.max("optime").alias("maxregtime"),
        F.max_by(F.struct(*REG_ATTRS), latest_order()).alias("r"),
    )
    return agg.select(
        salted_row_key("user").alias("ROW1"),
        "maxregtime",
        *[F.col(f"r.{a}").alias(a) for a in REG_ATTRS],
        "optime",
    )


def merge_reg(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Merge event registration rows into the stored registration table.

    Both sides: first time = smaller, latest time = larger (a NULL side yields
    the other); attributes from the events when their latest time is at least
    the stored one or the stored one is NULL.  Idempotent for the same events.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in REG_COLUMNS])
    e = events.select(*[F.col(c).alias(f"e_{c}") for c in REG_COLUMNS])
    j = s.join(e, F.col("s_ROW1") == F.col("e_ROW1"), "full_outer")
    only_s = F.col("e_ROW1").isNull()
    only_e = F.col("s_ROW1").isNull()
    events_win = F.col("s_maxregtime").isNull() | (F.col("e_maxregtime") >= F.col("s_maxregtime"))

    def pick(c: str):
        return (
            F.when(only_s, F.col(f"s_{c}"))
            .when(only_e, F.col(f"e_{c}"))
            .when(events_win, F.col(f"e_{c}"))
            .otherwise(F.col(f"s_{c}"))
        )

    return j.select(
        F.coalesce("s_ROW1", "e_ROW1").alias("ROW1"),
        F.when(only_s, F.col("s_maxregtime"))
        .when(only_e, F.col("e_maxregtime"))
        .otherwise(F.greatest("s_maxregtime", "e_maxregtime"))
        .alias("maxregtime"),
        *[pick(a).alias(a) for a in REG_ATTRS],
        F.when(only_s, F.col("s_optime"))
        .when(only_e, F.col("e_optime"))
        .otherwise(F.least("s_optime", "e_optime"))
        .alias("optime"),
    )


def merge_activity(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Merge event activity rows into the stored activity table; the later optime (as text) wins.

    When both exist, the event row replaces the stored row if its optime is
    at least the stored one or the stored one is NULL.  Idempotent.
    """
    cols = [c for c in ACTIVE_COLUMNS if c != "ROW1"]
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in ACTIVE_COLUMNS])
    e = events.select(*[F.col(c).alias(f"e_{c}") for c in ACTIVE_COLUMNS])
    j = s.join(e, F.col("s_ROW1") == F.col("e_ROW1"), "full_outer")
    take_event = F.col("s_ROW1").isNull() | (
        F.col("e_ROW1").isNotNull()
        & (F.col("s_optime").isNull() | (F.col("e_optime") >= F.col("s_optime")))
    )
    return j.select(
        F.coalesce("s_ROW1", "e_ROW1").alias("ROW1"),
        *[F.when(take_event, F.col(f"e_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in cols],
    )
