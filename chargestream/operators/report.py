"""The charge x activity x registration wide report.

L (daily activity rows) joins R (registration rows) on the user part of its
row key (inner: a report row needs a registration), and C (daily charge
rows) on the equal row key (left: charge fields take defaults).  All three
are keyed tables; Spark picks shuffle or broadcast joins from measured sizes
(AQE), and the user-part join key is computed once per L row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from chargestream.functions import charge_key, days_between, salted_row_key, user_key, user_part
from chargestream.operators.charges import latest_order
from chargestream.schemas import WIDE_COLUMNS

# Defaults the report writes for charge cells: no charge total reads as 0, other charge cells as -1.
SUM_DEFAULT = "0"
CELL_DEFAULT = "-1"


def wide_report(active: DataFrame, reg: DataFrame, charge: DataFrame, always_default: bool = True) -> DataFrame:
    """One row per activity row that has a registration.

    ``always_default=True`` writes ``-1`` into c_charge, c_optime and
    c_deviceid whatever is stored, as the report table has always held;
    ``False`` takes the stored value and defaults only a missing one.
    """
    l_ = active.select(
        F.col("ROW1").alias("l_row1"),
        user_part("ROW1").alias("_user"),
        F.col("level").alias("l_level"),
        F.col("channelid").alias("l_channelid"),
        F.col("deviceId").alias("l_deviceid"),
        F.col("account").alias("l_account"),
        F.col("optime").alias("l_optime"),
    )
    r = reg.select(
        F.col("ROW1").alias("_user"),
        F.col("maxregtime").alias("r_maxregtime"),
        F.col("channelid").alias("r_channelid"),
        F.col("deviceId").alias("r_deviceid"),
        F.col("account").alias("r_account"),
        F.col("ip").alias("r_ip"),
        F.col("optime").alias("r_optime"),
    )
    c = charge.select(
        F.col("ROW1").alias("l_row1"),
        F.col("sumcharge").cast("string").alias("_sum"),
        F.col("maxchargetime").alias("_max"),
        F.col("charge").cast("string").alias("_charge"),
        F.col("optime").alias("_optime"),
        F.col("deviceId").alias("_device"),
    )
    j = l_.join(r, "_user", "inner").join(c, "l_row1", "left")

    def cell(name: str):
        return F.lit(CELL_DEFAULT) if always_default else F.coalesce(F.col(name), F.lit(CELL_DEFAULT))

    out = j.select(
        "l_row1",
        F.coalesce(F.col("_sum"), F.lit(SUM_DEFAULT)).alias("c_sumcharge"),
        F.coalesce(F.col("_max"), F.lit(CELL_DEFAULT)).alias("c_maxchargetime"),
        cell("_charge").alias("c_charge"),
        cell("_optime").alias("c_optime"),
        cell("_device").alias("c_deviceid"),
        "l_level",
        "l_channelid",
        "l_deviceid",
        "l_account",
        "l_optime",
        "r_maxregtime",
        "r_channelid",
        "r_deviceid",
        "r_account",
        "r_ip",
        "r_optime",
        days_between("l_optime", "r_optime").alias("days_since_reg"),
    )
    return out.select(*WIDE_COLUMNS)


def wide_report_one_pass(events: DataFrame) -> DataFrame:
    """The report built in one pass from deduplicated typed events (:func:`records.typed_events`).

    Equal to :func:`wide_report` over activity rows from ``log`` events,
    registration rows from ``reg`` events and daily charge rows from valid
    ``opcharge`` events (charge cells other than the total and the latest
    time written as ``-1``), but the topic is scanned, parsed and
    deduplicated once instead of three times, and no join is needed:

    * one aggregate per user row key and day (partial per task) computes the
      day's activity row, its charge total and latest charge time, and the
      day's share of the registration row (first and latest registration
      time, attributes of the latest registration with their ordering);
    * a window per user completes the registration row from those day rows.
      A window partition holds one row per active day of one user, so a user
      sending a third of all events still makes a small partition.

    Rows are kept where the day has activity and the user has a registration.
    """
    oper = F.col("oper")
    is_log = oper == "log"
    is_reg = oper == "reg"
    is_charge = (oper == "opcharge") & F.col("charge").isNotNull()
    order = latest_order()
    user = user_key("gid", "sid", "usid")
    daily = events.groupBy(user.alias("_user"), "stat_date").agg(
        F.max_by(
            F.struct(
                F.col("level_text").alias("level"),
                "channelid",
                "deviceId",
                "account",
                "optime",
            ),
            F.when(is_log, order),
        ).alias("l"),
        F.sum(F.when(is_charge, F.col("charge").cast("bigint"))).alias("c_sum"),
        F.max(F.when(is_charge, F.col("optime"))).alias("c_max"),
        F.min(F.when(is_reg, F.col("optime"))).alias("r_first"),
        F.max(F.when(is_reg, F.col("optime"))).alias("r_last"),
        F.max_by(F.struct("channelid", "deviceId", "account", "ip"), F.when(is_reg, order)).alias("r_attrs"),
        F.max(F.when(is_reg, order)).alias("r_order"),
        F.max(is_log).alias("has_log"),
        F.max(is_reg).alias("has_reg"),
    )
    per_user = Window.partitionBy("_user")
    with_reg = daily.select(
        "*",
        F.max("has_reg").over(per_user).alias("user_has_reg"),
        F.min("r_first").over(per_user).alias("r_optime"),
        F.max("r_last").over(per_user).alias("r_maxregtime"),
        F.max_by("r_attrs", "r_order").over(per_user).alias("r"),
    ).where(F.col("has_log") & F.col("user_has_reg"))
    out = with_reg.select(
        salted_row_key("_user", charge_key("_user", F.date_format("stat_date", "yyyy-MM-dd"))).alias("l_row1"),
        F.coalesce(F.col("c_sum").cast("string"), F.lit(SUM_DEFAULT)).alias("c_sumcharge"),
        F.coalesce(F.col("c_max"), F.lit(CELL_DEFAULT)).alias("c_maxchargetime"),
        F.lit(CELL_DEFAULT).alias("c_charge"),
        F.lit(CELL_DEFAULT).alias("c_optime"),
        F.lit(CELL_DEFAULT).alias("c_deviceid"),
        F.col("l.level").alias("l_level"),
        F.col("l.channelid").alias("l_channelid"),
        F.col("l.deviceId").alias("l_deviceid"),
        F.col("l.account").alias("l_account"),
        F.col("l.optime").alias("l_optime"),
        "r_maxregtime",
        F.col("r.channelid").alias("r_channelid"),
        F.col("r.deviceId").alias("r_deviceid"),
        F.col("r.account").alias("r_account"),
        F.col("r.ip").alias("r_ip"),
        "r_optime",
        days_between("l.optime", "r_optime").alias("days_since_reg"),
    )
    return out.select(*WIDE_COLUMNS)
