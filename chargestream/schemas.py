"""Fixed schemas of the keyed stores and the wide report."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Stored daily charge totals; all cells are text, ROW1 is the key.
CHARGE_COLUMNS = ("ROW1", "sumcharge", "maxchargetime", "charge", "optime", "deviceId")
CHARGE_TABLE_SCHEMA = StructType(_text(*CHARGE_COLUMNS))

# Daily activity rows (L side of the wide report).
ACTIVE_COLUMNS = ("ROW1", "level", "channelid", "deviceId", "account", "optime")
ACTIVE_TABLE_SCHEMA = StructType(_text(*ACTIVE_COLUMNS))

# Registration rows (R side of the wide report).
REG_COLUMNS = ("ROW1", "maxregtime", "channelid", "deviceId", "account", "ip", "optime")
REG_TABLE_SCHEMA = StructType(_text(*REG_COLUMNS))

# Wide charge x activity x registration report, in its declared column order.
WIDE_COLUMNS = (
    "l_row1",
    "c_sumcharge",
    "c_maxchargetime",
    "c_charge",
    "c_optime",
    "c_deviceid",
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
    "days_since_reg",
)
WIDE_TABLE_SCHEMA = StructType(_text(*WIDE_COLUMNS[:-1]) + [StructField("days_since_reg", IntegerType())])
