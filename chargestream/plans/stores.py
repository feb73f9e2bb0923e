"""Queries that maintain or inspect the keyed stores and their catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.functions import days_between, first_token, text_date, user_part
from chargestream.functions.timetext import day_text
from chargestream.operators import catalog as cat
from chargestream.operators import keyed
from chargestream.operators import records as rec
from chargestream.operators import stores as st
from chargestream.schemas import ACTIVE_COLUMNS, ACTIVE_TABLE_SCHEMA, CHARGE_COLUMNS, REG_TABLE_SCHEMA
from chargestream.sources import read_event_lines, read_store, read_table

# Table names the existence check is asked about by default.
DEFAULT_REQUESTED_TABLES = (
    "stat_charge",
    "STAT_CHARGE",
    "stat_charge_active_reg",
    "stat_request",
    '"stat_request"',
    "stat_daily",
)
DEFAULT_CUTOFF = "2026-03-08"
DEFAULT_LOADTEST_ACCOUNT = "loadtest_bot"
DEFAULT_PARTIAL_COLUMNS = ("level", "optime")


def _active_latest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = read_table(spark, tables_dir, "active_changes")
    return keyed.latest_changes(changes, "ROW1", "seq", [c for c in ACTIVE_COLUMNS if c != "ROW1"])


def active_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """active_store after upserting the latest change of each key (all columns from the change)."""
    cols = [c for c in ACTIVE_COLUMNS if c != "ROW1"]
    return keyed.upsert(read_table(spark, tables_dir, "active_store"), _active_latest_changes(spark, tables_dir), "ROW1", cols)


def upsert_partial_columns(
    spark: SparkSession, tables_dir: str, write_columns: Sequence[str] = DEFAULT_PARTIAL_COLUMNS
) -> DataFrame:
    """active_store after upserting only ``write_columns`` of the latest changes."""
    cols = [c for c in ACTIVE_COLUMNS if c != "ROW1"]
    return keyed.upsert(
        read_table(spark, tables_dir, "active_store"),
        _active_latest_changes(spark, tables_dir),
        "ROW1",
        cols,
        write_columns,
    )


def affected_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated, kept and deleted row counts of the active upsert."""
    return keyed.action_counts(read_table(spark, tables_dir, "active_store"), read_table(spark, tables_dir, "active_changes"), "ROW1")


def row_day(row1) -> object:
    """Day of a daily row key: the text after its last ``.`` read as a date."""
    return text_date(F.substring_index(row1, ".", -1))


def delete_by_predicate(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """charge_store without rows whose day is before ``cutoff``; unreadable days stay."""
    cs = read_table(spark, tables_dir, "charge_store")
    return keyed.delete_where(cs, row_day(F.col("ROW1")) < F.lit(cutoff).cast("date")).select(*CHARGE_COLUMNS)


def delete_by_keys(spark: SparkSession, tables_dir: str, account: str = DEFAULT_LOADTEST_ACCOUNT) -> DataFrame:
    """charge_store without the rows of users registered under ``account``."""
    cs = read_table(spark, tables_dir, "charge_store")
    users = read_table(spark, tables_dir, "reg_store").where(F.col("account") == F.lit(account)).select("ROW1")
    return keyed.delete_keys(cs, users, user_part(cs["ROW1"]), "ROW1").select(*CHARGE_COLUMNS)


def create_if_absent(spark: SparkSession, tables_dir: str, names: Sequence[str] = DEFAULT_REQUESTED_TABLES) -> DataFrame:
    """For each requested name: exists in the store catalog, or must be created."""
    return cat.existence(spark, read_table(spark, tables_dir, "store_catalog"), names)


def distinct_table_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct table names and column rows per catalog schema."""
    return cat.distinct_table_count(read_table(spark, tables_dir, "store_catalog"))


def catalog_table_columns(spark: SparkSession, tables_dir: str, name: str = "stat_charge_active_reg") -> DataFrame:
    """Columns of one catalog table in declared order."""
    return cat.table_columns(read_table(spark, tables_dir, "store_catalog"), name)


def reg_summary_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration rows per user from reg events (the report's R side)."""
    return st.reg_summary(rec.typed_events(read_event_lines(spark, tables_dir), opers=["reg"]))


def activity_daily_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity rows per user from log events (the report's L side)."""
    return st.activity_daily(rec.typed_events(read_event_lines(spark, tables_dir), opers=["log"]))


def reg_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """reg_store merged with registration rows from the topic."""
    return st.merge_reg(read_store(spark, tables_dir, "reg_store", REG_TABLE_SCHEMA), reg_summary_from_events(spark, tables_dir))


def activity_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """active_store merged with daily activity rows from the topic."""
    events = activity_daily_from_events(spark, tables_dir).drop("n_events")
    return st.merge_activity(read_store(spark, tables_dir, "active_store", ACTIVE_TABLE_SCHEMA), events)


def day_of_optime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar day of every activity row, as text before the first blank and as a date."""
    a = read_table(spark, tables_dir, "active_store")
    return a.select("ROW1", first_token("optime").alias("day_text")).withColumn("stat_date", text_date("day_text"))


def retention_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from registration to each active day, per activity row with a registration."""
    a = read_table(spark, tables_dir, "active_store").select(
        "ROW1", user_part("ROW1").alias("_user"), F.col("optime").alias("active_optime")
    )
    r = read_table(spark, tables_dir, "reg_store").select(F.col("ROW1").alias("_user"), F.col("optime").alias("reg_optime"))
    return a.join(r, "_user").select(
        "ROW1", "active_optime", "reg_optime", days_between("active_optime", "reg_optime").alias("days_since_reg")
    )


def device_sharing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices used by two or more users in the activity rows."""
    a = read_table(spark, tables_dir, "active_store")
    d = a.where(F.col("deviceId").isNotNull() & (F.col("deviceId") != "")).select(
        "deviceId",
        user_part("ROW1").alias("user"),
        F.when(F.col("account") != "", F.col("account")).alias("account"),
        day_text("optime").alias("day"),
    )
    g = d.groupBy("deviceId").agg(
        F.count_distinct("user").alias("n_users"),
        F.count_distinct("account").alias("n_accounts"),
        F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
    )
    return g.where(F.col("n_users") >= 2)
