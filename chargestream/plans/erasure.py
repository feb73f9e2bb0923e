"""Erase users from every store and from the kept event records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.functions import field, salted_row_key, user_key, user_part
from chargestream.operators import records as rec
from chargestream.plans.refresh import TableSet
from chargestream.plans.versions import work_root
from chargestream.scratch import stored
from chargestream.sources import read_event_lines, read_table

STORES = ("reg_store", "active_store", "charge_store")


def users_of_accounts(reg: DataFrame, active: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """``user``: the row key of each user that shows one of the accounts in either store."""
    own = F.col("account").isin(list(accounts))
    users = reg.where(own).select(F.col("ROW1").alias("user"))
    return users.union(active.where(own).select(user_part("ROW1"))).distinct()


def without_users(lines: DataFrame, users: DataFrame) -> DataFrame:
    """The event records that belong to none of ``users``.

    A message with gid, sid and usid belongs to that user.  Any other record
    is told by its key, when a user ends in ``_`` and the key.  Each user is
    looked up under all its endings, so both cases are one join on equal text.
    """
    parts = F.split(F.col("user"), "_")
    endings = F.transform(F.sequence(F.lit(2), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "_"))
    by_ending = users.where(F.contains("user", F.lit("_"))).select(F.explode(endings).alias("name"), F.lit(False).alias("whole"))
    names = users.select(F.col("user").alias("name"), F.lit(True).alias("whole")).union(by_ending).distinct()

    named = rec.with_object(lines, "_message")
    user = salted_row_key(user_key(*[field("_message", k) for k in ("gid", "sid", "usid")]))
    named = named.withColumn("_user", user).drop("_message")
    name = F.coalesce("_user", F.when(F.length("key") > 0, F.col("key")))
    gone = (name == F.col("name")) & (F.col("_user").isNotNull() == F.col("whole"))
    return named.join(names, gone, "left_anti").select(*lines.columns)


def erase_accounts(
    spark: SparkSession, root: str, accounts: Sequence[str], first: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Publish all four tables under ``root`` without the accounts' users; returns the rows removed and left in each.

    ``first`` holds the tables to start from when nothing is published yet.
    The new tables become current together, so no reader finds a user in one
    table who is gone from another.
    """
    tables = TableSet(spark, root)
    before = {name: tables.read(name) if tables.current else first[name] for name in (*STORES, "event_lines")}
    users = stored(users_of_accounts(before["reg_store"], before["active_store"], accounts), "erased-users")
    counts = []
    for name, rows in before.items():
        if name == "event_lines":
            left = without_users(rows, users)
        else:
            left = rows.join(users, (F.col("ROW1") if name == "reg_store" else user_part("ROW1")) == F.col("user"), "left_anti")
        remaining = tables.write(name, left).count()
        counts.append((name, rows.count() - remaining, remaining))
    tables.publish()
    return spark.createDataFrame(counts, "table_name string, removed long, remaining long")


def user_erasure_job(
    spark: SparkSession, tables_dir: str, accounts: Sequence[str] = ("loadtest_bot",), root: str | None = None
) -> DataFrame:
    """Erase the accounts' users; ``root`` keeps the tables for later runs."""
    first = {name: read_table(spark, tables_dir, name) for name in STORES} | {"event_lines": read_event_lines(spark, tables_dir)}
    return erase_accounts(spark, root or work_root(spark), accounts, first)
