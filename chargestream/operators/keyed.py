"""Keyed-table maintenance on DataFrames: upsert, partial upsert, delete, affected-row counts.

A keyed table is a DataFrame with a unique key column.  Changes are reduced to
the latest change per key with one partial aggregate (``max_by`` over the
change order), then combined with the target in one full outer join on the
key.  Nothing is collected; the result is a new DataFrame version that a
job publishes (see :mod:`chargestream.plans.versions`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("inserted", "updated", "kept", "deleted")


def latest_changes(changes: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """One change per key: the one with the highest ``order``; exact copies count as one."""
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(order)).alias("c"))
    return latest.select(key, *[F.col(f"c.{c}").alias(c) for c in columns])


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    write_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keyed upsert.

    ``changes`` holds at most one row per key.  For keys in both, the
    ``write_columns`` (default: all ``columns``) come from the change, nulls
    included, and the other columns keep the stored value; keys only in the
    changes are inserted with unlisted columns NULL; keys only in the target
    are unchanged.
    """
    write = set(columns if write_columns is None else write_columns)
    unknown = write - set(columns)
    if unknown:
        raise ValueError(f"unknown columns to write: {sorted(unknown)}")
    t = target.select(key, *columns, F.lit(True).alias("_in_t")).alias("t")
    c = changes.select(key, *[x for x in columns if x in write], F.lit(True).alias("_in_c")).alias("c")
    j = t.join(c, key, "full_outer")
    in_c = F.coalesce(F.col("c._in_c"), F.lit(False))
    out = [F.col(key)]
    for name in columns:
        if name in write:
            out.append(F.when(in_c, F.col(f"c.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.col(f"t.{name}").alias(name))
    return j.select(*out)


def action_counts(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rows inserted, updated, kept and deleted when ``changes`` is upserted into ``target``.

    One row per action, zero counts included.  Repeated changes of a key count once.
    """
    t = target.select(key).distinct().withColumn("_t", F.lit(1))
    c = changes.select(key).distinct().withColumn("_c", F.lit(1))
    j = t.join(c, key, "full_outer")
    counts = j.agg(
        F.count(F.when(F.col("_t").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("_t").isNotNull() & F.col("_c").isNotNull(), 1)).alias("updated"),
        F.count(F.when(F.col("_c").isNull(), 1)).alias("kept"),
        F.lit(0).cast("bigint").alias("deleted"),
    )
    stack = "stack(4, " + ", ".join(f"'{a}', {a}" for a in ACTIONS) + ") as (action, n)"
    return counts.selectExpr(stack)


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Rows that remain after deleting those where ``predicate`` is true; unknown (NULL) keeps the row."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def delete_keys(target: DataFrame, keys: DataFrame, target_key: Column, key: str) -> DataFrame:
    """Rows of ``target`` whose ``target_key`` is not among ``keys[key]`` (anti join; NULL never matches)."""
    k = keys.select(F.col(key).alias("_del_key")).where(F.col("_del_key").isNotNull()).distinct()
    return target.join(k, target_key == F.col("_del_key"), "left_anti")
