"""Batch jobs that publish new versions of the stores and write derived datasets.

Each job takes ``tables_dir`` (input tables) and an output root, writes
atomically (see :mod:`chargestream.plans.versions`) and returns the
published DataFrame read back from storage, so callers never hold a long
lineage.  Functions named after a job and taking ``(spark, tables_dir)``
run the job into a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.functions.timetext import utc_date
from chargestream.operators import catalog as cat
from chargestream.operators import charges as ch
from chargestream.operators import keyed
from chargestream.operators import records as rec
from chargestream.operators.report import wide_report
from chargestream.plans import stores as store_plans
from chargestream.plans.report import wide_report_from_events
from chargestream.plans.versions import VersionedTable, work_root
from chargestream.schemas import ACTIVE_COLUMNS, CHARGE_COLUMNS, WIDE_TABLE_SCHEMA
from chargestream.scratch import nothing_there
from chargestream.sources import read_event_lines, read_table

CHARGE_OUTPUT_COLUMNS = list(CHARGE_COLUMNS)


def merge_charge_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """New charge table rows: stored rows merged with a batch's :func:`charges.daily_totals`.

    One row per ROW1 of either side.  sumcharge = stored total (NULL or not
    integer text: 0) + batch sum; maxchargetime = greatest non-NULL;
    charge = the batch sum, optime and deviceId of the batch's latest record;
    keys without batch rows keep their stored cells.
    """
    s = stored.select(
        "ROW1",
        F.col("sumcharge").cast("string").alias("s_sum"),
        F.col("maxchargetime").alias("s_max"),
        F.col("charge").cast("string").alias("s_charge"),
        F.col("optime").alias("s_optime"),
        F.col("deviceId").alias("s_device"),
    )
    b = batch.select(
        "ROW1",
        F.col("sumcharge").alias("b_sum"),
        F.col("maxchargetime").alias("b_max"),
        F.col("last_optime").alias("b_optime"),
        F.col("deviceId").alias("b_device"),
        F.lit(True).alias("_b"),
    )
    j = s.join(b, "ROW1", "full_outer")
    has_b = F.coalesce(F.col("_b"), F.lit(False))
    return j.select(
        "ROW1",
        (ch.stored_total(F.col("s_sum")) + F.coalesce(F.col("b_sum"), F.lit(0).cast("bigint"))).alias("sumcharge"),
        F.greatest("s_max", "b_max").alias("maxchargetime"),
        F.when(has_b, F.col("b_sum").cast("string")).otherwise(F.col("s_charge")).alias("charge"),
        F.when(has_b, F.col("b_optime")).otherwise(F.col("s_optime")).alias("optime"),
        F.when(has_b, F.col("b_device")).otherwise(F.col("s_device")).alias("deviceId"),
    )


def run_charge_batch(spark: SparkSession, lines: DataFrame, stored: DataFrame, out_root: str, version: int | None = None) -> DataFrame:
    """Validate all lines, quarantine rejects with a reason, merge daily totals, publish a new charge table version."""
    table = VersionedTable(spark, f"{out_root}/charge_table")
    quarantine = VersionedTable(spark, f"{out_root}/dead_letter")
    merged = merge_charge_totals(stored, ch.daily_totals(rec.charge_records(lines)))
    v = table.publish(merged, version)
    quarantine.publish(rec.dead_letters(lines), v)
    return table.read(v)


def charge_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute daily totals from the whole topic and merge them into charge_store as a new table version."""
    return run_charge_batch(
        spark, read_event_lines(spark, tables_dir), read_table(spark, tables_dir, "charge_store"), work_root(spark)
    )


def run_active_upsert(spark: SparkSession, active: DataFrame, changes: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Publish active_store with the latest change per key applied; returns (table, action counts)."""
    cols = [c for c in ACTIVE_COLUMNS if c != "ROW1"]
    latest = keyed.latest_changes(changes, "ROW1", "seq", cols)
    table = VersionedTable(spark, f"{out_root}/active_table")
    v = table.publish(keyed.upsert(active, latest, "ROW1", cols))
    counts = VersionedTable(spark, f"{out_root}/active_upsert_counts")
    counts.publish(keyed.action_counts(active, changes, "ROW1"), v)
    return table.read(v), counts.read(v)


def active_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply active_changes to active_store (latest change per key wins) as a new table version."""
    table, _ = run_active_upsert(
        spark, read_table(spark, tables_dir, "active_store"), read_table(spark, tables_dir, "active_changes"), work_root(spark)
    )
    return table


def run_delete(spark: SparkSession, before: DataFrame, after: DataFrame, out_root: str) -> tuple[DataFrame, int]:
    """Publish ``after`` as the new table version; returns it and the number of deleted rows.

    The number is also kept, under the same version, in ``deleted_rows``.
    """
    table = VersionedTable(spark, f"{out_root}/charge_table")
    v = table.publish(after)
    published = table.read(v)
    deleted = before.count() - published.count()
    VersionedTable(spark, f"{out_root}/deleted_rows").publish(spark.createDataFrame([(deleted,)], "deleted long"), v)
    return published, deleted


def delete_before_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish charge_store without the rows of days before the cutoff."""
    before = read_table(spark, tables_dir, "charge_store")
    return run_delete(spark, before, store_plans.delete_by_predicate(spark, tables_dir), work_root(spark))[0]


def delete_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish charge_store without the rows of the load-test account's users."""
    before = read_table(spark, tables_dir, "charge_store")
    return run_delete(spark, before, store_plans.delete_by_keys(spark, tables_dir), work_root(spark))[0]


def run_restate(spark: SparkSession, store: DataFrame, lines: DataFrame, out_root: str, first: str, last: str) -> DataFrame:
    """Publish ``store`` with the days from ``first`` to ``last`` replaced by totals recomputed from ``lines``.

    Rows of other days, or of a day that cannot be read, keep every cell.
    The numbers of dropped and written rows are kept in ``restated_rows``.
    """
    days = [F.lit(d).cast("date") for d in (first, last)]
    inside = F.coalesce(store_plans.row_day(F.col("ROW1")).between(*days), F.lit(False))
    totals = ch.daily_totals(rec.charge_records(lines).where(F.col("stat_date").between(*days)))
    amount = F.col("sumcharge").cast("string")
    cells = [amount.alias("sumcharge"), "maxchargetime", amount.alias("charge"), F.col("maxchargetime").alias("optime"), "deviceId"]
    table = VersionedTable(spark, f"{out_root}/charge_table")
    store = store.select(*CHARGE_OUTPUT_COLUMNS)
    v = table.publish(store.where(~inside).unionByName(totals.select("ROW1", *cells)))
    counts = (store.where(inside).count(), table.read(v).where(inside).count())
    VersionedTable(spark, f"{out_root}/restated_rows").publish(spark.createDataFrame([counts], "dropped long, written long"), v)
    return table.read(v)


def charge_restate_job(spark: SparkSession, tables_dir: str, first: str = "2026-03-10", last: str = "2026-03-16") -> DataFrame:
    """Repair the stored totals of some days from the topic; all other days stay as they are."""
    store, lines = read_table(spark, tables_dir, "charge_store"), read_event_lines(spark, tables_dir)
    return run_restate(spark, store, lines, work_root(spark), first, last)


def wide_report_from_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the wide report from the topic alone and upsert it into the report table."""
    return run_wide_report(spark, wide_report_from_events(spark, tables_dir), work_root(spark))


def run_wide_report(spark: SparkSession, rows: DataFrame, out_root: str) -> DataFrame:
    """Upsert report rows into the report table keyed by l_row1, creating it when absent."""
    table = VersionedTable(spark, f"{out_root}/stat_charge_active_reg")
    current = table.read(schema=WIDE_TABLE_SCHEMA)
    cols = [f.name for f in WIDE_TABLE_SCHEMA.fields if f.name != "l_row1"]
    v = table.publish(keyed.upsert(current, rows, "l_row1", cols))
    return table.read(v)


def wide_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the wide report from the stores and upsert it into the report table."""
    rows = wide_report(
        read_table(spark, tables_dir, "active_store"),
        read_table(spark, tables_dir, "reg_store"),
        read_table(spark, tables_dir, "charge_store"),
    )
    return run_wide_report(spark, rows, work_root(spark))


def reg_store_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge registration rows from reg events into reg_store; quarantine invalid reg lines."""
    out_root = work_root(spark)
    lines = read_event_lines(spark, tables_dir)
    table = VersionedTable(spark, f"{out_root}/reg_table")
    v = table.publish(store_plans.reg_store_merge(spark, tables_dir))
    VersionedTable(spark, f"{out_root}/reg_dead_letter").publish(refused_lines(lines, "reg"), v)
    return table.read(v)


def activity_store_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge daily activity rows from log events into active_store as a new table version."""
    table = VersionedTable(spark, f"{work_root(spark)}/active_table")
    return table.read(table.publish(store_plans.activity_store_merge(spark, tables_dir)))


def refused_lines(lines: DataFrame, oper: str) -> DataFrame:
    """Marked lines with ``oper`` exactly ``oper`` that miss keys or a valid time, with the reason."""
    from chargestream.functions import field, is_event_time

    df = rec.with_object(rec.marked(lines).select("topic", "partition", "offset", "value"))
    reason = (
        F.when(~rec.keys_present(F.col("obj")), F.lit(rec.BAD_KEY))
        .when(~is_event_time(field("obj", "optime")), F.lit(rec.BAD_TIME))
    )
    out = df.where(field("obj", "oper") == oper).select("topic", "partition", "offset", "value", reason.alias("reason"))
    return rec.distinct_records(out.where(F.col("reason").isNotNull())).select("partition", "offset", "value", "reason")


def ensure_charge_table(spark: SparkSession, tables_dir: str, name: str = "charge_store") -> DataFrame:
    """Create the charge table under ``name`` when absent; with charge_store registered under it, nothing changes."""
    read_table(spark, tables_dir, "charge_store").createOrReplaceTempView("charge_store")
    created = cat.ensure_table(spark, name)
    return spark.createDataFrame([(name, created)], "table_name string, created boolean")


def append_new_records(spark: SparkSession, df: DataFrame, path: str, partition_by: str) -> None:
    """Append the records of ``df`` not yet in ``path`` (by topic, partition, offset).

    Re-running over the same input adds nothing, and a run that failed
    half-way is completed by the next one.  Only the output partitions that
    the new records fall into are read for the check (their distinct
    partition values, a few days, are collected first), so the cost follows
    the new input rather than the whole history.
    """
    df = df.persist()
    try:
        values = [r[0] for r in df.select(partition_by).distinct().collect()]
        try:
            existing = (
                spark.read.parquet(path)
                .where(F.col(partition_by).isin(values))
                .select(*rec.RECORD_ID, partition_by)
            )
            new = df.join(existing, [*rec.RECORD_ID, partition_by], "left_anti")
        except AnalysisException as error:
            if not nothing_there(error):
                raise
            new = df
        new.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
    finally:
        df.unpersist()


def event_dedup_compaction(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write each delivered record once, partitioned by UTC arrival day."""
    recs = rec.distinct_records(lines).withColumn("arrival_date", utc_date("kafka_ts"))
    append_new_records(spark, recs, path, "arrival_date")
    return spark.read.schema(recs.schema).parquet(path)


def event_dedup_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_dedup_compaction(spark, read_event_lines(spark, tables_dir), f"{work_root(spark)}/topic_compacted")


TYPED_COLUMNS = [
    "partition", "offset", "kafka_ts", "oper", "gid", "sid", "usid", "event_time", "stat_date",
    "charge", "level", "channelid", "account", "ip", "act", "deviceId",
]


def typed_event_table(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Write every usable marked event as a typed row partitioned by event day; quarantine the rest."""
    ev = rec.typed_events(lines).withColumn(
        "level", F.when(F.col("level_text").rlike(r"\A[0-9]+\z"), F.col("level_text").try_cast("int"))
    )
    ev = ev.select("topic", *TYPED_COLUMNS)
    append_new_records(spark, ev, f"{out_root}/typed_events", "stat_date")
    append_new_records(spark, typed_rejects(lines), f"{out_root}/typed_rejects", "reason")
    return spark.read.schema(ev.schema).parquet(f"{out_root}/typed_events").select(*TYPED_COLUMNS)


def typed_rejects(lines: DataFrame) -> DataFrame:
    """Marked records the typed table cannot take, with the first reason."""
    from chargestream.functions import field, is_event_time, is_object

    df = rec.with_object(rec.marked(lines).select("topic", "partition", "offset", "value"))
    o = F.col("obj")
    reason = (
        F.when(~is_object(o), F.lit(rec.NOT_JSON))
        .when(~rec.keys_present(o), F.lit(rec.BAD_KEY))
        .when(~is_event_time(field(o, "optime")), F.lit(rec.BAD_TIME))
    )
    out = df.select("topic", "partition", "offset", "value", reason.alias("reason")).where(F.col("reason").isNotNull())
    return rec.distinct_records(out)


def typed_event_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_event_table(spark, read_event_lines(spark, tables_dir), work_root(spark))
