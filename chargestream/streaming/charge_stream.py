"""The streaming daily charge table.

``readStream`` -> deduplicate records by (topic, partition, offset) in the
query's state -> ``foreachBatch``: validate, quarantine rejects with a
reason, aggregate the batch per row key (one shuffle with partial
aggregation), read the current rows of only the touched keys, merge, and
overwrite the change-log folder ``batch_id=N``.

The table is the initial store (``snapshot/version=-1``, written once when
the table is created) plus the change log; every ``compact_every`` batches a
snapshot of the days changed since the last one is published.  So a batch reads
at most ``compact_every`` log folders, and a snapshot costs as much as the days
it touches, whatever the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chargestream.operators import charges as ch
from chargestream.operators import records as rec
from chargestream.plans.jobs import merge_charge_totals
from chargestream.plans.versions import VersionedTable
from chargestream.sources import read_topic_stream
from chargestream.streaming.changelog import ChangeLog

TABLE_SCHEMA = StructType(
    [
        StructField("ROW1", StringType()),
        StructField("sumcharge", LongType()),
        StructField("maxchargetime", StringType()),
        StructField("charge", StringType()),
        StructField("optime", StringType()),
        StructField("deviceId", StringType()),
    ]
)
DEAD_LETTER_SCHEMA = StructType(
    [
        StructField("partition", StringType()),
        StructField("offset", StringType()),
        StructField("value", StringType()),
        StructField("reason", StringType()),
    ]
)
INITIAL = -1
# Micro-batch interval of the charge stream.
DEFAULT_TRIGGER = "4 seconds"


def _typed(stored: DataFrame) -> DataFrame:
    return stored.select(
        "ROW1",
        ch.stored_total(F.col("sumcharge").cast("string")).alias("sumcharge"),
        "maxchargetime",
        F.col("charge").cast("string").alias("charge"),
        "optime",
        "deviceId",
    )


def row_day(df: DataFrame):
    """Day part of the row key (text after its last '.'), the storage partition of the table."""
    return F.substring_index(df["ROW1"], ".", -1)


def _days_of(df: DataFrame) -> list[str]:
    """The distinct days of a table's rows; few, however many rows there are."""
    return [r.day for r in df.select(row_day(df).alias("day")).distinct().collect()]


STORED_SCHEMA = StructType(list(TABLE_SCHEMA.fields) + [StructField("day", StringType())])


class ChargeTable:
    """The stored daily charge table kept by the stream: snapshots plus a keyed change log.

    Snapshots and log folders are partitioned by the day in the row key, so a
    micro-batch reads only the days it touches (usually today plus a few late
    days), not the whole history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshots = VersionedTable(spark, f"{self.root}/snapshot")
        self.snapshot_days = VersionedTable(spark, f"{self.root}/snapshot_days")
        self.log = ChangeLog(spark, f"{self.root}/log", TABLE_SCHEMA, part="day", part_of=row_day)
        self.dead_letter = ChangeLog(spark, f"{self.root}/dead_letter", DEAD_LETTER_SCHEMA)
        self._days: dict[int, list[str]] | None = None

    def _publish_snapshot(self, rows: DataFrame, version: int, days: list[str]) -> None:
        self.snapshot_days.publish(self.spark.createDataFrame([(d,) for d in days], "day string"), version)
        self.snapshots.publish(rows.withColumn("day", row_day(rows)), version, partition_by=["day"])
        if self._days is not None:
            self._days[version] = days

    def ensure(self, initial: DataFrame | None) -> bool:
        """Create the table from ``initial`` (or empty) when absent; True when created."""
        if self.snapshots.exists():
            return False
        base = _typed(initial) if initial is not None else self.spark.createDataFrame([], TABLE_SCHEMA)
        self._publish_snapshot(base, INITIAL, _days_of(base))
        return True

    def _snapshots_before(self, batch: int | None) -> dict[int, list[str]]:
        """The days in each committed snapshot; read once, then kept up to date in memory."""
        if self._days is None:
            self._days = {r.version: [] for r in self.spark.read.parquet(self.snapshots.commits_path).select("version").collect()}
            held = self.spark.read.schema("day string, version int").parquet(f"{self.snapshot_days.root}/data")
            for r in held.collect():
                if r.version in self._days:
                    self._days[r.version].append(r.day)
        return {v: days for v, days in self._days.items() if batch is None or v < batch}

    def current(self, before: int | None = None, days: list[str] | None = None) -> DataFrame:
        """The table as of just before batch ``before`` (all batches when None), optionally only some days."""
        snapshots = self._snapshots_before(before)
        newest = {day: v for v in sorted(snapshots) for day in snapshots[v] if days is None or day in days}
        both = self.log.read(after=max(snapshots), before=before, parts=days).drop("day").withColumnRenamed("batch_id", "_v")
        for v in set(newest.values()):
            held = self.spark.read.schema(STORED_SCHEMA).parquet(self.snapshots.data_path(v))
            held = held.where(F.coalesce("day", F.lit("")).isin([d for d in newest if newest[d] == v])).drop("day")
            both = both.unionByName(held.withColumn("_v", F.lit(v).cast("long")))
        values = [c for c in TABLE_SCHEMA.fieldNames() if c != "ROW1"]
        g = both.groupBy("ROW1").agg(F.max_by(F.struct(*values), F.col("_v")).alias("r"))
        return g.select("ROW1", *[F.col(f"r.{c}").alias(c) for c in values])

    def compact(self, batch_id: int) -> None:
        """Publish a snapshot of the days that changed since the last one; the others stay in theirs."""
        changed = self.log.read(after=max(self._snapshots_before(batch_id)), before=batch_id + 1)
        days = [r.day for r in changed.select("day").distinct().collect()]
        self._publish_snapshot(self.current(before=batch_id + 1, days=days), batch_id, days)

    def process_batch(self, records: DataFrame, batch_id: int, compact_every: int = 0) -> None:
        """Merge one micro-batch of deduplicated records into the table."""
        valid = rec.charge_records(records, dedup=False)
        totals = ch.daily_totals(valid).cache()
        touched = totals.select("ROW1")
        days = _days_of(totals)  # prunes the stored folders
        prior = self.current(before=batch_id, days=days).join(touched, "ROW1", "left_semi")
        merged = merge_charge_totals(prior, totals).join(touched, "ROW1", "left_semi")
        self.log.write(merged, batch_id)
        dead = rec.dead_letters(records, dedup=False).select(
            F.col("partition").cast("string"), F.col("offset").cast("string"), "value", "reason"
        )
        self.dead_letter.write(dead, batch_id)
        totals.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            self.compact(batch_id)


def start_charge_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    *,
    initial: DataFrame | None = None,
    topic: str | None = None,
    group_id: str | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    compact_every: int = 50,
    dedup_watermark: str | None = None,
    dedup: str | None = None,
) -> StreamingQuery:
    """Start the charge stream: topic -> deduplicated records -> per-batch merge into the charge table.

    Deduplication by record id keeps no state for Kafka: the source hands
    each (topic, partition, offset) to exactly one micro-batch (its offset
    ranges are in the checkpoint, and a replayed batch rewrites its own
    change-log folder), so dropping copies inside each batch is exact.  File
    sources can repeat a record in a later file, so there every record id is
    kept in Spark's state store, exact for any arrival order;
    ``dedup_watermark`` (e.g. ``"2 hours"``) bounds that state when copies
    are known to arrive close together.  ``dedup`` (``"batch"``,
    ``"state"``) overrides the choice, e.g. ``"batch"`` for a file source
    whose copies of a record always land in the same file.
    """
    table = ChargeTable(spark, root)
    table.ensure(initial)
    stream = read_topic_stream(
        spark,
        source,
        topic=topic,
        group_id=group_id,
        max_files_per_trigger=max_files_per_trigger,
        max_offsets_per_trigger=max_offsets_per_trigger,
    )
    if dedup is None:
        dedup = "batch" if source.startswith("kafka://") else "state"
    if dedup not in ("batch", "state"):
        raise ValueError(f"dedup must be 'batch' or 'state', not {dedup!r}")
    per_batch_dedup = dedup == "batch" and not dedup_watermark
    if dedup_watermark:
        stream = stream.withWatermark("kafka_ts", dedup_watermark).dropDuplicatesWithinWatermark(rec.RECORD_ID)
    elif not per_batch_dedup:
        stream = stream.dropDuplicates(rec.RECORD_ID)

    def each(batch_df: DataFrame, batch_id: int) -> None:
        if per_batch_dedup:
            batch_df = rec.distinct_records(batch_df)
        # The batch is used twice (charges and dead letters); persist it so the
        # source read and the deduplication run once per micro-batch.
        batch_df.persist()
        try:
            table.process_batch(batch_df, batch_id, compact_every)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
