"""Event topic and store readers.

The topic's records have the Kafka source shape ``topic, partition, offset,
kafka_ts, key, value`` (key and value as text).  The same shape is read from
Parquet files holding a dump of the topic, so every downstream job runs the
same plan over Kafka or files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chargestream.scratch import nothing_there

EVENT_LINE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_store(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """A keyed store, or an empty one with ``schema`` when it does not exist yet."""
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return spark.createDataFrame([], schema)


def read_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the topic dump ``event_lines`` with the record schema."""
    return read_table(spark, tables_dir, "event_lines").select(*EVENT_LINE_SCHEMA.fieldNames())


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def _kafka_options(bootstrap_servers: str, topic: str, group_id: str | None, extra: dict | None) -> dict:
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    if group_id:
        opts["kafka.group.id"] = group_id
    opts.update(extra or {})
    return opts


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    options: dict | None = None,
) -> DataFrame:
    """Batch read of one Kafka topic as event records (needs the Kafka connector on the classpath)."""
    opts = _kafka_options(bootstrap_servers, topic, group_id, options)
    opts.update({"startingOffsets": starting_offsets, "endingOffsets": ending_offsets})
    return _kafka_records(spark.read.format("kafka").options(**opts).load())


def read_topic_stream(
    spark: SparkSession,
    source: str,
    *,
    topic: str | None = None,
    group_id: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Streaming read of the event topic.

    ``source`` is either ``kafka://host:port[,host:port]`` (subscribe to
    ``topic`` with consumer group ``group_id``; progress is tracked in the
    query checkpoint, so a restart resumes after the last committed offsets)
    or a directory of Parquet files with the record schema (new files are
    picked up as they land; also tracked by the checkpoint).
    """
    if source.startswith("kafka://"):
        if not topic:
            raise ValueError("a Kafka source needs a topic")
        opts = _kafka_options(source[len("kafka://"):], topic, group_id, options)
        opts["startingOffsets"] = starting_offsets
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return _kafka_records(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(EVENT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(source)
