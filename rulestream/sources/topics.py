"""Readers for the event topic, the rule-control topic, consumer offsets and rule snapshots.

Every reader uses a fixed schema: nothing is inferred, so a dirty record can
never change a column's type.  Topic records carry their identity
``(partition_id, record_offset)``; a redelivered record is an exact copy of
another row with the same identity.
"""

from __future__ import annotations

import os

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

from rulestream.session import materialize

EVENT_LOG_SCHEMA = StructType(
    [
        StructField("partition_id", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("broker_time", TimestampType()),
        StructField("record_key", StringType()),
        StructField("content", StringType()),
    ]
)

CONTROL_LOG_SCHEMA = StructType(
    [
        StructField("partition_id", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("broker_time", TimestampType()),
        StructField("record_key", StringType()),
        StructField("payload", StringType()),
    ]
)

OFFSET_COMMITS_SCHEMA = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition_id", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("commit_time", TimestampType()),
        StructField("commit_metadata", StringType()),
    ]
)

RULE_STATE_SCHEMA = StructType(
    [
        StructField("rule_id", StringType()),
        StructField("rule_version", IntegerType()),
        StructField("condition", StringType()),
        StructField("saved_at", TimestampType()),
    ]
)

EVENT_TOPIC = "event-feed"
CONTROL_TOPIC = "rule-control"

RECORD_KEY = ["partition_id", "record_offset"]
# Arrival order of a topic read as one stream.
ARRIVAL_ORDER = ["broker_time", "partition_id", "record_offset"]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: a folder or a single parquet file."""
    single = os.path.join(base, f"{name}.parquet")
    return single if os.path.exists(single) or "://" in base else os.path.join(base, name)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Event-topic records: identity, arrival time, producer key and raw JSON text."""
    return _read(spark, path, EVENT_LOG_SCHEMA)


def read_control_log(spark: SparkSession, path: str) -> DataFrame:
    """Rule-control records: identity, arrival time, producer key and raw payload."""
    return _read(spark, path, CONTROL_LOG_SCHEMA)


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    """Consumer-group offset commits, in any order."""
    return _read(spark, path, OFFSET_COMMITS_SCHEMA)


def read_rule_state(spark: SparkSession, path: str) -> DataFrame:
    """A saved rule map: one row per rule id."""
    return _read(spark, path, RULE_STATE_SCHEMA)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record identity; redelivered copies are exact, so any copy serves.

    Copies are equal in every column, so a plain distinct does it: a hash
    aggregate with a map-side step and no aggregate buffer.  The shuffle keys
    are close to unique, so no task receives a hot key.  Callers that only
    need a narrow result compute it first and drop copies afterwards, so the
    shuffle stays narrow.
    """
    return df.distinct()


def ingest_events(events: DataFrame) -> DataFrame:
    """Raw event records with their identity, text untouched, one row per record."""
    return distinct_records(
        events.select("partition_id", "record_offset", "broker_time", "record_key", "content")
    )


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Asks the file system that holds ``path``; tables may be folders named like files."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def stream_topic(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Read a topic table as a stream of records with a fixed schema.

    ``path`` is a folder of parquet files (new files are new records) or a
    single file.  A Kafka source can replace this reader unchanged downstream,
    as long as it yields the same columns.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not _is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


# Reference SQL (DuckDB dialect): one row per event record identity.
DISTINCT_EVENT_RECORDS_SQL = """
SELECT DISTINCT partition_id, record_offset, broker_time, record_key, content FROM event_log
"""


def from_kafka(df: DataFrame, payload: str = "content") -> DataFrame:
    """Rows of Spark's Kafka source as topic records of this engine.

    The Kafka source gives key, value, topic, partition, offset and timestamp
    (the broker's append time); ``payload`` names the text column: ``content``
    for the event topic, ``payload`` for the control topic.
    """
    return df.select(
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("record_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias(payload),
    )


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, payload: str = "content",
                     streaming: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as records (needs the spark-sql-kafka connector on the classpath).

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON map of
    per-partition offsets, as :func:`rulestream.operators.offsets.starting_offsets` builds.
    """
    reader = spark.readStream if streaming else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return from_kafka(df, payload)


def write_kafka(df: DataFrame, column: str, servers: str, topic: str, key: str | None = None) -> None:
    """Send one document per row of ``column`` to a Kafka topic (batch or inside foreachBatch).

    A column ``message_id`` goes along as a header, by which receivers tell a
    message that was sent twice.
    """
    cols = [F.col(column).alias("value")]
    if "message_id" in df.columns:
        header = F.struct(F.lit("message_id").alias("key"), F.col("message_id").cast("binary").alias("value"))
        cols.append(F.array(header).alias("headers"))
    if key is not None:
        cols.append(F.col(key).cast("string").alias("key"))
    df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


MESSAGE_COLUMNS = ["partition_id", "record_offset", "rule_id", "rule_version", "value"]


def append_messages(df: DataFrame, column: str, folder: str) -> None:
    """Add one message per row of ``column`` to a topic kept as a folder of parquet files."""
    df.withColumn("value", F.col(column)).select("message_id", *MESSAGE_COLUMNS).write.mode("append").parquet(folder)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of such a topic; one that was sent again counts once.

    Messages are long and few are sent again, so those are found by their ids,
    and only their texts are compared.
    """
    schema = "message_id string, partition_id int, record_offset bigint, rule_id string, rule_version int, value string"
    sent = spark.read.schema(schema).parquet(folder)
    again = materialize(sent.groupBy("message_id").count().where("count > 1").select("message_id"), "messages-sent-again")
    once = sent.join(again, "message_id", "left_anti")
    return once.unionByName(sent.join(again, "message_id", "left_semi").distinct()).select(*MESSAGE_COLUMNS)
