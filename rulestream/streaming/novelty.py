"""Alerts on what was never seen before, which rules with fixed values can't express."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulestream.functions.fields import with_event_fields
from rulestream.operators.scans import first_per_key
from rulestream.sources.topics import ARRIVAL_ORDER, RECORD_KEY
from rulestream.streaming.batches import BatchTable, GrowingTable

_PAIR = ["customer", "process_name"]
_FOUND_SCHEMA = "customer string, process_name string, partition_id int, record_offset bigint, broker_time timestamp, hostname string"


class NewProcesses:
    """Reports the first record on which a customer runs a process, from ``start`` on.

    ``known`` holds every pair of customer and process seen so far, with its first
    record, and outlives restarts; ``found`` the reported ones, by batch.  Earlier
    records only make their pair known.  Records without either name play no part.
    """

    def __init__(self, spark: SparkSession, out_dir: str, start: datetime):
        self.start_at = start
        self.known = GrowingTable(spark, f"{out_dir}/known", _FOUND_SCHEMA)
        self.found = BatchTable(spark, f"{out_dir}/found", _FOUND_SCHEMA)
        self.checkpoint = f"{out_dir}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed, field = with_event_fields(batch.select(*RECORD_KEY, "broker_time", "content"), ["customer", "processName", "hostname"])
        named = parsed.where(field.parsed & ~field("customer").isin("", "null") & ~field("processName").isin("", "null")).select(
            field("customer").alias("customer"), field("processName").alias("process_name"), *RECORD_KEY, "broker_time", field("hostname").alias("hostname")
        )
        first = first_per_key(named, _PAIR, [F.col(c) for c in ARRIVAL_ORDER])
        known = self.known.upto(self.known.added.before(batch_id)).select(*_PAIR)
        new = self.known.put(batch_id, first.join(known, _PAIR, "left_anti").select(*_PAIR, *RECORD_KEY, "broker_time", "hostname"))
        self.found.put(batch_id, new.where(F.col("broker_time") >= F.lit(self.start_at)))

    def start(self, event_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = event_stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    def reported(self) -> DataFrame:
        return self.found.spark.read.schema(_FOUND_SCHEMA).parquet(self.found.path).drop("batch_id")
