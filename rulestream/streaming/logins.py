"""Alerts on logins after failed ones, an attack that rules on single events can't see."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulestream.functions.fields import with_event_fields
from rulestream.functions.timefmt import event_time_of
from rulestream.operators.events import TIMESTAMP_KEY
from rulestream.operators.scans import prefix_sum
from rulestream.session import materialize
from rulestream.sources.topics import RECORD_KEY
from rulestream.streaming.batches import BatchTable, GrowingTable, HandledRecords

LOGIN, FAILURE = "login", "login_failed"
_TARGET = ["customer", "destination_ip"]
_ACTIONS_SCHEMA = "partition_id int, record_offset bigint, customer string, destination_ip string, at bigint, failed boolean"
_FOUND_SCHEMA = "partition_id int, record_offset bigint, customer string, destination_ip string, at bigint, n_failed bigint, first_failed bigint"


class GuessedLogins:
    """Reports logins that follow failures at the same customer and destination within ``window`` of event time.

    ``actions`` keeps all logins and failures, and outlives restarts.  Each batch
    writes what it adds to the findings: its logins with the failures known so
    far, and for earlier logins the failures that came late.  The sum over all
    batches is right whatever the order of arrival, so nothing is waited for
    and nothing dropped.  Records without a customer or destination play no part.
    """

    def __init__(self, spark: SparkSession, out_dir: str, window: timedelta = timedelta(hours=24)):
        self.window = window // timedelta(microseconds=1)
        self.actions = GrowingTable(spark, f"{out_dir}/actions", _ACTIONS_SCHEMA)
        self.found = BatchTable(spark, f"{out_dir}/found", _FOUND_SCHEMA)
        self.handled = HandledRecords(spark, f"{out_dir}/handled")
        self.checkpoint = f"{out_dir}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.select(*RECORD_KEY, "broker_time", "content")
        parsed, field = with_event_fields(self.handled.new(records, batch_id), ["customer", "destinationIp", "action", TIMESTAMP_KEY])
        named = field("action").isin(LOGIN, FAILURE) & ~field("customer").isin("", "null") & ~field("destinationIp").isin("", "null")
        new = self.actions.put(batch_id, field.distinct(parsed.where(field.parsed & named).select(
            *RECORD_KEY, field("customer").alias("customer"), field("destinationIp").alias("destination_ip"),
            F.unix_micros(event_time_of(field(TIMESTAMP_KEY), F.col("broker_time"))[0]).alias("at"), (field("action") == FAILURE).alias("failed"),
        )))
        self.found.put(batch_id, self._added(new, self.actions.upto(self.actions.added.before(batch_id))))
        self.handled.add(records, batch_id)

    def _added(self, new: DataFrame, earlier: DataFrame) -> DataFrame:
        """Failures that are counted since this batch, by login."""
        first, last = new.agg(F.min("at"), F.max("at")).first()
        if first is None:
            return new.sparkSession.createDataFrame([], _FOUND_SCHEMA)
        near = earlier.where(F.col("at").between(first - self.window, last + self.window)).join(new.select(*_TARGET).distinct(), _TARGET, "left_semi")
        # New logins count all failures, earlier logins the new failures only.
        sides = [
            new.withColumn("late", F.lit(False)), near.where("failed").withColumn("late", F.lit(False)),
            new.where("failed").withColumn("late", F.lit(True)), near.where("not failed").withColumn("late", F.lit(True)),
        ]
        rows = sides[0]
        for side in sides[1:]:
            rows = rows.unionByName(side)
        return failures_before(rows, self.window, [*_TARGET, "late"]).select(*RECORD_KEY, *_TARGET, "at", "n_failed", "first_failed")

    def start(self, event_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = event_stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    def reported(self) -> DataFrame:
        """The findings as they stand: one row per login with at least one failure."""
        added = self.found.spark.read.schema(_FOUND_SCHEMA).parquet(self.found.path)
        return added.groupBy(*RECORD_KEY, *_TARGET, F.timestamp_micros("at").alias("event_time")).agg(
            F.sum("n_failed").alias("n_failed"), F.timestamp_micros(F.min("first_failed")).alias("first_failed_time")
        )


def failures_before(actions: DataFrame, window: int, keys: list[str], num_ranges: int | None = None) -> DataFrame:
    """Logins with the number and the first of the failures of the same ``keys`` up to ``window`` microseconds earlier.

    A login looks up how many failures lie before its own time and how many
    before its window; the difference is its number, and the failure with the
    lower number as its place is its first.  That takes one ordered scan,
    however many logins and failures one target has.
    """
    moments = F.when(F.col("failed"), F.array("at")).otherwise(F.array("at", F.col("at") - window))
    points = actions.select("*", F.explode(moments).alias("moment"), F.col("failed").cast("long").alias("one"))
    order = ["moment", "one", *RECORD_KEY]  # failures at the very time of a login come after it
    placed = materialize(prefix_sum(points, "one", order, keys, out="place", num_ranges=num_ranges), "login-places")
    logins = placed.where("not failed").groupBy(*keys, *RECORD_KEY, "at").agg(F.min("place").alias("place"), F.max("place").alias("upto"))
    failures = placed.where("failed").select(*keys, "place", F.col("at").alias("first_failed"))
    return logins.where("upto > place").withColumn("n_failed", F.col("upto") - F.col("place")).join(failures, [*keys, "place"])
