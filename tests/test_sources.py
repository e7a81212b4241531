"""Topic records from Kafka-shaped rows, and resume offsets from commits."""

import json
from datetime import datetime
from rulestream.sources.topics import EVENT_LOG_SCHEMA, from_kafka

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_from_kafka(spark):
    rows = [(b"tn-a", b'{"customer": "tn-a"}', "event-feed", 3, 42, datetime(2026, 4, 6), 1),
            (None, None, "event-feed", 0, 7, datetime(2026, 4, 6, 1), 1)]
    records = from_kafka(spark.createDataFrame(rows, KAFKA_SCHEMA))
    assert records.schema == EVENT_LOG_SCHEMA
    got = sorted(tuple(r) for r in records.collect())
    assert got == [(0, 7, datetime(2026, 4, 6, 1), None, None),
                   (3, 42, datetime(2026, 4, 6), "tn-a", '{"customer": "tn-a"}')]
