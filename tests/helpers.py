"""Small inputs built by the tests themselves."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = "partition_id int, record_offset bigint, broker_time timestamp, record_key string, content string"
CONTROL_SCHEMA = "partition_id int, record_offset bigint, broker_time timestamp, record_key string, payload string"
RULE_STATE_SCHEMA = "rule_id string, rule_version int, condition string, saved_at timestamp"
T0 = datetime(2026, 4, 6, 0, 0, 0)


def events_df(spark: SparkSession, contents, start=T0, step=timedelta(seconds=1)) -> DataFrame:
    rows = [(0, i, start + i * step, None, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def control_df(spark: SparkSession, payloads, start=T0, step=timedelta(minutes=1)) -> DataFrame:
    rows = [(0, i, start + i * step, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, CONTROL_SCHEMA)


def eq(key, value, cls="example.EqualCondition"):
    return {"@class": cls, "key": key, "value": value}


def rx(key, pattern):
    return {"@class": "example.RegexCondition", "key": key, "regex": pattern}


def cmp(key, op, threshold):
    return {"@class": "example.ComparisonCondition", "key": key, "thresholdValue": threshold, "type": op}


def comp(op, *children):
    node = {"@class": "example.CompositeCondition", "conditions": list(children)}
    if op is not None:
        node["type"] = op
    return node
