"""Alerts and replies on topics of their own, over restarts and many batches."""

import json
import os
from pathlib import Path

import pytest

from rulestream.plans import queries
from rulestream.sources.topics import  append_messages, read_messages


def test_a_message_sent_again_counts_once(spark, scratch_dir):
    sent = spark.createDataFrame([(f"0/{i}/r", 0, i, "r", 1, f"text {i}") for i in range(5)], "message_id string, partition_id int, record_offset long, rule_id string, rule_version int, text string")
    for part in (sent, sent.where("record_offset > 2")):
        append_messages(part, "text", f"{scratch_dir}/topic")
    assert sorted(r["value"] for r in read_messages(spark, f"{scratch_dir}/topic").collect()) == [f"text {i}" for i in range(5)]
