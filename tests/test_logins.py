"""Logins after failed ones: against brute force, and over batches and restarts."""

import json
import random
from datetime import timedelta
from rulestream.streaming.logins import failures_before

DAY = timedelta(hours=24)


def test_one_busy_target_over_many_ranges(spark):
    rnd = random.Random(5)
    rows = [(0, i, "c", rnd.randrange(300), rnd.random() < 0.5) for i in range(800)]
    actions = spark.createDataFrame(rows, "partition_id int, record_offset bigint, customer string, at bigint, failed boolean")
    want = []
    for _, o, _, at, failed in rows:
        before = [t for _, _, _, t, f in rows if f and at - 50 <= t < at]
        if not failed and before:
            want.append((o, len(before), min(before)))
    for ranges in (1, 7):
        got = failures_before(actions, 50, ["customer"], num_ranges=ranges).select("record_offset", "n_failed", "first_failed").collect()
        assert sorted(tuple(r) for r in got) == sorted(want)
