"""Ordered scans cut into ranges give the same answer as one window, hot keys included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rulestream.operators.scans import next_value, prefix_max, prefix_sum


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        # one key holds most rows; ties in the first order column are common
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(40)}"
        data.append((key, rnd.randrange(500), i, rnd.choice([None, rnd.randrange(10_000)])))
    return spark.createDataFrame(data, "key string, t int, seq int, v int")


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_prefix_max(spark, rows, keys, ranges):
    order = ["t", "seq"]
    got = prefix_max(rows, "v", order, keys=keys, out="m", num_ranges=ranges)
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("m", F.max("v").over(w))
    assert sorted(got.select("seq", "m").collect()) == sorted(want.select("seq", "m").collect())


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_next_value(spark, rows, ranges):
    order = ["t", "seq"]
    got = next_value(rows, "t", order, keys=["key"], out="n", num_ranges=ranges)
    want = rows.withColumn("n", F.lead("t").over(Window.partitionBy("key").orderBy(*order)))
    assert sorted(got.select("seq", "n").collect()) == sorted(want.select("seq", "n").collect())


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_prefix_sum(spark, rows, ranges):
    order = ["t", "seq"]
    got = prefix_sum(rows, "v", order, keys=["key"], out="s", num_ranges=ranges)
    w = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("s", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert sorted(got.select("seq", "s").collect()) == sorted(want.select("seq", "s").collect())
