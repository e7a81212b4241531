"""Records and rules that are late, repeated or extreme: none is lost, and none stops the others."""

import json

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from rulestream.operators.control import RuleTable, active_rules
from rulestream.operators.matching import build_alerts, load_rules
from rulestream.operators.scans import next_value, prefix_max
from tests.helpers import  RULE_STATE_SCHEMA, cmp, comp, control_df, eq, events_df


def test_extreme_rules_leave_the_others_alone(spark):
    message = lambda i, version, condition: '{"type":"ADD_RULE","ruleId":"%s","ruleVersion":%s,"content":%s}' % (
        i, version, json.dumps(condition))
    deep = json.dumps(eq("action", "x"))
    for _ in range(400):
        deep = '{"@class":"a.CompositeCondition","type":"AND","conditions":[%s]}' % deep
    endless = json.dumps(cmp("size", "LESS_THAN", 7)).replace("7", "1e999")
    documents = ['{"condition":%s}' % c for c in (json.dumps(eq("action", "x")), endless, deep)]
    payloads = [message("plain", 1, documents[0]), message("endless", 1, documents[1]), message("deep", 1, documents[2]),
                message("long", "9" * 5000, documents[0])]
    table = RuleTable(control_df(spark, payloads), spark.createDataFrame([], RULE_STATE_SCHEMA))
    rules = load_rules(table.versions, as_of=False)
    found = build_alerts(events_df(spark, ['{"action":"x","size":5}']), rules)
    assert sorted(r[0] for r in found.select("matched_rule_id").collect()) == ["deep", "endless", "plain"]
    assert table.decoded.where("not decoded").count() == 1


def test_ranges_of_a_wide_table_equal_one_window(spark):
    rows = spark.range(60_000).select(
        F.col("id").alias("seq"), F.expr("pmod(hash(id), 1000)").alias("t"), F.expr("pmod(hash(id, 1), 99999)").alias("v"),
        F.expr("repeat('x', 20)").alias("more"),
    )
    order = Window.partitionBy(F.lit(1)).orderBy("t", "seq")
    want = rows.select("seq", F.max("v").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("m"), F.lead("t").over(order).alias("n"))
    got = prefix_max(rows, "v", ["t", "seq"], out="m", num_ranges=6).select("seq", "m")
    got = got.join(next_value(rows, "t", ["t", "seq"], out="n", num_ranges=6).select("seq", "n"), "seq")
    a, b = (np.nan_to_num(df.toPandas().sort_values("seq").to_numpy(float), nan=-1) for df in (want, got))
    assert (a == b).all()
