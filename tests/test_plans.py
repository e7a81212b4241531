"""Plan shapes that matter at scale: one parse per record, pruned scans, broadcast guard table."""

import re

from rulestream.functions.conditions import all_of, any_of, beyond_guard, comparison, equal, shape_of
from rulestream.operators.matching import build_alerts, evaluate_rules
from rulestream.plans.tables import Tables
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_parse_per_record_whatever_the_rule_count(spark):
    t = Tables(spark, data_dir("sf0.001"))
    rules = t.rules_asof()
    assert len(rules) > 100
    events = t.event_log.select("partition_id", "record_offset", "broker_time", "content")
    for subset in (rules[:5], rules):
        plan = plan_text(evaluate_rules(events, subset))
        assert plan.count("ArrowEvalPython") == 1
        assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = plan_text(evaluate_rules(t.event_log.select("partition_id", "record_offset", "broker_time", "content"),
                                    t.rules_asof()))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "record_key" not in scan


def test_guard_table_past_the_broadcast_bound(spark, monkeypatch):
    """Past the size bound the guard table is joined by a shuffle; the pairs stay the same."""
    from rulestream.operators import matching

    t = Tables(spark, data_dir("sf0.001"))
    rules = t.rules_asof()
    events = t.event_log.select("partition_id", "record_offset", "broker_time", "content")
    broadcast = {tuple(r) for r in evaluate_rules(events, rules, with_errors=True).collect()}
    monkeypatch.setattr(matching, "BROADCAST_GUARD_BYTES", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = evaluate_rules(events, rules, with_errors=True)
        plan = plan_text(shuffled_df)
        shuffled = {tuple(r) for r in shuffled_df.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert shuffled == broadcast


def test_event_text_is_shuffled_once_and_never_a_shuffle_key(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = plan_text(build_alerts(t.event_log, t.rules_asof()))
    keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert len(keys) == 1
    assert "content" not in keys[0]


def test_long_value_lists_leave_nothing_to_repeat_per_value():
    listed = any_of(*(equal("ip", str(i)) for i in range(10_000)))
    above = comparison("bytes", 5.0, "GREATER_THAN")
    for tree, left in ((listed, all_of()), (all_of(listed, above), all_of(above)), (any_of(equal("ip", "1"), equal("port", "1")), None)):
        assert beyond_guard(tree) == (tree if left is None else left)
    strings: list = []
    shape_of(beyond_guard(listed), strings, [])
    assert strings == []
