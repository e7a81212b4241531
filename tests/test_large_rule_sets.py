"""Rule sets of any size match: thousands of thresholds, and more versions than one plan holds."""

import random

import pytest

from rulestream.functions.conditions import all_of, comparison, equal, regex
from rulestream.operators import matching
from rulestream.operators.matching import CompiledRule, evaluate_rules, match_rules, quarantine_events
from tests.helpers import events_df

OPS = ("GREATER_THAN", "GREATER_THAN_OR_EQUAL", "LESS_THAN", "LESS_THAN_OR_EQUAL")
SIZES = ["5", "5.0", "-1", "NaN", "n/a", "", "1e9", "Infinity", "49.5"]


def test_patterns_add_no_column_each(spark):
    """10,000 patterns, of which a record tries only those whose text it has."""
    rules = [CompiledRule(f"r{i}", 1, all_of(regex("cmd", rf"(?i)\brun-{i:05}\.EXE( |$)"), comparison("size", 1, "GREATER_THAN"))) for i in range(10_000)]
    events = events_df(spark, ['{"cmd":"do RUN-00042.exe run-09999.exe","size":2}', '{"cmd":"run-00042xexe","size":2}', '{"cmd":"run-00007.exe","size":"x"}', "{}", "[]"])
    found = evaluate_rules(events, rules, with_errors=True)
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 2_000_000
    assert sorted((r["record_offset"], r["rule_id"], r["result"]) for r in found.collect()) == [(0, "r42", True), (0, "r9999", True), (2, "r7", None)]


def test_a_long_history_matches_in_passes(spark):
    """300,000 versions, each in force for a microsecond but the last one of each rule."""
    rules = []
    for i in range(30_000):
        tree = all_of(equal("action", f"a{i}"), comparison("size", 1, "GREATER_THAN")) if i % 100 else regex("action", f"^a{i}$")
        rules += [CompiledRule(f"r{i}", v, tree, v, v + 1 if v < 9 else None) for v in range(10)]
    rules = [r for r in rules if r.tree[0] != "re" or r.rule_version == 9]
    rules += [CompiledRule(f"more{i}", 1, equal("action", "none")) for i in range(300_000 - len(rules))]
    got = match_rules(events_df(spark, ['{"action":"a77","size":2}', '{"action":"a100","size":2}', '{"action":"a100000"}']), rules)
    assert sorted((r["record_offset"], r["rule_id"], r["rule_version"]) for r in got.collect()) == [(0, "r77", 9), (1, "r100", 9)]


def test_rules_that_start_alike_share_one_test_per_record(spark):
    """300 rules that start with one of three patterns or comparisons: each of these is tried once, whatever follows it."""
    starts = [regex("cmd", "^run"), comparison("size", 5, "GREATER_THAN"), regex("cmd", "stop$")]
    rules = [CompiledRule(f"r{i}", 1, all_of(starts[i % 3], comparison("level", i, "LESS_THAN"))) for i in range(300)]
    assert sorted(matching._split_rules(rules)[2], key=str) == sorted(starts, key=str)
    texts = ['{"cmd":"run","size":1,"level":290}', '{"cmd":"stop","size":"x","level":298}', '{"size":9,"level":"x"}', "[]"]
    got = {(r["record_offset"], r["rule_id"]): r["result"] for r in evaluate_rules(events_df(spark, texts), rules, with_errors=True).collect()}
    late = {(0, f"r{i}"): True for i in (291, 294, 297)} | {(1, "r299"): True}
    failed = {(i, f"r{n}"): None for i in (1, 2) for n in range(1, 300, 3)}
    assert got == late | failed


def test_pairs_are_not_shuffled(spark):
    """Copies of a record are dropped before it is matched, so that only the records are shuffled and not their many pairs."""
    rules = [CompiledRule(f"r{i}", 1, equal("action", "a")) for i in range(50)]
    events = events_df(spark, ['{"action":"a"}'] * 3)
    found = match_rules(events.unionByName(events), rules)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan[: plan.index("ArrowEvalPython")]
    assert found.count() == 150


def test_decided_rules_take_no_field_texts_along(spark):
    """A rule that its value or first condition decides gives pairs without field texts, beside rules that still need them."""
    hot, large, long = equal("action", "a"), comparison("size", 5, "GREATER_THAN"), regex("cmd", "^x")
    trees = {"hot": hot, "hot-large": all_of(hot, large), "long": long, "large": large, "large-long": all_of(large, long)}
    rules = [CompiledRule(name, 1, tree) for name, tree in trees.items()]
    texts = ['{"action":"a","size":9,"cmd":"xy"}', '{"action":"a","size":"n/a"}', '{"cmd":"x"}', "[]"]
    found = evaluate_rules(events_df(spark, texts), rules, with_errors=True, with_malformed=True)
    assert {(r["record_offset"], r["rule_id"], r["result"], r["parsed"]) for r in found.collect()} == (
        {(0, name, True, True) for name in trees} | {(1, "hot", True, True), (2, "long", True, True), (3, None, None, False)}
        | {(1, name, None, True) for name in ("hot-large", "large", "large-long")}
    )
    kinds = {r.rule_id: key[0] for r, key, _ in matching._split_rules(rules)[0]}
    assert kinds["hot"] != kinds["hot-large"] and kinds["long"] != kinds["large-long"]


def test_quarantine_tries_only_what_can_fail(spark):
    """Rules without a comparison never fail, and those that can only fail by their first one share it."""
    large, late = comparison("size", 5, "GREATER_THAN"), comparison("level", 3, "LESS_THAN")
    trees = {"text": regex("cmd", "^never"), "large": large, "larger": comparison("size", 50, "GREATER_THAN"), "large-text": all_of(large, regex("cmd", "x")), "both": all_of(large, late)}
    rules = [CompiledRule(name, 1, tree) for name, tree in trees.items()]
    texts = ['{"size":"n/a","cmd":"never"}', '{"size":9,"level":"high","cmd":"x"}', '{"size":1,"level":"high"}', "[]"]
    found = quarantine_events(events_df(spark, texts), rules)
    assert "^never" not in found._jdf.queryExecution().optimizedPlan().toString()
    want = {(0, name, "evaluation") for name in ("large", "larger", "large-text", "both")} | {(1, "both", "evaluation"), (3, None, "malformed")}
    rows = [(r["record_offset"], r["rule_id"], r["reason"]) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want
