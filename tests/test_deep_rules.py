"""Rules nested hundreds and thousands of levels deep behave like any other rule."""

import json
import random

import pytest

from rulestream.functions import conditions
from rulestream.operators.control import RuleTable
from rulestream.operators.matching import match_rules, load_rules
from tests.helpers import RULE_STATE_SCHEMA, cmp, comp, control_df, eq, events_df


def rule(rule_id, condition):
    """A message with the rule; deep conditions are given as text, since ``json`` can't write them."""
    text = condition if isinstance(condition, str) else json.dumps(condition)
    return json.dumps({"type": "ADD_RULE", "ruleId": rule_id, "ruleVersion": 1, "content": '{"condition":%s}' % text})


def ladder(levels, last, first=None):
    """OR and AND in turn, two children each: (n = 0 or (size > -1 and (n = 0 or ...)))."""
    text = json.dumps(last)
    for i in range(levels):
        other = json.dumps(eq("action", "none") if i % 2 else cmp("size", "GREATER_THAN", -1))
        text = '{"@class":"a.CompositeCondition","type":"%s","conditions":[%s,%s]}' % ("OR" if i % 2 else "AND", other, text)
    return text if first is None else '{"@class":"a.CompositeCondition","type":"AND","conditions":[%s,%s]}' % (json.dumps(first), text)


@pytest.mark.parametrize("levels", [600, 2000])
def test_deep_rules_match_beside_plain_ones(spark, levels):
    messages = [
        rule("plain", eq("action", "x")), rule("deep", ladder(levels, eq("action", "x"))),
        rule("deep, guarded", ladder(levels, eq("action", "x"), eq("customer", "c"))), rule("deep, other", ladder(levels, eq("action", "y"))),
    ]
    rules = load_rules(RuleTable(control_df(spark, messages), spark.createDataFrame([], RULE_STATE_SCHEMA)).versions, as_of=False)
    assert len(rules) == 4
    events = events_df(spark, ['{"action":"x","size":5,"customer":"c"}', '{"action":"x","size":"n/a"}', '{"action":"none","size":1}'])
    got = sorted((r["record_offset"], r["rule_id"]) for r in match_rules(events, rules).collect())
    # A size that is no number is an error for the deep rules alone; "none" decides the outermost OR.
    assert got == [(0, "deep"), (0, "deep, guarded"), (0, "plain"), (1, "plain"), (2, "deep"), (2, "deep, other")]
