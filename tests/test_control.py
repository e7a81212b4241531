"""The rule table: decoding, validation, the version gate, replies and rejects."""

import json
from datetime import datetime, timedelta

from rulestream.operators.control import RuleTable
from tests.helpers import RULE_STATE_SCHEMA, control_df, eq

RULE = {"id": None, "version": 0, "condition": eq("processName", "process.exe")}


def message(rule_id, version, content, **extra):
    msg = {"timestamp": "2026-04-06T00:00:00.000Z", "type": "ADD_RULE", "ruleId": rule_id,
           "ruleVersion": version, "content": content}
    msg.update(extra)
    return json.dumps(msg)


def valid(rule_id, value):
    return json.dumps({"id": rule_id, "version": 0, "condition": eq("event_type", value)})


def empty_state(spark):
    return spark.createDataFrame([], RULE_STATE_SCHEMA)


def test_version_log(spark):
    """Applied and acknowledged messages of a log with stale, equal and garbage versions."""
    log = [
        message("a", 1, valid("a", "click")),
        message("a", 3, valid("a", "view")),
        message("a", 2, valid("a", "error")),
        message("a", 3, valid("a", "signup")),
        message("a", 9, "garbage"),  # made-up broken rule document
        message("a", 1, "garbage"),
        message("a", 4, valid("a", "purchase")),
        message("b", 0, valid("b", "purchase")),
    ]
    table = RuleTable(control_df(spark, log), empty_state(spark))
    history = {r["record_offset"]: r["outcome"] for r in table.history.collect()}
    assert history == {0: "applied", 1: "applied", 2: "stale", 3: "stale", 4: "rejected", 5: "stale",
                       6: "applied", 7: "applied"}
    acks = {r["record_offset"]: r["rule_version"] for r in table.acknowledgements().collect()}
    assert acks == {0: 1, 1: 3, 2: 2, 3: 3, 5: 1, 6: 4, 7: 0}
    active = {r["rule_id"]: r["rule_version"] for r in table.active().collect()}
    assert active == {"a": 4, "b": 0}
    rejects = {r["record_offset"]: r["stage"] for r in table.rejects().collect()}
    assert rejects == {4: "rule"}


def test_gate_against_snapshot(spark):
    """New id stored; a higher version replaces; a lower one leaves the stored rule."""
    saved = datetime(2026, 4, 5, 23, 50)
    state = spark.createDataFrame(
        [("r0", 0, json.dumps(RULE["condition"]), saved), ("r2", 2, json.dumps(RULE["condition"]), saved)],
        RULE_STATE_SCHEMA,
    )
    doc = json.dumps(RULE)
    log = [message("new", 1, doc), message("r0", 2, doc), message("r2", 1, doc)]
    table = RuleTable(control_df(spark, log), state)
    outcomes = {r["rule_id"]: r["outcome"] for r in table.history.collect()}
    assert outcomes == {"new": "applied", "r0": "applied", "r2": "stale"}
    active = {r["rule_id"]: (r["rule_version"], r["origin"]) for r in table.active().collect()}
    assert active == {"new": (1, "control"), "r0": (2, "control"), "r2": (2, "snapshot")}
    validity = {(r["rule_id"], r["rule_version"]): (r["valid_from"], r["valid_to"]) for r in table.versions.collect()}
    t0 = datetime(2026, 4, 6)
    assert validity[("r0", 0)] == (saved, t0 + timedelta(minutes=1))
    assert validity[("r0", 2)] == (t0 + timedelta(minutes=1), None)
    assert validity[("r2", 2)] == (saved, None)


def test_decode_stages(spark):
    doc = json.dumps(RULE)
    log = [
        "not json at all",  # made-up undecodable record
        json.dumps({"type": "REMOVE_RULE", "ruleId": "a"}),
        json.dumps({"ruleId": "a", "content": doc}),
        json.dumps({"type": "ADD_RULE", "content": doc}),
        json.dumps({"type": "ADD_RULE", "ruleId": "a", "ruleVersion": "5", "content": doc}),
        json.dumps({"type": "ADD_RULE", "ruleId": "b", "ruleVersion": 1, "priority": 2, "content": doc}),
        None,
    ]
    table = RuleTable(control_df(spark, log), empty_state(spark))
    decoded = {r["record_offset"]: (r["decoded"], r["rule_version"]) for r in table.decoded.collect()}
    assert decoded == {0: (False, None), 1: (False, None), 2: (True, 0), 3: (True, 0), 4: (True, 5),
                       5: (False, None), 6: (False, None)}
    stages = {r["record_offset"]: r["stage"] for r in table.rejects().collect()}
    assert stages == {0: "decode", 1: "decode", 2: "type", 3: "rule_id", 5: "decode", 6: "decode"}


def test_invalid_rules_rejected(spark):
    log = [
        message("a", 1, json.dumps({"id": "a", "condition": {"@class": "x.RegexCondition", "key": "k",
                                                             "regex": "[unclosed"}})),
        message("a", 1, json.dumps({"id": "a", "condition": eq("k", "v")})),
        message("b", 1, json.dumps({"id": "b"})),
    ]
    table = RuleTable(control_df(spark, log), empty_state(spark))
    rows = {r["record_offset"]: (r["valid"], r["outcome"]) for r in table.history.collect()}
    # The invalid document does not use up version 1 of rule a.
    assert rows == {0: (False, "rejected"), 1: (True, "applied"), 2: (False, "rejected")}
