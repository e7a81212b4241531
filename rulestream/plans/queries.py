"""Ready-made queries over a folder of engine inputs.

Each function takes a SparkSession and the folder holding ``event_log``,
``control_log``, ``offset_commits`` and ``rule_state`` and returns a lazy
DataFrame.  They are the operational questions a team running the engine
asks: what does a rule match, which rules are in force, what did the job
alert on, where would it resume.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.functions.conditions import all_of, any_of, comparison, equal, regex
from rulestream.operators import events, filters
from rulestream.operators.matching import (
    build_alerts,
    load_rules,
    match_rules,
    quarantine_events,
)
from rulestream.plans.tables import Tables
from rulestream.sources.topics import (
    CONTROL_LOG_SCHEMA,
    EVENT_LOG_SCHEMA,
    RECORD_KEY,
    append_messages,
    ingest_events,
    read_messages,
    stream_topic,
)

# Parameters of the standing queries below.
HOT_CUSTOMER = "tn-loket"
# Commands that run a cleanup without forcing it, in any letter case.
CLEANUP_WITHOUT_FORCE = r"(?i)^(?!.*--force).*\bcleanup\b"
# 2^24: above it a 32-bit float can no longer hold every integer.
LARGE_TRANSFER_BYTES = 16777216
FAILED_LOGIN_RULE = all_of(
    equal("customer", HOT_CUSTOMER),
    equal("action", "login_failed"),
    comparison("severity", 5, "GREATER_THAN_OR_EQUAL"),
)
SUSPICIOUS_ACTIVITY_RULE = any_of(
    equal("action", "priv_escalation"),
    comparison("bytesOut", 1000000, "GREATER_THAN"),
    regex("processName", "^pwsh"),
)
CANDIDATE_RULE = all_of(
    equal("customer", HOT_CUSTOMER),
    any_of(regex("commandLine", "(?i)encodedblob"), comparison("bytesOut", 1000000, "GREATER_THAN_OR_EQUAL")),
)
# Commits of the alerting job on the event topic that still sit in the low offsets.
EARLY_ALERTING_COMMITS_RULE = all_of(
    equal("group_id", "alerting"),
    equal("topic", "event-feed"),
    equal("commit_metadata", "null"),
    comparison("committed_offset", 1000000, "LESS_THAN"),
)
# Topics the alerting job writes.
ALERT_TOPIC, REPLY_TOPIC = "output-stream", "control-output-stream"
# Fields by which a noisy rule is best narrowed.
NOISE_FIELDS = ("customer", "hostname", "user", "processName", "destinationIp", "action")
SNAPSHOT_AT = datetime(2026, 4, 13, tzinfo=timezone.utc)

# Reference SQL (DuckDB dialect) for the standing queries that plain SQL can state.
HOT_CUSTOMER_EVENTS_SQL = f"""
SELECT DISTINCT partition_id, record_offset, content FROM event_log
WHERE CASE WHEN json_valid(content) THEN json_type(content::JSON) END = 'OBJECT'
  AND json_extract_string(content, '$.customer') = '{HOT_CUSTOMER}'
"""
EARLY_ALERTING_COMMITS_SQL = """
SELECT group_id, topic, partition_id, committed_offset, commit_time, commit_metadata FROM offset_commits
WHERE group_id = 'alerting' AND topic = 'event-feed' AND coalesce(commit_metadata, 'null') = 'null'
  AND CAST(CAST(committed_offset AS FLOAT) AS DOUBLE) < 1000000
"""


def extract_fields(spark: SparkSession, base: str) -> DataFrame:
    """Field texts of the usual event keys, as rules see them, per distinct record."""
    return events.extract_fields(Tables(spark, base).event_log)


def filter_equal(spark: SparkSession, base: str) -> DataFrame:
    """Events of the largest customer, by exact equality of the customer field."""
    return filters.filter_equal(Tables(spark, base).event_log, "customer", HOT_CUSTOMER)


def filter_regex(spark: SparkSession, base: str) -> DataFrame:
    """Events whose command line runs a cleanup without --force."""
    return filters.filter_regex(Tables(spark, base).event_log, "commandLine", CLEANUP_WITHOUT_FORCE)


def filter_compare(spark: SparkSession, base: str) -> DataFrame:
    """Events whose bytesOut, as a 32-bit float, exceeds 2^24."""
    return filters.filter_compare(Tables(spark, base).event_log, "bytesOut", "GREATER_THAN", LARGE_TRANSFER_BYTES)


def filter_all(spark: SparkSession, base: str) -> DataFrame:
    """Severe failed logins of the largest customer (an AND of three conditions)."""
    return filters.filter_condition(Tables(spark, base).event_log, FAILED_LOGIN_RULE)


def filter_any(spark: SparkSession, base: str) -> DataFrame:
    """Privilege escalations, large transfers or PowerShell starts (an OR of three conditions)."""
    return filters.filter_condition(Tables(spark, base).event_log, SUSPICIOUS_ACTIVITY_RULE)


def event_time(spark: SparkSession, base: str) -> DataFrame:
    """Event time of each record, with the arrival clock standing in for unusable stamps."""
    return events.event_time(Tables(spark, base).event_log)


def event_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Watermark 10 s behind the newest event time seen, and which records arrive behind it."""
    return events.event_watermark(Tables(spark, base).event_log)


def ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw event records, one per identity, text untouched."""
    return ingest_events(Tables(spark, base).event_log)


def decode_control(spark: SparkSession, base: str) -> DataFrame:
    """Typed control messages, with undecodable records marked."""
    return Tables(spark, base).rules.decoded.drop("payload")


def validate_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule-change messages with their validity and the reason when invalid."""
    return Tables(spark, base).rules.messages.select(*RECORD_KEY, "rule_id", "rule_version", "valid", "reason")


def rule_history(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every rule-change message under the version gate."""
    return Tables(spark, base).rules.history.select(
        *RECORD_KEY, "broker_time", "rule_id", "rule_version", "outcome"
    )


def active_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rule map in force after the whole control log."""
    return Tables(spark, base).rules.active().select("rule_id", "rule_version", "origin", "valid", "condition")


def acknowledge_rules(spark: SparkSession, base: str) -> DataFrame:
    """RULE_ACTIVE replies for applied and stale rule changes."""
    return Tables(spark, base).rules.acknowledgements()


def control_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Control records that take no effect, with the stage that failed."""
    return Tables(spark, base).rules.rejects()


def rule_validity(spark: SparkSession, base: str) -> DataFrame:
    """Validity interval of every stored rule version."""
    return Tables(spark, base).rules.versions.select(
        "rule_id", "rule_version", "valid_from", "valid_to", "origin", "valid"
    )


def validate_rule_state(spark: SparkSession, base: str) -> DataFrame:
    """Saved rules that could never be evaluated, flagged before a restore."""
    return Tables(spark, base).rules.snapshot.select("rule_id", "rule_version", "valid", "reason")


def match_active_rules(spark: SparkSession, base: str) -> DataFrame:
    """Retro-hunt: every record against the final active rule set."""
    t = Tables(spark, base)
    return match_rules(t.event_log, t.rules_active()).select(*RECORD_KEY, "rule_id", "rule_version")


def match_rules_asof(spark: SparkSession, base: str) -> DataFrame:
    """Replay matching: every record against the rule versions in force at its arrival."""
    t = Tables(spark, base)
    return match_rules(t.event_log, t.rules_asof()).select(*RECORD_KEY, "rule_id", "rule_version")


def build_alerts_query(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of the replay matching, shaped for the alert topic."""
    t = Tables(spark, base)
    return build_alerts(t.event_log, t.rules_asof())


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Malformed records and failed (record, rule) evaluations of the replay matching."""
    t = Tables(spark, base)
    return quarantine_events(t.event_log, t.rules_asof())


def _job_dir(spark: SparkSession, job: str, base: str) -> str:
    """A stable output folder per (job, input folder), so a rerun overwrites its own output."""
    import hashlib

    from rulestream.session import work_root

    return f"{work_root(spark)}/{job}/{hashlib.sha1(base.encode()).hexdigest()[:12]}"


def new_processes(spark: SparkSession, base: str) -> DataFrame:
    """Processes that a customer runs for the first time from 2026-04-13T00:00Z on, from the event topic as a stream."""
    from rulestream.session import fresh_dir
    from rulestream.streaming.novelty import NewProcesses

    watch = NewProcesses(spark, fresh_dir(spark, "new-processes"), SNAPSHOT_AT)
    watch.start(stream_topic(spark, Tables(spark, base).path("event_log"), EVENT_LOG_SCHEMA)).awaitTermination()
    return watch.reported()


def guessed_logins(spark: SparkSession, base: str) -> DataFrame:
    """Logins that follow failed ones at the same customer and destination within a day, from the event topic as a stream."""
    from rulestream.session import fresh_dir
    from rulestream.streaming.logins import GuessedLogins

    watch = GuessedLogins(spark, fresh_dir(spark, "guessed-logins"))
    watch.start(stream_topic(spark, Tables(spark, base).path("event_log"), EVENT_LOG_SCHEMA)).awaitTermination()
    return watch.reported()
