"""The rule table: decoding control messages, validating rules and the version gate.

Rule changes take effect in arrival order (broker_time, partition_id,
record_offset).  A message for an unseen rule id is accepted at any version;
after that only a strictly higher version replaces the stored one.  An invalid
rule document never uses up a version, and a message whose version is not
higher is acknowledged as stale even when its document is garbage.

Because every valid message either raises the stored version or leaves it, the
stored version before a message is simply the greatest version among the
snapshot and the earlier *valid* messages of its id: a prefix maximum, which
:func:`rulestream.operators.scans.prefix_max` computes without sending a hot
rule id to a single task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from rulestream import JOB_VERSION
from rulestream.functions.jsontext import (
    ADD_RULE,
    JsonReader,
    decode_control,
    parse_condition_text,
    parse_rule_document,
)
from rulestream.operators.scans import next_value, prefix_max
from rulestream.sources.topics import ARRIVAL_ORDER, RECORD_KEY, distinct_records

RULE_ACTIVE = "RULE_ACTIVE"
APPLIED, STALE, REJECTED = "applied", "stale", "rejected"
SNAPSHOT, CONTROL = "snapshot", "control"

_DECODED = StructType(
    [
        StructField("decoded", BooleanType(), False),
        StructField("msg_timestamp", StringType()),
        StructField("msg_type", StringType()),
        StructField("rule_id", StringType()),
        StructField("rule_version", IntegerType()),
        StructField("content", StringType()),
    ]
)


@pandas_udf(_DECODED)
def _decode_udf(payload: pd.Series) -> pd.DataFrame:
    reader = JsonReader()
    rows = []
    for text in payload:
        msg = decode_control(text, reader)
        rows.append((False, None, None, None, None, None) if msg is None else (True, *msg))
    out = pd.DataFrame(rows, columns=[f.name for f in _DECODED.fields])
    out["rule_version"] = out["rule_version"].astype("Int32")
    return out


_CHECKED = StructType(
    [
        StructField("condition", StringType()),
        StructField("reason", StringType()),
        StructField("regexes", ArrayType(StringType())),
    ]
)


@pandas_udf(_CHECKED)
def _check_document_udf(content: pd.Series) -> pd.DataFrame:
    reader = JsonReader()
    rows = []
    for text in content:
        cond, _, regexes, reason = parse_rule_document(text, reader)
        rows.append((cond, reason, regexes))
    return pd.DataFrame(rows, columns=["condition", "reason", "regexes"])


@pandas_udf(_CHECKED)
def _check_condition_udf(condition: pd.Series) -> pd.DataFrame:
    reader = JsonReader()
    rows = []
    for text in condition:
        _, regexes, reason = parse_condition_text(text, reader)
        rows.append((text, reason, regexes))
    return pd.DataFrame(rows, columns=["condition", "reason", "regexes"])


def _java_regexes_compile(regexes) -> F.Column:
    """True when every pattern compiles with java.util.regex, the engine ``rlike`` uses."""
    return F.forall(
        regexes,
        lambda r: F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), r).isNotNull(),
    )


def _with_validity(df: DataFrame, checked: F.Column) -> DataFrame:
    """Adds ``valid`` and ``reason`` from a structural check plus Java regex compilation."""
    df = df.withColumn("_chk", checked)
    regex_ok = _java_regexes_compile(F.col("_chk.regexes"))
    reason = (
        F.when(F.col("_chk.reason").isNotNull(), F.col("_chk.reason"))
        .when(~regex_ok, F.lit("regex does not compile"))
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("condition", F.col("_chk.condition"))
        .drop("_chk")
    )


def decode_control_messages(control: DataFrame) -> DataFrame:
    """One row per distinct control record, with typed message columns when decodable."""
    base = distinct_records(control.select(*RECORD_KEY, "broker_time", "payload"))
    df = base.withColumn("_msg", _decode_udf(F.col("payload")))
    return df.select(
        *RECORD_KEY,
        "broker_time",
        F.col("_msg.decoded").alias("decoded"),
        *[F.col(f"_msg.{c}").alias(c) for c in ("msg_timestamp", "msg_type", "rule_id", "rule_version", "content")],
        "payload",
    )


def validate_rules(decoded: DataFrame) -> DataFrame:
    """Rule-change messages (ADD_RULE with a rule id) with ``valid``, ``reason`` and the stored condition.

    The message's ruleId and ruleVersion name the rule; the document's own id
    and version are ignored.
    """
    msgs = decoded.where(F.col("decoded") & (F.col("msg_type") == ADD_RULE) & F.col("rule_id").isNotNull())
    return _with_validity(msgs, _check_document_udf(F.col("content")))


def validate_rule_state(rule_state: DataFrame) -> DataFrame:
    """Each saved rule with ``valid`` and ``reason``: can its condition ever be evaluated?"""
    return _with_validity(rule_state, _check_condition_udf(F.col("condition")))


def rule_history(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Gate each rule-change message against the snapshot and earlier messages only.

    ``messages`` come from :func:`validate_rules`, ``snapshot`` is the saved
    rule map.  Adds ``outcome``: applied, stale or rejected.
    """
    snap = snapshot.select("rule_id", F.col("rule_version").alias("_snap_version"))
    gated = prefix_max(
        messages.withColumn("_valid_version", F.when(F.col("valid"), F.col("rule_version"))),
        "_valid_version",
        ARRIVAL_ORDER,
        keys=["rule_id"],
        out="_prev_valid",
    ).join(snap, "rule_id", "left")
    prev = F.greatest(F.col("_snap_version"), F.col("_prev_valid"))
    stale = prev.isNotNull() & (F.col("rule_version") <= prev)
    outcome = F.when(stale, F.lit(STALE)).when(F.col("valid"), F.lit(APPLIED)).otherwise(F.lit(REJECTED))
    return gated.withColumn("outcome", outcome).drop("_valid_version", "_prev_valid", "_snap_version")


def stored_versions(history: DataFrame, snapshot_checked: DataFrame) -> DataFrame:
    """Every version ever stored: snapshot rows and applied messages, with validity intervals.

    ``valid_to`` is the ``valid_from`` of the same id's next stored version.
    """
    snap = snapshot_checked.select(
        "rule_id",
        "rule_version",
        F.col("saved_at").alias("valid_from"),
        F.lit(SNAPSHOT).alias("origin"),
        "valid",
        "condition",
    )
    applied = history.where(F.col("outcome") == APPLIED).select(
        "rule_id",
        "rule_version",
        F.col("broker_time").alias("valid_from"),
        F.lit(CONTROL).alias("origin"),
        "valid",
        "condition",
    )
    versions = snap.unionByName(applied)
    return next_value(versions, "valid_from", ["rule_version", "valid_from"], keys=["rule_id"], out="valid_to")


def active_rules(versions: DataFrame) -> DataFrame:
    """The rule map after all messages: each id's highest stored version."""
    best = F.max_by(F.struct("rule_version", "origin", "valid", "condition"), F.struct("rule_version", "valid_from"))
    return versions.groupBy("rule_id").agg(best.alias("_r")).select("rule_id", "_r.*")


def acknowledge_rules(history: DataFrame, reply_time: F.Column | None = None,
                      job_version: str = JOB_VERSION) -> DataFrame:
    """RULE_ACTIVE replies for applied and stale messages, echoing the requested version."""
    reply_time = F.current_timestamp() if reply_time is None else reply_time
    return history.where(F.col("outcome").isin(APPLIED, STALE)).select(
        *RECORD_KEY,
        F.col("msg_timestamp").alias("input_timestamp"),
        F.lit(ADD_RULE).alias("action"),
        F.lit(RULE_ACTIVE).alias("status"),
        "rule_id",
        "rule_version",
        F.lit(None).cast("string").alias("content"),
        reply_time.alias("reply_time"),
        F.lit(job_version).alias("job_version"),
    )


def control_rejects(decoded: DataFrame, history: DataFrame) -> DataFrame:
    """Control records that take no effect and get no reply, with the failing stage."""
    outcome = history.select(*RECORD_KEY, "outcome")
    stage = (
        F.when(~F.col("decoded"), F.lit("decode"))
        .when(F.col("msg_type").isNull(), F.lit("type"))
        .when(F.col("rule_id").isNull(), F.lit("rule_id"))
        .when(F.col("outcome") == REJECTED, F.lit("rule"))
    )
    return (
        decoded.join(outcome, RECORD_KEY, "left")
        .select(*RECORD_KEY, "broker_time", stage.alias("stage"), "payload")
        .where(F.col("stage").isNotNull())
    )


class RuleTable:
    """All stages of the rule table for one control log and one snapshot.

    Each stage is a lazy DataFrame; jobs that write them persist the ones they
    reuse.
    """

    def __init__(self, control: DataFrame, snapshot: DataFrame):
        self.decoded = decode_control_messages(control)
        self.messages = validate_rules(self.decoded)
        self.snapshot = validate_rule_state(snapshot)
        self.history = rule_history(self.messages, self.snapshot)
        self.versions = stored_versions(self.history, self.snapshot)

    def active(self) -> DataFrame:
        return active_rules(self.versions)

    def acknowledgements(self, reply_time: F.Column | None = None) -> DataFrame:
        return acknowledge_rules(self.history, reply_time)

    def rejects(self) -> DataFrame:
        return control_rejects(self.decoded, self.history)
