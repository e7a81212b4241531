"""The engine's inputs, read from one folder, and the rule table derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rulestream.operators.control import RuleTable, stored_versions
from rulestream.operators.matching import CompiledRule, load_rules
from rulestream.session import prepare_session, work_root
from rulestream.sources.topics import (
    read_control_log,
    read_event_log,
    read_offset_commits,
    read_rule_state,
    table_path,
)


# Checkpointed rule tables of this process, by application, input paths and input state.
_RULE_TABLES: dict = {}


class Tables:
    """Topic tables, offset commits and the saved rule map under ``base``.

    ``base`` holds ``event_log``, ``control_log``, ``offset_commits`` and
    ``rule_state``, each a parquet file or folder.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = prepare_session(spark)
        self.base = base

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    @property
    def event_log(self) -> DataFrame:
        return read_event_log(self.spark, self.path("event_log"))

    @property
    def control_log(self) -> DataFrame:
        return read_control_log(self.spark, self.path("control_log"))

    @property
    def offset_commits(self) -> DataFrame:
        return read_offset_commits(self.spark, self.path("offset_commits"))

    @property
    def rule_state(self) -> DataFrame:
        return read_rule_state(self.spark, self.path("rule_state"))

    def fingerprint(self, name: str) -> tuple:
        """Size, file count and modification time of an input table, to tell when it changed."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(path)
        return (summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime())

    @cached_property
    def rules(self) -> RuleTable:
        """Rule table over the whole control log, with history and stored versions checkpointed.

        The history and the stored versions feed the outputs and the compiled
        rule set, so their lineage (two parses and two ordered scans) is cut
        once in the shared checkpoint folder.  Within one application the
        checkpointed table is reused for as long as the control log and the
        saved rule map are unchanged.
        """
        work_root(self.spark)
        key = (
            self.spark.sparkContext.applicationId,
            self.path("control_log"),
            self.path("rule_state"),
            self.fingerprint("control_log"),
            self.fingerprint("rule_state"),
        )
        table = _RULE_TABLES.get(key)
        if table is None:
            table = RuleTable(self.control_log, self.rule_state)
            table.history = table.history.checkpoint()
            table.versions = stored_versions(table.history, table.snapshot).checkpoint()
            _RULE_TABLES[key] = table
        return table

    def rules_asof(self) -> list[CompiledRule]:
        """Valid stored versions with their validity intervals, compiled for matching."""
        return load_rules(self.rules.versions, as_of=True)

    def rules_active(self) -> list[CompiledRule]:
        """The final active set, compiled for matching regardless of arrival time."""
        return load_rules(self.rules.active(), as_of=False)
