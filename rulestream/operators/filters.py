"""Filters: keep the events a single condition accepts.

Each filter parses the records once, evaluates its condition in the JVM and
keeps the records where the result is true; false and error both drop the
record.  Copies of a redelivered record are dropped after filtering, so the
shuffle carries only the passing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.functions.conditions import (
    all_of,
    any_of,
    comparison,
    condition_code,
    is_true,
    equal,
    numeric_keys,
    regex,
    tree_keys,
)
from rulestream.functions.fields import with_event_fields
from rulestream.sources.topics import RECORD_KEY


def filter_condition(events: DataFrame, tree, keep: list[str] | None = None) -> DataFrame:
    """Distinct records whose content is a JSON object and on which ``tree`` is true."""
    keep = list(RECORD_KEY) if keep is None else keep
    df, ev = with_event_fields(events, tree_keys(tree), numeric=numeric_keys(tree))
    passing = df.where(ev.parsed & is_true(condition_code(tree, ev))).select(*keep)
    return ev.distinct(passing)


def filter_equal(events: DataFrame, key: str, value: str) -> DataFrame:
    """Records whose field ``key`` equals ``value`` exactly (no normalisation)."""
    return filter_condition(events, equal(key, value), RECORD_KEY + ["content"])


def filter_regex(events: DataFrame, key: str, pattern: str) -> DataFrame:
    """Records whose field ``key`` contains a match of the Java regex ``pattern``."""
    return filter_condition(events, regex(key, pattern), RECORD_KEY + ["content"])


def filter_compare(events: DataFrame, key: str, op: str, threshold: float) -> DataFrame:
    """Records whose field ``key``, as a 32-bit float, passes ``op`` against ``threshold``.

    Adds ``value``: the field's 32-bit value widened exactly to double.
    """
    tree = comparison(key, threshold, op)
    df, ev = with_event_fields(events, [key], numeric=[key])
    passing = df.where(ev.parsed & is_true(condition_code(tree, ev)))
    return ev.distinct(passing.select(*RECORD_KEY, F.expr(ev.number_sql(key)).alias("value")))


def filter_all(events: DataFrame, *children) -> DataFrame:
    """Records meeting every child condition, taken left to right."""
    return filter_condition(events, all_of(*children))


def filter_any(events: DataFrame, *children) -> DataFrame:
    """Records meeting at least one child condition, taken left to right."""
    return filter_condition(events, any_of(*children))
