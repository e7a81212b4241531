"""Matching events against rules, and everything built on the matched pairs.

The rule set is small next to the events, and every task needs all of it, so
valid rule versions are brought to the driver once and compiled into SQL
expressions.  Copies of redelivered records are dropped, and each event is
parsed once.  Rules are looked up through a broadcast hash join, by the value
that a field must have or by their first condition, which is tried once for
all rules that start with it; what is left of them is evaluated with one
expression per rule shape.  Only the (event, rule) pairs whose result is
true, or error when asked for, leave the pass.

Results per pair:

* true  -> an alert;
* false -> nothing;
* error (NULL) -> a quarantine row, while every other pair carries on.

A rule version that is stored but invalid is in force, yet matches nothing.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.functions.conditions import (
    ERROR,
    TRUE,
    beyond_first_leaf,
    beyond_guard,
    condition_sql,
    first_comparison,
    first_leaf,
    guard_of,
    numeric_keys,
    passed_sql,
    shape_of,
    str_sql,
    tree_keys,
)
from rulestream.functions.fields import EventFields, with_event_fields
from rulestream.functions.jsontext import InvalidCondition, condition_tree
from rulestream.functions.patterns import grams_of, grams_sql
from rulestream.functions.timefmt import event_time_of, utc_text
from rulestream.operators.events import TIMESTAMP_KEY
from rulestream.session import materialize
from rulestream.sources.topics import RECORD_KEY

log = logging.getLogger(__name__)

# Rule versions compiled into one plan; more are matched in several passes over
# records that are parsed once.  A rule without a guard costs a column of the
# plan, so it counts as many.
RULES_PER_PASS = 50_000
UNGUARDED_WEIGHT = 50

MALFORMED, EVALUATION = "malformed", "evaluation"


@dataclass(frozen=True)
class CompiledRule:
    rule_id: str
    rule_version: int
    tree: tuple
    valid_from: int | None = None  # arrival time from which it is in force, epoch microseconds
    valid_to: int | None = None  # arrival time from which it is replaced, epoch microseconds
    condition: str | None = None  # the condition as it was written, which may nest more deeply than the tree


def load_rules(versions: DataFrame, as_of: bool = True) -> list[CompiledRule]:
    """Valid rule versions, brought to the driver one by one.

    ``versions`` has rule_id, rule_version, valid, condition and, for as-of
    matching, valid_from and valid_to.
    """
    valid = versions.where(F.col("valid"))
    cols = [F.col("rule_id"), F.col("rule_version"), F.col("condition")]
    if as_of:
        cols += [F.unix_micros("valid_from").alias("valid_from"), F.unix_micros("valid_to").alias("valid_to")]
    rules = []
    for r in valid.select(*cols).toLocalIterator():
        try:
            tree = condition_tree(r["condition"])
        except InvalidCondition as reason:  # readable where it was checked, but not here
            log.warning("rule %s, version %s, is set aside: %s", r["rule_id"], r["rule_version"], reason)
            continue
        rules.append(
            CompiledRule(
                r["rule_id"],
                r["rule_version"],
                tree,
                r["valid_from"] if as_of else None,
                r["valid_to"] if as_of else None,
                r["condition"],
            )
        )
    rules.sort(key=lambda r: (r.rule_id, r.rule_version))
    return rules


# Guarded rules are matched through a broadcast join when their guard table
# takes at most about this many bytes; a larger table is joined by a shuffle instead.
BROADCAST_GUARD_BYTES = 64 * 1024 * 1024
# So many thresholds for one field and one way to compare it are worth a search among them.
LEAST_THRESHOLDS = 20
# So many patterns for one field, by which rules start, are worth a search for the texts they need.
LEAST_PATTERNS = 20
# What leads to a rule, beside "=" and the comparison operators: a piece of text, or a condition tried on every record.
_CONTAINS, _HOLDS, _FAILS = "contains", "holds", "fails"
# The same where nothing of the rule is left to evaluate, so that its pairs need no field texts.
_IS, _DECIDES = "is", "decides"
_DECIDED = ("and", ())
_FAILED = -1  # shape of a rule whose first condition has already failed
_RECORD = "*"  # probes that start with this stand for the record itself
_BARE = "!"  # probes that start with this lead only to rules that need no field texts any more


def _split_rules(rules: list[CompiledRule]):
    """Rules by what leads to them: a field's value, the rank of their threshold, a piece of text, or their first condition.

    Returns the rules as (rule, guard key, values), the sorted thresholds by
    (key, operator), the first conditions that every record is tested with, and
    the kind of guard that each of these is.
    Rules that start alike share a threshold or a first condition.
    """
    guarded, compared, searched, leading = [], {}, {}, []
    for r in rules:
        guard, comparison = guard_of(r.tree), first_comparison(r.tree)
        if guard is not None:
            guarded.append((r, (_IS if beyond_guard(r.tree) == _DECIDED else "=", guard[0]), sorted(guard[1])))
        elif comparison is not None:
            compared.setdefault(comparison[:2], []).append((comparison[2], r))
        elif grams := _needed_grams(r.tree):
            searched.setdefault(first_leaf(r.tree)[1], []).append((grams, r))
        else:
            leading.append(r)
    thresholds = {}
    for (key, op), group in compared.items():
        ordered = sorted({t for t, _ in group}, reverse=op.startswith("LESS"))
        if len(ordered) < LEAST_THRESHOLDS:
            leading += [r for _, r in group]
            continue
        thresholds[key, op] = ordered
        rank = {t: str(i + 1) for i, t in enumerate(ordered)}
        guarded += [(r, (op, key), [rank[t]]) for t, r in group]
    for key, group in searched.items():
        if len({first_leaf(r.tree) for _, r in group}) < LEAST_PATTERNS:
            leading += [r for _, r in group]
            continue
        # The piece that the fewest patterns share finds the fewest candidates.
        shared = Counter(gram for grams, _ in group for gram in set(grams))
        guarded += [(r, (_CONTAINS, key), [min(grams, key=lambda gram: (shared[gram], gram))]) for grams, r in group]
    first: dict = {}
    for r in leading:
        first.setdefault(first_leaf(r.tree), []).append(r)
    kinds = [_DECIDES if all(beyond_first_leaf(r.tree) == _DECIDED for r in group) else _HOLDS for group in first.values()]
    for number, (kind, group) in enumerate(zip(kinds, first.values())):
        guarded += [(r, (kind, ""), [str(number)]) for r in group]
    return guarded, thresholds, list(first), kinds


def _what_can_fail(tree):
    """A condition that fails on the same records.

    Where only the first leaf can fail, it does so whatever the number is compared with, so such rules share one comparison.
    """
    leaf = first_leaf(tree)
    alone = leaf[0] == "cmp" and not numeric_keys(beyond_first_leaf(tree))
    return ("cmp", leaf[1], 0.0, "GREATER_THAN") if alone else tree


def _needed_grams(tree) -> list[str]:
    """Pieces of text that the field of the rule's first condition must contain, if that is a pattern."""
    leaf = first_leaf(tree)
    return grams_of(leaf[2]) if leaf[0] == "re" else []


def _left_to_evaluate(tree, kind: str):
    """What of a condition is still open for a record that its guard has led to."""
    if kind in (_HOLDS, _DECIDES):
        return beyond_first_leaf(tree)
    return beyond_guard(tree) if kind in ("=", _IS) else tree


def _guard_table(spark, guarded, key_index: dict, shape_index: dict, with_errors: bool):
    """Guard rows and about how many bytes they take."""
    rows, size = [], 0
    for r, key, values in guarded:
        strs: list = []
        nums: list = []
        shape = shape_of(_left_to_evaluate(r.tree, key[0]), strs, nums, patterns=key[0] == _CONTAINS)
        sid = shape_index.setdefault(shape, len(shape_index))
        size += len(values) * (100 + len(r.rule_id) + 8 * len(nums) + sum(map(len, strs))) + sum(map(len, values))
        constants = [str(x) for x in strs], [float(x) for x in nums]
        rule = (r.rule_id, int(r.rule_version), r.valid_from, r.valid_to)
        rows += [(_probe(key_index, key, v), *rule, sid, *constants) for v in values]
        if with_errors and key[0] in (_HOLDS, _DECIDES):
            rows += [(_probe(key_index, (_FAILS, ""), v), *rule, _FAILED, [], []) for v in values]
    schema = (
        "_g_probe string, _g_rule_id string, _g_rule_version int, _g_from bigint, _g_to bigint, "
        "_g_shape int, _g_strs array<string>, _g_nums array<double>"
    )
    return spark.createDataFrame(rows, schema), size


def _probe(key_index: dict, key: tuple, value: str) -> str:
    return f"{_BARE if key[0] in (_IS, _DECIDES, _FAILS) else ''}{key_index[key]}:{value}"


def _by_shape(branches: list[tuple[int, str]]) -> str:
    """SQL that finds the branch of a shape by halving: a record meets many rules, and there may be hundreds of shapes."""
    if len(branches) == 1:
        return branches[0][1]
    half = len(branches) // 2
    return f"IF(`_g_shape` < {branches[half][0]}, {_by_shape(branches[:half])}, {_by_shape(branches[half:])})"


def _passes(rules: list[CompiledRule]) -> list[list[CompiledRule]]:
    """The rules in runs small enough for one plan."""
    runs, weight, known = [[]], 0, set()
    for r in rules:
        light = guard_of(r.tree) or first_comparison(r.tree) or _needed_grams(r.tree) or r.tree in known
        own = 1 if light else UNGUARDED_WEIGHT
        if weight + own > RULES_PER_PASS and runs[-1]:
            runs.append([])
            weight, known = 0, set()
            own = own if guard_of(r.tree) or first_comparison(r.tree) or _needed_grams(r.tree) else UNGUARDED_WEIGHT
        runs[-1].append(r)
        known.add(r.tree)
        weight += own
    return runs


def evaluate_rules(events: DataFrame, rules: list[CompiledRule], keep: list[str] | None = None,
                   with_errors: bool = False, with_malformed: bool = False,
                   derived: dict | None = None, extra_keys: tuple = (), with_records: bool = False,
                   with_matches: bool = True) -> DataFrame:
    """(record, rule) pairs whose result is true, and error when ``with_errors``.

    ``events`` needs partition_id, record_offset, broker_time and content.
    Output: ``keep`` columns, columns ``derived`` from the parsed fields
    (name -> function of :class:`EventFields`, which can read ``extra_keys``
    besides the rules' own keys), ``parsed``, rule_id,
    rule_version and result (true, or NULL for an error), one row per
    distinct record and rule version.  A record may match hundreds of rules, so
    copies of redelivered records are dropped before parsing and the pairs are
    never shuffled; those of one record stay in one task.  With ``with_malformed``, records that are
    not JSON objects give one row with NULL rule columns; with
    ``with_records``, every record does (a record row), so one pass yields
    both per-record facts such as event time and the matched pairs.  Without
    ``with_matches``, true pairs are left out, and rules that can't fail are never tried.

    Most rules can only hold when one field equals one of a few values (an
    equality, or an AND that starts with one).  Such rules form a guard
    table: each parsed record probes it with its field texts through a hash
    join, and only the rules it finds are evaluated, with their constants read
    from the joined row, one compiled expression per rule shape.

    Rules that start with a comparison are guarded too where there are many
    thresholds: these are sorted, and a record probes the table with the ranks
    of those its value passes.  So are rules that start with a pattern: a record
    probes the table with the pieces of text that it has and some pattern needs,
    and only the patterns found are tried.  The first conditions of the other
    rules are tried on every record, each once however many rules start with
    it, and the record probes the table with those that hold.  Rule sets too large for one plan take several
    passes over the parsed records, which are written once.
    """
    if not with_matches:
        rules = [replace(r, tree=_what_can_fail(r.tree)) for r in rules if numeric_keys(r.tree)]
    keep = list(keep or RECORD_KEY)
    derived = dict(derived or {})
    keys = ({TIMESTAMP_KEY} if derived else set()) | set(extra_keys)
    numeric: set = set()
    for r in rules:
        tree_keys(r.tree, keys)
        numeric_keys(r.tree, numeric)
    parsed, ev = with_event_fields(events, keys, numeric=numeric, distinct=True)
    parsed = parsed.withColumn("_arrival_us", F.unix_micros(F.col("broker_time")))
    for name, fn in derived.items():
        parsed = parsed.withColumn(name, fn(ev))
    keep = keep + list(derived)
    passes = _passes(rules)
    if len(passes) == 1:
        return ev.distinct(_evaluate(parsed, ev, rules, keep, with_errors, with_malformed, with_records, with_matches))
    parsed = materialize(parsed, "parsed-records")
    found = [
        materialize(_evaluate(parsed, ev, some, keep, with_errors, with_malformed and not i, with_records and not i, with_matches), "rule-matches")
        for i, some in enumerate(passes)
    ]
    return ev.distinct(reduce(DataFrame.unionByName, found))


def _evaluate(parsed: DataFrame, ev: EventFields, rules: list[CompiledRule], keep: list[str],
              with_errors: bool, with_malformed: bool, with_records: bool, with_matches: bool) -> DataFrame:
    """One pass of :func:`evaluate_rules` over parsed records; copies of a record give copies of its rows."""
    guarded, thresholds, first, kinds = _split_rules(rules)
    guard_keys = sorted({key for _, key, _ in guarded} | ({(_FAILS, "")} if first else set()))
    key_index = {k: i for i, k in enumerate(guard_keys)}
    records_too = with_records or with_malformed

    # One probe per guard key that is looked up by value, and one per first condition that holds or fails.
    probes = [f"concat('{_probe(key_index, (kind, key), '')}', {ev.text_sql(key)})" for kind, key in guard_keys if kind in ("=", _IS)]
    for i, (condition, kind) in enumerate(zip(first, kinds)):
        failed = f"WHEN {ERROR} THEN '{_probe(key_index, (_FAILS, ''), str(i))}'" if with_errors else ""
        held = _probe(key_index, (kind, ""), str(i)) if with_matches or kind == _HOLDS else ""
        probes.append(f"CASE {condition_sql(condition, ev)} WHEN {TRUE} THEN '{held}' {failed} ELSE '' END")
    # The record's own probe finds no guard; its offset only spreads it over the tasks of a shuffle join.
    itself = f"concat('{_RECORD}', `record_offset`)"
    if with_records:
        probes.append(itself)
    found = [f"array_remove(array({', '.join(probes)}), '')"] if probes else []
    for kind, key in guard_keys:
        if kind == _CONTAINS:
            grams = sorted({values[0] for _, guard, values in guarded if guard == (kind, key)})
            found.append(f"transform({grams_sql(ev.text_sql(key), grams, str_sql)}, gram -> concat('{_probe(key_index, (kind, key), '')}', gram))")
    for (key, op), ordered in thresholds.items():
        # A text that is no number is an error for every rule that compares it.
        text, number = ev.text_sql(key), ev.number_sql(key)
        passed = f"CASE WHEN {text} = '' OR isnan({number}) THEN 0 WHEN {number} IS NULL THEN {len(ordered) if with_errors else 0} ELSE {passed_sql(number, op, ordered)} END"
        found.append(f"transform(slice(sequence(0, {passed}), 2, {len(ordered)}), i -> concat('{_probe(key_index, (op, key), '')}', i))")
    every_probe = f"concat({', '.join(found)})" if found else "CAST(array() AS ARRAY<STRING>)"
    of_malformed = f"array({itself})" if records_too else "CAST(array() AS ARRAY<STRING>)"
    # The probes are a column of their own, as only projections are compiled.
    # explode_outer keeps Catalyst from inferring a filter on them below the
    # generator, which would evaluate every first condition a second time.
    with_probes = parsed.withColumn("_probes", F.expr(f"IF({ev.text_sql_parsed()}, {every_probe}, {of_malformed})"))
    probed = with_probes.select(*parsed.columns, ev.parsed.alias("_parsed"), F.explode_outer("_probes").alias("_probe"))
    # The join copies a record's columns to each of its pairs, so field texts go only where a condition still reads them.
    bare = F.substring("_probe", 1, 1).isin(_BARE, _RECORD)
    probed = probed.withColumn(ev.col_name, F.when(~bare, F.col(ev.col_name)))

    shape_index: dict = {}
    table, size = _guard_table(parsed.sparkSession, guarded, key_index, shape_index, with_errors)
    if size <= BROADCAST_GUARD_BYTES:
        table = F.broadcast(table)
    in_force = (
        (F.col("_g_from").isNull() | (F.col("_arrival_us") >= F.col("_g_from")))
        & (F.col("_g_to").isNull() | (F.col("_arrival_us") < F.col("_g_to")))
    )
    joined = probed.join(table, (F.col("_probe") == F.col("_g_probe")) & in_force, "left" if records_too else "inner")
    decided = shape_index.pop(_DECIDED, None)
    branches = [(sid, condition_sql(shape, ev)) for shape, sid in shape_index.items()]
    at_once = f"WHEN {decided} THEN {TRUE}" if decided is not None else ""
    code = F.expr(f"CASE `_g_shape` WHEN {_FAILED} THEN {ERROR} {at_once} ELSE {f'IF(`_g_shape` IS NOT NULL, {_by_shape(branches)}, NULL)' if branches else 'NULL'} END")
    wanted = code.isin([TRUE] * with_matches + [ERROR] * with_errors)
    if records_too:
        wanted = F.when(F.col("_g_rule_id").isNull(), F.col("_probe").startswith(_RECORD)).otherwise(wanted)
    result = F.when(code == TRUE, True) if with_errors else F.when(F.col("_g_rule_id").isNotNull(), True)
    return joined.where(wanted).select(
        *keep,
        F.col("_parsed").alias("parsed"),
        F.col("_g_rule_id").alias("rule_id"),
        F.col("_g_rule_version").alias("rule_version"),
        result.alias("result"),
    )


def in_spans(rules: list[CompiledRule]) -> tuple[list[CompiledRule], list[tuple[str, CompiledRule]]]:
    """Rules to count matches with: one for each condition and span of time in which the same rules have that condition.

    Popular conditions belong to many rules and versions, and a record then
    gives one pair for all of them.  A span's ``rule_version`` is the number of
    rules in force, and its ``rule_id`` the name of the condition, ":" and a
    number.  Also returns the rules with the names of their conditions; those
    of a span are the ones in force at the arrival of any of its records.
    """
    alike: dict = {}
    for r in rules:
        if r.valid_from is None or r.valid_to is None or r.valid_from < r.valid_to:
            alike.setdefault(r.tree, []).append(r)
    spans, named = [], []
    for name, (tree, group) in enumerate(alike.items()):
        named += [(str(name), r) for r in group]
        begins, ends = Counter(r.valid_from for r in group), Counter(r.valid_to for r in group)
        cuts = sorted({t for t in (*begins, *ends) if t is not None})
        n = begins[None]
        for i, (since, until) in enumerate(zip([None, *cuts], [*cuts, None])):
            if since is not None:
                n += begins[since] - ends[since]
            if n:
                spans.append(CompiledRule(f"{name}:{i}", n, tree, since, until))
    return spans, named


def event_time_column(ev: EventFields) -> Column:
    """Event time of a parsed record (for ``derived`` columns of :func:`evaluate_rules`)."""
    return event_time_of(ev(TIMESTAMP_KEY), F.col("broker_time"))[0]


def match_rules(events: DataFrame, rules: list[CompiledRule]) -> DataFrame:
    """Matching (record, rule version) pairs: partition_id, record_offset, rule_id, rule_version."""
    pairs = evaluate_rules(events.select(*RECORD_KEY, "broker_time", "content"), rules)
    return pairs.select(*RECORD_KEY, "rule_id", "rule_version")


def build_alerts(events: DataFrame, rules: list[CompiledRule], matched_time: Column | None = None,
                 source: Column | None = None) -> DataFrame:
    """Alerts for every true pair: identity, event time text, match time, source, rule, content.

    ``source`` is NULL unless given; ``matched_time`` defaults to the time of matching.
    """
    matched_time = F.current_timestamp() if matched_time is None else matched_time
    source = F.lit(None).cast("string") if source is None else source
    cols = RECORD_KEY + ["broker_time", "content"]
    pairs = evaluate_rules(events.select(*cols), rules, keep=cols, derived={"event_time": event_time_column})
    return pairs.select(
        *RECORD_KEY,
        utc_text(F.col("event_time")).alias("event_time_text"),
        matched_time.alias("matched_time"),
        source.alias("source"),
        F.col("rule_id").alias("matched_rule_id"),
        F.col("rule_version").alias("matched_rule_version"),
        F.col("content").alias("event_content"),
    )


def quarantine_events(events: DataFrame, rules: list[CompiledRule]) -> DataFrame:
    """Records that are not JSON objects, and (record, rule) pairs whose evaluation fails."""
    cols = RECORD_KEY + ["broker_time", "content"]
    rows = evaluate_rules(events.select(*cols), rules, keep=RECORD_KEY + ["broker_time", "content"],
                          with_errors=True, with_malformed=True, with_matches=False)
    return rows.select(
        *RECORD_KEY,
        "rule_id",
        "rule_version",
        F.when(F.col("parsed"), F.lit(EVALUATION)).otherwise(F.lit(MALFORMED)).alias("reason"),
        "content",
    )


def staged_outcomes(events: DataFrame, rules) -> DataFrame:
    """One evaluation pass: a row per record (rule columns NULL) and every true or failed pair.

    The record text is kept on pairs and on malformed records only, so the
    staged table stays narrow for the records that parse.
    """
    cols = RECORD_KEY + ["broker_time", "content"]
    out = evaluate_rules(
        events.select(*cols), rules, keep=cols, with_errors=True, with_records=True,
        derived={"event_time": event_time_column},
    )
    needs_text = F.col("rule_id").isNotNull() | ~F.col("parsed")
    return out.withColumn("content", F.when(needs_text, F.col("content")))


def quarantine_rows(staged: DataFrame) -> DataFrame:
    """Malformed records and failed (record, rule) evaluations from staged outcomes."""
    malformed = F.col("rule_id").isNull() & ~F.col("parsed")
    failed = F.col("rule_id").isNotNull() & F.col("result").isNull()
    return staged.where(malformed | failed).select(
        *RECORD_KEY,
        "rule_id",
        "rule_version",
        F.when(F.col("parsed"), F.lit(EVALUATION)).otherwise(F.lit(MALFORMED)).alias("reason"),
        "content",
    )
