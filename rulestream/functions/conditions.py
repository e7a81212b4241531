"""Rule conditions as Spark SQL expressions.

A condition evaluates to true, false or error, coded as the integers 1, 0
and 2 so that every node stays a plain, code-generated integer expression:

* equality and regex leaves never error;
* a comparison errors when its field text is neither empty nor a number;
* AND and OR take their children left to right and stop at the first child
  that decides: AND at the first child that is not true, OR at the first
  that is not false.  An error is therefore only reached when every earlier
  child let evaluation go on, and an empty AND is true, an empty OR false.

Both composites are a ``coalesce`` over their children, which Spark evaluates
lazily from the left, and each child is referenced exactly once::

    AND(c1, c2, ...) = coalesce(skip_true(c1),  skip_true(c2),  ..., 1)
    OR(c1, c2, ...)  = coalesce(skip_false(c1), skip_false(c2), ..., 0)

where ``skip_true`` maps 1 to NULL (go on) and keeps 0 and 2, and
``skip_false`` maps 0 to NULL and keeps 1 and 2.

Conditions compile to SQL expression text rather than to chains of Column
calls: one rule set becomes one expression, built with a single call into the
JVM however many rules it holds.  Every value that comes from a rule (keys,
strings, patterns) enters the text as a hexadecimal binary literal, so rule
content can never change the expression's structure; Catalyst folds the
literals back to constants, and a regex is compiled once per task.

``fields`` resolves a top-level key to the SQL text of its field-text column
(and of its 32-bit numeric value), so the same rules run over JSON events and
over rows of any table.
"""

from __future__ import annotations

import math
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Float.parseFloat grammar without hexadecimal forms: optional sign,
# digits with an optional point and fraction (5, 5., .5), optional exponent,
# optional f/F/d/D suffix; or NaN or Infinity.  Control characters and spaces
# around the text are ignored, as Java's trim() does.
FLOAT_TEXT = r"^[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*$"
_EDGE_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"

_OPS = {
    "GREATER_THAN": ">",
    "GREATER_THAN_OR_EQUAL": ">=",
    "LESS_THAN": "<",
    "LESS_THAN_OR_EQUAL": "<=",
}


class FieldResolver(Protocol):
    def text_sql(self, key: str) -> str: ...

    def number_sql(self, key: str) -> str: ...


def str_sql(value: str) -> str:
    """A string constant as SQL text that no content can escape from."""
    return f"CAST(X'{value.encode('utf-8', 'replace').hex()}' AS STRING)" if value else "''"


def double_sql(value: float) -> str:
    if math.isnan(value):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(value):
        return f"CAST('{'-' if value < 0 else ''}Infinity' AS DOUBLE)"
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def float32_sql(text_sql: str) -> str:
    """The text read as a 32-bit float and widened exactly; NULL when not a number."""
    bare = f"regexp_replace({text_sql}, {str_sql(_EDGE_SPACE)}, '')"
    return f"(CASE WHEN {text_sql} RLIKE {str_sql(FLOAT_TEXT)} THEN CAST(try_cast({bare} AS FLOAT) AS DOUBLE) END)"


TRUE, FALSE, ERROR = 1, 0, 2


def compare_sql(text: str, number: str, threshold: str, op: str) -> str:
    """Comparison leaf: empty text is false, non-numbers error, NaN compares false."""
    return (
        f"(CASE WHEN {text} = '' THEN 0 WHEN {number} IS NULL THEN 2 WHEN isnan({number}) THEN 0 "
        f"WHEN {number} {_OPS[op]} {threshold} THEN 1 ELSE 0 END)"
    )


class Param:
    """A constant of a rule taken from a column at run time: ``column[index]``."""

    def __init__(self, column: str, index: int):
        self.column, self.index = column, index

    def sql(self) -> str:
        return f"`{self.column}`[{self.index}]"

    def __eq__(self, other):
        return isinstance(other, Param) and (self.column, self.index) == (other.column, other.index)

    def __hash__(self):
        return hash((self.column, self.index))


def and_sql(children: list[str]) -> str:
    skipped = [f"element_at(array(0, CAST(NULL AS INT), 2), {c} + 1)" for c in children]
    return f"coalesce({', '.join(skipped + ['1'])})"


def or_sql(children: list[str]) -> str:
    skipped = [f"element_at(array(CAST(NULL AS INT), 1, 2), {c} + 1)" for c in children]
    return f"coalesce({', '.join(skipped + ['0'])})"


# Conditions nested deeper than this are evaluated as a list of steps: the SQL
# parser and the optimizer call themselves once per level of an expression.
DEEPEST_EXPRESSION = 60


def condition_sql(tree, fields: FieldResolver) -> str:
    """SQL integer expression (1 true, 0 false, 2 error) for a normalised condition tree.

    Field texts must be non-NULL, i.e. the record must be a parsed JSON object.
    Equality values and thresholds may be :class:`Param` references instead
    of constants, so one expression serves every rule of the same shape.
    """
    return _steps_sql(tree, fields) if _levels(tree) > DEEPEST_EXPRESSION else _nested_sql(tree, fields)


def _levels(tree) -> int:
    return 1 + max(map(_levels, tree[1]), default=0) if tree[0] in ("and", "or") else 1


def _steps_sql(tree, fields: FieldResolver) -> str:
    """The condition as a flat list of its leaves, however deep it is.

    Each leaf knows which leaf, or which final result, comes next when it is true
    and when it is false, so one pass over the leaves' results in order follows
    the same path as evaluation level by level, and meets the same errors.
    """
    leaves: list[tuple] = []  # from the last to the first: leaf, next if true, next if false
    last = {TRUE: -1, FALSE: -2, ERROR: -3}

    def first_of(node, if_true: int, if_false: int) -> int:
        if node[0] not in ("and", "or"):
            leaves.append((node, if_true, if_false))
            return len(leaves) - 1
        following = if_true if node[0] == "and" else if_false
        for child in reversed(node[1]):
            following = first_of(child, *((following, if_false) if node[0] == "and" else (if_true, following)))
        return following

    start = first_of(tree, last[TRUE], last[FALSE])
    if not leaves:
        return str(TRUE if start == last[TRUE] else FALSE)
    steps = [
        f"named_struct('at', {i}, 'next', CASE {_nested_sql(leaf, fields)} WHEN {TRUE} THEN {yes} WHEN {FALSE} THEN {no} ELSE {last[ERROR]} END)"
        for i, (leaf, yes, no) in reversed(list(enumerate(leaves)))
    ]
    results = " ".join(f"WHEN {end} THEN {result}" for result, end in last.items())
    return f"aggregate(array({', '.join(steps)}), {start}, (now, step) -> IF(step.at = now, step.next, now), now -> CASE now {results} END)"


def _nested_sql(tree, fields: FieldResolver) -> str:
    kind = tree[0]
    if kind == "eq":
        value = tree[2].sql() if isinstance(tree[2], Param) else str_sql(tree[2])
        return f"CAST(({fields.text_sql(tree[1])} = {value}) AS INT)"
    if kind == "re":
        pattern = tree[2].sql() if isinstance(tree[2], Param) else str_sql(tree[2])
        return f"CAST(({fields.text_sql(tree[1])} RLIKE {pattern}) AS INT)"
    if kind == "cmp":
        threshold = tree[2].sql() if isinstance(tree[2], Param) else double_sql(tree[2])
        return compare_sql(fields.text_sql(tree[1]), fields.number_sql(tree[1]), threshold, tree[3])
    children = [_nested_sql(c, fields) for c in tree[1]]
    return and_sql(children) if kind == "and" else or_sql(children)


def leaves_of(tree) -> list[tuple[str, str]]:
    """Path and key of every leaf in order; a path names the child taken at each level, such as 1.2.0."""
    found, todo = [], [("", tree)]
    while todo:
        path, node = todo.pop()
        if node[0] in ("and", "or"):
            todo += reversed([(f"{path}.{i}" if path else str(i), child) for i, child in enumerate(node[1])])
        else:
            found.append((path, node[1]))
    return found


def has_choice(tree) -> bool:
    """Whether some condition in the tree can be true without all of its leaves."""
    return tree[0] == "or" or tree[0] == "and" and any(map(has_choice, tree[1]))


def reasons_sql(tree, fields: FieldResolver) -> str:
    """SQL array with the numbers, in order from 0, of the leaves that make a condition true, for records on which it is.

    An AND is true by all its children, an OR by its first true child.  The
    leaves are walked as evaluation meets them.  Each leaf knows where evaluation
    goes on from it, and from which leaf on the ones found so far are given up
    because a child of an OR that they are part of has turned out false.
    """
    sizes: dict[int, int] = {}

    def size(node) -> int:
        if id(node) not in sizes:
            sizes[id(node)] = sum(map(size, node[1])) if node[0] in ("and", "or") else 1
        return sizes[id(node)]

    steps: dict[int, tuple] = {}
    everything, end = size(tree), -1

    def first_of(node, at: int, if_true: tuple, if_false: tuple) -> tuple:
        """Next leaf, and the first leaf given up on the way, when evaluation comes to a node whose first leaf is ``at``."""
        if node[0] not in ("and", "or"):
            steps[at] = (node, if_true, if_false)
            return at, everything
        following, at = if_true if node[0] == "and" else if_false, at + size(node)
        for child in reversed(node[1]):
            at -= size(child)
            if node[0] == "and":
                following = first_of(child, at, following, if_false)
            else:
                following = first_of(child, at, if_true, (following[0], min(following[1], at)))
        return following

    start, _ = first_of(tree, 0, (end, everything), (end, 0))
    if not steps:
        return "CAST(array() AS ARRAY<INT>)"
    listed = ", ".join(
        f"named_struct('at', {at}, 'holds', {_nested_sql(leaf, fields)} = {TRUE}, 'yes', {yes[0]}, 'keep_yes', {yes[1]}, 'no', {no[0]}, 'keep_no', {no[1]})"
        for at, (leaf, yes, no) in sorted(steps.items())
    )
    taken = "IF(step.holds, concat(now.found, array(step.at)), now.found)"
    kept = f"filter({taken}, leaf -> leaf < IF(step.holds, step.keep_yes, step.keep_no))"
    moved = f"named_struct('next', IF(step.holds, step.yes, step.no), 'found', {kept})"
    begin = f"named_struct('next', {start}, 'found', CAST(array() AS ARRAY<INT>))"
    return f"aggregate(array({listed}), {begin}, (now, step) -> IF(step.at = now.next, {moved}, now), now -> now.found)"


def condition_code(tree, fields: FieldResolver) -> Column:
    """The condition's result as an integer column: 1 true, 0 false, 2 error."""
    return F.expr(condition_sql(tree, fields))


def is_true(code: Column) -> Column:
    return code == F.lit(TRUE)


def shape_of(tree, strs: list, nums: list, str_col: str = "_g_strs", num_col: str = "_g_nums", patterns: bool = False):
    """The tree with equality values and thresholds lifted out into ``strs`` and ``nums``.

    Rules that differ only in those constants share one shape, and so one
    compiled expression.  Regex patterns stay in the shape unless ``patterns``
    is set: a pattern read from a column is recompiled row after row, which
    pays only for rules that are evaluated on few records.
    """
    kind = tree[0]
    if kind == "eq":
        strs.append(tree[2])
        return ("eq", tree[1], Param(str_col, len(strs) - 1))
    if kind == "cmp":
        nums.append(tree[2])
        return ("cmp", tree[1], Param(num_col, len(nums) - 1), tree[3])
    if kind == "re" and patterns:
        strs.append(tree[2])
        return ("re", tree[1], Param(str_col, len(strs) - 1))
    if kind == "re":
        return tree
    return (kind, tuple(shape_of(c, strs, nums, str_col, num_col, patterns) for c in tree[1]))


def guard_of(tree):
    """(key, values) such that the condition can only be true or error when the key's text is in values.

    An equality guards itself; an AND is guarded by its first child, which is
    always evaluated and must be true for evaluation to go on; an OR whose
    children are all guarded on one key is guarded by their union.  Other
    conditions have no guard (None).
    """
    kind = tree[0]
    if kind == "eq":
        return tree[1], frozenset([tree[2]])
    if kind == "and" and tree[1]:
        return guard_of(tree[1][0])
    if kind == "or" and tree[1]:
        guards = [guard_of(c) for c in tree[1]]
        if all(g is not None for g in guards) and len({g[0] for g in guards}) == 1:
            return guards[0][0], frozenset().union(*[g[1] for g in guards])
    return None


def beyond_guard(tree):
    """What is left to evaluate once the key's text is known to be among the values of :func:`guard_of`.

    An equality, or an OR of equalities on one key, has then been decided, so a
    long list of values leaves nothing to repeat for each of them.
    """
    kind = tree[0]
    if kind == "eq" or kind == "or" and tree[1] and all(c[0] == "eq" and c[1] == tree[1][0][1] for c in tree[1]):
        return ("and", ())
    if kind == "and" and tree[1]:
        first = beyond_guard(tree[1][0])
        return ("and", tree[1][1:] if first == ("and", ()) else (first, *tree[1][1:]))
    return tree


def first_leaf(tree):
    """The leaf that must be true, or an error, for the condition to be so; an OR or an empty AND where no single leaf must."""
    while tree[0] == "and" and tree[1]:
        tree = tree[1][0]
    return tree


def beyond_first_leaf(tree):
    """What is left to evaluate once :func:`first_leaf` is known to be true."""
    if tree[0] != "and" or not tree[1]:
        return ("and", ())
    first = beyond_first_leaf(tree[1][0])
    return ("and", tree[1][1:] if first == ("and", ()) else (first, *tree[1][1:]))


def first_comparison(tree):
    """(key, operator, threshold) of the comparison that comes first, if one does; else None."""
    leaf = first_leaf(tree)
    return (leaf[1], leaf[3], leaf[2]) if leaf[0] == "cmp" else None


def passed_sql(number: str, op: str, thresholds: list[float]) -> str:
    """How many of the thresholds the number passes, by binary search.

    ``thresholds`` are in the order in which a number passes them: ascending for
    the operators that ask for more, descending for those that ask for less.
    """
    steps = [1 << i for i in reversed(range(len(thresholds).bit_length()))]
    ordered = f"array({', '.join(map(double_sql, thresholds))})"
    further = f"found + step <= {len(thresholds)} AND {number} {_OPS[op]} element_at({ordered}, found + step)"
    return f"aggregate(array({', '.join(map(str, steps))}), 0, (found, step) -> IF({further}, found + step, found))"


def tree_keys(tree, out: set | None = None) -> set:
    """Top-level event keys a condition reads."""
    out = set() if out is None else out
    if tree[0] in ("and", "or"):
        for c in tree[1]:
            tree_keys(c, out)
    else:
        out.add(tree[1])
    return out


def numeric_keys(tree, out: set | None = None) -> set:
    """Keys a condition compares as numbers."""
    out = set() if out is None else out
    if tree[0] in ("and", "or"):
        for c in tree[1]:
            numeric_keys(c, out)
    elif tree[0] == "cmp":
        out.add(tree[1])
    return out


def equal(key: str, value: str) -> tuple:
    return ("eq", key, value)


def regex(key: str, pattern: str) -> tuple:
    return ("re", key, pattern)


def comparison(key: str, threshold: float, op: str) -> tuple:
    return ("cmp", key, float(threshold), op)


def all_of(*children) -> tuple:
    return ("and", tuple(children))


def any_of(*children) -> tuple:
    return ("or", tuple(children))
