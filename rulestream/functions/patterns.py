"""Texts that every match of a regular expression must contain, by which candidate patterns are looked up."""

from __future__ import annotations

import re
import string

GRAM = 3
# Escapes that stand for a kind of character or a position, and take nothing after them.
_PLAIN_ESCAPES = set("bBdDwWsShHvVAGzZRXnrtfae")
# Flags that leave letters and white space of a pattern as they are, but for ASCII case.
_PLAIN_FLAGS = set("ismd-")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_sql(text: str) -> str:
    """The text with A-Z in lower case: that is all a pattern's (?i) ignores."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def grams_sql(text: str, grams: list[str], str_sql) -> str:
    """Those of the given grams that the text contains, each once.  All of its grams are read in one pass."""
    every = f"regexp_extract_all({lower_sql(text)}, '(?s)(?=(.{{{GRAM}}}))', 1)"
    return f"array_intersect({every}, array({', '.join(map(str_sql, grams))}))"


def required_texts(pattern: str) -> list[str]:
    """Runs of characters, A-Z in lower case, that every match of a Java pattern contains.

    Only characters outside groups and classes count.  Whatever might change their
    meaning (alternatives, quotes, unusual flags) gives an empty list, which is always right.
    """
    flags = re.findall(r"\(\?([a-zA-Z-]+)", pattern)
    if not set("".join(flags)) <= _PLAIN_FLAGS or re.search(r"\\[QEc]|\[\^?\]|&&\]", pattern):
        return []
    runs, groups, classes, i = [""], 0, 0, 0
    while i < len(pattern):
        c, outside = pattern[i], not groups and not classes
        i += 1
        if c == "\\":
            c = pattern[i : i + 1]
            i += 1
            if not outside:
                continue
            if not c.isalnum():
                runs[-1] += c
            elif c in _PLAIN_ESCAPES:
                runs.append("")
            else:
                return []
        elif c == "[" or classes:
            classes += (c == "[") - (c == "]")
            runs.append("")
        elif c in "()":
            groups += 1 if c == "(" else -1
            runs.append("")
        elif not outside:
            continue
        elif c == "|":
            return []
        elif c in "*?{":  # what stands before may be missing
            runs[-1] = runs[-1][:-1]
            runs.append("")
            i = pattern.index("}", i) + 1 if c == "{" else i
        elif c in "+.^$":
            runs.append("")
        else:
            runs[-1] += c
    return [run.translate(_LOWER) for run in runs if run]


def grams_of(pattern: str) -> list[str]:
    """All runs of three characters within :func:`required_texts`."""
    return [text[i : i + GRAM] for text in required_texts(pattern) for i in range(len(text) - GRAM + 1)]
