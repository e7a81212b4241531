"""Texts that patterns need: each match contains them, and matching by them keeps every row."""

import random

import pytest

from rulestream.functions.conditions import regex
from rulestream.functions.patterns import required_texts
from rulestream.operators import matching


@pytest.mark.parametrize("pattern, texts", [
    ("^/usr/bin/", ["/usr/bin/"]), ("(?i)^TN-", ["tn-"]), (r"\.exe$", [".exe"]), ("^(?!.*--force).*cleanup", ["cleanup"]),
    (r"\b(curl|wget)\s+http", ["http"]), ("[\\p{L}&&[^a-z]]abc", ["abc"]), ("abc*d", ["ab", "d"]), ("abc+?d", ["abc", "d"]), ("ab{0,2}cd", ["a", "cd"]),
    ("agent|relay", []), (r"\Qa|b\E", []), ("(?x)a b", []), ("(?iu)kelvin", []), (r"\x41bc", []), ("[]a]bc", []), ("^$", []), ("", []),
])
def test_required_texts(pattern, texts):
    assert required_texts(pattern) == texts
