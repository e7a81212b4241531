"""Personal data replaced by surrogates of the same kind and form.

Every value is mapped by a keyed permutation of the values of its own form: a
phone number becomes another phone number with the same punctuation, a card
number that passes its check another one that does, a woman's given name
another woman's name in the same script.  A permutation never maps two values
to one, so different people stay different in the whole corpus and one value
is replaced alike wherever it occurs, without a table of values.  Results that
leave the form are permuted again until they are back in it, which keeps the
mapping one to one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.words import in_small_batches

DIGITS, UPPER_ALNUM, HEX = "0123456789", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
#: Vowels and consonants by script; a letter of a name is replaced within its group.
NAME_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αειουηω", "βγδζθκλμνξπρστφχψ")

#: Given names by gender and script.
GIVEN_NAMES = (
    "Alice Anna Carmen Charlotte Claire Elena Emily Emma Hannah Isabel Julia Laura Lucia Maria Marie Mary Olivia Sarah Sofia Susan".split(),
    "Andreas Antonio Carlos Daniel David Henri Jack James Javier John Lukas Martin Michael Paul Peter Pierre Robert Thomas William Xavier".split(),
    "Анна Вера Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "Алексей Андрей Борис Виктор Дмитрий Иван Михаил Николай Павел Сергей".split(),
)
#: Forms of address that announce a name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Господин", "Госпожа",
          "Dr", "Dra", "Doctor", "Prof", "Professor", "Sir", "Madam", "Mlle", "Mademoiselle", "Sr", "Sra", "Srta")
#: Capitalised words that may follow a title or a given name at the start of a sentence, and are no names.
NO_NAMES = set("The This That These Those There Then They She His Her Its Our You And But For When Where While With In On At It He We Is Was El La Los Las Una Der Die Das Und Le Les Et".split())

# Latin letters with marks, Greek and Cyrillic, as a range within a pattern.
_MORE_LETTERS = "\u00C0-\u024F\u0370-\u04FF"
_VALUES = re.compile(
    rf"(?P<email>(?<![\w.+{_MORE_LETTERS}-])[A-Za-z0-9{_MORE_LETTERS}][\w.+{_MORE_LETTERS}-]*"
    rf"@[A-Za-z0-9{_MORE_LETTERS}-]+(?:\.[A-Za-z0-9{_MORE_LETTERS}-]+)*\.[A-Za-z{_MORE_LETTERS}]{{2,}})"
    r"|(?P<access_key>(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w))"
    r"|(?P<token>(?<!\w)[0-9a-f]{32,}(?!\w))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<id_number>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d(?:[ .()-]{0,2}\d){6,14}"
    r"|(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}"
    r"|0\d(?:[ .-]\d\d){4}|\d{3}(?:[ .-]\d\d){3}|0\d\d[ .-]\d{3}(?:[ .-]\d\d){2})(?!\w))",
    re.ASCII,
)
_NAMES = re.compile(r"\b(?:(?:%s)\.? )+((?:[^\W\d_]+[ -]?){1,3})" % "|".join(TITLES))
#: A known given name after a comma, and the family name before it.
_AFTER_COMMA = re.compile(r"(?<=, )(?:%s)\b" % "|".join(n for names in GIVEN_NAMES for n in names))
_LAST_WORD = re.compile(r"[^\W\d_]+(?:['’-][^\W\d_]+)?$")
#: A known given name and the word after it, past an initial.
_FULL_NAMES = re.compile(r"\b(%s)(?=[ -](?:[^\W\d_]\. ?)?([^\W\d_]+(?:['’][^\W\d_]+)?))" % "|".join(n for names in GIVEN_NAMES for n in names))
_MAY_HOLD_VALUE = re.compile(r"[@0-9]")


def _draw(key: bytes, tweak: str, value: object) -> int:
    return int.from_bytes(blake2b(f"{tweak}\0{value}".encode(), key=key, digest_size=32).digest(), "big")


def permute(key: bytes, tweak: str, digits: list[int], radices: list[int]) -> list[int]:
    """Keyed one-to-one mapping of a mixed-radix number onto the numbers of the same radices (an eight-round Feistel network)."""
    half = (len(digits) + 1) // 2
    sides = []
    for lo, hi in ((0, half), (half, len(digits))):
        size = value = 0
        size = 1
        for digit, radix in zip(digits[lo:hi], radices[lo:hi]):
            value, size = value * radix + digit, size * radix
        sides.append([value, size])
    for i in range(8):
        one, other = sides[i % 2], sides[1 - i % 2]
        one[0] = (one[0] + _draw(key, f"{tweak}{i}{radices}", other[0])) % one[1]
    out = []
    for (value, _), (lo, hi) in zip(sides, ((0, half), (half, len(digits)))):
        part = []
        for radix in reversed(radices[lo:hi]):
            value, digit = divmod(value, radix)
            part.append(digit)
        out += reversed(part)
    return out


def _reshape(key: bytes, tweak: str, text: str, alphabets: tuple[str, ...], valid=lambda s: True) -> str:
    """Permute the letters of ``text`` that belong to one of the alphabets, each within its own, keeping case and the rest."""
    low = text.lower() if len(text.lower()) == len(text) and alphabets != (UPPER_ALNUM,) else text
    places = [(i, a) for i, c in enumerate(low) for a in alphabets if c in a]
    if not places:
        return text
    radices, now = [len(a) for _, a in places], [a.index(low[i]) for i, a in places]
    while True:
        now = permute(key, tweak, now, radices)
        out = list(text)
        for (i, a), digit in zip(places, now):
            out[i] = a[digit].upper() if text[i].isupper() else a[digit]
        if valid("".join(out)):
            return "".join(out)


def _luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def _iban_check(text: str) -> bool:
    flat = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in flat[4:] + flat[:4])) % 97 == 1


def _address_range(text: str) -> str:
    first, second = (int(x) for x in text.split(".")[:2])
    private = first == 10 or (first, second) == (192, 168) or first == 172 and 16 <= second < 32
    return "private" if private else "special" if first in (0, 127) or first >= 224 else "public"


def _ip(key: bytes, text: str) -> str:
    now = [int(x) for x in text.split(".")]
    while True:
        now = permute(key, "ip", now, [256] * 4)
        out = ".".join(map(str, now))
        if _address_range(out) == _address_range(text):
            return out


@lru_cache(maxsize=100_000)
def surrogate(key: bytes, kind: str, text: str) -> str:
    """The replacement of one value; ``kind`` is the name of its pattern or ``name``."""
    if kind == "email":
        user, domain = text.split("@")
        name, top = domain.rsplit(".", 1)
        return f"{_reshape(key, 'user', user, (DIGITS, LETTERS, ACCENTED, *NAME_LETTERS[2:]))}@{_reshape(key, 'domain', name, (DIGITS, LETTERS))}.{top}"
    if kind == "access_key":
        return text[:4] + _reshape(key, kind, text[4:], (UPPER_ALNUM,))
    if kind == "token":
        return _reshape(key, kind, text, (HEX,))
    if kind == "iban":
        passes = _iban_check(text)
        body = _reshape(key, kind, text[4:], (DIGITS, LETTERS))
        if not passes:
            return text[:4] + body
        return next(s for n in range(2, 99) if _iban_check(s := f"{text[:2]}{n:02}{body}"))
    if kind == "ip":
        return _ip(key, text)
    if kind == "card":
        passes = _luhn(text)
        return text[0] + _reshape(key, kind, text[1:], (DIGITS,), lambda s: _luhn(text[0] + s) == passes)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|\+(?:[17]|\d\d)|0|", text)[0]
        return country + _reshape(key, kind, text[len(country) :], (DIGITS,))
    if kind == "name":
        for names in GIVEN_NAMES:
            if text in names:
                turn = sorted(names, key=lambda n: _draw(key, kind, n))
                return turn[(turn.index(text) + 1) % len(turn)]
        known = {n for names in GIVEN_NAMES for n in names}
        return _reshape(key, kind, text[:-1], NAME_LETTERS, lambda s: s + text[-1] not in known) + text[-1]
    return _reshape(key, kind, text, (DIGITS,))


def replace_values(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with its personal data replaced, and the number of replacements."""
    found = 0

    def put(match: re.Match) -> str:
        nonlocal found
        found += 1
        return surrogate(key, match.lastgroup or "name", match[0])

    if _MAY_HOLD_VALUE.search(text):
        text = _VALUES.sub(put, text)
    called = set()
    if any(title in text for title in TITLES):
        called = {w for m in _NAMES.finditer(text) for w in re.findall(r"[^\W\d_]+", m[1]) if w[:1].isupper() and len(w) > 1}
    for given, after in _FULL_NAMES.findall(text):
        if after[:1].isupper() and len(after) > 1 and after not in NO_NAMES:
            called |= {given, after}
    for given in _AFTER_COMMA.finditer(text):
        family = _LAST_WORD.search(text[max(given.start() - 60, 0) : given.start() - 2])
        if family and family[0][:1].isupper() and len(family[0]) > 1 and family[0] not in NO_NAMES:
            called |= {family[0], given[0]}
    called -= NO_NAMES.union(TITLES)
    if called:
        text = re.sub(r"\b(?:%s)\b" % "|".join(sorted(map(re.escape, called), key=len, reverse=True)), put, text)
    return text, found


def _replace(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0) if t is None else replace_values(t, key) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())],
                ["row", "text", "n_replaced"],
            )
    return run


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and one more column ``n_replaced``.

    Covers e-mail and IP addresses, phone, card, bank account and identity
    numbers, access keys and tokens, and names announced by a form of address
    or starting with a known given name, together with their later mentions in
    the same text.  Whoever holds ``key``
    can repeat the mapping, so keep it secret.  Null texts stay null; all other
    columns, repeated rows and null ids pass through unchanged.
    """
    others = [c for c in docs.columns if c not in ("text", "n_replaced")]
    packed = in_small_batches(docs).select(F.struct(*others).alias("row"), "text")
    kind = packed.schema["row"].dataType.simpleString()
    done = packed.mapInArrow(_replace(key.encode()), f"row {kind}, text string, n_replaced int")
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_replaced"]
    return done.select(*columns, "n_replaced")
