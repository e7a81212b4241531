"""Languages, spelling variants and phrases against held-out rows and brute force.

All texts here are made up for the tests.
"""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulestream.llm import language, phrases, queries, spelling
from tests.conftest import data_dir

ODD = [
    (1, None, "a", 7), (1, "", None, 7), (2, " \n.,; \t", "a", 7), (3, "x" * 70_000, "a", 7), (4, "x" * 70_001, "a", 7), (5, "x" * 70_001, "a", 7),
    (6, "x" * 70_000, "b", None), (None, "Größe ÉTÉ 漢字 😀\x00 12 34", None, 7), (None, "Größe ÉTÉ 漢字 😀\x00 12 34", None, 7),
]
SCHEMA = "doc_id long, text string, lang string, n int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def variants(counts, times=10):
    """Near words by brute force over words with one letter left out."""
    holes, near = {}, {w: set() for w in counts}
    for w in counts:
        for i in range(len(w)):
            holes.setdefault((w[:i], w[i + 1 :]), []).append(w)
            shorter = w[:i] + w[i + 1 :]
            if shorter in counts:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in holes.values():
        for w in group:
            near[w] |= set(group) - {w}
    form = {w: min(s, key=lambda v: (-counts[v], v)) for w, s in near.items() if s}
    form = {w: v for w, v in form.items() if counts[v] >= times * counts[w]}
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return out


@pytest.mark.parametrize("most_words", [50_000, 5])
def test_spelling_variants_equal_brute_force(spark, most_words):
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abcé"), rng.integers(1, 8))) for _ in range(700)}
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in words}
    table = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, form int")
    got = {r[0]: tuple(r[1:]) for r in spelling.spelling_variants(table, most_words=most_words).collect()}
    assert got == variants(counts)
    assert any(v[1] != v[0] for v in got.values() if v[0])


def test_words_of_whole_texts_are_counted(spark, docs):
    odd = spark.createDataFrame(ODD, SCHEMA)
    counts = Counter(w for r in odd.union(docs.select("doc_id", "text", "lang", F.lit(1))).collect() for w in re.findall("[A-Za-zÀ-ÿ]{7,}", lower(r[1])))
    got = spelling.word_counts(docs.select("text").union(odd.select("text")))
    assert {r[0]: r[1] for r in got.collect()} == {w: n for w, n in counts.items() if n >= 2}
    long = {r["word"]: r["n_near"] for r in spelling.spelling_variants(spelling.word_counts(odd)).collect()}
    assert long == {"x" * 70_000: 1, "x" * 70_001: 1}
    assert spelling.spelling_variants(spelling.word_counts(odd.limit(0))).collect() == []


def strongest(rows, least, most):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        f = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            f.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        found = []
        for p in often.keys() - inside:
            score, k = min((1000 * often[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -often[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(found)[:most]):
            out.append((lang, i + 1, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("collide", [False, True])
def test_phrases_equal_brute_force(spark, docs, monkeypatch, collide):
    odd = spark.createDataFrame(ODD + [(9, "One  two\tthree, one two three one two three", None, 1)] * 5, SCHEMA)
    rows = docs.select("text", "lang").union(odd.select("text", "lang"))
    if collide:  # only 1,000 fingerprints, so that most stand for several phrases
        rows = rows.limit(60).union(odd.select("text", "lang"))
        real = phrases.Phrases.prints
        monkeypatch.setattr(phrases.Phrases, "prints", lambda self, n: (real(self, n)[0], real(self, n)[1] % np.uint64(1000)))
    got = sorted(tuple(r) for r in phrases.collocations(rows, least=5, most=300).collect())
    assert got == strongest([(r[1], r[0]) for r in rows.collect()], 5, 300)
    assert ("und", "one two three") in {(r[0], r[2]) for r in got}


def test_phrases_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_may_pass_64_bits(spark, monkeypatch):
    a, n = 10**13, 10**17
    counts = [("x", 0, "", n), ("x", 1, "p", a), ("x", 1, "q", a), ("x", 2, "p q", a)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda docs, least: spark.createDataFrame(counts, "lang string, words int, phrase string, n long"))
    assert phrases.collocations(None).first()["score"] == 1000 * a * n // (a * a)


def test_languages_of_held_out_documents(spark):
    found = queries.identify_language(spark, data_dir("sf0.01"))
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    right, rows = found.where("held_out").join(docs, "doc_id").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert rows > 200 and right >= 0.98 * rows


def test_languages_of_odd_rows(spark):
    odd = spark.createDataFrame(ODD, SCHEMA)
    for learned in (odd, odd.limit(0)):
        got = language.identified(odd, language.fit_language(learned)).collect()
        assert len(got) == len(ODD) and all(0 <= r["score"] <= 1 for r in got)
        assert [r["lang_pred"] for r in got[:3]] == ["und"] * 3
    assert language.identified(odd.limit(0), language.fit_language(odd)).collect() == []


def test_a_text_scores_alike_in_any_company():
    texts = [b"the cat", b"", "élève".encode(), b"x" * 5000]
    together = language.gram_features(texts)
    assert all((together[i] == language.gram_features([t])[0]).all() for i, t in enumerate(texts))


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 40])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert len(code) == n and all((a != b).sum() >= max(1, code.shape[1] // 4) for i, a in enumerate(code) for b in code[:i])
