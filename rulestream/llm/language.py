"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit reads a
text's letter sequences and predicts that bit, and the language whose codeword
fits the predictions best is chosen, so a few wrong bits do no harm.  Each bit
counts by how well its classifier knows the language in question.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.words import chunks, in_small_batches, mix

#: Learned from about this many rows, the same number of each language.
SAMPLE_ROWS = 4_000
GRAMS, BUCKETS = (1, 2, 3, 4), 4096
UNKNOWN = "und"
#: Below this score another language fits nearly as well.
SURE = 0.75

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def gram_features(texts: list[bytes]) -> np.ndarray:
    """Hashed frequencies of the 1- to 4-byte sequences of each text, as rows of length 1.

    ASCII letters are lower-cased; other ASCII bytes count as spaces.
    """
    data = _LETTERS[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)].astype(np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    owner = np.repeat(np.arange(len(texts)), sizes)
    last = np.repeat(np.cumsum(sizes), sizes)
    total = np.zeros(len(texts) * BUCKETS)
    gram = np.zeros(len(data), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        gram = gram[: len(data) - n + 1] << np.uint64(8) | data[n - 1 :]
        at = np.arange(min(len(gram), len(owner)))
        inside = at[at + n <= last[: len(at)] + 1]
        bucket = (mix(gram[inside] + np.uint64(n << 40)) % np.uint64(BUCKETS)).astype(np.int64)
        total += np.bincount(owner[inside] * BUCKETS + bucket, minlength=len(total))
    rows = np.sqrt(total.reshape(len(texts), BUCKETS)).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language: every way to part up to five languages in two, else well-spread random rows."""
    if n <= 5:
        return np.array([(1, *bits) for bits in product((1, -1), repeat=n - 1) if -1 in bits], np.float32).reshape(-1, n).T
    bits, rng = 6 * int(np.ceil(np.log2(n))), np.random.default_rng(11)
    tries = [rng.choice(np.array([-1, 1], np.float32), (n, bits)) for _ in range(200)]
    return max(tries, key=lambda code: -(code @ code.T - 2 * bits * np.eye(n)).max())


@dataclass
class LanguageCodes:
    """Languages with their codewords, bit weights per language, and a linear classifier per bit."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """How well each language's codeword fits the predicted bits, as shares that add up to 1."""
        margins = x @ self.weights + self.offsets
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None])
        fit = -(loss * self.trust[None]).sum(axis=2)
        fit = np.exp(fit - fit.max(axis=1, keepdims=True))
        return fit / fit.sum(axis=1, keepdims=True)


def fit_codes(x: np.ndarray, languages: list[str], rounds: int = 300, decay: float = 1e-5) -> LanguageCodes:
    """Train all bit classifiers together, by logistic regression with accelerated gradient steps."""
    names = sorted(set(languages))
    own = np.searchsorted(names, languages)
    code = codewords(len(names)) if names else np.zeros((0, 0), np.float32)
    want = code[own]
    w = ahead = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])
    rate = 2.0
    for step in range(rounds if want.size else 0):
        slope = x1.T @ (-want / (1 + np.exp(np.clip(want * (x1 @ ahead), -30, 30)))) / len(x) + decay * ahead
        before, w = w, ahead - rate * slope
        ahead = w + step / (step + 3) * (w - before)
    right = (want * (x1 @ w) > 0).astype(np.float32)
    trust = np.array([right[own == i].mean(axis=0) for i in range(len(names))], np.float32).reshape(code.shape)
    return LanguageCodes(names, code, trust, w[:-1], w[-1])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch.column("text")):
            rows = [row.tobytes() for row in gram_features(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, len(texts)), pa.array(rows, pa.binary())], ["lang", "features"])


def fit_language(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageCodes:
    """Learn the languages named in ``lang``, from about ``sample_rows`` rows chosen by a hash of their id.

    Rows without a language, a text or an id teach nothing.
    """
    known = in_small_batches(docs).select("doc_id", "text", "lang").where("lang is not null and text rlike '\\\\p{L}' and doc_id is not null")
    counts = known.groupBy("lang").count()
    share = F.expr(f"{sample_rows} / count(*) over () / count").alias("share")  # one row per language
    chosen = known.join(F.broadcast(counts.select("lang", share)), "lang").where("pmod(xxhash64(doc_id), 1000003) < 1000003 * share")
    rows = chosen.select("lang", "text").mapInArrow(_measure, "lang string, features binary").toArrow()
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, BUCKETS)
    languages = rows.column("lang").to_pylist()
    order = np.lexsort((x[:, 0], x[:, 1], languages)) if languages else []
    return fit_codes(x[order], [languages[i] for i in order])


def identified(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row, from the whole text alone.

    Texts that are null or hold no letter are of unknown language (``und``,
    score 0), and so are all texts if the model has learned no language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                here = batch.slice(first, len(texts))
                readable = here.column("readable").to_numpy(zero_copy_only=False) & bool(model.languages)
                p = model.probabilities(gram_features(texts)) if model.languages else np.zeros((len(texts), 1))
                best = [model.languages[i] if ok else UNKNOWN for i, ok in zip(p.argmax(axis=1), readable)]
                score = np.where(readable, p.max(axis=1), 0).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [here.column("doc_id"), pa.array(best), pa.array(score), pa.array(score < SURE)], ["doc_id", "lang_pred", "score", "ambiguous"]
                )
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    return in_small_batches(docs).select("doc_id", "text", readable).mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean"
    )
