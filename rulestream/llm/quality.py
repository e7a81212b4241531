"""Text quality by a generalised additive model with pairwise interactions.

Every feature has its own lookup table from value range to score.  Training
goes round the features again and again; each visit fits a shallow tree to the
current residuals of that feature alone and adds a small part of it to the
table.  The feature pairs that explain most of what is left get two-dimensional
tables in the same way.  A text's score is the sum of its table entries, so
every decision can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.words import Words, chunks, in_small_batches, list_column

FEATURES = (
    "log_words", "word_bytes", "new_words", "repeated_words", "line_bytes", "capitals", "digits", "marks", "odd_marks",
    "non_ascii", "stops", "worst_line_marks", "worst_line_odd_marks", "worst_line_capitals", "worst_line_repeats",
)
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6


def _kinds() -> dict[str, np.ndarray]:
    """Byte classes as lookup tables."""
    has = lambda chars: np.isin(np.arange(256), list(chars.encode()))
    marks = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
    return {
        "capitals": has("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digits": has("0123456789"), "marks": marks,
        "odd_marks": marks & ~has(".,;:'\"()?-"), "non_ascii": np.arange(256) > 127, "stops": has(".?!"),
    }


_KINDS = _kinds()


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for texts without words."""
    words = Words(texts)
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    n = len(texts)
    lengths = np.fromiter(map(len, texts), np.int64, n)
    first = np.concatenate([[0], np.cumsum(lengths + 1)]) + 1
    breaks = np.flatnonzero(data == 10)
    line_of = np.searchsorted(first, breaks[:-1] + 1, side="right") - 1
    line_size = np.maximum(np.diff(breaks) - 1, 1)
    long_line = np.diff(breaks) > 20

    h, owner = words.hashes(), words.owner()
    count = np.diff(words.bounds)
    some = np.maximum(count, 1)
    repeat = np.zeros(len(h) + 1)
    repeat[2 : len(h) + 1] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1]) if len(h) > 1 else 0
    order = np.lexsort((h, owner))
    new = np.ones(len(h), bool)
    new[1:] = (h[order][1:] != h[order][:-1]) | (owner[1:] != owner[:-1])
    total = lambda flags: np.bincount(owner, flags, n)

    def worst(per_line: np.ndarray) -> np.ndarray:
        out = np.zeros(n)
        np.maximum.at(out, line_of[long_line], per_line[long_line])
        return out

    size = np.maximum(lengths, 1)
    columns = {
        "log_words": np.log1p(count), "word_bytes": total(words.end - words.start) / some, "new_words": total(new) / some,
        "repeated_words": total(repeat[1:]) / some, "line_bytes": lengths / np.maximum(np.bincount(line_of, minlength=n), 1),
    }
    for kind, table in _KINDS.items():
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        columns[kind] = (sums[first[1:] - 1] - sums[first[:-1]]) / size
        if f"worst_line_{kind}" in FEATURES:
            columns[f"worst_line_{kind}"] = worst((sums[breaks[1:]] - sums[breaks[:-1] + 1]) / line_size)
    sums, at = np.cumsum(repeat), np.searchsorted(words.start, breaks)
    columns["worst_line_repeats"] = worst((sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1))
    return np.where(count[:, None] > 0, np.stack([columns[f] for f in FEATURES], axis=1), 0)


@dataclass
class AdditiveModel:
    """Bin edges and score table of each feature, and tables over coarser bins for some pairs of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)]
        total = self.intercept + sum(t[b] for t, b in zip(self.tables, bins))
        for f, g, table in self.pairs:
            total = total + table[_coarse(bins[f], self.edges[f]), _coarse(bins[g], self.edges[g])]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _coarse(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // (len(edges) + 1)


def _tree(g: np.ndarray, h: np.ndarray, cuts: int = 3) -> np.ndarray:
    """Leaf value of each bin of a tree with up to ``cuts`` splits, grown best split first."""
    gs, hs = np.concatenate([[0], np.cumsum(g)]), np.concatenate([[0], np.cumsum(h)])
    gain = lambda a, b: (gs[b] - gs[a]) ** 2 / (hs[b] - hs[a] + 1)
    leaves = [(0, len(g))]
    for _ in range(cuts):
        options = []
        for a, b in leaves:
            if b - a > 1:
                c = np.arange(a + 1, b)
                better = gain(a, c) + gain(c, b) - gain(a, b)
                options.append((better.max(), a, int(c[better.argmax()]), b))
        if not options:
            break
        _, a, c, b = max(options)
        leaves.remove((a, b))
        leaves += [(a, c), (c, b)]
    out = np.zeros(len(g))
    for a, b in leaves:
        out[a:b] = (gs[b] - gs[a]) / (hs[b] - hs[a] + 1)
    return out


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best split of a two-dimensional table into four quadrants: its gain and the value of each cell."""
    best, values = 0.0, np.zeros_like(g)
    gs, hs = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    for i in range(1, len(g)):
        for j in range(1, len(g)):
            boxes = [(0, i, 0, j), (0, i, j, len(g)), (i, len(g), 0, j), (i, len(g), j, len(g))]
            sums = [[s[b, d] - s[a, d] - s[b, c] + s[a, c] for s in (gs, hs)] for a, b, c, d in boxes]
            gain = sum(x * x / (y + 1) for x, y in sums)
            if gain > best:
                best, values = gain, np.zeros_like(g)
                for (a, b, c, d), (x, y) in zip(boxes, sums):
                    values[a:b, c:d] = x / (y + 1)
    return best, values


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 200, pair_rounds: int = 40, rate: float = 0.1) -> AdditiveModel:
    """Boost the tables in turn on rows ``x`` with labels ``y`` (0 or 1), first of single features, then of pairs."""
    base = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(y) else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(base / (1 - base))), edges, [np.zeros(len(e) + 1) for e in edges], [])
    if not len(y) or y.min() == y.max():
        return model
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]
    total = np.full(len(y), model.intercept)
    slopes = lambda: (y - (p := 1 / (1 + np.exp(-total))), p * (1 - p))
    for _ in range(rounds):
        for b, table in zip(bins, model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)))
            table += step
            total += step[b]
    coarse = [_coarse(b, e) for b, e in zip(bins, edges)]
    grid = lambda f, k, v: np.bincount(coarse[f] * PAIR_BINS + coarse[k], v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    g, h = slopes()
    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -_cross(grid(*p, g), grid(*p, h))[0])
    model.pairs = [(f, k, np.zeros((PAIR_BINS, PAIR_BINS))) for f, k in ranked[:PAIRS]]
    for _ in range(pair_rounds):
        for f, k, table in model.pairs:
            g, h = slopes()
            step = rate * _cross(grid(f, k, g), grid(f, k, h))[1]
            table += step
            total += step[coarse[f], coarse[k]]
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").slice(first, len(texts)), list_column(text_features(texts))], ["quality", "features"]
            )


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn from documents whose ``quality`` is 1 or 0, at most ``sample_rows`` of them, chosen by a hash of their id."""
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    )
    sample = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = sample.mapInArrow(_measure, "quality int, features array<double>").toArrow()
    x = np.array(rows.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    y = rows.column("quality").to_numpy().astype(float)
    order = np.lexsort((*x.T, y))
    return fit_additive(x[order], y[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row; null and empty texts score as texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(model.score(text_features(texts)))], ["doc_id", "score"]
                )
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
