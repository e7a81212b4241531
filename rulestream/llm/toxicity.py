"""Toxicity grades by cumulative-link ordinal regression over sparse word features.

A text's features are the starts of its words (4, 5 and 6 bytes) and the whole
words, present or not.  One weight per feature moves the text along a single
severity scale; ordered thresholds on that scale separate the grades, so all
grades share the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.words import Words, chunks, in_small_batches

STARTS = (4, 5, 6)
SAMPLE_ROWS = 20_000
MOST_FEATURES = 5_000
LEAST_SUPPORT = 3


@dataclass
class SeverityModel:
    """Feature hashes in ascending order with their weights, and the ordered grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _word_features(texts: list[bytes], among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text index, feature hash) pairs, ordered; only features in the sorted array ``among`` if given."""
    words = Words(texts)
    owner, length = words.owner(), words.end - words.start
    if among is not None:
        marked = np.zeros(1 << 16, bool)
        marked[among >> np.uint64(48)] = True
    owners, values = [], []
    for n in (*STARTS, None):
        h, own = (words.hashes(), owner) if n is None else (words.prefix_hashes(n), owner)
        use = np.ones(len(h), bool) if n is None else length > n
        if among is not None and len(among):
            use &= marked[h >> np.uint64(48)]
            at = np.flatnonzero(use)
            use = at[among[np.minimum(np.searchsorted(among, h[at]), len(among) - 1)] == h[at]]
        owners.append(own[use])
        values.append(h[use])
    own, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, own))
    own, value = own[order], value[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (value[1:] != value[:-1])
    return own[new], value[new]


def _feature_lists(among: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                owner, values = _word_features(texts, among)
                cut = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(first, len(texts)), pa.ListArray.from_arrays(cut, values.view(np.int64))],
                    ["toxic", "features"],
                )
    return run


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
                ridge: float = 0.002, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of a proportional-odds model, by full-batch Adam.

    ``rows`` and ``columns`` list the present features of each example;
    ``grades`` are 0, 1, ... up to the highest grade.
    """
    n, top = len(grades), max(1, int(grades.max(initial=0)))
    share = np.array([np.mean(grades <= k) for k in range(top)]).clip(1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(np.log(share / (1 - share)) + 1e-3 * np.arange(top))
    params = np.concatenate([np.zeros(n_features), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for step in range(1, steps + 1):
        w, free = params[:n_features], params[n_features:]
        cuts = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        level = np.bincount(rows, w[columns], n)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        above, below = logistic(edges[grades + 1] - level), logistic(edges[grades] - level)
        below[grades == 0], above[grades == top] = 0, 1
        p = np.maximum(above - below, 1e-12)
        pull = above + below - 1
        d_cut = np.bincount(np.minimum(grades, top - 1), np.where(grades < top, above * (1 - above) / p, 0), top)
        d_cut -= np.bincount(np.maximum(grades - 1, 0), np.where(grades > 0, below * (1 - below) / p, 0), top)
        d_free = np.cumsum(d_cut[::-1])[::-1]
        d_free[1:] *= np.exp(free[1:])
        gradient = np.concatenate([-np.bincount(columns, pull[rows], n_features) + ridge * w, -d_free])
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        params = params - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    free = params[n_features:]
    return params[:n_features], np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Learn toxicity grades from documents marked toxic (1) or not (0).

    The model is fitted on at most ``sample_rows`` labelled documents, chosen
    by a hash of their id, so the driver holds a bounded amount.  Features that
    tell the two labels apart best are selected by a distributed count.  The
    marks know two grades only; a toxic document with more toxic terms than the
    median toxic document gets a third, the most severe.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    )
    sample = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    schema = "toxic int, features array<bigint>"
    seen = sample.mapInArrow(_feature_lists(None), schema).select("toxic", F.explode("features").alias("feature"))
    n_toxic, n_clean = (sum(r[1] for r in chosen.groupBy("toxic").count().collect() if (r[0] == 1) == t) for t in (True, False))
    counts = seen.groupBy("feature").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where(f"t >= {LEAST_SUPPORT}")
    share, base = F.expr(f"t / {max(n_toxic, 1)}"), F.expr(f"(n - t) / {max(n_clean, 1)}")
    kept = (
        counts.withColumn("gain", share - base).where(share > 10 * base)
        .orderBy(F.desc("gain"), "feature").limit(MOST_FEATURES).select("feature").collect()
    )
    features = np.sort(np.array([r[0] for r in kept], np.int64).view(np.uint64))
    if not len(features):
        return SeverityModel(features, np.zeros(0), np.array([40.0, 41.0]))
    found = sample.mapInArrow(_feature_lists(features), schema).toArrow()
    lists = found.column("features").combine_chunks()
    marks = found.column("toxic").to_numpy()
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(marks)), sizes)
    columns = np.searchsorted(features, lists.flatten().to_numpy().view(np.uint64))
    typical = np.median(sizes[marks == 1]) if (marks == 1).any() else 0
    grades = np.where(marks == 1, 1 + (sizes > typical), 0)
    return SeverityModel(features, *fit_ordinal(rows, columns, grades, len(features)))


def _score(model: SeverityModel):
    """Severity of each text; the first column, which may hold the text as a field, is handed back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.column(0)
            for first, texts in chunks(batch.column("text") if "text" in batch.schema.names else kept.field("text")):
                n = len(texts)
                level = np.zeros(n)
                if len(model.features):
                    owner, values = _word_features(texts, model.features)
                    level = np.bincount(owner, model.weights[np.searchsorted(model.features, values)], n)
                reached = 1 / (1 + np.exp(np.clip(model.thresholds[None, :] - level[:, None], -40, 40)))
                yield pa.RecordBatch.from_arrays(
                    [kept.slice(first, n), pa.array(reached.sum(1)), pa.array(reached[:, 0] >= 0.5)],
                    [batch.schema.names[0], "severity", "is_toxic"],
                )
    return run


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, the expected grade ``severity`` (0: none) and ``is_toxic`` (a grade above 0 is likelier than not).

    One row per input row.  Null and empty texts have no features and score as
    clean; repeated rows and null ids are scored like any other.
    """
    narrow = in_small_batches(docs).select("doc_id", "text")
    return narrow.mapInArrow(_score(model), "doc_id long, severity double, is_toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` whose text isn't toxic, with all their columns."""
    packed = in_small_batches(docs).select(F.struct("*").alias("row"))
    kind = packed.schema["row"].dataType.simpleString()
    scored = packed.mapInArrow(_score(model), f"row {kind}, severity double, is_toxic boolean")
    return scored.where("not is_toxic").select("row.*")
