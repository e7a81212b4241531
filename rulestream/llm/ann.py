"""Nearest neighbours by inner product from a forest of hash prefixes.

Each tree gives every vector a long bit string and keeps the strings sorted.  A
query descends to the vectors that share its longest prefix in each tree; then
all trees ascend together, one bit at a time, until enough candidates are
gathered.  Only these are compared, with the original vectors.  How many are
enough is found out by comparing some queries with all rows first.

The rows are dealt over shards, each with a forest of its own, and every shard
is asked for each query's best; the answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulestream.llm.vectors import codes, matrix, usable
from rulestream.session import materialize

TREES = 32
SHARD_ROWS, BLOCK_QUERIES = 8_192, 4_096
#: Queries by which a forest's recall is measured, and the recall they must reach.
AUDITED, RECALL = 64, 0.95


class PrefixForest:
    """Sorted hash strings of some vectors, one array per tree.

    For inner products, vectors get one more component that makes them equally
    long; queries have zero there, so nearness in angle is nearness by product.
    """

    def __init__(self, x: np.ndarray, trees: int = TREES, bits: int = 62):
        self.x, self.bits = x, bits
        norms = (x * x).sum(axis=1)
        self.longer = np.column_stack([x, np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))])
        strings = [codes(self.longer, t, bits) for t in range(trees)]
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order)]

    def ranges(self, strings: list[np.ndarray], shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the sorted positions that agree but for the last ``shorter`` bits."""
        low = [np.searchsorted(s, (q >> shorter) << shorter) for s, q in zip(self.sorted, strings)]
        high = [np.searchsorted(s, ((q >> shorter) + 1 << shorter) - 1, side="right") for s, q in zip(self.sorted, strings)]
        return np.array(low), np.array(high)

    def candidates(self, queries: np.ndarray, wanted: float, least: int):
        """For each query the rows found once all trees together hold ``wanted`` entries and ``least`` different rows, if there are as many."""
        queries = np.column_stack([queries, np.zeros(len(queries))])
        strings = [codes(queries, t, self.bits) for t in range(len(self.order))]
        shorter = np.zeros(len(queries), np.int64)
        while True:
            low, high = self.ranges(strings, shorter)
            short = ((high - low).sum(axis=0) < wanted) & (shorter < self.bits)
            if not short.any():
                break
            shorter[short] += 1
        for q in range(len(queries)):
            while True:
                found = np.zeros(len(self.x), bool)
                for order, a, b in zip(self.order, low[:, q], high[:, q]):
                    found[order[a:b]] = True
                if found.sum() >= min(least, len(self.x)):
                    break
                shorter[q] += 1
                low[:, [q]], high[:, [q]] = self.ranges([s[[q]] for s in strings], shorter[[q]])
            yield np.flatnonzero(found)

    def enough(self, queries: np.ndarray, k: int, recall: float) -> float:
        """The number of entries to gather so that ``queries`` find that part of their ``k`` best rows."""
        scores = queries @ self.x.T
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < len(self.x) else np.tile(np.arange(len(self.x)), (len(queries), 1))
        wanted = len(self.x) / 8
        while wanted < len(self.x) * len(self.order):
            found = sum(np.isin(b, c).sum() for b, c in zip(best, self.candidates(queries, wanted, 4 * k)))
            if found >= recall * best.size:
                break
            wanted *= 1.25
        return wanted


def _search(k: int, recall: float):
    def run(table: pa.Table) -> pa.Table:
        ids, x, asks = table.column("vec_id").to_numpy(), matrix(table.column("embedding")), table.column("asks").to_numpy()
        rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(rows) and len(queries):
            order = rows[np.argsort(ids[rows])]
            forest, row_ids = PrefixForest(x[order]), ids[order]
            parts = []
            wanted = forest.enough(x[queries[:: -(-len(queries) // AUDITED)]], k, recall)
            for q, near in zip(queries, forest.candidates(x[queries], wanted, 4 * k)):
                near = near[row_ids[near] != ids[q]]
                rough = forest.x[near] @ x[q]
                if len(near) > k:
                    least = np.partition(rough, -k)[-k]
                    near = near[rough >= least - 1e-9 * (1 + abs(least))]
                score = (forest.x[near] * x[q]).sum(axis=1)
                best = np.lexsort((row_ids[near], -score))[:k]
                parts.append((np.full(len(best), ids[q]), row_ids[near][best], score[best]))
            out = [np.concatenate(c) for c in zip(*parts)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out)))
    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each row that fits the SQL condition ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go by the smaller vec_id.  ``recall`` is the part of the true neighbours
    that up to ``AUDITED`` queries must find in each shard before the others are
    searched in the same way.  A query finds ``k`` rows wherever there are as many.  Null, zero and non-finite
    vectors take no part, vectors are compared with those of equal size only,
    and rows that repeat an id count once.
    """
    rows = materialize(usable(vectors), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    place = lambda many: F.pmod(F.xxhash64("vec_id"), F.lit(many)).cast("int")
    every = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)))
    indexed = rows.select("vec_id", "embedding", "size", F.lit(False).alias("asks"), place(shards).alias("shard"), every(blocks).alias("block"))
    queries = rows.where(is_query).select(
        "vec_id", "embedding", "size", F.lit(True).alias("asks"), every(shards).alias("shard"), place(blocks).alias("block")
    )
    found = indexed.unionByName(queries).groupBy("size", "shard", "block").applyInArrow(
        _search(k, recall), "query_id long, vec_id long, score double"
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
