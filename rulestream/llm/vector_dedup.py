"""Near-duplicate vectors by the sides of random hyperplanes.

Two vectors lie on the same side of a random hyperplane with a probability that
depends on their angle only.  A tree groups the vectors that are on the same
side of all its planes.  There are enough trees that a pair at the threshold is
together in none of them with a probability of ``MISS`` at most, whatever the
number of vectors and whatever else is close to them.

Small groups are compared at once.  Large ones are cut into blocks; what these
leave in different components is then compared across the blocks as well.
Comparisons yield no more pairs than it takes to connect what is linked.  Within
a component, links are counted block by block without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log1p, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.components import connected_components, in_cells
from rulestream.llm.vectors import codes, matrix, unit, usable
from rulestream.session import materialize

MISS = 1e-4
BLOCK = 1_024
#: Handing a vector to one more tree takes about as long as this many comparisons.
COPY_COST = 500
SAMPLE, MOST_PLANES = 50_000, 40


def trees_needed(threshold: float, planes: int) -> int:
    """Trees of so many planes that together miss a pair at the threshold with probability ``MISS`` at most."""
    together = (1 - acos(min(threshold, 1)) / pi) ** planes
    return 1 if together >= 1 - MISS else ceil(log(MISS) / log1p(-together))


def _placed(trees: int, planes: int):
    """One row for each vector and tree, with the vector's sides of the tree's planes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = unit(matrix(part.column("embedding")))
                for tree in range(trees):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("vec_id"), part.column("size"), pa.array(np.full(len(x), tree)), pa.array(codes(x, tree, planes))],
                        ["vec_id", "size", "tree", "code"],
                    )
    return run


def _groups(rows: DataFrame, trees: int, planes: int) -> DataFrame:
    return rows.select("vec_id", "size", "embedding").mapInArrow(_placed(trees, planes), "vec_id long, size int, tree long, code long")


def _best_planes(rows: DataFrame, threshold: float) -> int:
    """Planes a tree for the least work in all trees, judged by how a sample falls into groups."""
    n = rows.count()
    step = n // SAMPLE + 1
    sample = _groups(rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(step)) == 0), 1, 62).select("code").collect()
    code = np.array([r[0] for r in sample], np.int64)

    def work(planes: int) -> int:
        _, many = np.unique(code >> (62 - planes), return_counts=True)
        return trees_needed(threshold, planes) * (step**2 * int((many * (many - 1)).sum()) + COPY_COST * n)
    return min(range(MOST_PLANES + 1), key=work)


def _connect(threshold: float):
    """Pairs that connect what links between the two blocks of one cell connect; within one block if both are the same."""
    def run(table: pa.Table) -> pa.Table:
        ids, block = table.column("vec_id").to_numpy(), table.column("block").to_numpy()
        x, first = unit(matrix(table.column("embedding"))), block == table.column("i")[0].as_py()
        one, other = np.flatnonzero(first), np.flatnonzero(first if first.all() else ~first)
        linked = _cosines(x[one], x[other], threshold)
        one, other, linked = one[some := linked.any(axis=1)], other[same := linked.any(axis=0)], linked[some][:, same]
        least, before = np.arange(len(ids)), None
        while len(one) and not np.array_equal(least, before):
            before = least.copy()
            least[one] = np.minimum(least[one], np.where(linked, least[other], len(ids)).min(axis=1))
            least[other] = np.minimum(least[other], np.where(linked, least[one][:, None], len(ids)).min(axis=0))
        moved = np.flatnonzero(least != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[least[moved]]})
    return run


def connections(rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` that connect the same vectors as all links do."""
    planes = _best_planes(rows, threshold)
    placed = _groups(rows, trees_needed(threshold, planes), planes).select("vec_id", F.struct("size", "tree", "code").alias("key"))
    placed = materialize(placed, "hash-groups")
    sizes = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    placed = placed.join(sizes.select("key", F.expr(f"cast(ceil(n / {BLOCK}) as int)").alias("blocks")), "key")
    vectors = rows.select("vec_id", "embedding")

    def compared(cells: DataFrame) -> DataFrame:
        whole = cells.select("vec_id", "key", "block", "i", "j").join(vectors, "vec_id")
        return materialize(whole.groupBy("key", "i", "j").applyInArrow(_connect(threshold), "a long, b long"), "links")

    block = F.expr("cast(pmod(xxhash64(vec_id, key.tree), blocks) as int)")
    near = compared(placed.withColumn("block", block).withColumn("i", F.col("block")).withColumn("j", F.col("block")))
    found = connected_components(near)
    large = placed.where("blocks > 1").join(found, placed.vec_id == found.id, "left").select(
        "vec_id", "key", F.coalesce("component_id", "vec_id").alias("component")
    )
    return near.unionByName(compared(in_cells(materialize(large, "large-groups"), "vec_id", BLOCK)))


def _count_links(threshold: float):
    """Links between the two blocks of one cell; within one block if both are the same."""
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        x, block = matrix(table.column("embedding")), table.column("block").to_numpy()
        x, total = unit(x), np.zeros(len(ids), np.int64)
        first = block == block.min()
        sides = [(first, first)] if first.all() else [(first, ~first), (~first, first)]
        for one, other in sides:
            linked = _cosines(x[one], x[other], threshold)
            if one is other:
                np.fill_diagonal(linked, False)
            total[one] += linked @ copies[other]
        return pa.table({"vec_id": ids, "links": total})
    return run


def _cosines(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs reach the threshold; pairs within rounding of it are summed again in a fixed order."""
    near = x @ y.T
    linked = near >= threshold
    for i, j in zip(*np.nonzero(np.abs(near - threshold) < 1e-12)):
        linked[i, j] = (x[i] * y[j]).sum() >= threshold
    return linked


def linked_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Group vectors whose cosine is ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable by links) and
    ``kept`` (it is that vector).  Null, zero and non-finite vectors link with
    nothing, nor do vectors of different sizes.  Equal vectors are compared
    once.  Rows that repeat a vec_id are one vector; rows without one are kept,
    with a null component.
    """
    every = materialize(usable(vectors), "vectors")
    rows = materialize(
        every.groupBy("embedding", "size").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    groups = connected_components(connections(rows, threshold))
    members = rows.join(groups, rows.vec_id == groups.id)
    blocks = members.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "component_id").withColumn("block", F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)"))
    cells = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "vec_id", "embedding", "copies", "component_id", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    partial = cells.groupBy("component_id", "i", "j").applyInArrow(_count_links(threshold), "vec_id long, links long")
    counted = materialize(partial.groupBy("vec_id").agg(F.sum("links").alias("links")), "link-counts")
    group_of = rows.join(counted, "vec_id", "left").join(groups, rows.vec_id == groups.id, "left").select(
        "embedding", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    placed = every.join(group_of, "embedding").select(
        "vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return vectors.select("vec_id").join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.expr("component_id = vec_id"), F.lit(True)).alias("kept"),
    )
