"""Sources interleaved at target weights by Pfair scheduling.

A source's documents are cut into blocks of about equal size.  With weight
``w``, its block ``j`` (from 1) may not run before slot ``floor((j - 1) / w)``
and must run before slot ``ceil(j / w)``.  Each slot goes to the released block
with the earliest deadline, so at any point of the sequence every source is
less than one block away from its share.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BLOCKS = 100_000
LEAST_BLOCK_BYTES = 64_000
DENOMINATOR = 1_000_000


def shares(weights: dict[str | None, float]) -> dict[str | None, Fraction]:
    """Weights as exact fractions that add up to one."""
    whole = {s: max(1, round(w / sum(weights.values()) * DENOMINATOR)) for s, w in weights.items()}
    return {s: Fraction(n, sum(whole.values())) for s, n in whole.items()}


def schedule(blocks: dict[str | None, int], weights: dict[str | None, float]) -> list[tuple[str | None, int, int, int]]:
    """(source, block, release, deadline) in slot order; every block of every source once.

    When a source has no blocks left, the others share its weight in
    proportion, and a new window of releases and deadlines starts there.
    """
    left, out = {s: n for s, n in blocks.items() if n > 0}, []
    done = dict.fromkeys(left, 0)
    order = {s: i for i, s in enumerate(sorted(left, key=lambda s: (s is None, s or "")))}
    while left:
        share, start = shares({s: weights[s] for s in left}), len(out)
        ready: list = []
        waiting = [(0, order[s], s, 1) for s in left]
        heapq.heapify(waiting)
        ended = False
        while not ended:
            now = len(out) - start
            while waiting and waiting[0][0] <= now:
                release, i, s, j = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-j // share[s]), i, s, j, release))
            deadline, i, s, j, release = heapq.heappop(ready)
            out.append((s, done[s], start + release, start + deadline))
            done[s] += 1
            left[s] -= 1
            ended = left[s] == 0
            heapq.heappush(waiting, (j // share[s], i, s, j + 1))
        left = {s: n for s, n in left.items() if n}
    return out


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7) -> DataFrame:
    """``docs`` with ``block``, ``release``, ``deadline`` and ``slot`` of each document's block.

    ``weights`` gives each source's target share; sources without one get the
    smallest weight given.  Without ``weights``, a source weighs its bytes to
    the power ``flatten``, which favours small sources early on.  No document
    is dropped or repeated.  Only one row per source reaches the driver, and
    blocks grow with the data so that about ``MOST_BLOCKS`` are scheduled.

    Columns of ``docs`` with one of the new names are replaced.
    A null source is a source of its own.  Null and empty texts count one byte.
    Repeated rows fall into one block.
    """
    spark = docs.sparkSession
    docs = docs.drop("block", "release", "deadline", "slot")
    size = F.greatest(F.coalesce(F.octet_length("text"), F.lit(1)), F.lit(1))
    totals = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(size)).collect()}
    block_bytes = max(LEAST_BLOCK_BYTES, sum(totals.values()) // MOST_BLOCKS)
    counts = {s: max(1, round(n / block_bytes)) for s, n in totals.items()}
    if weights is None:
        weights = {s: n**flatten for s, n in totals.items()}
    else:
        weights = {s: weights.get(s, min(weights.values())) for s in totals}
    slots = [(s, b, r, d, i) for i, (s, b, r, d) in enumerate(schedule(counts, weights))]
    plan = spark.createDataFrame(slots, "source string, block int, release long, deadline long, slot long")
    sizes = spark.createDataFrame(list(counts.items()), "source string, blocks int")
    named = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), F.xxhash64("doc_id", "text").alias("place"))
    dealt = (
        named.alias("d").join(F.broadcast(sizes).alias("n"), F.expr("d.source <=> n.source"))
        .select("row", F.col("d.source").alias("source"), F.expr("cast(pmod(place, blocks) as int)").alias("block"))
    )
    return (
        dealt.alias("d").join(F.broadcast(plan).alias("p"), F.expr("d.source <=> p.source and d.block = p.block"))
        .select("row.*", "p.block", "p.release", "p.deadline", "p.slot")
    )


def in_order(docs: DataFrame) -> DataFrame:
    """Scheduled documents sorted by slot, and shuffled within a slot, over ranges of slots of about equal size."""
    return docs.withColumn("_place", F.xxhash64("doc_id")).repartitionByRange("slot", "_place").sortWithinPartitions("slot", "_place").drop("_place")
