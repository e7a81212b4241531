"""Connected components of a graph given as an edge table, and what may still connect them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has an edge: columns ``id``, ``component_id``.

    ``edges`` has long columns ``a`` and ``b``.  Alternates two steps until
    nothing changes: each id hands its larger neighbours, then its smaller
    ones, over to the smallest id it knows.  The edge count never grows and
    the rounds are logarithmic in the length of the longest chain.  Minima are
    pre-aggregated and joined back, so a hub is never gathered in one task;
    every round is written as a table, which cuts the lineage.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, state = materialize(now, "edges"), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        now = materialize(smaller.where("a <> b").distinct(), "edges")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.groupBy("a").agg(F.min("b").alias("component_id")).withColumnRenamed("a", "id").unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )


def in_cells(members: DataFrame, member: str, most: int, weight: str = "1") -> DataFrame:
    """Pairs of blocks with a ``weight`` of about ``most`` in which members of one key but different components all meet.

    ``members`` has the columns ``key``, ``component`` and ``member``.  Each row
    is repeated for every cell it belongs to, with the cell's blocks ``i`` and
    ``j`` and its own ``block``.  The largest component of a key has blocks of
    its own, which never meet each other; keys of one component have no cells.
    """
    counts = members.groupBy("key", "component").agg(F.expr(f"sum({weight})").alias("n"))
    keys = counts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n").select(
        "key", F.col("main.component").alias("main"),
        F.expr(f"cast(ceil((n - main.n) / {most}) as int)").alias("others"), F.expr(f"cast(ceil(main.n / {most}) as int)").alias("mains"),
    )
    own = f"if(component = main, others + pmod(xxhash64({member}), mains), pmod(xxhash64({member}), others))"
    placed = members.join(keys, "key").withColumn("block", F.expr(f"cast({own} as int)"))
    met = placed.withColumn("met", F.explode(F.expr("sequence(0, if(component = main, others, others + mains) - 1)")))
    return met.withColumn("i", F.least("block", "met")).withColumn("j", F.greatest("block", "met")).drop("main", "others", "mains", "met")
