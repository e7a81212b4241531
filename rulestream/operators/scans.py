"""Ordered scans that stay parallel when one key, or the whole stream, is hot.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task, and a window with no key sends the whole table to one task.  These
helpers instead range-partition the rows on (key, order): sampling balances the
ranges, so a key holding a third of all rows is cut into many contiguous
chunks.  Each chunk is scanned in its own task, and a small table with one row
per chunk carries what earlier chunks (or the next chunk) contribute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulestream.session import estimated_bytes, materialize, parallelism_for


# Rows per scan range are bounded by size: a range holds about this many bytes.
BYTES_PER_RANGE = 64 * 1024 * 1024


# Upper bound on ranges, so the per-range table stays small.
MAX_RANGES = 1_000_000


def _range_count(df: DataFrame, num_ranges: int | None) -> int:
    """Ranges of about BYTES_PER_RANGE each, by size alone: a large input gets as many as it needs.

    Without a size estimate, the session's shuffle partition count is used.
    """
    if num_ranges:
        return num_ranges
    if estimated_bytes(df) is None:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parallelism_for(df, BYTES_PER_RANGE, MAX_RANGES)


def _ranges(df: DataFrame, keys: list[str], order: list[str], n: int) -> DataFrame:
    """Cut the rows into ``n`` contiguous ranges of (keys, order), balanced by sampling.

    Range bounds are sampled anew whenever the partitioning is planned, so the
    rows are written with their range numbers before anything reads those.
    """
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_chunk", F.spark_partition_id())
    return materialize(ranged, "ordered-scan-ranges")


def _measured(df: DataFrame, num_ranges: int | None) -> tuple[DataFrame, int]:
    """``df`` and its range count.

    Estimates for joins can be far too high.  An input that may need several
    ranges is therefore written first, and counted by what was written.
    """
    n = _range_count(df, num_ranges)
    if n == 1:
        return df, n
    written = materialize(df, "ordered-scan-input")
    return written, _range_count(written, num_ranges)


def prefix_max(df: DataFrame, value: str, order: list[str], keys: list[str] | None = None,
               out: str = "prefix_max", num_ranges: int | None = None) -> DataFrame:
    """Adds ``out``: the greatest ``value`` over the strictly earlier rows of the same key.

    An input small enough for one range (by Catalyst's size estimate) is
    scanned with a plain window.
    """
    return _over_earlier(df, F.max, F.greatest, value, order, list(keys or []), out, num_ranges)


def prefix_sum(df: DataFrame, value: str, order: list[str], keys: list[str] | None = None,
               out: str = "prefix_sum", num_ranges: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the strictly earlier rows of the same key, 0 for the first.

    Small inputs are scanned as in :func:`prefix_max`.
    """
    zero = F.lit(0)

    def added(before: Column, within: Column) -> Column:
        return F.coalesce(before, zero) + F.coalesce(within, zero)
    return _over_earlier(df, F.sum, added, value, order, list(keys or []), out, num_ranges).withColumn(out, F.coalesce(out, zero))


def _over_earlier(df: DataFrame, total: Callable, joined: Callable, value: str, order: list[str], keys: list[str],
                  out: str, num_ranges: int | None) -> DataFrame:
    """``total`` of the earlier rows; ``joined`` puts that of earlier ranges and that within the range together."""
    df, n = _measured(df, num_ranges)
    if n == 1:
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, total(value).over(earlier))
    ranged = _ranges(df, keys, order, n)
    of_chunk = ranged.groupBy(*keys, "_chunk").agg(total(value).alias("_of_chunk"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = of_chunk.withColumn("_before", total("_of_chunk").over(earlier)).drop("_of_chunk")
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_in", total(value).over(within))
    return (
        scanned.join(before, [*keys, "_chunk"], "left")
        .withColumn(out, joined(F.col("_before"), F.col("_in")))
        .drop("_before", "_in", "_chunk")
    )


def next_value(df: DataFrame, value: str, order: list[str], keys: list[str] | None = None,
               out: str = "next_value", num_ranges: int | None = None) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same key in ``order``; NULL for the last.

    An input small enough for one range is scanned with a plain window.
    """
    keys = list(keys or [])
    df, n = _measured(df, num_ranges)
    if n == 1:
        return df.withColumn(out, F.lead(value).over(Window.partitionBy(*keys).orderBy(*order)))
    ranged = _ranges(df, keys, order, n)
    first = F.min_by(F.col(value), F.struct(*[F.col(c) for c in order]))
    chunk_first = ranged.groupBy(*keys, "_chunk").agg(first.alias("_chunk_first"))
    following = Window.partitionBy(*keys).orderBy("_chunk")
    after = chunk_first.withColumn("_after", F.lead("_chunk_first").over(following)).drop("_chunk_first")
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    scanned = ranged.withColumn("_in", F.lead(value).over(within))
    return (
        scanned.join(after, [*keys, "_chunk"], "left")
        .withColumn(out, F.coalesce(F.col("_in"), F.col("_after")))
        .drop("_after", "_in", "_chunk")
    )


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The row of each key that sorts first by ``order``, as a partial aggregate (no sort, no hot task)."""
    cols = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in cols])


def last_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The row of each key that sorts last by ``order``, as a partial aggregate."""
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in cols])
