"""What the vector operations share: usable vectors, and random-hyperplane codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """One ``vec_id``, ``embedding`` (doubles) and ``size`` per id, without null, zero or non-finite vectors.

    Of rows that repeat an id with different vectors, the greatest counts.
    """
    finite = "forall(embedding, x -> coalesce(not isnan(x) and abs(x) < double('inf'), false)) and exists(embedding, x -> x <> 0)"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return (
        rows.where("vec_id is not null and embedding is not null").where(finite)
        .groupBy("vec_id").agg(F.max("embedding").alias("embedding")).withColumn("size", F.size("embedding"))
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as the rows of an array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def codes(x: np.ndarray, tree: int, bits: int = 62) -> np.ndarray:
    """Sides of ``bits`` random hyperplanes as one integer per row, first plane highest; each tree has its own planes."""
    planes = np.random.default_rng([5, tree]).standard_normal((x.shape[1], bits))
    return (x @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)[::-1])
