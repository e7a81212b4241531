"""Words of many texts at once: positions and 64-bit hashes computed with numpy over one byte buffer.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased, so
multi-byte characters stay whole.  A word's hash is a polynomial over its bytes
taken from one running sum, which makes the hash of any prefix of a word as
cheap as that of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20
BATCH_ROWS = 1_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def list_column(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


class Words:
    """The words of some consecutive texts.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in the joined buffer.  ``gaps`` marks the bytes
    that separate words, the space among them; by default ASCII white space.
    """

    def __init__(self, texts: list[bytes], gaps: np.ndarray = _SPACE):
        joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        space = gaps[joined]
        change = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.start, self.end = change[::2], change[1::2]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        firsts = np.concatenate([[0], np.cumsum(lengths + 1)]) + 1
        self.bounds = np.searchsorted(self.start, firsts)
        up, self._down = _power_table(len(joined) + 1)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[joined] * up[: len(joined)])])

    def hashes(self) -> np.ndarray:
        return mix((self._sums[self.end] - self._sums[self.start]) * self._down[self.start])

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hashes of the first ``n_bytes`` bytes of each word, or of the whole word where it is shorter."""
        end = np.minimum(self.start + n_bytes, self.end)
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])

    def owner(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class Sequences:
    """Hashes of consecutive values, of any length, from one running polynomial sum."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power_table(len(values) + 1)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: len(values)])])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the values from each ``start`` up to its ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def in_small_batches(df: DataFrame) -> DataFrame:
    """Hand rows to Python ``BATCH_ROWS`` at a time from now on, so that long texts don't fill a worker's memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts (null: empty) into runs of about ``limit`` bytes: (index of the first, UTF-8 texts)."""
    first, size, held = 0, 0, []
    for i, raw in enumerate(texts.cast(pa.binary())):
        raw = raw.as_py() or b""
        if held and size + len(raw) > limit:
            yield first, held
            first, size, held = i, 0, []
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text as hashes.

    Returns (owner, hash), ordered by both.  A text with fewer words has its
    whole word sequence as one shingle; a text without words has none.
    """
    words = Words(texts)
    h, owner, bounds = words.hashes(), words.owner(), words.bounds
    counts = np.diff(bounds)
    rolled = np.zeros(len(h), np.uint64)
    for k in range(width):
        shifted = np.zeros(len(h), np.uint64)
        shifted[: len(h) - k] = h[k:]
        rolled = mix(rolled ^ shifted) + np.uint64(k + 1)
    at = np.arange(len(h))
    full = at + width <= bounds[1:][owner] if len(h) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < width))
    own = [owner[full], short]
    value = [rolled[full], np.array([_sequence_hash(h[bounds[i] : bounds[i + 1]]) for i in short], np.uint64)]
    own, value = np.concatenate(own), np.concatenate(value)
    order = np.lexsort((value, own))
    own, value = own[order], value[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (value[1:] != value[:-1])
    return own[new], value[new]


def _sequence_hash(h: np.ndarray) -> int:
    out = np.full(1, len(h), np.uint64)
    for x in h:
        out = mix(out ^ x)
    return int(out[0])
