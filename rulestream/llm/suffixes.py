"""Suffix arrays by two-stage sorting, and the repeats they show."""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF  # never part of UTF-8 text


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``data``, in the order of their first ``depth`` bytes at least.

    Only suffixes smaller than their successor are sorted directly.  All others
    follow from a scan over the buckets of equal first bytes: what stands before
    the next smallest suffix is the next smallest in its own bucket.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    at = np.where(step != 0, np.arange(n), n - 1)
    rising = step[np.minimum.accumulate(at[::-1])[::-1]] > 0
    raw = data.tobytes()
    direct = np.array(sorted(np.flatnonzero(rising).tolist(), key=lambda p: raw[p : p + depth]), np.int64)

    bounds = np.searchsorted(data[direct], np.arange(257))
    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    falling[data[-1]].append(np.array([n - 1]))
    out = []

    def induce(bucket: int, sorted_part: np.ndarray) -> np.ndarray:
        """File the suffixes that start one byte earlier; returns those of the same bucket."""
        before = sorted_part[sorted_part > 0] - 1
        before = before[~rising[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        same = before[:0]
        for part in np.split(before, cuts) if len(before) else []:
            if data[part[0]] == bucket:
                same = part
            else:
                falling[data[part[0]]].append(part)
        return same

    for bucket in range(256):
        wave = np.concatenate([direct[:0], *falling[bucket]])
        while len(wave):
            out.append(wave)
            wave = induce(bucket, wave)
        part = direct[bounds[bucket] : bounds[bucket + 1]]
        out.append(part)
        induce(bucket, part)
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in the order, in whole 8-byte words up to ``most``."""
    padded = np.concatenate([data, np.zeros(most + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(np.uint64).ravel()
    length = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for k in range(0, most, 8):
        alive = alive[words[order[alive] + k] == words[order[alive - 1] + k]]
        length[alive] = k + 8
    return length


def repeated_starts(data: np.ndarray, width: int) -> np.ndarray:
    """For each position, whether its ``width`` bytes also start elsewhere in ``data`` (``width`` is a multiple of 8).

    Strings that hold the separator don't count.
    """
    order = suffix_order(data, width)
    long = common_prefixes(data, order, width) >= width
    found = np.zeros(len(data), bool)
    found[order[long]] = True
    found[order[np.flatnonzero(long) - 1]] = True
    breaks = np.concatenate([np.flatnonzero(data == SEPARATOR), [len(data)]])
    positions = np.arange(len(data))
    return found & (positions + width <= breaks[np.searchsorted(breaks, positions)])
