"""Removing long strings that occur more than once in a corpus, by suffix arrays.

One suffix array of everything can't be built in parts, but every ``WIDTH``-byte
window can be sent where its equals go: to the smallest hash among its
``ANCHOR``-byte strings, its anchor.  Neighbouring windows mostly share their
anchor and travel as one segment.  Anchors that occur once are dropped, equal
segments are counted before they travel, and the rest are sorted group by group
to find the windows that occur again.
"""

from __future__ import annotations

from collections.abc import Iterator


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rulestream.llm.suffixes import SEPARATOR, repeated_starts
from rulestream.llm.words import chunks, in_small_batches, mix
from rulestream.session import materialize

WIDTH, ANCHOR = 400, 32
SORTED_BYTES = 1 << 19
MOST_SEGMENTS = 4_096

_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)


def _rolling(data: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes from each position; ``n`` is a power of two."""
    h, k = _VALUES[data], 1
    while k < n:
        h = h[:-k] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) + (h[k:] ^ (h[k:] >> np.uint64(29)))
        k *= 2
    return mix(h)


def _least(x: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each ``n`` consecutive values."""
    k = 1
    while 2 * k <= n:
        x, k = np.minimum(x[:-k], x[k:]), 2 * k
    return np.minimum(x[: len(x) - (n - k)], x[n - k :]) if k < n else x


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: where they start in their text, and a hash of the text they cover."""
    place = np.uint64((1 << 24) - 1)
    for batch in batches:
        for first, texts in chunks(batch.column("text")):
            data = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum([len(t) for t in texts])
            if len(data) < WIDTH:
                continue
            h = _rolling(data, ANCHOR)
            parts = []
            for lo in range(0, len(data) - WIDTH + 1, 1 << 23):
                some = h[lo : lo + (1 << 23) + WIDTH - ANCHOR]
                parts.append(lo + (_least(some & ~place | np.arange(len(some), dtype=np.uint64), WIDTH - ANCHOR + 1) & place).astype(np.int64))
            anchor = np.concatenate(parts)
            text = np.searchsorted(ends, np.arange(len(anchor)), side="right")
            inside = np.arange(len(anchor)) + WIDTH <= ends[text]
            starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
            windows = np.diff(np.r_[starts, len(anchor)])
            starts, windows = starts[inside[starts]], windows[inside[starts]]
            raw = data.tobytes()
            content = [xxh3_64_intdigest(raw[s : s + w + WIDTH - 1]) - (1 << 63) for s, w in zip(starts.tolist(), windows.tolist())]
            own = text[starts]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).take(pa.array(first + own)) for c in ("doc_id", "text_key")), pa.array(starts - np.r_[0, ends][own]), pa.array(windows),
                pa.array(h[anchor[starts]].view(np.int64)), pa.array(anchor[starts] - starts), pa.array(content, pa.int64()),
            ], ["doc_id", "text_key", "start", "windows", "anchor", "shift", "content"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text."""
    for batch in batches:
        for text, group in zip(batch.column("text").to_pylist(), batch.column("segments").to_pylist()):
            raw = text.encode("utf-8", "surrogatepass")
            rows = [(s["anchor"], s["content"], s["shift"], s["n"], raw[s["start"] : s["start"] + s["windows"] + WIDTH - 1]) for s in group]
            for lo in range(0, len(rows), 4096):
                anchor, content, shift, n, piece = zip(*rows[lo : lo + 4096])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(content), pa.array(shift), pa.array(n), pa.array(piece, pa.binary())],
                    ["anchor", "content", "shift", "n", "piece"],
                )


def _promising(anchors: np.ndarray, shifts: np.ndarray, data: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Parts of the segments that can hold a repeated window.

    Segments of one anchor are aligned at it.  Cut into ``ANCHOR``-byte blocks
    from there, equal windows cover equal blocks at equal places, so only runs
    of blocks that all occur in another segment need sorting.
    """
    begins = np.r_[0, ends[:-1]]
    head = shifts % ANCHOR
    count = np.maximum((ends - begins - head) // ANCHOR, 0)
    own = np.repeat(np.arange(len(ends)), count)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
    at = begins[own] + head[own] + nth * ANCHOR
    place = (nth - shifts[own] // ANCHOR).astype(np.uint64)
    key = mix(_rolling(data, ANCHOR)[at] ^ mix(anchors[own].view(np.uint64) + place))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (again[1:] != again[:-1]), True]) if len(own) else np.zeros(1, int)
    least = (WIDTH - ANCHOR + 1) // ANCHOR
    return [
        (max(int(begins[own[a]]), int(at[a]) - ANCHOR + 1), min(int(ends[own[a]]), int(at[b - 1]) + 2 * ANCHOR - 1))
        for a, b in zip(edges, edges[1:]) if again[a] and b - a >= least
    ]


def _sorted_groups(rows: list[tuple]) -> pa.RecordBatch:
    """Windows that occur again within whole anchor groups, as runs of window numbers of each segment."""
    anchors, content, shifts, n, pieces = zip(*rows)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    repeated = np.zeros(len(data) + 1, bool)
    spans = _promising(np.array(anchors), np.array(shifts), data, ends)
    if spans:
        gap = np.array([SEPARATOR], np.uint8)
        found = repeated_starts(np.concatenate([x for a, b in spans for x in (data[a:b], gap)]), WIDTH)
        at = 0
        for a, b in spans:
            repeated[a:b] |= found[at : at + b - a]
            at += b - a + 1
    for count, end, piece in zip(n, ends, pieces):
        if count > 1:
            repeated[end - len(piece) : end - WIDTH + 1] = True
    turns = np.flatnonzero(np.diff(repeated, prepend=False))
    first, last = turns[::2], turns[1::2]
    own = np.searchsorted(ends, first, side="right")
    begins = np.r_[0, ends[:-1]][own]
    pick = lambda values: pa.array(np.array(values)[own])
    return pa.RecordBatch.from_arrays(
        [pick(anchors), pick(content), pa.array(first - begins), pa.array(last - begins)], ["anchor", "content", "first", "last"]
    )


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather whole anchor groups, which come in order, up to ``SORTED_BYTES``, and sort them together."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "shift", "n", "piece"))):
            if size > SORTED_BYTES and row[0] != held[-1][0]:
                yield _sorted_groups(held)
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield _sorted_groups(held)


def _counted_windows(pieces: DataFrame) -> DataFrame:
    """The same as ``_sort`` for anchors with too many segments for one task: every window is counted on its own."""
    windows = pieces.select("anchor", "content", "n", "piece", F.explode(F.expr(f"sequence(1, length(piece) - {WIDTH - 1})")).alias("at"))
    text = F.expr(f"substring(piece, at, {WIDTH})")
    hashed = windows.select("anchor", "content", "n", (F.col("at") - 1).alias("first"), F.md5(text).alias("window"))
    again = hashed.groupBy("anchor", "window").agg(F.sum("n").alias("seen")).where("seen > 1")
    return hashed.join(again, ["anchor", "window"]).select("anchor", "content", "first", (F.col("first") + 1).alias("last"))


def _removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw = (text or "").encode("utf-8", "surrogatepass")
            merged: list[list[int]] = []
            for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            kept, at = [], 0
            for a, b in merged:
                kept.append(raw[at:a])
                at = b
            out.append((len(raw), merged, b"".join([*kept, raw[at:]])))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([n for n, _, _ in out]), pa.array([s for _, s, _ in out], pa.list_(pa.list_(pa.int64()))),
            pa.array([k for _, _, k in out], pa.binary()),
        ], ["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """Remove every byte covered by a ``WIDTH``-byte string that also starts anywhere else in the corpus.

    Texts are taken as UTF-8 bytes and strings never cross documents; repeats
    within one document count too.  Returns ``doc_id``, ``n_bytes``, ``removed``
    (maximal runs as [from, to) pairs) and ``kept`` (the remaining bytes) for
    every row.  All occurrences go, the first one too.  Null texts count as
    empty; repeated rows are documents of their own, so long ones lose all.
    """
    texts = in_small_batches(docs).select("doc_id", "text", F.xxhash64("text", F.octet_length("text")).alias("text_key"))
    source = texts.where(F.octet_length("text") >= WIDTH)
    runs = materialize(
        source.mapInArrow(_segments, "doc_id long, text_key long, start long, windows long, anchor long, shift long, content long"), "segments",
    )
    contents = runs.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "doc_id", "start", "windows", "shift")).alias("one")
    )
    anchors = contents.groupBy("anchor").agg(F.sum("n").alias("seen"), F.count("*").alias("different")).where("seen > 1")
    wanted = contents.join(anchors, "anchor").select(
        F.col("one.text_key").alias("text_key"), F.col("one.doc_id").alias("doc_id"),
        F.struct("anchor", "content", "n", "one.start", "one.windows", "one.shift").alias("segment"),
    )
    lists = wanted.groupBy("text_key", "doc_id").agg(F.collect_list("segment").alias("segments")).alias("l")
    listed = source.alias("t").join(lists, F.expr("t.text_key = l.text_key and t.doc_id <=> l.doc_id")).select("text", "segments")
    pieces = materialize(
        listed.mapInArrow(_cut, "anchor long, content long, shift long, n long, piece binary"), "pieces"
    )
    many = pieces.groupBy("anchor").count().where(F.col("count") > most_segments).select("anchor")
    schema = "anchor long, content long, first long, last long"
    few = pieces.join(many, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "content")
    repeated = few.mapInArrow(_sort, schema).unionByName(_counted_windows(pieces.join(many, "anchor", "left_semi")))
    span = F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + (WIDTH - 1)).alias("b"))
    spans = runs.join(repeated, ["anchor", "content"]).select("text_key", span.alias("span"))
    spans = spans.groupBy("text_key").agg(F.collect_set("span").alias("spans"))
    return texts.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _removal, "doc_id long, n_bytes long, removed array<array<bigint>>, kept binary"
    )
