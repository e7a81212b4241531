"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Each document's word shingles give a signature of ``LANES`` 16-bit MinHash
values.  Two sets of similarity ``s`` disagree in a lane with probability
``1 - s``, so the signatures of a pair worth linking are within a distance that
only ``MISS`` of such pairs exceed.  The lanes are cut into chunks, few enough
that a pair within that distance has a chunk with at most one differing lane.
Every chunk is therefore indexed once per lane with that lane left out, and two
signatures within the distance always share one of these keys.

Documents that share a key are first compared with the smallest document of
that key only.  What these links leave outside the key's largest group is then
compared with all its other documents, one block against another: first the
signatures, then the texts of the documents that are near another one.  All
links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.components import connected_components, in_cells
from rulestream.llm.vectors import matrix
from rulestream.llm.words import chunks, in_small_batches, list_column, mix, shingle_sets
from rulestream.session import materialize

#: More lanes make longer keys, so fewer documents that aren't near duplicates share one.
LANES = 64
MISS = 1e-4
#: Documents compared with each other in one task; a long document counts as one per ``SHINGLES`` more.
BLOCK, SHINGLES = 1_024, 1_000

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, LANES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature_distance(similarity: float) -> int:
    """Largest number of differing lanes to search: pairs of this similarity exceed it with probability ``MISS``."""
    beyond, d = 1.0, -1
    while beyond > MISS:
        d += 1
        beyond -= comb(LANES, d) * (1 - similarity) ** d * similarity ** (LANES - d)
    return d


def _chunk_bounds(distance: int) -> np.ndarray:
    """Lane bounds of the chunks: 2 x chunks > distance, so some chunk has at most one differing lane."""
    return np.linspace(0, LANES, distance // 2 + 2).astype(int)


def _signatures(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """MinHash lanes of each text's shingle set: the low 16 bits of the smallest value of each hash function."""
    out = np.zeros((n, LANES), np.uint64)
    if len(owner):
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        for k, seed in enumerate(_SEEDS):
            out[owner[first], k] = np.minimum.reduceat(values * seed, first)
    return mix(out) & np.uint64(0xFFFF)


def _index_keys(lanes: np.ndarray, distance: int) -> np.ndarray:
    """Keys of each signature: one per lane, over the other lanes of its chunk.  Their lowest bits are the lane left out."""
    bounds, keys = _chunk_bounds(distance), []
    for lo, hi in zip(bounds, bounds[1:]):
        for left_out in range(lo, hi):
            key = np.full(len(lanes), left_out + 1, np.uint64)
            for lane in range(lo, hi):
                if lane != left_out:
                    key = mix(key ^ (lanes[:, lane] + np.uint64(1)))
            keys.append(key // np.uint64(LANES) * np.uint64(LANES) + np.uint64(left_out))
    return np.stack(keys, axis=1).view(np.int64)


def _keys(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = _index_keys(matrix(batch.column("lanes")).view(np.uint16).astype(np.uint64), distance)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), list_column(keys)], ["doc_id", "keys"])
    return run


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                owner, values = shingle_sets(texts, width)
                n = len(texts)
                lanes = _signatures(owner, values, n)
                total = np.zeros(n, np.uint64)
                np.add.at(total, owner, values)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, n),
                    pa.array(np.bincount(owner, minlength=n)),
                    pa.array(total.view(np.int64)),
                    list_column(lanes.astype(np.uint16).view(np.int16)),
                ], ["doc_id", "n_shingles", "set_hash", "lanes"])
    return run


def _confirm(width: int, share: int):
    """Keep the pairs whose shingle sets have 100 * intersection >= share * union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 64):
                part = batch.slice(lo, 64)
                pairs = list(zip(part.column("text_a").to_pylist(), part.column("text_b").to_pylist()))
                number = {t: i for i, t in enumerate(dict.fromkeys(t for pair in pairs for t in pair))}
                owner, values = shingle_sets([t.encode("utf-8", "surrogatepass") for t in number], width)
                cut = np.searchsorted(owner, np.arange(len(number) + 1))
                keep = []
                for x, y in pairs:
                    x, y = (values[cut[number[t]] : cut[number[t] + 1]] for t in (x, y))
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= share * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep))
    return run


def _linked(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, share: int, distance: int) -> DataFrame:
    """The pairs of different ids whose signatures are within the distance and whose full sets are similar enough."""
    side = lambda c, of, value: of.select(F.col("doc_id").alias(c), F.col(value).alias(f"{value}_{c}"))
    near = (
        pairs.join(side("a", classes, "lanes"), "a").join(side("b", classes, "lanes"), "b")
        .where(f"size(filter(zip_with(lanes_a, lanes_b, (x, y) -> x <> y), d -> d)) <= {distance}")
        .select("a", "b")
    )
    both = near.join(side("a", texts, "text"), "a").join(side("b", texts, "text"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(width, share), "a long, b long")


def _first_slot(one: np.ndarray, others: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For one signature and each of some others, the first lane to leave out so that the rest of its chunk agrees."""
    differ = others != one
    count = np.add.reduceat(differ, bounds[:-1], axis=1, dtype=np.int64)
    chunk = (count <= 1).argmax(axis=1)
    lanes = np.arange(LANES)
    inside = (lanes >= bounds[chunk][:, None]) & (lanes < bounds[chunk + 1][:, None])
    odd_one = (differ & inside).argmax(axis=1)
    slot = np.where(count[np.arange(len(others)), chunk] == 1, odd_one, bounds[chunk])
    return np.where((count <= 1).any(axis=1), slot, -1)


def _near_rows(table: pa.Table, distance: int) -> list[tuple[int, np.ndarray]]:
    """Rows of a cell's first block, each with the near rows of the other block that are in other components.

    Two documents may share many keys; they are compared under the first only.
    """
    bounds, (i, j, key) = _chunk_bounds(distance), (table.column(c)[0].as_py() for c in ("i", "j", "key"))
    group, block, lanes = table.column("component").to_numpy(), table.column("block").to_numpy(), matrix(table.column("lanes"))
    others, wanted = np.flatnonzero(block == j), []
    for row in np.flatnonzero(block == i):
        here = others[others > row] if i == j else others
        near = here[(group[here] != group[row]) & ((lanes[here] != lanes[row]).sum(axis=1) <= distance)]
        near = near[_first_slot(lanes[row], lanes[near], bounds) == key % LANES] if len(near) else near
        if len(near):
            wanted.append((row, near))
    return wanted


def _with_near_rows(distance: int):
    """The documents of a cell that are near another one in it."""
    def run(table: pa.Table) -> pa.Table:
        used = [x for row, near in _near_rows(table, distance) for x in ([row], near)]
        return table.take(pa.array(np.unique(np.concatenate(used)) if used else [], pa.int64()))
    return run


def _compare_cell(width: int, share: int, distance: int):
    """Links between the two blocks of one cell."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, wanted = table.column("doc_id").to_numpy(), _near_rows(table, distance)
        links = []
        if wanted:
            used = np.unique(np.concatenate([x for i, near in wanted for x in ([i], near)]))
            parts = [(first, *shingle_sets(texts, width)) for first, texts in chunks(table.column("text").combine_chunks().take(pa.array(used)))]
            owner = np.concatenate([first + o for first, o, _ in parts])
            _, value = np.unique(np.concatenate([v for _, _, v in parts]), return_inverse=True)
            cut = np.searchsorted(owner, np.arange(len(used) + 1))
            size, hit = np.diff(cut), np.zeros(value.max(initial=0) + 1, np.int64)
            for i, near in wanted:
                x, y = np.searchsorted(used, i), np.searchsorted(used, near)
                hit[value[cut[x] : cut[x + 1]]] = 1
                places = np.repeat(cut[y] - np.r_[0, np.cumsum(size[y])[:-1]], size[y]) + np.arange(size[y].sum())
                both = np.bincount(np.repeat(np.arange(len(y)), size[y]), hit[value[places]], len(y))
                hit[value[cut[x] : cut[x + 1]]] = 0
                links += [(ids[i], ids[j]) for j in near[100 * both >= share * (size[x] + size[y] - both)]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _across(placed: DataFrame, texts: DataFrame, width: int, share: int, distance: int) -> DataFrame:
    """Links between documents of one key that are still in different groups."""
    cells = in_cells(placed, "doc_id", BLOCK, f"1 + n_shingles div {SHINGLES}").drop("n_shingles")
    near = materialize(cells.groupBy("key", "i", "j").applyInArrow(_with_near_rows(distance), cells.schema), "near")
    return near.join(texts, "doc_id").groupBy("key", "i", "j").applyInArrow(_compare_cell(width, share, distance), "a long, b long")


def _apart(index: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """The members of keys that the links so far leave in several groups: ``key``, ``component`` and the document's columns."""
    groups = connected_components(links)
    placed = index.join(groups, index.doc_id == groups.id, "left").select(
        "key", "doc_id", F.coalesce("component_id", "doc_id").alias("component")
    )
    several = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return materialize(placed.join(several, "key", "left_semi").join(classes, "doc_id"), "apart")


def near_duplicates(docs: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``share`` percent or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable by links) and ``kept`` (it is that document).

    A text with fewer than ``width`` words counts as one shingle.  Null, empty
    and white-space texts have no shingles and link with nothing.  Rows that
    repeat a doc_id are one document, linked if any of its texts is.  Rows
    without a doc_id are kept, with a null component.
    """
    distance = signature_distance(share / 100)
    texts = in_small_batches(docs).select("doc_id", "text")
    described = materialize(
        texts.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_hash long, lanes array<smallint>"), "signatures"
    )
    sets = described.where("n_shingles > 0 and doc_id is not null")
    first = sets.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    same = sets.select("doc_id", "set_hash").join(first, "set_hash").where("doc_id <> first_id")
    same = same.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    classes = materialize(
        sets.join(first, [sets.set_hash == first.set_hash, sets.doc_id == first.first_id], "left_semi")
        .select("doc_id", "lanes", "n_shingles"), "classes",
    )
    held = texts.where("text is not null")

    keyed = classes.select("doc_id", "lanes").mapInArrow(_keys(distance), "doc_id long, keys array<bigint>")
    index = keyed.select("doc_id", F.explode("keys").alias("key"))
    shared = index.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    index = materialize(index.join(shared.select("key", "pivot"), "key"), "shared-keys")
    stars = index.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    links = materialize(_linked(stars, classes, held, width, share, distance), "links")

    more = materialize(_across(_apart(index, classes, links), held, width, share, distance), "links")
    found = connected_components(links.unionByName(more).unionByName(same))
    return (
        described.join(found, described.doc_id == found.id, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))
    )
