"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

A short word is held as an array of part boundaries beside an array with the
merge rank of each part and its successor.  The smallest rank is looked up by
scanning, its boundary deleted, and the two neighbouring ranks refreshed, until
nothing merges.  Words repeat a lot, so each Python worker remembers the words
it has encoded lately.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rulestream.llm.words import in_small_batches

REMEMBERED_WORDS = 150_000
NO_MERGE = 1 << 60
SHORT_WORD = 100
_BATCH_BYTES = 8 << 20
#: Control characters that Python's ``split`` takes for white space and Unicode doesn't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def read_definition(path: str | None = None) -> str:
    """Text of the tokenizer file, read once on the driver and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


def _remember(known: dict[str, bytes], word: str, ids: bytes) -> bytes:
    if len(word) < 64:
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        known[word] = ids
    return ids


class Codec:
    """Encoder and decoder for word-level byte-pair vocabularies: lower-cased, white space dropped, ends of words marked."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.at_special = regex.compile("(%s)" % "|".join(map(regex.escape, self.special))) if self.special else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def merge(self, parts: list[str]) -> list[str]:
        """Merge the parts of one word by rank, smallest first and leftmost among equals."""
        if len(parts) > SHORT_WORD:
            return self.merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_MERGE)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[str]) -> list[str]:
        """The same merges with the ranks in a heap, since scanning a long word for each merge takes too long."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j < 0 or self.ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (r := self.ranks.get((parts[k], parts[after[k]]))) is not None:
                    heapq.heappush(heap, (r, k))
        return [p for p in parts if p]

    def word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        parts = [self.letters[b] for b in word.encode("utf-8")]
        parts[-1] += self.suffix
        return b"".join([self.ids[p].to_bytes(4, "little") for p in self.merge(parts)])

    def _run(self, run: str) -> bytes:
        """Ids of a run of characters without white space."""
        out = []
        for piece in self.at_special.split(run) if self.at_special else (run,):
            if piece in self.special:
                out.append(self.special[piece].to_bytes(4, "little"))
                continue
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            for word in self.words.findall(piece.lower()):
                ids = self.known.get(word)
                out.append(_remember(self.known, word, self.word(word)) if ids is None else ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; no token spans white space."""
        runs = regex.split(r"\p{White_Space}+", text) if _SEPARATORS.search(text) else text.split()
        get, runs_known = self.runs.get, self.runs
        return b"".join([get(run) or _remember(runs_known, run, self._run(run)) for run in runs])

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def _batched(columns: Iterator[tuple], size) -> Iterator[list[tuple]]:
    """Rows in lists of about ``_BATCH_BYTES``, so long texts don't pile up in one output batch."""
    held, n = [], 0
    for row in columns:
        held.append(row)
        n += size(row)
        if n > _BATCH_BYTES:
            yield held
            held, n = [], 0
    if held:
        yield held


def encoded(docs: DataFrame, definition: str, place: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    ``place`` names a column of long integers to hand on with each text.

    Null and empty texts have no tokens.  The strings of special tokens are
    recognised in texts.  Repeated rows and null ids are encoded like others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(definition).encode
        for batch in batches:
            rows, done = ((i, encode(t.as_py() or "")) for i, t in zip(batch.column("doc_id"), batch.column("text"))), 0
            for part in _batched(rows, lambda r: len(r[1])):
                ids = [b for _, b in part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.as_py() for i, _ in part], pa.int64()), pa.array([len(b) // 4 for b in ids], pa.int64()),
                     pa.array(ids, pa.binary()), *(batch.column(c).slice(done, len(part)) for c in more)], ["doc_id", "n_tokens", "ids", *more],
                )
                done += len(part)
    more = [place] if place else []
    return in_small_batches(docs).select("doc_id", "text", *more).mapInArrow(
        run, ", ".join(["doc_id long, n_tokens long, ids binary", *(f"{c} long" for c in more)])
    )


def decoded(tokens: DataFrame, definition: str) -> DataFrame:
    """The result of ``encoded`` with one more column, ``decoded``: the text its ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(definition).decode
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                texts = [decode(b) for b in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])
    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
