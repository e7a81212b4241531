"""Phrases that occur more often than their words would meet by chance, mined by Rabin-Karp fingerprints.

One running polynomial sum gives the fingerprint of any run of words, so all
phrases of a text are hashed with a few array operations.  Tasks add up equal
fingerprints before they are shuffled.  A phrase can only be frequent if its words are,
and a long one only if its word pairs are: each pass over the texts leaves out
what the one before ruled out, by a bitmap of the frequent fingerprints.  Only
phrases that may be frequent are then written out and counted as text, so that
phrases of one fingerprint are never mixed up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rulestream.llm.words import Sequences, Words, chunks, in_small_batches, mix
from rulestream.session import materialize

LONGEST = 5
CHUNK_BYTES = 1 << 21
HELD = 1 << 21
#: Size of the bitmap of frequent fingerprints: so many bits each, within these bounds (at most 128 MB).
BITS_EACH, LEAST_BITS, MOST_BITS = 32, 20, 30
NO_LANGUAGE = "und"

_MARKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAPS = _MARKS | np.isin(np.arange(256), list(b" \t"))
_TO_SPACES = bytes(32 if gap else b + 32 if 65 <= b <= 90 else b for b, gap in enumerate(_GAPS))


class Frequent:
    """Which fingerprints of one kind may be frequent: none that is, is left out."""

    def __init__(self, bits: int, blocks: dict[int, bytes]):
        self.mask = np.uint64((1 << bits) - 1)
        self.map = np.zeros((1 << bits) // 8, np.uint8)
        for at, block in blocks.items():
            self.map[at * 4096 : at * 4096 + len(block)] = np.frombuffer(block, np.uint8)

    def having(self, prints: np.ndarray) -> np.ndarray:
        slot = (prints & self.mask).astype(np.int64)
        return self.map[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def frequent_prints(counted: DataFrame, least: int) -> Frequent:
    """The fingerprints that occur ``least`` times, as a bitmap put together from blocks of 4 kB."""
    often = materialize(counted.where(F.col("n") >= least).select("print"), "frequent-fingerprints")
    bits = int(np.clip(np.ceil(np.log2(BITS_EACH * (often.count() + 1))), LEAST_BITS, MOST_BITS))
    slot = F.expr(f"(print & {(1 << bits) - 1}L) + 1")  # the bitmap functions count from 1
    blocks = often.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("block"))
    return Frequent(bits, {r["at"] - 1: bytes(r["block"]) for r in blocks.toLocalIterator()})


class Phrases:
    """Fingerprints of all phrases of some texts; phrases stay within a piece between punctuation marks."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        words = Words(texts, _GAPS)
        joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        self.owner = words.owner()
        self.piece = np.searchsorted(np.flatnonzero(_MARKS[joined]), words.start) + self.owner
        salts = np.array([xxh3_64_intdigest(lang.encode("utf-8", "replace")) for lang in languages], np.uint64)
        self._salt, self._sequences = salts[self.owner], Sequences(words.hashes())

    def prints(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``length`` words start, and their fingerprints, which differ by language."""
        at = np.arange(max(len(self.piece) - length + 1, 0))
        at = at[self.piece[at] == self.piece[at + length - 1]]
        return at, mix(self._sequences.between(at, at + length) ^ self._salt[at])

    def promising(self, length: int, known: dict[int, Frequent]) -> tuple[np.ndarray, np.ndarray]:
        """The same, without the phrases whose parts aren't frequent; ``known`` tells that of some lengths."""
        at, prints = self.prints(length)
        if length in known:
            often = known[length].having(prints)
            return at[often], prints[often]
        if known:
            part = max(known)
            ok = np.zeros(len(self.piece) + 1, bool)
            ok[self.promising(part, known)[0]] = True
            often = np.logical_and.reduce([ok[at + i] for i in range(length - part + 1)])
            at, prints = at[often], prints[often]
        return at, prints


def _columns(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[str]]]:
    for first, texts in chunks(batch.column("text"), CHUNK_BYTES):
        yield texts, batch.column("lang").slice(first, len(texts)).to_pylist()


def count_prints(docs: DataFrame, lengths: tuple[int, ...], known: dict[int, Frequent]) -> DataFrame:
    """``print`` and ``n`` for phrases of the given lengths; each task adds up equal ones first."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added() -> pa.RecordBatch:
            prints, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n)], ["print", "n"])

        for batch in batches:
            for texts, languages in _columns(batch):
                phrases = Phrases(texts, languages)
                for length in lengths:
                    held.append(phrases.promising(length, shared.value)[1])
                    size += len(held[-1])
                if size > HELD:
                    yield added()
                    held, size = [], 0
        if held:
            yield added()

    return docs.mapInArrow(run, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))


def written_out(docs: DataFrame, known: dict[int, Frequent]) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of the phrases that may be frequent; zero words stand for all words of a language.

    Occurrences with one fingerprint are compared word by word with the first of
    them; those that differ are written out on their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, languages in _columns(batch):
                phrases = Phrases(texts, languages)
                words = b" ".join(texts).translate(_TO_SPACES).split()
                numbers: dict[bytes, int] = {}
                ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
                totals = np.bincount(phrases.owner, minlength=len(texts))
                rows = [(languages, [0] * len(texts), [b""] * len(texts), totals)]
                for length in range(1, LONGEST + 1):
                    at, prints = phrases.promising(length, shared.value)
                    _, first, group = np.unique(prints, return_index=True, return_inverse=True)
                    same = np.ones(len(at), bool)
                    for i in range(length):
                        same &= ids[at + i] == ids[at[first][group] + i]
                    starts = np.r_[at[first], at[~same]]
                    n = np.r_[np.bincount(group, same, len(first)).astype(np.int64), np.ones(len(starts) - len(first), np.int64)]
                    texts_of = [b" ".join(words[i : i + length]) for i in starts.tolist()]
                    rows.append(([languages[i] for i in phrases.owner[starts].tolist()], [length] * len(starts), texts_of, n))
                for lang, length, phrase, n in rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lang, pa.string()), pa.array(length, pa.int32()), pa.array(phrase, pa.binary()), pa.array(n, pa.int64())],
                        ["lang", "words", "phrase", "n"],
                    )

    found = docs.mapInArrow(run, "lang string, words int, phrase binary, n long")
    return found.groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """All phrases of 1 to ``LONGEST`` words that occur ``least`` times in their language, with their exact counts ``n``.

    A row of zero words per language counts all its words.  Languages are told
    by ``lang`` (null: ``und``); null and empty texts have no words, and
    repeated rows count again.
    """
    docs = in_small_batches(docs).select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    known: dict[int, Frequent] = {}
    known[1] = frequent_prints(count_prints(docs, (1,), known), least)
    known[2] = frequent_prints(count_prints(docs, (2,), known), least)
    longer = frequent_prints(count_prints(docs, tuple(range(3, LONGEST + 1)), known), least)
    known |= {length: longer for length in range(3, LONGEST + 1)}
    return materialize(written_out(docs, known).where((F.col("n") >= least) | (F.col("words") == 0)), "phrases")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language, by how far they exceed chance at their weakest cut.

    A phrase seen ``a`` times is cut in two parts seen ``l`` and ``r`` times, where
    1000 * a * n / (l * r) is lowest (n: all words of the language).  Phrases that
    occur only inside one longer phrase are left out.  Ties go by ``a``, then by phrase.
    """
    counts = frequent_phrases(docs, least)
    f = counts.where("words > 0").select("lang", "phrase", "n")
    split = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), split.alias("w"))
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("head"), F.expr("array_join(slice(w, k + 1, words), ' ')").alias("tail"),
    )
    total = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    scored = (
        cuts.join(f.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(f.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
        .join(F.broadcast(total), "lang")  # one row per language
        .withColumn("score", F.expr("(1000 * cast(a as decimal(18,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
    )
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    inner = phrases.where("words > 2").select("*", F.explode(F.expr("sequence(2, words - 1)")).alias("size")).select(
        "lang", "a", F.explode(F.expr("transform(sequence(1, words - size + 1), i -> array_join(slice(w, i, size), ' '))")).alias("phrase")
    )
    whole = weakest.select("lang", "phrase", "cut.*").join(inner, ["lang", "phrase", "a"], "left_anti")
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
