"""Grouping spelling variants: words one edit apart, found by composing word automata.

The words of a partition form an acceptor whose states are merged wherever the
same endings follow.  Composed with a transducer that makes one edit, and with
the acceptor again, it accepts exactly the pairs of words one edit apart; they are
followed from the partition's initial state.

Words that differ only beyond their first letters share the initial state those
letters lead to.  Words that differ within their first letters share all that
follows, and meet in a partition of their own.  Where too many words begin
alike, their partition starts a few letters deeper and the edits before it are found
in the second way, so no partition grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.words import Sequences, mix
from rulestream.session import materialize

#: Letters by which a partition's initial state goes deeper, and the words it may hold.
STEP, MOST_WORDS = 3, 50_000
BATCH_WORDS = 100_000
_CHAR = np.uint64(21)  # bits of a code point


def word_counts(docs: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters that has ``letters`` or more and occurs ``least`` times in all texts.

    Only A-Z are lower-cased.  Null and empty texts have no words; repeated rows count again.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{letters},}}"), F.lit(0))).alias("run"))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word")
    return runs.groupBy(word).agg(F.count("*").alias("n")).where(F.col("n") >= least)


class Acceptor:
    """Minimal acceptor of sorted words, with one initial state per group.

    ``arcs`` holds state and letter in one number, in order; ``to`` the next
    state; ``skip`` how many words of a state come before those of the arc, so
    that a path adds up to the rank of its word.
    """

    def __init__(self, words: list[str], group: np.ndarray):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        own = np.repeat(np.arange(len(words)), sizes + 1)
        start = (np.cumsum(sizes + 1) - sizes - 1)[own]
        at = np.arange(len(letters))
        running = Sequences(mix(letters + np.uint64(1)))
        before = running.between(start, at) ^ mix(group[own].astype(np.uint64) + np.uint64(1 << 40))
        after = running.between(at, start + sizes[own] + 1)
        # A prefix is one node, whose state is told by the set of endings that follow it.
        _, first, node = np.unique(before, return_index=True, return_inverse=True)
        order = np.argsort(node, kind="stable")
        endings = np.add.reduceat(after[order], np.r_[0, np.cumsum(np.bincount(node))[:-1]])
        _, sample, state = np.unique(endings, return_index=True, return_inverse=True)
        self.size = np.bincount(node)[sample]
        self.depth, self.word, self.state = (at - start)[first], own[first], state
        ends = at == start + sizes[own]
        self.final = np.zeros(len(sample), bool)
        self.final[state[node[ends]]] = True
        here = np.flatnonzero(~ends)
        self.arcs, pick = np.unique(state[node[here]].astype(np.uint64) << _CHAR | letters[here], return_index=True)
        self.to = state[node[here[pick] + 1]]
        owner = (self.arcs >> _CHAR).astype(np.int64)
        self.first = np.searchsorted(owner, np.arange(len(sample) + 1))
        passed = np.r_[0, np.cumsum(self.size[self.to])]
        self.skip = passed[:-1] - passed[self.first[owner]] + self.final[owner]

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs of the given states: (index into ``states``, arc)."""
        count = self.first[states + 1] - self.first[states]
        own = np.repeat(np.arange(len(states)), count)
        return own, np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + self.first[states][own]

    def pairs(self, lowest: np.ndarray, highest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs of words one edit apart whose first difference lies in [lowest, highest), given for each word."""
        here = np.flatnonzero((self.depth >= lowest[self.word]) & (self.depth < highest[self.word]))
        for part in np.array_split(here, len(here) // 200_000 + 1):
            yield from self._edited(self.state[part], self.word[part])

    def _edited(self, state: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        own, arc = self.leaving(state)
        # One letter for another: each arc with the later arcs of its state.
        later = self.first[state[own] + 1] - arc - 1
        one = np.repeat(np.arange(len(arc)), later)
        other = np.arange(len(one)) - np.repeat(np.cumsum(later) - later, later) + arc[one] + 1
        yield from self._common(self.to[arc[one]], self.to[other], rank[own[one]] + self.skip[arc[one]], rank[own[one]] + self.skip[other])
        # One letter more: what follows the arc against what follows its state, which must go on with another letter.
        yield from self._common(self.to[arc], state[own], rank[own] + self.skip[arc], rank[own], unlike=self.arcs[arc])

    def _common(self, p: np.ndarray, q: np.ndarray, a: np.ndarray, b: np.ndarray, unlike: np.ndarray | None = None):
        """Pairs of words with the same ending after the states ``p`` and ``q``; ``a`` and ``b`` are the ranks so far."""
        letter = np.uint64((1 << 21) - 1)
        while len(p):
            same = p == q
            count = self.size[p[same]]
            more = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            yield np.repeat(a[same], count) + more, np.repeat(b[same], count) + more
            p, q, a, b = p[~same], q[~same], a[~same], b[~same]
            both = self.final[p] & self.final[q]
            if unlike is not None:
                unlike = unlike[~same]
            yield a[both], b[both]
            own, arc = self.leaving(p)
            wanted = q[own].astype(np.uint64) << _CHAR | self.arcs[arc] & letter
            match = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[match] == wanted
            if unlike is not None:
                found &= (self.arcs[arc] ^ unlike[own]) & letter != 0
                unlike = None
            own, arc, match = own[found], arc[found], match[found]
            p, q, a, b = self.to[arc], self.to[match], a[own] + self.skip[arc], b[own] + self.skip[match]


def _near_in_partitions(rows: list[tuple]) -> pa.RecordBatch:
    """Near-word count and most frequent near word of the words of whole partitions."""
    keys, words, n, lowest, highest, extra = zip(*rows)
    group = np.cumsum([False, *(a != b for a, b in zip(keys, keys[1:]))])
    extra, n = np.array(extra), np.array(n)
    found = [(a, b) for a, b in Acceptor(list(words), group).pairs(np.array(lowest), np.array(highest)) if len(a)]
    a, b = (np.concatenate(side) if found else np.zeros(0, int) for side in (zip(*found) if found else ((), ())))
    wanted = ~(extra[a] & extra[b])
    a, b = np.r_[a[wanted], b[wanted]], np.r_[b[wanted], a[wanted]]
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    at = np.flatnonzero(np.diff(a, prepend=-1))
    pick = lambda values, index: pa.array([values[i] for i in index.tolist()])
    return pa.RecordBatch.from_arrays(
        [pick(words, a[at]).cast(pa.string()), pa.array(np.diff(np.r_[at, len(a)])), pick(words, b[at]).cast(pa.string()), pa.array(n[b[at]])],
        ["word", "n_near", "form", "form_n"],
    )


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather whole partitions, which come in order, up to ``BATCH_WORDS``; partitions of one word have no pairs."""
    held: list[tuple] = []
    last = 0  # where the newest partition starts
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and row[0] != held[-1][0]:
                if len(held) - last == 1:
                    held.pop()
                if len(held) > BATCH_WORDS:
                    yield _near_in_partitions(held)
                    held = []
                last = len(held)
            held.append(row)
    if held:
        yield _near_in_partitions(held)


def partitions(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """Each word in the partitions in which it meets all its near words.

    ``key`` names the partition by what its words share, with ``>`` or ``*`` for
    the part in which they differ; the first difference of a pair lies in [lowest,
    highest).  ``extra`` rows have one letter more in that part than the
    others, and don't pair among themselves.
    """
    placed, depth = [], STEP
    while True:
        words = words.select("word", "n", F.lit(depth).alias("depth"), F.expr(f"left(word, {depth})").alias("begin"))
        crowded = words.groupBy("begin").agg(F.count("*").alias("n")).where(F.col("n") > most_words).select("begin")
        if crowded.isEmpty():
            placed = reduce(DataFrame.unionByName, [*placed, words])
            break
        placed.append(words.join(crowded, "begin", "left_anti"))
        words, depth = materialize(words.join(crowded, "begin", "left_semi"), "crowded"), depth + STEP
    beyond = placed.select(
        F.expr("concat(left(word, depth), '>')").alias("key"), "word", "n", F.col("depth").alias("lowest"),
        F.lit(2**31 - 1).alias("highest"), F.lit(False).alias("extra"),
    )
    window = placed.withColumn("lo", F.explode(F.expr(f"sequence(0, depth - 1, {STEP})")))
    window = window.withColumn("more", F.explode(F.expr(f"if(length(word) > lo + {STEP}, array(0, 1), array(0))")))
    within = window.select(
        F.expr(f"concat(left(word, lo), '*', substring(word, lo + more + {STEP + 1}))").alias("key"), "word", "n",
        F.col("lo").alias("lowest"), (F.col("lo") + STEP).alias("highest"), F.expr("more = 1").alias("extra"),
    )
    return beyond.unionByName(within)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Every step doubles the distance covered; forms grow tenfold in frequency, so chains are short.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = materialize(now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.drop("moved")


def spelling_variants(words: DataFrame, times: int = 10, most_words: int = MOST_WORDS) -> DataFrame:
    """The usual form of each word among those one edit (a letter inserted, deleted or replaced) away.

    ``words`` has distinct, non-null ``word`` values and their counts ``n``.  A
    word's ``form`` is its most frequent near word, the first in code-point order
    among equals, if that occurs at least ``times`` as often; else null.  ``root``
    follows the forms to the last.  Returns every word, with ``n_near`` (near
    words) and ``form_n`` too.
    """
    words = materialize(words.select("word", "n"), "words")
    ordered = partitions(words, most_words).repartition("key").sortWithinPartitions("key", "word", "extra")
    near = ordered.mapInArrow(_near, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    usual = F.expr(f"-best.less >= {times} * n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ), "near-words")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
