"""Stretches of text that say the same words over and over, and the text without the repeats.

A run is a stretch of words that repeats with some period and that no neighbouring word
extends. Runs are read off the maximal pairs of a document: two places whose next words
agree, whose words to the left differ, and which lie near enough to each other that the
agreeing stretches overlap.

1. A suffix array puts places with equal next words side by side. Its LCP intervals are
   walked from the longest agreement down; each keeps the ordered list of its places and
   the class of the words to their left, as long as there is only one.
2. Where two intervals join, each place of the smaller one meets its neighbours in the
   larger one. Two places of one left class give no maximal pair, so lists of the same class
   join unseen, as they do inside a run.
3. A pair at distance ``q`` that agrees in ``m`` words is a run of ``q + m`` words. Nothing is
   left to extend, as the pair is maximal.

Most documents have no run. They are told by their short word sequences: inside a run these
come back within a period, over a stretch as long as the run.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.storage import small_batches

BLOCK_BYTES = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
Run = tuple[int, int, int]


def least_agreement(words: int, repeats: int) -> int:
    """The fewest words in which the maximal pair of any run agrees."""
    return min(max(words - q, (repeats - 1) * q) for q in range(1, words + 1))


def may_repeat(hashes: np.ndarray, doc_of: np.ndarray, words: int, repeats: int) -> np.ndarray:
    """The documents that can hold a run, given a hash of every word and its document; no other has one."""
    size = least_agreement(words, repeats)
    if len(hashes) < size + 1:
        return np.empty(0, np.int64)
    h = doc_of[:len(hashes) - size + 1].astype(np.uint64)
    for k in range(size):
        h = (h ^ hashes[k:len(hashes) - size + 1 + k]) * FACTOR
        h ^= h >> np.uint64(32)
    # Equal sequences side by side, in text order: the low bits of each number are its place.
    low = np.uint64(len(h).bit_length())
    ordered = np.sort(h << low | np.arange(len(h), dtype=np.uint64))
    again = np.flatnonzero(ordered[1:] >> low == ordered[:-1] >> low)
    place = (ordered & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    back = np.zeros(len(h) + 1, np.int64)
    back[place[again]] = place[again + 1] - place[again]
    inside = np.flatnonzero(back)
    if not len(inside):
        return inside
    begins = np.flatnonzero(np.append(True, np.diff(inside) > 1))
    length, nearest = np.diff(np.append(begins, len(inside))), np.minimum.reduceat(back[inside], begins)
    return np.unique(doc_of[inside[begins[(repeats - 1) * nearest <= length + size - 1]]])


def suffix_array(words: np.ndarray) -> np.ndarray:
    """The places of ``words`` (numbers) in the order of the sequences that start there, by doubling."""
    n, step = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        follow = np.zeros(n, np.int64)
        follow[:n - step] = rank[step:] + 1
        key = rank * (n + 1) + follow
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))
        step *= 2
        if step >= n or rank[order[-1]] == n - 1:
            return order


def agreements(words: list[int], order: list[int]) -> list[int]:
    """For every place in ``order``, how many words it has in common with the place before it."""
    n, same = len(words), 0
    before, common = [-1] * n, [0] * n
    for a, b in zip(order, order[1:]):
        before[b] = a
    for k in range(n):
        a = before[k]
        if a < 0:
            same = 0
            continue
        limit = n - max(a, k)
        while same < limit and words[a + same] == words[k + same]:
            same += 1
        common[k] = same
        same -= same > 0
    return [common[k] for k in order]


def runs_of(words: np.ndarray, least: int, repeats: int) -> list[Run]:
    """(start, length, period) of every run of at least ``least`` words and ``repeats`` periods, by start and period."""
    order = suffix_array(words).tolist()
    words = words.tolist()
    left = [None, *words[:-1]]
    shortest = least_agreement(least, repeats)
    found: dict[tuple[int, int], int] = {}
    mixed = object()

    def pair(a: int, b: int, same: int) -> None:
        period = b - a
        if left[a] != left[b] and same >= (repeats - 1) * period and same + period >= least:
            key = a, same + period
            found[key] = min(period, found.get(key, period))

    def join(x: tuple[list[int], object], y: tuple[list[int], object], same: int) -> tuple[list[int], object]:
        (few, own), (many, other) = (x, y) if len(x[0]) <= len(y[0]) else (y, x)
        alike = own is not mixed and own == other
        if not alike:
            for p in few:
                at = bisect(many, p)
                if at:
                    pair(many[at - 1], p, same)
                if at < len(many):
                    pair(p, many[at], same)
        if len(few) * 16 < len(many):
            for p in few:
                insort(many, p)
        else:
            many += few
            many.sort()
        return many, own if alike else mixed

    # Open intervals, the longest agreement last.
    opened: list[tuple[int, tuple[list[int], object]]] = []
    common = agreements(words, order)
    for k, place in enumerate(order):
        interval, follows = ([place], left[place]), common[k + 1] if k + 1 < len(order) else 0
        if follows < shortest and not opened:
            continue
        while opened and opened[-1][0] >= follows:
            same, before = opened.pop()
            interval = join(before, interval, same)
        if follows >= shortest:
            opened.append((follows, interval))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with only the first period of each run."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _run_rows(least: int, repeats: int):
    def block(texts: list[bytes | None]) -> tuple[list[list[Run]], list[bytes]]:
        words = [(t or b"").split() for t in texts]
        sizes = [len(w) for w in words]
        hashes = np.fromiter((hash(w) for own in words for w in own), np.int64, sum(sizes)).view(np.uint64)
        runs: list[list[Run]] = [[] for _ in texts]
        for k in may_repeat(hashes, np.repeat(np.arange(len(texts)), sizes), least, repeats).tolist():
            number = defaultdict(count().__next__)
            runs[k] = runs_of(np.fromiter((number[w] for w in words[k]), np.int64, sizes[k]), least, repeats)
        return runs, [b" ".join(without_repeats(w, r) if r else w) for w, r in zip(words, runs)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            begin = 0
            while begin < len(texts):
                end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + BLOCK_BYTES, "right")))
                runs, kept = block(texts[begin:end].to_pylist())
                named = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
                strongest = [max(own, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None) for own in named]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], pa.array(named, pa.list_(RUN)), pa.array(strongest, RUN), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "runs", "strongest", "collapsed"])
                begin = end

    return rows


def periodic_runs(docs: DataFrame, words: int = 6, repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``runs``, ``strongest`` and ``collapsed``.

    Words are what white space (space, tab to carriage return) leaves, numbered from 0. A run
    has at least ``words`` words and ``repeats`` (2 or more) times its smallest period; the list
    is ordered by start, then period. ``strongest`` is the run with most repeats, then the first,
    then the one with the shortest period; null without a run. ``collapsed`` has the words, one
    space apart, that no run repeats.

    Null and empty texts have no words and an empty ``collapsed``. Every row is judged for
    itself, so repeated rows give repeated rows; an empty table gives an empty result, and
    other columns are not read.
    """
    if repeats < 2 or words < 2:
        raise ValueError("a run has at least two words and two repeats")
    small_batches(docs)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    run = "struct<start:long,length:long,period:long>"
    return rows.mapInArrow(_run_rows(words, repeats), f"id long, runs array<{run}>, strongest {run}, collapsed string").withColumnRenamed("id", id_col)
