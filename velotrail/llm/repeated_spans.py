"""Byte strings of a set length that occur a second time anywhere in the corpus.

This is a depth-limited radix sort of all suffixes, most significant digits first: only the
first ``length`` bytes of a suffix count, and only suffixes that still share a group with
another go on to the next digit.

To keep the first digit small, the suffixes that lie next to each other travel together.
Every window of ``length`` bytes has an anchor, its 50 bytes with the lowest hash; equal
windows have equal anchors at the same place. A run is all neighbouring windows with one
anchor, about 27 of them.

1. First digit, the anchor: runs whose anchor occurs once hold nothing repeated and drop out.
2. Second digit, all bytes of a run: if an earlier run is equal, every window of it repeats.
3. Last digit, the whole window: only for runs that share their anchor with a different run,
   as happens where a repeated passage starts or ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.storage import small_batches, stored

ANCHOR = 50
OUTPUT_ROWS = 200_000


def runs_of(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor position of every run in ``data``."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3
    h = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    factor, width = 0x9E3779B1, 1
    while 2 * width <= ANCHOR:
        h = h[:-width] * np.uint32(factor) + h[width:]
        factor, width = factor * factor & 0xFFFFFFFF, width * 2
    if width < ANCHOR:
        h = h[:width - ANCHOR] * np.uint32(factor) + h[ANCHOR - width:]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    h ^= h >> np.uint32(13)
    # The lowest hash in each window; of equal ones the first.
    lowest = h.astype(np.uint64) << np.uint64(32) | np.arange(len(h), dtype=np.uint64)
    left, width = length - ANCHOR + 1, 1
    while 2 * width <= left:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if left > width:
        lowest = np.minimum(lowest[:width - left], lowest[left - width:])
    anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
    return starts, np.diff(np.append(starts, len(anchors))), anchors[starts]


def _signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _anchor_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            found: list[int] = []
            for text in batch.column(0).cast(pa.binary()):
                data = text.as_py() or b""
                found += [digest(data[k:k + ANCHOR]) for k in runs_of(data, length)[2].tolist()]
                if len(found) > OUTPUT_ROWS:
                    yield pa.RecordBatch.from_arrays([_signed(found)], ["anchor"])
                    found = []
            yield pa.RecordBatch.from_arrays([_signed(found)], ["anchor"])

    return rows


def _run_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]

            def made() -> pa.RecordBatch:
                ids, versions, starts, counts, anchors, runs = out
                found = pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(x) for x in starts]), pa.int64()), pa.array(np.repeat(versions, [len(x) for x in starts]), pa.int64()),
                     pa.array(np.concatenate([[], *starts]), pa.int32()), pa.array(np.concatenate([[], *counts]), pa.int32()), _signed(anchors), _signed(runs)],
                    ["id", "version", "start", "n", "anchor", "run"])
                for x in out:
                    x.clear()
                return found

            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                data = text.as_py() or b""
                starts, counts, anchors = runs_of(data, length)
                if len(starts):
                    for x, value in zip(out, (row, crc32(data), starts, counts)):
                        x.append(value)
                    out[4] += [digest(data[k:k + ANCHOR]) for k in anchors.tolist()]
                    out[5] += [digest(data[a:b]) for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist())]
                if len(out[4]) > OUTPUT_ROWS:
                    yield made()
            yield made()

    return rows


def _window_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row, version, text, runs in zip(batch.column("id").to_pylist(), batch.column("version").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("runs")):
                data, runs = text.as_py(), runs.as_py()
                counts = np.array([r["n"] for r in runs])
                ends = np.cumsum(counts)
                starts = np.arange(ends[-1]) + np.repeat(np.array([r["start"] for r in runs]) - ends + counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), row, np.int64)), pa.array(np.full(len(starts), version, np.int64)), pa.array(starts.astype(np.int32)),
                     pa.array(np.repeat(np.array([r["anchor"] for r in runs]).astype(np.int32), counts)), _signed([digest(data[p:p + length]) for p in starts.tolist()])],
                    ["id", "version", "start", "anchor", "window"])

    return rows


def _cut_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            lists = batch.column("repeats")
            ends, firsts, counts = lists.offsets.to_numpy(), *(lists.values.field(f).to_numpy(zero_copy_only=False) for f in ("start", "n"))
            for text, a, b in zip(batch.column("text").cast(pa.binary()), ends, ends[1:]):
                data = text.as_py() or b""
                sizes.append(len(data))
                if a == b:
                    removed.append(0)
                    spans.append(0)
                    kept.append(data)
                    continue
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, firsts[a:b], 1)
                np.add.at(change, firsts[a:b] + counts[a:b] + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((np.diff(gone.astype(np.int8)) == 1).sum()))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows


def without_repeated_spans(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    A byte of the UTF-8 text is removed if it lies in a string of ``length`` bytes that also
    starts earlier: in a document with a smaller id, or earlier in the same one. Strings may
    overlap, never cross documents, and are judged on the texts as given. ``n_spans`` counts
    the stretches removed; ``kept`` is what is left, and may split a character.

    Null counts as empty; texts shorter than ``length`` stay whole. Null ids come last. Rows
    that share an id and a text are one document, so both lose the same bytes; rows that
    share only the id are ordered by a checksum of their texts. Other columns are not read.
    """
    small_batches(docs)
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), F.crc32(F.coalesce(text_col, F.lit(""))).alias("version"), F.col(text_col).alias("text"))
    runs = texts.select("id", "text").mapInArrow(_run_rows(length), "id long, version long, start int, n int, anchor long, run long")

    shared = stored(texts.select("text").mapInArrow(_anchor_rows(length), "anchor long").groupBy("anchor").count().filter("count > 1").select("anchor"), "repeats")
    alive = stored(runs.join(shared.hint("shuffle_hash"), "anchor"), "repeats")
    mixed = stored(alive.groupBy("anchor").agg((F.min("run") != F.max("run")).alias("mixed")), "repeats")
    first = stored(alive.groupBy("anchor", "run").agg(F.min(F.struct("id", "version", "start")).alias("first")), "repeats")
    known = stored(
        alive.join(first, ["anchor", "run"]).join(mixed, "anchor").withColumn("again", F.struct("id", "version", "start") != F.col("first"))
        .filter("again or mixed").select("id", "version", "start", "n", "anchor", "again"), "repeats")

    open_runs = known.filter("not again").groupBy("id", "version").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("runs"))
    windows = stored(
        texts.join(open_runs, ["id", "version"])
        .mapInArrow(_window_rows(length), "id long, version long, start int, anchor int, window long"), "repeats")
    earliest = stored(
        windows.groupBy("anchor", "window").agg(F.min(F.struct("id", "version", "start")).alias("first"), F.count("*").alias("times"))
        .filter("times > 1").select("anchor", "window", "first"), "repeats")
    single = windows.join(earliest.hint("shuffle_hash"), ["anchor", "window"]).filter(F.struct("id", "version", "start") != F.col("first")).select("id", "version", "start", F.lit(1).alias("n"))

    repeats = stored(
        known.filter("again").select("id", "version", "start", "n").unionAll(single)
        .groupBy("id", "version").agg(F.collect_list(F.struct("start", "n")).alias("repeats")), "repeats")
    cut = texts.join(repeats, ["id", "version"], "left").select("id", "text", "repeats").mapInArrow(
        _cut_rows(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(F.when(F.col("id") < 2**63 - 1, F.col("id")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
