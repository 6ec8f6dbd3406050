"""Test-set text found in training documents.

The test items' runs of ten words go to every task as a hash set. A document's words are
numbered by the items' vocabulary; only where ten known words follow one another is a run
hashed, looked up and then compared word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.storage import named, numbered, small_batches, stored

BLOCK_BYTES = 16 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
_word_bytes = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
NORMAL = bytes(b if b in _word_bytes else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str | bytes | None) -> list[bytes]:
    """Runs of digits, letters a-z (A-Z in lower case) and characters beyond ASCII, as UTF-8."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(NORMAL).split()


class Windows:
    """The items' runs of ``size`` words; an item with fewer words, but not none, is one run."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        self.runs: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.uint32)
            n = min(size, len(ids))
            for k in range(len(ids) - n + 1 if n else 0):
                self.runs[n][ids[k:k + n].tobytes()].add(name)
        self.runs = {n: dict(found) for n, found in self.runs.items()}
        self.hashes = {n: np.unique(self._hash(np.frombuffer(b"".join(found), np.uint32).reshape(-1, n))) for n, found in self.runs.items()}

    @staticmethod
    def _hash(runs: np.ndarray) -> np.ndarray:
        h = np.zeros(len(runs), np.uint64)
        for column in runs.T:
            h = (h ^ column) * FACTOR
            h ^= h >> np.uint64(29)
        return h

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which of ``words`` lie in an occurrence of a run, and the items whose runs occur."""
        hit, items = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint32, len(words))
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        for n, found in self.runs.items():
            starts = np.flatnonzero(known[n:] - known[:-n] == n)
            if len(starts):
                hashes = self._hash(np.lib.stride_tricks.sliding_window_view(ids, n)[starts])
                at = np.minimum(np.searchsorted(self.hashes[n], hashes), len(self.hashes[n]) - 1)
                for k in starts[self.hashes[n][at] == hashes].tolist():
                    if names := found.get(ids[k:k + n].tobytes()):
                        hit[k:k + n] = True
                        items |= names
        return hit, items


def _scan_rows(windows, text_at: int, more: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.select(["_hit", "_items"]).to_pylist() if more else repeat(None)
            counts, hits, items = [], [], []
            for text, old in zip(batch.column(text_at).cast(pa.binary()), before):
                words = words_of(text.as_py())
                hit, names = windows.value.scan(words)
                if old:
                    hit |= np.unpackbits(np.frombuffer(old["_hit"], np.uint8), count=len(words)).astype(bool)
                    names |= set(old["_items"])
                counts.append((len(words), int(hit.sum())))
                hits.append(np.packbits(hit).tobytes())
                items.append(sorted(names))
            kept = batch.drop_columns(["n_words", "n_hit", "_hit", "_items"]) if more else batch
            added = [pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1)] + [pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*kept.columns, *added], [*kept.schema.names, "n_words", "n_hit", "_hit", "_items"])

    return rows


def find_test_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a test run) and ``items`` (sorted ids, as text, of the items found).

    Null and empty texts have no words. Items without words are never found; repeated items
    count once, and one without an id is called ``null``. The items are broadcast while
    their text is at most ``block_bytes``; more of them are dealt into blocks of that size,
    and the documents scanned once for each block. An empty table gives an empty result.
    Columns of ``docs`` called like the results are replaced.
    """
    small_batches(docs)
    spark = docs.sparkSession
    found = docs.drop("n_words", "n_hit", "items", "_hit", "_items")
    fields = found.schema
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", n_words long, n_hit long, _hit binary, _items array<string>"
    items = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("null")).alias("id"), F.col(item_text_col).alias("text"))
    size_now = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size_now // block_bytes) or 1
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        windows = spark.sparkContext.broadcast(Windows([tuple(r) for r in block], size))
        found = found.mapInArrow(_scan_rows(windows, fields.names.index(text_col), k > 0), declared)
        if blocks > 1:
            found = stored(found, "test-text")
    return found.withColumnRenamed("_items", "items").drop("_hit")


def without_test_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, text_col: str = "text", **columns: str) -> DataFrame:
    """The rows of ``docs`` in which no run of test words occurs, unchanged; an empty table gives an empty result."""
    found = find_test_text(numbered(docs), benchmark, size, text_col=f"c{docs.columns.index(text_col)}", **columns)
    return found.filter("n_hit = 0").select(*named(docs))
