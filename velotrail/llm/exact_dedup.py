"""Exact duplicates through content-defined chunk recipes.

A text is cut where a rolling hash of its last 16 bytes says so, so equal stretches give
equal chunks wherever they stand. Each distinct chunk crosses the network once, to prove
that no two different chunks share an 8-byte identifier. From then on a document is its
recipe, the ordered list of chunk identifiers, and two documents are equal exactly when
their recipes are: long texts never move again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.storage import small_batches, stored

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
MIN_CHUNK, MAX_CHUNK, CUT_BITS = 256, 16384, 10
MAX_COLLISIONS = 10_000
OUTPUT_BYTES = 4 << 20


def short_digest(chunk: bytes) -> bytes:
    return xxhash.xxh3_64_digest(chunk)


def long_digest(chunk: bytes) -> bytes:
    return hashlib.sha256(chunk).digest()


def chunks_of(data: bytes) -> list[bytes]:
    """``data`` in content-defined chunks of 256 to 16,384 bytes, about 1,300 on average."""
    if len(data) <= MIN_CHUNK:
        return [data] if data else []
    h = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    base, width = 0x9E3779B1, 1
    while width < 16:
        wider = h.copy()
        wider[width:] += h[:-width] * np.uint32(base)
        h, base, width = wider, base * base & 0xFFFFFFFF, width * 2
    cuts = np.flatnonzero((h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - CUT_BITS) == 0) + 1
    out, start = [], 0
    while len(data) - start > MIN_CHUNK:
        k = np.searchsorted(cuts, start + MIN_CHUNK)
        end = min(int(cuts[k]) if k < len(cuts) else len(data), start + MAX_CHUNK)
        out.append(data[start:end])
        start = end
    return out + [data[start:]] * (start < len(data))


def _normalised(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.binary()):
        yield (text.as_py() or b"").translate(None, WHITESPACE)


def _chunk_rows(digest: Callable[[bytes], bytes]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, None] = {}
            size = 0
            for data in _normalised(batch.column(0)):
                for chunk in chunks_of(data):
                    size += len(chunk) if chunk not in found else 0
                    found[chunk] = None
                if size > OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(map(digest, found), pa.binary()), pa.array(found, pa.binary())], ["chunk_id", "chunk"])
                    found, size = {}, 0
            yield pa.RecordBatch.from_arrays([pa.array(map(digest, found), pa.binary()), pa.array(found, pa.binary())], ["chunk_id", "chunk"])

    return rows


def _recipe_rows(digest: Callable[[bytes], bytes], ordinals: dict[bytes, bytes]):
    def identifier(chunk: bytes) -> bytes:
        return digest(chunk) + ordinals.get(chunk, b"\0\0")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, recipes = [], []
            for data in _normalised(batch.column(1)):
                digests.append(hashlib.sha256(data).hexdigest())
                recipes.append(b"".join(map(identifier, chunks_of(data))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.utf8_length(batch.column(1)), 0).cast(pa.int64()),
                 pa.array(digests, pa.string()), pa.array(recipes, pa.binary())],
                ["id", "n_chars", "text_sha256", "recipe"])

    return rows


def verified_identifiers(texts: DataFrame, digests=(short_digest, long_digest)) -> tuple[Callable[[bytes], bytes], dict[bytes, bytes]]:
    """A digest for chunks, and an ordinal for each chunk that shares its digest with another.

    The chunks are compared whole: a digest that stands for two or more of them is a
    collision. Those few chunks are told apart by an ordinal. Should there be over 10,000
    (never by chance), the next, longer digest is tried.
    """
    for digest in digests:
        distinct = texts.mapInArrow(_chunk_rows(digest), "chunk_id binary, chunk binary").distinct()
        shared = distinct.groupBy("chunk_id").count().filter("count > 1").select("chunk_id").limit(MAX_COLLISIONS + 1).collect()
        if not shared:
            return digest, {}
        if len(shared) <= MAX_COLLISIONS:
            ids = texts.sparkSession.createDataFrame(shared, "chunk_id binary")
            rows = distinct.join(F.broadcast(ids), "chunk_id").limit(2 * MAX_COLLISIONS + 1).collect()
            if len(rows) <= 2 * MAX_COLLISIONS:
                return digest, {bytes(r.chunk): k.to_bytes(2, "big") for k, r in enumerate(sorted(rows), 1)}
    raise ValueError("the longest digest has too many collisions")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digests=(short_digest, long_digest)) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when identical after white space (space, tab to carriage return) is
    deleted. The row with the longest original text in code points stays, then the one with
    the smallest id. Null counts as empty; rows without an id come after those with one; of
    rows that tie in everything, one stays. An empty table gives an empty result. Other
    columns of ``docs`` are not read, so their names do not matter.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    small_batches(docs)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    digest, ordinals = verified_identifiers(docs.select("text"), digests)
    recipes = stored(
        docs.mapInArrow(_recipe_rows(digest, ordinals), "id long, n_chars long, text_sha256 string, recipe binary")
        .withColumn("row", F.monotonically_increasing_id()), "exact-copies")
    # Written once more, so that both sides of the join are plain shuffles whose large keys Spark can split.
    groups = stored(
        recipes.groupBy("recipe").agg(
            F.count("*").alias("group_size"),
            F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("unnamed"), "id", "row")).alias("best"))
        .select("recipe", "group_size", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row")), "exact-copies")
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
