"""Near-duplicates by SimHash, compared exactly in tiles.

Every document gets a 64-bit fingerprint. Fingerprints within a few bits of each other are
found by comparing them, not by guessing buckets: numpy takes the exclusive-or of whole
tiles and counts bits. A tile holds the fingerprints with the same population counts in
their four 16-bit quarters. Changing a bit changes one of these counts by one, so two tiles
whose counts differ by more than the radius in sum hold no link and never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.components import components
from velotrail.llm.storage import named, numbered, small_batches, stored

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
QUARTERS = range(0, 64, 16)
PART_ROWS = 20_000
TILE_CELLS = 1 << 21


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of the bits of the XXH64 hashes (seed 42) of all runs of ``shingle`` words.

    A-Z are lower-cased and white space splits the words. A shorter text is one run; a text
    without words has fingerprint 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(words) - shingle + 1)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:].tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        block = hashes[k:k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(block, axis=1), axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprint_rows(shingle: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() or b"" for x in batch.column(1).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([fingerprint(x, shingle) for x in texts], pa.int64())], ["row", "fingerprint"])

    return rows


class Forest:
    """Which rows of a tile are joined already, so that only links that join more are kept."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def joining(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Indices of links (``a``, ``b``) that together join all that these links join."""
        kept = []
        while len(open_ := np.flatnonzero(self.label[a] != self.label[b])):
            low, high = np.sort([self.label[a[open_]], self.label[b[open_]]], axis=0)
            # Each label moves to one lower label at a time, so no link of this turn closes a circle.
            moved, first = np.unique(high, return_index=True)
            to = np.arange(len(self.label))
            to[moved] = low[first]
            while (to != to[to]).any():
                to = to[to]
            self.label = to[self.label]
            kept.append(open_[first])
        return np.concatenate(kept) if kept else np.empty(0, np.int64)


def _near(home: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of the pairs within ``radius`` bits, tile by tile."""
    step = max(1, TILE_CELLS // max(1, len(others)))
    for k in range(0, len(home), step):
        i, j = np.nonzero(np.bitwise_count(home[k:k + step, None] ^ others[None, :]) <= radius)
        if len(i):
            yield i + k, j


def _links(radius: int):
    """For rows sorted by (tile, part, visitor): links between a part's own rows, and from visitors to them."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own, forest = None, [], None
        home = np.empty(0, np.uint64)

        def settle() -> Iterator[pa.RecordBatch]:
            nonlocal home, forest
            home, forest = np.concatenate(own), Forest(sum(map(len, own)))
            own.clear()
            for i, j in _near(home, home, radius):
                kept = forest.joining(i, j)
                yield linked(home[i[kept]], home[j[kept]])

        def linked(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            tile, part, visitor, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            change = np.flatnonzero((np.diff(tile) != 0) | (np.diff(part) != 0) | (np.diff(visitor.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *change], [*change, len(tile)]):
                if a == b:
                    continue
                if key != (tile[a], part[a]):
                    if own:
                        yield from settle()
                    key, home, forest = (tile[a], part[a]), np.empty(0, np.uint64), None
                values = np.ascontiguousarray(value[a:b]).view(np.uint64)
                if not visitor[a]:
                    own.append(values)
                    continue
                if own:
                    yield from settle()
                for i, j in _near(home, values, radius) if len(home) else ():
                    # One link for each visitor, and further ones where they join rows of this part.
                    _, first = np.unique(j, return_index=True)
                    anchor = np.zeros(len(values), np.int64)
                    anchor[j[first]] = i[first]
                    kept = np.union1d(first, forest.joining(i, anchor[j]))
                    yield linked(home[i[kept]], values[j[kept]])
        if own:
            yield from settle()

    return rows


def links_within(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that join exactly the distinct ``fingerprint`` values which links of up to ``radius`` bits join.

    All pairs are compared, but a group of n near fingerprints gives a number of rows in
    proportion to n, not to its square.
    """
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", q).bitwiseAND(F.lit(0xFFFF))) for q in QUARTERS]
    packed = sum((c.cast("int") * 64**k for k, c in enumerate(quarter)), F.lit(0))
    homes = fingerprints.select("fingerprint", packed.alias("tile"))
    # Of two neighbouring tiles, one visits the other.
    steps = [sum(x * 64**k for k, x in enumerate(d)) for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius]
    steps = [s for s in steps if s > 0]
    # At most 17^4 rows: the tiles, and in how many parts of bounded size each is kept.
    tiles = F.broadcast(homes.groupBy("tile").count().select("tile", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    split = homes.join(tiles, "tile").select("tile", "fingerprint", "parts", part.alias("own"))
    at_home = split.select("tile", F.explode(F.sequence("own", F.col("parts") - 1)).alias("part"), "own", "fingerprint").select(
        "tile", "part", (F.col("part") != F.col("own")).alias("visitor"), "fingerprint")
    away = (
        homes.select("fingerprint", F.explode(F.array(*[F.col("tile") + s for s in steps])).alias("tile")).join(tiles, "tile")
        .select("tile", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("visitor"), "fingerprint")
        if steps else at_home.limit(0))
    return (
        at_home.unionAll(away).repartition("tile", "part").sortWithinPartitions("tile", "part", "visitor")
        .mapInArrow(_links(radius), "a long, b long"))


def _groups(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Every row's ``id``, ``version`` (a hash of the text) and ``fingerprint``; and per fingerprint the ``best`` row it is linked to."""
    small_batches(docs)
    rows = docs.select(F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version")).alias("row"), F.col(text_col).alias("text"))
    prints = stored(rows.mapInArrow(_fingerprint_rows(shingle), "row struct<id:long,version:long>, fingerprint long").select("row.*", "fingerprint"), "simhash")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "version"))
    distinct = stored(prints.groupBy("fingerprint").agg(first.alias("best")), "simhash")
    roots = components(links_within(distinct, radius)).toDF("fingerprint", "root")
    rooted = distinct.join(roots, "fingerprint", "left").select("fingerprint", "best", F.coalesce("root", "fingerprint").alias("root"))
    best = stored(rooted.groupBy("root").agg(F.min("best").alias("best")), "simhash")
    return prints, stored(rooted.drop("best").join(best, "root").select("fingerprint", "root", "best"), "simhash")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links reach, the document's own included. Null
    and empty texts have fingerprint 0 and are linked like any other. Repeated rows give
    repeated rows; ids that are null count only where a component has no other. An empty
    table gives an empty result. Other columns are not read.
    """
    prints, groups = _groups(docs, shingle, radius, id_col, text_col)
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", F.col("best.id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each component of near-duplicates: the one with the smallest id, as it is.

    Rows without an id come last; of rows that share the id and the text, one stays.
    """
    _, groups = _groups(docs, shingle, radius, id_col, text_col)
    kept = stored(groups.select("root", "best").distinct().select(F.col("best.id").alias("_id"), F.col("best.version").alias("_version")), "simhash")
    rows = numbered(docs).withColumns({
        "own": F.col(f"c{docs.columns.index(id_col)}").cast("long"), "text": F.xxhash64(f"c{docs.columns.index(text_col)}")})
    return (
        rows.join(kept, F.col("own").eqNullSafe(F.col("_id")) & (F.col("text") == F.col("_version")), "left_semi")
        .dropDuplicates(["own", "text"]).select(*named(docs)))
