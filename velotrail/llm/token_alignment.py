"""How two tokenizers cut the same text, and which of their tokens go together across a corpus.

Where tokens of both sides end at the same byte, the text is cut into groups; every token of
one side in a group is linked with every token of the other. How well a link is known is the
number of documents that hold its pair of ids.

Those numbers come from external counting:

1. Each task tokenizes its documents and sorts their (pair, document) records into blocks.
   A block is dealt by the first side's id into parts, each a zstd-compressed run in the
   order of the pairs.
2. The runs of a part meet. A k-way heap merge counts the documents of each pair; as pairs
   come ordered by the first side, the highest count of an id is known when its pairs end.
3. The totals meet the part's runs again and pass through their records, so that each
   document gets its share back.

A block tells a pair once however many documents hold it, so a very common pair is no more
work to merge than a rare one, and documents with many equal texts are no hot spot.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.storage import small_batches, stored

RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 19
BLOCK_RECORDS = 2_000_000
LINKS_AT_ONCE = 2_000_000
FAN_IN = 64


@dataclass(frozen=True)
class Tokenizers:
    """The two vocabulary files: ranks of byte strings, and a sentencepiece model, which puts a space before a text."""

    ranks: bytes
    pieces: bytes

    @staticmethod
    def read(folder: str | None = None) -> Tokenizers:
        """From ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, RANK_FILE), "rb") as ranks, open(os.path.join(folder, PIECE_FILE), "rb") as pieces:
            return Tokenizers(ranks.read(), pieces.read())


class Side:
    """One tokenizer: ``encode`` gives a text's ids; ``size`` and ``bytes_of`` tell the bytes of every id."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode = encode
        self.bytes_of = np.array([*tokens, b""], object)[:-1]
        self.size = np.array([len(t) for t in tokens], np.int64)
        # An id as text, before another one of its side and as the last of a group.
        self.then, self.last = (np.array([b"%d%s" % (k, mark) for k in range(len(tokens))] + [b""], object)[:-1] for mark in (b",", b"|"))

    def ids(self, text: str, wanted: bytes) -> np.ndarray | None:
        """The ids of ``text`` as int64, or None if their bytes are not ``wanted``."""
        ids = np.asarray(self.encode(text), np.int64)
        return ids if b"".join(self.bytes_of[ids].tolist()) == wanted else None


@cache
def _sides(vocabularies: Tokenizers) -> tuple[Side, Side]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabularies.ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)

    def piece(k: int) -> bytes:
        if model.is_byte(k):
            return bytes([int(model.id_to_piece(k)[3:5], 16)])
        return b"" if model.is_control(k) or model.is_unknown(k) else model.id_to_piece(k).replace("▁", " ").encode()

    first = Side(lambda text: encoding.encode_to_numpy(" " + text), tokens)
    second = Side(lambda text: model.encode(text, num_threads=1), [piece(k) for k in range(model.get_piece_size())])
    second.last = np.array([b"%d;" % k for k in range(len(second.size))] + [b""], object)[:-1]
    return first, second


def _each(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every (start, length), one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Where a new value begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def groups_of(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of each token, given the tokens' lengths in bytes on both sides, and the number of groups."""
    ends, others = np.cumsum(first), np.cumsum(second)
    at = np.searchsorted(others, ends)
    both = others[np.minimum(at, len(others) - 1)] == ends
    shared = np.zeros(len(others), bool)
    shared[at[both]] = True
    return np.cumsum(both) - both, np.cumsum(shared) - shared, int(both.sum())


def _alike(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal ids of a group as one, with how often they occur."""
    above = int(ids.max()) + 1
    keys, times = np.unique(group * above + ids, return_counts=True)
    return keys // above, keys % above, times


def _summed(docs: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of a document once, with its times added up."""
    above = int(pairs.max()) + 1
    keys = docs * above + pairs
    order = np.argsort(keys)
    keys = keys[order]
    new = _changes(keys)
    return keys[new] // above, keys[new] % above, np.add.reduceat(times[order], new)


def linked(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, doc_of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links as (document, ``a * width + b``, times), each pair of a document once.

    ``doc_of`` has the document of each group. In large groups, equal ids are taken together
    first, so that work grows with the different pairs; links are made a bounded number at a time.
    """
    many_a, many_b = (np.bincount(g, minlength=len(doc_of)) for g in (group_a, group_b))
    times_a, times_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
    if len(a) and (many_a * many_b).max() > 256:
        group_a, a, times_a = _alike(group_a, a)
        group_b, b, times_b = _alike(group_b, b)
        many_b = np.bincount(group_b, minlength=len(doc_of))
    starts = np.cumsum(many_b) - many_b
    partners = many_b[group_a]
    upto, found, begin = np.cumsum(partners), [], 0
    while begin < len(a):
        end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + LINKS_AT_ONCE, "right")))
        part, other = slice(begin, end), _each(starts[group_a[begin:end]], partners[begin:end])
        docs = np.repeat(doc_of[group_a[part]], partners[part])
        pairs = np.repeat(a[part], partners[part]) * width + b[other]
        times = np.repeat(times_a[part], partners[part]) * times_b[other]
        found.append(_summed(docs, pairs, times))
        begin = end
    return found[0] if len(found) == 1 else _summed(*(np.concatenate(x) for x in zip(*found)))


def _squeezed(numbers: np.ndarray, kind: str = "<i8") -> bytes:
    return zstandard.compress(numbers.astype(kind).tobytes(), 1)


def _loosened(data: bytes, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


DOCUMENT = "row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = "part int, pairs binary, sizes binary, rows binary, times binary"
FOUND = pa.schema([("row", pa.int64()), ("id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()),
                   ("part", pa.int32()), *((n, pa.binary()) for n in ("pairs", "sizes", "rows", "times"))])


class Block:
    """Records (document, pair, times) of one task until they are written as runs."""

    def __init__(self, first_row: int, parts: int, width: int):
        self.first_row, self.parts, self.width = first_row, parts, width
        self.records: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, rows: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> None:
        self.records.append(((rows - self.first_row).astype(np.uint32), pairs, times))
        self.size += len(rows)

    def runs(self) -> Iterator[dict]:
        """A run for each part: its pairs in order, the documents of each pair, and how often they hold it."""
        if not self.size:
            return
        rows, pairs, times = (np.concatenate(x) for x in zip(*self.records))
        part = pairs // self.width % self.parts
        order = np.argsort(part * (int(pairs.max()) + 1) + pairs)
        rows, pairs, times, part = rows[order], pairs[order], times[order], part[order]
        cuts = _changes(part).tolist()
        for begin, end in zip(cuts, [*cuts[1:], len(part)]):
            own = pairs[begin:end]
            new = _changes(own)
            yield {"row": self.first_row, "part": int(part[begin]), "pairs": _squeezed(np.diff(own[new], prepend=0)), "sizes": _squeezed(np.diff(np.append(new, len(own)))),
                   "rows": _squeezed(rows[begin:end], "<u4"), "times": _squeezed(times[begin:end])}


def _aligned(vocabularies, parts: int):
    """Documents and, block by block, the runs of their records."""
    def slice_of(rows: int, ids: list, texts: list[str], block: Block) -> list[dict]:
        first, second = _sides(vocabularies.value)
        width = len(second.size)
        out, a, b, docs = [], [], [], []
        for k, (name, text) in enumerate(zip(ids, texts)):
            out.append({"row": rows + k, "id": name, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": ""})
            wanted = b" " + text.encode()
            if text and (x := first.ids(text, wanted)) is not None and (y := second.ids(text, wanted)) is not None:
                a.append(x)
                b.append(y)
                docs.append(k)
        if not docs:
            return out
        ends_a, ends_b = np.cumsum([len(x) for x in a]), np.cumsum([len(x) for x in b])
        a, b = np.concatenate(a), np.concatenate(b)
        # Both sides end where a document ends, so no group has tokens of two documents.
        group_a, group_b, n = groups_of(first.size[a], second.size[b])
        many_a, many_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
        upto = group_a[ends_a - 1] + 1
        doc_of = np.repeat(np.arange(len(docs)), np.diff(upto, prepend=0))
        links = np.bincount(doc_of, weights=many_a * many_b.astype(np.float64), minlength=len(docs))
        holders, pairs, times = linked(a, b, group_a, group_b, doc_of, width)
        block.add(rows + np.array(docs)[holders], pairs, times)

        named = np.empty(len(a) + len(b), object)
        last_a, last_b = np.append(np.diff(group_a) > 0, True), np.append(np.diff(group_b) > 0, True)
        named[np.arange(len(a)) + (np.cumsum(many_b) - many_b)[group_a]] = np.where(last_a, first.last[a], first.then[a])
        named[np.arange(len(b)) + np.cumsum(many_a)[group_b]] = np.where(last_b, second.last[b], second.then[b])
        begin_a = begin_b = begin = 0
        for k, end_a, end_b, end, count in zip(docs, ends_a.tolist(), ends_b.tolist(), upto.tolist(), links.tolist()):
            text = b"".join(named[begin_a + begin_b:end_a + end_b].tolist())[:-1]
            out[k] |= {"n_a": end_a - begin_a, "n_b": end_b - begin_b, "n_groups": end - begin, "n_links": int(count), "groups_sha256": hashlib.sha256(text).hexdigest()}
            begin_a, begin_b, begin = end_a, end_b, end
        return out

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        width = len(_sides(vocabularies.value)[1].size)
        block = Block(row, parts, width)
        made = lambda found: pa.RecordBatch.from_pylist(found, FOUND)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            begin = 0
            while begin < len(texts):
                end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + SLICE_BYTES, "right")))
                found = slice_of(row, ids[begin:end].to_pylist(), [t or "" for t in texts[begin:end].to_pylist()], block)
                row, begin = row + len(found), end
                yield made(found)
                if block.size > BLOCK_RECORDS:
                    yield from (made([run]) for run in block.runs())
                    block = Block(row, parts, width)
        yield from (made([run]) for run in block.runs())

    return rows


def merged(runs: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
    """Several ordered runs of (pairs, numbers of documents) as one, by a heap; equal pairs add up."""
    def entries(pairs: bytes, counts: bytes) -> Iterator[tuple[int, int]]:
        return zip(np.cumsum(_loosened(pairs)).tolist(), _loosened(counts).tolist())

    pairs, counts = [], []
    for pair, same in groupby(heapq.merge(*(entries(*run) for run in runs)), itemgetter(0)):
        pairs.append(pair)
        counts.append(sum(n for _, n in same))
    return _squeezed(np.diff(np.array(pairs, np.int64), prepend=0)), _squeezed(np.array(counts, np.int64))


def _totals(width: int):
    """For runs ordered by part: each part's pairs, their numbers of documents, and whether it is their first id's highest."""
    def settled(part: int, runs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        pairs, counts = runs[0] if len(runs) == 1 else merged(runs)
        numbers, side = _loosened(counts), np.cumsum(_loosened(pairs)) // width
        begins = _changes(side)
        highest = np.repeat(np.maximum.reduceat(numbers, begins), np.diff(np.append(begins, len(side))))
        return pa.RecordBatch.from_pylist([{"part": part, "pairs": pairs, "counts": counts, "best": _squeezed(numbers == highest, "<u1")}],
                                          pa.schema([("part", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary()), ("best", pa.binary())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, runs = None, []
        for batch in batches:
            for part, pairs, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                if part != now and runs:
                    yield settled(now, runs)
                    runs = []
                now = part
                runs.append((pairs, sizes))
                if len(runs) == FAN_IN:
                    runs = [merged(runs)]
        if runs:
            yield settled(now, runs)

    return rows


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows ordered by part, its totals first: what the documents of each run get from its pairs, as one list for the run."""
    for batch in batches:
        for row, pairs, sizes, rows, times, counts, best in zip(*(c.to_pylist() for c in batch.columns[1:])):
            if row is None:
                known, numbers, highest = np.cumsum(_loosened(pairs)), _loosened(counts), _loosened(best, "<u1")
                continue
            at = np.repeat(np.searchsorted(known, np.cumsum(_loosened(pairs))), _loosened(sizes))
            docs, often = _loosened(rows, "<u4"), _loosened(times)
            total, top = np.zeros((2, int(docs.max()) + 1), np.int64)
            np.add.at(total, docs, numbers[at] * often)
            np.add.at(top, docs, highest[at] * often)
            yield pa.RecordBatch.from_pydict({"row": [row], "top": [_squeezed(top)], "total": [_squeezed(total)]})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For lists ordered by block: their sums, as a row for each document."""
    now, sums = None, np.zeros((2, 0), np.int64)

    def settled() -> pa.RecordBatch:
        held = np.flatnonzero(sums[1])
        return pa.RecordBatch.from_arrays([pa.array(held + (now or 0)), *map(pa.array, sums[:, held])], ["row", "n_best", "count_sum"])

    for batch in batches:
        for row, top, total in zip(*(c.to_pylist() for c in batch.columns)):
            if row != now:
                yield settled()
                now, sums = row, np.zeros((2, 0), np.int64)
            more = np.array([_loosened(top), _loosened(total)])
            if more.shape[1] > sums.shape[1]:
                sums, more = more, sums
            sums[:, :more.shape[1]] += more
    yield settled()


def align_tokens(docs: DataFrame, vocabularies: Tokenizers, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """One row per row of ``docs``: how the two tokenizers cut its text, and how common its pairs of tokens are.

    ``n_a`` and ``n_b`` count the tokens of a space and the text; ``n_groups`` the groups, and
    ``n_links`` the pairs of tokens within one. ``count_sum`` adds up over the links how many
    documents hold the same pair of ids; ``n_best`` counts those links whose pair is the most
    common of its first id, ties included. ``groups_sha256`` is a digest of all groups,
    written as ``1,2|3;4|5``.

    Texts that are null, empty, or that a tokenizer does not give back byte for byte have no
    tokens: zeros and an empty digest. Special tokens' names are plain text. Repeated rows
    are documents of their own. An empty table gives an empty result; other columns are not
    read. ``parts`` is the number of parts that the pairs are dealt into, by default twice
    ``spark.sql.shuffle.partitions``.
    """
    small_batches(docs)
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = parts or 2 * partitions
    width = len(_sides(vocabularies)[1].size)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = stored(texts.mapInArrow(_aligned(spark.sparkContext.broadcast(vocabularies), parts), f"{DOCUMENT}, {RUN}"), "token-alignment")

    runs = found.filter("part is not null")
    totals = stored(
        runs.select("part", "pairs", "sizes").repartitionById(partitions, F.col("part") % partitions).sortWithinPartitions("part")
        .mapInArrow(_totals(width), "part int, pairs binary, counts binary, best binary"), "token-alignment")
    nothing = F.lit(None).cast("binary")
    both = runs.select("part", "row", "pairs", "sizes", "rows", "times", nothing.alias("counts"), nothing.alias("best")).unionByName(
        totals.select("part", F.lit(None).cast("long").alias("row"), "pairs", "counts", "best"), allowMissingColumns=True)
    shares = (
        both.repartitionById(partitions, F.col("part") % partitions).sortWithinPartitions("part", F.col("row").asc_nulls_first())
        .mapInArrow(_shares, "row long, top binary, total binary")
        .repartition(partitions, "row").sortWithinPartitions("row").mapInArrow(_added, "row long, n_best long, count_sum long"))
    return found.filter("part is null").join(shares, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
