"""Byte-level byte-pair encoding, and back.

A text is split by a pattern into words. A word's bytes are folded by Spark's higher-order
functions: again and again the neighbouring pair with the lowest rank merges, by a literal
rank map. The words of a corpus repeat, so the most frequent ones are folded once and kept
in a dictionary of bounded size that every task gets; a document's other words are folded
where they stand. Decoding joins the binary pieces that the ids name.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrail.llm.storage import named, numbered, small_batches, stored

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# The vocabulary's own split pattern, with Unicode's white space spelt out. Letters come first, as most words are made of them.
PATTERN = rf" ?\p{{L}}++|'(?:[stmd]|re|ve|ll)| ?\p{{N}}++| ?[^{SPACE}\p{{L}}\p{{N}}]++|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
DICTIONARY_WORDS = 1_500_000
FOLDED_BYTES = 96
BUCKETS = 1 << 15
ROWS = 500


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as one literal: maps from token (a character per byte) to rank, in buckets by CRC-32, as Spark searches a map in order."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        name = token.decode("latin-1")
        buckets[crc32(name.encode()) % BUCKETS][name] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fold_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each word in an array of words of at most ``FOLDED_BYTES`` bytes; null for longer ones.

    While a word is folded, an array has a number for each of its parts: where it starts, and
    above that the rank of the pair that it forms with the next part. The least number is the
    pair to merge, the first of equal ones, and only the pairs on either side get new ranks.
    """
    none = 1 << 40

    def encode(buckets: Column, word: Column) -> Column:
        def rank(token: Column) -> Column:
            return F.get(buckets, (F.crc32(token.cast("binary")) % BUCKETS).cast("int"))[token]

        def fold(name: Column) -> Column:
            def start(parts: Column, k: Column) -> Column:
                return F.coalesce(F.get(parts, k).bitwiseAND(F.lit(255)).cast("int"), F.length(name))

            def between(a: Column, b: Column) -> Column:
                return F.substr(name, a + 1, b - a)

            def paired(a: Column, middle: Column, b: Column) -> Column:
                """The part from ``a`` to ``middle``, with the next one up to ``b``."""
                return F.coalesce(F.when(middle < F.length(name), rank(between(a, b)).cast("long")), F.lit(none)) * 256 + a

            def merged(parts: Column, _: Column) -> Column:
                def merge(k: Column) -> Column:  # part k, from 0, takes in the next one
                    return F.transform(F.filter(parts, lambda x, i: i != k + 1), lambda x, i: F.when(
                        i == k, paired(start(parts, k), start(parts, k + 2), start(parts, k + 3))).when(
                        i == k - 1, paired(start(parts, k - 1), start(parts, k), start(parts, k + 2))).otherwise(x))

                lowest = F.array_min(parts)
                return F.when(lowest >= none * 256, parts).otherwise(_let((F.array_position(parts, lowest) - 1).cast("int"), merge))

            letters = F.transform(F.sequence(F.lit(0), F.length(name) - 1), lambda k: paired(k, k + 1, k + 2))
            return _let(F.aggregate(F.sequence(F.lit(2), F.length(name)), letters, merged),
                        lambda parts: F.transform(parts, lambda x, i: rank(between(start(parts, i), start(parts, i + 1)))))

        return _let(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), lambda name: _let(
            rank(name), lambda whole: F.when(whole.isNotNull(), F.array(whole)).when(F.length(name) <= FOLDED_BYTES, fold(name))))

    return _let(_rank_map(ranks), lambda buckets: F.transform(words, lambda word: encode(buckets, word)))


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one long word by the same merges, in a heap, so that time grows with its length and not with the square."""
    if word in ranks:
        return [ranks[word]]
    ends, after = [k + 1 for k in range(len(word))], [k + 1 for k in range(len(word))]
    before, alive = [k - 1 for k in range(len(word))], [True] * len(word)
    heap = [(r, k, k + 2) for k in range(len(word) - 1) if (r := ranks.get(word[k:k + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, k, end = heapq.heappop(heap)
        if not alive[k] or after[k] == len(word) or ends[after[k]] != end:
            continue
        gone = after[k]
        alive[gone], ends[k], after[k] = False, end, after[gone]
        if after[k] < len(word):
            before[after[k]] = k
        for a in (before[k], k):
            if a >= 0 and after[a] < len(word) and (r := ranks.get(word[a:ends[after[a]]])) is not None:
                heapq.heappush(heap, (r, a, ends[after[a]]))
    return [ranks[word[k:ends[k]]] for k in range(len(word)) if alive[k]]


def _frequent(pieces: DataFrame) -> DataFrame:
    """The most frequent words of at most ``FOLDED_BYTES`` bytes, ``DICTIONARY_WORDS`` of them at most."""
    counts = stored(
        pieces.select(F.explode("pieces").alias("word")).groupBy("word").count()
        .filter(F.octet_length("word") <= FOLDED_BYTES).select("word", F.floor(F.log2("count") * 16).alias("level")), "bpe-words")
    kept, least = 0, None
    for level, n in sorted(map(tuple, counts.groupBy("level").count().collect()), reverse=True):
        kept += n
        if kept > DICTIONARY_WORDS:
            break
        least = level
    return counts.filter(F.lit(False) if least is None else F.col("level") >= least).select("word")


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every (start, length), one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of few rows, so that what a task holds at once stays small."""
    for k in range(0, len(batch), ROWS):
        yield batch.slice(k, ROWS)


def _look_up(dictionary, ranks, decode: bool, names: list[str]):
    """Each row's ids (and with ``decode`` their bytes) in stretches, and the words that belong between the stretches, as the dictionary doesn't have them."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, checks, starts, flat = dictionary.value
        piece = _pieces(ranks.value) if decode else None
        for batch in (part for whole in batches for part in _parts(whole)):
            lists = batch.column("pieces")
            coded = lists.flatten().dictionary_encode()
            unique = coded.dictionary.cast(pa.binary()).to_pylist()
            sought = np.array([xxhash.xxh64_intdigest(w, 42) for w in unique], np.uint64).view(np.int64)
            place = np.minimum(np.searchsorted(hashes, sought), len(hashes) - 2)
            unknown = (hashes[place] != sought) | (checks[place] != np.fromiter(map(crc32, unique), np.int64, len(unique)))
            # Words that are too long to fold are merged here, and follow the dictionary's ids.
            own = {k: merge_long(unique[k], ranks.value) for k in np.flatnonzero(unknown).tolist() if len(unique[k]) > FOLDED_BYTES}
            begins, lengths = starts[place], starts[place + 1] - starts[place]
            held, end = [flat], len(flat)
            for k, ids in own.items():
                begins[k], lengths[k], unknown[k] = end, len(ids), False
                held.append(np.array(ids, np.uint32))
                end += len(ids)
            values = np.concatenate(held) if own else flat
            codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            found, texts, others, begin = [], [], [], 0
            for end in ends.tolist():
                row = codes[begin:end]
                cold = np.flatnonzero(unknown[row])
                many = np.where(unknown[row], 0, lengths[row])
                ids = values[_ragged(begins[row], many)]
                cuts = [0, *(np.cumsum(many)[cold]).tolist(), len(ids)]
                found.append([ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])])
                others.append(coded.dictionary.take(pa.array(row[cold])).to_pylist() if len(cold) else [])
                if decode:
                    texts.append([b"".join(map(piece.__getitem__, ids[a:b].tolist())) for a, b in zip(cuts, cuts[1:])])
                begin = end
            kept = batch.drop_columns(["pieces"])
            columns = [pa.array(others, pa.list_(pa.string())), pa.array(found, pa.list_(pa.binary()))] + [pa.array(texts, pa.list_(pa.binary()))] * decode
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names)

    return rows


def _join(stretches: Column, between: Column) -> Column:
    """Binary pieces one after the other: a stretch, what follows it, the next stretch, and so on."""
    def joined(follows: Column) -> Column:
        return F.array_join(F.transform(stretches, lambda part, k: F.concat(part.cast("string"), F.coalesce(F.get(follows, k).cast("string"), F.lit("")))), "")

    return F.when(F.size(stretches) == 1, F.get(stretches, F.lit(0))).otherwise(_let(between, joined).cast("binary"))


def _as_bytes(ids: Column) -> Column:
    """Ids as four bytes each, lowest first."""
    def turned(k: Column) -> Column:
        k = k.cast("long")
        return sum((F.shiftleft(F.shiftright(k, 8 * at).bitwiseAND(F.lit(255)), 24 - 8 * at) for at in range(1, 4)), F.shiftleft(k.bitwiseAND(F.lit(255)), 24))

    return F.unhex(F.array_join(F.transform(ids, lambda k: F.lpad(F.hex(turned(k)), 8, "0")), ""))


def _token_names(ranks: dict[bytes, int]) -> Column:
    """The tokens by rank, a character per byte, as one literal."""
    names = [""] * (max(ranks.values(), default=0) + 1)
    for token, rank in ranks.items():
        names[rank] = token.decode("latin-1")
    return F.from_json(F.lit(json.dumps(names)), "array<string>")


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", decoded: str | None = None) -> DataFrame:
    """``docs`` without ``text_col`` and with ``ids``: the text's token ids, each as four bytes, lowest first.

    Special tokens in a text are ordinary text. A null or empty text has no ids. Rows are
    encoded each for itself, so repeated rows and ties need no rule; an empty table gives an
    empty result. With ``decoded``, a column of that name gets the bytes decoded from the ids,
    in the same pass. Other columns stay as they are, whatever their names; only ``ids`` and
    ``decoded`` are replaced.
    """
    small_batches(docs)
    context = docs.sparkSession.sparkContext
    columns = numbered(docs)
    text = columns.columns[docs.columns.index(text_col)]
    fields = [f for f, name in zip(columns.schema, docs.columns) if name not in (text_col, "ids", decoded)]
    names = [f.name for f in fields]
    split = columns.select(*names, F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PATTERN), F.lit(0)).alias("pieces"))

    # The dictionary: words by two hashes, and where their ids start among all ids. The last two entries are no words.
    frequent = _frequent(split.select("pieces")).select("word", F.get(fold_words(F.array("word"), ranks), F.lit(0)).alias("ids"))
    table = frequent.select(F.xxhash64("word").alias("hash"), F.crc32("word").alias("check"), F.size("ids").alias("n"), "ids").toArrow()
    hashes, checks, lengths = (table.column(c).to_numpy() for c in ("hash", "check", "n"))
    order = np.argsort(hashes)
    flat = np.concatenate([np.empty(0, np.uint32), *(x.flatten().to_numpy().astype(np.uint32) for x in table.column("ids").chunks), np.zeros(1, np.uint32)])
    flat = flat[np.append(_ragged((np.cumsum(lengths) - lengths)[order], lengths[order]), len(flat) - 1)]
    dictionary = context.broadcast((
        np.append(hashes[order], [2**63 - 1] * 2), np.append(checks[order], [-1] * 2).astype(np.int64), np.concatenate(([0], np.cumsum(lengths[order]), [0, 0])).astype(np.int64), flat))

    more = ["words", "found", *["texts"] * (decoded is not None)]
    looked_up = split.mapInArrow(_look_up(dictionary, context.broadcast(ranks), decoded is not None, [*names, *more]),
                                 _declared(fields, "words array<string>", "found array<binary>", *["texts array<binary>"] * (decoded is not None)))
    own = named(docs, without=(text_col, "ids", *([decoded] if decoded else [])))

    def filled(folded: Column) -> Column:
        out = [_join(F.col("found"), F.transform(folded, _as_bytes)).alias("ids")]
        if decoded is not None:
            spelt = _let(_token_names(ranks), lambda tokens: F.transform(folded, lambda ids: F.encode(F.array_join(F.transform(ids, lambda k: F.get(tokens, k)), ""), "ISO-8859-1")))
            out.append(_join(F.col("texts"), spelt).alias("decoded"))
        return F.struct(*out)

    whole = looked_up.withColumn("filled", _let(fold_words(F.col("words"), ranks), filled))
    return whole.select(*own, F.col("filled.ids").alias("ids"), *([F.col("filled.decoded").alias(decoded)] if decoded else []))


def _declared(fields: list[T.StructField], *more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), *more])


def _pieces(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for in column ``into``; null ids give no bytes."""
    encoded = encoded.drop(into)
    at, names = encoded.columns.index("ids"), [*encoded.columns, into]
    shared = encoded.sparkSession.sparkContext.broadcast(_pieces(ranks))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            texts = [b"".join(map(shared.value.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names)

    return encoded.mapInArrow(rows, _declared(list(encoded.schema), f"`{into}` binary"))
