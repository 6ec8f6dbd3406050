"""Aligned tokens against a plain count of every link, on the made-up texts of this folder."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from velotrail.llm import token_alignment as alignment


@pytest.fixture(scope="module")
def tokenizers():
    """Each gives a text's ids and their bytes, or nothing where the bytes are not the text's."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def checked(text, ids, pieces):
        return list(zip(ids, pieces)) if b"".join(pieces) == f" {text}".encode() else []

    def byte_level(text):
        ids = first.encode(f" {text}", add_special_tokens=False).ids
        return checked(text, ids, [bytes(byte_of[c] for c in first.id_to_token(k)) for k in ids])

    def in_pieces(text):
        ids = second.encode(text)
        return checked(text, ids, [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in ids])

    return byte_level, in_pieces


def groups_of(text, tokenizers):
    """Lists of ids of both sides, cut wherever tokens of both end."""
    sides = [t(text) if text else [] for t in tokenizers]
    if not all(sides):
        return []
    groups, ids, ends = [], ([], []), [0, 0]
    queues = [iter(s) for s in sides]
    while True:
        k = 0 if ends[0] <= ends[1] else 1
        if ids[0] and ends[0] == ends[1]:
            groups.append(ids)
            ids = ([], [])
        token = next(queues[k], None)
        if token is None:
            return groups
        ids[k].append(token[0])
        ends[k] += len(token[1])


@pytest.mark.parametrize("small", [False, True])
def test_links(spark, docs, nothing, tokenizers, monkeypatch, small):
    """With small limits, texts are cut into many blocks and their runs merged in several turns."""
    if small:
        for name, value in {"SLICE_BYTES": 500, "BLOCK_RECORDS": 100, "LINKS_AT_ONCE": 7, "FAN_IN": 2}.items():
            monkeypatch.setattr(alignment, name, value)
    more = spark.createDataFrame([(20, "a <|endoftext|> b </s>", ""), (21, "holds ▁ itself", ""), (22, "  \n\n\t x" * 3000, ""), (23, "กำ" * 500, "")], docs.schema)
    rows = docs.unionByName(more)
    texts = [(r["doc_id"], r["text"]) for r in rows.collect()]
    links = [Counter((a, b) for first, second in groups_of(t, tokenizers) for a in first for b in second) for _, t in texts]
    held, highest = Counter(pair for own in links for pair in own), defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    expected = Counter()
    for (name, text), own in zip(texts, links):
        groups = groups_of(text, tokenizers)
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected[name, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), own.total(), sum(n for p, n in own.items() if held[p] == highest[p[0]]),
                 sum(n * held[p] for p, n in own.items()), hashlib.sha256(written.encode()).hexdigest() if groups else ""] += 1
    vocabularies = alignment.Tokenizers.read()
    assert Counter(map(tuple, alignment.align_tokens(rows, vocabularies, parts=5).collect())) == expected
    assert alignment.align_tokens(nothing, vocabularies).count() == 0
