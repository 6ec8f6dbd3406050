"""Every operator against a brute-force version on small made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from velotrail.llm import bpe, components, decontaminate, exact_dedup, licenses, line_dedup, repeated_spans, sharding, simhash, toxicity, url_filter


@pytest.fixture(scope="module")
def texts(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


@pytest.mark.parametrize("digests", [(exact_dedup.short_digest,), (lambda chunk: chunk[:1],)])
def test_exact_copies(docs, nothing, texts, digests):
    """The second digest collides often, so chunks have to be told apart by comparison."""
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub("[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0))
    got = exact_dedup.exact_copies(docs, digests=digests).collect()
    assert len(got) == len(texts) and exact_dedup.exact_copies(nothing).count() == 0
    assert sum(r["kept"] for r in got) == len(groups)
    expected = {(i, min(g)[2], len(g)) for g in groups.values() for _, unnamed, i in g if not unnamed}
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got if r["doc_id"] is not None} == expected


def test_shards(docs, nothing):
    rows = docs.select("doc_id", "shard", F.octet_length(F.coalesce("text", F.lit(""))).alias("size"), "text")
    got = sharding.into_shards(rows, 3, "size", "text").collect()
    assert len(got) == rows.count() and sharding.into_shards(nothing.withColumn("size", F.lit(1)), 3, "size", "text").count() == 0
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        homes[r["text"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())


def test_schedule_is_even():
    sizes = [(str(k), random.Random(k).randrange(1, 100)) for k in range(500)]
    loads = Counter()
    for name, shard in sharding.schedule(sizes, 7).items():
        loads[shard] += dict(sizes)[name]
    assert max(loads.values()) - min(loads.values()) <= 2


def test_url_rules(spark):
    rules = [url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"), url_filter.Rule("b.org/pri", "block")]
    cases = {"http://X.Example.NET/en/1?q": ("x.example.net", "/en/1", "example.net/en/", "allow"), "https://a.net/EN/": ("a.net", "/EN/", "net/", "block"),
             "https://a.net": ("a.net", "", None, "allow"), "https://b.org/private#x": ("b.org", "/private", "b.org/pri", "block"),
             "https://bb.org/private": ("bb.org", "/private", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    assert [tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()] == list(cases.values())


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_test_text(spark, docs, nothing, texts, block_bytes):
    """Small blocks scan the documents several times and must find the same."""
    items = [(1, "W1X3 w1x4, w1x5 w1x6 w1x7 w1x8 w1x9 w1x10 w1x11 line 2"), (2, "naïve 漢字かな"), (3, "not there"), (4, None), (5, ""), (2, "naïve 漢字かな")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = Counter()
    for i, t in texts:
        own, hit, found = words(t), set(), set()
        for name, item in items:
            w = words(item)
            n = min(10, len(w))
            for run in [w[k:k + n] for k in range(len(w) - n + 1)] if n else []:
                for k in range(len(own) - n + 1):
                    if own[k:k + n] == run:
                        hit.update(range(k, k + n))
                        found.add(str(name))
        expected[i, len(own), len(hit), tuple(sorted(found))] += 1
    got = decontaminate.find_test_text(docs, benchmark, block_bytes=block_bytes).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got) == expected
    assert decontaminate.without_test_text(docs, benchmark).columns == docs.columns and decontaminate.find_test_text(nothing, benchmark).count() == 0


def test_simhash_links(spark, monkeypatch):
    """Chains and dense groups of fingerprints, in tiles of several parts."""
    monkeypatch.setattr(simhash, "PART_ROWS", 7)
    draw = random.Random(1)
    values = {draw.getrandbits(64) for _ in range(60)}
    for v in list(values)[:12]:
        for _ in range(15):
            v ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(v)
    values = sorted(v - (1 << 63) for v in values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["root"] for r in components.components(simhash.links_within(frame, 2)).collect()}
    together = defaultdict(set)
    for v in values:
        together[found.get(v, v)].add(find(v))
    assert all(len(x) == 1 for x in together.values()) and len(together) == len({find(v) for v in values})


def test_near_duplicates(docs, nothing, texts):
    def fingerprint(t):
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    got = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64) for r in got) == Counter((i, fingerprint(t)) for i, t in texts)
    components_ = {r["doc_id"]: r["component_id"] for r in got}
    assert (components_[3], components_[8], components_[5], components_[9], components_[None]) == (1, 1, 4, 9, None)
    kept = simhash.without_near_duplicates(docs).collect()
    assert len(kept) == len({r["component_id"] for r in got}) and simhash.near_duplicates(nothing).count() == 0


def test_repeated_passages(docs, nothing):
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_passages(docs).collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(got[i]["text"] == before[i] for i in (1, 4, 5, 6, 7, 9, None))
    assert got[3]["n_lines_removed"] >= 10 and 0 < got[2]["n_lines_removed"] < 13
    kept = got[2]["text"].split("\n")
    assert kept[0] == "another start" and kept[-1] == "another end" and got[2]["shard"] == "kept"
    assert line_dedup.without_repeated_passages(nothing).count() == 0


def test_short_passages_go_whole(spark):
    """Made-up passages of two to five lines and of one long line, each between lines of its own or beside another passage."""
    draw = random.Random(5)
    passages = [[f"passage {p} line {k}" for k in range(2 + p % 4)] for p in range(12)] + [["long " + "word " * 60]]
    rows = [(0, "\n".join(line for p in passages for line in [*p, "", f"after {p[0]}"]))]
    for k in range(1, 40):
        rows.append((k, "\n".join([f"own {k}", *passages[draw.randrange(13)], *passages[draw.randrange(13)], f"own end {k}"])))
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: f"own {k}\nown end {k}" if k else rows[0][1] for k in got} and len(got) == 40


def test_repeated_spans(docs, nothing, texts):
    seen, expected = set(), {}
    for i, t in sorted({x for x in texts if x[0] is not None}):
        data, gone = (t or "").encode(), set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        expected[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), bytes(b for p, b in enumerate(data) if p not in gone))
    got = repeated_spans.without_repeated_spans(docs).collect()
    assert len(got) == len(texts) and repeated_spans.without_repeated_spans(nothing).count() == 0
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got if r["doc_id"] is not None} == expected


def test_byte_pairs(docs, nothing, texts, monkeypatch):
    """Ids as tiktoken gives them, with a dictionary of few words, so that most are folded in place."""
    monkeypatch.setattr(bpe, "DICTIONARY_WORDS", 40)
    ranks = bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    ids = lambda t: b"".join(k.to_bytes(4, "little") for k in other.encode_ordinary(t or ""))
    assert Counter((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in got) == Counter((i, ids(t), (t or "").encode()) for i, t in texts)
    assert bpe.encode_texts(nothing, ranks).count() == 0


def test_toxicity(spark, nothing):
    """Two made-up rude words mark the toxic texts; held-out ones are told apart."""
    draw = random.Random(3)
    rows = [(k, " ".join([*(f"w{draw.randrange(50)}" for _ in range(30)), *["grumblefoot", "snarkbottle"] * (k % 4 == 0)]), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, y int")
    labels = docs.filter("doc_id < 300").select("doc_id", F.col("y").alias("toxic"))
    got = toxicity.fit_toxicity(docs, labels).rate(docs.unionByName(docs.limit(1).withColumn("text", F.lit(None).cast("string")))).filter("doc_id >= 300").collect()
    assert all((r["toxicity"] >= 0.5) == r["y"] for r in got)
    assert toxicity.fit_toxicity(docs, labels.filter("toxic = 0")).rate(docs).filter("toxicity >= 0.5").count() == 0
    assert toxicity.fit_toxicity(nothing, labels).rate(nothing).count() == 0


def test_rare_toxic_words_count(spark):
    """Each made-up rude word stands in four toxic texts to learn from, once in each."""
    draw = random.Random(4)
    rows = [(k, " ".join([*(f"w{draw.randrange(50)}" for _ in range(30)), *[f"rude{k // 4 % 25}"] * (k % 4 == 0)]), int(k % 4 == 0)) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, y int")
    model = toxicity.fit_toxicity(docs, docs.filter("doc_id < 400").select("doc_id", F.col("y").alias("toxic")))
    assert all((r["toxicity"] >= 0.5) == r["y"] for r in model.rate(docs).filter("doc_id >= 400").collect())


def test_licenses(spark, nothing):
    filler = " ".join(f"word{k}" for k in range(50))
    cases = {f"{filler}\nLicensed under the Apache License, Version 2.0.\n{filler}": ["Apache-2.0"], filler: [], None: [],
             f"Released under the MIT License. {filler} this work is hereby licensed under the GNU General Public License version 3": ["MIT", "GPL-3.0"]}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [[n["name"] for n in r["notices"]] for r in licenses.find_licenses(docs).orderBy("doc_id").collect()] == list(cases.values())
    assert licenses.find_licenses(nothing).count() == 0
    assert licenses.align(list("xabcdy"), list("abzcd")) == [(1, 0), (2, 1), (3, 3), (4, 4)]


def test_related_licenses_are_told_apart():
    templates = licenses._templates()
    scanner = licenses.Scanner(templates, 0.8)
    names = lambda text: [x["name"] for x in scanner.scan(text.encode())]
    assert [(name, names(f"some words before {text} and after")) for name, text, _ in templates] == [(name, [name]) for name, _, _ in templates]
    bsd = next(text for name, text, _ in templates if name == "BSD-3-Clause")
    assert names(bsd.replace("the University", "Example Works")) == ["BSD-3-Clause"]
    for text, expected in {
        "Released under the Apache License.": [], "released under the BSD License": [], "The film was released under the old license": [],
        "licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"], "Licensed under CC BY 3.0": ["CC-BY-3.0"],
    }.items():
        assert names(text) == expected


def test_long_words_merge_alike():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    other = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    for seed in range(20):
        word = "".join(random.Random(seed).choices("abehnorst", k=300))
        assert bpe.merge_long(word.encode(), ranks) == other.encode_ordinary(word)
