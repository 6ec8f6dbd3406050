"""The corpus pipeline, stage by stage, on made-up documents with every kind of odd row and columns that clash with working names."""

import random

import pytest
from pyspark.sql import functions as F

from velotrail.llm import line_dedup

corpus_pipeline = pytest.importorskip("corpus_pipeline")
CLASHING = ("n_words", "_text", "_source", "_hit", "ids", "c0", "row", "drop", "toxicity", "id", "version", "score", "old")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    plain = lambda k: " ".join(f"w{draw.randrange(400)}" for _ in range(k))
    question = plain(14)
    texts = [plain(60) for _ in range(80)] + [f"{plain(30)} snarkbottle grumblefoot {plain(10)}" for _ in range(20)]
    texts += [texts[0], None, "", "   ", f"{plain(20)} {question} {plain(20)}", "word " * 60_000, "é漢字🙂 " * 50, texts[1]]
    passage = "\n".join(plain(12) for _ in range(5))
    texts += [f"{plain(30)}\n{passage}\n{plain(30)}" for _ in range(3)]
    rows = [(k, t, *["kept"] * len(CLASHING)) for k, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[3]], ", ".join(["doc_id long, text string", *(f"`{c}` string" for c in CLASHING)])).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(k, 0, int(80 <= k < 100)) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = {"toxicity": 20, "line dedup": 0, "near-duplicates": None, "decontamination": 1, "tokens": 0}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        kept = stage(spark, docs, folder).cache()
        gone = docs.count() - kept.count()
        # Copies, texts without words, and a row that is there twice.
        assert gone == expected[name] if expected[name] is not None else gone >= 5, name
        assert name == "tokens" or kept.columns == docs.columns
        clashing = [c for c in CLASHING if c != "ids"]
        assert kept.filter(" or ".join(f"`{c}` <> 'kept'" for c in clashing)).count() == 0, name
        if name == "line dedup":
            assert kept.filter("doc_id in (109, 110)").agg(F.max(F.size(F.split("text", "\n")))).first()[0] == 2
        docs = kept
    tokens = corpus_pipeline.run(spark, folder)
    assert sorted(tokens.columns) == sorted(docs.columns) and tokens.count() == docs.count()


def test_one_whole_copy_of_a_passage_stays(spark):
    """Passages of made-up lines that overlap, stand side by side, or repeat inside a text."""
    draw = random.Random(6)
    lines = [f"line {k}" for k in range(40)]
    passages = [lines[a:a + draw.randrange(2, 9)] for a in range(0, 36, 3)]
    texts = ["aa\nbb", "aa\nbb\ncc", "bb\ncc"] + ["\n".join(x for p in draw.choices(passages, k=draw.randrange(1, 4)) for x in [*p, *[f"own {draw.random()}"] * draw.randrange(2)]) for _ in range(60)]
    rows = line_dedup.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    left = {r["doc_id"]: r["text"].split("\n") for r in rows}
    pairs = {pair for own in left.values() for pair in zip(own, own[1:])}
    assert sum(r["n_lines_removed"] for r in rows) > 100
    assert {line for t in texts for line in t.split("\n")} == {line for own in left.values() for line in own if line or own != [""]}
    assert ("bb", "cc") in pairs and ("aa", "bb") in pairs
