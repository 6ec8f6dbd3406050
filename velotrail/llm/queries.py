"""One job per operator over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.llm.bpe import encode_texts, read_ranks
from velotrail.llm.decontaminate import find_test_text
from velotrail.llm.exact_dedup import exact_copies
from velotrail.llm.licenses import find_licenses
from velotrail.llm.line_dedup import without_repeated_passages
from velotrail.llm.repeated_spans import without_repeated_spans
from velotrail.llm.sharding import into_shards
from velotrail.llm.simhash import near_duplicates
from velotrail.llm.token_alignment import Tokenizers, align_tokens
from velotrail.llm.toxicity import fit_toxicity
from velotrail.llm.url_filter import Rule, judge_urls
from velotrail.session import table_path

URL_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Per document its SimHash fingerprint (hex) and the smallest id among its near-duplicates."""
    found = near_duplicates(_table(spark, base, "documents"), shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """Per document how much benchmark text it holds, and a digest of the items found."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = find_test_text(docs, _table(spark, base, "benchmark"), size=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("group"))
    return into_shards(rows, 24, "size", "group").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def judge_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page's host, path, the longest URL rule that fits, and whether the page is allowed."""
    return judge_urls(_table(spark, base, "pages"), URL_RULES)


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Per document which one of its exact copies (white space aside) stays."""
    return exact_copies(_table(spark, base, "documents"))


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by their CRC-32, is held out from learning."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = fit_toxicity(docs, _table(spark, base, "labels").filter(~held_out))
    return model.rate(docs, into="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of several lines, or one long line, that stand earlier in the corpus."""
    return without_repeated_passages(_table(spark, base, "documents"))


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens: their number, a digest of the ids, and a digest of the text decoded from them."""
    ranks = read_ranks()
    encoded = encode_texts(_table(spark, base, "documents").select("doc_id", "text"), ranks, decoded="decoded")
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """Per document what is left after every 100-byte string that starts earlier in the corpus is taken out."""
    return without_repeated_spans(_table(spark, base, "documents"), 100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Per document the licence notices found in it, and the name of the one that covers its template best."""
    best = F.get(F.array_sort("notices", lambda a, b: F.when(a["coverage"] > b["coverage"], -1).when(a["coverage"] < b["coverage"], 1).otherwise(a["first_word"] - b["first_word"])), F.lit(0))
    return find_licenses(_table(spark, base, "documents")).select("doc_id", best["name"].alias("license"), best["coverage"].alias("coverage"), "notices")


def align_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document how a byte-level and a piece tokenizer cut it, and how common its linked tokens are in the corpus."""
    return align_tokens(_table(spark, base, "documents"), Tokenizers.read())
