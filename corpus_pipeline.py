"""From raw documents to training tokens, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, base), where ``base`` is the
folder of tables, and returns the documents it keeps with the columns of ``docs``; the last
one returns tokens. ``run`` applies them all, writing each stage's result before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.llm.bpe import encode_texts, read_ranks
from velotrail.llm.decontaminate import without_test_text
from velotrail.llm.line_dedup import without_repeated_passages
from velotrail.llm.simhash import without_near_duplicates
from velotrail.llm.storage import named, numbered, stored
from velotrail.llm.toxicity import fit_toxicity
from velotrail.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, does not call toxic."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(base, "labels")))
    return model.rate(numbered(docs), text_col=f"c{docs.columns.index('text')}", into="toxicity").filter("toxicity < 0.5").select(*named(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the passages of several lines, or one long line, that stand earlier; ``n_chars`` follows the text."""
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return without_near_duplicates(docs, shingle=3, radius=2)


def drop_test_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without ten words in a row from the benchmark."""
    return without_test_text(docs, spark.read.parquet(table_path(base, "benchmark")), size=10)


def to_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document's token ids (four bytes each, lowest first), their number, and the text decoded from them."""
    encoded = encode_texts(numbered(docs), read_ranks(), text_col=f"c{docs.columns.index('text')}", decoded="decoded")
    return encoded.select(*named(docs, without=("text", "ids", "n_tokens")), "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_test_text),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The training tokens of the ``documents`` table in ``base``."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name.replace(' ', '-')}")
    return docs
