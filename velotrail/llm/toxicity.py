"""Toxic documents by two Kneser-Ney models, one of toxic and one of ordinary text.

Both models share their backoff counts: in how many documents of the whole corpus a word
stands. Of a class's own counts, everything that these explain is discounted, chance
included; the discounted mass goes to the backoff. So a word that a class uses like any
other text is as likely in either class, however rare it is, and only words that really
belong to a class stand out.

A document is toxic when its log-likelihood per word is higher under the toxic model than
under the ordinary one, by more than a margin that the labelled documents decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.decontaminate import words_of
from velotrail.llm.storage import named, numbered, small_batches, stored

# Labelled documents that the class counts come from, at most; the backoff counts come from all documents.
LABELLED_ROWS = 50_000
# Standard deviations by which a class's count must exceed what the backoff explains.
CHANCE = 2.5
COUNTED_WORDS = 200_000
CLASSES = ("ordinary", "toxic")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word stands: of all, and of the two classes."""
    counts: dict[bytes, list[int]] = {}

    def told() -> pa.RecordBatch:
        numbers = np.array(list(counts.values()), np.int64).reshape(-1, 3)
        found = pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), *map(pa.array, numbers.T)], ["word", "every", *CLASSES])
        counts.clear()
        return found

    for batch in batches:
        for text, toxic in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
            for word in set(words_of(text.as_py())):
                held = counts.setdefault(word, [0, 0, 0])
                held[0] += 1
                if toxic is not None:
                    held[1 + toxic] += 1
            if len(counts) > COUNTED_WORDS:
                yield told()
    yield told()


@dataclass
class ToxicityModel:
    """``evidence``: how much likelier a word is in toxic text, as a logarithm, for words where that differs from unknown words.

    ``margin`` is the evidence per word from which on a document is toxic.
    """

    evidence: dict[bytes, float] = field(default_factory=dict)
    margin: float = 1.0

    def per_word(self, text: bytes | None) -> float:
        """The difference of the two log-likelihoods, divided by the number of words; 0 for a text without words."""
        words = words_of(text)
        return sum(map(self.evidence.get, words, repeat(0.0))) / len(words) if words else 0.0

    def rate(self, docs: DataFrame, text_col: str = "text", into: str = "toxicity") -> DataFrame:
        """``docs`` with a score from 0 to 1 in column ``into`` (replaced if there); 0.5 and more means toxic.

        Null and empty texts score like texts of unknown words, which are not toxic. An empty
        table gives an empty result. Other columns stay as they are.
        """
        small_batches(docs)
        docs = docs.drop(into)
        rows = numbered(docs)
        at, names = docs.columns.index(text_col), [*rows.columns, "score"]
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            for batch in batches:
                found = np.array([model.per_word(x.as_py()) for x in batch.column(at).cast(pa.binary())], np.float64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(np.clip(4 * (1 - found / model.margin), -500, 500))))], names)

        scored = rows.mapInArrow(rated, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", score double")
        return scored.select(*named(docs), F.col("score").alias(into))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from the rows of ``docs`` that ``labels`` marks 1 (toxic) or 0, and from the words of all ``docs``.

    Of more than ``labelled_rows`` labels about that many are used, chosen by a hash of the id,
    so that the labels fit every task. Labels that are null or have no document are left
    out; an id labelled twice counts as toxic if one label says so. Without both classes no
    text is toxic.
    """
    small_batches(docs)
    marks = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    total = marks.count()
    if total > labelled_rows:
        marks = marks.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * labelled_rows / total))
    marks = F.broadcast(stored(marks, "toxicity"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    counts = stored(
        texts.join(marks, "id", "left").select("text", "toxic").mapInArrow(_word_counts, "word binary, every long, ordinary long, toxic long")
        .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("every", *CLASSES)]), "toxicity")
    every, *sizes = counts.agg(*[F.sum(c) for c in ("every", *CLASSES)]).first()
    if not every or not all(sizes):
        return ToxicityModel()
    kept = []
    for name, size in zip(CLASSES, sizes):
        expected = F.col("every") * (size / every)
        kept.append(F.greatest(F.col(name) - expected - CHANCE * F.sqrt(F.greatest(expected, F.lit(1.0))), F.lit(0.0)).alias(name))
    # A word that a class keeps stands in several labelled documents, so their number is bounded too.
    rows = counts.select("word", F.col("every") / every, *kept).filter("ordinary > 0 or toxic > 0").collect()
    if not rows:
        return ToxicityModel()
    backoff = np.array([r[1] for r in rows])
    own = np.array([r[2:] for r in rows]) / sizes
    freed = 1 - own.sum(axis=0)
    ratio = np.log((own + freed * backoff[:, None]) / freed)
    model = ToxicityModel({bytes(r[0]): float(x) for r, x in zip(rows, ratio[:, 1] - ratio[:, 0])})

    # The margin: the fewest labelled documents on the wrong side, midway to the next document, and never below unknown words.
    found = texts.join(marks, "id").mapInArrow(_differences(model), "x double, toxic int").toArrow()
    x, toxic = found.column("x").to_numpy(), found.column("toxic").to_numpy()
    order = np.argsort(x)
    x, toxic = np.append(x[order], np.inf), toxic[order]
    wrong = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum((1 - toxic)[::-1])[::-1], 0)
    wrong[np.append(False, x[1:] == x[:-1]) | (x <= 0)] = len(x)
    best = int(np.argmin(wrong))
    below = max(x[best - 1], 0.0) if best else 0.0
    model.margin = float((below + x[best]) / 2 if np.isfinite(x[best]) else below + 1.0)
    return model


def _differences(model: ToxicityModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.per_word(x.as_py()) for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column("toxic")], ["x", "toxic"])

    return rows
