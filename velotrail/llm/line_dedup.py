"""Repeated passages of lines, by content-defined chunks.

Every text is cut into chunks of lines, and a chunk that stands earlier in the corpus too
goes. Where a text is cut depends only on the lines around the cut, so inserting or deleting
lines moves no other cut:

* where two lines that follow one another do so more rarely than the lines beside them, as
  a repeated passage begins or ends there, and between equal lines;
* inside a long repeated passage, where a rolling hash over the hashes of two lines is lower
  than those beside it, about every third line. So two passages that only overlap still have
  chunks in common.

Chunks don't overlap: of each, one whole copy stays. A chunk of a single line only goes if
the line is long, or together with the chunk beside it. Lines are told apart by 128-bit identifiers, after those of different lines
were compared byte by byte. Blank lines do not count: the lines on either side of them are
neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrail.llm.storage import named, numbered, stored

# From about 35 words on, a line is a passage by itself.
LONG_LINE = 200
# For a column ``text``: its lines that aren't blank, as (line, a, b, chars, next_a, next_b); a and b identify a line.
LINES_SQL = r"""
flatten(transform(array(filter(
  transform(split(text, '\n', -1), (line, k) -> named_struct('line', k, 'a', xxhash64(line), 'b', xxhash64(1, line), 'chars', length(line), 'blank', not line rlike '\\S')),
  x -> not x.blank)), lines -> transform(lines, (x, i) -> named_struct(
    'line', x.line, 'a', x.a, 'b', x.b, 'chars', x.chars, 'next_a', get(lines, i + 1).a, 'next_b', get(lines, i + 1).b))))
"""
KEPT_LINES_SQL = r"""
array_join(transform(array(split(old, '\n', -1)), lines -> array_join(transform(array_except(sequence(0, size(lines) - 1), drop), k -> lines[k]), '\n')), '')
"""


def _chunks(lines: DataFrame) -> DataFrame:
    """Chunks of the texts' lines: where they start, which lines they have, two hashes over them, and whether the lines at either end are often followed like here."""
    follow = ["a", "b", "next_a", "next_b"]
    times = lines.filter("next_a is not null").groupBy(*follow).agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    known = lines.join(times, follow, "left").select("row", "id", "version", "line", "a", "b", "chars", F.coalesce("times", F.lit(1)).alias("times"), F.xxhash64(*follow).alias("rolling"),
                                                       ((F.col("a") == F.col("next_a")) & (F.col("b") == F.col("next_b"))).alias("same"))
    in_text = Window.partitionBy("row").orderBy("line")

    def beside(column: str, otherwise) -> tuple:
        return tuple(F.coalesce(f(column).over(in_text), F.lit(otherwise)) for f in (F.lag, F.lead))

    before, after = beside("times", 1)
    edges = known.withColumns({"tied": before > 1, "edge": (F.col("times") == 1) | F.col("same") | (F.col("times") < before) | (F.col("times") < after)})
    (edge_before, edge_after), (low, high) = beside("edge", True), beside("rolling", 0)
    cut = F.col("edge") | (~edge_before & ~edge_after & (F.col("rolling") < low) & (F.col("rolling") < high))
    so_far = F.coalesce(F.sum(F.col("cut").cast("int")).over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_order = edges.withColumn("cut", cut).withColumn("chunk", so_far).groupBy("row", "id", "version", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("line", "a", "b"))).alias("held"), F.max("chars").alias("chars"),
        F.min_by("tied", "line").alias("tied_before"), (F.max_by("times", "line") > 1).alias("tied_after"))
    return in_order.select(
        "row", "id", "version", "chunk", F.get("held", F.lit(0))["line"].alias("start"), F.transform("held", lambda x: x["line"]).alias("lines"),
        ((F.size("held") > 1) | (F.col("chars") >= LONG_LINE)).alias("passage"), "tied_before", "tied_after",
        F.xxhash64(F.transform("held", lambda x: x["a"])).alias("x"), F.xxhash64(F.transform("held", lambda x: x["b"])).alias("y"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages taken out of ``text_col``, and ``n_lines_removed``.

    The first copy of a chunk is the one in the document with the smallest id (null ids come
    last), and in that document the first. Every row stays, even if no line is left; a null
    text stays null. Rows with the same id and text are one document: the same lines go from
    each. A line stays where a different line has the same 128-bit identifier. An empty table
    gives an empty result. Columns of ``docs`` other than ``n_lines_removed`` keep their names
    and values.
    """
    last = F.lit(2**63 - 1)
    columns = docs.columns
    identity = F.coalesce(F.col(id_col).cast("long"), last)
    texts = docs.select(identity.alias("id"), F.col(text_col).alias("text"))
    rows = texts.withColumns({"version": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    lines = stored(rows.select("id", "version", "row", F.inline(F.expr(LINES_SQL))), "line-dedup")

    # Equal lines meet whole, so an identifier that two different lines share is found.
    shared = stored(
        texts.select(F.explode(F.split("text", "\n", -1)).alias("line"))
        .groupBy(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), "line").agg(F.lit(1).alias("one"))
        .groupBy("a", "b").agg(F.count("*").alias("lines")).filter("lines > 1").select("a", "b"), "line-dedup")
    unsure = lines.join(shared, ["a", "b"], "left_semi").select("id", "version").distinct()
    chunks = stored(_chunks(lines).filter("passage or tied_before or tied_after"), "line-dedup")
    place = F.struct("id", "version", "start")
    repeated = chunks.groupBy("x", "y").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1").drop("times")
    again = chunks.join(repeated, ["x", "y"]).filter(place != F.col("first")).join(unsure, ["id", "version"], "left_anti")
    in_text = Window.partitionBy("row").orderBy("chunk")
    # The chunk before or after goes too, and the two lines where they meet are a repeated pair.
    goes_on = F.coalesce(F.col("tied_before") & (F.lag("chunk").over(in_text) == F.col("chunk") - 1), F.lit(False)) | F.coalesce(
        F.col("tied_after") & (F.lead("chunk").over(in_text) == F.col("chunk") + 1), F.lit(False))
    drops = again.withColumn("goes_on", goes_on).filter("passage or goes_on").groupBy("id", "version").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("drop"))
    text = f"c{columns.index(text_col)}"
    rows = numbered(docs).withColumnsRenamed({text: "old"}).withColumns(
        {"id": F.coalesce(F.col(f"c{columns.index(id_col)}").cast("long"), last), "version": F.xxhash64("old")}).join(drops, ["id", "version"], "left")
    cleaned = rows.withColumn(text, F.when(F.col("drop").isNull(), F.col("old")).otherwise(F.expr(KEPT_LINES_SQL)))
    return cleaned.select(*named(docs, without=("n_lines_removed",)), F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).alias("n_lines_removed"))
