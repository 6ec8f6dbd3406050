"""Connected components of a link table, however long its chains or large its hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``).

    Two nodes have the same root exactly when a chain of links joins them. Each round, every
    node moves to that one of its neighbours (or itself) which comes first in an order drawn
    anew for the round, and the links are redrawn between those; this leaves a fraction of
    the nodes, so even a long chain ends after few rounds. A link to itself is allowed; an
    empty table gives an empty result.
    """
    links = stored(links.select("a", "b").distinct(), "components")
    labels, turn = None, 0
    while labels is None or not links.isEmpty():
        turn += 1
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                              F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("x"))
        moves = stored(
            both.groupBy(F.col("x.a").alias("node"))
            .agg(F.min(F.struct(F.xxhash64(F.col("x.b"), F.lit(turn)).alias("order"), F.col("x.b").alias("to"))).alias("first"))
            .select("node", F.col("first.to").alias("to")), "components")
        to_a, to_b = moves.toDF("a", "new_a"), moves.toDF("b", "new_b")
        links = stored(
            links.join(to_a, "a").join(to_b, "b").filter("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "components")
        if labels is None:
            labels = moves.toDF("node", "root")
        else:
            labels = stored(labels.join(moves.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root")), "components")
    return labels
