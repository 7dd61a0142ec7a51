"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id reachable from it.

    Every round sends each node to its smallest neighbour's neighbour and so on,
    merges what meets and drops links inside a merged node, so a chain shrinks by
    a constant factor a round. A node with very many links is only ever
    aggregated, never collected.
    """
    links = store(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    members = None
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
        up = _jump(_jump(store(up, "parents")))
        up = store(up, "parents")
        if members is None:
            members = up
        else:
            step = up.select(F.col("id").alias("root"), F.col("root").alias("_next"))
            members = store(members.join(step, "root", "left")
                            .select("id", F.coalesce("_next", "root").alias("root")), "members")
        a = up.select(F.col("id").alias("a"), F.col("root").alias("_a"))
        b = up.select(F.col("id").alias("b"), F.col("root").alias("_b"))
        links = store(links.join(a, "a").join(b, "b").where("_a <> _b")
                      .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
                      .distinct(), "links")
    if members is None:
        members = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return members.select("id", F.col("root").alias("component"))


def _jump(up: DataFrame) -> DataFrame:
    """Replace each parent by the parent's parent."""
    over = up.select(F.col("id").alias("root"), F.col("root").alias("_next"))
    return up.join(over, "root", "left").select("id", F.coalesce("_next", "root").alias("root"))
