"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.sources.staging import stage

SALTS = 16


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links`` (columns ``a``,
    ``b``, integers) join to another; the component is its smallest node.

    Links are rewritten until every node is linked to its smallest one only:
    each node hands its larger neighbours, then its smaller ones, to its
    smallest neighbour.  Each round is written to the session's shared
    folder.  A node with very many links is spread over several tasks.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a")
        links = larger.select(F.col("b").alias("a"), "least").where("a <> least").distinct()
        links = links.withColumnRenamed("least", "b")
        smaller = _to_smallest(links)
        links = stage(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .unionByName(smaller.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``least``: the smallest of node ``a`` and its neighbours."""
    salt = F.pmod(F.xxhash64("b"), F.lit(SALTS))
    least = (links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>"))))
    return links.withColumn("salt", salt).join(least, ["a", "salt"]).drop("salt")
