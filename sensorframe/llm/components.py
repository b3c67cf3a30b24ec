"""Connected components of a graph given as links, by rounds in which every node is tied to its smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum("b"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected with) for every node of ``links`` (a, b) but the roots.

    Each round first ties a node's larger neighbours to its smallest one, then its smaller ones; links only ever get
    shorter, and a round without change leaves stars. A round is checkpointed, so a lost executor costs one round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
        larger = both.join(least, both["a"] == least["of"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), "low")
        smaller = larger.join(least, larger["a"] == least["of"]).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.union(least.select("of", "low")).distinct().checkpoint()
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
