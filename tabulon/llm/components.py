"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.storage import staged


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that isn't itself the smallest of its component.

    ``links`` has the columns ``a`` and ``b``. Alternating stars: each round hangs every node's
    neighbours on the smallest of them, until all nodes of a component hang on its smallest. A
    node with very many neighbours is an ordinary skewed join key, and every round is a written
    table, so nothing is gathered in one place and lost executors cost no earlier round.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "stars")
    before = None
    while before != (now := _digest(edges)):
        before = now
        edges = staged(_small_star(_large_star(edges)), "stars")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on the smallest node of its neighbourhood."""
    both = edges.union(edges.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select(F.col("a"), F.col("m").alias("b"))).distinct()
