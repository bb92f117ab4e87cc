"""A Merkle manifest of a table: which rows belong to it, provable without the other rows.

Every row is a leaf. The leaves of a group form a tree in the order of their keys, and the groups'
roots form the tree above. The nodes of a level are kept block by block, each block as one string
of hex digests: substrings of a fixed width hash to the next level's string, and those on both
sides of a node are what a proof needs from that level. The roots of the blocks are the leaves of
the same procedure, until one block is left. No task holds more than one block of a tree at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.storage import staged
from tabulon.operators.position import with_position
from tabulon.operators.relational import join_dimension

#: Hex digits of a digest.
WIDTH = 64
#: Nodes that hash to one parent, and levels within a block of FANOUT**DEPTH nodes.
FANOUT, DEPTH = 2, 8
_PATH = "array<struct<before:string,after:string>>"


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]))


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings in ``path``."""
    return F.aggregate(path, node, lambda below, beside: _digest(F.concat(beside["before"], below, beside["after"])))


def proof_text(path: Column) -> Column:
    """All siblings of a path, level by level and left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), "")


def manifest(docs: DataFrame, fields: Sequence[str], group: str, key: str = "doc_id",
             extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``leaf``, ``subroot``, ``root``, ``path`` and ``extra``.

    ``leaf`` is the digest of ``fields``, ``subroot`` that of the row's group and ``root`` that of the
    table; ``path`` holds the leaf's siblings on the way to the root. ``extra`` names more columns to
    compute from ``docs``. Groups and keys count in ascending order, text by its UTF-8 bytes, nulls
    first. Rows of one key count in the order of their leaves, so that a repeated row is a leaf of its
    own and the root depends on the rows alone. An empty table has no root and gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = staged(docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf([F.col(x) for x in fields]).alias("node"),
                                F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in (extra or {}).items()]).alias("row")), "leaves")
    placed = with_position(leaves, ["tree", "key", "node"], "position")
    firsts = placed.groupBy("tree").agg(F.min("position").alias("first"))
    nodes = join_dimension(placed, firsts, "tree").select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "node", F.struct("key", "row").alias("row"))
    proven = staged(_trees(nodes), "proofs")
    groups = with_position(proven.select("tree", F.col("root").alias("node")).distinct(), ["tree"], "place")
    above = _trees(groups.select(F.lit("").alias("tree"), "place", "node", F.col("tree").alias("row")))
    above = staged(above.select(F.col("row").alias("tree"), F.col("root").alias("table_root"), F.col("path").alias("rest")), "groups")
    return join_dimension(proven, above, "tree").select(
        F.col("row.key").alias(key), F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.col("table_root").alias("root"),
        F.concat("path", "rest").alias("path"), *[F.col(f"row.row.{name}").alias(name) for name in extra or {}])


def _trees(nodes: DataFrame) -> DataFrame:
    """``tree``, ``node`` and ``row`` with the tree's ``root`` and ``path``, the siblings on the way there.

    ``nodes`` has ``tree``, ``place`` (from 0 without gaps in each tree), ``node`` (a digest) and ``row``,
    which is handed through.
    """
    size = FANOUT**DEPTH
    last = nodes.groupBy("tree").agg(F.expr(f"max(place) div {size}").alias("last"))
    blocks = nodes.groupBy("tree", F.expr(f"place div {size}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct((F.col("place") % size).cast("int").alias("at"), "node", "row"))).alias("nodes"))
    level = F.array_join("nodes.node", "")
    # the only block of a tree ends with the root, others go on to their full height
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(DEPTH)), F.array(level), lambda found, _: F.when(
        (F.col("last") == 0) & (F.length(F.element_at(found, -1)) == WIDTH), found)
        .otherwise(F.concat(found, F.array(_parents(F.element_at(found, -1))))))
    built = staged(join_dimension(blocks, last, "tree").withColumn("levels", levels), "levels")
    root = F.element_at("levels", -1)
    whole = built.where("last = 0").withColumn("root", root).withColumn("rest", F.array().cast(_PATH))
    parts = built.where("last > 0")
    if not parts.isEmpty():
        tops = _trees(parts.select("tree", F.col("block").alias("place"), root.alias("node"), F.col("block").alias("row")))
        tops = tops.select("tree", F.col("row").alias("block"), "root", F.col("path").alias("rest"))
        whole = whole.unionByName(parts.join(tops, ["tree", "block"]))
    inner = F.slice("levels", 1, F.size("levels") - 1)

    def proven(item: Column) -> Column:
        own = F.transform(inner, lambda text, i: _siblings(text, F.floor(item["at"] / F.pow(F.lit(FANOUT), i)).cast("int")))
        return F.struct(item["node"].alias("node"), item["row"].alias("row"), F.concat(own, "rest").alias("path"))

    return whole.select("tree", "root", F.explode(F.transform("nodes", proven)).alias("item")).select("tree", "root", "item.*")


def _parents(level: Column) -> Column:
    """The next level's string."""
    run = FANOUT * WIDTH
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(level), F.lit(run)),
                                    lambda at: _digest(F.substring(level, at, F.lit(run)))), "")


def _siblings(level: Column, node: Column) -> Column:
    """What stands before and after a node in its run; empty texts for a node that is alone there."""
    place = node % FANOUT
    return F.struct(F.substring(level, (node - place) * WIDTH + 1, place * WIDTH).alias("before"),
                    F.substring(level, (node + 1) * WIDTH + 1, (FANOUT - 1 - place) * WIDTH).alias("after"))
