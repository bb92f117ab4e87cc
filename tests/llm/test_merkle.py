"""Merkle manifests against trees built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tabulon.llm import merkle

SCHEMA = "doc_id long, text string, lang string, root string, path string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the siblings before and after each leaf's way to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            beside = nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
            path.append((beside, "") if place % 2 else ("", beside))
        nodes, at = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], [place // 2 for place in at]
    return nodes[0], paths


@pytest.mark.parametrize("depth", [8, 2])
def test_manifest_equals_plain_trees(spark, monkeypatch, depth):
    monkeypatch.setattr(merkle, "DEPTH", depth)  # 2: blocks of four leaves, so that trees have several levels of blocks
    rows = [(i, f"text {i} é", "a", "r", "p") for i in range(37)] + [(100 + i, None, None, "r", "p") for i in range(4)]
    rows += [(i, "", "ä", None, None) for i in (200, 200, 201)] + [(None, "no id", "b", "r", "p"), (300, "alone", "", "r", "p")]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), ["doc_id", "text"], "lang", extra={"size": F.length("text")})
    found = found.select("*", merkle.folded(F.col("leaf"), F.col("path")).alias("folded"), merkle.proof_text(F.col("path")).alias("proof"))
    groups = [sorted((leaf(r[0], r[1]) for r in rows if r[2] == lang), key=[leaf(r[0], r[1]) for r in rows].index) for lang in (None, "", "a", "b", "ä")]
    trees = [tree(group) for group in groups]
    root, above = tree([t[0] for t in trees])
    expected = [(node, sub, root, root, "".join(a + b for a, b in path + rest))
                for group, (sub, paths), rest in zip(groups, trees, above) for node, path in zip(group, paths)]
    assert sorted(tuple(r) for r in found.select("leaf", "subroot", "root", "folded", "proof").collect()) == sorted(expected)
    assert {r.size for r in found.where("doc_id = 5").collect()} == {8}


def test_another_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, "x", "a", None, None) for i in range(9)], SCHEMA)
    other = merkle.leaf([F.col("doc_id"), F.lit("changed")])
    found = merkle.manifest(rows, ["doc_id", "text"], "lang", extra={"other": other})
    assert found.where(merkle.folded(F.col("other"), F.col("path")) == F.col("root")).isEmpty()


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), ["doc_id", "text"], "lang").isEmpty()
