"""Edge cases of the building blocks, on small rows built here (odd rows included)."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabulon.functions.columns import cut, encode_values, extract_honorific, split_tags, title_year
from tabulon.operators import aggregates as agg
from tabulon.operators import features as feat
from tabulon.operators import relational as rel
from tabulon.operators.position import slice_by_key, slice_rows, with_position

AGE_EDGES = [0, 14, 30, 45, 60, 80]


def _tmp_file(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="ops-test-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_positions_and_slices(spark):
    df = spark.createDataFrame([(k, f"r{k}") for k in [6, 0, 3, 1, 5, 2, 4]], "k BIGINT, v STRING")
    assert [r.k for r in slice_rows(df, 1, 5, 2, ["k"]).orderBy("k").collect()] == [1, 3]
    assert [r.k for r in slice_by_key(df, "k", 1, 5, 2).orderBy("k").collect()] == [1, 3, 5]
    positions = {r.k: r.position for r in with_position(df, ["k"], num_partitions=3).collect()}
    assert positions == {k: k for k in range(7)}
    assert [r.k for r in rel.head(df, "k", 2).collect()] == [0, 1]
    assert [r.k for r in rel.last_k(df, "k", [], 3).collect()] == [4, 5, 6]


def test_relabel_keeps_and_encode_drops_unmapped(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "c BIGINT")
    kept = [r.c for r in rel.relabel_values(df, "c", {1: "one"}).collect()]
    assert kept == ["one", "2", None]
    enc = spark.createDataFrame([("male",), ("x",), (None,)], "s STRING").select(
        encode_values("s", {"female": 0, "male": 1}).alias("e"))
    assert [r.e for r in enc.collect()] == [1, None, None]


def test_group_statistics(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 5.0)], "g STRING, x DOUBLE")
    std = {r.g: r.x for r in agg.group_std(df, ["g"], "x").collect()}
    assert std == {"a": 1.0, "b": None}
    counts = spark.createDataFrame([(k,) for k, n in [(1, 99), (2, 100), (3, 101)] for _ in range(n)], "k BIGINT")
    assert sorted(r.k for r in agg.frequent_keys(counts, "k", 100).collect()) == [2, 3]
    ports = spark.createDataFrame([("S",), ("C",), ("S",), ("C",), (None,), (None,), (None,)], "p STRING")
    assert ports.agg(agg.column_mode("p")).first()[0] == "C"
    means = agg.group_mean(spark.createDataFrame([("a", float("nan")), ("a", 2.0)], "g STRING, x DOUBLE"), ["g"])
    assert means.first().x == 2.0


def test_crosstab_normalize_and_pivots(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("b", 1), (None, 0)], "r STRING, c INT")
    table = {r.r: (r["0"], r["1"]) for r in agg.crosstab(df, "r", "c", [0, 1]).collect()}
    assert table == {"a": (1, 1), "b": (0, 1)}
    rows = spark.createDataFrame([(1, 1, 3), (2, 0, 0)], "id INT, x BIGINT, y BIGINT")
    shares = {r.id: (r.x, r.y) for r in agg.normalize_rows(rows, ["x", "y"]).collect()}
    assert shares == {1: (0.25, 0.75), 2: (None, None)}
    data = spark.createDataFrame([("t1", "F", 4.0), ("t1", "M", 2.0), ("t1", "F", 5.0), ("t2", "M", 3.0)],
                                 "title STRING, sex STRING, rating DOUBLE")
    pivot = agg.pivot_table(data, ["title"], "sex", "rating", ["F", "M"])
    stacked = agg.unstack(agg.group_mean(data, ["title", "sex"], ["rating"]), ["title", "sex"], "sex",
                          "rating", ["F", "M"])
    assert sorted(map(tuple, pivot.collect())) == sorted(map(tuple, stacked.collect()))
    assert {r.title: r.F for r in pivot.collect()}["t2"] is None


def test_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 5.0, 1.0), (4.0, 3.0, 1.0), (None, 9.0, 1.0),
                                (7.0, None, 1.0)], "a DOUBLE, b DOUBLE, k DOUBLE")
    r = {(x.col_a, x.col_b): x.r for x in agg.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert round(r[("a", "b")], 6) == 0.327327 and r[("a", "b")] == pytest.approx(r[("b", "a")])
    assert r[("a", "a")] == 1.0 and r[("a", "k")] is None and r[("k", "k")] is None


def test_text_functions(spark):
    df = spark.createDataFrame([("X (1999)",), ("abc",), ("X (1999) ",), ("",)], "t STRING")
    assert [r.y for r in df.select(title_year("t").alias("y")).collect()] == ["1999", "ab", "999)", ""]
    names = spark.createDataFrame([("Doe, Mr. A",), ("none",), (None,)], "n STRING")
    assert [r.t for r in names.select(extract_honorific("n").alias("t")).collect()] == ["Mr", "", None]
    tags = spark.createDataFrame([("Drama| Drama|Comedy||",), ("",)], "g STRING")
    assert [r.s for r in tags.select(split_tags("g").alias("s")).collect()] == [["Drama", "Comedy"], []]
    hot = feat.multi_hot(spark.createDataFrame([(1, "Drama|Drama|Comedy"), (2, "Comedy")], "id INT, g STRING"), "g")
    assert [(r.id, r.Comedy, r.Drama) for r in hot.orderBy("id").collect()] == [(1, 1, 1), (2, 1, 0)]
    mixed = feat.multi_hot(spark.createDataFrame([(1, "Sci-Fi|War"), (2, "sci-fi"), (3, "War"), (4, None)], "id INT, g STRING"), "g")
    assert mixed.columns == ["id", "g", "Sci-Fi", "War"]
    assert [tuple(r)[2:] for r in mixed.orderBy("id").collect()] == [(1, 1), (1, 0), (0, 1), (None, None)]


def test_imputation_and_scaling(spark):
    df = spark.createDataFrame([("Mr", 20.0), ("Mr", 40.0), ("Mr", None), ("Ms", None), ("", 10.0), ("", None)],
                               "t STRING, age DOUBLE").withColumn("i", F.monotonically_increasing_id())
    filled = [r.age for r in feat.impute_group_mean(df, "age", "t").orderBy("i").collect()]
    assert filled == [20.0, 40.0, 30.0, None, 10.0, 10.0]
    fares = spark.createDataFrame([(3, 6.0), (3, 10.0), (1, 90.0), (1, None)], "c INT, f DOUBLE")
    out = feat.impute_subset_mean(fares, "f", F.col("c") == 3).where(F.col("c") == 1).orderBy("f").collect()
    assert [r.f for r in out] == [8.0, 90.0]
    bins = spark.createDataFrame([(v,) for v in [None, 0.0, 0.17, 14.0, 14.5, 80.0, 81.0]], "a DOUBLE")
    assert [r.b for r in bins.select(cut("a", AGE_EDGES).alias("b")).collect()] == [-1, -1, 0, 0, 1, 4, -1]
    z = feat.standardize(spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x DOUBLE"), ["x"])
    assert [round(r.x, 6) for r in z.orderBy("x").collect()] == [-1.224745, 0.0, 1.224745]
    const = feat.standardize(spark.createDataFrame([(4.0,), (4.0,)], "x DOUBLE"), ["x"])
    assert [r.x for r in const.collect()] == [0.0, 0.0]
    modes = feat.impute_mode(spark.createDataFrame([("S",), ("C",), (None,)], "p STRING"), ["p"])
    assert sorted(r.p for r in modes.collect()) == ["C", "C", "S"]
    hot = feat.one_hot(spark.createDataFrame([(1,), (2,), (None,)], "k INT"), ["k"])
    assert [(r.k_1, r.k_2) for r in hot.collect()] == [(1, 0), (0, 1), (0, 0)]


def test_chi2_scores(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 1)], "x DOUBLE, y INT")
    assert agg.chi2_scores(df, ["x"], "y").first().score == pytest.approx(0.75)
    bad = spark.createDataFrame([(-1.0, 0), (2.0, 1)], "x DOUBLE, y INT")
    with pytest.raises(Exception):
        agg.chi2_scores(bad, ["x"], "y").collect()


def test_unions_and_joins(spark):
    a = spark.createDataFrame([(0, 1, 2, 3), (4, 5, 6, 7)], "a INT, b INT, c INT, d INT")
    b = spark.createDataFrame([(0, 1, 2, 3), (4, 5, 6, 7), (8, 9, 10, 11)], "a INT, b INT, c INT, d INT")
    assert rel.concat_rows([a, b]).count() == 5
    left = spark.createDataFrame([(1, "x"), (2, "y")], "uid INT, s STRING")
    right = spark.createDataFrame([(1, 10)], "uid INT, v INT")
    assert rel.natural_join(left, right).count() == 1
    assert rel.lookup_join(left, right, "uid").count() == 2
    assert rel.restrict_to_keys(left, right, "uid").columns == ["uid", "s"]
    with pytest.raises(ValueError):
        rel.natural_join(left, spark.createDataFrame([(1,)], "zz INT"))
    assert math.isclose(rel.join_dimension(left, right, "uid").first().v, 10)


def test_recipe_stages_save_and_load(spark):
    import json

    from pyspark.ml import Pipeline, PipelineModel

    from tabulon.operators.stages import (FillMissing, GroupMeanFill, PopulationScaler,
                                          RightClosedBinner, ValueEncoder)

    df = spark.createDataFrame(
        [(1, " male", "Mr", None, 10.0, "s"), (2, "Female", "Mrs", 30.0, None, None),
         (3, "male", "Mr", 40.0, 30.0, "C"), (4, "x", "", None, 20.0, "S")],
        "id INT, sex STRING, title STRING, age DOUBLE, fare DOUBLE, port STRING")
    pipe = Pipeline(stages=[
        ValueEncoder(inputCol="sex", mapping=json.dumps({"female": 0, "male": 1}), normalize="lower"),
        ValueEncoder(inputCol="port", mapping=json.dumps({"S": 0, "C": 1}), normalize="upper"),
        FillMissing(inputCols=["port"], strategy="mode"),
        GroupMeanFill(column="age", groupCol="title"),
        FillMissing(inputCols=["fare"], strategy="mean"),
        PopulationScaler(inputCols=["fare"]),
        RightClosedBinner(inputCol="age", edges=[0, 14, 30, 45, 60, 80]),
    ])
    model = pipe.fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="stages-"), "recipe")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    rows = [tuple(r) for r in again.transform(df).orderBy("id").collect()]
    assert rows == [tuple(r) for r in model.transform(df).orderBy("id").collect()]
    by_id = {r[0]: r for r in rows}
    assert by_id[1][1] == 1 and by_id[2][1] == 0 and by_id[4][1] is None
    assert by_id[2][5] == 0 and by_id[1][5] == 0
    assert by_id[1][3] == 2 and by_id[4][3] == -1
    assert round(by_id[2][4], 6) == 0.0
