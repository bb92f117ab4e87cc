"""Physical plans of the main reports: filters and column pruning reach the Parquet scan,
dimension tables are broadcast, and no row-at-a-time Python UDF appears."""

from __future__ import annotations

import pytest

from tabulon.plans import passengers, ratings
from tests.conftest import data_root


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", [ratings.top_rated_titles, ratings.title_sex_pivot,
                                   ratings.rating_mean_by_segment, ratings.ratings_per_rater,
                                   passengers.engineered_passenger_features,
                                   passengers.survival_by_group, passengers.passenger_key_check])
def test_no_row_python_udf(spark, capsys, query):
    plan = _plan(query(spark, data_root("sf0.01")), capsys)
    assert "BatchEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "HashAggregate" in plan


def test_rating_scan_is_pruned_and_filtered(spark, capsys):
    plan = _plan(ratings.top_rated_titles(spark, data_root("sf0.01")), capsys)
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)" in plan
    assert "ReadSchema: struct<uid:bigint,mid:bigint,rating:bigint,timestamp:bigint>" in plan
    assert "ingested_at" not in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2


def test_title_statistics_aggregate_before_the_film_join(spark, capsys):
    plan = _plan(ratings.most_rated_titles(spark, data_root("sf0.01")), capsys)
    head = plan.split("\n\n")[0]
    # The film join reads a per-film aggregate, not the event rows.
    join_line = next(i for i, line in enumerate(head.splitlines()) if "BroadcastHashJoin" in line)
    below = head.splitlines()[join_line + 1]
    assert "HashAggregate" in below


def test_dimension_join_falls_back_to_a_shuffle_join(spark, capsys):
    from tabulon.operators.relational import join_dimension

    facts = spark.range(0, 2000).selectExpr("id % 50 AS k", "id AS v")
    dim = spark.range(0, 50).selectExpr("id AS k", "id * 10 AS w")
    broadcast = join_dimension(facts, dim, "k")
    shuffled = join_dimension(facts, dim, "k", max_rows=10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(shuffled, capsys)
        assert "BroadcastHashJoin" not in plan.split("\n\n")[0]
        assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, broadcast.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in _plan(broadcast, capsys).split("\n\n")[0]


def test_partitions_follow_row_counts(spark):
    from tabulon.operators.relational import size_partitions

    small = spark.range(0, 1000, numPartitions=8)
    assert size_partitions(small, rows_per_partition=400).rdd.getNumPartitions() == 3
    assert size_partitions(spark.range(0, 1000, numPartitions=1), 100).rdd.getNumPartitions() == 10


def test_event_copies_collapse_before_the_shuffle(spark, capsys):
    plan = _plan(ratings.ratings_per_rater(spark, data_root("sf0.01")), capsys)
    tree = plan.split("\n\n")[0].splitlines()
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line]
    assert exchanges and all("HashAggregate" in tree[i + 1] for i in exchanges)
