"""Small tables made up for the test, with results written out by hand."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tabulon.functions.columns import log_or_zero
from tabulon.plans import passengers
from tabulon.plans.ratings import title_statistics
from tabulon.sources.delivered import parse_passenger_lines, parse_ratings_lines
from tabulon.streaming.ratings_stream import RatingStreamHandler


def test_a_single_event_has_no_deviation(spark):
    raters = spark.createDataFrame([(1, "F"), (2, "M")], "uid long, sex string")
    films = spark.createDataFrame([(1, "Once (2001)"), (2, "Twice (2001)")], "mid long, title string")
    events = spark.createDataFrame([(1, 1, 4), (1, 2, 3), (2, 2, 3)], "uid long, mid long, rating long")
    found = {r.title: r["std"] for r in title_statistics(events, raters, films).collect()}
    assert found == {"Once (2001)": None, "Twice (2001)": 0.0}


def test_log_of_missing_value_is_zero(spark):
    rows = spark.createDataFrame([(None,), (0.0,), (1.0,)], "fare double").select(log_or_zero("fare")).collect()
    assert [r[0] for r in rows] == [0.0, 0.0, 0.0]


def test_only_one_carriage_return_is_dropped(spark):
    lines = [("a/ratings.dat", 1, "1::2::3::956703760\r"), ("a/ratings.dat", 2, "1::2::3::956703760\r\r"),
             ("a/ratings.dat", 3, "1::2::3::97\n")]
    good, bad = parse_ratings_lines(spark.createDataFrame(lines, "file string, line_no long, line string"))
    assert [r.line_no for r in good.collect()] == [1]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3]


def test_quoted_header_names_the_columns(spark):
    names = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked".split(",")
    lines = [("a/train.csv", 1, ",".join(f'"{x}"' for x in names)), ("a/train.csv", 2, '7,1,3,"Doe, Mr. J",male,30,0,0,A1,7.5,,S')]
    good, bad = parse_passenger_lines(spark.createDataFrame(lines, "file string, line_no long, line string"))
    assert [(r.PassengerId, r.Name) for r in good.collect()] == [(7, "Doe, Mr. J")] and not bad.count()


def test_batches_without_new_rater_days(spark, tmp_path):
    handler = RatingStreamHandler(str(tmp_path), ("daily",))
    handler._initialize(spark)
    now = datetime.datetime(2003, 1, 1)
    later = now + datetime.timedelta(hours=1)
    schema = ("uid long, mid long, rating long, timestamp long, first_ingested_at timestamp, last_ingested_at timestamp,"
              " _first_seen timestamp, _batch_time timestamp")
    batches = [[(1, 5, 4, 956703760, now, now, now, now)],
               [(1, 5, 4, 956703760, now, later, now, later)],  # a re-delivery only
               [(1, 6, 2, 956703761, later, later, later, later)]]  # a known rater on a known day
    for i, rows in enumerate(batches):
        handler(spark.createDataFrame(rows, schema), i)
    assert [(r.n_ratings, r.n_raters, r.mean_rating) for r in handler.daily(spark).collect()] == [(2, 1, 3.0)]


def test_a_batch_writes_only_the_pairs_it_touches(spark, tmp_path):
    handler = RatingStreamHandler(str(tmp_path), ("current",))
    handler._initialize(spark)
    now = datetime.datetime(2003, 1, 1)
    later = now + datetime.timedelta(hours=1)
    schema = ("uid long, mid long, rating long, timestamp long, first_ingested_at timestamp, last_ingested_at timestamp,"
              " _first_seen timestamp, _batch_time timestamp")
    handler(spark.createDataFrame([(u, 5, 4, 100, now, now, now, now) for u in range(20)], schema), 0)
    handler(spark.createDataFrame([(3, 5, 1, 200, later, later, later, later)], schema), 1)
    assert spark.read.parquet(f"{tmp_path}/current/batch_id=1").count() == 1
    rows = {r.uid: (r.rating, r.timestamp, r.n_events) for r in handler.current(spark).collect()}
    assert len(rows) == 20 and rows[3] == (1, 200, 2) and rows[4] == (4, 100, 1)


def test_own_outcome_never_enters_travel_party_features(spark, tmp_path):
    # Three passengers made up for the test share a ticket; the third is not in the training table.
    columns = "Pclass long, Name string, Sex string, Age double, SibSp long, Parch long, Ticket string, Fare double, Cabin string, Embarked string"
    rest = (3, "Doe, Mr. J", "male", 30.0, 0, 0, "A1", 12.0, None, "S")
    spark.createDataFrame([(1, 1, *rest), (1, 1, *rest), (2, 0, *rest)], f"PassengerId long, Survived long, {columns}") \
        .write.parquet(f"{tmp_path}/passenger_train.parquet")
    spark.createDataFrame([(3, *rest)], f"PassengerId long, {columns}").write.parquet(f"{tmp_path}/passenger_test.parquet")
    rows = {r.PassengerId: r for r in passengers.travel_party_features(spark, str(tmp_path)).collect()}
    assert {i: (r.party_size, r.fare_per_head, r.others_known, r.others_survived_share) for i, r in rows.items()} == {
        1: (3, 4.0, 1, 0.0), 2: (3, 4.0, 1, 1.0), 3: (3, 4.0, 2, 0.5)}
    drift = {(r.attribute, r.value): r for r in passengers.train_test_drift(spark, str(tmp_path)).collect()}
    assert (drift["Sex", "male"].n_train, drift["Sex", "male"].n_test, drift["Sex", "male"].train_share) == (2, 1, 1.0)
