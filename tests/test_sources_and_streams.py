"""Delivered-file parsers and streaming jobs against their SQL statements, plus
restart, replay and batch-boundary checks of the streaming handler."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabulon.plans import reference_sql
from tabulon.sources import delivered
from tabulon.sources.tables import read_table
from tabulon.streaming import ratings_stream
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of_duck, rows_of_spark

PARSERS = {
    "parse_ratings_dat": delivered.parse_ratings_dat,
    "parse_users_dat": delivered.parse_users_dat,
    "parse_movies_dat": delivered.parse_movies_dat,
}
STREAMS = {
    "ratings_stream_dedup": ratings_stream.ratings_stream_dedup,
    "daily_rating_counts": ratings_stream.daily_rating_counts,
    "streaming_title_counts": ratings_stream.streaming_title_counts,
    "latest_rating_upsert": ratings_stream.latest_rating_upsert,
    "late_ratings_report": ratings_stream.late_ratings_report,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PARSERS))
def test_parser_matches_sql(spark, name, dataset):
    root = data_root(dataset)
    sql = reference_sql(name, "tabulon.sources")
    assert_same_rows(PARSERS[name](spark, root), duck_for(root), sql)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_result_matches_sql(spark, name, dataset):
    root = data_root(dataset)
    sql = reference_sql(name, "tabulon.streaming")
    assert_same_rows(STREAMS[name](spark, root), duck_for(root), sql)


def test_every_delivered_line_lands_once(spark):
    root = data_root("sf0.01")
    raw = read_table(spark, root, "raw_lines")
    for suffix, parser in [("/ratings.dat", delivered.parse_ratings_lines),
                           ("/users.dat", delivered.parse_users_lines),
                           ("/movies.dat", delivered.parse_movies_lines),
                           (("/train.csv", "/test.csv"), delivered.parse_passenger_lines)]:
        lines = delivered.lines_of(raw, suffix)
        good, bad = parser(lines)
        headers = lines.where(F.col("line_no") == 1).count() if isinstance(suffix, tuple) else 0
        keys = good.select("file", "line_no").unionByName(bad.select("file", "line_no"))
        assert keys.count() + headers == lines.count()
        assert keys.distinct().count() == keys.count()


def test_passenger_csv_fields(spark):
    # Lines made up for the test: quoting, doubled quotes, BOM, CR, missing and extra fields.
    header = "\ufeffPassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    lines = [
        ("d/train.csv", 1, header),
        ("d/train.csv", 2, '1,0,3,"Doe, Mr. A",male,22,1,0,A/5 1,7.25,,S'),
        ("d/train.csv", 3, '2,1,1,"Roe, Ms. A (B"")""",female,,0,0,PC 1,71.28,C85,C\r'),
        ("d/train.csv", 4, '3,1,3,"Poe, Miss. L",female,26,0,0,STON 2,7.92,,S,9'),
        ("d/train.csv", 5, 'x4,1,3,"Coe, Mr. B",male,26,0,0,T,7.92,,S'),
        ("d/train.csv", 6, ''),
        ("d/train.csv", 7, ' 5,0,2,"Loe, Mr. C",male,30.5,0,0,T,13,, Q '),
        ("d/test.csv", 1, "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
        ("d/test.csv", 2, '9,2,"Zoe, Mrs. D",female,40,1,1,T,abc,,S'),
        ("d/test.csv", 3, '10,2,"Zoe, Mrs. E",female,41,1,1,T,,,'),
    ]
    df = spark.createDataFrame(lines, "file STRING, line_no BIGINT, line STRING")
    good, bad = delivered.parse_passenger_lines(df)
    rows = {(r.file, r.line_no): r for r in good.collect()}
    assert sorted(rows) == [("d/test.csv", 3), ("d/train.csv", 2), ("d/train.csv", 3), ("d/train.csv", 7)]
    assert rows[("d/train.csv", 3)].Name == 'Roe, Ms. A (B")"'
    assert rows[("d/train.csv", 3)].Age is None and rows[("d/train.csv", 3)].Embarked == "C"
    assert rows[("d/train.csv", 2)].Name == "Doe, Mr. A" and rows[("d/train.csv", 2)].Fare == 7.25
    assert rows[("d/train.csv", 7)].PassengerId == 5 and rows[("d/train.csv", 7)].Embarked == " Q "
    assert rows[("d/test.csv", 3)].Survived is None and rows[("d/test.csv", 3)].Fare is None
    assert sorted((r.file, r.line_no) for r in bad.collect()) == [
        ("d/test.csv", 2), ("d/train.csv", 4), ("d/train.csv", 5), ("d/train.csv", 6)]


def test_passenger_lines_are_split_once(spark, capsys):
    lines = spark.createDataFrame([("d/train.csv", 1, "PassengerId")], "file STRING, line_no BIGINT, line STRING")
    for part in delivered.parse_passenger_lines(lines):
        capsys.readouterr()
        part.explain()
        # Once for the data lines and once for the headers.
        assert capsys.readouterr().out.count("regexp_extract_all") == 2


def test_odd_passenger_lines(spark):
    # Lines made up for the test: no text, a file without header, a repeated line, blank and overlong
    # numbers, columns missing, moved or named twice.
    header = "Name,PassengerId,Age,Pclass,Name"
    lines = [
        ("d/train.csv", 1, header),
        ("d/train.csv", 2, None),
        ("d/train.csv", 3, "A, 7 ,  ,,B"),
        ("d/train.csv", 3, "A, 7 ,  ,,B"),
        ("d/train.csv", 4, "A,99999999999999999999,1,1,B"),
        ("d/train.csv", 5, "A,  ,1,1,B"),
        ("d/train.csv", 6, "A,8,1,99999999999999999999,B"),
        ("d/train.csv", 7, ',+9,.5e1,"3",'),
        ("e/train.csv", 2, "A,1,1,1,B"),
        ("f/test.csv", 1, None),
        ("f/test.csv", 2, None),
        (None, 2, "A,1,1,1,B"),
    ]
    good, bad = delivered.parse_passenger_lines(
        spark.createDataFrame(lines, "file STRING, line_no BIGINT, line STRING"))
    found = good.select("line_no", "PassengerId", "Survived", "Pclass", "Name", "Age", "Cabin")
    assert sorted(map(tuple, found.collect())) == [
        (3, 7, None, None, "A", None, None), (3, 7, None, None, "A", None, None), (7, 9, None, 3, None, 5.0, None)]
    assert sorted((r.file or "", r.line_no) for r in bad.collect()) == [
        ("", 2), ("d/train.csv", 2), ("d/train.csv", 4), ("d/train.csv", 5), ("d/train.csv", 6),
        ("e/train.csv", 2), ("f/test.csv", 2)]


def _split_into_files(spark, root: str, folder: str, pieces: int) -> list[str]:
    """Write film_ratings as several Parquet files in arrival order; return their paths."""
    table = pq.read_table(os.path.join(root, "film_ratings.parquet"))
    table = table.sort_by([("ingested_at", "ascending")])
    paths = []
    size = (table.num_rows + pieces - 1) // pieces
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


class RecordingHandler(ratings_stream.RatingStreamHandler):
    """Keeps the rows of the last micro-batch so the test can hand them in again."""

    def __call__(self, batch, batch_id):
        self.last = (batch.collect(), batch.schema, batch_id)
        super().__call__(batch, batch_id)


def test_stream_survives_restart_and_replay(spark):
    root = data_root("odd")
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split_into_files(spark, root, staged, 6)
    out, ckpt = os.path.join(work, "tables"), os.path.join(work, "ckpt")
    for i, path in enumerate(files):
        os.link(path, os.path.join(source, os.path.basename(path)))
        if i in (1, 3, 5):  # stop and resume the job three times
            handler = ratings_stream.run_rating_stream(
                spark, source, out, ckpt, max_files_per_trigger=1, handler=RecordingHandler(out))
    batches = spark.read.parquet(os.path.join(out, "events")).select("batch_id").distinct().count()
    assert batches >= 6
    con = duck_for(root)
    results = {"ratings_stream_dedup": handler.events, "daily_rating_counts": handler.daily,
               "latest_rating_upsert": handler.current}
    for name, result in results.items():
        sql = reference_sql(name, "tabulon.streaming")
        assert rows_of_spark(result(spark)) == rows_of_duck(con, sql), name
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    raw = read_table(spark, root, "film_ratings")
    invalid = raw.where(~(F.col("rating").between(1, 5) & F.col("timestamp").isNotNull())
                        | F.col("rating").isNull()).count()
    assert quarantined == invalid
    # Handing the last micro-batch in again, as Spark does after a failure, changes nothing.
    before = {name: rows_of_spark(result(spark)) for name, result in results.items()}
    rows, schema, batch_id = handler.last
    handler(spark.createDataFrame(rows, schema), batch_id)
    assert {name: rows_of_spark(result(spark)) for name, result in results.items()} == before


def test_daily_counts_find_earlier_raters_without_reading_events_again(spark, monkeypatch):
    handler = ratings_stream.RatingStreamHandler(tempfile.mkdtemp(prefix="stream-test-"), ("daily",))
    handler._initialize(spark)
    day, month = 86400, 31 * 86400
    batches = [  # uid, time of the event, whether it is new; made up for the test
        [(1, 0, True), (1, 5, True), (2, month, True), (None, 0, True)],
        [(1, 9, True), (3, 9, True), (2, month + 1, True), (2, day, True), (4, 0, False), (None, 1, True)],
        [(4, 0, False)],
        [],
    ]
    schema = ("uid BIGINT, mid BIGINT, rating BIGINT, timestamp BIGINT, first_ingested_at TIMESTAMP, "
              "_first_seen INT, _batch_time INT")
    frames = [spark.createDataFrame([(uid, 1, 4, t, None, int(new), 1) for uid, t, new in b], schema)
              for b in batches]
    collect, read = type(frames[0]).collect, []
    with monkeypatch.context() as patched:
        patched.setattr(type(frames[0]), "collect", lambda self: read.extend(self.inputFiles()) or collect(self))
        for i, frame in enumerate(frames):
            handler(frame, i)
    # The months to look into come from the totals per day, not from the events.
    assert read and not [path for path in read if "/events/" in path]
    found = {str(r.day): (r.n_ratings, r.n_raters, r.mean_rating) for r in handler.daily(spark).collect()}
    # Events without a rater cannot be matched with earlier ones: each batch counts one more.
    assert found == {"1970-01-01": (6, 4, 4.0), "1970-01-02": (1, 1, 4.0), "1970-02-01": (2, 1, 4.0)}
