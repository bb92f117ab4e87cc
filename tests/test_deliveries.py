"""Loading delivered files and reading awkward values, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabulon.plans import passengers
from tabulon.sources import delivered


def test_load_accounts_for_every_line(spark, tmp_path):
    files = {"/a/users.dat": ["1::F::25::9::01234", "x::F::25::9::01234", ""], "/a/movies.dat": ["10::Quiet Harbor (1997)::Drama"],
             "/b/movies.dat": ["11::Other (1990)::War", "11::Other (1990)::War"], "/a/other.txt": ["1::2"],
             "/a/ratings.dat": ["1::10::5::978300760", "1::10::5::978300760", "2::11::4::978300760", "3::10::4::978300760", "3::99::4::978300760",
                                "1::12::3::978300760", "1::10::9::978300760"]}
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{tmp_path}/in/raw_lines.parquet")
    spark.createDataFrame([(2, "M", 25, 1, "1")], "uid long, sex string, age long, occupation long, zip string").write.parquet(f"{tmp_path}/in/raters.parquet")
    spark.createDataFrame([(12, "Known (1980)", "War")], "mid long, title string, genres string").write.parquet(f"{tmp_path}/in/films.parquet")
    found = delivered.ratings_delivery_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {tuple(r) for r in found.collect()} == {("/a/users.dat", 3, 1, 2, 0), ("/a/movies.dat", 1, 1, 0, 0), ("/b/movies.dat", 2, 2, 0, 0),
                                                   ("/a/ratings.dat", 7, 6, 1, 2)}
    unmatched = spark.read.parquet(f"{tmp_path}/out/unmatched")
    assert {(r.uid, r.mid) for r in unmatched.collect()} == {(3, 10), (3, 99)}
    assert spark.read.parquet(f"{tmp_path}/out/ratings").count() == 4
    assert {(r.file, r.line_no) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()} == {
        ("/a/users.dat", 2), ("/a/users.dat", 3), ("/a/ratings.dat", 7)}


def test_csv_fields(spark):
    lines = {'1,"Doe, Mr. J ""Jo""",x,,': ["1", 'Doe, Mr. J "Jo"', "x", "", ""], "": [""], ",": ["", ""], 'a,"b,c': ["a", '"b,c'],
             "1," + '""' * 50_000 + ",z": ["1", '"' * 49_999, "z"]}
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(delivered.split_csv_fields(F.col("line"))).collect()
    assert [r[0] for r in found] == list(lines.values())


def test_equal_fares_are_all_zero(spark):
    rows = [(i, f"Doe, Mr. {i}", "male", 1 + i % 3, 30.0, 0, 0, "t", 7.1 if i % 4 else None, None, "S", i % 2 == 0) for i in range(13)]
    people = spark.createDataFrame(rows, "PassengerId long, Name string, Sex string, Pclass long, Age double, SibSp long, Parch long, "
                                         "Ticket string, Fare double, Cabin string, Embarked string, is_train boolean")
    assert {r.Fare for r in passengers.engineered_of(people).collect()} == {0.0}
