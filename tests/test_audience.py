"""Audience reports on small tables made up for the test, with results written out by hand."""

from __future__ import annotations

import datetime

import pytest

from tabulon.plans import audience, ratings

JANUARY, MARCH = 978307200, 983404800  # 2001-01-01 and 2001-03-01, UTC


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("audience"))
    now = datetime.datetime(2002, 1, 1)
    ratings = [(1, 10, 5, JANUARY), (1, 10, 5, JANUARY), (1, 11, 4, MARCH), (2, 10, 1, JANUARY), (2, 99, 3, JANUARY),
               (3, 10, 0, JANUARY), (3, 10, 2, None), (8, 10, 2, MARCH)]
    tables = {
        "raters": ([(u, "F", 25, 1, "01234") for u in (1, 2, 3, 4)], "uid long, sex string, age long, occupation long, zip string"),
        "films": ([(10, "Quiet Harbor (1997)", "Drama|War"), (11, "quiet  harbor (1997) ", "war | drama|"), (12, "Quiet Harbor (1997)", "War")],
                  "mid long, title string, genres string"),
        "film_ratings": ([(*r, now) for r in ratings], "uid long, mid long, rating long, timestamp long, ingested_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_histogram_has_every_star(spark, root):
    found = rows(audience.rating_histogram_by_title(spark, root, min_count=2))
    assert found == [("Quiet Harbor (1997)", i, n) for i, n in ((1, 1), (2, 0), (3, 0), (4, 0), (5, 1))]


def test_activity_counts_idle_raters(spark, root):
    found = dict(rows(audience.rater_activity_profile(spark, root)))  # activities 0, 0, 2, 2
    assert found == {0: 0, 10: 0, 25: 0, 50: 0, 75: 2, 90: 2, 99: 2, 100: 2}


def test_retention_by_first_month(spark, root):
    january, march = datetime.date(2001, 1, 1), datetime.date(2001, 3, 1)
    assert rows(audience.rater_retention(spark, root)) == [(january, 0, 2, 1.0), (january, 2, 1, 0.5), (march, 0, 1, 1.0)]


def test_film_ids_with_problems(spark, root):
    found = sorted(map(tuple, audience.film_id_check(spark, root).collect()), key=lambda r: r[0])
    assert found == [(10, "duplicate", 10, 3), (11, "duplicate", 10, 1), (99, "unknown", None, 1)]


def test_films_by_genre(spark, tmp_path):
    films = [(1, "A (1990)", "War|Drama|War"), (2, "B (1991)", ""), (3, "C (1992)", "Sci-Fi")]
    spark.createDataFrame(films, "mid long, title string, genres string").write.parquet(f"{tmp_path}/films.parquet")
    found = ratings.film_genre_table(spark, str(tmp_path))
    assert found.columns == ["mid", "title", "Drama", "Sci-Fi", "War"]
    assert rows(found) == [(1, "A (1990)", 1, 0, 1), (2, "B (1991)", 0, 0, 0), (3, "C (1992)", 0, 1, 0)]
