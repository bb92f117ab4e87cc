"""Queries without an SQL statement, checked against brute force computed here: sketch
error bounds, genre sets, and CSV parsing against Python's csv module."""

from __future__ import annotations

import csv
import os
import re

import pandas as pd
import pyarrow.parquet as pq

from tabulon.plans import ratings
from tabulon.sources import delivered
from tests.conftest import data_root


def _events(root: str) -> pd.DataFrame:
    df = pq.read_table(os.path.join(root, "film_ratings.parquet")).to_pandas()
    df = df[df.rating.between(1, 5) & df.timestamp.notna()]
    return df.drop_duplicates(["uid", "mid", "rating", "timestamp"])


def test_approx_distinct_raters_within_bound(spark):
    root = data_root("sf0.01")
    rows = pq.read_table(os.path.join(root, "film_ratings.parquet")).to_pandas()
    rows = rows[rows.rating.between(1, 5)]
    exact = rows.groupby("mid").uid.nunique()
    count = rows.groupby("mid").size()
    got = {r.mid: r.raters for r in ratings.approx_distinct_raters(spark, root).collect()}
    assert set(got) == set(exact.index)
    ok = sum(abs(got[m] - exact[m]) <= 0.05 * exact[m] + 1 for m in exact.index)
    assert ok >= 0.99 * len(exact)
    assert all(1 <= got[m] <= count[m] for m in exact.index)


def test_approx_median_rank_error(spark):
    root = data_root("sf0.01")
    ev = _events(root)
    got = {r.mid: (r.median, r.n) for r in ratings.approx_median_rating(spark, root).collect()}
    sizes = ev.groupby("mid").size()
    assert set(got) == set(sizes[sizes >= 100].index)
    for mid, (median, n) in got.items():
        values = sorted(ev[ev.mid == mid].rating)
        assert n == len(values)
        lo = sum(v < median for v in values)
        hi = sum(v <= median for v in values)
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_film_genre_sets_keep_first_appearance(spark):
    root = data_root("odd")
    films = pq.read_table(os.path.join(root, "films.parquet")).to_pandas()
    want = {}
    for mid, genres in zip(films.mid, films.genres):
        seen = []
        for name in (x.strip(" ") for x in genres.split("|")):
            if name and name not in seen:
                seen.append(name)
        want[mid] = seen
    got = {r.mid: list(r.genre_set) for r in ratings.film_genre_sets(spark, root).collect()}
    assert got == want


def _brute_force_passengers(root: str) -> dict:
    lines = pq.read_table(os.path.join(root, "raw_lines.parquet")).to_pandas()
    lines = lines[lines.file.str.endswith("/train.csv") | lines.file.str.endswith("/test.csv")]
    headers = {}
    for f, no, text in zip(lines.file, lines.line_no, lines.line):
        if no == 1:
            headers[f] = next(csv.reader([text.removeprefix("\ufeff").removesuffix("\r")]))
    integer = re.compile(r"^[+-]?[0-9]+$")
    decimal = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    out = {}
    for f, no, text in zip(lines.file, lines.line_no, lines.line):
        if no == 1:
            continue
        body = text.removeprefix("\ufeff").removesuffix("\r")
        if body.count('"') % 2:
            continue
        fields = next(csv.reader([body]), [])
        head = headers.get(f)
        if head is None or len(fields) != len(head) or body == "":
            continue
        row = dict(zip(head, fields))
        ints = ["PassengerId", "Pclass", "SibSp", "Parch"] + (["Survived"] if "Survived" in head else [])
        if not row["PassengerId"].strip(" "):
            continue
        if any(row[c].strip(" ") and not integer.match(row[c].strip(" ")) for c in ints):
            continue
        if any(row[c].strip(" ") and not decimal.match(row[c].strip(" ")) for c in ["Age", "Fare"]):
            continue
        out[(f, no)] = (int(row["PassengerId"].strip(" ")), row["Name"] or None, row["Sex"] or None,
                        row["Embarked"] or None)
    return out


def test_passenger_csv_matches_python_csv(spark):
    root = data_root("sf0.01")
    want = _brute_force_passengers(root)
    good, _ = delivered.parse_passenger_lines(delivered.lines_of(
        spark.read.parquet(os.path.join(root, "raw_lines.parquet")), ("/train.csv", "/test.csv")))
    got = {(r.file, r.line_no): (r.PassengerId, r.Name, r.Sex, r.Embarked) for r in good.collect()}
    assert got == want


def test_films_of_few_raters_are_counted_exactly(spark, tmp_path):
    spark.range(20 * 500).selectExpr("id % 20 mid", "id uid", "3L rating", "1L timestamp", "1L ingested_at") \
        .write.parquet(f"{tmp_path}/film_ratings.parquet")
    assert {r.raters for r in ratings.approx_distinct_raters(spark, str(tmp_path)).collect()} == {500}
