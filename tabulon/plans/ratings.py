"""Ratings reports: rating events, the joined fact table, per-title statistics and the
leaderboards built on them, plus the film and rater lookups.

Every function of ``(spark, root)`` reads the tables under ``root``; the functions taking
DataFrames hold the logic and can be reused on any source.

Plan shape. The fact table is large and skewed (one film may hold a large share of all
events, one rater a few percent). Rating events are de-duplicated with a partial
aggregate, so repeated copies collapse on the map side before the shuffle. Per-title
statistics are pre-aggregated per (film, rater sex) *before* the film join, so the join
and the title grouping see one row per film and sex instead of one per event; hot films
cost nothing extra because partial aggregation collapses them per task. Dimension tables
are broadcast only after their size has been checked (``join_dimension``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import normalized_upper, split_tags, title_year
from tabulon.operators.features import multi_hot
from tabulon.operators.position import row_at, slice_by_key, slice_rows
from tabulon.operators.relational import (
    filter_all,
    filter_any_of,
    filter_matches,
    head,
    join_dimension,
    last_k,
    row_by_key,
    top_k,
)
from tabulon.session import work_dir
from tabulon.sources.tables import read_table

EVENT_KEY = ["uid", "mid", "rating", "timestamp"]
MIN_COUNT = 100

# Occupation codes of homemaker, lawyer, engineer and tradesman.
SEGMENT_OCCUPATIONS = {9: "homemaker", 11: "lawyer", 17: "engineer", 18: "tradesman"}
# Genres whose share the occupation report compares.
SEGMENT_GENRES = ["Action", "Thriller", "Romance", "Horror", "Adventure", "Sci-Fi"]


# ----------------------------------------------------------------------------- events

def rating_events(ratings: DataFrame) -> DataFrame:
    """Valid, de-duplicated rating events: rating 1 to 5, non-NULL timestamp, and rows equal in
    uid, mid, rating and timestamp counted once (the arrival time is ignored)."""
    return (
        ratings.where(F.col("rating").between(1, 5) & F.col("timestamp").isNotNull())
        .select(*EVENT_KEY)
        .dropDuplicates(EVENT_KEY)
    )


def rater_segments(raters: DataFrame) -> DataFrame:
    """uid with the rater's sex trimmed and upper-cased."""
    return raters.select("uid", normalized_upper("sex").alias("seg"))


def rating_facts_of(events: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """One wide row per event with the rater's and film's attributes (inner joins)."""
    with_rater = join_dimension(events, raters.select("uid", "sex", "age", "occupation", "zip"), "uid")
    with_film = join_dimension(with_rater, films.select("mid", "title", "genres"), "mid")
    return with_film.select(*EVENT_KEY, "sex", "age", "occupation", "zip", "title", "genres")


def title_statistics(events: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Per title: cou, rating (mean), F and M (per-sex means), std (sample), active.

    Sums of ratings and squared ratings are exact integers, so the per-film partial sums
    merge into per-title statistics without loss; the variance numerator
    ``n * sum(x^2) - sum(x)^2`` is formed in DECIMAL(38, 0) to stay exact at any size.
    """
    seg = F.col("seg")
    r = F.col("rating")
    per_film = (
        join_dimension(events.select("uid", "mid", "rating"), rater_segments(raters), "uid")
        .groupBy("mid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(r).alias("s"),
            F.sum(r * r).alias("ss"),
            F.count(F.when(seg == "F", r)).alias("nf"),
            F.sum(F.when(seg == "F", r)).alias("sf"),
            F.count(F.when(seg == "M", r)).alias("nm"),
            F.sum(F.when(seg == "M", r)).alias("sm"),
        )
    )
    per_title = (
        join_dimension(per_film, films.select("mid", "title"), "mid")
        .groupBy("title")
        .agg(*[F.sum(c).alias(c) for c in ["n", "s", "ss", "nf", "sf", "nm", "sm"]])
    )
    return _finish_title_stats(per_title)


def title_statistics_of_facts(facts: DataFrame) -> DataFrame:
    """The per-title statistics of ``title_statistics`` from an already joined fact table
    (one scan, one partial aggregate by title)."""
    seg = normalized_upper("sex")
    r = F.col("rating")
    per_title = facts.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("ss"),
        F.count(F.when(seg == "F", r)).alias("nf"), F.sum(F.when(seg == "F", r)).alias("sf"),
        F.count(F.when(seg == "M", r)).alias("nm"), F.sum(F.when(seg == "M", r)).alias("sm"))
    return _finish_title_stats(per_title)


def _finish_title_stats(per_title: DataFrame) -> DataFrame:
    dec = "decimal(38,0)"
    numerator = (F.col("n").cast(dec) * F.col("ss").cast(dec)
                 - F.col("s").cast(dec) * F.col("s").cast(dec)).cast("double")
    variance = F.when(
        F.col("n") > 1,
        F.greatest(numerator / (F.col("n").cast("double") * (F.col("n") - 1).cast("double")), F.lit(0.0)),
    )
    return per_title.select(
        "title",
        F.col("n").alias("cou"),
        (F.col("s") / F.col("n")).alias("rating"),
        F.when(F.col("nf") > 0, F.col("sf") / F.col("nf")).alias("F"),
        F.when(F.col("nm") > 0, F.col("sm") / F.col("nm")).alias("M"),
        F.sqrt(variance).alias("std"),
        (F.col("n") >= MIN_COUNT).alias("active"),
    )


def _title_stats(spark: SparkSession, root: str) -> DataFrame:
    raters, films, ratings = (read_table(spark, root, t) for t in ("raters", "films", "film_ratings"))
    return title_statistics(rating_events(ratings), raters, films)


# --------------------------------------------------------------------------- reports

def rating_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every valid rating event joined to its rater and film, written as a table and read back."""
    raters, films, ratings = (read_table(spark, root, t) for t in ("raters", "films", "film_ratings"))
    path = f"{work_dir(spark, 'rating-facts')}/rating_facts"
    rating_facts_of(rating_events(ratings), raters, films).write.parquet(path)
    return spark.read.parquet(path)


def most_rated_of(stats: DataFrame, k: int = 10) -> DataFrame:
    return top_k(stats, "cou", "title", k, round_to=None).select("title", "cou", "rating")


def top_rated_of(stats: DataFrame, k: int = 10, min_count: int = MIN_COUNT) -> DataFrame:
    return top_k(stats.where(F.col("cou") >= min_count), "rating", "title", k).select(
        "title", "rating", "cou")


def top_rated_by_women_of(stats: DataFrame, k: int = 10, min_count: int = MIN_COUNT) -> DataFrame:
    return top_k(stats.where(F.col("cou") >= min_count), "F", "title", k).select(
        "title", "F", "M", "cou")


def most_divisive_of(stats: DataFrame, k: int = 10, min_count: int = MIN_COUNT) -> DataFrame:
    return top_k(stats.where(F.col("cou") >= min_count), "std", "title", k).select("title", "std")


def most_rated_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k titles with the most rating events and their mean rating."""
    return most_rated_of(_title_stats(spark, root), k)


def top_rated_titles(spark: SparkSession, root: str, k: int = 10,
                     min_count: int = MIN_COUNT) -> DataFrame:
    """The k best mean ratings among titles with at least ``min_count`` events."""
    return top_rated_of(_title_stats(spark, root), k, min_count)


def top_rated_by_women(spark: SparkSession, root: str, k: int = 10,
                       min_count: int = MIN_COUNT) -> DataFrame:
    """The k titles with the best women's mean among titles with enough events overall."""
    return top_rated_by_women_of(_title_stats(spark, root), k, min_count)


def most_divisive_titles(spark: SparkSession, root: str, k: int = 10,
                         min_count: int = MIN_COUNT) -> DataFrame:
    """The k titles with the largest sample deviation of ratings among frequent titles."""
    return most_divisive_of(_title_stats(spark, root), k, min_count)


def active_titles(spark: SparkSession, root: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Titles with at least ``min_count`` rating events."""
    return _title_stats(spark, root).where(F.col("cou") >= min_count).select("title", "cou")


def title_sex_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per title with one column per rater sex (NULL where a sex has no events)."""
    stats = _title_stats(spark, root)
    return stats.where(F.col("F").isNotNull() | F.col("M").isNotNull()).select("title", "F", "M")


def title_rating_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole ratings-report job.

    Reads the three tables with explicit schemas, writes the joined fact table and the
    four leaderboards under ``out_dir`` (a fresh folder in the checkpoint location when not
    given) and returns the per-title summary, read back from its written copy so that the
    leaderboards and the result share one computation.
    """
    out = out_dir or work_dir(spark, "title-report")
    raters, films, ratings = (read_table(spark, root, t) for t in ("raters", "films", "film_ratings"))
    rating_facts_of(rating_events(ratings), raters, films).write.mode("overwrite").parquet(
        f"{out}/rating_facts")
    facts = spark.read.parquet(f"{out}/rating_facts")
    title_statistics_of_facts(facts).write.mode("overwrite").parquet(f"{out}/title_summary")
    summary = spark.read.parquet(f"{out}/title_summary")
    boards = {
        "most_rated": most_rated_of(summary),
        "top_rated": top_rated_of(summary),
        "top_rated_by_women": top_rated_by_women_of(summary),
        "most_divisive": most_divisive_of(summary),
    }
    for name, board in boards.items():
        board.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
    return summary


def rating_mean_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and event count per rater sex and age band.

    Events are first summed per rater, so the rater join sees one row per rater.
    """
    raters, ratings = read_table(spark, root, "raters"), read_table(spark, root, "film_ratings")
    per_rater = rating_events(ratings).groupBy("uid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    seg = raters.select("uid", normalized_upper("sex").alias("sex"), "age")
    joined = join_dimension(per_rater, seg, "uid").where(
        F.col("sex").isNotNull() & F.col("age").isNotNull())
    return joined.groupBy("sex", "age").agg(
        (F.sum("s") / F.sum("n")).alias("mean_rating"), F.sum("n").alias("n"))


def ratings_per_rater(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct films per rater, for every uid with an event."""
    events = rating_events(read_table(spark, root, "film_ratings"))
    per_pair = events.groupBy("uid", "mid").agg(F.count(F.lit(1)).alias("c"))
    return per_pair.groupBy("uid").agg(
        F.sum("c").alias("n_events"), F.count(F.lit(1)).alias("n_films"))


def approx_distinct_raters(spark: SparkSession, root: str, log_size: int = 13) -> DataFrame:
    """HyperLogLog estimate of distinct raters per film, clamped to [1, rows].

    A film's sketch grows with its raters up to 2 ** ``log_size`` registers, so films of few raters take
    little memory. The standard error is about 1.04 / sqrt(2 ** log_size).
    """
    rows = read_table(spark, root, "film_ratings").where(F.col("rating").between(1, 5))
    agg = rows.groupBy("mid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", log_size)).alias("est"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "mid", F.least(F.greatest(F.col("est"), F.lit(1)), F.col("rows")).cast("bigint").alias("raters"))


def approx_median_rating(spark: SparkSession, root: str, min_count: int = MIN_COUNT,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median rating per film with at least ``min_count`` events.

    ``percentile_approx`` keeps a mergeable quantile summary per film (rank error at most
    n / accuracy), so hot films merge partial summaries instead of shipping their rows.
    """
    events = rating_events(read_table(spark, root, "film_ratings"))
    agg = events.groupBy("mid").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median"),
        F.count(F.lit(1)).alias("n"))
    return agg.where(F.col("n") >= min_count).select(
        "mid", F.col("median").cast("bigint").alias("median"), "n")


# ------------------------------------------------------------------------------ films

def film_years(spark: SparkSession, root: str) -> DataFrame:
    """Each film with the release year read from the end of its title."""
    films = read_table(spark, root, "films")
    return films.select("mid", "title", title_year("title").alias("year"))


def films_per_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Films per title year for the k greatest years in string order."""
    films = read_table(spark, root, "films")
    counts = films.groupBy(title_year("title").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    return last_k(counts.where(F.col("year").isNotNull()), "year", [], k)


def film_genre_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each film's genres as a list of distinct names in order of first appearance."""
    films = read_table(spark, root, "films")
    return films.select("mid", split_tags("genres").alias("genre_set"))


def film_genre_table(spark: SparkSession, root: str) -> DataFrame:
    """Each film with one 0/1 column per genre, in the order of their names."""
    return multi_hot(read_table(spark, root, "films").select("mid", "title", "genres"), "genres").drop("genres")


def _film_genres(films: DataFrame) -> DataFrame:
    return films.select("mid", F.explode(split_tags("genres")).alias("genre"))


def genre_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The sorted set of all genre names used by any film."""
    return _film_genres(read_table(spark, root, "films")).select("genre").distinct().orderBy("genre")


def top_genres(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k genres listed by the most film rows."""
    counts = _film_genres(read_table(spark, root, "films")).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", "genre", k, round_to=None)


def titles_matching(spark: SparkSession, root: str, pattern: str = "Harbor") -> DataFrame:
    """Films whose title contains a match of ``pattern`` (case-sensitive)."""
    return filter_matches(read_table(spark, root, "films"), "title", pattern)


def genre_share_by_occupation(spark: SparkSession, root: str,
                              occupations: dict[int, str] | None = None,
                              genres: list[str] | None = None) -> DataFrame:
    """For raters of selected occupations, each genre's share of their rating events.

    An event counts once for every selected genre its film lists, and each row is divided
    by its total over the selected genres. Occupations are labelled by name; codes missing
    from the label map are kept as text.
    """
    occupations = occupations or SEGMENT_OCCUPATIONS
    genres = genres or SEGMENT_GENRES
    raters, films, ratings = (read_table(spark, root, t) for t in ("raters", "films", "film_ratings"))
    chosen = filter_any_of(raters.select("uid", "occupation"), "occupation", occupations.keys())
    per_film = join_dimension(rating_events(ratings).select("uid", "mid"), chosen, "uid").groupBy(
        "occupation", "mid").agg(F.count(F.lit(1)).alias("c"))
    tags = films.select("mid", split_tags("genres").alias("tags"))
    joined = join_dimension(per_film, tags, "mid")
    sums = joined.groupBy("occupation").agg(*[
        F.sum(F.when(F.array_contains("tags", g), F.col("c")).otherwise(0)).alias(g) for g in genres])
    total = sum((F.col(f"`{g}`") for g in genres), F.lit(0))
    labels = F.create_map(*[F.lit(x) for kv in occupations.items() for x in (str(kv[0]), kv[1])])
    name = F.coalesce(F.try_element_at(labels, F.col("occupation").cast("string")),
                      F.col("occupation").cast("string"))
    return sums.select(name.alias("occupation"),
                       *[F.try_divide(F.col(f"`{g}`"), total).alias(g) for g in genres])


# ----------------------------------------------------------------------------- raters

def senior_women_raters(spark: SparkSession, root: str) -> DataFrame:
    """Women raters in the age band above 50 (age is a band code, so only 56)."""
    raters = read_table(spark, root, "raters")
    return filter_all(raters, F.col("age") > 50, normalized_upper("sex") == "F")


def occupation_raters(spark: SparkSession, root: str,
                      codes: tuple[int, ...] = tuple(SEGMENT_OCCUPATIONS)) -> DataFrame:
    """Raters whose occupation is one of ``codes``."""
    return filter_any_of(read_table(spark, root, "raters"), "occupation", codes)


def rater_lookup(spark: SparkSession, root: str, uid: int = 7) -> DataFrame:
    """The rater row with the given id (none if absent)."""
    return row_by_key(read_table(spark, root, "raters"), "uid", uid)


def rater_row_at_position(spark: SparkSession, root: str, position: int = 5) -> DataFrame:
    """The rater at a zero-based position in uid order."""
    return row_at(read_table(spark, root, "raters"), position, ["uid"])


def rater_slice_by_position(spark: SparkSession, root: str, start: int = 1, stop: int = 5,
                            step: int = 2) -> DataFrame:
    """Raters at positions start, start + step, ... below stop, in uid order."""
    raters = read_table(spark, root, "raters")
    picked = slice_rows(raters, start, stop, step, ["uid"])
    return picked.select("position", *raters.columns)


def rater_slice_by_key(spark: SparkSession, root: str, lo: int = 1, hi: int = 5,
                       step: int = 2) -> DataFrame:
    """Every step-th rater of the closed uid range [lo, hi]."""
    return slice_by_key(read_table(spark, root, "raters"), "uid", lo, hi, step)


def first_raters(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n raters with the smallest uid."""
    return head(read_table(spark, root, "raters"), "uid", n)
