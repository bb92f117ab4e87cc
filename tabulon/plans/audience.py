"""Who rates and how: star distributions, rater activity, monthly cohorts, and film ids that do
not stand for one film of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import split_tags
from tabulon.operators.relational import join_dimension, restrict_to_keys
from tabulon.plans.ratings import MIN_COUNT, rating_events
from tabulon.sources.tables import read_table, read_tables

PERCENTS = (0, 10, 25, 50, 75, 90, 99, 100)


def rating_histogram_by_title(spark: SparkSession, root: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Events per star value, 0 included, for each title with at least ``min_count`` events."""
    raters, films, ratings = read_tables(spark, root, "raters", "films", "film_ratings")
    stars = [f"n{i}" for i in range(1, 6)]
    per_film = restrict_to_keys(rating_events(ratings), raters, "uid").groupBy("mid").agg(
        *[F.count(F.when(F.col("rating") == i, 1)).alias(name) for i, name in enumerate(stars, 1)])
    per_title = join_dimension(per_film, films.select("mid", "title"), "mid").groupBy("title").agg(
        *[F.sum(name).alias(name) for name in stars])
    rows = F.array(*[F.struct(F.lit(i).cast("bigint").alias("rating"), F.col(name).alias("n"))
                     for i, name in enumerate(stars, 1)])
    return per_title.where(sum(map(F.col, stars)) >= min_count).select("title", F.inline(rows))


def rater_activity_profile(spark: SparkSession, root: str, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """Exact quantiles of events per rater, raters without events included.

    Raters are first counted by activity, so only distinct activities are put in order.
    """
    raters, ratings = read_tables(spark, root, "raters", "film_ratings")
    events = rating_events(ratings).groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    activity = raters.select("uid").join(events, "uid", "left").select(F.coalesce("n", F.lit(0)).alias("n_events"))
    sizes = activity.groupBy("n_events").count()
    total = sizes.agg(F.sum("count").alias("total"))
    upto = sizes.withColumn("upto", F.sum("count").over(Window.orderBy("n_events"))).join(F.broadcast(total))  # one row
    reached = F.filter(F.array(*map(F.lit, percents)), lambda p: F.col("upto") * 100 >= F.col("total") * p)
    return upto.select("n_events", F.explode(reached).alias("percent")).groupBy("percent").agg(
        F.min("n_events").alias("n_events"))


def rater_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the raters whose first event fell in a month, how many have events in each later month.

    Each rater becomes one set of months, so a busy rater weighs no more than any other.
    """
    ratings = read_table(spark, root, "film_ratings").where("rating between 1 and 5 and timestamp is not null")
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    months = ratings.select("uid", (F.year(day) * 12 + F.month(day) - 1).alias("month")).groupBy("uid").agg(
        F.collect_set("month").alias("months"))
    first = F.array_min("months")
    counts = months.select(first.alias("first"), F.explode("months").alias("month")).groupBy("first", "month").agg(
        F.count(F.lit(1)).alias("n_raters"))
    since = (F.col("month") - F.col("first")).cast("int")
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("n_raters"))).over(Window.partitionBy("first"))
    return counts.select(F.make_date(F.expr("first div 12").cast("int"), F.expr("first % 12 + 1"), F.lit(1)).alias("cohort"),
                         since.alias("months_since"), "n_raters", (F.col("n_raters") / size).alias("share"))


def film_id_check(spark: SparkSession, root: str) -> DataFrame:
    """Films entered under several ids, with the smallest to keep, and rated ids without a film.

    Films are the same if title and genres are, whatever their case, spaces and order.
    """
    films, ratings = read_tables(spark, root, "films", "film_ratings")
    events = rating_events(ratings).groupBy("mid").agg(F.count(F.lit(1)).alias("n"))
    title = F.trim(F.regexp_replace(F.lower("title"), " +", " "))
    keyed = films.select("mid", title.alias("_title"),
                         F.array_sort(split_tags(F.lower("genres"))).alias("_genres"))
    same = keyed.groupBy("_title", "_genres").agg(F.min("mid").alias("keep_mid"), F.count(F.lit(1)).alias("copies")) \
        .where("copies > 1")
    listed = keyed.join(same, ["_title", "_genres"], "left").select("mid", "keep_mid", F.lit(True).alias("listed"))
    problem = F.when(F.col("listed").isNull(), "unknown").when(F.col("keep_mid").isNotNull(), "duplicate")
    return listed.join(events, "mid", "full").select(
        "mid", problem.alias("problem"), "keep_mid", F.coalesce("n", F.lit(0)).alias("n_events")).where("problem is not null")
