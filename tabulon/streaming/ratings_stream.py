"""Structured Streaming over arriving film ratings.

Two streaming queries share one checkpoint folder:

* invalid rows (rating NULL or outside 1..5, or a NULL timestamp) go to a quarantine
  through Spark's file sink, which commits each micro-batch exactly once;
* valid rows feed a streaming aggregation keyed by the event (uid, mid, rating,
  timestamp). Spark's state store keeps, per event, its first and last arrival and the
  batch time it was first seen, so each micro-batch learns which of its events are new
  by a key lookup, without reading the event history.

A ``foreachBatch`` handler then maintains, per batch id b:

* ``events/batch_id=<b>``: events first seen in batch b, with their earliest arrival;
* ``daily/batch_id=<b>``: per UTC day, the events, rating sum and new raters b adds;
  ``day_raters/batch_id=<b>/month=<m>`` holds the (day, uid) pairs first seen in b, so a
  batch reads only the earlier pairs of the months it touches, which it takes from its
  few rows of ``day_totals/batch_id=<b>``, the events and rating sum per day;
* ``films/batch_id=<b>``: per film, the events and rating sum that b adds;
* ``current/batch_id=<b>``: per (uid, mid) that b touched, its best event in b and the number
  of new ones; a reader merges the batches, so no batch rewrites the table.

The event state is kept in RocksDB on the executors' disks, not in their heap.

Exactly once. Every table is written under its batch id with ``overwrite`` and reads only
tables of earlier batches; a batch that Spark replays after a failure or restart sees the
same input, state version and batch time, so it rewrites the same rows. Nothing is lost
and nothing is written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.relational import join_dimension
from tabulon.session import work_dir
from tabulon.sources.tables import SCHEMAS, table_path, read_table

EVENT_KEY = ["uid", "mid", "rating", "timestamp"]
OUTPUTS = ("events", "daily", "films", "current")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _valid(df: DataFrame):
    return F.coalesce(F.col("rating").between(1, 5) & F.col("timestamp").isNotNull(), F.lit(False))


def _day(ts_col: str = "timestamp"):
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts_col) / 86400).cast("int"))


class RatingStreamHandler:
    """The ``foreachBatch`` handler. Calling it twice with one batch id changes nothing."""

    SCHEMAS = {
        "events": "uid BIGINT, mid BIGINT, rating BIGINT, timestamp BIGINT, first_ingested_at TIMESTAMP",
        "daily": "day DATE, n_ratings BIGINT, rating_sum BIGINT, new_raters BIGINT",
        "films": "mid BIGINT, cou BIGINT, rating_sum BIGINT",
        "day_raters": "uid BIGINT, day DATE, month DATE",
        "current": ("uid BIGINT, mid BIGINT, best STRUCT<timestamp: BIGINT, ingested_at: TIMESTAMP, "
                    "rating: BIGINT>, n_events BIGINT"),
    }

    def __init__(self, out_dir: str, outputs: tuple[str, ...] = OUTPUTS):
        self.out = out_dir.rstrip("/")
        self.outputs = tuple(o for o in OUTPUTS if o in outputs or o == "events")

    def _path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.out}/{table}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _initialize(self, spark: SparkSession) -> None:
        """Create every table with an empty partition -1, so later batches can read them."""
        for table, schema in self.SCHEMAS.items():
            writer = spark.createDataFrame([], schema).write.mode("overwrite")
            if table == "day_raters":
                writer = writer.partitionBy("month")
            writer.parquet(self._path(table, -1))

    def _before(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame:
        schema = self.SCHEMAS[table] + ", batch_id INT"
        return spark.read.schema(schema).parquet(self._path(table)).where(F.col("batch_id") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """``batch`` holds the events this micro-batch touched, with their state."""
        spark = batch.sparkSession
        new = batch.where(F.col("_first_seen") == F.col("_batch_time")).select(
            *EVENT_KEY, "first_ingested_at")
        new.write.mode("overwrite").parquet(self._path("events", batch_id))
        new = spark.read.parquet(self._path("events", batch_id))

        if "daily" in self.outputs:
            new.groupBy(_day().alias("day")).agg(
                F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")
            ).write.mode("overwrite").parquet(self._path("day_totals", batch_id))
            per_day = spark.read.parquet(self._path("day_totals", batch_id))
            pairs = new.select(_day().alias("day"), "uid").distinct().withColumn(
                "month", F.trunc("day", "month"))
            months = [r.month for r in per_day.select(F.trunc("day", "month").alias("month")).distinct().collect()]
            earlier = self._before(spark, "day_raters", batch_id).where(F.col("month").isin(months))
            fresh = pairs.join(earlier.select("day", "uid"), ["day", "uid"], "left_anti")
            fresh.write.mode("overwrite").partitionBy("month").parquet(self._path("day_raters", batch_id))
            fresh = spark.read.schema(self.SCHEMAS["day_raters"]).parquet(  # a batch may have no new pair
                self._path("day_raters", batch_id))
            raters = fresh.groupBy("day").agg(F.count(F.lit(1)).alias("new_raters"))
            per_day.join(raters, "day", "left").fillna(0, ["new_raters"]).write.mode(
                "overwrite").parquet(self._path("daily", batch_id))

        if "films" in self.outputs:
            new.groupBy("mid").agg(F.count(F.lit(1)).alias("cou"), F.sum("rating").alias("rating_sum")) \
                .write.mode("overwrite").parquet(self._path("films", batch_id))

        if "current" in self.outputs:
            self._write_current(batch, new, batch_id)

    def _write_current(self, touched: DataFrame, new: DataFrame, batch_id: int) -> None:
        """What the batch adds to the current ratings, keyed by (uid, mid).

        The winner is the greatest (timestamp, ingested_at, rating); that order is a max,
        so the best of all batches' best is the overall best.
        """
        ranked = touched.select("uid", "mid", F.struct(
            "timestamp", F.col("last_ingested_at").alias("ingested_at"), "rating").alias("_rank"))
        best = ranked.groupBy("uid", "mid").agg(F.max("_rank").alias("best"))
        added = new.groupBy("uid", "mid").agg(F.count(F.lit(1)).alias("n_events"))
        best.join(added, ["uid", "mid"], "left").fillna(0, ["n_events"]) \
            .write.mode("overwrite").parquet(self._path("current", batch_id))

    # ------------------------------------------------------------------ results

    def events(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._path("events")).select(*EVENT_KEY, "first_ingested_at")

    def daily(self, spark: SparkSession) -> DataFrame:
        deltas = spark.read.parquet(self._path("daily"))
        return deltas.where(F.col("batch_id") >= 0).groupBy("day").agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("new_raters").alias("n_raters"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"))

    def films(self, spark: SparkSession, films: DataFrame) -> DataFrame:
        deltas = spark.read.parquet(self._path("films")).groupBy("mid").agg(
            F.sum("cou").alias("cou"), F.sum("rating_sum").alias("rating_sum"))
        joined = join_dimension(deltas, films.select("mid", "title"), "mid")
        return joined.select("mid", "title", "cou", (F.col("rating_sum") / F.col("cou")).alias("rating"))

    def current(self, spark: SparkSession) -> DataFrame:
        merged = spark.read.parquet(self._path("current")).groupBy("uid", "mid").agg(
            F.max("best").alias("best"), F.sum("n_events").alias("n_events"))
        return merged.select("uid", "mid", F.col("best.rating").alias("rating"),
                             F.col("best.timestamp").alias("timestamp"), "n_events")


def rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """film_ratings read as a stream of Parquet files, in arrival order.

    ``source`` is the folder new files arrive in. A single local file (a table stored as
    one Parquet file) is streamed as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS["film_ratings"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = source.replace("file:", "", 1)
    if "://" not in local and os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        source = os.path.dirname(local)
    return reader.parquet(source)


def run_rating_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      outputs: tuple[str, ...] = OUTPUTS,
                      max_files_per_trigger: int | None = None,
                      handler: RatingStreamHandler | None = None) -> RatingStreamHandler:
    """Process everything available in ``source`` and stop; a later call resumes from the
    checkpoint and processes only what arrived since."""
    handler = handler or RatingStreamHandler(out_dir, outputs)
    handler._initialize(spark)
    rows = rating_stream(spark, source, max_files_per_trigger)
    quarantine = (rows.where(~_valid(rows)).writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint}/quarantine")
                  .trigger(availableNow=True).start(handler._path("quarantine")))
    events = (rows.where(_valid(rows)).withColumn("_time", F.current_timestamp())
              .groupBy(*EVENT_KEY)
              .agg(F.min("ingested_at").alias("first_ingested_at"),
                   F.max("ingested_at").alias("last_ingested_at"),
                   F.min("_time").alias("_first_seen"), F.max("_time").alias("_batch_time")))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings it starts with
    try:
        query = (events.writeStream.outputMode("update").foreachBatch(handler)
                 .option("checkpointLocation", f"{checkpoint}/events")
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    quarantine.awaitTermination()
    return handler


def _run_on_table(spark: SparkSession, root: str, name: str, outputs: tuple[str, ...]) -> RatingStreamHandler:
    out = work_dir(spark, name)
    return run_rating_stream(spark, table_path(root, "film_ratings"), f"{out}/tables",
                             f"{out}/checkpoint", outputs)


def ratings_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each valid rating event once, with its first arrival time, from the ratings stream."""
    return _run_on_table(spark, root, "ratings-stream", ("events",)).events(spark)


def daily_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct raters and mean rating per UTC day of event time, from the stream."""
    return _run_on_table(spark, root, "daily-counts", ("daily",)).daily(spark)


def streaming_title_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-film event counts and mean ratings from the stream, joined to film titles."""
    handler = _run_on_table(spark, root, "title-counts", ("films",))
    return handler.films(spark, read_table(spark, root, "films"))


def latest_rating_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current rating per (uid, mid), upserted batch by batch from the stream."""
    return _run_on_table(spark, root, "latest-rating", ("current",)).current(spark)


def late_ratings_report(spark: SparkSession, root: str, min_delay_seconds: int = 86400) -> DataFrame:
    """Rating events whose first arrival came more than a day after they were made.

    Any rating value counts here (NULL and out-of-range included); copies equal in uid, mid,
    rating (NULL equal to NULL) and timestamp form one event judged by its first arrival.
    """
    rows = read_table(spark, root, "film_ratings").where(F.col("timestamp").isNotNull())
    events = rows.groupBy(*EVENT_KEY).agg(F.min("ingested_at").alias("first_ingested_at"))
    delay = F.unix_seconds("first_ingested_at") - F.col("timestamp")
    return events.select(*EVENT_KEY, "first_ingested_at", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > min_delay_seconds)
