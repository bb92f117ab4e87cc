"""Parsers for delivered text files held as lines: ``(file, line_no, line)`` rows.

Each parser splits the lines of one kind of file into typed rows and a quarantine of
malformed lines (file, line_no and the original text); together they hold every line
once. A line is parsed on its own, so the work is a narrow map over partitions with no
shuffle, except for the CSV header, which is one row per file and is broadcast after a
size check.

Cleaning applied before splitting: one leading byte-order mark and one trailing
carriage return are dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.relational import join_dimension
from tabulon.session import work_dir
from tabulon.sources.tables import PASSENGER_COLUMNS, read_table

BOM = "\ufeff"
INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Age band codes accepted in users.dat.
AGE_CODES = [1, 18, 25, 35, 45, 50, 56]
# A comma and the field after it, in which quoted parts may hold commas; an open quote takes the rest of
# the line. All quantifiers are possessive, so that a line is read once, however many quotes it has.
CSV_FIELD = r',([^",]*+(?:"[^"]*+"[^",]*+)*+(?:"[^"]*+\z)?+)'


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    without_bom = F.regexp_replace(line, "\\A" + BOM, "")
    return F.regexp_replace(without_bom, "\\r\\z", "")


def _int_field(fields: Column, i: int) -> Column:
    return F.trim(F.try_element_at(fields, F.lit(i)))


def _is_int(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER) & (text).try_cast("bigint").isNotNull(), F.lit(False))


def _split_dat(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", F.split(clean_line(F.col("line")), "::", -1))


def _result(parsed: DataFrame, valid: Column, columns: list[Column]) -> tuple[DataFrame, DataFrame]:
    marked = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = marked.where("_valid").select("file", "line_no", *columns)
    bad = marked.where(~F.col("_valid")).select("file", "line_no", "line")
    return good, bad


def lines_of(raw: DataFrame, suffix: str | tuple[str, ...]) -> DataFrame:
    suffixes = (suffix,) if isinstance(suffix, str) else suffix
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.col("file").endswith(s)
    return raw.where(cond)


def parse_ratings_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """uid::mid::rating::timestamp lines -> (ratings, quarantine). Rating must be 1 to 5."""
    s = _split_dat(lines)
    f = F.col("_f")
    fields = [_int_field(f, i) for i in range(1, 5)]
    valid = (F.size(f) == 4)
    for field in fields:
        valid = valid & _is_int(field)
    rating = (fields[2]).try_cast("bigint")
    valid = valid & rating.between(1, 5)
    cols = [(x).try_cast("bigint").alias(n) for x, n in zip(fields, ["uid", "mid", "rating", "timestamp"])]
    return _result(s, valid, cols)


def parse_users_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """uid::sex::age::occupation::zip lines -> (raters, quarantine), codes validated."""
    s = _split_dat(lines)
    f = F.col("_f")
    uid, sex, age, occ, zip_ = (_int_field(f, i) for i in range(1, 6))
    valid = F.when(
        F.size(f) == 5,
        _is_int(uid) & sex.isin("M", "F") & _is_int(age)
        & (age).try_cast("bigint").isin(AGE_CODES)
        & _is_int(occ) & (occ).try_cast("bigint").between(0, 20),
    ).otherwise(False)
    cols = [(uid).try_cast("bigint").alias("uid"), sex.alias("sex"),
            (age).try_cast("bigint").alias("age"), (occ).try_cast("bigint").alias("occupation"),
            F.when(zip_ != "", zip_).alias("zip")]
    return _result(s, valid, cols)


def parse_movies_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """mid::title::genres lines -> (films, quarantine); title and genres kept verbatim."""
    s = _split_dat(lines)
    f = F.col("_f")
    mid = _int_field(f, 1)
    valid = F.when(F.size(f) == 3, _is_int(mid)).otherwise(False)
    cols = [(mid).try_cast("bigint").alias("mid"), F.try_element_at(f, F.lit(2)).alias("title"),
            F.try_element_at(f, F.lit(3)).alias("genres")]
    return _result(s, valid, cols)


def split_csv_fields(text: Column) -> Column:
    """Split one CSV line into fields: commas inside double quotes do not separate, a quoted
    field loses its quotes and a doubled quote inside it stands for one quote."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD), 1)
    return F.transform(raw, lambda x: F.when(
        x.rlike('^".*"$') & (F.length(x) >= 2),
        F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"'),
    ).otherwise(x))


def parse_passenger_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Passenger CSV lines (train or test, header on line 1) -> (passengers, quarantine).

    Columns are found by the names in each file's header. Integers and decimals may carry
    spaces around them; text fields are kept verbatim and an empty field is NULL.
    """
    cleaned = lines.withColumn("_text", clean_line(F.col("line")))
    # Fields are split, and columns found in the header, below the join: above it, each check and each
    # column would do so again for the same line.
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file", split_csv_fields(F.col("_text")).alias("_header"))
    positions = [F.nullif(F.array_position("_header", name), F.lit(0)).cast("int").alias(f"_at_{name}")
                 for name in ["Survived", *PASSENGER_COLUMNS]]
    headers = headers.select("file", "_header", *positions)
    data = cleaned.where(F.col("line_no") != 1).withColumn(
        "_f", F.transform(split_csv_fields(F.col("_text")), lambda x: F.when(x != "", x)))
    joined = join_dimension(data, headers, "file", how="left")

    def field(name: str) -> Column:
        return F.try_element_at(F.col("_f"), F.col(f"_at_{name}"))

    def as_int(name: str) -> tuple[Column, Column]:
        text = F.trim(field(name))
        number = text.try_cast("bigint")
        return number, F.coalesce((text == "") | (text.rlike(INTEGER) & number.isNotNull()), F.lit(True))

    def as_decimal(name: str) -> tuple[Column, Column]:
        text = F.trim(field(name))
        return text.try_cast("double"), F.coalesce((text == "") | text.rlike(DECIMAL), F.lit(True))

    pid, pid_ok = as_int("PassengerId")
    survived, survived_ok = as_int("Survived")
    pclass, pclass_ok = as_int("Pclass")
    sibsp, sibsp_ok = as_int("SibSp")
    parch, parch_ok = as_int("Parch")
    age, age_ok = as_decimal("Age")
    fare, fare_ok = as_decimal("Fare")
    valid = (
        F.col("_header").isNotNull() & (F.size("_f") == F.size("_header")) & pid.isNotNull()
        & pid_ok & survived_ok & pclass_ok & sibsp_ok & parch_ok & age_ok & fare_ok
    )
    cols = [pid.alias("PassengerId"), survived.alias("Survived"), pclass.alias("Pclass"),
            field("Name").alias("Name"), field("Sex").alias("Sex"), age.alias("Age"),
            sibsp.alias("SibSp"), parch.alias("Parch"), field("Ticket").alias("Ticket"),
            fare.alias("Fare"), field("Cabin").alias("Cabin"), field("Embarked").alias("Embarked")]
    return _result(joined, valid, cols)


def _write_pair(good: DataFrame, bad: DataFrame, out: str, name: str) -> None:
    good.write.mode("overwrite").parquet(f"{out}/{name}")
    bad.write.mode("overwrite").parquet(f"{out}/{name}_quarantine")


def _job(spark: SparkSession, root: str, out_dir: str | None, name: str, suffix, parser):
    out = out_dir or work_dir(spark, f"parse-{name}")
    good, bad = parser(lines_of(read_table(spark, root, "raw_lines"), suffix))
    _write_pair(good, bad, out, name)
    return spark.read.parquet(f"{out}/{name}")


def parse_ratings_dat(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered ratings.dat lines; writes the ratings table and its quarantine."""
    return _job(spark, root, out_dir, "ratings", "/ratings.dat", parse_ratings_lines)


def ratings_delivery_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load delivered users, movies and ratings files; report the lines of each file by what became of them.

    Valid lines go to the tables ``raters``, ``films`` and ``ratings``, invalid ones to ``quarantine``. Ratings
    without a rater or film, neither known before nor delivered in any file, go to ``unmatched`` instead.
    """
    out = out_dir or work_dir(spark, "ratings-delivery")
    raw = read_table(spark, root, "raw_lines")
    bad = []
    for name, suffix, parser in (("raters", "/users.dat", parse_users_lines), ("films", "/movies.dat", parse_movies_lines),
                                 ("delivered", "/ratings.dat", parse_ratings_lines)):
        good, quarantine = parser(lines_of(raw, suffix))
        good.write.mode("overwrite").parquet(f"{out}/{name}")
        bad.append(quarantine)
    reduce(DataFrame.union, bad).write.mode("overwrite").parquet(f"{out}/quarantine")
    raters, films, ratings, quarantine = (spark.read.parquet(f"{out}/{name}") for name in ("raters", "films", "delivered", "quarantine"))
    for key, delivered in (("uid", raters), ("mid", films)):
        known = read_table(spark, root, "raters" if key == "uid" else "films").select(key).union(delivered.select(key)).distinct()
        ratings = join_dimension(ratings, known.withColumn(f"has_{key}", F.lit(True)), key, how="left")
    matched = F.col("has_uid").isNotNull() & F.col("has_mid").isNotNull()
    for name, rows in (("ratings", ratings.where(matched)), ("unmatched", ratings.where(~matched))):
        rows.drop("has_uid", "has_mid").write.mode("overwrite").parquet(f"{out}/{name}")
    valid, none = F.lit(1), F.lit(0)
    fates = [(raters, valid, none), (films, valid, none), (spark.read.parquet(f"{out}/ratings"), valid, none),
             (spark.read.parquet(f"{out}/unmatched"), valid, valid), (quarantine, none, none)]
    lines = reduce(DataFrame.union, [t.select("file", ok.alias("valid"), lost.alias("unmatched")) for t, ok, lost in fates])
    return lines.groupBy("file").agg(F.count("*").alias("n_lines"), F.sum("valid").alias("n_valid"),
                                     F.sum(1 - F.col("valid")).alias("n_quarantined"), F.sum("unmatched").alias("n_unmatched"))


def parse_users_dat(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered users.dat lines; writes the raters table and its quarantine."""
    return _job(spark, root, out_dir, "raters", "/users.dat", parse_users_lines)


def parse_movies_dat(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered movies.dat lines; writes the films table and its quarantine."""
    return _job(spark, root, out_dir, "films", "/movies.dat", parse_movies_lines)


def parse_passenger_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered train.csv and test.csv lines; writes the training and test rows as two
    tables plus the quarantine, and returns all parsed rows."""
    out = out_dir or work_dir(spark, "parse-passengers")
    good, bad = parse_passenger_lines(
        lines_of(read_table(spark, root, "raw_lines"), ("/train.csv", "/test.csv")))
    good.write.mode("overwrite").parquet(f"{out}/passengers_parsed")
    bad.write.mode("overwrite").parquet(f"{out}/passengers_quarantine")
    parsed = spark.read.parquet(f"{out}/passengers_parsed")
    parsed.where(F.col("file").endswith("/train.csv")).write.mode("overwrite").parquet(
        f"{out}/passenger_train")
    parsed.where(F.col("file").endswith("/test.csv")).drop("Survived").write.mode("overwrite").parquet(
        f"{out}/passenger_test")
    return parsed
