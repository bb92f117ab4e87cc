"""Passenger recipes: cleaning, pooled statistics, engineered features, exploration tables
and fold assignments.

Statistics that fill or scale values (means, modes, deviations) are computed in one
aggregate and applied as literals, the way a fitted ``pyspark.ml`` model applies what it
learned: a handful of numbers reach the driver, never rows. Group statistics with one
row per group (mean age per title) are joined back instead of computed with a window,
so a dominant group is aggregated map-side rather than sorted into one task.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import (
    add_columns,
    cut,
    extract_honorific,
    log_or_zero,
    missing_flags,
    normalized_lower,
    normalized_upper,
)
from tabulon.operators import aggregates as agg
from tabulon.operators.folds import holdout_split as _holdout
from tabulon.operators.folds import kfold as _kfold
from tabulon.operators.folds import stratified_kfold
from tabulon.operators.features import impute_group_mean, impute_mode, impute_subset_mean, standardize
from tabulon.operators.stages import FillMissing, ValueEncoder
from tabulon.sources.tables import PASSENGER_COLUMNS, read_table

# Right-closed band edges for age and fare.
AGE_EDGES = [0, 14, 30, 45, 60, 80]
FARE_EDGES = [0, 15, 30, 45, 60, 300]
# Codes of the basic recipe: sex female 0, male 1; port S 0, C 1, Q 2.
SEX_CODES = {"female": 0, "male": 1}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}
# Dummy columns of the engineered recipe, in feature order.
DUMMIES = {"Sex": ["female", "male"], "Pclass": [1, 2, 3], "Embarked": ["C", "Q", "S"]}
ENGINEERED_FEATURES = [
    "Age", "Fare", "FamilySize", "Cabin_null", "Cabin_nnull", "Sex_female", "Sex_male",
    "Pclass_1", "Pclass_2", "Pclass_3", "Embarked_C", "Embarked_Q", "Embarked_S",
]
# Columns that the engineered recipe reads.
ENGINEERED_SOURCES = ["Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Fare", "Cabin", "Embarked"]
BASIC_FEATURES = ["Pclass", "Sex", "Age", "Fare", "Embarked"]
NUMERIC_COLUMNS = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
CHI2_FEATURES = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]


# ------------------------------------------------------------------------------ input

def distinct_train(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per passenger of passenger_train, with PassengerId and ``columns`` (by default all).

    Rows equal in PassengerId are copies of each other, so only the columns asked for are read
    and shuffled to keep one of them.
    """
    train = read_table(spark, root, "passenger_train")
    return (train.select("PassengerId", *columns) if columns else train).dropDuplicates()


def pooled(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """PassengerId, ``columns`` and ``is_train`` of training passengers, once each, and test passengers."""
    train = distinct_train(spark, root, *columns) if columns else distinct_train(spark, root, *PASSENGER_COLUMNS[1:])
    test = read_table(spark, root, "passenger_test").select(*[c for c in train.columns if c != "Survived"])
    return train.withColumn("is_train", F.lit(True)).unionByName(
        test.withColumn("is_train", F.lit(False)), allowMissingColumns=True)


def pooled_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Training and test passengers in one keyed table, without the label."""
    return pooled(spark, root)


# ------------------------------------------------------------------- basic recipe

def basic_recipe() -> Pipeline:
    """Codes for sex and port, the port filled with its modal code, age and fare with their
    means; fit it on the rows whose statistics should be used."""
    return Pipeline(stages=[
        ValueEncoder(inputCol="Sex", mapping=json.dumps(SEX_CODES), normalize="lower"),
        ValueEncoder(inputCol="Embarked", mapping=json.dumps(PORT_CODES), normalize="upper"),
        FillMissing(inputCols=["Embarked"], strategy="mode"),
        FillMissing(inputCols=["Age", "Fare"], strategy="mean"),
    ])


def basic_features_of(df: DataFrame, keep: tuple[str, ...] = (), fit: DataFrame | None = None) -> DataFrame:
    """Encode sex and port as codes, then fill port with the modal code and age and fare
    with the means, all learnt from ``fit`` (by default ``df`` itself)."""
    def columns(t: DataFrame) -> DataFrame:
        label = F.col("Survived") if "Survived" in t.columns else F.lit(None).cast("bigint")
        return t.select("PassengerId", label.alias("Survived"), "Pclass", "Sex", "Age", "Fare",
                        "Embarked", *keep)

    data = columns(df)
    model = basic_recipe().fit(columns(fit) if fit is not None else data)
    return model.transform(data).select("PassengerId", "Survived", "Pclass", "Sex", "Age", "Fare",
                                        "Embarked", *keep)


def basic_passenger_features(spark: SparkSession, root: str) -> DataFrame:
    """Five model features per training passenger: Pclass, Sex and port codes, filled Age and Fare."""
    return basic_features_of(distinct_train(spark, root, "Survived", *BASIC_FEATURES))


def basic_test_features(spark: SparkSession, root: str) -> DataFrame:
    """The basic recipe applied to test passengers with their own statistics."""
    return basic_features_of(read_table(spark, root, "passenger_test"))


# -------------------------------------------------------------- engineered recipe

def with_titles(people: DataFrame) -> DataFrame:
    return people.withColumn("Title", extract_honorific("Name"))


def impute_age_by_title(titled: DataFrame) -> DataFrame:
    """Fill a missing Age with the mean known Age of its title; known ages stay."""
    return impute_group_mean(titled, "Age", "Title")


def fill_fare_class3(people: DataFrame) -> DataFrame:
    """Every missing Fare becomes the mean known Fare of class 3, whatever the row's class."""
    return impute_subset_mean(people, "Fare", F.col("Pclass") == 3)


def fill_port_mode(people: DataFrame) -> DataFrame:
    """Normalise the port (trim, upper-case) and fill NULL with the most frequent one."""
    return impute_mode(people.withColumn("Embarked", normalized_upper("Embarked")), ["Embarked"])


def standardize_column(df: DataFrame, column: str) -> DataFrame:
    """Z-score with the mean and population deviation of the table; a constant column gives 0."""
    return standardize(df, [column])


def one_hot_columns(df: DataFrame) -> list:
    """0/1 dummies for normalised Sex, Pclass and normalised Embarked; no match gives zeros."""
    sources = {"Sex": normalized_lower("Sex"), "Pclass": F.col("Pclass"),
               "Embarked": normalized_upper("Embarked")}
    return [F.coalesce((sources[name] == F.lit(v)).cast("int"), F.lit(0)).alias(f"{name}_{v}")
            for name, values in DUMMIES.items() for v in values]


def _filled_moments(people: DataFrame) -> tuple[str | None, float | None, float | None, float | None]:
    """Modal port, class-3 mean fare, and mean and population deviation of the filled fare.

    All come from one pass: filling ``u`` missing fares with ``c`` moves the mean and variance of
    the ``k`` known ones by a formula, so the filled column need not be read again.
    """
    row = people.agg(
        agg.column_mode(normalized_upper("Embarked")).alias("port"),
        agg.column_mean(people, "Fare", F.col("Pclass") == 3).alias("c"),
        F.count("Fare").alias("k"), F.count(F.when(F.col("Fare").isNull(), 1)).alias("u"),
        F.avg("Fare").alias("m"), F.var_pop("Fare").alias("v"),
        (F.min("Fare") == F.max("Fare")).alias("constant")).first()
    if row.m is None:
        return row.port, None, None, None
    if row.constant:  # rounding may give the formula a tiny deviation
        return row.port, row.c, row.m, 0.0
    u = row.u if row.c is not None else 0
    fill = row.c if u else row.m
    n = row.k + u
    mean = (row.k * row.m + u * fill) / n
    variance = (row.k * (row.v + (row.m - mean) ** 2) + u * (fill - mean) ** 2) / n
    return row.port, row.c, mean, variance ** 0.5


def engineered_of(people: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The thirteen engineered features for every pooled passenger; ``keep`` columns
    (such as the label) pass through unchanged."""
    port, class3_fare, mean, deviation = _filled_moments(people)
    aged = impute_age_by_title(with_titles(people))
    fare = F.coalesce(F.col("Fare"), F.lit(class3_fare).cast("double"))
    scaled = (fare - F.lit(mean)) / F.lit(deviation) if deviation else F.when(fare.isNotNull(), F.lit(0.0))
    filled = aged.withColumns({"Embarked": F.coalesce(normalized_upper("Embarked"), F.lit(port).cast("string")),
                               "Fare": scaled})
    return filled.select(
        "PassengerId", "is_train",
        cut("Age", AGE_EDGES).alias("Age"),
        "Fare",
        add_columns("SibSp", "Parch").alias("FamilySize"),
        *missing_flags("Cabin"),
        *one_hot_columns(filled),
        *keep,
    )


def engineered_passenger_features(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen engineered features per pooled passenger from pooled statistics."""
    return engineered_of(pooled(spark, root, *ENGINEERED_SOURCES))


def passenger_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each pooled passenger's honorific title read from the name."""
    return with_titles(pooled(spark, root, "Name")).select("PassengerId", "is_train", "Name", "Title")


def age_imputed_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages filled with the mean known age of the passenger's title."""
    filled = impute_age_by_title(with_titles(pooled(spark, root, "Name", "Age")))
    return filled.select("PassengerId", "is_train", "Title", "Age")


def fare_imputed_class3_mean(spark: SparkSession, root: str) -> DataFrame:
    """Missing fares filled with the class-3 mean fare."""
    return fill_fare_class3(pooled(spark, root, "Pclass", "Fare")).select("PassengerId", "is_train", "Pclass", "Fare")


def age_fare_bins(spark: SparkSession, root: str) -> DataFrame:
    """Right-closed band codes of raw age and fare, -1 for missing or outside."""
    people = pooled(spark, root, "Age", "Fare")
    return people.select("PassengerId", "is_train", cut("Age", AGE_EDGES).alias("age_bin"),
                         cut("Fare", FARE_EDGES).alias("fare_bin"))


def fare_standardized(spark: SparkSession, root: str) -> DataFrame:
    """Filled fare as a z-score with pooled mean and population deviation."""
    filled = fill_fare_class3(pooled(spark, root, "Pclass", "Fare"))
    return standardize_column(filled, "Fare").select("PassengerId", "is_train", "Fare")


def fare_log_transform(spark: SparkSession, root: str) -> DataFrame:
    """Natural log of the filled fare, 0 where it is not positive."""
    filled = fill_fare_class3(pooled(spark, root, "Pclass", "Fare"))
    return filled.select("PassengerId", "is_train", log_or_zero("Fare").alias("log_fare"))


def port_mode_fill(spark: SparkSession, root: str) -> DataFrame:
    """Normalised port with NULL filled by the pooled most frequent port."""
    return fill_port_mode(pooled(spark, root, "Embarked")).select("PassengerId", "is_train", "Embarked")


def passenger_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Dummy columns for sex, ticket class and (filled) port."""
    filled = fill_port_mode(pooled(spark, root, "Sex", "Pclass", "Embarked"))
    return filled.select("PassengerId", "is_train", *one_hot_columns(filled))


def passengers_missing_age(spark: SparkSession, root: str) -> DataFrame:
    """Training passengers without an age, with the name their title comes from."""
    train = distinct_train(spark, root, "Pclass", "Name", "Age")
    return train.where(F.col("Age").isNull()).select("PassengerId", "Pclass", "Name")


# --------------------------------------------------------------------- table checks

def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and per-column type and non-NULL count of the raw training table."""
    return agg.profile(read_table(spark, root, "passenger_train"))


def distinct_port_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored ports, NULL included."""
    return agg.distinct_values(read_table(spark, root, "passenger_train"), "Embarked")


def label_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per outcome, most frequent first."""
    return agg.value_counts(distinct_train(spark, root, "Survived"), "Survived")


def passenger_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Every PassengerId on more than one row of a table, or in both tables, with its number
    of copies and whether they agree on every shared column (NULLs equal)."""
    train = read_table(spark, root, "passenger_train")
    test = read_table(spark, root, "passenger_test")
    rows = (train.select(*PASSENGER_COLUMNS).withColumn("_t", F.lit("passenger_train"))
            .unionByName(test.select(*PASSENGER_COLUMNS).withColumn("_t", F.lit("passenger_test"))))
    shared = [c for c in PASSENGER_COLUMNS if c != "PassengerId"]
    # Two independent 64-bit hashes of the row, with an explicit NULL flag per column so
    # that NULLs in different places hash differently; copies agree when both hashes do.
    parts = [x for c in shared for x in (F.col(c), F.col(c).isNull())]
    h1, h2 = F.xxhash64(*parts), F.hash(*parts)

    def summary(grouped):
        return grouped.agg(F.count(F.lit(1)).alias("copies"),
                           ((F.min(h1) == F.max(h1)) & (F.min(h2) == F.max(h2))).alias("identical"),
                           F.when(F.min("_t") != F.max("_t"), 2).otherwise(1).alias("_tables"))

    per_table = summary(rows.groupBy("_t", "PassengerId")).where(F.col("copies") > 1).select(
        F.col("_t").alias("table"), "PassengerId", "copies", "identical")
    both = summary(rows.groupBy("PassengerId")).where(F.col("_tables") > 1).select(
        F.lit("both").alias("table"), "PassengerId", "copies", "identical")
    return per_table.unionByName(both)


# --------------------------------------------------------------------- exploration

def _attribute_values(df: DataFrame, attributes: dict) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), expr.alias("value"))
                      for name, expr in attributes.items()])
    return df.select("Survived", F.explode(pairs).alias("p")).select("p.attribute", "p.value", "Survived")


def _outcome_shares(long: DataFrame) -> DataFrame:
    counts = long.where(F.col("value").isNotNull()).groupBy("attribute", "value").agg(
        F.count(F.when(F.col("Survived") == 0, 1)).alias("died"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survived"))
    total = F.col("died") + F.col("survived")
    return counts.select("attribute", "value", "died", "survived",
                         F.try_divide(F.col("died").cast("double"), total).alias("died_share"),
                         F.try_divide(F.col("survived").cast("double"), total).alias("survived_share"))


def survival_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Survival counts and shares by sex, ticket class and port."""
    train = distinct_train(spark, root, "Survived", "Sex", "Pclass", "Embarked")
    return _outcome_shares(_attribute_values(train, {
        "Sex": normalized_lower("Sex"), "Pclass": F.col("Pclass").cast("string"),
        "Embarked": normalized_upper("Embarked")}))


def survival_by_bin(spark: SparkSession, root: str) -> DataFrame:
    """Survival counts and shares by age band and fare band (-1 for missing or outside)."""
    train = distinct_train(spark, root, "Survived", "Age", "Fare")
    shares = _outcome_shares(_attribute_values(train, {
        "Age": cut("Age", AGE_EDGES), "Fare": cut("Fare", FARE_EDGES)}))
    return shares.withColumnRenamed("value", "bin")


def survival_points(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (raw value, outcome) for age and fare; missing values dropped."""
    train = distinct_train(spark, root, "Survived", "Age", "Fare")
    long = _attribute_values(train, {"Age": F.col("Age"), "Fare": F.col("Fare")})
    return long.where(F.col("value").isNotNull()).groupBy("attribute", "value", "Survived").agg(
        F.count(F.lit(1)).alias("n"))


def _encoded_train(spark: SparkSession, root: str) -> DataFrame:
    return basic_features_of(distinct_train(spark, root, "Survived", *BASIC_FEATURES, "SibSp", "Parch"), keep=("SibSp", "Parch"))


def passenger_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between every pair of numeric columns after basic encoding and filling."""
    return agg.correlation_matrix(_encoded_train(spark, root), NUMERIC_COLUMNS)


def survival_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of survival with each numeric column."""
    return agg.target_correlation(_encoded_train(spark, root), "Survived", NUMERIC_COLUMNS)


def chi2_feature_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chi-squared score of each basic feature against survival."""
    return agg.chi2_scores(_encoded_train(spark, root), CHI2_FEATURES, "Survived")


def best_k_features(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k basic features with the highest chi-squared score."""
    return agg.select_k_best(chi2_feature_scores(spark, root), k)


def passenger_exploration(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole exploration job: writes every exploration table under ``out_dir`` and returns
    them stacked as (table, key, value) rows, the long form a dashboard reads."""
    from tabulon.session import work_dir

    out = out_dir or work_dir(spark, "exploration")
    parts = {
        "survival_by_group": survival_by_group(spark, root),
        "survival_by_bin": survival_by_bin(spark, root),
        "survival_points": survival_points(spark, root),
        "correlation": passenger_correlation_matrix(spark, root),
        "chi2": chi2_feature_scores(spark, root),
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    stacked = []
    for name, _ in parts.items():
        df = spark.read.parquet(f"{out}/{name}")
        point_keys = ["attribute", "value", "Survived"] if name == "survival_points" else []
        measures = [c for c, t in df.dtypes if t in ("bigint", "double", "int") and c not in ("bin", *point_keys)]
        keys = point_keys or [c for c in df.columns if c not in measures]
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in keys])
        stacked.append(df.select(F.lit(name).alias("table"), key.alias("key"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
        ])).alias("m")).select("table", "key", "m.measure", "m.value"))
    out_df = stacked[0]
    for df in stacked[1:]:
        out_df = out_df.unionByName(df)
    return out_df


def train_test_drift(spark: SparkSession, root: str) -> DataFrame:
    """Training and test passengers' distributions side by side, per attribute and value.

    Age and fare are compared by band. A value that only one table has keeps its row, so that a
    model's users see what it was never trained on.
    """
    people = pooled(spark, root, "Sex", "Embarked", "Pclass", "SibSp", "Parch", "Age", "Fare")
    values = {"Sex": normalized_lower("Sex"), "Embarked": normalized_upper("Embarked"),
              **{c: F.col(c) for c in ("Pclass", "SibSp", "Parch")},
              "Age": cut("Age", AGE_EDGES), "Fare": cut("Fare", FARE_EDGES)}
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), F.coalesce(x.cast("string"), F.lit("missing")).alias("value"))
                      for name, x in values.items()])
    counts = people.select("is_train", F.inline(pairs)).groupBy("attribute", "value").agg(
        F.count(F.when(F.col("is_train"), 1)).alias("n_train"), F.count(F.when(~F.col("is_train"), 1)).alias("n_test"))
    totals = counts.groupBy("attribute").agg(F.sum("n_train").alias("_train"), F.sum("n_test").alias("_test"))
    return counts.join(F.broadcast(totals), "attribute").select(  # one row per attribute
        "attribute", "value", "n_train", "n_test", F.try_divide("n_train", "_train").alias("train_share"),
        F.try_divide("n_test", "_test").alias("test_share"))


def travel_party_features(spark: SparkSession, root: str) -> DataFrame:
    """For every passenger: the size of the party on the ticket, the fare per head, and how the
    others fared. A passenger's own outcome never enters their row, so a model may use it."""
    people = pooled(spark, root, "Survived", "Ticket", "Fare")
    parties = people.groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("party_size"), F.count(F.when(F.col("is_train"), 1)).alias("_known"),
        F.coalesce(F.sum("Survived"), F.lit(0)).alias("_survived")).withColumnRenamed("Ticket", "_ticket")
    joined = people.join(parties, F.col("Ticket").eqNullSafe(F.col("_ticket")))
    others = F.col("_known") - F.col("is_train").cast("bigint")
    survived = F.col("_survived") - F.coalesce("Survived", F.lit(0))
    return joined.select("PassengerId", "is_train", "party_size", (F.col("Fare") / F.col("party_size")).alias("fare_per_head"),
                         others.alias("others_known"), F.try_divide(survived, others).alias("others_survived_share"))


# ---------------------------------------------------------------------------- folds

def holdout_split(spark: SparkSession, root: str, train: float = 0.75, seed: int = 17) -> DataFrame:
    """Seeded split of training passengers into exactly floor(0.75 n) fitting rows and the rest."""
    ids = read_table(spark, root, "passenger_train").select("PassengerId").distinct()
    return _holdout(ids, "PassengerId", train, seed)


def kfold_assignment(spark: SparkSession, root: str, k: int = 5, seed: int = 17) -> DataFrame:
    """Seeded, unstratified k-fold assignment of training passengers."""
    ids = read_table(spark, root, "passenger_train").select("PassengerId").distinct()
    return _kfold(ids, "PassengerId", k, seed)


def stratified_folds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Contiguous chunks of each survival class in id order."""
    labelled = distinct_train(spark, root, "Survived")
    return stratified_kfold(labelled, "Survived", "PassengerId", k).select("PassengerId", "Survived", "fold")
