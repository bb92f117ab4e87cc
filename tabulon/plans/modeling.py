"""Model jobs on the passenger tables: single-model predictions, validation reports, the
eight-model comparison, soft-vote ensembles and prediction files.

Feature tables are built once per job with the recipes of ``tabulon.plans.passengers``
and checkpointed to the shared checkpoint folder: every fit of a job reads the same
materialised rows, and a lost executor does not replay the feature recipe.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.models import classifiers as clf
from tabulon.models import validation as val
from tabulon.models.cells import cells_of, fit_all_on_cells
from tabulon.models.ensemble import SoftVote
from tabulon.models.kernel import CalibratedSvm, RbfSvm
from tabulon.models.knn import ExactKnn
from tabulon.models.nets import Perceptron
from tabulon.models.trees import ForestOfCells
from tabulon.operators.folds import holdout_split, kfold, stratified_kfold
from tabulon.plans.passengers import (
    BASIC_FEATURES,
    ENGINEERED_FEATURES,
    ENGINEERED_SOURCES,
    basic_features_of,
    basic_passenger_features,
    engineered_of,
    pooled,
)
from tabulon.operators.relational import size_partitions
from tabulon.session import ensure_checkpoint_dir, work_dir
from tabulon.sources.files import write_predictions
from tabulon.sources.tables import read_table

PARALLELISM = 8
ROWS_PER_PARTITION = 500_000


# ---------------------------------------------------------------------- features

def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a feature table with partitions sized to its row count.

    Only a table that needs more partitions than it has is written a second time.
    """
    table = df.checkpoint()
    few = table.count() > ROWS_PER_PARTITION * table.rdd.getNumPartitions()
    sized = size_partitions(table, ROWS_PER_PARTITION)
    return sized.checkpoint() if few else sized


def basic_train_set(spark: SparkSession, root: str) -> DataFrame:
    """(PassengerId, features, label) of distinct training passengers, basic recipe."""
    ensure_checkpoint_dir(spark)
    return materialize(clf.assemble(basic_passenger_features(spark, root), BASIC_FEATURES))


def basic_test_set(spark: SparkSession, root: str) -> DataFrame:
    """Test passengers with the basic recipe and their own statistics."""
    ensure_checkpoint_dir(spark)
    test = basic_features_of(read_table(spark, root, "passenger_test"))
    return materialize(clf.assemble(test, BASIC_FEATURES, label=None))


def engineered_sets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(training set, test set) of the thirteen engineered features from pooled statistics."""
    ensure_checkpoint_dir(spark)
    people = pooled(spark, root, "Survived", *ENGINEERED_SOURCES)
    features = engineered_of(people, keep=("Survived",)).checkpoint()
    train_set = clf.assemble(features.where("is_train"), ENGINEERED_FEATURES)
    test_set = clf.assemble(features.where(~F.col("is_train")), ENGINEERED_FEATURES, label=None)
    return materialize(train_set), materialize(test_set)


def with_stratified_folds(data: DataFrame, k: int) -> DataFrame:
    return materialize(stratified_kfold(data, "label", "PassengerId", k))


def _predictions(model, test: DataFrame, with_prob: bool = True) -> DataFrame:
    scored = model.transform(test)
    cols = ["PassengerId", F.col("prediction").cast("bigint").alias("Survived")]
    if with_prob:
        cols.append(clf.prob_one(scored).alias("prob_1"))
    return scored.select(*cols)


# ------------------------------------------------------------------ model families

def eight_models(parallel: bool = True) -> dict[str, object]:
    """The eight families compared on the basic features."""
    return {
        "decision_tree": clf.decision_tree(),
        "gaussian_nb": clf.gaussian_nb(),
        "knn": ExactKnn(k=3),
        "rbf_svm": RbfSvm(C=1.0),
        "mlp": Perceptron(hidden=500),
        "logistic_l1": clf.logistic_l1(C=1.0),
        "random_forest": clf.random_forest(n_trees=10, max_features="sqrt"),
        "gradient_boosting": clf.gradient_boosting(n_rounds=100, learning_rate=0.1, max_depth=3),
    }


def vote_members(n_features: int = len(ENGINEERED_FEATURES)) -> dict[str, object]:
    """Members of the engineered-feature ensemble."""
    return {
        "gradient_boosting": clf.gradient_boosting(n_rounds=500, learning_rate=0.1, max_depth=3),
        "random_forest": clf.random_forest(n_trees=300, max_features="sqrt"),
        "calibrated_svm": CalibratedSvm(C=1.0, gamma=1.0 / n_features),
        "mlp": Perceptron(hidden=500),
    }


# -------------------------------------------------------------- validation reports

def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion of an unlimited-depth tree scored on its own training passengers."""
    train = basic_train_set(spark, root)
    model = clf.decision_tree().fit(train)
    return val.confusion_matrix(model.transform(train))


def cross_val_scores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Decision-tree accuracy per stratified fold, and their unweighted mean as fold -1."""
    data = with_stratified_folds(basic_train_set(spark, root), k)
    return val.cross_val_scores(clf.decision_tree(), data, parallelism=PARALLELISM)


def out_of_fold_predictions(spark: SparkSession, root: str, k: int = 5, seed: int = 17) -> DataFrame:
    """Every training passenger predicted by a tree fitted on the other shuffled folds."""
    data = materialize(kfold(basic_train_set(spark, root), "PassengerId", k, seed))
    oof = val.out_of_fold_predict(clf.decision_tree(), data, parallelism=PARALLELISM)
    return oof.select("PassengerId", F.col("fold").cast("int").alias("fold"),
                      F.col("label").cast("bigint").alias("Survived"),
                      F.col("prediction").cast("bigint").alias("prediction"),
                      (F.col("label") == F.col("prediction")).alias("correct"))


def model_comparison(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Mean five-fold stratified accuracy of eight model families on the basic features."""
    data = with_stratified_folds(basic_train_set(spark, root), k)
    return val.compare_models(eight_models(), data, parallelism=PARALLELISM)


def tree_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Decision-tree accuracy four ways: training rows, holdout, stratified k-fold mean, pooled
    out-of-fold."""
    train = basic_train_set(spark, root)
    tree = clf.decision_tree()
    split = materialize(holdout_split(train, "PassengerId"))
    held = tree.fit(split.where("is_fit")).transform(split.where(~F.col("is_fit")))
    n_held, held_acc = val.accuracy_of(held)
    (n_all, train_acc), chunks, shuffled = _scores_of_both_splits(tree, train, 5)
    n_oof = sum(n for n, _ in shuffled)
    rows = [("train", n_all, train_acc), ("holdout", n_held, held_acc),
            ("kfold_mean", sum(n for n, _ in chunks), sum(a for _, a in chunks) / len(chunks)),
            ("pooled", n_oof, sum(round(n * a) for n, a in shuffled) / n_oof)]
    return spark.createDataFrame(rows, "method STRING, n BIGINT, accuracy DOUBLE")


def _scores_of_both_splits(tree: ForestOfCells, train: DataFrame, k: int) -> tuple[tuple[int, float], list, list]:
    """(rows, accuracy) on all rows, on each stratified fold and on each shuffled one.

    A row's two folds are kept as one number, so that all trees learn from one table of cells.
    """
    chunks = stratified_kfold(train, "label", "PassengerId", k).withColumnRenamed("fold", "_chunk")
    data = kfold(chunks, "PassengerId", k, 17).withColumn("fold", k * F.col("_chunk") + F.col("fold"))
    cells = cells_of(materialize(data.drop("_chunk")), "fold", tree.bins)
    every = np.arange(cells.rows.shape[1])
    folds = [every[of == i] for of in (every // k, every % k) for i in range(k)]
    models = fit_all_on_cells(cells, [(tree, None), *[(tree, own) for own in folds]], train.sparkSession)
    scores = [(int(cells.rows[:, own].sum()), cells.accuracy(model.chance_of_codes(cells.codes), own))
              for own, model in zip([every, *folds], models)]
    return scores[0], *[[score for score in part if score[0]] for part in (scores[1:k + 1], scores[k + 1:])]


def survival_threshold_report(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 5, n_trees: int = 300) -> DataFrame:
    """What every cut-off from 0 to 100 percent would catch and miss, with each training passenger scored
    by a forest of the other folds. The scores are written to ``scores``."""
    data = materialize(kfold(engineered_sets(spark, root)[0], "PassengerId", k, 17))
    forest = clf.random_forest(n_trees=n_trees, max_features="sqrt")
    scored = val.out_of_fold_predict(forest, data, parallelism=PARALLELISM, columns=["probability"])
    path = f"{out_dir or work_dir(spark, 'survival-thresholds')}/scores"
    scored.select("PassengerId", F.col("label").cast("bigint").alias("Survived"), clf.prob_one(scored).alias("prob_1")) \
        .write.mode("overwrite").parquet(path)
    return threshold_report(spark.read.parquet(path))


def threshold_report(scores: DataFrame) -> DataFrame:
    """Hits and misses at 21 cut-offs of ``prob_1``, from one count of the cut-offs below each score."""
    cuts = F.lit([p / 100 for p in range(0, 101, 5)])
    counts = scores.groupBy("Survived", F.size(F.filter(cuts, lambda cut: F.col("prob_1") > cut)).alias("passed")).count()
    # at most 44 rows from here on
    every = counts.select("Survived", "count", F.posexplode(F.transform(cuts, lambda cut, i: i < F.col("passed"))).alias("at", "above"))
    tp, fp, fn, tn = (F.sum(F.when((F.col("above") == above) & (F.col("Survived") == label), F.col("count")).otherwise(0))
                      for above, label in ((True, 1), (True, 0), (False, 1), (False, 0)))
    table = every.groupBy((5 * F.col("at")).cast("int").alias("percent")).agg(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"))
    return table.select("*", F.expr("try_divide(tp, tp + fp)").alias("precision"), F.expr("try_divide(tp, tp + fn)").alias("recall"))


# ----------------------------------------------------------- single-model scoring

def knn_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Majority label of the three nearest training passengers (exact search)."""
    model = ExactKnn(k=3).fit(basic_train_set(spark, root))
    return _predictions(model, basic_test_set(spark, root), with_prob=False)


def naive_bayes_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes on the basic features."""
    model = clf.gaussian_nb().fit(basic_train_set(spark, root))
    return _predictions(model, basic_test_set(spark, root))


def logistic_l1_predictions(spark: SparkSession, root: str) -> DataFrame:
    """L1-penalised logistic regression (C 1) on the basic features."""
    model = clf.logistic_l1(C=1.0).fit(basic_train_set(spark, root))
    return _predictions(model, basic_test_set(spark, root))


def svm_rbf_predictions(spark: SparkSession, root: str) -> DataFrame:
    """RBF-kernel SVM (C 1, gamma 1/13) on the engineered features, with its margins."""
    train, test = engineered_sets(spark, root)
    model = RbfSvm(C=1.0, gamma=1.0 / len(ENGINEERED_FEATURES)).fit(train)
    scored = model.transform(test)
    return scored.select("PassengerId", F.col("prediction").cast("bigint").alias("Survived"), "margin")


def calibrated_svm_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Survival probabilities of a sigmoid-calibrated RBF SVM."""
    train, test = engineered_sets(spark, root)
    model = CalibratedSvm(C=1.0, gamma=1.0 / len(ENGINEERED_FEATURES)).fit(train)
    return _predictions(model, test)


def mlp_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One-hidden-layer perceptron of 500 units on the engineered features."""
    train, test = engineered_sets(spark, root)
    return _predictions(Perceptron(hidden=500).fit(train), test)


def forest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """300-tree bootstrap random forest on the engineered features."""
    train, test = engineered_sets(spark, root)
    return _predictions(clf.random_forest(n_trees=300, max_features="sqrt").fit(train), test)


def soft_vote_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight mean of boosting, forest, calibrated SVM and perceptron probabilities."""
    train, test = engineered_sets(spark, root)
    model = SoftVote(vote_members(), parallelism=PARALLELISM).fit(train)
    return _predictions(model, test)


# ------------------------------------------------------------------- whole jobs

def tree_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profile, encode and impute, fit a tree, report training accuracy and confusion, and
    write the test predictions as a CSV file."""
    from tabulon.operators.aggregates import profile

    out = out_dir or work_dir(spark, "tree-submission")
    profile(read_table(spark, root, "passenger_train")).write.mode("overwrite").parquet(f"{out}/profile")
    train = basic_train_set(spark, root)
    model = clf.decision_tree().fit(train)
    scored = model.transform(train)
    n, acc = val.accuracy_of(scored)
    spark.createDataFrame([(n, acc)], "n BIGINT, accuracy DOUBLE").write.mode("overwrite").parquet(
        f"{out}/training_accuracy")
    val.confusion_matrix(scored).write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    predictions = _predictions(model, basic_test_set(spark, root), with_prob=False)
    return write_predictions(predictions, f"{out}/submission")


def boosted_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Report the eight-model comparison, then predict with 500-round boosting and write the file."""
    out = out_dir or work_dir(spark, "boosted-submission")
    model_comparison(spark, root).write.mode("overwrite").parquet(f"{out}/model_comparison")
    model = clf.gradient_boosting(n_rounds=500, learning_rate=0.1, max_depth=3).fit(
        basic_train_set(spark, root))
    predictions = _predictions(model, basic_test_set(spark, root), with_prob=False)
    return write_predictions(predictions, f"{out}/submission")


def ensemble_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Report the eight-model comparison on engineered features, then write the soft-vote
    predictions of boosting, forest, calibrated SVM and perceptron."""
    out = out_dir or work_dir(spark, "ensemble-submission")
    train, test = engineered_sets(spark, root)
    data = with_stratified_folds(train, 5)
    val.compare_models(eight_models(), data, parallelism=PARALLELISM).write.mode("overwrite").parquet(
        f"{out}/model_comparison")
    model = SoftVote(vote_members(), parallelism=PARALLELISM).fit(train)
    return write_predictions(_predictions(model, test, with_prob=False), f"{out}/submission")
