"""Model jobs: exact results where the model is fully determined (nearest neighbours,
Gaussian naive Bayes), invariants and held-out accuracy elsewhere."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tabulon.plans import modeling, passengers, reference_sql
from tests.conftest import assert_same_rows, data_root, duck_for

FLOOR = 0.70


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["knn_predictions", "naive_bayes_predictions"])
def test_deterministic_models_match_sql(spark, name, dataset):
    root = data_root(dataset)
    result = getattr(modeling, name)(spark, root)
    assert_same_rows(result, duck_for(root), reference_sql(name))


def test_confusion_and_validation_reports(spark):
    root = data_root("sf0.01")
    n = modeling.basic_train_set(spark, root).count()
    cm = {(r.actual, r.predicted): r.n for r in modeling.confusion_matrix(spark, root).collect()}
    assert sorted(cm) == [(0, 0), (0, 1), (1, 0), (1, 1)] and sum(cm.values()) == n
    folds = {r.fold: r for r in modeling.cross_val_scores(spark, root).collect()}
    assert sorted(folds) == [-1, 0, 1, 2, 3, 4]
    assert folds[-1].n == n == sum(folds[i].n for i in range(5))
    assert math.isclose(folds[-1].accuracy, sum(folds[i].accuracy for i in range(5)) / 5)
    oof = modeling.out_of_fold_predictions(spark, root)
    assert oof.count() == n and oof.select("PassengerId").distinct().count() == n
    report = {r.method: r for r in modeling.tree_validation_report(spark, root).collect()}
    assert sorted(report) == ["holdout", "kfold_mean", "pooled", "train"]
    assert report["holdout"].n == n - int(0.75 * n)
    assert report["train"].accuracy >= report["holdout"].accuracy
    assert all(0 <= r.accuracy <= 1 for r in report.values())


def test_tree_submission_writes_the_prediction_file(spark):
    import glob
    import os
    import tempfile

    root = data_root("sf0.01")
    out = tempfile.mkdtemp(prefix="submission-")
    result = modeling.tree_submission(spark, root, out_dir=out)
    test_ids = spark.read.parquet(os.path.join(root, "passenger_test.parquet")).select("PassengerId")
    assert result.count() == test_ids.count() == result.select("PassengerId").distinct().count()
    assert {r.Survived for r in result.select("Survived").distinct().collect()} <= {0, 1}
    for part in glob.glob(os.path.join(out, "submission", "part-*.csv")):
        with open(part) as fh:
            assert fh.readline().strip() == "PassengerId,Survived"
    for table in ("profile", "training_accuracy", "confusion_matrix"):
        assert spark.read.parquet(os.path.join(out, table)).count() > 0


def test_exploration_job_writes_every_table(spark):
    import os
    import tempfile

    out = tempfile.mkdtemp(prefix="exploration-")
    stacked = passengers.passenger_exploration(spark, data_root("sf0.01"), out_dir=out)
    tables = {r.table for r in stacked.select("table").distinct().collect()}
    assert tables == {"survival_by_group", "survival_by_bin", "survival_points", "correlation", "chi2"}
    assert all(os.path.isdir(os.path.join(out, t)) for t in tables)
