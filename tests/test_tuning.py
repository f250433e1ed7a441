"""Tests for hyperparameter tuning with successive halving."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from foldwise.models.linear import Logistic
from foldwise.models.mllib import MLlibClassifier
from foldwise.models.prepared import WithPreparation
from foldwise.operators.stages import Chain, FunctionStage
from foldwise.operators.target_encoding import TargetEncoder
from foldwise.tuning.halving import HalvingSearch
from tests.helpers import XOR_COLUMNS, to_spark, make_xor_data


def _negative_mean_absolute_error(scored_df, group_cols):
    return scored_df.groupBy(*group_cols).agg(
        -F.avg(F.abs(F.col("label") - F.col("score")))
    )


def test_mllib_classifier_is_tuned_by_native_param_names(spark):
    tree = MLlibClassifier(*XOR_COLUMNS, DecisionTreeClassifier(maxBins=2))
    search = HalvingSearch(tree, {"maxDepth": [99, 1, 3]}, start_rows=300, n_folds=2)
    result = search.run(to_spark(spark, make_xor_data(300, seed=0)))
    assert [trial.settings["maxDepth"] for trial in result.trials] == [3, 1, 99]


def test_per_fold_preprocessing_prevents_target_leakage(spark):
    train_df = to_spark(spark, make_xor_data(400, seed=0)).selectExpr(
        "id", "label", "string(id) AS name"
    )
    encoder = TargetEncoder("name", "label")
    classifier = Logistic(["name"], "label", "id")

    def cross_validate(classifier, df) -> float:
        (trial,) = HalvingSearch(classifier, {"c": [1.0]}, n_folds=2).run(df).trials
        return trial.mean_test_score

    preprocessing = Chain(
        [("encode", encoder), ("fill", FunctionStage(lambda df: df.fillna(0.5)))]
    )
    assert cross_validate(classifier, encoder.fit_transform(train_df)) == 1
    assert (
        cross_validate(WithPreparation.of(preprocessing, classifier), train_df) == 0.5
    )
