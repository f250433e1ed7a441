"""Test explanations against a reference surrogate fitted on independent samples for each row."""

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer

from foldwise.operators.explaining import Explainer
from foldwise.queries import classifying
from foldwise.session import create_local_dataframe
from foldwise.sources.tables import MATRIX_FEATURES
from tests import brute_force
from tests.helpers import XOR_COLUMNS, read_pandas, to_pandas, to_spark, make_xor_data

FEATURES = list(MATRIX_FEATURES)


def _fit_local_surrogate(bins, row: np.ndarray, weights: np.ndarray, rng) -> np.ndarray:
    """Return the surrogate's intercept and feature weights, rejection sampling within each bin."""
    samples, same_bin = [], [np.ones(5000)]
    for row_value, (_, feature_bins) in zip(row, bins.groupby("feature")):
        sampled = feature_bins.sample(
            4999, replace=True, weights="frequency", random_state=rng
        )
        values = rng.normal(sampled["mean"], sampled["std"])
        while (
            rejected := (values < sampled.lower_edge) | (values > sampled.upper_edge)
        ).any():
            values = np.where(
                rejected, rng.normal(sampled["mean"], sampled["std"]), values
            )
        samples.append([row_value, *values])
        row_bin = feature_bins.bin_no.iloc[
            (feature_bins.upper_edge[:-1] < row_value).sum()
        ]
        same_bin.append([1, *(sampled.bin_no == row_bin)])
    scores = brute_force.logistic_scores(np.transpose(samples), weights)
    same_bin = np.transpose(same_bin)
    weighted = same_bin.T * np.exp(-(same_bin == 0).sum(axis=1) / 6.75)
    return np.linalg.solve(
        weighted @ same_bin + np.diag([0] + [1] * 6), weighted @ scores
    )


def test_requested_rows_are_explained_once(spark, folder):
    train = read_pandas(folder, "matrix_train")
    test = read_pandas(folder, "matrix_test")
    requested = test[test.row_id.isin(read_pandas(folder, "explain_requests").row_id)]
    weights = brute_force.logistic_weights(train[FEATURES], train.label, c=1)
    bins = to_pandas(classifying.explainer_fit(spark, folder), "feature", "bin_no")
    actual = to_pandas(classifying.explain_rows(spark, folder), "row_id", "feature")
    assert list(actual.row_id) == list(requested.row_id.repeat(6))
    rng = np.random.default_rng(0)
    for row, (_, explanation) in zip(
        requested[FEATURES].values, actual.groupby("row_id")
    ):
        first = explanation.iloc[0]
        expected = _fit_local_surrogate(bins, row, weights, rng)
        np.testing.assert_allclose(
            [first.intercept, *explanation.weight], expected, atol=0.04
        )
        assert first.model_score == pytest.approx(
            brute_force.logistic_scores(row, weights)
        )
        assert first.local_prediction == pytest.approx(
            first.intercept + explanation.weight.sum()
        )
        assert list(explanation.place) == list(
            explanation.weight.abs().rank(ascending=False)
        )


def test_feature_used_by_black_box_model_ranks_first(spark):
    explainer = Explainer.fit(
        to_spark(spark, make_xor_data(500, seed=0)), XOR_COLUMNS[0]
    )
    cutoff = explainer.cuts["b"][-1]
    model = SQLTransformer(
        statement=f"SELECT *, double(b > {cutoff}) AS score FROM __THIS__"
    )
    rows = [(2.0, "kept", 0.0, 0.0), (None, "incomplete", 0.0, 0.0)]
    request_df = create_local_dataframe(
        spark, rows, "b double, name string, noise double, a double"
    )
    best, *others = (
        explainer.explain(request_df, model, "name").orderBy("place").collect()
    )
    assert (best.name, best.condition, len(others)) == ("kept", f"b > {cutoff:.2f}", 2)
    assert best.weight == pytest.approx(1, abs=0.01)
