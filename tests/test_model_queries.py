"""Test model queries on the numeric dataset using brute-force references or holdout metrics."""

import os

import numpy as np
import pytest

from foldwise.models.linear import C_GRID
from foldwise.operators.metrics import RATES
from foldwise.queries import classifying
from foldwise.session import run_concurrently
from foldwise.sources.tables import MATRIX_FEATURES
from tests import brute_force
from tests.helpers import read_pandas, to_pandas

FEATURES = list(MATRIX_FEATURES)


@pytest.fixture(scope="module")
def train(folder):
    return read_pandas(folder, "matrix_train")


@pytest.fixture(scope="module")
def held_out(folder):
    return read_pandas(folder, "matrix_test")


def _reference_logistic_scores(train, pdf, c: float = 1.0) -> np.ndarray:
    weights = brute_force.logistic_weights(train[FEATURES], train.label, c)
    return brute_force.logistic_scores(pdf[FEATURES], weights)


def _reference_knn_scores(train, pdf, k: int, p: int) -> np.ndarray:
    queries = pdf[FEATURES].values
    points = train[FEATURES].values
    indices, _ = brute_force.nearest(queries, points, train.row_id, k, p)
    return train.label.values[indices].mean(axis=1)


def _log_loss(labels, scores) -> float:
    return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()


def test_logistic_weights(spark, folder, train):
    actual = to_pandas(classifying.logistic_weights(spark, folder), "c_no", "term")
    expected = [
        brute_force.logistic_weights(train[FEATURES], train.label, c) for c in C_GRID
    ]
    np.testing.assert_allclose(actual.weight, np.ravel(expected), atol=1e-9)


def test_logistic_fold_scores(spark, folder, train):
    actual = to_pandas(
        classifying.logistic_fold_scores(spark, folder), "c_no", "fold_no"
    )
    x = train[FEATURES].values
    labels = train.label.values
    expected = brute_force.fold_accuracies(x, labels, train.row_id, C_GRID)
    np.testing.assert_allclose(actual.accuracy, expected.ravel())
    assert actual.n_rows.sum() == 10 * len(train)


def _weighted_entropy(n_rows, n_positive):
    return -sum(
        n * np.log2(np.maximum(n, 1) / n_rows)
        for n in (n_positive, n_rows - n_positive)
    )


def test_tree_nodes_have_exact_counts_and_near_optimal_splits(spark, folder, train):
    nodes = to_pandas(classifying.decision_tree(spark, folder), "node_no")
    node_masks = brute_force.rows_by_node(nodes, train)
    node_entropies = dict(
        zip(nodes.node_no, _weighted_entropy(nodes.n_rows, nodes.n_positive))
    )
    assert list(nodes.node_no) == sorted(node_masks) == list(range(1, 16))
    for node in nodes.itertuples():
        rows = train[node_masks[node.node_no]]
        assert (node.n_rows, node.n_positive) == (len(rows), rows.label.sum())
        for name in FEATURES if node.feature else []:
            n, n_pos = (
                rows.groupby(name).label.agg(["size", "sum"]).cumsum().values[:-1].T
            )
            split_entropies = _weighted_entropy(n, n_pos) + _weighted_entropy(
                len(rows) - n, node.n_positive - n_pos
            )
            chosen_entropy = (
                node_entropies[2 * node.node_no] + node_entropies[2 * node.node_no + 1]
            )
            assert (chosen_entropy <= split_entropies + 0.01 * len(rows)).all()


def test_regularized_leaf_values_match_gradient_statistics(spark, folder, train):
    trees = to_pandas(
        classifying.boosted_regularized(spark, folder), "tree_no", "node_no"
    )
    assert trees.tree_no.max() == 10 and trees.node_no.max() < 32
    margin = np.zeros(len(train))
    for _, nodes in trees.groupby("tree_no"):
        probs = brute_force.sigmoid(margin)
        node_masks = brute_force.rows_by_node(nodes, train)
        node_scores = {}
        for node in nodes[::-1].itertuples():
            mask = node_masks[node.node_no]
            gradient = (probs - train.label)[mask].sum()
            hessian = (probs * (1 - probs))[mask].sum()
            thresholded_gradient = np.sign(gradient) * max(abs(gradient) - 1, 0)
            node_scores[node.node_no] = thresholded_gradient**2 / (hessian + 10)
            assert node.n_rows == mask.sum()
            if node.feature:
                children_score = (
                    node_scores[2 * node.node_no] + node_scores[2 * node.node_no + 1]
                )
                assert children_score > node_scores[node.node_no]
            else:
                assert node.leaf_value == pytest.approx(
                    -0.1 * thresholded_gradient / (hessian + 10), abs=1e-10
                )
                margin[mask] += node.leaf_value


def test_linear_boosting_converges_to_minimum_loss(spark, folder, train):
    actual = to_pandas(classifying.boosted_linear(spark, folder), "term")
    loss = _log_loss(
        train.label, brute_force.logistic_scores(train[FEATURES], actual.weight.values)
    )
    assert actual.log_loss[0] == pytest.approx(loss)
    assert (
        loss
        < _log_loss(train.label, _reference_logistic_scores(train, train, c=1e9)) + 1e-6
    )


def test_boosting_with_dropout_outperforms_linear_baseline(
    spark, folder, train, held_out
):
    actual = to_pandas(classifying.boosted_dropout(spark, folder), "row_id")
    linear_auc = brute_force.auc(
        held_out.label, _reference_logistic_scores(train, held_out)
    )
    assert brute_force.auc(held_out.label, actual.score) > linear_auc + 0.02


def test_svm_outperforms_linear_baseline_and_is_calibrated(
    spark, folder, train, held_out
):
    actual = to_pandas(classifying.svm_classify(spark, folder), "row_id")
    linear_auc = brute_force.auc(
        held_out.label, _reference_logistic_scores(train, held_out)
    )
    assert brute_force.auc(held_out.label, actual.score) > linear_auc + 0.02
    assert (actual.prediction == (actual.margin > 0)).all()
    assert (
        np.corrcoef(actual.margin, np.log(actual.score / (1 - actual.score)))[0, 1]
        > 1 - 1e-12
    )
    assert actual.score.mean() == pytest.approx(held_out.label.mean(), abs=0.05)


def test_network_final_epoch_outperforms_linear_baseline(spark, folder, train):
    curve = to_pandas(classifying.network_history(spark, folder), "epoch")
    assert list(curve.epoch) == list(range(1, min(100, curve.loss.idxmin() + 11) + 1))
    assert curve.loss.iloc[-1] < curve.loss.iloc[0]
    assert curve.auc.iloc[-1] > brute_force.auc(
        train.label, _reference_logistic_scores(train, train)
    )


def test_leaderboard(spark, folder, train, held_out):
    model_scores = {
        "logistic_strong": _reference_logistic_scores(train, held_out, 0.0001),
        "logistic_medium": _reference_logistic_scores(train, held_out, 1),
        "logistic_weak": _reference_logistic_scores(train, held_out, 10_000),
        "knn_5": _reference_knn_scores(train, held_out, 5, 2),
        "knn_15": _reference_knn_scores(train, held_out, 15, 1),
    }
    aucs = {
        name: brute_force.auc(held_out.label, scores)
        for name, scores in model_scores.items()
    }
    actual = to_pandas(classifying.auc_leaderboard(spark, folder), "place")
    assert list(actual.model_name) == sorted(aucs, key=aucs.get)
    np.testing.assert_allclose(actual.auc, sorted(aucs.values()))


def test_threshold_reports_match_per_model_scores(spark, folder, train, held_out):
    queries = [classifying.model_threshold_reports, classifying.boosted_trees]
    reports_df, boosted_df = run_concurrently(
        spark, lambda query: query(spark, folder), queries
    )
    reports = to_pandas(reports_df, "threshold").groupby("model_name")[list(RATES)]
    model_scores = {
        "logreg": _reference_logistic_scores(train, held_out, 10_000),
        "knn": _reference_knn_scores(train, held_out, 5, 2),
        "boost": to_pandas(boosted_df, "row_id").score,
    }
    for name, scores in model_scores.items():
        expected = brute_force.threshold_rates(held_out.label, scores)
        np.testing.assert_allclose(reports.get_group(name), expected)
    aucs = {
        name: brute_force.auc(held_out.label, scores)
        for name, scores in model_scores.items()
    }
    assert aucs["boost"] > aucs["logreg"]
    assert (
        reports.get_group("network").f1.max()
        >= reports.get_group("logreg").f1.max() - 0.03
    )


def test_boosting_outperforms_linear_baseline_on_larger_dataset(spark, folder):
    large_data_dir = os.path.join(os.path.dirname(folder), "sf0.1")
    train, held_out = (
        read_pandas(large_data_dir, f"matrix_{split}") for split in ("train", "test")
    )
    actual = to_pandas(classifying.boosted_trees(spark, large_data_dir), "row_id")
    linear_auc = brute_force.auc(
        held_out.label, _reference_logistic_scores(train, held_out)
    )
    assert brute_force.auc(held_out.label, actual.score) >= linear_auc + 0.05
