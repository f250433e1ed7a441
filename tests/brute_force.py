"""Brute-force reference implementations used to verify the Spark jobs."""

import hashlib
import math
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd


def auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    diffs = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(diffs) + 1).mean() / 2) if diffs.size else None


def threshold_rates(labels, scores) -> np.ndarray:
    """Compute precision, recall, F1 and accuracy at 21 thresholds."""
    actual, rates = np.asarray(labels) == 1, []
    for step in range(21):
        predicted = np.asarray(scores) >= step / 20
        tp = (predicted & actual).sum()
        denominators = (
            predicted.sum(),
            actual.sum(),
            (predicted.sum() + actual.sum()) / 2,
        )
        rates.append(
            [tp / n if n else 0.0 for n in denominators]
            + [(predicted == actual).mean()]
        )
    return np.round(rates, 2)


def places(ids, labels, seed: int) -> np.ndarray:
    """Return each row's zero-based rank within its label, ordered by seeded hash."""
    digests = pd.Series(
        [hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest() for row_id in ids]
    )
    return digests.groupby(np.asarray(labels)).rank().to_numpy().astype(int) - 1


def stratified_sample_mask(ids, labels, seed: int, n_rows: int) -> np.ndarray:
    """Return a boolean mask selecting a stratified sample of ``n_rows`` rows."""
    labels = np.asarray(labels)
    n_negative = math.floor(
        Fraction(n_rows * int((labels == 0).sum()), len(labels)) + Fraction(1, 2)
    )
    return places(ids, labels, seed) < np.where(
        labels == 0, n_negative, n_rows - n_negative
    )


def nearest(queries, points, ids, k: int, p: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's k nearest point indices and their Minkowski distances to the power p."""
    power_sums = sum(
        np.abs(q[:, None] - d) ** p for q, d in zip(queries.T, points.T)
    ).round(9)
    indices = np.lexsort([np.broadcast_to(ids, power_sums.shape), power_sums])[:, :k]
    return indices, np.take_along_axis(power_sums, indices, axis=1)


def knn_vote(
    labels: np.ndarray, power_sums: np.ndarray, p: int, weights: str
) -> np.ndarray:
    if weights == "uniform":
        return labels.mean(axis=1)
    with np.errstate(divide="ignore"):
        weight = np.where(
            power_sums[:, :1] == 0, power_sums == 0, power_sums ** (-1 / p)
        )
    return (weight * labels).sum(axis=1) / weight.sum(axis=1)


def donor_distances(row: np.ndarray, donors: np.ndarray, target_col: int) -> np.ndarray:
    """Return the mean squared difference over shared columns, or infinity for ineligible donors."""
    squared_diffs = (donors - row) ** 2
    n_shared = (~np.isnan(squared_diffs)).sum(axis=1) * ~np.isnan(donors[:, target_col])
    return np.where(
        n_shared > 0, np.nansum(squared_diffs, axis=1) / np.maximum(n_shared, 1), np.inf
    )


def impute(rows: np.ndarray, donors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    imputed = rows.copy()
    for row, col in zip(*np.nonzero(np.isnan(rows))):
        distances = (rows.shape[1] * donor_distances(rows[row], donors, col)).round(9)
        neighbors = [
            d for d in np.lexsort([ids, distances])[:k] if np.isfinite(distances[d])
        ]
        imputed[row, col] = np.nanmean(donors[neighbors or slice(None), col])
    return imputed


def neighbor_search(x, labels, ids, start_rows: int) -> list[tuple]:
    """Return the history of a k-NN halving search as (round, k, p, weights, rows, mean, rank)."""
    candidates = list(product(range(5, 100, 10), (1, 2), ("uniform", "distance")))
    folds, history = places(ids, labels, 1234) % 5, []
    for round_no in range(6):
        if (n_rows := start_rows * 2**round_no) > len(ids):
            break
        in_sample, aucs = stratified_sample_mask(ids, labels, 1234, n_rows), {
            params: [] for params in candidates
        }
        for fold, p in product(range(5), (1, 2)):
            test = in_sample & (folds == fold)
            train = in_sample & (folds != fold)
            indices, power_sums = nearest(x[test], x[train], ids[train], 95, p)
            for k, _, weights in (params for params in candidates if params[1] == p):
                scores = knn_vote(
                    labels[train][indices[:, :k]], power_sums[:, :k], p, weights
                ).round(9)
                aucs[k, p, weights].append(
                    auc(labels[test], scores) if train.sum() >= k else None
                )
        means = {
            params: None if None in fold_aucs else sum(fold_aucs) / 5
            for params, fold_aucs in aucs.items()
        }
        candidates.sort(key=lambda params: (*params[:2], params[2] != "uniform"))
        candidates.sort(
            key=lambda params: 1 if means[params] is None else -round(means[params], 9)
        )
        history += [
            (round_no, *params, n_rows, means[params], i + 1)
            for i, params in enumerate(candidates)
        ]
        candidates = candidates[: math.ceil(len(candidates) / 2)]
    return history


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def logistic_weights(x, labels, c: float) -> np.ndarray:
    """Fit by iteratively reweighted least squares and return the weights, intercept last."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1 / c] * (x.shape[1] - 1) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        probs = sigmoid(x @ weights)
        gradient = x.T @ (probs - np.asarray(labels)) + penalty @ weights
        weights -= np.linalg.solve(
            x.T @ (x * (probs * (1 - probs))[:, None]) + penalty, gradient
        )
    return weights


def logistic_scores(x, weights: np.ndarray) -> np.ndarray:
    return sigmoid(np.asarray(x) @ weights[:-1] + weights[-1])


def fold_accuracies(x, labels, ids, c_values) -> np.ndarray:
    """Return held-out accuracy by inverse regularisation strength and fold."""
    folds, accuracies = places(ids, labels, 1) % 5, []
    for c, fold in product(c_values, range(5)):
        weights = logistic_weights(x[folds != fold], labels[folds != fold], c)
        predicted = logistic_scores(x[folds == fold], weights) > 0.5
        accuracies.append((predicted == labels[folds == fold]).mean())
    return np.reshape(accuracies, (len(c_values), 5))


def run_descent_epoch(
    x, y, batch_size: int, coefs=(0.5, 0.05), rate: float = 0.001
) -> list[tuple]:
    """Run one epoch of sequential gradient descent, returning (slope, intercept) after each step."""
    points = list(zip(map(float, x), map(float, y)))
    history = []
    for start in range(0, len(points), batch_size):
        errors = [
            (coefs[0] * xi + coefs[1] - yi, xi)
            for xi, yi in points[start : start + batch_size]
        ]
        grad_sums = sum(error * xi for error, xi in errors), sum(
            error for error, _ in errors
        )
        coefs = tuple(
            coef - 2 * rate * grad / len(errors) for coef, grad in zip(coefs, grad_sums)
        )
        history.append(coefs)
    return history


def rows_by_node(nodes: pd.DataFrame, pdf: pd.DataFrame) -> dict[int, np.ndarray]:
    """Map each node of one tree to a boolean mask of the rows that reach it."""
    masks = {1: np.ones(len(pdf), bool)}
    for node in nodes.dropna(subset="feature").sort_values("node_no").itertuples():
        goes_left = pdf[node.feature].to_numpy() <= node.threshold
        masks[2 * node.node_no] = masks[node.node_no] & goes_left
        masks[2 * node.node_no + 1] = masks[node.node_no] & ~goes_left
    return masks
