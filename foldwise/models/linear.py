"""Logistic regression, fitted by Newton's method.

A scan costs about the same for sixty fits as for one, and convergence takes about seven scans.
Cross-validation therefore runs here in shared scans rather than as one MLlib fit per fold and
penalty. For thousands of features, wrap MLlib's own estimator in ``MLlibClassifier`` instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.arrays import logistic, softplus
from foldwise.functions.values import finite, sigmoid
from foldwise.models.base import Classifier, Folds, Scorer, Settings
from foldwise.models.blocks import (
    NO_FOLD,
    Block,
    Blocks,
    Predict,
    Aggregates,
    cross_validate_on_blocks,
)
from foldwise.operators.splits import stratified_folds
from foldwise.session import create_local_dataframe

C_GRID = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))
JITTER = 1e-10


class SingleClassError(ValueError):
    """The training data does not contain both classes, so the loss has no minimum."""


class ConvergenceError(RuntimeError):
    """Newton's method did not converge within ``max_scans``."""


class Loss(NamedTuple):
    """softness * log(1 + exp((goal - margin) / softness)), for a margin signed by the label.

    ``goal=1`` with a small ``softness`` approximates the hinge loss.
    """

    goal: float
    softness: float


LOG_LOSS = Loss(goal=0.0, softness=1.0)


def compute_margins(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return one row of margins per row of ``weights``, whose last column is the intercept."""
    return weights[:, :-1] @ x.T + weights[:, -1:]


def derivatives(
    loss: Loss, weights: np.ndarray, held_out: np.ndarray, block: Block
) -> Aggregates:
    """Return each fit's loss, gradient and Hessian, summed over rows outside its held-out fold."""
    train_mask = block["fold_no"] != held_out[:, None]
    sign = 2 * block["y"] - 1
    violation = (
        loss.goal - sign * compute_margins(weights, block["x"])
    ) / loss.softness
    total_loss = loss.softness * (softplus(violation) * train_mask).sum(axis=1)
    loss_slope = logistic(violation) * train_mask
    x = np.column_stack([block["x"], np.ones(len(sign))])
    weighted = (
        x * sqrt_weight[:, None]
        for sqrt_weight in np.sqrt(loss_slope * (1 - loss_slope) / loss.softness)
    )
    hessians = [rows.T @ rows for rows in weighted]
    return total_loss, -(loss_slope * sign) @ x, np.stack(hessians)


def compute_newton_steps(
    gradients: np.ndarray, hessians: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    regularized_hessians = hessians + np.eye(gradients.shape[1]) * ridge[..., None]
    return np.linalg.solve(regularized_hessians, gradients[..., None])[..., 0]


def minimise(
    scan: Callable[[np.ndarray, np.ndarray], Aggregates],
    c: np.ndarray,
    initial_weights: np.ndarray,
    max_scans: int,
    tolerance: float = 1e-11,
) -> np.ndarray:
    """Minimise ``0.5 * ||w||^2 + c * loss`` for each fit. The intercept is not regularized.

    ``scan(active, weights)`` returns the ``derivatives`` of the fits that have not yet converged.
    A step that increases the objective is retried with backtracking. Each fit converges
    independently, so its result does not depend on the other fits in the batch.
    """
    ridges = np.append(np.ones(initial_weights.shape[1] - 1), 0) / c[:, None]
    weights = initial_weights.copy()
    best_objective = np.full(len(c), np.inf)
    step = np.zeros_like(initial_weights)
    active = np.arange(len(c))
    for _ in range(max_scans):
        trial = weights[active] - step[active]
        ridge = ridges[active]
        objective, gradients, hessians = scan(active, trial)
        objective = objective + (ridge * trial**2).sum(axis=1) / 2
        gradients = gradients + ridge * trial
        newton_steps = compute_newton_steps(gradients, hessians, ridge + JITTER)
        accepted = objective <= best_objective[active] * (1 + 1e-12)
        weights[active[accepted]], best_objective[active[accepted]] = (
            trial[accepted],
            objective[accepted],
        )
        step[active] = np.where(accepted[:, None], newton_steps, step[active] / 3)
        active = active[
            ~(
                accepted
                & ((newton_steps * gradients).sum(axis=1) <= tolerance * objective)
            )
        ]
        if not len(active):
            return weights - step
    raise ConvergenceError(
        f"{len(active)} fits have not converged; raise max_scans from {max_scans}"
    )


def _count_labels(held_out: np.ndarray, block: Block) -> Aggregates:
    train_mask = block["fold_no"] != held_out[:, None]
    return train_mask @ (1 - block["y"]), train_mask @ block["y"]


def _fit_grid(
    blocks: Blocks,
    n_features: int,
    c_values: Sequence[float],
    folds: Sequence[int],
    max_scans: int,
) -> np.ndarray:
    """Fit weights per held-out fold and ``c`` value; NaN where the training folds lack a class."""
    weights = np.full((len(folds), len(c_values), n_features + 1), np.nan)
    has_both_classes = np.all(
        blocks.total(partial(_count_labels, np.array(folds))), axis=0
    )
    c, held_out = (
        axis.ravel()
        for axis in np.meshgrid(c_values, np.array(folds)[has_both_classes])
    )

    def scan(active: np.ndarray, trial: np.ndarray) -> Aggregates:
        agg_fn = partial(derivatives, LOG_LOSS, trial, held_out[active])
        return blocks.large_total(agg_fn, trial.size * trial.shape[1])

    if has_both_classes.any():
        fitted_weights = minimise(
            scan, c, np.zeros((len(c), n_features + 1)), max_scans
        )
        weights[has_both_classes] = fitted_weights.reshape(
            -1, len(c_values), n_features + 1
        )
    return weights


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow, even for thousands of terms."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


@dataclass
class LinearModel(Scorer):
    """A linear model of the positive-class log-odds, scored with a native Spark expression."""

    weights: Sequence[float]
    intercept: float

    @property
    def terms(self) -> dict[str, float]:
        return {**dict(zip(self.features, self.weights)), "intercept": self.intercept}

    def _score(self, df: DataFrame) -> DataFrame:
        products = [
            finite(name) * weight for name, weight in zip(self.features, self.weights)
        ]
        return df.withColumn(
            "score", sigmoid(_balanced_sum([*products, F.lit(self.intercept)]))
        )


@dataclass
class Logistic(Classifier):
    """Logistic regression minimising ``0.5 * ||w||^2 + c * sum(log loss)`` on unscaled features.

    Fitting raises ``ConvergenceError`` if it does not converge within ``max_scans``.
    """

    c: float = 1.0
    max_scans: int = 100

    SHARED_SETTINGS = frozenset({"c"})

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.c > 0:
            raise ValueError(f"Logistic: c must be positive, not {self.c}")

    def _fit(self, df: DataFrame) -> LinearModel:
        return self.fit_each(df, [{"c": self.c}])[0]

    def fit_each(
        self, df: DataFrame, candidates: Sequence[Settings]
    ) -> list[LinearModel]:
        if any(settings.keys() - self.SHARED_SETTINGS for settings in candidates):
            return super().fit_each(df, candidates)
        c_values = [self.with_settings(s).c for s in candidates]
        n_features = len(self.features)
        n_rows = self._count_examples(df)
        with Blocks.of(
            self._examples(df), n_rows, n_features + len(c_values)
        ) as blocks:
            (weights,) = _fit_grid(
                blocks, n_features, c_values, [NO_FOLD], self.max_scans
            )
        if np.isnan(weights).any():
            raise SingleClassError("Logistic: the rows hold only one label")
        return [
            LinearModel(self.features, coefs[:-1], coefs[-1])
            for coefs in weights.tolist()
        ]

    def _shared_fold_scores(
        self, folds: Folds, variants: Sequence["Logistic"]
    ) -> DataFrame:
        c_values = [variant.c for variant in variants]
        n_features = len(self.features)

        def train(blocks: Blocks, fold_numbers: Sequence[int]) -> Predict:
            fitted_weights = _fit_grid(
                blocks, n_features, c_values, fold_numbers, self.max_scans
            )
            weights = dict(zip(fold_numbers, fitted_weights))
            return lambda x, fold_no: logistic(compute_margins(weights[fold_no], x))

        groups = [(range(len(variants)), train)]
        return cross_validate_on_blocks(
            folds, groups, n_features + folds.n_folds * len(variants)
        )


@dataclass
class TunedLinearModel(LinearModel):
    """The best model refitted on all rows, with its ``c`` and the cross-validation results."""

    c: float
    validation: "Validation"


@dataclass
class Validation:
    """Held-out accuracy by fold and ``c``; NaN if the fold is empty or training lacks a class."""

    strengths: Sequence[float]
    fold_rows: np.ndarray
    accuracies: np.ndarray

    def best(self) -> int:
        """Return the index of the ``c`` with the highest mean accuracy, taking the first on ties."""
        return int(np.argmax(np.nansum(self.accuracies, axis=0).round(12)))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                c_index + 1,
                fold_no,
                self.strengths[c_index],
                self.fold_rows[fold_no],
                accuracy,
            )
            for (fold_no, c_index), accuracy in np.ndenumerate(self.accuracies)
        ]
        schema = "c_no int, fold_no int, c double, n_rows bigint, accuracy double"
        return create_local_dataframe(spark, rows, schema).withColumn(
            "accuracy", finite("accuracy")
        )


def _count_held_out_correct(weights: np.ndarray, block: Block) -> Aggregates:
    fold_masks = [block["fold_no"] == fold_no for fold_no in range(len(weights))]
    n_correct = [
        ((compute_margins(fold_weights, block["x"][mask]) > 0) == block["y"][mask]).sum(
            axis=1
        )
        for fold_weights, mask in zip(weights, fold_masks)
    ]
    return np.sum(fold_masks, axis=1), np.array(n_correct)


@dataclass
class LogisticCV(Classifier):
    """``Logistic`` with ``c`` selected from ascending ``strengths`` by cross-validated accuracy."""

    strengths: Sequence[float] = C_GRID
    n_folds: int = 5
    seed: int = 1
    max_scans: int = 100

    def validate(self, df: DataFrame) -> Validation:
        return self._fit_folds(df)[0]

    def _fit(self, df: DataFrame) -> TunedLinearModel:
        validation, refit_weights = self._fit_folds(df)
        *weights, intercept = refit_weights[validation.best()].tolist()
        if np.isnan(intercept):
            raise SingleClassError("LogisticCV: the rows hold only one label")
        c = self.strengths[validation.best()]
        return TunedLinearModel(self.features, weights, intercept, c, validation)

    def _fit_folds(self, df: DataFrame) -> tuple[Validation, np.ndarray]:
        """Cross-validate and refit on all rows in the same scans, avoiding a separate refit."""
        n_rows = self._count_examples(df)
        n_features = len(self.features)
        folds_df = stratified_folds(
            self._examples(df), "y", "id", self.seed, self.n_folds
        )
        folds = [*range(self.n_folds), NO_FOLD]
        with Blocks.of(
            folds_df, n_rows, n_features + len(folds) * len(self.strengths)
        ) as blocks:
            weights = _fit_grid(
                blocks, n_features, self.strengths, folds, self.max_scans
            )
            fold_rows, n_correct = blocks.total(
                partial(_count_held_out_correct, weights[:-1])
            )
        is_defined = (fold_rows > 0)[:, None] & ~np.isnan(weights[:-1, :, -1])
        accuracies = np.where(
            is_defined, n_correct / np.maximum(fold_rows, 1)[:, None], np.nan
        )
        return Validation(list(self.strengths), fold_rows, accuracies), weights[-1]
