"""Kernel support vector classification that scales linearly with the number of rows.

The kernel uses a Nystroem approximation with a fixed number of landmarks (Williams and Seeger,
2001), and every training row contributes to the loss. The hinge loss is smoothed so that Newton's
method applies (Chapelle, 2007). Platt scaling converts margins to probabilities (Platt, 1999).

On large tables the solver warm-starts on progressively larger samples. The final stage always runs
to convergence on the full dataset.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import logistic, uniform
from foldwise.functions.checks import require_choice
from foldwise.functions.values import decide, sigmoid
from foldwise.models.base import Classifier, Folds, Scorer, predict_in_batches
from foldwise.models.blocks import (
    NO_FOLD,
    Block,
    Blocks,
    BlockAggregator,
    Predict,
    Aggregates,
    add_sums,
    cross_validate_on_blocks,
    sample_feature_rows,
)
from foldwise.models.linear import (
    LOG_LOSS,
    Loss,
    SingleClassError,
    derivatives,
    minimise,
)

KERNELS = ("sigmoid", "linear", "poly", "rbf")
POLY_DEGREE = 3
HINGE_SMOOTHING_SCHEDULE = tuple(
    Loss(goal=1.0, softness=s) for s in (1.0, 0.3, 0.1, 0.03)
)
HINGE_TOLERANCE = 1e-3
EIGENVALUE_FLOOR = 1e-10
CALIBRATION_C = 100.0
CALIBRATION_TOLERANCE = 1e-5
HESSIAN_VALUES_PER_SCAN = 2_000_000
MAX_STORED_ROWS = 65_536
"""Approximate row limit for caching kernel features, which are far larger than the input rows."""
SAMPLE_GROWTH_FACTOR = 6
KERNEL_BATCH_ROWS = 512
_SAMPLE_SEED = -2


@dataclass
class Kernel:
    """A kernel function evaluated against fixed landmarks."""

    name: str
    gamma: float
    landmarks: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum gives results that do not depend on a row's batch position.
        products = np.einsum("ij,jk->ik", x, np.ascontiguousarray(self.landmarks.T))
        if self.name == "rbf":
            products *= 2
            products -= (x**2).sum(axis=1)[:, None] + (self.landmarks**2).sum(axis=1)
            products *= self.gamma
            return np.exp(products, out=products)
        if self.name == "poly":
            products *= self.gamma
            return reduce(np.multiply, [products] * POLY_DEGREE)
        return np.tanh(self.gamma * products) if self.name == "sigmoid" else products

    def whitening(self) -> np.ndarray:
        """Return the projection to features whose inner products approximate the kernel.

        The sigmoid kernel is not positive definite, so only positive eigenvalues are kept.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self(self.landmarks))
        is_positive = eigenvalues > EIGENVALUE_FLOOR * np.abs(eigenvalues).max()
        return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])


@dataclass
class KernelMachine:
    """A kernel decision function, with the Platt scaling that converts its margins to log-odds."""

    kernel: Kernel
    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        return (self.kernel(x) * self.weights).sum(axis=1) + self.intercept


class _FitConfig(NamedTuple):
    """Hyperparameters that can vary between fits sharing the same scans."""

    kernel: str
    c: float
    gamma: str | float
    n_landmarks: int
    seed: int

    def kernel_around(self, landmarks: np.ndarray, variance: float) -> Kernel:
        gamma = self.gamma
        if isinstance(gamma, str):
            gamma = (
                1
                / landmarks.shape[1]
                / (variance if gamma == "scale" and variance > 0 else 1)
            )
        return Kernel(self.kernel, gamma, landmarks)


def _compute_moments(held_out: np.ndarray, block: Block) -> Aggregates:
    x = block["x"]
    y = block["y"]
    train_mask = block["fold_no"] != held_out[:, None]
    return tuple(
        train_mask @ values
        for values in (1 - y, y, x.mean(axis=1), (x**2).mean(axis=1))
    )


FeatureMaps = Sequence[tuple[Kernel, np.ndarray]]
"""One (kernel, whitening matrix) pair per fit."""


def _select_rows(block: Block, rows: np.ndarray | slice) -> Block:
    return {name: block[name][rows] for name in ("id", "x", "y", "fold_no")}


def _sample_block(share: float, block: Block) -> Block:
    return _select_rows(block, uniform(_SAMPLE_SEED, block["id"]) < share)


def _plan_sample_fractions(n_rows: float) -> list[float]:
    """Return increasing sample fractions, from one whose kernel features can be cached up to 1."""
    fractions = [1.0]
    while fractions[0] * n_rows > MAX_STORED_ROWS:
        fractions.insert(0, fractions[0] / SAMPLE_GROWTH_FACTOR)
    return fractions


def _with_kernel_features(maps: FeatureMaps, block: Block) -> Block:
    return {
        **block,
        "inputs": [kernel(block["x"]) @ whitening for kernel, whitening in maps],
    }


def _iter_kernel_batches(maps: FeatureMaps, block: Block) -> Iterator[Block]:
    """Yield mini-batches with kernel features added. An empty block yields one empty batch."""
    for start in range(0, len(block["y"]) or 1, KERNEL_BATCH_ROWS):
        batch = _select_rows(block, slice(start, start + KERNEL_BATCH_ROWS))
        yield _with_kernel_features(maps, batch)


def _with_cached_sample(maps: FeatureMaps, share: float, block: Block) -> Block:
    return {**block, "stored": _with_kernel_features(maps, _sample_block(share, block))}


def _with_cached_margins(maps: FeatureMaps, weights: np.ndarray, block: Block) -> Block:
    margin_maps = [
        (kernel, whitening @ coefs[:-1, None])
        for (kernel, whitening), coefs in zip(maps, weights)
    ]
    weighted_sums = np.hstack(
        [batch["inputs"] for batch in _iter_kernel_batches(margin_maps, block)]
    )
    cached = {
        "y": block["y"],
        "fold_no": block["fold_no"],
        "inputs": weighted_sums + weights[:, -1:, None],
    }
    return {**block, "stored": cached}


def _compute_fit_derivatives(
    loss: Loss,
    held_out: np.ndarray,
    fits: np.ndarray,
    weights: np.ndarray,
    block: Block,
) -> Aggregates:
    fit_derivatives = [
        derivatives(
            loss, coefs[None], held_out[[fit]], {**block, "x": block["inputs"][fit]}
        )
        for fit, coefs in zip(fits, weights)
    ]
    return tuple(map(np.concatenate, zip(*fit_derivatives)))


def _aggregate_cached(measure: BlockAggregator, block: Block) -> Aggregates:
    return measure(block["stored"])


def _aggregate_mapped_sample(
    maps: FeatureMaps, share: float, measure: BlockAggregator, block: Block
) -> Aggregates:
    return reduce(
        add_sums, map(measure, _iter_kernel_batches(maps, _sample_block(share, block)))
    )


def _fit_machines(
    setups: Sequence[_FitConfig], max_scans: int, blocks: Blocks, folds: Sequence[int]
) -> dict[tuple[int, _FitConfig], KernelMachine]:
    """Fit one model per config and held-out fold, sharing scans across all fits.

    Folds whose training rows lack a class are skipped. Kernel features for the first sample are
    computed once and cached. Larger samples need few scans, so theirs are recomputed in each scan.
    """
    negatives, positives, sum_x, sum_x_sq = blocks.total(
        partial(_compute_moments, np.array(folds))
    )
    n_rows = np.maximum(negatives + positives, 1)
    variances = dict(zip(folds, sum_x_sq / n_rows - (sum_x / n_rows) ** 2))
    valid_folds = [
        fold_no for fold_no, n_pairs in zip(folds, negatives * positives) if n_pairs
    ]
    if not (
        fits := [(fold_no, config) for fold_no in valid_folds for config in setups]
    ):
        return {}
    landmarks = sample_feature_rows(
        blocks, [(config.n_landmarks, config.seed, fold_no) for fold_no, config in fits]
    )
    kernels = [
        config.kernel_around(rows, variances[fold_no])
        for (fold_no, config), rows in zip(fits, landmarks)
    ]
    whitenings = [kernel.whitening() for kernel in kernels]
    n_components = max(matrix.shape[1] for matrix in whitenings)
    whitenings = [
        np.pad(matrix, ((0, 0), (0, n_components - matrix.shape[1])))
        for matrix in whitenings
    ]
    held_out = np.array([fold_no for fold_no, _ in fits])
    c = np.array([config.c for _, config in fits])

    def scan(
        aggregate_block: Callable, loss: Loss, active: np.ndarray, trial: np.ndarray
    ) -> Aggregates:
        measure = partial(_compute_fit_derivatives, loss, held_out, active, trial)
        return blocks.large_total(
            partial(aggregate_block, measure), trial.size * trial.shape[1]
        )

    maps, (first_fraction, *fractions) = list(
        zip(kernels, whitenings)
    ), _plan_sample_fractions(n_rows.max())
    blocks.update(partial(_with_cached_sample, maps, first_fraction))
    stages = [(_aggregate_cached, hinge) for hinge in HINGE_SMOOTHING_SCHEDULE]
    stages += [
        (
            partial(_aggregate_mapped_sample, maps, fraction),
            HINGE_SMOOTHING_SCHEDULE[-1],
        )
        for fraction in fractions
    ]
    weights = np.zeros((len(fits), n_components + 1))
    for stage in stages:
        weights = minimise(
            partial(scan, *stage), c, weights, max_scans, HINGE_TOLERANCE
        )
    blocks.update(partial(_with_cached_margins, maps, weights))
    initial_calibrations = np.tile([1.0, 0.0], (len(fits), 1))
    c = np.full(len(fits), CALIBRATION_C)
    scan_margins = partial(scan, _aggregate_cached, LOG_LOSS)
    calibrations = minimise(
        scan_margins, c, initial_calibrations, max_scans, CALIBRATION_TOLERANCE
    )
    return {
        fit: KernelMachine(
            kernel, whitening @ coefs[:-1], coefs[-1], *calibration.tolist()
        )
        for fit, kernel, whitening, coefs, calibration in zip(
            fits, kernels, whitenings, weights, calibrations
        )
    }


def _train_on_folds(
    setups: Sequence[_FitConfig], max_scans: int, blocks: Blocks, folds: Sequence[int]
) -> Predict:
    models = _fit_machines(setups, max_scans, blocks, folds)

    def predict(x: np.ndarray, fold_no: int) -> np.ndarray:
        if (fold_no, setups[0]) not in models:
            return np.full((len(setups), len(x)), np.nan)
        fold_models = (models[fold_no, config] for config in setups)
        return logistic(
            np.array([m.slope * m.margin(x) + m.offset for m in fold_models])
        )

    return predict


@dataclass
class SupportVectorModel(Scorer):
    """A fitted SVM. Scoring also adds a ``margin`` column, whose sign determines the prediction."""

    machine: KernelMachine

    def _score(self, df: DataFrame) -> DataFrame:
        margins_df = df.withColumn(
            "margin", predict_in_batches(self.machine.margin, self.features)
        )
        log_odds = F.col("margin") * self.machine.slope + self.machine.offset
        return margins_df.withColumn("score", sigmoid(log_odds))

    def _prediction(self) -> Column:
        return decide(F.col("margin"), 0.0)


@dataclass
class SupportVectors(Classifier):
    """A soft-margin support vector classifier.

    ``gamma`` is a number, "auto" (1 / n_features) or "scale" (1 / (n_features * X.var())).
    Fitting raises ``ConvergenceError`` if any solver stage needs more than ``max_scans``.
    """

    kernel: str = "rbf"
    c: float = 1.0
    gamma: str | float = "scale"
    n_landmarks: int = 256
    seed: int = 1
    max_scans: int = 100

    SHARED_SETTINGS = frozenset(_FitConfig._fields)

    def __post_init__(self) -> None:
        super().__post_init__()
        require_choice(self.kernel, KERNELS, "SupportVectors: kernel")
        if isinstance(self.gamma, str):
            require_choice(self.gamma, ("auto", "scale"), "SupportVectors: gamma")
        if not self.c > 0:
            raise ValueError(f"SupportVectors: c must be positive, not {self.c}")

    def _setup(self) -> _FitConfig:
        return _FitConfig(*(getattr(self, name) for name in _FitConfig._fields))

    @property
    def _values_per_row(self) -> int:
        """Number of values per row: the features plus raw, whitened and weighted kernel values."""
        return len(self.features) + 3 * self.n_landmarks

    def _fit(self, df: DataFrame) -> SupportVectorModel:
        n_rows = self._count_examples(df)
        with Blocks.of(self._examples(df), n_rows, self._values_per_row) as blocks:
            models = _fit_machines([self._setup()], self.max_scans, blocks, [NO_FOLD])
        if not models:
            raise SingleClassError("SupportVectors: the rows hold only one label")
        return SupportVectorModel(self.features, *models.values())

    def _shared_fold_scores(
        self, folds: Folds, variants: Sequence["SupportVectors"]
    ) -> DataFrame:
        n_components = min(
            max(variant.n_landmarks for variant in variants), folds.n_rows
        )
        group_size = max(
            1, HESSIAN_VALUES_PER_SCAN // (folds.n_folds * n_components**2)
        )
        index_groups = np.array_split(
            range(len(variants)), math.ceil(len(variants) / group_size)
        )
        config_groups = [
            [variants[index]._setup() for index in indices] for indices in index_groups
        ]
        train_fns = [
            partial(_train_on_folds, configs, self.max_scans)
            for configs in config_groups
        ]
        values_per_row = (
            self._values_per_row + len(index_groups[0]) * folds.n_folds * n_components
        )
        return cross_validate_on_blocks(
            folds, list(zip(index_groups, train_fns)), values_per_row
        )
