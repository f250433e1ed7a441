"""Parallel gradient descent for simple linear regression that preserves row order.

A gradient step on squared error is an affine transform of (w, b) that depends only on its batch.
Composition is associative, so each task composes a run of consecutive steps, and the runs are then
composed with each other. The result matches a sequential pass. Every epoch applies the same
transform, so additional epochs need no extra scans.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_list_array, to_matrix
from foldwise.functions.checks import require_columns, require_numeric
from foldwise.functions.values import column, finite, is_finite
from foldwise.operators.joins import LookupTable
from foldwise.operators.ranking import with_row_number
from foldwise.operators.regression import Line, Moments
from foldwise.session import materialize

STEPS_PER_RUN = 2048
EPOCH_SCHEMA = "epoch int, w double, b double, mse double"


class BatchTooLargeError(ValueError):
    """Raised when the batch size exceeds the number of points."""


class Epoch(NamedTuple):
    epoch: int
    w: float
    b: float
    mse: float


def best_epoch(history: list[Epoch]) -> Epoch | None:
    """Return the earliest epoch with the lowest MSE."""
    return min(
        history, key=lambda epoch: (math.isnan(epoch.mse), epoch.mse), default=None
    )


@dataclass(frozen=True)
class Descent:
    """Gradient descent over points with finite x and y, sorted by the unique column ``order``.

    A ``batch_size`` of 1 updates the weights after every row; None uses full-batch descent.
    """

    x: str
    y: str
    order: str
    batch_size: int | None = 1
    learning_rate: float = 0.001
    start: Line = Line(w=0.5, b=0.05)

    def __post_init__(self) -> None:
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError(f"batch_size must be at least 1, not {self.batch_size}")

    def steps(self, points: DataFrame, report_every: int = 1) -> DataFrame:
        """Run one epoch and return (step_no, n_points, last_key, w, b) after each step.

        All steps are applied, but only every ``report_every``-th step and the last are returned.
        """
        transforms, n_steps = self._step_maps(points)
        return (
            _with_step_weights(transforms, n_steps, self.start)
            .selectExpr("step + 1 AS step_no", "n_points", "last_key", "w", "b")
            .filter(f"step_no % {report_every} = 0 OR step_no = {n_steps}")
        )

    def epochs(self, points: DataFrame, n_epochs: int = 100) -> list[Epoch]:
        """Return the weights and MSE after each epoch, or an empty list if there are no points."""
        moments = Moments.of(points, self.x, self.y)
        if not moments.n_points:
            return []
        transforms, n_steps = self._step_maps(points)
        transforms = transforms.select("step", "map")
        while n_steps > 1:
            is_run_end = (
                f"step % {STEPS_PER_RUN} = {STEPS_PER_RUN - 1} OR step = {n_steps - 1}"
            )
            transforms = (
                _compose_runs(transforms)
                .filter(is_run_end)
                .selectExpr("run AS step", "map")
            )
            n_steps = math.ceil(n_steps / STEPS_PER_RUN)
        ww, wb, w1, bw, bb, b1 = transforms.first()["map"]
        history, line = [], self.start
        for epoch in range(1, n_epochs + 1):
            line = Line(ww * line.w + wb * line.b + w1, bw * line.w + bb * line.b + b1)
            history.append(Epoch(epoch, *line, moments.mse(line)))
        return history

    def _step_maps(self, points: DataFrame) -> tuple[DataFrame, int]:
        """Return the affine transform of each zero-based step, and the number of steps.

        The ``map`` column holds the 2 x 3 matrix that multiplies (w, b, 1).
        """
        require_numeric(points, [self.x, self.y], "Descent")
        require_columns(points, [self.order], "Descent")
        valid_df = points.filter(is_finite(self.x) & is_finite(self.y)).select(
            column(self.order).alias("key"),
            finite(self.x).alias("x"),
            finite(self.y).alias("y"),
        )
        if self.batch_size is None:
            valid_df = valid_df.selectExpr("*", "0L AS step")
            n_steps = 1
        else:
            n_points = valid_df.count()
            if 0 < n_points < self.batch_size:
                raise BatchTooLargeError(
                    f"batch_size {self.batch_size} exceeds the {n_points} points"
                )
            valid_df = with_row_number(valid_df, [F.col("key")], "place")
            valid_df = valid_df.selectExpr(
                "*", f"(place - 1) div {self.batch_size} AS step"
            )
            n_steps = math.ceil(n_points / self.batch_size)

        batches = valid_df.selectExpr(
            "step",
            "1L AS n_points",
            "key AS last_key",
            "x",
            "y",
            "x * x AS xx",
            "x * y AS xy",
        )
        if self.batch_size != 1:
            means = [F.avg(name).alias(name) for name in ("x", "y", "xx", "xy")]
            batches = batches.groupBy("step").agg(
                F.count("*").alias("n_points"),
                F.max("last_key").alias("last_key"),
                *means,
            )
        r = f"double('{2 * self.learning_rate}')"
        transform_sql = f"array(1 - {r} * xx, -{r} * x, {r} * xy, -{r} * x, 1 - {r}, {r} * y) AS map"
        return (
            batches.selectExpr("step", "n_points", "last_key", transform_sql),
            n_steps,
        )


def _compute_prefix_products(run: pa.Table) -> pa.Table:
    """Compute the prefix products of one run's transforms by recursive doubling."""
    run = run.sort_by("step")
    matrices = np.tile(np.eye(3), (run.num_rows, 1, 1))
    matrices[:, :2] = to_matrix(run["map"], 6).reshape(-1, 2, 3)
    stride = 1
    with np.errstate(all="ignore"):
        while stride < len(matrices):
            matrices[stride:] = matrices[stride:] @ matrices[:-stride]
            stride *= 2
    composed = to_list_array(
        np.full(len(matrices), 6), pa.array(matrices[:, :2].ravel())
    )
    map_idx = run.schema.get_field_index("map")
    return run.set_column(
        map_idx, run.field(map_idx), composed.cast(run.field(map_idx).type)
    )


def _compose_runs(transforms: DataFrame) -> DataFrame:
    runs = transforms.selectExpr("*", f"step div {STEPS_PER_RUN} AS run")
    return runs.groupBy("run").applyInArrow(_compute_prefix_products, runs.schema)


def _with_step_weights(transforms: DataFrame, n_steps: int, start: Line) -> DataFrame:
    """Add (w, b) after each step. Each run starts from the previous run's final weights."""
    composed = _compose_runs(transforms)
    w = F.lit(float(start.w))
    b = F.lit(float(start.b))
    if n_steps > STEPS_PER_RUN:
        composed = materialize(composed)
        full_runs = composed.filter(f"step % {STEPS_PER_RUN} = {STEPS_PER_RUN - 1}")
        end_weights = _with_step_weights(
            full_runs.selectExpr("run AS step", "map"), n_steps // STEPS_PER_RUN, start
        )
        start_weights = materialize(
            end_weights.selectExpr("step + 1 AS run", "w AS start_w", "b AS start_b")
        )
        composed = LookupTable.of(start_weights, ["run"]).attach(composed)
        w = F.coalesce("start_w", w)
        b = F.coalesce("start_b", b)
    ww, wb, w1, bw, bb, b1 = (F.col("map")[i] for i in range(6))
    return composed.withColumns({"w": ww * w + wb * b + w1, "b": bw * w + bb * b + b1})
