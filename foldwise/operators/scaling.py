"""Outlier clipping and robust scaling.

Null, NaN and infinite values are treated as missing: excluded from statistics and output as null.
Each stage accepts multiple columns to share scans, and applies its fitted parameters as literals.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.checks import to_column_names, require_choice, require_numeric
from foldwise.functions.values import clip_to_bounds, double, finite
from foldwise.operators.quantiles import (
    Quartiles,
    compute_exact_quantiles,
    compute_quartiles,
)
from foldwise.operators.stages import FittedChain, Learner, Stage
from foldwise.session import create_local_dataframe

log = logging.getLogger(__name__)

# Distance of each Tukey fence from the quartiles, in multiples of the interquartile range (IQR).
IQR_MULTIPLIERS = {"inner": 1.5, "outer": 3.0}
BOUND_TOLERANCE = 1e-9

Bounds = tuple[float | None, float | None]


def compute_fence_bounds(quartiles: Quartiles, fence: str) -> Bounds:
    if quartiles.q1 is None:
        return None, None
    margin = IQR_MULTIPLIERS[fence] * (quartiles.q3 - quartiles.q1)
    return quartiles.q1 - margin, quartiles.q3 + margin


@dataclass
class ClipModel(Stage):
    """Clip each column to its fitted (lower, upper) bounds. Undefined bounds are ignored."""

    bounds: dict[str, Bounds]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_numeric(df, self.bounds, "ClipModel")
        return df.withColumns(
            {c: clip_to_bounds(c, *bounds) for c, bounds in self.bounds.items()}
        )


@dataclass
class SigmaClip(Learner):
    """Clip to the mean plus or minus ``sigmas`` sample standard deviations."""

    columns: str | Sequence[str]
    sigmas: float = 3.0

    def _fit(self, df: DataFrame) -> ClipModel:
        columns = to_column_names(self.columns)
        require_numeric(df, columns, "SigmaClip")
        bound_exprs = []
        for value in map(finite, columns):
            mean = F.avg(value)
            margin = F.stddev_samp(value) * self.sigmas
            bound_exprs.append(F.struct(mean - margin, mean + margin))
        return ClipModel(dict(zip(columns, map(tuple, df.agg(*bound_exprs).first()))))


@dataclass
class TukeyClip(Learner):
    """Clip to the "inner" or "outer" Tukey fences."""

    columns: str | Sequence[str]
    fence: str = "outer"
    exact: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        require_choice(self.fence, IQR_MULTIPLIERS, "TukeyClip: fence")

    def _fit(self, df: DataFrame) -> ClipModel:
        columns = to_column_names(self.columns)
        require_numeric(df, columns, "TukeyClip")
        quartiles = compute_quartiles(df, columns, self.exact)
        return ClipModel(
            {
                name: compute_fence_bounds(quartiles[name], self.fence)
                for name in columns
            }
        )


@dataclass
class ScaleModel(Stage):
    """A learned (median, interquartile range) per column. Without a range the column is null."""

    scales: dict[str, tuple[float | None, float | None]]

    @classmethod
    def from_quartiles(cls, quartiles: dict[str, Quartiles]) -> "ScaleModel":
        scales = {}
        for name, (q1, median, q3) in quartiles.items():
            if q1 == q3:
                log.warning(
                    "the interquartile range of %r is 0; it will be missing", name
                )
            scales[name] = median, None if q1 == q3 else q3 - q1
        return cls(scales)

    def _transform(self, df: DataFrame) -> DataFrame:
        require_numeric(df, self.scales, "ScaleModel")
        return df.withColumns(
            {
                name: (finite(name) - double(median)) / double(iqr)
                for name, (median, iqr) in self.scales.items()
            }
        )


@dataclass
class RobustScale(Learner):
    """Centre on the median and divide by the interquartile range."""

    columns: str | Sequence[str]
    exact: bool = True

    def _fit(self, df: DataFrame) -> ScaleModel:
        columns = to_column_names(self.columns)
        require_numeric(df, columns, "RobustScale")
        return ScaleModel.from_quartiles(compute_quartiles(df, columns, self.exact))


@dataclass
class ClipAndScale(Learner):
    """Equivalent to ``TukeyClip`` followed by ``RobustScale``, with half as many scans.

    Clipping is monotonic, so the clipped quartiles can be derived from the original ones.
    """

    columns: str | Sequence[str]
    fence: str = "outer"

    def __post_init__(self) -> None:
        super().__post_init__()
        require_choice(self.fence, IQR_MULTIPLIERS, "ClipAndScale: fence")

    def _fit(self, df: DataFrame) -> FittedChain:
        columns = to_column_names(self.columns)
        require_numeric(df, columns, "ClipAndScale")
        bounds, clipped_quartiles = {}, {}
        for name, quartiles in compute_exact_quantiles(df, columns).items():
            bounds[name] = compute_fence_bounds(
                Quartiles(*[q.value() for q in quartiles]), self.fence
            )
            clipped_quartiles[name] = Quartiles(
                *[q.value(*bounds[name]) for q in quartiles]
            )
        scale_model = ScaleModel.from_quartiles(clipped_quartiles)
        return FittedChain([("clip", ClipModel(bounds)), ("scale", scale_model)])


def compare_clip_rules(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the fitted bounds and outlier counts for each column and clipping rule."""
    sigma_bounds = SigmaClip(columns).fit(df).bounds
    quartiles = compute_quartiles(df, columns)
    rules = [(name, "sigma3", *sigma_bounds[name]) for name in columns]
    rules += [
        (c, fence, *compute_fence_bounds(quartiles[c], fence))
        for c in columns
        for fence in IQR_MULTIPLIERS
    ]
    count_exprs = [
        F.struct(
            F.count(finite(name)),
            F.count_if(finite(name) < double(lower) - BOUND_TOLERANCE),
            F.count_if(finite(name) > double(upper) + BOUND_TOLERANCE),
        )
        for name, _, lower, upper in rules
    ]
    rows = [
        (name, rule, n, lower, upper, n_below, n_above)
        for (name, rule, lower, upper), (n, n_below, n_above) in zip(
            rules, df.agg(*count_exprs).first()
        )
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, rule string, n_values bigint, lower_bound double, "
        "upper_bound double, n_below bigint, n_above bigint",
    )
