"""Simple linear regression and evaluation metrics, using moments computed in one aggregation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.checks import require_numeric
from foldwise.functions.values import column, finite, is_complete


class Line(NamedTuple):
    """The linear model y = w * x + b."""

    w: float
    b: float

    def predict(self, x: str) -> Column:
        """Return the prediction, or null where x is missing."""
        return finite(x) * self.w + self.b


class Moments(NamedTuple):
    """Sufficient statistics for squared error, using population variances."""

    n_points: int
    n_skipped: int
    mean_x: float | None
    mean_y: float | None
    var_x: float | None
    var_y: float | None
    covariance: float | None

    @classmethod
    def of(cls, df: DataFrame, x: str, y: str) -> "Moments":
        return cls(*compute_moments(df, x, y).first())

    def least_squares(self) -> Line | None:
        """Return the least-squares fit, or None if x has fewer than two distinct values."""
        if not self.var_x:
            return None
        w = self.covariance / self.var_x
        return Line(w, self.mean_y - w * self.mean_x)

    def mse(self, line: Line | None) -> float | None:
        """Compute the mean squared error of any line without rescanning the data."""
        if line is None or not self.n_points:
            return None
        bias = line.w * self.mean_x + line.b - self.mean_y
        residual_variance = self.var_y + line.w * (
            line.w * self.var_x - 2 * self.covariance
        )
        return max(residual_variance, 0.0) + bias * bias

    def r2(self, line: Line | None) -> float | None:
        """Return 1 - MSE / var(y): negative for a fit worse than the mean, None for constant y."""
        return 1 - self.mse(line) / self.var_y if line and self.var_y else None


def _variance(value: Column) -> Column:
    """Return the population variance, forced to exactly 0 for a constant column.

    Merging partial variances does not guarantee an exact 0.
    """
    return F.var_pop(value) * (F.min(value) < F.max(value)).cast("int")


def compute_moments(df: DataFrame, x: str, y: str) -> DataFrame:
    """Aggregate rows with finite x and y into one row of ``Moments``. Supports streaming input."""
    require_numeric(df, [x, y], "moments")
    is_valid = is_complete([x, y])
    pairs_df = df.select(
        F.when(is_valid, finite(x)).alias("x"), F.when(is_valid, finite(y)).alias("y")
    )
    return pairs_df.agg(
        F.count("x"),
        F.count_if(F.col("x").isNull()),
        F.avg("x"),
        F.avg("y"),
        _variance(F.col("x")),
        _variance(F.col("y")),
        F.covar_pop("x", "y"),
    ).toDF(*Moments._fields)


def regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean squared error and R-squared over rows with both a label and a prediction."""
    require_numeric(df, [label_col, prediction_col], "regression_metrics")
    error = finite(prediction_col) - finite(label_col)
    mse = F.avg(error * error)
    return (
        df.filter(is_complete([label_col, prediction_col]))
        .groupBy(*map(column, by))
        .agg(
            F.count("*").alias("n_points"),
            mse.alias("mse"),
            (1 - F.try_divide(mse, _variance(finite(label_col)))).alias("r2"),
        )
    )
