"""Incremental model fitting on streams. Each result equals a batch fit on all rows seen so far."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.regression import Moments, compute_moments
from foldwise.operators.target_encoding import TargetEncoder
from foldwise.session import create_local_dataframe
from foldwise.streaming.jobs import AggregatingJob


@dataclass
class StreamingTargetEncoding(AggregatingJob):
    """Incrementally updates the target encoding of a string column.

    Every encoding depends on the global mean, so the job stores counts and ``read`` derives the
    encodings. Each batch therefore only updates the categories it contains.
    """

    encoder: TargetEncoder

    SCHEMA = "category string, n_rows bigint, n_positive bigint"
    KEYS = ("category",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return self.encoder.count(stream_df)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.encoder.codes(self.table.read(spark))


@dataclass
class StreamingLeastSquares(AggregatingJob):
    """Incrementally updates a least-squares fit and its MSE. The state is one row of moments."""

    x: str
    y: str

    SCHEMA = (
        "n_points bigint, n_skipped bigint, mean_x double, mean_y double, var_x double, "
        "var_y double, covariance double"
    )
    KEYS = ()
    OUTPUT_MODE = "complete"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return compute_moments(stream_df, self.x, self.y)

    def read(self, spark: SparkSession) -> DataFrame:
        moments = Moments(*(self.table.read(spark).first() or (0, 0, *[None] * 5)))
        coeffs = moments.least_squares()
        row = (
            moments.n_points,
            moments.n_skipped,
            *(coeffs or [None] * 2),
            moments.mse(coeffs),
        )
        schema = "n_points bigint, n_skipped bigint, w double, b double, mse double"
        return create_local_dataframe(spark, [row], schema)
