"""Queries that apply, evaluate and fit a simple linear regression model."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.values import finite
from foldwise.operators import regression
from foldwise.operators.descent import (
    EPOCH_SCHEMA,
    BatchTooLargeError,
    Descent,
    best_epoch,
)
from foldwise.operators.regression import Line, Moments
from foldwise.queries import sql_parts as sql
from foldwise.session import create_local_dataframe
from foldwise.sources.tables import read_table

INITIAL_LINE = Line(w=0.5, b=0.05)


def _read_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "regression_points")


def _build_gradient_descent(batch_size: int | None) -> Descent:
    return Descent(
        "x", "y", order="point_id", batch_size=batch_size, start=INITIAL_LINE
    )


def linear_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fixed linear model's prediction and squared error for each point."""
    prediction = INITIAL_LINE.predict("x")
    error = prediction - finite("y")
    return _read_points(spark, folder).select(
        "point_id",
        prediction.alias("prediction"),
        (error * error).alias("squared_error"),
    )


LINEAR_PREDICT_SQL = f"""
SELECT point_id, {sql.finite("x")} * 0.5 + 0.05 AS prediction,
    pow(prediction - {sql.finite("y")}, 2) AS squared_error
FROM regression_points"""


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a fixed linear model by mean squared error and R-squared."""
    predictions = _read_points(spark, folder).withColumn(
        "prediction", INITIAL_LINE.predict("x")
    )
    return regression.regression_metrics(predictions, "y", "prediction")


REGRESSION_METRICS_SQL = f"""
SELECT count(*) AS n_points, avg(pow(0.5 * x + 0.05 - y, 2)) AS mse,
    1 - mse / nullif(var_pop(y), 0) AS r2
FROM {sql.FINITE_POINTS}"""


def least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the least-squares line of y on x."""
    moments = Moments.of(_read_points(spark, folder), "x", "y")
    line = moments.least_squares()
    row = moments.n_points, *(line or [None] * 2), moments.mse(line), moments.r2(line)
    return create_local_dataframe(
        spark, [row], "n_points bigint, w double, b double, mse double, r2 double"
    )


LEAST_SQUARES_SQL = f"""
WITH line AS (SELECT if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    avg(y) - slope * avg(x) AS intercept FROM {sql.FINITE_POINTS})
SELECT count(*) AS n_points, min(slope) AS w, min(intercept) AS b,
    avg(pow(slope * x + intercept - y, 2)) AS mse, 1 - mse / nullif(var_pop(y), 0) AS r2
FROM {sql.FINITE_POINTS}, line"""


def gd_full_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Record 100 epochs of full-batch gradient descent."""
    return create_local_dataframe(
        spark,
        _build_gradient_descent(None).epochs(_read_points(spark, folder)),
        EPOCH_SCHEMA,
    )


GD_FULL_BATCH_SQL = f"""
WITH RECURSIVE lines(epoch, w, b) AS (
    SELECT 0, 0.5::DOUBLE, 0.05::DOUBLE
    UNION ALL
    SELECT epoch + 1, w - 0.001 * avg(2 * (w * x + b - y) * x), b - 0.001 * avg(2 * (w * x + b - y))
    FROM lines, {sql.FINITE_POINTS} WHERE epoch < 100 GROUP BY epoch, w, b)
SELECT epoch, w, b, avg(pow(w * x + b - y, 2)) AS mse
FROM lines, {sql.FINITE_POINTS} WHERE epoch > 0 GROUP BY ALL"""


def gd_stochastic(spark: SparkSession, folder: str) -> DataFrame:
    """Run SGD in point order, reporting the coefficients every 1,000 steps and at the end."""
    steps = _build_gradient_descent(1).steps(
        _read_points(spark, folder), report_every=1000
    )
    return steps.selectExpr("step_no", "last_key AS point_id", "w", "b")


def gd_mini_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run mini-batch gradient descent on batches of 100 consecutive points.

    Returns an empty DataFrame if there are too few points for one full batch.
    """
    try:
        steps = _build_gradient_descent(100).steps(_read_points(spark, folder))
    except BatchTooLargeError:
        return create_local_dataframe(
            spark, [], "batch_no bigint, n_points bigint, w double, b double"
        )
    return steps.selectExpr("step_no AS batch_no", "n_points", "w", "b")


GD_MINI_BATCH_SQL = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT x, y, (row_number() OVER (ORDER BY point_id) - 1) // 100 AS batch FROM {sql.FINITE_POINTS}
    QUALIFY count(*) OVER () >= 100),
lines(batch_no, n_points, w, b) AS (
    SELECT 0::BIGINT, 0::BIGINT, 0.5::DOUBLE, 0.05::DOUBLE
    UNION ALL
    SELECT batch_no + 1, count(*), w - 0.001 * avg(2 * (w * x + b - y) * x),
        b - 0.001 * avg(2 * (w * x + b - y))
    FROM lines JOIN points ON batch = batch_no GROUP BY batch_no, w, b)
FROM lines WHERE batch_no > 0"""


def gd_best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Record 100 epochs of stochastic gradient descent and flag the one with the lowest MSE."""
    history = _build_gradient_descent(1).epochs(_read_points(spark, folder))
    best = best_epoch(history)
    rows = [(*epoch, epoch is best) for epoch in history]
    return create_local_dataframe(spark, rows, f"{EPOCH_SCHEMA}, is_best boolean")
