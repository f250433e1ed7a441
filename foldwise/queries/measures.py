"""Queries that summarise, clip, scale and impute numeric columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.values import double, finite
from foldwise.operators.columns import RenameColumns
from foldwise.operators.imputing import KnnImputer
from foldwise.operators.quantiles import compute_quartiles
from foldwise.operators.scaling import (
    IQR_MULTIPLIERS,
    ClipModel,
    RobustScale,
    ScaleModel,
    SigmaClip,
    TukeyClip,
    compare_clip_rules,
    compute_fence_bounds,
)
from foldwise.operators.stages import Chain, FunctionStage
from foldwise.operators.summaries import describe
from foldwise.queries import sql_parts as sql
from foldwise.sources.tables import read_requests, read_table

NUMERIC_COLUMNS = ["age", "married", "fare"]


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return describe(
        read_table(spark, folder, "passengers"), [*NUMERIC_COLUMNS, "survived"]
    )


_UNPIVOTED_SQL = f"""(SELECT column_name, {sql.finite("raw")} AS value
    FROM (SELECT unnest(['age', 'married', 'fare', 'survived']) AS column_name,
        unnest([age, married, fare, survived]) AS raw FROM passengers))"""
DESCRIBE_COLUMNS_SQL = f"""
SELECT column_name, count(value) AS n_values, {sql.summary_stats("value")} FROM {_UNPIVOTED_SQL} GROUP BY 1"""


def sigma_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Clip request fares to within three standard deviations of the mean passenger fare."""
    model = SigmaClip("fare").fit(read_table(spark, folder, "passengers"))
    bounds = dict(
        zip(("lower_bound", "upper_bound"), map(double, model.bounds["fare"]))
    )
    return model.transform(read_requests(spark, folder, "fare")).withColumns(bounds)


SIGMA_CLIP_SQL = f"""
SELECT request_id, {sql.clipped(sql.finite("fare"), "lower_bound", "upper_bound")} AS fare,
    lower_bound, upper_bound
FROM {sql.DISTINCT_REQUESTS}, (SELECT avg(fare) - 3 * stddev_samp(fare) AS lower_bound,
    avg(fare) + 3 * stddev_samp(fare) AS upper_bound FROM passengers WHERE isfinite(fare))"""


def tukey_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Clip customers' ``time_spent`` to its inner and outer Tukey fences, one column for each."""
    copy_exprs = [f"time_spent AS {fence}_clipped" for fence in IQR_MULTIPLIERS]
    entries = read_table(spark, folder, "app_customers").selectExpr(
        "entry_id", *copy_exprs
    )
    stages = [
        (fence, TukeyClip(f"{fence}_clipped", fence)) for fence in IQR_MULTIPLIERS
    ]
    return Chain(stages).fit_transform(entries)


TUKEY_CLIP_SQL = f"""
WITH entries AS (SELECT entry_id, {sql.finite("time_spent")} AS value FROM app_customers)
SELECT entry_id, {sql.tukey_clipped("value", "q", 1.5)} AS inner_clipped,
    {sql.tukey_clipped("value", "q", 3)} AS outer_clipped
FROM entries, (SELECT {sql.quartiles("value")} AS q FROM entries)"""


def clip_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clipping rule's fitted bounds and outlier counts for age and fare."""
    return compare_clip_rules(read_table(spark, folder, "passengers"), ["age", "fare"])


CLIP_BOUNDS_SQL = f"""
WITH rules AS (
    SELECT column_name, n_values, unnest(['sigma3', 'inner', 'outer']) AS rule,
        unnest([mean - 3 * std, q1 - 1.5 * (q3 - q1), q1 - 3 * (q3 - q1)]) AS lower_bound,
        unnest([mean + 3 * std, q3 + 1.5 * (q3 - q1), q3 + 3 * (q3 - q1)]) AS upper_bound
    FROM ({DESCRIBE_COLUMNS_SQL}) WHERE column_name IN ('age', 'fare'))
SELECT column_name, rule, n_values, lower_bound, upper_bound,
    count(*) FILTER (value < lower_bound - 1e-9) AS n_below,
    count(*) FILTER (value > upper_bound + 1e-9) AS n_above
FROM rules JOIN {_UNPIVOTED_SQL} USING (column_name) GROUP BY ALL"""


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Centre x and y on their exact medians and divide by their interquartile ranges."""
    scaled = RobustScale(["x", "y"]).fit_transform(
        read_table(spark, folder, "regression_points")
    )
    return scaled.selectExpr("point_id", "x AS x_scaled", "y AS y_scaled")


ROBUST_SCALE_SQL = f"""
WITH points AS (
    SELECT point_id, {sql.finite("x")} AS x, {sql.finite("y")} AS y FROM regression_points)
SELECT point_id, {sql.scaled("x", "qx")} AS x_scaled, {sql.scaled("y", "qy")} AS y_scaled
FROM points, (SELECT {sql.quartiles("x")} AS qx, {sql.quartiles("y")} AS qy FROM points)"""


def approx_clip_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Clip and scale y using approximate quartiles computed in a single pass."""
    points = read_table(spark, folder, "regression_points")
    points = points.select(
        "point_id", finite("y").alias("y"), finite("y").alias("y_scaled")
    )
    quartiles = compute_quartiles(points, ["y"], exact=False)["y"]
    clipped = ClipModel(
        {"y_scaled": compute_fence_bounds(quartiles, "outer")}
    ).transform(points)
    scaled = ScaleModel.from_quartiles({"y_scaled": quartiles}).transform(clipped)
    return scaled.withColumns(
        {name: double(value) for name, value in quartiles._asdict().items()}
    )


def _with_log_minutes(entries: DataFrame) -> DataFrame:
    minutes = finite("minutes_spent")
    return entries.withColumn("minutes_spent", F.when(minutes >= 0, F.log1p(minutes)))


def custom_stage_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Chain rename, custom log, clip and scale stages, fitting each on the previous output."""
    chain = Chain(
        [
            ("rename", RenameColumns({"time_spent": "minutes_spent"})),
            ("log", FunctionStage(_with_log_minutes)),
            ("clip", SigmaClip("minutes_spent")),
            ("scale", RobustScale("minutes_spent")),
        ]
    )
    entries = chain.fit_transform(read_table(spark, folder, "app_customers"))
    return entries.select("entry_id", "minutes_spent", "rating")


CUSTOM_STAGE_CHAIN_SQL = f"""
WITH logged AS (
    SELECT *, ln(1 + if(isfinite(time_spent) AND time_spent >= 0, time_spent, NULL)) AS log_time
    FROM app_customers),
clipped AS (
    SELECT *, {sql.clipped("log_time", "mean - 3 * std", "mean + 3 * std")} AS value
    FROM logged, (SELECT avg(log_time) AS mean, stddev_samp(log_time) AS std FROM logged))
SELECT entry_id, {sql.scaled("value", "q")} AS minutes_spent, rating
FROM clipped, (SELECT {sql.quartiles("value")} AS q FROM clipped)"""


def knn_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each missing numeric value with the mean of the five nearest donor passengers."""
    passengers = read_table(spark, folder, "passengers").select(
        "passenger_id", *NUMERIC_COLUMNS
    )
    return KnnImputer(NUMERIC_COLUMNS, "passenger_id").fit_transform(passengers)


KNN_IMPUTE_SQL = f"""
WITH measured AS (SELECT passenger_id, {sql.finite("age")} AS age,
    {sql.finite("married")} AS married, {sql.finite("fare")} AS fare FROM passengers)
FROM {sql.imputed("measured", "measured", "passenger_id", NUMERIC_COLUMNS)}"""


def approx_knn_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing request values with approximate KNN (k=5) and list the donor passengers."""
    imputer = KnnImputer(NUMERIC_COLUMNS, "passenger_id", exact=False)
    model = imputer.fit(read_table(spark, folder, "passengers"))
    return model.filled_cells(read_requests(spark, folder, *NUMERIC_COLUMNS)).drop(
        *NUMERIC_COLUMNS
    )
