"""Queries that run the streaming jobs until all available input files are processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldwise.queries import sql_parts as sql
from foldwise.queries.encoding import ENTRY_COUNTS_SQL
from foldwise.queries.jobs import publish_logistic_model
from foldwise.queries.lines import LEAST_SQUARES_SQL
from foldwise.session import new_scratch_path
from foldwise.sources.tables import table_path
from foldwise.streaming import starters

_VALID_SCORES_SQL = f"(FROM {sql.DISTINCT_SCORES} WHERE {sql.VALID_SCORE_FILTER})"


def _run_stream_job(
    job_factory: Callable, spark: SparkSession, source_path: str, *args: str
) -> DataFrame:
    job, stream = job_factory(
        spark, source_path, new_scratch_path(spark, job_factory.__name__), *args
    )
    return job.catch_up(stream)


def stream_score_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest prediction for each booking, handling late and duplicate requests."""
    model_path = publish_logistic_model(spark, table_path(folder, "passengers"))
    requests_path = table_path(folder, "passenger_requests")
    return _run_stream_job(
        starters.watch_bookings, spark, requests_path, model_path
    ).drop("sent_at")


def stream_threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each model's threshold table."""
    return _run_stream_job(
        starters.watch_thresholds, spark, table_path(folder, "model_scores")
    )


STREAM_THRESHOLD_TABLE_SQL = (
    f"FROM {sql.threshold_rates(_VALID_SCORES_SQL, 'model_name,')}"
)


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Track each model's accuracy, F1 and log loss per day."""
    return _run_stream_job(
        starters.watch_daily_metrics, spark, table_path(folder, "model_scores")
    )


STREAM_DAILY_METRICS_SQL = f"""
SELECT model_name, scored_at::DATE AS score_day, count(*) AS n_rows,
    avg((predicted = label)::INT) AS accuracy,
    coalesce(2 * sum(predicted * label) / nullif(sum(predicted + label), 0), 0) AS f1,
    avg({sql.CROSS_ENTROPY}) AS log_loss
FROM (SELECT *, (score > 0.5)::INT AS predicted FROM {_VALID_SCORES_SQL}) GROUP BY 1, 2"""


def stream_mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor requests for categories missing from the mappings or the port encoding."""
    requests_path = table_path(folder, "passenger_requests")
    passengers_path = table_path(folder, "passengers")
    return _run_stream_job(
        starters.watch_unknown_values, spark, requests_path, passengers_path
    )


STREAM_MAPPING_AUDIT_SQL = f"""
WITH known AS ({sql.PASSENGER_KEYS}
    UNION ALL SELECT 'joined', joined FROM passengers WHERE survived IN (0, 1))
SELECT column_name, item, count(*) AS n_requests, min(sent_at)::DATE AS first_day
FROM {sql.items(sql.DISTINCT_REQUESTS)} ANTI JOIN known USING (column_name, item) GROUP BY ALL"""


def stream_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming customer entries into a deduplicated table."""
    return _run_stream_job(
        starters.watch_entries, spark, table_path(folder, "app_customers")
    )


STREAM_DROP_DUPLICATES_SQL = ENTRY_COUNTS_SQL


def stream_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the target encoding of providers."""
    encodings = _run_stream_job(
        starters.watch_providers, spark, table_path(folder, "app_customers")
    )
    return encodings.toDF("isp", "n_rows", "mean_rating", "isp_code")


STREAM_TARGET_ENCODING_SQL = f"""
WITH rated AS (FROM app_customers WHERE rating IN (0, 1))
SELECT category AS isp, n_rows, mean AS mean_rating, code AS isp_code
FROM {sql.target_codes("rated", "isp", "rating")}"""


def stream_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the least-squares fit and its MSE."""
    return _run_stream_job(
        starters.watch_line, spark, table_path(folder, "regression_points")
    )


STREAM_LEAST_SQUARES_SQL = f"""
SELECT n_points, (SELECT count(*) FROM regression_points) - n_points AS n_skipped, w, b, mse
FROM ({LEAST_SQUARES_SQL})"""
