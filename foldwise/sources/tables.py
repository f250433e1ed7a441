"""Schemas and readers for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

_PASSENGER_FEATURES_SCHEMA = "age double, gender string, travel_class string, joined string, married double, fare double"
_MATRIX_SCHEMA = "row_id bigint, f1 double, f2 double, f3 double, f4 double, f5 double, f6 double, label int"

MATRIX_FEATURES = ("f1", "f2", "f3", "f4", "f5", "f6")
MATRIX_COLUMNS = MATRIX_FEATURES, "label", "row_id"
SCHEMAS = {
    "passengers": f"passenger_id bigint, {_PASSENGER_FEATURES_SCHEMA}, survived int",
    "passenger_lines": "line_id bigint, file_name string, line_text string",
    "passenger_requests": (
        f"request_id bigint, booking_id bigint, sent_at timestamp_ntz, {_PASSENGER_FEATURES_SCHEMA}"
    ),
    "port_map": "port string, mapped_to string",
    "app_customers": (
        "entry_id bigint, customer_id bigint, os string, isp string, experience_level string, "
        "gender string, age double, time_spent double, rating int"
    ),
    "matrix_train": _MATRIX_SCHEMA,
    "matrix_test": _MATRIX_SCHEMA,
    "explain_requests": "ticket_id bigint, row_id bigint",
    "regression_points": "point_id bigint, x double, y double",
    "model_scores": (
        "score_id bigint, model_name string, passenger_id bigint, label int, score double, "
        "scored_at timestamp_ntz"
    ),
    "fold_scores": (
        "search_id bigint, round_no int, n_resources bigint, params string, fold_no int, "
        "score double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``request_id`` and the given passenger request columns, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, "passenger_requests")
        .select("request_id", *columns)
        .distinct()
    )


def read_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``score_id`` and the given score log columns, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, "model_scores")
        .select("score_id", *columns)
        .distinct()
    )
