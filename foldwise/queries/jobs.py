"""The end-to-end jobs of ``foldwise.plans``, run on the passenger and customer tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.values import double
from foldwise.models.linear import Logistic
from foldwise.models.voting import NearestNeighbors
from foldwise.plans import scoring, studies
from foldwise.plans.preparation import (
    CUSTOMER_CODES,
    CUSTOMERS,
    CUSTOMERS_BY_PROVIDER,
    PASSENGER_CODES,
    PASSENGERS,
    set_up,
)
from foldwise.queries import sql_parts as sql
from foldwise.queries.csv_data import PASSENGER_CSV_INGEST_SQL
from foldwise.queries.encoding import DROP_DUPLICATES_SQL
from foldwise.queries.splitting import PASSENGER_SPLIT_SQL
from foldwise.session import new_scratch_path
from foldwise.sources.tables import read_requests, read_table, table_path

NEW_PASSENGER = {
    "age": 0.25,
    "gender": 0,
    "travel_class": 0,
    "joined": 0.4,
    "married": 0,
    "fare": 0.26,
}


def _run_passenger_job(
    job: Callable, spark: SparkSession, folder: str, *args
) -> DataFrame:
    output_path = new_scratch_path(spark, job.__name__)
    return job(spark, table_path(folder, "passengers"), output_path, *args)


def _prepared_sql(split_sql: str, key: str) -> str:
    return sql.prepared(
        split_sql,
        key,
        "survived",
        PASSENGERS.features,
        PASSENGER_CODES,
        "joined",
        ["age", "fare"],
        3,
    )


def passenger_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess raw passengers into numeric train and test sets with no missing values."""
    return _run_passenger_job(set_up, spark, folder)


PASSENGER_SETUP_SQL = f"FROM {_prepared_sql(PASSENGER_SPLIT_SQL, 'passenger_id')}"


def customer_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the customer table and preprocess it into numeric train and test sets."""
    source_path = table_path(folder, "app_customers")
    return set_up(spark, source_path, new_scratch_path(spark, "customers"), CUSTOMERS)


def _prepared_customers_sql(features: Sequence[str]) -> str:
    split_sql = sql.split(f"({DROP_DUPLICATES_SQL})", "rating", "entry_id", 113)
    return sql.prepared(
        split_sql,
        "entry_id",
        "rating",
        features,
        CUSTOMER_CODES,
        "isp",
        ["age", "time_spent"],
        1.5,
    )


CUSTOMER_SETUP_SQL = f"FROM {_prepared_customers_sql(CUSTOMERS.features)}"


def saved_preparation_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Save the passenger preprocessing pipeline, reload it and apply it to the requests."""
    output_path = new_scratch_path(spark, "preparation")
    set_up(spark, table_path(folder, "passengers"), output_path)
    requests = read_requests(spark, folder, *PASSENGERS.features)
    return scoring.load_preparation(spark, output_path).transform(requests)


_TRAIN_AND_REQUESTS_SQL = f"""(
    SELECT *, 2 * passenger_id::HUGEINT AS row_key FROM {PASSENGER_SPLIT_SQL} WHERE side = 'train'
    UNION ALL BY NAME
    SELECT *, 2 * request_id::HUGEINT + 1 AS row_key, 'new' AS side FROM {sql.DISTINCT_REQUESTS})"""
SAVED_PREPARATION_APPLY_SQL = f"""
SELECT ((row_key - 1) // 2)::BIGINT AS request_id, * EXCLUDE (row_key, side, survived)
FROM {_prepared_sql(_TRAIN_AND_REQUESTS_SQL, "row_key")} WHERE side = 'new'"""


def publish_logistic_model(
    spark: SparkSession, source_path: str, **options: bool
) -> str:
    """Publish the passenger preprocessing pipeline with a logistic model and return its path."""
    output_path = new_scratch_path(spark, "model")
    scoring.publish_model(
        spark, source_path, output_path, lambda columns: Logistic(*columns), **options
    )
    return output_path


def saved_model_batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Batch score requests into a table with a saved model; reruns only add missing rows."""
    model_path = publish_logistic_model(spark, table_path(folder, "passengers"))
    model = scoring.load_model(spark, model_path)
    requests = read_table(spark, folder, "passenger_requests")
    output_path = new_scratch_path(spark, "predictions")
    return scoring.score_new_rows(
        requests, model, output_path, "request_id", ["booking_id"]
    )


def request_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with a saved model and describe its top three contributing features."""
    model_path = publish_logistic_model(
        spark, table_path(folder, "passengers"), with_explainer=True
    )
    requests = read_table(spark, folder, "passenger_requests").drop(
        "booking_id", "sent_at"
    )
    return scoring.explain_predictions(requests, model_path, "request_id", n_features=3)


def one_hot_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings with one-hot encoded providers and report each feature's weight."""
    source_path = table_path(folder, "app_customers")
    output_path = new_scratch_path(spark, "weights")
    return studies.weigh_features(
        spark, source_path, output_path, CUSTOMERS_BY_PROVIDER
    )


CUSTOMERS_WITH_RAW_PROVIDERS_SQL = f"""
SELECT prepared.* EXCLUDE (isp), app_customers.isp
FROM {_prepared_customers_sql([name for name in CUSTOMERS.features if name != "isp"])} AS prepared
JOIN app_customers USING (entry_id)"""


def train_evaluate_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a KNN classifier (k=15) from raw CSV lines and return its threshold table."""
    result = studies.train_and_evaluate(
        spark,
        read_table(spark, folder, "passenger_lines"),
        new_scratch_path(spark, "study"),
        lambda columns: NearestNeighbors(*columns, k=15, p=1),
        label="survived",
    )
    return result.thresholds.withColumn("auc", double(result.figures["auc"]))


_INGESTED_SPLIT_SQL = sql.split(
    f"({PASSENGER_CSV_INGEST_SQL})", "survived", "line_id", 107
)
TRAIN_EVALUATE_CSV_SQL = f"""
WITH ready AS MATERIALIZED {_prepared_sql(_INGESTED_SPLIT_SQL, "line_id")},
known AS (FROM ready WHERE side = 'train'),
unseen AS (FROM ready WHERE side = 'test'),
scored AS MATERIALIZED (SELECT q.line_id, q.survived AS label, avg(d.survived) AS score
    FROM {sql.neighbors("unseen", "known", "line_id", PASSENGERS.features, 15, 1)} GROUP BY 1, 2)
SELECT threshold, "precision", recall, f1, accuracy, auc
FROM {sql.threshold_rates("scored")}, {sql.auc("scored")}"""


def fare_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fare from age, by least squares and by gradient descent."""
    return _run_passenger_job(studies.regress_fare, spark, folder)


def logistic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test passengers using logistic regression with cross-validated regularisation."""
    return _run_passenger_job(studies.train_logistic, spark, folder)


def logistic_explain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Explain the logistic model's prediction for one new, already preprocessed passenger."""
    explanation = _run_passenger_job(
        studies.explain_logistic, spark, folder, NEW_PASSENGER
    )
    per_feature_columns = ["feature", "feature_value", "bin_no", "weight", "place"]
    return explanation.select(
        *per_feature_columns, "c", "intercept", "local_prediction", "model_score"
    )


def knn_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test-set threshold table of a tuned KNN classifier."""
    return _run_passenger_job(studies.tune_neighbors, spark, folder)


def svm_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test passengers with a tuned support vector classifier."""
    scored = _run_passenger_job(studies.tune_svm, spark, folder)
    return scored.select("passenger_id", "survived", "score", "kernel", "c", "gamma")


def tree_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test passengers with a tuned decision tree."""
    return _run_passenger_job(studies.tune_tree, spark, folder)


def forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test passengers with an untuned random forest."""
    return _run_passenger_job(studies.train_forest, spark, folder)


def boosting_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test passengers with a boosted model tuned over a large hyperparameter grid."""
    return _run_passenger_job(studies.tune_boosting, spark, folder)


def boosting_penalty_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test passengers using a small boosted model with tuned leaf regularisation."""
    return _run_passenger_job(studies.tune_penalties, spark, folder)


def tree_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a tuned tree, a forest and three boosted models on the same preprocessed split."""
    return _run_passenger_job(studies.compare_tree_models, spark, folder)


def network_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test passengers with a small neural network."""
    return _run_passenger_job(studies.train_network, spark, folder)


def network_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate 40 random network architectures on a holdout set, then retrain and test the best."""
    return _run_passenger_job(studies.search_networks, spark, folder)
