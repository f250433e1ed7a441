"""Queries that evaluate previously trained models from their logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.values import decide, is_finite
from foldwise.operators import metrics
from foldwise.operators.summaries import describe_groups
from foldwise.plans.reports import report_thresholds
from foldwise.queries import sql_parts as sql
from foldwise.session import materialize_by_input_size, new_scratch_path
from foldwise.sources.tables import read_scores, read_table

MODEL_KEY = ["model_name"]
_VALID_SCORES_SQL = f"(FROM model_scores WHERE {sql.VALID_SCORE_FILTER})"


def _read_score_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each logged score to binary predictions, using strict and inclusive thresholds."""
    score = F.col("score")
    return read_scores(spark, folder, "score").select(
        "score_id",
        decide(score, 0.5).alias("above_half"),
        decide(score, 0.5, inclusive=True).alias("from_half"),
        decide(score, 0.2).alias("above_fifth"),
    )


APPLY_THRESHOLD_SQL = f"""
SELECT score_id, (value > 0.5)::INT AS above_half, (value >= 0.5)::INT AS from_half,
    (value > 0.2)::INT AS above_fifth
FROM (SELECT score_id, if(isnan(score), NULL, score) AS value FROM {sql.DISTINCT_SCORES})"""


def accuracy_against_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy at two thresholds against the ground-truth survival labels."""
    scores = read_scores(spark, folder, "model_name", "passenger_id", "score")
    outcomes = read_table(spark, folder, "passengers").withColumnRenamed(
        "survived", "label"
    )
    accuracy = metrics.accuracy_by_outcomes(
        scores, outcomes, "passenger_id", MODEL_KEY, (0.2, 0.5)
    )
    return materialize_by_input_size(_read_score_log(spark, folder).count(), accuracy)


ACCURACY_AGAINST_OUTCOMES_SQL = f"""
WITH judged AS (
    SELECT model_name, threshold,
        if(isfinite(score) AND survived IN (0, 1), (score > threshold)::INT = survived, NULL) AS hit
    FROM {sql.DISTINCT_SCORES} LEFT JOIN passengers USING (passenger_id),
        (SELECT unnest([0.2, 0.5])::DOUBLE AS threshold))
SELECT model_name, threshold, count(hit) AS n_judged, count(*) - count(hit) AS n_skipped,
    avg(hit::INT) AS accuracy
FROM judged GROUP BY ALL"""


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix counts, precision, recall and F1."""
    return metrics.compute_confusion_metrics(
        _read_score_log(spark, folder), MODEL_KEY
    ).drop("accuracy")


PRECISION_RECALL_F1_SQL = f"""
SELECT model_name, count(*) FILTER (score > 0.5 AND label = 1) AS tp,
    count(*) FILTER (score > 0.5 AND label = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
    count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM {_VALID_SCORES_SQL} GROUP BY model_name"""


def threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's metrics at 21 thresholds, and also write one CSV file per model."""
    return report_thresholds(
        _read_score_log(spark, folder), new_scratch_path(spark, "thresholds")
    )


THRESHOLD_TABLE_SQL = f"""
SELECT * EXCLUDE (tp, fp, fn, tn) FROM {sql.threshold_rates(_VALID_SCORES_SQL, "model_name,")}"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(_read_score_log(spark, folder), MODEL_KEY)


ROC_AUC_SQL = f"""
SELECT group_key AS model_name, n_positive, n_negative, auc
FROM {sql.auc(_VALID_SCORES_SQL, "model_name")}"""


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's area under the ROC curve in a single scan."""
    return metrics.estimated_roc_auc(_read_score_log(spark, folder), MODEL_KEY)


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's mean binary cross-entropy."""
    return metrics.log_loss(_read_score_log(spark, folder), MODEL_KEY)


LOG_LOSS_SQL = f"""
SELECT model_name, count(*) AS n_rows, avg({sql.CROSS_ENTROPY}) AS log_loss
FROM {_VALID_SCORES_SQL} GROUP BY model_name"""


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all models by AUC, best F1 and best accuracy."""
    scores = read_scores(spark, folder, "model_name", "label", "score")
    return metrics.build_scorecard(scores, "model_name")


MODEL_SCORECARD_SQL = f"""
WITH scored AS MATERIALIZED (FROM {sql.DISTINCT_SCORES} WHERE {sql.VALID_SCORE_FILTER}),
best AS (SELECT model_name, max(f1) AS best_f1,
    first(threshold ORDER BY f1 DESC, threshold) AS f1_threshold, max(accuracy) AS best_accuracy,
    first(threshold ORDER BY accuracy DESC, threshold) AS accuracy_threshold
    FROM {sql.threshold_rates("scored", "model_name,")} GROUP BY model_name)
SELECT model_name, n_positive + n_negative AS n_rows, auc, best.* EXCLUDE (model_name),
    (row_number() OVER (ORDER BY round(auc, 9) DESC NULLS LAST, model_name))::INT AS place
FROM best JOIN {sql.auc("scored", "model_name")} ON model_name = group_key"""


def approx_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each model's scores, with approximate quartiles."""
    return describe_groups(
        _read_score_log(spark, folder).filter(is_finite("score")), "score", MODEL_KEY
    )
