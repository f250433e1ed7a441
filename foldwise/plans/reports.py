"""Classification threshold reports for multiple models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.models.base import Classifier
from foldwise.operators.metrics import RATES, THRESHOLDS, threshold_table
from foldwise.session import run_concurrently, materialize, get_parallelism
from foldwise.sources.csv_files import export_csv
from foldwise.tuning.comparing import side_by_side


def _safe_folder_name(name: Column) -> Column:
    """Return a filesystem-safe directory name, with a hash suffix to avoid collisions."""
    slug = F.substring(F.regexp_replace(name, r"\W+", "_"), 1, 60)
    return F.concat_ws("-", slug, F.substring(F.md5(name), 1, 16))


def report_thresholds(
    scored_df: DataFrame, output: str, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Publish one threshold CSV per ``model_name``, replacing any previous reports."""
    metrics_df = threshold_table(scored_df, ["model_name"], thresholds)
    metrics_df = materialize(metrics_df.select("model_name", "threshold", *RATES))
    report_df = metrics_df.withColumn("model", _safe_folder_name(F.col("model_name")))
    partitioned_df = report_df.repartition(
        get_parallelism(scored_df.sparkSession), "model"
    )
    export_csv(
        partitioned_df.sortWithinPartitions("model", "threshold"), output, ["model"]
    )
    return metrics_df


def train_and_report(
    classifiers: Mapping[str, Classifier],
    train: DataFrame,
    test: DataFrame,
    output: str,
) -> DataFrame:
    """Concurrently fit classifiers that share a label and report test set metrics by threshold."""
    (label,) = {classifier.label for classifier in classifiers.values()}
    models = run_concurrently(
        train.sparkSession, lambda clf: clf.fit(train), classifiers.values()
    )
    return report_thresholds(
        side_by_side(dict(zip(classifiers, models)), test, label), output
    )
