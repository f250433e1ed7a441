"""Publish and load models and preprocessing pipelines, and use them to score new data."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.operators.explaining import Explainer
from foldwise.operators.stages import FittedChain
from foldwise.plans.outputs import job_outputs
from foldwise.plans.preparation import PASSENGERS, Recipe, Source
from foldwise.plans.presets import Columns
from foldwise.session import materialize, stored
from foldwise.sources.published import latest, publishing, list_versions


def publish_model(
    spark: SparkSession,
    source: Source,
    output: str,
    classifier: Callable[[Columns], Estimator],
    recipe: Recipe = PASSENGERS,
    with_explainer: bool = False,
) -> None:
    """Fit preprocessing and a classifier on the train set, and publish them as one ``model``."""
    with job_outputs(spark, output) as outputs:
        data = recipe.prepare(spark, source, outputs)
        model = classifier(data.columns).fit(data.train)
        outputs.keep(
            "model", FittedChain([("prepare", data.preparation), ("classify", model)])
        )
        if with_explainer:
            outputs.keep("explainer", Explainer.fit(data.train, data.features))


def load_model(spark: SparkSession, output: str) -> FittedChain:
    """Load the latest model published by a study or ``publish_model``. It accepts raw rows."""
    return FittedChain.load(f"{latest(spark, output)}/model")


def load_preparation(spark: SparkSession, output: str) -> FittedChain:
    """Load the latest pipeline published by ``set_up``. It does not need the training data."""
    return FittedChain.load(f"{latest(spark, output)}/preparation")


def explain_predictions(
    df: DataFrame, output: str, id_column: str, n_features: int = 3
) -> DataFrame:
    """Score raw rows with a published model and return the top contributing features for each.

    ``output`` must also contain an explainer. The result has ``n_features`` rows per ID, each with
    the ``condition`` met by the preprocessed value and its contribution (``weight``) to ``score``.
    """
    run_dir = latest(df.sparkSession, output)
    model = FittedChain.load(f"{run_dir}/model")
    explainer = Explainer.load(f"{run_dir}/explainer")
    prepared_df = model["prepare"].transform(
        materialize(df.dropDuplicates([id_column]))
    )
    explanations = explainer.explain(
        prepared_df, model["classify"], id_column, n_features=n_features
    )
    output_cols = [column(id_column), "place", "feature", "condition", "weight"]
    return explanations.select(*output_cols, F.col("model_score").alias("score"))


def score_new_rows(
    df: DataFrame,
    model: Transformer,
    table_path: str,
    id_column: str,
    passthrough_cols: Sequence[str] = (),
    rows_per_part: int = 500_000_000,
) -> DataFrame:
    """Incrementally update the predictions table at ``table_path`` and return the full table.

    Only IDs not already in the table are scored. They are hash-partitioned by ID into batches of
    about ``rows_per_part`` rows, and each batch is committed as soon as it completes. An
    interrupted run therefore loses at most one batch, and a rerun leaves each ID in the table
    exactly once.
    """
    spark = df.sparkSession
    pending_df = df.dropDuplicates([id_column])
    if list_versions(spark, table_path):
        pending_df = pending_df.join(
            read_predictions(spark, table_path), id_column, "left_anti"
        )
    pending_df = materialize(pending_df)
    n_batches = math.ceil(pending_df.count() / rows_per_part)
    batches = [pending_df]
    if n_batches > 1:
        batched_df = pending_df.withColumn(
            "part_no", F.pmod(F.xxhash64(column(id_column)), F.lit(n_batches))
        )
        batched_df = stored(batched_df, "waiting", one_folder_per=["part_no"])
        batches = [
            batched_df.filter(F.col("part_no") == i).drop("part_no")
            for i in range(n_batches)
        ]
    output_cols = [id_column, *passthrough_cols, "score", "prediction"]
    for batch_df in batches:
        with publishing(spark, table_path) as batch_dir:
            model.transform(batch_df).select(*map(column, output_cols)).write.parquet(
                batch_dir
            )
    return read_predictions(spark, table_path)


def read_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all batches committed by ``score_new_rows``."""
    return spark.read.parquet(*list_versions(spark, table_path).values())
