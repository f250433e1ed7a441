"""Adapter exposing MLlib's probabilistic classifiers through the ``Classifier`` interface."""

import dataclasses
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.values import feature_vector, is_complete
from foldwise.models.base import Classifier, Scorer, Settings
from foldwise.models.blocks import partition_count
from foldwise.session import materialize

_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "rawPredictionCol": "_raw",
    "probabilityCol": "_probability",
    "predictionCol": "_prediction",
}


def _with_params(estimator: Estimator, settings: Settings) -> Estimator:
    return estimator.copy(
        {estimator.getParam(name): value for name, value in settings.items()}
    )


@dataclass
class MLlibModel(Scorer):
    model: Transformer

    def _score(self, df: DataFrame) -> DataFrame:
        features_df = df.withColumn(
            "_features", array_to_vector(feature_vector(self.features))
        )
        score = F.when(
            is_complete(self.features), vector_to_array(F.col("_probability"))[1]
        )
        return (
            self.model.transform(features_df)
            .withColumn("score", score)
            .drop(*_COLUMN_PARAMS.values())
        )


@dataclass
class MLlibClassifier(Classifier):
    """An MLlib estimator fitted on named columns. Search grids use the estimator's param names."""

    estimator: Estimator

    def with_settings(self, settings: Settings) -> "MLlibClassifier":
        return dataclasses.replace(
            self, estimator=_with_params(self.estimator, settings)
        )

    def _fit(self, df: DataFrame) -> MLlibModel:
        # MLlib seeds its RNG per partition, so reproducibility needs fixed partitioning and order.
        n_partitions = partition_count(self._count_examples(df))
        partitioned_df = (
            self._examples(df)
            .repartition(n_partitions, "id")
            .sortWithinPartitions("id")
        )
        train_df = materialize(partitioned_df).select(
            array_to_vector(F.col("x")).alias("_features"),
            F.col("y").alias("_label", metadata={"ml_attr": {"type": "binary"}}),
        )
        return MLlibModel(
            self.features, _with_params(self.estimator, _COLUMN_PARAMS).fit(train_df)
        )
