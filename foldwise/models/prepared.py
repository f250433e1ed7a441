"""A preprocessing stage and a classifier fitted as a single pipeline."""

from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from foldwise.models.base import Classifier, Settings
from foldwise.operators.stages import Chain, FittedChain


@dataclass
class WithPreparation(Classifier):
    """A classifier that preprocesses its raw input.

    During hyperparameter search, preprocessing is refitted for each fold to prevent target leakage
    into the held-out rows through an encoding. This costs one preprocessing run per fit.
    """

    preparation: Estimator
    classifier: Classifier

    @classmethod
    def of(cls, preparation: Estimator, classifier: Classifier) -> "WithPreparation":
        columns = classifier.features, classifier.label, classifier.id_column
        return cls(*columns, preparation, classifier)

    def with_settings(self, settings: Settings) -> "WithPreparation":
        return replace(self, classifier=self.classifier.with_settings(settings))

    def _fit(self, df: DataFrame) -> FittedChain:
        return Chain(
            [("prepare", self.preparation), ("classify", self.classifier)]
        ).fit(df)
