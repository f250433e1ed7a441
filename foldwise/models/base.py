"""Base classes and shared utilities for binary classifiers."""

import dataclasses
import logging
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_matrix
from foldwise.functions.checks import require_numeric
from foldwise.functions.values import (
    column,
    decide,
    feature_vector,
    is_complete,
    is_binary_label,
)
from foldwise.operators.stages import Learner, Stage
from foldwise.session import run_concurrently, create_local_dataframe

log = logging.getLogger(__name__)

FOLD_SCORES_SCHEMA = "candidate int, fold_no int, label int, score double"
VALIDATION_ERRORS = ValueError, IllegalArgumentException
"""Exceptions a classifier raises for invalid settings or training data."""

Settings = dict[str, object]


class Folds(NamedTuple):
    """Labelled rows for cross-validation, with a ``fold_no`` from 0 to ``n_folds`` - 1."""

    rows: DataFrame
    n_rows: int
    n_folds: int


@dataclass
class Scorer(Stage):
    """A fitted classifier that adds ``score`` (the probability of class 1) and a 0/1 ``prediction``.

    Features are resolved by column name. Rows with a missing feature get null outputs.
    """

    features: Sequence[str]

    @abstractmethod
    def _score(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` column."""

    def _prediction(self) -> Column:
        return decide(F.col("score"))

    def _transform(self, df: DataFrame) -> DataFrame:
        require_numeric(df, self.features, type(self).__name__)
        return self._score(df).withColumn("prediction", self._prediction())


def predict_in_batches(
    predict: Callable[[np.ndarray], np.ndarray], features: Sequence[str]
) -> Column:
    """Apply ``predict`` to each Arrow batch's feature matrix. ``predict`` must not capture a stage."""
    n_features = len(features)

    @F.arrow_udf("double")
    def predict_batch(vectors: pa.Array) -> pa.Array:
        x = to_matrix(vectors, n_features)
        predictions = predict(np.nan_to_num(x)).astype(float)
        return pa.array(predictions, mask=np.isnan(x).any(axis=1))

    # Mark the UDF nondeterministic so that a downstream filter does not re-evaluate the model.
    return predict_batch.asNondeterministic()(feature_vector(features))


@dataclass
class Classifier(Learner):
    """Base estimator for a 0/1 ``label`` and numeric ``features`` with no missing values.

    ``id_column`` must hold unique integers. It determines tie-breaking and random sampling, so
    neither depends on partitioning or row order.
    """

    features: Sequence[str]
    label: str
    id_column: str

    SHARED_SETTINGS: ClassVar[frozenset[str]] = frozenset()
    """Candidates that differ only in these settings are cross-validated by ``_shared_fold_scores``."""

    def with_settings(self, settings: Settings) -> "Classifier":
        return dataclasses.replace(self, **settings)

    def effective(self, settings: Settings) -> Settings:
        """Normalize settings so that candidates producing the same model compare equal."""
        return settings

    def fit_each(
        self, df: DataFrame, candidates: Sequence[Settings]
    ) -> list[Transformer]:
        """Fit one model per candidate on the same training data."""
        estimators = map(self.with_settings, candidates)
        return run_concurrently(
            df.sparkSession, lambda estimator: estimator.fit(df), estimators
        )

    def fold_scores(self, folds: Folds, candidates: Sequence[Settings]) -> DataFrame:
        """Compute out-of-fold scores for each candidate.

        Returns (candidate, fold_no, label, score). Fits that raise a validation error are skipped.
        """
        if all(
            settings and settings.keys() <= self.SHARED_SETTINGS
            for settings in candidates
        ):
            examples = folds._replace(rows=self._examples(folds.rows, "fold_no"))
            return self._shared_fold_scores(
                examples, [*map(self.with_settings, candidates)]
            )

        def score_fold(task: tuple[int, int]) -> DataFrame | None:
            candidate_index, fold_no = task
            try:
                classifier = self.with_settings(candidates[candidate_index])
                model = classifier.fit(folds.rows.filter(f"fold_no != {fold_no}"))
            except VALIDATION_ERRORS as error:
                log.warning("cannot fit %s: %s", candidates[candidate_index], error)
                return None
            return model.transform(folds.rows.filter(f"fold_no = {fold_no}")).select(
                F.lit(candidate_index),
                "fold_no",
                column(self.label).cast("int"),
                "score",
            )

        spark = folds.rows.sparkSession
        tasks = product(range(len(candidates)), range(folds.n_folds))
        score_dfs = [
            df for df in run_concurrently(spark, score_fold, tasks) if df is not None
        ]
        return reduce(
            DataFrame.union,
            score_dfs,
            create_local_dataframe(spark, [], FOLD_SCORES_SCHEMA),
        )

    def _shared_fold_scores(
        self, folds: Folds, estimators: Sequence["Classifier"]
    ) -> DataFrame:
        """Compute ``fold_scores`` on the output of ``_examples``, sharing scans across all fits."""
        raise NotImplementedError

    def _examples(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select ``id``, the feature vector ``x``, the label ``y`` and any ``extra_columns``."""
        require_numeric(
            df, [*self.features, self.label, self.id_column], type(self).__name__
        )
        return df.select(
            column(self.id_column).cast("bigint").alias("id"),
            feature_vector(self.features).alias("x"),
            column(self.label).cast("double").alias("y"),
            *extra_columns,
        )

    def _count_examples(self, df: DataFrame) -> int:
        """Validate the training data and return its row count."""
        name = type(self).__name__
        require_numeric(df, [*self.features, self.label], name)
        if not self.features:
            raise ValueError(f"{name}: there are no features to learn from")
        valid_count = F.count_if(
            is_complete(self.features) & is_binary_label(self.label)
        )
        n_rows, n_valid = df.agg(F.count("*"), valid_count).first()
        if n_valid < n_rows:
            raise ValueError(
                f"{name}: {n_rows - n_valid} rows lack a feature or a 0/1 label"
            )
        if not n_rows:
            raise ValueError(f"{name}: there are no rows to learn from")
        return n_rows
