"""Successive halving (Jamieson and Talwalkar, 2016).

All candidates are cross-validated on a small sample. Each round, the best advance to a larger
sample, and the final best candidate is refitted on all rows.
"""

import json
import logging
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.checks import require_choice, require_numeric
from foldwise.functions.values import TIE_DECIMALS, column, finite, is_binary_label
from foldwise.models.base import VALIDATION_ERRORS, Classifier, Folds, Settings
from foldwise.operators import metrics
from foldwise.operators.splits import (
    build_sample_predicate,
    count_labels,
    allocate_label_quotas,
    stratified_folds,
)
from foldwise.session import create_local_dataframe, materialize
from foldwise.tuning.logs import FitLog, FoldScores

log = logging.getLogger(__name__)

FIT_KEY = ["candidate", "fold_no"]
METRICS = ("roc_auc", "neg_log_loss", *metrics.RATES)
MIN_ROWS_PER_FOLD = 4

Metric = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Aggregates predictions to the grouping columns and one metric column, where higher is better."""


def parameter_grid(grid: Mapping[str, Iterable]) -> list[Settings]:
    """Return every parameter combination, with the last parameter varying fastest."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def serialize_params(settings: Settings) -> str:
    return json.dumps(settings, sort_keys=True, default=str)


class Trial(NamedTuple):
    """One candidate's result in one round. The mean is None unless every fold has a score."""

    round_no: int
    n_resources: int
    settings: Settings
    mean_test_score: float | None
    place: int


@dataclass
class SearchResult:
    """The trials ordered by round and rank, and the best candidate refitted on all rows.

    If the table is too small for any trial, the grid's first candidate is used as a fallback.
    """

    trials: list[Trial]
    best_settings: Settings
    model: Transformer

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the trials as a DataFrame, with each candidate as JSON in ``params``."""
        trials_df = create_local_dataframe(
            spark,
            [
                trial._replace(settings=serialize_params(trial.settings))
                for trial in self.trials
            ],
            "round_no int, n_resources bigint, params string, mean_test_score double, place int",
        )
        last_round = self.trials[-1].round_no if self.trials else 0
        return trials_df.withColumn(
            "is_winner", F.expr(f"round_no = {last_round} AND place = 1")
        )


@dataclass
class HalvingSearch:
    """Keep the best 1 / ``factor`` of the candidates while the sample grows ``factor``-fold.

    If ``start_rows`` is None, it is chosen so that the last sample holds nearly all rows. Samples
    are stratified and nested. Ties are broken by grid order, and candidates that cannot be fitted
    rank last.
    """

    classifier: Classifier
    grid: Mapping[str, Iterable]
    factor: int = 2
    start_rows: int | None = None
    metric: str | Metric = "roc_auc"
    n_folds: int = 5
    seed: int = 1234

    def __post_init__(self) -> None:
        if self.factor < 2:
            raise ValueError(
                f"HalvingSearch: factor must be at least 2, not {self.factor}"
            )
        if not callable(self.metric):
            require_choice(self.metric, METRICS, "HalvingSearch: metric")

    def sample_sizes(self, n_candidates: int, n_rows: int) -> list[int]:
        scales = [1]
        while scales[-1] * self.factor <= n_candidates:
            scales.append(scales[-1] * self.factor)
        start = self.start_rows or max(
            MIN_ROWS_PER_FOLD * self.n_folds, n_rows // scales[-1]
        )
        return [start * scale for scale in scales if start * scale <= n_rows]

    def run(self, df: DataFrame, fit_log: FitLog | None = None) -> SearchResult:
        """Run the search on labelled rows. With a ``fit_log``, a rerun skips completed rounds."""
        require_numeric(df, [self.classifier.label], "HalvingSearch")
        spark = df.sparkSession
        labelled_df = df.filter(is_binary_label(self.classifier.label))
        *label_counts, _ = count_labels(labelled_df, self.classifier.label)
        candidates = parameter_grid(self.grid)
        sample_sizes = self.sample_sizes(len(candidates), sum(label_counts))
        folds_df = self._deal(labelled_df, label_counts, max(sample_sizes, default=0))

        trials, remaining = [], range(len(candidates))
        for round_no, n_rows in enumerate(sample_sizes):
            scores = fit_log.read(spark, round_no) if fit_log else None
            if scores is None:
                folds = self._sample(folds_df, label_counts, n_rows)
                scores = self._cross_validate(
                    folds, [candidates[idx] for idx in remaining]
                )
                if fit_log:
                    fit_log.write(spark, round_no, n_rows, scores)
            means = {
                idx: _mean_score(scores[serialize_params(candidates[idx])])
                for idx in remaining
            }
            ranked = sorted(
                remaining, key=lambda idx: (_score_sort_key(means[idx]), idx)
            )
            for rank, idx in enumerate(ranked, start=1):
                trials.append(
                    Trial(round_no, n_rows, candidates[idx], means[idx], rank)
                )
            remaining = ranked[: math.ceil(len(ranked) / self.factor)]
            log.info(
                "%d rows: %s is best of %d", n_rows, candidates[ranked[0]], len(ranked)
            )
        best = candidates[remaining[0]]
        return SearchResult(
            trials, best, self.classifier.with_settings(best).fit(labelled_df)
        )

    def _deal(
        self, labelled_df: DataFrame, label_counts: Sequence[int], n_rows: int
    ) -> DataFrame:
        """Draw the largest sample and assign folds. ``_place`` defines the smaller samples."""
        split_args = self.classifier.label, self.classifier.id_column, self.seed
        quotas = allocate_label_quotas(n_rows, label_counts)
        sample_df = labelled_df.filter(
            build_sample_predicate(labelled_df, *split_args, label_counts, quotas)
        )
        return materialize(
            stratified_folds(sample_df, *split_args, self.n_folds, position="_place")
        )

    def _sample(
        self, folds_df: DataFrame, label_counts: Sequence[int], n_rows: int
    ) -> Folds:
        n_negative, n_positive = allocate_label_quotas(n_rows, label_counts)
        quota = F.when(column(self.classifier.label) == 0, n_negative).otherwise(
            n_positive
        )
        return Folds(
            folds_df.filter(F.col("_place") <= quota).drop("_place"),
            n_rows,
            self.n_folds,
        )

    def _cross_validate(
        self, folds: Folds, candidates: Sequence[Settings]
    ) -> FoldScores:
        """Score every candidate on every fold, deduplicating fits by effective settings."""
        effective = [self.classifier.effective(settings) for settings in candidates]
        keys = [serialize_params(settings) for settings in effective]
        distinct = dict(zip(keys, effective))
        scores = {key: [None] * self.n_folds for key in distinct}
        if valid_keys := [
            key for key, settings in distinct.items() if self._is_valid(settings)
        ]:
            scored_df = self.classifier.fold_scores(
                folds, [distinct[key] for key in valid_keys]
            )
            metric_df = self._rate(scored_df, folds.n_rows).toDF(*FIT_KEY, "rating")
            for fit in (
                metric_df.withColumn("rating", finite("rating")).toArrow().to_pylist()
            ):
                scores[valid_keys[fit["candidate"]]][fit["fold_no"]] = fit["rating"]
        return {
            serialize_params(settings): scores[key]
            for settings, key in zip(candidates, keys)
        }

    def _is_valid(self, settings: Settings) -> bool:
        try:
            self.classifier.with_settings(settings)
        except VALIDATION_ERRORS as exc:
            log.warning("cannot fit %s: %s", settings, exc)
            return False
        return True

    def _rate(self, scored_df: DataFrame, n_rows: int) -> DataFrame:
        if callable(self.metric):
            return self.metric(scored_df, FIT_KEY)
        if self.metric == "roc_auc":
            return metrics.roc_auc(scored_df, FIT_KEY, group_rows=n_rows).select(
                *FIT_KEY, "auc"
            )
        if self.metric == "neg_log_loss":
            return metrics.log_loss(scored_df, FIT_KEY).select(
                *FIT_KEY, -F.col("log_loss")
            )
        return metrics.compute_confusion_metrics(scored_df, FIT_KEY).select(
            *FIT_KEY, self.metric
        )


def _mean_score(fold_scores: Sequence[float | None]) -> float | None:
    return None if None in fold_scores else sum(fold_scores) / len(fold_scores)


def _score_sort_key(mean: float | None) -> float:
    """Return a key that sorts mean scores in descending order, with None last."""
    return math.inf if mean is None else -round(mean, TIE_DECIMALS)
