"""Streaming jobs that monitor models and their input data.

These jobs use no watermark, so late rows are always counted and duplicates are detected however
late they arrive. The trade-off is one entry per ID in Spark's state store.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.values import column
from foldwise.operators import metrics
from foldwise.operators.joins import LookupTable
from foldwise.operators.mapping import Keys, unpivot_column_values, build_key_table
from foldwise.session import materialize
from foldwise.streaming.jobs import AggregatingJob, utc_day


def _deduplicate_scores(stream_df: DataFrame, *extra_cols: Column) -> DataFrame:
    scores_df = metrics.filter_valid_scores(stream_df).select(
        "score_id", "model_name", "label", "score", *extra_cols
    )
    return scores_df.dropDuplicates(["score_id"])


@dataclass
class ThresholdMonitor(AggregatingJob):
    """Maintains per-threshold metrics for each model from a stream of logged scores."""

    thresholds: Sequence[float] = metrics.THRESHOLDS

    SCHEMA = "model_name string, bin int, positives bigint, negatives bigint"
    KEYS = ("model_name", "bin")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return metrics.count_by_threshold_bin(
            _deduplicate_scores(stream_df), ["model_name"], self.thresholds
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return metrics.thresholds_from_bins(
            self.table.read(spark), ["model_name"], self.thresholds
        )


class DailyMetrics(AggregatingJob):
    """Tracks accuracy, F1 and log loss per model and UTC day. Late rows update their event date."""

    SCHEMA = (
        "model_name string, score_day date, n_rows bigint, accuracy double, f1 double, "
        "log_loss double"
    )
    KEYS = ("model_name", "score_day")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            _deduplicate_scores(
                stream_df, utc_day(stream_df, "scored_at").alias("score_day")
            )
            .groupBy(*self.KEYS)
            .agg(
                F.count("*").alias("n_rows"),
                F.avg(metrics.cross_entropy()).alias("log_loss"),
                *metrics.confusion_counts(),
            )
            .withColumns(metrics.classification_rates())
            .select(*self.KEYS, "n_rows", "accuracy", "f1", "log_loss")
        )


@dataclass
class UnknownValueMonitor(AggregatingJob):
    """Counts the values in incoming requests that are not among their column's ``known`` keys."""

    known: Mapping[str, Keys]

    SCHEMA = "column_name string, item string, n_requests bigint, first_day date"
    KEYS = ("column_name", "item")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        day = utc_day(stream_df, "sent_at").alias("day")
        requests_df = stream_df.select("request_id", day, *map(column, self.known))
        return (
            unpivot_column_values(
                requests_df.dropDuplicates(["request_id"]), self.known, "day"
            )
            .groupBy(*self.KEYS)
            .agg(F.count("*").alias("n_requests"), F.min("day").alias("first_day"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._known_items.attach(batch_df, "left_anti"), batch_id)

    @cached_property
    def _known_items(self) -> LookupTable:
        known_df = build_key_table(
            SparkSession.active(), self.known, dict.fromkeys(self.known, "string")
        )
        return LookupTable.of(materialize(known_df.distinct()), self.KEYS)
