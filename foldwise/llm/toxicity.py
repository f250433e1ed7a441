"""Toxicity filtering with a CNN text classifier and per-language thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.values import column, is_binary_label
from foldwise.llm.batches import iter_text_slices, make_text_udf
from foldwise.llm.bloom import bloom_semi_join
from foldwise.llm.convolution import (
    CnnSettings,
    CompressedCnn,
    TextCnn,
    get_embedding_indices,
)
from foldwise.llm.samples import MAX_CLASSES, stratified_sample
from foldwise.operators.joins import LookupTable
from foldwise.session import materialize
from foldwise.sources.saved import Saveable

DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 100


def fit_classifier(
    sample: DataFrame, settings: CnnSettings = CnnSettings()
) -> CompressedCnn:
    """Train on the output of ``stratified_sample`` in a single task, collecting only the weights."""

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("label", "ascending"), ("text", "ascending")])
        batches = iter_text_slices(table["text"].combine_chunks())
        encoded_texts = [
            indices
            for batch in batches
            for indices in get_embedding_indices(batch, settings)
        ]
        compressed = CompressedCnn.of(
            TextCnn.fit(encoded_texts, table["label"].to_numpy(), settings)
        )
        return pa.table({"archive": [compressed.archive.tobytes()]})

    single_group = sample.withColumn("model", F.lit(0)).groupBy("model")
    model_rows = single_group.applyInArrow(train, "archive binary").collect()
    if not model_rows:
        return CompressedCnn.of(TextCnn.fit([], np.zeros(0, int), settings))
    return CompressedCnn(settings, np.frombuffer(model_rows[0].archive, np.uint8))


def toxicity_score(text: Column, classifier: CompressedCnn) -> Column:
    """Return the probability that a text is toxic, using all of its words and no other input.

    Null or empty text gets the same score as text with no informative words.
    """
    return make_text_udf(
        lambda: partial(_score_texts, classifier.unpacked()), "double"
    )(text)


def _score_texts(classifier: TextCnn, texts: list[bytes]) -> pa.Array:
    return pa.array(classifier.scores(texts))


@dataclass(frozen=True)
class Thresholds:
    """Inclusive rejection thresholds by language. Unlisted and null languages use the default."""

    by_language: Mapping[str, float] = field(default_factory=dict)
    default: float = DEFAULT_THRESHOLD

    @classmethod
    def calibrate(
        cls,
        scored: DataFrame,
        default: float = DEFAULT_THRESHOLD,
        min_examples: int = 10,
    ) -> Self:
        """Select each language's threshold, in steps of 0.01, to maximize F1 over all of its rows.

        ``scored`` must have ``lang``, ``score`` and ``label`` columns. Ties go to the threshold
        closest to the default, then to the higher one. Languages with fewer than ``min_examples``
        rows of either label use the default.
        """
        score_bucket = (
            F.floor(F.col("score") * THRESHOLD_STEPS).cast("int").alias("step")
        )
        counts = (
            scored.filter(F.col("lang").isNotNull())
            .groupBy("lang", "label", score_bucket)
            .count()
        )
        candidates = counts.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS)))
        )

        def count_where(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("count")).otherwise(0))

        toxic = F.col("label") == 1
        rejected = F.col("step") >= F.col("cut")
        metrics = candidates.groupBy(
            "lang", (F.col("cut") / THRESHOLD_STEPS).alias("threshold")
        ).agg(
            F.try_divide(
                2 * count_where(toxic & rejected),
                count_where(toxic) + count_where(rejected),
            ).alias("f1"),
            F.least(count_where(toxic), count_where(~toxic)).alias("n_examples"),
        )
        distance_to_default = F.round(F.abs(F.col("threshold") - default), 9)
        window = Window.partitionBy("lang").orderBy(
            F.desc("f1"), distance_to_default, F.desc("threshold")
        )
        ranked = metrics.filter(F.col("n_examples") >= min_examples).withColumn(
            "place", F.row_number().over(window)
        )
        best = ranked.filter("place = 1").select("lang", "threshold").orderBy("lang")
        by_language = dict(best.limit(MAX_CLASSES + 1).collect())
        if len(by_language) > MAX_CLASSES:
            raise ValueError(f"cannot calibrate more than {MAX_CLASSES} languages")
        return cls(by_language, default)

    def of(self, language: Column) -> Column:
        map_args = [F.lit(item) for pair in self.by_language.items() for item in pair]
        threshold_map = F.create_map(*map_args).cast("map<string, double>")
        return F.coalesce(threshold_map[language.cast("string")], F.lit(self.default))


@dataclass(frozen=True)
class ToxicityFilter(Saveable):
    """A toxicity classifier and its thresholds. Rows are scored independently, without a shuffle."""

    classifier: CompressedCnn
    thresholds: Thresholds

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
        label_column: str = "toxic",
        calibration_fraction: float = 0.2,
        max_rows_per_label: int = 3000,
        max_bytes_per_label: int = 16 << 20,
        settings: CnnSettings = CnnSettings(),
    ) -> Self:
        """Fit the classifier and calibrate thresholds on documents that have a row in ``labels``.

        The training sample is capped by both ``max_`` parameters and always excludes a
        ``calibration_fraction`` of the ids. Thresholds are calibrated on every labelled document
        whose text is not in that sample.

        Non-binary labels and labels for null or unknown ids are ignored. An id with conflicting
        labels is treated as toxic. A filter trained without toxic examples rejects nothing.
        """
        texts = docs.select(
            column(id_column), column(text_column), column(language_column)
        )
        texts = texts.toDF("doc_id", "text", "lang")
        valid_labels = materialize(
            labels.filter(is_binary_label(label_column))
            .groupBy(column(id_column).alias("doc_id"))
            .agg(F.max(column(label_column)).cast("int").alias("label"))
            .withColumn(
                "doc_id", F.col("doc_id").try_cast(texts.schema["doc_id"].dataType)
            )
            .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        is_calibration = (
            F.xxhash64(F.lit("calibration"), "doc_id") / 2.0**64 + 0.5
            < calibration_fraction
        )
        sample_limits = max_rows_per_label, max_bytes_per_label
        sample = stratified_sample(
            texts, valid_labels.filter(~is_calibration), *sample_limits
        )
        classifier = fit_classifier(sample, settings)

        training_hashes = F.broadcast(
            sample.select(F.xxhash64("text").alias("text_hash"))
        )
        held_out = bloom_semi_join(texts, valid_labels, "xxhash64(doc_id)").join(
            training_hashes, F.xxhash64("text") == F.col("text_hash"), "left_anti"
        )
        scored = held_out.withColumn(
            "score", toxicity_score(F.col("text"), classifier)
        ).drop("text")
        labelled = LookupTable.of(valid_labels, ["doc_id"]).attach(
            materialize(scored), "inner"
        )
        return cls(classifier, Thresholds.calibrate(labelled))

    def judge(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
    ) -> DataFrame:
        """Return ``doc_id``, ``score``, ``threshold`` and ``rejected`` per row, including duplicates."""
        return docs.select(
            column(id_column).alias("doc_id"),
            toxicity_score(column(text_column), self.classifier).alias("score"),
            self.thresholds.of(column(language_column)).alias("threshold"),
        ).withColumn("rejected", F.expr("score >= threshold"))

    def clean(
        self, docs: DataFrame, text_column: str = "text", language_column: str = "lang"
    ) -> DataFrame:
        """Return the documents that score below their language's threshold."""
        score = toxicity_score(column(text_column), self.classifier)
        return docs.filter(score < self.thresholds.of(column(language_column)))
