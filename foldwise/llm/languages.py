"""Language identification with a nearest-centroid classifier.

Each text is encoded as a unit vector of hashed letter n-grams, weighted by TF-IDF. Spherical
k-means fits several centroids per language to cover its different scripts and registers. The
centroid with the highest cosine similarity determines the language. A text that is farther from
that centroid than nearly all of the centroid's training texts is rejected as an unknown language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_matrix
from foldwise.functions.values import column
from foldwise.llm.batches import broadcast_model, iter_text_slices, make_text_udf
from foldwise.llm.letters import extract_letters
from foldwise.llm.samples import stratified_sample
from foldwise.sources.saved import Saveable

UNDETERMINED = "und"
TEXTS_PER_SLICE = 64
LETTERS_PER_BLOCK = 1 << 18
DISTANCE_STEPS = 1000
KMEANS_ITERATIONS = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, rejected: boolean, centroid: int>"
)


@dataclass(frozen=True)
class NGrams:
    """Hashes n-grams of up to ``max_length`` letters or word boundaries to 2 ** ``bits`` buckets."""

    max_length: int = 3
    bits: int = 14

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """Return a row of n-gram counts for each full text, all zero if the text has no letters."""
        codes, bounds = extract_letters(texts)
        counts = np.zeros((len(texts), 1 << self.bits), np.float32)
        for row, start, end in zip(counts, bounds, bounds[1:]):
            for block_start in range(start, end, LETTERS_PER_BLOCK):
                block = codes[
                    block_start : min(
                        block_start + LETTERS_PER_BLOCK + self.max_length - 1, end
                    )
                ]
                row += np.bincount(
                    np.concatenate(list(self._columns(block))), minlength=len(row)
                )
        counts[:, 0] = (
            0  # Word-boundary unigrams hash to this bucket and carry no information.
        )
        return counts

    def _columns(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        hashes = codes * _HASH_MULTIPLIER
        for length in range(1, self.max_length + 1):
            yield hashes[:LETTERS_PER_BLOCK] >> (32 - self.bits)
            if length < self.max_length:
                hashes = (~hashes[:-1] + codes[length:]) * _HASH_MULTIPLIER

    def vectors(self, texts: list[bytes], idf: np.ndarray) -> np.ndarray:
        """Return L2-normalised TF-IDF vectors, using square-root term frequencies."""
        vectors = np.sqrt(self.counts(texts))
        vectors *= idf
        return _normalise_rows(vectors)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix)).clip(min=1e-20)[:, None]
    return matrix


def spherical_k_means(vectors: np.ndarray, k: int, min_members: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids. Drop clusters under ``min_members``, keeping at least one."""
    centroids = vectors[np.random.default_rng(0).permutation(len(vectors))[:k]]
    for _ in range(KMEANS_ITERATIONS):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        cluster_sizes = membership.sum(axis=1)
        membership = membership[cluster_sizes >= min(min_members, cluster_sizes.max())]
        centroids = _normalise_rows(membership.astype(vectors.dtype) @ vectors)
    return centroids


@dataclass(frozen=True)
class LanguageIdentifier(Saveable):
    """A nearest-centroid classifier with a language and maximum cosine distance per centroid."""

    ngrams: NGrams
    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
        ngrams: NGrams = NGrams(),
        centroids_per_language: int = 4,
        min_members: int = 20,
        coverage: float = 0.995,
        max_rows_per_language: int = 1000,
        max_bytes_per_language: int = 16 << 20,
    ) -> Self:
        """Train on the documents that have an id, a language and at least one letter.

        Document frequencies and radii are computed over all of them. Each radius covers the
        ``coverage`` fraction of the documents that its centroid classifies correctly. Only the
        clustering uses a sample, which is deduplicated by text and capped per language by both
        ``max_`` parameters.
        """
        examples = docs.select(
            column(id_column).alias("doc_id"),
            column(text_column).alias("text"),
            column(language_column).cast("string").alias("label"),
        ).dropna(subset=["doc_id", "label"])
        valid_examples = examples.filter(_has_letter(F.col("text")))
        idf = _compute_idf(valid_examples, ngrams)

        def fit_centroids(sample: pa.Table) -> pa.Table:
            batches = iter_text_slices(
                sample.sort_by("text")["text"].combine_chunks(), TEXTS_PER_SLICE
            )
            vectors = np.concatenate([ngrams.vectors(texts, idf) for texts in batches])
            lang_centroids = spherical_k_means(
                vectors, centroids_per_language, min_members
            )
            centroid_ids = np.arange(len(lang_centroids))
            return pa.table(
                [
                    sample["label"][: len(lang_centroids)],
                    centroid_ids,
                    list(lang_centroids),
                ],
                column_names,
            )

        column_names = ["label", "number", "centroid"]
        sample_limits = max_rows_per_language, max_bytes_per_language
        sample = stratified_sample(
            valid_examples.drop("label"), examples.drop("text"), *sample_limits
        )
        centroids_df = sample.groupBy("label").applyInArrow(
            fit_centroids, "label string, number bigint, centroid array<float>"
        )
        table = centroids_df.toArrow().sort_by(
            [("label", "ascending"), ("number", "ascending")]
        )
        centroids = to_matrix(table["centroid"], len(idf))
        model = cls(
            ngrams,
            idf,
            centroids,
            tuple(table["label"].to_pylist()),
            np.ones(len(table)),
        )
        return replace(model, radii=model._radii(valid_examples, coverage))

    def _radii(self, examples: DataFrame, coverage: float) -> np.ndarray:
        """Return the ``coverage`` quantile of each centroid's distances, rounded up to 3 decimals."""
        predictions = examples.select("label", self.identify(examples).alias("found"))
        correct_centroid = F.when(
            F.col("found.lang") == F.col("label"), F.col("found.centroid")
        )
        distance_bin = F.ceil((1 - F.col("found.score")) * DISTANCE_STEPS)
        histogram = np.zeros((len(self.centroids), DISTANCE_STEPS + 1))
        for centroid, bin_idx, n_texts in (
            predictions.groupBy(correct_centroid, distance_bin).count().collect()
        ):
            if centroid is not None:
                histogram[centroid, bin_idx] = n_texts
        cumulative = histogram.cumsum(axis=1)
        return (cumulative < coverage * cumulative[:, -1:]).sum(axis=1) / DISTANCE_STEPS

    def identify(self, docs: DataFrame, text_column: str = "text") -> Column:
        """Return a struct of ``lang``, cosine ``score``, ``rejected`` and ``centroid`` index.

        ``lang`` is the nearest language even if the text is rejected, with ties broken
        alphabetically. If the text is null or has no letters, or the model has no languages, the
        result is ``und`` with score 0 and is rejected.
        """
        text = column(text_column)
        fallback = F.struct(
            F.lit(UNDETERMINED), F.lit(0.0), F.lit(True), F.lit(None)
        ).cast(_PREDICTION_SCHEMA)
        if not self.languages:
            return fallback
        # Safe to broadcast: at most MAX_CLASSES languages, each with a few 64 KB centroids by default.
        model_params = self.ngrams, self.idf, self.centroids, self.languages, self.radii
        load_model = broadcast_model(
            docs.sparkSession, partial(_predict_languages, *model_params)
        )
        predict_udf = make_text_udf(load_model, _PREDICTION_SCHEMA, TEXTS_PER_SLICE)
        return F.when(_has_letter(text), predict_udf(text)).otherwise(fallback)


def _predict_languages(
    ngrams: NGrams,
    idf: np.ndarray,
    centroids: np.ndarray,
    languages: Sequence[str],
    radii: np.ndarray,
    texts: list[bytes],
) -> pa.StructArray:
    similarities = ngrams.vectors(texts, idf) @ centroids.T
    nearest = similarities.argmax(axis=1)
    scores = similarities.max(axis=1).clip(0, 1).astype(np.float64)
    fields = {
        "lang": pa.array(languages).take(nearest),
        "score": scores,
        "rejected": 1 - scores > radii[nearest],
        "centroid": nearest.astype(np.int32),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _compute_idf(examples: DataFrame, ngrams: NGrams) -> np.ndarray:
    """Compute smoothed IDF over all examples.

    Each task emits one document count per hash bucket, with its total document count under -1.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << ngrams.bits) + 1, np.int64)
        for batch in batches:
            counts[0] += len(batch)
            for texts in iter_text_slices(batch["text"], TEXTS_PER_SLICE):
                counts[1:] += (ngrams.counts(texts) > 0).sum(axis=0, dtype=np.int16)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices - 1, counts[nonzero_indices]], ["ngram", "n_texts"]
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_frequencies, "ngram bigint, n_texts bigint"
    )
    totals = (
        partial_counts.groupBy("ngram").agg(F.sum("n_texts").alias("n_texts")).toArrow()
    )
    counts = np.zeros((1 << ngrams.bits) + 1)
    counts[totals["ngram"].to_numpy()] = totals["n_texts"].to_numpy()
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)
