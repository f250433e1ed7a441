"""A small convolutional text classifier in NumPy (Kim 2014).

A word's embedding is the sum of hashed embeddings for the word, its prefixes and its suffix, so
unseen inflections share weights with their stem. Filters of several widths are convolved with the
embeddings, k-max pooling keeps each filter's top activations over the whole text (Kalchbrenner et
al. 2014), and a logistic output layer scores them. Keeping more than one activation lets the model
distinguish a single ambiguous word from several.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from foldwise.functions.arrays import logistic, splitmix64_hash
from foldwise.llm.batches import sizes_to_offsets
from foldwise.llm.letters import extract_letters

PREFIX_LENGTHS = (4, 5, 6, 7)
SUFFIX_LENGTH = 6
WORDS_PER_BLOCK = 1 << 14
PRIOR_TEXTS = 40
EMBEDDING_QUANTIZATION_STEP = 1 / 128
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    bucket_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks_per_filter: int = 3
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.2
    seed: int = 0


def _hash_embedding_indices(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int
) -> np.ndarray:
    """Map consecutive words to embedding indices by polynomial hashing. Index 0 is for padding."""
    codes, starts, ends = (
        codes[starts[0] : ends[-1]],
        starts - starts[0],
        ends - starts[0],
    )
    powers, inverse_powers = (
        np.cumprod(np.full(len(codes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    spans = [
        (starts, ends),
        (np.maximum(ends - SUFFIX_LENGTH, starts), ends),
        *((starts, np.minimum(starts + length, ends)) for length in PREFIX_LENGTHS),
    ]
    indices = np.empty((len(starts), len(spans)), np.int32)
    for span_idx, (start, end) in enumerate(spans):
        hashes = (
            (prefix_sums[end] - prefix_sums[start])
            * inverse_powers[start]
            * (splitmix64_hash(span_idx) | np.uint64(1))
        )
        indices[:, span_idx] = np.maximum(hashes >> np.uint64(64 - bits), 1)
    return indices


def get_embedding_indices(
    texts: list[bytes], settings: CnnSettings
) -> list[np.ndarray]:
    """Return a matrix of embedding indices for each text, with one row per word."""
    codes, bounds = extract_letters(texts)
    word_boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    indices = np.empty((len(starts), len(PREFIX_LENGTHS) + 2), np.int32)
    for block_start in range(0, len(starts), WORDS_PER_BLOCK):
        block = slice(block_start, block_start + WORDS_PER_BLOCK)
        indices[block] = _hash_embedding_indices(
            codes, starts[block], ends[block], settings.bucket_bits
        )
    return np.split(indices, np.searchsorted(starts, bounds[1:-1]))


@dataclass
class TextCnn:
    """A binary CNN text classifier and its weights.

    ``kernels`` has shape (taps, filters, dimensions), with narrow filters zero-padded.
    ``weights`` has shape (peaks, filters), with the highest peak first.
    """

    settings: CnnSettings
    embeddings: np.ndarray
    kernels: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts are not truncated."""
        indices, bounds = self._padded(get_embedding_indices(texts, self.settings))
        n_peaks, n_filters = self.weights.shape
        pooled = np.zeros((len(texts), n_filters, n_peaks), np.float32)
        for start in range(0, bounds[-1], WORDS_PER_BLOCK):
            end = min(start + WORDS_PER_BLOCK, bounds[-1])
            activations = self._responses(indices[start : end + len(self.kernels) - 1])
            for i in range(
                bounds.searchsorted(start, "right") - 1, bounds.searchsorted(end)
            ):
                text_activations = activations[
                    :, max(bounds[i] - start, 0) : bounds[i + 1] - start
                ]
                pooled[i] = np.partition(
                    np.hstack([pooled[i], text_activations]), -n_peaks
                )[:, -n_peaks:]
        return self._chances(np.sort(pooled)[:, :, ::-1].transpose(2, 0, 1))

    def _chances(self, pooled: np.ndarray) -> np.ndarray:
        return logistic(
            np.einsum("pbf,pf->b", pooled, self.weights, dtype=float) + self.bias
        )

    def _padded(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated texts and their offsets, padded so no filter spans two texts."""
        padding = np.zeros((len(self.kernels), texts[0].shape[1]), np.int32)
        indices = np.concatenate(
            [*(part for text in texts for part in (padding, text)), padding]
        )
        return indices, sizes_to_offsets([len(padding) + len(text) for text in texts])

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        """Compute the convolution output for every filter at every position."""
        vectors = sum(self.embeddings.take(indices, axis=0) for indices in rows.T)
        n_windows = len(rows) - len(self.kernels) + 1
        windows = np.hstack(
            [vectors[tap : tap + n_windows] for tap in range(len(self.kernels))]
        )
        activations = np.hstack(self.kernels) @ windows.T
        activations += self.filter_biases[:, None]
        return activations

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients for ``dense_weights``, the indices of the embeddings used, and the
        gradients for those embeddings.
        """
        indices, bounds = self._padded(texts)
        peak_positions, pooled = _k_max_pool(
            self._responses(indices), bounds, len(self.weights)
        )
        errors = (self._chances(pooled) - labels) / len(labels)
        peak_grads = np.vstack(errors[:, None] * self.weights[:, None] * (pooled > 0))

        window_indices = indices[
            np.vstack(peak_positions)[:, :, None] + np.arange(len(self.kernels))
        ]
        kernel_grads = np.einsum(
            "bf,bftd->tfd", peak_grads, self.embeddings[window_indices].sum(axis=3)
        )
        word_grads = np.einsum("bf,tfd->bftd", peak_grads, self.kernels)
        unique_indices, inverse = np.unique(
            window_indices[window_indices > 0], return_inverse=True
        )
        lookup_grads = word_grads[np.nonzero(window_indices)[:3]]
        embedding_grads = np.stack(
            [
                np.bincount(inverse, grad, len(unique_indices))
                for grad in lookup_grads.T
            ],
            1,
        )
        dense_grads = [
            kernel_grads,
            peak_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ]
        return dense_grads, unique_indices, embedding_grads

    @property
    def dense_weights(self) -> list[np.ndarray]:
        return [self.kernels, self.filter_biases, self.weights, self.bias]

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, settings: CnnSettings
    ) -> Self:
        """Train on the output of ``get_embedding_indices``.

        Uses Adam for the dense weights and SGD for the embeddings. If either class is missing,
        the model gives every text the same score.
        """
        rng = np.random.default_rng(settings.seed)
        texts, labels = _deduplicate_by_minhash(texts, labels)
        model = cls._initial(texts, labels, settings, rng)
        if labels.all() or not labels.any():
            model.weights[:] = 0
            model.bias[:] = np.log(
                (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
            )
            return model

        kernel_mask = model.kernels != 0
        moments = [np.zeros((2, *weights.shape)) for weights in model.dense_weights]
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(1, settings.steps + 1):
            batch = np.concatenate(
                [rng.choice(c, settings.batch_size // 2) for c in class_indices]
            )
            dense_grads, indices, embedding_grads = model.gradients(
                [texts[i] for i in batch], labels[batch]
            )
            lr_decay = 1 - (step - 1) / settings.steps
            model.embeddings[indices] -= (
                lr_decay * settings.embedding_rate * embedding_grads
            )
            for weights, grad, (mean, mean_sq) in zip(
                model.dense_weights, dense_grads, moments
            ):
                mean += 0.1 * (grad - mean)
                mean_sq += 0.01 * (grad**2 - mean_sq)
                rms = np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6
                weights -= (
                    lr_decay * settings.learning_rate * mean / (1 - 0.9**step) / rms
                )
            model.kernels *= kernel_mask
        return model

    @classmethod
    def _initial(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        settings: CnnSettings,
        rng: np.random.Generator,
    ) -> Self:
        """Initialise the filters to detect words typical of label 1 (Li et al. 2017).

        Max pooling propagates a gradient to only one position. With random initialisation that is
        rarely a discriminative word, so the network overfits the training texts.
        """
        embeddings = _init_embeddings(texts, labels, settings, rng)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        kernels = rng.normal(0, 0.1, (widths.max(), len(widths), settings.dimensions))
        kernels[:, :, 0] += 1 / widths
        kernels *= (np.arange(widths.max())[:, None] < widths)[:, :, None]
        uniform_weights = np.ones((settings.peaks_per_filter, len(widths)))
        dense_weights = (
            kernels,
            np.full(len(widths), 0.01),
            2 * uniform_weights / uniform_weights.size,
            [-2],
        )
        return cls(
            settings,
            embeddings,
            *(np.array(weights, np.float32) for weights in dense_weights)
        )


@dataclass(frozen=True)
class CompressedCnn:
    """A ``TextCnn`` compressed about 20x for storage and distribution to tasks."""

    settings: CnnSettings
    archive: np.ndarray

    @classmethod
    def of(cls, model: TextCnn) -> Self:
        """Compress a model. Embeddings are quantized, which rounds most of them to zero."""
        archive = io.BytesIO()
        quantized = np.rint(model.embeddings / EMBEDDING_QUANTIZATION_STEP).astype(
            np.int16
        )
        np.savez_compressed(archive, np.asfortranarray(quantized), *model.dense_weights)
        return cls(model.settings, np.frombuffer(archive.getvalue(), np.uint8))

    def unpacked(self) -> TextCnn:
        quantized, *dense_weights = np.load(io.BytesIO(self.archive.tobytes())).values()
        return TextCnn(
            self.settings,
            quantized.astype(np.float32, "C") * EMBEDDING_QUANTIZATION_STEP,
            *dense_weights
        )


def _k_max_pool(
    activations: np.ndarray, bounds: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ReLU values of the top ``count`` activations per text and filter.

    Both arrays have shape (peaks, texts, filters). Modifies ``activations`` in place.
    """
    filters = np.arange(len(activations))
    positions = []
    values = []
    for _ in range(count):
        positions.append(
            np.stack(
                [a + activations[:, a:b].argmax(axis=1) for a, b in pairwise(bounds)]
            )
        )
        values.append(np.maximum(activations[filters, positions[-1]], 0))
        activations[filters, positions[-1]] = -np.inf
    return np.stack(positions), np.stack(values)


def _init_embeddings(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Initialise dimension 0 from each bucket's log-likelihood ratio for label 1, the rest randomly.

    Values shrink towards zero for buckets with low document frequency, so rare and unseen words
    start out neutral.
    """
    counts = np.zeros((2, 1 << settings.bucket_bits), np.float32)
    for text, label in zip(texts, labels):
        counts[label, text.ravel()] += 1
    doc_freq = counts.sum(axis=0)[:, None]
    embeddings = rng.standard_normal((len(doc_freq), settings.dimensions), np.float32)
    embeddings *= 0.1 * doc_freq / (doc_freq + 2 * PRIOR_TEXTS)
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    negative_freq, positive_freq = counts / class_fractions + PRIOR_TEXTS
    embeddings[:, 0] = np.log(positive_freq / negative_freq) / 2
    return embeddings


def _deduplicate_by_minhash(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Keep the first text for each label and word-trigram MinHash.

    Otherwise the words of a heavily duplicated text would appear discriminative.
    """
    first_index_by_key = {}
    for i, (text, label) in enumerate(zip(texts, labels)):
        words = np.pad(text[:, 0], 2)
        first_index_by_key.setdefault(
            (label, splitmix64_hash(words[:-2], words[1:-1], words[2:]).min()), i
        )
    return [texts[i] for i in first_index_by_key.values()], labels[
        list(first_index_by_key.values())
    ]
