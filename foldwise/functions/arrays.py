"""Small NumPy and Arrow helpers for code that runs inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix of shape (rows, width)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def logistic(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def softplus(margin: np.ndarray) -> np.ndarray:
    """Compute log(1 + exp(margin)) without overflow."""
    return np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))


def splitmix64_hash(*keys: np.ndarray | int) -> np.ndarray:
    """Hash integers, broadcast against each other, to 64 bits with the SplitMix64 finaliser."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = (
            state + np.uint64(0x9E3779B97F4A7C15) + np.atleast_1d(key).astype(np.uint64)
        )
        state ^= state >> 30
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> 27
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Return uniform samples in [0, 1) derived only from the keys, so retries are deterministic."""
    return (splitmix64_hash(*keys) >> 11) / 2.0**53
