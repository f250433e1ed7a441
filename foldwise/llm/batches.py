"""Helpers for processing Arrow text batches in size-limited slices inside a task."""

import pickle
from collections.abc import Callable, Iterator, Sized
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Model = TypeVar("Model")

SLICE_BYTES = 1 << 21
SLICE_ROWS = 4096
MAX_CACHE_ENTRIES = 500_000
MAX_CACHE_KEY_LENGTH = 48


def iter_text_slices(
    texts: pa.Array, max_rows: int = SLICE_ROWS
) -> Iterator[list[bytes]]:
    """Yield consecutive slices of texts as UTF-8 bytes, treating nulls as empty.

    Texts are never split; one larger than ``SLICE_BYTES`` gets its own slice.
    """
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(texts):
        stop_by_size = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield [text or b"" for text in texts[start:stop].to_pylist()]
        start = stop


def make_text_udf(
    make_handler: Callable[[], Callable[[list[bytes]], pa.Array]],
    return_type: str,
    max_rows: int = SLICE_ROWS,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF over text. Each task calls ``make_handler`` once for its slice handler."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        handler = None
        for batch in batches:
            handler = handler or make_handler()
            yield from map(handler, iter_text_slices(batch, max_rows))

    udf = F.arrow_udf(process_batches, return_type)
    return lambda text: udf(text.cast("string"))


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size with its code, and return a loader for tasks to call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(broadcast.value)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given offsets into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_bytes(
    values: pa.Array, indices: pa.Array, group_offsets: np.ndarray
) -> pa.Array:
    """Take ``values`` at ``indices`` and concatenate each group delimited by ``group_offsets``."""
    _, offsets, data = values.take(indices).buffers()
    return split_bytes(data or b"", np.frombuffer(offsets, np.int64)[group_offsets])


class BoundedCache(dict):
    """Memoization cache for short keys, cleared when it reaches ``MAX_CACHE_ENTRIES``."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key: Sized):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self.compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


def encode_by_chunks(
    texts: list[bytes], can_split: np.ndarray, cache: BoundedCache
) -> pa.Array:
    """Split texts into chunks, encode each distinct chunk once, and concatenate the bytes per text.

    ``can_split[a, b]`` is true if no token can span byte ``a`` followed by byte ``b``.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = split_bytes(data, chunk_offsets).dictionary_encode()
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    encoded = pa.array(list(map(cache.__getitem__, distinct_chunks)), pa.large_binary())
    return gather_bytes(
        encoded, chunks.indices, np.searchsorted(chunk_offsets, text_offsets)
    )
