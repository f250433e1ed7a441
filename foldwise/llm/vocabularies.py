"""Tokenizer file loading and byte-level BPE encoding of text into packed token ids."""

import base64
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from foldwise.llm.batches import BoundedCache, encode_by_chunks, make_text_udf
from foldwise.sources import files

# Pre-tokenization pattern expected by the BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any file system, resolving bare file names in ``TOKENIZER_DIR``.

    The contents are serialized with the job, so executors do not need a local copy.
    """
    if "/" not in path:
        return Path(os.environ["TOKENIZER_DIR"], path).read_bytes()
    return files.read_bytes(spark, path)


def id_type(vocab_size: int) -> np.dtype:
    """Return little-endian uint16 if it can represent ``vocab_size`` token ids, otherwise uint32."""
    return np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")


class Vocabulary(Protocol):
    """What training shards need of a tokenizer."""

    end_id: int
    dtype: np.dtype

    def packed_ids(self, text: Column) -> Column:
        """Encode the full text as a binary column of ``dtype`` token ids. Null is treated as empty."""


@dataclass(frozen=True)
class RankVocabulary:
    """A byte-level BPE vocabulary. The end-of-document token id is the highest rank plus one."""

    ranks: Mapping[bytes, int]

    @classmethod
    def read(cls, spark: SparkSession, path: str = "byte_bpe_50k.tiktoken") -> Self:
        lines = map(bytes.split, read_vocabulary(spark, path).splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        return id_type(self.end_id + 1)

    def packed_ids(self, text: Column) -> Column:
        return make_text_udf(self._encoder, "binary")(text)

    def _encoder(self) -> Callable[[list[bytes]], pa.Array]:
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=dict(self.ranks),
            special_tokens={},
        )
        encode = encoding.encode_ordinary
        dtype = self.dtype
        word_cache = BoundedCache(
            lambda word: np.array(
                encode(word.decode(errors="replace")), dtype
            ).tobytes()
        )
        # SPLIT_PATTERN always splits between a visible ASCII character and the whitespace after it.
        can_split = np.zeros((256, 256), bool)
        can_split[ord("!") : ord("~") + 1, [ord(" "), ord("\n")]] = True
        return lambda texts: encode_by_chunks(texts, can_split, word_cache).cast(
            pa.binary()
        )
