"""SentencePiece encoding and decoding as Spark column functions."""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_list_array
from foldwise.functions.values import column
from foldwise.llm.batches import (
    BoundedCache,
    encode_by_chunks,
    gather_bytes,
    sizes_to_offsets,
    make_text_udf,
)
from foldwise.llm.viterbi import StreamingViterbi
from foldwise.llm.vocabularies import id_type, read_vocabulary

SPACE = "▁"
# Protobuf field numbers in the model file, and enum values for model and piece types.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_KIND, END_ID, ADDS_SPACE = 3, 42, 3
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 127) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 128:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece unigram or BPE model.

    The ``sentencepiece`` library is used only for normalization; foldwise does the segmentation.
    """

    content: bytes
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    by_merges: bool
    adds_space: bool
    end_id: int

    @classmethod
    def read(cls, spark: SparkSession, path: str = "piece_bpe_32k.model") -> Self:
        """Read a model file; a bare file name is looked up in ``TOKENIZER_DIR``."""
        return cls.parse(read_vocabulary(spark, path))

    @classmethod
    def parse(cls, content: bytes) -> Self:
        sections = {PIECES: [], TRAINER: [], NORMALIZER: []}
        for field_number, value in _fields(content):
            sections.get(field_number, []).append(value)
        entries = [dict(_fields(entry)) for entry in sections[PIECES]]
        trainer, normalizer = (
            dict(_fields(b"".join(sections[n]))) for n in (TRAINER, NORMALIZER)
        )
        scores = (
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        )
        kinds = tuple(entry.get(PIECE_KIND, NORMAL) for entry in entries)
        if trainer.get(MODEL_KIND, UNIGRAM) not in (UNIGRAM, BYTE_PAIR):
            raise ValueError("only unigram and byte-pair models are supported")
        if not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            content,
            pieces=tuple(entry[PIECE_TEXT].decode() for entry in entries),
            scores=tuple(scores),
            kinds=kinds,
            by_merges=trainer.get(MODEL_KIND) == BYTE_PAIR,
            adds_space=bool(normalizer.get(ADDS_SPACE, True)),
            end_id=trainer.get(END_ID, 2),
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as a struct of ``token_ids`` and a ``round_trips`` flag.

        Null or empty text produces no ids. Out-of-vocabulary characters become byte pieces, or the
        unknown piece if the model has no byte fallback. Control strings such as ``</s>`` are
        treated as ordinary text. ``round_trips`` is false when decoding does not restore the text
        because the model is lossy: it treats U+2581 as a space, and some models normalize.
        """
        return_type = "struct<token_ids: array<int>, round_trips: boolean>"
        return make_text_udf(self._checked_encoder, return_type)(text)

    def encode_documents(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``token_ids``, ``round_trips`` and ``n_tokens`` for each input row."""
        encoded = self.encode(column(text_column)).alias("found")
        encoded_df = docs.select(column(id_column).alias("doc_id"), encoded)
        return encoded_df.selectExpr(
            "doc_id", "found.*", "size(found.token_ids) AS n_tokens"
        )

    @property
    def dtype(self) -> np.dtype:
        return id_type(len(self.pieces))

    def packed_ids(self, text: Column) -> Column:
        """A whole text's ids as binary in ``dtype``, for training shards. Null counts as empty."""
        return make_text_udf(partial(self._packer, self.dtype), "binary")(text)

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to text, returning null for a null array. Control, null and
        out-of-range ids are skipped, and byte pieces that are invalid UTF-8 become U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = self.decoder()
            for ids in batches:
                texts = [text.decode(errors="replace") for text in decode(ids)]
                yield pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

        return F.arrow_udf(decode_batches, "string")(token_ids.cast("array<int>"))

    def _checked_encoder(self) -> Callable[[list[bytes]], pa.StructArray]:
        encode, decode = self.encoder(), self.decoder()

        def encode_and_check(texts: list[bytes]) -> pa.StructArray:
            ids = encode(texts)
            round_trips = [decoded == text for decoded, text in zip(decode(ids), texts)]
            return pa.StructArray.from_arrays(
                [ids, pa.array(round_trips)], ["token_ids", "round_trips"]
            )

        return encode_and_check

    def encoder(self) -> Callable[[list[bytes]], pa.ListArray]:
        """Build the per-task function that encodes texts as lists of token ids."""
        pack = self._packer(np.dtype(np.int32))

        def encode(texts: list[bytes]) -> pa.ListArray:
            packed = pack(texts)
            lengths = pc.binary_length(packed).to_numpy() // 4
            ids = np.frombuffer(packed.buffers()[2], np.int32, lengths.sum())
            return to_list_array(lengths, pa.array(ids))

        return encode

    def _packer(self, dtype: np.dtype) -> Callable[[list[bytes]], pa.Array]:
        """Build a function that encodes texts as packed binary token ids.

        Every segmentation has a boundary between two bytes that are never adjacent within a piece.
        Texts are split into chunks at these boundaries, and Viterbi runs once per distinct chunk.
        """
        piece_texts = [piece.replace(SPACE, " ") for piece in self.pieces]
        piece_to_id = {
            piece: i for i, piece in enumerate(piece_texts) if self.kinds[i] == NORMAL
        }
        viterbi = StreamingViterbi(
            {p: self.scores[i] for p, i in piece_to_id.items()}, self.by_merges
        )
        byte_ids = [i for i, kind in enumerate(self.kinds) if kind == BYTE]

        def pack_piece(piece: str) -> bytes:
            if piece in piece_to_id or not byte_ids:
                return np.array(
                    [piece_to_id.get(piece, self.kinds.index(UNKNOWN))], dtype
                ).tobytes()
            return np.array(
                [byte_ids[byte] for byte in piece.encode()], dtype
            ).tobytes()

        pack_cached = BoundedCache(pack_piece).__getitem__
        chunk_cache = BoundedCache(
            lambda chunk: b"".join(map(pack_cached, viterbi.pieces(chunk.decode())))
        )
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in piece_to_id), np.uint8
        )
        can_split = np.ones((256, 256), bool)
        can_split[piece_bytes[:-1], piece_bytes[1:]] = can_split[:, 0x80:0xC0] = False
        normalize = sentencepiece.SentencePieceProcessor(
            model_proto=self.content
        ).normalize

        def pack(texts: list[bytes]) -> pa.Array:
            normalized = [normalize(text.decode(errors="replace")) for text in texts]
            texts = [text.replace(SPACE, " ").encode() for text in normalized]
            return encode_by_chunks(texts, can_split, chunk_cache).cast(pa.binary())

        return pack

    def decoder(self) -> Callable[[pa.ListArray], list[bytes]]:
        """Build the per-task function that decodes lists of token ids to UTF-8 bytes."""
        id_to_bytes = pa.array(
            [*map(_decode_piece, self.pieces, self.kinds), b""], pa.large_binary()
        )
        sentinel_id = len(self.pieces)
        starts_with_space = np.array(
            [*(piece.startswith(SPACE) for piece in self.pieces), False]
        )
        is_empty = np.array([*(kind == CONTROL for kind in self.kinds), True])

        def decode(id_lists: pa.ListArray) -> list[bytes]:
            ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
            ids = np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
            offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            texts = gather_bytes(id_to_bytes, pa.array(ids), offsets).to_pylist()
            nonempty_idx = np.append(np.flatnonzero(~is_empty[ids]), len(ids))
            first_ids = np.append(ids, sentinel_id)[
                nonempty_idx[np.searchsorted(nonempty_idx, offsets[:-1])]
            ]
            has_dummy_prefix = (starts_with_space[first_ids] & self.adds_space).tolist()
            return [
                text[prefix_length:]
                for text, prefix_length in zip(texts, has_dummy_prefix)
            ]

        return decode


def _decode_piece(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {NORMAL: piece.replace(SPACE, " "), UNKNOWN: " ⁇ ", CONTROL: ""}[
        kind
    ].encode()
