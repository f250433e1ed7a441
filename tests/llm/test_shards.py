"""Test that documents round-trip exactly through training shard files."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import shards
from foldwise.llm.feistel import FeistelPermutation
from foldwise.llm.pieces import PieceModel
from foldwise.llm.shards import ShardLayout, read_sequences, write_training_shards
from foldwise.llm.vocabularies import SPLIT_PATTERN, RankVocabulary
from tests.helpers import to_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(n, n) for n in range(100)),
    prose(0, 20_000),
    "twice",
    "twice",
]
IDS = [None, *range(len(TEXTS) - 3), 500, 500]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return RankVocabulary.read(spark)


@pytest.fixture(scope="module")
def encoding(vocabulary):
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("training shards"))
    docs = with_conflicting_columns(documents(spark, TEXTS, IDS))
    index_df = write_training_shards(
        docs, output_dir, vocabulary, 64, key=3, sequences_per_shard=100
    )
    return output_dir, to_pandas(index_df, "slot")


def _read_shard_bytes(output_dir) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(output_dir).glob("*.bin"))]


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-(2**63), 2**63 - 1))
def test_permutation_is_bijective(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    np.testing.assert_array_equal(np.sort(slots), indices)
    np.testing.assert_array_equal(permutation.inverse(slots), indices)


def test_large_range_permutations_are_unbiased_and_uncorrelated():
    size, indices = 10**13 + 1, np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(size, key).forward(indices) for key in (1, 2)
    )
    assert slots_a.max() < size and slots_a.mean() == pytest.approx(size / 2, rel=0.02)
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_per_word_tokenization_matches_full_text_tokenization(vocabulary, encoding):
    encode = vocabulary._encoder()

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.text("ab1's!é日 \n\t\u00a0"), min_size=1))
    def assert_matches_reference(texts):
        packed_ids = encode([text.encode() for text in texts]).to_pylist()
        actual = [np.frombuffer(ids, vocabulary.dtype).tolist() for ids in packed_ids]
        assert actual == list(map(encoding.encode_ordinary, texts))

    assert_matches_reference()


def test_unshuffling_recovers_each_document_exactly_once(written, encoding):
    output_dir, index = written
    layout = ShardLayout.read(output_dir)
    sequences = np.stack(list(read_sequences(output_dir)))
    tokens = sequences[layout.permutation.forward(np.arange(len(sequences)))].ravel()
    assert (tokens[layout.n_tokens - 1 :] == layout.end_id).all()
    end_offsets = np.flatnonzero(tokens[: layout.n_tokens] == layout.end_id) + 1
    decoded_texts = [
        encoding.decode(ids[:-1].tolist()) for ids in np.split(tokens, end_offsets)[:-1]
    ]
    assert Counter(decoded_texts) == Counter(text or "" for text in TEXTS)
    assert index.n_tokens.sum() == layout.n_tokens
    np.testing.assert_array_equal(
        index.sequence_no, layout.permutation.inverse(index.slot)
    )


def test_index_locates_sequences_and_reader_resumes_from_any_slot(written):
    output_dir, index = written
    shard_bytes = _read_shard_bytes(output_dir)
    sequences = list(read_sequences(output_dir))
    assert {len(content) for content in shard_bytes[:-1]} == {100 * 128}
    for row in index.itertuples():
        assert zlib.crc32(shard_bytes[row.shard][row.byte_offset :][:128]) == row.crc32
    for slot in (1, 100, 257, len(sequences), len(sequences) + 1):
        np.testing.assert_array_equal(
            list(read_sequences(output_dir, slot)), sequences[slot:]
        )


def test_output_bytes_are_independent_of_partitioning_and_wave_count(
    spark, vocabulary, written, tmp_path
):
    docs = documents(spark, TEXTS[::-1], IDS[::-1]).repartition(3)
    write_training_shards(
        docs, str(tmp_path), vocabulary, 64, 3, sequences_per_shard=77, waves=1
    )
    assert b"".join(_read_shard_bytes(tmp_path)) == b"".join(
        _read_shard_bytes(written[0])
    )
    with pytest.raises(FileExistsError):
        write_training_shards(docs, str(tmp_path), vocabulary)


def test_rerun_writes_only_missing_waves(
    spark, vocabulary, written, tmp_path, monkeypatch
):
    write_wave = shards._write_wave
    first_shard_ids = []
    output_dir = f"{tmp_path}/stopped run"

    def fail_on_third_call(*args):
        first_shard_ids.append(args[-1][0])
        if len(first_shard_ids) == 3:
            raise OSError("stopped")
        write_wave(*args)

    def write_shards(texts):
        return write_training_shards(
            documents(spark, texts, IDS), output_dir, vocabulary, 64, 3, 100
        )

    monkeypatch.setattr(shards, "_write_wave", fail_on_third_call)
    with pytest.raises(OSError, match="stopped"):
        write_shards(TEXTS)
    with pytest.raises(FileExistsError, match="other tokens"):
        write_shards(TEXTS[::-1])
    index = to_pandas(write_shards(TEXTS), "slot")
    assert len(first_shard_ids) == 5 and first_shard_ids[2] == first_shard_ids[3]
    assert _read_shard_bytes(output_dir) == _read_shard_bytes(written[0])
    assert index.crc32.equals(written[1].crc32)
    assert set(index.doc_ids.explode().dropna()) == set(IDS) - {None}


def test_writes_shards_with_sentencepiece_model(spark, tmp_path):
    model = PieceModel.read(spark)
    docs = documents(spark, ["two words"])
    write_training_shards(docs, str(tmp_path), model, sequence_length=4)
    (sequence,) = read_sequences(str(tmp_path))
    assert [model.pieces[token_id] for token_id in sequence] == [
        "▁two",
        "▁words",
        "</s>",
        "</s>",
    ]


def test_failed_task_leaves_no_partial_shard_and_retry_succeeds(tmp_path):
    layout = ShardLayout(3, 2, 5, "<u2", end_id=9, key=0)
    row = (0, 0, 1, 7, b"\1\0")

    def yield_row_then_fail():
        yield row
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        list(shards._write_shard(str(tmp_path), layout, 0, yield_row_then_fail()))
    assert _read_shard_bytes(tmp_path) == []
    list(shards._write_shard(str(tmp_path), layout, 0, [row]))
    assert _read_shard_bytes(tmp_path) == [b"\1\0\x09\0"]


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    assert write_training_shards(
        documents(spark, []), str(tmp_path), vocabulary
    ).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []
