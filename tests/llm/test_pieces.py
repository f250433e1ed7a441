"""Test streaming Viterbi tokenization against SentencePiece and an exact segmentation search."""

import itertools
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.llm import queries
from foldwise.llm.pieces import PieceModel
from foldwise.llm.viterbi import StreamingViterbi
from foldwise.session import create_local_dataframe
from tests.helpers import get_physical_plan, read_pandas, collect_rows, to_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.read(spark)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.content)


def test_sample_corpus_matches_sentencepiece_without_shuffle(spark, folder, library):
    encoded_df = queries.document_pieces(spark, folder)
    actual = to_pandas(encoded_df, "doc_id")
    expected = library.encode(list(read_pandas(folder, "documents").text))
    assert [
        ids.tolist() for ids in actual.token_ids
    ] == expected and actual.round_trips.all()
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_arbitrary_text_matches_sentencepiece_bpe(model, library):
    encode, decode = model.encoder(), model.decoder()

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(st.text() | st.text(" ae=-.\n▁", max_size=200), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        ids = encode([text.encode() for text in texts])
        assert ids.to_pylist() == library.encode(texts, num_threads=1)
        assert [text.decode() for text in decode(ids)] == [
            t.replace("▁", " ") for t in texts
        ]

    assert_matches_reference()


def test_edge_case_and_long_texts_round_trip(spark, model, library):
    unspaced_text = prose(0, 40_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        unspaced_text,
        " " * 5001,
        "=" * 5001,
        prose(1, 400_000),
        "a▁b",
    ]
    encoded_df = model.encode_documents(
        with_conflicting_columns(documents(spark, texts))
    )
    actual = to_pandas(
        encoded_df.withColumn("text", model.decode(F.col("token_ids"))), "doc_id"
    )
    texts = [text or "" for text in texts]
    assert [ids.tolist() for ids in actual.token_ids] == library.encode(texts)
    assert list(actual.text) == [*texts[:-1], "a b"]
    assert list(actual.round_trips) == [True] * (len(texts) - 1) + [False]


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, *word_ids, 2],
        [None, -5, 10**6, *word_ids],
        [3 + 0xFF],
        [0],
    ]
    df = create_local_dataframe(spark, zip(id_lists), "ids array<bigint>")
    actual = [text for (text,) in collect_rows(df.select(model.decode(df.ids)))]
    assert actual == [None, "", "word word", "word", "\ufffd", library.decode([0])]
    assert model.decoder()(pa.array([[1], [], word_ids], pa.list_(pa.int32()))) == [
        b"",
        b"",
        b"word",
    ]


def test_unigram_segmentation_is_optimal():
    rng = random.Random(0)
    for _ in range(200):
        pieces = {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(9)),
        }
        scores = {piece: -rng.uniform(0.1, 5) for piece in sorted(pieces)}
        text, best_scores = "".join(rng.choices("ab", k=rng.randint(0, 120))), [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[-len(p)] + s
                    for p, s in scores.items()
                    if text[:end].endswith(p)
                )
            )
        path = list(StreamingViterbi(scores, by_merges=False).pieces(text))
        assert "".join(path) == text and sum(map(scores.get, path)) == pytest.approx(
            best_scores[-1]
        )


def test_emits_pieces_from_infinite_stream_with_bounded_lookahead(model):
    viterbi = StreamingViterbi(
        dict(zip(model.pieces[259:], model.scores[259:])), by_merges=True
    )
    consumed_chars, n_committed = [], 0

    def stream_characters():
        for character in itertools.cycle(prose(0, 500).replace(" ", "")):
            consumed_chars.append(character)
            yield character

    for piece in itertools.islice(viterbi.pieces(stream_characters()), 5000):
        n_committed += len(piece)
        assert len(consumed_chars) - n_committed <= 2 * viterbi.longest
