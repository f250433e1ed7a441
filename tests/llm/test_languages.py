"""Test language identification accuracy on held-out text in synthetic languages."""

import numpy as np
import pytest

from foldwise.llm import languages, queries
from foldwise.llm.languages import LanguageIdentifier, NGrams
from foldwise.session import create_local_dataframe
from tests.helpers import read_pandas, collect_rows, to_pandas
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    save_and_reload,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "doc_id bigint, text string, lang string"
# The language "two" is written in two scripts.
LANGUAGE_NAMES = {"aa": "one", "bb": "two", "cc": "two"}


@pytest.fixture(scope="module")
def examples(spark):
    styles = [*LANGUAGE_NAMES] * 100
    rows = [
        (n, prose(n, 40 + n % 50, style), LANGUAGE_NAMES[style])
        for n, style in enumerate(styles)
    ]
    invalid_rows = [
        (None, "x", "no id"),
        (900, None, "no text"),
        (901, "12", "no text"),
        (902, "x", None),
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, [*rows, *invalid_rows, rows[0]], EXAMPLES_SCHEMA)
    )


@pytest.fixture(scope="module")
def identifier(examples, tmp_path_factory):
    return save_and_reload(
        LanguageIdentifier.fit(examples), tmp_path_factory.mktemp("languages")
    )


def _identify_languages(spark, identifier, texts) -> list:
    docs = with_conflicting_columns(documents(spark, texts))
    predictions_df = docs.select("doc_id", identifier.identify(docs))
    return [prediction for _, prediction in collect_rows(predictions_df, "doc_id")]


def test_held_out_accuracy_on_sample_corpus(spark, folder):
    predictions = to_pandas(queries.document_languages(spark, folder), "doc_id")
    held_out = predictions.merge(read_pandas(folder, "documents"))[predictions.held_out]
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.rejected.mean() < 0.03
    assert predictions.score.between(0, 1).all()


def test_learns_centroids_per_script_and_rejects_unknown_language(spark, identifier):
    unknown_text = (
        "the quick brown fox jumps over the lazy dog while nobody is watching"
    )
    predictions = _identify_languages(
        spark,
        identifier,
        [*(prose("new", 80, s) for s in LANGUAGE_NAMES), unknown_text],
    )
    assert set(identifier.languages) == {"one", "two"}
    assert [row.lang for row in predictions[:3]] == ["one", "two", "two"]
    assert (
        min(row.score for row in predictions[:3]) > 0.9
        and predictions[1].centroid != predictions[2].centroid
    )
    assert [row.rejected for row in predictions] == [False, False, False, True]


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, identifier):
    long_text = f"{prose(0, 2000, 'aa')} {prose(0, 400_000, 'bb')}"
    predictions = _identify_languages(spark, identifier, [*EDGE_CASE_TEXTS, long_text])
    undetermined = [
        n for n, row in enumerate(predictions) if row == ("und", 0, True, None)
    ]
    assert undetermined == [0, 1, 2, 4] and predictions[-1].lang == "two"
    assert predictions[7].lang in identifier.languages and predictions[7].rejected


def test_model_is_independent_of_partitioning(examples, identifier):
    refitted = LanguageIdentifier.fit(examples.repartition(3))
    np.testing.assert_array_equal(refitted.centroids, identifier.centroids)
    np.testing.assert_array_equal(refitted.radii, identifier.radii)


def test_empty_training_set_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(
        create_local_dataframe(spark, [], EXAMPLES_SCHEMA)
    )
    assert _identify_languages(spark, identifier, ["word"]) == [("und", 0, True, None)]


def test_ngrams_are_counted_once_across_blocks(monkeypatch):
    texts = [b"Ab, ab!", b"", prose(0, 50).encode()]
    counts = NGrams().counts(texts)
    # a, b, _a, ab, b_, _ab and ab_ occur twice, and b_a once.
    assert sorted(counts[0][counts[0] > 0]) == [1, *[2] * 7] and not counts[1].any()
    monkeypatch.setattr(languages, "LETTERS_PER_BLOCK", 5)
    np.testing.assert_array_equal(NGrams().counts(texts), counts)
