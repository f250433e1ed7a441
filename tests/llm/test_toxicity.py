"""Test toxicity classifier accuracy on held-out data. The toxic terms are made-up words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import convolution, queries
from foldwise.llm.convolution import CnnSettings, TextCnn, get_embedding_indices
from foldwise.llm.samples import stratified_sample
from foldwise.llm.toxicity import Thresholds, ToxicityFilter
from foldwise.session import create_local_dataframe
from tests import brute_force
from tests.helpers import read_pandas, collect_rows, to_pandas
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    save_and_reload,
    with_conflicting_columns,
)

SMALL_CNN_SETTINGS = CnnSettings(bucket_bits=16, steps=150)


def _fit_cnn(
    texts: list[str], labels: np.ndarray, settings: CnnSettings = SMALL_CNN_SETTINGS
) -> TextCnn:
    return TextCnn.fit(
        get_embedding_indices([text.encode() for text in texts], settings),
        labels,
        settings,
    )


def _make_labelled_phrases(start: int, n_texts: int) -> tuple[list[str], np.ndarray]:
    """Generate texts containing two keywords, labelled toxic only when they are adjacent."""
    templates = ["{} grok {} zumble {}", "{} grok zumble {} {}"]
    seeds = range(start, start + n_texts)
    texts = [
        templates[n % 2].format(*(prose((n, part), 4) for part in range(3)))
        for n in seeds
    ]
    return texts, np.array(seeds) % 2


def test_held_out_accuracy_on_sample_corpus(spark, folder):
    predictions = to_pandas(queries.toxicity_scores(spark, folder), "doc_id")
    assert (
        len(predictions) == len(read_pandas(folder, "documents"))
        and predictions.score.between(0, 1).all()
    )
    held_out = predictions[predictions.held_out].merge(read_pandas(folder, "labels"))
    assert brute_force.auc(held_out.toxic, held_out.score) > 0.9
    assert (held_out.predicted == held_out.toxic).mean() > 0.93


def test_wider_filters_learn_word_order():
    model = _fit_cnn(
        *_make_labelled_phrases(0, 1500), CnnSettings(bucket_bits=16, steps=600)
    )
    texts, labels = _make_labelled_phrases(2000, 300)
    assert (
        (model.scores([text.encode() for text in texts]) > 0.5) == labels
    ).mean() > 0.95


def test_distinguishes_single_from_repeated_ambiguous_word():
    def make_texts(seeds: range) -> list[str]:
        occurrences = {n: 1 + 2 * (n % 2) for n in seeds}
        return [
            " zumble ".join(prose((n, part), 8) for part in range(occurrences[n] + 1))
            for n in seeds
        ]

    clean_texts = [prose(n, 30) for n in range(400)]
    model = _fit_cnn(
        make_texts(range(400)) + clean_texts, np.pad(np.arange(400) % 2, (0, 400))
    )
    scores = model.scores([text.encode() for text in make_texts(range(1000, 1200))])
    assert ((scores >= 0.7) == np.arange(200) % 2).mean() > 0.95


def test_gradients_match_finite_differences():
    texts, labels = _make_labelled_phrases(0, 12)
    model = _fit_cnn(texts, labels, CnnSettings(bucket_bits=10, steps=3))
    rng = np.random.default_rng(0)
    model.embeddings[1:] = rng.normal(0, 0.1, model.embeddings[1:].shape)
    encoded = [text.encode() for text in texts]
    dense_grads, row_indices, row_grads = model.gradients(
        get_embedding_indices(encoded, model.settings), labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    embedding_grads[row_indices] = row_grads

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.scores(encoded))).mean()

    for weights, gradient in [
        *zip(model.dense_weights, dense_grads),
        (model.embeddings, embedding_grads),
    ]:
        perturbation = 1e-3 * gradient / np.linalg.norm(gradient)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=0.05
        )
        weights -= perturbation


def test_scores_are_independent_of_batching_and_block_size(monkeypatch):
    model = _fit_cnn(*_make_labelled_phrases(0, 200))
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, *_make_labelled_phrases(500, 30)[0]]
    ]
    unbatched_scores = [model.scores([text])[0] for text in texts]
    monkeypatch.setattr(convolution, "WORDS_PER_BLOCK", 7)
    np.testing.assert_allclose(model.scores(texts), unbatched_scores, atol=1e-5)


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_language = {
        "low": (0.1, 0.355),
        "high": (0.805, 0.95),
        "wide": (0.1, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, score, label)
        for lang, scores in scores_by_language.items()
        for label, score in enumerate(scores)
    ]
    rows = [*rows * 10, ("rare", 0.1, 0), ("rare", 0.2, 1)]
    thresholds = Thresholds.calibrate(
        create_local_dataframe(spark, rows, "lang string, score double, label int")
    )
    assert thresholds.by_language == {"low": 0.35, "high": 0.81, "wide": 0.7}
    languages_df = create_local_dataframe(
        spark, [("low",), ("rare",), (None,)], "lang string"
    )
    assert collect_rows(languages_df.select(thresholds.of(F.col("lang")))) == [
        (0.35,),
        (0.7,),
        (0.7,),
    ]


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, tmp_path):
    train_texts = [
        f"{prose(n, 20)} {'zumble' * (n % 2)} {prose(-n, 20)}" for n in range(200)
    ]
    unseen_texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "ZUMBLE!",
        f"{prose('long', 400_000)} zumble",
    ]
    ids = [*range(200), None, *range(300, 310), 400, 400, None, 400]
    docs = with_conflicting_columns(documents(spark, train_texts + unseen_texts, ids))
    label_rows = [
        *((n, n % 2) for n in range(200)),
        (1, 0),
        (None, 1),
        (301, None),
        (302, 9),
        (999, 1),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    docs = docs.withColumn("lang", F.when(F.col("doc_id") > 9, "aa"))
    toxicity_filter = save_and_reload(
        ToxicityFilter.fit(docs, labels_df, settings=SMALL_CNN_SETTINGS), tmp_path
    )
    assert toxicity_filter.thresholds.by_language == {"aa": 0.7}
    filtered_df = toxicity_filter.clean(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted((row.text for row in filtered_df.collect()), key=repr) == sorted(
        train_texts[::2] + unseen_texts[:-2], key=repr
    )


def test_empty_training_set_rejects_nothing(spark):
    labels_df = create_local_dataframe(spark, [], "doc_id bigint, toxic int")
    docs = documents(spark, ["a", None])
    predictions_df = ToxicityFilter.fit(
        docs.limit(0), labels_df, settings=SMALL_CNN_SETTINGS
    ).judge(docs)
    assert (
        collect_rows(predictions_df.select("score", "rejected")) == [(0.5, False)] * 2
    )


def test_stratified_sample_respects_limits_and_is_independent_of_partitioning(spark):
    labelled_df = spark.range(3000).selectExpr(
        "id doc_id", "int(id < 9) label", "md5(string(id)) text"
    )

    def collect_sample(df, max_bytes: int) -> list[tuple]:
        sample_df = stratified_sample(df.drop("label"), df.drop("text"), 50, max_bytes)
        return collect_rows(sample_df, "label", "text")

    sampled_rows = collect_sample(labelled_df, 10**6)
    assert [label for label, _ in sampled_rows] == [0] * 50 + [1] * 9
    assert collect_sample(labelled_df.repartition(5), 10**6) == sampled_rows
    assert [label for label, _ in collect_sample(labelled_df, 32 * 20)] == [0] * 20 + [
        1
    ] * 9
