"""Test exact and approximate metrics, and compare gradient descent with a sequential reference."""

import numpy as np
import pandas as pd
import pytest

from foldwise.operators import descent, metrics
from foldwise.operators.descent import Descent
from foldwise.operators.regression import Line, Moments
from foldwise.queries import evaluation, lines
from foldwise.session import create_local_dataframe
from tests import brute_force
from tests.helpers import read_pandas, collect_rows, to_pandas, to_spark


@pytest.fixture
def scored(spark):
    return create_local_dataframe(
        spark, zip([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9]), "label int, score double"
    )


@pytest.fixture
def points(spark):
    rows = [(30, 3, 7), (10, 1, 2), (15, None, 1), (20, 2, 4)]
    return create_local_dataframe(spark, rows, "id int, x int, y int")


def test_thresholds_are_inclusive_and_preserve_input_order(scored):
    rates_df = metrics.threshold_table(scored, thresholds=[1, 0.5]).select(
        "threshold", *metrics.RATES
    )
    assert collect_rows(rates_df) == [(1.0, 0, 0, 0, 0.5), (0.5, 0.67, 1, 0.8, 0.75)]


def test_threshold_table_with_scores_equal_to_thresholds(spark):
    # Counts of the 114 positives and 149 negatives with a score of at least 0, 0.05, ..., 1.
    tp = [
        114,
        112,
        112,
        109,
        109,
        104,
        96,
        83,
        83,
        70,
        67,
        60,
        60,
        55,
        49,
        44,
        44,
        37,
        28,
        16,
        16,
    ]
    fp = [
        149,
        142,
        124,
        100,
        100,
        79,
        58,
        44,
        44,
        29,
        19,
        17,
        17,
        11,
        5,
        4,
        4,
        2,
        1,
        0,
        0,
    ]
    rows = [
        (label, score)
        for label, counts in enumerate([fp, tp])
        for score in np.repeat(metrics.THRESHOLDS, -np.diff([*counts, 0]))
    ]
    rates_df = metrics.threshold_table(
        create_local_dataframe(spark, rows, "label int, score double")
    )
    actual = to_pandas(rates_df, "threshold")
    assert (list(actual.tp), list(actual.fp)) == (tp, fp)
    rates = actual[list(metrics.RATES)].values
    np.testing.assert_array_equal(rates, brute_force.threshold_rates(*zip(*rows)))
    assert list(rates[10]) == [0.78, 0.59, 0.67, 0.75] and list(rates[20]) == [
        1,
        0.14,
        0.25,
        0.63,
    ]


def test_auc_counts_ties_as_half_and_requires_both_classes(scored):
    assert collect_rows(metrics.roc_auc(scored)) == [(2, 2, 0.875)]
    assert collect_rows(metrics.roc_auc(scored.where("label = 1"))) == [(2, 0, None)]


def test_metrics_on_empty_input(scored):
    assert collect_rows(metrics.roc_auc(scored.limit(0))) == [(0, 0, None)]
    assert (
        collect_rows(metrics.threshold_table(scored.limit(0)).select("f1"))
        == [(0,)] * 21
    )


def test_approximate_auc_handles_clustered_tied_and_wide_range_scores(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(40_000) < 0.1).astype(int)
    signal = labels + rng.normal(size=len(labels))
    scores = {
        "crowded": 0.5 + 1e-12 * signal,
        "tied": signal.round(),
        "wide": np.exp(40 * signal),
    }
    pdf = pd.DataFrame({"label": labels, **scores}).melt(
        "label", None, "model", "score"
    )
    exact = to_pandas(metrics.roc_auc(to_spark(spark, pdf), ["model"]), "model")
    estimate = to_pandas(
        metrics.estimated_roc_auc(to_spark(spark, pdf), ["model"]), "model"
    )
    pd.testing.assert_frame_equal(estimate, exact, rtol=0, atol=0.0012)


def test_approximate_auc_on_logged_scores(spark, folder):
    estimate = to_pandas(evaluation.approx_roc_auc(spark, folder), "model_name")
    exact = to_pandas(evaluation.roc_auc(spark, folder), "model_name")
    pd.testing.assert_frame_equal(estimate, exact, rtol=0, atol=0.0012)


def test_approximate_summary_statistics_on_logged_scores(spark, folder):
    score_log = read_pandas(folder, "model_scores")
    groups = score_log[np.isfinite(score_log.score)].groupby("model_name").score
    actual = evaluation.approx_describe(spark, folder).collect()
    assert len(actual) == groups.ngroups
    for name, n, mean, std, minimum, *quartiles, maximum in actual:
        scores = np.sort(groups.get_group(name))
        assert (n, minimum, maximum) == (len(scores), scores[0], scores[-1])
        assert (mean, std) == pytest.approx((scores.mean(), scores.std(ddof=1)))
        for estimate, prob in zip(quartiles, (0.25, 0.5, 0.75)):
            lower_idx = max(int((prob - 0.001) * n) - 1, 0)
            upper_idx = int((prob + 0.001) * n)
            assert scores[lower_idx] <= estimate <= scores[upper_idx]


def test_least_squares_and_errors_from_moments(points):
    moments = Moments.of(points, "x", "y")
    assert moments.least_squares() == pytest.approx((2.5, -2 / 3))
    assert moments.r2(moments.least_squares()) == pytest.approx(0.986842)
    assert moments.mse(Line(0.5, 0.05)) == pytest.approx(13.5025)


def test_regression_returns_no_fit_for_constant_x_or_empty_input(spark):
    constant_df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "0.1D AS x", "id AS y"
    )
    assert Moments.of(constant_df, "x", "y").least_squares() is None
    assert Descent("x", "y", "y").epochs(constant_df.limit(0)) == []
    assert Descent("x", "y", "y").steps(constant_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("batch_size", "line"),
    [
        (1, (0.9395108, 0.2349236)),
        (2, (0.88463, 0.19771)),
        (3, (0.658, 0.115667)),
        (None, (0.658, 0.115667)),
    ],
)
def test_one_epoch_on_three_points(points, batch_size, line):
    (epoch,) = Descent("x", "y", "id", batch_size, learning_rate=0.01).epochs(points, 1)
    assert (epoch.w, epoch.b) == pytest.approx(line, abs=1e-6)


@pytest.mark.parametrize("batch_size", [0, 4])
def test_rejects_out_of_range_batch_size(points, batch_size):
    with pytest.raises(ValueError, match="batch_size"):
        Descent("x", "y", "id", batch_size).steps(points)


@pytest.mark.parametrize(("batch_size", "n_points"), [(1, 128), (3, 500)])
def test_multilevel_step_composition_matches_sequential_descent(
    spark, monkeypatch, batch_size, n_points
):
    monkeypatch.setattr(descent, "STEPS_PER_RUN", 8)
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(n_points, 2)), columns=["x", "y"]
    )
    shuffled_df = to_spark(
        spark, pdf.assign(id=pdf.index**2).sample(frac=1, random_state=0)
    )
    optimizer = Descent("x", "y", "id", batch_size, learning_rate=0.02)
    expected = brute_force.run_descent_epoch(pdf.x, pdf.y, batch_size, rate=0.02)
    np.testing.assert_allclose(
        to_pandas(optimizer.steps(shuffled_df), "step_no")[["w", "b"]], expected
    )
    assert optimizer.epochs(shuffled_df, 1)[0][1:3] == pytest.approx(
        expected[-1], rel=1e-9
    )


def test_sgd_matches_reference_on_sample_data(spark, folder):
    pdf = read_pandas(folder, "regression_points").where(np.isfinite).dropna()
    trace = np.array(brute_force.run_descent_epoch(pdf.x, pdf.y, 1))
    actual = to_pandas(lines.gd_stochastic(spark, folder), "step_no")
    assert list(actual.step_no) == [*range(1000, len(pdf), 1000), len(pdf)]
    assert list(actual.point_id) == list(pdf.point_id.values[actual.step_no - 1])
    np.testing.assert_allclose(actual[["w", "b"]], trace[actual.step_no - 1], rtol=1e-9)

    epochs = to_pandas(lines.gd_best_epoch(spark, folder), "epoch")
    line = (0.5, 0.05)
    for epoch in epochs.itertuples():
        line = brute_force.run_descent_epoch(pdf.x, pdf.y, 1, line)[-1]
        mse = ((line[0] * pdf.x + line[1] - pdf.y) ** 2).mean()
        assert (epoch.w, epoch.b, epoch.mse) == pytest.approx((*line, mse), rel=1e-9)
    assert len(epochs) == 100 and list(epochs.index[epochs.is_best]) == [
        epochs.mse.idxmin()
    ]
