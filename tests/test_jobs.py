"""End-to-end tests for job results and published outputs."""

import dataclasses
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from foldwise import cli
from foldwise.models.linear import C_GRID
from foldwise.operators.metrics import RATES
from foldwise.operators.stages import FunctionStage
from foldwise.plans import scoring, studies
from foldwise.plans.outputs import read_report
from foldwise.plans.preparation import CUSTOMERS, PASSENGERS, SHEET_COLUMNS, set_up
from foldwise.queries import jobs, streams
from foldwise.session import run_concurrently
from foldwise.sources.published import latest
from foldwise.sources.tables import read_table, table_path
from tests import brute_force
from tests.helpers import assert_same_rows, read_pandas, run_sql, to_pandas

FEATURES = list(PASSENGERS.features)


@pytest.fixture(scope="module")
def sides(folder) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = (
        run_sql(folder, jobs.PASSENGER_SETUP_SQL)
        .to_pandas()
        .sort_values("passenger_id")
    )
    return pdf[pdf.side == "train"].reset_index(), pdf[pdf.side == "test"].reset_index()


def _reference_logistic_scores(
    train: pd.DataFrame, pdf: pd.DataFrame, c: float = 1.0
) -> np.ndarray:
    weights = brute_force.logistic_weights(train[FEATURES], train.survived, c)
    return brute_force.logistic_scores(pdf[FEATURES], weights)


@pytest.fixture(scope="module")
def linear_auc(sides) -> float:
    return brute_force.auc(sides[1].survived, _reference_logistic_scores(*sides))


def _read_published_csv(spark, output_dir, name: str) -> pd.DataFrame:
    (path,) = Path(urlparse(latest(spark, str(output_dir))).path).glob(f"{name}/*.csv")
    return pd.read_csv(path)


def test_customer_preprocessing_matches_for_csv_and_parquet(spark, folder, tmp_path):
    headers = {name: header for header, name in SHEET_COLUMNS.items()}
    sheet = (
        read_pandas(folder, "app_customers").rename(columns=headers).convert_dtypes()
    )
    sheet = sheet.replace(["", "NA", "N/A", "NaN", "null"], None)
    sheet.to_parquet(tmp_path / "sheet.parquet")
    sheet.drop(columns="Entry").to_csv(tmp_path / "sheet.csv", index=False)
    config = dataclasses.replace(CUSTOMERS, seed=5, test_share=0.5)

    def preprocess(fmt: str):
        return set_up(
            spark, f"{tmp_path}/sheet.{fmt}", f"{tmp_path}/{fmt}", config
        ).toArrow()

    assert_same_rows(*run_concurrently(spark, preprocess, ["csv", "parquet"]))
    report = read_report(spark, str(tmp_path / "csv"))
    assert report["n_test"] - report["n_train"] in (0, 1) and report["n_unlabelled"] > 0


def test_cli_trains_from_csv_and_scores_requests(spark, folder, tmp_path):
    source_dir = tmp_path / "lists"
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "predictions"
    source_dir.mkdir()
    for name, lines in read_pandas(folder, "passenger_lines").groupby("file_name"):
        (source_dir / name).write_text("\n".join(lines.line_text))
    cli.main(
        [
            "train-logistic",
            f"--source={source_dir}",
            f"--output={model_dir}",
            "--test-share=0.3",
        ]
    )
    assert read_report(spark, str(model_dir))["test"]["auc"] > 0.7
    requests_path = table_path(folder, "passenger_requests")
    path_args = [
        f"--source={requests_path}",
        f"--output={output_dir}",
        f"--model={model_dir}",
    ]
    cli.main(["score", *path_args, "--id-column=request_id"])
    scored_df = spark.read.parquet(latest(spark, str(output_dir))).dropna()
    assert (
        scored_df.count()
        == read_pandas(folder, "passenger_requests").request_id.nunique()
    )


def test_logistic_study(spark, folder, sides, tmp_path):
    train, test = sides
    scored_df = studies.train_logistic(
        spark, table_path(folder, "passengers"), str(tmp_path)
    )
    actual = to_pandas(scored_df, "passenger_id")
    report = read_report(spark, str(tmp_path))
    x = train[FEATURES].values
    labels = train.survived.values
    accuracies = brute_force.fold_accuracies(x, labels, train.passenger_id, C_GRID)
    c = C_GRID[accuracies.mean(axis=1).round(12).argmax()]
    assert (report["c"], report["lambda"], set(actual.c)) == (c, 1 / c, {c})
    np.testing.assert_allclose(
        actual.score, _reference_logistic_scores(train, test, c), atol=1e-9
    )
    published = _read_published_csv(spark, tmp_path, "fold_accuracies")
    np.testing.assert_allclose(published.accuracy, accuracies.ravel())
    assert list(report["weights"]) == [*FEATURES, "intercept"]
    expected_accuracy = ((actual.score > 0.2) == test.survived).mean()
    assert report["test"]["accuracy_above"]["0.2"] == pytest.approx(expected_accuracy)

    model = scoring.load_model(spark, str(tmp_path))
    raw_df = read_table(spark, folder, "passengers")
    output_dir = str(tmp_path / "predictions")
    scoring.score_new_rows(raw_df.where("age < 30"), model, output_dir, "passenger_id")
    updated = to_pandas(
        scoring.score_new_rows(raw_df, model, output_dir, "passenger_id"),
        "passenger_id",
    )
    assert len(updated) == raw_df.count()
    np.testing.assert_allclose(
        updated.score[updated.passenger_id.isin(test.passenger_id)], actual.score
    )
    with pytest.raises(ValueError, match="married"):
        model.transform(raw_df.drop("married"))


def test_saved_models_score_batch_and_streaming_requests(spark, folder, sides):
    requests = (
        run_sql(folder, jobs.SAVED_PREPARATION_APPLY_SQL)
        .to_pandas()
        .set_index("request_id")
    )
    queries = [jobs.saved_model_batch_score, streams.stream_score_upsert]
    results = run_concurrently(spark, lambda query: query(spark, folder), queries)
    batch, stream = (to_pandas(result, "request_id") for result in results)
    assert (len(batch), len(stream)) == (len(requests), batch.booking_id.nunique())
    for actual in (batch, stream):
        expected = _reference_logistic_scores(sides[0], requests.loc[actual.request_id])
        np.testing.assert_allclose(actual.score, expected, atol=1e-9)


def test_interrupted_scoring_resumes_without_reprocessing_completed_batches(
    spark, tmp_path
):
    df = spark.range(90).union(spark.range(10))
    batch_sizes = []

    def score_with_interrupt(batch_df):
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 3:
            raise KeyboardInterrupt
        return batch_df.selectExpr("id", "id / 100 AS score", "0 AS prediction")

    args = df, FunctionStage(score_with_interrupt), str(tmp_path), "id"
    with pytest.raises(KeyboardInterrupt):
        scoring.score_new_rows(*args, rows_per_part=30)
    scored_df = scoring.score_new_rows(*args)
    assert list(to_pandas(scored_df, "id").id) == list(range(90)) and batch_sizes[
        3:
    ] == [batch_sizes[2]]


def test_each_request_is_explained_by_top_three_features(spark, folder, sides):
    requests = (
        run_sql(folder, jobs.SAVED_PREPARATION_APPLY_SQL)
        .to_pandas()
        .set_index("request_id")
    )
    actual = to_pandas(jobs.request_reasons_job(spark, folder), "request_id", "place")
    assert list(actual.place) == [1, 2, 3] * len(requests)
    np.testing.assert_allclose(
        actual.score,
        _reference_logistic_scores(sides[0], requests.loc[actual.request_id]),
    )
    assert (np.diff(actual.weight.abs().values.reshape(-1, 3)) <= 0).all()
    assert set(actual.feature[actual.place == 1]) == {"gender"}
    quartiles = sides[0][FEATURES].quantile([0.25, 0.5, 0.75])
    for row in actual[::7].itertuples():
        value = requests[row.feature][row.request_id]
        edges = quartiles[row.feature]
        if (edges == value).any() or (edges - value).abs().min() > 1e-9:
            upper_edges = edges[edges >= value]
            suffix = (
                f"<= {upper_edges.min():.2f}"
                if len(upper_edges)
                else f"> {edges.max():.2f}"
            )
            assert row.condition.endswith(f"{row.feature} {suffix}")


def test_new_passenger_explanation_matches_features_by_name(spark, folder, sides):
    train, _ = sides
    actual = to_pandas(jobs.logistic_explain_job(spark, folder), "place").set_index(
        "feature"
    )
    row = pd.DataFrame([jobs.NEW_PASSENGER])
    np.testing.assert_allclose(
        actual.model_score, _reference_logistic_scores(train, row, actual.c.iloc[0])[0]
    )
    for name, value in jobs.NEW_PASSENGER.items():
        edges = train[name].quantile([0.25, 0.5, 0.75]).unique()
        assert actual.bin_no[name] == (edges < value).sum()
    assert actual.index[0] == "gender" and actual.weight["gender"] < 0


def test_fare_regression(spark, folder, sides):
    train, test = sides

    def mse(pdf: pd.DataFrame, line) -> float:
        return ((np.polyval(line, pdf.age) - pdf.fare) ** 2).mean()

    epochs = [(0.5, 0.05)]
    for _ in range(100):
        epochs.append(
            brute_force.run_descent_epoch(train.age, train.fare, 1, epochs[-1])[-1]
        )
    best_sgd_line = min(epochs[1:], key=lambda line: mse(train, line))
    lines = [best_sgd_line, np.polyfit(train.age, train.fare, 1)]
    actual = to_pandas(jobs.fare_regression_job(spark, folder), "method")
    for row, line in zip(actual.drop(columns=["method", "best_epoch"]).values, lines):
        metrics = (
            mse(train, line),
            mse(test, line),
            1 - mse(test, line) / test.fare.var(ddof=0),
        )
        np.testing.assert_allclose(row, [*line, *metrics], atol=1e-9)


def test_knn_tuning(spark, folder, sides):
    train, test = sides
    x = train[FEATURES].values
    labels = train.survived.values
    ids = train.passenger_id.values
    history = brute_force.neighbor_search(x, labels, ids, start_rows=30)
    k, p, weights = [trial[1:4] for trial in history if trial[-1] == 1][-1]
    indices, power_sums = brute_force.nearest(test[FEATURES].values, x, ids, k, p)
    scores = brute_force.knn_vote(labels[indices], power_sums, p, weights).round(9)
    actual = to_pandas(jobs.knn_tuning_job(spark, folder), "threshold")
    assert tuple(actual.loc[0, ["k", "p", "weights"]]) == (k, p, weights)
    expected = brute_force.threshold_rates(test.survived, scores)
    np.testing.assert_allclose(actual[list(RATES)], expected)


def test_svm_tuning(spark, folder, sides, linear_auc):
    actual = to_pandas(jobs.svm_tuning_job(spark, folder), "passenger_id")
    assert list(actual.passenger_id) == list(sides[1].passenger_id)
    assert brute_force.auc(actual.survived, actual.score) > linear_auc - 0.08


def test_tree_study_matches_standalone_jobs(spark, folder, sides, linear_auc, tmp_path):
    def run_study(spark, folder):
        return studies.compare_tree_models(
            spark, table_path(folder, "passengers"), str(tmp_path)
        )

    standalone_jobs = {
        "tuned_tree": (jobs.tree_tuning_job, 0.1),
        "forest": (jobs.forest_job, 0.09),
        "tuned_boosting": (jobs.boosting_tuning_job, 0.06),
        "penalised_boosting": (jobs.boosting_penalty_job, 0.05),
    }
    queries = [run_study, *[query for query, _ in standalone_jobs.values()]]
    summary, *results = run_concurrently(
        spark, lambda query: query(spark, folder), queries
    )
    summary = to_pandas(summary, "model_name").set_index("model_name")
    report = read_report(spark, str(tmp_path))
    assert summary.auc.min() > linear_auc - 0.1 and set(summary.n_test) == {
        len(sides[1])
    }
    for (name, (_, tolerance)), result in zip(standalone_jobs.items(), results):
        actual = to_pandas(result, "passenger_id")
        assert summary.auc[name] == pytest.approx(
            brute_force.auc(actual.survived, actual.score)
        )
        assert summary.auc[name] > linear_auc - tolerance
        assert actual.score.mean() == pytest.approx(actual.survived.mean(), abs=0.05)
        rates = brute_force.threshold_rates(actual.survived, actual.score)
        published = _read_published_csv(spark, tmp_path, f"{name}/thresholds")
        np.testing.assert_allclose(published[list(RATES)], rates)
        assert summary.best_f1[name] == published.f1.max()
        assert (
            report[name].get("best_settings", {}).items()
            <= actual.iloc[0].to_dict().items()
        )


def test_network_training_and_hyperparameter_search(
    spark, folder, linear_auc, tmp_path
):
    def run_study(spark, folder):
        return studies.train_network(
            spark, table_path(folder, "passengers"), str(tmp_path)
        )

    queries = [run_study, jobs.network_search_job]
    scored, trials = run_concurrently(
        spark, lambda query: query(spark, folder), queries
    )
    scored = to_pandas(scored, "passenger_id")
    trials = to_pandas(trials, "trial_no")
    assert brute_force.auc(scored.survived, scored.score) > linear_auc - 0.05
    assert 11 <= scored.n_epochs[0] <= 100
    metrics = read_report(spark, str(tmp_path))["test"]
    assert metrics["log_loss"] < metrics["loss"] < metrics["log_loss"] + 0.2
    best = trials.holdout_auc.idxmax()
    assert len(trials) == 40 and trials.test_auc[best] > linear_auc - 0.06
    assert (
        list(trials.index[trials.is_best])
        == list(trials.test_auc.dropna().index)
        == [best]
    )
