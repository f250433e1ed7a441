"""Test the k-NN join and the operators built on it against a brute-force pairwise search."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwise.functions import nearest
from foldwise.operators import joins, neighbors
from foldwise.operators.imputing import KnnImputer
from foldwise.queries import classifying, measures
from foldwise.session import create_local_dataframe
from foldwise.sources.tables import MATRIX_FEATURES
from foldwise.tuning import seeds
from tests import brute_force
from tests.helpers import executed_plans, read_pandas, collect_rows, to_pandas, to_spark

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture
def tiny_cells(monkeypatch):
    """Force many small cells and split both sides of each cell's join into several chunks."""
    monkeypatch.setattr(neighbors, "SAMPLE_ROWS_PER_CELL", 16)
    monkeypatch.setattr(neighbors, "CELL_ROWS", 64)
    monkeypatch.setattr(joins, "MIN_VISITORS_PER_TASK", 60)
    monkeypatch.setattr(joins, "HOSTS_PER_TASK", 70)
    monkeypatch.setattr(nearest, "MAX_PAIRS", 50)


def _make_rows_with_ties(n_rows: int, seed: int, missing: float = 0.0) -> pd.DataFrame:
    """Generate points on a coarse grid, with one third duplicates and a single outlier."""
    rng = np.random.default_rng(seed)
    values = np.round(rng.normal(size=(n_rows, 4)) * [9, 9, 1, 0.5]) / 10
    values[::3], values[1] = 0.1, 1e6
    values[rng.random(values.shape) < missing] = np.nan
    ids = rng.permutation(n_rows) + 2**62
    labels = rng.integers(0, 2, n_rows)
    return pd.DataFrame(values, columns=FEATURES).assign(id=ids, label=labels)


@pytest.mark.parametrize("p", [1, 2])
def test_summaries_are_exact_and_avoid_shuffling_most_neighbor_lists(
    spark, no_broadcast, monkeypatch, p
):
    monkeypatch.setattr(neighbors, "SAMPLE_ROWS_PER_CELL", 32)
    original_search = neighbors.NeighborIndex.search
    query_counts = []

    def search_spy(index, queries, metric):
        query_counts.append(queries.count())
        return original_search(index, queries, metric)

    monkeypatch.setattr(neighbors.NeighborIndex, "search", search_spy)
    pdf = _make_rows_with_ties(2400, seed=6).sort_values("id")
    points = to_spark(spark, pdf).selectExpr("id", "array(a, b, c, d) AS vector")
    queries = points.selectExpr("id", "vector AS _vector", "0 AS _wants")
    index = neighbors.NeighborIndex.build(points, k=20, n_features=4)
    actual = index.attach_summary(
        queries, nearest.Metric(p), "ids", F.col("_neighbors.id")
    )
    indices, _ = brute_force.nearest(
        pdf[FEATURES].values, pdf[FEATURES].values, pdf.id, 20, p
    )
    np.testing.assert_array_equal(
        np.stack(to_pandas(actual, "id").ids), pdf.id.values[indices]
    )
    assert 0 < sum(query_counts) < len(pdf) / 8


def test_imputation_is_exact_for_all_missing_value_patterns(
    spark, either_join, tiny_cells
):
    train = _make_rows_with_ties(2400, seed=3, missing=0.15)
    test = _make_rows_with_ties(400, seed=4, missing=0.5).sort_values("id")
    model = KnnImputer(FEATURES, "id").fit(to_spark(spark, train))
    actual = to_pandas(model.transform(to_spark(spark, test)), "id")
    expected = brute_force.impute(
        test[FEATURES].values, train[FEATURES].values, train.id.values, 5
    )
    np.testing.assert_allclose(actual[FEATURES], expected, atol=1e-9)


def test_imputation_falls_back_to_mean_then_null(spark, either_join):
    schema = "id int, a int, b int, never int"
    train_rows = [
        (1, 1, 10, None),
        (2, 2, 20, None),
        (3, 9, 90, None),
        (4, 3, None, None),
    ]
    model = KnnImputer(["a", "b", "never"], "id", k=2).fit(
        create_local_dataframe(spark, train_rows, schema)
    )
    test_df = create_local_dataframe(
        spark, [(1, 3, None, None), (2, None, None, None)], schema
    )
    assert collect_rows(model.transform(test_df), "id") == [
        (1, 3, 15, None),
        (2, 3.75, 40, None),
    ]


def test_approximate_knn_has_high_recall(spark, folder, either_join):
    train, test = (
        read_pandas(folder, f"matrix_{split}") for split in ("train", "test")
    )
    points, queries = (
        pdf.set_index("row_id")[list(MATRIX_FEATURES)] for pdf in (train, test)
    )
    actual = to_pandas(classifying.approx_knn_classify(spark, folder), "row_id")
    neighbor_ids = np.stack(actual.neighbor_ids)
    diffs = (
        points.loc[neighbor_ids.ravel()].values.reshape(-1, 5, 6)
        - queries.values[:, None]
    )
    sq_distances = (diffs**2).sum(axis=2)
    kth_sq_distance = brute_force.nearest(
        queries.values, points.values, train.row_id, 5
    )[1][:, 4:]
    assert (sq_distances <= kth_sq_distance + 1e-9).mean() > 0.95
    assert (np.diff(sq_distances) > -1e-9).all() and (
        np.diff(np.sort(neighbor_ids)) > 0
    ).all()


def test_approximate_imputation_has_high_donor_recall(spark, folder, either_join):
    donors, requests = (
        pdf.drop_duplicates()
        .set_index(pdf.columns[0])[measures.NUMERIC_COLUMNS]
        .where(np.isfinite)
        for pdf in (
            read_pandas(folder, "passengers"),
            read_pandas(folder, "passenger_requests"),
        )
    )
    imputations = measures.approx_knn_impute(spark, folder).collect()
    hits = []
    assert len(imputations) == requests.isna().sum().sum()
    for request_id, column, donor_ids, imputed_value in imputations:
        column_idx = measures.NUMERIC_COLUMNS.index(column)
        distances = brute_force.donor_distances(
            requests.loc[request_id].values, donors.values, column_idx
        )
        hits += list(
            distances[donors.index.get_indexer(donor_ids)]
            <= np.sort(distances)[4] + 1e-9
        )
        assert imputed_value == pytest.approx(
            donors.loc[donor_ids or slice(None), column].mean()
        )
    assert np.mean(hits) > 0.95


def test_seed_scores_are_exact_when_neighbor_lists_are_too_short(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(seeds, "LIST_LENGTH_PER_NEIGHBOR", 1)
    pdf = _make_rows_with_ties(91, seed=5)
    candidate_seeds = range(3, 70)
    actual = seeds.rate_split_seeds(
        to_spark(spark, pdf), FEATURES, "label", "id", candidate_seeds
    )
    x = pdf[FEATURES].values
    labels = pdf.label.values
    expected = []
    for seed in candidate_seeds:
        is_test = brute_force.stratified_sample_mask(pdf.id, labels, seed, 19)
        indices, _ = brute_force.nearest(x, x[~is_test], pdf.id[~is_test], 5)
        predictions = labels[~is_test][indices].mean(axis=1) > 0.5
        tp, f1_denom = predictions * labels, predictions + labels
        expected.append(
            [2 * tp[mask].sum() / f1_denom[mask].sum() for mask in (~is_test, is_test)]
        )
    actual = to_pandas(actual, "seed")
    np.testing.assert_allclose(actual[["train_f1", "test_f1"]], expected)
    assert list(actual.index[actual.is_chosen]) == [
        (actual.ratio - actual.ratio.mean()).abs().idxmin()
    ]


def test_seed_outcomes_are_aggregated_without_explode(spark):
    with executed_plans(spark) as plans:
        seeds.rate_split_seeds(
            to_spark(spark, _make_rows_with_ties(91, seed=5)), FEATURES, "label", "id"
        )
    (aggregation_plan,) = [plan for plan in plans if "is_train" in plan]
    assert "Generate" not in aggregation_plan
