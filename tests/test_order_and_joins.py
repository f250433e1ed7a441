"""Test ranking, quantiles, train/test splits and lookup joins.

Size thresholds are lowered so that small inputs exercise the code paths for large datasets.
"""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.operators import joins, quantiles, splits
from foldwise.operators.joins import LookupTable
from foldwise.operators.ranking import with_row_number
from foldwise.queries import measures, splitting
from foldwise.session import fits_broadcast
from tests import brute_force
from tests.helpers import (
    get_physical_plan,
    read_pandas,
    collect_rows,
    to_pandas,
    to_spark,
)


@pytest.fixture
def no_coalescing(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def labelled(spark):
    return spark.range(1313).selectExpr("id * 3 - 9 AS id", "int(id < 570) AS label")


def test_row_numbering_spreads_skewed_group_across_partitions(spark, no_coalescing):
    df = spark.range(4000).selectExpr("id", "if(id % 2 = 0, NULL, id % 7) AS kind")
    ranked_df = with_row_number(df, [F.desc("id")], "place", by=["kind"], size="size")
    actual = to_pandas(ranked_df, "id")
    groups = actual.groupby("kind", dropna=False).id
    assert (actual.place == groups.rank(ascending=False)).all()
    assert (actual["size"] == groups.transform("size")).all()
    assert _largest_partition_fraction(ranked_df) < 0.25


def test_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, no_coalescing, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1000)
    df = spark.range(0, 30_000, numPartitions=8)
    df = df.selectExpr("id", "int(array(7, NULL, id)[int(id % 3)]) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = LookupTable.of(lookup_df, ["key"]).attach(df)
    actual = to_pandas(joined_df, "id")
    np.testing.assert_array_equal(actual.value, -actual.key.where(actual.key < 20_000))
    assert len(actual) == 30_000 and _largest_partition_fraction(joined_df) < 0.3
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_salt_count_scales_with_key_frequency_for_many_hot_keys(
    spark, no_broadcast, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "1000")
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEY_PROBE", 1.0)
    df = spark.range(0, 45_000, numPartitions=8)
    df = df.selectExpr("id", "if(id % 3 = 0, -1, id % 4500) AS key")
    hot_keys = joins._find_hot_keys(df, "xxhash64(key)")
    assert {n_salts: len(keys) for n_salts, keys in hot_keys.items()} == {
        2: 3000,
        2048: 1,
    }
    lookup = LookupTable.of(
        spark.range(-1, 4500).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    actual = to_pandas(lookup.attach(df), "id")
    assert list(actual) == ["id", "key", "value"] and len(actual) == 45_000
    assert (actual.value == -actual.key).all() and lookup.attach(
        df, "left_anti"
    ).isEmpty()


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    narrow_df = spark.range(100).selectExpr("id", "'x' AS text")
    wide_df = spark.range(100).selectExpr(
        "id", "array(repeat(string(id), 200000)) AS text"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        LookupTable.of(narrow_df, ["id"]).attach(spark.range(5))
    )
    assert not fits_broadcast(spark, LookupTable.of(wide_df, ["id"]).n_bytes)


@pytest.mark.parametrize("listed", [100_000, 1])
def test_exact_quantiles(spark, monkeypatch, listed):
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", listed)
    rng = np.random.default_rng(0)
    probs = [0.0, 0.25, 0.5, 0.999, 1.0]
    values = rng.lognormal(size=30_000)
    pdf = pd.DataFrame(
        {
            "spread": values,
            "hot": np.where(rng.random(30_000) < 0.34, 1.0, values),
            "few": np.where(np.arange(30_000) < 6, values, np.nan),
            "none": np.inf,
        }
    )
    actual = quantiles.compute_exact_quantiles(to_spark(spark, pdf), list(pdf), probs)
    assert actual.pop("none") == []
    for name, col_quantiles in actual.items():
        assert [q.value() for q in col_quantiles] == pytest.approx(
            np.nanquantile(pdf[name], probs)
        )


def test_approximate_quartiles_are_within_rank_tolerance(spark, folder):
    actual = to_pandas(measures.approx_clip_scale(spark, folder), "point_id")
    q1, median, q3 = actual.loc[0, ["q1", "median", "q3"]]
    for estimate, prob in [(q1, 0.25), (median, 0.5), (q3, 0.75)]:
        assert (
            actual.y.quantile(prob - 0.001)
            <= estimate
            <= actual.y.quantile(prob + 0.001)
        )
    clipped = actual.y.clip(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
    np.testing.assert_allclose(actual.y_scaled, (clipped - median) / (q3 - q1))


@given(st.lists(st.integers(0, 10**13), min_size=2, max_size=2), st.fractions(0, 1))
def test_label_quotas_sum_to_total_and_are_proportional(sizes, fraction):
    total = int(sum(sizes) * fraction)
    quotas = splits.allocate_label_quotas(total, sizes)
    assert sum(quotas) == total
    assert all(
        abs(q * sum(sizes) - total * n) <= sum(sizes) / 2 for q, n in zip(quotas, sizes)
    )


@pytest.mark.parametrize(("listed", "deviations"), [(200_000, 4), (0, 4), (0, 0)])
def test_stratified_split_is_exact_regardless_of_partitioning(
    labelled, monkeypatch, listed, deviations
):
    monkeypatch.setattr(splits, "BAND_DEVIATIONS", deviations)
    monkeypatch.setattr(splits, "MAX_LISTED_DIGESTS", listed)
    split = splits.stratified_split(labelled.repartition(5), "label", "id", seed=107)
    actual = to_pandas(split.rows, "id")
    assert (split.n_train, split.n_test) == (1050, 263)
    assert actual[actual.side == "test"].label.sum() == 114
    assert (
        (actual.side == "test")
        == brute_force.stratified_sample_mask(actual.id, actual.label, 107, 263)
    ).all()


def test_stratified_split_counts_unlabelled_rows_and_supports_custom_fraction(spark):
    df = spark.range(103).selectExpr(
        "id", "CASE WHEN id < 100 THEN 1 WHEN id = 100 THEN 9 END y"
    )
    split = splits.stratified_split(df, "y", "id", seed=3, test_share=0.07)
    assert (split.n_unlabelled, split.test.count(), split.train.count()) == (3, 7, 93)
    assert splits.stratified_split(df.limit(0), "y", "id", seed=3).rows.isEmpty()
    with pytest.raises(ValueError, match="test_share"):
        splits.stratified_split(df, "y", "id", seed=3, test_share=1)


def test_stable_split_preserves_assignments_when_rows_are_added(labelled):
    before_df = splits.stable_split(
        labelled.where("id % 2 = 0"), "label", "id", seed=107
    )
    after_df = splits.stable_split(labelled, "label", "id", seed=107)
    assert set(collect_rows(before_df)) < set(collect_rows(after_df))


def test_stable_split_holds_out_about_20_percent_per_label(spark, folder):
    actual = to_pandas(splitting.approx_stratified_split(spark, folder), "passenger_id")
    assert len(actual) == read_pandas(folder, "passengers").survived.isin([0, 1]).sum()
    for _, rows in actual.groupby("survived"):
        assert (
            abs((rows.side == "test").sum() - len(rows) / 5) <= 2 * len(rows) ** 0.5 + 1
        )
