"""Tests for the cost of training data scans in tasks, jobs and bytes collected to the driver."""

import numpy as np
import pytest
from pyspark import TaskContext
from foldwise.models import blocks, svm
from foldwise.models.linear import Logistic
from tests import brute_force
from tests.helpers import XOR_COLUMNS, to_pandas, to_spark, make_xor_data

TRAIN = make_xor_data(900, seed=0)
TEST = make_xor_data(300, seed=1)


@pytest.fixture
def gathered(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each Arrow table collected during the test."""
    sizes, dataframe_cls = [], type(spark.range(1))
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return sizes


def test_scan_of_many_blocks_runs_in_one_task_wave(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    tasks_per_wave = max(
        spark.sparkContext.defaultParallelism, blocks.PARTITIONS_PER_WAVE
    )
    n_rows = 5 * tasks_per_wave * blocks.BLOCK_ROWS
    examples = spark.range(n_rows).selectExpr("id", "array(1D) AS x", "1D AS y")
    with blocks.Blocks.of(examples, n_rows, values_per_row=1) as train_blocks:
        assert train_blocks.frame.rdd.getNumPartitions() == tasks_per_wave
        assert train_blocks.total(lambda block: (np.sum(block["y"]), 1)) == (
            n_rows,
            5 * tasks_per_wave,
        )


def test_shards_are_tree_aggregated_and_finalized_once(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_PARTITION_ROWS", 10)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)

    def sum_ids_by_remainder(partition_blocks):
        ids = np.concatenate([block["id"] for block in partition_blocks])
        return [(shard, (ids[ids % 3 == shard].sum(),)) for shard in range(3)]

    examples = spark.range(100).selectExpr("id", "array(1D) AS x", "0D AS y")
    with blocks.Blocks.of(examples, n_rows=100, values_per_row=1) as train_blocks:
        actual = train_blocks.tally_in_pieces(
            sum_ids_by_remainder, 3, blocks.add_sums, lambda sums: -sums[0]
        )
    assert actual == [-sum(range(shard, 100, 3)) for shard in range(3)]


def test_scan_receives_one_large_block_per_batch(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BATCH_BYTES", 100)
    monkeypatch.setattr(blocks, "ENOUGH_PARTITIONS", 2)
    n_batches = spark.sparkContext.accumulator(0)
    original_unpack = blocks._unpacked

    def spy_unpack(batches):
        for batch in batches:
            n_batches.add(int(TaskContext.get() is not None))
            yield from original_unpack([batch])

    monkeypatch.setattr(blocks, "_unpacked", spy_unpack)
    examples = spark.range(600).selectExpr("id", "array(1D) AS x", "0D AS y")
    with blocks.Blocks.of(
        examples, n_rows=600, values_per_row=1, n_blocks=6
    ) as train_blocks:
        assert train_blocks.total(lambda block: (len(block["y"]),)) == (600,)
    assert n_batches.value == 6


def test_fit_with_many_features_collects_one_hessian_per_scan(
    spark, monkeypatch, gathered
):
    monkeypatch.setattr(blocks, "MIN_PARTITION_ROWS", 100)
    features = [f"is_{i}" for i in range(120)]
    indicators = [
        f"double(id % 120 = {i}) AS {name}" for i, name in enumerate(features)
    ]
    train_df = spark.range(1200).selectExpr(
        "id", "int(id % 7 < 3) AS label", *indicators
    )
    model = Logistic(features, "label", "id").fit(train_df)
    assert max(gathered) < 1.5 * 8 * len(features) ** 2
    train_pdf = to_pandas(train_df, "id")
    expected = brute_force.logistic_weights(train_pdf[features], train_pdf.label, 1.0)
    np.testing.assert_allclose(list(model.terms.values()), expected, atol=1e-7)


def test_large_kernel_fit_limits_stored_features_and_trains_on_all_rows(
    spark, monkeypatch
):
    train_df = to_spark(spark, make_xor_data(6000, seed=2))
    payload_sizes = []
    original_update = blocks.Blocks.update

    def spy_update(self, update_fn):
        original_update(self, update_fn)
        payload_sizes.append(self.frame.selectExpr("sum(length(payload))").first()[0])

    def get_scores_and_peak_bytes() -> tuple[np.ndarray, int]:
        payload_sizes.clear()
        model = svm.SupportVectors(*XOR_COLUMNS, n_landmarks=64).fit(train_df)
        return to_pandas(model.transform(to_spark(spark, TEST)), "id").score, max(
            payload_sizes
        )

    monkeypatch.setattr(blocks.Blocks, "update", spy_update)
    expected, baseline_bytes = get_scores_and_peak_bytes()
    monkeypatch.setattr(svm, "MAX_STORED_ROWS", 500)
    scores, n_bytes = get_scores_and_peak_bytes()
    assert n_bytes < baseline_bytes / 5
    assert np.abs(scores - expected).mean() < 0.002
