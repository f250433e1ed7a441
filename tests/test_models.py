"""Test classifiers on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from foldwise.models import blocks
from foldwise.models.linear import Logistic, ConvergenceError
from foldwise.models.svm import SupportVectors
from tests import brute_force
from tests.helpers import XOR_COLUMNS, to_pandas, to_spark, make_xor_data

TRAIN = make_xor_data(900, seed=0)
TEST = make_xor_data(300, seed=1)


def _predict_scores(spark, model, pdf: pd.DataFrame) -> np.ndarray:
    return to_pandas(model.transform(to_spark(spark, pdf)), "id").score.to_numpy()


def test_fit_raises_convergence_error_when_max_scans_is_reached(spark):
    with pytest.raises(ConvergenceError, match="max_scans"):
        Logistic(*XOR_COLUMNS, max_scans=1).fit(to_spark(spark, TRAIN))


def test_tree_aggregation_with_multiple_blocks_per_partition(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 40)
    monkeypatch.setattr(blocks, "ENOUGH_PARTITIONS", 10)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)
    model = Logistic(*XOR_COLUMNS, c=0.5).fit(to_spark(spark, TRAIN))
    expected = brute_force.logistic_weights(TRAIN[XOR_COLUMNS[0]], TRAIN.label, 0.5)
    np.testing.assert_allclose(list(model.terms.values()), expected, atol=1e-9)


def test_blocks_recover_after_cache_is_cleared(spark):
    examples_df = spark.range(100).selectExpr("id", "array(1D) AS x", "0D AS y")
    with blocks.Blocks.of(examples_df, n_rows=100, values_per_row=1) as dataset:
        for _ in range(n_updates := blocks.UPDATES_PER_CHECKPOINT + 2):
            dataset.update(lambda block: {**block, "y": block["y"] + 1})
        spark.catalog.clearCache()
        assert dataset.total(lambda block: (block["y"].sum(),)) == (100 * n_updates,)


def test_update_runs_once_and_unpersists_previous_blocks(spark):
    examples_df = spark.range(100).selectExpr("id", "array(1D) AS x", "0D AS y")
    n_updated_rows = spark.sparkContext.accumulator(0)

    def increment_labels(block):
        n_updated_rows.add(len(block["y"]))
        return {**block, "y": block["y"] + 1}

    with blocks.Blocks.of(examples_df, n_rows=100, values_per_row=1) as dataset:
        for n_updates in range(1, blocks.UPDATES_PER_CHECKPOINT + 2):
            previous_df = dataset.frame
            dataset.update(increment_labels)
            sums = [dataset.total(lambda block: (block["y"].sum(),)) for _ in range(2)]
            assert (
                sums == [(100 * n_updates,)] * 2
                and n_updated_rows.value == 100 * n_updates
            )
            assert (
                dataset.frame.storageLevel.useMemory
                and not previous_df.storageLevel.useMemory
            )
    assert not dataset.frame.storageLevel.useMemory
