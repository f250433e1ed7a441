"""Select a representative train/test split seed, whose test score is not unusually high or low.

A neighbour search per seed would repeat the same work hundreds of times. Instead, each row's
neighbours are found once, in a list long enough to hold k training rows for nearly any seed, and
each row carries a bitmask with one train/test bit per seed. The list includes the neighbours'
bitmasks, so the majority vote can be computed directly. Rows whose list is too short are retried
with a longer one, so the result is exact.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_list_array, to_matrix
from foldwise.functions.checks import require_numeric
from foldwise.functions.nearest import Metric
from foldwise.functions.values import (
    column,
    feature_vector,
    is_complete,
    is_binary_label,
)
from foldwise.operators import metrics
from foldwise.operators.neighbors import NeighborIndex
from foldwise.operators.splits import (
    find_digest_cutoffs,
    allocate_test_quotas,
    count_labels,
)
from foldwise.session import create_local_dataframe, materialize, ensure_parallelism

WORD_BITS = 64
LIST_LENGTH_PER_NEIGHBOR = 5
_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def _train_bits(seeds: Sequence[int], cutoffs: Sequence[Sequence[str]]) -> Column:
    """Build a bitmask of 64-bit words with one bit per seed, set if the row is a training row."""
    rules = [
        f"struct({s} AS seed, array{tuple(c)} AS cutoffs)"
        for s, c in zip(seeds, cutoffs)
    ]
    in_train = "md5(concat_ws(':', rule.seed, id)) >= rule.cutoffs[label]"
    words = [
        f"aggregate(array({', '.join(rules[start : start + WORD_BITS][::-1])}), 0L, "
        f"(bits, rule) -> shiftleft(bits, 1) | bigint({in_train}))"
        for start in range(0, len(rules), WORD_BITS)
    ]
    return F.expr(f"array({', '.join(words)})")


def _majority_bits(n_seeds: int, k: int) -> Column:
    """Build a per-seed bitmask of the majority label of the first k training rows in ``_neighbors``.

    The result is null if the list holds fewer than k training rows for at least one seed.
    """
    n_words = -(-n_seeds // WORD_BITS)

    @F.arrow_udf("array<bigint>")
    def majority_vote(neighbors: pa.Array) -> pa.Array:
        items = neighbors.flatten()
        lengths = neighbors.value_lengths().to_numpy()
        words = np.column_stack([items.field(f"tag_{i}") for i in range(n_words)])
        labels = items.field("value").to_numpy()
        offsets = np.cumsum(lengths) - lengths
        n_votes, n_positive = np.zeros(
            (2, len(neighbors), n_words * WORD_BITS), np.int16
        )
        for rank in range(lengths.max()):
            item_idx = offsets + np.minimum(rank, lengths - 1)
            in_train = np.unpackbits(
                words[item_idx].view(np.uint8), axis=1, bitorder="little"
            )
            vote_mask = in_train.view(bool) & (n_votes < k) & (rank < lengths)[:, None]
            n_votes += vote_mask
            n_positive += vote_mask & (labels[item_idx, None] == 1)
        bits = np.packbits(2 * n_positive > k, axis=1, bitorder="little").view(np.int64)
        has_k_votes = (n_votes[:, :n_seeds] == k).all(axis=1)
        predictions = to_list_array(np.full(len(bits), n_words), pa.array(bits.ravel()))
        return predictions.take(pa.array(np.arange(len(bits)), mask=~has_k_votes))

    return majority_vote("_neighbors")


def _predict_all(rows: DataFrame, n_features: int, n_seeds: int, k: int) -> DataFrame:
    """Add ``predicted``, a bitmask of the row's predicted class for each seed."""
    points_df = rows.selectExpr(
        "id", "_vector AS vector", "array(double(label)) AS values", "in_train AS tags"
    )
    pending_df = rows.withColumn("_wants", F.lit(0))
    parts = []
    n_neighbors = LIST_LENGTH_PER_NEIGHBOR * k
    while not parts or not pending_df.isEmpty():
        index = NeighborIndex.build(
            points_df, n_neighbors, n_features, 1, n_tags=-(-n_seeds // WORD_BITS)
        )
        majority = _majority_bits(n_seeds, k)
        predicted_df = materialize(
            index.attach_summary(pending_df, Metric(), "predicted", majority)
        )
        parts.append(predicted_df.filter("predicted IS NOT NULL"))
        pending_df = predicted_df.filter("predicted IS NULL").drop("predicted")
        n_neighbors = 2 * n_neighbors
    return reduce(DataFrame.union, parts)


def _confusion_counts(
    n_seeds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's confusion counts per seed and split, without exploding the bitmasks."""
    n_words = -(-n_seeds // WORD_BITS)

    def count_set_bits(words: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            words.view(np.uint8), axis=1, count=n_seeds, bitorder="little"
        )
        return bits.sum(axis=0, dtype=np.int64)

    for batch in batches:
        in_train, predicted = (
            to_matrix(batch[name], n_words) for name in ("in_train", "predicted")
        )
        is_positive = batch["label"].to_numpy() == 1
        for is_train, in_split in enumerate([~in_train, in_train]):
            class_bits = in_split & predicted, in_split & ~predicted
            counts = [
                count_set_bits(words[mask])
                for words in class_bits
                for mask in (is_positive, ~is_positive)
            ]
            keys = {
                "number": np.arange(n_seeds),
                "is_train": np.full(n_seeds, is_train),
            }
            yield pa.record_batch(keys | dict(zip(_CONFUSION_COLUMNS, counts)))


def _f1_scores(
    rows: DataFrame, n_features: int, seeds: Sequence[int], k: int, test_share: float
) -> list[tuple[float, float]]:
    """Return the (train F1, test F1) pair for each seed."""
    *label_counts, _ = count_labels(rows, "label")
    quotas = allocate_test_quotas(label_counts, test_share)
    if not (n_train := sum(label_counts) - sum(quotas)):
        return [(0.0, 0.0)] * len(seeds)
    rows = ensure_parallelism(rows)
    cutoffs = find_digest_cutoffs(rows, "label", "id", seeds, label_counts, quotas)
    rows = materialize(rows.withColumn("in_train", _train_bits(seeds, cutoffs)))

    predicted_df = _predict_all(rows, n_features, len(seeds), min(k, n_train))
    schema = ", ".join(
        f"{name} bigint" for name in ("number", "is_train", *_CONFUSION_COLUMNS)
    )
    split_metrics = (
        predicted_df.select("label", "in_train", "predicted")
        .mapInArrow(partial(_confusion_counts, len(seeds)), schema)
        .groupBy("number", "is_train")
        .agg(*[F.sum(name).alias(name) for name in _CONFUSION_COLUMNS])
        .withColumns(metrics.classification_rates())
        .collect()
    )
    f1 = {(row.number, row.is_train): row.f1 for row in split_metrics}
    return [(f1[seed_idx, 1], f1[seed_idx, 0]) for seed_idx in range(len(seeds))]


def rate_split_seeds(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    id_column: str,
    seeds: Sequence[int] = range(1, 200),
    k: int = 5,
    test_share: float = 0.2,
) -> DataFrame:
    """Return the k-NN train F1, test F1 and test-to-train ratio for each split seed.

    ``is_chosen`` marks the first seed whose ratio is nearest the mean ratio. A training row can
    be its own neighbour. Features must have no missing values.
    """
    require_numeric(df, [*features, label, id_column], "rate_split_seeds")
    spark = df.sparkSession
    labelled_df = df.filter(is_binary_label(label))
    if not labelled_df.filter(~is_complete(features)).isEmpty():
        raise ValueError(
            "rate_split_seeds: some rows lack a feature; impute them first"
        )
    rows = labelled_df.select(
        column(id_column).cast("bigint").alias("id"),
        column(label).cast("int").alias("label"),
        feature_vector(features).alias("_vector"),
    )
    scores = _f1_scores(rows, len(features), seeds, k, test_share)
    ratios = {seed: test / train for seed, (train, test) in zip(seeds, scores) if train}
    mean_ratio = sum(ratios.values()) / len(ratios) if ratios else None
    chosen_seed = min(
        ratios, key=lambda seed: abs(ratios[seed] - mean_ratio), default=None
    )
    return create_local_dataframe(
        spark,
        [
            (seed, *f1_pair, ratios.get(seed), mean_ratio, seed == chosen_seed)
            for seed, f1_pair in zip(seeds, scores)
        ],
        "seed int, train_f1 double, test_f1 double, ratio double, mean_ratio double, "
        "is_chosen boolean",
    )
