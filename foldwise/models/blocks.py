"""Training data stored as blocks of NumPy arrays, for iterative algorithms.

Rows are hash-partitioned by id into blocks of bounded size. Each block is cached as a single binary
value, because converting rows to arrays in each of hundreds of scans would cost more than the
computation itself. A scan computes partial aggregates per block, such as gradients or histograms,
and only those are shuffled and merged. Multiple models can share a scan.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from foldwise.functions.arrays import to_matrix, splitmix64_hash
from foldwise.models.base import FOLD_SCORES_SCHEMA, Folds
from foldwise.session import materialize

BLOCK_ROWS = 65_536
BLOCK_VALUES = 1_000_000
MIN_PARTITION_ROWS = 4096
BLOCKS_PER_TASK = 32
MAX_PARTITION_ROWS = BLOCKS_PER_TASK * BLOCK_ROWS
PARTITIONS_PER_WAVE = 8
ENOUGH_PARTITIONS = 4096
MERGE_FAN_IN = 32
MAX_COLLECTED_VALUES = 100_000
UPDATES_PER_CHECKPOINT = 4
MIN_LIBRARY_OBJECTS = 10_000
BATCH_BYTES = 1_000_000
NO_FOLD = -1
_PARTIALS_SCHEMA = StructType().add("part", LongType()).add("payload", BinaryType())

Block = dict[str, np.ndarray]
"""``id``, ``x``, ``y`` and ``fold_no`` arrays sorted by id, plus any model-specific entries."""
BlockTransform = Callable[[Block], Block]
Aggregates = tuple
BlockAggregator = Callable[[Block], Aggregates]
PartitionAggregator = Callable[[Iterable[Block]], Aggregates]
"""Aggregates all blocks in a partition (at least one) into a single result."""
KeyedAggregator = Callable[[Iterable[Block]], Iterable[tuple[int, Aggregates]]]
"""Like ``PartitionAggregator``, but yields (key, aggregates) pairs that are merged per key."""
Combiner = Callable[[Aggregates, Aggregates], Aggregates]


def partition_count(n_rows: int) -> int:
    """Return the number of partitions for the training data. No model depends on this value.

    Small tables fit in one wave of tasks. As tables grow, the partition count increases first,
    then the partition size.
    """
    if n_rows <= PARTITIONS_PER_WAVE * BLOCK_ROWS:
        return max(2, min(PARTITIONS_PER_WAVE, n_rows // MIN_PARTITION_ROWS))
    wave_aligned = PARTITIONS_PER_WAVE * math.ceil(
        n_rows / BLOCK_ROWS / PARTITIONS_PER_WAVE
    )
    return max(
        min(wave_aligned, ENOUGH_PARTITIONS), math.ceil(n_rows / MAX_PARTITION_ROWS)
    )


def _scan_task_count(n_rows: int, block_rows: float, n_cores: int) -> int:
    """Return a task count that minimises waves, since task startup costs more than a block scan."""
    wave_size = max(n_cores, PARTITIONS_PER_WAVE)
    n_waves = max(1, math.ceil(n_rows / (wave_size * BLOCKS_PER_TASK * block_rows)))
    return min(partition_count(n_rows), wave_size * n_waves)


def add_sums(first: Aggregates, second: Aggregates) -> Aggregates:
    return tuple(left + right for left, right in zip(first, second))


def _to_block(rows: pa.Table) -> Block:
    rows = rows.sort_by("id")
    has_folds = "fold_no" in rows.column_names
    return {
        "id": rows["id"].to_numpy(),
        "x": to_matrix(rows["x"], len(rows["x"][0])),
        "y": rows["y"].to_numpy(),
        "fold_no": (
            rows["fold_no"].to_numpy() if has_folds else np.zeros(len(rows), np.int8)
        ),
    }


def _serialize_partial(part: int, value: object) -> pa.RecordBatch:
    return pa.record_batch({"part": [part], "payload": [pickle.dumps(value)]})


def _freeze_library_objects() -> None:
    """Exclude imports from the worker's post-task GC, which can take longer than a short scan."""
    if gc.get_freeze_count() < MIN_LIBRARY_OBJECTS:
        gc.freeze()


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part, payload in zip(batch["part"].to_pylist(), batch["payload"]):
            yield part, pickle.loads(payload.as_buffer())


def _iter_sorted_partials(parts: pa.Table) -> Iterator[Aggregates]:
    """Yield partial aggregates in ``part`` order so that floating-point sums are deterministic."""
    return (
        aggregates for _, aggregates in _unpacked(parts.sort_by("part").to_batches())
    )


def _reduce_groups(
    groups: GroupedData, reduce_fn: Callable[[pa.Table], object]
) -> DataFrame:
    """Reduce each group to one serialized value, keyed by its ``group`` column."""

    def reduce_group(group: pa.Table) -> pa.Table:
        _freeze_library_objects()
        return pa.Table.from_batches(
            [_serialize_partial(group["group"][0].as_py(), reduce_fn(group))]
        )

    return groups.applyInArrow(reduce_group, _PARTIALS_SCHEMA)


@contextmanager
def _limit_arrow_batch_size(context: SparkContext) -> Iterator[None]:
    """Cap the Arrow batch size so this thread's tasks stream blocks instead of buffering them."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = context.getLocalProperty(config_key)
    context.setLocalProperty(config_key, str(BATCH_BYTES))
    try:
        yield
    finally:
        context.setLocalProperty(config_key, previous_value)


@dataclass
class Blocks:
    """A persisted DataFrame with one row per block, backed by a reliable checkpoint."""

    frame: DataFrame
    n_partitions: int
    n_updates: int = 0
    superseded: list[DataFrame] = field(default_factory=list)

    SCANS_PER_UPDATE = 6
    """Persisting a cheap transform costs about as much as recomputing it in this many scans."""

    @classmethod
    @contextmanager
    def of(
        cls,
        examples: DataFrame,
        n_rows: int,
        values_per_row: int,
        n_blocks: int | None = None,
    ) -> Iterator["Blocks"]:
        """Hash-partition rows into ``n_blocks`` blocks, or size blocks from ``values_per_row``."""
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        block_rows = min(BLOCK_ROWS, BLOCK_VALUES / values_per_row)
        n_partitions = _scan_task_count(n_rows, block_rows, n_cores)
        if n_blocks:
            n_partitions = min(n_blocks, max(n_partitions, n_cores), ENOUGH_PARTITIONS)
        n_blocks = n_blocks or n_partitions * math.ceil(
            n_rows / n_partitions / block_rows
        )
        bucketed_df = examples.withColumn(
            "group", F.expr(f"pmod(xxhash64(id), {n_blocks})")
        )
        bucketed_df = bucketed_df.withColumn(
            "place", F.expr(f"int(group % {n_partitions})")
        )
        groups = bucketed_df.repartitionById(n_partitions, "place").groupBy(
            "place", "group"
        )
        blocks = cls(
            materialize(_reduce_groups(groups, _to_block)).persist(), n_partitions
        )
        try:
            yield blocks
        finally:
            blocks.frame.unpersist()
            blocks._release_superseded()

    @property
    def is_widely_spread(self) -> bool:
        """Whether there are enough partitions to justify a merge stage for large aggregates."""
        return self.n_partitions >= PARTITIONS_PER_WAVE

    def can_gather(self, n_values: int) -> bool:
        """Return whether the partial aggregates are few and small enough to collect directly."""
        return (
            not self.is_widely_spread
            and n_values * self.n_partitions <= MAX_COLLECTED_VALUES
        )

    def update(self, transform: BlockTransform) -> None:
        """Transform every block. The next scan caches the result and unpersists the old blocks."""
        updated_df = self.emit(
            lambda part, block: [_serialize_partial(part, transform(block))],
            _PARTIALS_SCHEMA,
        )
        self.n_updates += 1
        if not self.n_updates % UPDATES_PER_CHECKPOINT:
            updated_df = materialize(updated_df)
        self.superseded.append(self.frame)
        self.frame = updated_df.persist()

    def _release_superseded(self) -> None:
        while self.superseded:
            self.superseded.pop().unpersist()

    def _gathered(self, parts: DataFrame) -> list:
        with _limit_arrow_batch_size(parts.sparkSession.sparkContext):
            table = parts.toArrow()
        self._release_superseded()
        return list(_iter_sorted_partials(table))

    def emit(
        self,
        map_fn: Callable[[int, Block], Iterable[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Flat-map each (block index, block) pair to DataFrame rows."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, block in _unpacked(batches):
                yield from map_fn(part, block)

        return self.frame.mapInArrow(scan, schema)

    def _partials(
        self,
        map_fn: Callable[[int, Iterable[Block]], Iterable],
        block_range: range | None = None,
    ) -> DataFrame:
        """Map each (partition index, blocks) pair to serialized partial aggregates."""
        n_parts = self.n_partitions

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _freeze_library_objects()
            indexed_blocks = _unpacked(batches)
            if first := next(indexed_blocks, None):
                blocks = (block for _, block in chain([first], indexed_blocks))
                yield from map_fn(first[0] % n_parts, blocks)

        selected_df = (
            self.frame.filter(f"part BETWEEN {block_range[0]} AND {block_range[-1]}")
            if block_range
            else self.frame
        )
        return selected_df.mapInArrow(scan, _PARTIALS_SCHEMA)

    def total(
        self,
        agg_fn: BlockAggregator,
        merge: Combiner = add_sums,
        block_range: range | None = None,
    ) -> Aggregates:
        """Compute small aggregates in one scan, merging within each task and then by tree reduction.

        ``block_range`` selects blocks by index; the result is empty if they contain no rows.
        """
        return self.tally(
            lambda blocks: reduce(merge, map(agg_fn, blocks)), merge, block_range
        )

    def large_total(
        self, agg_fn: BlockAggregator, n_values: int, merge: Combiner = add_sums
    ) -> Aggregates:
        """Like ``total``, but merge on executors if ``n_values`` per task is too much to collect."""
        return self.large_tally(
            lambda blocks: reduce(merge, map(agg_fn, blocks)), n_values, merge
        )

    def large_tally(
        self,
        agg_fn: PartitionAggregator,
        n_values: int,
        merge: Combiner = add_sums,
        block_range: range | None = None,
    ) -> Aggregates:
        """Like ``large_total``, but aggregate all blocks in a partition together."""
        if (
            not self.is_widely_spread
            or n_values * self.n_partitions <= MAX_COLLECTED_VALUES
        ):
            return self.tally(agg_fn, merge, block_range)
        results = self.tally_in_pieces(
            lambda blocks: [(0, agg_fn(blocks))], 1, merge, tuple, block_range
        )
        return next(iter(results), ())

    def tally(
        self,
        agg_fn: PartitionAggregator,
        merge: Combiner,
        block_range: range | None = None,
    ) -> Aggregates:
        """Like ``total``, for when accumulating per partition is cheaper than merging per block."""
        n_parts = remaining = self.n_partitions
        partials = self._partials(
            lambda part, blocks: [_serialize_partial(part, agg_fn(blocks))], block_range
        )
        while (
            min(remaining, len(block_range) if block_range else n_parts) > MERGE_FAN_IN
        ):
            groups = partials.selectExpr(
                "*", f"part div {MERGE_FAN_IN} AS group"
            ).groupBy("group")
            partials = _reduce_groups(
                groups, lambda parts: reduce(merge, _iter_sorted_partials(parts))
            )
            remaining = math.ceil(remaining / MERGE_FAN_IN)
        collected = self._gathered(partials)
        return reduce(merge, collected) if collected else ()

    def tally_in_pieces(
        self,
        agg_fn: KeyedAggregator,
        n_keys: int,
        merge: Combiner,
        finalize: Callable[[Aggregates], object],
        block_range: range | None = None,
    ) -> list:
        """Aggregate by key in one scan, for aggregates too large to collect to the driver.

        Each task shuffles one value per key. The values are tree-reduced, and ``finalize`` is
        applied to each key's result on the executors.
        """
        n_levels, fan_in, remaining = 1, MERGE_FAN_IN, self.n_partitions
        while fan_in**n_levels < remaining:
            n_levels += 1

        def emit_keyed_partials(
            part: int, blocks: Iterable[Block]
        ) -> Iterator[pa.RecordBatch]:
            for key, aggregates in agg_fn(blocks):
                yield _serialize_partial(key * fan_in**n_levels + part, aggregates)

        def merge_partials(is_last: bool, parts: pa.Table) -> object:
            aggregates = reduce(merge, _iter_sorted_partials(parts))
            return finalize(aggregates) if is_last else aggregates

        partials = self._partials(emit_keyed_partials, block_range)
        for level in range(1, n_levels + 1):
            remaining = math.ceil(remaining / fan_in)
            n_tasks = min(
                n_keys * remaining, max(self.n_partitions, PARTITIONS_PER_WAVE)
            )
            keyed_df = partials.selectExpr("*", f"int(part div {fan_in}) AS group")
            groups = keyed_df.repartitionById(n_tasks, "group").groupBy("group")
            partials = _reduce_groups(
                groups, partial(merge_partials, level == n_levels)
            )
        return self._gathered(partials)


@dataclass
class LocalBlocks:
    """In-memory counterpart of ``Blocks`` for use inside a task, on data of already bounded size."""

    block: Block

    SCANS_PER_UPDATE = 1

    def can_gather(self, n_values: int) -> bool:
        return True

    def update(self, transform: BlockTransform) -> None:
        self.block = transform(self.block)

    def total(self, agg_fn: BlockAggregator, merge: Combiner = add_sums) -> Aggregates:
        return agg_fn(self.block)

    def large_total(
        self, agg_fn: BlockAggregator, n_values: int, merge: Combiner = add_sums
    ) -> Aggregates:
        return agg_fn(self.block)

    def tally(self, agg_fn: PartitionAggregator, merge: Combiner) -> Aggregates:
        return agg_fn([self.block])

    def tally_in_pieces(
        self,
        agg_fn: KeyedAggregator,
        n_keys: int,
        merge: Combiner,
        finalize: Callable[[Aggregates], object],
    ) -> list:
        return [finalize(aggregates) for _, aggregates in agg_fn([self.block])]


AnyBlocks = Blocks | LocalBlocks
Predict = Callable[[np.ndarray, int], np.ndarray]
"""Scores one held-out fold, returning one row of scores per candidate."""
TrainFn = Callable[[AnyBlocks, Sequence[int]], Predict]
"""Fits a group of candidates once per given fold, holding that fold out."""
CandidateGroups = Sequence[tuple[Sequence[int], TrainFn]]
"""One (candidate indices, training function) pair per group of candidates."""


def lowest_keys(count: int, *parts: Aggregates) -> Aggregates:
    """Merge (keys, items) pairs, keeping the ``count`` smallest distinct keys in any input order."""
    keys, items = map(np.concatenate, zip(*parts))
    keys, first = np.unique(keys, return_index=True)
    return keys[:count], items[first[:count]]


def sample_feature_rows(
    blocks: AnyBlocks, sample_specs: Sequence[tuple[int, int, int]]
) -> list[np.ndarray]:
    """For each (count, seed, held-out fold), sample the feature rows with the smallest id hashes."""
    counts = [count for count, _, _ in sample_specs]

    def sample_block(block: Block) -> Aggregates:
        train_masks = [block["fold_no"] != fold_no for _, _, fold_no in sample_specs]
        return tuple(
            lowest_keys(
                count, (splitmix64_hash(seed, block["id"][mask]), block["x"][mask])
            )
            for (count, seed, _), mask in zip(sample_specs, train_masks)
        )

    samples = blocks.total(
        sample_block, lambda left, right: tuple(map(lowest_keys, counts, left, right))
    )
    return [rows for _, rows in samples]


def _score_fold(
    block: Block, fold_no: int, candidates: Sequence[int], predict: Predict
) -> pa.RecordBatch:
    fold_mask = block["fold_no"] == fold_no
    scores = predict(block["x"][fold_mask], fold_no)
    return pa.record_batch(
        {
            "candidate": np.repeat(candidates, fold_mask.sum()).astype(np.int32),
            "fold_no": np.full(scores.size, fold_no, np.int32),
            "label": np.tile(block["y"][fold_mask], len(candidates)).astype(np.int32),
            "score": scores.ravel().astype(float),
        }
    )


def cross_validate_on_blocks(
    folds: Folds, groups: CandidateGroups, values_per_row: int
) -> DataFrame:
    """Cross-validate on distributed blocks. All fits in a group share each scan."""
    fold_numbers = range(folds.n_folds)
    with Blocks.of(folds.rows, folds.n_rows, values_per_row) as blocks:
        original_blocks = Blocks(blocks.frame, blocks.n_partitions)
        fitted = [
            (candidates, train(blocks, fold_numbers)) for candidates, train in groups
        ]
    return original_blocks.emit(
        lambda _, block: (
            _score_fold(block, fold_no, *fit)
            for fit in fitted
            for fold_no in fold_numbers
        ),
        FOLD_SCORES_SCHEMA,
    )


def cross_validate_per_task(folds: Folds, groups: CandidateGroups) -> DataFrame:
    """Cross-validate a sample that fits in one block, using one task per group and fold."""
    tasks = [(*group, fold_no) for group in groups for fold_no in range(folds.n_folds)]

    def run_task(rows: pa.Table) -> pa.Table:
        candidates, train, fold_no = tasks[rows["task"][0].as_py()]
        block = _to_block(rows)
        predict = train(LocalBlocks(block), [fold_no])
        return pa.Table.from_batches([_score_fold(block, fold_no, candidates, predict)])

    replicated_df = folds.rows.selectExpr(
        "*", f"explode(sequence(0, {len(tasks) - 1})) AS task"
    )
    replicated_df = replicated_df.repartitionById(len(tasks), "task")
    return replicated_df.groupBy("task").applyInArrow(run_task, FOLD_SCORES_SCHEMA)
