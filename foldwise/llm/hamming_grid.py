"""Near-duplicate detection for 64-bit fingerprints, using a grid-based range join.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

Adjacent counts on an axis are separated by a boundary. There are 64 boundaries in total, and points
at distance d are separated by d of them. The boundaries are assigned round-robin to g groups, and
each way of excluding d groups defines a grid. For any d boundaries that separate two points, some
grid excludes them all, so the points share a cell in that grid. The join is therefore exact:
compare the points within each cell, prune pairs by Manhattan distance, and verify the remaining
candidates by Hamming distance.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.joins import LookupTable
from foldwise.session import materialize

CELL_OCCUPANCY = 256
"""Comparing a point with this many others costs about as much as shuffling it to more grids."""
MAX_GRIDS = 128


def encode_segment_counts(column_name: str, segment_bits: int) -> Column:
    """Encode each segment's popcount in unary, by setting that many of the segment's low bits.

    Each set bit marks a boundary that the point lies above, so the Manhattan distance between two
    points equals the Hamming distance between their encodings.
    """
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError(
            f"segments must have 2, 4, 8, 16 or 32 bits, not {segment_bits}"
        )
    mask = (1 << segment_bits) - 1
    popcounts = {
        offset: f"bit_count(({column_name} >>> {offset}) & {mask}L)"
        for offset in range(0, 64, segment_bits)
    }
    return F.expr(
        " | ".join(
            f"(((1L << {n}) - 1) << {offset})" for offset, n in popcounts.items()
        )
    )


def build_grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return each grid's boundaries as a signed bit mask.

    More points produce finer grids, which does not change the matches found.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    cdf = (
        np.cumsum([math.comb(segment_bits, k) for k in range(segment_bits)])
        / 2**segment_bits
    )
    collision_probability = np.prod(cdf**2 + (1 - cdf) ** 2) ** (64 / segment_bits)
    n_groups = max_distance + 1
    while (
        n_points * collision_probability ** (1 - max_distance / n_groups)
        > CELL_OCCUPANCY
        and 1 < math.comb(n_groups + 1, max_distance) <= MAX_GRIDS
    ):
        n_groups += 1
    masks = [
        sum(
            1 << boundary
            for boundary in range(64)
            if boundary % n_groups not in excluded_groups
        )
        for excluded_groups in combinations(range(n_groups), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    block_size: int = 1024,
) -> DataFrame:
    """Return edges ``(one, other)`` that connect fingerprints within ``max_distance`` bits.

    ``fingerprints`` must have distinct values in a long column ``fingerprint`` and is scanned three
    times. Tasks emit a spanning forest of their matches, so a cluster of n near-duplicates yields
    about n edges per grid. An edge's endpoints may therefore match only transitively.
    """
    grid_masks = F.lit(
        build_grid_masks(fingerprints.count(), max_distance, segment_bits)
    ).cast("array<bigint>")
    points = fingerprints.select(
        "fingerprint", encode_segment_counts("fingerprint", segment_bits).alias("point")
    )
    cell_points = points.withColumn("walls", F.explode(grid_masks)).selectExpr(
        "fingerprint", "point", "xxhash64(walls, point & walls) AS cell"
    )
    tiles = (
        _assign_tiles(cell_points, block_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_find_tile_edges, max_distance=max_distance), "one bigint, other bigint"
    )


def _assign_tiles(cell_points: DataFrame, block_size: int) -> DataFrame:
    """Split skewed cells into blocks, with one tile per block pair. Other cells get one tile."""
    block_counts = cell_points.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    skewed_cells = LookupTable.of(
        materialize(block_counts.filter("n_blocks > 1")), ["cell"]
    )
    block_pairs = (
        skewed_cells.attach(cell_points)
        .fillna(1, ["n_blocks"])
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), n_blocks) AS own",
            "explode(sequence(0, n_blocks - 1)) AS partner",
        )
    )
    tile_expr = "xxhash64(cell, least(own, partner), greatest(own, partner)) AS tile"
    return block_pairs.selectExpr(tile_expr, "point", "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches so that no tile is split. Yields matrices with one row per column."""
    pending = np.empty((3, 0), np.uint64)
    for batch in batches:
        pending = np.hstack(
            [pending, [values.to_numpy().view(np.uint64) for values in batch]]
        )
        n_complete = np.count_nonzero(pending[0] != pending[0, -1:])
        yield pending[:, :n_complete]
        pending = pending[:, n_complete:]
    yield pending


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tiles, points, fingerprints in _rebatch_by_tile(batches):
        unique_fingerprints, nodes = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(unique_fingerprints))
        rows = np.arange(len(tiles))
        n_following = (
            np.searchsorted(tiles.view(np.int64), tiles.view(np.int64), "right")
            - rows
            - 1
        )
        for offset in count(1):
            rows = rows[n_following[rows] >= offset]
            if not len(rows):
                break
            candidates = rows[
                np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
            ]
            distances = np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            candidates = candidates[distances <= max_distance]
            roots = _union_sets(roots, nodes[candidates], nodes[candidates + offset])
        has_parent = roots != np.arange(len(roots))
        yield pa.record_batch(
            [unique_fingerprints[has_parent], unique_fingerprints[roots[has_parent]]],
            ["one", "other"],
        )


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of the given node pairs and return each node's root."""
    while not np.array_equal(roots[src], roots[dst]):
        root_pairs = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
