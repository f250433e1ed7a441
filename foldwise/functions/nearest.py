"""Spatial indexing for the k-nearest-neighbour join: candidate cell lookup and per-cell search.

Each point has a feature ``vector`` and target ``values``, with NaN marking missing entries. A query
requests one target, and only points with a value for that target can be its neighbours.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from foldwise.functions.values import TIE_DECIMALS

RARE_CELL = -1
"""Fallback cell for points whose missing-feature pattern is too rare to get dedicated cells."""
APPROXIMATE_RADIUS_FACTOR = 0.75
MIN_PAGE_ROWS = 16
QUERY_BATCH_SIZE = 64
MAX_PAIRS = 2_000_000


class Metric(NamedTuple):
    """Distance metric: the sum of |difference| ** p over features, rounded so ties are exact.

    With ``skip_missing``, only features present on both sides count, and the sum is scaled up to
    the full feature count. With ``exact=False``, a box is visited only if it could contain a point
    within three quarters of the current k-th distance, so each returned neighbour is at most a
    third farther away than the true one.
    """

    p: int = 2
    skip_missing: bool = False
    exact: bool = True


class CellTree(NamedTuple):
    """Array-backed k-d trees whose leaves are the cells. Node i is the root for ``patterns[i]``.

    Points at or below ``cut`` on a node's ``axis`` go to node ``left``, the rest to ``left + 1``.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    patterns: np.ndarray


def _distance(diffs: Iterable[np.ndarray], metric: Metric) -> np.ndarray:
    """Compute distances from per-feature differences. Incomparable pairs get infinity."""
    total, n_shared, n_features = 0.0, 0, 0
    with np.errstate(all="ignore"):
        for diff in diffs:
            term = diff * diff if metric.p == 2 else np.abs(diff)
            if metric.skip_missing:
                n_shared, term = n_shared + ~np.isnan(term), np.fmax(term, 0)
            total, n_features = total + term, n_features + 1
        if metric.skip_missing:
            total = n_features * (total / n_shared)
        rounded = np.round(total, TIE_DECIMALS)
    # ``minimum`` clamps overflow to a finite value and propagates NaN; ``fmin`` maps NaN to inf.
    return np.fmin(np.minimum(rounded, np.finfo(float).max), np.inf)


def _offset_to_interval(
    value: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.minimum(np.maximum(value, low), high) - value


def _should_visit_box(
    bound: np.ndarray, radius: np.ndarray, metric: Metric
) -> np.ndarray:
    if metric.exact:
        return (bound <= radius) & (bound < np.inf)
    return bound < radius * APPROXIMATE_RADIUS_FACTOR**metric.p


def _find_median_split(vectors: np.ndarray) -> tuple[int, float] | None:
    """Return the (axis, threshold) that splits the highest-variance feature near its median.

    The threshold separates two distinct values. Returns None if all rows are equal.
    """
    varies = vectors.max(axis=0) > vectors.min(axis=0)
    if not varies.any():
        return None
    with np.errstate(all="ignore"):
        axis = int(np.argmax(np.where(varies, np.nan_to_num(vectors.var(axis=0)), -1)))
    values = np.sort(vectors[:, axis])
    boundaries = np.flatnonzero(values[1:] > values[:-1])
    split = boundaries[np.argmin(np.abs(2 * (boundaries + 1) - len(values)))]
    midpoint = values[split] / 2 + values[split + 1] / 2
    return axis, (
        midpoint if values[split] <= midpoint < values[split + 1] else values[split]
    )


def _find_presence_patterns(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct patterns of non-missing features and each point's pattern index."""
    present = ~np.isnan(vectors)
    packed = np.ascontiguousarray(np.packbits(present, axis=1))
    keys = packed.view(f"S{packed.shape[1]}").ravel()
    _, first_rows, pattern_ids = np.unique(keys, return_index=True, return_inverse=True)
    return present[first_rows], pattern_ids


def build_cell_tree(
    vectors: np.ndarray, cell_rows: int, min_rows: int = 1
) -> tuple[CellTree, list[np.ndarray]]:
    """Build a k-d tree per presence pattern, splitting nodes with more than ``cell_rows`` points.

    Returns the trees and the row indices of each cell.
    """
    patterns, pattern_ids = _find_presence_patterns(vectors)
    frequent_ids = np.flatnonzero(np.bincount(pattern_ids) >= min_rows)
    node_rows = [
        np.flatnonzero(pattern_ids == pattern_id) for pattern_id in frequent_ids
    ]
    axes, thresholds, left, leaves = [], [], [], []
    # Children are appended during iteration, so the loop visits them breadth-first.
    for node, rows in enumerate(node_rows):
        node_rows[node] = None
        split = _find_median_split(vectors[rows]) if len(rows) > cell_rows else None
        axis, threshold = split or (0, 0.0)
        axes.append(axis)
        thresholds.append(threshold)
        left.append(len(node_rows) if split else -1)
        if split:
            goes_left = vectors[rows, axis] <= threshold
            node_rows += [rows[goes_left], rows[~goes_left]]
        else:
            leaves.append(rows)
    node_arrays = (
        np.array(axes, np.int32),
        np.array(thresholds),
        np.array(left, np.int32),
    )
    return CellTree(*node_arrays, patterns[frequent_ids]), leaves


def assign_cells(tree: CellTree, vectors: np.ndarray) -> np.ndarray:
    """Return the cell that each point belongs to."""
    roots = {pattern.tobytes(): root for root, pattern in enumerate(tree.patterns)}
    patterns, pattern_ids = _find_presence_patterns(vectors)
    node = np.array(
        [roots.get(pattern.tobytes(), RARE_CELL) for pattern in patterns], int
    )
    node = node[pattern_ids]
    active = np.flatnonzero(node != RARE_CELL)
    while (active := active[tree.left[node[active]] >= 0]).size:
        parent = node[active]
        node[active] = tree.left[parent] + (
            vectors[active, tree.axis[parent]] > tree.cut[parent]
        )
    return node


def find_candidate_cells(
    tree: CellTree,
    queries: np.ndarray,
    required: np.ndarray | None,
    radius: np.ndarray | None,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, cell) pairs to search, sorted by query.

    Without ``radius``, these are the cells at distance zero; with it, the other cells in range.
    ``required`` optionally gives, per query, a feature that the cell's points must have.
    """
    all_roots = np.ones((len(queries), len(tree.patterns)), bool)
    query, root = np.nonzero(
        all_roots if required is None else tree.patterns[:, required].T
    )
    root_diffs = np.where(tree.patterns[root], 0 * queries[query], np.nan)
    stack, pairs = [(query, root, root_diffs)], []
    while stack:
        query, node, diffs = stack.pop()
        bound, is_leaf = _distance(diffs.T, metric), tree.left[node] < 0
        in_range = (
            bound == 0
            if radius is None
            else _should_visit_box(bound, radius[query], metric)
        )
        is_candidate = in_range & is_leaf & (radius is None or bound > 0)
        pairs.append(np.stack([query[is_candidate], node[is_candidate]]))

        query, node, diffs = (
            array[in_range & ~is_leaf] for array in (query, node, diffs)
        )
        # The near child inherits its parent's bound; the far child's uses the offset to the split.
        split_offset = queries[query, tree.axis[node]] - tree.cut[node]
        far_diffs = diffs.copy()
        far_diffs[np.arange(len(node)), tree.axis[node]] = split_offset
        near_child = query, tree.left[node] + (split_offset > 0), diffs
        far_child = query, tree.left[node] + ~(split_offset > 0), far_diffs
        if diffs.size > MAX_PAIRS:
            stack += [near_child, far_child]
        elif diffs.size:
            stack.append(tuple(map(np.concatenate, zip(near_child, far_child))))
    query, cell = np.hstack(pairs)
    order = np.argsort(query, kind="stable")
    return query[order], cell[order]


def intersects_any_box(
    lows: np.ndarray,
    highs: np.ndarray,
    queries: np.ndarray,
    required: np.ndarray | None,
    radius: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    """Check whether each query is within its radius of any box with its ``required`` feature."""
    hits = np.zeros(len(queries), bool)
    for low, high in zip(lows, highs):
        bound = _distance(map(_offset_to_interval, queries.T, low, high), metric)
        hits |= _should_visit_box(bound, radius, metric) & (
            required is None or ~np.isnan(low[required])
        )
    return hits


class Surroundings(NamedTuple):
    """Bounding boxes of the cells, expanded by a margin, and of the nodes that enclose them."""

    cells: CellTree
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, tree: CellTree, margins: np.ndarray) -> "Surroundings":
        high = np.full((len(tree.left), tree.patterns.shape[1]), np.inf)
        low = -high
        internal_nodes = np.flatnonzero(tree.left >= 0)
        for node, left in zip(internal_nodes, tree.left[internal_nodes]):
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, tree.axis[node]] = low[left + 1, tree.axis[node]] = tree.cut[
                node
            ]
        low = low - margins[:, None]
        high = high + margins[:, None]
        for node in internal_nodes[::-1]:
            children = slice(tree.left[node], tree.left[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return cls(tree, low, high)

    def holding(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, cell) pairs, sorted by point, for each expanded cell containing it."""
        point, node = np.nonzero(
            np.ones((len(vectors), len(self.cells.patterns)), bool)
        )
        pairs = [np.zeros((2, 0), int)]
        while len(point):
            coords = vectors[point]
            left = self.cells.left[node]
            inside = ((self.low[node] <= coords) & (coords <= self.high[node])).all(
                axis=1
            )
            in_leaf = inside & (left < 0)
            descend = inside & (left >= 0)
            pairs.append(np.stack([point[in_leaf], node[in_leaf]]))
            point = np.repeat(point[descend], 2)
            node = (left[descend, None] + [0, 1]).ravel()
        point, cell = np.hstack(pairs)
        order = np.argsort(point, kind="stable")
        return point[order], cell[order]

    def clearance(self, queries: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Return the gap between each query and the nearest face of its expanded cell."""
        return np.minimum(queries - self.low[cell], self.high[cell] - queries).min(
            axis=1
        )

    def nearest_outside(
        self, queries: np.ndarray, cell: np.ndarray, metric: Metric
    ) -> np.ndarray:
        """Return a lower bound on each query's distance to any point outside its expanded cell."""
        return _distance([self.clearance(queries, cell)], metric)


class Pages(NamedTuple):
    """Index of one cell's points, sorted by id and grouped by proximity into about sqrt(n) pages.

    ``rows`` and ``features`` hold each page's points, padded to equal length with -1 and NaN.
    ``lacks`` is the missing-value mask per target. ``low`` and ``high`` are each page's bounds.
    """

    ids: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    lacks: np.ndarray
    page_lacks: np.ndarray
    tags: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, values: np.ndarray, tags: np.ndarray
    ) -> "Pages":
        order = np.argsort(ids)
        ids = ids[order]
        vectors = vectors[order]
        values = values[order]
        page_size = max(MIN_PAGE_ROWS, int(0.6 * np.sqrt(len(ids))))
        _, leaves = build_cell_tree(vectors, page_size)
        pages = [
            leaf[i : i + page_size]
            for leaf in leaves
            for i in range(0, len(leaf), page_size)
        ]
        rows = np.full((len(pages), page_size), -1)
        for padded, page in zip(rows, sorted(pages, key=lambda page: page[0])):
            padded[: len(page)] = page
        features = np.ascontiguousarray(np.where(rows >= 0, vectors.T[:, rows], np.nan))
        low = np.fmin.reduce(features, axis=2)
        high = np.fmax.reduce(features, axis=2)
        missing = np.ascontiguousarray(np.isnan(values.T[:, rows]) | (rows < 0))
        return cls(
            ids,
            values,
            rows,
            features,
            low,
            high,
            missing,
            missing.all(axis=2),
            tags[order],
        )

    def nearest(
        self,
        queries: np.ndarray,
        targets: np.ndarray,
        radius: np.ndarray,
        k: int,
        metric: Metric,
    ) -> tuple[np.ndarray, ...]:
        """Find up to k nearest neighbours within each query's radius.

        Returns the neighbour count per query, then the flattened distances, ids, values and tags.
        """
        top_k = np.empty((len(queries), k), complex)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            top_k[batch] = self._best(
                queries[batch], targets[batch], radius[batch], k, metric
            )
        is_found = (top_k.real < np.inf) & (top_k.real <= radius[:, None])
        counts = is_found.sum(axis=1)
        rows = top_k.imag[is_found].astype(int)
        values = self.values[rows, np.repeat(targets, counts)]
        return counts, top_k.real[is_found], self.ids[rows], values, *self.tags[rows].T

    def _best(
        self,
        queries: np.ndarray,
        targets: np.ndarray,
        radius: np.ndarray,
        k: int,
        metric: Metric,
    ) -> np.ndarray:
        """Scan each query's pages nearest first, until the next page cannot contain a neighbour.

        Candidates are encoded as complex numbers (distance, row) so they sort by distance, then id.
        """
        axes, (n_pages, page_size) = range(queries.shape[1]), self.rows.shape
        diffs = (
            _offset_to_interval(queries[:, j, None], self.low[j], self.high[j])
            for j in axes
        )
        bounds = np.where(self.page_lacks[targets], np.inf, _distance(diffs, metric))
        order = np.argsort(bounds, axis=1, kind="stable")
        top_k = np.full((len(queries), k), complex(np.inf, 0))
        active, n_scanned = np.arange(len(queries)), 0
        while n_scanned < n_pages:
            kth = top_k[active, k - 1]
            page = order[active, n_scanned]
            bound = bounds[active, page]
            # Equidistant pages are ordered by lowest id, so even a large tie needs only a few.
            loses_tie = (bound == kth.real) & (self.rows[page, 0] > kth.imag)
            in_range = _should_visit_box(
                bound, np.minimum(kth.real, radius[active]), metric
            )
            if not (active := active[in_range & ~loses_tie]).size:
                break
            # Start with enough pages for 2k points, then increase the step as the search continues.
            step = min(
                2 + 2 * k // page_size + n_scanned // 3,
                1 + MAX_PAIRS // (QUERY_BATCH_SIZE * page_size),
            )
            pages = order[active, n_scanned : n_scanned + step]
            diffs = (
                self.features[j][pages] - queries[active, j, None, None] for j in axes
            )
            candidates = np.empty((*pages.shape, page_size), complex)
            candidates.real, candidates.imag = (
                _distance(diffs, metric),
                self.rows[pages],
            )
            candidates[self.lacks[targets[active, None], pages]] = np.inf
            merged = np.hstack([top_k[active], candidates.reshape(active.size, -1)])
            merged.partition(k - 1, axis=1)
            top_k[active], n_scanned = merged[:, :k], n_scanned + step
        return np.sort(top_k, axis=1)
