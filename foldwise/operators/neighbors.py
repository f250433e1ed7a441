"""Distributed k-nearest-neighbour join.

Points are spatially partitioned into cells. Each query first searches the cells it intersects,
which gives an upper bound on the distance to its k-th neighbour, and then only the remaining cells
within that radius. The per-cell results are merged. The result is exact, with ties broken by the
lower id. If the points fit the broadcast threshold, they are broadcast and searched map-side.

The recall of an approximate search depends on the partitioning. It therefore always uses the cells,
which are derived from the data alone, so its result is reproducible on any cluster.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_list_array, to_matrix
from foldwise.functions.nearest import (
    RARE_CELL,
    CellTree,
    Metric,
    Pages,
    Surroundings,
    find_candidate_cells,
    build_cell_tree,
    assign_cells,
    intersects_any_box,
)
from foldwise.operators.joins import LookupTable, cogroup_by_cell, fits_in_one_chunk
from foldwise.session import (
    fits_broadcast,
    create_local_dataframe,
    materialize,
    ensure_parallelism,
)

QUERY_COLUMNS = ["_vector", "_wants"]
CELL_ROWS = 65_536
MIN_CELLS = 8
MAX_CELLS = 500_000
MAX_RARE_BOXES = 256
MAX_SAMPLE_ROWS = 8 * MAX_CELLS
SAMPLE_ROWS_PER_CELL = 128
FIRST_PASS_RESOLVED_FRACTION = 0.9
FIRST_PASS_COPIES_PER_QUERY = 3


@dataclass
class NeighborIndex:
    """A kNN index over points with an ``id``, a ``vector`` and ``values`` (NaN where missing).

    If ``n_values`` is 0, there is no ``values`` column and the features serve as the values.
    A query consists of ``_vector`` and ``_wants``, the index of the value to fetch from its
    neighbours. The result, ``_neighbors``, holds up to k (distance, id, value), nearest first.
    Points may also have ``n_tags`` longs in ``tags``, which are returned as ``tag_0`` and so on.
    """

    points: DataFrame
    k: int
    n_points: int
    n_features: int
    n_values: int
    n_tags: int = 0

    @classmethod
    def build(
        cls,
        points: DataFrame,
        k: int,
        n_features: int,
        n_values: int = 0,
        n_tags: int = 0,
    ) -> Self:
        """Build the index, keeping the k lowest ids among duplicates; the rest can never match.

        Spark also applies this limit before the shuffle, so heavy duplication does not cause skew.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        missing_flags = [F.expr(f"isnan(values[{i}])") for i in range(n_values)]
        # The hash comes first because sorting by it is far cheaper than comparing arrays.
        window = Window.partitionBy(
            F.xxhash64("vector"), "vector", *missing_flags
        ).orderBy("id")
        ranked_df = points.withColumn("copy", F.row_number().over(window))
        pruned_df = materialize(ranked_df.filter(f"copy <= {k}").drop("copy"))
        return cls(pruned_df, k, pruned_df.count(), n_features, n_values, n_tags)

    def attach(self, rows: DataFrame, metric: Metric) -> DataFrame:
        """Add ``_neighbors`` to rows that contain the query columns, preserving other columns."""
        if metric.exact and self._is_small:
            return self._search_in_place(rows, metric)
        neighbors_df = materialize(
            self.search(rows.select(*QUERY_COLUMNS).distinct(), metric)
        )
        return LookupTable.of(neighbors_df, QUERY_COLUMNS).attach(rows)

    def attach_summary(
        self, rows: DataFrame, metric: Metric, output_col: str, summary: Column
    ) -> DataFrame:
        """Add a ``summary`` of ``_neighbors`` instead of the full lists, which can be far larger.

        Nearby points are replicated into each cell, so most lists are resolved locally and never
        shuffled. Queries whose radius extends past this overlap fall back to the regular search.
        """

        def summarize(df: DataFrame) -> DataFrame:
            return df.withColumn(output_col, summary).drop("_neighbors")

        if self._is_small or metric.skip_missing or not metric.exact:
            return summarize(self.attach(rows, metric))
        cell_id = _nearest_cell(self._partitioned[0], "_vector")
        queries = materialize(
            rows.select(*QUERY_COLUMNS).distinct().withColumn("cell", cell_id)
        )
        first_pass_df = materialize(
            summarize(self._search_surroundings(queries, metric))
        )
        resolved_df = first_pass_df.filter("is_settled").drop("is_settled")
        fallback_df = self.search(
            first_pass_df.filter("NOT is_settled").select(*QUERY_COLUMNS), metric
        )
        return LookupTable.of(
            resolved_df.union(materialize(summarize(fallback_df))), QUERY_COLUMNS
        ).attach(rows)

    def search(self, queries: DataFrame, metric: Metric) -> DataFrame:
        """Add ``_neighbors`` to a DataFrame of distinct queries with no other columns."""
        if metric.exact and self._is_small:
            return self._search_in_place(queries, metric)
        initial_df = queries.withColumn("_neighbors", F.array().cast(self._answer_type))
        return self._visit(
            self._visit(initial_df, metric, widen=False), metric, widen=True
        )

    @property
    def _answer_type(self) -> str:
        tag_fields = "".join(f", tag_{i}: bigint" for i in range(self.n_tags))
        return f"array<struct<distance: double, id: bigint, value: double{tag_fields}>>"

    @property
    def _is_small(self) -> bool:
        n_bytes = (
            8 * self.n_points * (1 + self.n_features + self.n_values + self.n_tags)
        )
        return fits_broadcast(self.points.sparkSession, n_bytes)

    @cached_property
    def _pages(self) -> Broadcast:
        pages = _build_pages(self.points.toArrow(), self.n_features, self.n_values)
        return self.points.sparkSession.sparkContext.broadcast(tuple(pages))

    def _search_in_place(self, rows: DataFrame, metric: Metric) -> DataFrame:
        broadcast_pages, k = self._pages, self.k

        @F.arrow_udf(self._answer_type)
        def find_neighbors(vectors: pa.Array, value_indices: pa.Array) -> pa.Array:
            radius = np.full(len(value_indices), np.inf)
            return _search_within_radius(
                Pages(*broadcast_pages.value), vectors, value_indices, radius, k, metric
            )

        # Mark the UDF nondeterministic so Spark does not repeat the search for downstream filters.
        neighbors = find_neighbors.asNondeterministic()(*QUERY_COLUMNS)
        return ensure_parallelism(rows).withColumn("_neighbors", neighbors)

    @cached_property
    def _partitioned(self) -> tuple[CellTree, DataFrame, dict[int, int]]:
        """The cell tree of a bounded sample, the points with their ``cell``, and the cell sizes."""
        n_features = self.n_features
        n_cells = max(MIN_CELLS, self.n_points // CELL_ROWS)
        n_cells = min(
            n_cells, MAX_CELLS, 1 + self.n_points // (4 * SAMPLE_ROWS_PER_CELL)
        )
        n_sampled = min(n_cells * SAMPLE_ROWS_PER_CELL, MAX_SAMPLE_ROWS)
        is_sampled = F.xxhash64("id") / 2.0**64 + 0.5 <= n_sampled / max(
            self.n_points, 1
        )
        sample = (
            self.points.filter(is_sampled)
            .select("id", "vector")
            .toArrow()
            .sort_by("id")
        )
        samples_per_cell = n_sampled / n_cells
        tree, _ = build_cell_tree(
            to_matrix(sample["vector"], n_features),
            cell_rows=int(1.4 * samples_per_cell),
            min_rows=int(samples_per_cell / 2),
        )
        assigned_df = materialize(
            self.points.withColumn("cell", _nearest_cell(tree, "vector"))
        )
        return tree, assigned_df, dict(assigned_df.groupBy("cell").count().collect())

    @cached_property
    def _rare_boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """The bounding box corners of each missingness pattern in the rare cell.

        Falls back to a single unbounded box if there are more than ``MAX_RARE_BOXES`` patterns.
        """
        rare_df = self._partitioned[1].filter(f"cell = {RARE_CELL}")
        dims = range(self.n_features)
        corners = [
            F.array(*(agg_fn(rare_df.vector[i]) for i in dims))
            for agg_fn in (F.min, F.max)
        ]
        boxes = rare_df.groupBy(F.expr("transform(vector, x -> isnan(x))")).agg(
            *corners
        )
        boxes = boxes.limit(MAX_RARE_BOXES + 1).toArrow()
        if len(boxes) > MAX_RARE_BOXES:
            return np.full((1, self.n_features), -np.inf), np.full(
                (1, self.n_features), np.inf
            )
        return to_matrix(boxes[1], self.n_features), to_matrix(
            boxes[2], self.n_features
        )

    def _margins(self, queries: DataFrame, metric: Metric) -> np.ndarray:
        """Estimate the overlap each cell needs to resolve most queries. Only affects performance."""
        tree, assigned_df, cell_sizes = self._partitioned
        k = self.k
        n_features = self.n_features
        n_values = self.n_values
        margins = np.zeros(len(tree.left))
        unpadded_cells = Surroundings.of(tree, margins)

        def compute_required_margins(
            query_batch: pa.Table, points: pa.Table
        ) -> pa.Table:
            pages = _build_pages(points, n_features, n_values)
            _, radius = _search_all_pages(pages, query_batch, k, metric)
            vectors = to_matrix(query_batch["_vector"], n_features)
            cell_ids = query_batch["cell"].to_numpy()
            with np.errstate(invalid="ignore"):
                overlap = radius ** (1 / metric.p) - unpadded_cells.clearance(
                    vectors, cell_ids
                )
            return pa.table(
                {
                    "cell": cell_ids,
                    "reach": np.nan_to_num(overlap, posinf=0).clip(min=0),
                }
            )

        fraction = len(cell_sizes) * SAMPLE_ROWS_PER_CELL / max(queries.count(), 1)
        sample_df = queries.filter(
            F.xxhash64(*QUERY_COLUMNS) / 2.0**64 + 0.5 <= fraction
        )
        regular_sizes = {
            cell: size for cell, size in cell_sizes.items() if cell != RARE_CELL
        }
        overlaps_df = cogroup_by_cell(
            sample_df,
            assigned_df,
            regular_sizes,
            compute_required_margins,
            "cell int, reach double",
        )
        margins_df = overlaps_df.groupBy("cell").agg(
            F.percentile_approx("reach", FIRST_PASS_RESOLVED_FRACTION)
        )
        for cell, margin in margins_df.collect():
            margins[cell] = margin
        return margins

    def _search_surroundings(self, queries: DataFrame, metric: Metric) -> DataFrame:
        """Find ``_neighbors`` in each query's padded ``cell``; ``is_settled`` marks them final."""
        k = self.k
        n_features = self.n_features
        n_values = self.n_values
        padded_cells = Surroundings.of(
            self._partitioned[0], self._margins(queries, metric)
        )

        @F.arrow_udf("array<int>")
        def find_containing_cells(vectors: pa.Array) -> pa.Array:
            point_indices, cell_ids = padded_cells.holding(
                to_matrix(vectors, n_features)
            )
            return to_list_array(
                np.bincount(point_indices, minlength=len(vectors)),
                pa.array(cell_ids, pa.int32()),
            )

        def search_cell(query_batch: pa.Table, points: pa.Table) -> pa.Table:
            pages = _build_pages(points, n_features, n_values)
            neighbors, radius = _search_all_pages(pages, query_batch, k, metric)
            vectors = to_matrix(query_batch["_vector"], n_features)
            cell_ids = query_batch["cell"].to_numpy()
            is_resolved = pa.array(
                radius < padded_cells.nearest_outside(vectors, cell_ids, metric)
            )
            result = query_batch.select(QUERY_COLUMNS).append_column(
                "_neighbors", neighbors
            )
            return result.append_column("is_settled", is_resolved)

        replicated_df = self.points.withColumn(
            "cell", F.explode(find_containing_cells("vector"))
        )
        cell_sizes = {
            cell: n
            for cell, n in replicated_df.groupBy("cell").count().collect()
            if fits_in_one_chunk(n)
        }
        base_schema = (
            f"_vector array<double>, _wants int, _neighbors {self._answer_type}"
        )
        schema = f"{base_schema}, is_settled boolean"
        neighbors_df = cogroup_by_cell(
            queries,
            replicated_df,
            cell_sizes,
            search_cell,
            schema,
            FIRST_PASS_COPIES_PER_QUERY,
        )
        searched_cells_df = create_local_dataframe(
            queries.sparkSession, zip(cell_sizes), "cell int"
        )
        skipped_df = queries.join(F.broadcast(searched_cells_df), "cell", "anti")
        return neighbors_df.union(
            skipped_df.select(
                *QUERY_COLUMNS, F.array().cast(self._answer_type), F.lit(False)
            )
        )

    def _visit(self, df: DataFrame, metric: Metric, widen: bool) -> DataFrame:
        """Search the cells each query intersects or, with ``widen``, the others in its radius."""
        tree, assigned_df, cell_sizes = self._partitioned
        k = self.k
        n_features = self.n_features
        n_values = self.n_values
        rare_boxes = self._rare_boxes if widen and RARE_CELL in cell_sizes else None

        @F.arrow_udf("array<int>")
        def route_queries(
            vectors: pa.Array, value_indices: pa.Array, radius: pa.Array
        ) -> pa.Array:
            required_features = None if n_values else value_indices.to_numpy()
            search_radius = radius.to_numpy() if widen else None
            queries = to_matrix(vectors, n_features)
            query_indices, cell_ids = find_candidate_cells(
                tree, queries, required_features, search_radius, metric
            )
            if rare_boxes:
                rare_indices = np.flatnonzero(
                    intersects_any_box(
                        *rare_boxes, queries, required_features, search_radius, metric
                    )
                )
                positions = np.searchsorted(query_indices, rare_indices)
                query_indices = np.insert(query_indices, positions, rare_indices)
                cell_ids = np.insert(cell_ids, positions, RARE_CELL)
            return to_list_array(
                np.bincount(query_indices, minlength=len(queries)),
                pa.array(cell_ids, pa.int32()),
            )

        def search_cell(query_batch: pa.Table, points: pa.Table) -> pa.Table:
            pages = _build_pages(points, n_features, n_values)
            radius = query_batch["radius"].to_numpy()
            neighbors = _search_within_radius(
                pages, query_batch["_vector"], query_batch["_wants"], radius, k, metric
            )
            return query_batch.select(QUERY_COLUMNS).append_column(
                "_neighbors", neighbors
            )

        radius = F.expr(
            f"coalesce(get(_neighbors, {k - 1}).distance, double('Infinity'))"
        )
        candidate_cells = route_queries(*QUERY_COLUMNS, "radius")
        routed_df = materialize(
            df.withColumn("radius", radius).withColumn("cells", candidate_cells)
        )
        neighbors_df = cogroup_by_cell(
            routed_df.select(
                *QUERY_COLUMNS, "radius", F.explode("cells").alias("cell")
            ),
            assigned_df,
            cell_sizes,
            search_cell,
            f"_vector array<double>, _wants int, _neighbors {self._answer_type}",
        )
        top_k_expr = f"slice(sort_array(flatten(collect_list(_neighbors))), 1, {k}) AS _neighbors"
        resolved_df = routed_df.filter("size(cells) = 0").select(
            *QUERY_COLUMNS, "_neighbors"
        )
        pending_df = routed_df.filter("size(cells) > 0").select(
            *QUERY_COLUMNS, "_neighbors"
        )
        candidates_df = pending_df.union(neighbors_df.filter("size(_neighbors) > 0"))
        return resolved_df.union(
            candidates_df.groupBy(*QUERY_COLUMNS).agg(F.expr(top_k_expr))
        )


def _nearest_cell(tree: CellTree, vector_col: str) -> Column:
    @F.arrow_udf("int")
    def assign_cell_ids(vectors: pa.Array) -> pa.Array:
        return pa.array(
            assign_cells(tree, to_matrix(vectors, tree.patterns.shape[1])), pa.int32()
        )

    return assign_cell_ids(vector_col)


def _build_pages(points: pa.Table, n_features: int, n_values: int) -> Pages:
    vectors = to_matrix(points["vector"], n_features)
    values = to_matrix(points["values"], n_values) if n_values else vectors
    tags = np.zeros((len(points), 0), np.int64)
    if "tags" in points.column_names:
        tags = to_matrix(points["tags"], len(points["tags"][0]))
    return Pages.of(points["id"].to_numpy(), vectors, values, tags)


def _search_within_radius(
    pages: Pages,
    vectors: pa.Array,
    value_indices: pa.Array,
    radius: np.ndarray,
    k: int,
    metric: Metric,
) -> pa.ListArray:
    queries = to_matrix(vectors, len(pages.features))
    lengths, *fields = pages.nearest(
        queries, value_indices.to_numpy(), radius, k, metric
    )
    field_names = [
        "distance",
        "id",
        "value",
        *(f"tag_{i}" for i in range(len(fields) - 3)),
    ]
    return to_list_array(lengths, pa.StructArray.from_arrays(fields, field_names))


def _search_all_pages(
    pages: Pages, queries: pa.Table, k: int, metric: Metric
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each query's neighbours and the distance to the k-th (infinite if fewer than k)."""
    radius = np.full(len(queries), np.inf)
    neighbors = _search_within_radius(
        pages, queries["_vector"], queries["_wants"], radius, k, metric
    )
    has_k_neighbors = neighbors.value_lengths().to_numpy() == k
    end_offsets = neighbors.offsets.to_numpy()[1:]
    radius[has_k_neighbors] = neighbors.values.field("distance").to_numpy()[
        end_offsets[has_k_neighbors] - 1
    ]
    return neighbors, radius
