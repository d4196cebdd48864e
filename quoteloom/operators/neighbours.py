"""K-nearest-neighbour search without an all-pairs comparison.

A sample of the points serves as pivots, and every point is assigned to the Voronoi cell of its nearest pivot.
Searching a point's own cell gives an upper bound on the distance to its true neighbours. Only the cells whose
boundary lies within that radius are then probed, so no closer neighbour can be missed.

In high dimensions the number of such cells grows with the data. Approximate search probes only the nearest few
and looks up pivots in a two-level index, which keeps the work per point nearly constant.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, struct, xxhash64
from pyspark.sql.types import DoubleType, LongType, StructType

from quoteloom.operators.ranking import top_per_group
from quoteloom.session import materialize

# Shuffling one probe costs about as much as computing this many distances.
POINTS_PER_CELL = 2048
VISITS_PER_LANE = 50_000
MIN_CELLS = 16
# Bounds the size of the broadcast pivots and per-cell table. Beyond this limit, each cell holds more points.
MAX_CELLS = 2**18
# Number of pivots considered per cell, and of pivot groups searched per point, in approximate search.
NEARBY_CELLS = 256
NEARBY_GROUPS = 8
# Maximum number of distance matrix entries that a task holds in memory at a time.
MATRIX_ENTRIES = 2**19
# Tolerances for floating-point error in pruning comparisons.
MARGIN = 1e-9
PRODUCT_ERROR = 1e-14


def find_nearest_neighbours(
    df: DataFrame,
    id_columns: Sequence[str],
    vector_column: str,
    count: int,
    max_visits: int | None = None,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find each row's `count` nearest neighbours by `vector_column`, or all other rows if there are fewer.

    Returns the `id_columns` of both rows as structs `point` and `other`, their Euclidean `distance`, and the
    neighbour's rank as `place`. The search is exact unless `max_visits` limits the cells probed per point.
    In both modes, distances are exact and every row gets its full number of neighbours.
    """
    points = materialize(
        df.select(
            struct(*id_columns).alias("point"), col(vector_column).alias("vector")
        )
    )
    num_cells = min(
        MAX_CELLS, max(MIN_CELLS, math.ceil(points.count() / points_per_cell))
    )
    pivot_rows = (
        points.select("vector")
        .distinct()
        .orderBy(xxhash64("vector"))
        .limit(num_cells)
        .collect()
    )
    pivots = points.sparkSession.sparkContext.broadcast(
        np.array([row.vector for row in pivot_rows])
    )

    # Each point also matches itself, so search for one extra neighbour.
    k = count + 1
    assigned_df = materialize(
        _assign_cells(points, pivots, is_exact=max_visits is None)
    )
    probes = materialize(_plan_cell_probes(assigned_df, pivots, k, max_visits))
    # Points with identical vectors are interchangeable as neighbours, so keep at most `k` per vector.
    candidates_df = top_per_group(assigned_df, ["vector"], ["point"], k).drop("place")
    matches = _search_cells(probes, candidates_df, k).filter("point <> other")
    return top_per_group(matches, ["point"], ["distance", "other"], count)


def _stack_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["vector"].to_numpy(zero_copy_only=False))


def _get_chunk_slices(rows: int, columns: int) -> list[slice]:
    """Return row slices that split a matrix into chunks of bounded size."""
    chunk_rows = max(1, MATRIX_ENTRIES // columns)
    return [slice(start, start + chunk_rows) for start in range(0, rows, chunk_rows)]


def _iter_squared_distances(
    points: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the squared distance matrix in row chunks, each computed with a single matrix product.

    Centring keeps small distances precise, and slightly shrinking the squared norms prevents overestimates.
    """
    centre = np.median(candidates, axis=0)
    points, candidates = points - centre, candidates - centre
    sq_norms = [
        np.square(vectors).sum(axis=1) * (1 - PRODUCT_ERROR)
        for vectors in (points, candidates)
    ]
    left = np.column_stack([-2 * points, sq_norms[0], np.ones(len(points))])
    right = np.vstack([candidates.T, np.ones(len(candidates)), sq_norms[1]])
    for chunk in _get_chunk_slices(len(points), len(candidates)):
        yield chunk, left[chunk] @ right


def _compute_search_radius(
    points: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return a radius per point that contains at least `count` candidates, or infinity if there are too few."""
    radius = np.full(len(points), np.inf)
    if len(candidates) >= count:
        for chunk, sq_dists in _iter_squared_distances(points, candidates):
            nearest = candidates[
                np.argpartition(sq_dists, count - 1, axis=1)[:, :count]
            ]
            radius[chunk] = np.linalg.norm(points[chunk, None] - nearest, axis=2).max(
                axis=1
            )
    return radius * (1 + MARGIN)


def _find_nearest_indices(
    points: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the unsorted indices of up to `count` nearest candidates for each point."""
    count = min(count, len(candidates))
    return np.vstack(
        [
            np.argpartition(sq_dists, count - 1)[:, :count]
            for _, sq_dists in _iter_squared_distances(points, candidates)
        ]
    )


def _assign_cells(points: DataFrame, pivots: Broadcast, is_exact: bool) -> DataFrame:
    """Assign each point a `cell` by searching its nearest pivot groups, which are centred on the first few pivots."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, pivot_groups = pivots.value, None
        coarse_centres = centres[: 1 if is_exact else math.isqrt(len(centres))]
        for batch in batches:
            pivot_groups = (
                _find_nearest_indices(centres, coarse_centres, 1).ravel()
                if pivot_groups is None
                else pivot_groups
            )
            vectors = _stack_vectors(batch)
            nearest_groups = _find_nearest_indices(
                vectors, coarse_centres, NEARBY_GROUPS
            )
            cells = np.zeros(len(vectors), np.int64)
            best_sq_dists = np.full(len(vectors), np.inf)
            for group in np.intersect1d(nearest_groups, pivot_groups):
                query_idx = np.flatnonzero((nearest_groups == group).any(axis=1))
                pivot_idx = np.flatnonzero(pivot_groups == group)
                for chunk, sq_dists in _iter_squared_distances(
                    vectors[query_idx], centres[pivot_idx]
                ):
                    rows = query_idx[chunk]
                    min_sq_dists = sq_dists.min(axis=1)
                    cells[rows] = np.where(
                        min_sq_dists < best_sq_dists[rows],
                        pivot_idx[sq_dists.argmin(axis=1)],
                        cells[rows],
                    )
                    best_sq_dists[rows] = np.minimum(min_sq_dists, best_sq_dists[rows])
            yield batch.append_column("cell", pa.array(cells))

    return points.mapInArrow(
        assign_partition, StructType(list(points.schema)).add("cell", LongType())
    )


def _plan_cell_probes(
    assigned_df: DataFrame, pivots: Broadcast, k: int, max_visits: int | None
) -> DataFrame:
    """Return one row per point and cell that may contain one of its neighbours, with the point's search `radius`.

    Any subset of a cell gives a valid radius, so a large cell can be split across tasks and batches.
    """

    def plan_cell(cell_batch: pa.RecordBatch, cell_id: int) -> Iterator[pa.RecordBatch]:
        points = _stack_vectors(cell_batch)
        nearby_cells = np.arange(len(pivots.value))
        if max_visits:
            nearby_cells = _find_nearest_indices(
                pivots.value[[cell_id]], pivots.value, NEARBY_CELLS
            ).ravel()
        centres = pivots.value[nearby_cells]
        origin = pivots.value[cell_id]
        radius = np.minimum(
            _compute_search_radius(points, points, k),
            _compute_search_radius(points, centres, k),
        )
        pivot_dists = np.linalg.norm(centres - origin, axis=1)
        normals = (centres - origin) / np.where(pivot_dists > 0, pivot_dists, 1)[
            :, None
        ]
        for chunk in _get_chunk_slices(len(points), len(centres)):
            # Every other cell lies beyond the bisecting hyperplane between its pivot and this cell's pivot.
            probe_mask = (
                pivot_dists / 2 * (1 - MARGIN) - (points[chunk] - origin) @ normals.T
                <= radius[chunk, None]
            )
            if max_visits:
                # Each cell contains at least its pivot, so probing `k` cells always yields enough neighbours.
                is_near = np.zeros_like(probe_mask)
                np.put_along_axis(
                    is_near,
                    _find_nearest_indices(points[chunk], centres, max(max_visits, k)),
                    True,
                    axis=1,
                )
                probe_mask &= is_near | (nearby_cells == cell_id)
            rows, cells = np.nonzero(probe_mask)
            probes = (
                cell_batch.take(rows + chunk.start)
                .drop_columns("cell")
                .append_column("cell", pa.array(nearby_cells[cells]))
            )
            yield probes.append_column("radius", pa.array(radius[chunk][rows]))

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids, starts, sizes = np.unique(
                batch["cell"].to_numpy(), return_index=True, return_counts=True
            )
            for cell_id, start, size in zip(cell_ids, starts, sizes):
                yield from plan_cell(batch.slice(start, size), cell_id)

    schema = StructType(list(assigned_df.schema)).add("radius", DoubleType())
    return (
        assigned_df.hint("rebalance", "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(plan_partition, schema)
    )


def _search_cells(probes: DataFrame, candidates_df: DataFrame, k: int) -> DataFrame:
    """Find the nearest candidates within each probe's cell and radius. Hot cells are salted to reduce skew."""

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        matches = [
            (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))
        ]
        if len(queries) and len(candidates):
            matches += _find_nearest_within_radius(
                _stack_vectors(queries),
                queries["radius"].to_numpy(),
                _stack_vectors(candidates),
                k,
            )
        query_idx, candidate_idx, distances = map(np.concatenate, zip(*matches))
        return pa.table(
            {
                "point": queries["point"].take(query_idx),
                "other": candidates["point"].take(candidate_idx),
                "distance": distances,
            }
        )

    salt_counts = broadcast(
        probes.groupBy("cell").agg(ceil(F.count("*") / VISITS_PER_LANE).alias("lanes"))
    )

    def group_by_salted_cell(points: DataFrame, salt_expr: str) -> GroupedData:
        salted_df = points.join(salt_counts, "cell").selectExpr(
            *points.columns, f"{salt_expr} AS lane"
        )
        return salted_df.toDF(*salted_df.columns).groupBy("cell", "lane")

    point_type = probes.schema["point"].dataType
    return (
        group_by_salted_cell(probes, "pmod(xxhash64(point), lanes)")
        .cogroup(group_by_salted_cell(candidates_df, "explode(sequence(0, lanes - 1))"))
        .applyInArrow(
            search_cell,
            StructType()
            .add("point", point_type)
            .add("other", point_type)
            .add("distance", DoubleType()),
        )
    )


def _find_nearest_within_radius(
    points: np.ndarray, radius: np.ndarray, candidates: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield point indices, candidate indices and distances for up to `count` nearest within each point's radius."""
    for chunk, sq_dists in _iter_squared_distances(points, candidates):
        rows, columns = np.divmod(
            np.flatnonzero(sq_dists <= np.square(radius[chunk, None])), len(candidates)
        )
        distances = np.linalg.norm(points[chunk][rows] - candidates[columns], axis=1)
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        nearest = np.lexsort((distances, rows))[rank < count]
        yield rows[nearest] + chunk.start, columns[nearest], distances[nearest]
