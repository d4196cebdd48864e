"""Exact pairwise correlations between all instruments, without materializing a row per pair.

Any two instruments may be peers, so the computation is inherently quadratic, but the data flow is not. Instruments
are hash-partitioned into blocks, and a task correlates two blocks by matrix multiplication, one tile of pairs at a
time. It then reduces the tiles locally to a few rows per instrument. Each return is shuffled once per block that has
any return on the same day, so blocks are made as large as task memory allows.

A task uses one of two memory layouts, whichever permits larger blocks. Usually it buffers the returns of both blocks
and processes them in small tiles. For long histories it keeps the running sums of a single tile and streams the days.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, groupby, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from quoteloom.analytics.series import BARS_PER_DAY, MIN_RETURNS, compute_bar_returns
from quoteloom.operators.components import connected_components
from quoteloom.operators.joins import broadcast_if_small
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.operators.ranking import top_per_group
from quoteloom.session import materialize, get_parallelism

TASK_MEMORY_SETTING = "spark.quoteloom.taskMemoryBytes"
DEFAULT_TASK_MEMORY = 2**28
# Six running sums per instrument pair, plus two temporaries for updating and combining them.
BYTES_PER_PAIR = 64
# One buffered return with its matrix coordinates, plus its copies in the input batch.
BYTES_PER_RETURN = 48
# Number of instruments along each side of a small tile.
TILE_SIDE = 384
# Sums are converted to correlations in this many row chunks to keep intermediate arrays small.
STRIPS = 16
MIN_BLOCKS = 4
BLOCK_PAIRS_PER_CORE = 3
RANK_DECIMALS = 9
# A variance below this fraction of the mean square is treated as floating-point error in a constant series.
CONSTANT_VARIANCE = 1e-13


@dataclass(frozen=True)
class Tile:
    """Correlations of `codes` (rows) with `peers` (columns), both sorted; NaN where undefined."""

    codes: np.ndarray
    peers: np.ndarray
    correlation: np.ndarray
    shared: np.ndarray

    def both_ways(self) -> list["Tile"]:
        """Return this tile and, unless it lies on the diagonal, its transpose."""
        if self.codes[0] == self.peers[0]:
            return [self]
        return [self, Tile(self.peers, self.codes, self.correlation.T, self.shared.T)]


@dataclass(frozen=True)
class _DayReturns:
    """A block's returns for one day, as a sparse matrix of instruments by `width` slots, sorted by `rows`."""

    rows: np.ndarray
    columns: np.ndarray
    moves: np.ndarray
    width: int

    @classmethod
    def of(cls, panel: tuple, code_index: pd.Index, slots: np.ndarray) -> "_DayReturns":
        """Build the matrix from a panel's returns in the given `slots`, which must be sorted."""
        mask = np.isin(panel.slots, slots)
        rows = np.repeat(code_index.get_indexer(panel.codes), panel.sizes)[mask]
        return cls(
            rows,
            slots.searchsorted(panel.slots[mask]).astype(np.int16),
            panel.moves[mask],
            len(slots),
        )

    def dense(self, row_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense matrix for a slice of instruments, and a 0/1 mask of the entries that have a return."""
        entries = slice(*self.rows.searchsorted([row_slice.start, row_slice.stop]))
        indices = self.rows[entries] - row_slice.start, self.columns[entries]
        returns, mask = np.zeros((2, row_slice.stop - row_slice.start, self.width))
        returns[indices], mask[indices] = self.moves[entries], 1
        return returns, mask


def find_top_correlated_peers(
    ticks: DataFrame, count: int = 5, min_shared: int = MIN_RETURNS
) -> DataFrame:
    """Return each instrument's `count` most correlated peers, using the bar times at which both have a return."""
    candidates = _reduce_tiles(
        _collect_daily_returns(ticks),
        partial(_top_peers_in_tiles, count=count),
        "code string, peer_code string, correlation double, shared_returns long",
        min_shared,
    )
    sort_order = [F.round("correlation", RANK_DECIMALS).desc(), "peer_code"]
    return top_per_group(candidates, ["code"], sort_order, count).select(
        "code", "place", "peer_code", "correlation", "shared_returns"
    )


def find_correlated_groups(
    ticks: DataFrame, threshold: float = 0.6, min_shared: int = MIN_RETURNS
) -> DataFrame:
    """Group instruments into connected components, with an edge for each correlation of at least `threshold`."""
    days = _collect_daily_returns(ticks)
    reduce_to_edges = partial(_spanning_edges, threshold=threshold)
    edges = _reduce_tiles(
        days, reduce_to_edges, "node string, other string", min_shared
    )
    members = (
        days.select(col("code").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(col("node").alias("code"), coalesce("root", "node").alias("group_code"))
    )
    return (
        OrderedGroups.of(materialize(members), ["group_code"], ["code"])
        .with_group_size("group_size")
        .rows
    )


def _collect_daily_returns(ticks: DataFrame) -> DataFrame:
    """Collect returns and their intraday slots into one row per instrument and day."""
    slot = (col("bucket") % BARS_PER_DAY).cast("short").alias("slot")
    slot_returns = collect_list(struct(slot, "log_return")).alias("day")
    days = compute_bar_returns(ticks).groupBy("code", "quote_day").agg(slot_returns)
    return materialize(
        days.selectExpr(
            "code", "quote_day", "day.slot AS slots", "day.log_return AS moves"
        )
    )


def _layout(
    codes: int, num_returns: int, memory_bytes: int, cores: int
) -> tuple[int, int | None]:
    """Return the block count and the tile side length, which is None if each block pair forms a single tile."""
    max_side = max(1, math.isqrt(memory_bytes // BYTES_PER_PAIR))
    blocks_for_sums = max(MIN_BLOCKS, math.ceil(codes / max_side))
    blocks_for_returns = max(
        MIN_BLOCKS, math.ceil(2 * num_returns * BYTES_PER_RETURN / memory_bytes)
    )
    if blocks_for_returns > blocks_for_sums:
        return blocks_for_sums, None
    blocks_for_cores = math.ceil(math.sqrt(2 * BLOCK_PAIRS_PER_CORE * cores))
    return max(blocks_for_returns, min(blocks_for_cores, blocks_for_sums)), min(
        TILE_SIDE, max_side
    )


def _reduce_tiles(
    days: DataFrame,
    reducer: Callable[[Iterable[Tile]], Iterable[pd.DataFrame]],
    schema: str,
    min_shared: int,
) -> DataFrame:
    """Apply `reducer` to the tiles of each block pair on or above the diagonal of the correlation matrix."""
    spark = days.sparkSession
    num_codes, num_returns = days.agg(
        approx_count_distinct("code"), zeroifnull(F.sum(array_size("slots")))
    ).first()
    memory_bytes = int(spark.conf.get(TASK_MEMORY_SETTING, str(DEFAULT_TASK_MEMORY)))
    num_blocks, side = _layout(
        num_codes, num_returns, memory_bytes, spark.sparkContext.defaultParallelism
    )
    block = pmod(xxhash64("code"), lit(num_blocks))

    # Each block gets a header panel listing its codes. Its day is null, so it sorts before the returns for every tile.
    with_headers = days.unionByName(
        days.select("code").distinct(), allowMissingColumns=True
    )
    partner_day = explode(array("quote_day", lit(None))).alias("partner_day")
    partners = materialize(days.select(block.alias("partner"), partner_day).distinct())
    panels = (
        with_headers.groupBy(block.alias("block"), "quote_day")
        .agg(
            sort_array(collect_list(struct("code", "slots", "moves"))).alias("members")
        )
        .select(
            "block",
            "quote_day",
            col("members.code").alias("codes"),
            transform(
                "members.slots", lambda slots: zeroifnull(array_size(slots))
            ).alias("sizes"),
            flatten("members.slots").alias("slots"),
            flatten("members.moves").alias("moves"),
        )
    )
    partitioned_panels = (
        panels.join(
            broadcast_if_small(partners),
            col("quote_day").eqNullSafe(col("partner_day")),
        )
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .repartition(
            max(get_parallelism(spark), num_blocks * num_blocks // 8), "left", "right"
        )
        .sortWithinPartitions("left", "right", "quote_day")
    )

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (left, right), pair_panels in groupby(
            rows, lambda row: (row.left, row.right)
        ):
            yield from reducer(
                _iter_correlation_tiles(pair_panels, left, right, side, min_shared)
            )

    return partitioned_panels.mapInPandas(reduce_partition, schema)


def _iter_correlation_tiles(
    panels: Iterator[tuple], left: int, right: int, side: int | None, min_shared: int
) -> Iterator[Tile]:
    """Yield the correlations between two blocks in tiles of at most `side` by `side`, or one tile if `side` is None."""
    by_day = (
        {panel.block: panel for panel in day}
        for _, day in groupby(panels, lambda panel: panel.quote_day)
    )
    pairs = ((day[left], day[right]) for day in by_day if left in day and right in day)
    headers = next(pairs, None)
    if headers is None:
        return

    codes, peers = (pd.Index(header.codes) for header in headers)
    days = (_align_on_shared_slots(*pair, codes, peers) for pair in pairs)
    code_slices, peer_slices = (
        _tile_slices(len(index), side or len(index)) for index in (codes, peers)
    )
    if len(code_slices) * len(peer_slices) > 1:
        days = list(days)
    slice_pairs = (
        combinations_with_replacement(code_slices, 2)
        if left == right
        else product(code_slices, peer_slices)
    )
    for rows, columns in slice_pairs:
        correlation, shared_counts = _compute_tile_correlations(
            days, rows, columns, min_shared
        )
        if left == right and rows == columns:
            np.fill_diagonal(correlation, np.nan)
        yield Tile(
            codes[rows].to_numpy(),
            peers[columns].to_numpy(),
            correlation,
            shared_counts,
        )


def _tile_slices(size: int, side: int) -> list[slice]:
    return [slice(start, min(start + side, size)) for start in range(0, size, side)]


def _align_on_shared_slots(
    left: tuple, right: tuple, codes: pd.Index, peers: pd.Index
) -> tuple[_DayReturns, _DayReturns]:
    slots = np.intersect1d(left.slots, right.slots)
    return _DayReturns.of(left, codes, slots), _DayReturns.of(right, peers, slots)


def _compute_tile_correlations(
    days: Iterable[tuple[_DayReturns, _DayReturns]],
    rows: slice,
    columns: slice,
    min_shared: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Accumulate running sums for one tile and return its Pearson correlations and shared return counts."""
    shape = rows.stop - rows.start, columns.stop - columns.start
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums = np.zeros((6, *shape))
    for left, right in days:
        x, has_x = left.dense(rows)
        y, has_y = (matrix.T for matrix in right.dense(columns))
        n += has_x @ has_y
        sum_x += x @ has_y
        sum_y += has_x @ y
        sum_xx += (x * x) @ has_y
        sum_yy += has_x @ (y * y)
        sum_xy += x @ y

    correlation = np.concatenate(
        [_pearson(chunk, min_shared) for chunk in np.array_split(sums, STRIPS, axis=1)]
    )
    return correlation, n.astype(np.int64)


def _pearson(sums: np.ndarray, min_shared: int) -> np.ndarray:
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    scaled_var_x = n * sum_xx - sum_x**2
    scaled_var_y = n * sum_yy - sum_y**2
    is_defined = (n >= min_shared) & (scaled_var_x > CONSTANT_VARIANCE * n * sum_xx)
    is_defined &= scaled_var_y > CONSTANT_VARIANCE * n * sum_yy
    return (
        (n * sum_xy - sum_x * sum_y)
        / np.sqrt(np.where(is_defined, scaled_var_x * scaled_var_y, np.nan))
    ).clip(-1, 1)


def _top_peers_in_tiles(tiles: Iterable[Tile], count: int) -> Iterator[pd.DataFrame]:
    """Yield each instrument's top peers within a block pair. Its global top peers are among those of all pairs.

    An instrument's peers are processed in ascending order, so stable sorts break ties by code.
    """
    top_by_slice = {}
    for view in (view for tile in tiles for view in tile.both_ways()):
        matrices = np.broadcast_arrays(
            view.codes[:, None], view.peers, view.correlation, view.shared
        )
        top_k = _top_k_per_row(
            dict(zip(("code", "peer_code", "correlation", "shared_returns"), matrices)),
            count,
        )
        if previous := top_by_slice.get(view.codes[0]):
            top_k = _top_k_per_row(
                {name: np.hstack([previous[name], top_k[name]]) for name in top_k},
                count,
            )
        top_by_slice[view.codes[0]] = top_k
    for top_k in top_by_slice.values():
        yield pd.DataFrame(
            {name: matrix.ravel() for name, matrix in top_k.items()}
        ).dropna(subset="correlation")


def _top_k_per_row(
    matrices: dict[str, np.ndarray], count: int
) -> dict[str, np.ndarray]:
    top_indices = np.argsort(
        -matrices["correlation"].round(RANK_DECIMALS), axis=1, kind="stable"
    )[:, :count]
    return {
        name: np.take_along_axis(matrix, top_indices, axis=1)
        for name, matrix in matrices.items()
    }


def _spanning_edges(tiles: Iterable[Tile], threshold: float) -> Iterator[pd.DataFrame]:
    """Use union-find to reduce the tiles' edges to at most one per instrument while preserving connectivity."""
    parents = {}

    def find_root(code: str) -> str:
        while code in parents:
            parent = parents[code]
            parents[code] = parents.get(parent, parent)
            code = parents[code]
        return code

    for component in (
        component
        for tile in tiles
        for component in _connected_components(tile, threshold)
    ):
        root, *other_roots = sorted({find_root(code) for code in component})
        parents.update(dict.fromkeys(other_roots, root))
    yield pd.DataFrame(
        [(code, find_root(code)) for code in parents], columns=["node", "other"]
    )


def _connected_components(tile: Tile, threshold: float) -> Iterator[set[str]]:
    """Yield a tile's connected components as sets of instrument codes, using breadth-first search."""
    adjacency = tile.correlation >= threshold
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows = frontier = np.arange(len(unvisited)) == unvisited.argmax()
        columns = np.zeros(len(tile.peers), dtype=bool)
        while frontier.any():
            new_columns = adjacency[frontier].any(axis=0) & ~columns
            frontier = adjacency[:, new_columns].any(axis=1) & ~rows
            rows = rows | frontier
            columns = columns | new_columns
        unvisited &= ~rows
        yield {*tile.codes[rows], *tile.peers[columns]}
