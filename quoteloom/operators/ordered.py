"""Exact window functions over skewed groups that are too large for one task.

A standard window sends a whole group to one task, and one instrument can account for a third of a table. This module
first samples the input to detect oversized groups. If there are none, it uses a standard window. Otherwise those
groups are split into consecutive slices that are shuffled separately:

* Bounded frames (`lag`, `lead`, moving averages) stay exact because slices overlap. The overlap is measured
  in actual rows of the group, so it is wide enough for any data distribution.
* Running and whole-group aggregates stay exact because each slice is combined with the others' partial aggregates.

The sample only determines the split points. Every row contributes to the result, which doesn't depend on the splits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quoteloom.session import cached, materialize, get_parallelism

MIN_SLICE_ROWS_SETTING = "spark.quoteloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 128
SAMPLES_PER_OVERLAP_ROW = 32

# Each split has three boundaries: the start of the overlap, the split point, and the end of the overlap.
BOUNDARIES_PER_SPLIT = 3

# The id of a split group (null for all other groups) and the index of a slice within it.
_SLICE_KEYS = ["_group", "_slice"]

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group.

    Create with `of` or `sliding`, chain `with_...` calls, which share one shuffle, and read the result from `rows`.
    The input is read more than once, so materialize it first if it is expensive to compute.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Prepare `df` for running and whole-group aggregates."""
        return cls.sliding(df, keys, order, lambda window: {})

    @classmethod
    def sliding(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        reach: int = 1,
    ) -> OrderedGroups:
        """Add the columns from `build_columns(window)`, which may read at most `reach` rows in either direction."""
        boundaries = _plan_boundaries(df, keys, order, reach)
        if boundaries is None:
            window = Window.partitionBy(*keys).orderBy(*order)
            return cls(
                df.withColumns(build_columns(window)), keys, order, is_sliced=False
            )
        window = Window.partitionBy(*keys, *_SLICE_KEYS).orderBy(*order)
        sliced_df = _assign_slices(df, keys, order, boundaries).withColumns(
            build_columns(window)
        )
        return cls(
            sliced_df.filter("NOT _is_lent").drop("_is_lent"),
            keys,
            order,
            is_sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all added columns."""
        return self.frame.drop(*_SLICE_KEYS)

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of a non-null `value` within each group, including the current row."""
        return self._with_running(
            name,
            value,
            F.sum,
            lambda current, preceding: current + zeroifnull(preceding),
        )

    def with_running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the running maximum of `value` within each group, including the current row and ignoring nulls."""
        return self._with_running(name, value, F.max, greatest)

    def with_position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.with_running_sum(name, lit(1))

    def with_group_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum `value` of the whole group."""
        return self._with_total(name, value, F.max)

    def with_group_size(self, name: str) -> OrderedGroups:
        """Add the number of rows in the whole group."""
        return self._with_total(name, lit(1), F.sum)

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Aggregate,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        df = self.frame.withColumn(
            name, aggregate(value).over(self._window(_RUNNING_FRAME))
        )
        if self.is_sliced:
            df = df.join(
                self._summary(value, aggregate, _PRECEDING_FRAME), _SLICE_KEYS, "left"
            )
            df = df.withColumn(name, combine(col(name), col("_summary"))).drop(
                "_summary"
            )
        return replace(self, frame=df)

    def _with_total(
        self, name: str, value: Column, aggregate: Aggregate
    ) -> OrderedGroups:
        df = self.frame.withColumn(
            name, aggregate(value).over(self._window(_UNBOUNDED_FRAME))
        )
        if self.is_sliced:
            df = df.join(
                self._summary(value, aggregate, _UNBOUNDED_FRAME), _SLICE_KEYS, "left"
            )
            df = df.withColumn(name, coalesce("_summary", name)).drop("_summary")
        return replace(self, frame=df)

    def _window(self, frame_bounds: tuple[int, int]) -> WindowSpec:
        partition_keys = [*self.keys, *_SLICE_KEYS] if self.is_sliced else self.keys
        return (
            Window.partitionBy(*partition_keys)
            .orderBy(*self.order)
            .rowsBetween(*frame_bounds)
        )

    def _summary(
        self, value: Column, aggregate: Aggregate, frame_bounds: tuple[int, int]
    ) -> DataFrame:
        """Aggregate over a frame of slices for each slice of a split group. `_get_max_boundaries` bounds the size."""
        slice_window = (
            Window.partitionBy("_group").orderBy("_slice").rowsBetween(*frame_bounds)
        )
        per_slice = (
            self.frame.filter("_group IS NOT NULL")
            .groupBy(*_SLICE_KEYS)
            .agg(aggregate(value).alias("_summary"))
        )
        return broadcast(
            per_slice.withColumn(
                "_summary", aggregate(col("_summary")).over(slice_window)
            )
        )


def _get_max_boundaries(df: DataFrame) -> int:
    """Return the boundary limit, which caps every broadcast here. It scales with cluster size, not data size."""
    return 2 * BOUNDARIES_PER_SPLIT * SLICES_PER_TASK * get_parallelism(df.sparkSession)


def _sample_by_hash(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], fraction: float
) -> DataFrame:
    """Return the key and sort position of the rows whose `_draw`, a hash scaled to [0, 1), is below `fraction`.

    Hash-based sampling is deterministic across task retries, and lets Spark push the filter below
    aggregates that group by these columns.
    """
    scaled_hash = shiftrightunsigned(xxhash64(*keys, *order), 32) / 2**32
    return df.filter(scaled_hash < fraction).select(
        struct(*keys).alias("_key"),
        struct(*order).alias("_position"),
        scaled_hash.alias("_draw"),
    )


def _plan_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int
) -> DataFrame | None:
    """Return one row per oversized group with its sorted boundaries, or None if no group is oversized.

    A single pass over the input is used both to estimate group sizes and to choose the split points.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    stride = SAMPLES_PER_OVERLAP_ROW * reach
    sample_fraction = min(1.0, max(SAMPLES_PER_SLICE, stride) / min_rows)
    with cached(_sample_by_hash(df, keys, order, sample_fraction)) as sample_df:
        sizes = (
            sample_df.groupBy("_key")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        total_rows, max_group_rows = (
            int(size or 0) / sample_fraction for size in sizes
        )
        slice_rows = max(
            min_rows, total_rows / (SLICES_PER_TASK * get_parallelism(spark))
        )
        if max_group_rows <= slice_rows:
            return None
        candidates_df = sample_df.filter(col("_draw") < stride / slice_rows)
        return materialize(_select_boundaries(candidates_df, stride, reach))


def _select_boundaries(candidates_df: DataFrame, stride: int, reach: int) -> DataFrame:
    """Split each group at every `stride`-th candidate, with an overlap of `reach` candidates on either side.

    The limit is twice the expected number of boundaries; reaching it would only make the last slices larger.
    """
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy("_position"))
    return (
        candidates_df.withColumn("place", row_number)
        .filter(
            (col("place") > reach)
            & (col("place") % stride).isin(stride - reach, 0, reach)
        )
        .orderBy("place")
        .limit(_get_max_boundaries(candidates_df))
        .groupBy("_key")
        .agg(sort_array(collect_list("_position")).alias("_fences"))
        .withColumn("_group", monotonically_increasing_id())
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    """Assign each row a `_slice`, and replicate rows in an overlap to the adjacent slice, flagged as `_is_lent`."""
    boundary_count = col("_passed")
    df = df.join(broadcast(boundaries), struct(*keys) == col("_key"), "left")
    df = df.withColumn("_passed", lit(0))
    # Binary search for the number of boundaries at or before the row, unrolled to stay in whole-stage codegen.
    for bit in reversed(range(_get_max_boundaries(df).bit_length())):
        next_count = boundary_count + 2**bit
        is_reached = get("_fences", next_count - 1) <= struct(*order)
        df = df.withColumn(
            "_passed", when(is_reached, next_count).otherwise(boundary_count)
        )

    slice_id = floor((boundary_count + 1) / BOUNDARIES_PER_SPLIT)
    overlap_zone = boundary_count % BOUNDARIES_PER_SPLIT
    primary = struct(slice_id.alias("_slice"), lit(False).alias("_is_lent"))
    replica = struct(
        when(overlap_zone == 1, slice_id + 1).otherwise(slice_id - 1).alias("_slice"),
        lit(True).alias("_is_lent"),
    )
    # Expose the search result only through the generator's output. Catalyst would push a filter on any other column
    # down through the binary search, tripling the size of the predicate at every step.
    assignments = when(overlap_zone == 0, array(primary)).otherwise(
        array(primary, replica)
    )
    return df.select("*", inline(assignments)).drop("_key", "_fences", "_passed")
