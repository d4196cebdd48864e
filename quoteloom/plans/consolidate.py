"""Compact the small files that continuous appends leave in the tick log."""

from collections.abc import Collection

from pyspark.sql.functions import col, expr, isnull, lit

from quoteloom.functions.clock import day_of
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.plans.steps import step
from quoteloom.sources.tables import Day, DayTable

MAX_FILE_ROWS = 1_000_000
SORT_COLUMNS = ("lacks_code", "code", "datetime", "id")


def consolidate(
    ticks: DayTable, max_rows: int = MAX_FILE_ROWS, days: Collection[Day] | None = None
) -> None:
    """Compact the partitions for `days` (default: all) into as few files of at most `max_rows` rows as possible.

    Each file is a contiguous range of its partition sorted by code (nulls last), time and id, so reading an instrument
    touches few files. Compacted partitions are skipped. Readers see every tick once, even after an interruption.
    """
    if max_rows < 1:
        raise ValueError("a file must be allowed at least one row")

    def get_marker_name(day: Day) -> str:
        """Return the compaction marker name. Appends (new files) and rewrites (new folder) invalidate the marker."""
        return f"_CONSOLIDATED-{max_rows}-{len(ticks.file_sizes(day))}"

    with step("consolidate ticks"):
        ticks.recover()
        selected_days = ticks.days() if days is None else ticks.days() & set(days)
        unmarked_days = {
            day
            for day in selected_days
            if not ticks.partition(day).has(get_marker_name(day))
        }
        row_counts = dict(
            ticks.read(unmarked_days).groupBy(day_of(col("datetime"))).count().collect()
        )
        large_days = {
            day for day, row_count in row_counts.items() if row_count > max_rows
        }
        fragmented_days = {
            day
            for day in row_counts.keys() - large_days
            if len(ticks.file_sizes(day)) > 1
        }
        if large_days or fragmented_days:
            keys = {"quote_day": day_of(col("datetime")), "lacks_code": isnull("code")}
            df = (
                ticks.read(fragmented_days)
                .withColumns(keys)
                .withColumn("position", lit(1))
            )
            if large_days:
                ordered = OrderedGroups.of(
                    ticks.read(large_days).withColumns(keys),
                    ["quote_day"],
                    SORT_COLUMNS,
                )
                df = df.unionByName(ordered.with_position("position").rows)
            # Only a day's last file is partial, so the writer's row limit correctly splits files that share a task.
            repartitioned = df.repartition(
                "quote_day", expr(f"(position - 1) div {max_rows}")
            )
            ticks.replace(
                large_days | fragmented_days, repartitioned, SORT_COLUMNS, max_rows
            )
        for day in unmarked_days:
            ticks.partition(day).mark(get_marker_name(day))
