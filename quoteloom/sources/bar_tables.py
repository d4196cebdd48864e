"""Merge-on-read bar tables whose upsert cost scales with the size of the change."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, zeroifnull

from quoteloom.operators import bars
from quoteloom.operators.joins import BYTES_PER_ID, get_broadcast_threshold
from quoteloom.schemas import SERIES_KEY
from quoteloom.session import cached
from quoteloom.sources.tables import Day, DayTable

DELTAS = "_deltas"
# Approximate size of one bar in Parquet.
BYTES_PER_BAR = 12
# A day partition is rewritten, compacting its deltas, if it is no larger than SMALL_DAY_BYTES, if the deltas would
# reach MAX_DELTA_SHARE of its size, or if it already has MAX_DELTA_FILES delta files.
SMALL_DAY_BYTES = 2**16
MAX_DELTA_SHARE = 0.25
MAX_DELTA_FILES = 256


class BarTable(DayTable):
    """A bar table that stores small updates to large day partitions as delta files, which are merged on `read`.

    Other engines see each partition as of its last rewrite, so run `compact` before they read it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.deltas = DayTable(spark, f"{self.path}/{DELTAS}")

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the bars for `days` (all days if None). Only partitions with deltas are shuffled."""
        days = self.days() if days is None else set(days)
        # A staged partition already includes its deltas.
        delta_days = (days & self.deltas.days()) - self._staged_days().keys()
        compacted_df = super().read(days - delta_days)
        return (
            compacted_df.unionByName(
                bars.merge(self.deltas.read(delta_days), super().read(delta_days))
            )
            if delta_days
            else compacted_df
        )

    def merge(
        self,
        updates_df: DataFrame,
        days: Iterable[Day] | None,
        bucket_width: int | None = None,
    ) -> None:
        """Upsert ticks or bars into `days` (all days if None), leaving one row per key in those partitions.

        With `bucket_width`, timestamps are first floored to the bucket start. Unchanged partitions aren't rewritten.
        """
        self.recover()
        stored_days = self.days() if days is None else self.days() & set(days)
        merged_df = bars.merge_with_changes(
            updates_df, self.read(stored_days), bucket_width
        )
        if not stored_days:
            self.append(merged_df)
            return
        with cached(merged_df):
            self.store_days(merged_df, self.days_of(merged_df.filter("is_changed")))

    def store_days(self, df: DataFrame, days: set[Day]) -> None:
        """Overwrite the partitions for `days` with the matching rows of `df`."""
        if days:
            self.rewrite(days, lambda _: self.on_days(df, days))

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert a batch of bars. `updates_df` is evaluated multiple times. No files are written if no bar changes."""
        self.recover()
        counts_by_day = dict(updates_df.groupBy(self._day()).count().collect())
        delta_days = {
            day
            for day in counts_by_day.keys() & self.days()
            if self._takes_delta(day, counts_by_day[day])
        }
        if rewrite_days := counts_by_day.keys() - delta_days:
            self.merge(self.on_days(updates_df, rewrite_days), rewrite_days)
        if delta_days:
            self._add_deltas(self.on_days(updates_df, delta_days), delta_days)

    def compact(self, days: Iterable[Day] | None = None) -> None:
        """Merge the deltas for `days` (all days if None) into their base partitions."""
        self.recover()
        if delta_days := (
            self.deltas.days() if days is None else self.deltas.days() & set(days)
        ):
            self.rewrite(delta_days, lambda df: df)

    def _takes_delta(self, day: Day, update_count: int) -> bool:
        base_bytes = sum(self.file_sizes(day))
        delta_file_sizes = self.deltas.file_sizes(day)
        within_size_limit = (
            sum(delta_file_sizes) + update_count * BYTES_PER_BAR
            < MAX_DELTA_SHARE * base_bytes
        )
        return (
            base_bytes > SMALL_DAY_BYTES
            and len(delta_file_sizes) < MAX_DELTA_FILES
            and within_size_limit
        )

    def _add_deltas(self, updates_df: DataFrame, days: set[Day]) -> None:
        """Append bars that are new or supersede a stored bar to the delta table.

        Rewritten partitions are sorted by time, so only the batch's time range is scanned. If the batch's keys can
        be broadcast, only stored bars with matching keys are shuffled.
        """
        join_key = struct(*SERIES_KEY)
        time_col = col("datetime")
        key_bytes = zeroifnull(octet_length("code")) + 2 * BYTES_PER_ID
        total_key_bytes, *time_range = updates_df.agg(
            F.sum(key_bytes),
            F.min(time_col).cast("string"),
            F.max(time_col).cast("string"),
        ).first()
        keys_df = updates_df.select(join_key.alias("key"))
        keys_df = (
            broadcast(keys_df)
            if total_key_bytes <= get_broadcast_threshold(updates_df)
            else keys_df
        )
        in_range = time_col.isNull() | time_col.between(
            *(lit(bound).cast("timestamp_ntz") for bound in time_range)
        )
        stored_dfs = super().read(days), self.deltas.read(days)
        base_df, deltas_df = (
            df.filter(in_range).join(keys_df, join_key == col("key"), "left_semi")
            for df in stored_dfs
        )
        self.deltas.append(
            bars.merge_with_changes(updates_df, bars.merge(deltas_df, base_df)).filter(
                "is_changed"
            )
        )

    def _empty_day(self, day: Day) -> None:
        if self.deltas.file_sizes(day):
            self.deltas.drop_days([day])
        super()._empty_day(day)
