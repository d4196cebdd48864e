"""Writable Parquet tables.

Parquet has no DELETE or MERGE, so tables are partitioned by day and updated one partition at a time. A replacement
partition is written once, to a staging folder, and renamed into place after Spark truncates the old one. The cost
of an update therefore depends on the affected partitions, not on the length of the history. Concurrent writers to
the same table are not supported.
"""

import logging
import secrets
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from quoteloom.functions.clock import day_of, midnight
from quoteloom.operators.joins import exclude_known_ids
from quoteloom.schemas import SERIES_SCHEMA
from quoteloom.session import run_concurrently
from quoteloom.sources.folders import Folder, StagingFolder

log = logging.getLogger(__name__)

Day = date | None
Transform = Callable[[DataFrame], DataFrame]

TABLE_MARKER = "_QUOTELOOM_TABLE"
STAGING_DIR = "_staging"
APPLIED_MARKER = "_APPLIED"
# Prefix of the staging marker that flags a day partition for deletion.
EMPTIED_MARKER_PREFIX = "_EMPTIED-"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WRITERS_PER_DAY = 4


class NotATableError(Exception):
    """Raised when a non-empty folder is not a table created by this library. The folder is left unmodified."""


class _Table:
    """A folder of Parquet partitions with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema

    def _entries(self) -> set[str]:
        names = self.folder.names()
        if names and TABLE_MARKER not in names:
            raise NotATableError(
                f"{self.path} is neither empty nor a table that this library created"
            )
        return names

    def _create(self) -> None:
        if not self.folder.has(TABLE_MARKER) and not self._entries():
            self.folder.mark(TABLE_MARKER)

    def _read_partitions(self, partitions: Iterable[Folder]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        paths = sorted(partition.path for partition in partitions)
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*null_columns).limit(0)


class SnapshotTable(_Table):
    """A table of full snapshots, stored in numbered slots that are overwritten independently."""

    def read(self, slot: int = 0) -> DataFrame:
        """Read the latest snapshot written to `slot`."""
        return self._read_partitions(
            map(self.folder.child, self._entries() & {f"slot={slot}"})
        )

    def write(self, df: DataFrame, slot: int = 0) -> None:
        """Overwrite `slot` with `df`. An empty `df` leaves the existing snapshot in place."""
        self._create()
        writer = df.select(
            *self.schema.names, lit(slot).alias("slot")
        ).write.partitionBy("slot")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )


def _partition_name(day: Day) -> str:
    return f"day={NULL_PARTITION if day is None else day.isoformat()}"


def _parse_partition_days(names: Iterable[str], prefix: str = "") -> set[Day]:
    values = (
        name.removeprefix(f"{prefix}day=")
        for name in names
        if name.startswith(f"{prefix}day=")
    )
    return {
        None if value == NULL_PARTITION else date.fromisoformat(value)
        for value in values
    }


def _append(writer: DataFrameWriter, folder: Folder) -> None:
    """Append with a random attempt id to avoid committing task output left by an interrupted write."""
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31)).mode(
        "append"
    ).parquet(folder.path)


class DayTable(_Table):
    """A table partitioned by the date of `time_column`. Rows with a null timestamp go to the `None` partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = SERIES_SCHEMA,
        time_column: str = "datetime",
        id_column: str = "id",
    ):
        super().__init__(spark, path, schema)
        self.time_column = time_column
        self.id_column = id_column

    def days(self) -> set[Day]:
        """Return the days that have data."""
        return set(self._partitions())

    def days_before(self, cutoff: date) -> set[Day]:
        """Return the stored days before `cutoff`, excluding the `None` partition."""
        return {day for day in self.days() if day is not None and day < cutoff}

    def days_between(self, first_day: date, last_day: date) -> set[Day]:
        """Return the stored days between `first_day` and `last_day`, inclusive."""
        return {
            day
            for day in self.days()
            if day is not None and first_day <= day <= last_day
        }

    def days_of(self, df: DataFrame) -> set[Day]:
        """Return the distinct partition days of the rows in `df`."""
        return {day for (day,) in df.select(self._day()).distinct().collect()}

    def on_days(self, df: DataFrame, days: set[Day]) -> DataFrame:
        """Filter `df` to rows whose partition day is in `days`."""
        row_day = day_of(col(self.time_column))
        non_null_days = [day_of(midnight(day)) for day in days - {None}]
        return df.filter(
            when(row_day.isNull(), None in days).otherwise(row_day.isin(non_null_days))
        )

    def partition(self, day: Day) -> Folder:
        """Return the partition folder for `day`, whether or not it exists."""
        return self.folder.child(_partition_name(day))

    def file_sizes(self, day: Day) -> list[int]:
        """Return the sizes of the Parquet files in the partition for `day`."""
        return [
            size
            for name, size in self.partition(day).sizes().items()
            if name.endswith(".parquet")
        ]

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the given days (all by default). An interrupted rewrite is either fully visible or not at all."""
        partitions = self._partitions()
        selected_days = partitions if days is None else partitions.keys() & set(days)
        return self._read_partitions(partitions[day] for day in selected_days)

    def append(self, df: DataFrame) -> None:
        """Append all rows of `df`."""
        self.recover()
        self._create()
        _append(
            self._balanced(df).select("*", self._day()).write.partitionBy("day"),
            self.folder,
        )

    def append_new(self, df: DataFrame, same_day: bool = False) -> set[Day]:
        """Append rows whose id isn't stored yet, and return the partition days of all input rows.

        `df` is evaluated more than once and must have unique ids. Ids increase in arrival order, so filtering on
        their range lets Parquet skip older files using min/max statistics. Set `same_day` if a matching id always
        means an exact duplicate; this avoids listing the other partitions.
        """
        self.recover()
        id_col = col(self.id_column)
        id_ranges = (
            df.groupBy(self._day())
            .agg(F.min(id_col), F.max(id_col), count("*"))
            .collect()
        )
        if not id_ranges:
            return set()
        days, min_ids, max_ids, counts = zip(*id_ranges)
        existing_df = self.read(days if same_day else None).filter(
            id_col.between(min(min_ids), max(max_ids))
        )
        self.append(exclude_known_ids(df, existing_df, self.id_column, sum(counts)))
        return set(days)

    def rewrite(self, days: Iterable[Day] | None, transform: Transform) -> None:
        """Rewrite `days` (all if None) by applying `transform`, which must not output rows for other stored days."""
        self.recover()
        stored_days = self.days() if days is None else self.days() & set(days)
        self.replace(
            stored_days,
            self._balanced(transform(self.read(stored_days))),
            [self.time_column],
        )

    def replace(
        self,
        days: set[Day],
        df: DataFrame,
        sort_by: Sequence[str] = (),
        max_file_rows: int = 0,
    ) -> None:
        """Overwrite `days` with `df` without repartitioning it. Each file is sorted by the `sort_by` columns.

        Data is written to a staging folder first, so a failure during staging leaves the table unchanged. Once that
        folder is marked ready, readers use the staged partitions until they have been moved into the table.
        """
        self._create()
        staging_root = self.folder.child(STAGING_DIR)
        staging = StagingFolder(staging_root, prefix="write=")
        sorted_df = df.select("*", self._day()).sortWithinPartitions("day", *sort_by)
        writer = sorted_df.select(
            *self.schema.names, lit(staging.token).alias("write"), "day"
        ).write
        try:
            # Uncommitted files stay in Spark's temporary folder in the staging root; the next commit there clears it.
            _append(
                writer.partitionBy("write", "day").option(
                    "maxRecordsPerFile", max_file_rows
                ),
                staging_root,
            )
            for day in days - _parse_partition_days(staging.names()):
                staging.mark(EMPTIED_MARKER_PREFIX + _partition_name(day))
        except Exception:
            staging.discard()
            raise
        staging.mark(StagingFolder.READY)
        self._publish(staging)
        staging.discard()

    def recover(self) -> None:
        """Complete a rewrite that was interrupted while moving partitions. This is the first step of every update.

        Afterwards, the staging folder contains only markers and no data.
        """
        for staging in self._pending():
            self._publish(staging)
            staging.mark(APPLIED_MARKER)
            log.warning(
                "Finished an interrupted rewrite; %s is no longer needed", staging.path
            )

    def drop_before(self, cutoff: date) -> None:
        """Delete all rows dated before `cutoff`."""
        self.drop_days(self.days_before(cutoff))

    def drop_days(self, days: Iterable[Day]) -> None:
        """Drop the partitions for `days` without reading them or listing files in other partitions."""
        self.recover()
        run_concurrently(
            self.spark,
            [partial(self._empty_day, day) for day in self.days() & set(days)],
        )

    def _day(self) -> Column:
        return day_of(col(self.time_column)).alias("day")

    def _pending(self) -> list[Folder]:
        """Return staging folders that are ready but not fully published. A single writer leaves at most one."""
        staging_root = self.folder.child(STAGING_DIR)
        folders = [
            staging_root.child(name)
            for name in staging_root.names()
            if name.startswith("write=")
        ]
        ready = [
            staging
            for staging in folders
            if staging.has(StagingFolder.READY) and not staging.has(APPLIED_MARKER)
        ]
        return ready if ready and self.folder.has(TABLE_MARKER) else []

    def _staged_days(self) -> dict[Day, Folder | None]:
        return {
            day: folder
            for staging in self._pending()
            for day, folder in _list_staged_partitions(staging).items()
        }

    def _partitions(self) -> dict[Day, Folder]:
        partitions = {
            day: self.partition(day) for day in _parse_partition_days(self._entries())
        } | self._staged_days()
        return {day: folder for day, folder in partitions.items() if folder}

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance each day across a few tasks to avoid small files. AQE splits oversized partitions."""
        salt = pmod(xxhash64(*self.schema.names), lit(WRITERS_PER_DAY)).alias("salt")
        return (
            df.select(*self.schema.names, self._day(), salt)
            .hint("rebalance", "day", "salt")
            .drop("day", "salt")
        )

    def _publish(self, staging: Folder) -> None:
        def swap(day: Day, staged_partition: Folder | None) -> None:
            if self.folder.has(_partition_name(day)):
                self._empty_day(day)
            if staged_partition:
                staged_partition.move_to(self.partition(day))

        try:
            run_concurrently(
                self.spark,
                [
                    partial(swap, *entry)
                    for entry in _list_staged_partitions(staging).items()
                ],
            )
        except Py4JJavaError:
            # After an overwrite, Spark relists all partitions backing cached data and fails if a swap is removing one.
            log.warning(
                "Could not swap the days of %s side by side; swapping the rest in turn",
                self.path,
            )
            for entry in _list_staged_partitions(staging).items():
                swap(*entry)

    def _empty_day(self, day: Day) -> None:
        """Truncate and remove a partition. An empty partitioned overwrite leaves only a new folder with no files."""
        empty_writer = self.spark.sql(
            "SELECT 0 AS part, 0 AS value WHERE false"
        ).write.partitionBy("part")
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        empty_writer.options(**options).mode("overwrite").parquet(
            self.partition(day).path
        )
        self.partition(day).remove_empty()


def _list_staged_partitions(staging: Folder) -> dict[Day, Folder | None]:
    """Map each unpublished day in `staging` to its staged folder, or to None if it is marked for deletion."""
    names = staging.names()
    partitions = {
        day: staging.child(_partition_name(day)) for day in _parse_partition_days(names)
    }
    return partitions | dict.fromkeys(
        _parse_partition_days(names, EMPTIED_MARKER_PREFIX)
    )
