"""The tick, bar and quarantine tables maintained by a collector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quoteloom.schemas import REJECTS_SCHEMA
from quoteloom.session import run_concurrently
from quoteloom.sources.bar_tables import BarTable
from quoteloom.sources.dataset import TABLE_PATHS
from quoteloom.sources.tables import Day, DayTable

BAR_TABLES = ("one_minute", "five_minute")


def union_with_label(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames that share a schema, prepending a column with each row's source table name."""
    labeled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def open_quarantine_table(spark: SparkSession, path: str) -> DayTable:
    """Open the table of rejected fetches, partitioned by fetch date."""
    return DayTable(
        spark, path, REJECTS_SCHEMA, time_column="local_time", id_column="fetch_id"
    )


@dataclass(frozen=True)
class QuoteStore:
    """The tick log, both bar tables, and the quarantine table for fetches that produced no tick."""

    ticks: DayTable
    one_minute: BarTable
    five_minute: BarTable
    rejects: DayTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        path_overrides: Mapping[str, str] | None = None,
    ) -> QuoteStore:
        """Open the store under `root`. `path_overrides` maps table names to custom paths."""

        def resolve_path(name: str) -> str:
            return (path_overrides or {}).get(name) or f"{root}/{TABLE_PATHS[name]}"

        return cls(
            DayTable(spark, resolve_path("ticks")),
            BarTable(spark, resolve_path("one_minute")),
            BarTable(spark, resolve_path("five_minute")),
            open_quarantine_table(spark, resolve_path("rejects")),
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self.ticks.spark

    @property
    def series(self) -> dict[str, DayTable]:
        """The tick and bar tables by name, in dependency order (upstream first)."""
        return {
            "ticks": self.ticks,
            "one_minute": self.one_minute,
            "five_minute": self.five_minute,
        }

    def days(self) -> set[Day]:
        """Return the days that have data in any tick or bar table."""
        return {day for table in self.series.values() for day in table.days()}

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Bulk load rows as is into tick or bar tables. The target tables must be empty."""
        non_empty = [name for name in tables if self.series[name].days()]
        if non_empty:
            raise ValueError(
                f"only empty tables can be loaded, but these hold rows: {', '.join(non_empty)}"
            )
        run_concurrently(
            self.spark,
            [partial(self.series[name].append, df) for name, df in tables.items()],
        )

    def read(self, *names: str) -> DataFrame:
        """Return the union of the named tick or bar tables (all three by default), labeled by `table_name`."""
        return union_with_label(
            {name: self.series[name].read() for name in names or self.series}
        )
