"""Read-only input datasets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quoteloom.schemas import (
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    RAW_QUOTES_SCHEMA,
    SERIES_SCHEMA,
)
from quoteloom.sources.bar_tables import BarTable
from quoteloom.sources.folders import Folder
from quoteloom.sources.tables import TABLE_MARKER

# Table paths relative to the dataset folder. A `QuoteStore` uses the same layout, so it can be read as a dataset.
TABLE_PATHS = {
    "pages": "page_captures.parquet",
    "raw_quotes": "raw_quotes.parquet",
    "documents": "pages.parquet",
    "ticks": "tick_log.parquet",
    "one_minute": "minute_bar_store.parquet",
    "five_minute": "five_minute_bar_store.parquet",
    "rejects": "rejects.parquet",
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder, selecting only the columns in `schema`."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


@dataclass(frozen=True)
class Dataset:
    """A folder containing a collector's tables, each stored as a Parquet file or a folder of Parquet files."""

    spark: SparkSession
    folder: str

    @property
    def pages(self) -> DataFrame:
        """Raw quote pages."""
        return self._read("pages", PAGES_SCHEMA)

    @property
    def raw_quotes(self) -> DataFrame:
        """Unparsed prices and time labels for fetches whose page was not archived."""
        return self._read("raw_quotes", RAW_QUOTES_SCHEMA)

    @property
    def ticks(self) -> DataFrame:
        """The log of accepted quotes."""
        return self._read("ticks", SERIES_SCHEMA)

    @property
    def one_minute(self) -> DataFrame:
        """The stored one-minute bars."""
        return self._read("one_minute", SERIES_SCHEMA)

    @property
    def five_minute(self) -> DataFrame:
        """The stored five-minute bars."""
        return self._read("five_minute", SERIES_SCHEMA)

    @property
    def series(self) -> dict[str, DataFrame]:
        """The tick and bar tables, keyed by their `QuoteStore` table names."""
        return {
            "ticks": self.ticks,
            "one_minute": self.one_minute,
            "five_minute": self.five_minute,
        }

    @property
    def documents(self) -> DataFrame:
        """Generic web documents."""
        return self._read("documents", DOCUMENTS_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{TABLE_PATHS[table_name]}"
        if schema is SERIES_SCHEMA and Folder(self.spark, path).has(TABLE_MARKER):
            return BarTable(self.spark, path).read()
        return read_parquet(self.spark, path, schema)
