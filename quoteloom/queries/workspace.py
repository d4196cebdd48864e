"""Isolated scratch storage for queries."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.session import new_workspace
from quoteloom.sources.store import QuoteStore


def create_empty_store(spark: SparkSession) -> QuoteStore:
    """Create an empty store in a new workspace."""
    return QuoteStore.at(spark, new_workspace(spark, "store"))


def create_store_from_tables(spark: SparkSession, **tables: DataFrame) -> QuoteStore:
    """Create a store with writable copies of the given `ticks`, `one_minute` or `five_minute` tables."""
    store = create_empty_store(spark)
    store.load(tables)
    return store
