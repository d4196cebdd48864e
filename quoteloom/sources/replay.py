"""Replay an archived table as successive batches of files, for backfills and test runs.

Rows are split into batches without modification, and each is delivered exactly once.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from quoteloom.session import new_workspace
from quoteloom.sources.folders import Folder


class Replay:
    """A table split into batches and staged for delivery to the `inbox` folder."""

    def __init__(self, df: DataFrame, batch_col: Column):
        spark = df.sparkSession
        self._workspace = Folder(spark, new_workspace(spark, "replay"))
        self._waiting = self._workspace.child("waiting")
        self._inbox = self._workspace.child("inbox")
        self._inbox.mark("_OPEN")
        df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
            self._waiting.path
        )

    @classmethod
    def shuffled(cls, df: DataFrame, batches: int = 3) -> "Replay":
        """Assign rows to batches round-robin to simulate late data and spread duplicates across batches."""
        return cls(df, monotonically_increasing_id() % batches)

    @classmethod
    def in_order(cls, df: DataFrame, order_col: str, batches: int = 3) -> "Replay":
        """Range-partition rows by an integer column into ascending batches of roughly equal size."""
        bounds = df.approxQuantile(
            order_col, [i / batches for i in range(1, batches)], 0.01
        )
        return cls(
            df, sum(((col(order_col) > bound).cast("int") for bound in bounds), lit(0))
        )

    @property
    def inbox(self) -> str:
        """The input folder for the streaming file source."""
        return self._inbox.path

    def deliveries(self) -> Iterator[int]:
        """Move one batch into the inbox per iteration and yield its zero-based index."""
        batch_dirs = (
            name for name in self._waiting.names() if name.startswith("batch=")
        )
        for batch_index, name in enumerate(
            sorted(batch_dirs, key=lambda name: int(name.removeprefix("batch=")))
        ):
            self._waiting.child(name).move_to(
                self._inbox.child(f"delivery-{batch_index}")
            )
            yield batch_index
