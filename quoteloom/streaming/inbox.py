"""File source, checkpoint and trigger configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BatchHandler = Callable[[DataFrame, int], None]

# By default, Spark silently skips files over a week older than the newest one, which can drop backfilled files.
UNLIMITED_FILE_AGE = f"{2**62}ms"


@dataclass(frozen=True)
class Inbox:
    """A landing folder scanned recursively for Parquet files, and the `checkpoint` of one job that reads it.

    The job processes new files once per `interval`. With `drain`, it processes all available files and stops.
    `max_files` limits the number of files per micro-batch; the rest are deferred to later batches.

    Files must appear atomically, for example through a rename. Neither file age nor event time causes data to be
    skipped. The trade-off is that the job tracks the name of every file it has read.
    """

    folder: str
    checkpoint: str
    interval: str = "1 minute"
    drain: bool = False
    max_files: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over the incoming files."""
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.folder)

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`, resuming from the checkpoint if one exists."""
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(handler)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
