"""Live outputs derived from the tick stream: a quote board, price alerts and published bars."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from quoteloom.analytics.series import filter_keyed_ticks, filter_valid_ticks
from quoteloom.functions.clock import bucket_number, bucket_start, day_of
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.schemas import SERIES_SCHEMA, SERIES_COLUMNS
from quoteloom.session import cached
from quoteloom.sources.tables import DayTable, SnapshotTable
from quoteloom.streaming.inbox import Inbox

QUOTE_BOARD_SCHEMA = StructType(
    [SERIES_SCHEMA[name] for name in ("code", "id", "value", "datetime")]
).add("tick_count", LongType())
ALERTS_SCHEMA = (
    StructType(list(SERIES_SCHEMA))
    .add("previous_id", LongType())
    .add("previous_value", DoubleType())
)
PUBLICATIONS_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("code", StringType())
    .add("bar_time", TimestampNTZType())
    .add("value", DoubleType())
    .add("closed_by_id", LongType())
    .add("revision", LongType())
)


def get_latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return each instrument's latest tick by arrival order and its tick count, for batch or streaming input."""
    return ticks.groupBy("code").agg(
        F.max("id").alias("id"),
        max_by("value", "id").alias("value"),
        max_by("datetime", "id").alias("datetime"),
        count("*").alias("tick_count"),
    )


class QuoteBoard:
    """Maintains a `table` of each instrument's latest quote by arrival order, using a streaming aggregation."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(spark, f"{folder}/board", QUOTE_BOARD_SCHEMA)

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start consuming ticks from `inbox`. They may arrive out of order."""
        latest_quotes = get_latest_quotes(inbox.read(self.table.spark, SERIES_SCHEMA))
        return inbox.start(
            latest_quotes,
            lambda batch_df, _: self.table.write(batch_df),
            output_mode="complete",
        )

    def read(self) -> DataFrame:
        """Return the quote board as of the latest batch."""
        return self.table.read()


class _ConsecutiveTickJob(ABC):
    """Base class for jobs that compare each tick with the previous one. Batches must have increasing id ranges.

    A stateful operator would sort all of a hot instrument's ticks in a single task. Instead, each instrument's
    latest tick is carried over to the next batch, which is then compared in slices. This state alternates
    between two snapshot slots, so a replayed batch can still read the previous batch's state.
    """

    def __init__(self, folder: str, table: DayTable):
        self.table = table
        self._last_ticks = SnapshotTable(
            table.spark, f"{folder}/last_ticks", SERIES_SCHEMA
        )

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start consuming ticks from `inbox`."""
        return inbox.start(inbox.read(self.table.spark, SERIES_SCHEMA), self.handle)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self.table.read()

    @abstractmethod
    def handle(self, ticks: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def _with_previous(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Add each tick's predecessor as the struct column `previous`, dropping ticks that have none."""
        if batch_id > 0:
            ticks = ticks.unionByName(self._last_ticks.read(slot=(batch_id - 1) % 2))
        self._last_ticks.write(get_latest_quotes(ticks), slot=batch_id % 2)
        previous = lag(struct("id", "value", "datetime"))
        groups = OrderedGroups.sliding(
            ticks, ["code"], ["id"], lambda window: {"previous": previous.over(window)}
        )
        return groups.rows.filter("previous IS NOT NULL")


class PriceAlerts(_ConsecutiveTickJob):
    """Maintains an append-only `table` of ticks that move more than `percent` from the instrument's previous tick."""

    def __init__(self, spark: SparkSession, folder: str, percent: float = 2):
        super().__init__(folder, DayTable(spark, f"{folder}/alerts", ALERTS_SCHEMA))
        self.percent = percent

    def handle(self, ticks: DataFrame, batch_id: int) -> None:
        """Append the alerts triggered by this batch."""
        previous_value = col("previous.value")
        alerts = (
            self._with_previous(filter_valid_ticks(ticks), batch_id)
            .filter(
                100 / self.percent * F.abs(col("value") - previous_value)
                > previous_value
            )
            .select(
                *SERIES_COLUMNS,
                col("previous.id").alias("previous_id"),
                previous_value.alias("previous_value"),
            )
        )
        with cached(alerts):
            self.table.append_new(alerts, same_day=True)


class BarPublications(_ConsecutiveTickJob):
    """Publishes a five-minute bar to an append-only `table` once the instrument's next tick is in another bucket.

    A late tick reopens its bar, which is then republished with the next `revision`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            folder,
            DayTable(
                spark,
                f"{folder}/publications",
                PUBLICATIONS_SCHEMA,
                time_column="bar_time",
            ),
        )

    def handle(self, ticks: DataFrame, batch_id: int) -> None:
        """Append the bars closed by this batch."""
        previous_time = col("previous.datetime")
        closed_bars = (
            self._with_previous(filter_keyed_ticks(ticks), batch_id)
            .filter(bucket_number(previous_time) != bucket_number(col("datetime")))
            .withColumn("bar_time", bucket_start(previous_time))
            .selectExpr(
                "previous.id",
                "code",
                "bar_time",
                "previous.value",
                "id AS closed_by_id",
            )
        )
        with cached(closed_bars):
            min_ids = dict(
                closed_bars.groupBy(day_of(col("bar_time")))
                .min("closed_by_id")
                .collect()
            )
            if not min_ids:
                return
            # A replayed batch finds its own output in the table and must not count it as earlier revisions.
            published_bars = self.table.read(min_ids.keys()).filter(
                col("closed_by_id") < min(min_ids.values())
            )
            with cached(
                _number_revisions(closed_bars, published_bars)
            ) as versioned_bars:
                self.table.append_new(versioned_bars, same_day=True)


def _number_revisions(closed_bars: DataFrame, published_bars: DataFrame) -> DataFrame:
    """Assign revision numbers to newly closed bars, continuing from each bar's earlier publications.

    The earlier count seeds the running sum as a leading row with a null id, which avoids a skewed join on a hot bar.
    """
    keys = ["code", "bar_time"]
    counts_df = closed_bars.withColumn("count", lit(1)).unionByName(
        published_bars.groupBy(*keys).count(), allowMissingColumns=True
    )
    cumulative_df = (
        OrderedGroups.of(counts_df, keys, ["id"])
        .with_running_sum("published", col("count"))
        .rows
    )
    return cumulative_df.filter("id IS NOT NULL").withColumn(
        "revision", col("published") - 1
    )
