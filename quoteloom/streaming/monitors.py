"""Streaming monitors for fetch activity: polling sessions per instrument and page parse failure rates."""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quoteloom.functions.clock import (
    bucket_number,
    bucket_start,
    validate_bucket_width,
    minutes,
)
from quoteloom.operators.quotes import (
    extract_quote_fields,
    deduplicate_fetches,
    with_local_time,
)
from quoteloom.operators.runs import sessionize_intervals
from quoteloom.rules import DEFAULT_RULES, MINUTES_PER_DAY, IngestRules
from quoteloom.schemas import PAGES_SCHEMA, RAW_QUOTES_SCHEMA
from quoteloom.session import cached
from quoteloom.sources.tables import Day, DayTable
from quoteloom.streaming.inbox import Inbox

SESSIONS_SCHEMA = (
    StructType()
    .add("code", StringType())
    .add("session_start", TimestampNTZType())
    .add("session_end", TimestampNTZType())
    .add("fetch_count", LongType())
    .add("batch", StringType())
)
FAILURE_RATES_SCHEMA = (
    StructType()
    .add("window_start", TimestampNTZType())
    .add("page_count", LongType())
    .add("failed_count", LongType())
    .add("batch", StringType())
)


class FetchDeduplicator:
    """Records the batch that first delivered each fetch, so it is counted once however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, path: str, extra_field: StructField):
        schema = (
            StructType([extra_field])
            .add("fetch_id", LongType())
            .add("local_time", TimestampNTZType())
            .add("batch", StringType())
        )
        self.table = DayTable(
            spark, path, schema, time_column="local_time", id_column="fetch_id"
        )

    def first_seen(
        self, fetches: DataFrame, batch_name: str
    ) -> tuple[DataFrame, set[Day]]:
        """Return the fetches first seen in this batch and the days the input covers. Replays give the same result."""
        labeled_df = fetches.withColumn("batch", lit(batch_name)).select(
            *self.table.schema.names
        )
        with cached(deduplicate_fetches(labeled_df)) as deduplicated_df:
            days = self.table.append_new(deduplicated_df, same_day=True)
        return (
            self.table.read(days).filter(col("batch") == batch_name).drop("batch"),
            days,
        )


def _with_batch_names(
    handler: Callable[[DataFrame, str], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap `handler` to receive `<query id>/<batch id>`. Batch ids alone would repeat with a new checkpoint."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}/{batch_id}")

    return wrapper


def _idempotent_sum(count: str, batch_name: str) -> Column:
    """Sum the existing and new counts, or keep the existing count if it already includes this batch."""
    return coalesce(
        F.max(when(col("batch") == batch_name, col(count))), F.sum(count)
    ).alias(count)


class PollingSessions:
    """Maintains a table of sessions in which an instrument's consecutive fetches are at most `gap_minutes` apart.

    Sessions are partitioned by end date, so a batch rewrites only the partitions from its earliest fetch
    onward. A late fetch can extend a session backwards or merge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 10,
        rules: IngestRules = DEFAULT_RULES,
    ):
        if gap_minutes <= 0:
            raise ValueError("the gap must be positive")
        self.table = DayTable(
            spark, f"{folder}/sessions", SESSIONS_SCHEMA, time_column="session_end"
        )
        self.ledger = FetchDeduplicator(
            spark, f"{folder}/seen_fetches", StructField("code", StringType())
        )
        self.gap_minutes = gap_minutes
        self.rules = rules

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start consuming raw quotes from `inbox`. They may arrive out of order."""
        return inbox.start(
            inbox.read(self.table.spark, RAW_QUOTES_SCHEMA),
            _with_batch_names(self.handle),
        )

    def read(self) -> DataFrame:
        """Return the sessions recorded so far."""
        return self.table.read().drop("batch")

    def handle(self, raw_quotes: DataFrame, batch_name: str) -> None:
        """Idempotently merge one micro-batch into the sessions table."""
        fetches, days = self.ledger.first_seen(
            with_local_time(raw_quotes, self.rules.clock), batch_name
        )
        if not days:
            return
        # Pre-aggregate to reduce hot instruments to a few rows: a bucket no wider than the gap holds only one session.
        bucket = bucket_number(col("local_time"), math.gcd(self.gap_minutes, 60)).alias(
            "bucket"
        )
        intervals = fetches.groupBy("code", bucket).agg(
            F.min("local_time").alias("session_start"),
            F.max("local_time").alias("session_end"),
            F.count("*").alias("fetch_count"),
        )
        self.table.recover()
        first_day = min(days) - timedelta(
            days=math.ceil(self.gap_minutes / MINUTES_PER_DAY)
        )
        affected_days = self.table.days() - self.table.days_before(first_day)
        self.table.rewrite(
            affected_days,
            lambda existing_df: self._merge(existing_df, intervals, batch_name),
        )

    def _merge(
        self, existing_df: DataFrame, intervals: DataFrame, batch_name: str
    ) -> DataFrame:
        combined_df = existing_df.unionByName(intervals, allowMissingColumns=True)
        return (
            sessionize_intervals(
                combined_df,
                ["code"],
                ["session_start", "batch"],
                "session_end",
                minutes(self.gap_minutes),
            )
            .groupBy("code", "stretch")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                _idempotent_sum("fetch_count", batch_name),
            )
            .withColumn("batch", lit(batch_name))
        )


class FailureRates:
    """Maintains a table of fetched and unparseable page counts over sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_minutes: int = 15,
        slide_minutes: int = 5,
        rules: IngestRules = DEFAULT_RULES,
    ):
        if window_minutes <= 0 or window_minutes % validate_bucket_width(slide_minutes):
            raise ValueError("the window must be a positive multiple of its slide")
        self.table = DayTable(
            spark, f"{folder}/windows", FAILURE_RATES_SCHEMA, time_column="window_start"
        )
        self.ledger = FetchDeduplicator(
            spark, f"{folder}/seen_pages", StructField("failed", BooleanType())
        )
        self.window_minutes = window_minutes
        self.slide_minutes = slide_minutes
        self.rules = rules

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start consuming pages from `inbox`. They may arrive out of order."""
        return inbox.start(
            inbox.read(self.table.spark, PAGES_SCHEMA), _with_batch_names(self.handle)
        )

    def read(self) -> DataFrame:
        """Return the windows recorded so far, with their `failure_rate`."""
        failure_rate = col("failed_count") / col("page_count")
        return self.table.read().drop("batch").withColumn("failure_rate", failure_rate)

    def handle(self, pages: DataFrame, batch_name: str) -> None:
        """Idempotently add one micro-batch to the window counts."""
        parsed_df = extract_quote_fields(pages, self.rules).withColumn(
            "failed", col("reason").isNotNull()
        )
        fetches, days = self.ledger.first_seen(parsed_df, batch_name)
        if not days:
            return
        slide = minutes(self.slide_minutes)
        latest_start = col("bucket")
        window_starts = sequence(
            latest_start + slide - minutes(self.window_minutes), latest_start, slide
        )
        new_counts_df = (
            fetches.groupBy(
                bucket_start(col("local_time"), self.slide_minutes).alias("bucket")
            )
            .agg(
                F.count("*").alias("page_count"),
                count_if("failed").alias("failed_count"),
            )
            .withColumn("window_start", explode(window_starts))
        )
        lookback_offsets = range(math.ceil(self.window_minutes / MINUTES_PER_DAY) + 1)
        self.table.rewrite(
            {
                day - timedelta(days=offset)
                for day in days
                for offset in lookback_offsets
            },
            lambda existing_df: existing_df.unionByName(
                new_counts_df, allowMissingColumns=True
            )
            .groupBy("window_start")
            .agg(
                _idempotent_sum("page_count", batch_name),
                _idempotent_sum("failed_count", batch_name),
            )
            .withColumn("batch", lit(batch_name)),
        )
