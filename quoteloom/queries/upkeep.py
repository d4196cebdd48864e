"""Table maintenance jobs. Each runs on writable copies and returns the stored result."""

from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from quoteloom.operators.bars import filter_unexpired
from quoteloom.plans import collector, refresh, repair, retention
from quoteloom.plans.consolidate import MAX_FILE_ROWS, consolidate
from quoteloom.plans.database import refresh_database
from quoteloom.plans.ingest import ingest_pages
from quoteloom.plans.renumber import refresh_self_numbered
from quoteloom.queries.ingest import reprocess_captures
from quoteloom.queries.models import relearn_markers
from quoteloom.queries.workspace import create_empty_store, create_store_from_tables
from quoteloom.session import materialize, run_concurrently
from quoteloom.sources.database import Database, DatabaseStore
from quoteloom.sources.dataset import Dataset
from quoteloom.sources.store import BAR_TABLES, union_with_label

CUTOFF = date(2024, 1, 5)
TICKS_FROM = date(2024, 1, 11)
REBUILT_DAYS = (date(2023, 12, 22), date(2024, 1, 4))
APPENDS = 3

DATABASE_URL_SETTING = "spark.quoteloom.database.url"


def collect_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tick log and both bar tables from scratch in one batch run over the captured pages."""
    store = create_empty_store(spark)
    collector.collect(Dataset(spark, folder).pages, store)
    return store.read()


def rollup_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both stored bar tables from the tick log.

    Only the row with the highest id is kept for each key. Bars whose ticks are no longer in the log are retained.
    """
    dataset = Dataset(spark, folder)
    store = create_store_from_tables(
        spark, one_minute=dataset.one_minute, five_minute=dataset.five_minute
    )
    refresh.refresh_bars_from(dataset.ticks, store)
    return store.read(*BAR_TABLES)


def self_numbered_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both stored bar tables, treating their ids as per-table sequence numbers.

    A bar flagged `is_fresh` gets a new id and replaces all rows for its key. `old_id` is the key's previous max id.
    """
    dataset = Dataset(spark, folder)
    store = create_store_from_tables(
        spark, one_minute=dataset.one_minute, five_minute=dataset.five_minute
    )
    return refresh_self_numbered(dataset.ticks, store)


def consolidate_tick_files(
    spark: SparkSession, folder: str, max_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Write the tick log in several appends, compact its files, and return each tick with its `file_name`."""
    ticks = Dataset(spark, folder).ticks
    table = create_empty_store(spark).ticks
    for batch_index in range(APPENDS):
        table.append(ticks.filter(pmod(xxhash64("id"), lit(APPENDS)) == batch_index))
    consolidate(table, max_rows)
    return table.read().withColumn(
        "file_name", substring_index(input_file_name(), "/", -2)
    )


def retention_filter(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the ticks that a retention purge would keep, without copying or deleting any data."""
    return filter_unexpired(Dataset(spark, folder).ticks, cutoff)


def retention_sweep(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Purge days before `cutoff` from the tick log and both bar tables, and return the remaining rows."""
    store = create_store_from_tables(spark, **Dataset(spark, folder).series)
    retention.purge_expired(store, cutoff)
    return store.read()


def daily_cycle(spark: SparkSession, folder: str, cutoff: date = CUTOFF) -> DataFrame:
    """Run the nightly ingest, refresh and retention purge, and return all three tables."""
    dataset = Dataset(spark, folder)
    store = create_store_from_tables(spark, **dataset.series)
    collector.run_daily_cycle(dataset.pages, store, cutoff)
    return store.read()


def bar_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the tick log into the stored one-minute table and return an audit report.

    Each resulting bar includes the `old_id` previously stored for its key and an `action`: `inserted`,
    `updated`, `unchanged`, or `retained` if the key is no longer in the log.
    """
    dataset = Dataset(spark, folder)
    return refresh.upsert_with_report(
        dataset.ticks,
        create_store_from_tables(spark, one_minute=dataset.one_minute).one_minute,
    )


def dedup_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate both stored bar tables to the latest row per key, as required after appends or replays.

    `removed` is the number of duplicates dropped for each key.
    """
    dataset = Dataset(spark, folder)
    store = create_store_from_tables(
        spark, one_minute=dataset.one_minute, five_minute=dataset.five_minute
    )
    reports = run_concurrently(
        spark, [partial(refresh.deduplicate, store.series[name]) for name in BAR_TABLES]
    )
    return union_with_label(dict(zip(BAR_TABLES, reports)))


def rebuild_bar_days(
    spark: SparkSession, folder: str, days: tuple[date, date] = REBUILT_DAYS
) -> DataFrame:
    """Rebuild the five-minute bars in the date range `days` from the tick log, and return the full table.

    Unlike a refresh, this also removes incorrect bars that have a high id or no source tick.
    """
    dataset = Dataset(spark, folder)
    table = create_store_from_tables(spark, five_minute=dataset.five_minute).five_minute
    refresh.rebuild_days(dataset.ticks, table, *days)
    return table.read()


def downsample_then_expire(
    spark: SparkSession,
    folder: str,
    minutes_from: date = CUTOFF,
    ticks_from: date = TICKS_FROM,
) -> DataFrame:
    """Downsample the tick log into three storage tiers, with older data at lower resolution.

    `tier` is the table that stores each row. No five-minute history is expired.
    """
    store = create_store_from_tables(spark, ticks=Dataset(spark, folder).ticks)
    retention.downsample(store, minutes_from, ticks_from)
    return store.read().withColumnRenamed("table_name", "tier")


def repair_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the corrections from `reprocess_captures` and return all three tables.

    Missing ticks are backfilled, misdated closes move to the correct day, and bars on affected days are refreshed.
    """
    store = create_store_from_tables(spark, **Dataset(spark, folder).series)
    repair.apply_corrections(reprocess_captures(spark, folder), store)
    return store.read()


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the quotes recovered by `relearn_markers` into the store and return the status of each rejected page.

    Pages flagged `is_released` include their parsed value and timestamp. The rest remain quarantined.
    """
    dataset = Dataset(spark, folder)
    store = create_store_from_tables(spark, **dataset.series)
    ingest_pages(dataset.pages, store)
    released_ticks = repair.release_quarantine(relearn_markers(spark, folder), store)
    released_df = released_ticks.selectExpr(
        "id AS fetch_id", "code", "reason", "true AS is_released", "value", "datetime"
    )
    quarantined_df = store.rejects.read().selectExpr(
        "fetch_id", "code", "reason", "false AS is_released"
    )
    return released_df.unionByName(quarantined_df, allowMissingColumns=True)


def database_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the tables into a relational database, refresh both bar tables there, and read them back.

    The JDBC URL comes from `spark.quoteloom.database.url`. If unset, Spark's embedded Derby is used,
    which is visible only to this process and therefore requires local mode. The copies get unique names and
    are dropped at the end.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    database = Database(spark, url) if url else Database.embedded(spark)
    database.check()
    series = Dataset(spark, folder).series
    if database.url.startswith("jdbc:derby:"):
        # Derby's numeric types don't support NaN or infinity, so always store prices as strings.
        series = {
            name: df.withColumn("value", col("value").cast("string"))
            for name, df in series.items()
        }

    with ExitStack() as stack:
        store = DatabaseStore(
            **{
                name: stack.enter_context(database.copy_of(df))
                for name, df in series.items()
            }
        )
        refresh_database(store)
        return materialize(
            union_with_label({name: store.series[name].read() for name in BAR_TABLES})
        )
