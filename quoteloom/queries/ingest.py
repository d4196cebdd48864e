"""Queries that parse pages and raw quotes and ingest them as ticks."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import quotes
from quoteloom.plans.exports import export_table, export_tokens
from quoteloom.plans.ingest import ingest_pages, ingest_raw_quotes
from quoteloom.queries.workspace import create_empty_store, create_store_from_tables
from quoteloom.rules import DEFAULT_CLOCK, IngestRules, Markers, MarketClock
from quoteloom.session import new_workspace
from quoteloom.sources.dataset import Dataset

TITLE = Markers("<title>", "</title>")


def page_scan(
    spark: SparkSession, folder: str, clock: MarketClock = DEFAULT_CLOCK
) -> DataFrame:
    """List the archived pages, showing which would pass the polling schedule filters.

    Each fetch appears once, with its instrument, its market-local time, one flag per filter, and its body size in
    bytes.
    """
    return quotes.catalogue_pages(Dataset(spark, folder).pages, clock)


def session_filter(
    spark: SparkSession, folder: str, clock: MarketClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the raw quote fetches made during the polling session, regardless of the second."""
    fetches = quotes.get_distinct_fetches(Dataset(spark, folder).raw_quotes, clock)
    return quotes.filter_by_polling_schedule(
        fetches, IngestRules(clock=clock, edge_gate=False)
    )


def minute_edge_filter(
    spark: SparkSession, folder: str, clock: MarketClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the raw quote fetches made in the polling seconds around a minute boundary, regardless of the hour."""
    fetches = quotes.get_distinct_fetches(Dataset(spark, folder).raw_quotes, clock)
    return quotes.filter_by_polling_schedule(
        fetches, IngestRules(clock=clock, session_gate=False)
    )


def extract_between(
    spark: SparkSession, folder: str, markers: Markers = TITLE
) -> DataFrame:
    """Extract the text between two markers (the title by default) from arbitrary web documents.

    Each row has the unmodified `extracted` text and a `status`: `ok`, `no_start` or `no_end`.
    """
    return quotes.extract_between_markers(Dataset(spark, folder).documents, markers)


def quote_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw price board fields from each page, for debugging extraction separately from validation.

    No polling schedule filter is applied. `status` is `ok`, or names the first part that could not be extracted.
    """
    return quotes.extract_quotes(Dataset(spark, folder).pages)


def token_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the site's access tokens as JSON Lines for downstream tools.

    The result has one row per fetch, on schedule or not, with the token, its JSON form, and the extraction `status`.
    """
    return export_tokens(Dataset(spark, folder).pages, new_workspace(spark, "tokens"))


def price_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw quote's price text into `value`, or report the status `no_price` or `bad_price`.

    Commas are removed. The remainder must be a plain decimal number with no leading or trailing characters.
    """
    return quotes.normalize_prices(Dataset(spark, folder).raw_quotes)


def quote_time_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each raw quote's time label to a timestamp.

    `datetime` takes the missing date or year from the fetch time, so a December close fetched in January is dated in
    the future. `year_fixed` is the same timestamp with the year corrected.
    """
    return quotes.resolve_times(Dataset(spark, folder).raw_quotes)


def ingest_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all captured pages into an empty store and return the tick log.

    A page produces a tick if it was fetched on the polling schedule and its board has a valid price and time label.
    """
    store = create_empty_store(spark)
    ingest_pages(Dataset(spark, folder).pages, store)
    return store.ticks.read()


def reject_split(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all captured pages into an empty store and return the quarantined rows.

    These are the pages that were fetched on schedule but produced no tick, each with the first applicable `reason`.
    """
    store = create_empty_store(spark)
    ingest_pages(Dataset(spark, folder).pages, store)
    return store.rejects.read().select("fetch_id", "code", "reason")


def tick_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the raw quotes, regardless of fetch time, to a copy of the tick log and return it.

    Existing rows are never modified, previously ingested fetches are skipped, and invalid quotes are quarantined.
    """
    dataset = Dataset(spark, folder)
    store = create_store_from_tables(spark, ticks=dataset.ticks)
    ingest_raw_quotes(dataset.raw_quotes, store)
    return store.ticks.read()


def reprocess_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess the archived pages and raw quotes and export the corrections needed to repair the tick log.

    Each row is the expected tick, with an `action` of `add` or `correct`. The log itself is not modified.
    """
    dataset = Dataset(spark, folder)
    corrections = quotes.find_corrections(
        dataset.pages, dataset.raw_quotes, dataset.ticks
    )
    return export_table(corrections, new_workspace(spark, "corrections"))
