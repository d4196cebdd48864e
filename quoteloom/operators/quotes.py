"""Parse captured pages and raw quotes into ticks and rejects.

Pages are large and may be delivered more than once. Every operator projects a page to a few small
fields before deduplicating, so that no HTML is ever shuffled.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from quoteloom.functions.clock import at_minute_edge, day_of, in_session, to_market_time
from quoteloom.functions.quotes import (
    extract_instrument_code,
    is_date_label,
    parse_price,
    parse_quote_time,
)
from quoteloom.functions.text import between, between_status
from quoteloom.rules import (
    DEFAULT_CLOCK,
    DEFAULT_RULES,
    IngestRules,
    Markers,
    MarketClock,
)
from quoteloom.schemas import REJECTS_SCHEMA, SERIES_COLUMNS

UNREADABLE_REASONS = ("no_board", "no_price", "no_time")


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Drop redeliveries, which are exact duplicates. Map-side aggregation keeps heavy duplication from causing skew."""
    return df.distinct()


def with_local_time(
    fetches: DataFrame, clock: MarketClock = DEFAULT_CLOCK
) -> DataFrame:
    """Add `local_time`, the fetch timestamp in the market's time zone."""
    return fetches.withColumn("local_time", to_market_time(col("fetched_at"), clock))


def get_distinct_fetches(
    raw_quotes: DataFrame, clock: MarketClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the `fetch_id`, `code` and `local_time` of each distinct fetch."""
    return (
        with_local_time(raw_quotes, clock)
        .select("fetch_id", "code", "local_time")
        .distinct()
    )


def with_page_metadata(
    pages: DataFrame, clock: MarketClock = DEFAULT_CLOCK
) -> DataFrame:
    """Add each page's instrument `code` and `local_time`."""
    return with_local_time(pages, clock).withColumn(
        "code", extract_instrument_code(col("url"))
    )


def catalogue_pages(pages: DataFrame, clock: MarketClock = DEFAULT_CLOCK) -> DataFrame:
    """List each distinct page with its size and the polling schedule checks that it passes."""
    page_sizes = with_page_metadata(pages, clock).select(
        "fetch_id",
        "code",
        "local_time",
        octet_length("html").cast("long").alias("html_bytes"),
    )
    return deduplicate_fetches(page_sizes).select(
        "fetch_id",
        "code",
        "local_time",
        in_session(col("local_time"), clock).alias("in_session"),
        at_minute_edge(col("local_time"), clock).alias("at_minute_edge"),
        "html_bytes",
    )


def extract_between_markers(documents: DataFrame, markers: Markers) -> DataFrame:
    """Extract the text between two markers in each document, with a `status` that explains any failure."""
    html = col("html")
    return documents.select(
        "page_id",
        between(html, markers).alias("extracted"),
        between_status(html, markers).alias("status"),
    )


def _missing_field_reason() -> Column:
    return when(col("price_text").isNull(), "no_price").when(
        col("time_label").isNull(), "no_time"
    )


def extract_quote_fields(
    pages: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the raw price and time label from every delivered page. `reason` names the first missing field."""
    board = col("board")
    return (
        with_page_metadata(pages, rules.clock)
        .withColumn("board", between(col("html"), rules.layout.board))
        .withColumn("price_text", between(board, rules.layout.price))
        .withColumn("time_label", between(board, rules.layout.label))
        .withColumn(
            "reason",
            when(board.isNull(), "no_board").otherwise(_missing_field_reason()),
        )
        .select("fetch_id", "code", "local_time", "price_text", "time_label", "reason")
    )


def extract_quotes(pages: DataFrame, rules: IngestRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw price and time label of each distinct page, exactly as displayed."""
    return deduplicate_fetches(extract_quote_fields(pages, rules)).select(
        "fetch_id",
        "code",
        "price_text",
        "time_label",
        coalesce("reason", lit("ok")).alias("status"),
    )


def normalize_prices(raw_quotes: DataFrame) -> DataFrame:
    """Parse the displayed price of each distinct fetch as a number. `status` flags missing and invalid prices."""
    price_text = col("price_text")
    parsed = raw_quotes.select(
        "fetch_id",
        parse_price(price_text).alias("value"),
        price_text.isNull().alias("absent"),
    )
    status = (
        when(col("absent"), "no_price")
        .when(col("value").isNull(), "bad_price")
        .otherwise("ok")
    )
    return deduplicate_fetches(parsed).select(
        "fetch_id", "value", status.alias("status")
    )


def resolve_times(
    raw_quotes: DataFrame, clock: MarketClock = DEFAULT_CLOCK
) -> DataFrame:
    """Resolve each distinct fetch's time label to a timestamp, with and without year rollover correction."""
    label = col("time_label")
    fetch_day = day_of(col("local_time"))
    parsed = with_local_time(raw_quotes, clock).select(
        "fetch_id",
        is_date_label(label).alias("is_date"),
        parse_quote_time(label, fetch_day, clock).alias("datetime"),
        parse_quote_time(label, fetch_day, clock, fix_year=True).alias("year_fixed"),
    )
    label_kind = (
        when(col("is_date").isNull(), "no_time")
        .when(col("datetime").isNull(), "bad_time")
        .when(col("is_date"), "date")
        .otherwise("time")
    )
    return deduplicate_fetches(parsed).select(
        "fetch_id", label_kind.alias("label_kind"), "datetime", "year_fixed"
    )


def parse_quotes(quotes: DataFrame, rules: IngestRules = DEFAULT_RULES) -> DataFrame:
    """Parse the output of `extract_quote_fields` into `value` and `datetime`. `reason` is null for a valid quote.

    The result passes through a single-row generator to block predicate pushdown on the parsed columns. A pushed-down
    filter would repeat the HTML search for every reference to the price or label, which adds up to dozens of times.
    """
    quote_time = parse_quote_time(
        col("time_label"), day_of(col("local_time")), rules.clock, rules.fix_year
    )
    invalid_reason = when(col("value").isNull(), "bad_price").when(
        col("datetime").isNull(), "bad_time"
    )
    return (
        quotes.withColumns(
            {"value": parse_price(col("price_text")), "datetime": quote_time}
        )
        .withColumn("reason", coalesce("reason", invalid_reason))
        .select(
            "fetch_id",
            "code",
            "local_time",
            inline(array(struct("value", "datetime", "reason"))),
        )
    )


def filter_by_polling_schedule(
    fetches: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the fetches made on the polling schedule. Spark pushes this filter down below the HTML extraction."""
    if rules.edge_gate:
        fetches = fetches.filter(at_minute_edge(col("local_time"), rules.clock))
    if rules.session_gate:
        fetches = fetches.filter(in_session(col("local_time"), rules.clock))
    return fetches


def validate_pages(pages: DataFrame, rules: IngestRules = DEFAULT_RULES) -> DataFrame:
    """Validate each distinct page fetched on schedule. Split the results with `get_valid_ticks` and `get_rejects`."""
    return deduplicate_fetches(
        parse_quotes(
            filter_by_polling_schedule(extract_quote_fields(pages, rules), rules), rules
        )
    )


def validate_raw_quotes(
    raw_quotes: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Validate each distinct raw quote, regardless of the polling schedule."""
    quotes = with_local_time(raw_quotes, rules.clock).withColumn(
        "reason", _missing_field_reason()
    )
    return deduplicate_fetches(parse_quotes(quotes, rules))


def get_valid_ticks(results: DataFrame) -> DataFrame:
    """Return the rows that passed validation as ticks, using the fetch id as the tick id."""
    return (
        results.filter("reason IS NULL")
        .withColumnRenamed("fetch_id", "id")
        .select(*SERIES_COLUMNS)
    )


def get_rejects(results: DataFrame) -> DataFrame:
    """Return the rows that failed validation, each with its rejection reason."""
    return results.filter("reason IS NOT NULL").select(*REJECTS_SCHEMA.names)


def find_corrections(
    pages: DataFrame,
    raw_quotes: DataFrame,
    ticks: DataFrame,
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Reprocess the archive with schedule filters off and year correction on; return the ticks to `add` or `correct`.

    If a fetch is valid both as a page and as a raw quote, the page takes precedence.
    """
    rules = replace(rules, fix_year=True, session_gate=False, edge_gate=False)

    def nest_by_id(series: DataFrame, struct_name: str) -> DataFrame:
        return series.select(
            "id", struct("code", "value", "datetime").alias(struct_name)
        )

    return (
        nest_by_id(get_valid_ticks(validate_pages(pages, rules)), "page")
        .join(
            nest_by_id(get_valid_ticks(validate_raw_quotes(raw_quotes, rules)), "raw"),
            "id",
            "full",
        )
        .select("id", coalesce("page", "raw").alias("candidate"))
        .join(nest_by_id(ticks, "logged"), "id", "left")
        .filter(~col("candidate").eqNullSafe(col("logged")))
        .withColumn("action", when(col("logged").isNull(), "add").otherwise("correct"))
        .select("id", "candidate.*", "action")
    )
