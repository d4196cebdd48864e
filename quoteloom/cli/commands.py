"""CLI command handlers. Each function's name is used as the command name, and its docstring as the help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import SparkSession

from quoteloom.cli.options import (
    CUTOFF_OPTIONS,
    DATABASE_OPTIONS,
    INBOX_OPTIONS,
    QUERY_OPTIONS,
    RULES_OPTIONS,
    SESSION_OPTIONS,
    SITE_OPTIONS,
    STORE_OPTIONS,
    STREAM_OPTIONS,
    UTC_OFFSET_OPTIONS,
    Options,
    cutoff_from_args,
    database_from_args,
    day_option,
    inbox_from_args,
    path_option,
    rules_from_args,
    site_from_args,
    store_from_args,
)
from quoteloom.models import markers
from quoteloom.models.forecasters import FORECASTERS
from quoteloom.models.linear import LinearModel
from quoteloom.operators.quotes import find_corrections
from quoteloom.plans import collector, exports, repair, retention
from quoteloom.plans import consolidate as file_jobs
from quoteloom.plans import database as database_jobs
from quoteloom.plans import refresh as bar_jobs
from quoteloom.plans.ingest import ingest_pages, ingest_raw_quotes
from quoteloom.plans.renumber import refresh_self_numbered
from quoteloom.queries.catalog import all_queries
from quoteloom.rules import MarketClock
from quoteloom.schemas import (
    INSTRUMENTS_SCHEMA,
    PAGES_SCHEMA,
    RAW_QUOTES_SCHEMA,
    SERIES_SCHEMA,
)
from quoteloom.sources.dataset import read_parquet
from quoteloom.sources.store import BAR_TABLES, open_quarantine_table
from quoteloom.streaming.collector import (
    start_page_collector,
    start_rollup,
    start_tick_collector,
)
from quoteloom.streaming.feeds import BarPublications, PriceAlerts, QuoteBoard
from quoteloom.streaming.inbox import Inbox
from quoteloom.streaming.monitors import FailureRates, PollingSessions
from quoteloom.streaming.polling import start_polling

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Command, Options]] = {}
BAR_WRITERS = {"upsert": bar_jobs.upsert_bars, "append": bar_jobs.append_bars}
LIVE_VIEWS = {
    "board": QuoteBoard,
    "alerts": PriceAlerts,
    "publications": BarPublications,
    "sessions": PollingSessions,
    "failure-rates": FailureRates,
}

PAGE_INPUT_OPTIONS = (
    path_option("--pages", "Parquet file or folder of captured pages") | RULES_OPTIONS
)
RAW_INPUT_OPTIONS = (
    path_option("--raw-quotes", "Parquet file or folder of raw quotes") | RULES_OPTIONS
)
OUTPUT_OPTIONS = path_option("--output", "folder for the result")
DAYS_OPTIONS = {
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "only these days (default: all)",
    }
}
FORECASTER_OPTIONS = (
    {"forecaster": {"choices": FORECASTERS}}
    | path_option("--model", "folder of the model")
    | STORE_OPTIONS
)
BAR_MODE_OPTIONS = {
    "--bars": {
        "choices": BAR_WRITERS,
        "default": "upsert",
        "help": "append leaves work for deduplicate",
    }
}


def command(options: Options) -> Callable[[Command], Command]:
    """Register a function as a command with the given options."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@command(
    {"table": {"choices": ("ticks", *BAR_TABLES)}}
    | path_option("--source", "Parquet ticks or bars")
    | STORE_OPTIONS
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load existing Parquet data into an empty store table."""
    store_from_args(spark, args).load(
        {args.table: read_parquet(spark, args.source, SERIES_SCHEMA)}
    )


@command(PAGE_INPUT_OPTIONS | STORE_OPTIONS)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest captured pages into the tick log, and quarantine invalid ones."""
    ingest_pages(
        read_parquet(spark, args.pages, PAGES_SCHEMA),
        store_from_args(spark, args),
        rules_from_args(args),
    )


@command(RAW_INPUT_OPTIONS | STORE_OPTIONS)
def append(spark: SparkSession, args: Namespace) -> None:
    """Append raw quotes to the tick log, and quarantine invalid ones."""
    ingest_raw_quotes(
        read_parquet(spark, args.raw_quotes, RAW_QUOTES_SCHEMA),
        store_from_args(spark, args),
        rules_from_args(args),
    )


@command(PAGE_INPUT_OPTIONS | STORE_OPTIONS)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Ingest pages, then refresh both bar tables."""
    collector.collect(
        read_parquet(spark, args.pages, PAGES_SCHEMA),
        store_from_args(spark, args),
        rules_from_args(args),
    )


@command(PAGE_INPUT_OPTIONS | STORE_OPTIONS | CUTOFF_OPTIONS)
def daily_cycle(spark: SparkSession, args: Namespace) -> None:
    """Ingest pages, refresh both bar tables, then purge expired data."""
    pages = read_parquet(spark, args.pages, PAGES_SCHEMA)
    collector.run_daily_cycle(
        pages,
        store_from_args(spark, args),
        cutoff_from_args(args),
        rules_from_args(args),
    )


@command(STORE_OPTIONS | DAYS_OPTIONS)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh both bar tables from the tick log."""
    bar_jobs.refresh_bars(store_from_args(spark, args), args.days)


@command(path_option("--source", "Parquet file or folder of ticks") | STORE_OPTIONS)
def refresh_from(spark: SparkSession, args: Namespace) -> None:
    """Refresh both bar tables from a tick log outside the store."""
    bar_jobs.refresh_bars_from(
        read_parquet(spark, args.source, SERIES_SCHEMA), store_from_args(spark, args)
    )


@command(STORE_OPTIONS)
def refresh_numbered(spark: SparkSession, args: Namespace) -> None:
    """Refresh bar tables that assign their own ids. A recomputed bar always replaces the stored one."""
    store = store_from_args(spark, args)
    refresh_self_numbered(store.ticks.read(), store)


@command(
    STORE_OPTIONS
    | DAYS_OPTIONS
    | {
        "--max-rows": {
            "type": int,
            "default": file_jobs.MAX_FILE_ROWS,
            "help": "rows per file",
        }
    }
)
def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact the tick log's small files into larger ones, each sorted by instrument and time."""
    file_jobs.consolidate(store_from_args(spark, args).ticks, args.max_rows, args.days)


@command(STORE_OPTIONS | DAYS_OPTIONS)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Remove superseded and replayed rows from both bar tables, and compact their deltas."""
    store = store_from_args(spark, args)
    for table_name in BAR_TABLES:
        bar_jobs.deduplicate(store.series[table_name], args.days)


@command(
    STORE_OPTIONS
    | day_option("--first-day", "first day to rebuild")
    | day_option("--last-day", "last day to rebuild")
)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the five-minute table from the tick log for a date range."""
    store = store_from_args(spark, args)
    ticks = store.ticks.read(store.ticks.days_between(args.first_day, args.last_day))
    bar_jobs.rebuild_days(ticks, store.five_minute, args.first_day, args.last_day)


@command(PAGE_INPUT_OPTIONS | RAW_INPUT_OPTIONS | STORE_OPTIONS | OUTPUT_OPTIONS)
def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Reprocess archived pages and raw quotes, and export the proposed tick log inserts and corrections."""
    pages = read_parquet(spark, args.pages, PAGES_SCHEMA)
    raw_quotes = read_parquet(spark, args.raw_quotes, RAW_QUOTES_SCHEMA)
    corrections = find_corrections(
        pages,
        raw_quotes,
        store_from_args(spark, args).ticks.read(),
        rules_from_args(args),
    )
    exports.export_table(corrections, args.output)


@command(
    path_option(
        "--corrections", "ticks as they should be, such as reprocess lists them"
    )
    | STORE_OPTIONS
)
def correct(spark: SparkSession, args: Namespace) -> None:
    """Apply corrections to the tick log, and repair the affected bars."""
    repair.apply_corrections(
        read_parquet(spark, args.corrections, SERIES_SCHEMA),
        store_from_args(spark, args),
    )


@command(
    PAGE_INPUT_OPTIONS
    | STORE_OPTIONS
    | path_option("--model", "new folder for the learned markers")
)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Learn the markers of redesigned pages, and release the quarantined fetches that can now be parsed."""
    store = store_from_args(spark, args)
    candidates = markers.extract_candidate_fields(
        read_parquet(spark, args.pages, PAGES_SCHEMA), rules_from_args(args)
    )
    learned_markers = exports.export_table(
        markers.learn_markers(candidates, store.ticks.read()), args.model
    )
    repair.release_quarantine(
        markers.recover_quotes(candidates, learned_markers), store
    )


@command(STORE_OPTIONS | CUTOFF_OPTIONS)
def sweep(spark: SparkSession, args: Namespace) -> None:
    """Delete all ticks and bars dated before a cutoff."""
    retention.purge_expired(store_from_args(spark, args), cutoff_from_args(args))


@command(
    STORE_OPTIONS
    | day_option("--minutes-from", "first day to keep as one-minute bars")
    | day_option("--ticks-from", "first day to keep as ticks")
)
def downsample(spark: SparkSession, args: Namespace) -> None:
    """Downsample older ticks to one-minute bars and the oldest to five-minute bars."""
    retention.downsample(
        store_from_args(spark, args), args.minutes_from, args.ticks_from
    )


@command(
    PAGE_INPUT_OPTIONS
    | DATABASE_OPTIONS
    | path_option("--rejects", "folder of the quarantine table")
)
def ingest_database(spark: SparkSession, args: Namespace) -> None:
    """Ingest captured pages into the tick table of a relational database."""
    store = database_from_args(spark, args)
    quarantine = open_quarantine_table(spark, args.rejects)
    database_jobs.ingest_into_database(
        read_parquet(spark, args.pages, PAGES_SCHEMA),
        store,
        quarantine,
        rules_from_args(args),
    )


@command(
    DATABASE_OPTIONS
    | {
        "--self-numbered": {
            "action": "store_true",
            "help": "the bars' ids are unrelated to the log's",
        }
    }
)
def refresh_database(spark: SparkSession, args: Namespace) -> None:
    """Refresh both bar tables in a relational database."""
    database_jobs.refresh_database(database_from_args(spark, args), args.self_numbered)


@command(DATABASE_OPTIONS | STORE_OPTIONS)
def archive_database(spark: SparkSession, args: Namespace) -> None:
    """Copy a relational database's new ticks into a store, and refresh the store's bars."""
    database_jobs.archive_database(
        database_from_args(spark, args), store_from_args(spark, args)
    )


@command(DATABASE_OPTIONS | CUTOFF_OPTIONS)
def sweep_database(spark: SparkSession, args: Namespace) -> None:
    """Delete all ticks and bars dated before a cutoff from a relational database."""
    retention.purge_expired(database_from_args(spark, args), cutoff_from_args(args))


@command(PAGE_INPUT_OPTIONS | OUTPUT_OPTIONS)
def export_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write the pages' access tokens as JSON records."""
    exports.export_tokens(
        read_parquet(spark, args.pages, PAGES_SCHEMA),
        args.output,
        rules_from_args(args),
    )


@command(
    STORE_OPTIONS
    | OUTPUT_OPTIONS
    | {"--widths": {"nargs": "+", "type": int, "help": "bucket widths in minutes"}}
)
def export_bars(spark: SparkSession, args: Namespace) -> None:
    """Write numbered five-minute bars in time order or, with --widths, bars of several widths."""
    ticks = store_from_args(spark, args).ticks.read()
    if args.widths:
        exports.export_chart_bars(ticks, args.output, args.widths)
    else:
        exports.export_ordered_bars(ticks, args.output)


@command(
    path_option("--instruments", "Parquet file or folder with a column code")
    | SITE_OPTIONS
    | SESSION_OPTIONS
    | STREAM_OPTIONS
)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll each instrument's quote page throughout the polling session, and write the pages to an inbox."""
    instruments = read_parquet(spark, args.instruments, INSTRUMENTS_SCHEMA)
    clock = MarketClock(args.utc_offset, args.session_start, args.session_end)
    inbox = Inbox(args.inbox, args.checkpoint, args.interval, args.drain)
    start_polling(instruments, site_from_args(args), inbox, clock).awaitTermination()


@command(
    INBOX_OPTIONS
    | STORE_OPTIONS
    | RULES_OPTIONS
    | BAR_MODE_OPTIONS
    | {"--no-bars": {"action": "store_true", "help": "only log and quarantine"}}
)
def stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Update the tick log and both bar tables from a stream of pages."""
    write_bars = None if args.no_bars else BAR_WRITERS[args.bars]
    start_page_collector(
        inbox_from_args(args),
        store_from_args(spark, args),
        rules_from_args(args),
        write_bars,
    ).awaitTermination()


@command(
    INBOX_OPTIONS
    | STORE_OPTIONS
    | BAR_MODE_OPTIONS
    | UTC_OFFSET_OPTIONS
    | {"--keep-days": {"type": int, "help": "days to keep before today"}}
)
def stream_ticks(spark: SparkSession, args: Namespace) -> None:
    """Update the tick log and both bar tables from a stream of ticks, with optional retention."""

    def get_retention_cutoff() -> date:
        return MarketClock(args.utc_offset).today() - timedelta(days=args.keep_days)

    cutoff_fn = None if args.keep_days is None else get_retention_cutoff
    start_tick_collector(
        inbox_from_args(args),
        store_from_args(spark, args),
        cutoff_fn,
        BAR_WRITERS[args.bars],
    ).awaitTermination()


@command(INBOX_OPTIONS | STORE_OPTIONS | BAR_MODE_OPTIONS)
def stream_bars(spark: SparkSession, args: Namespace) -> None:
    """Update only the two bar tables from a stream of ticks."""
    start_rollup(
        inbox_from_args(args), store_from_args(spark, args), BAR_WRITERS[args.bars]
    ).awaitTermination()


@command({"view": {"choices": LIVE_VIEWS}} | INBOX_OPTIONS | OUTPUT_OPTIONS)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a live view current. Sessions read raw quotes, failure rates read pages, and the others ticks."""
    LIVE_VIEWS[args.view](spark, args.output).start(
        inbox_from_args(args)
    ).awaitTermination()


@command(FORECASTER_OPTIONS | day_option("--before", "learn only from earlier days"))
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a forecaster to the tick log and save it."""
    forecaster = FORECASTERS[args.forecaster]
    examples = forecaster.examples(store_from_args(spark, args).ticks.read())
    forecaster.train(examples, args.before).save(spark, args.model)


@command(
    FORECASTER_OPTIONS | day_option("--since", "first day to score") | OUTPUT_OPTIONS
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved forecaster to the tick log."""
    forecaster = FORECASTERS[args.forecaster]
    examples = forecaster.examples(store_from_args(spark, args).ticks.read())
    exports.export_table(
        forecaster.score(examples, LinearModel.load(spark, args.model), args.since),
        args.output,
    )


@command(
    QUERY_OPTIONS
    | path_option("--data", "folder of input tables, which may be a store")
    | path_option(
        "--output",
        "new folder for the result (default: show its first rows)",
        required=False,
    )
    | path_option(
        "--model", "new folder for what a learning query has learned", required=False
    )
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, analysis or model on a directory of tables."""
    query_fn = all_queries()[args.name]
    if args.model and "model_folder" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{args.name} learns no model")
    result = (
        query_fn(spark, args.data, model_folder=args.model)
        if args.model
        else query_fn(spark, args.data)
    )
    if args.output:
        exports.export_table(result, args.output)
    else:
        result.drop("token", "token_json").show()
