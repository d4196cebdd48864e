"""Command-line option groups and the functions that build objects from their parsed values."""

import inspect
import os
import textwrap
from argparse import Action, ArgumentParser, Namespace
from datetime import date, time

from pyspark.sql import SparkSession

from quoteloom.queries.catalog import all_queries
from quoteloom.rules import DEFAULT_CLOCK, IngestRules, Markers, MarketClock, PageLayout
from quoteloom.sources.database import TABLE_NAMES, Database, DatabaseStore
from quoteloom.sources.dataset import TABLE_PATHS
from quoteloom.sources.site import Site
from quoteloom.sources.store import QuoteStore
from quoteloom.streaming.inbox import Inbox

# Maps each flag to its keyword arguments for `ArgumentParser.add_argument`.
Options = dict[str, dict]

STORE_TABLES = ("ticks", "one_minute", "five_minute", "rejects")
PAGE_FIELDS = ("board", "price", "label", "token")


def path_option(flag: str, help_text: str, required: bool = True) -> Options:
    """Define an option that takes a file or directory path."""
    return {flag: {"required": required, "metavar": "PATH", "help": help_text}}


def day_option(flag: str, help_text: str, required: bool = True) -> Options:
    """Define an option that takes an ISO date."""
    return {
        flag: {
            "required": required,
            "type": date.fromisoformat,
            "metavar": "YYYY-MM-DD",
            "help": help_text,
        }
    }


def minute_of_day(text: str) -> int:
    """Parse `HH:MM` into minutes since midnight."""
    parsed_time = time.fromisoformat(text)
    return parsed_time.hour * 60 + parsed_time.minute


STORE_OPTIONS: Options = path_option("--store", "folder of the writable tables") | {
    f"--{name.replace('_', '-')}": {
        "metavar": "PATH",
        "help": f"default: {TABLE_PATHS[name]} in the store",
    }
    for name in STORE_TABLES
}


def store_from_args(spark: SparkSession, args: Namespace) -> QuoteStore:
    """Open the store configured by `STORE_OPTIONS`."""
    return QuoteStore.at(
        spark, args.store, {name: getattr(args, name) for name in STORE_TABLES}
    )


UTC_OFFSET_OPTIONS: Options = {
    "--utc-offset": {
        "type": int,
        "default": DEFAULT_CLOCK.utc_offset_minutes,
        "metavar": "MINUTES",
    }
}
SESSION_OPTIONS: Options = {
    **UTC_OFFSET_OPTIONS,
    "--session-start": {
        "type": minute_of_day,
        "default": DEFAULT_CLOCK.session_start,
        "metavar": "HH:MM",
    },
    "--session-end": {
        "type": minute_of_day,
        "default": DEFAULT_CLOCK.session_end,
        "metavar": "HH:MM",
    },
}
RULES_OPTIONS: Options = {
    **SESSION_OPTIONS,
    "--close": {
        "type": time.fromisoformat,
        "default": DEFAULT_CLOCK.close,
        "metavar": "HH:MM",
    },
    "--any-hour": {
        "action": "store_true",
        "help": "also take pages fetched outside the session",
    },
    "--any-second": {
        "action": "store_true",
        "help": "also take pages fetched in mid-minute",
    },
    "--fix-year": {
        "action": "store_true",
        "help": "date December closes fetched in January in the old year",
    },
    **{
        f"--{field}-markers": {"nargs": 2, "metavar": ("START", "END")}
        for field in PAGE_FIELDS
    },
}


def rules_from_args(args: Namespace) -> IngestRules:
    """Build the ingest rules configured by `RULES_OPTIONS`."""
    markers = {field: getattr(args, f"{field}_markers") for field in PAGE_FIELDS}
    return IngestRules(
        layout=PageLayout(
            **{field: Markers(*pair) for field, pair in markers.items() if pair}
        ),
        clock=MarketClock(
            args.utc_offset, args.session_start, args.session_end, close=args.close
        ),
        session_gate=not args.any_hour,
        edge_gate=not args.any_second,
        fix_year=args.fix_year,
    )


CUTOFF_OPTIONS: Options = UTC_OFFSET_OPTIONS | day_option(
    "--cutoff", "first day to keep (default: today)", required=False
)


def cutoff_from_args(args: Namespace) -> date:
    """Return the cutoff date configured by `CUTOFF_OPTIONS`, defaulting to today in market time."""
    return args.cutoff or MarketClock(args.utc_offset).today()


STREAM_OPTIONS: Options = {
    **path_option("--inbox", "folder in which Parquet files arrive"),
    **path_option("--checkpoint", "folder for the stream's progress"),
    "--interval": {
        "default": Inbox.interval,
        "help": "time between batches (default: %(default)s)",
    },
    "--drain": {"action": "store_true", "help": "do only what is due now, then stop"},
}
INBOX_OPTIONS: Options = STREAM_OPTIONS | {
    "--max-files": {"type": int, "help": "most files per batch"}
}


def inbox_from_args(args: Namespace) -> Inbox:
    """Build the inbox configured by `INBOX_OPTIONS`."""
    return Inbox(args.inbox, args.checkpoint, args.interval, args.drain, args.max_files)


SITE_OPTIONS: Options = {
    "--site": {
        "required": True,
        "metavar": "URL",
        "help": "address of a quote page, ending in /quote/{code}.T",
    },
    "--timeout": {"type": float, "default": Site.timeout_seconds, "metavar": "SECONDS"},
    "--requests-per-task": {"type": int, "default": Site.requests_per_task},
}


def site_from_args(args: Namespace) -> Site:
    """Build the `Site` configured by `SITE_OPTIONS`."""
    return Site(args.site, args.timeout, args.requests_per_task)


DATABASE_OPTIONS: Options = {
    "--url": {"help": "JDBC address (default: the environment variable DATABASE_URL)"},
    "--connections": {"type": int, "default": Database.connections},
    "--tables": {
        "nargs": 3,
        "default": TABLE_NAMES,
        "metavar": ("TICKS", "ONE_MINUTE", "FIVE_MINUTE"),
    },
}


def database_from_args(spark: SparkSession, args: Namespace) -> DatabaseStore:
    """Open the tables configured by `DATABASE_OPTIONS`, failing fast if the database is unreachable."""
    url = args.url or os.environ.get("DATABASE_URL")
    if not url:
        raise SystemExit("give the database's JDBC address with --url or DATABASE_URL")
    return DatabaseStore.open(
        Database(spark, url, connections=args.connections), args.tables
    )


class ListQueriesAction(Action):
    """Print each query's description and exit before Spark starts, like `--help`."""

    def __call__(self, parser: ArgumentParser, *_: object) -> None:
        for name, query_fn in all_queries().items():
            print(
                name,
                textwrap.indent(inspect.getdoc(query_fn), "    "),
                sep="\n",
                end="\n\n",
            )
        parser.exit()


QUERY_OPTIONS: Options = {
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--list": {
        "action": ListQueriesAction,
        "nargs": 0,
        "help": "describe all queries and exit",
    },
}
