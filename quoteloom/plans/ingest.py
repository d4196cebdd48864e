"""Append valid fetches to the tick log and invalid ones to the quarantine table.

Fetches that are already stored are skipped. Both jobs return the days of all valid quotes, new or not, so
that a rerun after an interruption still refreshes the right bars.
"""

from pyspark.sql import DataFrame

from quoteloom.operators.quotes import (
    get_valid_ticks,
    get_rejects,
    validate_pages,
    validate_raw_quotes,
)
from quoteloom.plans.steps import step
from quoteloom.rules import DEFAULT_RULES, IngestRules
from quoteloom.session import cached, run_concurrently
from quoteloom.sources.store import QuoteStore
from quoteloom.sources.tables import Day


def ingest_pages(
    pages: DataFrame, store: QuoteStore, rules: IngestRules = DEFAULT_RULES
) -> set[Day]:
    """Store every page that passes the polling schedule filters as exactly one tick or one reject."""
    with step("ingest pages"):
        return _store_outcomes(validate_pages(pages, rules), store)


def ingest_raw_quotes(
    raw_quotes: DataFrame, store: QuoteStore, rules: IngestRules = DEFAULT_RULES
) -> set[Day]:
    """Store every raw quote as exactly one tick or one reject."""
    with step("ingest raw quotes"):
        return _store_outcomes(validate_raw_quotes(raw_quotes, rules), store)


def _store_outcomes(results: DataFrame, store: QuoteStore) -> set[Day]:
    append_tasks = [
        lambda: store.ticks.append_new(get_valid_ticks(results)),
        lambda: store.rejects.append_new(get_rejects(results)),
    ]
    with cached(results):
        tick_days, _ = run_concurrently(store.spark, append_tasks)
    return tick_days
