"""The end-to-end collector pipeline as a batch job."""

from datetime import date

from pyspark.sql import DataFrame

from quoteloom.plans.ingest import ingest_pages
from quoteloom.plans.refresh import refresh_bars
from quoteloom.plans.retention import purge_expired
from quoteloom.rules import DEFAULT_RULES, IngestRules
from quoteloom.sources.store import QuoteStore


def collect(
    pages: DataFrame, store: QuoteStore, rules: IngestRules = DEFAULT_RULES
) -> None:
    """Ingest pages, then refresh the affected day partitions of both bar tables."""
    affected_days = ingest_pages(pages, store, rules)
    refresh_bars(store, affected_days)


def run_daily_cycle(
    pages: DataFrame,
    store: QuoteStore,
    cutoff: date,
    rules: IngestRules = DEFAULT_RULES,
) -> None:
    """Ingest pages, refresh the bars, then purge expired data. Days before `cutoff` aren't refreshed."""
    ingest_pages(pages, store, rules)
    refresh_bars(store, {day for day in store.days() if day is None or day >= cutoff})
    purge_expired(store, cutoff)
