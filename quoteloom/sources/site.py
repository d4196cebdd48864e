"""Fetch quote pages from a site. Requests run on the executors to scale with the number of instruments."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from quoteloom.operators.ranking import number_rows
from quoteloom.schemas import PAGES_SCHEMA
from quoteloom.session import get_parallelism

CODE_PLACEHOLDER = "{code}"
# Low bits of a fetch id reserved for the instrument number. The high bits hold the poll start in epoch milliseconds.
INSTRUMENT_BITS = 21


@dataclass(frozen=True)
class Site:
    """A quote site's URL template, with a `{code}` instrument placeholder, and its per-task request concurrency."""

    url_template: str
    timeout_seconds: float = 10
    requests_per_task: int = 4

    def __post_init__(self) -> None:
        if CODE_PLACEHOLDER not in self.url_template:
            raise ValueError(f"the address must hold {CODE_PLACEHOLDER}")

    def url_of(self, code: str) -> str:
        """Return the quote page URL for an instrument."""
        return self.url_template.replace(CODE_PLACEHOLDER, quote(code, safe=""))

    def download(self, url: str) -> str | None:
        """Return the response body, even for HTTP errors (quarantined during ingest), or None on a network failure."""
        try:
            try:
                response = urlopen(url, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.read().decode("utf-8", errors="replace")
        except (OSError, HTTPException):
            return None


def number_instruments(instruments: DataFrame) -> DataFrame:
    """Assign a `number` to each distinct `code`, materializing the result across the cluster for repeated polls."""
    codes = instruments.select("code").where("code <> ''").distinct()
    watchlist = number_rows(
        codes, [col("code")], "number", get_parallelism(instruments.sparkSession)
    )
    if watchlist.count() >= 2**INSTRUMENT_BITS:
        raise ValueError(
            f"fetch ids have room for {2**INSTRUMENT_BITS - 1} instruments"
        )
    return watchlist


def fetch_pages(watchlist: DataFrame, site: Site, started_at: datetime) -> DataFrame:
    """Fetch one page per row of `number_instruments`. Polls with a later `started_at` get higher fetch ids.

    Every action on the result refetches the pages, so write it once and read from the written files.
    """
    base_fetch_id = int(started_at.timestamp() * 1000) << INSTRUMENT_BITS
    requests_df = watchlist.select(
        (col("number") + base_fetch_id).alias("fetch_id"), "code"
    )
    return requests_df.mapInArrow(partial(_fetch_batches, site), PAGES_SCHEMA)


def _fetch_batches(
    site: Site, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch and yield pages in chunks, so a task buffers at most `site.requests_per_task` pages."""

    def fetch_page(request: dict) -> dict:
        url = site.url_of(request["code"])
        fetched_at = datetime.now(UTC)
        return {
            "fetch_id": request["fetch_id"],
            "url": url,
            "fetched_at": fetched_at,
            "html": site.download(url),
        }

    requests = (request for batch in batches for request in batch.to_pylist())
    with ThreadPoolExecutor(site.requests_per_task) as pool:
        for chunk in batched(requests, site.requests_per_task):
            yield pa.RecordBatch.from_pylist(
                list(pool.map(fetch_page, chunk)), to_arrow_schema(PAGES_SCHEMA)
            )
