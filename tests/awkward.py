"""Generators for a small dataset covering every supported kind of bad data and edge case.

All pages, tokens and malformed strings are synthetic. The timestamps cover the retention cutoff, year and day
boundaries, New York's DST gap on 2024-03-10, and a time before the Unix epoch. The data is deliberately skewed:
one instrument, one of its quotes and one fetch each account for a large share of their table.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from quoteloom.schemas import DOCUMENTS_SCHEMA, PAGES_SCHEMA, RAW_QUOTES_SCHEMA
from tests.support import at, fetched, page_html, page_url, write_rows

CODES = ["HOT", "hot", "HOT ", "", "0400", "400", "ＨＯＴ", "\U0001f600", "a|b"]
STARTS = [
    at(text)
    for text in (
        "2023-12-29 09:00",
        "2024-01-04 23:00",
        "2024-01-10 23:10",
        "2024-03-10 01:30",
    )
]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -5.0]
EDGE_CASE_TIMES = [
    None,
    at("1969-12-31 23:59:59.5"),
    at("2024-01-05"),
    at("2024-01-11"),
    at("2024-12-29 15:30"),
]
PRICES = [
    "1,287.5",
    "1,2,3",
    "+640",
    "-15",
    "007",
    "0",
    "",
    ",",
    "---",
    "NaN",
    "1e3",
    "12d",
    ".5",
    "640.",
    "640\n",
]
LABELS = [
    "9:41",
    "09:41:30",
    "2:30",
    "1/4",
    "12/30",
    "02/29",
    "2/30",
    "0/1",
    "24:00",
    "9:41:60",
    "9:7",
    "9:41\n",
    "",
]
FETCH_TIMES = [
    "2024-01-02 08:59:59.9",
    "2024-01-02 09:00:00",
    "2024-01-05 09:00:02.999",
    "2024-01-05 09:00:03",
    "2024-01-05 17:00:59.9",
    "2024-01-05 23:55:00",
    "2024-03-10 02:30:00",
    "2024-03-10 16:00:01",
    "2025-01-02 12:00:58",
]
# Ids above 2^53 lose precision if they are cast to floating point.
FIRST_ID = 2**62


def _generate_ticks(rng: random.Random) -> list[tuple]:
    quotes = []
    for start in STARTS:
        market_returns = [rng.gauss(0, 0.01) for _ in range(24)]
        for index, code in enumerate(CODES):
            price = 100.0 + index
            for step, market_return in enumerate(market_returns):
                if code != "400" and not (code == "0400" and step < 9):
                    price = round(
                        price
                        * math.exp(market_return * (index % 3) + rng.gauss(0, 0.006)),
                        2,
                    )
                for _ in range(
                    14 if code == "HOT" else rng.choice([0, 1, 1, 1, 2, 2, 2, 3])
                ):
                    offset = rng.choice([0, 60, 60, 240, 30, 299.999999])
                    value = price * 3 if rng.random() < 0.004 else price
                    quotes.append(
                        (
                            code,
                            value,
                            start + timedelta(minutes=5 * step, seconds=offset),
                        )
                    )
    quotes += [
        ("HOT", rng.choice([99.0] * 12 + [98.0, None, math.nan]), STARTS[1])
        for _ in range(1200)
    ]
    for _ in range(150):
        code, value, timestamp = rng.choice(quotes)
        quotes += [
            (None, value, timestamp),
            (code, rng.choice(EDGE_CASE_VALUES), timestamp),
        ]
        quotes.append((rng.choice([code, None]), value, rng.choice(EDGE_CASE_TIMES)))
    rng.shuffle(quotes)
    return [(FIRST_ID + 3 * index, *quote) for index, quote in enumerate(quotes)]


def _generate_stored_bars(
    rng: random.Random, ticks: list[tuple], bar_minutes: int
) -> list[tuple]:
    """Generate stale, newer, conflicting and duplicate bars from a sample of `ticks`."""
    bars = []
    for tick_id, code, value, ts in rng.sample(ticks, 700):
        if ts and bar_minutes > 1 and rng.random() < 0.95:
            ts = ts.replace(
                minute=ts.minute // bar_minutes * bar_minutes, second=0, microsecond=0
            )
        later_ts = ts and ts + timedelta(seconds=1)
        variants = [
            (tick_id, code, value, ts),
            (tick_id, code, 1.0, ts),
            (tick_id, code, 2.0, later_ts),
        ]
        variants += [
            (tick_id + 10**6, code, value, ts),
            (tick_id, code, value, at("2023-12-22 09:00")),
        ]
        bars += [rng.choice(variants)] * rng.choice([1, 1, 1, 3])
    return bars


def _generate_fetch_time(rng: random.Random) -> datetime:
    return fetched(
        at(rng.choice(FETCH_TIMES))
        + timedelta(minutes=rng.choice([0, 0, 1, 10, 20, 31]))
    )


def _generate_html(rng: random.Random) -> str | None:
    token = rng.choice(["fake-a", "fake-b", "", 'fake"\\\n株'])
    html = page_html(
        rng.choice(PRICES[:3] * 8 + PRICES), rng.choice(LABELS[:5] * 3 + LABELS), token
    )
    malformed_pages = [
        None,
        "",
        html[: html.index("otherExchanges")],
        html[: html.index('","done')],
        html.replace("mainStocksPriceBoard", "quotePanel"),
        html.replace('"price":"', '"price": "'),
        html.replace('","otherExchanges', '"},"otherExchanges'),
        html.replace('"priceDateTime"', '"lot_size":1,"lot_size":2,"priceDateTime"'),
        "otherExchanges" + html + page_html("5", "10:00"),
    ]
    return rng.choice([html] * 12 + malformed_pages)


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Write all tables of the edge-case dataset to `folder` and return its path."""
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    urls = [
        *map(page_url, CODES),
        page_url("A.T"),
        page_url("A") + "\n",
        page_url("A/B"),
        page_url("A").lower(),
    ]
    pages = [
        (
            FIRST_ID + 2 * n,
            rng.choice(urls),
            _generate_fetch_time(rng),
            _generate_html(rng),
        )
        for n in range(600)
    ]
    raw_quotes = [
        (FIRST_ID + 5 * n, rng.choice(CODES[:3] * 4 + CODES), _generate_fetch_time(rng))
        + (rng.choice([*PRICES, None]), rng.choice([*LABELS, None]))
        for n in range(900)
    ]
    titles = [
        None,
        "",
        "<title></title>",
        "</title><title>a\n<title>株</title></title>",
        "<title>x",
        "<TITLE>",
    ]

    write_rows(folder / "tick_log.parquet", ticks)
    write_rows(
        folder / "minute_bar_store.parquet", _generate_stored_bars(rng, ticks, 1)
    )
    write_rows(
        folder / "five_minute_bar_store.parquet", _generate_stored_bars(rng, ticks, 5)
    )
    write_rows(
        folder / "page_captures.parquet",
        pages + pages[:50] + pages[:1] * 300,
        PAGES_SCHEMA,
    )
    write_rows(
        folder / "raw_quotes.parquet",
        raw_quotes + raw_quotes[:70] + raw_quotes[:1] * 400,
        RAW_QUOTES_SCHEMA,
    )
    write_rows(
        folder / "pages.parquet",
        [(n, "", html) for n, html in enumerate(titles)],
        DOCUMENTS_SCHEMA,
    )
    return str(folder)


def write_empty_dataset(folder: Path) -> str:
    """Write a dataset with every table empty to `folder` and return its path."""
    for name in ("tick_log", "minute_bar_store", "five_minute_bar_store"):
        write_rows(folder / f"{name}.parquet", [])
    for name, schema in (
        ("page_captures", PAGES_SCHEMA),
        ("raw_quotes", RAW_QUOTES_SCHEMA),
        ("pages", DOCUMENTS_SCHEMA),
    ):
        write_rows(folder / f"{name}.parquet", [], schema)
    return str(folder)
