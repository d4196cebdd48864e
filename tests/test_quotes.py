"""Test quote extraction, fetch-time filters and validation. All pages and tokens are synthetic."""

import json
import random
from dataclasses import replace
from datetime import time

import pytest
from pyspark.sql.functions import col

from quoteloom.functions.text import between
from quoteloom.operators import quotes
from quoteloom.plans.exports import export_tokens
from quoteloom.rules import DEFAULT_RULES, IngestRules, Markers, MarketClock, PageLayout
from quoteloom.schemas import DOCUMENTS_SCHEMA, PAGES_SCHEMA, RAW_QUOTES_SCHEMA
from tests.support import at, fetched, frame, page_html, page_url, collect_tuples

FETCHED_AT = fetched("2024-01-05 10:00:00")


def make_pages(spark, *bodies, when=FETCHED_AT):
    return frame(
        spark,
        [(n, page_url("7203"), when, html) for n, html in enumerate(bodies)],
        PAGES_SCHEMA,
    )


def in_order(df, *columns):
    return collect_tuples(df.orderBy(df.columns[0]).select(*columns))


def test_extracts_text_between_first_start_marker_and_next_end_marker(spark):
    cases = [
        ("<b>one pair</b>", "one pair", "ok"),
        ("<b>earlier</b><b>later</b>", "earlier", "ok"),
        ("<b></b>", "", "ok"),
        ("</b><b>株\n価</b>", "株\n価", "ok"),
        ("<b>a<b>c</b></b>", "a<b>c", "ok"),
        ("never opened</b>", None, "no_start"),
        ("<B>other case</B>", None, "no_start"),
        (None, None, "no_start"),
        ("<b>never closed", None, "no_end"),
        ("</b><b>", None, "no_end"),
    ]
    documents = frame(
        spark, [(n, "", case[0]) for n, case in enumerate(cases)], DOCUMENTS_SCHEMA
    )
    result = quotes.extract_between_markers(documents, Markers("<b>", "</b>"))
    assert in_order(result, "extracted", "status") == [case[1:] for case in cases]


@pytest.mark.parametrize(
    "start, end", [("aa", "aa"), ("a株", "株a"), (".*", "\\"), ("\U0001f600", "a")]
)
def test_markers_are_literal_and_never_overlap(spark, start, end):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "a", "株", ".*", "\\", "\U0001f600"], k=n % 12))
        for n in range(600)
    ]
    documents = frame(
        spark, [(n, "", text) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    suffixes = [text.partition(start)[2] for text in texts]
    expected = [
        (suffix.partition(end)[0] if end in suffix else None,) for suffix in suffixes
    ]
    assert in_order(documents, between(col("html"), Markers(start, end))) == expected


def test_extracts_quote_at_end_of_large_page(spark):
    pages = make_pages(spark, "長い" * 1_000_000 + page_html("640", "9:05"))
    assert in_order(quotes.extract_quotes(pages), "price_text", "time_label") == [
        ("640", "9:05")
    ]


def test_session_and_polling_second_bounds_are_inclusive(spark):
    cases = [
        ("08:59:59.9", False, True),
        ("09:00:00", True, True),
        ("09:00:02.999", True, True),
        ("09:00:03", True, False),
        ("12:00:58.999", True, False),
        ("17:00:59.9", True, True),
        ("17:01:00", False, True),
    ]
    pages = frame(
        spark,
        [(n, "", fetched(f"2024-01-06 {case[0]}"), "") for n, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert in_order(quotes.catalogue_pages(pages), "in_session", "at_minute_edge") == [
        case[1:] for case in cases
    ]


def test_prices_and_time_labels_are_validated_and_normalized(spark):
    cases = [
        ("2,750.5", "9:05", 2750.5, at("2024-01-05 09:05"), None),
        ("1,2,3", "09:05:30", 123.0, at("2024-01-05 09:05:30"), None),
        ("-007", "1/4", -7.0, at("2024-01-04 15:30"), None),
        ("+980", "12/30", 980.0, at("2024-12-30 15:30"), None),
        (None, None, None, None, "no_price"),
        ("---", None, None, None, "no_time"),
        *[
            (price, "--:--", None, None, "bad_price")
            for price in ("---", "12d", "NaN", "1e3", "", "１２", "1\n")
        ],
        *[
            ("1", label, 1.0, None, "bad_time")
            for label in ("--:--", "2/30", "", "24:00", "9:41:60", "9:41\n")
        ],
    ]
    raw_quotes = frame(
        spark,
        [(n, "7203", FETCHED_AT, *case[:2]) for n, case in enumerate(cases)],
        RAW_QUOTES_SCHEMA,
    )
    assert in_order(
        quotes.validate_raw_quotes(raw_quotes), "value", "datetime", "reason"
    ) == [case[2:] for case in cases]


def test_year_is_corrected_only_for_dates_after_fetch_date(spark):
    labels = ["12/30", "1/5", "2/29", "23:00"]
    raw_quotes = frame(
        spark,
        [(n, "7203", FETCHED_AT, "1", label) for n, label in enumerate(labels)],
        RAW_QUOTES_SCHEMA,
    )
    expected = [
        at("2023-12-30 15:30"),
        at("2024-01-05 15:30"),
        None,
        at("2024-01-05 23:00"),
    ]
    assert in_order(quotes.resolve_times(raw_quotes), "year_fixed") == [
        (value,) for value in expected
    ]


def test_each_polled_page_yields_one_tick_or_one_reject(spark):
    valid_html = page_html()
    pages = make_pages(
        spark,
        valid_html,
        None,
        valid_html.replace("otherExchanges", "others"),
        valid_html.replace('"price":"1,287.5",', ""),
        valid_html.replace('"priceDateTime":"9:41",', ""),
        page_html(price="---", label="--:--"),
        page_html(label=""),
    )
    validated_df = quotes.validate_pages(pages.union(pages))
    assert collect_tuples(quotes.get_valid_ticks(validated_df)) == [
        (0, "7203", 1287.5, at("2024-01-05 09:41"))
    ]
    reasons = [
        reason for (reason,) in in_order(quotes.get_rejects(validated_df), "reason")
    ]
    assert reasons == [
        "no_board",
        "no_board",
        "no_price",
        "no_time",
        "bad_price",
        "bad_time",
    ]


def test_each_fetch_time_filter_can_be_disabled(spark):
    off_hours_pages = make_pages(
        spark, page_html(), when=fetched("2024-01-05 03:00:00")
    )
    mid_minute_pages = make_pages(
        spark, page_html(), when=fetched("2024-01-05 10:00:30")
    )
    for pages, filter_flag in (
        (off_hours_pages, "session_gate"),
        (mid_minute_pages, "edge_gate"),
    ):
        assert quotes.validate_pages(pages).isEmpty()
        assert (
            quotes.validate_pages(
                pages, replace(DEFAULT_RULES, **{filter_flag: False})
            ).count()
            == 1
        )


def test_supports_custom_market_clock_and_page_layout(spark):
    rules = IngestRules(
        layout=PageLayout(
            Markers("<main>", "</main>"), Markers("<b>", "</b>"), Markers("<i>", "</i>")
        ),
        clock=MarketClock(
            utc_offset_minutes=-300,
            session_start=20 * 60,
            session_end=20 * 60,
            close=time(16),
        ),
    )
    pages = make_pages(spark, "<b>1</b><main><b>2</b><i>1/3</i></main>")
    assert collect_tuples(
        quotes.get_valid_ticks(quotes.validate_pages(pages, rules))
    ) == [(0, "7203", 2.0, at("2024-01-03 16:00"))]


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError):
        Markers("", "</b>")
    with pytest.raises(ValueError):
        MarketClock(session_start=600, session_end=540)


def test_exported_tokens_round_trip_through_json(spark, tmp_path):
    tokens = ["fake-plain", "", 'fake-"\\\n\t株']
    pages = make_pages(
        spark, *(page_html(token=token) for token in tokens), "no token here"
    )
    result = export_tokens(pages, str(tmp_path / "tokens"))
    lines = [
        line
        for path in (tmp_path / "tokens").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["token"] for line in lines) == sorted(tokens)
    records = [
        record and json.loads(record) for (record,) in in_order(result, "token_json")
    ]
    assert records == [*({"token": token} for token in tokens), None]
