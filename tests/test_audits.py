"""Tests for audits on small inputs with hand-computed expected results."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from quoteloom.audits import agreement, feed, schedule
from quoteloom.operators.quotes import validate_raw_quotes
from quoteloom.queries.audits import trading_calendar
from quoteloom.schemas import RAW_QUOTES_SCHEMA
from tests.support import assert_same_rows, at, fetched, frame, collect_tuples

TRADING_DAYS = [date(2023, 12, day) for day in range(25, 30)] + [
    date(2024, 1, day) for day in (4, 5, 9, 10, 11, 12)
]


def raw_quotes(spark, *quotes):
    rows = [
        (n, code, fetched(f"2024-01-{time}"), price, label)
        for n, (code, time, price, label) in enumerate(quotes)
    ]
    return frame(spark, rows + rows[:1], RAW_QUOTES_SCHEMA)


def friday_at(time):
    return at(f"2024-01-05 {time}")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_calendar_contains_exactly_the_two_sessions_of_each_trading_day(
    spark, sample_folder, scale
):
    sessions = trading_calendar(spark, str(Path(sample_folder).with_name(scale))).drop(
        "peak_instruments"
    )
    hours = (("09:00", "11:30"), ("12:30", "15:30"))
    expected = [
        (day, at(f"{day} {start}"), at(f"{day} {end}"))
        for day in TRADING_DAYS
        for start, end in hours
    ]
    assert_same_rows(collect_tuples(sessions), expected)


def test_sparse_polling_extends_session_and_isolated_close_does_not_start_one(spark):
    dense = [(f"C{n}", friday_at("09:00")) for n in range(50)]
    sparse = [
        ("C0", friday_at(time))
        for time in ("09:05", "09:35", "09:40", "10:15", "10:20", "10:25")
    ]
    closes = [(f"C{n}", friday_at("15:30") + timedelta(days=1)) for n in range(50)]
    ticks = frame(
        spark,
        [
            (n, code, 1.0, time)
            for n, (code, time) in enumerate(dense + sparse + closes)
        ],
    )
    expected = [
        (friday_at("09:00"), friday_at("09:40"), 50),
        (friday_at("10:15"), friday_at("10:25"), 1),
    ]
    assert_same_rows(
        collect_tuples(schedule.infer_trading_sessions(ticks).drop("quote_day")),
        expected,
    )


def test_finds_case_width_and_whitespace_variants_and_prefers_normalized_code_on_tie(
    spark,
):
    variants = ["7203\u3000", "\t7203", "7203\xa0", "\ufeff7203", "７２０３"]
    codes = [
        "7203",
        "7203",
        *variants,
        "1B00",
        "1b00",
        "2c00",
        "2c00",
        "2C00",
        "72 03",
        None,
    ]
    ticks = frame(spark, [(n, code, 1.0, None) for n, code in enumerate(codes)])
    expected = [
        *((code, 1, "7203", 2) for code in variants),
        ("1b00", 1, "1B00", 1),
        ("2C00", 1, "2c00", 2),
    ]
    assert_same_rows(collect_tuples(feed.find_code_variants(ticks)), expected)


def test_contested_bar_requires_different_prices_for_same_bar(spark):
    quotes = raw_quotes(
        spark,
        ("SAME", "05 10:05:00.1", "100", "10:04"),
        ("SAME", "05 10:05:00.9", "100", "10:04"),
        ("SAME", "05 10:05:01", "101", "10:04"),
        ("BAR", "05 10:05:00", "100", "10:03"),
        ("BAR", "05 10:05:00", "101", "10:04"),
        ("OLD", "05 10:05:00", "100", "10:04"),
        ("OLD", "05 10:05:00", "101", "10:05"),
        ("OLD", "05 10:05:00", "---", "10:05"),
    )
    assert sorted(
        collect_tuples(agreement.find_conflicting_fetches(validate_raw_quotes(quotes)))
    ) == [
        (
            "BAR",
            friday_at("10:05"),
            2,
            100.0,
            101.0,
            friday_at("10:03"),
            friday_at("10:04"),
            "contested_bar",
        ),
        (
            "OLD",
            friday_at("10:05"),
            2,
            100.0,
            101.0,
            friday_at("10:04"),
            friday_at("10:05"),
            "stale_page",
        ),
    ]


def test_closes_are_reconciled_against_quotes_fetched_on_later_days(spark):
    quotes = raw_quotes(
        spark,
        ("A", "04 15:31", "100", "15:30"),
        ("A", "04 15:32", "101", "15:30"),
        ("A", "04 15:33", "99", "15:10"),
        ("A", "05 09:00", "101", "1/4"),
        ("A", "05 09:01", "105", "9:01"),
        ("B", "04 09:00", "7", "12/29"),
        ("B", "04 14:00", "8", "14:00"),
        ("B", "05 09:00", "9", "1/4"),
        ("B", "05 09:01", "---", "9:01"),
    )
    assert sorted(collect_tuples(agreement.reconcile_closes(quotes))) == [
        ("A", date(2024, 1, 4), at("2024-01-04 15:30"), 101.0, 101.0, "confirmed"),
        ("A", date(2024, 1, 5), friday_at("09:01"), 105.0, None, "unconfirmed"),
        ("B", date(2023, 12, 29), None, None, 7.0, "missed"),
        ("B", date(2024, 1, 4), at("2024-01-04 14:00"), 8.0, 9.0, "differs"),
    ]


def test_fetch_yield_is_attributed_to_each_polling_second(spark):
    quotes = raw_quotes(
        spark,
        ("A", "05 10:00:59", "100", "10:00"),
        ("A", "05 10:01:00", "101", "10:00"),
        ("A", "05 10:01:01", "102", "10:01"),
        ("A", "05 10:01:02", "---", "10:01"),
        ("A", "05 10:02:59", "103", "10:02"),
        ("A", "05 10:03:00", "103", "10:02"),
    )
    expected = [
        (59, 2, 2, 2, 0, 0),
        (0, 2, 2, 0, 0, 1),
        (1, 1, 1, 1, 1, 0),
        (2, 1, 0, 0, 0, 0),
    ]
    assert_same_rows(
        collect_tuples(
            schedule.compute_fetch_yield_by_second(validate_raw_quotes(quotes))
        ),
        expected,
    )
