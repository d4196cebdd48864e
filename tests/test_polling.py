"""Test page polling against a directory of synthetic pages read through `file:` URLs."""

import io
from datetime import UTC, datetime, timedelta
from urllib.error import HTTPError

import pytest
from pyspark.errors import StreamingQueryException

from quoteloom.cli import main
from quoteloom.rules import DEFAULT_CLOCK, MINUTES_PER_DAY, MarketClock
from quoteloom.schemas import INSTRUMENTS_SCHEMA
from quoteloom.sources import site as site_module
from quoteloom.sources.site import Site, fetch_pages, number_instruments
from quoteloom.streaming.inbox import Inbox
from quoteloom.streaming.polling import start_polling
from tests.stops import StoppingInbox
from tests.support import fetched, frame, page_html, collect_tuples, write_rows

CODES = [("7203",), ("6758",), ("7203",), ("a b/../c",), ("",), (None,)]


@pytest.fixture
def publish(tmp_path):
    """Return a function that writes a quote page with the given price to the test site."""
    (tmp_path / "quote").mkdir()
    return lambda code, price: (tmp_path / "quote" / f"{code}.T").write_text(
        page_html(price), encoding="utf-8"
    )


@pytest.fixture
def site(tmp_path):
    return Site(tmp_path.as_uri() + "/quote/{code}.T", requests_per_task=2)


def test_polls_return_one_row_per_instrument_with_increasing_ids(spark, site, publish):
    publish("7203", "100")
    watchlist = number_instruments(frame(spark, CODES, INSTRUMENTS_SCHEMA))
    now = datetime.now(UTC)
    first, second = (
        collect_tuples(fetch_pages(watchlist, site, now + timedelta(milliseconds=n)))
        for n in (0, 2)
    )
    bodies = {url.rpartition("/quote/")[2]: html for _, url, _, html in first}
    assert bodies == {
        "7203.T": page_html("100"),
        "6758.T": None,
        "a%20b%2F..%2Fc.T": None,
    }
    assert all(now <= fetched_at <= datetime.now(UTC) for _, _, fetched_at, _ in first)
    assert len({page[0] for page in first + second}) == 6
    assert max(page[0] for page in first) < min(page[0] for page in second)


def test_download_returns_body_on_http_error_and_none_on_timeout(site, monkeypatch):
    errors = iter(
        [
            HTTPError("address", 503, "busy", None, io.BytesIO(b"Busy \xff")),
            TimeoutError(),
        ]
    )

    def raise_next_error(*_, **__):
        raise next(errors)

    monkeypatch.setattr(site_module, "urlopen", raise_next_error)
    assert [site.download("address") for _ in range(2)] == ["Busy �", None]


def test_polled_pages_are_ingested_into_bars(spark, site, publish, store, tmp_path):
    write_rows(tmp_path / "codes.parquet", CODES[:3], INSTRUMENTS_SCHEMA)
    common_args = (
        f"--inbox {tmp_path}/inbox --drain --session-start 00:00 --session-end 23:59"
    )
    poll_command = f"poll --instruments {tmp_path}/codes.parquet --site {site.url_template} --checkpoint {tmp_path}/a {common_args}"
    for price in ("100", "101"):
        publish("7203", price)
        main(poll_command.split())
    main(
        f"stream-pages --any-second --store {tmp_path}/store --checkpoint {tmp_path}/b {common_args}".split()
    )
    assert [row.value for row in store.ticks.read().orderBy("id").collect()] == [
        100,
        101,
    ]
    assert collect_tuples(store.five_minute.read().select("code", "value")) == [
        ("7203", 101)
    ]
    assert (
        collect_tuples(store.rejects.read().select("code", "reason"))
        == [("6758", "no_board")] * 2
    )


def test_interrupted_poller_resumes_without_reusing_ids(spark, site, tmp_path):
    codes = frame(spark, CODES[:2], INSTRUMENTS_SCHEMA)
    all_day_clock = MarketClock(session_start=0, session_end=MINUTES_PER_DAY - 1)
    paths = str(tmp_path / "inbox"), str(tmp_path / "progress")
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            start_polling(
                codes, site, StoppingInbox(*paths), all_day_clock
            ).awaitTermination()
        start_polling(
            codes, site, Inbox(*paths, drain=True), all_day_clock
        ).awaitTermination()
    fetch_ids = collect_tuples(
        spark.read.option("recursiveFileLookup", "true")
        .parquet(paths[0])
        .select("fetch_id")
    )
    assert len(set(fetch_ids)) == len(fetch_ids) >= 8


def test_skips_polling_outside_trading_session(spark, site, tmp_path):
    times = ("08:59:59", "09:00:00", "17:00:59", "17:01:00")
    assert [
        DEFAULT_CLOCK.is_polling(fetched(f"2024-01-05 {time}")) for time in times
    ] == [False, True, True, False]

    session_minute = (datetime.now(UTC).hour + 12) % 24 * 60
    inbox = Inbox(str(tmp_path / "inbox"), str(tmp_path / "progress"), drain=True)
    start_polling(
        frame(spark, CODES, INSTRUMENTS_SCHEMA),
        site,
        inbox,
        MarketClock(0, session_minute, session_minute),
    ).awaitTermination()
    assert not (tmp_path / "inbox").exists()


def test_url_template_requires_code_placeholder():
    with pytest.raises(ValueError, match="must hold"):
        Site("https://quotes.example.com/quote/7203.T")
