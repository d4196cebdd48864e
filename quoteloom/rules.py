"""Configuration for the quote page layout and the market's polling schedule."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta, timezone

MINUTES_PER_DAY = 24 * 60


@dataclass(frozen=True)
class Markers:
    """Literal, case-sensitive start and end delimiters for a text field."""

    start: str
    end: str

    def __post_init__(self) -> None:
        if not self.start or not self.end:
            raise ValueError("markers must not be empty")


@dataclass(frozen=True)
class PageLayout:
    """Field delimiters for a quote page. Price and label are matched only within the board section."""

    # The text around each field in the JSON that the quote site embeds in its pages.
    board: Markers = Markers('"mainStocksPriceBoard":', "otherExchanges")
    price: Markers = Markers('"price":"', '",')
    label: Markers = Markers('"priceDateTime":"', '",')
    token: Markers = Markers('"stocksJwtToken":"', '",')


@dataclass(frozen=True)
class MarketClock:
    """The market's UTC offset and polling schedule.

    The session bounds are inclusive, in minutes since midnight. `close` is the time assigned to
    a quote whose label contains only a date.
    """

    # Tokyo: UTC+9, polled from 09:00 to 17:00 in the seconds around each minute boundary, closing at 15:30.
    utc_offset_minutes: int = 9 * 60
    session_start: int = 9 * 60
    session_end: int = 17 * 60
    edge_seconds: tuple[int, ...] = (59, 0, 1, 2)
    close: time = time(15, 30)

    def __post_init__(self) -> None:
        if not 0 <= self.session_start <= self.session_end < MINUTES_PER_DAY:
            raise ValueError(
                "the session must start and end within one day, in that order"
            )

    def reading_at(self, timestamp: datetime) -> datetime:
        """Convert `timestamp` to a naive datetime in the market's time zone."""
        return timestamp.astimezone(
            timezone(timedelta(minutes=self.utc_offset_minutes))
        ).replace(tzinfo=None)

    def today(self) -> date:
        """Return the current date in the market's time zone."""
        return self.reading_at(datetime.now(UTC)).date()

    def is_polling(self, timestamp: datetime) -> bool:
        """Return whether `timestamp` falls within the polling session."""
        local_time = self.reading_at(timestamp)
        return (
            self.session_start
            <= local_time.hour * 60 + local_time.minute
            <= self.session_end
        )


@dataclass(frozen=True)
class IngestRules:
    """Rules for validating fetches and parsing them into ticks.

    With `fix_year`, a December close fetched in January is assigned to the previous year.
    """

    layout: PageLayout = PageLayout()
    clock: MarketClock = MarketClock()
    session_gate: bool = True
    edge_gate: bool = True
    fix_year: bool = False


DEFAULT_RULES = IngestRules()
DEFAULT_CLOCK = DEFAULT_RULES.clock
