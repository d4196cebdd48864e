"""Poll a quote site and write the fetched pages to the collector's inbox."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.rules import DEFAULT_CLOCK, MarketClock
from quoteloom.sources.site import Site, fetch_pages, number_instruments
from quoteloom.streaming.inbox import Inbox


def start_polling(
    instruments: DataFrame, site: Site, inbox: Inbox, clock: MarketClock = DEFAULT_CLOCK
) -> StreamingQuery:
    """Fetch the page for every `code` in `instruments` into `inbox`, once per interval during polling hours.

    Spark aligns triggers to multiples of the interval, so a one-minute poll starts on the minute boundary.
    A batch replayed after a restart runs as a new poll with new ids. With `drain`, the job polls once.
    """
    watchlist = number_instruments(instruments)

    def poll(*_: object) -> None:
        now = datetime.now(UTC)
        if clock.is_polling(now):
            fetch_pages(watchlist, site, now).write.parquet(
                f"{inbox.folder}/{now:%Y-%m-%d/%H%M%S-%f}"
            )

    trigger_df = (
        instruments.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return inbox.start(trigger_df, poll)
