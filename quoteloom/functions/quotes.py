"""Parsers for instrument codes, displayed prices and time labels. Malformed input returns null instead of raising."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    log,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    when,
)

from quoteloom.functions.clock import day_of
from quoteloom.rules import MarketClock

# Accepted formats. `\z` is used because `$` would also match before a trailing newline.
QUOTE_URL_PATTERN = r"/quote/([^/]+)\.T\z"
PRICE_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?\z"
DATE_LABEL_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}\z"
TIME_LABEL_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

# Leading or trailing Unicode whitespace, including invisible format characters left by copy and paste.
OUTER_WHITESPACE_PATTERN = r"\A[\p{IsWhite_Space}\p{Cf}]+|[\p{IsWhite_Space}\p{Cf}]+\z"
# Code point offset from an ASCII character to its Unicode full-width form.
FULL_WIDTH_OFFSET = 0xFEE0


def extract_instrument_code(url: Column) -> Column:
    """Extract the instrument code from a URL ending in `/quote/<code>.T`."""
    return nullif(regexp_extract(url, QUOTE_URL_PATTERN, 1), lit(""))


def normalize_code(code: Column) -> Column:
    """Trim a code and convert its ASCII and full-width alphanumerics to uppercase ASCII, keeping other characters."""
    ascii_chars = string.ascii_letters + string.digits
    full_width_chars = "".join(
        chr(ord(char) + FULL_WIDTH_OFFSET) for char in ascii_chars
    )
    return translate(
        regexp_replace(code, OUTER_WHITESPACE_PATTERN, ""),
        ascii_chars + full_width_chars,
        ascii_chars.upper() * 2,
    )


def parse_price(price_text: Column) -> Column:
    """Parse a displayed price as a double. The pattern rejects `NaN`, `1e3` and `12d`, which a cast would accept."""
    numeric_text = replace(price_text, lit(","))
    return when(numeric_text.rlike(PRICE_PATTERN), numeric_text.try_cast("double"))


def is_date_label(label: Column) -> Column:
    """Check whether a label has the format `M/d`."""
    return label.rlike(DATE_LABEL_PATTERN)


def _close_time_in_year(year: Column, label: Column, clock: MarketClock) -> Column:
    timestamp_text = concat(
        year.cast("string"), lit("/"), label, lit(f" {clock.close.isoformat()}")
    )
    return replace(timestamp_text, lit("/"), lit("-")).try_cast("timestamp_ntz")


def parse_quote_time(
    label: Column, fetch_day: Column, clock: MarketClock, fix_year: bool = False
) -> Column:
    """Parse a label into a timestamp: `H:mm[:ss]` on the fetch day, or `M/d` at market close in the fetch year.

    With `fix_year`, a date after the fetch day is moved back one year, and must be valid in both years.
    """
    close_time = _close_time_in_year(F.year(fetch_day), label, clock)
    if fix_year:
        prev_year_close_time = _close_time_in_year(F.year(fetch_day) - 1, label, clock)
        close_time = when(
            day_of(close_time) > fetch_day, prev_year_close_time
        ).otherwise(close_time)
    intraday_time = concat(fetch_day.cast("string"), lit(" "), label).try_cast(
        "timestamp_ntz"
    )
    return when(label.rlike(TIME_LABEL_PATTERN), intraday_time).when(
        is_date_label(label), close_time
    )


def is_valid_price(value: Column) -> Column:
    """Check whether a value is finite and positive. Spark sorts NaN above infinity, so NaN is rejected too."""
    return value.isNotNull() & (value > 0) & (value < float("inf"))


def log_ratio(price: Column, base_price: Column) -> Column:
    """Return `ln(price / base_price)` for valid prices. The result is finite even if the ratio over- or underflows."""
    ratio = price / base_price
    return when(is_valid_price(ratio), log(ratio)).otherwise(
        log(price) - log(base_price)
    )
