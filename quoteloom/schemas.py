"""Explicit schemas for all data read from storage. Schema inference is never used."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The instruments to poll. Any table with a code column is accepted, and duplicate codes are allowed.
INSTRUMENTS_SCHEMA = StructType().add("code", StringType())

# Raw quote pages. Rows with the same fetch_id are redeliveries of the same page.
PAGES_SCHEMA = (
    StructType()
    .add("fetch_id", LongType())
    .add("url", StringType())
    .add("fetched_at", TimestampType())
    .add("html", StringType())
)

# Unparsed price and time label for fetches whose page was not archived.
RAW_QUOTES_SCHEMA = (
    StructType()
    .add("fetch_id", LongType())
    .add("code", StringType())
    .add("fetched_at", TimestampType())
    .add("price_text", StringType())
    .add("time_label", StringType())
)

# Ticks and bars. Ids increase in arrival order, and a bar inherits the id of its source tick.
SERIES_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("code", StringType())
    .add("value", DoubleType())
    .add("datetime", TimestampNTZType())
)
SERIES_COLUMNS = tuple(SERIES_SCHEMA.names)
SERIES_KEY = ("code", "datetime")

# Rejected fetches that produced no tick.
REJECTS_SCHEMA = (
    StructType()
    .add("fetch_id", LongType())
    .add("code", StringType())
    .add("reason", StringType())
    .add("local_time", TimestampNTZType())
)

# Generic web documents.
DOCUMENTS_SCHEMA = (
    StructType()
    .add("page_id", LongType())
    .add("url", StringType())
    .add("html", StringType())
)
