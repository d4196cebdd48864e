"""Source consistency checks: conflicts between concurrent fetches, and live quotes versus later reported closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, when

from quoteloom.analytics.series import quote_day
from quoteloom.functions.clock import (
    bucket_number,
    day_of,
    time_id_sort_key,
    truncate_to_second,
)
from quoteloom.functions.quotes import is_date_label, parse_price, parse_quote_time
from quoteloom.operators.quotes import with_local_time
from quoteloom.rules import DEFAULT_RULES, IngestRules


def find_conflicting_fetches(outcomes: DataFrame) -> DataFrame:
    """Find seconds in which valid fetches of one instrument returned different quotes, e.g. from inconsistent caches.

    `kind` is `contested_bar` if two fetches report different prices for the same five-minute bar, so that arrival
    order alone determines which is used. Otherwise it is `stale_page`.
    """
    bar_stats = (
        outcomes.filter("reason IS NULL")
        .groupBy(
            "code",
            truncate_to_second(col("local_time")).alias("fetch_second"),
            bucket_number(col("datetime")),
        )
        .agg(
            count("*").alias("fetches"),
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
            F.min("datetime").alias("oldest_quote"),
            F.max("datetime").alias("newest_quote"),
        )
    )
    has_price_conflict = bool_or(col("lowest_value") < col("highest_value"))
    return (
        bar_stats.groupBy("code", "fetch_second")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.min("lowest_value").alias("lowest_value"),
            F.max("highest_value").alias("highest_value"),
            F.min("oldest_quote").alias("oldest_quote"),
            F.max("newest_quote").alias("newest_quote"),
            when(has_price_conflict, "contested_bar")
            .otherwise("stale_page")
            .alias("kind"),
        )
        .filter("lowest_value < highest_value OR oldest_quote < newest_quote")
    )


def reconcile_closes(
    raw_quotes: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the latest live quote per instrument and day with the close that the site later reported.

    `status` is `confirmed` if they match, `differs` if they don't, `missed` if no live quote was captured, and
    `unconfirmed` if no later fetch reported that close. December closes are assigned to the correct year.
    """
    label = col("time_label")
    time = parse_quote_time(
        label, day_of(col("local_time")), rules.clock, fix_year=True
    )
    parsed_cols = {
        "value": parse_price(col("price_text")),
        "datetime": time,
        "is_dated": is_date_label(label),
    }
    # Invalid quotes get a null rank. Filtering them out instead would make Spark parse every quote twice.
    rank = when(
        col("value").isNotNull(), time_id_sort_key(col("datetime"), col("fetch_id"))
    )
    live_rank = when(~col("is_dated"), col("rank"))
    close_rank = when(col("is_dated"), col("rank"))
    live_value = col("live_value")
    close_value = col("close_value")
    status = (
        when(live_value.isNull(), "missed")
        .when(close_value.isNull(), "unconfirmed")
        .when(live_value == close_value, "confirmed")
        .otherwise("differs")
    )
    return (
        with_local_time(raw_quotes, rules.clock)
        .withColumns(parsed_cols)
        .withColumn("rank", rank)
        .groupBy("code", quote_day("datetime"))
        .agg(
            max_by("datetime", live_rank).alias("live_time"),
            max_by("value", live_rank).alias("live_value"),
            max_by("value", close_rank).alias("close_value"),
        )
        .filter(live_value.isNotNull() | close_value.isNotNull())
        .withColumn("status", status)
    )
