"""Approximate tick log statistics from mergeable sketches, in a single scan and without shuffling the keys.

Per-task sketches are merged in two stages, so that no single task has to read them all.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    split,
    xxhash64,
    zeroifnull,
)

from quoteloom.analytics.series import filter_keyed_ticks, quote_day
from quoteloom.functions.clock import bucket_number

# HyperLogLog with 2^14 registers has a standard error of 0.8% and takes at most 16 KB.
HLL_LG_CONFIG_K = 14
SKETCH_COLUMNS = ("codes", "minute_bars", "five_minute_bars")

# A frequent-items sketch has a maximum error of about 3 / (items tracked) of the row count. Tracking 16 items
# per possible hot key keeps the error below a quarter of the threshold.
TRACKED_PER_HOT_KEY = 16
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("group")


def summarize_days(ticks: DataFrame) -> DataFrame:
    """Return one row per day with the tick count and HyperLogLog sketches of instrument codes and bar keys."""
    key_hashes = (
        xxhash64("code"),
        xxhash64("code", "datetime"),
        xxhash64("code", bucket_number(col("datetime"))),
    )
    sketches = [
        hll_sketch_agg(key, HLL_LG_CONFIG_K).alias(name)
        for name, key in zip(SKETCH_COLUMNS, key_hashes)
    ]
    return (
        filter_keyed_ticks(ticks)
        .select("*", _merge_group())
        .groupBy(quote_day("datetime"), "group")
        .agg(count("*").alias("tick_count"), *sketches)
        .groupBy("quote_day")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            *[hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS],
        )
    )


def _estimate_columns() -> list[Column]:
    distinct_counts = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in SKETCH_COLUMNS
    ]
    return [zeroifnull(F.sum("tick_count")).alias("tick_count"), *distinct_counts]


def estimate_range(summaries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Merge the daily summaries in an inclusive date range into one row of estimates."""
    return summaries.filter(col("quote_day").between(first_day, last_day)).agg(
        *_estimate_columns()
    )


def estimate_days_and_total(summaries: DataFrame) -> DataFrame:
    """Return estimates for each day, plus a total row whose `span` is `all`."""
    daily_estimates = summaries.groupBy(
        col("quote_day").cast("string").alias("span")
    ).agg(*_estimate_columns())
    return daily_estimates.unionByName(
        summaries.agg(lit("all").alias("span"), *_estimate_columns())
    )


def find_hot_keys(ticks: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find the (code, datetime) keys that account for more than `1 / share_denominator` of the ticks.

    Counts are approximate, but keys with less than half that share are never returned.
    """
    max_items_tracked = TRACKED_PER_HOT_KEY * share_denominator
    key = concat(col("datetime").cast("string"), lit("|"), "code")
    key_parts = split("item", r"\|", 2)
    return (
        filter_keyed_ticks(ticks)
        .select(key.alias("key"), _merge_group())
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(key, {max_items_tracked}) AS sketch"),
            count("*").alias("ticks"),
        )
        # Group by a constant to handle empty input: combining zero sketches raises an error.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("ticks").alias("total_ticks"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * share_denominator}))",
            "total_ticks",
        )
        .filter(col("count") > 0.75 * col("total_ticks") / share_denominator)
        .select(
            key_parts[1].alias("code"),
            key_parts[0].cast("timestamp_ntz").alias("datetime"),
            col("count").alias("estimated_ticks"),
            "total_ticks",
        )
    )
