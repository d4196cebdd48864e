"""Audits of the collector's polling coverage and fetch outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    when,
    zip_with,
)

from quoteloom.functions.clock import (
    at_minute_edge,
    day_of,
    in_session,
    minute_of_day,
    seconds_between,
)
from quoteloom.functions.quotes import parse_quote_time
from quoteloom.functions.text import between
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.quotes import (
    UNREADABLE_REASONS,
    extract_quote_fields,
    deduplicate_fetches,
    parse_quotes,
    with_local_time,
)
from quoteloom.rules import DEFAULT_CLOCK, DEFAULT_RULES, IngestRules, MarketClock
from quoteloom.session import materialize

FIELD_NAME_PATTERN = r'"([A-Za-z0-9_]++)":'
# Appended to each board's field names to count total boards. Real field names are never empty, so it cannot collide.
WHOLE_BOARD_SENTINEL = ""


def _fetch_day() -> Column:
    return day_of(col("local_time")).alias("fetch_day")


def compute_ingest_funnel(
    pages: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Count delivered pages per instrument and day, attributing each rejection to the first stage it fails."""
    local_time = col("local_time")
    reason = col("reason")
    stage_conditions = {
        "off_edge": lit(rules.edge_gate) & ~at_minute_edge(local_time, rules.clock),
        "off_session": lit(rules.session_gate) & ~in_session(local_time, rules.clock),
        "unreadable": reason.isin(*UNREADABLE_REASONS),
        "invalid": reason.isNotNull(),
        "accepted": lit(True),
    }
    stage = coalesce(
        *[when(condition, name) for name, condition in stage_conditions.items()]
    )
    return (
        parse_quotes(extract_quote_fields(pages, rules), rules)
        .groupBy("fetch_id", "code", _fetch_day(), stage.alias("stage"))
        .agg(count("*").alias("copies"))
        .groupBy("code", "fetch_day")
        .agg(
            F.sum("copies").alias("delivered"),
            F.sum(col("copies") - 1).alias("redelivered"),
            *[count_if(col("stage") == name).alias(name) for name in stage_conditions],
        )
    )


def detect_field_drift(
    pages: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Report the daily share of price boards containing each field, and the field's first and last day seen."""
    field_names = regexp_extract_all(
        between(col("html"), rules.layout.board), lit(FIELD_NAME_PATTERN)
    )
    boards = with_local_time(pages, rules.clock).select(
        "fetch_id",
        _fetch_day(),
        array_append(array_distinct(field_names), WHOLE_BOARD_SENTINEL).alias("names"),
    )
    field_counts = materialize(
        deduplicate_fetches(boards)
        .select("fetch_day", explode("names").alias("field_name"))
        .groupBy("fetch_day", "field_name")
        .agg(count("*").alias("page_count"))
    )
    is_total = col("field_name") == WHOLE_BOARD_SENTINEL
    daily_totals = field_counts.filter(is_total).select(
        "fetch_day", col("page_count").alias("boards")
    )
    field_window = Window.partitionBy("field_name")
    return join_lookup(
        field_counts.filter(~is_total),
        daily_totals,
        "fetch_day",
        spread_by="field_name",
    ).select(
        "fetch_day",
        "field_name",
        "page_count",
        (col("page_count") / col("boards")).alias("share"),
        F.min("fetch_day").over(field_window).alias("first_day"),
        F.max("fetch_day").over(field_window).alias("last_day"),
    )


def compute_polling_coverage(
    fetches: DataFrame, clock: MarketClock = DEFAULT_CLOCK
) -> DataFrame:
    """Report covered polling minutes and gaps per instrument, for every day on which any instrument was fetched."""
    local_time = col("local_time")
    is_on_schedule = in_session(local_time, clock) & at_minute_edge(local_time, clock)
    polled_minutes = materialize(
        with_local_time(fetches, clock)
        .select(
            "code",
            _fetch_day(),
            when(is_on_schedule, minute_of_day(local_time)).alias("minute"),
        )
        .distinct()
        .groupBy("code", "fetch_day")
        .agg(sort_array(collect_list("minute")).alias("minutes"))
    )
    # An instrument has no rows for days it was not fetched, so generate every (instrument, day) pair.
    fetch_days = polled_minutes.agg(collect_set("fetch_day")).scalar()
    expected_keys = (
        polled_minutes.select("code")
        .distinct()
        .select("code", explode(fetch_days).alias("fetch_day"))
    )

    covered_minutes = coalesce("minutes", array())
    gap_starts = array_prepend(covered_minutes, clock.session_start - 1)
    gap_ends = array_append(covered_minutes, clock.session_end + 1)
    return (
        expected_keys.join(polled_minutes, ["code", "fetch_day"], "left")
        .withColumn(
            "gaps", zip_with(gap_starts, gap_ends, lambda start, end: end - start - 1)
        )
        .select(
            "code",
            "fetch_day",
            size(covered_minutes).cast("long").alias("covered_minutes"),
            size(array_remove("gaps", 0)).cast("long").alias("holes"),
            array_max("gaps").cast("long").alias("longest_hole"),
        )
    )


def compute_quote_staleness(
    raw_quotes: DataFrame, clock: MarketClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute exact percentiles of quote age at fetch time, in seconds, per instrument and day.

    Ages are whole seconds, so the percentiles come from a histogram whose size is bounded by the range of ages,
    regardless of the number of fetches.
    """
    local_time = col("local_time")
    age = col("age")
    quote_time = parse_quote_time(col("time_label"), day_of(local_time), clock)
    ages = with_local_time(raw_quotes, clock).select(
        "fetch_id",
        "code",
        _fetch_day(),
        floor(seconds_between(quote_time, local_time)).alias("age"),
    )
    histogram = (
        deduplicate_fetches(ages)
        .filter(age.isNotNull())
        .groupBy("code", "fetch_day", "age")
        .count()
    )

    cumulative_window = Window.partitionBy("code", "fetch_day").orderBy(age)
    day_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    past_count = F.sum(when(age >= 0, col("count")))

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("in_all"), age))

    return (
        histogram.withColumns(
            {
                "so_far": past_count.over(cumulative_window),
                "in_all": past_count.over(day_window),
            }
        )
        .groupBy("code", "fetch_day")
        .agg(
            F.sum("count").alias("quote_count"),
            F.sum(when(age < 0, col("count")).otherwise(0)).alias("future_count"),
            percentile(50).alias("median_age"),
            percentile(95).alias("p95_age"),
            percentile(100).alias("max_age"),
        )
    )
