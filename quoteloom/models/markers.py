"""Learn new extraction markers after a page redesign and recover the quotes that failed to parse.

Every number on an unparsed page is a candidate, identified by three literal strings: the opening token of its
enclosing `section`, the `start` delimiter before it, and the `end` delimiter after it. The tick log provides the
reference price and quote time as of the fetch. A combination that consistently matches that price or time
across many pages is accepted as a marker. This filters out false positives such as banners.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from quoteloom.analytics.prices import join_prices_as_of
from quoteloom.functions.clock import day_of, seconds_between
from quoteloom.functions.quotes import parse_price, parse_quote_time
from quoteloom.functions.text import between
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.quotes import with_page_metadata, deduplicate_fetches
from quoteloom.operators.ranking import top_per_group
from quoteloom.rules import DEFAULT_RULES, IngestRules
from quoteloom.session import materialize

# A section opens with a JSON key that holds an object or array, or with an HTML block that has attributes. Other
# brackets and blocks are only tracked to find where a section closes. A field is a JSON key, a data attribute or an
# opening tag, followed by a number or time with optional surrounding whitespace, and one more character. If that
# character opens a tag it isn't consumed, because the next token may start with it.
JSON_KEY_PATTERN = r'"[\w-]++"\s*+:\s*+'
BLOCK_TAG_PATTERN = r"(?:div|section|table|dl|ul)"
WHITESPACE_PATTERN = r"(?:[\s\p{Z}]|&nbsp;)*+"
SECTION_PATTERN = rf"{JSON_KEY_PATTERN}[\[{{]|<{BLOCK_TAG_PATTERN}\s[^<>]++>"
OPENING_PATTERN = rf"{SECTION_PATTERN}|[\[{{]|<{BLOCK_TAG_PATTERN}>"
CLOSING_PATTERN = rf"[\]}}]|</{BLOCK_TAG_PATTERN}>"
START = rf'{JSON_KEY_PATTERN}"?|data-[\w-]++="|<[A-Za-z][^<>]*+>'
FIELD_PATTERN = rf"({START}){WHITESPACE_PATTERN}([+-]?[0-9]++(?:[,.:/][0-9]++)*+){WHITESPACE_PATTERN}([^<]|(?=<))"
TOKEN_PATTERN = (
    rf'(?=["d<\[\]{{}}])(?:{FIELD_PATTERN}|{OPENING_PATTERN}|{CLOSING_PATTERN})'
)

PAGE_COLUMNS = ("fetch_id", "code", "local_time")
PRICE_TOLERANCE = 0.02
TIME_TOLERANCE_SECONDS = 30 * 60


def extract_candidate_fields(
    pages: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per unparsed page and `marker`, with the field text parsed as both `value` and `datetime`."""
    text = col("text")
    return materialize(
        _extract_first_fields(_tokenize_unparsed_pages(pages, rules)).select(
            *PAGE_COLUMNS,
            "section_position",
            struct("section", "start", "end").alias("marker"),
            parse_price(text).alias("value"),
            parse_quote_time(
                text, day_of(col("local_time")), rules.clock, rules.fix_year
            ).alias("datetime"),
        )
    )


def _tokenize_unparsed_pages(pages: DataFrame, rules: IngestRules) -> DataFrame:
    """Split each distinct unparsed page into opening, closing and field tokens in a single pass."""
    html = col("html")
    board = between(html, rules.layout.board)
    is_unparsed = (
        between(board, rules.layout.price).isNull()
        | between(board, rules.layout.label).isNull()
    )
    tokens = when(is_unparsed, regexp_extract_all(html, lit(TOKEN_PATTERN), 0)).alias(
        "pieces"
    )
    deduplicated = deduplicate_fetches(
        with_page_metadata(pages, rules.clock).select(*PAGE_COLUMNS, tokens)
    )
    return deduplicated.select(
        *PAGE_COLUMNS, posexplode("pieces").alias("position", "piece")
    )


def _extract_first_fields(tokens: DataFrame) -> DataFrame:
    """Split fields into `start`, `text` and `end`, and add the innermost enclosing `section`.

    As in regular extraction, only the first occurrence of each section, and of each field within it, is kept.
    """
    start, text, end = (
        regexp_extract(concat("piece", lit("<")), FIELD_PATTERN, group)
        for group in (1, 2, 3)
    )
    section_window = Window.partitionBy("fetch_id", "section")
    fields = (
        _with_sections(tokens)
        .withColumns(
            {"start": start, "text": text, "end": when(end == "", "<").otherwise(end)}
        )
        .withColumn("first_position", F.min("section_position").over(section_window))
        .filter("section_position = first_position AND text <> ''")
    )
    return top_per_group(fields, ["fetch_id", "section", "start"], ["position"], 1)


def _with_sections(tokens: DataFrame) -> DataFrame:
    """Add each token's innermost enclosing `section` and its `section_position`.

    A token belongs to the latest opening token at the same nesting depth. The first pass tracks all brackets to
    find which closing tokens end a section. The second tracks sections only.
    """
    token = col("piece")
    page_window = Window.partitionBy("fetch_id").orderBy("position")

    def with_opening_token(
        df: DataFrame, is_opening: Column, is_closing: Column
    ) -> DataFrame:
        flagged = df.withColumns(
            {
                "opens": is_opening.cast("int"),
                "closes": is_closing.eqNullSafe(True).cast("int"),
            }
        )
        depth = F.sum(col("opens") - col("closes")).over(page_window) + col("closes")
        latest_opening = F.max(
            when(col("opens") == 1, struct("position", "piece", "is_section"))
        )
        depth_window = Window.partitionBy("fetch_id", "depth").orderBy("position")
        return flagged.withColumn("depth", depth).withColumn(
            "opening", latest_opening.over(depth_window)
        )

    tokens = tokens.withColumn("is_section", token.rlike(f"^(?:{SECTION_PATTERN})"))
    brackets = with_opening_token(
        tokens,
        token.rlike(f"^(?:{OPENING_PATTERN})"),
        token.rlike(f"(?:{CLOSING_PATTERN})$"),
    )
    sections = with_opening_token(
        brackets, col("is_section"), (col("closes") == 1) & col("opening.is_section")
    )
    columns = {
        "section": ("opening.piece", ""),
        "section_position": ("opening.position", -1),
    }
    return sections.withColumns(
        {
            name: coalesce(source, lit(default))
            for name, (source, default) in columns.items()
        }
    )


def learn_markers(
    candidates: DataFrame,
    ticks: DataFrame,
    min_support: int = 2,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the markers that match the tick log, with their `field` (`price` or `time`) and match statistics.

    `support` is the number of pages where the marker matches, and `confidence` is its Laplace-smoothed match rate
    over all pages where it could be checked.
    """
    fetches = deduplicate_fetches(candidates.select(*PAGE_COLUMNS))
    reference_ticks = join_prices_as_of(fetches, ticks).filter("tick_id IS NOT NULL")
    price_matches = F.abs(col("value") / col("logged_value") - 1) <= PRICE_TOLERANCE
    time_matches = (
        F.abs(seconds_between(col("tick_time"), col("datetime")))
        <= TIME_TOLERANCE_SECONDS
    )
    support = greatest("prices", "times")
    return (
        candidates.join(
            reference_ticks.selectExpr(
                "fetch_id", "tick_time", "value AS logged_value"
            ),
            "fetch_id",
        )
        .groupBy("marker")
        .agg(
            count_if(price_matches).alias("prices"),
            count_if(time_matches).alias("times"),
            count("*").alias("checked"),
        )
        .select(
            "marker",
            when(col("prices") >= col("times"), "price")
            .otherwise("time")
            .alias("field"),
            support.alias("support"),
            ((support + 1) / (col("checked") + 2)).alias("confidence"),
        )
        .filter((col("support") >= min_support) & (col("confidence") >= min_confidence))
    )


def recover_quotes(candidates: DataFrame, markers: DataFrame) -> DataFrame:
    """Recover one tick per unparsed page where the learned markers yield a valid price and time pair.

    A pair is valid if both share a section, or if neither's section is known to contain the other field. This avoids
    pairing a price with the time of another venue's quote. The tick log is not used here, so pages are also recovered
    for instruments or hours that it doesn't cover.
    """

    def select_best_match(field: str, column: str) -> Column:
        is_match = (col("field") == field) & col(column).isNotNull()
        candidate = struct(
            "confidence",
            (-col("section_position")).alias("earliness"),
            "marker",
            column,
        )
        return F.max(when(is_match, candidate)).alias(field)

    section = col("marker.section")
    section_flags = markers.groupBy(section.alias("section")).agg(
        (F.min("field") < F.max("field")).alias("has_both")
    )
    marker_lookup = markers.withColumn("section", section).join(
        section_flags, "section"
    )
    quotes = (
        join_lookup(candidates, marker_lookup, "marker", spread_by="fetch_id")
        .groupBy("fetch_id", "code", when(col("has_both"), col("section")))
        .agg(select_best_match("price", "value"), select_best_match("time", "datetime"))
        .filter("price IS NOT NULL AND time IS NOT NULL")
        .withColumn("confidence", least("price.confidence", "time.confidence"))
    )
    return top_per_group(
        quotes, ["fetch_id"], [desc("confidence"), desc("price.earliness")], 1
    ).selectExpr(
        "fetch_id AS id",
        "code",
        "price.value",
        "time.datetime",
        "price.marker.section AS section_marker",
        "price.marker.start AS price_start",
        "price.marker.end AS price_end",
        "time.marker.section AS time_section_marker",
        "time.marker.start AS time_start",
        "time.marker.end AS time_end",
        "confidence",
    )
