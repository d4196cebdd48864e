"""Access tokens embedded in quote pages.

Tokens are credentials. They are only handled by expressions that cannot fail, so they cannot leak into
error messages, and nothing here collects or logs rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, sha2, struct, to_json, when

from quoteloom.functions.text import between, between_status
from quoteloom.operators.ordered import OrderedGroups
from quoteloom.operators.quotes import with_page_metadata, deduplicate_fetches
from quoteloom.rules import DEFAULT_RULES, IngestRules
from quoteloom.session import materialize


def extract_tokens(pages: DataFrame, rules: IngestRules = DEFAULT_RULES) -> DataFrame:
    """Extract the token of each distinct page, as a raw string and as the JSON record `{"token": ...}`."""
    html, markers = col("html"), rules.layout.token
    tokens = with_page_metadata(pages, rules.clock).select(
        "fetch_id",
        "code",
        between(html, markers).alias("token"),
        between_status(html, markers).alias("status"),
    )
    token_json = when(col("token").isNotNull(), to_json(struct("token")))
    return deduplicate_fetches(tokens).withColumn("token_json", token_json)


def compute_token_lifetimes(
    pages: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Return when each instrument's tokens were first and last seen, and flag the most recently fetched one.

    Tokens are replaced by their SHA-256 digest as the pages are scanned, so none reaches a shuffle file.
    """
    token = nullif(between(col("html"), rules.layout.token), lit(""))
    digests = with_page_metadata(pages, rules.clock).select(
        "fetch_id", "code", "local_time", sha2(token, 256).alias("token_digest")
    )
    lifetimes = (
        deduplicate_fetches(digests)
        .filter("token_digest IS NOT NULL")
        .groupBy("code", "token_digest")
        .agg(
            F.min("local_time").alias("first_seen"),
            F.max("local_time").alias("last_seen"),
            count("*").alias("page_count"),
            F.max("fetch_id").alias("last_fetch"),
        )
    )
    per_code = OrderedGroups.of(materialize(lifetimes), ["code"], ["last_fetch"])
    return (
        per_code.with_group_max("newest_fetch", col("last_fetch"))
        .rows.withColumn("is_current", col("last_fetch") == col("newest_fetch"))
        .select(
            "code",
            "token_digest",
            "first_seen",
            "last_seen",
            "page_count",
            "is_current",
        )
    )
