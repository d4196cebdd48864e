"""Point-in-time filtering of captured URLs against the block and allow lists in effect at fetch time.

A list is a changelog of timestamped entries `(list_name, pattern, action, effective_at, expires_at)`:

* `pattern` is a domain, which covers its subdomains, optionally followed by a path prefix: `example.com/ads`.
* `action` is `block`, `allow` or `remove`. An entry is valid from `effective_at` up to, but excluding, the same list's
  next entry for that pattern or its own `expires_at`. A null `effective_at` or `expires_at` leaves that end of the
  interval unbounded.

For entries with the same list, pattern and time, the precedence is `block`, then `allow`, then `remove`. Entries with
no host or an unknown action are ignored.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    lead,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from quoteloom.llm.rows import checkpoint_and_coalesce
from quoteloom.operators.joins import prepare_for_skew_join
from quoteloom.operators.ordered import OrderedGroups

ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
IP_HOST_PATTERN = r"^(\[.*|[0-9.]+)$"

ALWAYS, NEVER = -(2**63), 2**63 - 1
NUM_SALT_BUCKETS = 64


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the `block` and `allow` entries with `valid_from` and `valid_until` in epoch microseconds.

    Patterns are normalised, and intervals for the same list and pattern don't overlap.
    """
    normalized = entries.select(
        "list_name",
        array_join(
            array_prepend(
                _extract_path_segments(col("pattern")), _extract_host(col("pattern"))
            ),
            "/",
        ).alias("pattern"),
        "action",
        col("effective_at").cast("timestamp").alias("listed_at"),
        _to_epoch_micros("effective_at", ALWAYS).alias("valid_from"),
        _to_epoch_micros("expires_at", NEVER).alias("valid_until"),
    ).filter(col("action").isin(*ACTIONS) & col("pattern").rlike("^[^/]"))
    ranked = normalized.withColumn(
        "precedence", array_position(lit(list(ACTIONS)), col("action"))
    ).distinct()
    histories = OrderedGroups.sliding(
        checkpoint_and_coalesce(ranked),
        ["list_name", "pattern"],
        ["valid_from", "precedence", "valid_until"],
        lambda window: {"next_from": lead("valid_from").over(window)},
    )
    intervals = histories.rows.withColumn(
        "valid_until", least("valid_until", "next_from")
    )
    return intervals.filter("action <> 'remove' AND valid_from < valid_until").drop(
        "precedence", "next_from"
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Add a `blocked` flag and the best-matching list entry to each row of `captures(url, fetched_at)`.

    Entries active at fetch time are ranked by longest host, then longest path, then `allow` before `block`, then list
    name descending. The top entry's `list_name`, `pattern` and `listed_at` are added, or nulls if none matches. A null
    or hostless URL is never blocked, and a capture with no timestamp matches only open-ended entries. Host matching is
    case-insensitive and path matching is case-sensitive. Duplicate rows get the same result.

    `period` is the bin size for the range join and doesn't affect the result. A capture joins only the entries that
    overlap its time bin rather than its host's full history, and a hot host is spread across bins and salt buckets.
    """
    intervals = checkpoint_and_coalesce(build_validity_intervals(entries))
    host = substring_index("pattern", "/", 1)
    path = split("pattern", "/")
    max_labels, max_segments = intervals.agg(
        F.max(size(split(host, r"\."))), F.max(size(path) - 1)
    ).first()
    keyed = captures.select(
        coalesce(col("url"), lit("")).alias("url"),
        _to_epoch_micros("fetched_at", NEVER - 1).alias("time"),
        struct("*").alias("row"),
    )
    period_micros = period // timedelta(microseconds=1)
    candidates = checkpoint_and_coalesce(
        keyed.select("url", "time")
        .distinct()
        .withColumns(
            {
                "host": _extract_host(col("url")),
                "segments": _extract_path_segments(col("url")),
            }
        )
        .select(
            "url",
            "time",
            explode(_covering_patterns(max_labels or 1, max_segments or 0)).alias(
                "pattern"
            ),
            expr(f"time div {period_micros}").alias("period"),
            pmod(xxhash64("url", "time"), lit(NUM_SALT_BUCKETS)).alias("salt"),
        )
        .join(intervals, "pattern", "left_semi")
    )
    join_keys = ["pattern", "period", "salt"]
    bounds = candidates.groupBy(*join_keys).agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    overlapping = (
        prepare_for_skew_join(bounds)
        .join(intervals, "pattern")
        .filter("valid_from <= last AND first < valid_until")
    )
    active = candidates.join(overlapping, join_keys).filter(
        "valid_from <= time AND time < valid_until"
    )

    priority = struct(
        length(host),
        size(path),
        (col("action") == "allow").alias("allowed"),
        "list_name",
        "pattern",
        "listed_at",
    )
    best_matches = active.groupBy("url", "time").agg(F.max(priority).alias("verdict"))
    row = col("row").withField("blocked", coalesce(~col("verdict.allowed"), lit(False)))
    for name in ("list_name", "pattern", "listed_at"):
        row = row.withField(name, col("verdict")[name])
    return (
        keyed.join(prepare_for_skew_join(best_matches), ["url", "time"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the rows that `flag_blocked_captures` marks as blocked, leaving the rest unchanged."""
    packed = captures.select("url", "fetched_at", struct("*").alias("capture"))
    return (
        flag_blocked_captures(packed, entries).filter("NOT blocked").select("capture.*")
    )


def _to_epoch_micros(column: str, default: int) -> Column:
    return coalesce(unix_micros(col(column).cast("timestamp")), lit(default))


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, URL_PATTERN, 1)), lit("*."))


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, URL_PATTERN, 2), "/"), "")


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Generate the patterns that match the `host` and `segments` columns, up to the maximum depth in any list."""
    labels = split("host", r"\.")
    suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_labels))),
        lambda count: array_join(F.slice(labels, -count, count), "."),
    )
    domains = when(col("host").rlike(IP_HOST_PATTERN), array("host")).otherwise(
        suffixes
    )
    depths = sequence(lit(0), least(size("segments"), lit(max_segments)))

    def append_path_prefixes(domain: Column) -> Column:
        return transform(
            depths, lambda depth: concat_ws("/", domain, F.slice("segments", 1, depth))
        )

    return flatten(transform(domains, append_path_prefixes))
