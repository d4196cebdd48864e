"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from quoteloom.operators.ordered import OrderedGroups
from quoteloom.session import materialize, get_parallelism

MAX_BROADCAST_BYTES_SETTING = "spark.quoteloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20
# Approximate size of one id in a broadcast hash table.
BYTES_PER_ID = 32


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum measured size, in bytes, at which a table may be broadcast."""
    return int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def broadcast_if_small(df: DataFrame, bytes_per_row: int = BYTES_PER_ID) -> DataFrame:
    """Count the fixed-width rows of `df` and add a broadcast hint if they fit within the threshold."""
    return (
        broadcast(df)
        if df.count() * bytes_per_row <= get_broadcast_threshold(df)
        else df
    )


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join in which one key may match a large share of the other side.

    Adaptive query execution splits skewed partitions across tasks, but only if both sides of the join are
    plain shuffles. An aggregate on the join key only qualifies once it is rebalanced.
    """
    return lookup_df.hint("rebalance")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner-join `df` with a lookup table that has one row per `join_key`. Both inputs are read twice.

    The lookup is broadcast if its measured size is within the threshold. Otherwise each hot key is salted with
    the hash of `spread_by`, and its lookup row is replicated for every salt value.
    """
    lookup_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= get_broadcast_threshold(df):
        return df.join(broadcast(lookup_df), join_key)

    hot_keys = broadcast(_compute_hot_key_salts(df, join_key))
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys, join_key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"]).drop("_salt", "_salts")


def _compute_hot_key_salts(df: DataFrame, join_key: str) -> DataFrame:
    """Return salt counts for keys that exceed one task's share of the rows. There are fewer such keys than tasks."""
    key_counts = materialize(df.groupBy(join_key).count())
    rows_per_task = key_counts.agg(F.sum("count")).scalar() / get_parallelism(
        df.sparkSession
    )
    return key_counts.select(
        join_key, ceil(col("count") / rows_per_task).alias("_salts")
    ).filter("_salts > 1")


def exclude_known_ids(
    df: DataFrame, known_df: DataFrame, id_column: str, row_count: int
) -> DataFrame:
    """Return the rows of `df` whose id is not in `known_df`. `row_count` is the number of rows in `df`.

    An anti-join can only broadcast its right side, so even a small batch would shuffle the large table. If the
    batch's ids are small enough to broadcast, a semi-join filters that table to the matching ids during the scan.
    """
    known_df = known_df.select(id_column)
    if row_count * BYTES_PER_ID <= get_broadcast_threshold(df):
        known_df = known_df.join(
            broadcast(df.select(id_column)), id_column, "left_semi"
        )
    return df.join(known_df, id_column, "left_anti")


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    join_keys: Sequence[str],
    event_id: str,
    event_time: str,
    state_time: str,
) -> DataFrame:
    """Add a `state` struct to each event: the latest row of `states` for its key at or before the event time.

    `states` must have one row per key and time, and `event_id` must be unique and non-null. Both sides are unioned
    into one timeline and the latest state is forward-filled, which avoids the row explosion of a range join.
    """
    value_columns = [
        column for column in states.columns if column not in (*join_keys, state_time)
    ]
    timeline = events.withColumn("_time", col(event_time)).unionByName(
        states.select(
            *join_keys,
            col(state_time).alias("_time"),
            struct(state_time, *value_columns).alias("_change")
        ),
        allowMissingColumns=True,
    )
    # State rows have a null event id, so they sort before events with the same timestamp.
    groups = OrderedGroups.of(
        timeline, join_keys, ["_time", event_id]
    ).with_running_max("state", col("_change"))
    return groups.rows.filter(col(event_id).isNotNull()).select(
        *events.columns, "state"
    )
