"""Stratified sharding: shuffle a corpus into shards that each preserve its source distribution.

Rows are ranked within each source by a seeded hash. Sorting all rows by rank divided by source size interleaves the
sources evenly, so any contiguous range has the right proportions. That order is then split into equal-sized shards.
Both sorts run on keys only and are bucketed, so no single task has to process an entire source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from quoteloom.llm.rows import checkpoint_and_coalesce
from quoteloom.session import get_parallelism

BUCKETS_PER_TASK = 16
# Duplicate rows are numbered within chunks (the `stretch` column) of this many input rows.
STRETCH_ROWS = 2**16

ROW_KEY = ["stratum", "draw", "copy"]


def assign_shards(
    documents: DataFrame, shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add a `shard` column, from 0 to `shards - 1`, and a `slot` column, the zero-based row number within the shard.

    Shard sizes differ by at most one row, and each shard preserves the distribution of `stratum_col`, up to rounding.
    The result depends on the rows and the seed, not on the partitioning. Null is a separate stratum. Rows with the
    same id (including null) and exact duplicates get distinct positions and are shuffled like any other row. With
    fewer rows than shards, some shards stay empty. Texts may be null or of any length. Other columns pass through
    unchanged, except that an existing `shard` or `slot` is overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = _with_row_key(documents, stratum_col, xxhash64(lit(seed), "doc_id"))
    row_keys = checkpoint_and_coalesce(keyed.groupBy(*ROW_KEY).count())
    total_rows, max_rows_per_key = (
        value or 1 for value in row_keys.agg(F.sum("count"), F.max("count")).first()
    )
    # Hash the whole row, which reads every column, only if ids alone don't give unique keys.
    if max_rows_per_key > 1:
        keyed = _disambiguate_duplicates(
            _with_row_key(
                documents, stratum_col, xxhash64(lit(seed), struct("*").cast("string"))
            )
        )
        row_keys = checkpoint_and_coalesce(keyed.select(*ROW_KEY))

    ranked = _with_group_position(
        row_keys, "stratum", _hash_to_unit_interval(col("draw")), ["draw", "copy"]
    )
    # Without a per-stratum offset, the rows of all small sources would cluster at the same few fractions.
    stratum_offset = _hash_to_unit_interval(xxhash64(lit(seed), "stratum"))
    relative_ranks = ranked.select(
        *ROW_KEY,
        ((col("rows_before") + stratum_offset) / col("group_rows")).alias("fraction"),
    )

    interleaved = _with_group_position(
        checkpoint_and_coalesce(relative_ranks),
        None,
        col("fraction"),
        ["fraction", "stratum"],
    )
    assignments = (
        interleaved.withColumn(
            "shard", expr(f"int(rows_before * {shards} div {total_rows})")
        )
        .withColumn(
            "slot",
            expr(f"rows_before - (shard * {total_rows}L + {shards - 1}) div {shards}"),
        )
        .select(*ROW_KEY, "shard", "slot")
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return (
        keyed.join(assignments, ROW_KEY).select(output_row.alias("row")).select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    A large shard is written by multiple tasks. Reading its files in name order yields its rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_row_key(
    documents: DataFrame, stratum_col: str, row_hash: Column
) -> DataFrame:
    """Pack each row into a `row` struct and add the `ROW_KEY` columns. The stratum is a struct for null-safe joins."""
    return documents.select(
        struct(col(stratum_col).alias("value")).alias("stratum"),
        row_hash.alias("draw"),
        lit(0).alias("copy"),
        struct("*").alias("row"),
    )


def _disambiguate_duplicates(keyed: DataFrame) -> DataFrame:
    """Number the rows that share a hash (`draw`), then salt each hash with that `copy` number.

    One row may be duplicated across much of the corpus, so only its per-chunk counts are sent to a single task.
    """
    chunked = checkpoint_and_coalesce(
        keyed.withColumn(
            "stretch", expr(f"monotonically_increasing_id() div {STRETCH_ROWS}")
        )
    )
    duplicate_key = ["stratum", "draw"]
    chunk_key = ["stratum", "draw", "stretch"]
    running_count = F.sum("count").over(
        Window.partitionBy(*duplicate_key).orderBy("stretch")
    )
    end_offsets = (
        chunked.groupBy(*chunk_key)
        .count()
        .select(*chunk_key, running_count.alias("end"))
    )
    copy_index = col("end") - row_number().over(
        Window.partitionBy(*chunk_key).orderBy("stretch")
    )
    # Repartition so the join can't reuse the window's partitioning, which puts all duplicates in one task.
    numbered = chunked.join(end_offsets.repartition(*chunk_key), chunk_key).withColumn(
        "copy", copy_index
    )
    return numbered.select(
        "stratum", xxhash64("copy", "draw").alias("draw"), "copy", "row"
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash monotonically to [0, 1)."""
    return shiftright(hash_value, 24) / 2**40 + 0.5


def _with_group_position(
    df: DataFrame, group_col: str | None, quantile: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add `rows_before`, the zero-based row number within the group, and `group_rows`, the group's row count.

    `quantile` increases uniformly from 0 to 1 along `order_by` and splits each group into buckets. Only the bucket
    totals, whose number scales with the cluster size, pass through a window over the whole group.
    """
    group_key = [group_col] if group_col else []
    bucket_key = [*group_key, "bucket"]
    bucketed = df.withColumn(
        "bucket", floor(quantile * BUCKETS_PER_TASK * get_parallelism(df.sparkSession))
    )
    group_window = Window.partitionBy(*group_key)
    bucket_offsets = (
        bucketed.groupBy(*bucket_key)
        .agg(count("*").alias("rows"))
        .select(
            *bucket_key,
            (F.sum("rows").over(group_window.orderBy("bucket")) - col("rows")).alias(
                "start"
            ),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    position = (
        col("start")
        + row_number().over(Window.partitionBy(*bucket_key).orderBy(*order_by))
        - 1
    )
    return (
        bucketed.join(bucket_offsets, bucket_key)
        .withColumn("rows_before", position)
        .drop("bucket", "start")
    )
