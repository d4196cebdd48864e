"""Helpers to filter, deduplicate and sample a corpus with minimal shuffling of the text column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from quoteloom.llm.batches import sanitize_text
from quoteloom.operators.joins import BYTES_PER_ID, broadcast_if_small
from quoteloom.session import materialize
from quoteloom.sources.folders import Folder

# Reading less checkpoint data than this isn't worth the overhead of a separate task.
MIN_TASK_BYTES = 4 * 2**20


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and coalesce small partitions, much as Spark packs small Parquet files into one task."""
    checkpointed = materialize(df)
    spark = df.sparkSession
    size_bytes = Folder(
        spark, checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    ).total_bytes()
    return checkpointed.coalesce(
        max(size_bytes // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism)
    )


def null_safe_anti_join(
    df: DataFrame, exclusions: DataFrame, **join_keys: Column
) -> DataFrame:
    """Return the rows of `df` whose numeric `join_keys` have no match in the same-named columns of `exclusions`.

    Null keys match each other. `exclusions` is counted eagerly, and broadcast if it is small.
    """
    exclusions = broadcast_if_small(
        checkpoint_and_coalesce(exclusions.select(*join_keys)),
        2 * BYTES_PER_ID * len(join_keys),
    )
    packed = df.select(
        struct("*").alias("row"),
        *(expr.alias(f"own_{name}") for name, expr in join_keys.items()),
    )
    join_conditions = [col(f"own_{name}").eqNullSafe(col(name)) for name in join_keys]
    return packed.join(exclusions, join_conditions, "left_anti").select("row.*")


def deduplicate_documents(
    documents: DataFrame, content: Column, among: DataFrame
) -> DataFrame:
    """Deduplicate `documents` on `doc_id` and `content`.

    `documents` must be a subset of `among`. The texts are shuffled only if `among` contains duplicate ids.
    """
    if among.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    packed = documents.select(
        "doc_id", content.alias("content"), struct("*").alias("row")
    )
    return packed.dropDuplicates(["doc_id", "content"]).select("row.*")


def sample_by_hash(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Sample at most `limit` distinct rows by a hash of `keys`, deterministically across runs and partitionings."""
    hash_fraction = shiftrightunsigned(xxhash64(*keys), 11) / 2**53
    # Without this pre-filter, every task would send `limit` rows to the single task that applies the global limit.
    candidates = df.filter(hash_fraction < (2 * limit + 100) / max(df.count(), 1))
    return candidates.distinct().orderBy(hash_fraction).limit(limit)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return the distinct `(text, label)` of at most `limit` documents that `labels(doc_id, label)` marks as 0 or 1.

    Duplicates are dropped so that a frequently repeated text doesn't dominate training. Labels with a null id or
    value are ignored, and a text with conflicting labels produces two rows.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_labels = broadcast(sample_by_hash(valid_labels, ["doc_id", "label"], limit))
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    return checkpoint_and_coalesce(
        texts.select(sanitize_text().alias("text"), "label").distinct()
    )
