"""Incremental exact deduplication of a corpus that is ingested in batches.

Each batch becomes an immutable snapshot: its distinct texts bucketed by digest, and static binary fuse filters over
those digests. A new batch is first deduplicated internally. Its distinct digests are then probed against the
filters, which take a few bytes per text, and only the positives are joined with the stored buckets and compared
byte for byte. Neither a false positive nor a digest collision can therefore cause an incorrect match.

Texts are duplicates if they are identical after ASCII lowercasing. Null is treated as an empty string.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from quoteloom.llm.batches import apply_batch_kernel
from quoteloom.llm.fuse_filter import FuseFilter
from quoteloom.llm.rows import null_safe_anti_join, deduplicate_documents
from quoteloom.operators.joins import broadcast_if_small, prepare_for_skew_join
from quoteloom.session import (
    materialize,
    get_parallelism,
    run_concurrently,
    get_shared_folder,
)
from quoteloom.sources.folders import Folder, StagingFolder

Digest = Callable[[Column], Column]

KEYS_PER_FILTER = 2**20

# Schemas of a snapshot's tables. `key` is a 64-bit hash of the digest. `group` identifies a duplicate group by the
# first snapshot that contained the text and the text's `number` in that snapshot.
SCHEMAS = {
    "buckets": "key long, digest binary, content string, number long",
    "filters": "shard int, shards int, seed int, segment_length int, slots binary",
    "members": "doc_id long, text_hash long, digest binary, group struct<snapshot: int, number: long>",
}


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(content, 256))


def _normalized_text() -> Column:
    """ASCII-lowercase the text for comparison. Spark's `lower` would also change non-ASCII letters."""
    return apply_batch_kernel(
        lambda: pc.ascii_lower, "string", coalesce(col("text").cast("string"), lit(""))
    )


class Snapshot:
    """The index tables for a single batch."""

    def __init__(self, folder: Folder, number: int):
        self.folder = folder
        self.number = number

    def read(self, table: str) -> DataFrame:
        """Read one of the tables defined in `SCHEMAS`."""
        return self.folder.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder.path}/{table}"
        )

    def write(self, table: str, df: DataFrame) -> None:
        """Write one of the tables defined in `SCHEMAS`."""
        df.write.parquet(f"{self.folder.path}/{table}", compression="zstd")

    def texts(self) -> DataFrame:
        """Return the distinct texts, each with the `group` it is assigned unless an earlier snapshot contains it."""
        return self.read("buckets").withColumn(
            "group", struct(lit(self.number).alias("snapshot"), "number")
        )

    def screen(self, keys: DataFrame, key_count: int) -> DataFrame:
        """Return the `keys` that pass the fuse filters. Each key is probed only against its own shard's filter."""
        filters = self.read("filters")
        layout = filters.select("shards").first()
        if layout is None:
            return keys.limit(0)
        # Split a batch much larger than this snapshot into slices, and replicate the filters to each slice.
        num_slices = max(math.ceil(key_count / (layout.shards * KEYS_PER_FILTER)), 1)
        probes = keys.withColumn("shard", _hash_bucket(col("key"), layout.shards))
        probes = probes.withColumn("slice", _hash_bucket(F.hash("key"), num_slices))
        replicated_filters = filters.withColumn(
            "slice", explode(sequence(lit(0), lit(num_slices - 1)))
        )
        cogrouped = probes.groupBy("shard", "slice").cogroup(
            replicated_filters.groupBy("shard", "slice")
        )
        return cogrouped.applyInArrow(_probe_filters, "key long")


def _hash_bucket(hash_col: Column, num_buckets: int) -> Column:
    return pmod(hash_col, lit(num_buckets)).cast("int")


def _probe_filters(probes: pa.Table, filters: pa.Table) -> pa.Table:
    keys = probes.select(["key"])
    if not len(filters):
        return keys[:0]
    (filter_row,) = filters.to_pylist()
    fuse_filter = FuseFilter(
        filter_row["seed"],
        filter_row["segment_length"],
        np.frombuffer(filter_row["slots"], "<u2"),
    )
    return keys.filter(fuse_filter.may_contain(keys["key"].to_numpy()))


def _build_fuse_filters(keys: DataFrame, key_count: int) -> DataFrame:
    num_shards = max(
        math.ceil(key_count / KEYS_PER_FILTER), get_parallelism(keys.sparkSession)
    )

    def build_shard_filter(shard_keys: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.of(shard_keys["key"].to_numpy())
        metadata = {
            "shards": num_shards,
            "seed": fuse_filter.seed,
            "segment_length": fuse_filter.segment_length,
        }
        metadata = {
            name: pa.array([value], pa.int32()) for name, value in metadata.items()
        }
        return pa.table(
            {
                "shard": shard_keys["shard"][:1],
                **metadata,
                "slots": [fuse_filter.slots.tobytes()],
            }
        )

    sharded = keys.withColumn("shard", _hash_bucket(col("key"), num_shards))
    return sharded.groupBy("shard").applyInArrow(build_shard_filter, SCHEMAS["filters"])


class DedupIndex:
    """The snapshots of a corpus, in a folder that all executors share and one process at a time adds to."""

    def __init__(self, spark: SparkSession, path: str, digest: Digest = sha256):
        self.folder = Folder(spark, path)
        self.digest = digest

    def snapshots(self) -> list[Snapshot]:
        """Return the committed snapshots, oldest first."""
        count = sum(name.startswith("snapshot-") for name in self.folder.names())
        return [
            Snapshot(self.folder.child(f"snapshot-{number}"), number)
            for number in range(count)
        ]

    def add(self, documents: DataFrame) -> DataFrame:
        """Store a batch as the next snapshot, and return `(doc_id, seen_before)` for each of its rows.

        The snapshot is committed with a single rename, so a failed batch is safe to retry.
        """
        prior_snapshots = self.snapshots()
        staging = StagingFolder(self.folder)
        try:
            self._build(
                Snapshot(staging, len(prior_snapshots)), documents, prior_snapshots
            )
            staging.move_to(self.folder.child(f"snapshot-{len(prior_snapshots)}"))
        except Exception:
            staging.discard()
            raise
        members = self.snapshots()[-1].read("members")
        return members.select(
            "doc_id",
            (col("group.snapshot") < len(prior_snapshots)).alias("seen_before"),
        )

    def groups(self) -> DataFrame:
        """Return `(doc_id, text_hash, digest, keep_id, group_size, kept)` per added row. Requires at least one batch.

        Each duplicate group keeps its largest `doc_id`, or a null id if there is no other. Every occurrence of a
        duplicate row counts towards `group_size`. `text_hash` distinguishes texts that share an id.
        """
        members = reduce(
            DataFrame.union, (snapshot.read("members") for snapshot in self.snapshots())
        )
        group_stats = members.groupBy("group").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        members_with_stats = members.join(
            prepare_for_skew_join(group_stats), "group"
        ).drop("group")
        return members_with_stats.withColumn(
            "kept", col("doc_id").eqNullSafe(col("keep_id"))
        )

    def _build(
        self, snapshot: Snapshot, documents: DataFrame, prior_snapshots: list[Snapshot]
    ) -> None:
        normalized_docs = documents.select(
            col("doc_id").cast("long"),
            xxhash64("text").alias("text_hash"),
            _normalized_text().alias("content"),
        ).withColumn("digest", self.digest(col("content")))
        # Partial aggregation deduplicates map-side, so a text is shuffled once per task however often it occurs.
        distinct_texts = normalized_docs.select("digest", "content").distinct()
        keyed_texts = distinct_texts.withColumns(
            {"key": xxhash64("digest"), "number": monotonically_increasing_id()}
        )
        snapshot.write("buckets", keyed_texts.sortWithinPartitions("key"))

        texts = snapshot.texts()
        text_count, digest_count = texts.agg(
            F.count("*"), count_distinct("digest")
        ).first()
        if prior_snapshots:
            texts = texts.join(
                _find_indexed_texts(texts, text_count, prior_snapshots),
                "number",
                "left",
            )
            texts = texts.withColumn("group", coalesce("earlier_group", "group"))
        # The full content is needed as a join key only when there is a digest collision.
        join_keys = ["digest"] if digest_count == text_count else ["digest", "content"]
        members = normalized_docs.join(
            texts.select(*join_keys, "group"), join_keys, "left"
        )
        run_concurrently(
            documents.sparkSession,
            [
                lambda: snapshot.write(
                    "members", members.select("doc_id", "text_hash", "digest", "group")
                ),
                lambda: snapshot.write(
                    "filters",
                    _build_fuse_filters(snapshot.texts().select("key"), text_count),
                ),
            ],
        )


def _find_indexed_texts(
    texts: DataFrame, text_count: int, prior_snapshots: list[Snapshot]
) -> DataFrame:
    """Return `(number, earlier_group)` for each text that already exists in a prior snapshot."""
    filter_hits = (
        snapshot.screen(texts.select("key"), text_count) for snapshot in prior_snapshots
    )
    candidate_keys = broadcast_if_small(
        materialize(reduce(DataFrame.union, filter_hits))
    )
    indexed_texts = reduce(
        DataFrame.union,
        (
            snapshot.texts().select("key", "content", "group")
            for snapshot in prior_snapshots
        ),
    )
    candidate_texts = texts.select("key", "content", "number").join(
        candidate_keys, "key", "left_semi"
    )
    matches = candidate_texts.join(
        indexed_texts.join(candidate_keys, "key", "left_semi"), ["key", "content"]
    )
    return matches.groupBy("number").agg(F.min("group").alias("earlier_group"))


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `DedupIndex.groups` for a single table, using a temporary index.

    Ids increase in arrival order, so the lower half of their range is the stored snapshot and the rest the new batch.
    """
    spark = documents.sparkSession
    doc_id = col("doc_id").cast("long")
    min_id, max_id = documents.agg(F.min(doc_id), F.max(doc_id)).first()
    is_older = doc_id <= ((min_id or 0) + (max_id or 0)) // 2
    temp_folder = StagingFolder(Folder(spark, get_shared_folder(spark)))
    try:
        index = DedupIndex(spark, temp_folder.path)
        index.add(documents.filter(is_older))
        index.add(documents.filter(~is_older | doc_id.isNull()))
        return materialize(index.groups())
    finally:
        temp_folder.discard()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by normalized text, keeping one unchanged row with the largest `doc_id` per group."""
    duplicates = (
        find_exact_duplicates(documents)
        .filter("NOT kept")
        .select("doc_id", "text_hash")
    )
    retained_docs = null_safe_anti_join(
        documents, duplicates, doc_id=col("doc_id"), text_hash=xxhash64("text")
    )
    return deduplicate_documents(retained_docs, _normalized_text(), among=documents)
