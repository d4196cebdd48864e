"""Count each text's shingles that also occur under a different label, without exploding to one row per shingle.

Texts are hashed into bounded *partitions* (the `lot` column). Each partition deduplicates its shingles before sending
them to a *shard* selected by hash, so even a shingle found in most texts does not become a hot key. Each shard then
returns to each partition the shingles from that partition that occur under multiple labels.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from quoteloom.llm.batches import (
    SLICE_BYTES,
    get_value_lengths,
    build_list_array,
    lengths_to_offsets,
    iter_slices,
)
from quoteloom.session import get_parallelism

SHINGLES_PER_BUCKET = 2**20


def count_cross_label_shingles(
    texts: DataFrame,
    shingle_fn: Callable[[pa.Array], pa.ListArray],
    total_shingles: int,
) -> DataFrame:
    """Count the shingles that each row of `texts(doc_id, label, text)` has in `common` with other labels."""
    num_partitions = max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET),
        get_parallelism(texts.sparkSession),
    )

    def compute_shingle_sets(partition: pa.Table) -> pa.ListArray:
        return pa.concat_arrays(
            [
                *map(
                    shingle_fn,
                    iter_slices(partition["text"].combine_chunks(), SLICE_BYTES),
                )
            ]
        )

    def shard_shingles(partition: pa.Table) -> pa.Table:
        sets = compute_shingle_sets(partition)
        labels = partition["label"].to_numpy().repeat(get_value_lengths(sets))
        shingles, first_indices, is_multi_label = _summarize_distinct_shingles(
            sets.flatten().to_numpy(), labels
        )
        order = np.argsort(shingles % num_partitions)
        shards, starts = np.unique(shingles[order] % num_partitions, return_index=True)
        fields = {
            "shingles": shingles,
            "labels": labels[first_indices],
            "is_mixed": is_multi_label,
        }
        columns = {
            name: build_list_array(values[order], np.append(starts, len(order)))
            for name, values in fields.items()
        }
        return pa.table(
            {
                "shard": shards,
                "lot": pa.repeat(partition["lot"][0], len(shards)),
                **columns,
            }
        )

    def find_common_shingles(shard: pa.Table) -> pa.Table:
        columns = [
            shard[name].combine_chunks() for name in ("shingles", "labels", "is_mixed")
        ]
        shingles, labels, is_locally_multi_label = (
            values.flatten().to_numpy(zero_copy_only=False) for values in columns
        )
        distinct, _, is_multi_label = _summarize_distinct_shingles(shingles, labels)
        is_common = np.isin(
            shingles,
            np.concatenate(
                [distinct[is_multi_label], shingles[is_locally_multi_label]]
            ),
        )
        offsets = lengths_to_offsets(is_common)[
            lengths_to_offsets(get_value_lengths(columns[0]))
        ]
        return pa.table(
            {
                "lot": shard["lot"],
                "shingles": build_list_array(shingles[is_common], offsets),
            }
        )

    def count_common_shingles(partition: pa.Table, matches: pa.Table) -> pa.Table:
        sets = compute_shingle_sets(partition)
        is_common = np.isin(
            sets.flatten().to_numpy(),
            matches["shingles"].combine_chunks().flatten().to_numpy(),
        )
        counts = np.diff(
            lengths_to_offsets(is_common)[lengths_to_offsets(get_value_lengths(sets))]
        )
        return pa.table({"doc_id": partition["doc_id"], "common": counts})

    partitioned = texts.withColumn("lot", pmod(xxhash64("doc_id"), lit(num_partitions)))
    shard_schema = "shard long, lot long, shingles array<long>, labels array<long>, is_mixed array<boolean>"
    sharded = partitioned.groupBy("lot").applyInArrow(shard_shingles, shard_schema)
    common_shingles = sharded.groupBy("shard").applyInArrow(
        find_common_shingles, "lot long, shingles array<long>"
    )
    cogrouped = (
        partitioned.toDF(*partitioned.columns)
        .groupBy("lot")
        .cogroup(common_shingles.groupBy("lot"))
    )
    return cogrouped.applyInArrow(count_common_shingles, "doc_id long, common long")


def _summarize_distinct_shingles(
    shingles: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, the first index of each, and whether each occurs under multiple labels."""
    distinct, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    return (
        distinct,
        first_indices,
        np.bincount(inverse, labels != labels[first_indices][inverse], len(distinct))
        > 0,
    )
