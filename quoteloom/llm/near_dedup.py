"""Near-duplicate detection using MinHash LSH banding, verification, and connected components.

Documents that share a signature band hash to the same *bucket*. A skewed bucket may hold a third of the corpus, so
the algorithm covers every candidate pair without materializing the pairs:

1. Documents with identical shingle sets are linked to one representative, and only that one is processed further.
2. Each document is assigned a *pivot*: the most central document in its buckets. Each pivot's group is split into
   bounded *tiles*, each with a copy of the pivot, and a tile emits one edge per connected document. This is linear
   for a near-duplicate cluster of any size, and resolves nearly every bucket.
3. A bucket is unresolved if it spans multiple tiles and still contains multiple components. A document that shares
   too few shingles with all other components combined cannot match any of them. This exact bound prunes documents
   that only share a passage.
4. The remaining documents are split into blocks, and each pair of blocks that shares an unresolved bucket forms a
   tile. Blocks that are already connected through their pivot are not compared with each other.

Alternating large-star and small-star steps then compute the connected components from the edges.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quoteloom.llm.batches import (
    apply_batch_kernel,
    get_value_lengths,
    build_list_array,
    sanitize_text,
)
from quoteloom.llm.minhash import MinHash, compute_set_digests
from quoteloom.llm.overlap import count_cross_label_shingles
from quoteloom.llm.rows import (
    checkpoint_and_coalesce,
    null_safe_anti_join,
    deduplicate_documents,
)
from quoteloom.llm.star_contraction import find_component_roots
from quoteloom.operators.joins import broadcast_if_small, prepare_for_skew_join

# Target number of documents per block. A long document counts once per `SHINGLES_PER_PLACE` shingles. At this size,
# shuffling a document to a tile costs about as much as comparing it within the tile.
BLOCK_PLACES = 256
SHINGLES_PER_PLACE = 4096
# Members of buckets up to this size are co-located when their pivot's group is split into blocks.
SMALL_BUCKET = 16
# Components that exceed this fraction of a tile in multiple tiles are compared against a secondary pivot, for up to
# this many passes. Documents that remain unconnected still get a full comparison afterwards.
RIVAL_SHARE = 1 / 8
RIVAL_PASSES = 3


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_places: int = BLOCK_PLACES
) -> DataFrame:
    """Cluster near-duplicate documents, returning one `(doc_id, n_shingles, component_id, kept)` row per input row.

    `component_id` is the smallest id in the connected component, and the document with that id is kept. Rows with no
    words or a null id never match and are always kept. Rows with the same id are treated as one document, with the
    matches of all its texts. `block_places` affects only performance.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sketches = checkpoint_and_coalesce(_compute_sketches(texts, minhash))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id")
    )
    with_representative = checkpoint_and_coalesce(
        valid_sketches.join(prepare_for_skew_join(representatives), "digest").drop(
            "digest"
        )
    )
    exact_match_edges = with_representative.select(
        "doc_id", col("first_id").alias("label")
    )

    members = checkpoint_and_coalesce(
        _find_lsh_bucket_members(
            with_representative.where("doc_id = first_id"), minhash
        )
    )
    block_assignments = _assign_blocks(
        _assign_pivots(members), "pivot", "anchor", block_places
    )
    pivot_assignments = checkpoint_and_coalesce(
        block_assignments.select(
            "doc_id", xxhash64("pivot", "block").alias("home"), "pivot"
        )
    )
    candidate_ids = broadcast_if_small(pivot_assignments.select("doc_id"))
    candidates = checkpoint_and_coalesce(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    )
    components = _assign_secondary_pivots(
        checkpoint_and_coalesce(
            _label_local_components(pivot_assignments, candidates, minhash)
        ),
        candidates,
        minhash,
        block_places,
    )
    edges = exact_match_edges.union(components.select("doc_id", "label"))

    unresolved_members = checkpoint_and_coalesce(
        _filter_unresolved_buckets(
            checkpoint_and_coalesce(members.join(components, "doc_id"))
        )
    )
    if not unresolved_members.isEmpty():
        unresolved_members = checkpoint_and_coalesce(
            _filter_by_min_overlap(unresolved_members, candidates, minhash)
        )
        relabelled = _link_tiles(
            _assign_comparison_tiles(unresolved_members, block_places),
            candidates,
            minhash,
        )
        edges = edges.union(relabelled.select("doc_id", "label"))

    roots = find_component_roots(edges.toDF("node", "other")).toDF("doc_id", "root")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unmodified, with repeated rows deduplicated."""
    duplicates = find_near_duplicates(documents, minhash).where("NOT kept")
    return deduplicate_documents(
        null_safe_anti_join(documents, duplicates, doc_id=col("doc_id")),
        col("text"),
        among=documents,
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.StructArray:
        sets = minhash.shingle_sets(batch)
        signatures = minhash.signatures(sets)
        signature_array = build_list_array(
            signatures.ravel(), np.arange(len(sets) + 1) * signatures.shape[1]
        )
        fields = [
            pa.array(get_value_lengths(sets), pa.int64()),
            compute_set_digests(sets),
            signature_array,
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "signature"])

    schema = "struct<n_shingles: long, digest: binary, signature: array<tinyint>>"
    sketches = texts.select(
        "doc_id",
        apply_batch_kernel(lambda: sketch_batch, schema, col("text")).alias("sketch"),
    )
    return sketches.select("doc_id", "sketch.*")


def _find_lsh_bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per document and non-singleton bucket, with the bucket's `size` and `first_id`."""

    def hash_band(band: Column) -> Column:
        return xxhash64(
            band, F.slice("signature", band * minhash.band_rows + 1, minhash.band_rows)
        )

    buckets = transform(sequence(lit(0), lit(minhash.bands - 1)), hash_band)
    members = sketches.select(explode(buckets).alias("bucket"), "doc_id", "n_shingles")
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("first_id")
    )
    return members.join(prepare_for_skew_join(bucket_stats.where("size > 1")), "bucket")


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Assign each document a `pivot`, and an `anchor` key that it shares with its closest duplicates.

    The original of many edited copies appears in all of their large buckets. Ranking by centrality (the total size of
    a document's buckets) therefore selects a single pivot for the whole cluster that is similar to most of its members.
    """
    # Window partitions are bounded: a document has at most one row per band.
    centrality = struct(F.sum("size").over(Window.partitionBy("doc_id")), "doc_id")
    bucket_pivots = (
        members.withColumn("leader", centrality)
        .groupBy("bucket")
        .agg(F.max("leader").alias("leader"))
    )
    anchor = when(col("size") <= SMALL_BUCKET, col("first_id")).otherwise(col("doc_id"))
    by_document = members.join(prepare_for_skew_join(bucket_pivots), "bucket").groupBy(
        "doc_id"
    )
    return by_document.agg(
        F.max("leader")["doc_id"].alias("pivot"),
        F.min(anchor).alias("anchor"),
        F.max("n_shingles").alias("n_shingles"),
    )


def _assign_blocks(
    documents: DataFrame, group_col: str, spread_by: str, block_places: int
) -> DataFrame:
    """Hash-partition each group on `spread_by`, adding its block count (`blocks`) and each document's `block` index."""
    documents = checkpoint_and_coalesce(documents)
    weighted_size = F.sum(ceil(col("n_shingles") / SHINGLES_PER_PLACE))
    block_counts = documents.groupBy(group_col).agg(
        ceil(weighted_size / block_places).alias("blocks")
    )
    return documents.join(prepare_for_skew_join(block_counts), group_col).withColumn(
        "block", pmod(xxhash64(spread_by), "blocks")
    )


def _label_local_components(
    pivot_assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add a component `label` to `pivot_assignments(doc_id, home, pivot)`, computed per `(home, pivot)` tile.

    Each tile includes its pivot. The label is the id of a document in the same component, preferably the pivot.
    """
    tile = struct("home", "pivot").alias("tile")
    doc_and_pivot_ids = explode(array("doc_id", "pivot")).alias("doc_id")
    tile_docs = pivot_assignments.select(
        tile, doc_and_pivot_ids, col("doc_id").alias("member")
    ).groupBy("tile", "doc_id")
    tile_docs = tile_docs.agg(
        bool_or(col("doc_id") == col("member")).alias("is_member")
    )
    initial_labels = tile_docs.withColumns(
        {"label": col("doc_id"), "leads": col("doc_id") == col("tile.pivot")}
    )
    return (
        _link_tiles(initial_labels, texts, minhash)
        .where("is_member")
        .select("doc_id", "tile.*", "label")
    )


def _assign_secondary_pivots(
    components: DataFrame, texts: DataFrame, minhash: MinHash, block_places: int
) -> DataFrame:
    """Assign a new pivot to a second large cluster in a pivot's group that was split into one component per tile."""
    for _ in range(RIVAL_PASSES):
        large_components = (
            components.where("label <> pivot").groupBy("pivot", "label").count()
        )
        large_components = checkpoint_and_coalesce(
            large_components.where(col("count") > max(block_places * RIVAL_SHARE, 1))
        )
        largest_component = F.max(struct("count", "label"))["label"].alias("rival")
        secondary_pivots = (
            large_components.groupBy("pivot")
            .agg(largest_component, count("*").alias("parts"))
            .where("parts > 1")
        )
        if secondary_pivots.isEmpty():
            break
        joined = checkpoint_and_coalesce(
            components.join(
                large_components.join(prepare_for_skew_join(secondary_pivots), "pivot"),
                ["pivot", "label"],
                "left",
            )
        )
        reassigned = _label_local_components(
            joined.where("rival IS NOT NULL").withColumn("pivot", col("rival")),
            texts,
            minhash,
        )
        components = checkpoint_and_coalesce(
            joined.where("rival IS NULL").select(*components.columns).union(reassigned)
        )
    return components


def _link_tiles(seats: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Relabel the tile assignments `seats(tile, doc_id, label, leads)` by connected component within each tile.

    Each component takes the label of a row where `leads` is true, if it has one.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, docs in groupby(rows, itemgetter("tile")):
            docs, first_index_by_label = (
                sorted(docs, key=lambda doc: (not doc["leads"], doc["label"])),
                {},
            )
            label_indices = np.array(
                [
                    first_index_by_label.setdefault(doc["label"], i)
                    for i, doc in enumerate(docs)
                ]
            )
            roots = minhash.link(pa.array([doc["text"] for doc in docs]), label_indices)
            relabelled = {
                doc["doc_id"]: doc | {"label": docs[root]["label"]}
                for doc, root in zip(docs, roots)
            }
            yield pa.RecordBatch.from_pylist(list(relabelled.values()), schema)

    schema = to_arrow_schema(seats.schema)
    return (
        seats.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_partition, seats.schema)
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of unresolved buckets, with each bucket's minimum shingle count as `smallest`."""
    is_unresolved = (F.min("home") < F.max("home")) & (F.min("label") < F.max("label"))
    buckets = members.groupBy("bucket").agg(
        is_unresolved.alias("is_open"), F.min("n_shingles").alias("smallest")
    )
    return members.join(
        prepare_for_skew_join(buckets.where("is_open").drop("is_open")), "bucket"
    )


def _filter_by_min_overlap(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members that share enough shingles with all other components combined for a match to be possible."""
    labelled = members.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.max("n_shingles").alias("n_shingles")
    )
    labelled = checkpoint_and_coalesce(labelled.join(texts, "doc_id"))
    total_shingles = labelled.agg(F.sum("n_shingles")).first()[0]
    with_overlap = members.join(
        count_cross_label_shingles(labelled, minhash.shingle_sets, total_shingles),
        "doc_id",
    )
    min_union_size = col("n_shingles") + greatest(
        col("smallest") - col("common"), lit(0)
    )
    return with_overlap.where(100 * col("common") >= minhash.percent * min_union_size)


def _assign_comparison_tiles(members: DataFrame, block_places: int) -> DataFrame:
    """Assign each document to one tile per block of each subgroup that it shares a bucket with.

    A subgroup (the `camp` column) holds either the documents connected to their pivot or the rest of that pivot's group.
    """
    subgroup = struct(
        "pivot", (col("label") == col("pivot")).alias("is_connected")
    ).alias("camp")
    documents = members.groupBy("doc_id", "label", subgroup).agg(
        F.max("n_shingles").alias("n_shingles")
    )
    block_assignments = _assign_blocks(documents, "camp", "doc_id", block_places)
    member_blocks = checkpoint_and_coalesce(
        members.select("bucket", "doc_id").join(block_assignments, "doc_id")
    )
    bucket_subgroups = member_blocks.select(
        "bucket", col("camp").alias("other_camp"), col("blocks").alias("other_blocks")
    )
    comparisons = (
        member_blocks.join(bucket_subgroups.distinct(), "bucket")
        .where("camp <> other_camp OR NOT camp.is_connected")
        .drop("bucket")
        .distinct()
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
    )
    block_pair = sort_array(
        array(xxhash64("camp", "block"), xxhash64("other_camp", "other_block"))
    )
    is_connected_to_pivot = col("camp.is_connected").alias("leads")
    return comparisons.select(
        xxhash64(block_pair).alias("tile"), "doc_id", "label", is_connected_to_pivot
    )
