"""Queries that run each corpus operator with its production settings, as functions of `(spark, folder)`.

`folder` contains the tables `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`. Vocabularies
are read from `tokenizer_folder`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
)

from quoteloom.llm.batches import (
    apply_batch_kernel,
    get_value_lengths,
    lengths_to_offsets,
)
from quoteloom.llm.byte_bpe import Ranks, encode_and_decode, read_ranks
from quoteloom.llm.decontamination import find_leaks
from quoteloom.llm.exact_dedup import find_exact_duplicates
from quoteloom.llm.main_text import extract_main_text, train_block_classifier
from quoteloom.llm.minhash import MinHash
from quoteloom.llm.near_dedup import find_near_duplicates
from quoteloom.llm.quality import score_quality, train_quality
from quoteloom.llm.sharding import assign_shards
from quoteloom.llm.token_files import TokenFiles
from quoteloom.llm.toxicity import score_toxicity, train_toxicity
from quoteloom.session import new_workspace

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
END_OF_DOCUMENT_ID = 2
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_folder: str | None = None) -> str:
    """Return the path of a vocabulary file."""
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, excluding one of five folds (`held_out`) from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, of=5)
    model = train_toxicity(
        documents, _read_labels(spark, folder, "toxic").filter(~held_out)
    )
    return _with_prediction(score_toxicity(documents, model), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, excluding one of three folds (`held_out`) from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_in_fold(1, of=3)
    model = train_quality(
        documents, _read_labels(spark, folder, "quality").filter(~held_out)
    )
    return _with_prediction(score_quality(documents, model), held_out)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    groups = find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).drop("text_hash")


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balanced by row count and stratified by source."""
    sharded = assign_shards(
        read_table(spark, folder, "documents").select("doc_id", "source", "text"),
        NUM_SHARDS,
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def stored_token_ids(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token ids to Parquet, then read back each document's start offset, token count and checksum."""
    token_files = TokenFiles(spark, new_workspace(spark, "tokens"))
    tokenizer_file = vocabulary_path(WORD_VOCABULARY_FILE, tokenizer_folder)
    token_files.write(
        read_table(spark, folder, "documents"), tokenizer_file, END_OF_DOCUMENT_ID
    )
    checksum = apply_batch_kernel(lambda: _compute_checksums, "long", col("ids"))
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, train_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and the decoded bytes."""
    ranks = read_ranks(vocabulary_path(BYTE_VOCABULARY_FILE, tokenizer_folder))
    return run_bpe_round_trip(read_table(spark, folder, "documents"), ranks).drop("ids")


def run_bpe_round_trip(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode each row's text, returning `(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)` per row."""
    decoded = encode_and_decode(documents.select("doc_id", "text"), ranks)
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_prediction(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _compute_checksums(lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().to_numpy().astype("<i4", copy=False)
    spans = pairwise(lengths_to_offsets(get_value_lengths(lists)))
    return pa.array([zlib.crc32(ids[start:stop]) for start, stop in spans], pa.int64())
