"""Parquet storage for token ids, for training jobs that read selected documents, a token range, or only metadata.

    <path>/tokens/   doc_id, offset, n_tokens, ids, part      in ascending doc_id order, one file per part
    <path>/parts/    part, start, n_tokens, n_documents, first_doc_id, last_doc_id

`ids` is a dictionary- or delta-encoded list column. Row group and page sizes are set explicitly, and the page index
records each page's `doc_id` and `offset` range, so a selective read decodes only the pages it needs. `offset` is
relative to its part, so parts can be written in parallel. `parts` is written last and records their global offsets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from quoteloom.llm.batches import (
    SLICE_BYTES,
    get_value_lengths,
    build_list_array,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)
from quoteloom.llm.tokenizing import build_encoder
from quoteloom.operators.joins import broadcast_if_small

TOKENS_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>, part int"
PARTS_SCHEMA = "part int, start long, n_tokens long, n_documents long, first_doc_id long, last_doc_id long"


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet sizing and encoding settings. Smaller pages and row groups make selective reads cheaper."""

    encoding: str = "dictionary"
    text_bytes_per_part: int = 256 * 2**20
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 512 * 2**10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str | int]:
        """Return the Parquet writer options. The v2 writer uses delta encoding for columns without a dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("the encoding must be 'dictionary' or 'delta'")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def _encode_part(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode, base_offset = None, 0
    for batch in batches:
        encode = encode or build_encoder(definition)
        doc_ids = batch["doc_id"]
        for texts in iter_slices(batch["text"], SLICE_BYTES):
            ids = encode(texts)
            terminated_ids = np.insert(
                ids.flatten().to_numpy(),
                lengths_to_offsets(get_value_lengths(ids))[1:],
                end_id,
            )
            offsets = lengths_to_offsets(get_value_lengths(ids) + 1)
            columns = [
                doc_ids[: len(texts)],
                base_offset + offsets[:-1],
                np.diff(offsets),
                build_list_array(terminated_ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "ids"])
            doc_ids = doc_ids[len(texts) :]
            base_offset = base_offset + offsets[-1]


class TokenFiles:
    """Reads and writes a directory of token ids on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        end_id: int,
        layout: ParquetLayout = ParquetLayout(),
    ) -> None:
        """Tokenize each row's text, append `end_id`, and write the files. The output must not already exist.

        `tokenizer_file` is a `tokenizers` JSON file that only the driver needs to read. A null or empty text
        produces just `end_id`. Null ids sort first, and rows with duplicate ids are all written, ordered by
        text. Columns other than `doc_id` and `text` are ignored.
        """
        options = layout.writer_options()
        encode_part = partial(
            _encode_part, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
        )
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_partitions = max(
            math.ceil(total_bytes / layout.text_bytes_per_part),
            self.spark.sparkContext.defaultParallelism,
        )
        ordered = texts.repartitionByRange(
            num_partitions, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        tokens = ordered.mapInArrow(
            encode_part, TOKENS_SCHEMA.removesuffix(", part int")
        )
        tokens.withColumn("part", spark_partition_id()).write.options(
            **options
        ).parquet(f"{self.path}/tokens")

        part_stats = (
            self._tokens()
            .groupBy("part")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                count("*").alias("n_documents"),
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
            )
        )
        start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        part_stats.withColumn("start", start).write.parquet(f"{self.path}/parts")

    def parts(self) -> DataFrame:
        """Return one metadata row per file, including its global token offset and `doc_id` range."""
        return self.spark.read.schema(PARTS_SCHEMA).parquet(f"{self.path}/parts")

    def documents(self) -> DataFrame:
        """Return `(doc_id, start, n_tokens, ids)` rows, where `start` is the document's global token offset.

        Filters on `doc_id` are pushed down to the page indexes, and the `ids` column is pruned if unused.
        """
        return self._placed(self._tokens())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at global offsets `[start, stop)`, as `(doc_id, start, ids)` rows sliced to that range."""
        overlapping_parts = self.parts().filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        first, last = overlapping_parts.agg(
            *(agg_fn(struct("part", "start")) for agg_fn in (F.min, F.max))
        ).first()
        part, offset = col("part"), col("offset")
        predicate = lit(False)
        if first and start < stop:
            # Use simple comparisons against actual document offsets so the page indexes can skip pages.
            start_candidates = self._tokens().filter(
                (part == first.part) & (offset <= max(start - first.start, 0))
            )
            lower_bound = (part > first.part) | (
                offset >= start_candidates.agg(F.max(offset)).first()[0]
            )
            upper_bound = (part < last.part) | (offset < stop - last.start)
            predicate = part.between(first.part, last.part) & lower_bound & upper_bound
        slice_start = greatest("start", lit(start))
        slice_length = least(lit(stop) - slice_start, "n_tokens")
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return self._placed(self._tokens().filter(predicate)).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        joined = tokens.join(
            broadcast_if_small(self.parts().select("part", "start")), "part"
        )
        return joined.select(
            "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
        )
