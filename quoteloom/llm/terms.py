"""Bag-of-terms features for the text classifiers."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import (
    SLICE_BYTES,
    Words,
    apply_batch_kernel,
    get_value_lengths,
    build_list_array,
    iter_slices,
)


@dataclass(frozen=True)
class Bags:
    """A sparse document-term matrix in coordinate (COO) format, with each text's word count in `lengths`."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    SCHEMA = "struct<columns: array<int>, counts: array<int>, length: long>"

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow array with one `SCHEMA` struct per text."""
        offsets = np.searchsorted(self.rows, np.arange(len(self.lengths) + 1))
        list_arrays = [
            build_list_array(values.astype(np.int32), offsets)
            for values in (self.columns, self.counts)
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, pa.array(self.lengths)], ["columns", "counts", "length"]
        )

    @classmethod
    def from_arrow(cls, bags: pa.ChunkedArray) -> "Bags":
        """Rebuild the matrix from the structs produced by `to_arrow`."""
        columns, counts, lengths = bags.combine_chunks().flatten()
        rows = np.repeat(np.arange(len(bags)), get_value_lengths(columns))
        return cls(
            rows,
            columns.flatten().to_numpy(),
            counts.flatten().to_numpy(),
            lengths.to_numpy(),
        )


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded word features. Each view pairs a term array (null for no term) with per-word indices."""

    words: Words
    views: Sequence[tuple[pa.Array, np.ndarray]]

    def distinct(self) -> pa.Array:
        """Return the distinct non-null terms across all views."""
        return pa.concat_arrays([terms for terms, _ in self.views]).drop_null().unique()

    def count(self, vocabulary: pa.Array) -> Bags:
        """Count the occurrences of each `vocabulary` term in each text."""
        rows = self.words.rows
        num_columns = max(len(vocabulary), 1)
        flat_indices = []
        for terms, codes in self.views:
            columns = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[codes]
            in_vocabulary = np.flatnonzero(columns >= 0)
            flat_indices.append(
                rows[in_vocabulary] * num_columns + columns[in_vocabulary]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return Bags(*np.divmod(flat_indices, num_columns), counts, self.words.counts)


Analyzer = Callable[[pa.Array], Terms]


def bag_of_terms(text: Column, analyzer: Analyzer, vocabulary: Sequence[str]) -> Column:
    """Count the `vocabulary` terms in a non-null text column, returning a `Bags.SCHEMA` struct."""
    terms = pa.array(vocabulary, pa.string())
    return apply_batch_kernel(
        lambda: lambda texts: analyzer(texts).count(terms).to_arrow(), Bags.SCHEMA, text
    )


def compute_document_frequencies(examples: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return per-term document frequencies in `examples(text, label)`: overall (`texts`) and label 1 (`positives`)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["label"], label)), SLICE_BYTES
                ):
                    terms = analyzer(texts)
                    vocabulary = terms.distinct()
                    doc_counts = np.bincount(
                        terms.count(vocabulary).columns, minlength=len(vocabulary)
                    )
                    yield pa.record_batch(
                        {
                            "term": vocabulary,
                            "texts": doc_counts,
                            "positives": doc_counts * label,
                        }
                    )

    partial_counts = examples.mapInArrow(
        count_terms, "term string, texts long, positives long"
    ).filter("texts > 0")
    return partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("positives").alias("positives")
    )
