"""A k-nearest-neighbours quality classifier based on latent semantic analysis (LSA).

Texts are converted to TF-IDF vectors and reduced to a few dimensions by a truncated SVD fitted on the labelled
examples (Deerwester et al., "Indexing by Latent Semantic Analysis", 1990). The training vectors are broadcast, and
each document's exact cosine similarity to all of them is computed in blocks, so scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct, xxhash64

from quoteloom.llm.batches import Kernel, Words, apply_batch_kernel, sanitize_text
from quoteloom.llm.rows import sample_labelled_texts
from quoteloom.llm.terms import Bags, Terms, bag_of_terms, compute_document_frequencies

BLOCK_ROWS = 256
NEUTRAL_SCORE = 0.5
# Quality depends more on writing style than on language or topic, so word shapes are weighted higher than words.
FORM_WEIGHT = 4


def _extract_terms(texts: pa.Array) -> Terms:
    """Extract three terms per word: the lowercased word, its shape, and whether it repeats the previous word.

    Only the first kind contains no space, so words can't collide with the other features.
    """
    words = Words.of(texts)
    case = pc.if_else(pc.utf8_is_upper(words.distinct), "upper", "plain")
    shapes = pc.binary_join_element_wise(
        case, pc.replace_substring_regex(words.distinct, r"[\pL\pM\pN]+", "w"), " "
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    views = [
        (pc.utf8_lower(words.distinct), words.codes),
        (shapes, words.codes),
        (pa.array(["other word", "same word"]), is_repeat.astype(np.int8)),
    ]
    return Terms(words, views)


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12)
    )


def _tf_idf(bags: Bags, idf: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors for a range of texts. Square-root TF dampens counts at any text length."""
    entries = slice(*np.searchsorted(bags.rows, [start, stop]))
    matrix = np.zeros((len(bags.lengths[start:stop]), len(idf)), np.float32)
    matrix[bags.rows[entries] - start, bags.columns[entries]] = (
        np.sqrt(bags.counts[entries]) * idf[bags.columns[entries]]
    )
    return _l2_normalize_rows(matrix)


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection, with the L2-normalized `vectors` and the `labels` of the training examples."""

    vocabulary: pa.Array
    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int) -> pa.Array:
        """Score each text by a similarity-weighted vote of its nearest training examples."""
        scores = np.full(
            len(texts),
            self.labels.mean() if len(self.labels) else NEUTRAL_SCORE,
            np.float64,
        )
        if not self.vectors.size:
            return pa.array(scores)
        bags = _extract_terms(texts).count(self.vocabulary)
        kth = -min(neighbours, len(self.labels))
        for start in range(0, len(texts), BLOCK_ROWS):
            similarities = (
                _l2_normalize_rows(
                    _tf_idf(bags, self.idf, start, start + BLOCK_ROWS) @ self.axes
                )
                @ self.vectors.T
            )
            min_similarity = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]], np.float32(1e-6)
            )
            rows, neighbour_indices = np.nonzero(similarities >= min_similarity)
            weights = similarities[rows, neighbour_indices]
            total_weight = np.bincount(rows, weights, len(similarities))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + BLOCK_ROWS],
                where=total_weight > 0,
            )
        return pa.array(scores)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_terms: int = 1024,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the model on the documents that `labels(doc_id, label)` marks as high (1) or low (0) quality.

    Samples at most `max_examples` documents and keeps the `max_terms` terms with the highest document frequency.
    These limits bound the model size, 2 MB by default. See `sample_labelled_texts` for invalid or conflicting labels.
    """
    examples = sample_labelled_texts(documents, labels, max_examples)
    top_terms = (
        compute_document_frequencies(examples, _extract_terms)
        .orderBy(desc("texts"), "term")
        .limit(max_terms)
        .collect()
    )
    vocabulary = [row.term for row in top_terms]
    bag = bag_of_terms(col("text"), _extract_terms, vocabulary)
    table = examples.select(
        xxhash64("text", "label").alias("order"), "label", bag.alias("bag")
    ).toArrow()
    table = table.sort_by("order")

    idf = 1 + np.log(
        (1 + len(table)) / (1 + np.array([row.texts for row in top_terms], np.float32))
    )
    idf[[" " in term for term in vocabulary]] *= FORM_WEIGHT
    matrix = _tf_idf(Bags.from_arrow(table["bag"]), idf, 0, len(table))
    eigenvalues, axes = np.linalg.eigh((matrix.T @ matrix).astype(np.float64))
    axes = axes[:, eigenvalues > 1e-4][:, -dimensions:].astype(np.float32)
    vectors = _l2_normalize_rows(matrix @ axes)
    return QualityModel(
        pa.array(vocabulary, pa.string()), idf, axes, vectors, table["label"].to_numpy()
    )


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 5
) -> DataFrame:
    """Add a `score` column in [0, 1]: the fraction of positive nearest neighbours, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. A text with no similar example, such as an empty one, gets
    the mean training label, or 0.5 if the model has no examples. Duplicate rows get the same score.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def make_kernel() -> Kernel:
        local_model = QualityModel(**broadcast_model.value)
        return lambda texts: local_model.scores(texts, neighbours)

    return documents.withColumn(
        "score", apply_batch_kernel(make_kernel, "double", sanitize_text())
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = NEUTRAL_SCORE
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    packed = documents.select("text", struct("*").alias("row"))
    return (
        score_quality(packed, model).filter(col("score") >= threshold).select("row.*")
    )
