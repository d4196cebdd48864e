"""A toxicity classifier trained for counterfactual fairness across identity groups.

Abusive text often names its target, so a naive classifier learns that identity terms are toxic and flags neutral
mentions. Counterfactual logit pairing mitigates this by swapping identity terms in the labelled sentences and
penalising any change in the logit (Garg et al., "Counterfactual Fairness in Text Classification through Robustness",
2019). The model is an elastic-net logistic regression over words and stems. Scoring is one pass without a shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc, greatest, lit, log, xxhash64

from quoteloom.llm.batches import (
    Words,
    apply_batch_kernel,
    get_bytes_and_offsets,
    split_at_offsets,
    sanitize_text,
)
from quoteloom.llm.counterfactuals import IDENTITY_TERMS, swap_identities
from quoteloom.llm.rows import sample_labelled_texts
from quoteloom.llm.terms import Bags, Terms, bag_of_terms, compute_document_frequencies
from quoteloom.session import cached

STEM_LENGTHS = (4, 5, 6, 7)
# Term features are length-normalised in texts with more words than this.
FULL_WEIGHT_WORDS = 200
TRAINING_STEPS = 300

_TYPOGRAPHIC_PUNCTUATION = "«»‹›„“”‚‘’¡¿…–—"
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)


def _extract_terms(texts: pa.Array) -> Terms:
    """Tokenise texts into lowercase words and their prefix stems, such as `stup-`."""
    data, offsets = get_bytes_and_offsets(texts)
    words = Words.of(
        split_at_offsets(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, _TYPOGRAPHIC_PUNCTUATION))
    lengths = pc.utf8_length(normalized)
    variants = [normalized]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "-", ""
        )
        variants.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return Terms(words, [(variant, words.codes) for variant in variants])


@dataclass(frozen=True)
class _Features:
    """A sparse feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def of(cls, bags: Bags, width: int) -> "_Features":
        length_norm = np.sqrt(np.maximum(bags.lengths / FULL_WEIGHT_WORDS, 1))
        return cls(
            bags.rows,
            bags.columns,
            (1 + np.log(bags.counts)) / length_norm[bags.rows],
            len(bags.lengths),
            width,
        )

    def minus(self, other: "_Features") -> "_Features":
        flat_indices = np.concatenate(
            [matrix.rows * self.width + matrix.columns for matrix in (self, other)]
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return _Features(
            *np.divmod(flat_indices[values != 0], self.width),
            values[values != 0],
            self.height,
            self.width,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * residuals[self.rows], self.width)

    def column_squares(self) -> np.ndarray:
        return np.bincount(self.columns, self.values**2, self.width)


@dataclass(frozen=True)
class _Penalties:
    """Penalty strengths: logit pairing (`swaps`), and per-weight L1 (`sizes`) and L2 (`squares`) with the bias last."""

    swaps: float
    sizes: np.ndarray
    squares: np.ndarray


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and bias in log-odds, with the counts of training examples and counterfactual pairs."""

    weights: dict[str, float]
    bias: float
    examples: int
    swaps: int

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        bags = _extract_terms(texts).count(pa.array(list(self.weights), pa.string()))
        weights = np.array(list(self.weights.values()))
        return pa.array(
            _sigmoid(self.bias + _Features.of(bags, len(weights)).times(weights))
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    fairness: float = 5.0,
    sparsity: float = 0.06,
    shrinkage: float = 0.1,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_swaps: int = 50_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a model to the documents that `labels(doc_id, label)` marks as toxic (1) or not (0).

    The objective is the mean logistic loss, plus `fairness` times the mean squared logit difference of counterfactual
    pairs, plus an elastic-net penalty. `sparsity` and `shrinkage` are the L1 and L2 strengths, relative to the summed
    loss. The L2 term spreads weight across co-occurring toxic terms, so each is also detected on its own. Both
    penalties are stronger for terms whose association with toxicity is less significant.

    Training uses at most `max_examples` documents and `max_swaps` counterfactual sentence pairs drawn from them. The
    vocabulary is the identity terms plus the `max_terms` terms most associated with toxicity. See
    `sample_labelled_texts` for how invalid labels are handled. With no examples, every score is 0.5; with a single
    class, every score is biased towards that class.
    """
    examples = sample_labelled_texts(documents, labels, max_examples)
    identity_vocab = _extract_terms(
        pa.array([" ".join(terms) for terms in identity_terms], pa.string())
    ).distinct()
    term_scores = _select_discriminative_terms(examples, max_terms) | dict.fromkeys(
        identity_vocab.to_pylist(), 1.0
    )
    vocabulary = sorted(term_scores)

    def collect_term_counts(df: DataFrame, *text_columns: str) -> pa.Table:
        term_counts = {
            name: bag_of_terms(col(name), _extract_terms, vocabulary)
            for name in text_columns
        }
        return (
            df.withColumn("order", xxhash64("*"))
            .withColumns(term_counts)
            .toArrow()
            .sort_by("order")
        )

    swaps = (
        swap_identities(examples, identity_terms)
        .orderBy(xxhash64("sentence", "swapped"))
        .limit(max_swaps)
    )
    labelled = collect_term_counts(examples, "text")
    pairs = collect_term_counts(swaps, "sentence", "swapped")
    features, original, swapped = (
        _Features.of(Bags.from_arrow(column), len(vocabulary))
        for column in (labelled["text"], pairs["sentence"], pairs["swapped"])
    )
    penalty_factors = np.array([1 / term_scores[term] for term in vocabulary])
    l1 = sparsity * penalty_factors
    l2 = shrinkage * np.maximum(penalty_factors, 1) ** 2
    penalties = _Penalties(fairness, np.append(l1, 0), np.append(l2, 0))
    *weights, bias = _fit(
        features, labelled["label"].to_numpy(), original.minus(swapped), penalties
    ).tolist()
    nonzero_weights = {
        term: weight for term, weight in zip(vocabulary, weights) if weight
    }
    return ToxicityModel(nonzero_weights, bias, len(labelled), len(pairs))


def _select_discriminative_terms(examples: DataFrame, limit: int) -> dict[str, float]:
    """Return up to `limit` terms most associated with toxicity, mapped to their scores.

    A score is a log-likelihood ratio, normalised by the maximum expected by chance for the vocabulary size.
    """
    base_rate = examples.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    num_docs = col("texts")
    num_toxic = col("positives")
    classes = ((num_toxic, base_rate), (num_docs - num_toxic, 1 - base_rate))
    llr = sum(
        count * log(greatest(count, lit(1)) / (num_docs * prior))
        for count, prior in classes
    ).alias("ratio")
    with cached(compute_document_frequencies(examples, _extract_terms)) as terms:
        ranked = (
            terms.filter(num_toxic > num_docs * base_rate)
            .select("term", llr)
            .orderBy(desc("ratio"), "term")
        )
        max_chance_llr = math.log(terms.count() + 2)
        return {
            row.term: row.ratio / max_chance_llr
            for row in ranked.limit(limit).collect()
            if row.ratio > 0
        }


def _fit(
    texts: _Features, labels: np.ndarray, pair_diffs: _Features, penalties: _Penalties
) -> np.ndarray:
    """Fit the weights, with the bias last, by accelerated proximal gradient descent (Beck and Teboulle, 2009)."""
    pair_weight = penalties.swaps * texts.height / max(pair_diffs.height, 1)

    def loss_and_gradient(w: np.ndarray) -> tuple[float, np.ndarray]:
        logits = w[-1] + texts.times(w[:-1])
        deltas = pair_diffs.times(w[:-1])
        l2_gradient = penalties.squares * w
        loss = (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + pair_weight * deltas @ deltas
            + l2_gradient @ w / 2
        )
        residuals = _sigmoid(logits) - labels
        weight_gradient = texts.transposed_times(
            residuals
        ) + pair_diffs.transposed_times(2 * pair_weight * deltas)
        return loss, np.append(weight_gradient, residuals.sum()) + l2_gradient

    curvature = np.append(
        texts.column_squares() / 4 + 2 * pair_weight * pair_diffs.column_squares(),
        texts.height / 4,
    )
    curvature += 1 + penalties.squares
    params = lookahead = np.zeros(texts.width + 1)
    step, momentum_steps = 1.0, 0
    for _ in range(TRAINING_STEPS):
        loss, gradient = loss_and_gradient(lookahead)
        step *= 1.1
        while True:
            target = lookahead - step * gradient / curvature
            update = (
                np.sign(target)
                * np.maximum(np.abs(target) - step * penalties.sizes / curvature, 0)
                - lookahead
            )
            if (
                loss_and_gradient(lookahead + update)[0]
                <= loss + (gradient + curvature * update / (2 * step)) @ update + 1e-9
            ):
                break
            step /= 2
        # Adaptive restart: reset the momentum whenever it opposes the descent direction.
        momentum_steps = (
            momentum_steps + 1
            if (curvature * update) @ (lookahead + update - params) > 0
            else 0
        )
        params, lookahead = lookahead + update, lookahead + update + momentum_steps / (
            momentum_steps + 3
        ) * (lookahead + update - params)
    return params


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability, from 0 to 1, that each row's text is toxic.

    Texts with no known terms, including null or empty ones, are scored by the bias alone. Duplicates score the same.
    """
    return documents.withColumn(
        "score", apply_batch_kernel(lambda: model.scores, "double", sanitize_text())
    )
