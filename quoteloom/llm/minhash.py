"""Shingling, MinHash signatures, and near-duplicate matching within a bounded tile of documents."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quoteloom.llm.batches import (
    Words,
    get_value_lengths,
    build_list_array,
    lengths_to_offsets,
)
from quoteloom.llm.hashing import mix64

# Number of shingles hashed per chunk, sized to fit in the CPU cache.
RUN_SHINGLES = 2**16
# Reject a pair by signature only if its agreement is this many standard deviations below that of a true match.
SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent`.

    Texts are ASCII-lowercased and tokenized on ASCII whitespace. A text shorter than the shingle size yields a single
    shingle. Shingles are compared by their 64-bit hashes. A pair with similarity `s` shares no band with probability
    `(1 - s ** band_rows) ** bands`: by default 3 in a million at exactly 0.8, and 2 in a billion at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )
        if (1 - (self.percent / 100) ** self.band_rows) ** self.bands > 0.001:
            raise ValueError(
                "these bands would miss links at this similarity; use more or shorter ones"
            )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each non-null text, in a canonical order."""
        words = Words.of(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
        padding = self.shingle_words - 1
        offsets = lengths_to_offsets(words.counts + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.rows] = word_hashes[
            words.codes
        ]
        hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])
        counts = np.maximum(words.counts - padding, words.counts > 0)
        sets = [
            _sorted_unique(hashes[start : start + count])
            for start, count in zip(offsets, counts)
        ]
        return build_list_array(
            np.concatenate([hashes[:0], *sets]).view(np.int64),
            lengths_to_offsets([*map(len, sets)]),
        )

    def signatures(self, sets: pa.ListArray) -> np.ndarray:
        """Return one signature per set: a one-byte hash of its minimum under each function `a * x + b mod 2**32`.

        Different minima collide with probability 1/256, which can add candidates but never removes any.
        """
        seeds = mix64(np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> 32).astype(np.uint32)
        shingles = sets.flatten().to_numpy().astype(np.uint32)
        set_indices = np.repeat(
            np.arange(len(sets), dtype=np.int32), get_value_lengths(sets)
        )
        minima = np.full((len(seeds), len(sets)), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), RUN_SHINGLES):
            chunk = shingles[start : start + RUN_SHINGLES]
            chunk_sets, offsets = np.unique(
                set_indices[start : start + RUN_SHINGLES], return_index=True
            )
            for hash_start in range(
                0, len(seeds), hashes_per_batch := RUN_SHINGLES // len(chunk)
            ):
                hash_slice = slice(hash_start, hash_start + hashes_per_batch)
                hashed = multipliers[hash_slice, None] * chunk
                hashed += increments[hash_slice, None]
                minima[hash_slice, chunk_sets] = np.minimum(
                    minima[hash_slice, chunk_sets],
                    np.minimum.reduceat(hashed, offsets, 1),
                )
        return np.ascontiguousarray(mix64(minima.T.astype(np.uint64)).astype(np.int8))

    def link(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Return the smallest label in each text's connected component. Matches and equal labels connect texts.

        Pairs that share a band are candidates. Unless already connected, they are verified first by signature
        agreement and then by the exact Jaccard similarity of their shingle sets.
        """
        sets = self.shingle_sets(texts)
        signatures = self.signatures(sets)
        sizes = get_value_lengths(sets).astype(np.int64)
        labels = labels.copy()
        banded = signatures.reshape(len(sets), self.bands, self.band_rows)
        band_hashes = banded.astype(np.int64) @ 257 ** np.arange(self.band_rows)
        encoded = sets.flatten().dictionary_encode()
        shingle_ids = build_list_array(encoded.indices, lengths_to_offsets(sizes))
        last_seen_in = np.zeros(len(encoded.dictionary), np.int32)
        threshold = self.percent / 100
        num_hashes = signatures.shape[1]
        min_agreement = threshold * num_hashes - SIGNATURE_MARGIN * math.sqrt(
            threshold * (1 - threshold) * num_hashes
        )

        for i in range(1, len(sets)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            candidates = candidates[
                (band_hashes[candidates] == band_hashes[i]).any(axis=1)
            ]
            candidates = candidates[
                (signatures[candidates] == signatures[i]).sum(axis=1) >= min_agreement
            ]
            candidates = candidates[sizes[candidates] > 0]
            if not len(candidates):
                continue
            last_seen_in[shingle_ids[i].values.to_numpy()] = i
            is_common = (
                last_seen_in[shingle_ids.take(candidates).flatten().to_numpy()] == i
            )
            overlap = np.add.reduceat(
                is_common, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * overlap >= self.percent * (sizes[i] + sizes[candidates] - overlap)
            ]
            labels_to_merge = labels[[i, *matches]]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def compute_set_digests(sets: pa.ListArray) -> pa.Array:
    """Return a 128-bit digest of each set."""
    items = sets.flatten().to_numpy()
    spans = pairwise(lengths_to_offsets(get_value_lengths(sets)))
    return pa.array(
        [xxhash.xxh3_128_digest(items[start:stop]) for start, stop in spans],
        pa.binary(),
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
