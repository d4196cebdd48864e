"""Arrow batch utilities for text, so that Python code runs once per distinct word instead of once per occurrence."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

Kernel = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 4 * 2**20
MAX_CACHE_BYTES = 48 * 2**20
# Approximate number of bytes of uncached values passed to a kernel per call.
KERNEL_BYTES = 2**19

# UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for the kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def apply_batch_kernel(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    values: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to size-bounded slices of non-null strings or lists, initializing it once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, iter_slices(batch, slice_bytes))

    return arrow_udf(process_batches, return_type)(values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list, or the byte length of each string."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy()


def iter_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `size` bytes or list elements, without splitting any value."""
    slice_ids = lengths_to_offsets(get_value_lengths(values))[:-1] // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (values[start:stop] for start, stop in pairwise([*starts, len(values)]))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of `texts` and their offsets into it."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `data` into binary values at `offsets`, which are measured in elements rather than bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, is_chunk_start: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split the segments delimited by `offsets` into chunks. Return the chunks and each segment's chunk offset."""
    is_boundary = np.append(is_chunk_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_at_offsets(data, boundaries), np.searchsorted(boundaries, offsets)


def build_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat items and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return build_list_array(
        lists.flatten(), lengths_to_offsets(get_value_lengths(lists))[offsets]
    )


class MemoizedKernel:
    """Cache a bytes-to-bytes kernel's result per distinct value, resetting once the cache exceeds `MAX_CACHE_BYTES`.

    Keys and results are stored in Arrow arrays with a sorted hash index, which uses a third of the memory of a `dict`.
    """

    def __init__(self, kernel: Kernel):
        self.kernel = kernel
        self._forget()

    def __call__(self, values: pa.BinaryArray) -> pa.BinaryArray:
        if (
            sum(
                array.nbytes
                for array in (self.known, self.answers, self.hashes, self.places)
            )
            > MAX_CACHE_BYTES
        ):
            self._forget()
        dict_encoded = values.dictionary_encode()
        distinct = dict_encoded.dictionary
        hashes = np.fromiter(
            map(hash, distinct.to_numpy(zero_copy_only=False)), np.int64, len(distinct)
        )
        order = np.argsort(hashes)
        slots = np.searchsorted(self.hashes, hashes[order])
        cache_indices = np.empty(len(distinct), np.int32)
        cache_indices[order] = self.places[slots]

        is_miss = (
            pc.not_equal(self.known.take(cache_indices), distinct)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        misses = distinct.filter(is_miss)
        is_miss_sorted = is_miss[order]
        cache_indices[is_miss] = len(self.known) + np.arange(len(misses))
        self.hashes = np.insert(
            self.hashes, slots[is_miss_sorted], hashes[order[is_miss_sorted]]
        )
        self.places = np.insert(
            self.places, slots[is_miss_sorted], cache_indices[order[is_miss_sorted]]
        )
        self.known = pa.concat_arrays([self.known, misses])
        self.answers = pa.concat_arrays(
            [self.answers, *map(self.kernel, iter_slices(misses, KERNEL_BYTES))]
        )
        return self.answers.take(cache_indices).take(dict_encoded.indices)

    def _forget(self) -> None:
        """Reset the cache to one sentinel that matches no value and has the maximum hash, keeping lookups in bounds."""
        self.known = self.answers = pa.nulls(1, pa.binary())
        self.hashes, self.places = np.array([2**63 - 1]), np.zeros(1, np.int32)


def before_spaces(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that precede a non-whitespace character."""
    is_boundary = data == ord(" ")
    is_boundary[:-1] &= byte_membership_mask(data, _NON_SPACE_LEAD_BYTES)[1:]
    return is_boundary


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a mask of the bytes in `data` that occur in `members`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(value in members for value in range(256))), bool
    )


def with_word_cache(
    encode: Kernel, find_boundaries: Callable[[np.ndarray], np.ndarray] = before_spaces
) -> Kernel:
    """Add a per-word cache to a text-to-token-ids encoder. The encoder must not carry context across boundaries."""

    def encode_to_bytes(words: pa.BinaryArray) -> pa.BinaryArray:
        ids = encode(words)
        return split_at_offsets(
            ids.flatten().to_numpy(), lengths_to_offsets(get_value_lengths(ids))
        )

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        words, word_offsets = split_into_chunks(data, offsets, find_boundaries(data))
        ids, id_offsets = get_bytes_and_offsets(cached_encode(words))
        return build_list_array(ids.view(np.int32), id_offsets[word_offsets] // 4)

    cached_encode = MemoizedKernel(encode_to_bytes)
    return encode_texts


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. `codes` indexes `distinct`, and `counts` is the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = token_lists.flatten().dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        is_word = (get_value_lengths(dict_encoded.dictionary) > 0)[codes]
        counts = np.diff(
            lengths_to_offsets(is_word)[
                lengths_to_offsets(get_value_lengths(token_lists))
            ]
        )
        return cls(dict_encoded.dictionary, codes[is_word], counts)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
