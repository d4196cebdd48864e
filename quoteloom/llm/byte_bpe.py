"""Byte-level BPE encoding and decoding, implemented in SQL that DuckDB runs inside each Spark task.

Text is pre-tokenized into words by `SPLIT_PATTERN`, and each word starts as one row per byte. A recursive query joins
these rows with the merge table and merges each word's leftmost lowest-rank pair until no mergeable pair remains.
Decoding uses an ordered aggregation to turn token ids back into bytes. The ids match tiktoken's without special tokens.

Each task sends a distinct word through DuckDB once, and no shuffle is required.
"""

import base64
import string
from collections.abc import Callable, Mapping
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from quoteloom.llm.batches import (
    KERNEL_BYTES,
    SLICE_BYTES,
    Kernel,
    MemoizedKernel,
    apply_batch_kernel,
    before_spaces,
    get_bytes_and_offsets,
    split_into_chunks,
    byte_membership_mask,
    concat_lists,
    get_value_lengths,
    build_list_array,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
    with_word_cache,
)

Ranks = Mapping[bytes, int]

# Pre-tokenization pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One merge per step is quadratic in the length of a word, so longer words are encoded in overlapping windows.
LONG_WORD_BYTES = 256
WINDOW_STRIDE = 48

ASCII_LETTERS = string.ascii_letters.encode()
ASCII_NON_LETTERS = bytes(range(128)).translate(None, ASCII_LETTERS)
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Each row holds a token and the next token. A merge drops the row of the pair's first token and updates the two
# adjacent rows. A word with no mergeable pair is marked `settled` and exits the recursion.
BPE_MERGE_SQL = """
    WITH RECURSIVE state(word, position, token, follower, settled) AS (
        SELECT word, position, token, follower, false FROM single_bytes
        UNION ALL (
            WITH lowest AS (
                SELECT word, min((merged::BIGINT << 32) + position) AS choice
                FROM state JOIN merges USING (token, follower)
                WHERE NOT settled
                GROUP BY word
            ), chosen AS (
                SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS place FROM lowest
            )
            SELECT word,
                   CASE WHEN position > place THEN position - 1 ELSE position END,
                   CASE WHEN position = place + 1 THEN merged ELSE token END,
                   CASE WHEN position = place - 1 THEN merged ELSE follower END,
                   place IS NULL
            FROM state LEFT JOIN chosen USING (word)
            WHERE NOT settled AND position IS DISTINCT FROM place
        )
    )
    SELECT word, token FROM state WHERE settled ORDER BY word, position
"""

# DuckDB can concatenate only text in an aggregate, so the bytes are hex-encoded.
DECODE_TOKENS_SQL = """
    SELECT CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY position)) END AS bytes
    FROM tokens LEFT JOIN vocabulary USING (token)
    GROUP BY word
    ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. A token's rank is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Add an `ids` column of token ids, which is empty for null or empty text. Duplicate rows get the same ids."""
    _validate_ranks(ranks)
    return documents.withColumn(
        "ids", apply_batch_kernel(lambda: Encoder(ranks), "array<int>", sanitize_text())
    )


def decode_ids(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode the `ids` column into a binary `decoded` column.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    ids = coalesce(col("ids").cast("array<int>"), array())
    return encoded.withColumn(
        "decoded",
        apply_batch_kernel(lambda: Decoder(ranks), "binary", ids, SLICE_BYTES // 4),
    )


def encode_and_decode(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Run the equivalent of `encode_texts` then `decode_ids`, without passing the ids through the JVM in between."""

    def create_kernel() -> Kernel:
        encode, decode = Encoder(ranks), Decoder(ranks)
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encode(texts), decode(ids)], ["ids", "decoded"]
        )

    _validate_ranks(ranks)
    round_trip = apply_batch_kernel(
        create_kernel,
        "struct<ids: array<int>, decoded: binary>",
        sanitize_text(),
        SLICE_BYTES // 2,
    )
    return documents.withColumn("ids", round_trip).withColumns(
        {"ids": col("ids.ids"), "decoded": col("ids.decoded")}
    )


def _validate_ranks(ranks: Ranks) -> None:
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")


def _connect(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open a private, single-threaded in-memory database with copies of `tables` and disk spilling disabled."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    for name, table in tables.items():
        connection.register("source", table)
        connection.execute(f"CREATE TABLE {name} AS FROM source")
    return connection


def _find_safe_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where `SPLIT_PATTERN` starts a new word regardless of context."""
    is_boundary = before_spaces(data)
    is_boundary[1:] |= (
        byte_membership_mask(data, ASCII_LETTERS)[:-1]
        & byte_membership_mask(data, ASCII_NON_LETTERS)[1:]
    )
    return is_boundary


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a function that splits text into the matches of `SPLIT_PATTERN`.

    The `regex` module recognizes letters and digits that tiktoken treats as unassigned. Python reports those as
    non-printable, so such texts fall back to the slower tokenizers library, whose character classes match tiktoken's.
    """
    fast_split = regex.compile(SPLIT_PATTERN).findall
    exact_split = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str

    def split(text: str) -> list[str]:
        if text.isascii() or text.strip().isprintable():
            return fast_split(text)
        return [word for word, _ in exact_split(text)]

    return split


class Encoder:
    """Encode an array of texts into an array of token id lists."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.split = _build_pretokenizer()
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        candidate_merges = (
            (token[:i], token[i:], token)
            for token in ranks
            for i in range(1, len(token))
        )
        merges = [
            [ranks[part] for part in parts]
            for parts in candidate_merges
            if parts[0] in ranks and parts[1] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        self.database = _connect(
            merges=pa.table(list(columns), ["token", "follower", "merged"])
        )
        self.by_words = with_word_cache(self._encode, _find_safe_word_boundaries)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self.by_words(texts)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pa.array(
            map(self.split, texts.cast(pa.string()).to_pylist()), pa.list_(pa.string())
        )
        dict_encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        words = dict_encoded.dictionary.to_pylist()
        # A word in the vocabulary maps directly to its id, whether or not merges would produce it.
        resolved_ids = {
            i: [self.ranks[word]] for i, word in enumerate(words) if word in self.ranks
        }
        for i in np.flatnonzero(
            get_value_lengths(dict_encoded.dictionary) > LONG_WORD_BYTES
        ):
            resolved_ids.setdefault(i, self._merge_long(words[i]))
        pending_indices = np.delete(np.arange(len(words)), list(resolved_ids))
        ids = pa.concat_arrays(
            [
                pa.array(resolved_ids.values(), TOKEN_IDS_TYPE),
                self._merge(dict_encoded.dictionary.take(pending_indices)),
            ]
        )
        result_indices = np.argsort(
            np.concatenate([np.fromiter(resolved_ids, np.int64), pending_indices])
        )
        return concat_lists(
            ids.take(result_indices[dict_encoded.indices.to_numpy()]),
            lengths_to_offsets(get_value_lengths(word_lists)),
        )

    def _merge(self, words: pa.BinaryArray) -> pa.ListArray:
        return pa.concat_arrays(
            [
                pa.array([], TOKEN_IDS_TYPE),
                *map(self._run_query, iter_slices(words, KERNEL_BYTES)),
            ]
        )

    def _run_query(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        positions = np.arange(len(data), dtype=np.int32) - offsets[word_indices]
        token_ids = self.byte_ids[data]
        next_token_ids = pa.array(
            np.roll(token_ids, -1), mask=np.roll(positions, -1) == 0
        )
        rows = pa.table(
            {
                "word": word_indices,
                "position": positions,
                "token": token_ids,
                "follower": next_token_ids,
            }
        )
        self.database.register("single_bytes", rows)
        merged = self.database.sql(BPE_MERGE_SQL).to_arrow_table()
        return build_list_array(
            merged["token"].to_numpy(),
            np.searchsorted(merged["word"].to_numpy(), np.arange(len(offsets))),
        )

    def _merge_long(self, word: bytes, stride: int = WINDOW_STRIDE) -> list[int]:
        """Encode a word of any length exactly, using windows that each start at a token of the previous window.

        A token sequence is a word's encoding if every adjacent pair is the encoding of its own bytes, which holds
        for all pairs within a window. Windows can therefore be concatenated wherever they agree on their shared
        token. A mismatch means the windows were too short, so the word is retried with twice the stride.
        """
        window_cache: dict[bytes, list[int]] = {}

        def cache_windows(spans: list[tuple[int, int]]) -> None:
            windows = list(
                {word[start : boundary + stride] for start, boundary in spans}
                - window_cache.keys()
            )
            window_cache.update(
                zip(windows, self._merge(pa.array(windows, pa.binary())).to_pylist())
            )

        def get_tokens_before(start: int, boundary: int) -> tuple[list[int], int]:
            """Return the tokens of the window at `start` that begin before `boundary`, and the last one's offset."""
            if word[start : boundary + stride] not in window_cache:
                cache_windows([(start, boundary)])
            ids = window_cache[word[start : boundary + stride]]
            starts = [
                offset
                for offset in accumulate(map(self.sizes.get, ids[:-1]), initial=start)
                if offset < boundary
            ]
            return ids[: len(starts)], starts[-1]

        # Fixed-offset windows predict where the actual windows start, so nearly all can be encoded in bulk.
        boundaries = range(stride, len(word) + stride, stride)
        cache_windows([(boundary - stride, boundary) for boundary in boundaries])
        cache_windows(
            [
                (get_tokens_before(boundary - stride, boundary)[1], boundary + stride)
                for boundary in boundaries
            ]
        )
        ids, start = [], 0
        for boundary in boundaries:
            window_tokens, start = get_tokens_before(start, boundary)
            if ids and ids.pop() != window_tokens[0]:
                return self._merge_long(word, 2 * stride)
            ids += window_tokens
        return ids


class Decoder:
    """Decode an array of token id lists into a binary array."""

    def __init__(self, ranks: Ranks):
        ids = pa.array(ranks.values(), pa.int32())
        self.database = _connect(
            vocabulary=pa.table(
                {"token": ids, "digits": [token.hex() for token in ranks]}
            )
        )
        self.word_starts = np.array(
            [rank for token, rank in ranks.items() if token[0] in ASCII_NON_LETTERS],
            np.int32,
        )
        self.decode_words = MemoizedKernel(self._run_query)

    def __call__(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        words, offsets = split_into_chunks(
            ids,
            lengths_to_offsets(get_value_lengths(id_lists)),
            np.isin(ids, self.word_starts),
        )
        return pc.binary_join(build_list_array(self.decode_words(words), offsets), b"")

    def _run_query(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = get_bytes_and_offsets(words)
        token_ids = data.view(np.int32)
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32),
            np.diff(offsets) // token_ids.itemsize,
        )
        rows = pa.table(
            {
                "word": word_indices,
                "position": np.arange(len(token_ids), dtype=np.int32),
                "token": token_ids,
            }
        )
        self.database.register("tokens", rows)
        return (
            self.database.sql(DECODE_TOKENS_SQL)
            .to_arrow_table()["bytes"]
            .combine_chunks()
        )
