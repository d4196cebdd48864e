"""Batch encoding with the `tokenizers` library, using a word cache that is much cheaper than encoding full texts.

The library spends most of its time normalizing and pre-tokenizing words it has already seen. Most tokenizers encode
words independently, so each distinct word only needs to be encoded once. A fast path is selected by checking its
output against the library's on a probe text.
"""

import os
import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quoteloom.llm.batches import Kernel, byte_membership_mask, with_word_cache

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Lowercase Latin-1 letters, and punctuation that no word, contraction or special token is expected to contain.
PLAIN_LETTERS = string.ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
PUNCTUATION = '.,;:!?#$%&*)"'

PROBE_TEXT = " ".join(
    [
        "It's  one of\tthe 12 éTÉS,\n\n in THE -- 'ΟΔΟΣ' 3 4 日本 語 ! ! of the",
        *(f"{letter} a{letter}e" for letter in PLAIN_LETTERS),
        *(f"end{char}{char} A{char}b" for char in PUNCTUATION + string.whitespace),
    ]
)


def build_encoder(tokenizer_json: str) -> Kernel:
    """Build a kernel that encodes texts with the JSON-serialized tokenizer, without adding special tokens."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full = partial(_encode_each, tokenizer)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array(
        [
            PROBE_TEXT,
            *(
                f"a {variant} b"
                for token in added_tokens
                for variant in (token, token.swapcase())
            ),
        ]
    )
    fast_paths = _build_uncased_encoder(tokenizer, added_tokens), with_word_cache(
        encode_full
    )
    return next(
        (
            fast_path
            for fast_path in fast_paths
            if fast_path(probe).equals(encode_full(probe))
        ),
        encode_full,
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(
        texts.cast(pa.string()).to_pylist(), add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


def _encode_by_mask(
    texts: pa.Array, mask: pa.BooleanArray, if_true: Kernel, if_false: Kernel
) -> pa.ListArray:
    mask = mask.to_numpy(zero_copy_only=False)
    if not mask.any():
        return if_false(texts)
    ids = pa.concat_arrays([if_false(texts.filter(~mask)), if_true(texts.filter(mask))])
    return ids.take(np.argsort(np.argsort(mask, kind="stable")))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    is_boundary = byte_membership_mask(data, string.whitespace.encode()).copy()
    is_boundary[1:] |= (
        byte_membership_mask(data, PUNCTUATION.encode())[1:]
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    return is_boundary


def _build_uncased_encoder(tokenizer: Tokenizer, added_tokens: list[str]) -> Kernel:
    """Build a fast path for tokenizers that lowercase and split on whitespace and punctuation.

    Words made only of `PLAIN_LETTERS` go directly to the tokenizer's model. Added tokens are case-sensitive, so any
    text that may contain one goes through the full pipeline.
    """
    encode_full = partial(_encode_each, tokenizer)
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    char_map = (
        {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in PLAIN_LETTERS
        }
        if pre_tokenizer
        else {}
    )

    def encode_plain(words: pa.Array) -> pa.ListArray:
        translated = (
            word if word.isascii() else word.translate(char_map)
            for word in words.to_numpy(False)
        )
        return pa.array(
            [[token.id for token in model.tokenize(word)] for word in translated],
            TOKEN_IDS_TYPE,
        )

    def encode_words(words: pa.BinaryArray) -> pa.ListArray:
        trimmed = pc.ascii_ltrim_whitespace(words.cast(pa.string()))
        return _encode_by_mask(
            trimmed,
            pc.match_substring_regex(trimmed, f"^[{PLAIN_LETTERS}]+$"),
            encode_plain,
            encode_full,
        )

    def encode(texts: pa.Array) -> pa.ListArray:
        lowercased = pc.ascii_lower(texts)
        has_added_token = pa.repeat(False, len(texts))
        for token in added_tokens:
            has_added_token = pc.or_(
                has_added_token, pc.match_substring(lowercased, token.encode().lower())
            )
        return _encode_by_mask(
            texts,
            has_added_token,
            encode_full,
            lambda remaining: encode_cached(pc.ascii_lower(remaining)),
        )

    encode_cached = with_word_cache(encode_words, _find_word_boundaries)
    return encode
