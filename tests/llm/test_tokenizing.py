"""Tests that the optimized encoder returns the same token ids as the tokenizers library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quoteloom.llm.queries import WORD_VOCABULARY_FILE, vocabulary_path
from quoteloom.llm.tokenizing import PUNCTUATION, build_encoder

FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0'<|>=1",
    *PUNCTUATION,
    "\u0301",
    "\u0338",
    "'s",
    "'LL",
    "The",
    *"eéÉßİΣ",
]
SPECIAL_TOKENS = ["<|endoftext|>", "<|EndOfText|>"]
texts = st.lists(
    st.sampled_from(FRAGMENTS + SPECIAL_TOKENS) | st.text(max_size=3), max_size=14
).map("".join)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(vocabulary_path(request.param)).read_text(encoding="utf-8")
    return build_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(texts, min_size=1, max_size=20))
def test_encoder_matches_reference_tokenizer(encoders, values):
    encode, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in values]
    assert encode(pa.array(values, pa.string())).to_pylist() == expected
