"""Tests for token ID storage in Parquet: lossless round trips, physical layout, and selective reads."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from quoteloom.llm.queries import WORD_VOCABULARY_FILE, vocabulary_path
from quoteloom.llm.token_files import ParquetLayout, TokenFiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    prose,
    with_clashing_columns,
)
from tests.support import collect_tuples

END = 2
EDGE_CASE_TEXT = (
    "It's  \u0301e ΟΔΟΣ İ <|endoftext|> x\u3000y \u00a0 z\r\n\n 's 12,5 ﬁ e\u0301 "
)


def encode_expected_rows(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(sorted_rows, offsets, sequences)
    ]


@pytest.mark.parametrize(
    "vocabulary, encoding",
    [(WORD_VOCABULARY_FILE, "dictionary"), ("byte_bpe_50k.json", "delta")],
)
def test_round_trip_matches_reference_tokenizer(spark, tmp_path, vocabulary, encoding):
    rows = [
        *EDGE_CASE_ROWS,
        (5, EDGE_CASE_TEXT),
        *((n, prose(n, n % 40)) for n in range(300, 10, -1)),
    ]
    token_files = TokenFiles(spark, str(tmp_path))
    tokenizer_path = vocabulary_path(vocabulary)
    token_files.write(
        with_clashing_columns(documents(spark, rows)),
        tokenizer_path,
        END,
        ParquetLayout(encoding),
    )
    assert collect_tuples(
        token_files.documents().orderBy("start")
    ) == encode_expected_rows(rows, tokenizer_path)

    parquet_files = [
        pq.ParquetFile(file) for file in sorted((tmp_path / "tokens").glob("part-*"))
    ]
    assert [n for file in parquet_files for n in file.read()["doc_id"].to_pylist()] == [
        row[0] for row in encode_expected_rows(rows, tokenizer_path)
    ]
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[encoding]
    assert (
        expected_encoding in parquet_files[-1].metadata.row_group(0).column(3).encodings
    )


def test_text_is_not_split_when_tokenizer_merges_across_spaces(spark, tmp_path):
    tokens = ["a", "b", " ", "a ", "a b"]
    tokenizer = Tokenizer(
        models.BPE(
            {token: n for n, token in enumerate(tokens)}, [("a", " "), ("a ", "b")]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Digits()
    tokenizer.save(tokenizer_path := str(tmp_path / "made-up.json"))
    token_files = TokenFiles(spark, str(tmp_path / "files"))
    token_files.write(documents(spark, [(1, "a b")]), tokenizer_path, END)
    assert collect_tuples(token_files.documents()) == [(1, 0, 2, [4, END])]


@pytest.fixture(scope="module")
def small_pages(spark, tmp_path_factory):
    rows = [(n, prose(n, 100)) for n in range(2000)]
    output_dir = tmp_path_factory.mktemp("tokens")
    token_files = TokenFiles(spark, str(output_dir))
    tokenizer_path = vocabulary_path(WORD_VOCABULARY_FILE)
    token_files.write(
        documents(spark, rows),
        tokenizer_path,
        END,
        ParquetLayout(row_group_bytes=16_000, page_bytes=4000, page_rows=8),
    )
    return token_files, output_dir, encode_expected_rows(rows, tokenizer_path)


def test_row_groups_are_bounded_and_every_column_has_page_indexes(small_pages):
    for file in (small_pages[1] / "tokens").glob("part-*"):
        metadata = pq.read_metadata(file)
        row_groups = [
            metadata.row_group(index) for index in range(metadata.num_row_groups)
        ]
        assert all(
            group.column(3).total_compressed_size < 24_000 for group in row_groups
        )
        columns = [
            group.column(index)
            for group in row_groups
            for index in range(group.num_columns)
        ]
        assert all(
            column.has_column_index and column.has_offset_index for column in columns
        )


def test_metadata_read_uses_column_pruning_and_predicate_pushdown(small_pages):
    token_files, _, expected = small_pages
    metadata_df = token_files.documents().filter("doc_id = 1234").drop("ids")
    assert collect_tuples(metadata_df) == [expected[1234][:3]]
    assert "EqualTo(doc_id,1234)" in get_physical_plan(metadata_df)
    assert "ids:array" not in get_physical_plan(metadata_df)


@pytest.mark.parametrize(
    "start, stop",
    [(0, 1), (777, 780), (40_000, 190_000), (300_000, 10**12), (5, 5), (-9, 3)],
)
def test_reads_arbitrary_token_range(small_pages, start, stop):
    token_files, _, expected = small_pages
    token_stream = [token for row in expected for token in row[3]]
    actual_rows = sorted(collect_tuples(token_files.token_range(start, stop)))
    assert [token for row in actual_rows for token in row[2]] == token_stream[
        max(start, 0) : stop
    ]


def test_refuses_to_overwrite_existing_files(spark, small_pages):
    with pytest.raises(AnalysisException, match="already exists"):
        small_pages[0].write(
            documents(spark, []), vocabulary_path(WORD_VOCABULARY_FILE), END
        )
