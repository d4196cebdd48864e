"""Tests for the corpus queries on realistic and empty tables."""

import hashlib
import html
import re
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from quoteloom.llm import queries, queries_sql
from quoteloom.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tests.support import assert_same_rows, run_sql, collect_tuples

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
    queries.near_copies: queries_sql.NEAR_DUPLICATES_SQL,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.mixed_shards,
    queries.stored_token_ids,
    queries.main_texts,
    queries.byte_bpe_round_trip,
)


@pytest.fixture(scope="module")
def texts(sample_folder):
    return dict(
        collect_tuples(
            run_sql(
                sample_folder,
                "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id",
            )
        )
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, sample_folder, query):
    result_df = query(spark, sample_folder)
    expected = run_sql(sample_folder, SQL_BY_QUERY[query])
    assert result_df.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(collect_tuples(result_df), collect_tuples(expected))


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 0, 5),
        (queries.quality_scores, "quality", 1, 3),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_folder, tmp_path, query, label, fold, folds
):
    data_dir = Path(sample_folder).with_name("sf0.1")
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    scores = query(spark, str(data_dir)).toArrow()
    predictions = labels[is_held_out].merge(scores.to_pandas())
    assert predictions.held_out.all()
    assert all(
        (group.predicted == value).mean() >= 0.92
        for value, group in predictions.groupby(label)
    )
    assert (predictions.predicted == predictions[label]).mean() >= 0.99

    labels.loc[is_held_out, label] = 1 - labels.loc[is_held_out, label]
    pq.write_table(pa.Table.from_pandas(labels), tmp_path / "labels.parquet")
    shutil.copy(data_dir / "documents.parquet", tmp_path)
    assert_same_rows(
        collect_tuples(query(spark, str(tmp_path))), collect_tuples(scores)
    )


def test_shards_contain_every_document_with_size_and_checksum(
    spark, sample_folder, texts
):
    result = queries.mixed_shards(spark, sample_folder).toArrow()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        collect_tuples(result.select(["doc_id", "size", "text_crc32"])), expected
    )
    assert np.ptp(np.bincount(result["shard"].to_numpy(), minlength=40)) <= 1


def test_stored_token_ids_match_tokenizer(spark, sample_folder, texts):
    tokenizer = Tokenizer.from_file(
        queries.vocabulary_path(queries.WORD_VOCABULARY_FILE)
    )
    expected = []
    start = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(
        collect_tuples(queries.stored_token_ids(spark, sample_folder)), expected
    )


def test_byte_bpe_digests_match_tiktoken(spark, sample_folder, texts):
    ranks = read_ranks(queries.vocabulary_path(queries.BYTE_VOCABULARY_FILE))
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in texts.items():
        ids = reference_encoder.encode_ordinary(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(
        collect_tuples(queries.byte_bpe_round_trip(spark, sample_folder)), expected
    )


def test_main_texts_match_article_content(spark, sample_folder):
    expected = []
    for page_id, url, page_html in collect_tuples(
        run_sql(sample_folder, "SELECT page_id, url, html FROM pages")
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(collect_tuples(queries.main_texts(spark, sample_folder)), expected)


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_query_runs_on_empty_tables(spark, sample_folder, tmp_path, query):
    for name in (
        "documents.parquet",
        "labels.parquet",
        "benchmark.parquet",
        "pages.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(sample_folder) / name).empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []
