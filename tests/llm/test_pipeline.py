"""Tests for the corpus pipeline on a synthetic corpus with one injected test case per stage."""

import hashlib

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples, write_rows

CLEAN = [(n, prose(n, 150)) for n in range(40)]
JUNK = [(100 + n, "!! ".join(prose(-n).upper().split())) for n in range(12)]
PLANTED = [
    (-1, CLEAN[0][1].capitalize()),
    (201, replace_random_words(CLEAN[1][1], 1, 0)),
    (202, f"{prose('before', 500)} {prose('item', 20)} {prose('after', 500)}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id, _ in CLEAN[::2]] + [
        (doc_id, 0) for doc_id, _ in JUNK[::2]
    ]
    write_rows(data_dir / "documents.parquet", CLEAN + JUNK + PLANTED, TEXTS_SCHEMA)
    write_rows(
        data_dir / "labels.parquet",
        labels,
        StructType().add("doc_id", LongType()).add("quality", IntegerType()),
    )
    benchmark_schema = StructType().add("item_id", LongType()).add("text", StringType())
    write_rows(
        data_dir / "benchmark.parquet", [(1, prose("item", 20))], benchmark_schema
    )
    return str(data_dir)


def test_encodes_only_clean_documents(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in CLEAN
    ]
    assert_same_rows(
        collect_tuples(
            result_df.filter("n_tokens = size(ids)").select("doc_id", "decoded_sha256")
        ),
        expected,
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = stage(spark, df, folder)
    assert name == "byte_bpe" or result_df.dtypes == df.dtypes
    assert result_df.count() == {"exact_dedup": 7, "near_dedup": 9}.get(
        name, len(EDGE_CASE_ROWS)
    )
    assert stage(spark, df.limit(0), folder).collect() == []
