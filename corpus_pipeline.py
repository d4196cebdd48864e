"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. All stages but the last filter `docs` and leave its columns unchanged. Every stage treats null text
as empty, processes texts of any length without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.llm.byte_bpe import read_ranks
from quoteloom.llm.cli import run_job
from quoteloom.llm.decontamination import drop_contaminated
from quoteloom.llm.exact_dedup import drop_exact_duplicates
from quoteloom.llm.near_dedup import drop_near_duplicates
from quoteloom.llm.quality import drop_low_quality, train_quality
from quoteloom.llm.queries import (
    BYTE_VOCABULARY_FILE,
    read_table,
    run_bpe_round_trip,
    vocabulary_path,
)
from quoteloom.session import new_workspace
from quoteloom.sources.folders import Folder, StagingFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose nearest labelled neighbours in `sf_dir` are mostly low quality.

    A row is kept if the vote is tied or the corpus has no labels. Ids are ignored, and duplicate rows are all kept or
    all dropped.
    """
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    return drop_low_quality(
        docs, train_quality(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null ids rank lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by five-word shingle similarity of 0.8 or more.

    Rows with no words or a null id are never clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least 80% of a benchmark item's five-word shingles, regardless of id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, token count, and digests of the ids and of the decoded text."""
    return run_bpe_round_trip(docs, read_ranks(vocabulary_path(BYTE_VOCABULARY_FILE)))


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to shared storage and read back, so losing an executor never recomputes an earlier
    stage. The output is deleted once the next stage completes.
    """
    workspace = Folder(spark, new_workspace(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in PIPELINE_STAGES:
        output = StagingFolder(workspace.child(name))
        stage(spark, docs, sf_dir).write.parquet(output.path)
        if previous_output:
            previous_output.discard()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs


if __name__ == "__main__":
    run_job(run)
