"""Exports for downstream consumers. The target must not exist yet; nothing is ever overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from quoteloom.operators.bars import CHART_WIDTHS, roll_up, roll_up_widths
from quoteloom.operators.ranking import number_rows
from quoteloom.operators.tokens import extract_tokens
from quoteloom.rules import DEFAULT_RULES, IngestRules
from quoteloom.sources.dataset import read_parquet
from quoteloom.sources.folders import Folder

# Spark pads the numbers in file names to five digits, so more files than this wouldn't sort by name.
MAX_ORDERED_FILES = 100_000


def export_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads the written files."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return read_parquet(df.sparkSession, path, df.schema)


def export_tokens(
    pages: DataFrame, path: str, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Write one JSON line per extracted token, and return the extraction result for every page.

    The pages are read once. The results are stored in a hidden subdirectory of `path` instead of being
    checkpointed, so that no token is left behind anywhere else.
    """
    if Folder(pages.sparkSession, path).names():
        raise FileExistsError(f"{path} already exists")
    tokens = export_table(extract_tokens(pages, rules), f"{path}/_outcomes/pages")
    tokens.filter("token IS NOT NULL").select("token").write.json(path, mode="append")
    return tokens


def export_ordered_bars(ticks: DataFrame, path: str) -> DataFrame:
    """Write all five-minute bars, numbered by time and then code, to files whose names sort in that order."""
    sort_order = [asc_nulls_last("datetime"), asc_nulls_last("code")]
    return export_table(
        number_rows(roll_up(ticks), sort_order, "seq", MAX_ORDERED_FILES), path
    )


def export_chart_bars(
    ticks: DataFrame, path: str, widths: Sequence[int] = CHART_WIDTHS
) -> DataFrame:
    """Write bars of several widths, each in a partition `width_minutes=<width>` that can be read independently."""
    return export_table(
        roll_up_widths(ticks, widths), path, partition_by=["width_minutes"]
    )
