"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.schemas import SERIES_SCHEMA
from quoteloom.sources.tables import DayTable


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock datetime."""
    return datetime.fromisoformat(text)


def fetched(local_time: str | datetime) -> datetime:
    """Convert `local_time` from UTC+9 wall-clock time to a UTC timestamp."""
    local_time = at(local_time) if isinstance(local_time, str) else local_time
    return (local_time - timedelta(hours=9)).replace(tzinfo=UTC)


def page_html(
    price: str = "1,287.5", label: str = "9:41", token: str = "fake-token"
) -> str:
    """Build a synthetic quote page with a fake token and unrelated prices before and after the main price."""
    return (
        '<p>株価\n</p><script>{"banner":{"price":"0","slot":1},'
        f'"mainStocksPriceBoard":{{"price":"{price}","priceDateTime":"{label}",'
        '"otherExchanges":[{"price":"1,111","priceDateTime":"8:00","venue":"X"}]},'
        f'"stocksJwtToken":"{token}","done":1}}</script>'
    )


def page_url(code: str) -> str:
    """Return the URL of an instrument's quote page."""
    return f"https://quotes.example.com/quote/{code}.T"


def to_arrow(rows: Iterable[tuple], schema: StructType = SERIES_SCHEMA) -> pa.Table:
    """Convert rows to an Arrow table, so that Python's local time zone does not affect timestamps."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType = SERIES_SCHEMA
) -> DataFrame:
    """Create a DataFrame from row tuples."""
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def write_rows(
    path: Path, rows: Iterable[tuple], schema: StructType = SERIES_SCHEMA
) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schema), path)


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows of a DataFrame or Arrow table as tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def ids(df: DataFrame) -> list[int]:
    """Return the sorted ids of a tick or bar table, including duplicates."""
    return sorted(row.id for row in df.select("id").collect())


def get_data_file_mtimes(table: DayTable) -> dict[Path, int]:
    """Map each of a table's data files, including those in hidden directories, to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(table.path).rglob("part-*")}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet files in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_key = repr([value for value in row if not isinstance(value, float)])
    return exact_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two results have the same rows, including duplicates, in any order and within float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    if len(actual) != len(expected):
        got = Counter(map(repr, actual))
        want = Counter(map(repr, expected))
        raise AssertionError(
            f"unexpected: {list(got - want)[:3]}, missing: {list(want - got)[:3]}"
        )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
