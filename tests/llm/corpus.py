"""Small synthetic corpora and shared helpers for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, StructType

from tests.support import frame

TEXTS_SCHEMA = StructType().add("doc_id", LongType()).add("text", StringType())

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row listed label score bag words shingles digest content key group draw copy stratum bucket tile count "
    "text_hash doc_key item_id kept shard slot ids decoded part offset time pattern blocks a.b"
).split()


def prose(seed: object, num_words: int = 60) -> str:
    """Generate random words. Texts with different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(["the", "of", f"x{rng.random()}"])
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` tuples."""
    return frame(spark, rows, TEXTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CLASHING_COLUMNS`, using its name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def with_clashing_values(rows: Iterable[tuple]) -> list[tuple]:
    """Extend each tuple with the values that `with_clashing_columns` adds."""
    return [(*row, *CLASHING_COLUMNS) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (None, prose("no id")),
    (None, None),
    (5, prose("twice")),
    (5, prose("twice")),
    (-(2**63), "Ünï cödé 日本語\u00a0\U0001f600\x00 end"),
    (2**63 - 1, prose("long", 150_000)),
]
