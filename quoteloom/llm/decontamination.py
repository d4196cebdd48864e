"""Finding benchmark items inside training documents, by a size-partitioned MinHash containment search.

A document *contains* an item if it holds at least a given share of the item's distinct word shingles. Jaccard
similarity is useless for this, because it vanishes when a short item lies in a long document. So:

1. Items are partitioned by their number of shingles, in powers of two. Each partition keeps as many of an item's
   smallest shingle hashes, its bottom-k MinHash, as the partition's upper size bound calls for.
2. A document is sketched by its hash minima up to the largest one in the index. Its sketch thus grows with its size,
   and the share of an item's minima that it holds estimates the containment however long the document is.
3. Candidates with enough common minima are verified on the shingles themselves.

A sketch is longer than the number of shingles that a containing document may lack, so step 2 misses nothing.

Words are runs of letters and digits, in lower case. An item with fewer words than a shingle is too short to tell a
leak from a coincidence and matches nothing; so do null and empty texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from quoteloom.llm.rows import null_safe_anti_join
from quoteloom.operators.joins import (
    BYTES_PER_ID,
    broadcast_if_small,
    get_broadcast_threshold,
)
from quoteloom.session import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Minima beyond those that may be missing. A candidate must hold this many, which one stock phrase doesn't give it.
EXTRA_MIN_HASHES = 4


def find_leaks(
    documents: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row for each document and each of `items(item_id, text)` of whose shingles it holds `percent` or more.

    The columns are `doc_id`, `item_id`, `shared_shingles`, `item_shingles`, `containment`, and `text_hash`, which
    tells apart different texts under one id. Null ids are reported like others. Repeated rows count once.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the share must be from 1 to 100 percent"
        )
    item_sets = materialize(_build_item_shingle_sets(items, shingle_words, percent))
    texts = documents.select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("doc_key")
    )
    candidates = materialize(
        _find_candidate_pairs(
            texts, _build_inverted_index(item_sets, percent), shingle_words
        )
    )

    suspects = texts.join(broadcast_if_small(candidates, 2 * BYTES_PER_ID), "doc_key")
    set_bytes = (
        item_sets.agg(F.sum(octet_length(concat_ws(" " * 16, "shingles")))).first()[0]
        or 0
    )
    pairs = suspects.join(
        (
            broadcast(item_sets)
            if set_bytes <= get_broadcast_threshold(items)
            else item_sets
        ),
        "item_key",
    )
    common = array_intersect(_shingles(shingle_words, _join_words), "shingles")
    # As a generator's output, the count is computed once and not again for the filter on it.
    counted = pairs.withColumn("words", _words()).withColumn(
        "shared_shingles", explode(array(size(common)))
    )
    return (
        counted.filter("shared_shingles >= needed")
        .select(
            "doc_id",
            "item_id",
            "shared_shingles",
            "item_shingles",
            (col("shared_shingles") / col("item_shingles")).alias("containment"),
            xxhash64("text").alias("text_hash"),
        )
        .distinct()
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The rows, unchanged, in which `find_leaks` finds no item."""
    leaks = find_leaks(documents, items, shingle_words, percent)
    return null_safe_anti_join(
        documents, leaks, doc_id=col("doc_id"), text_hash=xxhash64("text")
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _shingles(width: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each run of `width` items of the column `words`. Null if there is no such run."""
    words = col("words")
    last = size("words") - width
    starts = when(last >= 0, sequence(lit(0), last))
    return transform(
        starts, lambda start: combine(*(words[start + step] for step in range(width)))
    )


def _build_item_shingle_sets(items: DataFrame, width: int, percent: int) -> DataFrame:
    """Each item's distinct shingles and their hashes, and how many of them are `needed`."""
    distinct = items.select("item_id", "text").distinct().withColumn("words", _words())
    sets = distinct.select(
        monotonically_increasing_id().alias("item_key"),
        "item_id",
        array_distinct(_shingles(width, _join_words)).alias("shingles"),
        array_distinct(_shingles(width, xxhash64)).alias("hashes"),
    )
    sized = sets.filter("shingles IS NOT NULL").withColumn(
        "item_shingles", size("shingles")
    )
    return sized.withColumn(
        "needed", expr(f"(item_shingles * {percent}L + 99) div 100")
    )


def _build_inverted_index(item_sets: DataFrame, percent: int) -> DataFrame:
    """Rows `(minimum, item_key, quorum)`: every document that contains the item holds a quorum of its minima."""
    size_bound = F.pow(2, ceil(log2("item_shingles")))
    sketch_length = (floor(size_bound * (100 - percent) / 100) + EXTRA_MIN_HASHES).cast(
        "int"
    )
    sketches = item_sets.withColumn(
        "sketch", F.slice(sort_array("hashes"), 1, sketch_length)
    )
    quorum = size("sketch") - (col("item_shingles") - col("needed"))
    return sketches.select(
        explode("sketch").alias("minimum"), "item_key", quorum.alias("quorum")
    )


def _find_candidate_pairs(texts: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """The `(doc_key, item_key)` with a quorum of common minima. Only those common minima leave the scan."""
    ceiling = index.agg(F.max("minimum")).first()[0]
    hashes = explode(_shingles(width, xxhash64)).alias("minimum")
    minima = (
        texts.withColumn("words", _words())
        .select("doc_key", hashes)
        .filter(col("minimum") <= lit(ceiling))
    )
    hits = minima.join(broadcast_if_small(index, 2 * BYTES_PER_ID), "minimum")
    votes = hits.groupBy("doc_key", "item_key", "quorum").count()
    return votes.filter("count >= quorum").select("doc_key", "item_key")
