"""Tests for benchmark decontamination, using a brute-force containment search as the reference."""

import random
import re
from itertools import product

import pytest

from quoteloom.llm.decontamination import drop_contaminated, find_leaks
from quoteloom.operators.joins import MAX_BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    with_clashing_values,
    get_physical_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def make_benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


@pytest.mark.parametrize(
    "percent, broadcast_bytes", [(80, 2**20), (80, 0), (30, 2**20), (100, 2**20)]
)
def test_find_leaks_matches_brute_force_across_item_sizes(
    spark, configure, percent, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES_SETTING, broadcast_bytes)
    rng = random.Random(percent)
    items = [
        (size, prose(size, size)) for size in (4, 5, 6, 9, 14, 20, 21, 36, 37, 70, 300)
    ]
    texts = []
    for seed in range(300):
        words = replace_random_words(
            rng.choice(items)[1], rng.choice([0, 0, 1, 2]), seed
        ).split()
        split_at = rng.randint(0, len(words))
        filler = prose(-seed, rng.choice([0, 30, 3000]))
        segments = rng.choice(
            [
                [words],
                [words[:split_at]],
                [words[split_at:], [filler], words[: split_at + 4]],
                [words[:split_at]] * 5,
            ]
        )
        texts.append(
            f"{filler}: "
            + ",\n".join(word.upper() for segment in segments for word in segment)
        )

    pairs = product(
        enumerate(map(shingles, texts)),
        [(item_id, shingles(text)) for item_id, text in items],
    )
    counts = [
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for (doc_id, doc_shingles), (item_id, item_shingles) in pairs
    ]
    expected = [
        (*row, row[2] / row[3])
        for row in counts
        if row[3] and 100 * row[2] >= percent * row[3]
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_benchmark(spark, items),
        percent=percent,
    )
    assert 30 < len(expected) < len(texts)
    assert_same_rows(collect_tuples(leaks_df.drop("text_hash")), expected)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(leaks_df)
    )


def test_drops_edge_case_rows_only_if_their_own_text_is_contaminated(spark):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-12:])
    benchmark_df = make_benchmark(
        spark,
        [(1, suffix), (1, suffix), (None, prose(1)), (2, None), (3, ""), (4, "one")],
    )
    contaminated_rows = [(None, prose(1)), (5, prose(1)), (6, prose(1)), (6, prose(1))]
    df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + contaminated_rows))
    assert_same_rows(
        collect_tuples(drop_contaminated(df, benchmark_df)),
        with_clashing_values(EDGE_CASE_ROWS[:-1]),
    )
    leaks = collect_tuples(find_leaks(df, benchmark_df).select("doc_id", "item_id"))
    assert_same_rows(leaks, [(2**63 - 1, 1), (None, None), (5, None), (6, None)])


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS[:-1]), make_benchmark(spark, [])
        ).count()
        == len(EDGE_CASE_ROWS) - 1
    )
