"""Tests for MinHash near-duplicate detection, using a brute-force pairwise comparison as the reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm import near_dedup
from quoteloom.llm.minhash import MinHash
from quoteloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from quoteloom.llm.overlap import count_cross_label_shingles
from quoteloom.llm.star_contraction import find_component_roots
from quoteloom.operators.joins import MAX_BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    with_clashing_values,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


def get_shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows, width):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    root_by_id = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 80 * len(shingle_sets[left] | shingle_sets[right]):
            min_root, max_root = sorted((root_by_id[left], root_by_id[right]))
            root_by_id = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in root_by_id.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in root_by_id.items()
    ]


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "a b",
        "a b c d",
        "A a A a A a A",
        "É é É é É é",
        "a\u00a0b\x1cc",
    ]
    sizes = [len(hashes) for hashes in MinHash(width).shingle_sets(pa.array(texts))]
    assert sizes == [len(get_shingles(text, width)) for text in texts]


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(1)
    texts = [
        " ".join(f"{pair}/{start + word}" for word in range(90))
        for pair in range(900)
        for start in (0, 10)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / signatures.shape[1]) ** 0.5, rel=0.15
    )


def test_similarity_threshold_is_exact():
    def make_text(pair, start, stop):
        return " ".join(f"{pair}/{word}" for word in range(start, stop))

    for stop, is_linked in ((100, True), (101, False)):
        texts = pa.array(
            [
                text
                for pair in range(300)
                for text in (make_text(pair, 0, 90), make_text(pair, 10, stop))
            ]
        )
        labels = MinHash(1).link(texts, np.arange(len(texts)))
        assert set(labels[::2] == labels[1::2]) == {is_linked}


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError, match="miss links"):
        MinHash(percent=50)


@pytest.mark.parametrize("block_places", [5, 256])
def test_components_match_brute_force_regardless_of_tile_size(
    spark, configure, block_places
):
    configure(MAX_BROADCAST_BYTES_SETTING, 0)
    rng = random.Random(4)
    chain_words = prose("chain", 500).split()
    texts = [
        replace_random_words(prose("original", 150), rng.randint(0, 9), n)
        for n in range(220)
    ]
    texts += [
        replace_random_words(prose("lost original", 200), rng.randint(2, 5), n)
        for n in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        f"{prose('passage', 80)} {prose(n // 2, 2 + n // 4)} {n}" for n in range(120)
    ]
    texts += [prose(n) for n in range(30)] + ["a b", "A\tB", "a b c", "", "", None]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert_same_rows(
        collect_tuples(
            find_near_duplicates(documents(spark, rows), MinHash(4), block_places)
        ),
        brute_force_dedup(rows, 4),
    )


def test_star_contraction_resolves_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 300) for node in [*range(301, 400), 999]),
    ]
    assert_same_rows(
        collect_tuples(
            find_component_roots(spark.createDataFrame(edges, "node long, other long"))
        ),
        expected,
    )


def test_cross_label_shingle_counts_are_exact(spark):
    rng = random.Random(3)
    rows = [
        (n, rng.choice([-1, -1, 0, n]), " ".join(rng.choices("abcdefghijkl", k=n % 9)))
        for n in range(300)
    ]
    counts_df = count_cross_label_shingles(
        spark.createDataFrame(rows, "doc_id long, label long, text string"),
        MinHash(3).shingle_sets,
        20 * 2**20,
    )
    shingle_rows = [
        (doc_id, label, get_shingles(text, 3)) for doc_id, label, text in rows
    ]
    other_label_shingles = {
        label: set().union(
            *(
                shingles
                for _, other_label, shingles in shingle_rows
                if other_label != label
            )
        )
        for _, label, _ in shingle_rows
    }
    assert_same_rows(
        collect_tuples(counts_df),
        [
            (doc_id, len(shingles & other_label_shingles[label]))
            for doc_id, label, shingles in shingle_rows
        ],
    )


def test_work_stays_linear_for_skewed_duplicate_groups_and_common_passages(
    spark, monkeypatch
):
    tile_sizes = []
    original_link_tiles = near_dedup._link_tiles

    def link_tiles_spy(tiles_df, *args):
        tile_sizes.extend(
            size for _, size in tiles_df.groupBy("tile").count().collect()
        )
        return original_link_tiles(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_link_tiles", link_tiles_spy)
    near_duplicates = [
        f"{replace_random_words(prose('hot', 200), 1, n)} {n}" for n in range(2000)
    ]
    shared_passage_texts = [
        f"{prose('passage', 100)} {prose(n, 45)}" for n in range(2000)
    ]
    overlapping_cluster = [
        f"{replace_random_words(prose('hot', 170) + ' ' + prose('rival', 30), 1, -n)} {n}"
        for n in range(1500)
    ]
    df = documents(
        spark,
        enumerate(
            near_duplicates
            + [prose("exact")] * 2000
            + shared_passage_texts
            + overlapping_cluster
        ),
    )
    deduplicated_df = find_near_duplicates(df, block_places=50).filter("kept")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        2000,
        *range(4000, 6000),
        6000,
    ]
    assert sum(tile_sizes) < 7500
    assert max(tile_sizes) < 150


def test_keeps_first_edge_case_row_per_component_and_preserves_columns(spark):
    duplicate_rows = [
        (2**62, replace_random_words(EDGE_CASE_ROWS[-1][1], 900, 0)),
        (6, "ONE"),
        (7, prose("twice")),
        (7, prose(7)),
        (8, prose(7)),
    ]
    null_id_rows = [(None, "one")]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(
            documents(spark, EDGE_CASE_ROWS + duplicate_rows + null_id_rows)
        )
    )
    assert_same_rows(
        collect_tuples(deduplicated_df),
        with_clashing_values({*EDGE_CASE_ROWS[:-1], duplicate_rows[0], *null_id_rows}),
    )
