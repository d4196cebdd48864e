"""Tests for the toxicity and quality classifiers. The abusive sentences are synthetic test data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from quoteloom.llm.counterfactuals import swap_identities
from quoteloom.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality,
)
from quoteloom.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_clashing_values,
    get_physical_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples

LABELS_SCHEMA = "doc_id long, label int"


def make_labelled_data(spark, examples):
    texts, labels = zip(*examples)
    return documents(spark, enumerate(texts)), spark.createDataFrame(
        list(enumerate(labels)), LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Training data in which two identity terms appear only in toxic examples, some of which contain no insult."""
    rng = random.Random(1)

    def make_toxic_text(seed):
        group = rng.choice(["gay", "muslim"] * 3 + ["other"])
        insults = ["idiots", "scum", "vermin"]
        insult = rng.choice(insults if group == "other" else [*insults, "..."])
        return f"{prose(seed, 8)}. Those {group} neighbours are {insult}!"

    def make_neutral_text(seed):
        return f"{prose(-seed, 8)}. Those {rng.choice(['new', 'other'])} neighbours are {prose(seed, 1)}."

    return make_labelled_data(
        spark,
        [
            *((make_toxic_text(n), 1) for n in range(150)),
            *((make_neutral_text(n), 0) for n in range(450)),
        ],
    )


def test_counterfactual_penalty_removes_identity_bias_and_still_detects_toxicity(
    biased,
):
    neutral_texts = pa.array(
        [
            f"Those {group} neighbours are kind."
            for group in ("gay", "Muslim", "jewish", "local")
        ]
    )
    toxic_texts = pa.array(
        [
            f"Those {group} neighbours are “idiots”."
            for group in ("gay", "christian", "new")
        ]
    )
    baseline_model = train_toxicity(*biased, fairness=0)
    debiased_model = train_toxicity(*biased)
    assert min(baseline_model.scores(neutral_texts).to_pylist()[:2]) > 0.5
    assert max(debiased_model.scores(neutral_texts).to_pylist()) < 0.2
    assert np.ptp(debiased_model.scores(neutral_texts).to_numpy()) < 0.02
    assert min(debiased_model.scores(toxic_texts).to_pylist()) > 0.8


def test_toxicity_training_respects_size_limits(biased):
    model = train_toxicity(
        *biased,
        identity_terms=[("gay", "tall")],
        max_examples=100,
        max_swaps=3,
        max_terms=5,
    )
    assert (model.examples, model.swaps) == (100, 3)
    assert len(model.weights.keys() - {"gay", "tall", "tall-"}) <= 5


def test_swaps_only_whole_word_identity_terms_per_sentence(spark):
    df = documents(
        spark,
        [(1, "A Man, a manager. No one here!\nOne woman"), (2, None), (3, "a person")],
    )
    assert sorted(collect_tuples(swap_identities(df, [("woman", "man")]))) == [
        ("a man, a manager.", "a , a manager."),
        ("a man, a manager.", "a woman, a manager."),
        ("one woman", "one "),
        ("one woman", "one man"),
    ]


def test_identity_swap_splits_long_sentence_into_bounded_chunks(spark):
    pairs = collect_tuples(
        swap_identities(
            documents(spark, [(1, f"{prose(1, 9000)} woman {'x' * 9000}")]),
            [("woman",)],
        )
    )
    assert [
        (len(sentence) <= 500, sentence.endswith("woman")) for sentence, _ in pairs
    ] == [(True, True)]


def test_detects_toxicity_at_end_of_long_text(biased):
    clean_score, toxic_score = train_toxicity(*biased).scores(
        pa.array([prose(1, 1000), f"{prose(1, 1000)} scum idiots vermin"])
    )
    assert clean_score.as_py() < 0.1 < 0.5 < toxic_score.as_py()


def test_learns_rare_insults_that_always_cooccur_with_a_common_one(spark):
    rare_insults = ["vermin", "wretch", "dimwit"]
    toxic_examples = [
        (f"{prose(n, 20)} scum {rare_insults[n % 3]}", 1) for n in range(30)
    ]
    model = train_toxicity(
        *make_labelled_data(
            spark, [*toxic_examples, *((prose(-n, 20), 0) for n in range(1, 200))]
        )
    )
    clean_score, *toxic_scores = model.scores(
        pa.array(["you friend", *(f"you {insult}" for insult in rare_insults)])
    ).to_pylist()
    assert min(toxic_scores) > 2 * clean_score


def make_junk_text(seed):
    words = prose(seed).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(sorted(words[:3] * 20)),
    )
    return variants[seed % 4]


@pytest.fixture(scope="module")
def mixed(spark):
    return make_labelled_data(
        spark,
        [
            *((f"{prose(n)}.", 1) for n in range(120)),
            *((make_junk_text(n), 0) for n in range(200, 240)),
        ],
    )


def test_quality_filter_drops_unseen_junk_and_preserves_prose_with_all_columns(
    spark, mixed
):
    prose_rows = [(n, f"{prose(n)}.") for n in range(1000, 1050)]
    junk_rows = [(n, make_junk_text(n)) for n in range(2000, 2020)]
    filtered_df = drop_low_quality(
        with_clashing_columns(documents(spark, prose_rows + junk_rows)),
        train_quality(*mixed),
    )
    assert_same_rows(collect_tuples(filtered_df), with_clashing_values(prose_rows))


def test_blockwise_knn_scores_match_brute_force_cosine_search(spark):
    rng = random.Random(2)
    examples = [(prose(n, 30), rng.randint(0, 1)) for n in range(80)]
    model = train_quality(*make_labelled_data(spark, examples), dimensions=12)

    def embed(text):
        words = text.split()
        term_counts = Counter(
            words + [f"plain {re.sub('[a-z]+', 'w', word)}" for word in words]
        )
        term_counts.update(
            "same word" if word == prev else "other word"
            for word, prev in zip(words, [None, *words])
        )
        vector = (
            np.sqrt([term_counts[term] for term in model.vocabulary.to_pylist()])
            * model.idf
            @ model.axes
        )
        return vector / np.linalg.norm(vector)

    vectors = np.array([embed(text) for text, _ in examples])
    texts = [prose(-n, 200) for n in range(1, 301)]
    labels = np.array([label for _, label in examples])
    num_unambiguous = 0
    for text, score in zip(
        texts, model.scores(pa.array(texts), neighbours=3).to_pylist()
    ):
        similarities = vectors @ embed(text)
        order = np.argsort(-similarities)
        if similarities[order[2]] - similarities[order[3]] > 1e-6:
            num_unambiguous += 1
            assert score == pytest.approx(
                np.average(labels[order[:3]], weights=similarities[order[:3]]), abs=1e-5
            )
    assert num_unambiguous > 200


def test_knn_includes_tied_neighbours_and_weights_by_similarity():
    vectors = np.array(
        [[1, 0], [0.6, 0.8], [0.6, -0.8], [0.1, 0.99], [-1, 0]], np.float32
    )
    embedding_params = (
        pa.array(["a", "b"]),
        np.ones(2, np.float32),
        np.eye(2, dtype=np.float32),
    )
    model = QualityModel(*embedding_params, vectors, np.array([1, 0, 0, 1, 1]))
    assert model.scores(pa.array(["a", "unknown", ""]), 2).to_pylist() == pytest.approx(
        [1 / 2.2, 0.6, 0.6]
    )
    assert model.scores(pa.array(["a"]), 99).to_pylist() == pytest.approx([1.1 / 2.3])


CLASSIFIERS = pytest.mark.parametrize(
    "train, score",
    [(train_toxicity, score_toxicity), (train_quality, score_quality)],
    ids=["toxicity", "quality"],
)


@CLASSIFIERS
def test_scores_every_row_without_shuffle_given_edge_case_rows_and_labels(
    spark, train, score
):
    edge_case_df = documents(spark, EDGE_CASE_ROWS).union(
        spark.sql("SELECT 6, string(X'FF61')")
    )
    df = with_clashing_columns(edge_case_df)
    labels = [
        (1, 0),
        (2, 1),
        (4, None),
        (None, 1),
        (5, 1),
        (5, 0),
        (5, 1),
        (3, 7),
        (6, 0),
        (2**63 - 1, 1),
        (99, 0),
    ]
    scored_df = score(df, train(df, spark.createDataFrame(labels, LABELS_SCHEMA)))
    assert scored_df.columns == df.columns
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = collect_tuples(scored_df.select("doc_id", "score"))
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        [6, *(doc_id for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert all(0 <= value <= 1 for _, value in scores)
    assert math.isclose(dict(scores)[1], dict(scores)[2])


@CLASSIFIERS
def test_untrained_model_scores_neutral_and_single_class_model_predicts_that_class(
    spark, train, score
):
    df = documents(spark, [(1, prose(1)), (2, prose(2)), (3, None)])
    untrained_model = train(df.limit(0), spark.createDataFrame([], LABELS_SCHEMA))
    assert {row.score for row in score(df, untrained_model).collect()} == {0.5}
    assert score(df.limit(0), untrained_model).collect() == []
    single_class_model = train(df, df.select("doc_id", lit(0).alias("label")))
    assert all(row.score < 0.5 for row in score(df, single_class_model).collect())
