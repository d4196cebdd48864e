"""Tests for main-text extraction. All pages are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.html_blocks import blocks_of
from quoteloom.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    label_blocks,
    train_block_classifier,
)
from quoteloom.llm.min_cut import find_source_partition
from tests.llm.corpus import get_physical_plan, prose, with_clashing_columns
from tests.support import assert_same_rows, collect_tuples

PAGES_SCHEMA = "url string, html string"
A, B, C, NOISE = (f"{prose(name, 50)}." for name in "ABCN")
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in ("Home", "News", "Sport", "About")
    )
    + "</ul>"
)

LAYOUTS = {
    "semantic": (
        f"<!DOCTYPE html><head><title>T</title><style>p{{}}</style><script>var a='</p><p>x'</script></head>"
        f"<header><h1>Site</h1><nav>{MENU}</nav></header><div class='cookie-notice'><p>{NOISE}</div>"
        f"<main><article><header><h1>Title</h1></header><p>{A}<div class=ad>{NOISE}</div><p>Yes."
        f"<h2 id=related>More</h2><aside><p>{NOISE}</aside><ul><li>one<li>two</ul>"
        f"<p>{B}<form><p>{NOISE}<input></form>{MENU}"
        f"<section id=comments><article><p>{NOISE}<p>{NOISE}</article></section></article></main>"
        f"<div><p>{NOISE}</div><footer>{NOISE}",
        f"Title {A} Yes. More one two {B}",
    ),
    "classes": (
        f"<body class='sidebar-left'><form><div class='page has-sidebar'><div id=topNav>{MENU}</div>"
        f"<div class='entry-content tag-social'><h1><a href=/>Title</a></h1><p>{A}</p><p hidden>{NOISE}</p>"
        f"<p>See <a href=/x>this</a>!</p><p style='display: none'>x</p></div><div id=sidebar><p>{NOISE}</p></div>",
        f"Title {A} See this!",
    ),
    "unmarked": (
        f"<div>{MENU}</div><div><div>Buy now</div></div><div><h2>Title</h2><p>{A}</p><p>No.</p><p>{B}</p><p>{C}</p>"
        f"</div><div>{MENU}</div><div><div>&copy; 2024 Example</div></div>",
        f"Title {A} No. {B} {C}",
    ),
    "column": (
        f"<main><div><p>{NOISE}</div><h1>Title</h1><div class=post-body><p>{A}</div><section><p>{NOISE}</section>",
        f"Title {A}",
    ),
    "all in a form": (
        f"<form>{MENU}<div id=content><p>{A}</div><div class=footer>{NOISE}</div></form>",
        A,
    ),
    "teasers": (
        f"<div><p>{A}<p>{B}</div><div>"
        + "<article><h3><a href=/>Another story</a></h3>Read on</article>" * 3,
        f"{A} {B}",
    ),
    "endless reference": (f"<article>a&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}"),
    "table": (
        f"<table><tr><td>{MENU}<td><p>{A}<p>{B}<tr><td><a href=/>Imprint</a></table>",
        f"{A} {B}",
    ),
    "references": (
        "\ufeff<ARTICLE><P> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600; <b>bo</b>ld<br>1 < 2&nbsp;<!-- c --><![if x]></p>",
        "a&b <p> é\U0001f600 bold 1 < 2",
    ),
    "plain": (A, A),
    "furniture": (f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
    "null": (None, ""),
    "empty": ("", ""),
    "deep": ("<article>" + "<div>" * 20_000 + A + "</span>" * 20_000, A),
    "long": ("<article>" + f"<p>{A}<p class=ad>x" * 5000, " ".join([A] * 5000)),
}


def test_min_cut_matches_brute_force_optimum():
    rng = random.Random(9)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(gains)), 2), rng.randint(0, 5))
            for _ in range(rng.randint(0, 12))
        ]

        def score_partition(labels):
            cut_capacity = sum(
                capacity for u, v, capacity in edges if labels[u] != labels[v]
            )
            return sum(
                gain * is_selected for gain, is_selected in zip(gains, labels)
            ) - cut_capacity, -sum(labels)

        assert tuple(find_source_partition(gains, edges)) == max(
            product([False, True], repeat=len(gains)), key=score_partition
        )


def test_only_close_neighbours_override_low_confidence_block_label():
    def get_labels(gains, steps):
        return label_blocks(
            [
                {"gain": gain, "container": n, "steps": steps}
                for n, gain in enumerate(gains)
            ]
        )

    assert get_labels([900, -150, 900], steps=2) == [True, True, True]
    assert get_labels([-900, 150, -900], steps=2) == [False, False, False]
    assert get_labels([900, -150, 900], steps=8) == [True, False, True]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            '< </ > <! <![ <? &# &#x & ; - " = / p li td a main nav script 99999999 \0'.split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        block["text"] and block["steps"] >= 0 for block in blocks_of("".join(fragments))
    )


@pytest.mark.parametrize("taught_by", ["nothing", "these pages", "other pages"])
def test_extracts_main_text_from_every_layout(spark, sample_folder, taught_by):
    rows = [(name, html) for name, (html, _) in LAYOUTS.items()] + [(None, A)] * 2
    pages_df = with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    sample_pages_df = spark.read.parquet(f"{sample_folder}/pages.parquet")
    classifier = train_block_classifier(
        {"nothing": pages_df.limit(0), "these pages": pages_df}.get(
            taught_by, sample_pages_df
        )
    )
    assert (
        (classifier.weights == PRIOR_WEIGHTS)
        == (classifier.examples == 0)
        == (taught_by == "nothing")
    )

    extracted_df = extract_main_text(pages_df, classifier)
    expected = [(name, text) for name, (_, text) in LAYOUTS.items()] + [(None, A)] * 2
    assert_same_rows(collect_tuples(extracted_df.select("url", "text")), expected)
    assert extracted_df.columns == [*pages_df.columns, "text"]
    assert "Exchange" not in get_physical_plan(extracted_df)
