"""Counterfactual data augmentation: swap the identity terms in a sentence and leave the rest unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

# Lowercase identity terms. Terms in the same set are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "transgender",
        "nonbinary",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "japanese",
        "nigerian",
        "american",
        "turkish",
        "polish",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner"),
    (
        "women",
        "men",
        "girls",
        "boys",
        "gays",
        "lesbians",
        "immigrants",
        "refugees",
        "foreigners",
    ),
)

# Matches whole words up to the end of a sentence or line. Sentences over 500 characters are split into chunks.
SENTENCE_PATTERN = r"(?m)(?<!\S)(?=\S)(?:.{0,500}?(?:[.!?](?!\S)|$)|.{0,500}(?!\S))"


def swap_identities(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return one lowercase `(sentence, swapped)` row per sentence, identity term, and replacement from the same set.

    An additional row removes the term, since the mention itself shouldn't matter either. Only whole words are
    replaced. Null texts and sentences without an identity term produce no rows.
    """
    swaps = sorted(
        {
            (old, new)
            for terms in identity_terms
            for old in terms
            for new in (*terms, "")
            if new != old
        }
    )
    swaps = broadcast(
        texts.sparkSession.createDataFrame(swaps, "term string, replacement string")
    )
    sentences = texts.select(
        explode(regexp_extract_all(lower("text"), lit(SENTENCE_PATTERN), 0)).alias(
            "sentence"
        )
    )
    all_terms = lit([term for terms in identity_terms for term in terms]).cast(
        "array<string>"
    )
    mentions = sentences.withColumn(
        "term",
        explode(array_intersect(split("sentence", r"[^\p{L}\p{N}]+"), all_terms)),
    )
    whole_word_pattern = concat(
        lit(r"(?<![\p{L}\p{N}])"), "term", lit(r"(?![\p{L}\p{N}])")
    )
    swapped = regexp_replace("sentence", whole_word_pattern, col("replacement"))
    return mentions.join(swaps, "term").select("sentence", swapped.alias("swapped"))
