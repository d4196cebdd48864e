"""Extract the main text of web pages using a minimum cut over their text blocks.

Each block is a node. Its source or sink capacity is the classifier's log-odds that it is content, plus the evidence
from the markup. Edges between consecutive blocks and between DOM siblings penalize labelling neighbours differently.
The minimum cut is the lowest-cost labelling: it keeps a short line inside an article and drops a long one surrounded
by menus. Pages are processed independently, so no shuffle is needed.

The classifier uses only text and layout features. It is trained on the pages in the corpus whose markup identifies
the article, and generalizes to pages without such markup.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    create_map,
    exists,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    right,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from quoteloom.llm.batches import apply_batch_kernel, sanitize_text
from quoteloom.llm.html_blocks import BLOCKS_SCHEMA, blocks_of
from quoteloom.llm.min_cut import find_source_partition
from quoteloom.llm.rows import sample_by_hash

# Mean and precision (L2 regularization strength) of the Gaussian prior on the classifier weights.
PRIOR_WEIGHTS = {
    "bias": -4.0,
    "size": 0.6,
    "links": -4.0,
    "container": 3.0,
    "sentence": 0.5,
    "paragraph": 0.5,
    "heading": 1.5,
}
PRIOR_PRECISION = 4.0

# In log-odds: the cap on classifier scores, the markup evidence per zone, and the penalty for separating neighbours.
MAX_CONFIDENCE = 4.0
ZONE_EVIDENCE = {"main": 10.0, "unknown": 0.0, "outside": -6.0, "chrome": -10.0}
SMOOTHNESS = 2.0
# Capacities are scaled by this factor and rounded to integers so that flows are exact.
RESOLUTION = 100


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression `weights` and the training block count. With no examples, weights are `PRIOR_WEIGHTS`."""

    weights: dict[str, float]
    examples: int


def _extract_blocks() -> Column:
    fields = {
        "text": pa.string(),
        "tag": pa.string(),
        "zone": pa.string(),
        "link_share": pa.float64(),
    }
    fields |= {
        "container_share": pa.float64(),
        "container": pa.int32(),
        "steps": pa.int32(),
    }

    def segment_pages(pages: pa.Array) -> pa.ListArray:
        return pa.array(map(blocks_of, pages.to_pylist()), pa.list_(pa.struct(fields)))

    return apply_batch_kernel(
        lambda: segment_pages, BLOCKS_SCHEMA, sanitize_text("html")
    )


def _block_features(block: Column) -> dict[str, Column]:
    """Build the classifier's feature columns. Rounding limits them to about 50,000 distinct combinations."""
    features = {
        "bias": lit(1),
        "size": F.round(log(least(length(block.text), lit(1000))), 1),
        "links": F.round(block.link_share, 1),
        "container": F.round(block.container_share, 1),
        "sentence": right(block.text, lit(1)).isin(*".!?:。！？"),
        "paragraph": block.tag.isin("p", "blockquote", "pre"),
        "heading": block.tag.rlike("^h[1-6]$"),
    }
    return {name: value.cast("double") for name, value in features.items()}


def train_block_classifier(pages: DataFrame, max_pages: int = 1000) -> BlockClassifier:
    """Fit the classifier on at most `max_pages` of `pages(url, html)`, deriving labels from their markup.

    Only pages whose markup identifies the article provide examples. Pages are weighted equally, regardless of their
    block count.
    """
    sample = sample_by_hash(pages.select("url", "html"), ["url", "html"], max_pages)
    block = col("block")
    has_main_zone = exists("blocks", lambda x: x.zone == "main")
    blocks = sample.select(_extract_blocks().alias("blocks")).select(
        size("blocks").alias("peers"),
        explode(when(has_main_zone, col("blocks"))).alias("block"),
    )
    grouped = blocks.groupBy(
        array(*_block_features(block).values()).alias("inputs"),
        (block.zone == "main").alias("label"),
    )
    sample_weight = F.round(F.sum(1 / col("peers")), 6)
    rows = sorted(
        grouped.agg(sample_weight.alias("weight"), count("*").alias("blocks")).collect()
    )

    features = np.array([row.inputs for row in rows]).reshape(-1, len(PRIOR_WEIGHTS))
    labels = np.array([row.label for row in rows], float)
    sample_weights = np.array([row.weight for row in rows])
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    # The second derivative of the logistic loss is at most 1/4, so steps using this Hessian bound can't overshoot.
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + PRIOR_PRECISION * np.eye(len(prior))
    for _ in range(200):
        errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
        gradient = features.T @ (sample_weights * errors) + PRIOR_PRECISION * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return BlockClassifier(
        dict(zip(PRIOR_WEIGHTS, weights.tolist())), sum(row.blocks for row in rows)
    )


def _content_gain(block: Column, classifier: BlockClassifier) -> Column:
    """Compute a block's terminal capacity, positive for content. Links get no bonus for being inside the article."""
    log_odds = sum(
        classifier.weights[name] * value
        for name, value in _block_features(block).items()
    )
    clipped = greatest(least(log_odds, lit(MAX_CONFIDENCE)), lit(-MAX_CONFIDENCE))
    evidence = create_map(
        *(lit(item) for pair in ZONE_EVIDENCE.items() for item in pair)
    )[block.zone]
    discounted = least(evidence, evidence * (1 - block.link_share))
    return F.round(
        (clipped + when(block.tag == "h1", evidence).otherwise(discounted)) * RESOLUTION
    ).cast("int")


def label_blocks(nodes: list[dict]) -> list[bool]:
    """Return whether each of a page's blocks is content, given its `gain`, `container` and `steps`."""
    base_capacity = round(SMOOTHNESS * RESOLUTION)
    edges = []
    last_index_by_container = {}
    for index, node in enumerate(nodes):
        if index:
            # Siblings have a tree distance of 2.
            edges.append((index - 1, index, base_capacity // max(node["steps"] - 1, 1)))
        sibling = last_index_by_container.get(node["container"], index - 1)
        if sibling < index - 1:
            edges.append((sibling, index, base_capacity // 4))
        last_index_by_container[node["container"]] = index
    return find_source_partition([node["gain"] for node in nodes], edges)


def extract_main_text(pages: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Add a `text` column with the content blocks of `html` in page order, joined by single spaces.

    Null, empty and boilerplate-only pages produce an empty string. A block is dropped if both labels have the same
    cost. Duplicate rows produce identical text.
    """

    def build_node(block: Column) -> Column:
        gain = _content_gain(block, classifier).alias("gain")
        return struct(
            gain, block.container.alias("container"), block.steps.alias("steps")
        )

    def label_batch(graphs: pa.ListArray) -> pa.ListArray:
        return pa.array(map(label_blocks, graphs.to_pylist()), pa.list_(pa.bool_()))

    # Store intermediate results in the output column to avoid overwriting any other column.
    segmented = pages.withColumn("text", _extract_blocks())
    labels = apply_batch_kernel(
        lambda: label_batch,
        "array<boolean>",
        transform("text", build_node),
        slice_bytes=2**16,
    )
    labelled = segmented.withColumn(
        "text",
        zip_with(
            "text", labels, lambda block, is_content: when(is_content, block.text)
        ),
    )
    return labelled.withColumn("text", array_join("text", " "))
