"""Extract the main text of web pages by labelling their blocks with a minimum cut.

The classifier's log-odds for a block set its edge capacity to the content or boilerplate terminal.
Smoothness edges connect blocks that are consecutive or close in the element tree, so a short heading
is kept with its article and a long sentence is dropped with its sidebar.

The classifier needs no manual labels. It is trained on blocks that can be labelled from their markup,
and generalizes to the remaining blocks.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from viewtide.llm.batches import decoded, iter_text_chunks
from viewtide.llm.frames import bounded_sample
from viewtide.llm.html_blocks import (
    CHROME,
    CONTENT,
    HEADING_TAGS,
    UNMARKED,
    TextBlock,
    has_content_markup,
    parse_blocks,
    tree_distance,
)
from viewtide.llm.min_cut import find_min_cut_labels

# All in log-odds: the cap on the text score, the markup adjustments, and the costs of separating neighbours.
_MAX_TEXT_ODDS = 5.0
_CONTENT_ODDS = 6.0
_CHROME_ODDS = -14.0
_OUTSIDE_CONTENT_ODDS = -4.0
# Lower bound on a heading's text score, since headings are naturally short.
_MIN_HEADING_LOG_ODDS = -1.0
_ADJACENT_COST = 2.0
_SIBLING_COST = 0.5
_MAX_DISTANCE = 8
_CAPACITY_PER_LOG_ODDS = 100
# Strength of L2 regularization towards the default weights, and the number of Newton iterations.
_PRIOR_STRENGTH, _NEWTON_STEPS = 50.0, 100


class BlockClassifier(NamedTuple):
    """Logistic regression weights for detecting content blocks. The defaults favour long sentences without links."""

    bias: float = 0.0
    doublings_of_length: float = 1.5
    link_share: float = -4.0
    ends_sentence: float = 1.0


def fit_block_classifier(pages_df: DataFrame, max_pages: int = 2000) -> BlockClassifier:
    """Train on the markup-labelled blocks of at most ``max_pages`` pages, sampled by the hash of ``page_id``.

    With fewer labelled blocks, the result stays closer to the default weights.
    """

    @arrow_udf("array<array<double>>")
    def build_examples(htmls: pa.Array) -> pa.Array:
        labelled_pages = (
            [block for block in parse_blocks(html) if block.box.marking != UNMARKED]
            for html in decoded(htmls)
        )
        rows = [
            [
                (float(block.box.marking == CONTENT), *_extract_features(block))
                for block in page
            ]
            for page in labelled_pages
        ]
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    sample_df = bounded_sample(pages_df.select("page_id", "html"), max_pages, "page_id")
    # Safe to collect: features are rounded, so there are at most a few thousand distinct examples.
    counts_df = (
        sample_df.select(explode(build_examples("html")).alias("example"))
        .groupBy("example")
        .count()
    )
    examples = np.array(
        sorted([*row.example, row["count"]] for row in counts_df.collect())
    )
    return (
        _fit_logistic_regression(examples[:, 1:-1], examples[:, 0], examples[:, -1])
        if len(examples)
        else BlockClassifier()
    )


def extract_main_text(
    pages_df: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each full ``html`` page, in document order, one per line.

    Scripts, styles and hidden elements are always excluded. Malformed or truncated markup is parsed on a
    best-effort basis. Null pages, empty pages and pages without content produce an empty string. A block is
    dropped if keeping and dropping it cost the same. All rows are preserved, and an existing ``text`` column
    is replaced. No shuffle is required.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in iter_text_chunks(batches):
            yield pa.array(
                [extract_page_text(html, classifier) for html in decoded(htmls)],
                pa.string(),
            )

    # Mark the UDF nondeterministic so Spark doesn't run it once for a downstream filter and again for the column.
    return pages_df.withColumn("text", extract.asNondeterministic()("html"))


def extract_page_text(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    blocks = parse_blocks(html)
    has_marked_content = has_content_markup(blocks)
    terminal_capacities = [
        round(
            _CAPACITY_PER_LOG_ODDS
            * _content_log_odds(block, classifier, has_marked_content)
        )
        for block in blocks
    ]
    edges = (
        (src, dst, round(_CAPACITY_PER_LOG_ODDS * cost))
        for src, dst, cost in _smoothness_edges(blocks)
    )
    return "\n".join(
        block.text
        for block, is_content in zip(
            blocks, find_min_cut_labels(terminal_capacities, edges)
        )
        if is_content
    )


def _extract_features(block: TextBlock) -> tuple[float, ...]:
    # Clamp the length feature: headings are also short, so it is uninformative below a minimum length.
    log2_length = max(round(2 * math.log2(len(block.text) / 64)) / 2, -1.0)
    ends_sentence = block.text.rstrip("\"'”’»)").endswith(tuple(".!?…。"))
    return 1.0, log2_length, round(block.link_share, 1), float(ends_sentence)


def _content_log_odds(
    block: TextBlock, classifier: BlockClassifier, has_marked_content: bool
) -> float:
    log_odds = min(
        max(math.sumprod(classifier, _extract_features(block)), -_MAX_TEXT_ODDS),
        _MAX_TEXT_ODDS,
    )
    if block.box.tag in HEADING_TAGS and not block.link_share:
        log_odds = max(log_odds, _MIN_HEADING_LOG_ODDS)
    if block.box.marking == CHROME:
        return log_odds + _CHROME_ODDS
    if block.box.marking == CONTENT:
        return log_odds + _CONTENT_ODDS * (1 - block.link_share / 2)
    return log_odds + _OUTSIDE_CONTENT_ODDS * has_marked_content


def _smoothness_edges(blocks: list[TextBlock]) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to the previous block and to its previous sibling with the same tag and label."""
    last_index_by_key: dict[tuple, int] = {}
    for index, (_, _, element) in enumerate(blocks):
        # Blocks with different markup labels get no edge, so cutting between them costs nothing.
        if index and (previous := blocks[index - 1].box).marking == element.marking:
            yield index - 1, index, _ADJACENT_COST / max(
                tree_distance(previous, element, _MAX_DISTANCE) - 1, 1
            )
        sibling_key = (element.parent, element.tag, element.marking)
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], index, _SIBLING_COST
        last_index_by_key[sibling_key] = index


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> BlockClassifier:
    weights = prior = np.array(BlockClassifier())
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    hessian_bound = (features.T * counts) @ features / 4 + _PRIOR_STRENGTH * np.eye(
        len(prior)
    )
    for _ in range(_NEWTON_STEPS):
        residuals = labels - (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * residuals) - _PRIOR_STRENGTH * (
            weights - prior
        )
        weights = weights + np.linalg.solve(hessian_bound, gradient)
    return BlockClassifier(*weights.tolist())
