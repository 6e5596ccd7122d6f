"""Extract the main content of a web page by classifying its text blocks.

Follows Kohlschütter et al., "Boilerplate Detection using Shallow Text Features": a decision tree uses
the word count and link density of a block and its two neighbours. Additional features cover markup hints
and the amount of text in sibling blocks, which helps keep one-word paragraphs and drop long comments.
"""

import csv
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from trophylake.llm.decision_tree import Tree, predict, fit_tree
from trophylake.llm.html_blocks import (
    ARTICLE,
    MAIN_AREA,
    NAMED_ARTICLE,
    Block,
    BlockContext,
    extract_text_blocks,
)

# Synthetic pages in common layouts. Each row is an HTML fragment labelled as article text or boilerplate.
LABELLED_BLOCKS_PATH = Path(__file__).parent / "data" / "labelled_blocks.csv"

_N_VARIANTS = 10
_SENTINEL_BLOCK = Block("", 0, 0.0, BlockContext())
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# A class such as "post-date" may only mark metadata, whereas an <article> element is rarely misused.
_MIN_MARKER_COVERAGE = {ARTICLE: 0.05, NAMED_ARTICLE: 0.3, MAIN_AREA: 0.1}


class BlockFeatures(NamedTuple):
    in_furniture: bool
    in_content: bool
    beside_article: bool
    is_title: bool
    is_prose_tag: bool
    link_density: float
    n_words: int
    previous_link_density: float
    previous_n_words: int
    next_link_density: float
    next_n_words: int
    container_share: float


def _count_non_link_words(blocks: Iterable[Block]) -> float:
    return sum(
        block.n_words * (1 - block.link_density)
        for block in blocks
        if block.place.tag != "h1"
    )


def _find_article_wrapper(blocks: Sequence[Block]) -> int:
    """Return the id of the element that is marked as boilerplate but actually wraps the article, or 0.

    Some sites wrap the whole page in a ``<form>`` or a ``class="with-sidebar"``. An element qualifies if there is no
    content marker outside it, and it has a title plus either a content marker or more non-link text than the rest
    of the page.
    """

    def has_content_marker(section: Sequence[Block]) -> bool:
        return any(block.place.content and block.place.tag != "h1" for block in section)

    sections = defaultdict(list)
    for block in blocks:
        sections[block.place.furniture].append(block)
    if has_content_marker(sections[0]):
        return 0
    ids_with_title = {
        block.place.furniture for block in blocks if block.place.tag == "h1"
    }
    return max(
        [0, *sorted(ids_with_title)],
        key=lambda i: (
            has_content_marker(sections[i]),
            _count_non_link_words(sections[i]),
        ),
    )


def _select_content_marker(blocks: Sequence[Block]) -> int:
    """Return the strongest content marker that meets its minimum text coverage, or 0."""
    for marker, min_coverage in _MIN_MARKER_COVERAGE.items():
        marked_blocks = [block for block in blocks if block.place.content >= marker]
        if marked_blocks and _count_non_link_words(
            marked_blocks
        ) >= min_coverage * _count_non_link_words(blocks):
            return marker
    return 0


def _compute_container_shares(
    blocks: Sequence[Block], non_boilerplate_ids: Sequence[int]
) -> list[float]:
    """Return the non-link word count of each block's container, relative to the page's largest container."""
    block_counts = Counter(block.place.containers[0] for block in blocks)
    containers = [
        inner if block_counts[inner] > 1 else outer
        for inner, outer in (block.place.containers for block in blocks)
    ]
    word_counts = Counter()
    for container, block in zip(containers, blocks):
        word_counts[container] += _count_non_link_words([block]) * (
            block.place.furniture in non_boilerplate_ids
        )
    max_word_count = max(word_counts.values(), default=0)
    return [
        (word_counts[container] + 1) / (max_word_count + 1) for container in containers
    ]


def extract_block_features(blocks: Sequence[Block]) -> list[BlockFeatures]:
    non_boilerplate_ids = (0, _find_article_wrapper(blocks))
    marker = _select_content_marker(
        [block for block in blocks if block.place.furniture in non_boilerplate_ids]
    )
    # Fall back to container word counts only when the markup doesn't identify the article.
    shares = (
        [1.0] * len(blocks)
        if marker
        else _compute_container_shares(blocks, non_boilerplate_ids)
    )
    return [
        BlockFeatures(
            block.place.furniture not in non_boilerplate_ids,
            block.place.content > 0,
            # The title often precedes the element marked as the article body.
            block.place.content
            < (min(marker, MAIN_AREA) if block.place.tag == "h1" else marker),
            block.place.tag == "h1",
            block.place.tag in _PROSE_TAGS,
            block.link_density,
            block.n_words,
            previous.link_density,
            previous.n_words,
            following.link_density,
            following.n_words,
            share,
        )
        for previous, block, following, share in zip(
            [_SENTINEL_BLOCK, *blocks], blocks, [*blocks[1:], _SENTINEL_BLOCK], shares
        )
    ]


def load_labelled_pages(path: Path = LABELLED_BLOCKS_PATH) -> list[tuple[str, str]]:
    """Load one ``(html, article)`` pair per page from a CSV with columns ``page``, ``is_article`` and ``markup``."""
    with path.open(encoding="utf-8", newline="") as file:
        pages = [
            list(rows) for _, rows in groupby(csv.DictReader(file), itemgetter("page"))
        ]
    return [
        (
            "".join(row["markup"] for row in rows),
            "\n\n".join(
                block.text
                for row in rows
                if row["is_article"] == "1"
                for block in extract_text_blocks(row["markup"])
            ),
        )
        for rows in pages
    ]


def train_block_classifier(
    pages: Iterable[tuple[str, str]], max_depth: int = 8
) -> Tree:
    """Train a block classifier on ``(html, article)`` pairs. With no training blocks, the tree keeps every block.

    Each page is augmented into several variants with some blocks omitted, and a split must help more than one
    block. This yields varied contexts from few pages and avoids overfitting to incidental neighbours.
    """
    features, labels = [], []
    for page, article in pages:
        blocks, article_texts = extract_text_blocks(page), set(article.split("\n\n"))
        for variant_index in range(_N_VARIANTS):
            variant = [
                block
                for index, block in enumerate(blocks)
                if index % _N_VARIANTS != variant_index
            ]
            features += extract_block_features(variant)
            labels += [block.text in article_texts for block in variant]
    return fit_tree(
        np.array(features, float),
        np.array(labels, bool),
        max_depth,
        split_price=_N_VARIANTS,
    )


def extract_main_text(page: str | None, tree: Tree) -> str:
    blocks = extract_text_blocks(page)
    return "\n\n".join(
        block.text
        for block, row in zip(blocks, extract_block_features(blocks))
        if predict(tree, row)
    )


def with_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a ``text`` column with the article blocks of each full ``html`` page, in order and separated by blank lines.

    ``tree`` defaults to a classifier trained on the bundled labelled data. Null, empty and text-free pages
    yield an empty string, and malformed HTML never raises. All rows are kept, including duplicates, and an
    existing ``text`` column is replaced. No shuffle is needed; time and memory scale with page length.
    """
    classifier = train_block_classifier(load_labelled_pages()) if tree is None else tree

    @arrow_udf("string")
    def extract_main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), classifier) for page in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract_main_text_udf("html"))
