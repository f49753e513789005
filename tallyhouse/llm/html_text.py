"""Extract the main text of web pages with two-pass, rule-based boilerplate removal.

A page is split into blocks at block-level tags. The first pass classifies each block independently
by length, stop-word density, link density and page region. The second pass resolves the undecided
blocks from their nearest good or bad neighbours (Pomikalek, "Removing Boilerplate and Duplicate
Content from Web Corpora", 2011).
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import slice_batches
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.function_words import ALL_FUNCTION_WORDS
from tallyhouse.llm.html_blocks import Block, split_blocks

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"
# An article block with many words but almost no stop words: keywords, or an unsupported language.
SPARSE = "sparse"

_WORDS = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in code points."""

    short_below: int = 70
    long_from: int = 200
    few_stop_words: float = 0.12
    many_stop_words: float = 0.22
    max_link_density: float = 0.33
    # Text inside article markup needs a much higher link density to count as navigation.
    max_article_link_density: float = 0.66
    # It also has a lower stop-word threshold, which only applies from a minimum word count.
    few_article_stop_words: float = 0.04
    article_words_from: int = 20
    # Minimum length for a block outside the article markup to be good regardless of context.
    long_beside_article_from: int = 400
    stop_words: frozenset[str] = frozenset(ALL_FUNCTION_WORDS)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text of each row of `pages` (`page_id`, `url`, `html`) without a shuffle.

    `text` holds the kept blocks in page order, one per line, with character references decoded and
    whitespace collapsed. `n_chars` is its length; `n_blocks` and `n_kept_blocks` are block counts.
    Null or empty HTML, or a page without main text, yields an empty string. Malformed markup is
    parsed leniently. Null ids and URLs pass through, duplicate rows are preserved, and empty input
    returns no rows.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column="html"):
            page_blocks = [split_blocks(html) for html in batch["html"].to_pylist()]
            main_blocks = [select_main_blocks(blocks, rules) for blocks in page_blocks]
            texts = [
                "\n".join(block.text for block in blocks) for blocks in main_blocks
            ]
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": pa.array(texts, pa.string()),
                    "n_chars": list(map(len, texts)),
                    "n_blocks": list(map(len, page_blocks)),
                    "n_kept_blocks": list(map(len, main_blocks)),
                }
            )

    return pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    ).mapInArrow(
        extract_partition,
        "page_id bigint, url string, text string, n_chars bigint, n_blocks bigint, "
        "n_kept_blocks bigint",
    )


def select_main_blocks(
    blocks: Sequence[Block], rules: BlockRules = BlockRules()
) -> list[Block]:
    """Return the blocks that make up a page's main text.

    If the page has article markup, the article is classified first, excluding embedded asides, and
    its boundaries count as good neighbours. Blocks outside it are then classified with stricter
    thresholds. The page boundaries count as bad neighbours.
    """
    labels = [classify_block(block, rules) for block in blocks]
    level = _select_article_level(blocks, labels)
    if level:
        indices = [
            i
            for i, block in enumerate(blocks)
            if block.level >= level and not block.aside
        ]
        article = [blocks[i] for i in indices]
        article_labels = _resolve_sparse_labels(article, [labels[i] for i in indices])
        labels = [
            _demote_outside_article(block, label, rules)
            for block, label in zip(blocks, labels)
        ]
        for idx, label in zip(
            indices, classify_in_context(article, article_labels, in_article=True)
        ):
            labels[idx] = label
    final_labels = classify_in_context(blocks, labels, in_article=False)
    return [block for block, label in zip(blocks, final_labels) if label == GOOD]


def classify_block(block: Block, rules: BlockRules) -> str:
    """Return a block's context-free label (first pass): `GOOD`, `BAD` or a provisional label."""
    length = len(block.text)
    link_limit = (
        rules.max_article_link_density if block.level else rules.max_link_density
    )
    is_headline = block.heading == 1 and block.level > 0
    if block.aside or (block.link_density > link_limit and not is_headline):
        return BAD
    density = _stop_word_density(block.text.lower().split(), rules)
    is_exempt = block.level > 0 and (block.verbatim or block.heading > 0)
    if "©" in block.text and length < rules.long_from and not is_exempt:
        if not block.level or density < rules.many_stop_words:
            return BAD
    if length < rules.short_below:
        return SHORT
    if density >= rules.many_stop_words and (length >= rules.long_from or block.level):
        return GOOD
    if block.level and density < rules.few_article_stop_words and not is_exempt:
        # Retokenise so an article block isn't dropped because punctuation hides its stop words.
        words = _WORDS.findall(block.text.lower())
        if len(words) >= rules.article_words_from:
            if _stop_word_density(words, rules) < rules.few_article_stop_words:
                return SPARSE
    # Don't reject a long block for low stop-word density: its language may have no stop-word list.
    if density >= rules.few_stop_words or length >= rules.long_from or block.level:
        return NEAR_GOOD
    return BAD


def classify_in_context(
    blocks: Sequence[Block], labels: list[str], in_article: bool
) -> list[str]:
    """Resolve provisional labels to `GOOD` or `BAD` from neighbouring blocks (second pass).

    A near-good block needs one good neighbour, unless there are no good blocks at all.
    A short block between a good and a bad block is kept if it is inside an article, is a heading
    that precedes the good block, or shares the good block's parent element.
    """
    boundary_label = GOOD if in_article else BAD
    no_good_blocks = GOOD not in labels
    padded = [*labels, boundary_label]
    for idx, prev_idx, next_idx in _iter_undecided_blocks(labels, NEAR_GOOD):
        padded[idx] = (
            GOOD
            if no_good_blocks or GOOD in (padded[prev_idx], padded[next_idx])
            else BAD
        )
    for idx, prev_idx, next_idx in _iter_undecided_blocks(padded[:-1], SHORT):
        good_neighbours = [i for i in (prev_idx, next_idx) if padded[i] == GOOD]
        if len(good_neighbours) == 1 and not in_article:
            is_content_heading = blocks[idx].heading > 0 and good_neighbours == [
                next_idx
            ]
            keep = (
                is_content_heading
                or blocks[good_neighbours[0]].parent == blocks[idx].parent
            )
        else:
            keep = bool(good_neighbours)
        padded[idx] = GOOD if keep else BAD
    return padded[:-1]


def _stop_word_density(words: list[str], rules: BlockRules) -> float:
    return sum(map(rules.stop_words.__contains__, words)) / len(words)


def _resolve_sparse_labels(blocks: Sequence[Block], labels: list[str]) -> list[str]:
    """Relabel `SPARSE` as `BAD`, or as `NEAR_GOOD` if most prose is in an unsupported language."""
    supported_chars = unsupported_chars = 0
    for block, label in zip(blocks, labels):
        if label == GOOD and not block.heading:
            supported_chars += len(block.text)
        elif label == SPARSE and unicodedata.category(block.text[-1]).startswith("P"):
            unsupported_chars += len(block.text)
    resolved_label = BAD if supported_chars > unsupported_chars else NEAR_GOOD
    return [resolved_label if label == SPARSE else label for label in labels]


def _demote_outside_article(block: Block, label: str, rules: BlockRules) -> str:
    """Demote the label of a block outside the article by one step, except for very long prose."""
    if label == GOOD:
        return GOOD if len(block.text) >= rules.long_beside_article_from else NEAR_GOOD
    return SHORT if label in (NEAR_GOOD, SHORT) else BAD


def _iter_undecided_blocks(
    labels: list[str], target_label: str
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices of each `target_label` block and its nearest good or bad neighbours.

    A neighbour index of -1 means there is none on that side.
    """
    prev_idx, pending = -1, []
    for idx, label in enumerate(labels):
        if label in (GOOD, BAD):
            yield from ((block_idx, prev_idx, idx) for block_idx in pending)
            prev_idx, pending = idx, []
        elif label == target_label:
            pending.append(idx)
    yield from ((block_idx, prev_idx, -1) for block_idx in pending)


def _select_article_level(blocks: Sequence[Block], labels: list[str]) -> int:
    """Return the most specific markup level holding over 20% of the candidate text, or 0 if none.

    The threshold prevents a teaser from being selected as the article.
    """
    sizes = [
        (block.level, len(block.text))
        for block, label in zip(blocks, labels)
        if label != BAD
    ]
    total = sum(size for _, size in sizes)
    for min_level in (2, 1):
        if 5 * sum(size for level, size in sizes if level >= min_level) > total:
            return min_level
    return 0
