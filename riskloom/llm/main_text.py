"""Main text extraction from web pages using two-pass block classification (based on Pomikalek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. The second
reclassifies ambiguous blocks using their nearest good or bad neighbours. Markup is used where available: menus,
footers, adverts and similar boilerplate are bad, and the boundaries of a marked-up article count as good neighbours.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from riskloom.llm.columns import (
    apply_text_udf,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from riskloom.llm.html_blocks import TextBlock, Element, parse_page
from riskloom.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, and stop-word densities assume a short stop-word list."""

    max_link_share: float = 0.3
    max_link_share_in_article: float = 0.7
    short_length: int = 70
    long_length: int = 160
    few_stop_words: float = 0.08
    many_stop_words: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        """Return the page's good blocks in document order, separated by blank lines."""
        blocks, elements = parse_page(html)
        boilerplate = _find_boilerplate_elements(elements)
        labels = [
            BAD if block.element in boilerplate else self.label(block)
            for block in blocks
        ]
        article = _find_article_elements(
            elements,
            boilerplate,
            [b for b, label in zip(blocks, labels, strict=True) if label == GOOD],
        )
        if article:
            # An inline advert does not end the article, so drop boilerplate before it can affect neighbouring blocks.
            blocks = [
                block
                for block in blocks
                if block.element in article and block.element not in boilerplate
            ]
            labels = [self.label(block, in_article=True) for block in blocks]
        return "\n\n".join(
            _reclassify_by_context(blocks, labels, edge=GOOD if article else BAD)
        )

    def label(self, block: TextBlock, in_article: bool = False) -> str:
        """Classify one block (first pass). Within an article, low stop-word density is ambiguous rather than bad."""
        if block.link_share > (
            self.max_link_share_in_article if in_article else self.max_link_share
        ):
            return LIKELY if in_article and block.element.in_heading else BAD
        if len(block.text) < self.short_length:
            return LIKELY if in_article else SHORT
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_word_density >= self.many_stop_words
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return LIKELY if in_article or stop_word_density >= self.few_stop_words else BAD


DEFAULT_RULES = BlockRules()


def extract_main_text(
    pages: DataFrame, html_col: str = "html", rules: BlockRules = DEFAULT_RULES
) -> DataFrame:
    """Add the extracted ``text`` and its length ``n_chars``, replacing any existing columns with those names.

    Character references are decoded and whitespace within a block is collapsed. A single ``<br>`` becomes a space and
    two end the block. Null pages and pages without main text yield an empty string. Each page is parsed independently
    and in full, regardless of length or nesting depth. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                rules.main_text(page.decode("utf-8-sig", "replace"))
                for page in batch.to_pylist()
            ]
        )

    df = alias_passthrough_columns(
        pages, text=apply_text_udf(html_col, lambda: extract_batch, "string")
    )
    return restore_passthrough_columns(
        df, pages, {"text": col("text"), "n_chars": length("text").cast("bigint")}
    )


def _find_boilerplate_elements(elements: list[Element]) -> set[Element]:
    """Return the elements marked as boilerplate, including their descendants.

    A form or named wrapper that contains the title and most of the page is treated as layout, not boilerplate.
    Headings in an article's own header are treated as article content.
    """
    marks = {None: frozenset()}
    in_landmark = {None: False}
    for element in elements:
        is_layout = (
            element.holds_title
            and 2 * element.n_chars > elements[0].n_chars
            and "header" not in element.marks
        )
        marks[element] = (
            marks[element.parent]
            if is_layout
            else marks[element.parent] | element.marks
        )
        in_landmark[element] = in_landmark[element.parent] or bool(element.landmark)
    article_headings = {
        e
        for e in elements
        if e.in_heading and in_landmark[e] and marks[e] == {"header"}
    }
    return {element for element in elements if marks[element]} - article_headings


def _find_article_elements(
    elements: list[Element], boilerplate: set[Element], good_blocks: list[TextBlock]
) -> set[Element]:
    """Return the elements in the page's ``article`` landmarks, falling back to ``main`` and then to an empty set.

    A landmark is skipped if it has no text, or if it lacks the title and more good text lies outside it.
    """
    for landmark in ("article", "main"):
        subtree, n_chars, has_title = set(), 0, False
        for element in elements:
            if element.parent in subtree:
                subtree.add(element)
            elif element.landmark == landmark and element not in boilerplate:
                subtree.add(element)
                n_chars = n_chars + element.n_chars
                has_title = has_title or element.holds_title
        if n_chars and (
            has_title
            or n_chars
            >= sum(
                len(block.text) for block in good_blocks if block.element not in subtree
            )
        ):
            return subtree
    return set()


def _reclassify_by_context(
    blocks: list[TextBlock], labels: list[str], edge: str
) -> list[str]:
    """Resolve ambiguous labels from neighbouring blocks (second pass) and return the text of the good blocks.

    ``edge`` is the label assumed before the first block and after the last. A likely block is good if its nearest
    decided neighbour on either side is good. Short blocks are resolved next and need a good neighbour on both sides,
    except that a heading only needs one after it and a sentence needs one on either side. If ``edge`` is bad and
    there are no good blocks, as on very short pages, the longest likely block is promoted first.
    """
    labels = list(labels)
    if edge == BAD and GOOD not in labels and LIKELY in labels:
        likely_indices = (i for i, label in enumerate(labels) if label == LIKELY)
        labels[max(likely_indices, key=lambda i: len(blocks[i].text))] = GOOD
    for ambiguous_label in (LIKELY, SHORT):
        prev_labels = _previous_decided_labels(labels, edge)
        next_labels = _previous_decided_labels(reversed(labels), edge)[::-1]
        for i, block in enumerate(blocks):
            if labels[i] == ambiguous_label:
                good_sides = [next_labels[i] == GOOD, prev_labels[i] == GOOD]
                allow_one_side = ambiguous_label == LIKELY or (
                    block.element.tag == "p" and block.text[-1] in ".!?"
                )
                is_good = (
                    any(good_sides)
                    if allow_one_side
                    else good_sides[0] if block.element.in_heading else all(good_sides)
                )
                labels[i] = GOOD if is_good else BAD
    return [
        block.text for block, label in zip(blocks, labels, strict=True) if label == GOOD
    ]


def _previous_decided_labels(labels: Iterable[str], edge: str) -> list[str]:
    """Return the nearest preceding good or bad label for each position, defaulting to ``edge``."""
    prev_labels = []
    for label in labels:
        prev_labels.append(edge)
        edge = label if label in (GOOD, BAD) else edge
    return prev_labels
