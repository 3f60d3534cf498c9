"""Main text extraction from web pages by scoring each page's tree of block elements.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestors. A container's score is
penalized by its link density. The highest-scoring container is extracted along with the siblings that continue it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import map_column
from tastegrid.llm.corpus import sanitize_text
from tastegrid.llm.html_blocks import (
    LIST_TAGS,
    PARAGRAPH_TAGS,
    Node,
    parse_visible_nodes,
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = [1, 1 / 2, 1 / 6, 1 / 9, 1 / 12]
# Latin, Arabic and East Asian commas.
_COMMAS = ",،、，"
_SENTENCE_END_PATTERN = re.compile(r"[.!?。]\W*$")

_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
# Multipliers for a container's own paragraphs when it is marked up as content and when it contains the title. If both
# apply, it also gets a fixed bonus so that even a very short article outscores the unmarked text around it.
_CONTENT_BOOST = 3
_TITLE_BOOST = 2
_BASE_SCORE_BONUS = 10
# Score thresholds for a sibling container: relative to the best container, and absolute.
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id, url, text, n_chars` for each row of `page_id, url, html`, using `parse_main_text`.

    Pages are parsed in full regardless of length or depth, and malformed markup is handled on a best-effort basis. A
    null or empty page, or one without an article, yields empty text. Ties go to the first container. Null ids, null
    URLs and duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """

    def extract_batches(html_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in html_batches:
            yield pa.array(
                [parse_main_text(html) for html in html_batch.to_pylist()], pa.string()
            )

    text = map_column(
        pages.sparkSession, sanitize_text("html"), extract_batches, "string"
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def parse_main_text(html: str) -> str:
    """Return the article text in document order, with character references decoded and whitespace collapsed."""
    nodes = parse_visible_nodes(html)
    if not nodes:
        return ""
    _assign_content_scores(nodes)
    selected = set(
        _collect_with_siblings(_expand_to_article(max(nodes, key=_score_node)))
    )
    for node in nodes:
        if node.parent in selected and not (
            node.is_container_or_list and node.link_density > _MENU_LINK_DENSITY
        ):
            selected.add(node)
    return " ".join(node.text for node in nodes if node.text and node in selected)


def _assign_content_scores(nodes: list[Node]) -> None:
    for node in nodes:
        if node.text:
            length = len(node.text)
            score = (
                min(1, length / _FULL_PARAGRAPH_CHARS)
                + sum(map(node.text.count, _COMMAS))
                + min(3, length // 100)
            )
            # Downweight paragraphs in list items, which are more often comments or teasers than article text.
            if node.parent.tag == "p" and node.parent.parent.tag == "li":
                score *= _ANCESTOR_WEIGHTS[1]
            ancestor = node.container
            # Treat a container whose only child is this text as the paragraph itself.
            if (
                ancestor is node.parent
                and ancestor.parent
                and len(ancestor.children) == 1
                and not ancestor.is_content
            ):
                ancestor = ancestor.container
            ancestor.own_points += score
            for weight in _ANCESTOR_WEIGHTS:
                if ancestor:
                    ancestor.points += score * weight
                    ancestor = ancestor.container


def _has_title(box: Node) -> bool:
    return not box.is_heading and any(
        child.is_heading and "h1" in {child.tag, *child.holds} for child in box.children
    )


def _score_node(box: Node) -> float:
    has_title = _has_title(box)
    boost = (_CONTENT_BOOST if box.is_content else 1) * (
        _TITLE_BOOST if has_title else 1
    )
    own_score = box.points if box.tag == "article" else box.own_points
    score = (
        box.points
        + (boost - 1) * own_score
        + _BASE_SCORE_BONUS * (box.is_content and has_title)
    )
    return score * (1 - box.link_density)


def _expand_to_article(best: Node) -> Node:
    """Return the article enclosing the best container, or else its outermost wrapper with no additional content."""
    if best.article:
        return best.article
    while best.parent and len(best.parent.children) == 1 and not best.is_content:
        best = best.parent
    return best


def _collect_with_siblings(best: Node) -> Iterator[Node]:
    """Yield the best node, the siblings that continue it, the headings that introduce any of them, and the title."""
    is_complete = best.tag in ("article", "main") or _has_title(best)
    should_include = needs_title = False
    for node in reversed(best.parent.children if best.parent else [best]):
        if node is best:
            should_include = needs_title = "h1" not in best.holds
        elif not node.is_heading:
            should_include = _is_continuation(node, best, is_complete)
        if node is best or should_include or needs_title and node.tag == "h1":
            yield node


def _is_continuation(box: Node, best: Node, is_complete: bool) -> bool:
    if box.link_density > _PROSE_LINK_DENSITY:
        return False
    has_same_markup = (box.tag, box.classes) == (best.tag, best.classes)
    meets_score_ratio = box.points >= _SIBLING_SCORE_RATIO * best.points
    is_substantial = box.own_points >= max(
        _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * best.points
    )
    if is_complete:
        return has_same_markup and is_substantial
    if box.text or box.tag in PARAGRAPH_TAGS:
        last_text = box.text or box.children[-1].text
        return box.n_chars > _LONG_PARAGRAPH_CHARS or bool(
            _SENTENCE_END_PATTERN.search(last_text)
        )
    is_section_like = (
        bool(box.classes)
        or box.tag == "section"
        or meets_score_ratio
        and box.own_points > 0
    )
    return box.tag in LIST_TAGS or is_substantial or has_same_markup and is_section_like
