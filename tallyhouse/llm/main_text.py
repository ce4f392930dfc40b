"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph gets points for its length and comma count, which propagate to its ancestors with decreasing weight. An
element's score is its points times (1 - link density). The highest-scoring element is selected, along with any
siblings that score comparably or are plain paragraphs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallyhouse.llm.batches import value_udf
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.page_tree import PARAGRAPHS, Block, Element, parse_page

# Fraction of a paragraph's points propagated to its parent, grandparent and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Latin, Arabic, ideographic and full-width commas.
COMMAS = ",،、，"
SENTENCE_CHARS = 25
ARTICLE_WEIGHT = 3
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5
# Elements that structure text within an article and can't be its container.
INNER_STRUCTURE = PARAGRAPHS | frozenset(
    "ul ol dl blockquote figure table thead tbody tfoot tr".split()
)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main content as ``text``, one line per block, and its length as ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed, character
    references are decoded, and whitespace within a block is collapsed. Null or boilerplate-only pages produce an
    empty string. Malformed HTML is parsed on a best-effort basis; as in a browser, unterminated tags and comments
    are dropped. Pages are processed independently, so there is no shuffle.
    """
    extracted = pages.withColumn(
        "text", value_udf(main_text, "string")(sanitize_text(html))
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


@dataclass
class _ElementStats:
    """Statistics for an element's subtree. ``peak`` is the maximum score of the element and its descendants."""

    points: float = 0
    chars: int = 0
    link_chars: int = 0
    score: float = 0
    peak: float = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


def main_text(html: str) -> str:
    """Extract the main text of one page. Ties go to the first container in document order."""
    elements, blocks = parse_page(html)
    stats = _score_elements(elements, blocks)
    best_idx = max(range(len(elements)), key=lambda idx: stats[idx].score)
    if stats[best_idx].score <= 0:
        return ""
    container_idx = _find_article_container(best_idx, elements, stats)
    selected = _select_content_elements(
        container_idx, SIBLING_SCORE_RATIO * stats[best_idx].score, elements, stats
    )
    return "\n".join(block.text for block in blocks if block.element in selected)


def _score_elements(
    elements: list[Element], blocks: list[Block]
) -> list[_ElementStats]:
    stats = [_ElementStats() for _ in elements]
    for block in blocks:
        n_chars, idx = len(block.text), block.element
        stats[idx].chars += n_chars
        stats[idx].link_chars += block.link_chars
        points = (
            min(n_chars / SENTENCE_CHARS, 1)
            + n_chars / 100
            + sum(map(block.text.count, COMMAS))
        )
        if elements[idx].tag in PARAGRAPHS:
            idx = elements[idx].parent
        for weight in ANCESTOR_WEIGHTS:
            stats[idx].points += weight * points
            if not idx:
                break
            idx = elements[idx].parent

    for idx in reversed(range(len(elements))):
        element, element_stats = elements[idx], stats[idx]
        element_stats.score = (
            element_stats.points
            * (1 - element_stats.link_density)
            * (ARTICLE_WEIGHT if element.is_article else 1)
        )
        element_stats.peak = max(element_stats.peak, element_stats.score)
        if idx:
            parent_stats = stats[element.parent]
            parent_stats.chars += element_stats.chars
            parent_stats.link_chars += element_stats.link_chars
            parent_stats.peak = max(parent_stats.peak, element_stats.peak)
    return stats


def _find_article_container(
    best_idx: int, elements: list[Element], stats: list[_ElementStats]
) -> int:
    """Find the article enclosing ``best_idx`` (or that element itself) and return its outermost wrapper's index."""
    idx = best_idx
    while idx and not elements[idx].is_article:
        idx = elements[idx].parent
    if idx:
        best_idx = idx
    while best_idx:
        parent_idx = elements[best_idx].parent
        if (
            elements[best_idx].tag not in INNER_STRUCTURE
            and stats[parent_idx].chars > stats[best_idx].chars
        ):
            break
        best_idx = parent_idx
    return best_idx


def _select_content_elements(
    container_idx: int,
    min_score: float,
    elements: list[Element],
    stats: list[_ElementStats],
) -> set[int]:
    """Select the container, qualifying siblings and their descendants, excluding link-heavy containers and lists."""
    selected = {container_idx}
    # An article element marks the content boundary explicitly, so its sibling paragraphs are excluded.
    include_paragraphs = not elements[container_idx].is_article
    for idx, (element, element_stats) in enumerate(zip(elements, stats)):
        is_prose = element_stats.link_density <= MAX_LINK_DENSITY
        if element.parent in selected:
            is_content = (
                is_prose
                or element.tag in PARAGRAPHS
                or element.tag in ("tr", "td", "th")
            )
        elif idx and element.parent == elements[container_idx].parent:
            is_content = is_prose and (
                element_stats.peak >= min_score
                or include_paragraphs
                and element.tag in INNER_STRUCTURE
            )
        else:
            is_content = False
        if is_content:
            selected.add(idx)
    return selected
