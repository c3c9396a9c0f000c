"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors,
decaying at each level. An element's score is discounted by its link density. The article consists
of the top-scoring element and any siblings that look like part of the same content.

A class or id that suggests boilerplate only down-weights its subtree, so an article with a
misleading name can still be selected. Flagged elements inside the top candidate are considered for
removal in a later pass.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm.batches import map_rows
from ledgerloom.llm.corpus import coalesce_empty
from ledgerloom.llm.html_tree import (
    COMMENTS,
    DECLARED,
    HEADING_TAGS,
    HINTED,
    GROUPING_TAGS,
    LIST_TAGS,
    NAMED,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    Page,
)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 2
_FULL_SCORE_CHARS = 25

# Weights for a weak boilerplate hint, a strong one, and a strong one when the article is marked up
# elsewhere on the page.
_HINTED_WEIGHT = 0.5
_NAMED_WEIGHT = 0.25
_OUTRANKED_WEIGHT = 0.05

# The score of one short paragraph, and the minimum score for an element with a strong boilerplate
# hint to remain an article candidate.
_PARAGRAPH_POINTS, _ARTICLE_POINTS = 2, 8

# A flagged element above this fraction of the top candidate's weighted score is an article wrapper.
_WRAPPER_RATIO = 0.8

# Fraction of the top score a sibling needs, with and without a matching tag and class.
_TWIN_SHARE, _SIBLING_SHARE = 0.2, 0.5
_SIBLING_SCORE_THRESHOLD = 10
_LOOSE_PARAGRAPH_CHARS = 60
_PROSE_LINK_DENSITY = 0.33
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article as plain text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined with newlines.

    Null pages and pages without an article produce empty text. There is no limit on page length or
    nesting depth, and malformed markup is repaired. Ties go to the first container. Duplicate rows
    and null ids pass through. Empty input returns no rows; other columns are ignored.
    """

    def extract_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            text = extract_article(html)
            yield page_id, url, text, len(text)

    inputs = pages.select(col("page_id").cast("long"), "url", coalesce_empty("html"))
    return map_rows(
        inputs, extract_partition, "page_id long, url string, text string, n_chars long"
    )


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_and_score_page(html)
    top_candidate = max(page.elements, key=score)
    if not score(top_candidate):
        return ""
    boilerplate = _find_boilerplate(page, top_candidate)
    content_elements = [
        element for element in page.elements if element not in boilerplate
    ]
    selected = _expand_to_siblings(top_candidate, content_elements)
    list_elements = set()
    for element in content_elements:
        if element.parent in selected and not _is_menu(
            element, element.parent in list_elements
        ):
            selected.add(element)
            if element.tag in LIST_TAGS or element.parent in list_elements:
                list_elements.add(element)
    return "\n".join(block.text for block in page.blocks if block.owner in selected)


def parse_and_score_page(html: str) -> Page:
    """Parse a page and compute each element's weight, raw score, and text and link counts."""
    page = Page(html)
    _assign_weights(page)
    for block in page.blocks:
        container = block.owner
        block_score = _score_block(block) * block.owner.weight
        container.chars += len(block.text)
        container.link_chars += block.link_chars
        if container.tag in PARAGRAPH_TAGS:
            container = container.parent
        if container.tag in GROUPING_TAGS:
            container = container.parent
        for weight, ancestor in zip(
            _ANCESTOR_SCORE_WEIGHTS, _iter_self_and_ancestors(container)
        ):
            ancestor.points += weight * block_score
    for element in reversed(page.elements[1:]):
        if element.suspicion < NAMED:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.links += element.links
    return page


def score(element: Element) -> float:
    """Return the raw score discounted by link density, doubled for elements marked as articles."""
    bonus = _ARTICLE_BONUS if element.is_article else 1
    return element.points * (1 - element.link_density) * bonus


def _score_block(block: TextBlock) -> float:
    length = len(block.text)
    comma_count = sum(map(block.text.count, ",，、"))
    return min(length / _FULL_SCORE_CHARS, 1) + comma_count + length / 100


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _get_subtree_elements(page: Page, roots: Iterable[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in page.elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _sum_by_subtree(
    page: Page, element_values: Iterable[tuple[Element, float]]
) -> Counter:
    """Sum the values over each element and its descendants."""
    totals = Counter()
    for element, value in element_values:
        totals[element] += value
    for element in filter(totals.get, reversed(page.elements)):
        totals[element.parent] += totals[element]
    return totals


def _assign_weights(page: Page) -> None:
    """Set each element's weight to the product of its own and its ancestors' boilerplate weights."""
    declared_boilerplate, likely_boilerplate = (
        _get_subtree_elements(page, (e for e in page.elements if e.suspicion >= level))
        for level in (DECLARED, NAMED)
    )
    block_scores = [
        (block.owner, _score_block(block))
        for block in page.blocks
        if block.owner not in declared_boilerplate
    ]
    subtree_scores = _sum_by_subtree(page, block_scores)
    content_scores = _sum_by_subtree(
        page,
        (
            (owner, points)
            for owner, points in block_scores
            if owner not in likely_boilerplate
        ),
    )
    articles = [
        element
        for element in page.elements
        if element.is_article and subtree_scores[element]
    ]
    article_counts = _sum_by_subtree(page, ((article, 1) for article in articles))
    has_unflagged_article = any(
        content_scores[article] >= _PARAGRAPH_POINTS for article in articles
    )

    def get_local_weight(element: Element) -> float:
        if element.suspicion < NAMED:
            return _HINTED_WEIGHT if element.suspicion else 1
        if element.suspicion >= COMMENTS:
            # An opinion piece may be labeled "comment"; allow it if it is the page's only article.
            is_only_article = element.is_article and article_counts[element] == len(
                articles
            )
            return (
                _NAMED_WEIGHT
                if is_only_article and element not in declared_boilerplate
                else 0
            )
        if article_counts[element]:
            return _NAMED_WEIGHT
        if subtree_scores[element] < _ARTICLE_POINTS:
            return 0
        return _OUTRANKED_WEIGHT if has_unflagged_article else _NAMED_WEIGHT

    for element in page.elements[1:]:
        element.weight = element.parent.weight * get_local_weight(element)


def _find_boilerplate(page: Page, top_candidate: Element) -> set[Element]:
    """Return the elements to remove. Weak hints also require high link density or short text."""
    subtree_scores = _sum_by_subtree(
        page, ((b.owner, _score_block(b) * b.owner.weight) for b in page.blocks)
    )
    wrappers = {
        e
        for e in _get_subtree_elements(page, [top_candidate])
        if subtree_scores[e] > _WRAPPER_RATIO * subtree_scores[top_candidate]
    }
    wrappers.update(_iter_self_and_ancestors(top_candidate))

    def is_boilerplate(element: Element) -> bool:
        if element.suspicion != HINTED:
            return element.suspicion >= NAMED
        may_be_short = element.is_titled or element.tag in PARAGRAPH_TAGS
        is_short = element.chars < _LOOSE_PARAGRAPH_CHARS and not may_be_short
        return is_short or element.link_density > _PROSE_LINK_DENSITY

    return _get_subtree_elements(
        page, (e for e in page.elements if e not in wrappers and is_boilerplate(e))
    )


def _is_menu(element: Element, in_list: bool) -> bool:
    """Detect menus by link density, evaluating lists and tables whole to retain linked items."""
    if element.tag in LIST_TAGS:
        return element.links > 1 and element.link_density > _MENU_LINK_DENSITY
    is_eligible = not in_list and element.tag not in PARAGRAPH_TAGS
    return is_eligible and element.link_density > _MENU_LINK_DENSITY


def _expand_to_siblings(
    top_candidate: Element, elements: list[Element]
) -> set[Element]:
    """Return the top candidate, expanded to any enclosing article, and its qualifying siblings."""

    def get_unweighted_score(element: Element) -> float:
        return score(element) / element.weight if element.weight else 0

    top_score = (
        top_candidate.points * (1 - top_candidate.link_density) / top_candidate.weight
    )
    if article := next(
        (e for e in _iter_self_and_ancestors(top_candidate) if e.tag == "article"), None
    ):
        # An <article> tag is an explicit content boundary, so only sibling articles can be added.
        peers = (
            e for e in elements if e.parent is article.parent and e.tag == "article"
        )
        return {
            article,
            *(
                peer
                for peer in peers
                if get_unweighted_score(peer) >= _SIBLING_SHARE * top_score
            ),
        }
    while (
        top_candidate.parent
        and top_candidate.suspicion < NAMED
        and top_candidate.parent.chars == top_candidate.chars
    ):
        top_candidate = top_candidate.parent
    siblings = [
        element for element in elements if element.parent is top_candidate.parent
    ]
    top_index = siblings.index(top_candidate)

    def should_include(index: int, sibling: Element) -> bool:
        if sibling.tag in HEADING_TAGS:
            return index < top_index
        if sibling.tag in PARAGRAPH_TAGS:
            return sibling.chars >= _LOOSE_PARAGRAPH_CHARS
        same_tag_and_class = (sibling.tag, sibling.classes) == (
            top_candidate.tag,
            top_candidate.classes,
        )
        if same_tag_and_class and (
            top_candidate.classes or top_candidate.tag == "section"
        ):
            return (
                get_unweighted_score(sibling) >= _TWIN_SHARE * top_score
                or sibling.is_article
            )
        return get_unweighted_score(sibling) >= max(
            _SIBLING_SHARE * top_score, _SIBLING_SCORE_THRESHOLD
        )

    prose_siblings = (
        pair
        for pair in enumerate(siblings)
        if pair[1].link_density < _PROSE_LINK_DENSITY
    )
    return {
        top_candidate,
        *(
            sibling
            for index, sibling in prose_siblings
            if should_include(index, sibling)
        ),
    }
