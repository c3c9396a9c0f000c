"""Parse HTML into a tree of block elements and text blocks, with content and boilerplate hints."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from ledgerloom.llm.corpus import WHITESPACE_PATTERN

# Boilerplate levels in increasing order: no hint, a weak hint (a keyword that may also be a topic),
# a strong hint (an unambiguous class or id), a comment section, and a dedicated tag or ARIA role.
UNSUSPECTED, HINTED, NAMED, COMMENTS, DECLARED = range(5)


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags by category.
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _names(
    "p pre li dt dd caption figcaption summary address"
)
LIST_TAGS = _names("ul ol dl table")
GROUPING_TAGS = LIST_TAGS | _names("blockquote figure thead tbody tfoot tr")
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_BOILERPLATE_TAGS = _names("nav header footer aside menu dialog search")
_SECTION_TAGS = _names("main article section")
_CONTAINER_TAGS = _SECTION_TAGS | _names(
    "html body div center details fieldset form hgroup"
)
_BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | GROUPING_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | _names("td th br hr")
)
_BOILERPLATE_EXEMPT_TAGS = HEADING_TAGS | _names("html body main thead tr th")
_NON_CONTENT_TAGS = _names(
    """title script style noscript template iframe object svg canvas audio video
    button select textarea"""
)
_BOILERPLATE_ROLES = _names(
    "navigation banner contentinfo complementary search menu menubar toolbar alert dialog"
)

# For elements with optional end tags, maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Class and id keywords: unambiguous boilerplate terms, terms that may also be topics, article
# markers, generic layout terms, and qualifiers that cause a name to be ignored.
_COMMENT_WORDS = _names("comment comments reply replies")
_STRONG_BOILERPLATE_WORDS = _COMMENT_WORDS | _names(
    """ad ads advert adverts advertisement sponsored promo banner nav navbar menubar breadcrumb
    breadcrumbs pagination pager toolbar topbar header masthead footer contentinfo sidebar aside
    widget notice alert cookie cookies gdpr disclaimer popup newsletter subscribe signup"""
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _names(
    """advertising sponsor navigation menu copyright complementary related consent modal dialog
    share sharing social login search"""
)
_ARTICLE_WORDS = _names("article main content post entry story")
_LAYOUT_WORDS = _ARTICLE_WORDS | _names(
    """site page top bottom left right inner outer primary secondary area bar block body box
    container form item list panel section slot text thread wrap wrapper
    articles buttons links posts stories reader user"""
)
_QUALIFIER_WORDS = _names("has no with without open enabled tag category")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]")

# Truncate numeric character references: Python rejects integers with thousands of digits, and
# eight digits already exceed the Unicode range.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A node in the element tree. ``is_titled`` marks an id derived from the element's heading.

    The parser counts the element's own ``links``; the later fields are populated during scoring.
    """

    tag: str
    parent: "Element | None" = None
    classes: str | None = None
    id: str | None = None
    suspicion: int = UNSUSPECTED
    is_article: bool = False
    is_titled: bool = False
    unseen: bool = False
    in_link: bool = False
    links: int = 0
    chars: int = 0
    link_chars: int = 0
    weight: float = 1.0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        """The fraction of text characters inside links."""
        return self.link_chars / self.chars if self.chars else 0.0


@dataclass
class TextBlock:
    """The text between two block boundaries, with its innermost enclosing block element."""

    owner: Element
    text: str
    link_chars: int


class Page(HTMLParser):
    """Parse HTML into ``elements`` and ``blocks`` in document order, repairing unclosed tags."""

    def __init__(self, html: str):
        super().__init__()
        root = Element("")
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._run = []
        self._link_chars = 0
        self._plain_text = False
        self.feed(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html))
        self.close()
        self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat "<![" as the start of a comment, as browsers do; the base class would fail."""
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = (
                ()
                if tag == "br"
                else ("p", *HEADING_TAGS, *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while (
                self._open_blocks[-1].tag in tags_to_close
                and self._open[-1].tag not in _NON_CONTENT_TAGS
            ):
                self._close(self._open_blocks[-1].tag)
        if tag not in _VOID_TAGS:
            self._open.append(element := self._element(tag, dict(attributes)))
            self._open_tags[tag] += 1
            self._open_blocks[-1].links += tag == "a" and element.in_link
            if tag in _BLOCK_TAGS:
                self.elements.append(element)
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not (enclosing := self._open[-1]).unseen:
            self._run.append(data)
            self._link_chars += len(data.strip()) if enclosing.in_link else 0
            if enclosing.tag in _BLOCK_TAGS or enclosing.suspicion < NAMED:
                self._plain_text |= not data.isspace()

    def _element(self, tag: str, attributes: dict) -> Element:
        enclosing = self._open[-1]
        parent = self._open_blocks[-1]
        classes, element_id, role = map(attributes.get, ("class", "id", "role"))
        if tag in HEADING_TAGS and self._is_introduction(parent):
            parent = parent.parent
        element = Element(tag, parent, classes, element_id)
        element.is_article = tag in _ARTICLE_WORDS or any(
            words & _ARTICLE_WORDS
            for value in (classes, element_id, role)
            for words in _tokenize_names(value)
        )
        element.unseen = (
            enclosing.unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        element.in_link = enclosing.in_link or (tag == "a" and "href" in attributes)
        if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
            element.suspicion = DECLARED
        elif tag not in _BOILERPLATE_EXEMPT_TAGS:
            id_level = (
                _score_boilerplate_hints(element_id, frozenset())
                if tag in _BLOCK_TAGS
                else UNSUSPECTED
            )
            element.suspicion = max(
                _score_boilerplate_hints(classes), id_level, NAMED * (tag == "form")
            )
        if enclosing.tag not in _BLOCK_TAGS:
            element.suspicion = max(element.suspicion, enclosing.suspicion)
        return element

    def _is_introduction(self, element: Element) -> bool:
        """Return True for an article or section header, whose heading belongs to its parent."""
        is_header = element.tag == "header" or any(
            "header" in words for words in _tokenize_names(element.classes)
        )
        return is_header and any(self._open_tags[tag] for tag in _SECTION_TAGS)

    def _close(self, tag: str) -> None:
        while True:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            if closed.tag == tag:
                return

    def _end_block(self) -> None:
        """Flush buffered text to a block, dropping inline boilerplate only if it is standalone."""
        if not self._run:
            return
        owner = self._open_blocks[-1]
        text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", "".join(self._run)).strip()
        if text and (self._plain_text or owner.tag not in _CONTAINER_TAGS):
            self.blocks.append(TextBlock(owner, text, min(self._link_chars, len(text))))
            if owner.tag in HEADING_TAGS:
                _discount_heading_id(owner.parent, text)
        self._run, self._link_chars, self._plain_text = [], 0, False


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _split_identifier(text: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(text)}


def _tokenize_names(names: str | None) -> list[set[str]]:
    return (
        [
            words
            for words in map(_split_identifier, names.split())
            if not words & _QUALIFIER_WORDS
        ]
        if names
        else []
    )


def _score_boilerplate_hints(
    names: str | None, strong_words: frozenset[str] = _STRONG_BOILERPLATE_WORDS
) -> int:
    """Return the highest boilerplate level among the class or id names.

    A hint is strong if the name has only known keywords or contains one of ``strong_words``.
    """
    level = UNSUSPECTED
    for words in _tokenize_names(names):
        if words & _BOILERPLATE_WORDS:
            is_strong = (
                words & strong_words or not words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
            )
            level = max(
                level,
                (
                    (COMMENTS if words & _COMMENT_WORDS else NAMED)
                    if is_strong
                    else HINTED
                ),
            )
    return level


def _discount_heading_id(section: Element, heading: str) -> None:
    """Treat an id matching its heading as a weak hint, since it names a topic such as "Cookies"."""
    if section.suspicion in (HINTED, NAMED) and section.id and section.tag != "form":
        if _split_identifier(section.id) == _split_identifier(heading):
            section.is_titled, section.suspicion = True, max(
                _score_boilerplate_hints(section.classes), HINTED
            )
