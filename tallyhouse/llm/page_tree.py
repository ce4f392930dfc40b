"""Parse a web page into an element tree and text blocks, flagging boilerplate elements.

The tree is stored as a flat list in document order, so arbitrarily deep nesting needs no recursion.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose text counts as a paragraph of their parent.
PARAGRAPHS = HEADINGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
# Elements that start a new block of text.
BLOCKS = PARAGRAPHS | frozenset(
    """html body main article section div center blockquote figure details hgroup ul ol dl table thead tbody tfoot
    tr td th nav menu header footer aside form fieldset dialog br hr""".split()
)
# Elements that have no end tag.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never part of an article.
BOILERPLATE_TAGS = frozenset(
    """title script style noscript template svg canvas iframe object audio video nav menu header footer aside dialog
    form button select textarea""".split()
)
# ARIA roles that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alert alertdialog".split()
)
# Words in class names and ids that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead
    footer copyright sidebar aside widget related recommended share sharing social notice cookie cookies consent
    gdpr disclaimer popup modal newsletter subscribe signup login ad ads advert adverts advertisement advertising
    adsbygoogle banner promo sponsor sponsored comment comments commentlist reply replies disqus""".split()
)
# Names with these modifiers, such as "has-sidebar" or "tag-social", describe content rather than boilerplate.
MODIFIER_WORDS = frozenset("has with without no and tag category".split())
# The open elements that each start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"(?=[a-f]{0,31}[0-9])[0-9a-f]{6,}")
_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    """An HTML element. ``parent`` and ``box`` (the nearest block element, possibly itself) are list indices."""

    tag: str
    parent: int
    box: int
    is_furniture: bool = False
    is_article: bool = False


@dataclass
class Block:
    """A text block with whitespace collapsed, and the number of its characters that are link text."""

    element: int
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements, root first, and its non-boilerplate text blocks."""
    builder = _TreeBuilder()
    builder.read(html)
    elements = builder.elements
    _unmark_layout_wrappers(elements)
    for element in elements:
        element.is_furniture |= elements[element.parent].is_furniture

    blocks = []
    for block_idx, fragments in builder.runs:
        content = [
            (text, is_link)
            for parent_idx, text, is_link in fragments
            if not elements[parent_idx].is_furniture
        ]
        if text := " ".join("".join(text for text, _ in content).split()):
            blocks.append(
                Block(
                    block_idx,
                    text,
                    sum(
                        len(" ".join(text.split()))
                        for text, is_link in content
                        if is_link
                    ),
                )
            )
    return elements, blocks


class _TreeBuilder(HTMLParser):
    """Lenient HTML parser that, like a browser, tolerates missing or unmatched end tags and truncated pages."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", parent=0, box=0)]
        self.runs = []
        self._pieces = []
        self._open = [0]
        self._open_tags = Counter()
        # Track open elements still flagged as boilerplate, so that each is unflagged at most once.
        self._open_forms = []
        self._open_furniture = []
        self._in_link = False

    def read(self, html: str) -> None:
        """Parse an entire page."""
        # Browsers treat "<![" as the start of a comment, whereas HTMLParser rejects most of what can follow it.
        self.feed(_LONG_CHAR_REF.sub(_shorten_char_ref, html.replace("<![", "<! [")))
        # Browsers drop an unterminated tag or comment. HTMLParser would emit it as text and rescan from each "<".
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self.end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCKS:
            self.end_block()
            while (
                block_tag := self._box().tag
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        if tag in VOID or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self._in_link = "href" in attributes
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        if is_main or is_article or tag == "h1":
            self._reprieve_wrappers(is_main)
        parent_idx = self._open[-1]
        idx = len(self.elements)
        block_idx = idx if tag in BLOCKS else self.elements[parent_idx].box
        if tag == "span" and (self._open_tags["pre"] or self._open_tags["code"]):
            # Syntax highlighting classes such as "comment" don't indicate boilerplate.
            attributes.pop("class", None)
        self.elements.append(
            Element(
                tag,
                parent_idx,
                block_idx,
                not is_main and _is_boilerplate(tag, attributes),
                is_article,
            )
        )
        self._open.append(idx)
        self._open_tags[tag] += 1
        if self.elements[idx].is_furniture:
            self._furniture_stack(tag).append(idx)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag] and (
            tag in BLOCKS or tag in BOILERPLATE_TAGS or self._is_open_in_box(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self._pieces.append(
            (self._open[-1], data, self._in_link and self._open_tags["a"] > 0)
        )

    def end_block(self) -> None:
        if self._pieces:
            self.runs.append((self.elements[self._open[-1]].box, self._pieces))
            self._pieces = []

    def _box(self) -> Element:
        return self.elements[self.elements[self._open[-1]].box]

    def _is_open_in_box(self, tag: str) -> bool:
        """Check the current block's last few open elements for ``tag``. An inline end tag must not close a block."""
        block_idx = self.elements[self._open[-1]].box
        return any(
            idx > block_idx and self.elements[idx].tag == tag
            for idx in self._open[-16:]
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            element = self.elements[self._open.pop()]
            closed_tag = element.tag
            self._open_tags[closed_tag] -= 1
            if element.is_furniture:
                self._furniture_stack(closed_tag).pop()

    def _furniture_stack(self, tag: str) -> list[int]:
        return self._open_forms if tag == "form" else self._open_furniture

    def _reprieve_wrappers(self, is_main: bool) -> None:
        """Clear the boilerplate flag on open forms, which may wrap a whole page, and on ancestors of main content."""
        for stack in (
            (self._open_forms, self._open_furniture) if is_main else (self._open_forms,)
        ):
            while stack:
                self.elements[stack.pop()].is_furniture = False


def _shorten_char_ref(reference: re.Match) -> str:
    """Truncate to eight digits, which already exceeds the Unicode range, since ``int`` rejects thousands of digits."""
    return f"&#{reference[1].lstrip('0')[:8] or 0}"


def _unmark_layout_wrappers(elements: list[Element]) -> None:
    """Clear the boilerplate flag on the article containing the page's only ``h1``, regardless of its class or id.

    Also clear it on any enclosing ``div`` (layout, even if named "content-sidebar-wrap") or ``nav`` (left unclosed).
    """
    h1_elements = [element for element in elements if element.tag == "h1"]
    idx = h1_elements[0].parent if len(h1_elements) == 1 else 0
    wraps_article = False
    while idx:
        element = elements[idx]
        if element.is_article or wraps_article and element.tag in ("div", "nav"):
            element.is_furniture = False
        idx = element.parent
        wraps_article = wraps_article or element.is_article


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or not attributes:
        return tag in BOILERPLATE_TAGS
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    # Ignore heading ids, which usually just repeat the heading text.
    names = f"{attributes.get('class', '')} {'' if tag in HEADINGS else attributes.get('id', '')}"
    for name in _GENERATED_NAME.sub("", names).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & BOILERPLATE_WORDS and not words & MODIFIER_WORDS:
            return True
    return bool(_INVISIBLE.search(attributes.get("style", "")))
