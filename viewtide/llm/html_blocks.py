"""Parse a web page into a list of text blocks, each with its position in the element tree."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Container, Iterable
from html.parser import HTMLParser
from itertools import accumulate, count
from typing import NamedTuple

# Labels inferred from a block's enclosing markup. CHROME means boilerplate.
CHROME, UNMARKED, CONTENT = -1, 0, 1

HEADING_TAGS = ("h1", "h2", "h3", "h4")
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Keywords matched against an element's class, id or role.
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply responses share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = set("article content entry main post story".split())
# Classes such as "has-sidebar" or "tag-cookies" are modifiers and don't identify the element's role.
_DESCRIPTIVE_NAMES = set("category has no tag with without".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")


class Element:
    """An HTML element, with its ``number`` in document order and the state inherited from its ancestors.

    A wrapper is never classified as boilerplate based on its tag, class, id or role.
    """

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: "Element | None",
        number: int,
        is_wrapper: bool,
    ):
        self.tag = tag
        self.parent = parent
        self.number = number
        if parent is None:
            self.depth, self.box, self.marking = 0, self, UNMARKED
            self.is_unseen = self.is_link = self.is_code = self.stays_chrome = (
                self.may_hold_title
            ) = False
            return
        is_inline = tag in _INLINE_TAGS
        self.box = parent.box if is_inline else self
        # Ignore classes inside code blocks (syntax highlighting) and heading ids (which repeat the heading text).
        use_names = attributes and tag not in ("html", "body") and not parent.is_code
        name_words = (
            _extract_name_words(attributes, with_id=self.box.tag not in HEADING_TAGS)
            if use_names
            else set()
        )
        own_label = _classify_element(tag, name_words, is_wrapper)
        self.is_code = parent.is_code or tag in ("pre", "code")
        self.depth = parent.depth + (not is_inline)
        self.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self.is_unseen = (
            parent.is_unseen
            or _is_hidden(tag, attributes)
            or (is_inline and own_label == CHROME)
        )
        # Descendants inherit the boilerplate label, e.g. an <article> in a comments section. The exceptions are
        # forms, which may wrap a whole page, and an article's own header, which contains its title.
        is_article_header = parent.marking == CONTENT and (
            tag == "header" or "header" in name_words
        )
        self.may_hold_title = is_article_header or parent.may_hold_title
        own_label = CONTENT if tag == "h1" and self.may_hold_title else own_label
        may_contain_content = tag == "form" or is_article_header
        self.stays_chrome = tag != "main" and (
            parent.stays_chrome or (own_label == CHROME and not may_contain_content)
        )
        self.marking = CHROME if self.stays_chrome else own_label or parent.marking


class TextBlock(NamedTuple):
    """A run of text between block-level element boundaries. ``box`` is its enclosing element."""

    text: str
    link_share: float
    box: Element


def parse_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed.

    A layout class such as "sidebar-left", or an unclosed menu, can mislabel a whole article as boilerplate.
    If no content markup is found, the page is parsed again with the article's ancestors treated as wrappers.
    """
    blocks = _BlockParser().read(html)
    if has_content_markup(blocks) or not (wrappers := _wrappers(blocks)):
        return blocks
    reparsed_blocks = _BlockParser(wrappers).read(html)
    return reparsed_blocks if has_content_markup(reparsed_blocks) else blocks


def has_content_markup(blocks: list[TextBlock]) -> bool:
    return any(block.box.marking == CONTENT for block in blocks)


def tree_distance(left: Element, right: Element, max_distance: int) -> int:
    """Return the distance between two block-level elements via their common ancestor, capped at ``max_distance``."""
    distance = 0
    while left is not right and distance < max_distance:
        left, right = (
            (left.parent.box, right)
            if left.depth >= right.depth
            else (left, right.parent.box)
        )
        distance += 1
    return distance


class _BlockParser(HTMLParser):
    def __init__(self, wrappers: Container[int] = ()):
        super().__init__()
        self._blocks: list[TextBlock] = []
        self._wrappers, self._numbers = wrappers, count()
        self._current = Element("", {}, None, next(self._numbers), is_wrapper=True)
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars, self._after_break = 0, False

    def read(self, html: str) -> list[TextBlock]:
        self.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self.close()
        return self._blocks

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            # A single <br> is whitespace; two in a row separate paragraphs.
            self._parts.append(" ")
            if self._after_break:
                self._end_block()
            self._after_break = True
        elif tag == "a":
            self.handle_endtag("a")
        elif tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self._begin_box(tag)
        if tag not in _VOID_TAGS:
            number = next(self._numbers)
            self._current = Element(
                tag, dict(attrs), self._current, number, number in self._wrappers
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        while self._open_tags[tag]:
            element = self._current
            if element.box is element and not element.is_unseen:
                self._end_block()
            self._current = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data):
        if not self._current.is_unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._current.is_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        if not _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()

    def _begin_box(self, tag: str) -> None:
        if not self._current.is_unseen:
            self._end_block()
        while (
            self._current.box.tag == "p"
            or self._current.box.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(self._current.box.tag)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._blocks.append(
                TextBlock(
                    text, min(self._link_chars / len(text), 1.0), self._current.box
                )
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _wrappers(blocks: list[TextBlock]) -> set[int]:
    """Return the numbers of boilerplate elements that contain both an <h1> and the midpoint of the non-link text."""
    if not blocks:
        return set()
    cumulative_lengths = list(
        accumulate(len(block.text) * (1 - block.link_share) for block in blocks)
    )
    middle_block = blocks[bisect_left(cumulative_lengths, cumulative_lengths[-1] / 2)]
    common_ancestors = _get_ancestors([middle_block]) & _get_ancestors(
        block for block in blocks if block.box.tag == "h1"
    )
    return {element.number for element in common_ancestors if element.marking == CHROME}


def _get_ancestors(blocks: Iterable[TextBlock]) -> set[Element]:
    ancestors = set()
    for _, _, element in blocks:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _extract_name_words(attributes: dict[str, str | None], with_id: bool) -> set[str]:
    name_words = set()
    keys = ("class", "id", "role") if with_id else ("class", "role")
    for name in " ".join(attributes.get(key) or "" for key in keys).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if not words & _DESCRIPTIVE_NAMES:
            name_words |= words
    return name_words


def _classify_element(tag: str, name_words: set[str], is_wrapper: bool) -> int:
    if tag == "main":
        return CONTENT
    if not is_wrapper and (tag in _BOILERPLATE_TAGS or name_words & _BOILERPLATE_NAMES):
        return CHROME
    return CONTENT if tag == "article" or name_words & _CONTENT_NAMES else UNMARKED


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )
