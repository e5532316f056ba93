"""Parse an HTML page into text blocks with features derived from the surrounding markup."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is not readable text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(("div", "td"))

# Keywords in a tag name, class, id or role that identify boilerplate or main content.
_ADVERT_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts".split()
)
_BOILERPLATE_KEYWORDS = _ADVERT_KEYWORDS | frozenset(
    "aside banner breadcrumb breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Boilerplate keywords that sites also use on elements wrapping the whole page.
_LAYOUT_KEYWORDS = frozenset(("form", "sidebar", "widget"))
# Modifier classes describe the page or its topic rather than the element.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|comments[-_](?:open|closed|enabled|disabled))"
)
# Subheadings of comment and related-link sections, in English, German, French and Spanish.
_TRAILING_SECTION_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? )?comments?|responses|replies|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Python raises when parsing integers with thousands of digits. Eight digits already exceed every valid code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(slots=True, eq=False)
class _Furniture:
    """An element marked as boilerplate. It is reclassified as a wrapper if it contains the page's main content."""

    outer: "_Furniture | None"
    is_header: bool = False
    may_wrap: bool = False
    is_wrapper: bool = False


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning blocks ``start`` to ``end`` (exclusive), inside the div or table cell ``box``.

    ``rank`` is 2 inside an article element, 1 inside other content and 0 elsewhere. For a subheading, ``heads`` is the
    parent element it introduces.
    """

    tag: str
    furniture: _Furniture | None = None
    around_content: _Furniture | None = None
    rank: int = 0
    is_unread: bool = False
    is_link: bool = False
    is_headline: bool = False
    heads: "_Element | None" = None
    box: "_Element | None" = None
    start: int = 0
    end: float = math.inf


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element
    marked_by: _Furniture | None

    @property
    def is_furniture(self) -> bool:
        return self.marked_by is not None and not self.marked_by.is_wrapper

    @property
    def prose(self) -> float:
        """The approximate number of words outside links."""
        return self.words * (1 - self.link_density)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.has_free_article = False
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._pieces, self._linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if _is_block(tag):
            self.end_block()
            self._close("p")
            if tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close(self._open[-1].tag)
        if tag == "a":
            self._close("a")
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(
                element := _create_child_element(
                    self._open[-1], tag, dict(attrs), len(self.blocks)
                )
            )
            self._open_tags[tag] += 1
            self.has_free_article |= element.rank == 2 and element.furniture is None

    def handle_endtag(self, tag: str) -> None:
        if _is_block(tag):
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread and (self._pieces or data.strip()):
            if not self._pieces:
                self._begun_in = element
            self._pieces.append(data)
            if element.is_link:
                self._linked.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces:
            words = "".join(self._pieces).split()
            text = " ".join(words)
            link_text = "".join("".join(self._linked).split())
            link_density = len(link_text) / (len(text) - len(words) + 1)
            self.blocks.append(
                _Block(
                    text,
                    len(words),
                    link_density,
                    self._begun_in,
                    self._furniture_from(text),
                )
            )
            self._pieces, self._linked = [], []

    def _furniture_from(self, text: str) -> _Furniture | None:
        """Return a block's boilerplate marker. A subheading like "3 comments" marks the rest of its parent element.

        Within marked content it must be the parent's first block, since an article may have a section with that title.
        """
        section = self._begun_in.heads
        if (
            section
            and (not section.rank or section.start == len(self.blocks))
            and _TRAILING_SECTION_HEADING.fullmatch(text)
        ):
            section.furniture = _Furniture(section.furniture)
            return section.furniture
        return self._begun_in.furniture

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            element = self._open.pop()
            element.end = len(self.blocks)
            self._open_tags[element.tag] -= 1


def _is_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None], start: int
) -> _Element:
    keywords = _extract_element_keywords(tag, attributes)
    is_block = _is_block(tag)
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    is_inline_advert = not is_block and bool(keywords & _ADVERT_KEYWORDS)
    return _Element(
        tag,
        *_classify_element(
            parent, tag, keywords if is_block and tag not in ("html", "body") else set()
        ),
        is_unread=parent.is_unread
        or is_hidden
        or is_inline_advert
        or tag in _IGNORED_TAGS,
        is_link=parent.is_link or "href" in attributes,
        is_headline=parent.is_headline or tag == "h1",
        heads=parent if tag in _SUBHEADING_TAGS else None if is_block else parent.heads,
        box=parent if is_block and parent.tag in _CONTAINER_TAGS else parent.box,
        start=start,
    )


def _classify_element(
    parent: _Element, tag: str, keywords: set[str]
) -> tuple[_Furniture | None, _Furniture | None, int]:
    """Return an element's innermost boilerplate marker, the marker around its enclosing content, and its rank."""
    boilerplate = parent.furniture
    around_content = parent.around_content
    rank = parent.rank
    if matched := keywords & _BOILERPLATE_KEYWORDS:
        boilerplate = _Furniture(
            boilerplate,
            is_header=matched == {"header"},
            may_wrap=matched <= _LAYOUT_KEYWORDS,
        )
    elif (
        keywords & _CONTENT_KEYWORDS and (element_rank := 1 + (tag == "article")) > rank
    ):
        around_content, rank = boilerplate, element_rank
    if tag == "main" or tag == "h1" and rank:
        wrapper = around_content
        while (
            wrapper
            and not wrapper.is_wrapper
            and (tag == "main" or not wrapper.is_header)
        ):
            wrapper.is_wrapper, wrapper = True, wrapper.outer
    is_heading = rank and (tag == "h1" or tag in _SUBHEADING_TAGS)
    if (
        (tag == "main" or is_heading)
        and boilerplate is not around_content
        and boilerplate.is_header
    ):
        boilerplate = boilerplate.outer
    return boilerplate, around_content, rank


def _extract_element_keywords(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Extract keywords from an element's tag and attributes. A subheading's id is skipped, as it repeats the text."""
    attr_names = (
        ("class", "role", "itemprop")
        if tag in _SUBHEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    if not (attr_text := " ".join(filter(None, map(attributes.get, attr_names)))):
        return {tag}
    return {
        tag,
        *map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attr_text))),
    }


def _unmark_layout_wrappers(blocks: list[_Block]) -> None:
    """Reclassify a form or layout element as a wrapper if it has content or a headline, and the most non-link words."""
    word_counts = Counter()
    for block in blocks:
        word_counts[block.marked_by if block.is_furniture else None] += block.prose
    candidates = [
        block.marked_by
        for block in blocks
        if block.element.rank or block.element.is_headline
    ]
    wrapper = max(
        [None, *[marker for marker in candidates if marker and marker.may_wrap]],
        key=word_counts.__getitem__,
    )
    if wrapper:
        wrapper.is_wrapper = True


def _find_main_container(blocks: list[_Block]) -> _Element | None:
    """Find the container with the most non-link words, widened to include its headline. None means the whole page.

    A container of bare text is as likely to be a page section as a paragraph, so it has half weight in its parent.
    """
    word_counts = Counter()
    for element, n_words in (
        (block.element, block.prose) for block in blocks if not block.is_furniture
    ):
        word_counts.update(
            {element: n_words, element.box: n_words / 2}
            if element.tag in _CONTAINER_TAGS
            else {element.box: n_words}
        )
    if (container := max(word_counts, key=word_counts.get, default=None)) is None:
        return None
    headline_idx = max(
        (
            i
            for i, block in enumerate(blocks)
            if block.element.is_headline and i < container.end
        ),
        default=-1,
    )
    while container and container.start > headline_idx:
        container = container.box
    return container


def _compute_content_flags(blocks: list[_Block]) -> list[int]:
    words_by_rank = Counter()
    for block in blocks:
        words_by_rank[block.element.rank] += 0 if block.is_furniture else block.words
    if min_rank := (
        2 if 3 * words_by_rank[2] > words_by_rank[1] else int(words_by_rank[1] > 0)
    ):
        return [1 if block.element.rank >= min_rank else -1 for block in blocks]
    container = _find_main_container(blocks)
    return [
        0 if container is None or container.start <= i < container.end else -1
        for i in range(len(blocks))
    ]


BLOCK = "struct<text: string, words: int, link_density: double, furniture: int, content: int, headline: int>"


def text_blocks(html: str | None) -> list[tuple[str, int, float, int, int, int]]:
    """Return the page's blocks in order as ``BLOCK`` tuples, decoding character references and collapsing whitespace.

    ``content`` is 1 inside the main content element and -1 outside it. Article elements count as the main content
    unless they are teasers, with under a quarter of the content's words. On pages without content markup it is 0
    inside the container spanning the longest text and its headline, and -1 outside it.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html or ""))
    parser.close()
    parser.end_block()
    if not parser.has_free_article:
        _unmark_layout_wrappers(parser.blocks)
    return [
        (
            block.text,
            block.words,
            block.link_density,
            int(block.is_furniture),
            flag,
            int(block.element.is_headline),
        )
        for block, flag in zip(parser.blocks, _compute_content_flags(parser.blocks))
    ]
