"""Extract visible text blocks from HTML, with markup metadata for each block."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies"
    " footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
COMMENT_WORDS = frozenset(["comment", "commentlist", "comments", "disqus", "replies"])
HEADER_WORDS = frozenset(["header", "masthead"])

# Modifier classes such as "has-sidebar" or "category-social" describe the content, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_A-Z]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A block of visible text and its markup metadata.

    ``furniture`` flags definite boilerplate. ``hint`` is the innermost element whose name only
    suggests boilerplate, or 0 if none. ``hint``, ``parent`` and ``articles`` hold element indices.
    """

    text: str
    tag: str
    link_chars: int
    furniture: bool
    hint: int
    parent: int
    articles: tuple[int, ...]


class _Element(NamedTuple):
    """An open element and its inherited state. ``place`` is its (block, parent block) indices."""

    tag: str = ""
    block: str = ""
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    hint: int = 0
    comments: int = 0
    place: tuple[int, int] = (0, 0)
    articles: tuple[int, ...] = ()


def parse_html_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    Tolerates malformed HTML. A ``<br>`` is treated as a space.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments; the standard library parser may fail on them.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html).replace("<![", "<!?["))
    parser.close()
    parser.end_block()
    return [
        Block(
            text,
            element.block,
            link_chars,
            element.furniture or element.comments not in parser.wrappers,
            0 if element.hint in parser.wrappers else element.hint,
            element.place[1],
            element.articles,
        )
        for text, link_chars, element in parser.found
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.found: list[tuple[str, int, _Element]] = []
        self.wrappers: set[int] = {0}
        self._stack, self._open = [_Element()], Counter()
        self._texts: list[str] = []
        self._holders: list[_Element] = []
        self._link_chars = self._elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            enclosing_tag = self._stack[-1].block
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(enclosing_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._elements += 1
            self._open[tag] += 1
            self._stack.append(self._element(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._texts.append(data)
            self._link_chars += len(data) * element.link
            if data.strip():
                self._holders.append(element)

    def end_block(self) -> None:
        """Flush the block. An inline element's class/id applies only if it wraps all the text."""
        if self._holders:
            outermost = min(
                self._holders, key=lambda element: (element.comments, element.hint)
            )
            self.found.append(
                (" ".join("".join(self._texts).split()), self._link_chars, outermost)
            )
        self._texts, self._holders, self._link_chars = [], [], 0

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        (
            _,
            block_tag,
            is_hidden,
            is_link,
            is_boilerplate,
            hint,
            comments,
            block_ids,
            articles,
        ) = self._stack[-1]
        role, words = "", ()
        if attrs and tag not in ("html", "body"):
            role = (attrs.get("role") or "").lower()
            class_and_id = _MODIFIER_CLASS_PATTERN.sub(
                "", f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
            )
            words = [word.lower() for word in _NAME_WORD.findall(class_and_id)]
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
            )

        is_page_header = not articles and (
            tag == "header" or not HEADER_WORDS.isdisjoint(words)
        )
        has_boilerplate_markup = (
            tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_page_header
        )
        if tag == "form" or not BOILERPLATE_WORDS.isdisjoint(words):
            hint = self._elements
        if not COMMENT_WORDS.isdisjoint(words):
            comments = self._elements
        if tag not in BLOCK_TAGS:
            is_hidden |= tag in NON_TEXT_TAGS or role in BOILERPLATE_ROLES
            is_link |= tag == "a"
            return _Element(
                tag,
                block_tag,
                is_hidden,
                is_link,
                is_boilerplate,
                hint,
                comments,
                block_ids,
                articles,
            )

        # Ignore boilerplate and comment hints on elements that wrap the main content or its title.
        if tag in ("main", "h1") or role == "main":
            self.wrappers |= {hint, comments}
        if tag in ("article", "main") or role == "main":
            articles = (*articles[-3:], self._elements)
        block_ids = (self._elements, block_ids[0])
        is_boilerplate = is_boilerplate or has_boilerplate_markup
        return _Element(
            tag,
            tag,
            is_hidden,
            is_link,
            is_boilerplate,
            hint,
            comments,
            block_ids,
            articles,
        )
