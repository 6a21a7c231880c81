"""Linear-time HTML parsing that strips a page's markup and returns its lines of text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

DENSITY_THRESHOLD_CHARS = 100

# Elements that start a new block of text.
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol section summary table tbody
    td tfoot th thead tr ul""".split()
)
# Block elements that define the page layout, as opposed to lists and tables within the content.
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strong sub sup u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav noscript object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer
    gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords that describe layout, and so may also appear on whole-page wrappers.
_LAYOUT_WORDS = frozenset(
    """aside banner header masthead menu menubar nav navbar navigation side sidebar toolbar topbar
    widget""".split()
)
# Class names such as "has-sidebar" or "tag-social" do not make the element itself boilerplate.
_MODIFIER_WORDS = frozenset(
    "category closed has layout no open tag with without".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>])
        .*?(?:</\1(?:[\s/][^>]*+)?>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*+", re.ASCII)


class Line(NamedTuple):
    """A block's text, or a blank line. Blocks in the same layout group share a ``setting`` ID."""

    text: str = ""
    setting: int = 0
    is_title: bool = False


class ParsedPage(NamedTuple):
    """A page's lines of text and the language declared in its markup."""

    lines: list[Line]
    language: str | None


class _Element(NamedTuple):
    tag: str
    # Tag and stack index of the innermost block element.
    block: str
    block_place: int
    # Container nesting depth, the innermost container's ID, and the ID it shares with siblings of
    # the same tag and class.
    depth: int
    area: int
    kind: int
    # Tag of the outermost element that marks this one as boilerplate.
    dropped_by: str | None
    # ID of the innermost wrapper flagged as boilerplate only by its class or id; 0 if none.
    wrapper: int
    in_link: bool
    # Main-content priority implied by the markup: 1 in <main>, 2 in <article>.
    rank: int


class _Block(NamedTuple):
    line: Line
    is_menu: bool
    rank: int
    # Number of containers exited and entered since the previous block.
    distance: int


class _Wrapper(NamedTuple):
    """An element flagged as boilerplate only by its class or id.

    Elements with the same parent wrapper, rank, class and keywords count as one wrapper.
    """

    parent: int
    rank: int
    class_name: str | None
    words: frozenset[str]


@dataclass
class _ContentStats:
    """Non-link text length and markup signals for one part of a page."""

    length: int = 0
    has_title: bool = False
    is_article: bool = False

    @property
    def signs(self) -> int:
        """The number of signals indicating that this is the main text."""
        return (
            self.has_title + self.is_article + (self.length >= DENSITY_THRESHOLD_CHARS)
        )


def strip_markup(html: str) -> ParsedPage:
    """Parse an HTML page into lines of text.

    Scripts, styles and elements marked as boilerplate are removed. Blocks that are mostly links
    become blank lines, as does any text outside the page's ``<article>`` or ``<main>``, if it has
    one. Moving between containers adds blank lines, except within those two elements.

    Wrappers around the main text are kept even if their class or id suggests boilerplate.
    """
    parser = _read(html)
    if retained_wrappers := _find_main_wrappers(parser):
        parser = _read(html, retained_wrappers)

    lines = []
    previous_group = None
    main_rank = _select_main_rank(parser.blocks)
    for block in parser.blocks:
        if block.line.setting != previous_group:
            lines += [Line()] * (2 * block.distance)
        previous_group = block.line.setting
        if block.rank == main_rank and not block.is_menu:
            lines.append(block.line)
        elif block.rank != main_rank or not main_rank:
            lines.append(Line())
    return ParsedPage(lines, parser.language)


def _read(html: str, retained_wrappers: Collection[int] = ()) -> _BlockParser:
    parser = _BlockParser(retained_wrappers)
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if tag and closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser


def _find_main_wrappers(parser: _BlockParser) -> list[int]:
    """Return the IDs of the flagged wrappers that enclose the main text, if any.

    The candidate is the highest-scoring article or body text. With as many signals as the unflagged
    text, it must be over three times as long; each extra signal divides that factor by three. A
    name like "comments" describes content rather than layout, so its penalty outweighs one signal.
    """
    unflagged_stats = parser.contents[0, 0]
    parent_ids = [0]
    penalties = [0.0]
    for wrapper in parser.wrappers:
        parent_ids.append(wrapper.parent)
        penalties.append(
            penalties[wrapper.parent] if wrapper.words <= _LAYOUT_WORDS else 1.5
        )

    best_score = unflagged_stats.length
    selected_id = 0
    for (wrapper_id, _), stats in parser.contents.items():
        margin = stats.signs - penalties[wrapper_id] - unflagged_stats.signs
        is_candidate = stats.is_article or stats.length >= DENSITY_THRESHOLD_CHARS
        if (
            is_candidate
            and margin >= 0
            and (score := stats.length * 3 ** (margin - 1)) > best_score
        ):
            best_score, selected_id = score, wrapper_id

    enclosing_ids = []
    while selected_id:
        enclosing_ids.append(selected_id)
        selected_id = parent_ids[selected_id]
    return enclosing_ids


def _select_main_rank(blocks: list[_Block]) -> int:
    """Return the highest rank with a title or at least 10% of the text, which rules out teasers."""
    length_by_rank = Counter()
    for block in blocks:
        length_by_rank[block.rank] += 0 if block.is_menu else len(block.line.text)
    titled_ranks = {block.rank for block in blocks if block.line.is_title}
    large_ranks = {
        rank
        for rank, length in length_by_rank.items()
        if length and 10 * length >= length_by_rank.total()
    }
    return max(titled_ranks | large_ranks, default=0)


class _BlockParser:
    """Tracks open elements and collects text blocks, tolerating malformed HTML like a browser."""

    def __init__(self, retained_wrappers: Collection[int]):
        self.stack = [_Element("", "", 0, 0, 0, 0, None, 0, False, 0)]
        self.spared = {0, *retained_wrappers}
        self.wrappers: dict[_Wrapper, int] = {}
        # Keyed by (wrapper ID, article ID). Content outside any wrapper uses (0, 0).
        self.contents: dict[tuple[int, int], _ContentStats] = defaultdict(_ContentStats)
        self.wrapper_ranks = {0: 0}
        self.numbers: dict[object, int] = {}
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[_Block] = []
        self.language: str | None = None
        self.pieces: list[str] = []
        self.linked = self.breaks = self.holder = 0
        self.first = self.stack[0]
        # Depth of the previous block, and the minimum depth reached since then.
        self.last_depth = self.least_depth = 0

    def text(self, raw_text: str) -> None:
        element = self.stack[-1]
        is_blank = not raw_text or raw_text.isspace()
        if element.dropped_by or (is_blank and not self.pieces):
            return
        if not is_blank:
            self._tally(element, len(raw_text.strip()))
        if element.wrapper not in self.spared:
            return
        if not self.pieces:
            self.first = element
        self.pieces.append(
            unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if not is_blank:
            self.linked += element.in_link * len(raw_text.strip())
            self.breaks = 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            first = self.first
            is_prose = first.rank and first.block in _PARAGRAPH_TAGS
            is_menu = 2 * self.linked > len(text) and not is_prose
            distance = (
                self.last_depth + first.depth - 2 * min(self.least_depth, first.depth)
            )
            layout_group = first.kind if first.block in _CONTAINER_TAGS else first.area
            line = Line(
                text, -self.holder if first.rank else layout_group, first.block == "h1"
            )
            self.blocks.append(_Block(line, is_menu, first.rank, distance))
            self.last_depth = self.least_depth = first.depth
        self.pieces, self.linked, self.breaks = [], 0, 0

    def open(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag == "html":
            self.language = (
                attributes.get("lang") or attributes.get("xml:lang") or self.language
            )
        elif attributes.get("http-equiv", "").lower() == "content-language":
            self.language = self.language or attributes.get("content")

        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.stack[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close(self.stack[-1].block)
        elif tag == "br":
            self.breaks += 1
            self.text(" ")
            if self.breaks > 1:
                self.end_block()
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return

        element = _create_child_element(self.stack[-1], tag, attributes)
        if not element.dropped_by and (
            boilerplate_words := _find_boilerplate_words(
                self.stack[-1], tag, attributes
            )
        ):
            element = self._as_marked(
                element, attributes.get("class"), boilerplate_words
            )
        if tag in _BLOCK_TAGS:
            element = element._replace(block=tag, block_place=len(self.stack))
        if tag in _CONTAINER_TAGS:
            element = self._as_area(element, attributes.get("class"))
        self.holder += element.rank > self.stack[-1].rank
        self.places[tag].append(len(self.stack))
        self.stack.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        # Ignore unmatched end tags, and formatting end tags that would close the current block.
        stack_indices = self.places[tag]
        if not stack_indices or (
            tag in _FORMATTING_TAGS and stack_indices[-1] < self.stack[-1].block_place
        ):
            return
        for _ in range(stack_indices[-1], len(self.stack)):
            self.places[self.stack.pop().tag].pop()
        self.least_depth = min(self.least_depth, self.stack[-1].depth)

    def _tally(self, element: _Element, length: int) -> None:
        is_article = element.rank > self.wrapper_ranks[element.wrapper]
        article_id = self.holder if element.wrapper and is_article else 0
        stats = self.contents[element.wrapper, article_id]
        stats.length += 0 if element.in_link else length
        stats.has_title |= element.block == "h1"
        stats.is_article |= is_article

    def _as_marked(
        self,
        element: _Element,
        class_name: str | None,
        boilerplate_words: frozenset[str],
    ) -> _Element:
        if element.tag in _PARAGRAPH_TAGS or element.block in _PARAGRAPH_TAGS:
            return element._replace(dropped_by=element.tag)
        wrapper = _Wrapper(
            element.wrapper, self.stack[-1].rank, class_name, boilerplate_words
        )
        wrapper_id = self.wrappers.setdefault(wrapper, len(self.wrappers) + 1)
        self.wrapper_ranks[wrapper_id] = wrapper.rank
        return element._replace(wrapper=wrapper_id)

    def _as_area(self, element: _Element, class_name: str | None) -> _Element:
        def get_or_assign_id(key: object) -> int:
            return self.numbers.setdefault(key, len(self.numbers) + 1)

        # Sibling sections, and siblings with the same tag and class, share a container ID.
        sibling_group_id = get_or_assign_id((element.area, element.tag, class_name))
        container_id = (
            sibling_group_id
            if class_name or element.tag == "section"
            else get_or_assign_id(object())
        )
        return element._replace(
            depth=element.depth + 1, area=container_id, kind=sibling_group_id
        )


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    is_main = _is_main_element(tag, attributes)
    is_title = tag == "h1" and parent.rank == 2 and parent.dropped_by == "header"
    if is_main or is_title or (tag == "article" and parent.dropped_by == "form"):
        dropped_by = None
    else:
        # Treat a nested <article> as a comment on the outer one.
        is_comment = tag == "article" and parent.rank == 2
        is_boilerplate = is_comment or tag in _BOILERPLATE_TAGS
        is_boilerplate = is_boilerplate or (
            parent.block != "pre" and _is_hidden_or_boilerplate(tag, attributes)
        )
        dropped_by = parent.dropped_by or (tag if is_boilerplate else None)
    return _Element(
        tag,
        parent.block,
        parent.block_place,
        parent.depth,
        parent.area,
        parent.kind,
        dropped_by,
        0 if is_main else parent.wrapper,
        (parent.in_link and tag != "p") or (tag == "a" and "href" in attributes),
        2 if tag == "article" else max(parent.rank, is_main),
    )


def _is_main_element(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "main" or attributes.get("role") == "main"


def _is_hidden_or_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its attributes or has a boilerplate ARIA role."""
    if not attributes or tag in ("html", "body"):
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    is_invisible = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    return is_invisible or attributes.get("role") in _BOILERPLATE_ROLES


def _find_boilerplate_words(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> frozenset[str]:
    """Return the boilerplate keywords found in an element's class names and id."""
    matched_words = frozenset()
    is_exempt = tag in ("html", "body") or parent.dropped_by or parent.block == "pre"
    if not attributes or is_exempt or _is_main_element(tag, attributes):
        return matched_words
    # Ignore ids on paragraph-level tags, since heading ids are generated from the heading text.
    names = attributes.get("class", ""), (
        "" if tag in _PARAGRAPH_TAGS else attributes.get("id", "")
    )
    for name in " ".join(names).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if not words & _MODIFIER_WORDS:
            matched_words |= words & _BOILERPLATE_WORDS
    return matched_words
