"""Split an HTML page into blocks of visible text and label each with its page region."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass
from html.parser import HTMLParser

# Page regions inferred from markup. ENCLOSED_ARTICLE is an article nested in boilerplate (FURNITURE).
(
    UNMARKED,
    ARTICLE,
    ARTICLE_HEADER,
    ENCLOSED_ARTICLE,
    FORM,
    FURNITURE,
    COMMENTS,
    HIDDEN,
) = range(8)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords commonly found in class names and ids.
_COMMENT_WORDS = frozenset("comment comments discussion replies reply".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social
    sponsor sponsored subscribe""".split()
)
_ARTICLE_NAME = re.compile(
    r"(article|content|entry|main|post|story)([-_]*(body|content|text))?", re.IGNORECASE
)
_STATE_NAME = re.compile(
    r"(category|has|no|tag|with)[-_]|comments?[-_](open|closed)", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Unicode White_Space. Excludes the four separator control characters that Python also treats as whitespace.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(frozen=True, eq=False)
class BoilerplateCandidate:
    """An element whose tag or attributes suggest a non-article ``region``. May be a false positive.

    ``outer`` is the nearest enclosing candidate, and ``in_marked`` is true if an article starts between the two.
    ``is_topic`` is true for a section flagged only by its id, which may have been generated from its heading.
    """

    number: int
    region: int
    outer: BoilerplateCandidate | None
    in_marked: bool
    is_topic: bool


@dataclass(frozen=True)
class Block:
    """A text block and its position in the page structure.

    ``parent`` is the element number of the block's parent, and ``article`` is that of the innermost enclosing
    ``<article>``, or 0 if there is none. ``level`` is the nesting depth including the block's own element, and
    ``shared_level`` is the depth shared with the previous block. Inline elements and sections do not add
    depth, since they subdivide content rather than separate it. ``suspect`` is the innermost enclosing
    boilerplate candidate, and ``is_marked`` is true if an article starts at or inside that candidate.
    """

    text: str
    link_density: float
    tag: str
    region: int
    parent: int
    article: int
    level: int
    shared_level: int
    suspect: BoilerplateCandidate | None
    is_marked: bool


def split_blocks(html: str, ignored_candidates: Set[int] = frozenset()) -> list[Block]:
    """Return text blocks in document order, with character references decoded and whitespace collapsed.

    Accepts any string. Candidates whose numbers are in ``ignored_candidates`` are treated as ordinary elements.
    """
    parser = _BlockParser(ignored_candidates)
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    # Eight digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
    parser.feed(
        _LONG_REFERENCE.sub(lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html)
    )
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass(frozen=True)
class _Element:
    tag: str
    number: int
    region: int
    block_depth: int
    article: int
    level: int
    suspect: BoilerplateCandidate | None = None
    is_marked: bool = False
    is_aside: bool = False


class _BlockParser(HTMLParser):
    def __init__(self, ignored_candidates: Set[int]) -> None:
        super().__init__(convert_charrefs=True)
        self._cleared = ignored_candidates
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, UNMARKED, 0, 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._elements = self._linked_characters = self._shared_level = 0
        self._in_link = self._after_break = self._has_own_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._in_hidden_inline():
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self._close_from(self._open[-1].block_depth)
        if tag == "br" and self._open[-1].region != HIDDEN:
            self._line_break()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        if tag == "a":
            self._in_link = "href" in attributes
        self._elements += 1
        self._depths[tag].append(len(self._open))
        is_block = tag in _BLOCK_TAGS and not self._in_hidden_inline()
        candidate_region, marks_article = _classify_element(tag, attributes)
        if self._elements in self._cleared:
            candidate_region = UNMARKED
        candidate = parent.suspect
        is_marked = parent.is_marked or (is_block and marks_article)
        region = parent.region
        if _is_hidden(tag, attributes):
            region = HIDDEN
        elif is_block and region != HIDDEN:
            region = _resolve_region(
                tag, attributes, candidate_region, marks_article, parent.region
            )
            if candidate_region != UNMARKED:
                is_topic = tag == "section" and _is_topic_section(attributes)
                candidate = BoilerplateCandidate(
                    self._elements,
                    candidate_region,
                    parent.suspect,
                    parent.is_marked,
                    is_topic,
                )
                is_marked = marks_article
        element = _Element(
            tag,
            self._elements,
            region,
            block_depth=len(self._open) if is_block else parent.block_depth,
            article=self._elements if tag == "article" else parent.article,
            level=parent.level + (is_block and tag != "section"),
            suspect=candidate,
            is_marked=is_marked,
            is_aside=not is_block
            and (parent.is_aside or candidate_region == FURNITURE),
        )
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        block_depth = self._open[-1].block_depth
        if depth > block_depth:
            self._close_from(depth)
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if self._open[-1].region != HIDDEN:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._has_own_text |= not (self._open[-1].is_aside or data.isspace())
            if self._in_link:
                self._linked_characters += sum(map(str.isalnum, data))

    def parse_starttag(self, start: int) -> int:
        return self._or_page_end(super().parse_starttag(start))

    def parse_endtag(self, start: int) -> int:
        return self._or_page_end(super().parse_endtag(start))

    def parse_comment(self, start: int, report: bool = True) -> int:
        return self._or_page_end(super().parse_comment(start, report))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on most such markup."""
        return self._or_page_end(self.parse_bogus_comment(start, report))

    def end_block(self) -> None:
        if self._parts and (
            text := _WHITE_SPACE.sub(" ", "".join(self._parts)).strip(" ")
        ):
            depth = self._open[-1].block_depth
            element = self._open[depth]
            parent = self._open[max(depth - 1, 0)]
            density = (
                self._linked_characters / sum(map(str.isalnum, text))
                if self._linked_characters
                else 0.0
            )
            position = parent.number, element.article, element.level, self._shared_level
            # Flag inline boilerplate only when it fills the whole block, to avoid dropping words mid-sentence.
            region = (
                element.region
                if self._has_own_text or element.tag in HEADINGS
                else FURNITURE
            )
            self.blocks.append(
                Block(
                    text,
                    density,
                    element.tag,
                    region,
                    *position,
                    element.suspect,
                    element.is_marked,
                )
            )
            self._shared_level = element.level
        self._parts, self._linked_characters, self._after_break, self._has_own_text = (
            [],
            0,
            False,
            False,
        )

    def _or_page_end(self, end: int) -> int:
        """Skip unterminated markup. The whole page is fed at once, so such markup is truncated and is not text."""
        return len(self.rawdata) if end < 0 else end

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and consecutive ones as a block boundary."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _in_hidden_inline(self) -> bool:
        """Check for an open hidden inline element (e.g. a button), where block tags do not split the outer text."""
        innermost = self._open[-1]
        return (
            innermost.region == HIDDEN
            and self._open[innermost.block_depth].region != HIDDEN
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            self._in_link &= tag != "a"
        self._shared_level = min(self._shared_level, self._open[-1].level)


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    is_explicitly_hidden = "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
    return tag in _HIDDEN_TAGS or (is_explicitly_hidden and tag not in ("html", "body"))


def _is_main(tag: str, attributes: dict[str, str]) -> bool:
    return (
        "main" in (tag, attributes.get("role", "").lower())
        or attributes.get("itemprop") == "articleBody"
    )


def _is_topic_section(attributes: dict[str, str]) -> bool:
    return (
        "comment" not in attributes.get("id", "").lower()
        and _classify_element("section", {**attributes, "id": ""})[0] == UNMARKED
    )


def _classify_element(tag: str, attributes: dict[str, str]) -> tuple[int, bool]:
    """Return the non-article region suggested by an element's own markup, and whether it marks an article."""
    if tag in ("html", "body") or _is_main(tag, attributes):
        return UNMARKED, tag not in ("html", "body")
    # Ignore heading ids: they are usually generated from the heading text and do not indicate its role.
    names = f"{attributes.get('class', '')} {'' if tag in HEADINGS else attributes.get('id', '')}".split()
    words = {
        word.lower()
        for name in names
        if not _STATE_NAME.match(name)
        for word in _NAME_WORD.findall(name)
    }
    marks_article = tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names))
    if words & _COMMENT_WORDS:
        return COMMENTS, marks_article
    if tag == "article":
        return UNMARKED, True
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return FURNITURE, marks_article
    if not marks_article and (tag == "header" or "header" in words):
        return ARTICLE_HEADER, False
    return FORM if tag == "form" and not marks_article else UNMARKED, marks_article


def _resolve_region(
    tag: str,
    attributes: dict[str, str],
    candidate_region: int,
    marks_article: bool,
    parent_region: int,
) -> int:
    """Determine the region of a visible block element, given its parent's region."""
    if _is_main(tag, attributes):
        return ARTICLE
    if COMMENTS in (parent_region, candidate_region):
        return COMMENTS
    if tag == "article":
        return (
            ENCLOSED_ARTICLE
            if parent_region in (FURNITURE, ENCLOSED_ARTICLE)
            else ARTICLE
        )
    if FURNITURE in (parent_region, candidate_region):
        return FURNITURE
    if marks_article and parent_region != ENCLOSED_ARTICLE:
        return ARTICLE
    if candidate_region == ARTICLE_HEADER:
        return (
            ARTICLE_HEADER if parent_region in (ARTICLE, ARTICLE_HEADER) else FURNITURE
        )
    return FORM if candidate_region == FORM else parent_region
