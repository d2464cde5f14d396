"""Split an HTML page into lines of text and classify each line from its markup."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

# Line roles: marked-up boilerplate, unclassified text, main heading, prose in a marked-up article.
FURNITURE, LOOSE, HEADLINE, ARTICLE = range(4)

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_PAGE_CONTAINER_TAGS = ("html", "body", "main")
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}

# ARIA roles and common class and id keywords that identify boilerplate and articles.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story)([-_]*(body|content|header|text))?"
)
_MAIN_NAME = re.compile(r"main|(main[-_]*)?content")
_LAYOUT_NAME = re.compile(r"(^|[-_])(has|with|without|no|tag|category)[-_]")


class Line(NamedTuple):
    """A line of text. ``shared_depth`` is the number of ancestor elements shared with the previous line."""

    text: str
    role: int
    shared_depth: int


class _Element(NamedTuple):
    tag: str
    unseen: bool = False
    furniture: bool = False
    main: bool = False
    article: bool = False
    prose: bool = False
    article_tags: int = 0


def extract_page_lines(html: str | None) -> list[Line]:
    """Return a page's visible lines, with entities decoded and whitespace collapsed. Malformed HTML is tolerated.

    If the page marks up an article or main section, everything outside it is boilerplate, except for a main heading.
    """
    lines = _LineParser().read(html)
    if (
        lines
        and not _content_length(lines)
        and any(element.article and element.tag == "h1" for _, element in lines)
    ):
        # An element classified as boilerplate, such as a form or an unclosed menu, wraps the whole page.
        lines = _LineParser(frames=(*_PAGE_CONTAINER_TAGS, "article")).read(html)
    main_length, article_length = (
        _content_length([entry for entry in lines if getattr(entry[1], section)])
        for section in ("main", "article")
    )
    has_h1 = any(
        element.tag == "h1" and line.role != FURNITURE for line, element in lines
    )

    def resolve_role(line: Line, element: _Element) -> int:
        if line.role == LOOSE and element.tag == (
            "h1" if has_h1 or main_length else "h2"
        ):
            return HEADLINE
        is_main_content = (
            element.article
            if 2 * article_length > main_length
            else element.main or not main_length
        )
        return line.role if is_main_content else FURNITURE

    return [
        Line(line.text, resolve_role(line, element), line.shared_depth)
        for line, element in lines
    ]


def _content_length(lines: list[tuple[Line, _Element]]) -> int:
    return sum(len(line.text) for line, _ in lines if line.role != FURNITURE)


class _LineParser(HTMLParser):
    def __init__(self, frames: tuple[str, ...] = _PAGE_CONTAINER_TAGS) -> None:
        super().__init__()
        self._frames = frames
        self._lines: list[tuple[Line, _Element]] = []
        self._open = [_Element("")]
        self._pieces: list[str] = []
        self._in_link = False
        self._link_characters = 0
        self._shared_depth = 0

    def read(self, html: str | None) -> list[tuple[Line, _Element]]:
        self.feed(
            (html or "").removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! [")
        )
        self.close()
        self._end_line()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_line()
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag in _VOID_TAGS or (tag in _INLINE_TAGS and not attrs):
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1].unseen
        ):
            self._end_line()
        while (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and self._is_ended_by(tag)
        ):
            self._close(len(self._open) - 1)
        element = _classify_element(
            tag, dict(attrs), self._open[-1], tag in self._frames
        )
        if tag not in _INLINE_TAGS or element.unseen:
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        min_depth = len(self._open) - 1 if tag in _INLINE_TAGS else 1
        for depth in range(len(self._open) - 1, min_depth - 1, -1):
            if self._open[depth].tag == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_characters += len(data.strip()) * self._in_link

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1]
        if text:
            is_link_dense = 2 * self._link_characters > len(text)
            self._lines.append(
                (
                    Line(
                        text, _classify_line(element, is_link_dense), self._shared_depth
                    ),
                    element,
                )
            )
            self._shared_depth = len(self._open)
        self._pieces, self._link_characters = [], 0

    def _is_ended_by(self, tag: str) -> bool:
        return self._open[-1].tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
            self._open[-1].tag, ()
        )

    def _close(self, depth: int) -> None:
        if not self._open[depth].unseen:
            self._end_line()
            self._in_link = False
        del self._open[depth:]
        self._shared_depth = min(self._shared_depth, depth)


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: _Element, is_container: bool
) -> _Element:
    names = (
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
        if attributes
        else []
    )
    role = attributes.get("role")
    style = (attributes.get("style") or "").replace(" ", "").lower()
    has_article_name = not is_container and any(map(_ARTICLE_NAME.fullmatch, names))
    is_article = (
        tag == "article"
        or attributes.get("itemprop") == "articleBody"
        or has_article_name
    )
    is_main = (
        tag == "main"
        or role == "main"
        or (not is_container and any(map(_MAIN_NAME.fullmatch, names)))
    )
    words = {
        word
        for name in names
        if not _LAYOUT_NAME.search(name)
        for word in re.findall("[a-z]+", name)
    }
    boilerplate_markers = (
        (words & _BOILERPLATE_NAMES)
        | ({tag} & _BOILERPLATE_TAGS)
        | ({role} & _BOILERPLATE_ROLES)
    )
    if parent.article or is_article or parent.tag == "main":
        boilerplate_markers.discard("header")
    # A nested article element is treated as a comment on the outer article.
    article_depth = parent.article_tags + (tag == "article")
    return _Element(
        tag,
        unseen=parent.unseen
        or tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style,
        furniture=not is_container
        and (parent.furniture or bool(boilerplate_markers) or article_depth > 1),
        main=parent.main or is_main or is_article,
        article=parent.article or is_article,
        prose=tag in _PROSE_TAGS or is_article,
        article_tags=article_depth,
    )


def _classify_line(element: _Element, is_link_dense: bool) -> int:
    if element.furniture:
        return FURNITURE
    if (
        element.article
        and element.prose
        and not (is_link_dense and element.tag == "li")
    ):
        return ARTICLE
    return FURNITURE if is_link_dense else LOOSE
