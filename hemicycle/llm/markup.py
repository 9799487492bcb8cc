"""Parses a possibly malformed HTML page into text blocks and the scored containers that hold them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|is|no|with|without|tag|category)[-_]"
)
# Matches per-page serial numbers such as post-7, but not layout numbers such as col-8.
_SERIAL_NUMBER_PATTERN = re.compile(
    r"((?:article|entry|id|item|node|page|post|story)[-_]?|[-_](?=\d{3}))\d+"
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Tags with an optional end tag, mapped to the open elements that their start tag implicitly closes.
_TERMS, _CELLS = ("dd", "dt"), ("td", "th")
_IMPLICIT_CLOSE_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": ("tr", *_CELLS),
}
_OTHER_BLOCK_TAGS = """
    address aside body br caption details dialog dl fieldset figcaption figure footer header hr menu nav ol summary
    table ul
"""
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _PROSE_TAGS | {*_IMPLICIT_CLOSE_TAGS, *_OTHER_BLOCK_TAGS.split()}
)

# Tags that never contain the article, and class, id or role keywords that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav object select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads adsense advert adverts advertisement advertising banner promo promotion sponsor sponsored
    breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar
    header masthead topbar footer foot contentinfo copyright disclaimer legal
    aside complementary rail recommended related side sidebar trending widget widgets
    alert consent cookie cookies dialog gdpr modal notice notices notification popup
    login newsletter search share sharing signup social subscribe byline tags
    comment commentlist comments discussion replies reply respond responses
    """.split())
# Exact-match names for the article itself, and for main-content wrappers, which override boilerplate keywords.
_ARTICLE_NAMES = frozenset("article articlebody entry hentry post story".split())
_MAIN_NAMES = frozenset("content main main-content".split())

_CONTENT, _SUSPECT, _FURNITURE = range(3)
# Score multipliers on a block's length: for its container and two ancestors, and for its enclosing article at any depth.
_CREDITS, _ARTICLE_CREDIT = (1, 1 / 2, 1 / 4), 1.5
# Containers nested beyond this depth are treated as part of their parent.
_MAX_PATH_DEPTH = 48


class _TagInfo(NamedTuple):
    step: str
    plural: bool
    doubt: int
    is_article: bool


@dataclass(slots=True)
class Container:
    """An element spanning blocks ``[start, end)``. If ``plural``, it is extracted together with matching siblings.

    Its text begins at ``first``, which is before ``start`` if a headline precedes it and it has none of its own.
    """

    path: str
    plural: bool
    first: int
    start: int
    end: int = 0
    score: float = 0.0


class _Element(NamedTuple):
    tag: str
    block_tag: str
    doubt: int
    containers: tuple[Container, ...]
    article: Container | None


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> _TagInfo:
    """Classify a start tag. Its path step omits serial numbers and state classes, which vary between pages."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    classes, labels = (
        [name for name in names.split() if not _STATE_CLASS_PATTERN.search(name)]
        for names in (
            attrs.get("class", ""),
            " ".join(attrs.get(key, "") for key in ("id", "role", "itemprop")),
        )
    )
    names = {*classes, *labels}
    words = set(re.findall("[a-z]+", " ".join(names))) - (
        {"header"} if tag in _PROSE_TAGS else set()
    )
    is_hidden = "hidden" in attrs or re.search(
        r"display:\s*none|visibility:\s*hidden", attrs.get("style", "")
    )
    if tag in ("html", "body", "main"):
        boilerplate_level = _CONTENT
    elif is_hidden or tag in _BOILERPLATE_TAGS or attrs.get("aria-hidden") == "true":
        boilerplate_level = _FURNITURE
    elif (
        tag in ("form", "header")
        or words & _BOILERPLATE_KEYWORDS
        and not names & _MAIN_NAMES
    ):
        boilerplate_level = _SUSPECT
    else:
        boilerplate_level = _CONTENT
    step = ".".join(
        [
            tag,
            *sorted(
                {_SERIAL_NUMBER_PATTERN.sub(r"\1#", name) for name in classes or labels}
            ),
        ]
    )
    is_article = tag == "article" or bool(names & _ARTICLE_NAMES)
    return _TagInfo(
        step,
        not is_article and (tag == "section" or step != tag and "#" not in step),
        boilerplate_level,
        is_article,
    )


class ParsedPage:
    """A page's text ``blocks`` in document order, excluding boilerplate and link lists, and its ``containers``."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.containers = [Container("page", False, 0, 0)]
        self._stack = [_Element("", "", _CONTENT, (self.containers[0],), None)]
        self._open = Counter()
        self._headline: tuple[int, Container] | None = None
        self._runs, self._linked = [], 0

        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                if tag in _BLOCK_TAGS:
                    self._end_block()
                if closing_slash:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        for container in self._stack[-1].containers:
            container.end = len(self.blocks)

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "a":
            self._close(tag)
        while self._stack[-1].block_tag in _IMPLICIT_CLOSE_TAGS.get(tag, ()):
            self._close(self._stack[-1].block_tag)
        parent = self._stack[-1]
        tag_info = _classify_tag(tag, attributes)
        # A boilerplate-like name on an ancestor of the main content only describes the layout, so reclassify it.
        if parent.doubt == _SUSPECT and (
            tag == "main" or tag == "h1" and (parent.article or self._open["form"])
        ):
            for depth in reversed(range(len(self._stack))):
                if not self._stack[depth].doubt:
                    break
                self._stack[depth] = self._stack[depth]._replace(doubt=_CONTENT)
            parent = self._stack[-1]
        containers = parent.containers
        article = parent.article
        if tag in _CONTAINER_TAGS and len(containers) < _MAX_PATH_DEPTH:
            path = f"{containers[0].path}>{tag_info.step}"
            self.containers.append(
                Container(
                    path,
                    tag_info.plural,
                    self._lead_in(containers[0]),
                    len(self.blocks),
                )
            )
            containers = (self.containers[-1], *containers)
            article = (
                containers[0]
                if tag_info.is_article and (tag == "article" or not article)
                else article
            )
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        self._stack.append(
            _Element(
                tag, block_tag, max(parent.doubt, tag_info.doubt), containers, article
            )
        )
        self._open[tag] += 1

    def _lead_in(self, parent: Container) -> int:
        """Return a new container's first block index: a headline just before it or in its parent, else the next block."""
        headline_index, headline_container = self._headline or (len(self.blocks), None)
        include_headline = (
            headline_index == len(self.blocks) - 1
            or headline_container is parent is not self.containers[0]
        )
        return headline_index if include_headline else len(self.blocks)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        open_count = self._open.get(tag)
        while open_count and self._open[tag] == open_count:
            if self._stack[-1].tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and not self._stack[-1].doubt:
                    return
                self._end_block()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            element.containers[0].end = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].doubt:
            self._runs.append(unescape(text))
            if self._open.get("a"):
                self._linked += len(self._runs[-1].strip())

    def _end_block(self) -> None:
        if not self._runs:
            return
        text = " ".join("".join(self._runs).split())
        link_chars = self._linked
        element = self._stack[-1]
        self._runs, self._linked = [], 0
        if (
            not text
            or 3 * link_chars > 2 * len(text)
            and element.block_tag not in _PROSE_TAGS
        ):
            return
        if element.block_tag == "h1":
            self._headline = len(self.blocks), element.containers[0]
            for container in element.containers:
                container.first = container.start
        self.blocks.append(text)
        block_score = max(len(text) - link_chars, 1)
        for container, multiplier in zip(element.containers, _CREDITS):
            if container is not element.article:
                container.score += block_score * multiplier
        if element.article:
            element.article.score += block_score * _ARTICLE_CREDIT
