"""Tokenize a web page into block-level tags and the text between them.

A token's *role* is a hash of its content and the path of its ancestor elements, so the same text
produces different tokens in a menu and in an article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

from xxhash import xxh64_intdigest

# Token kinds: text, closing tag, and five kinds of opening tag.
TEXT, CLOSE, BLOCK, HEADLINE, CONTAINER, MAIN, ARTICLE = range(7)

# HTML tag groups: block containers, all block-level elements, and elements with non-text content.
_CONTAINER_TAGS = set("article center div form main section table tbody td tr".split())
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup li menu nav ol p pre summary tfoot th thead ul""".split()
)
_SKIPPED_TAGS = """audio button canvas iframe noscript object script select style svg template textarea
    title video""".split()
# Maps an opening tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Tags, ARIA roles, and class or id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog navigation search".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related
    share sidebar social sponsor sponsored subscribe widget""".split()
)
_SUSPECTED, _CERTAIN = 1, 2

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE) for name in _SKIPPED_TAGS
}


@dataclass
class Outline:
    """Page structure stored as parallel lists with one entry per token."""

    roles: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    """Index of the matching closing tag for an opening tag; otherwise the token's own index."""
    chars: list[int] = field(default_factory=list)
    """Text length, or 0 if the markup indicates boilerplate such as a menu, advert or comment."""


def tokenize(html: str) -> tuple[Outline, dict[int, str]]:
    """Parse possibly malformed HTML into an outline and a map from text token index to plain text."""
    builder, pos = _OutlineBuilder(), 0
    while tag := _MARKUP_PATTERN.search(html, pos):
        if tag.start() > pos:
            builder.write(html[pos : tag.start()])
        pos, name = tag.end(), (tag[2] or "").lower()
        if name in _BLOCK_TAGS and tag[1]:
            builder.close(name)
        elif name in _BLOCK_TAGS:
            builder.open(name, tag[3])
        elif name == "a":
            builder.in_link = not tag[1]
            builder.links += builder.in_link
        elif name in ("br", "hr"):
            builder.end_text()
        elif name in _END_TAG_PATTERNS and not tag[1] and not tag[3].endswith("/"):
            end_tag = _END_TAG_PATTERNS[name].search(html, pos)
            pos = end_tag.end() if end_tag else len(html)
    builder.write(html[pos:])
    return builder.finish()


@dataclass
class _Element:
    name: str
    place: int
    frame: int
    links_before: int
    link_chars_before: int
    unnamed_children: int = 0


class _OutlineBuilder:
    """Collects tokens while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.in_link = False
        self.links = 0
        self._link_chars = 0
        self._outline = Outline()
        self._texts = {}
        self._pieces = []
        self._open = [_Element("", self._add(0, CONTAINER), 0, 0, 0)]
        self._open_names, self._frames = Counter([""]), []

    def write(self, raw_text: str) -> None:
        self._pieces.append(unescape(raw_text))
        if self.in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._texts[self._add(self._role(text), TEXT, len(text))] = text
            self._pieces = []

    def open(self, name: str, raw_attributes: str) -> None:
        self.end_text()
        while (
            innermost := self._open[-1].name
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(name, "").split():
            self.close(innermost)
        in_article = self._open_names["article"] + self._open_names["main"] > 0
        label, kind, boilerplate_level = _classify_element(
            name, raw_attributes, in_article
        )
        if kind == CONTAINER and not label:
            # Unnamed sibling containers can only be distinguished by their position.
            self._open[-1].unnamed_children += 1
            label = self._open[-1].unnamed_children
        index = self._add(self._role(f"<{name} {label}>"), kind)
        self._open.append(
            _Element(name, index, boilerplate_level, self.links, self._link_chars)
        )
        self._open_names[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost element named ``name`` and any of its unclosed descendants."""
        self.end_text()
        self.in_link, depth = False, self._open_names[name]
        while depth and self._open_names[name] == depth:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            end = self._add(self._outline.roles[element.place] ^ 1, CLOSE)
            self._outline.ends[element.place] = end
            may_be_menu = self.links - element.links_before >= 3 and element.name != "p"
            if element.frame or may_be_menu:
                link_chars = may_be_menu * (
                    self._link_chars - element.link_chars_before
                )
                self._frames.append((element.place, end, element.frame, link_chars))

    def finish(self) -> tuple[Outline, dict[int, str]]:
        """Zero out boilerplate text lengths. Keep suspected boilerplate that contains the article."""
        self.close("")
        chars, cleared_end = self._outline.chars, 0
        cum_chars = list(accumulate(chars))
        cum_markers = list(
            accumulate(kind in (HEADLINE, MAIN) for kind in self._outline.kinds)
        )
        for start, end, level, link_chars in sorted(self._frames):
            span_chars = cum_chars[end] - cum_chars[start]
            has_article = (
                cum_markers[end] > cum_markers[start] and 2 * span_chars > cum_chars[-1]
            )
            is_boilerplate = (
                level == _CERTAIN or level == _SUSPECTED and not has_article
            )
            if start >= cleared_end and (
                is_boilerplate or link_chars > 0.7 * span_chars
            ):
                chars[start:end], cleared_end = [0] * (end - start), end
        return self._outline, self._texts

    def _role(self, content: str) -> int:
        return (
            xxh64_intdigest(content.encode(), self._outline.roles[self._open[-1].place])
            >> 1
        )

    def _add(self, role: int, kind: int, chars: int = 0) -> int:
        outline = self._outline
        index = len(self._outline.roles)
        outline.roles.append(role)
        outline.kinds.append(kind)
        outline.ends.append(index)
        outline.chars.append(chars)
        return index


def _classify_element(
    name: str, raw_attributes: str, in_article: bool
) -> tuple[str, int, int]:
    """Return an element's label (its first class or its id), token kind and boilerplate level."""
    label = ""
    keywords = {name}
    role = name
    is_hidden = False
    if raw_attributes:
        matches = _ATTRIBUTE_PATTERN.findall(raw_attributes)
        attributes = {key.lower(): value.strip("\"'") for key, value in matches}
        class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        label = re.sub(r"\d+", "", "".join(class_and_id.split()[:1]))
        keywords.update(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", class_and_id)))
        role = attributes.get("role", name)
        style = attributes.get("style", "")
        is_hidden = "hidden" in attributes or "display:none" in style.replace(" ", "")

    default_kind = CONTAINER if name in _CONTAINER_TAGS else BLOCK
    kind = {"article": ARTICLE, "main": MAIN, "h1": HEADLINE}.get(role, default_kind)
    if is_hidden or name in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return label, kind, _CERTAIN
    is_suspected = (
        keywords & _BOILERPLATE_KEYWORDS
        or name == "form"
        or "header" in keywords
        and not in_article
    )
    return label, kind, _SUSPECTED if is_suspected else 0
