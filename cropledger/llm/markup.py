"""A lenient, single-pass HTML parser that extracts a page's text lines and metadata."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape


class Zone(IntEnum):
    """The page region of a line, ordered from least to most likely to be main text."""

    HIDDEN = 0
    FURNITURE = 1
    # An article inside boilerplate: a comment, unless a form or layout class wraps the whole page.
    WRAPPED = 2
    BODY = 3
    MAIN = 4
    ARTICLE = 5


# Tags, grouped by how the parser handles them.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())

# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related share sharing sidebar social sponsor sponsored
    subscribe""".split()
)
# Class names and ids made up of these words indicate main content, unless the rest of the body
# has at least five times as much text.
_MAIN_CONTENT_WORDS = frozenset("article body content entry main post story".split())
_MIN_MAIN_CONTENT_RATIO = 0.2
# A class name or id containing one of these words describes the page, not the element's role.
_QUALIFIERS = frozenset("category has is no tag with without".split())

_TAG = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Page:
    """A parsed page: its visible text blocks as ``lines``, their zones, and its metadata."""

    lines: list[str] = field(default_factory=list)
    zones: list[Zone] = field(default_factory=list)
    title: str | None = None
    language: str | None = None
    metas: dict[str, str] = field(default_factory=dict)
    links: list[str] = field(default_factory=list)

    def main_zone(self) -> Zone:
        """Return the lowest zone that counts as main text, preferring article, main, then body."""
        chars_by_zone = Counter()
        for line, zone in zip(self.lines, self.zones):
            chars_by_zone[zone] += len(line)
        if chars_by_zone[Zone.ARTICLE]:
            return Zone.ARTICLE
        if (
            chars_by_zone[Zone.MAIN]
            > _MIN_MAIN_CONTENT_RATIO * chars_by_zone[Zone.BODY]
        ):
            return Zone.MAIN
        return Zone.BODY if chars_by_zone[Zone.BODY] else Zone.WRAPPED

    def main_lines(self) -> list[str]:
        min_zone = self.main_zone()
        return [line for line, zone in zip(self.lines, self.zones) if zone >= min_zone]


def parse_page(html: str | None) -> Page:
    """Parse all of ``html``, tolerating malformed markup. None yields an empty page.

    Character references are decoded, and runs of whitespace within a block, including ``<br>``,
    are collapsed to a single space.
    """
    parser = _PageParser()
    html = html or ""
    position = 0
    while tag := _TAG.search(html, position):
        if tag.start() > position:
            parser.text(html[position : tag.start()])
        position, (closing, name, attributes) = tag.end(), tag.groups("")
        name = name.lower()
        if closing:
            parser.end(name)
        elif name in _RAW_TEXT_END and not attributes.endswith("/"):
            end_tag = _RAW_TEXT_END[name].search(html, position)
            if name == "title" and parser.page.title is None:
                parser.page.title = " ".join(
                    _decode_entities(html[position : end_tag.start()]).split()
                )
            position = end_tag.end()
        elif name:
            parser.start(name, attributes)
    parser.text(html[position:])
    parser.end_line()
    return parser.page


class _PageParser:
    """Tracks the stack of open elements and accumulates text between block boundaries."""

    def __init__(self) -> None:
        self.page, self.zone = Page(), Zone.BODY
        self.open: list[tuple[str, Zone]] = []
        self.open_count: Counter[str] = Counter()
        self.parts: list[str] = []
        self.only_links, self.has_met_main = True, False

    def text(self, raw: str) -> None:
        if self.zone != Zone.HIDDEN:
            self.parts.append(text := _decode_entities(raw))
            if self.only_links and not self.open_count["a"]:
                self.only_links = not any(map(str.isalnum, text))

    def start(self, name: str, raw_attributes: str) -> None:
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        if attributes:
            self._note_metadata(name, attributes)
        if name in _BLOCK_TAGS:
            self.end("p")
            if (
                name in _SIBLING_CLOSED_TAGS
                and self.open
                and self.open[-1][0] in _SIBLING_CLOSED_TAGS
            ):
                self.end(self.open[-1][0])
        elif name == "br":
            self.parts.append(" ")
        if name not in _VOID_TAGS and not raw_attributes.endswith(('"/', "'/", " /")):
            zone = self._zone_within(name, attributes)
            self.open.append((name, self.zone))
            self.open_count[name] += 1
            self.zone, self.has_met_main = zone, self.has_met_main or zone >= Zone.MAIN

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
        while self.open_count[name]:
            # A misnested inline end tag must not close its enclosing block.
            if (
                name not in _BLOCK_TAGS
                and name not in _INVISIBLE_TAGS
                and self.open[-1][0] in _BLOCK_TAGS
            ):
                return
            closed_tag, self.zone = self.open.pop()
            self.open_count[closed_tag] -= 1
            if closed_tag == name:
                return

    def end_line(self) -> None:
        if not self.parts:
            return
        if line := " ".join("".join(self.parts).split()):
            is_menu = self.only_links and self.zone < Zone.ARTICLE
            self.page.lines.append(line)
            self.page.zones.append(Zone.FURNITURE if is_menu else self.zone)
        self.parts, self.only_links = [], True

    def _zone_within(self, name: str, attributes: dict[str, str]) -> Zone:
        if self.zone == Zone.HIDDEN or name in ("html", "body"):
            return self.zone
        if name in _INVISIBLE_TAGS or (attributes and _is_hidden(attributes)):
            return Zone.HIDDEN
        if name == "main" or attributes.get("role") == "main":
            return max(self.zone, Zone.MAIN)
        if name in _BOILERPLATE_TAGS or (attributes and _is_boilerplate(attributes)):
            return Zone.FURNITURE if name in _BLOCK_TAGS else Zone.HIDDEN
        if name == "article" or attributes.get("itemprop") == "articleBody":
            if self.zone >= Zone.BODY:
                return Zone.ARTICLE
            return self.zone if self.has_met_main else Zone.WRAPPED
        # Treat the headline as article text even when it is nested in the article's header.
        if name == "h1" and self.open and self.open[-1][1] == Zone.ARTICLE:
            return Zone.ARTICLE
        if (
            self.zone == Zone.BODY
            and attributes
            and any(map(_is_main_content_name, _class_and_id_words(attributes)))
        ):
            return Zone.MAIN
        return self.zone

    def _note_metadata(self, name: str, attributes: dict[str, str]) -> None:
        page = self.page
        if name == "a" and "href" in attributes:
            page.links.append(attributes["href"])
        elif name == "html":
            page.language = (
                page.language or attributes.get("lang") or attributes.get("xml:lang")
            )
        elif name == "meta" and "content" in attributes:
            keys = (attributes.get(key) for key in ("name", "property", "http-equiv"))
            if key := next(filter(None, keys), "").lower():
                page.metas.setdefault(key, attributes["content"])
            page.language = page.language or page.metas.get("content-language")


def _parse_attributes(raw: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(raw))
    return {
        name.lower(): _decode_entities("".join(value_groups))
        for name, *value_groups in matches
    }


def _decode_entities(raw: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("�", raw)) if "&" in raw else raw


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _is_boilerplate(attributes: dict[str, str]) -> bool:
    role = attributes.get("role")
    return role in _BOILERPLATE_ROLES or any(
        map(_is_boilerplate_name, _class_and_id_words(attributes))
    )


def _class_and_id_words(attributes: dict[str, str]) -> Iterator[tuple[str, ...]]:
    """Split each of an element's class names and its id into a tuple of lowercase words."""
    return map(
        _split_name, f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    )


@lru_cache(maxsize=4096)
def _split_name(name: str) -> tuple[str, ...]:
    return tuple(word.lower() for word in _NAME_WORD.findall(name))


def _is_boilerplate_name(words: tuple[str, ...]) -> bool:
    return _QUALIFIERS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(
        words[:1] + words[-1:]
    )


def _is_main_content_name(words: tuple[str, ...]) -> bool:
    return bool(words) and _MAIN_CONTENT_WORDS.issuperset(words)
