"""Tokenize HTML into tags and text runs, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

# Token zone: inside an article landmark element, outside it, or on a page without one.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
# Enclosing element type: plain content, a link, or boilerplate such as a menu, ad or comment.
PLAIN = "plain"
LINK = "link"
FURNITURE = "furniture"
TEXT = "#text"

# HTML element categories.
_LANDMARK_TAGS = frozenset("article main".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:
        ads?|advert[a-z]*|aside|banner|breadcrumbs?|comments?|complementary|consent|contentinfo
        |cookies?|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice
        |pagination|popup|promo[a-z]*|related|replies|share|sidebar|social|sponsor[a-z]*|subscribe
    )(?![a-z])""",
    re.VERBOSE,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I
)
_NON_LETTER_PATTERN = re.compile("[^a-z]+")
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|textarea|title)(?=[\s>]) .*? (?:</\1\s*>|\Z)
        | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?
        | !-- .*? (?:-->|\Z)
        | [!?/] [^>]* >?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)


class Context(NamedTuple):
    """A token's context. ``container`` is the nearest ancestor with a class, id or role."""

    zone: str
    holder: str = PLAIN
    container: str = ""


class Token(NamedTuple):
    """A tag (identified by ``name``) or a text run, located at ``html[start:end]``."""

    name: str
    context: Context
    start: int
    end: int

    @property
    def breaks_text(self) -> bool:
        return not self.name.startswith("#") and self.name not in _INLINE_TAGS


class _OpenElements:
    """Stack of open elements and the context inside each."""

    def __init__(self, zone: str) -> None:
        self._stack = [("", Context(zone))]
        self._counts: Counter[str] = Counter()

    @property
    def context(self) -> Context:
        return self._stack[-1][1]

    def close(self, name: str) -> Context:
        """Close an element and its open descendants, and return the parent context."""
        while self._counts[name]:
            closed_name, _ = self._stack.pop()
            self._counts[closed_name] -= 1
            if closed_name == name:
                break
        return self.context

    def open(self, name: str, attributes: str) -> Context:
        """Open an element, applying any implied end tags, and return the parent context."""
        if name not in _INLINE_TAGS and name != "br":
            self.close("p")
        if name == "a" or (name in _CLOSED_BY_SIBLING and self._stack[-1][0] == name):
            self.close(name)
        parent_context = self.context
        if name not in _VOID_TAGS and attributes[-2:].strip("\"' ") != "/":
            self._stack.append(
                (name, _get_child_context(parent_context, name, attributes))
            )
            self._counts[name] += 1
        return parent_context


def _get_child_context(parent_context: Context, name: str, attributes: str) -> Context:
    zone, holder, container = parent_context
    attribute_values = (
        " ".join(_NAMING_ATTRIBUTE_PATTERN.findall(attributes)).lower()
        if attributes
        else ""
    )
    if attribute_values and name not in ("html", "body", "main"):
        container = name + _NON_LETTER_PATTERN.sub(" ", f" {attribute_values}").rstrip()
        if _BOILERPLATE_PATTERN.search(attribute_values):
            holder = FURNITURE
    if name in _BOILERPLATE_TAGS:
        holder = FURNITURE
    elif name == "a" and holder == PLAIN:
        holder = LINK
    elif name == "main":
        holder = PLAIN
    if name in _LANDMARK_TAGS and holder != FURNITURE:
        zone = INSIDE
    return Context(zone, holder, container)


def tokenize(html: str) -> list[Token]:
    """Tokenize a page. Each comment, script, style or title becomes a single ``#hidden`` tag."""
    tokens = _tokenize(html, OUTSIDE)
    if any(token.context.zone == INSIDE for token in tokens):
        return tokens
    return _tokenize(html, UNMARKED)


def _tokenize(html: str, zone: str) -> list[Token]:
    elements = _OpenElements(zone)
    tokens, offset = [], 0
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > offset:
            tokens.append(Token(TEXT, elements.context, offset, start))
        offset = end
        _, closing_slash, name, attributes = match.groups()
        if name is None:
            tokens.append(Token("#hidden", elements.context, start, end))
            continue
        name = name.lower()
        parent_context = (
            elements.close(name) if closing_slash else elements.open(name, attributes)
        )
        tokens.append(Token(name, parent_context, start, end))
    if offset < len(html):
        tokens.append(Token(TEXT, elements.context, offset, len(html)))
    return tokens
