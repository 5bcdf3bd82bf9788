"""HTML tokenizer that splits a page into tags and text runs, each with a feature for scoring.

A text run's feature combines its *zone* (the page region indicated by its enclosing elements) with
whether it is a link. A tag's feature is its name, unless it is inside a marked article. Malformed
markup is handled much as in browsers: an end tag closes any elements still open inside it, an
unmatched end tag is ignored, and a new block element closes an open paragraph.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

# Zones: inside an element marked as the article, outside it, or on a page with no article marker.
ARTICLE = "article"
OUTSIDE = "outside"
UNMARKED = "unmarked"
# Fallback markers, treated as the article when the page has no stronger marker.
_MAIN, _CONTENT = "main", "content"
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}

TAG_IN_ARTICLE = "<any> in article"

# Boilerplate zones, mapped to the tag names, roles, classes and ids that identify them.
BOILERPLATE = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead banner topbar",
    "footer": "footer contentinfo colophon copyright",
    "sidebar": "aside sidebar complementary widget related recommended share sharing social",
    "notice": "dialog modal popup notice alert cookie cookies consent newsletter subscribe",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form search login signup button select textarea label",
    "comments": "comment comments reply replies discussion",
}

# Inline elements, block-level elements and void elements (no end tag).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
TEXT_TAGS = frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption "
    "table caption thead tbody tfoot tr th td".split()
)
LAYOUT_TAGS = frozenset("html head body main article section div center".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements implicitly closed by their next sibling.
_ITEM_TAGS = frozenset("li dt dd td th".split())
_PARAGRAPH_CLOSING_TAGS = (
    TEXT_TAGS - {"br"} | LAYOUT_TAGS | {"aside", "footer", "form", "header", "nav"}
)
_KNOWN_TAGS = INLINE_TAGS | TEXT_TAGS | LAYOUT_TAGS

_BOILERPLATE_KIND_BY_WORD = {
    word: kind for kind, words in BOILERPLATE.items() for word in words.split()
}

# Matches elements with no visible text, then comments and declarations, then tags. Each alternative
# can run to the end of the page, which avoids backtracking and keeps the search linear.
_MARKUP = re.compile(
    r"<(?:(script|style|title|noscript|template|svg|iframe)(?=[\s>])"
    r"(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_ARTICLE_OR_HEADLINE = re.compile(r"<(/?article|h1)[\s>]", re.IGNORECASE)
_HIDING_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
# Classes such as 'has-sidebar' describe the surrounding page, not the element itself.
_PAGE_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class Token(NamedTuple):
    """A ``tag`` or a run of raw ``text``, with its zone and its offset in the page."""

    zone: str
    position: int
    tag: str = ""
    text: str = ""
    is_link: bool = False

    @property
    def feature(self) -> str:
        if self.tag:
            return TAG_IN_ARTICLE if self.zone == ARTICLE else f"<{self.tag}>"
        return f"{self.zone} link" if self.is_link else self.zone


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, collapsing each boilerplate block's markup to one tag named for its kind."""
    tokens = list(_iter_tokens(html))
    sizes = _zone_sizes(tokens)
    # A wrapper such as <div class="sidebar-left"> marks a nested article as boilerplate. Recover
    # the article if it has an <h1> and more text than the rest of the page.
    if (
        not sizes[ARTICLE]
        and (article_start := _find_headlined_article(html)) is not None
    ):
        retokenized = list(_iter_tokens(html, article_start))
        if (
            _zone_sizes(retokenized)[ARTICLE]
            > sizes[_MAIN] + sizes[_CONTENT] + sizes[UNMARKED]
        ):
            tokens, sizes = retokenized, _zone_sizes(retokenized)
    # Trust a content class name only if it covers more text than is left unmarked.
    if sizes[_CONTENT] <= sizes[UNMARKED]:
        sizes[_CONTENT] = 0
    article_zone = next(
        (zone for zone in (ARTICLE, _MAIN, _CONTENT) if sizes[zone]), None
    )
    zone_map = dict.fromkeys(
        (ARTICLE, _MAIN, _CONTENT, UNMARKED), OUTSIDE if article_zone else UNMARKED
    )
    zone_map[article_zone] = ARTICLE
    return [Token(zone_map.get(token.zone, token.zone), *token[1:]) for token in tokens]


def _zone_sizes(tokens: list[Token]) -> Counter[str]:
    sizes = Counter()
    for token in tokens:
        sizes[token.zone] += len(token.text.strip())
    return sizes


def _find_headlined_article(html: str) -> int | None:
    """Return the offset of the first ``<article>`` containing an ``<h1>``, if any."""
    pairs = pairwise(_ARTICLE_OR_HEADLINE.finditer(html))
    return next(
        (a.start() for a, b in pairs if f"{a[1]} {b[1]}".lower() == "article h1"), None
    )


def _iter_tokens(html: str, article_start: int | None = None) -> Iterator[Token]:
    stack: list[tuple[str, str]] = []
    depths: Counter[str] = Counter()
    zone, in_link, cursor = UNMARKED, False, 0
    for match in _MARKUP.finditer(html):
        start = match.start()
        if start > cursor:
            yield Token(zone, cursor, "", html[cursor:start], in_link)
        cursor = match.end()
        _, closing, name, attributes = match.groups()
        if not name:
            continue

        name, previous_zone = name.lower(), zone
        closes_same_tag = closing or (
            name in _ITEM_TAGS and stack and stack[-1][0] == name
        )
        tag_to_close = (
            name
            if closes_same_tag
            else "p" if name in _PARAGRAPH_CLOSING_TAGS else None
        )
        while depths[tag_to_close]:
            closed_tag, zone = stack.pop()
            depths[closed_tag] -= 1
        outer = zone
        if not closing and name not in _VOID_TAGS:
            if start == article_start:
                zone = ARTICLE
            # In code blocks, span classes such as 'comment' are only syntax highlighting.
            elif name != "span" or not (depths["pre"] or depths["code"]):
                zone = _classify_zone(name, attributes, outer)
            stack.append((name, outer))
            depths[name] += 1
        in_link = not closing if name == "a" else in_link and depths["a"] > 0

        if outer in BOILERPLATE or (closing and previous_zone in BOILERPLATE):
            continue
        tag = (
            zone if zone in BOILERPLATE else name if name in _KNOWN_TAGS else "section"
        )
        yield Token(outer, start, tag)
    if cursor < len(html):
        yield Token(zone, cursor, "", html[cursor:], in_link)


@lru_cache(maxsize=1024)
def _classify_zone(name: str, attributes: str, outer: str) -> str:
    attr_values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if name in ("html", "body"):
        return outer
    if "hidden" in attr_values or _HIDING_STYLE.search(attr_values.get("style", "")):
        return "notice"
    if name == "main" or attr_values.get("role") == "main":
        return ARTICLE if outer == ARTICLE else _MAIN

    # Heading ids are generated from the heading text, so they say nothing about page layout.
    marker_attrs = (
        ("role", "class") if re.fullmatch("h[1-6]", name) else ("role", "class", "id")
    )
    labels = " ".join(attr_values.get(key, "") for key in marker_attrs).split()
    label_text = " ".join(
        label for label in labels if not label.startswith(_PAGE_MODIFIER_PREFIXES)
    )
    words = re.findall("[a-z]+", f"{name} {label_text}")
    kind = next(
        (
            _BOILERPLATE_KIND_BY_WORD[word]
            for word in words
            if word in _BOILERPLATE_KIND_BY_WORD
        ),
        None,
    )
    # An article's own header contains its headline, so it is not boilerplate.
    if kind and not (
        kind == "header" and (outer == ARTICLE or _ARTICLE_WORDS.intersection(words))
    ):
        return kind
    # Some sites wrap the whole page in a form, but an article inside other boilerplate is a teaser.
    if name == "article" and (outer == "form" or outer not in BOILERPLATE):
        return ARTICLE
    return (
        _CONTENT if outer == UNMARKED and _CONTENT_WORDS.intersection(words) else outer
    )
