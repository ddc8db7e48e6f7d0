"""Splits a web page into flat text blocks without building a DOM tree. Tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Inline elements continue the current text block. Any other tag ends it.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements with no end tag, and elements implicitly closed by the next start tag of the same name.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id and role keywords that indicate main content or boilerplate.
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share side sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<opaque>script|style|title|textarea|noscript|template|iframe|svg)(?![\w-])[^>]*(?<!/)>"
    r".*?(?:</(?P=opaque)\s*>|\Z)"
    r"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)>?"
    r"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Splits a class or id into words. Classes like `has-sidebar` stay whole: they describe an element's children.
_NAME = re.compile(r"\b(?:has|with|without|no)[-_]\S*|[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# No valid code point is this long, and `unescape` raises on references with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A block of whitespace-normalized text with features derived from its markup."""

    text: str
    words: int
    link_density: float
    heading: bool
    in_article: bool
    in_furniture: bool


class _Element(NamedTuple):
    tag: str = ""
    in_article: bool = False
    in_furniture: bool = False


def extract_blocks(html: str) -> Iterator[Block]:
    """Yield visible text blocks in document order. A single `<br>` becomes a space, and two in a row end a block."""
    stack, open_tags = [_Element()], Counter()
    parts = []
    link_parts = []
    in_link = False
    after_break = False
    for text, tag, is_closing, attributes in _tokenize_html(html):
        if text:
            parts.append(unescape(_OVERLONG_CHAR_REF.sub("�", text)))
            after_break = after_break and text.isspace()
            if in_link:
                link_parts.append(parts[-1])
        if tag == "a":
            in_link = not is_closing and "href" in attributes.lower()
        elif tag == "br" and not after_break:
            parts.append(" ")
            after_break = True
        elif tag and tag not in _INLINE:
            if words := "".join(parts).split():
                link_density = (
                    min(
                        len("".join("".join(link_parts).split()))
                        / sum(map(len, words)),
                        1.0,
                    )
                    if link_parts
                    else 0.0
                )
                yield Block(
                    " ".join(words),
                    len(words),
                    link_density,
                    stack[-1].tag in _HEADINGS,
                    *stack[-1][1:],
                )
            parts, link_parts = [], []
            if open_tags[tag] and (
                is_closing or (tag in _OPTIONAL_END_TAGS and stack[-1].tag == tag)
            ):
                _close_element(tag, stack, open_tags)
                in_link = False
            if not is_closing and tag not in _VOID and not attributes.endswith("/"):
                stack.append(_open_element(stack[-1], tag, attributes))
                open_tags[tag] += 1


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag, is_closing, attributes) per token. The tag is empty for comments, scripts, etc."""
    position = 0
    for markup in _MARKUP.finditer(html):
        tag = (markup["tag"] or "").lower()
        yield html[position : markup.start()], tag, bool(markup["closing"]), markup[
            "attributes"
        ] or ""
        position = markup.end()
    yield html[position:], "html", True, ""


def _close_element(tag: str, stack: list[_Element], open_tags: Counter) -> None:
    closed_tag = None
    while closed_tag != tag:
        closed_tag = stack.pop().tag
        open_tags[closed_tag] -= 1


def _open_element(parent: _Element, tag: str, attributes: str) -> _Element:
    if tag in ("html", "body", "main"):
        return _Element(tag, in_article=tag == "main")
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = {
        name.lower()
        for key in ("class", "id", "role")
        if key in attr_values
        for name in _NAME.findall(attr_values[key])
    }
    boilerplate_markers = (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    if parent.in_article:
        # A header inside an article holds the headline, so it is not boilerplate.
        boilerplate_markers -= {"header"}
    is_hidden = "hidden" in attr_values or _INVISIBLE_STYLE.search(
        attr_values.get("style", "")
    )
    in_boilerplate = parent.in_furniture or bool(boilerplate_markers or is_hidden)
    is_article = not in_boilerplate and (
        tag in _ARTICLE_TAGS or bool(names & _ARTICLE_NAMES)
    )
    return _Element(tag, parent.in_article or is_article, in_boilerplate)
