"""Tokenise an HTML page into tags and text runs, each with the feature used to score it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

# HTML tags grouped by role. Unknown tags map to 'other', which bounds the number of features.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote br figcaption figure h1 h2 h3 h4 h5 h6 hr p pre".split()
)
LIST_AND_TABLE_TAGS = frozenset(
    "caption dd dl dt li ol table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset("article body div head header html main section".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript object select svg template".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_KNOWN_TAGS = INLINE_TAGS | PROSE_TAGS | LIST_AND_TABLE_TAGS | LAYOUT_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disclaimer disqus foot footer gdpr masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Every alternative consumes the rest of the page if it is not closed, so scanning takes linear time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_CLASS_ID_ROLE_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|\S++)""", re.IGNORECASE
)
_ATTRIBUTE_WORD = re.compile(
    r"\b(?:has|with|no|tag|category)[-_][\w-]*+|[A-Z]?[a-z]++|[A-Z]++"
)
_HIDDEN = re.compile(
    r"\shidden(?:[=/]|\s*+$|\s++[\w-]++=)|display:\s*+none", re.IGNORECASE
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0++")


class Token(NamedTuple):
    """A text run with its word count, or a tag, whose ``text`` is the separator that replaces it.

    ``place`` is the enclosing element; for a tag, this is the parent of the tag's own element.
    """

    feature: str
    text: str
    words: int
    place: ElementContext


class ElementContext(NamedTuple):
    """Parser state for an open HTML element.

    ``block`` is the name of the nearest non-inline element, and ``box`` is the offset of the nearest
    block container. ``zone`` is 2 inside ``article``, 1 inside ``main`` only, and 0 otherwise.
    """

    name: str = ""
    depth: int = 0
    block: str = "body"
    box: int = -1
    zone: int = 0
    linked: bool = False
    furniture: bool = False


def tokens(page: str) -> Iterator[Token]:
    """Yield the tokens of ``page`` in document order, with character references decoded.

    HTML comments, scripts and styles are skipped. A boilerplate element, such as a menu, advert or comment
    thread, is collapsed into a single ``<furniture>`` token. Unclosed and unmatched tags are tolerated.
    """
    stack = [ElementContext()]
    open_counts = Counter()
    offset = 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > offset and not stack[-1].furniture:
            yield _text(page[offset : tag.start()], stack[-1])
        offset = tag.end()
        if not tag["name"]:
            continue
        name, element = tag["name"].lower(), stack[-1]
        if open_counts[name] and (
            tag["closing"] or (name == element.name and name in _IMPLICITLY_CLOSED_TAGS)
        ):
            while (element := stack.pop()).name != name:
                open_counts[element.name] -= 1
            open_counts[name] -= 1
        parent = stack[-1]
        if not tag["closing"]:
            element = _open_element(parent, name, tag)
            if name not in _VOID_TAGS and not _SELF_CLOSING.search(tag["attributes"]):
                stack.append(element)
                open_counts[name] += 1
        separator = "" if name in INLINE_TAGS else " "
        if not element.furniture:
            yield Token(
                f"<{name}>" if name in _KNOWN_TAGS else "<other>", separator, 0, parent
            )
        elif not parent.furniture and not tag["closing"]:
            yield Token("<furniture>", separator, 0, parent)
    if offset < len(page) and not stack[-1].furniture:
        yield _text(page[offset:], stack[-1])


def _text(raw: str, parent: ElementContext) -> Token:
    # Truncate numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
    text = (
        html.unescape(_NUMERIC_CHAR_REF.sub(lambda match: f"&#{match[1] or 0}", raw))
        if "&" in raw
        else raw
    )
    feature = "link" if parent.linked and parent.block != "h1" else parent.block
    return Token(feature, text, len(text.split()), parent)


def _open_element(parent: ElementContext, name: str, tag: re.Match) -> ElementContext:
    attributes = tag["attributes"]
    words = {
        word.lower()
        for value in _CLASS_ID_ROLE_ATTRIBUTE.findall(attributes)
        for word in _ATTRIBUTE_WORD.findall(value)
    }
    is_boilerplate = name not in ("html", "body", "main") and (
        name in BOILERPLATE_TAGS
        or (
            not parent.zone
            and (
                name == "header"
                or ("header" in words and words <= {"header", "page", "site"})
            )
        )
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or bool(attributes and _HIDDEN.search(attributes))
    )
    return ElementContext(
        name,
        parent.depth + 1,
        (
            parent.block
            if name in INLINE_TAGS
            else name if name in _KNOWN_TAGS else "other"
        ),
        tag.start() if name in LAYOUT_TAGS or name == "td" else parent.box,
        2 if name == "article" else max(parent.zone, name == "main"),
        parent.linked or name == "a",
        # The main element is content even inside a form or a wrapper whose name suggests boilerplate.
        is_boilerplate or (parent.furniture and name != "main"),
    )
