"""Within a task: a page's text fragments and the hashed element subtrees above them, in one forgiving pass."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

BLOCK_SEPARATOR = "\0"

MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</(?P=raw)[^>]*+>?|\Z)
           | (?P<closing>/)? (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# The kinds of HTML elements that matter for the layout of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and words in a class, id or role, by which a page itself says that an element is not its content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass(slots=True)
class Element:
    """An element that covers the page's `fragments[start:stop]`. `digest` hashes the tags and text of its subtree."""

    tag: str
    start: int
    is_article: bool = False
    is_furniture: bool = False
    in_article: bool = False
    has_title: bool = False
    holds_main: bool = False
    chars: int = 0
    link_chars: int = 0
    parts: list[str] = field(default_factory=list)
    stop: int = 0
    digest: int = 0


class Page:
    """`fragments` are decoded texts, with a `BREAK` between blocks. `elements` are the subtrees that hold any text."""

    def __init__(self, html: str):
        self.fragments: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._open_tags = Counter()
        self._in_link = False
        html = html.replace(BLOCK_SEPARATOR, "")
        position = 0
        for found in MARKUP.finditer(html):
            self._add_text(html[position : found.start()])
            position = found.end()
            if found["tag"]:
                self._add_tag(
                    found["tag"].lower(), found["attributes"], bool(found["closing"])
                )
        self._add_text(html[position:])
        while len(self._open) > 1:
            self._close()

    def _add_text(self, raw: str) -> None:
        if raw:
            self.fragments.append(text := unescape(raw))
            if solid := text.strip():
                parent = self._open[-1]
                parent.parts.append(solid)
                parent.chars += len(solid)
                parent.link_chars += len(solid) * self._in_link

    def _add_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        if tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        if is_closing:
            while self._open_tags[tag] and self._close().tag != tag:
                pass
        elif tag in BLOCK_TAGS and tag != "br":
            while self._open_tags["p"] or self._open[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
        if tag in BLOCK_TAGS:
            self.fragments.append(BLOCK_SEPARATOR)
            self._in_link &= not is_closing
        if (
            not is_closing
            and tag not in VOID_TAGS
            and (tag in BLOCK_TAGS or not attributes.endswith("/"))
        ):
            self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        words, is_hidden = (
            _parse_attribute_hints(attributes.lower()) if attributes else ((), False)
        )
        is_article = tag in ("article", "main") or "role=main" in words
        in_article = is_article or self._open[-1].in_article
        is_page_header = not in_article and (tag == "header" or "header" in words)
        is_furniture = (
            is_hidden
            or is_page_header
            or tag in BOILERPLATE_TAGS
            or not BOILERPLATE_KEYWORDS.isdisjoint(words)
        )
        self._open.append(
            Element(
                tag,
                len(self.fragments),
                is_article,
                is_furniture,
                in_article,
                tag == "h1",
            )
        )
        self._open_tags[tag] += 1

    def _close(self) -> Element:
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag] -= 1
        if element.chars:
            element.stop = len(self.fragments)
            element.digest = (
                xxh3_64_intdigest(
                    BLOCK_SEPARATOR.join([element.tag, *element.parts]).encode()
                )
                >> 1
            )
            element.holds_main |= (
                element.tag == "main" or element.is_article and element.has_title
            )
            # A wrapper of the whole content is none of the things that its name may mention, such as a sidebar.
            element.is_furniture &= not element.holds_main and element.tag not in (
                "html",
                "body",
            )
            parent.parts.append(str(element.digest))
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.has_title |= element.has_title
            parent.holds_main |= element.holds_main
            if element.tag in BLOCK_TAGS or element.is_furniture:
                self.elements.append(element)
        return element


def _parse_attribute_hints(attributes: str) -> tuple[list[str], bool]:
    """The words by which attributes describe an element, and whether they hide it."""
    values = {name: value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
    words = re.findall(
        "[a-z]+", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return [*words, f"role={values.get('role')}"], is_hidden
