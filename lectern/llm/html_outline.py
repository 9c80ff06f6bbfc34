"""Parse an HTML page into a tree of layout elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import compress
from typing import NamedTuple

# Elements whose content is never treated as page text.
NON_CONTENT_TAGS = "script|style|title|textarea|noscript|template|svg|iframe|select|button|object|canvas|video|audio"
# Elements that end a text block. Prose tags without a class or id are merged into their parent element,
# as are such nested content tags inside an article.
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 hgroup li dt dd blockquote pre tr tbody thead tfoot caption figcaption".split()
)
NESTED_CONTENT_TAGS = set("ul ol dl table td th figure details summary address".split())
BOILERPLATE_TAGS = set("nav aside header footer form menu dialog".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | NESTED_CONTENT_TAGS
    | BOILERPLATE_TAGS
    | set("div section article main center fieldset".split())
)
LINE_BREAK_TAGS = {"br", "hr"}
VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog foot footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply search share sharing side
    sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# No alternative can fail once it starts matching, so any input is parsed in linear time.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?
    |({NON_CONTENT_TAGS})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TagInfo(NamedTuple):
    """A parsed start tag: its style signature, which is stable across a site's pages, and semantic flags."""

    style: str
    hidden: bool
    furniture: bool
    heading: bool
    article: bool


@dataclass(slots=True)
class Element:
    """A node in the page tree, with the text length of its subtree. Parents precede their children."""

    parent: int
    look: TagInfo
    in_article: bool
    children: list[str] = field(default_factory=list)
    n_chars: int = 0
    has_title: bool = False


class Block(NamedTuple):
    element: int
    text: str
    link_chars: int


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits (already out of Unicode range)."""
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text))


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, attributes: str) -> TagInfo:
    values = {
        name.lower(): "".join(value).lower()
        for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words = re.findall(
        "[a-z]+", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    boilerplate_markers = BOILERPLATE_KEYWORDS.intersection(words) | (
        {tag} & BOILERPLATE_TAGS
    )
    return TagInfo(
        style=".".join([tag, *sorted(set(words))]),
        hidden="hidden" in values
        or "display:none" in values.get("style", "").replace(" ", ""),
        furniture=bool(boilerplate_markers - {"header"}),
        heading="header" in boilerplate_markers,
        article=tag in ("article", "main") or values.get("role") in ("article", "main"),
    )


class Outline:
    """A page's parsed `elements` and text `blocks`. Tolerates malformed HTML. Element 0 is the root."""

    def __init__(self, html: str):
        self.elements = [Element(-1, _parse_start_tag("body", ""), False)]
        self.blocks: list[Block] = []
        self._open = [("", 0, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

        parts = _MARKUP.split(html) + [None] * 4
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text and not self._open[-1][2]:
                self._pieces.append(
                    text := _decode_char_refs(text) if "&" in text else text
                )
                self._link_chars += len(text.strip()) if self._in_link else 0
            if tag is None or (tag := tag.lower()) in VOID_TAGS:
                continue
            if tag == "a":
                self._in_link = not slash and "href" in attributes.lower()
            elif tag in LINE_BREAK_TAGS:
                self._end_block()
            elif slash:
                self._close(tag)
            else:
                self._start(tag, _parse_start_tag(tag, attributes))
        self._end_block()
        for element in self.elements[:0:-1]:
            self.elements[element.parent].n_chars += element.n_chars
            self.elements[element.parent].has_title |= element.has_title

    def declared_asides(self) -> list[bool]:
        """Flag each element that the markup identifies as boilerplate or as outside the article."""
        is_boilerplate = [False]
        for element in self.elements[1:]:
            tag_info = element.look
            has_title = element.has_title
            flagged = tag_info.furniture or (
                tag_info.heading and not (element.in_article and has_title)
            )
            wraps_article = has_title and (
                tag_info.article or 2 * element.n_chars > self.elements[0].n_chars
            )
            is_boilerplate.append(
                is_boilerplate[element.parent] or (flagged and not wraps_article)
            )
        return [
            flagged or not in_article
            for flagged, in_article in zip(
                is_boilerplate, self._inside_article(is_boilerplate)
            )
        ]

    def _inside_article(self, is_boilerplate: list[bool]) -> list[bool]:
        """Flag elements in a declared article, or else in the smallest subtree with the title and main text."""
        prose_chars = [0] * len(self.elements)
        for element, text, link_chars in self.blocks:
            prose_chars[element] += (
                0 if is_boilerplate[element] else len(text) - link_chars
            )
        has_title = [
            element.has_title and not flagged
            for element, flagged in zip(self.elements, is_boilerplate)
        ]
        in_article = [element.in_article for element in self.elements]
        if any(compress(has_title, in_article)) or 4 * sum(
            compress(prose_chars, in_article)
        ) > sum(prose_chars):
            return in_article

        # An article may continue in sibling sections with the same style as the one containing its title.
        style_counts = Counter(
            (element.parent, element.look.style) for element in self.elements
        )
        root = prose_chars.index(max(prose_chars))
        while root:
            parent = self.elements[root].parent
            style = self.elements[root].look.style
            if has_title[root] and (style == "div" or style_counts[parent, style] == 1):
                break
            root = parent
        in_article = [root == 0]
        for element in self.elements[1:]:
            in_article.append(len(in_article) == root or in_article[element.parent])
        return in_article

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element_idx = self._open[-1][1]
            self.blocks.append(
                Block(element_idx, text, min(self._link_chars, len(text)))
            )
            self.elements[element_idx].n_chars += len(text)
            self.elements[element_idx].has_title |= self._open_tags["h1"] > 0
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, tag_info: TagInfo) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][0])
        elif not tag_info.hidden and not self._open_tags[tag]:
            return
        _, element_idx, hidden = self._open[-1]
        parent = self.elements[element_idx]
        is_plain = tag_info.style == tag and (
            tag in PROSE_TAGS or (tag in NESTED_CONTENT_TAGS and parent.in_article)
        )
        if tag in BLOCK_TAGS and not is_plain:
            parent.children.append(tag_info.style)
            self.elements.append(
                Element(element_idx, tag_info, parent.in_article or tag_info.article)
            )
            element_idx = len(self.elements) - 1
        self._open.append((tag, element_idx, hidden or tag_info.hidden))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_tags.get(tag):
            self._in_link = self._in_link and tag not in BLOCK_TAGS
            while (closed_tag := self._open.pop()[0]) != tag:
                self._open_tags[closed_tag] -= 1
            self._open_tags[tag] -= 1
