"""Parse an HTML page into leaf text blocks, each with its position in the element tree.

The parser runs in linear time and accepts any input: unclosed elements are closed where a browser
would close them, and unmatched end tags are ignored.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements that start a new block of text.
BLOCK_TAGS = (
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary "
    "table td th tr ul"
).split()
_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?![^\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds the words in its class, id and role attributes."""

    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()


@dataclass
class Block:
    text: str
    element: Element
    link_share: float


@dataclass
class _OpenTag:
    """An open tag and the state inherited by the text inside it."""

    tag: str
    element: Element
    is_link: bool = False
    is_hidden: bool = False


class Page:
    """A parsed page, with ``blocks`` in document order and ``elements`` ordered parents first."""

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self.elements = [Element("html")]
        self._open = [_OpenTag("", self.elements[0])]
        self._open_tags = Counter()
        self._parts = []
        self._link_characters = 0
        self._after_break = False
        tokens = _MARKUP.split(markup.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self._add_text(tokens[0])
        for is_end_tag, tag, attributes, text in zip(
            *(tokens[n::5] for n in range(2, 6)), strict=True
        ):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAG_SET:
            self._close_block()
            while (enclosing_tag := self._open[-1].element.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(enclosing_tag)
        elif tag == "a":
            self._end(tag)
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._push(tag, attributes)

    def _push(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        element = parent.element
        if tag in _BLOCK_TAG_SET:
            names = " ".join(
                attrs[key] for key in ("class", "id", "role") if key in attrs
            )
            element = Element(
                tag, element, frozenset(map(str.lower, _NAME_WORD.findall(names)))
            )
            self.elements.append(element)
        hidden_by_attrs = "hidden" in attrs or bool(
            _HIDING_STYLE.search(attrs.get("style", ""))
        )
        is_hidden = parent.is_hidden or hidden_by_attrs or tag in _NON_TEXT_TAGS
        self._open.append(
            _OpenTag(tag, element, parent.is_link or "href" in attrs, is_hidden)
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if tag in _BLOCK_TAG_SET:
            self._close_block()
        elif self._open[-1].tag in _BLOCK_TAG_SET and tag not in _NON_TEXT_TAGS:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._close_block()
        self._parts.append(" ")
        self._after_break = True

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if not parent.is_hidden:
            if "&" in text:
                text = html.unescape(
                    _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._parts.append(text)
            self._link_characters += len(text.strip()) * parent.is_link
            self._after_break &= text.isspace()

    def _close_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_density = min(self._link_characters / len(text), 1.0)
                self.blocks.append(Block(text, self._open[-1].element, link_density))
            self._parts, self._link_characters = [], 0
