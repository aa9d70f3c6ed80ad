"""Parse HTML, including malformed HTML, into text blocks and the hashed subtrees that contain them.

Parsing is single-pass and non-recursive, so it handles very long and deeply nested pages.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Block elements delimit text blocks. Void elements never have content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Inline elements whose text is not prose.
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|template|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_HINT_PATTERN = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Used to truncate numeric character references, since int() rejects thousands of digits.
# Eight significant digits are already outside the Unicode range.
_LONG_CHARREF_PATTERN = re.compile("&#0*([0-9]{8})[0-9]*")


class Subtree(NamedTuple):
    """A block element containing text. `digest` hashes its tags and text, but not attributes."""

    tag: str
    attributes: str
    blocks: range
    digest: int


@dataclass
class Page:
    """A parsed page: each block's text and high-link-density flag, and subtrees in post-order."""

    texts: list[str] = field(default_factory=list)
    links: list[bool] = field(default_factory=list)
    subtrees: list[Subtree] = field(default_factory=list)


def parse_attributes(source: str) -> dict[str, str]:
    """Parse the attributes of a start tag, lowercasing their names."""
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)}


def parse_html(source: str) -> Page:
    """Parse a page, skipping comments, scripts, styles, controls and hidden elements."""
    parser = _PageParser()
    parts = _MARKUP.split(source)
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add(text)
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add(parts[-1])
    return parser.finish()


class _PageParser:
    """Builds a `Page`, tracking the stack of open block elements and the current text block."""

    def __init__(self):
        self._page = Page()
        self._open = [("", "", 0, [])]
        self._depths = Counter()
        self._hidden_at = None
        self._muted = []
        self._fragments = []
        self._in_link = False
        self._link_length = 0

    def add(self, text: str) -> None:
        if self._hidden_at is None and not self._muted:
            self._fragments.append(_unescape_html(text))
            if self._in_link and text:
                self._link_length += len(self._fragments[-1].strip()) + 1

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._in_link |= tag == "a"
            if (
                tag in _CONTROL_TAGS
                or tag in self._muted[-1:]
                or _is_hidden(attributes)
            ):
                if tag not in _VOID_TAGS and not attributes.endswith("/"):
                    self._muted.append(tag)
            return
        self._end_block()
        while tag != "br" and self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._end_element()
        if tag not in _VOID_TAGS:
            if self._hidden_at is None and _is_hidden(attributes):
                self._hidden_at = len(self._open)
            self._open.append((tag, attributes, len(self._page.texts), [tag]))
            self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._in_link &= tag != "a"
            if tag in self._muted[-1:]:
                self._muted.pop()
            return
        self._end_block()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._end_element()

    def finish(self) -> Page:
        self._end_block()
        while len(self._open) > 1:
            self._end_element()
        return self._page

    def _end_block(self) -> None:
        if self._fragments:
            if text := " ".join("".join(self._fragments).split()):
                self._page.texts.append(text)
                self._page.links.append(self._link_length >= 0.8 * len(text))
                self._open[-1][3].append(text)
            self._fragments, self._link_length = [], 0
        self._muted.clear()

    def _end_element(self) -> None:
        tag, attributes, first_block, content = self._open.pop()
        self._depths[tag] -= 1
        self._in_link = False
        if self._hidden_at == len(self._open):
            self._hidden_at = None
        if blocks := range(first_block, len(self._page.texts)):
            digest = xxhash.xxh3_64_intdigest("\n".join(content).encode()) >> 1
            self._page.subtrees.append(Subtree(tag, attributes, blocks, digest))
            self._open[-1][3].append(str(digest))


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _is_hidden(raw_attributes: str) -> bool:
    if not raw_attributes or not _HIDDEN_HINT_PATTERN.search(raw_attributes):
        return False
    attributes = parse_attributes(raw_attributes.lower())
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
