"""Parse HTML into text blocks and track their enclosing elements. Tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

# Element names from the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
# Maps a start tag to (open tags it implicitly closes, tags that act as scope boundaries).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"table"}),
}

# An unterminated tag or comment matches to the end of the page, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?""",
    re.DOTALL,
)


@dataclass(eq=False)
class Element:
    name: str
    attributes: str
    parent: Element | None
    holds_blocks: bool = False

    @property
    def is_block(self) -> bool:
        return self.name in _BLOCK_TAGS or self.parent is None

    @property
    def is_link(self) -> bool:
        return self.name == "a" and "href" in self.attributes.lower()

    def ancestors(self) -> Iterator[Element]:
        element = self
        while element := element.parent:
            yield element


class Page:
    """A parsed HTML page.

    ``elements`` lists parents before their children. Each block is a list of (text, element) runs.
    """

    def __init__(self, markup: str):
        self.elements = [Element("body", "", None)]
        self.blocks: list[list[tuple[str, Element]]] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[str, Element]] = []
        pos = 0
        while tag_match := _MARKUP_PATTERN.search(markup, pos):
            self._text(markup[pos : tag_match.start()])
            pos, (closing_slash, tag, attributes) = tag_match.end(), tag_match.groups(
                ""
            )
            tag = tag.lower()
            if tag in _BLOCK_TAGS or tag in ("br", "hr"):
                self._end_block()
                self._open[-1].holds_blocks |= tag == "br"
            if closing_slash:
                self._close(tag)
            elif tag in _SKIPPED_TAGS and not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                    markup, pos
                )
                pos = end_match.end() if end_match else len(markup)
            elif tag and tag not in _CONTENTLESS_TAGS and tag not in _SKIPPED_TAGS:
                self._start(tag, attributes)
        self._text(markup[pos:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if raw_text and (self._runs or not raw_text.isspace()):
            self._runs.append((_decode(raw_text), self._open[-1]))

    def _end_block(self) -> None:
        if self._runs:
            self.blocks.append(self._runs)
            self._runs = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close(self._open[close_depth].name)
        element = Element(tag, attributes, self._open[-1])
        element.parent.holds_blocks |= tag in _BLOCK_TAGS
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open ``tag`` element, or 0 if there is none."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline tags never close a block."""
        depth = self._depth(tag)
        while 0 < depth < len(self._open) and (
            tag in _BLOCK_TAGS or not self._open[-1].is_block
        ):
            self._depths[self._open.pop().name].pop()


def _decode(text: str) -> str:
    if "&#" in text:
        # No valid code point has this many digits, and Python rejects very long integer strings.
        text = re.sub(r"&#0*+[0-9]{8,};?", "�", re.sub(r"&#0+(?=[0-9])", "&#", text))
    return html.unescape(text)
