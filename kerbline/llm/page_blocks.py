"""Parse a page's visible text into blocks, each linked to its element in the DOM tree."""

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

from kerbline.llm.page_markup import (
    BOILERPLATE,
    HEADING_TAGS,
    UNMARKED,
    is_advert,
    is_hidden,
    classify_element,
)

# HTML tags grouped by how they are rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
PARAGRAPH_TAGS = frozenset({"p", "blockquote", "pre"})
# Maps a start tag to the open elements that it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Character references far outside the Unicode range, which may exceed Python's digit limit for parsing integers.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_SENTENCE_TERMINATORS = tuple('.!?…。"”')
_MAX_LABEL_LENGTH = 80
# Keywords typical of legal notices, consent banners and adverts.
_NOTICE_PATTERN = re.compile(
    r"©|copyright|all rights reserved|cookies|advertisement|sponsored|subscribe|privacy policy"
)
_CHARACTERS_PER_NOTICE_WORD = 200


@dataclass(slots=True)
class Element:
    """A block-level element. ``parent`` is an index into ``Page.elements``; the root, at 0, is its own parent."""

    tag: str
    classes: str
    marking: int
    parent: int
    depth: int


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between two block boundaries, with its link density and its element's index."""

    text: str
    link_share: float
    element: int
    tag: str
    notice_words: int

    @property
    def is_heading(self) -> bool:
        return self.tag in HEADING_TAGS

    @property
    def is_link(self) -> bool:
        return self.link_share >= 0.5

    @property
    def ends_sentence(self) -> bool:
        return self.text.endswith(_SENTENCE_TERMINATORS)

    @property
    def is_running_text(self) -> bool:
        """Whether the block is paragraph text rather than a heading, a link or a label such as a name or a date."""
        is_paragraph_like = (
            self.tag in PARAGRAPH_TAGS
            or self.ends_sentence
            or len(self.text) > _MAX_LABEL_LENGTH
        )
        return is_paragraph_like and not (self.is_heading or self.is_link)

    @property
    def is_notice(self) -> bool:
        """Whether the block has a high density of notice keywords."""
        return self.notice_words * _CHARACTERS_PER_NOTICE_WORD > len(self.text)

    @property
    def is_label(self) -> bool:
        return not (self.is_running_text or self.is_heading)

    @property
    def prose(self) -> float:
        """The number of non-link characters. Headings are down-weighted, since menus and side boxes have them too."""
        return len(self.text) * (1 - self.link_share) / (10 if self.is_heading else 1)


class _BlockParser(HTMLParser):
    """HTML parser that tolerates missing and unmatched end tags and runs in linear time at any nesting depth."""

    def __init__(self):
        super().__init__()
        self.title = ""
        self.elements = [Element("", "", UNMARKED, 0, 0)]
        self.blocks = []
        # Stack of open tags: (tag name, index of the nearest block element, is invisible, is inside a link).
        self._open = [("", 0, False, False)]
        self._open_counts = Counter()
        self._pieces = []
        self._link_length = 0
        self._follows_break = False

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            element_idx = self._open[-1][1]
            if text:
                link_share = min(1.0, self._link_length / len(text))
                notice_words = len(_NOTICE_PATTERN.findall(text.lower()))
                self.blocks.append(
                    Block(
                        text,
                        link_share,
                        element_idx,
                        self.elements[element_idx].tag,
                        notice_words,
                    )
                )
            self._pieces, self._link_length = [], 0

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as a space and two consecutive ones as a paragraph break."""
        if self._follows_break:
            self._end_block()
        self.handle_data(" ")
        self._follows_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and (not self._open[-1][2] or self._open[-1][0] in _BLOCK_TAGS):
            self._end_block()
            while (
                open_tag := self.elements[self._open[-1][1]].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(open_tag)
        _, element_idx, is_invisible, is_link = self._open[-1]
        if tag in _VOID_TAGS:
            if tag == "br" and not is_invisible:
                self._break_line()
            return
        attributes = dict(attrs)
        # Inside code listings, classes such as "comment" are only syntax highlighting.
        has_class = "class" in attributes and not (
            self._open_counts["pre"] or self._open_counts["code"]
        )
        if is_block or (has_class and not self._pieces):
            marking = classify_element(
                tag, attributes, self._open_counts["article"] > 0
            )
            if is_block or marking == BOILERPLATE:
                depth = self.elements[element_idx].depth + 1
                self.elements.append(
                    Element(
                        tag, attributes.get("class") or "", marking, element_idx, depth
                    )
                )
                element_idx = len(self.elements) - 1
        elif has_class and is_advert(tag, attributes):
            is_invisible = True
        is_invisible = is_invisible or tag in _NON_TEXT_TAGS or is_hidden(attributes)
        self._open.append(
            (
                tag,
                element_idx,
                is_invisible,
                is_link or (tag == "a" and "href" in attributes),
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            self._close(tag)
        elif tag == "p" and not self._open[-1][2]:
            self._end_block()

    def handle_data(self, data: str) -> None:
        tag, _, is_invisible, is_link = self._open[-1]
        if tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not is_invisible and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            self._link_length += len(data.strip()) if is_link else 0
            self._follows_break = self._follows_break and data.isspace()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()


class Page:
    """A parsed page: its ``title``, its ``blocks`` in document order, and their ``elements``, parents first.

    ``spans`` holds each element's range of block indices. ``containers`` holds each block's nearest enclosing element
    that also contains another block or has a marking.
    """

    def __init__(self, html: str):
        parser = _BlockParser()
        parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        parser.close()
        self.title = parser.title
        self.blocks = parser.blocks
        self.elements = parser.elements
        self.spans = self._spans()
        nearest_containers = [0]
        for idx, element in enumerate(self.elements[1:], 1):
            is_container = len(self.spans[idx]) > 1 or element.marking != UNMARKED
            nearest_containers.append(
                idx if is_container else nearest_containers[element.parent]
            )
        self.containers = self.of_blocks(nearest_containers)

    def _spans(self) -> list[range]:
        stops = [0] * len(self.elements)
        for idx, block in enumerate(self.blocks):
            stops[block.element] = idx + 1
        for idx in range(len(stops) - 1, 0, -1):
            parent = self.elements[idx].parent
            stops[parent] = max(stops[parent], stops[idx])
        counts = self.totals([1] * len(self.blocks))
        return [
            range(stop - count, stop) for stop, count in zip(stops, counts, strict=True)
        ]

    def of_blocks(self, element_values: list) -> list:
        return [element_values[block.element] for block in self.blocks]

    def totals(
        self, block_values: Iterable[float], boundaries: Container[int] = ()
    ) -> list[float]:
        """Sum block values over each element's subtree. Elements in ``boundaries`` add nothing to their ancestors."""
        sums = [0] * len(self.elements)
        for block, value in zip(self.blocks, block_values, strict=True):
            sums[block.element] += value
        for idx in range(len(sums) - 1, 0, -1):
            if idx not in boundaries:
                sums[self.elements[idx].parent] += sums[idx]
        return sums

    def holders_of(self, tag: str) -> set[int]:
        """Return the indices of the elements that have a descendant with this tag."""
        ancestors = set()
        for idx in range(len(self.elements) - 1, 0, -1):
            if idx in ancestors or self.elements[idx].tag == tag:
                ancestors.add(self.elements[idx].parent)
        return ancestors

    def lies_in(self, element_indices: Container[int]) -> list[bool]:
        """Return, for each block, whether it is inside any of the given elements."""
        is_inside = [0 in element_indices]
        for idx, element in enumerate(self.elements[1:], 1):
            is_inside.append(is_inside[element.parent] or idx in element_indices)
        return self.of_blocks(is_inside)
