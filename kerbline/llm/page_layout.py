"""Derive classifier features and weighted edges between related blocks from a page's structure."""

from collections.abc import Iterator

from kerbline.llm.page_blocks import PARAGRAPH_TAGS, Page
from kerbline.llm.page_markup import BOILERPLATE
from kerbline.llm.page_regions import PageRegions

# Maps each feature name to its maximum value.
FEATURES = {
    "log_words": 7,
    "link_quarters": 4,
    "ends_sentence": 1,
    "is_paragraph": 1,
    "is_headline": 1,
    "is_notice": 1,
    "in_body": 1,
    "is_aside": 1,
}
_MAX_DISTANCE = 6


class PageLayout:
    """A parsed page. ``markings`` holds each block's label, such as boilerplate or content, from the enclosing markup."""

    def __init__(self, html: str):
        self._page = Page(html)
        self._regions = PageRegions(self._page)
        self.blocks, self.markings = self._page.blocks, self._regions.markings

    def features(self) -> list[tuple[int, ...]]:
        """Return each block's integer ``FEATURES``. Links in the headline are ignored, as it may link to its own page."""
        regions = self._regions
        return [
            (
                min((block.text.count(" ") + 1).bit_length(), FEATURES["log_words"]),
                0 if idx == regions.headline else round(4 * block.link_share),
                block.ends_sentence,
                block.tag in PARAGRAPH_TAGS,
                idx == regions.headline,
                block.is_notice,
                regions.in_body[idx],
                regions.is_aside[idx],
            )
            for idx, block in enumerate(self.blocks)
        ]

    def _tree_distance(self, a: int, b: int) -> int:
        elements, distance = self._page.elements, 0
        while a != b and distance < _MAX_DISTANCE:
            if elements[a].depth < elements[b].depth:
                a, b = b, a
            a, distance = elements[a].parent, distance + 1
        return distance

    def _neighbours(self) -> Iterator[tuple[int, int, float]]:
        last_seen = {}
        for idx, (block, container) in enumerate(
            zip(self.blocks, self._page.containers, strict=True)
        ):
            if idx:
                yield idx - 1, idx, 2 / max(
                    2, self._tree_distance(self.blocks[idx - 1].element, block.element)
                )
            if last_seen.get(container, idx) < idx - 1:
                yield last_seen[container], idx, 0.5
            last_seen[container] = idx

    def ties(self) -> Iterator[tuple[int, int, float]]:
        """Yield edges between blocks that tend to share a label, with a weight of up to 1.

        Each block is connected to the preceding one, with a weight that decreases with tree distance, and to the
        previous block in the same container, skipping anything nested between them. Edges between the body and an
        advert or side box are dropped, since those carry no signal about the adjacent paragraph.
        """
        in_body = self._regions.in_body
        is_aside = self._regions.is_aside
        for a, b, weight in self._neighbours():
            non_body_idx = b if in_body[a] else a
            if in_body[a] == in_body[b] or not (
                is_aside[non_body_idx] or self.markings[non_body_idx] == BOILERPLATE
            ):
                yield a, b, weight
