"""Heuristics that locate the article in a page. The results are features for the block classifier, not final labels."""

import re
from collections import Counter
from operator import mul

from kerbline.llm.page_blocks import PARAGRAPH_TAGS, Page
from kerbline.llm.page_markup import BOILERPLATE, CONTENT, HEADER, HINTED, UNMARKED

# Weights applied to prose length, by the enclosing markup and by the headline score (0, 1 or 2) of its heading.
_MARKUP_WEIGHTS = {CONTENT: 4, UNMARKED: 1, HINTED: 0.25}
_HEADLINE_WEIGHTS = (1, 10, 40)
# Maximum distance in blocks from a headline to its text, which leaves room for a byline and a summary.
_MAX_HEADLINE_DISTANCE = 3
_NON_WRAPPER_TAGS = frozenset("aside dialog footer header menu nav".split())
_TITLE_SEPARATOR_PATTERN = re.compile(r" [-|–—·»:]+ |: ")
# Headings of sections that commonly follow an article, and advert labels, in English, German, French and Spanish.
_APPENDIX_HEADING_PATTERN = re.compile(
    r"(\d+ )?((reader |user )?comments?|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|\d+ (replies|responses):?|(replies|responses) \(\d+\):?|what (our )?(readers|users) say"
    r"|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)
_ADVERT_LABEL_PATTERN = re.compile(
    "advertisement|sponsored|anzeige|publicité|publicidad", re.IGNORECASE
)


def _score_headlines(page: Page) -> list[int]:
    """Score each block: one point for an ``h1`` that is not a link, and one for a heading that matches the title."""
    title_parts = set(_TITLE_SEPARATOR_PATTERN.split(page.title))

    def matches_title(text: str) -> bool:
        return text in title_parts or (
            2 * len(text) >= len(page.title) and text in page.title
        )

    return [
        (block.tag == "h1" and not block.is_link)
        + (block.is_heading and matches_title(block.text))
        for block in page.blocks
    ]


def _find_content_wrappers(page: Page, headline_scores: list[int]) -> set[int]:
    """Return the elements marked as boilerplate that wrap more prose than the page has outside all such elements.

    A wrapper must contain a headline, unless nothing outside has one or is marked as content. Ancestors of the page's
    ``main`` element are wrappers regardless of their prose.
    """
    prose = [block.prose for block in page.blocks]
    headline_totals = page.totals(headline_scores)
    boilerplate = {
        idx
        for idx, element in enumerate(page.elements)
        if element.marking in (BOILERPLATE, HEADER)
    }
    candidates = [
        idx
        for idx in sorted(boilerplate)
        if page.elements[idx].tag not in _NON_WRAPPER_TAGS
    ]
    own_prose = page.totals(
        prose, {idx for idx in boilerplate if not headline_totals[idx]}
    )
    has_outside_headline = page.totals(headline_scores, boilerplate)[0] > 0
    outside_score = (
        page.totals(prose, boilerplate)[0] * _HEADLINE_WEIGHTS[has_outside_headline]
    )
    wrappers = {
        idx
        for idx in candidates
        if headline_totals[idx]
        and len(page.spans[idx]) > 1
        and own_prose[idx] > outside_score
    }
    wrappers |= page.holders_of("main").intersection(candidates)
    if wrappers or has_outside_headline:
        return wrappers

    in_content = page.lies_in(
        {idx for idx, element in enumerate(page.elements) if element.marking == CONTENT}
    )
    text_lengths = [
        block.prose * (block.is_running_text and not block.is_notice)
        for block in page.blocks
    ]
    total_lengths = page.totals(text_lengths)
    own_lengths = page.totals(text_lengths, boilerplate)
    own_content_lengths = page.totals(map(mul, text_lengths, in_content), boilerplate)
    article_ancestors = page.holders_of("article")
    retained_length = own_lengths[0]
    retained_content_length = own_content_lengths[0]
    for idx in candidates:
        is_likely_wrapper = idx in article_ancestors or page.elements[idx].tag == "form"
        is_eligible = not retained_content_length and (
            is_likely_wrapper or (not retained_length and len(page.spans[idx]) > 1)
        )
        if is_eligible and 2 * total_lengths[idx] > total_lengths[0]:
            wrappers.add(idx)
            retained_length = retained_length + own_lengths[idx]
            retained_content_length = retained_content_length + own_content_lengths[idx]
    return wrappers


def _propagate_markup_labels(page: Page, headline_scores: list[int]) -> list[int]:
    """Resolve each element's marking. Descendants inherit boilerplate; ``HINTED`` without a paragraph becomes it."""
    headline_totals = page.totals(headline_scores)
    wrappers = _find_content_wrappers(page, headline_scores)
    paragraph_counts = page.totals(
        block.tag in PARAGRAPH_TAGS and not block.is_notice for block in page.blocks
    )
    markings = [UNMARKED]
    for idx, element in enumerate(page.elements[1:], 1):
        marking = element.marking
        inherited = markings[element.parent]
        if marking == HEADER:
            is_content_header = (
                inherited == CONTENT
                and 0 < headline_totals[idx] == headline_totals[element.parent]
            )
            marking = UNMARKED if is_content_header else BOILERPLATE
        elif marking == HINTED and not paragraph_counts[idx]:
            marking = BOILERPLATE
        elif idx in wrappers:
            marking = UNMARKED
        markings.append(
            BOILERPLATE if BOILERPLATE in (marking, inherited) else marking or inherited
        )
    return markings


class PageRegions:
    """Per-block ``markings``, ``in_body`` and ``is_aside`` values, plus the block index of the ``headline``, if any."""

    def __init__(self, page: Page):
        self._page = page
        headline_scores = _score_headlines(page)
        self._element_markings = _propagate_markup_labels(page, headline_scores)
        self.markings = page.of_blocks(self._element_markings)
        self._signs = [
            score * (marking != BOILERPLATE)
            for score, marking in zip(headline_scores, self.markings, strict=True)
        ]
        self._body = self._find_body()
        self.headline = self._find_headline()
        in_body = self._body_blocks()
        self.is_aside = self._asides(in_body)
        self.in_body = [
            is_inside and not is_aside and marking != BOILERPLATE
            for is_inside, is_aside, marking in zip(
                in_body, self.is_aside, self.markings, strict=True
            )
        ]

    def _headed_containers(self) -> Counter:
        """Map each container to the score of the best headline inside it or just before its first paragraph."""
        page, scores = self._page, Counter()
        for heading_idx in (idx for idx, score in enumerate(self._signs) if score):
            heading_container = page.containers[heading_idx]
            scope = page.spans[
                (
                    heading_container
                    if page.elements[heading_container].tag == "article"
                    else 0
                )
            ]
            for idx in range(
                heading_idx, min(heading_idx + _MAX_HEADLINE_DISTANCE + 1, scope.stop)
            ):
                container = page.containers[idx]
                starts_container = page.blocks[idx].is_running_text and page.spans[
                    container
                ].start in (heading_idx, idx)
                if idx == heading_idx or starts_container:
                    scores[container] = max(scores[container], self._signs[heading_idx])
        return scores

    def _find_body(self) -> int:
        """Return the container with the most direct prose, weighted by markup and headline, or its enclosing article.

        An article without a headline is treated as an entry of an enclosing article that has one.
        """
        page = self._page
        headline_scores = self._headed_containers()
        scores = Counter()
        for block, container, marking in zip(
            page.blocks, page.containers, self.markings, strict=True
        ):
            if marking != BOILERPLATE:
                weight = (
                    _HEADLINE_WEIGHTS[headline_scores[container]]
                    * _MARKUP_WEIGHTS[marking]
                )
                scores[container] += weight * block.prose
        body = idx = max(scores, key=scores.get, default=0)
        article = 0
        headline_totals = page.totals(self._signs)
        while idx:
            if page.elements[idx].tag == "article" and (
                not article or headline_totals[idx] > headline_totals[article] == 0
            ):
                article = idx
            idx = page.elements[idx].parent
        return article or body

    def _find_headline(self) -> int | None:
        """Return the best heading before the body's first paragraph. Those separated from it by a menu rank last."""
        blocks = self._page.blocks
        span = self._page.spans[self._body]
        search_range = range(max(span.start - _MAX_HEADLINE_DISTANCE, 0), span.stop)
        candidates = [idx for idx in search_range if self.markings[idx] != BOILERPLATE]
        top_score_idx = max(span, key=self._signs.__getitem__, default=0)
        first_paragraph = next(
            (
                idx
                for idx in candidates
                if idx >= top_score_idx and blocks[idx].is_running_text
            ),
            span.stop,
        )
        last_link = max(
            (idx for idx in range(first_paragraph) if blocks[idx].is_link), default=0
        )
        adjacent_idx = span.start - (
            span.start > 0 and not blocks[span.start - 1].is_link
        )
        headings = [
            idx
            for idx in candidates
            if idx < first_paragraph and blocks[idx].is_heading
        ]
        return max(
            (
                idx
                for idx in headings
                if self._signs[idx] or idx >= max(last_link, adjacent_idx)
            ),
            key=lambda idx: (idx >= min(span.start, last_link), self._signs[idx], idx),
            default=None,
        )

    def _continues_body(self, element_idx: int) -> bool:
        """Return whether an element is a sibling that continues the body.

        It must share a content parent with the body, have the same tag and classes, or resume after boilerplate.
        """
        page = self._page
        body = page.elements[self._body]
        element = page.elements[element_idx]
        span = page.spans[element_idx]
        in_same_content = (
            page.elements[body.parent].marking == CONTENT and body.marking != CONTENT
        )
        if element.parent != body.parent or not (
            in_same_content or element.tag == body.tag
        ):
            return False
        blocks = [page.blocks[idx] for idx in span if self.markings[idx] != BOILERPLATE]
        if 2 * sum(block.is_link or block.is_notice for block in blocks) >= len(blocks):
            return False
        if in_same_content:
            return not any(block.is_label for block in blocks[:2])
        has_same_classes = element.classes == body.classes
        if has_same_classes and (body.classes or body.tag == "section"):
            return True
        follows_boilerplate = (
            element_idx > self._body
            and self.markings[span.start - 1] == BOILERPLATE
            and blocks[0].is_running_text
        )
        return (
            follows_boilerplate
            and body.marking != CONTENT
            and (has_same_classes or self._element_markings[element_idx] == CONTENT)
        )

    def _body_blocks(self) -> list[bool]:
        """Flag the blocks in the body and its continuations, and those from the headline to the start of the body."""
        page = self._page
        span = self._page.spans[self._body]
        in_body = page.lies_in(
            {self._body, *filter(self._continues_body, range(1, len(page.elements)))}
        )
        start = span.start if self.headline is None else self.headline
        for idx in range(start, span.start):
            in_body[idx] = True
        if (
            len(span) < len(page.blocks)
            or self._element_markings[self._body] == CONTENT
        ):
            return in_body
        # No element delimits the article, so start after the menus and exclude leading and trailing notices.
        menu_end = max(
            (idx for idx in range(start) if page.blocks[idx].is_link), default=-1
        )
        text_indices = [
            idx
            for idx, block in enumerate(page.blocks)
            if not (block.is_notice or block.is_label)
        ] or [0]
        return [
            idx > menu_end
            and (text_indices[0] < idx < text_indices[-1] or not block.is_notice)
            for idx, block in enumerate(page.blocks)
        ]

    def _comment_threads(self, boxes: list[int]) -> list[int]:
        """Return repeated sibling boxes after an unmarked body's last paragraph that start with a name or date label."""
        page = self._page
        body_blocks = [
            idx for idx in page.spans[self._body] if page.containers[idx] == self._body
        ]
        last_paragraph = max(
            (idx for idx in body_blocks if page.blocks[idx].is_running_text),
            default=None,
        )
        if last_paragraph is None or self._element_markings[self._body] == CONTENT:
            return []
        group_keys = {}
        for box_idx in boxes:
            element = page.elements[box_idx]
            start = page.spans[box_idx].start
            if (
                start > last_paragraph
                and page.blocks[start].is_label
                and element.tag in ("div", "li")
            ):
                group_keys[box_idx] = element.parent, element.classes
        counts = Counter(group_keys.values())
        return [box_idx for box_idx, key in group_keys.items() if counts[key] > 1]

    def _appendices(self) -> list[bool]:
        """Flag blocks from a heading like "3 comments" until the next same-or-higher heading or its container's end."""
        page = self._page
        heading_tag = ""
        stop = 0
        in_appendix = []
        for idx, block in enumerate(page.blocks):
            if (
                block.is_heading
                and idx != self.headline
                and _APPENDIX_HEADING_PATTERN.fullmatch(block.text)
            ):
                heading_tag = block.tag
                stop = page.spans[page.containers[idx]].stop
            elif block.is_heading and block.tag <= heading_tag:
                stop = 0
            in_appendix.append(idx < stop)
        return in_appendix

    def _replies(self, nested_articles: list[int]) -> list[int]:
        """Return the nested articles that are replies or teasers rather than entries of the body.

        Those starting with a link always qualify. If the body has at least two paragraphs of its own, so do those
        starting with neither a heading nor a digit.
        """
        page = self._page
        if (
            not nested_articles
            or page.totals(
                (block.is_running_text for block in page.blocks), set(nested_articles)
            )[self._body]
            < 2
        ):
            return [
                idx
                for idx in nested_articles
                if page.blocks[page.spans[idx].start].is_link
            ]
        first_blocks = (
            (idx, page.blocks[page.spans[idx].start]) for idx in nested_articles
        )
        return [
            idx
            for idx, block in first_blocks
            if block.is_link or not (block.is_heading or block.text[0].isdigit())
        ]

    def _side_boxes(self) -> set[int]:
        """Return the link-heavy boxes, the comment threads, and the replies or teasers nested in the body."""
        page = self._page
        body_span = self._page.spans[self._body]
        candidates = [
            idx
            for idx, span in enumerate(page.spans)
            if span.start > body_span.start or span.stop < body_span.stop
        ]
        boxes = [
            idx
            for idx in candidates
            if len(page.spans[idx]) > 1 or page.elements[idx].tag == "div"
        ]
        prose_lengths = page.totals(block.prose for block in page.blocks)
        link_lengths = page.totals(
            len(block.text) * block.link_share for block in page.blocks
        )
        paragraph_counts = page.totals(block.is_running_text for block in page.blocks)
        nested = [idx for idx in candidates if page.spans[idx].start in body_span[1:]]
        return {
            *(
                idx
                for idx in boxes
                if 4 * prose_lengths[idx] < link_lengths[idx]
                and not paragraph_counts[idx]
            ),
            *self._comment_threads([idx for idx in boxes if len(page.spans[idx]) > 1]),
            *self._replies(
                [idx for idx in nested if page.elements[idx].tag == "article"]
            ),
        }

    def _asides(self, in_body: list[bool]) -> list[bool]:
        """Flag side boxes, appendices, advert labels, and blocks outside a body that is an ``article`` or has a headline."""
        page = self._page
        is_self_contained = (
            page.elements[self._body].tag == "article" or self.headline is not None
        )
        in_box = page.lies_in(self._side_boxes())
        in_appendix = self._appendices()
        return [
            idx != self.headline
            and any(
                (
                    in_box[idx],
                    in_appendix[idx],
                    is_self_contained and not in_body[idx],
                    _ADVERT_LABEL_PATTERN.fullmatch(block.text),
                )
            )
            for idx, block in enumerate(page.blocks)
        ]
