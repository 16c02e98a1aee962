"""Classify HTML elements as content or boilerplate from their tag and attributes."""

import re
from collections.abc import Iterator
from itertools import takewhile

BOILERPLATE, UNMARKED, CONTENT = -1, 0, 1
# Either the site header or the article header; resolving which needs the rest of the page.
HEADER = 2
# A name that mixes a boilerplate keyword with other words, such as "market-share". Down-weights but keeps the text.
HINTED = 3

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags, and keywords in classes, ids and roles, that commonly mark an article or the boilerplate around it.
_CONTENT_TAGS = frozenset({"article", "main"})
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog discussion footer gdpr header login masthead menu modal nav navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond search share sharing sidebar signup social
    subscribe tags toolbar widget""".split()
)
# Words after these in a name describe a state or a topic, as in "has-sidebar" and "tag-social".
_QUALIFIERS = frozenset("category has no tag topic with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Position prefixes and container suffixes that form compound words, as in "topnav" and "adbox".
_POSITION_PREFIXES = "bottom left main page reader right side site top user".split()
_CONTAINER_SUFFIXES = "area banner bar block body box container form links list panel section slot text wrap wrapper".split()
_COMPOUND_WORD_PATTERN = re.compile(
    f"(?:{'|'.join(_POSITION_PREFIXES)})?(.+?)(?:{'|'.join(_CONTAINER_SUFFIXES)})?"
)
_LAYOUT_WORDS = (
    _BOILERPLATE_WORDS | _CONTENT_WORDS | {*_POSITION_PREFIXES, *_CONTAINER_SUFFIXES}
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

Attributes = dict[str, str | None]


def _tokenize_element_names(
    tag: str, attributes: Attributes
) -> Iterator[tuple[str, list[set[str]]]]:
    """Yield ``(attribute, tokens)`` for each name of an element. A token holds a word with and without its affixes."""
    # Skip a heading's id, which is an anchor generated from its text.
    for attribute in (
        ("class", "role", "itemprop")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    ):
        for name in (attributes.get(attribute) or "").split():
            words = takewhile(
                lambda word: word not in _QUALIFIERS,
                map(str.lower, _NAME_WORD_PATTERN.findall(name)),
            )
            yield attribute, [
                {word, _COMPOUND_WORD_PATTERN.fullmatch(word)[1]} for word in words
            ]


def classify_element(tag: str, attributes: Attributes, in_article: bool) -> int:
    """Classify an element in isolation as ``BOILERPLATE``, ``CONTENT``, ``HEADER``, ``HINTED`` or ``UNMARKED``.

    Ids and the names of articles and sections often describe a topic, so they are only hints unless all their words
    are layout keywords.
    """
    if tag in ("html", "body"):
        return UNMARKED
    words, hints = set(), set()
    for attribute, tokens in _tokenize_element_names(tag, attributes):
        may_be_topic = attribute == "id" or tag == "section" or tag in _CONTENT_TAGS
        (
            hints
            if may_be_topic and any(map(_LAYOUT_WORDS.isdisjoint, tokens))
            else words
        ).update(*tokens)
    boilerplate_matches = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if boilerplate_matches == {"header"}:
        return UNMARKED if in_article or words & _ARTICLE_WORDS else HEADER
    if boilerplate_matches:
        return BOILERPLATE
    if tag in _CONTENT_TAGS or words & _CONTENT_WORDS:
        return CONTENT
    return (
        HINTED
        if hints & _BOILERPLATE_WORDS
        else CONTENT if hints & _CONTENT_WORDS else UNMARKED
    )


def is_advert(tag: str, attributes: Attributes) -> bool:
    return any(
        variants & _ADVERT_WORDS
        for _, tokens in _tokenize_element_names(tag, attributes)
        for variants in tokens
    )


def is_hidden(attributes: Attributes) -> bool:
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
