"""Detect credentials in text, whether in plaintext or nested under any number of encodings.

Each text seeds a worklist. A layer is dequeued and scanned, and any payloads decoded from it are enqueued, until no
new layers remain. Layers are deduplicated by content and source span, which breaks the cycle in an archive that
contains itself. Findings are mapped back through each layer to the original text. Regions that a decoder left
unchanged were already handled in the enclosing layer and are skipped.
"""

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm import wrappings
from kerbline.llm.batches import Columns, with_computed_columns

Span = tuple[int, int]
Finding = tuple[str, Span, list[str]]

# Maps each kind of secret to its regex and the minimum length of its only capture group, the secret's value.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Finding kind for a span that exceeds the decoding budget. It may still contain a secret, so it is reported in full.
DECOMPRESSION_BOMB = "bomb"
FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>"
)

_COMPILED_RULES = [
    (kind, re.compile(pattern.encode()), min_len)
    for kind, (pattern, min_len) in SECRET_PATTERNS.items()
]
_KIND_ORDER = {
    kind: rank for rank, kind in enumerate([*SECRET_PATTERNS, DECOMPRESSION_BOMB])
}
# A text that matches none of these patterns has no findings and no encoded layers.
_PREFILTER_PATTERNS = (
    *(pattern for pattern, _ in SECRET_PATTERNS.values()),
    wrappings.URL_ESCAPE,
    wrappings.UNICODE_ESCAPE,
    f"[{wrappings.INVISIBLE_CHARS}{wrappings.FULL_WIDTH}]",
    wrappings.BASE64_PATTERN,
    *wrappings.WIDE_CHAR_PATTERNS.values(),
)
_MAX_EXPANSION_RATIO = 32
# Mapping a span through one layer costs about as much as scanning this many bytes.
_BYTES_PER_STEP = 64
# UTF-8 bytes that never start a character.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class _Layer:
    """Maps decoded bytes back to the enclosing ``outer`` layer. ``None`` represents the original text."""

    outer: "_Layer | None"
    locate: wrappings.SpanLocator


def _map_span_to_source(
    layer: _Layer | None, start: int, end: int
) -> tuple[Span, list[str]]:
    """Map a layer's span to the original text. Return the source span and its encodings, outermost first."""
    encodings = []
    while layer:
        start, end, encoding = layer.locate(start, end)
        encodings.append(encoding)
        layer = layer.outer
    return (start, end), encodings[::-1]


def _is_plain_span(layer: _Layer | None, span: Span) -> bool:
    return layer is not None and layer.locate(*span)[2] == wrappings.PLAIN


def _decode_layers(
    data: bytes, layer: _Layer | None, bytes_left: Callable[[], int]
) -> Iterator[wrappings.DecodedLayer]:
    yield from wrappings.unescape(data)
    yield from wrappings.decode_wide(data)
    yield from wrappings.decode_base64(data, is_done=partial(_is_plain_span, layer))
    yield from wrappings.decompress_streams(data, bytes_left)


def _iter_secret_matches(data: bytes) -> Iterator[tuple[str, Span]]:
    for kind, pattern, min_len in _COMPILED_RULES:
        yield from (
            (kind, match.span())
            for match in pattern.finditer(data)
            if match.end(1) - match.start(1) >= min_len
        )


def _has_nothing_to_scan(data: bytes) -> bool:
    """Return whether ``data`` has no secrets or encoded layers, as is typical of long words decoded as base64."""
    return not (wrappings.may_be_encoded(data) or any(_iter_secret_matches(data)))


class _StepBudgetExceeded(Exception):
    """Raised when a text exhausts its step budget for mapping spans back to the source."""


class _Worklist:
    """A breadth-first queue of a text's unscanned layers, with the remaining byte and step budgets."""

    def __init__(self, text: bytes, byte_budget: int):
        self.waiting: deque[tuple[bytes, _Layer | None, Span]] = deque(
            [(text, None, (0, len(text)))]
        )
        self._seen: set[tuple[Span, bytes]] = set()
        self._bytes = byte_budget
        self._steps = byte_budget // _BYTES_PER_STEP

    def trace(self, layer: _Layer | None, span: Span) -> tuple[Span, list[str]]:
        if layer and self._steps <= 0:
            raise _StepBudgetExceeded
        source_span, encodings = _map_span_to_source(layer, *span)
        self._steps -= len(encodings)
        return source_span, encodings

    def add_inner_layers(
        self, data: bytes, layer: _Layer | None, layer_span: Span
    ) -> Iterator[Finding]:
        """Enqueue nested layers and yield any decompression bombs. ``layer_span`` locates ``data`` in the source."""
        for decoded, locate, overhead in _decode_layers(
            data, layer, lambda: self._bytes
        ):
            cost = len(decoded) + overhead
            within_budget, self._bytes = cost <= self._bytes, max(self._bytes - cost, 0)
            if within_budget and not decoded:
                continue
            start, end, encoding = locate(0, len(decoded))
            if _is_plain_span(layer, (start, end)) or (
                within_budget and _has_nothing_to_scan(decoded)
            ):
                continue
            if not within_budget:
                source_span, encodings = self.trace(layer, (start, end))
                yield DECOMPRESSION_BOMB, source_span, [*encodings, encoding]
                continue
            # Reuse the known span where possible: tracing every layer back to the source is quadratic in nesting depth.
            source_span = (
                layer_span
                if (start, end) == (0, len(data))
                else self.trace(layer, (start, end))[0]
            )
            dedup_key = source_span, hashlib.blake2b(decoded, digest_size=16).digest()
            if dedup_key not in self._seen:
                self._seen.add(dedup_key)
                self.waiting.append((decoded, _Layer(layer, locate), source_span))


def _scan_layers(text: bytes, byte_budget: int) -> Iterator[Finding]:
    """Yield the findings in every layer, outermost first, decoding at most ``byte_budget`` bytes in total."""
    worklist = _Worklist(text, byte_budget)
    while worklist.waiting:
        data, layer, layer_span = worklist.waiting.popleft()
        try:
            for kind, span in _iter_secret_matches(data):
                if not _is_plain_span(layer, span):
                    yield kind, *worklist.trace(layer, span)
            yield from worklist.add_inner_layers(data, layer, layer_span)
        except _StepBudgetExceeded:
            yield DECOMPRESSION_BOMB, *_map_span_to_source(layer, 0, len(data))


def _scan_text(text: bytes, spare_bytes: int) -> list[dict]:
    matches = _scan_layers(text, spare_bytes + _MAX_EXPANSION_RATIO * len(text))
    spans = {}
    max_end_by_kind = dict.fromkeys(_KIND_ORDER, 0)
    for kind, (start, end), encodings in sorted(
        matches, key=lambda match: (match[1][0], -match[1][1])
    ):
        if end > max_end_by_kind[kind] or not encodings:
            spans[kind, start, end], max_end_by_kind[kind] = encodings, max(
                end, max_end_by_kind[kind]
            )
    char_offsets, prev = {0: 0}, 0
    for offset in sorted({offset for _, *span in spans for offset in span}):
        char_offsets[offset], prev = (
            char_offsets[prev]
            + len(text[prev:offset].translate(None, _UTF8_CONTINUATION_BYTES)),
            offset,
        )
    return [
        {
            "kind": kind,
            "start": char_offsets[start],
            "end": char_offsets[end],
            "encodings": spans[kind, start, end],
        }
        for kind, start, end in sorted(
            spans, key=lambda span: (span[1], _KIND_ORDER[span[0]], span[2])
        )
    ]


def find_secrets(documents: DataFrame, spare_bytes: int = 1 << 26) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``encodings`` of each finding in ``text``.

    Spans cover the full match, as end-exclusive code point offsets into the original text. They are sorted by start,
    kind (in ``SECRET_PATTERNS`` order) and end. ``encodings`` is empty for a plaintext secret and otherwise lists the
    layers, outermost first: URL and Unicode escapes, UTF-16, UTF-32, base64, gzip, zlib, bzip2, xz, Zstandard and zip.
    A secret in a compressed stream spans the whole stream. A decoded finding is dropped if another of the same kind
    covers it. No text is shuffled.

    Nesting depth is unlimited, but each text has a decoding budget of 32 times its size plus ``spare_bytes``, which
    also counts streams that yield nothing. Mapping spans back to the source has an equivalent budget. Anything over
    budget is reported in full with kind ``bomb``, so no part of a text is silently skipped.

    Null and empty texts have no findings, and long texts are never truncated. Duplicate rows get the same result, and
    empty input gives empty output. Other columns pass through, including nulls; an existing ``secrets`` is replaced.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        candidate_mask = pc.match_substring_regex(
            batch["text"], "|".join(_PREFILTER_PATTERNS)
        ).to_pylist()
        texts = batch["text"].cast(pa.binary())
        return [
            [
                _scan_text(texts[i].as_py(), spare_bytes) if is_candidate else []
                for i, is_candidate in enumerate(candidate_mask)
            ]
        ]

    return with_computed_columns(
        documents, {"text": F.col("text")}, scan_batch, f"secrets {FINDINGS_SCHEMA}"
    )
