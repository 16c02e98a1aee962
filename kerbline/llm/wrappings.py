"""Single-layer decoders for the encodings that can hide a secret from pattern matching.

Each decoder takes bytes and yields the decoded data, with a function that maps a decoded span back to the input.
"""

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

# Maps a span of decoded bytes to its start and end offsets in the source, and the name of its encoding.
SpanLocator = Callable[[int, int], tuple[int, int, str]]

# The encoding name for a span that decoding left unchanged.
PLAIN = "plain"

URL_ESCAPE = r"%[0-9A-Fa-f]{2}"
UNICODE_ESCAPE = (
    r"[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|\\[\\\"'/nrt]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|apos|colon|equals|lowbar|percnt|period|plus|quot|sol);"
)
# The soft hyphen, zero-width characters, and the full-width forms of ASCII.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
FULL_WIDTH = "\uff01-\uff5e"
# The shortest secret is 16 bytes, or 22 base64 characters.
BASE64_PATTERN = r"[A-Za-z0-9+/_-]{22,}"
# ASCII encoded as UTF-16 or UTF-32, keyed by character width. In big-endian text, no zeros follow the last character.
WIDE_CHAR_PATTERNS = {
    2: r"(?:[\t\n\r -~]\x00){15,}[ -~]?",
    4: r"(?:[\t\n\r -~]\x00\x00\x00){15,}[ -~]?",
}

_FULL_WIDTH_BYTES = rb"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
# Web forms encode spaces as plus signs. Next to an escaped colon or equals sign, a literal plus would be escaped too.
_FORM_SPACES = r"\+(?<!\+\+)\+*+(?=%3[ADad])|\+(?<=%3[ADad]\+)\+*"
_ESCAPE = re.compile(
    "|".join([URL_ESCAPE, _FORM_SPACES, UNICODE_ESCAPE, *INVISIBLE_CHARS]).encode()
    + b"|"
    + _FULL_WIDTH_BYTES
)
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# PEM and MIME wrap base64 at 64 or 76 characters per line.
_BASE64 = re.compile(
    rf"{BASE64_PATTERN}(?:(?<=[A-Za-z0-9+/]{{60}})\r?\n[A-Za-z0-9+/]+)*+".encode()
)
_URL_SAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")
# The magic bytes of each compression format.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
    rb"|(?P<zstd>\x28\xb5\x2f\xfd)|(?P<zip>PK\x03\x04(?s:.{4}\x08\x00.{20}))"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    "zip": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
}
# Streams are read in growing chunks. On corruption, a minimum-size chunk is the only one read whose output is lost.
_LEAST_PIECE, _LARGEST_PIECE = 16, 1 << 12


class DecodedLayer(NamedTuple):
    """The decoded ``data`` of one layer, and a function to ``locate`` a span of it in the enclosing layer.

    ``spent`` counts the bytes read or discarded during decoding, for cases where the layer's size does not bound them.
    """

    data: bytes
    locate: SpanLocator
    spent: int = 0


def may_be_encoded(data: bytes) -> bool:
    """Return whether the data contains a candidate match for any decoder."""
    return any(
        pattern.search(data) for pattern in (_BASE64, _ESCAPE, _COMPRESSION_MAGIC)
    ) or any(decode_wide(data))


def _decode_escape(escape: str) -> bytes:
    if escape[0] == "&":
        return html.unescape(escape).encode()
    if escape[0] == "+":
        return b" "
    if len(escape) == 1:
        return (
            b""
            if escape in INVISIBLE_CHARS
            else unicodedata.normalize("NFKC", escape).encode()
        )
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1], escape[1]).encode()
    if len(escape) <= 4:
        return bytes.fromhex(escape[-2:])
    return chr(min(int(escape[2:].strip("{}"), 16), 0x10FFFF)).encode(errors="replace")


def unescape(data: bytes) -> Iterator[DecodedLayer]:
    """Decode one level of URL and Unicode escapes, yielding the whole input so that values stay next to their keys.

    A span that contains no escapes is reported as ``plain``, even if there are escapes around it.
    """
    decoded = bytearray()
    prefixes = bytearray()
    cursor = 0
    # A leading zero, then the start and end offsets of each escape, in the source and in the decoded output.
    src_bounds = array("q", [0])
    dst_bounds = array("q", [0])
    for match in _ESCAPE.finditer(data):
        replacement = _decode_escape(match[0].decode())
        decoded += data[cursor : match.start()] + replacement
        src_bounds.extend(match.span())
        dst_bounds.extend((len(decoded) - len(replacement), len(decoded)))
        prefixes.append(match[0][0])
        cursor = match.end()

    def to_source_span(offset: int) -> tuple[int, int]:
        segment = bisect_right(dst_bounds, offset) - 1
        src_offset = src_bounds[segment] + offset - dst_bounds[segment]
        return (
            (src_bounds[segment], src_bounds[segment + 1])
            if segment % 2
            else (src_offset, src_offset + 1)
        )

    def locate(start: int, end: int) -> tuple[int, int, str]:
        start = to_source_span(start)[0]
        end = to_source_span(end - 1)[1]
        span_prefixes = prefixes[
            (bisect_right(src_bounds, start) - 1)
            // 2 : bisect_right(src_bounds, end - 1)
            // 2
        ]
        encodings = {
            "url" if prefix in b"%+" else "unicode" for prefix in set(span_prefixes)
        }
        return start, end, "+".join(sorted(encodings)) or PLAIN

    if prefixes:
        yield DecodedLayer(bytes(decoded + data[cursor:]), locate)


def _decode_wide_run(run: re.Match, width: int) -> DecodedLayer:
    def locate(start: int, end: int) -> tuple[int, int, str]:
        return (
            run.start() + width * start,
            min(run.start() + width * end, run.end()),
            f"utf-{8 * width}",
        )

    return DecodedLayer(run[0][::width], locate)


def decode_wide(data: bytes) -> Iterator[DecodedLayer]:
    """Decode each run of ASCII stored as UTF-16 or UTF-32 in either byte order, as in encoded shell commands."""
    if b"\0" in data:
        for width, pattern in WIDE_CHAR_PATTERNS.items():
            yield from (
                _decode_wide_run(run, width)
                for run in re.finditer(pattern.encode(), data)
            )


def _decode_base64_run(run: re.Match, alignment: int) -> DecodedLayer:
    chars = bytearray()
    chars_before_line = []
    line_starts = []
    for line in re.finditer(rb"\S+", run[0]):
        chars_before_line.append(len(chars) - alignment)
        line_starts.append(run.start() + line.start())
        chars += line[0].translate(_URL_SAFE_TO_STANDARD)
    del chars[:alignment]
    if len(chars) % 4 == 1:
        chars.pop()

    def to_src(char_index: int) -> int:
        line = bisect_right(chars_before_line, char_index) - 1
        return line_starts[line] + char_index - chars_before_line[line]

    data = binascii.a2b_base64(chars + b"==")
    return DecodedLayer(
        data,
        lambda start, end: (
            to_src(8 * start // 6),
            to_src((8 * end - 1) // 6) + 1,
            "base64",
        ),
    )


def decode_base64(
    data: bytes, is_done: Callable[[tuple[int, int]], bool]
) -> Iterator[DecodedLayer]:
    """Decode each run of standard or URL-safe base64 at all four alignments, since a path or word may be joined to it.

    A run is skipped if ``is_done`` returns true for its span.
    """
    runs = (run for run in _BASE64.finditer(data) if not is_done(run.span()))
    return (
        _decode_base64_run(run, alignment) for run in runs for alignment in range(4)
    )


def _decompress_stream(
    data: bytes, magic: re.Match, limit: int, sound_until: int
) -> DecodedLayer:
    codec, output = magic.lastgroup, bytearray()
    # A zip member's header ends with the lengths of its name and extra field, both of which precede the stream.
    start = (
        magic.end() + sum(struct.unpack("<2H", magic[0][-4:]))
        if codec == "zip"
        else magic.start()
    )
    decompressor, end = _DECOMPRESSORS[codec](), start
    while (
        end < len(data) and not decompressor.eof and end - start + len(output) <= limit
    ):
        # Zstandard accepts no output limit, but a minimum-size chunk holds only a few of its 128 KB blocks.
        can_grow = codec != "zstd" and end < sound_until
        chunk = data[
            end : end
            + (
                min(end - start + _LEAST_PIECE, _LARGEST_PIECE)
                if can_grow
                else _LEAST_PIECE
            )
        ]
        try:
            output += decompressor.decompress(
                chunk, *([] if codec == "zstd" else [limit + 1 - len(output)])
            )
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            if len(chunk) > _LEAST_PIECE:
                return _decompress_stream(data, magic, limit, sound_until=end)
            break
        end += len(chunk) - len(decompressor.unused_data)
    processed_bytes = end - start + len(output)
    if codec == "zlib" and not decompressor.eof and processed_bytes <= limit:
        # The two zlib magic bytes also occur by chance, as in "x^2", so only the checksum confirms a real stream.
        output.clear()
    stream_span = magic.start(), (end if processed_bytes <= limit else len(data)), codec
    return DecodedLayer(
        bytes(output),
        lambda _start, _end: stream_span,
        spent=processed_bytes - len(output),
    )


def decompress_streams(data: bytes, limit: Callable[[], int]) -> Iterator[DecodedLayer]:
    """Decompress each stream or zip member up to any corruption. Every decoded span maps to the whole stream.

    Decompression stops once input plus output exceeds ``limit()`` bytes; the span then extends to the end of the data.
    """
    return (
        _decompress_stream(data, magic, limit(), len(data))
        for magic in _COMPRESSION_MAGIC.finditer(data)
    )
