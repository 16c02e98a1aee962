"""Serialise and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import gzip
from collections.abc import Iterator
from typing import BinaryIO

_LINE_END = b"\r\n"
_COMPRESSION_LEVEL = 4


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a gzip-compressed record, omitting fields that are ``None`` and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(
        header.encode() + block + 2 * _LINE_END, _COMPRESSION_LEVEL, mtime=0
    )


def parse_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and content block. Raises on a corrupt record."""
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {version[:40]!r}")
            fields = {}
            while line := stream.readline().rstrip(_LINE_END):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            if stream.read(2 * len(_LINE_END)) != 2 * _LINE_END:
                raise ValueError(
                    f"record {fields.get('warc-record-id')} does not have its stated length"
                )
            yield fields, block
