"""Small test corpora. All text is synthetic."""

import random
import re
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.lattice import SPACE_MARKER

TEXTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row node key fingerprint given computed hash spans score labels label copy block shard digest rank".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_COMMON_WORDS = "the of and to in is it on".split()

# Unigram vocabulary mapping each piece to its log probability.
PIECE_SCORES = {
    " ": -2.0,
    "a": -2.25,
    "b": -2.5,
    "c": -3.125,
    "é": -4.0,
    " a": -3.0,
    "ab": -3.75,
    "bc": -4.5,
    " ab": -5.0625,
}
PIECE_SCORES |= {"abc": -6.5, "ca": -5.375, "  ": -3.5, "aa": -4.5}


def make_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = TEXTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a repartitioned DataFrame from the rows, with an extra column for each of ``CONFLICTING_COLUMNS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    extra_cols = (f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_cols)
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random pseudo-words, mixed with stop words at a realistic frequency."""
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=2))
        )
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(generate_words(rng, count))


def plain_words(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace, independently of the library under test."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def write_unigram_model(path: Path) -> str:
    """Write ``PIECE_SCORES`` as a SentencePiece model file in protobuf wire format. Piece IDs start at 3."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal, unknown, control = 1, 2, 3
    pieces = [
        encode_piece("<unk>", 0, unknown),
        encode_piece("<s>", 0, control),
        encode_piece("</s>", 0, control),
    ]
    pieces += [
        encode_piece(text.replace(" ", SPACE_MARKER), score, normal)
        for text, score in PIECE_SCORES.items()
    ]
    keep_whitespace_spec = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    path.write_bytes(b"".join(pieces) + keep_whitespace_spec)
    return str(path)


def enumerate_segmentations(text: str) -> Iterator[list[str]]:
    """Yield every segmentation of the text into pieces from ``PIECE_SCORES``."""
    if not text:
        yield []
    for piece in filter(text.startswith, PIECE_SCORES):
        yield from (
            [piece, *rest] for rest in enumerate_segmentations(text[len(piece) :])
        )
