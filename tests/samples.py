"""Small test datasets. All values, including the corrupted ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbline.schema import (
    DELAY_SERIES_SCHEMA,
    FIELDS,
    LINE_FEATURES_SCHEMA,
    RAW_PINGS_SCHEMA,
)

NEW_YEAR_EPOCH_SECONDS = 1_735_689_600
SECONDS_PER_DAY = 86_400
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_DEFAULT_RECORD = ",747,0,07470001,2025-01-01,1,RD,0,-33.49,46.48,10,747001,101,7,0"
_DEFAULT_PING = dict(zip(FIELDS, _DEFAULT_RECORD.split(","), strict=True))


def make_ping(
    seconds: float = 0, file_name: str = "pings.20250101.csv", **fields
) -> tuple:
    """Build a raw ping at ``seconds`` after the start of 2025, using defaults for unspecified fields."""
    values = (
        _DEFAULT_PING
        | {"ts": NEW_YEAR_EPOCH_SECONDS * 1_000_000 + int(seconds * 1_000_000)}
        | fields
    )
    return (
        *(None if values[name] is None else str(values[name]) for name in FIELDS),
        file_name,
    )


def make_record(seconds: float = 0, **fields) -> str:
    """Build a raw ping formatted as a line of a daily CSV file."""
    return ping_to_record(make_ping(seconds, **fields))


def ping_to_record(raw_ping: tuple) -> str:
    return ",".join(value or "" for value in raw_ping[:-1])


def make_raw_pings_df(spark: SparkSession, pings: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(list(pings), f"{RAW_PINGS_SCHEMA}, file_name string")
    )


def make_series_df(spark: SparkSession, lines: dict[int, Sequence[float]]) -> DataFrame:
    """Build a daily delay series for each line, starting on 1 December 2024."""
    points = [
        {
            "line_id": line_id,
            "service_date": date(2024, 12, 1) + timedelta(day),
            "avg_delay": float(value),
        }
        for line_id, values in lines.items()
        for day, value in enumerate(values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(points))


def format_first_seen(day: int) -> str:
    """Return 05:30 on the date ``day`` days after 1 December 2024, in the archives' ctime format."""
    return (datetime(2024, 12, 1, 5, 30) + timedelta(day)).ctime()


def write_files(folder: Path, files: dict[str, Sequence[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_csv_lines(folder: Path) -> list[str]:
    """Read the lines of all CSV files in a folder, in file name order."""
    return [
        line
        for part in sorted(folder.glob("*.csv"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def _to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def write_tables(folder: Path, pings=(), records=(), series=(), features=()) -> str:
    """Write the four input tables as Parquet. Omitted tables are written empty."""
    tables = {
        "pings": _to_arrow_table(pings, f"{RAW_PINGS_SCHEMA}, file_name string"),
        "ping_files": _to_arrow_table(
            records, "file_name string, row_no bigint, raw_text string"
        ),
        "delay_series": _to_arrow_table(series, DELAY_SERIES_SCHEMA),
        "line_features": _to_arrow_table(features, LINE_FEATURES_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


_DIRTY_COMMON_VALUES = (
    None,
    "",
    "null",
    "NULL",
    " null",
    " ",
    "n/a",
    "１",
    "1\x00",
    "NaN",
    "0x1p3",
    "1f",
    "-",
    "1_0",
)
_DIRTY_INT_VALUES = (
    "+1",
    " 1\t",
    "01",
    "1.0",
    "1e1",
    "2",
    "-1",
    "2147483647",
    "-2147483648",
    "2147483648",
)
_DIRTY_ID_VALUES = (
    *_DIRTY_INT_VALUES,
    "0747",
    "0",
    "9223372036854775807",
    "-9223372036854775808",
    "9223372036854775808",
)
_DIRTY_COORDINATE_VALUES = (
    "0",
    "-0.0",
    "999",
    "90",
    "-180",
    "1e2",
    ".5",
    "5.",
    "1e999",
    "Infinity",
    " 46.48 ",
)
_DIRTY_TEXT_VALUES = (
    "rd",
    "RD ",
    "BQ/RD",
    "ＲＤ",
    "\u00e9",
    "e\u0301",
    "\U0001f68c",
    "～",
)
_DIRTY_TEXT_VALUES += ('"RD', "a\\", "R,D", "R\nD", "R\r\n", "x" * 5000)
_DIRTY_VALUES_BY_FIELD = {
    "ts": (
        "1.73569E+15",
        "1735689600000000.7",
        " 1735689600000000",
        "0",
        "-0.5",
        "9E15",
        "8999999999999999",
    ),
    **dict.fromkeys(
        ("line_id", "vehicle_journey_id", "block_id", "vehicle_id", "stop_id"),
        _DIRTY_ID_VALUES,
    ),
    **dict.fromkeys(("direction", "congestion", "delay", "at_stop"), _DIRTY_INT_VALUES),
    **dict.fromkeys(("lon", "lat"), _DIRTY_COORDINATE_VALUES),
    **dict.fromkeys(
        ("journey_pattern_id", "timeframe", "operator"), _DIRTY_TEXT_VALUES
    ),
}
_FILE_NAMES = tuple(f"pings.2025010{day}.csv" for day in range(1, 7))
_FILE_NAMES += ("Late copy+1 [50%25].csv", "_resent", "0007", "a/b:c")


def _generate_edge_case_pings(rng: random.Random, count: int) -> list[tuple]:
    """Generate pings near midnight with 4% dirty fields. Low-cardinality lines, stops and times force many ties."""
    rows = []
    for _ in range(count):
        stop = rng.randint(1, 8)
        fields = {
            "line_id": rng.choice((747, 747, 15, 16 + stop // 4)),
            "direction": rng.randint(0, 1),
            "vehicle_journey_id": rng.randint(1, 12),
            "operator": rng.choice(("RD", "SL")),
            "congestion": rng.randint(0, 1),
            "lon": f"{-33.49 + stop**2 * 0.0001 + rng.random() * 0.0002:.6f}",
            "lat": f"{46.48 + rng.random() * 0.0002:.6f}",
            "delay": rng.randint(-9, 9),
            "vehicle_id": rng.choice((1, 2, 5_000_000_000)),
            "stop_id": stop,
            "at_stop": rng.randint(0, 1),
        }
        if fields["line_id"] == 747:
            fields["stop_id"] = stop % 3 + 1
        for name in FIELDS:
            if rng.random() < 0.04:
                fields[name] = rng.choice(
                    _DIRTY_COMMON_VALUES + _DIRTY_VALUES_BY_FIELD[name]
                )
        seconds = (
            rng.randint(0, 5) * SECONDS_PER_DAY
            + 20 * rng.randint(-70, 70)
            + rng.choice((0, 0, 0, 0.25))
        )
        rows.append(make_ping(seconds, rng.choice(_FILE_NAMES), **fields))
    duplicates = [
        (*row[:-1], rng.choice(_FILE_NAMES))
        for row in rng.choices(rows, k=count // 5) + rows[:1] * 50
    ]
    return rows + duplicates


def _generate_edge_case_records(rng: random.Random) -> list[tuple]:
    texts = [
        (row[-1], ping_to_record(row).replace("\n", " ").replace("\r", " "))
        for row in _generate_edge_case_pings(rng, 800)
    ]
    malformed = (
        "",
        "   ",
        "\t",
        ",",
        "," * 14,
        "," * 30_000,
        "#note",
        ",".join(FIELDS),
        make_record() + ",",
        make_record()[:50],
    )
    texts += [(rng.choice(_FILE_NAMES), text) for text in malformed * 2]
    rng.shuffle(texts)
    first_lines = [
        (_FILE_NAMES[0], "\ufeff" + make_record(40 * SECONDS_PER_DAY)),
        ("blank.csv", ""),
        ("untimed.csv", make_record(ts="")),
    ]
    return [
        (name, 3 * index - 5, text)
        for index, (name, text) in enumerate(first_lines + texts)
    ][::-1]


def _generate_edge_case_features(rng: random.Random) -> list[tuple]:
    """Generate line features with boundary series lengths, plus constant, linear, collinear and near-degenerate data."""
    rows = [
        (
            length,
            rng.randint(0, 50),
            rng.randint(0, 900),
            rng.gauss(0, 60),
            format_first_seen(day),
        )
        for length in (1, 2, 3, 4, 5, 8, 10, 12, 21, 22, 23, 31, 45)
        for day in rng.sample(range(50), length)
    ]
    for day in range(30):
        rows += [
            (101, day % 7, day * day % 11, 0.1, format_first_seen(day)),
            (102, 0, day, 2.5 * day, format_first_seen(day)),
            (103, day, 3 * day + 1, rng.gauss(0, 60), format_first_seen(day)),
            (
                104,
                int(day == 9),
                day,
                7.0 if day == 20 else 0.0,
                format_first_seen(day),
            ),
        ]
    timestamps = (
        None,
        "",
        "null",
        "Dec-01",
        "Sun Dec 32 05:00:00 2024",
        "Sat Feb 29 05:00:00 2025",
    )
    timestamps += (
        "sun dec  1 05:00:00 2024",
        "Sunday Dec  1 05:00:00 2024",
        "Sun Dec  1 05:00:00 24",
    )
    timestamps += (
        "Sun Dec  1 24:00:00 2024",
        "Sun Dec  1 05:00:60 2024",
        " Sun Dec  1 05:00:00 2024",
        format_first_seen(1) + "\n",
    )
    timestamps += (
        "Mon  Nov 03   23:59:59 2024",
        "Thu Feb 29 00:00:00 2024",
        'Sun, "Dec"',
        "Sun Dec  1 05:00:00 0000",
    )
    rows += [(31, 1, 2, rng.gauss(0, 60), timestamp) for timestamp in timestamps]
    rows += [
        (45, 3, 4, delay, format_first_seen(60))
        for delay in (None, float("nan"), float("inf"), float("-inf"))
    ]
    rows += [
        (None, 1, 1, 1.0, format_first_seen(0)),
        (8, None, 1, 1.0, format_first_seen(61)),
        (None,) * 5,
    ]
    rows += [
        (line_id, 0, stops, delay, first_seen)
        for line_id, _, stops, delay, first_seen in rows[100:110]
    ] + rows[110:120]
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write small tables with many ties, duplicates, nulls, extreme values and unparseable strings."""
    rng = random.Random(seed)
    features = _generate_edge_case_features(rng)
    series = [
        (line_id, delay, first_seen)
        for line_id, _, _, delay, first_seen in features
        if line_id != 5
    ]
    series += [(12, 500.0, format_first_seen(day)) for day in range(0, 50, 5)]
    return write_tables(
        folder,
        _generate_edge_case_pings(rng, 3_000),
        _generate_edge_case_records(rng),
        series,
        features,
    )
