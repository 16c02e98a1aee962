"""Parse the feed's string fields into typed values. Unparseable input becomes null and never fails a job.

Every cast is guarded by a regex. Spark's casts alone are too permissive (``NaN``, ``1.5f``, control characters), and
they reject a value by raising and catching an exception, which is much slower than a failed match. Each parser takes
a column name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Fast paths: nearly all values use these formats, which are cheaper to match and need no range check.
_PLAIN_DEGREES_PATTERN = r"\A-?\d{1,3}+\.\d++\z"
_PLAIN_EPOCH_PATTERN = r"\A[0-8]\d{15}\z"

# Epoch times may use float notation; below this limit a double represents every whole microsecond exactly.
_EPOCH_LIMIT = "9E15"


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``select`` expression so the optimizer does not inline it into every downstream filter."""
    return F.explode(F.array(expr))


def blank_to_null(name: str) -> Column:
    """Replace empty strings with null."""
    return F.expr(f"nullif({name}, '')")


def blank_to_zero(name: str) -> Column:
    """Replace empty strings and nulls with the string ``0``."""
    return F.coalesce(blank_to_null(name), F.lit("0"))


def parse_integer(name: str, data_type: str = "bigint") -> Column:
    """Parse an optional sign and ASCII digits within the range of ``data_type``, ignoring surrounding whitespace."""
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({name} AS {data_type}) END"
    )


def parse_double(name: str) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    number = f"try_cast({name} AS double)"
    return F.expr(f"""
        CASE WHEN {name} RLIKE r'{_PLAIN_DEGREES_PATTERN}'
            OR {name} RLIKE r'{_DECIMAL_PATTERN}' AND abs({number}) < double('Infinity')
        THEN {number} END
    """)


def parse_epoch_micros(name: str) -> Column:
    """Parse epoch microseconds as a timestamp. Accepts notation such as ``1.73569E+15`` and truncates fractions."""
    number = f"try_cast({name} AS double)"
    return F.expr(f"""
        timestamp_micros(CASE
            WHEN {name} RLIKE r'{_PLAIN_EPOCH_PATTERN}' THEN try_cast({name} AS bigint)
            WHEN {name} RLIKE r'{_DECIMAL_PATTERN}' AND {number} >= 0 AND {number} < {_EPOCH_LIMIT} THEN floor({number})
        END)
    """)


def parse_as(name: str, data_type: str) -> Column:
    """Parse a column as one of the feed's data types: timestamp, double, int, bigint or string."""
    if data_type == "timestamp":
        return parse_epoch_micros(name)
    if data_type == "double":
        return parse_double(name)
    if data_type == "string":
        return blank_to_null(name)
    return parse_integer(name, data_type)
