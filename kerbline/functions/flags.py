"""Predicates on the ``at_stop`` and ``congestion`` flags of a typed ping. Values other than 0 and 1 never match."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_at_stop() -> Column:
    """Return whether the bus is at a stop."""
    return F.col("at_stop") == 1


def is_between_stops() -> Column:
    """Return whether the bus is between stops."""
    return F.col("at_stop") == 0


def is_congested() -> Column:
    """Return whether the bus reports congestion while between stops."""
    return (F.col("congestion") == 1) & is_between_stops()
