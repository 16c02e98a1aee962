"""Kerbline: delay, congestion and stop analytics over the position reports of a bus network, on Spark."""

__version__ = "0.1.0"
