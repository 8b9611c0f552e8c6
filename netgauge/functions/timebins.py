"""Epoch-aligned time bins on integer nanoseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(c, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact on BIGINT."""
    c = F.col(c) if isinstance(c, str) else c
    return F.call_function("div", c - F.pmod(c, F.lit(divisor)), F.lit(divisor))


def window_start(c, width_ns: int) -> Column:
    """Start of the epoch-aligned half-open window ``[start, start + width)`` holding ``c``."""
    c = F.col(c) if isinstance(c, str) else c
    return c - F.pmod(c, F.lit(width_ns))
