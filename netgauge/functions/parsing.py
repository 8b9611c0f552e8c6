"""Text-to-type conversions for raw capture fields and result rendering.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Unreadable input becomes NULL; nothing raises on bad data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds as a plain decimal number: digits, optionally a point and up to nine decimals.
EPOCH_TEXT_PATTERN = r"^[0-9]+(\.[0-9]{1,9})?$"
# A decimal integer, optionally negative.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_text_to_ns(c) -> Column:
    """Epoch seconds as text to exact integer nanoseconds.

    The text is read as an exact decimal, so ``1772409600.5`` gives
    ``1772409600500000000`` and six or nine decimals are both exact. Values that
    are not plain decimal numbers, or whose nanoseconds overflow BIGINT, give NULL.
    """
    c = _col(c)
    exact = c.try_cast("decimal(20,9)")
    ns = (exact * F.lit(1_000_000_000)).try_cast("bigint")
    return F.when(c.rlike(EPOCH_TEXT_PATTERN), ns)


def epoch_time_problem(c) -> Column:
    """Why a raw ``time_epoch`` is unusable, or NULL when it is usable."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("time_epoch missing"))
        .when(~c.rlike(EPOCH_TEXT_PATTERN), F.lit("time_epoch is not a plain decimal number"))
        .when(epoch_text_to_ns(c).isNull(), F.lit("time_epoch beyond BIGINT nanoseconds"))
    )


def decimal_text_to_long(c) -> Column:
    """Decimal integer text to BIGINT; anything else, or overflow, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast("bigint"))


def decimal_text_to_int(c) -> Column:
    """Decimal integer text to INT; anything else, or overflow, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast("int"))


def iso_instant(c) -> Column:
    """ISO-8601 instant text (``2026-03-02T00:00:52.711Z``) to a timestamp, NULL if unreadable."""
    return _col(c).try_cast("timestamp")


def ns_to_epoch_text(c) -> Column:
    """Nanoseconds to epoch text with exactly nine decimals (``1772409600.500000000``)."""
    c = _col(c)
    whole = F.call_function("div", c - F.pmod(c, F.lit(1_000_000_000)), F.lit(1_000_000_000))
    return F.format_string("%d.%09d", whole, F.pmod(c, F.lit(1_000_000_000)))
