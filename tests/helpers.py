"""Building capture rows for tests."""

from __future__ import annotations

from netgauge.schema import RAW_CAPTURE_FIELDS, RAW_CAPTURE_SCHEMA

BASE_SECOND = 1_700_000_000


def raw_row(**fields) -> tuple:
    return tuple(fields.get(f) for f in RAW_CAPTURE_FIELDS)


def epoch_text(ns: int) -> str:
    return f"{ns // 1_000_000_000}.{ns % 1_000_000_000:09d}"


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([raw_row(**r) for r in rows], RAW_CAPTURE_SCHEMA)


def rows_of(df, order=None) -> list[tuple]:
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=repr) if order is None else out
