"""Field predicates, time ranges and bounded ordered reads over captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_all_of(df: DataFrame, **fields) -> DataFrame:
    """Rows where every named field equals its value; a NULL field never matches."""
    cond = F.lit(True)
    for name, value in fields.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_none_of(df: DataFrame, **fields) -> DataFrame:
    """Rows where no named field equals its value; rows lacking the field (NULL) stay."""
    cond = F.lit(True)
    for name, value in fields.items():
        cond = cond & ~F.col(name).eqNullSafe(F.lit(value))
    return df.where(cond)


def filter_open_span(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start < column < end``, both ends open; NULL never matches."""
    return df.where((F.col(column) > F.lit(start)) & (F.col(column) < F.lit(end)))


def filter_after(df: DataFrame, column: str, instant) -> DataFrame:
    """Rows whose ``column`` is strictly later than ``instant``; NULL never matches."""
    return df.where(F.col(column) > F.lit(instant))


def project_fields(df: DataFrame, *fields: str) -> DataFrame:
    """The named fields of each row."""
    return df.select(*fields)


def first_n(df: DataFrame, n: int, order: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (which must make rows unique), ranked from 1.

    A top-k: each task keeps its own best ``n`` rows, and only those are merged.
    """
    top = df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
    w = Window.orderBy(*[F.col(c).asc() for c in order])
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def latest_row(df: DataFrame, order_by: str) -> DataFrame:
    """The row with the largest ``order_by``; no row when ``df`` is empty."""
    return df.orderBy(F.col(order_by).desc()).limit(1)


def sort_documents(df: DataFrame, *cols: str) -> DataFrame:
    """Rows in ascending order of ``cols`` (a total sort, range-partitioned by Spark)."""
    return df.orderBy(*[F.col(c).asc() for c in cols])
