"""Capture sources: the raw export (all text) and the canonical typed table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from netgauge.schema import CAPTURE_SCHEMA, NS_PER_SECOND, RAW_CAPTURE_SCHEMA

DAY_NS = 86_400 * NS_PER_SECOND


def _is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err)


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` with a declared schema; an absent path reads as no rows of that schema.

    Only a missing path is forgiven. Unreadable files and other errors propagate.
    """
    try:
        return spark.read.format(fmt).schema(schema).options(**options).load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_raw_captures(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The raw capture export with every field read as nullable text.

    ``fmt`` is any Spark source (``parquet``, ``json``, ``csv`` or a connector the
    user puts on the classpath); ``options`` pass through to it.
    """
    return read_or_empty(spark, path, RAW_CAPTURE_SCHEMA, fmt, **options)


def _utc_day(ts_ns: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=ts_ns // DAY_NS)


def read_captures(spark: SparkSession, path: str, after_ns: int | None = None, before_ns: int | None = None) -> DataFrame:
    """The canonical capture table written by the ingest job, within the open span of capture times given.

    The bounds also filter ``capture_date``, by which the table is partitioned,
    so the scan lists only the days of the span.
    """
    df = read_or_empty(spark, path, StructType([*CAPTURE_SCHEMA.fields, StructField("capture_date", DateType())]))
    if after_ns is not None:
        df = df.where((F.col("ts_ns") > after_ns) & (F.col("capture_date") >= _utc_day(after_ns)))
    if before_ns is not None:
        df = df.where((F.col("ts_ns") < before_ns) & (F.col("capture_date") <= _utc_day(before_ns)))
    return df


def stream_source_path(path: str) -> str:
    """A path a file stream source accepts: directories as they are, a single file as a glob of itself."""
    if os.path.isfile(path):
        head, name = os.path.split(path)
        return os.path.join(head, f"{name[:-1]}[{name[-1]}]")
    return path


def stream_raw_captures(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """The raw capture export as a stream of new files, in file order, all fields text."""
    reader = spark.readStream.format(fmt).schema(RAW_CAPTURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_source_path(path))
