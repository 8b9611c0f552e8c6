"""Capture streams: typing, scaled event time, watermark, de-duplication and the end-of-input marker.

A bounded replay (a backfill, or a finite test input) never advances the
watermark past its last rows, so append-mode windows and sessions would stay
open. ``signal_end_of_input`` drops one marker document, far in the future,
into the stream's control folder; it moves the watermark past everything, and
every query keeps it out of its results.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators.ingest import type_captures
from netgauge.schema import RAW_CAPTURE_FIELDS, RAW_CAPTURE_SCHEMA
from netgauge.sources.captures import stream_raw_captures

# Watermark delay: longer than any lateness in the capture feed.
DEFAULT_WATERMARK_NS = 4 * 3600 * 1_000_000_000
# The end-of-input marker: a document id no capture uses, at epoch second 9e9 (year 2255).
END_MARKER_ID = "~end-of-input~"
END_MARKER_EPOCH = "9000000000"
END_MARKER_NS = 9_000_000_000 * 1_000_000_000


def scaled_interval(ns: int) -> str:
    """Interval text for a span of ``ns`` nanoseconds on the scaled event-time axis."""
    return f"{ns // 1_000_000} seconds {ns % 1_000_000} microseconds"


def event_time(ts_ns: str = "ts_ns") -> Column:
    """Scaled event time: the nanosecond count read as microseconds."""
    return F.timestamp_micros(F.col(ts_ns))


def is_end_marker() -> Column:
    """True on the end-of-input marker document."""
    return F.col("doc_id") == F.lit(END_MARKER_ID)


def keep(df: DataFrame, condition: Column) -> DataFrame:
    """Filter that always lets the end-of-input marker through, so it still reaches the watermark."""
    return df.where(condition | is_end_marker())


def raw_capture_stream(
    spark: SparkSession, source: str, control_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw capture files as a stream, plus the marker documents of ``control_dir`` when given."""
    raw = stream_raw_captures(spark, source, max_files_per_trigger=max_files_per_trigger)
    if control_dir is None:
        return raw
    if "://" not in control_dir:
        os.makedirs(control_dir, exist_ok=True)
    control = spark.readStream.schema(RAW_CAPTURE_SCHEMA).parquet(os.path.join(control_dir, "*", "*.parquet"))
    return raw.unionByName(control)


def signal_end_of_input(spark: SparkSession, control_dir: str) -> None:
    """Write the end-of-input marker into a stream's control folder."""
    values = {f: "~" for f in RAW_CAPTURE_FIELDS}
    values.update(doc_id=END_MARKER_ID, time_epoch=END_MARKER_EPOCH, protocols=END_MARKER_ID,
                  tcp_seq="0", length="0", ospf_type="0", ingest_time="2255-01-01T00:00:00.000Z")
    row = [tuple(values[f] for f in RAW_CAPTURE_FIELDS)]
    spark.createDataFrame(row, RAW_CAPTURE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(control_dir, f"marker-{uuid.uuid4().hex}")
    )


def timed_captures(raw_stream: DataFrame, watermark_ns: int = DEFAULT_WATERMARK_NS, dedupe: bool = True) -> DataFrame:
    """Typed captures with a usable time, scaled ``event_time``, a watermark and one row per ``doc_id``.

    Copies of a document share its capture time, so de-duplicating within the
    watermark keeps state bounded: a ``doc_id`` is forgotten once the watermark
    passes its time.
    """
    typed = type_captures(raw_stream).where(F.col("ts_ns").isNotNull()).withColumn("event_time", event_time())
    typed = typed.withWatermark("event_time", scaled_interval(watermark_ns))
    return typed.dropDuplicatesWithinWatermark(["doc_id"]) if dedupe else typed
