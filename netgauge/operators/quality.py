"""Data-quality reports over the raw capture export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.functions.parsing import (
    decimal_text_to_int,
    decimal_text_to_long,
    epoch_text_to_ns,
    iso_instant,
)
from netgauge.functions.timebins import floor_div, window_start
from netgauge.schema import NS_PER_SECOND, RAW_CAPTURE_FIELDS

# Raw fields that have a type, and the reader that turns unreadable text into NULL.
TYPED_FIELD_READERS = {
    "time_epoch": epoch_text_to_ns,
    "tcp_seq": decimal_text_to_long,
    "length": decimal_text_to_long,
    "ospf_type": decimal_text_to_int,
    "ingest_time": iso_instant,
}


def duplicate_document_report(raw: DataFrame) -> DataFrame:
    """Documents present more than once, and whether all copies are equal (NULL equal to NULL).

    One aggregation per ``doc_id``: the copies agree exactly when the smallest
    and largest whole row are equal, so no copy list is ever collected.
    """
    row = F.struct(*RAW_CAPTURE_FIELDS)
    agg = raw.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(F.col("copies") > 1).select(
        "doc_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def capture_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw field: rows, missing (NULL) values and values the typing cannot read.

    One pass of conditional counts, then one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in RAW_CAPTURE_FIELDS:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"{f}__missing"))
        reader = TYPED_FIELD_READERS.get(f)
        bad = (F.col(f).isNotNull() & reader(f).isNull()) if reader else F.lit(False)
        aggs.append(F.count_if(bad).alias(f"{f}__unreadable"))
    wide = raw.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f"{f}__missing").alias("missing"), F.col(f"{f}__unreadable").alias("unreadable"))
          for f in RAW_CAPTURE_FIELDS]
    )
    return wide.select("rows", F.explode(entries).alias("_e")).select(
        F.col("_e.field").alias("field"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("_e.missing").cast("bigint").alias("missing"),
        F.col("_e.unreadable").cast("bigint").alias("unreadable"),
    )


def ingest_lag_profile(captures: DataFrame, late_after_ms: int = 300_000) -> DataFrame:
    """Per capture hour: captures, late ones (over ``late_after_ms``), early ones (negative lag) and the worst lag."""
    c = captures.where(F.col("ts_ns").isNotNull() & F.col("ingest_ts").isNotNull())
    lag_ns = F.unix_micros("ingest_ts") * F.lit(1000) - F.col("ts_ns")
    c = c.select(window_start("ts_ns", 3600 * NS_PER_SECOND).alias("hour_start_ns"), floor_div(lag_ns, 1_000_000).alias("lag_ms"))
    return c.groupBy("hour_start_ns").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("lag_ms") > late_after_ms).alias("late"),
        F.count_if(F.col("lag_ms") < 0).alias("early"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
