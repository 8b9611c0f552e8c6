"""Rendering results into the stored result layout (epoch text times and a creation time)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.functions.parsing import ns_to_epoch_text


def created_at(clock: dt.datetime) -> F.Column:
    """The given clock as ``yyyy-MM-dd HH:mm:ss`` text; the wall clock is never read."""
    return F.lit(clock.strftime("%Y-%m-%d %H:%M:%S"))


def render_link_results(links: DataFrame, clock: dt.datetime) -> DataFrame:
    """Link throughput rows in the stored layout: type 'link', nine-decimal epoch times, a creation time."""
    return links.select(
        F.lit("link").alias("type"),
        "eth_src",
        "eth_dst",
        "ip_src",
        "ip_dst",
        ns_to_epoch_text("start_ns").alias("start_time"),
        ns_to_epoch_text("end_ns").alias("end_time"),
        F.col("total_bytes").alias("total_length"),
        F.col("bytes_per_s").alias("throughput"),
        created_at(clock).alias("create_at"),
    )
