"""Typing and cleaning of raw capture documents.

The raw export holds every field as text, repeats about one document in a
hundred and carries junk times. ``typed_captures`` gives every field its type
(unreadable values become NULL) and keeps one row per ``doc_id``;
``canonical_captures`` keeps the rows with a usable capture time and
``quarantined_captures`` the others, with the reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.functions.parsing import (
    decimal_text_to_int,
    decimal_text_to_long,
    epoch_text_to_ns,
    epoch_time_problem,
    iso_instant,
)
from netgauge.functions.timebins import floor_div
from netgauge.schema import CAPTURE_COLUMNS, RAW_CAPTURE_FIELDS


def type_captures(raw: DataFrame) -> DataFrame:
    """One typed row per raw row (no de-duplication); works on batch and stream alike."""
    return raw.select(
        F.col("doc_id"),
        epoch_text_to_ns("time_epoch").alias("ts_ns"),
        F.col("protocols"),
        F.lower("eth_src").alias("eth_src"),
        F.lower("eth_dst").alias("eth_dst"),
        F.coalesce(F.col("ip_src"), F.col("src_ip")).alias("ip_src"),
        F.col("ip_dst"),
        F.col("ip_id"),
        decimal_text_to_long("tcp_seq").alias("tcp_seq"),
        decimal_text_to_long("length").alias("length"),
        decimal_text_to_int("ospf_type").alias("ospf_type"),
        iso_instant("ingest_time").alias("ingest_ts"),
        F.col("protocol_type"),
    )


def typed_captures(
    raw: DataFrame,
    stacks: Sequence[str] | None = None,
    select: Callable[[DataFrame], DataFrame] | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Typed captures, one row per ``doc_id``, including rows whose time is unusable (``ts_ns`` NULL).

    Repeated documents are copies, so any one of them stands for the document.
    The de-duplication is one hash-partitioned aggregation on ``doc_id`` with a
    map-side pre-aggregation; Catalyst prunes it to the columns a query uses.
    ``stacks`` keeps only those exact protocol stacks, filtered before the
    de-duplication: copies are equal, so the same documents remain and the
    shuffle carries only the rows the metric reads. ``select`` filters the typed
    rows there as well. ``repeats`` leaves repeated documents in, for results
    that they cannot change: minima, maxima and distinct values.
    """
    if stacks is not None:
        raw = raw.where(F.col("protocols").isin(*stacks))
    if select is not None:
        typed = select(type_captures(raw))
        return typed if repeats else typed.dropDuplicates(["doc_id"])
    return type_captures(raw if repeats else raw.dropDuplicates(["doc_id"]))


def canonical_captures(
    raw: DataFrame,
    stacks: Sequence[str] | None = None,
    select: Callable[[DataFrame], DataFrame] | None = None,
    repeats: bool = False,
) -> DataFrame:
    """The canonical capture table: typed, one row per ``doc_id``, usable capture time only."""
    return typed_captures(raw, stacks, select, repeats).where(F.col("ts_ns").isNotNull())


def quarantined_captures(raw: DataFrame) -> DataFrame:
    """Raw documents whose time is unusable, once per ``doc_id``, with all raw fields and a reason."""
    reason = epoch_time_problem("time_epoch")
    # Copies are equal, so only the few unusable rows have to be de-duplicated.
    return raw.select(*RAW_CAPTURE_FIELDS, reason.alias("reason")).where(F.col("reason").isNotNull()).dropDuplicates(["doc_id"])


def with_capture_date(captures: DataFrame) -> DataFrame:
    """Add the UTC capture date used to partition the canonical table (independent of the session time zone)."""
    return captures.withColumn("capture_date", F.date_from_unix_date(floor_div("ts_ns", 86_400 * 1_000_000_000).cast("int")))


def storable_captures(raw: DataFrame) -> DataFrame:
    """Typed captures with a usable time and their ``capture_date``, copies included but in one partition.

    Copies share their capture date, so an insert keyed by ``(capture_date, doc_id)``
    keeps one of each document without another shuffle. Few rows are copies;
    shuffling them all first spares sorting the input before the shuffle too.
    """
    return with_capture_date(capture_columns(type_captures(raw).where(F.col("ts_ns").isNotNull()))).repartition("doc_id")


def capture_columns(df: DataFrame) -> DataFrame:
    """Project to the canonical capture columns in their canonical order."""
    return df.select(*CAPTURE_COLUMNS)
