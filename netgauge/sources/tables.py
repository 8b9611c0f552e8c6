"""Readers for the flow catalog, the stored delay and jitter series and keyed writes.

Each takes a path and a format. ``fmt="jdbc"`` reads a database table through
Spark's JDBC source; pass ``url``, ``dbtable`` and, for large tables,
``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` as options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.functions.parsing import decimal_text_to_long


# Local date-time text as the stored tables write it: yyyy-MM-dd HH:mm:ss.
LOCAL_DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def read_table(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Any stored table: Parquet (the default) or another Spark source, e.g. ``jdbc``."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path is not None else reader.load()


def read_flows(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The monitored flows: ``flow_id, ip_src, ip_dst, src_mac, dst_mac``."""
    return read_table(spark, path, fmt, **options).select("flow_id", "ip_src", "ip_dst", "src_mac", "dst_mac")


def read_stored_delays(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The stored delay series as stored (``star_port`` and ``end_port`` hold the flow's IPs)."""
    return read_table(spark, path, fmt, **options)


def typed_stored_delays(stored: DataFrame) -> DataFrame:
    """The stored delay series with proper types, ready as input to other metrics.

    ``tcp_seq`` text becomes BIGINT (NULL if unreadable); ``create_at`` is the
    writer's local wall-clock time, so it becomes a TIMESTAMP_NTZ and is never
    shifted to UTC. Zero, negative and repeated delays are kept as stored.
    """
    return stored.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("star_port").alias("ip_src"),
        F.col("end_port").alias("ip_dst"),
        F.col("ip_id"),
        decimal_text_to_long("tcp_seq").alias("tcp_seq"),
        F.col("delay").cast("bigint").alias("delay_ns"),
        local_datetime("create_at").alias("create_at"),
    )


def local_datetime(c: str) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a TIMESTAMP_NTZ, built from its own fields (no time zone involved).

    Text of another shape or an impossible date gives NULL.
    """
    part = [F.regexp_extract(F.col(c), LOCAL_DATETIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.when(F.col(c).rlike(LOCAL_DATETIME_PATTERN), F.call_function("try_make_timestamp_ntz", *part))


def read_stored_jitter(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The stored jitter table: ``id, jitter, handle_id, create_at``."""
    return read_table(spark, path, fmt, **options)


def read_keyed_writes(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Keyed document writes: ``write_id, batch_no, name, sex, age``."""
    return read_table(spark, path, fmt, **options)


def scan_documents(spark: SparkSession, path: str, where: str | None = None, fmt: str = "json", **options) -> DataFrame:
    """Documents read with an inferred schema, optionally filtered by a SQL predicate.

    Filters on plain columns reach the source where it supports pushdown.
    """
    df = spark.read.format(fmt).options(**options).load(path)
    return df.where(where) if where else df
