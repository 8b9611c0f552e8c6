"""Loading corpus tables and keeping intermediate results in the session's shared folder."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import netgauge
from netgauge.session import new_work_dir

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId not in _SHIPPED:
        folder = os.path.dirname(os.path.abspath(netgauge.__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="netgauge-package-"), "netgauge")
        sc.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(folder), os.path.basename(folder)))
        _SHIPPED.add(sc.applicationId)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand rows to Python in Arrow batches of about ``size`` while the block runs.

    By default a batch holds 10,000 rows, however long their texts are, and both
    the executor and its Python workers keep whole batches in memory.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later branches read the stored rows, so a lost executor costs a re-read and
    partition-dependent columns keep the values they were written with.
    """
    path = os.path.join(new_work_dir(df.sparkSession, purpose), "rows")
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_key(text: str = "text") -> Column:
    """A 64-bit hash of a text column. With doc_id it finds a document again in another read of its table."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
