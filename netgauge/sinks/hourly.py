"""Tables kept as one piece per hour, for streams that revise recent hours at every trigger.

A trigger writes new files for the hours it revises and one small record that
names the current piece of every hour. The next trigger reads that record and
only the hours it needs. Nothing is overwritten or deleted: a trigger that
failed half-way leaves files no record names, and a replayed one finds its own
record and has nothing left to do.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.sinks.tables import Target, append, read_target

_RECORD = "result string, hours array<struct<hour_ns:long,piece:string,reach_ns:long>>"


@dataclass(frozen=True)
class Piece:
    """One hour's current piece, and the latest time that its rows reach (it may lie in a later hour)."""

    name: str
    reach_ns: int


class HourlyTables:
    """Several tables under one folder that share a record of their current pieces."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def record(self, batch_id: int) -> dict[int, Piece] | None:
        """The pieces current after a trigger, by hour; None if it has not finished."""
        stored = read_target(self.spark, Target(self._record_path(batch_id)))
        row = stored.first() if stored is not None else None
        return None if row is None else {h.hour_ns: Piece(h.piece, h.reach_ns) for h in row.hours}

    def finish(self, batch_id: int, pieces: dict[int, Piece], result: DataFrame) -> None:
        """Store a trigger's ``result`` and make ``pieces`` current.

        The record is one row in one file, so that it is there whole or not at all.
        """
        name = self.new_piece(batch_id)
        result.write.parquet(os.path.join(self.root, "results", name))
        rows = [(name, [(hour, piece.name, piece.reach_ns) for hour, piece in sorted(pieces.items())])]
        append(self.spark.createDataFrame(rows, _RECORD).coalesce(1), Target(self._record_path(batch_id)))

    def new_piece(self, batch_id: int) -> str:
        """A name for the pieces that one attempt of a trigger writes."""
        return f"{batch_id}-{uuid.uuid4().hex[:12]}"

    def write(self, table: str, piece: str, df: DataFrame) -> DataFrame:
        """Write ``df``, which carries ``hour_ns``, as a table's new pieces, and read them back."""
        path = os.path.join(self.root, table, f"piece={piece}")
        df.write.partitionBy("hour_ns").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, table: str, schema: str, pieces: dict[int, Piece]) -> DataFrame:
        """A table's rows (``schema`` without ``hour_ns``) in the given hours."""
        hours: dict[str, list[int]] = {}
        for hour, piece in pieces.items():
            hours.setdefault(piece.name, []).append(hour)
        if not hours:
            return self.spark.createDataFrame([], schema + ", hour_ns long")
        folder = os.path.join(self.root, table)
        reader = self.spark.read.schema(schema + ", piece string, hour_ns long").option("basePath", folder)
        df = reader.parquet(*[os.path.join(folder, f"piece={name}") for name in hours])
        current = [(F.col("piece") == name) & F.col("hour_ns").isin(part) for name, part in hours.items()]
        while len(current) > 1:  # a balanced tree of conditions, however many hours there are
            current = [a | b for a, b in zip(current[::2], current[1::2])] + current[len(current) // 2 * 2 :]
        return df.where(current[0]).drop("piece")

    def result(self, batch_id: int | None = None) -> DataFrame | None:
        """The result of a finished trigger, by default of the latest; None if there is none."""
        path = os.path.join(self.root, "records") if batch_id is None else self._record_path(batch_id)
        records = read_target(self.spark, Target(path))
        if records is None:
            return None
        last = F.max_by("result", "batch_id") if batch_id is None else F.max("result")
        return self.spark.read.parquet(os.path.join(self.root, "results", records.agg(last).first()[0]))

    def _record_path(self, batch_id: int) -> str:
        return os.path.join(self.root, "records", f"batch_id={batch_id}")
