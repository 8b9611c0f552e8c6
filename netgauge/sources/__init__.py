"""Readers for captures and the stored metric tables."""

from netgauge.sources.captures import read_raw_captures, read_captures, stream_raw_captures
from netgauge.sources.tables import read_table, read_flows, read_stored_delays, read_stored_jitter, read_keyed_writes

__all__ = [
    "read_raw_captures",
    "read_captures",
    "stream_raw_captures",
    "read_table",
    "read_flows",
    "read_stored_delays",
    "read_stored_jitter",
    "read_keyed_writes",
]
