"""Column expressions shared by batch and streaming jobs."""

from netgauge.functions.parsing import (
    decimal_text_to_int,
    decimal_text_to_long,
    epoch_text_to_ns,
    epoch_time_problem,
    iso_instant,
    ns_to_epoch_text,
)
from netgauge.functions.timebins import floor_div, window_start

__all__ = [
    "decimal_text_to_int",
    "decimal_text_to_long",
    "epoch_text_to_ns",
    "epoch_time_problem",
    "floor_div",
    "iso_instant",
    "ns_to_epoch_text",
    "window_start",
]
