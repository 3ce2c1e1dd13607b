"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from tardy.functions.delay import delay_minutes, delay_until, is_end_time_text
from tardy.functions.labels import normalize_label
from tardy.functions.numbers import decimal_text, parse_decimal
from tardy.functions.timefn import (day_label, epoch_millis, floor_to_day, from_epoch_millis,
                                    parse_event_time, time_of_day_ms)

__all__ = [
    "delay_minutes", "delay_until", "is_end_time_text", "normalize_label", "decimal_text",
    "parse_decimal", "day_label", "epoch_millis", "floor_to_day", "from_epoch_millis",
    "parse_event_time", "time_of_day_ms",
]
