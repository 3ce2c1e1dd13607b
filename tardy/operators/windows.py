"""Tumbling event-time windows and the aggregates computed over them.

Windows are half-open ``[start, start + size)`` and aligned to 1970-01-01 00:00
wall-clock time (or to a chosen origin).  On ``TIMESTAMP_NTZ`` Spark's
``window`` works on the wall-clock value, so no time zone is involved.  The
aggregates are partial on the map side, so only one small row per (task,
window, key) crosses the shuffle, however skewed the keys are.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(size: str) -> int:
    """Seconds in a duration such as ``"24 hours"`` or ``"7 days"``."""
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*", size.lower())
    if not m:
        raise ValueError(f"unsupported window size: {size!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def origin_offset(origin: str | _dt.datetime, size: str) -> int:
    """Offset in seconds of a window grid that passes through ``origin``."""
    if isinstance(origin, str):
        origin = _dt.datetime.fromisoformat(origin)
    epoch = _dt.datetime(1970, 1, 1)
    seconds = int((origin - epoch).total_seconds())
    return seconds % duration_seconds(size)


def tumble(ts: str, size: str, origin: str | _dt.datetime | None = None) -> Column:
    """Tumbling window struct ``(start, end)`` of ``ts``."""
    if origin is None:
        return F.window(ts, size)
    offset = origin_offset(origin, size)
    return F.window(ts, size, startTime=f"{offset} seconds")


def windowed_avg(events: DataFrame, ts: str, key: str, value: str, size: str,
                 origin: str | None = None, value_type: str | None = None) -> DataFrame:
    """``window_start, key, avg_<value>, events``: mean and count per key and window.

    ``value_type="float"`` narrows each value to 32 bits before summing in 64.
    """
    v = F.col(value)
    if value_type:
        v = v.cast(value_type).cast("double")
    return (events.groupBy(tumble(ts, size, origin).alias("window"), key)
            .agg(F.avg(v).alias(f"avg_{value}"), F.count(F.lit(1)).alias("events"))
            .select(F.col("window.start").alias("window_start"), key, f"avg_{value}", "events"))


def windowed_count(events: DataFrame, ts: str, keys: list[str], size: str,
                   origin: str | None = None) -> DataFrame:
    """``window_start, *keys, cnt``: number of events per keys and window."""
    return (events.groupBy(tumble(ts, size, origin).alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("window.start").alias("window_start"), *keys, "cnt"))


def gather_window(results: DataFrame, key: str, value: str, by: str = "window_start",
                  name: str = "pairs") -> DataFrame:
    """Fold a window's keyed results into one row: ``by, pairs`` sorted by key.

    Each window contributes one entry per distinct key, so the gathered array
    grows with the number of labels, never with the number of events.
    """
    return (results.groupBy(by)
            .agg(F.array_sort(F.collect_list(F.struct(key, value))).alias(name)))
