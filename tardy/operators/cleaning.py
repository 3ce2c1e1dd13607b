"""Raw incident rows to typed events, with rejected rows routed aside.

Both cleaning modes are one projection and one filter over the scan: no
shuffle, and the same tagged frame yields the kept events and the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.delay import delay_minutes, delay_until, is_end_time_text
from tardy.functions.labels import normalize_label
from tardy.functions.timefn import parse_event_time

DELAY_MODE, REASON_MODE = "delay", "reason"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def delay_of(text: Column, event_time: Column, end_times: bool = True,
             skip_empty: bool = True) -> Column:
    """Minutes for one raw delay text.

    End-time texts are read against the event's time of day (or always fail
    with ``end_times=False``, as the original feed did).  With
    ``skip_empty=False`` null, empty and ``0`` texts count as 0 minutes.
    """
    end_value = delay_until(text, event_time) if end_times else F.lit(None).cast("double")
    minutes = F.when(is_end_time_text(text), end_value).otherwise(delay_minutes(text))
    if not skip_empty:
        minutes = F.when(_blank(text) | (text == "0"), F.lit(0.0)).otherwise(minutes)
    return minutes


def delay_reject(boro: Column, event_time: Column, text: Column, minutes: Column,
                 skip_empty: bool = True) -> Column:
    """Why the delay mode rejects a row (``boro``, ``timestamp``, ``delay``), or null."""
    empty_delay = (_blank(text) | (text == "0")) if skip_empty else F.lit(False)
    return (F.when(_blank(boro), F.lit("boro"))
             .when(event_time.isNull(), F.lit("timestamp"))
             .when(empty_delay | minutes.isNull(), F.lit("delay")))


def reason_reject(reason: Column, event_time: Column) -> Column:
    """Why the reason mode rejects a row (``reason``, ``timestamp``), or null."""
    return (F.when(_blank(reason), F.lit("reason"))
             .when(event_time.isNull(), F.lit("timestamp")))


def tag_delay_rows(raw: DataFrame, id_col: str = "report_id", end_times: bool = True,
                   skip_empty: bool = True) -> DataFrame:
    """Raw rows plus ``event_time``, ``delay_min`` and ``reject_reason``."""
    ts = parse_event_time(F.col("occurred_on"))
    tagged = raw.withColumn("event_time", ts)
    minutes = delay_of(F.col("delay_text"), F.col("event_time"), end_times, skip_empty)
    # Computing the minutes inside a one-element generator keeps later filters on them
    # above it, so the delay rules run once per row instead of once more in a pushed filter.
    tagged = tagged.select("*", F.inline_outer(F.array(F.struct(minutes.alias("delay_min")))))
    return tagged.withColumn("reject_reason", delay_reject(
        F.col("boro"), F.col("event_time"), F.col("delay_text"), F.col("delay_min"), skip_empty))


def tag_reason_rows(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``event_time`` and ``reject_reason``."""
    tagged = raw.withColumn("event_time", parse_event_time(F.col("occurred_on")))
    return tagged.withColumn("reject_reason", reason_reject(F.col("reason"), F.col("event_time")))


@dataclass(frozen=True)
class Cleaned:
    """Kept events and the rows routed aside, both from one tagged frame."""

    events: DataFrame
    rejected: DataFrame
    tagged: DataFrame


def clean_delay_events(raw: DataFrame, id_col: str = "report_id", end_times: bool = True,
                       skip_empty: bool = True) -> Cleaned:
    """Delay events ``(id, occurred_on, boro, delay_min)`` and their quarantine."""
    tagged = tag_delay_rows(raw, id_col, end_times, skip_empty)
    events = tagged.filter(F.col("reject_reason").isNull()).select(
        id_col, F.col("event_time").alias("occurred_on"),
        normalize_label(F.col("boro")).alias("boro"), "delay_min")
    rejected = tagged.filter(F.col("reject_reason").isNotNull()).select(
        F.lit(DELAY_MODE).alias("mode"), id_col, "occurred_on", "boro", "reason", "delay_text",
        "reject_reason")
    return Cleaned(events, rejected, tagged)


def clean_reason_events(raw: DataFrame, id_col: str = "report_id") -> Cleaned:
    """Reason events ``(id, occurred_on, reason)`` and their quarantine."""
    tagged = tag_reason_rows(raw)
    events = tagged.filter(F.col("reject_reason").isNull()).select(
        id_col, F.col("event_time").alias("occurred_on"),
        normalize_label(F.col("reason")).alias("reason"))
    rejected = tagged.filter(F.col("reject_reason").isNotNull()).select(
        F.lit(REASON_MODE).alias("mode"), id_col, "occurred_on", "boro", "reason", "delay_text",
        "reject_reason")
    return Cleaned(events, rejected, tagged)


def outcomes(raw: DataFrame, end_times: bool = True, skip_empty: bool = True) -> DataFrame:
    """Each raw row once per mode with its outcome (``kept`` or the reject reason).

    Both modes are decided in one projection over a single scan and then
    exploded, so quarantine and counts never read the table twice.
    """
    ts = parse_event_time(F.col("occurred_on"))
    base = raw.withColumn("event_time", ts)
    minutes = delay_of(F.col("delay_text"), F.col("event_time"), end_times, skip_empty)
    d_reason = delay_reject(F.col("boro"), F.col("event_time"), F.col("delay_text"), minutes,
                            skip_empty)
    r_reason = reason_reject(F.col("reason"), F.col("event_time"))
    per_mode = F.array(F.struct(F.lit(DELAY_MODE).alias("mode"), d_reason.alias("reject_reason")),
                       F.struct(F.lit(REASON_MODE).alias("mode"), r_reason.alias("reject_reason")))
    # inline_outer: a plain inline would get an inferred size() filter pushed below this
    # projection, evaluating the delay rules a second time.
    return base.select("*", F.inline_outer(per_mode))
