"""Which feed lines a zero-lateness replay drops, computed as a batch plan.

A feed is replayed in arrival-batch order.  Before batch ``b`` the stream has
seen every valid line of earlier batches, so its watermark ``W(b)`` is the
greatest event time among them.  A line of batch ``b`` whose window ends at or
before ``W(b)`` is late: its window has already been emitted.

The per-batch table has one row per stream and arrival batch, so its running
maximum is tiny whatever the number of lines.  It is stored once, counted and
broadcast into the join with the lines, so the lines are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardy.operators.joins import join_small
from tardy.operators.windows import tumble
from tardy.sources.feed import decode_feed_lines


def batch_watermarks(lines: DataFrame) -> DataFrame:
    """``stream, batch_no, valid_lines, max_event_time, watermark`` per arrival batch."""
    decoded = decode_feed_lines(lines)
    per_batch = decoded.groupBy("stream", "batch_no").agg(
        F.count_if("valid").alias("valid_lines"),
        F.max(F.when(F.col("valid"), F.col("occurred_on"))).alias("max_event_time"))
    so_far = Window.partitionBy("stream").orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_batch.withColumn("watermark", F.max("max_event_time").over(so_far))


def _prior_watermarks(lines: DataFrame) -> DataFrame:
    before = Window.partitionBy("stream").orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1)
    marks = batch_watermarks(lines)
    return marks.select("stream", "batch_no", F.max("max_event_time").over(before).alias("_w_prev"))


def with_lateness(lines: DataFrame, size: str = "24 hours") -> DataFrame:
    """Valid decoded lines with ``window_start`` and ``late``."""
    decoded = decode_feed_lines(lines).filter("valid")
    windowed = decoded.withColumn("_window", tumble("occurred_on", size))
    joined = join_small(windowed, _prior_watermarks(lines), ["stream", "batch_no"], "left")
    late = F.coalesce(F.col("_window.end") <= F.col("_w_prev"), F.lit(False))
    return joined.select("*", F.col("_window.start").alias("window_start"), late.alias("late")) \
        .drop("_window", "_w_prev")


def late_lines(lines: DataFrame, size: str = "24 hours") -> DataFrame:
    """``line_id, stream, batch_no, occurred_on, window_start`` of every late line."""
    return with_lateness(lines, size).filter("late").select(
        "line_id", "stream", "batch_no", "occurred_on", "window_start")


def counted_delay_events(lines: DataFrame, size: str = "24 hours") -> DataFrame:
    """Delay events a zero-lateness replay counts: ``occurred_on, boro, delay_min``."""
    kept = with_lateness(lines.filter(F.col("stream") == "delay"), size).filter(~F.col("late"))
    return kept.select("line_id", "batch_no", "occurred_on", F.col("label").alias("boro"),
                       "delay_min")


def counted_reason_events(lines: DataFrame, size: str = "24 hours") -> DataFrame:
    """Reason events a zero-lateness replay counts: ``occurred_on, reason``."""
    kept = with_lateness(lines.filter(F.col("stream") == "reason"), size).filter(~F.col("late"))
    return kept.select("line_id", "batch_no", "occurred_on", F.col("label").alias("reason"))
