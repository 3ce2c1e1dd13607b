"""Queries whose number spelling is free: check them by exact round trips on the shared tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tardy.operators import reconcile as rec
from tardy.plans import average_delay, cleaning, feed, replay, top_reasons
from tardy.sources import feed as codec

FOLDERS = ["sf0.01", "odd"]


def _decode(lines, stream):
    table = lines.select(F.col("key").alias("line_id"), F.lit(stream).alias("stream"),
                         F.lit(0).cast("long").alias("batch_no"), "line")
    return codec.decode_delay_lines(table) if stream == "delay" else codec.decode_reason_lines(table)


def _same(left, right):
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_lines_decode_back_to_clean_events(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    delays = feed.feed_delay_lines(spark, d).withColumnRenamed("report_id", "key")
    _same(_decode(delays, "delay").select("occurred_on", "boro", "delay_min"),
          cleaning.clean_delay_events(spark, d).select("occurred_on", "boro", "delay_min"))
    reasons = feed.feed_reason_lines(spark, d).withColumnRenamed("report_id", "key")
    clean = cleaning.clean_reason_events(spark, d).select("occurred_on", "reason")
    # Labels holding other white space cannot survive a blank-separated line.
    _same(_decode(reasons, "reason").select("occurred_on", "reason"),
          clean.filter(~F.col("reason").rlike(r"\s")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_average_lines_unpivot_to_the_typed_result(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    lines = average_delay.avg_delay_report_lines(spark, d)
    files = lines.select(F.lit(0).cast("long").alias("pair_id"), F.lit("actual").alias("side"),
                         F.lit("q1").alias("report"), F.lit(1).cast("long").alias("line_no"),
                         "line", "window_start")
    pairs = rec.report_pairs(rec.parse_report_lines(files.drop("window_start")))
    typed = average_delay.avg_delay_report(spark, d).select(
        F.date_format("window_start", "dd-MM-yyyy").alias("row_key"), F.col("boro").alias("key"),
        "avg_delay_min")
    joined = pairs.join(typed, ["row_key", "key"], "full_outer")
    bad = joined.filter(F.col("value").isNull() | F.col("avg_delay_min").isNull()
                        | (F.abs(F.col("value").cast("double") - F.col("avg_delay_min"))
                           > 1e-9 * F.abs(F.col("avg_delay_min"))))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_lines_unpivot_to_the_rankings(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    lines = top_reasons.top_reasons_report_lines(spark, d)
    files = lines.select(F.lit(0).cast("long").alias("pair_id"), F.lit("actual").alias("side"),
                         F.lit("q2").alias("report"), F.lit(1).cast("long").alias("line_no"), "line")
    pairs = rec.report_pairs(rec.parse_report_lines(files)).select(
        "row_key", F.col("grp").alias("band"), F.col("key").alias("reason"),
        F.col("value").cast("long").alias("cnt"))
    ranked = top_reasons.top_reasons_report(spark, d).select(
        F.date_format("window_start", "dd-MM-yyyy").alias("row_key"), "band", "reason", "cnt")
    _same(pairs, ranked)
    by_window = top_reasons.top_reasons_by_window(spark, d)
    assert by_window.filter((F.size("am") == 0) & (F.size("pm") == 0)).count() == 0
    lists = top_reasons.top_reasons_lists(spark, d)
    assert lists.filter((F.size("ranking") < 1) | (F.size("ranking") > 3)).count() == 0


def test_stream_reconciliation_only_touches_windows_with_late_lines(spark, data_root):
    d = f"{data_root}/sf0.01"
    found = replay.reconcile_stream_with_batch(spark, d)
    late_days = replay.late_event_lines(spark, d).filter(F.col("stream") == "reason").select(
        F.date_format("window_start", "dd-MM-yyyy").alias("row_key")).distinct()
    assert found.join(late_days, "row_key", "left_anti").count() == 0
    assert found.count() > 0
