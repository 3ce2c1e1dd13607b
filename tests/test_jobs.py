"""The writing jobs produce their files (lines, tables, JSON) in a new output folder."""

from __future__ import annotations

import glob
import json

from tardy.plans import average_delay, feed, metrics, reconcile, top_reasons


def test_report_jobs_write_lines_and_quarantine(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    average_delay.run_avg_delay_report(spark, data, f"{scratch}/q1")
    top_reasons.run_top_reasons_report(spark, data, f"{scratch}/q2")
    q1 = [r.value for r in spark.read.text(f"{scratch}/q1/lines").collect()]
    assert q1 == [r.line for r in average_delay.avg_delay_report_lines(spark, data)
                  .orderBy("window_start").collect()]
    assert spark.read.parquet(f"{scratch}/q1/rejected").count() > 0
    q2 = spark.read.text(f"{scratch}/q2/lines").count()
    assert q2 == top_reasons.top_reasons_report_lines(spark, data).count()


def test_reconcile_and_export_jobs_write_tables(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    reconcile.run_reconcile(spark, data, f"{scratch}/rec")
    assert (spark.read.parquet(f"{scratch}/rec/summary").count()
            == spark.read.parquet(f"{data}/report_lines.parquet").select("pair_id").distinct().count())
    metrics.run_throughput_series_export(spark, data, f"{scratch}/series")
    files = glob.glob(f"{scratch}/series/metric_id=*/*.json")
    assert files
    record = json.loads(open(files[0], encoding="utf-8").readline())
    assert {"log_id", "name", "mean", "points"} <= set(record)


def test_feed_job_writes_lines_in_event_order(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    feed.run_feed_lines(spark, data, f"{scratch}/feed")
    for stream, query in (("delay", feed.feed_delay_lines), ("reason", feed.feed_reason_lines)):
        lines = [r.value for r in spark.read.text(f"{scratch}/feed/{stream}").collect()]
        times = [int(line.split(" ")[0]) for line in lines]
        assert times == sorted(times) and sorted(lines) == sorted(
            r.line for r in query(spark, data).collect())
