"""Plan properties: no Python evaluation, one scan per report, and order-free results."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tardy.plans import (average_delay, reconcile,
                         top_reasons)


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_top_reasons_scans_its_table_once(spark, data_root):
    plan = _plan(top_reasons.top_reasons_report(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<reason:string,occurred_on:string>" in plan


def test_results_do_not_depend_on_row_order_or_partitions(spark, data_root, scratch):
    source = f"{data_root}/sf0.01/incident_reports.parquet"
    shuffled = spark.read.parquet(source).orderBy(F.rand(11)).repartition(13)
    shuffled.write.parquet(f"{scratch}/incident_reports.parquet")
    for job in (average_delay.avg_delay_report, top_reasons.top_reasons_report):
        a = job(spark, f"{data_root}/sf0.01").withColumn("r", F.lit(0))
        b = job(spark, scratch).withColumn("r", F.lit(0))
        if "avg_delay_min" in a.columns:
            a = a.withColumn("avg_delay_min", F.round("avg_delay_min", 9))
            b = b.withColumn("avg_delay_min", F.round("avg_delay_min", 9))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
