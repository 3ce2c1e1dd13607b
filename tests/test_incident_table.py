"""The typed incident table and the delay forecast."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tardy.functions.timefn import parse_event_time
from tardy.plans import forecast


def test_forecast_is_as_good_as_the_median(spark, data_root, scratch):
    out = forecast.delay_forecast(spark, f"{data_root}/sf0.01", model_dir=f"{scratch}/model").cache()
    assert out.count() == out.select("report_id").distinct().count() >= 1000
    assert out.where("predicted_min IS NULL OR predicted_min < 0 OR predicted_min > 1e9").count() == 0
    reports = forecast.latest_versions(spark.read.parquet(f"{data_root}/sf0.01/incident_reports.parquet"))
    rows = forecast.forecast_rows(reports)
    median = rows.where(f"occurred_on < timestamp_ntz'{forecast.CUTOFF}'").agg(F.median("delay_min")).first()[0]
    errors = out.agg(F.avg(F.abs(F.col("predicted_min") - F.col("delay_min"))),
                     F.avg(F.abs(F.col("delay_min") - median))).first()
    print("forecast error", errors[0], "median", errors[1])
    assert errors[0] <= 1.05 * errors[1]
    unseen = rows.limit(5).withColumns({c: F.lit("never seen") for c in forecast.TEXT_FIELDS})
    assert PipelineModel.load(f"{scratch}/model").transform(unseen).where("predicted_min >= 0").count() == 5


def test_forecast_without_earlier_reports(spark, data_root):
    out = forecast.delay_forecast(spark, f"{data_root}/sf0.001", cutoff="1990-01-01 00:00:00")
    assert out.count() == 0 and out.columns[-1] == "predicted_min"
