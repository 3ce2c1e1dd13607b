"""Inputs at the edges of the text rules; all texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tardy.functions.delay import delay_minutes
from tardy.functions.numbers import plain_decimal_text
from tardy.functions.timefn import from_epoch_millis, parse_event_time
from tardy.plans import profiles


def one(spark, column, value, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(column(F.col("x"))).first()[0]


def test_trailing_line_break_is_no_event_time(spark):
    assert one(spark, parse_event_time, "2024-01-01T07:45:00.123") is not None
    assert one(spark, parse_event_time, "2024-01-01T07:45:00.123\n") is None


@pytest.mark.parametrize("mark", "/.")
def test_long_chain_of_joined_numbers_is_no_delay(spark, mark):
    assert one(spark, delay_minutes, mark.join(["5"] * 20_000)) is None


@pytest.mark.parametrize("value", [1e23, 1.2345e7, 123456789.125, -4.5e-7, 1e-300, 1.7e308, 0.5, 1e20])
def test_doubles_are_written_plainly_and_read_back(spark, value):
    text = one(spark, plain_decimal_text, value, "double")
    assert "E" not in text and float(text) == value


def test_times_after_year_9999_are_kept(spark):
    late = one(spark, lambda ms: F.date_part(F.lit("YEAR"), from_epoch_millis(ms)),
               253_402_300_800_000, "bigint")
    assert late == 10_000
    assert str(one(spark, from_epoch_millis, -1, "bigint")) == "1969-12-31 23:59:59.999000"


def test_latest_version_of_each_report_counts_once(spark):
    rows = [(1, "t", "A", "r", "5 min", "2020-01-01"), (1, "t", "A", "r", "9 min", "2020-01-02"),
            (1, "t", "A", "r", "9 min", "2020-01-02"), (2, "t", "B", "r", "1 min", None)]
    reports = spark.createDataFrame(
        rows, "report_id long, occurred_on string, boro string, reason string, delay_text string, "
              "last_updated_on string")
    found = profiles.latest_versions(reports).select("report_id", "delay_text").collect()
    assert sorted(map(tuple, found)) == [(1, "9 min"), (2, "1 min")]


def test_route_parts_add_up_to_the_area_average(spark, data_root):
    data = f"{data_root}/sf0.001"
    groups = profiles.route_delay_profile(spark, data).toPandas()
    assert (abs(groups.boro_part_min.groupby(groups.boro).sum()
                - (groups.avg_delay_min * groups.events).groupby(groups.boro).sum()
                / groups.events.groupby(groups.boro).sum()) < 1e-9).all()
    both = profiles.incident_revisions(spark, data).toPandas()
    assert (both.latest_events <= both.events).all() and both.latest_events.sum() > 0
