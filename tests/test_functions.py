"""Column expressions on hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tardy.functions.delay import delay_minutes, delay_until
from tardy.functions.labels import normalize_label
from tardy.functions.timefn import (day_label, epoch_millis, format_ts, from_epoch_millis,
                                    parse_event_time)
from tardy.operators.cleaning import delay_of

MINUTES = [
    ("30", 30.0), ("15 MINS", 15.0), ("est 20 min", 20.0), ("10-15 min", 12.5), ("0-15 Min", 7.5),
    ("16-30 Min", 23.0), ("31-45 Min", 38.0), ("46-60 Min", 53.0), ("15 / 20", 17.5),
    ("1 hour", 60.0), ("1 HR 30 min", 90.0), ("1.5 hrs", 90.0), ("1/2 hour", 30.0),
    ("45min-1hr", 52.5), ("15/20 min", 0.75), ("1 1/2 hr", 15.5), ("1-2 hours", 60.5),
    ("1:30", 31.0), ("20 min heavy traffic", 1200.0), (".5 hr", 300.0), ("-10", 10.0),
    ("unknown", 0.0), ("00", 0.0), ("0 min", 0.0), ("", 0.0), ("0", 0.0),
    ("1/0", None), ("1.2.3", None), ("1.5/2", None), ("1/2/3", None), ("٣٠ min", 0.0),
]

END_TIMES = [("est 8:30am", 45.0), ("EST 12:15PM", 270.0), ("est 7:30am", 1425.0),
             ("est 8:30 am", None), ("estimated 8:30am", None)]


def test_delay_minutes_vectors(spark):
    df = spark.createDataFrame(MINUTES, "text string, expected double")
    got = df.select("text", "expected", delay_minutes(F.col("text")).alias("got")).collect()
    for row in got:
        assert row.got == pytest.approx(row.expected) if row.expected is not None else row.got is None, row


def test_delay_until_vectors(spark):
    df = spark.createDataFrame(END_TIMES, "text string, expected double")
    event = F.lit("2024-01-01 07:45:00").cast("timestamp_ntz")
    got = df.select("text", "expected", delay_of(F.col("text"), event).alias("got")).collect()
    for row in got:
        assert row.got == row.expected, row
    without = df.select(delay_of(F.col("text"), event, end_times=False).alias("v")).collect()
    assert all(r.v is None for r in without)


def test_delay_until_rounds_down_to_whole_seconds(spark):
    df = spark.createDataFrame([("est 8:30am",)], "text string")
    event = F.lit("2024-01-01 07:44:59.500").cast("timestamp_ntz")
    assert df.select(delay_until(F.col("text"), event)).first()[0] == 45.0


def test_parse_event_time_shapes(spark):
    rows = [("2024-01-01T07:45:00.123456", dt.datetime(2024, 1, 1, 7, 45, 0, 123000)),
            ("2024-01-01T07:45:00.9", dt.datetime(2024, 1, 1, 7, 45, 0, 900000)),
            ("2024-01-01T07:45:00", None), ("2024-01-01 07:45:00.000", None),
            ("2024-02-31T07:45:00.000", None), ("N/A", None), ("", None), (None, None),
            ("2024-01-01T07:45:00.1234567", None), (" 2024-01-01T07:45:00.000", None),
            ("2016-03-13T02:30:00.000", dt.datetime(2016, 3, 13, 2, 30))]
    df = spark.createDataFrame(rows, "text string, expected timestamp_ntz")
    for row in df.select("expected", parse_event_time("text").alias("got")).collect():
        assert row.got == row.expected


def test_epoch_round_trip_is_zone_free(spark):
    df = spark.createDataFrame([(1457836200123,), (-315619199999,), (0,)], "ms long")
    out = df.select("ms", epoch_millis(from_epoch_millis("ms")).alias("back"),
                    day_label(from_epoch_millis("ms")).alias("label")).collect()
    assert [r.back for r in out] == [r.ms for r in out]
    assert out[0].label == "13-03-2016"
    stamp = df.select(format_ts(from_epoch_millis("ms"), day=False).alias("s")).first().s
    assert stamp == "13-03-2016 02:30:00"


def test_normalize_label_keeps_everything_but_spaces(spark):
    df = spark.createDataFrame([("Eastgate ",), (" Won`t  Start",), ("VALE ÑORTE\t",)], "s string")
    got = [r[0] for r in df.select(normalize_label("s")).collect()]
    assert got == ["Eastgate_", "_Won`t__Start", "VALE_ÑORTE\t"]


def test_plain_decimal_text_reads_back_exactly(spark):
    from tardy.functions.numbers import plain_decimal_text

    values = [12.5, 60.0, 0.7333333492279053, 1.2345678901234567e7, 9.87654321e15, 1e-5,
              1.2345678901234567e-4, 0.0, 123456789.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", plain_decimal_text("x").alias("s")).collect():
        assert "E" not in row.s and float(row.s) == row.x, row
