"""Metric series operators against the worked example and a brute-force replay."""

from __future__ import annotations

import random

from tardy.operators import series as ops
from tardy.sources import metric_logs as logs

SERIES = ["source", "metric_id"]
ORDER = ["ts_s", "poll_id"]
EXAMPLE = [(100.0, 0.0), (101.0, 0.0), (102.0, 5.0), (103.0, 5.0), (104.0, 8.0), (105.0, 8.0)]


def _points(spark, pts, source="s", metric="m"):
    return spark.createDataFrame([(source, metric, i, t, v) for i, (t, v) in enumerate(pts)],
                                 "source string, metric_id string, poll_id long, ts_s double, value double")


def test_worked_example(spark):
    df = _points(spark, EXAMPLE)
    kept = sorted((r.ts_s, r.value) for r in ops.change_points(df, SERIES, ORDER).collect())
    assert kept == [(100.0, 0.0), (102.0, 5.0), (104.0, 8.0)]
    last = ops.change_points(df, SERIES, ORDER, keep_last=True)
    assert sorted((r.ts_s, r.value) for r in last.collect()) == [
        (100.0, 0.0), (102.0, 5.0), (104.0, 8.0), (105.0, 8.0)]
    rebased = ops.rebased_change_points(df, SERIES, ORDER)
    assert sorted((r.t, r.value) for r in rebased.collect()) == [(0.0, 0.0), (2.0, 5.0), (4.0, 8.0), (5.0, 8.0)]
    extended = ops.rebased_change_points(df, SERIES, ORDER, duration=10.0)
    assert sorted((r.t, r.value) for r in extended.collect()) == [
        (0.0, 0.0), (2.0, 5.0), (4.0, 8.0), (5.0, 8.0), (10.0, 8.0)]
    trimmed = ops.trim_leading_zeros(df, SERIES, ORDER)
    assert sorted(r.ts_s for r in trimmed.collect()) == [102.0, 103.0, 104.0, 105.0]
    mean = ops.series_mean(df, SERIES).first()
    assert mean.points == 6 and abs(mean.mean - 26 / 6) < 1e-12


def test_change_points_across_many_buckets_match_brute_force(spark):
    rng = random.Random(7)
    pts, t = [], 0.0
    for _ in range(400):
        t += rng.choice([0.5, 3.0, 700.0, 5000.0])
        pts.append((t, float(rng.choice([0, 0, 1, 2]))))
    expected = [p for i, p in enumerate(pts) if i == 0 or p[1] != pts[i - 1][1]]
    got = ops.change_points(_points(spark, pts), SERIES, ORDER, bucket_seconds=600.0)
    assert sorted((r.ts_s, r.value) for r in got.collect()) == expected


def test_id_repeated_in_the_last_poll_gives_one_last_point(spark):
    samples = [("a", "1"), ("a", "1")]
    polls = spark.createDataFrame([(1, None, "10", samples), (2, None, "20", samples)],
                                  "poll_id long, source string, polled_at string, "
                                  "samples array<struct<id:string,value:string>>")
    order = [*ORDER, "sample_no"]
    kept = ops.change_points(logs.poll_points(polls), SERIES, order, keep_last=True, bucket_seconds=5)
    assert sorted((r.ts_s, r.poll_id, r.sample_no) for r in kept.collect()) == [(10.0, 1, 0), (20.0, 2, 1)]


def test_extending_a_series_takes_few_shuffles(spark, data_root):
    from tardy.plans import metrics

    df = metrics.extend_series(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("- Exchange ") <= 4, plan


def test_log_parsing_keeps_complete_samples(spark):
    body = ('{"name":"src"}[]["99,0"][{"id":"out","value":"0.0"}]["100,0"]'
            '[{"id":"out","value":"0.0"}]["101.0"]')
    # Made-up logs for the test: one clean, one without header and with a truncated sample.
    broken = ('[{"id":"a","value":"1"}][" 5,5 "][{"id":"a","val[" 6 "]'
              '[{"id":"a","value":"n/a"},{"id":"b","value":"2"}][" 7 "]')
    df = spark.createDataFrame([(1, "x.json", body), (2, "y.json", broken)],
                               "log_id long, file_name string, body string")
    names = {r.log_id: r.name for r in logs.log_headers(df).collect()}
    assert names == {1: "src", 2: "missing"}
    got = sorted((r.log_id, r.seq, r.metric_id, r.ts_s, r.value) for r in logs.log_points(df).collect())
    assert got == [(1, 1, "out", 100.0, 0.0), (1, 2, "out", 101.0, 0.0),
                   (2, 0, "a", 5.5, 1.0), (2, 1, "b", 7.0, 2.0)]
