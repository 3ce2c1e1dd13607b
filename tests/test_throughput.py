"""Records per operator against plain Python, from tables and from log files."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tardy.operators.throughput import RECORDS_IN, RECORDS_OUT, operator_throughput
from tardy.plans import metrics
from tardy.sources import metric_logs
from tardy.sources.tables import read_table


def _expected(headers, points):
    """From ``(log, file name, name)`` and ``(log, metric_id, ts_s, seq, value)``."""
    series, found = defaultdict(list), {}
    for log, metric_id, *point in points:
        if metric_id.endswith((RECORDS_IN, RECORDS_OUT)):
            series[log, metric_id].append(tuple(point))
    for log, file_name, name in headers:
        row = found.setdefault(file_name.split(".")[0], [set(), 0, 0.0, 0.0, []])
        row[0] |= {name} - {"missing"}
        row[1] += 1
        for (of, metric_id), rows in series.items():
            if of == log:
                rows.sort()
                row[2 if metric_id.endswith(RECORDS_IN) else 3] += sum(
                    a[2] * (b[0] - a[0]) for a, b in zip(rows, rows[1:]))
                row[4] += [r[0] for r in rows]
    return {key: (min(names, key=str.encode, default="missing"), n, pytest.approx(a), pytest.approx(b),
                  max(times) - min(times) if times else None)
            for key, (names, n, a, b, times) in found.items()}


def _found(frame):
    return {r.operator: tuple(r)[1:] for r in frame.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_operators_of_logs(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    headers = [(r.log_id, r.file_name, r.name) for r in metrics.metric_log_headers(spark, data).collect()]
    points = [(r.log_id, r.metric_id, r.ts_s, r.seq, r.value) for r in metrics.metric_log_points(spark, data).collect()]
    assert _found(metrics.throughput_by_operator(spark, data)) == _expected(headers, points)


def test_rates_hold_across_buckets(spark):
    # Logs made up for the test; two points share a time.
    headers = [(1, "map.0.json", "missing"), (2, "map.1.json", "b"), (3, "map", "a"), (4, "sink.json", "missing")]
    points = [(1, f"0.{RECORDS_IN}", 10.0, 0, 2.0), (1, f"0.{RECORDS_IN}", 25.0, 1, 4.0),
              (1, f"0.{RECORDS_IN}", 25.0, 2, 8.0), (1, f"0.{RECORDS_IN}", 95.5, 3, 1.0),
              (2, f"0.{RECORDS_OUT}", 5.0, 0, 3.0), (2, f"0.{RECORDS_OUT}", 6.0, 1, 3.0), (2, "other", 900.0, 2, 3.0)]
    found = operator_throughput(
        spark.createDataFrame(headers, "log long, file_name string, name string"),
        spark.createDataFrame(points, "log long, metric_id string, ts_s double, seq int, value double"), 10.0)
    assert _found(found) == {"map": ("a", 3, 30 + 8 * 70.5, 3.0, 90.5), "sink": ("missing", 1, 0.0, 0.0, None)}
    assert _found(found) == _expected(headers, points)


def test_files_give_the_figures_of_their_table(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    rows = read_table(spark, data, "metric_logs").limit(3).collect()
    os.mkdir(f"{scratch}/logs")
    named = [(i, f"job {i % 2}.{i}.log", r.body) for i, r in enumerate(rows)] + [(9, "none.log", "[]")]
    for _, name, body in named:
        with open(f"{scratch}/logs/{name}", "w", encoding="utf-8") as out:
            out.write(body)
    table = spark.createDataFrame(named, "log_id long, file_name string, body string")
    want = operator_throughput(metric_logs.log_headers(table).withColumnRenamed("log_id", "log"),
                               metric_logs.log_points(table).withColumnRenamed("log_id", "log"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        found = _found(metrics.throughput_of_files(spark, f"{scratch}/logs"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found.keys() == {"job 0", "job 1", "none"}
    assert found == {k: (*v[:2], *map(pytest.approx, v[2:])) for k, v in _found(want).items()}
