"""Throughput logs read from files equal those read from a table."""

from __future__ import annotations

import os

import pytest

from tardy.sources import metric_logs
from tardy.sources.tables import read_table

# Log bodies made up for the test.
POLL = '[{{"id":"a.rate","value":"{0}"}},{{"id":"b","value":"x"}}]["{0},5 "]'
BODIES = ['{"name":"Sink"}' + "".join(POLL.format(i) for i in range(40)),
          POLL.format(1) + '[{"id":"a","val"]["3"]' + POLL.format(2) + "[][\"4\"]" + POLL.format(5),
          '{"id":1}' + POLL.format(1) + '[{"id":"cut","value":"7' + POLL.format(3) + '[{"id":"a"}]["9',
          "", "{}", POLL.format(8)[:-1], '["1"]["2"]' + POLL.format(3) + '[{"id":"é","value":"1"}]["7"]']


@pytest.mark.parametrize("bytes_per_task", ["64", "128m"])
def test_files_give_the_points_of_their_bodies(spark, data_root, scratch, bytes_per_task):
    table = read_table(spark, f"{data_root}/sf0.001", "metric_logs", "log_id", "body").collect()
    bodies = {r.log_id: r.body for r in table[:1]} | dict(enumerate(BODIES, 10_000_000))
    os.mkdir(f"{scratch}/logs")
    for log_id, body in bodies.items():
        with open(f"{scratch}/logs/{log_id}.log", "w", encoding="utf-8") as out:
            out.write(body)
    logs = spark.createDataFrame(list(bodies.items()), "log_id long, body string")
    want = sorted(map(tuple, metric_logs.log_points(logs).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", bytes_per_task)
    try:
        rows = metric_logs.log_file_points(spark, f"{scratch}/logs").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = sorted((int(os.path.basename(r.file)[:-4]), *r[1:]) for r in rows)
    assert found == want and len(want) > 45
