"""The feed archive keeps every line once, through stops and merges."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tardy.sources.feed import decode_feed_lines
from tardy.sources.tables import read_table
from tardy.streaming import archive


def _lines(frame):
    return sorted((r.stream, r.line_id, r.batch_no, r.line) for r in frame.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archived_days(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    want = defaultdict(list)
    for r in decode_feed_lines(read_table(spark, data, "event_lines")).collect():
        want[r.stream, r.occurred_on.date() if r.valid else None].append(r)
    found = archive.archive_feed(spark, data).collect()
    assert {(r.stream, r.event_day): tuple(r)[2:] for r in found} == {
        key: (len(rows), sum(len(r.line) for r in rows), min(r.batch_no for r in rows),
              max(r.batch_no for r in rows), 1) for key, rows in want.items()}
    assert len(found) == len(want)


def test_files_stay_within_their_size(spark, scratch):
    # Feed lines made up for the test, all of one day.
    spark.range(40_000).selectExpr(
        "id AS line_id", "'reason' AS stream", "id AS batch_no", "concat(id, ' ', uuid()) AS line",
    ).repartition(12).write.parquet(f"{scratch}/event_lines.parquet")
    limit = 600_000
    day, = archive.archive_feed(spark, scratch, f"{scratch}/kept", limit).collect()
    sizes = [r.bytes for r in archive.current_files(spark, f"{scratch}/kept").collect()]
    assert day.lines == 40_000 and day.files == len(sizes)
    assert max(sizes) <= limit and len(sizes) <= sum(sizes) / limit / archive.FILL + 1
