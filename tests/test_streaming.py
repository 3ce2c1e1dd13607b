"""The streaming report jobs replayed from files equal the batch replay rules."""

from __future__ import annotations

import glob

from tardy.plans.average_delay import average_delays
from tardy.streaming import lateness

# Daily windows, one area: file 4 arrives after its window closed and is dropped.
FEED = [(1, "delay", 1, "1704096000000 A 10"),   # 1 January 08:00
        (2, "delay", 2, "1704186000000 A 20"),   # 2 January 09:00
        (3, "delay", 3, "1704182400000 A 40"),   # 2 January 08:00, out of order but open
        (4, "delay", 4, "1704103200000 A 99"),   # 1 January 10:00, window closed
        (5, "delay", 5, "not a line")]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, stream string, batch_no long, line string")


def test_batch_rules_drop_the_late_line(spark):
    lines = _lines(spark, FEED)
    late = [r.line_id for r in lateness.late_lines(lines).collect()]
    assert late == [4]
    result = {str(r.window_start.date()): r.avg_delay_min
              for r in average_delays(lateness.counted_delay_events(lines)).collect()}
    assert result == {"2024-01-01": 10.0, "2024-01-02": 30.0}


def test_checkpoint_root_reads_the_session_setting(spark):
    from tardy.session import checkpoint_root

    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")
