"""Replay jobs over ``event_lines``: watermarks, late lines and the final stream results.

The final results are those of the zero-lateness streaming jobs in
:mod:`tardy.streaming.jobs`, computed as batch plans so the whole feed history
is one set of shuffles rather than thousands of micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.timefn import epoch_millis
from tardy.operators import reconcile as rec
from tardy.operators.render import top_report_lines
from tardy.plans.average_delay import average_delays
from tardy.plans.top_reasons import side_by_side, top_reasons
from tardy.operators.ranking import rankings_by_window
from tardy.sources.feed import decode_reason_lines
from tardy.sources.tables import read_table
from tardy.streaming import lateness
from tardy.streaming.reports import busiest_hours

DAY, WEEK, MONTH = "24 hours", "7 days", "30 days"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines", "line_id", "stream", "batch_no", "line")


def batch_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream's event-time watermark after each arrival batch."""
    return lateness.batch_watermarks(_lines(spark, data_dir))


def late_event_lines(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """Feed lines a zero-lateness stream drops because their window had closed."""
    return lateness.late_lines(_lines(spark, data_dir), size)


def avg_delay_stream(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """Final result of the streaming average-delay job: late lines never count."""
    return average_delays(lateness.counted_delay_events(_lines(spark, data_dir), size), size)


def avg_delay_stream_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final result of the streaming average-delay job with 30-day windows."""
    return avg_delay_stream(spark, data_dir, MONTH)


def top_reasons_stream(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """Final result of the streaming top-reasons job: late lines never count."""
    return top_reasons(lateness.counted_reason_events(_lines(spark, data_dir), size), size)


def top_reasons_stream_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final result of the streaming top-reasons job with 7-day windows."""
    return top_reasons_stream(spark, data_dir, WEEK)


def busiest_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final result of the streaming busiest-hour job: lines of closed hours never count."""
    return busiest_hours(lateness.counted_delay_events(_lines(spark, data_dir), "1 hour"))


def _as_report_file(lines: DataFrame, side: str) -> DataFrame:
    return lines.select(F.lit(0).cast("long").alias("pair_id"), F.lit(side).alias("side"),
                        F.lit("q2").alias("report"),
                        epoch_millis("window_start").alias("line_no"), "line")


def reconcile_stream_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the streaming top-reasons report against the batch report over every line."""
    lines = _lines(spark, data_dir)
    expected = top_report_lines(side_by_side(decode_reason_lines(lines)))
    streamed = top_reasons(lateness.counted_reason_events(lines, DAY), DAY)
    actual = top_report_lines(rankings_by_window(streamed))
    files = _as_report_file(expected, rec.EXPECTED).unionByName(_as_report_file(actual, rec.ACTUAL))
    found = rec.reconcile(rec.parse_report_lines(files))
    return found.select("finding", "row_key", "grp", "key", "expected_value", "actual_value")


# Reference SQL (DuckDB) for the replay queries, used by the tests.
def _decoded_all_sql() -> str:
    from tardy.plans.average_delay import DECODED_DELAY_LINES_SQL
    from tardy.plans.feed import DECODED_REASON_LINES_SQL

    return ("SELECT 'delay' AS stream, line_id, batch_no, occurred_on, boro AS label FROM ("
            + DECODED_DELAY_LINES_SQL + ") UNION ALL SELECT 'reason', line_id, batch_no, "
            "occurred_on, reason FROM (" + DECODED_REASON_LINES_SQL + ")")


BATCH_WATERMARKS_SQL = (
    "WITH v AS (" + _decoded_all_sql() + "), b AS (SELECT stream, batch_no, count(*) AS n FROM "
    "event_lines GROUP BY ALL), m AS (SELECT stream, batch_no, count(*) AS valid_lines, "
    "max(occurred_on) AS max_event_time FROM v GROUP BY ALL) SELECT b.stream, b.batch_no, "
    "coalesce(m.valid_lines, 0) AS valid_lines, m.max_event_time, max(m.max_event_time) OVER ("
    "PARTITION BY b.stream ORDER BY b.batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS watermark FROM b LEFT JOIN m USING (stream, batch_no)")

_LATE_SQL = (
    "WITH v AS (" + _decoded_all_sql() + "), w AS (SELECT stream, batch_no, max(max(occurred_on)) "
    "OVER (PARTITION BY stream ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    "AS w_prev FROM v GROUP BY stream, batch_no), x AS (SELECT v.*, time_bucket(INTERVAL '{size}', occurred_on, "
    "TIMESTAMP '1970-01-01') AS window_start, coalesce(time_bucket(INTERVAL '{size}', occurred_on, "
    "TIMESTAMP '1970-01-01') + INTERVAL '{size}' <= w.w_prev, false) AS late FROM v JOIN w "
    "USING (stream, batch_no)) ")

LATE_EVENT_LINES_SQL = _LATE_SQL.replace("{size}", "1 day") + (
    "SELECT line_id, stream, batch_no, occurred_on, window_start FROM x WHERE late")


def _stream_avg_sql(size: str) -> str:
    return _LATE_SQL.replace("{size}", size) + (
        "SELECT window_start, label AS boro, avg(d.delay_min) AS avg_delay_min, count(*) AS events "
        "FROM x JOIN (" + _delays_sql() + ") d USING (line_id) WHERE NOT late AND "
        "x.stream = 'delay' GROUP BY ALL")


def _delays_sql() -> str:
    from tardy.plans.average_delay import DECODED_DELAY_LINES_SQL

    return "SELECT line_id, delay_min FROM (" + DECODED_DELAY_LINES_SQL + ")"


AVG_DELAY_STREAM_SQL = _stream_avg_sql("1 day")
AVG_DELAY_STREAM_30_DAYS_SQL = _stream_avg_sql("30 days")


def _stream_top_sql(size: str) -> str:
    from tardy.plans.top_reasons import _ranked_lines_sql

    events = (_LATE_SQL.replace("{size}", size).rstrip() + ", ev AS (SELECT occurred_on, label AS "
              "reason FROM x WHERE NOT late AND stream = 'reason')")
    return _ranked_lines_sql(events, size)


TOP_REASONS_STREAM_SQL = _stream_top_sql("1 day")
TOP_REASONS_STREAM_WEEKLY_SQL = _stream_top_sql("7 days")


def _stream_vs_batch_sql() -> str:
    from tardy.plans.reconcile import _PARSED_SQL
    from tardy.plans.top_reasons import TOP_REASONS_FROM_LINES_SQL, render_top_lines_sql

    files = ("files AS (SELECT 0 AS pair_id, 'expected' AS side, 'q2' AS report, "
             "epoch_ms(window_start) AS line_no, line FROM (" + render_top_lines_sql(
                 TOP_REASONS_FROM_LINES_SQL) + ") UNION ALL SELECT 0, 'actual', 'q2', "
             "epoch_ms(window_start), line FROM (" + render_top_lines_sql(TOP_REASONS_STREAM_SQL)
             + ")), ")
    parsed = _PARSED_SQL.replace("FROM report_lines", "FROM files")
    return ("WITH " + files + parsed + " SELECT finding, row_key, CAST(grp AS VARCHAR) AS grp, "
            "CAST(key AS VARCHAR) AS key, CAST(expected_value AS VARCHAR) AS expected_value, "
            "CAST(actual_value AS VARCHAR) AS actual_value FROM findings")


RECONCILE_STREAM_WITH_BATCH_SQL = _stream_vs_batch_sql()
