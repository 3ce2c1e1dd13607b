"""Feed lines: writing clean events as replayable lines and decoding them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.numbers import plain_decimal_text
from tardy.operators import cleaning as clean_ops
from tardy.sources import feed as codec
from tardy.sources.sinks import write_lines
from tardy.sources.tables import read_incidents, read_table

LINE_COLUMNS = ("line_id", "stream", "batch_no", "line")


def _event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines", *LINE_COLUMNS)


def feed_delay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``report_id, line``: each clean delay event as ``<epoch ms> <area> <minutes>``."""
    events = clean_ops.clean_delay_events(read_incidents(spark, data_dir)).events
    line = codec.encode_line("occurred_on", "boro", plain_decimal_text(F.col("delay_min")))
    return events.select("report_id", line.alias("line"))


def feed_reason_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``report_id, line``: each clean reason event as ``<epoch ms> <reason>``."""
    events = clean_ops.clean_reason_events(read_incidents(spark, data_dir)).events
    return events.select("report_id", codec.encode_line("occurred_on", "reason").alias("line"))


def run_feed_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write both feeds as text files for replay, in event-time order."""
    event_ms = F.substring_index("line", " ", 1).cast("bigint")
    write_lines(feed_delay_lines(spark, data_dir).orderBy(event_ms), f"{out_dir}/delay")
    write_lines(feed_reason_lines(spark, data_dir).orderBy(event_ms), f"{out_dir}/reason")


def decode_delay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delay events from the delay feed lines; unreadable lines are left out."""
    return codec.decode_delay_lines(_event_lines(spark, data_dir))


def decode_reason_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reason events from the reason feed lines; unreadable lines are left out."""
    return codec.decode_reason_lines(_event_lines(spark, data_dir))


def bad_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines their stream's decoder rejects, kept aside for inspection."""
    return codec.bad_lines(_event_lines(spark, data_dir))



# Reference SQL (DuckDB) for the feed decoders, used by the tests.
DECODED_REASON_LINES_SQL = (
    "WITH f AS (SELECT line_id, batch_no, regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]') AS p "
    "FROM event_lines WHERE stream = 'reason') SELECT line_id, batch_no, occurred_on, reason FROM ("
    "SELECT line_id, batch_no, CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN "
    "TIMESTAMP '1970-01-01' + to_milliseconds(TRY_CAST(p[1] AS BIGINT)) END AS occurred_on, "
    "p[2] AS reason FROM f) WHERE occurred_on IS NOT NULL AND reason IS NOT NULL AND reason <> ''")


def _bad_lines_sql() -> str:
    from tardy.plans.average_delay import DECODED_DELAY_LINES_SQL

    return (
        "SELECT line_id, stream, batch_no, line FROM event_lines WHERE line_id NOT IN ("
        "SELECT line_id FROM (" + DECODED_DELAY_LINES_SQL + ") UNION ALL SELECT line_id FROM ("
        + DECODED_REASON_LINES_SQL + "))")


BAD_EVENT_LINES_SQL = _bad_lines_sql()


def _reason_lines_sql() -> str:
    from tardy.plans.cleaning import CLEAN_REASON_EVENTS_SQL

    return ("SELECT report_id, CAST(epoch_ms(occurred_on) AS VARCHAR) || ' ' || reason AS line "
            "FROM (" + CLEAN_REASON_EVENTS_SQL + ")")


FEED_REASON_LINES_SQL = _reason_lines_sql()
