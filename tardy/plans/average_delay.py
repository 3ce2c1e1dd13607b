"""Average delay per area over tumbling event-time windows (the first report).

Plan shape: Parquet scan (five columns) -> one projection that cleans and
tags rejects -> filter -> partial average -> shuffle on (window, area) ->
final average.  Skewed areas are absorbed by the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardy.operators import cleaning as clean_ops
from tardy.operators.render import avg_report_lines
from tardy.operators.windows import gather_window, windowed_avg
from tardy.sources.feed import decode_delay_lines
from tardy.sources.sinks import computed_once, write_lines, write_table
from tardy.sources.tables import read_incidents, read_table

DAY, HOUR, WEEK, MONTH = "24 hours", "1 hour", "7 days", "30 days"


def average_delays(events: DataFrame, size: str = DAY, origin: str | None = None,
                   value_type: str | None = None) -> DataFrame:
    """``window_start, boro, avg_delay_min, events`` from typed delay events."""
    return windowed_avg(events, "occurred_on", "boro", "delay_min", size, origin, value_type)


def cleaned_delays(spark: SparkSession, data_dir: str, **options) -> clean_ops.Cleaned:
    """Delay events of ``incident_reports`` and the rows routed aside."""
    return clean_ops.clean_delay_events(read_incidents(spark, data_dir), **options)


def avg_delay_report(spark: SparkSession, data_dir: str, size: str = DAY,
                     origin: str | None = None) -> DataFrame:
    """Average delay minutes per area in each window (24 hours by default)."""
    return average_delays(cleaned_delays(spark, data_dir).events, size, origin)


def avg_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay per area per hour."""
    return avg_delay_report(spark, data_dir, HOUR)


def avg_delay_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay per area per 7-day window (weeks start on Thursdays)."""
    return avg_delay_report(spark, data_dir, WEEK)


def avg_delay_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay per area per 30-day window (not calendar months)."""
    return avg_delay_report(spark, data_dir, MONTH)


def avg_delay_30d_from_origin(spark: SparkSession, data_dir: str,
                              origin: str = "2016-09-01 00:00:00") -> DataFrame:
    """Average delay per area per 30-day window counted from ``origin``."""
    return avg_delay_report(spark, data_dir, MONTH, origin)


def avg_delay_with_zero_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily averages where null, empty and ``0`` delay texts count as 0 minutes."""
    events = cleaned_delays(spark, data_dir, skip_empty=False).events
    return average_delays(events, DAY)


def avg_delay_pairs(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """One row per window with its ``(boro, avg_delay_min)`` pairs sorted by area."""
    averages = avg_delay_report(spark, data_dir, size)
    return gather_window(averages, "boro", "avg_delay_min")


def avg_delay_report_lines(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """``window_start, line``: the rendered report, one line per window."""
    return avg_report_lines(avg_delay_pairs(spark, data_dir, size))


def run_avg_delay_report(spark: SparkSession, data_dir: str, out_dir: str,
                         size: str = DAY) -> None:
    """Write the report lines, the typed averages and the quarantined rows under ``out_dir``."""
    cleaned = cleaned_delays(spark, data_dir)
    averages = average_delays(cleaned.events, size)
    with computed_once(cleaned.tagged, averages):
        write_table(averages, f"{out_dir}/averages")
        write_lines(avg_report_lines(gather_window(averages, "boro", "avg_delay_min")),
                    f"{out_dir}/lines", order_by=("window_start",))
        write_table(cleaned.rejected, f"{out_dir}/rejected")


def avg_delay_from_lines(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """Daily averages over every valid delay feed line, whatever its arrival batch."""
    lines = read_table(spark, data_dir, "event_lines", "line_id", "stream", "batch_no", "line")
    return average_delays(decode_delay_lines(lines), size)


def avg_delay_from_lines_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily averages with each minute value narrowed to a 32-bit float before summing."""
    lines = read_table(spark, data_dir, "event_lines", "line_id", "stream", "batch_no", "line")
    return average_delays(decode_delay_lines(lines), DAY, value_type="float")



# Reference SQL (DuckDB) for the average-delay queries, used by the tests.
_AVG_SQL = (
    "WITH {tagged} SELECT time_bucket(INTERVAL '{size}', ts, TIMESTAMP '{origin}') AS window_start, "
    "replace(boro, ' ', '_') AS boro, avg(mins) AS avg_delay_min, count(*) AS events "
    "FROM tagged WHERE delay_reject IS NULL GROUP BY ALL")


def _avg_sql(size: str, origin: str = "1970-01-01 00:00:00", tagged: str | None = None) -> str:
    from tardy.plans.cleaning import TAGGED_INCIDENTS_SQL

    return (_AVG_SQL.replace("{tagged}", tagged or TAGGED_INCIDENTS_SQL)
            .replace("{size}", size).replace("{origin}", origin))


def _zero_delays_tagged() -> str:
    from tardy.plans.cleaning import TAGGED_INCIDENTS_ZERO_DELAYS_SQL

    return TAGGED_INCIDENTS_ZERO_DELAYS_SQL


AVG_DELAY_DAILY_SQL = _avg_sql("1 day")
AVG_DELAY_HOURLY_SQL = _avg_sql("1 hour")
AVG_DELAY_WEEKLY_SQL = _avg_sql("7 days")
AVG_DELAY_30_DAYS_SQL = _avg_sql("30 days")
AVG_DELAY_30_DAYS_FROM_ORIGIN_SQL = _avg_sql("30 days", "2016-09-01 00:00:00")
AVG_DELAY_WITH_ZERO_DELAYS_SQL = _avg_sql("1 day", tagged=_zero_delays_tagged())

_DECODED_DELAYS_SQL = (
    "WITH f AS (SELECT line_id, batch_no, regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]') AS p "
    "FROM event_lines WHERE stream = 'delay'), d AS (SELECT line_id, batch_no, CASE WHEN "
    "regexp_full_match(p[1], '-?[0-9]+') THEN TIMESTAMP '1970-01-01' + to_milliseconds("
    "TRY_CAST(p[1] AS BIGINT)) END AS occurred_on, p[2] AS boro, CASE WHEN regexp_full_match(p[3], "
    "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(p[3] AS DOUBLE)) THEN "
    "TRY_CAST(p[3] AS DOUBLE) END AS delay_min FROM f) ")

DECODED_DELAY_LINES_SQL = (
    _DECODED_DELAYS_SQL + "SELECT line_id, batch_no, occurred_on, boro, delay_min FROM d WHERE "
    "occurred_on IS NOT NULL AND boro IS NOT NULL AND boro <> '' AND delay_min IS NOT NULL")

AVG_DELAY_FROM_LINES_SQL = (
    "SELECT time_bucket(INTERVAL '1 day', occurred_on, TIMESTAMP '1970-01-01') AS window_start, "
    "boro, avg(delay_min) AS avg_delay_min, count(*) AS events FROM (" + DECODED_DELAY_LINES_SQL
    + ") GROUP BY ALL")

AVG_DELAY_FROM_LINES_FLOAT32_SQL = AVG_DELAY_FROM_LINES_SQL.replace(
    "avg(delay_min) AS avg_delay_min",
    "sum(CAST(CAST(delay_min AS FLOAT) AS DOUBLE)) / count(*) AS avg_delay_min")

AVG_DELAY_PAIRS_SQL = (
    "SELECT window_start, list(struct_pack(boro := boro, avg_delay_min := avg_delay_min) ORDER BY "
    "boro) AS pairs FROM (" + AVG_DELAY_DAILY_SQL + ") GROUP BY window_start")
