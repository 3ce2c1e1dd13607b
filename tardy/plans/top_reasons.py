"""Most frequent delay reasons per window and time-of-day band (the second report).

Plan shape: one scan -> clean and tag bands in one projection (events in both
bands are exploded, never scanned twice) -> partial count -> shuffle on
(window, band, reason) -> final count -> per-group limit and rank.  The two
bands meet in one conditional aggregate per window instead of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardy.operators import cleaning as clean_ops
from tardy.operators.bands import DEFAULT_BANDS, filter_time_of_day
from tardy.operators.bands import tag_bands as tag_band_rows
from tardy.operators.ranking import ranked_lists, rankings_by_window, top_n
from tardy.operators.render import top_report_lines
from tardy.operators.windows import windowed_count
from tardy.sources.feed import decode_reason_lines
from tardy.sources.sinks import computed_once, write_lines, write_table
from tardy.sources.tables import read_incidents, read_table

DAY, HOUR, WEEK = "24 hours", "1 hour", "7 days"
GROUP = ["window_start", "band"]


def cleaned_reasons(spark: SparkSession, data_dir: str) -> clean_ops.Cleaned:
    """Reason events of ``incident_reports`` and the rows routed aside."""
    return clean_ops.clean_reason_events(read_incidents(spark, data_dir))


def band_counts(events: DataFrame, size: str = DAY, bands=DEFAULT_BANDS) -> DataFrame:
    """``window_start, band, reason, cnt`` from typed reason events."""
    return windowed_count(tag_band_rows(events, "occurred_on", bands), "occurred_on",
                          ["band", "reason"], size)


def top_reasons(events: DataFrame, size: str = DAY, n: int = 3, bands=DEFAULT_BANDS) -> DataFrame:
    """``window_start, band, rank, reason, cnt``: the top ``n`` reasons per window and band."""
    return top_n(band_counts(events, size, bands), GROUP, "reason", "cnt", n)


def side_by_side(events: DataFrame, size: str = DAY, n: int = 3) -> DataFrame:
    """``window_start, am, pm``: both bands' rankings in one row per window."""
    return rankings_by_window(top_reasons(events, size, n))


def am_band_events(spark: SparkSession, data_dir: str, start: str = "05:00:00.000",
                   end: str = "11:59:00.000") -> DataFrame:
    """Reason events whose time of day lies in one band (the morning band by default)."""
    return filter_time_of_day(cleaned_reasons(spark, data_dir).events, "occurred_on", start, end)


def tag_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason events tagged ``AM`` or ``PM``; events in neither band are dropped."""
    return tag_band_rows(cleaned_reasons(spark, data_dir).events)


def reason_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason events per 24-hour window, band and reason."""
    return band_counts(cleaned_reasons(spark, data_dir).events)


def top_reasons_report(spark: SparkSession, data_dir: str, size: str = DAY,
                       n: int = 3) -> DataFrame:
    """Top three reasons per 24-hour window and band."""
    return top_reasons(cleaned_reasons(spark, data_dir).events, size, n)


def top_reasons_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three reasons per 7-day window and band."""
    return top_reasons_report(spark, data_dir, WEEK)


def top_reasons_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three reasons per hour and band."""
    return top_reasons_report(spark, data_dir, HOUR)


def top_reasons_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window and band's ranking as one ordered list of ``(reason, cnt)``."""
    return ranked_lists(top_reasons(cleaned_reasons(spark, data_dir).events), GROUP)


def top_reasons_by_window(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """One row per window with the morning and afternoon rankings side by side."""
    return side_by_side(cleaned_reasons(spark, data_dir).events, size)


def top_reasons_report_lines(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """``window_start, line``: the rendered report, one line per window."""
    return top_report_lines(top_reasons_by_window(spark, data_dir, size))


def run_top_reasons_report(spark: SparkSession, data_dir: str, out_dir: str,
                           size: str = DAY) -> None:
    """Write report lines, typed rankings and quarantined rows under ``out_dir``."""
    cleaned = cleaned_reasons(spark, data_dir)
    ranked = top_reasons(cleaned.events, size)
    with computed_once(cleaned.tagged, ranked):
        write_table(ranked, f"{out_dir}/rankings")
        lines = top_report_lines(rankings_by_window(ranked))
        write_lines(lines, f"{out_dir}/lines", order_by=("window_start",))
        write_table(cleaned.rejected, f"{out_dir}/rejected")


def top_reasons_from_lines(spark: SparkSession, data_dir: str, size: str = DAY) -> DataFrame:
    """Top three reasons per window and band over every valid reason feed line."""
    lines = read_table(spark, data_dir, "event_lines", "line_id", "stream", "batch_no", "line")
    return top_reasons(decode_reason_lines(lines), size)


# Reference SQL (DuckDB) for the top-reasons queries, used by the tests.
_BANDED_SQL = (
    "banded AS (SELECT ts, replace(reason, ' ', '_') AS reason, 'AM' AS band FROM tagged "
    "WHERE reason_reject IS NULL AND {tod} BETWEEN 18000000 AND 43140000 UNION ALL "
    "SELECT ts, replace(reason, ' ', '_'), 'PM' FROM tagged WHERE reason_reject IS NULL "
    "AND {tod} BETWEEN 43200000 AND 68400000)")

_COUNTS_SQL = (
    "counts AS (SELECT time_bucket(INTERVAL '{size}', ts, TIMESTAMP '1970-01-01') AS window_start, "
    "band, reason, count(*) AS cnt FROM banded GROUP BY ALL)")

_TOP_SQL = (
    "SELECT window_start, band, CAST(rank AS INTEGER) AS rank, reason, cnt FROM (SELECT *, "
    "row_number() OVER (PARTITION BY window_start, band ORDER BY cnt DESC, reason) AS rank "
    "FROM counts) WHERE rank <= 3")


def _top_sql(size: str, final: str = _TOP_SQL) -> str:
    from tardy.plans.cleaning import TAGGED_INCIDENTS_SQL, TIME_OF_DAY_MS_SQL

    banded = _BANDED_SQL.replace("{tod}", TIME_OF_DAY_MS_SQL.format(ts="ts"))
    return ("WITH " + TAGGED_INCIDENTS_SQL + ", " + banded + ", "
            + _COUNTS_SQL.replace("{size}", size) + " " + final)


REASON_BAND_COUNTS_SQL = _top_sql("1 day", "SELECT * FROM counts")
TOP_REASONS_DAILY_SQL = _top_sql("1 day")
TOP_REASONS_WEEKLY_SQL = _top_sql("7 days")
TOP_REASONS_HOURLY_SQL = _top_sql("1 hour")


def _banded_events_sql(final: str) -> str:
    from tardy.plans.cleaning import TAGGED_INCIDENTS_SQL, TIME_OF_DAY_MS_SQL

    tod = TIME_OF_DAY_MS_SQL.format(ts="ts")
    return ("WITH " + TAGGED_INCIDENTS_SQL + ", kept AS (SELECT report_id, ts AS occurred_on, "
            "replace(reason, ' ', '_') AS reason, " + tod + " AS tod FROM tagged WHERE "
            "reason_reject IS NULL) " + final)


AM_BAND_EVENTS_SQL = _banded_events_sql(
    "SELECT report_id, occurred_on, reason FROM kept WHERE tod BETWEEN 18000000 AND 43140000")

TAG_BANDS_SQL = _banded_events_sql(
    "SELECT report_id, occurred_on, reason, 'AM' AS band FROM kept WHERE tod BETWEEN 18000000 "
    "AND 43140000 UNION ALL SELECT report_id, occurred_on, reason, 'PM' FROM kept WHERE tod "
    "BETWEEN 43200000 AND 68400000")


def _ranked_lines_sql(events: str, size: str) -> str:
    """Top three per window and band over a CTE ``ev(occurred_on, reason)``."""
    tod = "(epoch_ms(occurred_on) - epoch_ms(date_trunc('day', occurred_on)))"
    return (events + ", banded AS (SELECT occurred_on AS ts, reason, 'AM' AS band FROM ev WHERE "
            + tod + " BETWEEN 18000000 AND 43140000 UNION ALL SELECT occurred_on, reason, 'PM' "
            "FROM ev WHERE " + tod + " BETWEEN 43200000 AND 68400000), "
            + _COUNTS_SQL.replace("{size}", size) + " " + _TOP_SQL)


def _from_lines_sql() -> str:
    from tardy.plans.feed import DECODED_REASON_LINES_SQL

    return _ranked_lines_sql("WITH ev AS (" + DECODED_REASON_LINES_SQL + ")", "1 day")


TOP_REASONS_FROM_LINES_SQL = _from_lines_sql()

TOP_REASONS_LISTS_SQL = (
    "SELECT window_start, band, list(struct_pack(reason := reason, cnt := cnt) ORDER BY rank) "
    "AS ranking FROM (" + TOP_REASONS_DAILY_SQL + ") GROUP BY window_start, band")

TOP_REASONS_BY_WINDOW_SQL = (
    "SELECT window_start, coalesce(list(struct_pack(reason := reason, cnt := cnt) ORDER BY rank) "
    "FILTER (WHERE band = 'AM'), []) AS am, coalesce(list(struct_pack(reason := reason, cnt := "
    "cnt) ORDER BY rank) FILTER (WHERE band = 'PM'), []) AS pm FROM (" + TOP_REASONS_DAILY_SQL
    + ") GROUP BY window_start")

def render_top_lines_sql(ranked_sql: str) -> str:
    """Report lines ``window_start, line`` over SQL returning top-N rows."""
    return (
        "SELECT window_start, strftime(window_start, '%d-%m-%Y') || ',AM' || coalesce(',' || "
        "string_agg(reason || ',' || cnt, ',' ORDER BY rank) FILTER (WHERE band = 'AM'), '') || "
        "',PM,' || coalesce(string_agg(reason || ',' || cnt, ',' ORDER BY rank) FILTER (WHERE "
        "band = 'PM'), '') AS line FROM (" + ranked_sql + ") GROUP BY window_start")


TOP_REASONS_REPORT_LINES_SQL = render_top_lines_sql(TOP_REASONS_DAILY_SQL)
