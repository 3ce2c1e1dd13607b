"""Cleaning jobs over ``incident_reports``: event times, labels, delay text, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.delay import delay_minutes as delay_minutes_of
from tardy.functions.delay import delay_until as delay_until_of
from tardy.functions.delay import is_end_time_text
from tardy.functions.labels import normalize_label
from tardy.functions.timefn import day_label, floor_to_day
from tardy.functions.timefn import parse_event_time as event_time_of
from tardy.operators import cleaning as ops
from tardy.sources.tables import read_incidents, read_table


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's raw ``occurred_on`` with the event time it states (null if invalid)."""
    raw = read_table(spark, data_dir, "incident_reports", "report_id", "occurred_on")
    return raw.select("report_id", "occurred_on",
                      event_time_of(F.col("occurred_on")).alias("event_time"))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw area and reason texts, their report label and how many rows hold them.

    The label is computed after the aggregate, once per distinct text.
    """
    raw = read_table(spark, data_dir, "incident_reports", "boro", "reason")
    both = raw.select(F.inline(F.array(
        F.struct(F.lit("boro").alias("field"), F.col("boro").alias("raw")),
        F.struct(F.lit("reason").alias("field"), F.col("reason").alias("raw")))))
    counted = (both.filter(F.col("raw").isNotNull() & (F.col("raw") != ""))
               .groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows")))
    return counted.select("field", "raw", normalize_label(F.col("raw")).alias("label"), "rows")


def delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes for each distinct delay text other than estimated end times.

    Texts are counted first and parsed once per distinct text.
    """
    texts = read_table(spark, data_dir, "incident_reports", "delay_text")
    counted = (texts.filter(F.col("delay_text").isNotNull() & (F.col("delay_text") != "")
                            & ~is_end_time_text(F.col("delay_text")))
               .groupBy("delay_text").agg(F.count(F.lit(1)).alias("rows")))
    return counted.select("delay_text", delay_minutes_of(F.col("delay_text")).alias("delay_min"),
                          "rows")


def delay_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes after the event for each distinct (end-time text, event time text)."""
    raw = read_table(spark, data_dir, "incident_reports", "delay_text", "occurred_on")
    pairs = (raw.filter(is_end_time_text(F.col("delay_text")))
             .withColumn("event_time", event_time_of(F.col("occurred_on")))
             .filter(F.col("event_time").isNotNull())
             .select("delay_text", "occurred_on", "event_time").distinct())
    return pairs.select("delay_text", "occurred_on",
                        delay_until_of(F.col("delay_text"), F.col("event_time")).alias("delay_min"))


def clean_delay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delay events for the average-delay report (rejects routed aside)."""
    return ops.clean_delay_events(read_incidents(spark, data_dir)).events


def clean_delay_events_no_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay events as the original feed made them: end-time texts always rejected."""
    return ops.clean_delay_events(read_incidents(spark, data_dir), end_times=False).events


def clean_reason_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reason events for the top-reasons report (rejects routed aside)."""
    return ops.clean_reason_events(read_incidents(spark, data_dir)).events


def quarantine_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each cleaning mode rejects, tagged with the first reason that applies."""
    per_mode = ops.outcomes(read_incidents(spark, data_dir))
    return per_mode.filter(F.col("reject_reason").isNotNull()).select(
        "mode", "report_id", "occurred_on", "boro", "reason", "delay_text", "reject_reason")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and rejected row counts per cleaning mode and outcome."""
    per_mode = ops.outcomes(read_incidents(spark, data_dir))
    outcome = F.coalesce(F.col("reject_reason"), F.lit("kept")).alias("outcome")
    return per_mode.groupBy("mode", outcome).agg(F.count(F.lit(1)).alias("rows"))


def event_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day with valid events: its midnight, its ``dd-MM-yyyy`` label and event count."""
    raw = read_table(spark, data_dir, "incident_reports", "occurred_on")
    days = (raw.select(floor_to_day(event_time_of(F.col("occurred_on"))).alias("day"))
            .filter(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("events")))
    return days.select("day", day_label(F.col("day")).alias("label"), "events")


# Reference SQL (DuckDB) stating what the cleaning queries return, used by the tests.
# Fragments are composed into whole statements over a view named ``incident_reports``.

EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:"
    "[0-9]{{2}}\\.[0-9]{{1,6}}') THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') "
    "+ to_milliseconds(CAST(rpad(substr({c}, 21, 3), 3, '0') AS BIGINT)) END")

TIME_OF_DAY_MS_SQL = "(epoch_ms({ts}) - epoch_ms(date_trunc('day', {ts})))"

_NUMBER_SQL = (
    "CASE WHEN regexp_full_match({s}, '[0-9]+(\\.[0-9]+)?') THEN CAST({s} AS DOUBLE) "
    "WHEN regexp_full_match({s}, '[0-9]+/[0-9]+') AND CAST(split_part({s}, '/', 2) AS DOUBLE) <> 0 "
    "THEN CAST(split_part({s}, '/', 1) AS DOUBLE) / CAST(split_part({s}, '/', 2) AS DOUBLE) END")

_TOKEN = "'([0-9]+(?:[./][0-9]+)*)([^0-9]*)'"

DELAY_MINUTES_SQL = (
    "CASE WHEN {t} IS NULL THEN NULL "
    "WHEN regexp_full_match({t}, '[0-9]+') THEN CAST({t} AS DOUBLE) "
    "ELSE (SELECT CASE WHEN len(list_filter(v, lambda x: x IS NULL)) > 0 THEN NULL "
    "WHEN len(v) = 0 THEN 0.0 WHEN regexp_matches({t}, '[-/]') THEN list_sum(v) / len(v) "
    "ELSE list_sum(v) END FROM (SELECT list_transform(range(1, len(n) + 1), lambda i: ("
    + _NUMBER_SQL.format(s="n[i]")
    + ") * CASE WHEN regexp_matches(tl[i], '[hH]') THEN 60.0 ELSE 1.0 END) AS v FROM (SELECT "
    "regexp_extract_all({t}, " + _TOKEN + ", 1) AS n, regexp_extract_all({t}, " + _TOKEN
    + ", 2) AS tl))) END")

_END = "'^[^0-9m]*(1[0-2]|0?[1-9]):([0-5]?[0-9])([ap])m'"

_END_MS_SQL = (
    "((CAST(regexp_extract(lower({t}), " + _END + ", 1) AS BIGINT) % 12 + CASE WHEN "
    "regexp_extract(lower({t}), " + _END + ", 3) = 'p' THEN 12 ELSE 0 END) * 3600000 "
    "+ CAST(regexp_extract(lower({t}), " + _END + ", 2) AS BIGINT) * 60000)")

DELAY_UNTIL_SQL = (
    "CASE WHEN regexp_matches(lower({t}), " + _END + ") AND {ts} IS NOT NULL THEN "
    "floor((((" + _END_MS_SQL + " - " + TIME_OF_DAY_MS_SQL.format(ts="{ts}")
    + ") % 86400000 + 86400000) % 86400000) / 1000) / 60.0 END")

IS_END_TIME_SQL = "(contains({t}, ':') AND contains(lower({t}), 'est'))"

_TAGGED_SQL = (
    "r AS (SELECT *, " + EVENT_TIME_SQL.format(c="occurred_on") + " AS ts FROM incident_reports), "
    "m AS (SELECT *, CASE WHEN " + IS_END_TIME_SQL.format(t="delay_text") + " THEN <<UNTIL>> ELSE "
    + DELAY_MINUTES_SQL.format(t="delay_text") + " END AS mins FROM r), "
    "tagged AS (SELECT *, CASE WHEN boro IS NULL OR boro = '' THEN 'boro' "
    "WHEN ts IS NULL THEN 'timestamp' "
    "WHEN <<EMPTY>> mins IS NULL THEN 'delay' END AS delay_reject, "
    "CASE WHEN reason IS NULL OR reason = '' THEN 'reason' WHEN ts IS NULL THEN 'timestamp' END "
    "AS reason_reject FROM m)")

_UNTIL = DELAY_UNTIL_SQL.format(t="delay_text", ts="ts")
_SKIP_EMPTY = "delay_text IS NULL OR delay_text = '' OR delay_text = '0' OR"

# CTE ``tagged``: every raw row with its event time, minutes and both reject reasons.
TAGGED_INCIDENTS_SQL = _TAGGED_SQL.replace("<<UNTIL>>", _UNTIL).replace("<<EMPTY>>", _SKIP_EMPTY)
TAGGED_INCIDENTS_NO_END_TIMES_SQL = _TAGGED_SQL.replace("<<UNTIL>>", "NULL").replace(
    "<<EMPTY>>", _SKIP_EMPTY)
TAGGED_INCIDENTS_ZERO_DELAYS_SQL = _TAGGED_SQL.replace("<<UNTIL>>", _UNTIL).replace(
    "<<EMPTY>>", "").replace(
    "ELSE " + DELAY_MINUTES_SQL.format(t="delay_text") + " END AS mins",
    "WHEN delay_text IS NULL OR delay_text = '' OR delay_text = '0' THEN 0.0 ELSE "
    + DELAY_MINUTES_SQL.format(t="delay_text") + " END AS mins")

CLEAN_DELAY_EVENTS_SQL = (
    "WITH " + TAGGED_INCIDENTS_SQL + " SELECT report_id, ts AS occurred_on, "
    "replace(boro, ' ', '_') AS boro, mins AS delay_min FROM tagged WHERE delay_reject IS NULL")

CLEAN_DELAY_EVENTS_NO_END_TIMES_SQL = CLEAN_DELAY_EVENTS_SQL.replace(
    TAGGED_INCIDENTS_SQL, TAGGED_INCIDENTS_NO_END_TIMES_SQL)

CLEAN_REASON_EVENTS_SQL = (
    "WITH " + TAGGED_INCIDENTS_SQL + " SELECT report_id, ts AS occurred_on, "
    "replace(reason, ' ', '_') AS reason FROM tagged WHERE reason_reject IS NULL")

PARSE_EVENT_TIME_SQL = (
    "SELECT report_id, occurred_on, " + EVENT_TIME_SQL.format(c="occurred_on")
    + " AS event_time FROM incident_reports")

NORMALIZE_LABELS_SQL = (
    "SELECT field, raw, replace(raw, ' ', '_') AS label, count(*) AS rows FROM ("
    "SELECT 'boro' AS field, boro AS raw FROM incident_reports UNION ALL "
    "SELECT 'reason', reason FROM incident_reports) WHERE raw IS NOT NULL AND raw <> '' "
    "GROUP BY field, raw")

DELAY_MINUTES_BY_TEXT_SQL = (
    "SELECT delay_text, " + DELAY_MINUTES_SQL.format(t="delay_text") + " AS delay_min, rows FROM ("
    "SELECT delay_text, count(*) AS rows FROM incident_reports WHERE delay_text IS NOT NULL AND "
    "delay_text <> '' AND NOT " + IS_END_TIME_SQL.format(t="delay_text") + " GROUP BY delay_text)")

DELAY_UNTIL_BY_TEXT_SQL = (
    "SELECT delay_text, occurred_on, " + DELAY_UNTIL_SQL.format(t="delay_text", ts="ts")
    + " AS delay_min FROM (SELECT DISTINCT delay_text, occurred_on, "
    + EVENT_TIME_SQL.format(c="occurred_on") + " AS ts FROM incident_reports WHERE "
    + IS_END_TIME_SQL.format(t="delay_text") + ") WHERE ts IS NOT NULL")

QUARANTINE_INCIDENTS_SQL = (
    "WITH " + TAGGED_INCIDENTS_SQL + " SELECT 'delay' AS mode, report_id, occurred_on, boro, "
    "reason, delay_text, delay_reject AS reject_reason FROM tagged WHERE delay_reject IS NOT NULL "
    "UNION ALL SELECT 'reason', report_id, occurred_on, boro, reason, delay_text, reason_reject "
    "FROM tagged WHERE reason_reject IS NOT NULL")

REJECT_COUNTS_SQL = (
    "WITH " + TAGGED_INCIDENTS_SQL + " SELECT mode, outcome, count(*) AS rows FROM ("
    "SELECT 'delay' AS mode, coalesce(delay_reject, 'kept') AS outcome FROM tagged UNION ALL "
    "SELECT 'reason', coalesce(reason_reject, 'kept') FROM tagged) GROUP BY mode, outcome")

EVENT_DAY_LABELS_SQL = (
    "SELECT day, strftime(day, '%d-%m-%Y') AS label, count(*) AS events FROM ("
    "SELECT date_trunc('day', " + EVENT_TIME_SQL.format(c="occurred_on") + ") AS day "
    "FROM incident_reports) WHERE day IS NOT NULL GROUP BY day")
