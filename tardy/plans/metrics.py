"""Throughput metric jobs over raw logs (``metric_logs``) and split polls (``metric_polls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.operators import series as ops
from tardy.operators.throughput import operator_throughput
from tardy.sources import metric_logs as logs
from tardy.sources.sinks import write_series
from tardy.sources.tables import read_table

SERIES = ["source", "metric_id"]
ORDER = ["ts_s", "poll_id", "sample_no"]


def metric_log_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator name from each raw log's JSON header, or ``missing``."""
    return logs.log_headers(read_table(spark, data_dir, "metric_logs"))


def metric_log_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric points of every complete sample in the raw logs."""
    return logs.log_points(read_table(spark, data_dir, "metric_logs"))


def throughput_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that each operator read and wrote, over all of its raw logs."""
    table = read_table(spark, data_dir, "metric_logs")
    return operator_throughput(logs.log_headers(table).withColumnRenamed("log_id", "log"),
                               logs.log_points(table).withColumnRenamed("log_id", "log"))


def throughput_of_files(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`throughput_by_operator`, for the log files at ``path``, of any size."""
    return operator_throughput(
        logs.log_file_headers(spark, path).withColumnRenamed("file", "log"),
        logs.log_file_points(spark, path).withColumnRenamed("file", "log"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = read_table(spark, data_dir, "metric_polls", "poll_id", "source", "polled_at", "samples")
    return logs.poll_points(polls)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls unnested into points of one series per source and metric id."""
    return _points(spark, data_dir).drop("sample_no")


def series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point count and plain mean of every series, before any thinning."""
    return ops.series_mean(metric_series(spark, data_dir), SERIES)


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series thinned to its first point and its changes of value."""
    kept = ops.change_points(_points(spark, data_dir), SERIES, ORDER)
    return kept.select(*SERIES, "ts_s", "value")


def change_points_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series thinned to its changes, keeping its last point as well."""
    kept = ops.change_points(_points(spark, data_dir), SERIES, ORDER, keep_last=True)
    return kept.select(*SERIES, "ts_s", "value")


def rebase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned series with times restated as seconds since their first point."""
    return ops.rebased_change_points(_points(spark, data_dir), SERIES, ORDER)


def extend_series(spark: SparkSession, data_dir: str, duration: float = 60.0) -> DataFrame:
    """Rebased series with their last value carried forward to ``duration`` seconds."""
    return ops.rebased_change_points(_points(spark, data_dir), SERIES, ORDER, duration)


def trim_leading_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series without the points before their first non-zero value."""
    trimmed = ops.trim_leading_zeros(_points(spark, data_dir), SERIES, ORDER)
    return trimmed.select(*SERIES, "ts_s", "value")


def throughput_series_export(spark: SparkSession, data_dir: str,
                             duration: float = 60.0) -> DataFrame:
    """One record per log and metric: name, mean and thinned, rebased, extended points.

    A series never spans two logs and a log is a single row, so gathering a
    series' points is bounded by the size of one log body.
    """
    points = metric_log_points(spark, data_dir)
    grouped = points.groupBy("log_id", "metric_id").agg(
        F.first("name").alias("name"), F.avg("value").alias("mean"),
        F.array_sort(F.collect_list(F.struct("seq", "ts_s", "value"))).alias("_pts"))
    return grouped.select("log_id", "name", "metric_id", "mean",
                          ops.thin_and_rebase(F.col("_pts"), duration).alias("points"))


def run_throughput_series_export(spark: SparkSession, data_dir: str, out_dir: str,
                                 duration: float = 60.0) -> None:
    """Write one JSON record per series in folders partitioned by metric id."""
    write_series(throughput_series_export(spark, data_dir, duration), out_dir)


# Reference SQL (DuckDB) for the poll-based series queries, used by the tests.
METRIC_SERIES_SQL = (
    "WITH u AS (SELECT DISTINCT ON (poll_id) * FROM metric_polls), p AS (SELECT poll_id, source, "
    "TRY_CAST(CASE WHEN regexp_full_match(replace(trim(polled_at), ',', '.'), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN replace(trim(polled_at), ',', '.') "
    "END AS DOUBLE) AS ts_s, unnest(samples) AS s FROM u) SELECT poll_id, source, s.id AS metric_id, "
    "ts_s, TRY_CAST(s.value AS DOUBLE) AS value FROM p WHERE ts_s IS NOT NULL AND s.id IS NOT NULL "
    "AND regexp_full_match(s.value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(s.value AS DOUBLE))")

SERIES_MEAN_SQL = (
    "SELECT source, metric_id, count(*) AS points, avg(value) AS mean FROM (" + METRIC_SERIES_SQL
    + ") GROUP BY ALL")

CHANGE_POINTS_SQL = (
    "SELECT source, metric_id, ts_s, value FROM (SELECT *, lag(value) OVER (PARTITION BY source, "
    "metric_id ORDER BY ts_s, poll_id) AS prev, row_number() OVER (PARTITION BY source, metric_id "
    "ORDER BY ts_s, poll_id) AS rn FROM (" + METRIC_SERIES_SQL + ")) WHERE rn = 1 OR value <> prev")

CHANGE_POINTS_KEEP_LAST_SQL = (
    "SELECT source, metric_id, ts_s, value FROM (SELECT *, lag(value) OVER (PARTITION BY source, "
    "metric_id ORDER BY ts_s, poll_id) AS prev, row_number() OVER (PARTITION BY source, metric_id "
    "ORDER BY ts_s, poll_id) AS rn, count(*) OVER (PARTITION BY source, metric_id) AS n FROM ("
    + METRIC_SERIES_SQL + ")) WHERE rn = 1 OR value <> prev OR rn = n")

TRIM_LEADING_ZEROS_SQL = (
    "SELECT source, metric_id, ts_s, value FROM (SELECT *, max(CASE WHEN value <> 0 THEN 1 ELSE 0 "
    "END) OVER (PARTITION BY source, metric_id ORDER BY ts_s, poll_id ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND CURRENT ROW) AS seen FROM (" + METRIC_SERIES_SQL + ")) WHERE seen = 1")

REBASE_TIME_SQL = (
    "SELECT source, metric_id, ts_s - min(ts_s) OVER (PARTITION BY source, metric_id) AS t, value "
    "FROM (" + CHANGE_POINTS_KEEP_LAST_SQL + ")")

EXTEND_SERIES_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY source, metric_id ORDER BY ts_s DESC, "
    "poll_id DESC) AS back FROM (SELECT source, metric_id, poll_id, ts_s, ts_s - min(ts_s) OVER ("
    "PARTITION BY source, metric_id) AS t, value FROM (" + CHANGE_POINTS_KEEP_LAST_SQL.replace(
        "SELECT source, metric_id, ts_s, value FROM (SELECT *,",
        "SELECT source, metric_id, poll_id, ts_s, value FROM (SELECT *,", 1) + "))) "
    "SELECT source, metric_id, t, value FROM r UNION ALL SELECT source, metric_id, 60.0, value "
    "FROM r WHERE back = 1 AND t < 60.0")

# Reference SQL (DuckDB) for the raw log queries, with DuckDB's own JSON reader.
_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

_LOGS_SQL = (
    "b AS (SELECT log_id, file_name, body, position('}[' IN body) AS he FROM metric_logs), "
    "h AS (SELECT *, CASE WHEN he > 0 THEN substr(body, 1, he) END AS header, CASE WHEN he > 0 "
    "THEN substr(body, he + 1) ELSE body END AS rest FROM b), "
    "named AS (SELECT *, coalesce(CASE WHEN header IS NOT NULL AND json_valid(header) THEN CASE "
    "WHEN json_type(header) = 'OBJECT' AND json_type(header, '$.name') = 'VARCHAR' THEN "
    "json_extract_string(header, '$.name') END END, 'missing') AS name FROM h)")

METRIC_LOG_HEADERS_SQL = "WITH " + _LOGS_SQL + " SELECT log_id, file_name, name FROM named"

METRIC_LOG_POINTS_SQL = (
    "WITH " + _LOGS_SQL + ", pieces AS (SELECT log_id, name, string_split(rest, '][') AS p "
    "FROM named), texts AS (SELECT log_id, name, i, CASE WHEN i > 1 THEN '[' ELSE '' END || p[i] "
    "|| CASE WHEN i < len(p) THEN ']' ELSE '' END AS t FROM (SELECT *, unnest(generate_series(1, "
    "len(p))) AS i FROM pieces)), kinds AS (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = "
    "'ARRAY' AND (json_array_length(t) = 0 OR list_bool_and(list_transform(json_extract(t, "
    "'$[*]'), lambda x: json_type(x) = 'OBJECT'))) ELSE false END AS is_samples, CASE WHEN "
    "json_valid(t) THEN json_type(t) = 'ARRAY' AND json_array_length(t) = 1 AND json_type(t, "
    "'$[0]') = 'VARCHAR' ELSE false END AS is_time FROM texts), polls AS (SELECT k.log_id, "
    "k.name, k.t AS samples, n.t AS time_text, row_number() OVER (PARTITION BY k.log_id ORDER BY "
    "k.i) - 1 AS seq FROM kinds k JOIN kinds n ON n.log_id = k.log_id AND n.i = k.i + 1 WHERE "
    "k.is_samples AND n.is_time), points AS (SELECT log_id, name, CAST(seq AS INTEGER) AS seq, "
    "unnest(json_extract(samples, '$[*]')) AS x, replace(trim(json_extract_string(time_text, "
    "'$[0]')), ',', '.') AS tt FROM polls) SELECT log_id, name, seq, json_extract_string(x, "
    "'$.id') AS metric_id, CAST(tt AS DOUBLE) AS ts_s, CAST(json_extract_string(x, '$.value') "
    "AS DOUBLE) AS value FROM points WHERE regexp_full_match(tt, " + _NUMBER + ") AND "
    "json_type(x, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$.value'), "
    + _NUMBER + ")")

THROUGHPUT_SERIES_EXPORT_SQL = (
    "WITH p AS (" + METRIC_LOG_POINTS_SQL + "), w AS (SELECT *, lag(value) OVER s AS prev, "
    "row_number() OVER s AS rn, count(*) OVER (PARTITION BY log_id, metric_id) AS n, "
    "first_value(ts_s) OVER s AS t0 FROM p WINDOW s AS (PARTITION BY log_id, metric_id ORDER BY "
    "seq, ts_s, value)), kept AS (SELECT log_id, metric_id, seq, ts_s, ts_s - t0 AS t, value FROM "
    "w WHERE rn = 1 OR value <> prev OR rn = n), g AS (SELECT log_id, any_value(name) AS name, "
    "metric_id, avg(value) AS mean FROM p GROUP BY log_id, metric_id), a AS (SELECT log_id, "
    "metric_id, list(struct_pack(t := t, value := value) ORDER BY seq, ts_s, value) AS pts, "
    "arg_max(t, (seq, ts_s, value)) AS last_t, arg_max(value, (seq, ts_s, value)) AS last_v FROM "
    "kept GROUP BY log_id, metric_id) SELECT a.log_id, g.name, a.metric_id, g.mean, CASE WHEN "
    "last_t < 60.0 THEN list_append(pts, struct_pack(t := 60.0, value := last_v)) ELSE pts END "
    "AS points FROM a JOIN g USING (log_id, metric_id)")
