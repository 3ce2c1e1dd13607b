"""Reconciliation jobs over pairs of rendered report files (``report_lines``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.operators import reconcile as ops
from tardy.sources.sinks import write_table
from tardy.sources.tables import read_table

LINE_COLUMNS = ("pair_id", "side", "report", "line_no", "line")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines", *LINE_COLUMNS)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_report_lines(_lines(spark, data_dir))


def report_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered report lines unpivoted to one row per key/value pair."""
    return ops.report_pairs(_parsed(spark, data_dir))


def malformed_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups whose fields cannot be paired into keys and values."""
    return ops.malformed_groups(_parsed(spark, data_dir))


def _row_findings(spark: SparkSession, data_dir: str, tol: float = 1e-9) -> DataFrame:
    return ops.row_findings(ops.compare_rows(_parsed(spark, data_dir)), tol)


def report_row_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys that only one file of a pair has."""
    found = _row_findings(spark, data_dir)
    return found.filter(F.col("finding").isin("missing_row", "extra_row")).select(
        "pair_id", "row_key", "finding")


def report_group_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within shared rows, groups that only one side has."""
    found = _row_findings(spark, data_dir)
    return found.filter(F.col("finding").isin("missing_group", "extra_group")).select(
        "pair_id", "row_key", "grp", "finding")


def report_pair_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within shared groups, keys that only one side has, flagging likely ranking ties."""
    found = _row_findings(spark, data_dir)
    return found.filter(F.col("finding").isin("missing_pair", "extra_pair")).select(
        "pair_id", "row_key", "grp", "key", "finding",
        F.coalesce("expected_value", "actual_value").alias("value"), "same_value_elsewhere")


def report_value_diff(spark: SparkSession, data_dir: str, tol: float = 1e-9) -> DataFrame:
    """Within shared groups, common keys whose values differ beyond ``tol``."""
    found = _row_findings(spark, data_dir, tol)
    return found.filter(F.col("finding") == "value_mismatch").select(
        "pair_id", "row_key", "grp", "key", "expected_value", "actual_value")


def reconcile_reports(spark: SparkSession, data_dir: str, tol: float = 1e-9) -> DataFrame:
    """Every finding of every report pair, once, at its highest level."""
    return ops.reconcile(_parsed(spark, data_dir), tol).select(*ops.FINDING_COLUMNS)


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report pair: number of findings and of rows compared."""
    return ops.summary(_parsed(spark, data_dir))


def accept_reports(spark: SparkSession, data_dir: str,
                   differs: Callable[[Column, Column], Column] = ops.beyond_one_percent,
                   check_rows: bool = False) -> DataFrame:
    """Per report pair, whether the new file may replace the old one by the caller's rule ``differs``."""
    return ops.acceptance(_parsed(spark, data_dir), differs, check_rows)


def run_reconcile(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the findings and the per-pair summary as tables."""
    write_table(reconcile_reports(spark, data_dir), f"{out_dir}/findings")
    write_table(reconcile_summary(spark, data_dir), f"{out_dir}/summary")


# Reference SQL (DuckDB) for the reconciliation queries, used by the tests.  Lines are
# exploded into fields and grouped with window functions over each line.
_PARSED_SQL = (
    "l AS (SELECT pair_id, side, report, line_no, line, string_split(line, ',') AS f FROM "
    "report_lines WHERE NOT regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')), "
    "items AS (SELECT pair_id, side, report, line_no, f[1] AS row_key, pos, f[pos + 1] AS val "
    "FROM (SELECT *, unnest(generate_series(1, len(f) - 1)) AS pos FROM l) WHERE f[pos + 1] <> ''), "
    "grouped AS (SELECT *, sum(CASE WHEN report = 'q2' AND val IN ('AM', 'PM') THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY pair_id, side, line_no ORDER BY pos) AS gseq, (report = 'q2' AND val IN "
    "('AM', 'PM')) AS is_marker FROM items), "
    "named AS (SELECT *, first_value(CASE WHEN is_marker THEN val END) OVER (PARTITION BY "
    "pair_id, side, line_no, gseq ORDER BY pos) AS grp FROM grouped), "
    "fields AS (SELECT *, row_number() OVER w - 1 AS ord, count(*) OVER (PARTITION BY pair_id, "
    "side, line_no, gseq) AS size, lead(val) OVER w AS nxt FROM named WHERE NOT is_marker "
    "WINDOW w AS (PARTITION BY pair_id, side, line_no, gseq ORDER BY pos)), "
    "pairs AS (SELECT pair_id, side, line_no, CAST(pos AS INTEGER) AS pos, row_key, grp, "
    "val AS key, nxt AS value FROM fields WHERE ord % 2 = 0 AND size % 2 = 0), "
    "malformed AS (SELECT pair_id, side, line_no, row_key, grp, CAST(size AS INTEGER) AS fields "
    "FROM (SELECT DISTINCT pair_id, side, line_no, row_key, gseq, grp, size FROM fields "
    "WHERE size % 2 = 1)), "
    "rows AS (SELECT pair_id, side, f[1] AS row_key, count(*) AS n, max(line_no) AS latest "
    "FROM l GROUP BY ALL), "
    "rk AS (SELECT pair_id, row_key, bool_or(side = 'expected') AS e, bool_or(side = 'actual') "
    "AS a FROM rows GROUP BY ALL), "
    "cp AS (SELECT p.pair_id, p.side, p.row_key, p.grp, p.key, p.value FROM (SELECT p.*, "
    "row_number() OVER (PARTITION BY p.pair_id, p.side, p.row_key, p.grp, p.key ORDER BY p.pos "
    "DESC) AS last_first FROM pairs p JOIN rows r ON p.pair_id = r.pair_id AND p.side = r.side "
    "AND p.row_key = r.row_key AND p.line_no = r.latest) p JOIN rk ON p.pair_id = rk.pair_id AND "
    "p.row_key = rk.row_key AND rk.e AND rk.a WHERE last_first = 1), "
    "cg AS (SELECT pair_id, row_key, grp, bool_or(side = 'expected') AS e, bool_or(side = "
    "'actual') AS a FROM cp GROUP BY pair_id, row_key, grp), "
    "num AS (SELECT *, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?"
    "[0-9]+)?') AND isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS v "
    "FROM cp), "
    "row_diff AS (SELECT pair_id, row_key, CASE WHEN e THEN 'missing_row' ELSE 'extra_row' END "
    "AS finding FROM rk WHERE NOT (e AND a)), "
    "group_diff AS (SELECT pair_id, row_key, grp, CASE WHEN e THEN 'missing_group' ELSE "
    "'extra_group' END AS finding FROM cg WHERE NOT (e AND a)), "
    "pair_diff AS (SELECT p.pair_id, p.row_key, p.grp, p.key, CASE WHEN p.side = 'expected' THEN "
    "'missing_pair' ELSE 'extra_pair' END AS finding, p.value, EXISTS (SELECT 1 FROM cp o WHERE "
    "o.pair_id = p.pair_id AND o.row_key = p.row_key AND o.grp IS NOT DISTINCT FROM p.grp AND "
    "o.side <> p.side AND o.value = p.value) AS same_value_elsewhere FROM cp p JOIN cg ON "
    "p.pair_id = cg.pair_id AND p.row_key = cg.row_key AND p.grp IS NOT DISTINCT FROM cg.grp "
    "AND cg.e AND cg.a WHERE NOT EXISTS (SELECT 1 FROM cp o WHERE o.pair_id = p.pair_id AND "
    "o.row_key = p.row_key AND o.grp IS NOT DISTINCT FROM p.grp AND o.side <> p.side AND "
    "o.key = p.key)), "
    "value_diff AS (SELECT x.pair_id, x.row_key, x.grp, x.key, x.value AS expected_value, "
    "y.value AS actual_value FROM num x JOIN num y ON x.pair_id = y.pair_id AND x.row_key = "
    "y.row_key AND x.grp IS NOT DISTINCT FROM y.grp AND x.key = y.key AND x.side = 'expected' "
    "AND y.side = 'actual' WHERE CASE WHEN x.v IS NOT NULL AND y.v IS NOT NULL THEN abs(x.v - y.v) "
    "> 1e-9 * greatest(abs(x.v), abs(y.v)) ELSE x.value IS DISTINCT FROM y.value END), "
    "findings AS (SELECT pair_id, finding, NULL AS side, row_key, NULL AS grp, NULL AS key, "
    "NULL AS expected_value, NULL AS actual_value FROM row_diff UNION ALL SELECT pair_id, finding, "
    "NULL, row_key, grp, NULL, NULL, NULL FROM group_diff UNION ALL SELECT pair_id, finding, NULL, "
    "row_key, grp, key, CASE WHEN finding = 'missing_pair' THEN value END, CASE WHEN finding = "
    "'extra_pair' THEN value END FROM pair_diff UNION ALL SELECT pair_id, 'value_mismatch', NULL, "
    "row_key, grp, key, expected_value, actual_value FROM value_diff UNION ALL SELECT pair_id, "
    "'malformed_group', side, row_key, grp, NULL, NULL, NULL FROM malformed UNION ALL SELECT "
    "pair_id, 'repeated_row', side, row_key, NULL, NULL, NULL, NULL FROM (SELECT *, unnest("
    "generate_series(1, n - 1)) AS extra FROM rows WHERE n > 1))")

REPORT_PAIRS_SQL = "WITH " + _PARSED_SQL + " SELECT * FROM pairs"
MALFORMED_REPORT_GROUPS_SQL = "WITH " + _PARSED_SQL + " SELECT * FROM malformed"
REPORT_ROW_KEY_DIFF_SQL = "WITH " + _PARSED_SQL + " SELECT * FROM row_diff"
REPORT_GROUP_DIFF_SQL = "WITH " + _PARSED_SQL + " SELECT * FROM group_diff"
REPORT_PAIR_DIFF_SQL = "WITH " + _PARSED_SQL + " SELECT * FROM pair_diff"
REPORT_VALUE_DIFF_SQL = "WITH " + _PARSED_SQL + " SELECT * FROM value_diff"
RECONCILE_REPORTS_SQL = (
    "WITH " + _PARSED_SQL + " SELECT pair_id, finding, CAST(side AS VARCHAR) AS side, row_key, "
    "CAST(grp AS VARCHAR) AS grp, CAST(key AS VARCHAR) AS key, CAST(expected_value AS VARCHAR) "
    "AS expected_value, CAST(actual_value AS VARCHAR) AS actual_value FROM findings")
RECONCILE_SUMMARY_SQL = (
    "WITH " + _PARSED_SQL + " SELECT p.pair_id, coalesce(f.errors, 0) AS errors, "
    "coalesce(r.common_rows, 0) AS common_rows, coalesce(r.expected_rows, 0) AS expected_rows, "
    "coalesce(r.actual_rows, 0) AS actual_rows FROM (SELECT DISTINCT pair_id FROM report_lines) p "
    "LEFT JOIN (SELECT pair_id, count(*) AS errors FROM findings GROUP BY pair_id) f USING "
    "(pair_id) LEFT JOIN (SELECT pair_id, count(*) FILTER (WHERE e AND a) AS common_rows, "
    "count(*) FILTER (WHERE e) AS expected_rows, count(*) FILTER (WHERE a) AS actual_rows FROM rk "
    "GROUP BY pair_id) r USING (pair_id)")
