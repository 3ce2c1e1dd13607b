"""Report reconciliation on small hand-made report files."""

from __future__ import annotations

from pyspark.sql import functions as F

from tardy.operators import reconcile as rec


def _files(spark, rows):
    return spark.createDataFrame(
        [(pair, side, report, no, line) for pair, side, report, no, line in rows],
        "pair_id long, side string, report string, line_no long, line string")


# Report files made up for the test.
EXAMPLE = [
    (1, "expected", "q2", 1, "01-01-2024,AM,a,3,b,2,,PM,c,1,"),
    (1, "expected", "q2", 2, "02-01-2024,AM,a,1,,PM,"),
    (1, "actual", "q2", 1, "01-01-2024,AM,a,4,d,2,PM,"),
    (1, "actual", "q2", 2, "03-01-2024,AM,PM,c,1"),
]


def _findings(spark, rows, tol=1e-9):
    parsed = rec.parse_report_lines(_files(spark, rows))
    return sorted((r.finding, r.side, r.row_key, r.grp, r.key, r.expected_value, r.actual_value)
                  for r in rec.reconcile(parsed, tol).collect())


def test_six_findings_each_reported_once(spark):
    assert _findings(spark, EXAMPLE) == sorted([
        ("missing_row", None, "02-01-2024", None, None, None, None),
        ("extra_row", None, "03-01-2024", None, None, None, None),
        ("missing_group", None, "01-01-2024", "PM", None, None, None),
        ("missing_pair", None, "01-01-2024", "AM", "b", "2", None),
        ("extra_pair", None, "01-01-2024", "AM", "d", None, "2"),
        ("value_mismatch", None, "01-01-2024", "AM", "a", "3", "4"),
    ])


def test_the_caller_decides_which_values_agree(spark):
    rows = [(1, "expected", "q1", 1, "d|A|10|B|5"), (1, "actual", "q1", 1, "d|A|12|B|9"),
            (1, "actual", "q1", 2, "e|A|1")]
    parsed = rec.parse_report_lines(_files(spark, rows), sep="|")

    def near(expected, actual):
        return F.abs(expected.cast("double") - actual.cast("double")) <= 2

    found = rec.reconcile(parsed, near, row_keys=False).collect()
    assert [(r.finding, r.key) for r in found] == [("value_mismatch", "B")]
    assert len(rec.reconcile(parsed, near).collect()) == 2


def test_same_value_elsewhere_flags_ties(spark):
    parsed = rec.parse_report_lines(_files(spark, EXAMPLE))
    flags = {r.key: r.same_value_elsewhere
             for r in rec.row_findings(rec.compare_rows(parsed)).collect() if r.key in ("b", "d")}
    assert flags == {"b": True, "d": True}


def test_file_against_itself_has_no_findings(spark):
    mirror = [(1, side, "q2", no, line) for _, _, _, no, line in EXAMPLE[:2]
              for side in ("expected", "actual")]
    assert _findings(spark, mirror) == []


def test_malformed_groups_and_repeated_rows(spark):
    rows = [(2, "expected", "q2", 1, "04-01-2024,AM,a,PM,c,1"),
            (2, "actual", "q2", 1, "04-01-2024,AM,b,9,PM,c,1"),
            (2, "actual", "q2", 2, "04-01-2024,AM,PM,c,1"),
            (2, "actual", "q2", 3, "   ")]
    parsed = rec.parse_report_lines(_files(spark, rows))
    bad = [(r.side, r.grp, r.fields) for r in rec.malformed_groups(parsed).collect()]
    assert bad == [("expected", "AM", 1)]
    found = _findings(spark, rows)
    assert ("malformed_group", "expected", "04-01-2024", "AM", None, None, None) in found
    assert ("repeated_row", "actual", "04-01-2024", None, None, None, None) in found
    # The latest actual line has no AM pairs, and the expected AM group is malformed.
    assert not any(f[0] in ("missing_group", "extra_group") for f in found)


def test_numeric_tolerance_and_text_values(spark):
    rows = [(3, "expected", "q1", 1, "01-01-2024,A,1.0000000001,B,x"),
            (3, "actual", "q1", 1, "01-01-2024,A,1.0,B,y")]
    assert _findings(spark, rows) == [("value_mismatch", None, "01-01-2024", None, "B", "x", "y")]


def test_pairs_positions_and_null_group(spark):
    parsed = rec.parse_report_lines(_files(spark, [(4, "expected", "q1", 1, "01-01-2024,A,1,,B,2")]))
    got = [(r.pos, r.grp, r.key, r.value) for r in rec.report_pairs(parsed).orderBy("pos").collect()]
    assert got == [(1, None, "A", "1"), (4, None, "B", "2")]


def test_repeated_lines_are_counted_and_blank_pairs_listed(spark):
    rows = [(5, "expected", "q1", no, "01-01-2024,A,1") for no in range(2501)]
    rows += [(5, "actual", "q1", 1, "01-01-2024,A,1"), (6, "expected", "q1", 1, "  ")]
    assert _findings(spark, rows) == [("repeated_row", "expected", "01-01-2024", *[None] * 4)] * 2500
    got = {tuple(r) for r in rec.summary(rec.parse_report_lines(_files(spark, rows))).collect()}
    assert got == {(5, 2500, 1, 1, 1), (6, 0, 0, 0, 0)}


def test_report_lines_are_read_and_shuffled_once(spark, data_root):
    from tardy.plans import reconcile

    for job, shuffles in ((reconcile.reconcile_reports, 1), (reconcile.reconcile_summary, 2)):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and plan.count("Exchange ") == shuffles, plan


def _acceptance(spark, rows, **rule):
    return {r.pair_id: tuple(r)[1:] for r in
            rec.acceptance(rec.parse_report_lines(_files(spark, rows)), **rule).collect()}


def test_new_files_are_accepted_by_the_callers_rule(spark):
    # Report files made up for the test.
    close = [(2, "expected", "q1", 1, "d,a,100,b,x"), (2, "expected", "q1", 2, "e,a,1"),
             (2, "actual", "q1", 1, "d,b,x,a,100.9")]
    blank = [(3, "expected", "q1", 1, ""), (3, "actual", "q1", 1, "")]
    rows = EXAMPLE + close + blank
    assert _acceptance(spark, rows) == {
        1: (1, 1, 2, 1, False), 2: (2, 0, 0, 0, True), 3: (0, 0, 0, 0, False)}
    assert _acceptance(spark, rows, check_rows=True) == {
        1: (1, 1, 3, 2, False), 2: (2, 0, 1, 0, False), 3: (0, 0, 0, 0, False)}
    assert _acceptance(spark, close, differs=lambda e, a: e != a)[2] == (2, 1, 0, 0, False)


def test_acceptance_counts_match_plain_python(spark, data_root):
    from tardy.plans import reconcile as jobs

    for folder in ("sf0.001", "odd"):
        data = f"{data_root}/{folder}"
        sides, latest = {}, {}
        for r in jobs.report_pairs(spark, data).orderBy("line_no", "pos").collect():
            sides.setdefault((r.pair_id, r.side), {}).setdefault(r.row_key, {}).setdefault(r.line_no, {})[
                r.grp, r.key] = r.value
        for r in jobs._parsed(spark, data).where("NOT blank").collect():
            key = r.pair_id, r.side, r.row_key
            latest[key] = max(latest.get(key, r.line_no), r.line_no)
        for pair, *counts, accepted in jobs.accept_reports(spark, data).collect():
            e, a = ({(row, *at): value for (p, s, row), no in latest.items() if (p, s) == (pair, side)
                     and (pair, other, row) in latest
                     for at, value in sides.get((pair, side), {}).get(row, {}).get(no, {}).items()}
                    for side, other in (("expected", "actual"), ("actual", "expected")))
            assert [counts[0], *counts[2:]] == [len(e.keys() & a.keys()), len(e.keys() - a.keys()),
                                                len(a.keys() - e.keys())]
            assert accepted == (counts[0] > 0 and not any(counts[1:]))
