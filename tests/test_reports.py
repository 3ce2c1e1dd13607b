"""Report jobs on small hand-made incident tables (written to a scratch folder)."""

from __future__ import annotations

import pandas as pd

from tardy.plans import average_delay, cleaning, top_reasons

# Incident rows made up for the test, including odd ones (empty area, bad delay, repeats).
RAW = [
    (1001, "Heavy Traffic", "2024-01-01T07:45:00.000", "Staten Island", "10-15 min"),
    (1002, "Other", "2024-01-01T08:00:00.000", "Staten Island", "1/2 hour"),
    (1003, "Heavy Traffic", "2024-01-01T09:00:00.000", "Bronx", "0"),
    (1004, "Flat Tire", "2024-01-01T13:00:00.000", "", "20"),
    (1005, "", "2024-01-01T14:00:00.000", "Bronx", "1 hour"),
    (1006, "Flat Tire", "2024-01-01T15:00:00.000", "Bronx", "1/0"),
    (1006, "Flat Tire", "2024-01-01T15:00:00.000", "Bronx", "1/0"),
    (1007, "Flat Tire", "2024-01-01T19:00:00.001", "Bronx", None),
    (1008, None, "not a time", None, "5"),
]


def _write(spark, folder: str, rows) -> str:
    pdf = pd.DataFrame(rows, columns=["report_id", "reason", "occurred_on", "boro", "delay_text"])
    spark.createDataFrame(pdf, "report_id long, reason string, occurred_on string, boro string, "
                               "delay_text string").write.parquet(f"{folder}/incident_reports.parquet")
    return folder


def test_report_lines_match_hand_traced_rows(spark, scratch):
    data = _write(spark, scratch, RAW)
    q1 = [r.line for r in average_delay.avg_delay_report_lines(spark, data).collect()]
    assert q1 == ["01-01-2024,Bronx,60.0,Staten_Island,21.25"]
    q2 = [r.line for r in top_reasons.top_reasons_report_lines(spark, data).collect()]
    assert q2 == ["01-01-2024,AM,Heavy_Traffic,2,Other,1,PM,Flat_Tire,3"]


def test_every_row_is_kept_or_quarantined_once(spark, scratch):
    data = _write(spark, scratch, RAW)
    counts = {(r.mode, r.outcome): r.rows for r in cleaning.reject_counts(spark, data).collect()}
    for mode in ("delay", "reason"):
        assert sum(v for (m, _), v in counts.items() if m == mode) == len(RAW)
    assert counts[("delay", "delay")] == 4 and counts[("delay", "boro")] == 2
    assert counts[("reason", "reason")] == 2 and counts[("reason", "kept")] == 7


def test_top_n_ties_never_extend_the_list(spark, scratch):
    rows = []
    for reason, n in (("a", 5), ("d", 2), ("c", 2), ("b", 2)):
        rows += [(len(rows) + i, reason, "2024-01-01T08:00:00.000", "X", "1") for i in range(n)]
    rows += [(100, "x", "2024-01-01T13:00:00.000", "X", "1")]
    rows += [(101, "a", "2024-01-02T08:00:00.000", "X", "1")]
    rows += [(102, "x", "2024-01-03T13:00:00.000", "X", "1"), (103, "y", "2024-01-03T13:00:00.000", "X", "1"),
             (104, "x", "2024-01-03T14:00:00.000", "X", "1")]
    data = _write(spark, scratch, rows)
    lines = sorted(r.line for r in top_reasons.top_reasons_report_lines(spark, data).collect())
    assert lines == ["01-01-2024,AM,a,5,b,2,c,2,PM,x,1", "02-01-2024,AM,a,1,PM,",
                     "03-01-2024,AM,PM,x,2,y,1"]


def test_windows_are_half_open_and_epoch_aligned(spark, scratch):
    rows = [(1, "r", "2024-01-01T00:00:00.000", "A", "10"), (2, "r", "2024-01-01T23:59:59.999", "A", "20"),
            (3, "r", "2024-01-02T00:00:00.000", "A", "40"), (4, "r", "2024-01-04T08:00:00.000", "B", "5"),
            (5, "r", "2015-09-01T08:00:00.000", "C", "1")]
    data = _write(spark, scratch, rows)
    daily = {(str(r.window_start.date()), r.boro): r.avg_delay_min
             for r in average_delay.avg_delay_report(spark, data).collect()}
    assert daily == {("2024-01-01", "A"): 15.0, ("2024-01-02", "A"): 40.0, ("2024-01-04", "B"): 5.0,
                     ("2015-09-01", "C"): 1.0}
    weekly = {r.boro: str(r.window_start.date()) for r in average_delay.avg_delay_7d(spark, data).collect()}
    monthly = {r.boro: str(r.window_start.date()) for r in average_delay.avg_delay_30d(spark, data).collect()}
    assert weekly["C"] == "2015-08-27" and monthly["C"] == "2015-08-03"


def test_side_by_side_from_lists_equals_one_aggregate(spark, data_root):
    from tardy.operators.ranking import bands_side_by_side, ranked_lists, rankings_by_window

    ranked = top_reasons.top_reasons_report(spark, f"{data_root}/sf0.01")
    one = rankings_by_window(ranked)
    two = bands_side_by_side(ranked_lists(ranked, ["window_start", "band"]))
    assert one.exceptAll(two.select(*one.columns)).count() == 0
    assert two.select(*one.columns).exceptAll(one).count() == 0
