"""Trend, school and breakdown jobs against plain Python over the same cleaned rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tardy.operators.cleaning import tag_delay_rows
from tardy.plans import average_delay, insights
from tardy.plans.profiles import latest_versions
from tardy.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_trend_averages_the_days_before(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    events = defaultdict(list)
    for e in average_delay.cleaned_delays(spark, data).events.collect():
        events[e.boro, e.occurred_on.date()].append(e.delay_min)
    rows = insights.delay_trend(spark, data).collect()
    assert len(rows) == len(events)
    for r in rows:
        day = r.window_start.date()
        own = events[r.boro, day]
        before = [x for back in range(1, 31) for x in events.get((r.boro, day - dt.timedelta(back)), [])]
        assert (r.events, r.usual_events) == (len(own), len(before))
        usual = sum(before) / len(before) if before else None
        assert r.usual_delay_min == (usual if usual is None else pytest.approx(usual))
        assert r.ratio == (pytest.approx(sum(own) / len(own) / usual) if usual else None)


@FOLDERS
def test_schools_count_each_report_once(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    latest = tag_delay_rows(latest_versions(read_table(spark, data, "incident_reports")))
    minutes, reasons = defaultdict(list), defaultdict(Counter)
    for r in latest.where("reject_reason IS NULL").collect():
        for school in {code.strip(" ") for code in (r.schools_serviced or "").split(",")} - {""}:
            minutes[school].append(r.delay_min)
            if r.reason:
                reasons[school][r.reason.replace(" ", "_")] += 1
    rows = insights.school_delay_impact(spark, data).collect()
    assert len(rows) == len(minutes) > 0
    for r in rows:
        main = min(reasons[r.school].items(), key=lambda x: (-x[1], x[0].encode()), default=(None,))[0]
        assert (r.reports, r.main_reason) == (len(minutes[r.school]), main)
        assert r.total_delay_min == pytest.approx(sum(minutes[r.school]))
        assert r.avg_delay_min == pytest.approx(r.total_delay_min / r.reports)


def test_breakdowns_follow_each_other_across_buckets(spark):
    dice = random.Random(2)
    start = dt.datetime(2020, 1, 1)
    events = [(i, dice.choice("ABC"), start + dt.timedelta(minutes=90 * dice.randint(0, 900)),
               dice.random() < 0.2) for i in range(400)]
    frame = spark.createDataFrame(events, "report_id long, bus_no string, occurred_on timestamp_ntz, "
                                          "is_breakdown boolean")
    want, last, between = {}, {}, Counter()
    for report_id, bus, time, is_breakdown in sorted(events, key=lambda e: (e[2], e[0])):
        if is_breakdown:
            since = (time - last[bus]) / dt.timedelta(days=1) if bus in last else None
            want[report_id] = (since, between[bus])
            last[bus], between[bus] = time, 0
        else:
            between[bus] += 1
    found = {r.report_id: (r.days_since_last, r.late_between)
             for r in insights.breakdown_intervals(frame, bucket_days=3).collect()}
    assert found == {k: (v if v[0] is None else (pytest.approx(v[0]), v[1])) for k, v in want.items()}


@FOLDERS
def test_breakdowns_of_reports(spark, data_root, folder):
    rows = insights.repeat_breakdowns(spark, f"{data_root}/{folder}")
    assert rows.count() == rows.select("report_id").distinct().count() > 0
