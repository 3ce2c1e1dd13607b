"""Fleet and version jobs against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import product

import pytest

from tardy.plans import fleet, versions
from tardy.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
START = dt.datetime(1969, 12, 20)


def _peaks(reports):
    spans = [(boro, bus, time, time + dt.timedelta(milliseconds=math.floor(minutes * 60_000 + 0.5)))
             for boro, bus, time, minutes in reports]
    found = {}
    for boro, day in {(s[0], s[2].date()) for s in spans}:
        times = [s[2] for s in spans if s[0] == boro and s[2].date() == day]
        late = {t: len({s[1] for s in spans if s[0] == boro and s[2] <= t < s[3]}) for t in times}
        peak = max(late.values())
        found[boro, day] = (len(times), peak, min(t for t, n in late.items() if n == peak))
    return found


def _found_peaks(frame):
    return {(r.boro, r.window_start.date()): (r.reports, r.peak_buses, r.peak_at) for r in frame.collect()}


def test_buses_late_at_once_count_each_bus_once(spark):
    dice = random.Random(3)
    reports = [(dice.choice("XY"), dice.choice("ABCDEF"), START + dt.timedelta(minutes=10 * dice.randint(0, 12_000)),
                dice.choice([0.0, 10.0, 45.5, 600.0, 90_000.0])) for _ in range(500)]
    frame = spark.createDataFrame(reports, "boro string, bus_no string, occurred_on timestamp_ntz, delay_min double")
    assert _found_peaks(fleet.peaks_by_day(frame)) == _peaks(reports)


@FOLDERS
def test_peaks_of_reports(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = fleet.latest_delays(spark, data, "bus_no").where("bus_no <> ''").collect()
    want = _peaks([(r.boro, r.bus_no, r.occurred_on, r.delay_min) for r in rows])
    assert _found_peaks(fleet.buses_late_at_once(spark, data)) == want and want


@FOLDERS
def test_companies_are_measured_against_like_reports(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = fleet.latest_delays(spark, data, "operator_name", "run_type").collect()
    alike, own = defaultdict(list), defaultdict(list)
    for r in rows:
        alike[r.boro, r.run_type, r.occurred_on.hour].append(r.delay_min)
    for r in rows:
        group = alike[r.boro, r.run_type, r.occurred_on.hour]
        own[r.operator_name].append((r.delay_min, sum(group) / len(group)))
    found = fleet.company_delay_comparison(spark, data).collect()
    assert len(found) == len(own) > 0
    for r in found:
        real, expected = (sum(x) / r.reports for x in zip(*own[r.operator_name]))
        assert r.reports == len(own[r.operator_name])
        assert (r.avg_delay_min, r.expected_delay_min) == pytest.approx((real, expected))
        assert r.ratio == (pytest.approx(real / expected) if expected else None)


@FOLDERS
def test_summary_holds_every_subtotal(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    groups = defaultdict(list)
    for r in fleet.latest_delays(spark, data, "operator_name").collect():
        values = (r.occurred_on.date().replace(day=1), r.boro, r.operator_name)
        for by in product((False, True), repeat=3):
            groups[by + tuple(v if used else None for used, v in zip(by, values))].append(r.delay_min)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in fleet.delay_summary(spark, data).collect()}
    assert found.keys() == groups.keys()
    for key, delays in groups.items():
        delays.sort()
        n = len(delays)
        assert found[key] == (n, pytest.approx(sum(delays) / n), delays[(n + 1) // 2 - 1],
                              delays[(9 * n + 9) // 10 - 1])


@FOLDERS
def test_versions_say_what_changed(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    reports = read_table(spark, data, "incident_reports")
    by_report = defaultdict(dict)
    for r in map(lambda r: r.asDict(), reports.collect()):
        by_report[r["report_id"]][r.pop("last_updated_on")] = r
    want = {}
    for report_id, held in by_report.items():
        times = sorted(held, key=str.encode)
        for i, time in enumerate(times):
            changed = [c for c in held[time] if i and held[time][c] != held[times[i - 1]][c]]
            want[report_id, i + 1] = (time, times[i + 1] if i + 1 < len(times) else None, changed)
    found = versions.report_version_history(spark, data).collect()
    assert {(r.report_id, r.version): (r.valid_from, r.valid_to, r.changed) for r in found} == want
    assert len(found) == len(want) and any(changed for _, _, changed in want.values())


def test_later_deliveries_give_the_history_of_one_run(spark, data_root, scratch):
    reports = read_table(spark, f"{data_root}/sf0.001", "incident_reports")
    first = reports.where("crc32(encode(last_updated_on, 'utf-8')) % 3 > 0")
    first.write.parquet(f"{scratch}/first/incident_reports.parquet")
    # Some rows come twice.
    reports.exceptAll(first).union(first.limit(50)).write.parquet(f"{scratch}/later/incident_reports.parquet")
    versions.run_version_history(spark, f"{scratch}/first", f"{scratch}/history1")
    versions.run_version_history(spark, f"{scratch}/later", f"{scratch}/history2", f"{scratch}/history1")
    whole = versions.report_version_history(spark, f"{data_root}/sf0.001")
    found = spark.read.parquet(f"{scratch}/history2")
    assert found.columns == whole.columns
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
