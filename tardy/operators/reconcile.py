"""Distributed diff of two rendered report files, ignoring pair order.

A report line is ``row_key,<fields>``.  Fields after the key pair up as
``key,value``; in reports with markers (``AM``/``PM``) each marker starts a
named group, and fields before the first marker form a group with a null name.

Plan shape: every line is parsed on its own with array expressions (no
shuffle).  One aggregate keyed by ``(pair_id, row_key)`` then brings the
latest expected line and the latest actual line of a row together, and all
findings of that row (row, group, pair and value level) are derived from those
two bounded arrays.  A key hit by many repeated lines only feeds a streaming
``max_by``, so skew costs nothing extra.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.numbers import parse_decimal

# A relative tolerance, or whether an expected and an actual value agree.
ValueRule = float | Callable[[Column, Column], Column]

EXPECTED, ACTUAL = "expected", "actual"
DEFAULT_MARKERS = {"q2": ("AM", "PM")}

_ITEM = "struct<pos:int,gseq:int,grp:string,ord:int,val:string>"
_PAIR_FIELDS = ("pos", "grp", "key", "value")


def _is_marker(report: Column, value: Column, markers: dict[str, tuple[str, ...]]) -> Column:
    test = F.lit(False)
    for kind, names in markers.items():
        test = test | ((report == kind) & value.isin(*names))
    return test


def parse_report_lines(lines: DataFrame, sep: str = ",",
                       markers: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Per line: ``pair_id, side, report, line_no, line, row_key, blank, pairs, malformed``.

    ``pairs`` holds ``(pos, grp, key, value)`` of every well-formed group, where
    ``pos`` is the key's 0-based field position in the line; ``malformed``
    holds ``(grp, fields)`` of groups with an odd number of fields.
    """
    markers = DEFAULT_MARKERS if markers is None else markers
    fields = F.split(F.col("line"), re.escape(sep), -1)
    indexed = F.transform(fields, lambda f, i: F.struct(i.alias("pos"), f.alias("val")))
    items = F.filter(indexed, lambda x: (x["pos"] > 0) & (x["val"] != ""))
    report = F.col("report")
    init = F.struct(F.lit(0).alias("gseq"), F.lit(None).cast("string").alias("grp"),
                    F.lit(0).alias("n"), F.array().cast(f"array<{_ITEM}>").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        opened = F.struct((acc["gseq"] + 1).alias("gseq"), x["val"].alias("grp"),
                          F.lit(0).alias("n"), acc["out"].alias("out"))
        item = F.struct(x["pos"].alias("pos"), acc["gseq"].alias("gseq"), acc["grp"].alias("grp"),
                        acc["n"].alias("ord"), x["val"].alias("val"))
        kept = F.struct(acc["gseq"].alias("gseq"), acc["grp"].alias("grp"),
                        (acc["n"] + 1).alias("n"), F.concat(acc["out"], F.array(item)).alias("out"))
        return F.when(_is_marker(report, x["val"], markers), opened).otherwise(kept)

    grouped = F.aggregate(items, init, step, lambda acc: acc["out"])
    parsed = lines.select(
        "pair_id", "side", "report", "line_no", "line",
        F.get(fields, 0).alias("row_key"),
        F.col("line").rlike(r"^\s*$").alias("blank"),
        grouped.alias("_items"))
    with_size = F.transform("_items", lambda x: F.struct(
        x["pos"].alias("pos"), x["gseq"].alias("gseq"), x["grp"].alias("grp"),
        x["ord"].alias("ord"), x["val"].alias("val"),
        F.size(F.filter("_items", lambda y: y["gseq"] == x["gseq"])).alias("size")))
    parsed = parsed.withColumn("_items", with_size)
    pairs = F.transform(
        F.filter(F.transform("_items", lambda x, i: F.struct(
            x["pos"].alias("pos"), x["grp"].alias("grp"), x["val"].alias("key"),
            F.get(F.col("_items"), i + 1)["val"].alias("value"),
            ((x["ord"] % 2 == 0) & (x["size"] % 2 == 0)).alias("keep"))),
            lambda p: p["keep"]),
        lambda p: F.struct(*[p[c].alias(c) for c in _PAIR_FIELDS]))
    malformed = F.array_distinct(F.transform(
        F.filter("_items", lambda x: x["size"] % 2 == 1),
        lambda x: F.struct(x["gseq"].alias("gseq"), x["grp"].alias("grp"),
                           x["size"].alias("fields"))))
    empty = F.col("blank")
    return parsed.select(
        "pair_id", "side", "report", "line_no", "line",
        F.when(~empty, F.col("row_key")).alias("row_key"), "blank",
        F.when(~empty, pairs).otherwise(F.array().cast(
            "array<struct<pos:int,grp:string,key:string,value:string>>")).alias("pairs"),
        F.when(~empty, malformed).otherwise(F.array().cast(
            "array<struct<gseq:int,grp:string,fields:int>>")).alias("malformed"))


def unnest(df: DataFrame, keep: list[str], array: str) -> DataFrame:
    """One row per element of a computed array column, fields flattened.

    ``explode_outer`` is used on purpose: for ``explode`` Spark infers a
    ``size(array) > 0`` filter and pushes it below the projection that builds
    the array, where the whole array expression would be evaluated again for
    every element.  The null rows of empty arrays are dropped after the
    generator instead.
    """
    return (df.select(*keep, F.explode_outer(array).alias("_e"))
            .filter(F.col("_e").isNotNull()).select(*keep, "_e.*"))


def report_pairs(parsed: DataFrame) -> DataFrame:
    """One row per key/value pair of a well-formed group."""
    return unnest(parsed, ["pair_id", "side", "line_no", "row_key"], "pairs").select(
        "pair_id", "side", "line_no", "pos", "row_key", "grp", "key", "value")


def malformed_groups(parsed: DataFrame) -> DataFrame:
    """One row per group with an odd number of fields."""
    return unnest(parsed, ["pair_id", "side", "line_no", "row_key"], "malformed").select(
        "pair_id", "side", "line_no", "row_key", "grp", "fields")


def _last_per_key(pairs: Column) -> Column:
    """Pairs of a line with only the last value of each (group, key)."""
    return F.transform(
        F.filter(pairs, lambda p: ~F.exists(pairs, lambda q: q["grp"].eqNullSafe(p["grp"])
                                            & (q["key"] == p["key"]) & (q["pos"] > p["pos"]))),
        lambda p: F.struct(p["grp"].alias("grp"), p["key"].alias("key"),
                           p["value"].alias("value")))


def _group_names(markers: dict[str, tuple[str, ...]]) -> list[str | None]:
    names: list[str | None] = [None]
    for group in markers.values():
        names += [n for n in group if n not in names]
    return names


def compare_rows(parsed: DataFrame,
                 markers: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Both sides of each row key: line counts, the latest line's pairs per side and the
    number of malformed groups per side and group name.

    Group names are the markers or null, so the malformed counts are a fixed set of
    columns and the whole row stays bounded however often a key repeats.  The blank lines of a
    pair form one row without key and without lines, so that a pair of blank files still shows.
    """
    markers = DEFAULT_MARKERS if markers is None else markers
    is_e, is_a = [(F.col("side") == side) & ~F.col("blank") for side in (EXPECTED, ACTUAL)]

    def latest(cond: Column) -> Column:
        return F.max_by(F.when(cond, _last_per_key(F.col("pairs"))), F.when(cond, F.col("line_no")))

    def bad(side: str, name: str | None) -> Column:
        hits = F.size(F.filter("malformed", lambda m: m["grp"].eqNullSafe(F.lit(name))))
        return F.sum(F.when(F.col("side") == side, hits).otherwise(0))

    counts = [F.array(*[F.struct(F.lit(side).alias("side"), F.lit(name).cast("string").alias("grp"),
                                 bad(side, name).alias("n"))
                        for side in (EXPECTED, ACTUAL) for name in _group_names(markers)])
              .alias("malformed_counts")]
    return parsed.groupBy("pair_id", "row_key").agg(
        F.count_if(is_e).alias("e_lines"), F.count_if(is_a).alias("a_lines"),
        latest(is_e).alias("e_pairs"), latest(is_a).alias("a_pairs"), *counts)


def _groups(pairs: Column) -> Column:
    return F.array_distinct(F.transform(pairs, lambda p: p["grp"]))


def _has_group(groups: Column, g: Column) -> Column:
    return F.exists(groups, lambda h: h.eqNullSafe(g))


def _finding(kind: str, grp: Column | None = None, key: Column | None = None,
             e_val: Column | None = None, a_val: Column | None = None,
             same: Column | None = None, side: Column | None = None,
             copies: Column | None = None) -> Column:
    null = F.lit(None).cast("string")
    return F.struct(F.lit(kind).alias("finding"),
                    (grp if grp is not None else null).alias("grp"),
                    (key if key is not None else null).alias("key"),
                    (e_val if e_val is not None else null).alias("expected_value"),
                    (a_val if a_val is not None else null).alias("actual_value"),
                    (same if same is not None else F.lit(None).cast("boolean"))
                    .alias("same_value_elsewhere"),
                    (side if side is not None else null).alias("side"),
                    (copies if copies is not None else F.lit(1)).cast("long").alias("copies"))


def _values_differ(e: Column, a: Column, tol: ValueRule) -> Column:
    if callable(tol):
        return ~F.coalesce(tol(e, a), F.lit(False))
    en, an = parse_decimal(e), parse_decimal(a)
    numeric = en.isNotNull() & an.isNotNull()
    return F.when(numeric, F.abs(en - an) > F.lit(tol) * F.greatest(F.abs(en), F.abs(an))) \
        .otherwise(~e.eqNullSafe(a))


def _differences(tol: ValueRule) -> Column:
    """Array of what differs between both sides of a row key.

    A row on one side only gives one row-level finding; within common rows a
    group on one side gives one group-level finding; pairs are compared only
    in groups both sides have.
    """
    e, a = F.col("e_pairs"), F.col("a_pairs")
    e_groups, a_groups = _groups(e), _groups(a)
    only_e = F.filter(e_groups, lambda g: ~_has_group(a_groups, g))
    only_a = F.filter(a_groups, lambda g: ~_has_group(e_groups, g))

    def one_sided(mine: Column, other: Column, kind: str, mine_is_e: bool) -> Column:
        other_groups = _groups(other)
        lonely = F.filter(mine, lambda p: _has_group(other_groups, p["grp"]) & ~F.exists(
            other, lambda q: q["grp"].eqNullSafe(p["grp"]) & (q["key"] == p["key"])))
        return F.transform(lonely, lambda p: _finding(
            kind, p["grp"], p["key"], p["value"] if mine_is_e else None,
            None if mine_is_e else p["value"],
            F.exists(other, lambda q: q["grp"].eqNullSafe(p["grp"]) & (q["value"] == p["value"]))))

    matched = F.transform(e, lambda p: F.struct(p.alias("p"), F.get(F.filter(
        a, lambda q: q["grp"].eqNullSafe(p["grp"]) & (q["key"] == p["key"])), 0).alias("q")))
    mismatched = F.filter(matched, lambda m: m["q"].isNotNull() & _values_differ(
        m["p"]["value"], m["q"]["value"], tol))
    values = F.transform(mismatched, lambda m: _finding(
        "value_mismatch", m["p"]["grp"], m["p"]["key"], m["p"]["value"], m["q"]["value"]))

    common = F.concat(
        F.transform(only_e, lambda g: _finding("missing_group", g)),
        F.transform(only_a, lambda g: _finding("extra_group", g)),
        one_sided(e, a, "missing_pair", True), one_sided(a, e, "extra_pair", False), values)
    return (F.when(F.col("a_lines") == 0, F.array(_finding("missing_row")))
            .when(F.col("e_lines") == 0, F.array(_finding("extra_row")))
            .otherwise(common))


def _line_faults() -> Column:
    """Array of repeated rows and malformed groups, each with the number of its copies."""
    repeats = F.array(*[_finding("repeated_row", side=F.lit(side), copies=F.col(lines) - 1)
                        for side, lines in ((EXPECTED, "e_lines"), (ACTUAL, "a_lines"))])
    malformed = F.transform("malformed_counts", lambda c: _finding(
        "malformed_group", c["grp"], side=c["side"], copies=c["n"]))
    return F.filter(F.concat(repeats, malformed), lambda f: f["copies"] > 0)


def _has_lines() -> Column:
    return (F.col("e_lines") > 0) | (F.col("a_lines") > 0)


def row_findings(rows: DataFrame, tol: ValueRule = 1e-9) -> DataFrame:
    """What differs between both sides: ``pair_id, row_key, finding, grp, key, ...``."""
    found = rows.filter(_has_lines()).select("pair_id", "row_key", _differences(tol).alias("_found"))
    return unnest(found, ["pair_id", "row_key"], "_found")


FINDING_COLUMNS = ("pair_id", "finding", "side", "row_key", "grp", "key", "expected_value",
                   "actual_value")


COPIES_PER_ARRAY = 1000


def reconcile(parsed: DataFrame, tol: ValueRule = 1e-9, row_keys: bool = True) -> DataFrame:
    """Every finding once, at its highest level, plus malformed groups and repeated rows.

    All kinds are gathered in one array per row key, so the report lines are parsed and shuffled
    once.  Findings that repeat are counted there and written out in small runs afterwards, so a
    key on very many lines builds no long array.

    ``tol`` is a relative tolerance for numbers or the caller's own rule: it takes the expected and the
    actual value as text columns and says whether they agree. Without ``row_keys``, rows that only one
    side has are no findings.
    """
    found = compare_rows(parsed).filter(_has_lines()).select(
        "pair_id", "row_key", F.concat(_differences(tol), _line_faults()).alias("_found"))
    last = F.col("copies") - 1
    runs = unnest(found, ["pair_id", "row_key"], "_found")
    if not row_keys:
        runs = runs.filter(~F.col("finding").isin("missing_row", "extra_row"))
    runs = runs.withColumn("_from", F.explode(
        F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_PER_ARRAY).cast("long"))))
    copies = runs.withColumn("_copy", F.explode(F.sequence(
        "_from", F.least(F.col("_from") + (COPIES_PER_ARRAY - 1), last))))
    return copies.select(*FINDING_COLUMNS)


def summary(parsed: DataFrame, tol: ValueRule = 1e-9) -> DataFrame:
    """Per pair: findings and rows compared, including pairs without findings."""
    rows = compare_rows(parsed).select(
        "pair_id", "e_lines", "a_lines",
        F.concat(_differences(tol), _line_faults()).alias("_found"))
    errors = F.aggregate("_found", F.lit(0).cast("long"), lambda n, f: n + f["copies"])
    has_e, has_a = F.col("e_lines") > 0, F.col("a_lines") > 0
    return rows.groupBy("pair_id").agg(
        F.sum(F.when(_has_lines(), errors).otherwise(0)).alias("errors"),
        F.count_if(has_e & has_a).alias("common_rows"),
        F.count_if(has_e).alias("expected_rows"), F.count_if(has_a).alias("actual_rows"))


def beyond_one_percent(expected: Column, actual: Column) -> Column:
    """Whether numbers differ by over one percent of the larger one, or other texts at all."""
    return _values_differ(expected, actual, 0.01)


def acceptance(parsed: DataFrame, differs: Callable[[Column, Column], Column] = beyond_one_percent,
               check_rows: bool = False) -> DataFrame:
    """Whether each pair's actual file may replace the expected one, with the entries behind it.

    An entry is a value under its row key, group and key. ``differs`` takes the expected and the actual
    value as text columns. Row keys that only one file has count only with ``check_rows``. Files
    without a common entry are not accepted.
    """
    rows = compare_rows(parsed).select("pair_id", "e_lines", "a_lines", *[
        F.coalesce(F.transform(c, lambda p: F.struct(F.struct(p["grp"], p["key"]).alias("at"), p["value"].alias("value"))),
                   F.array()).alias(c) for c in ("e_pairs", "a_pairs")])
    e, a = F.col("e_pairs"), F.col("a_pairs")
    both = F.transform(e, lambda p: F.struct(p["value"].alias("e"), F.get(
        F.filter(a, lambda q: q["at"].eqNullSafe(p["at"])), 0).alias("found")))
    # The generator keeps the matched values a column of their own, so that they are looked up once.
    rows = rows.select("*", F.inline_outer(F.array(F.struct(
        F.filter(both, lambda m: m["found"].isNotNull()).alias("both")))))
    counted = F.lit(check_rows) | (F.col("e_lines") > 0) & (F.col("a_lines") > 0)

    def total(n: Column) -> Column:
        return F.sum(F.when(counted, n).otherwise(0)).cast("bigint")

    common = F.size("both")
    wrong = F.filter("both", lambda m: F.coalesce(differs(m["e"], m["found"]["value"]), F.lit(True)))
    found = rows.groupBy("pair_id").agg(
        total(common).alias("compared"), total(F.size(wrong)).alias("differing"),
        total(F.size(e) - common).alias("missing"), total(F.size(a) - common).alias("extra"))
    return found.withColumn("accepted", (F.col("compared") > 0)
                            & (F.col("differing") + F.col("missing") + F.col("extra") == 0))
